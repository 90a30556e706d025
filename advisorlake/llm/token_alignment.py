"""Align the tokens that two tokenizers make of the same text, and score the links.

Both tokenizers cut the same bytes. A byte offset where a token of each ends is a
shared cut. The alignment divides a text at a shared cut near its middle, found by
bisecting the other tokenizer's ends, and does the same with both halves. An
interval without a shared cut inside is a group: its tokens belong together, and
every token of one side is linked with every token of the other. All intervals of
many texts are halved at the same time.

A pair of token numbers is worth the number of documents that hold it linked.
These counts cover the whole corpus: texts are tokenized once and stored as lists
of distinct pairs, which are counted, and the counts are then joined with the
lists. The table of counts is sent to all tasks only while it is small.

Defined results for odd input: NULL and empty texts, and texts that a tokenizer
does not give back byte by byte, have no tokens, groups or links; repeated rows
and NULL identifiers are documents like any other; an empty table gives an empty
result. Other columns are ignored.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from advisorlake.llm.common import materialize, read_stored, small_side, small_text_batches

# How the byte-level tokenizer splits text into pieces before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Characters of text that are aligned at a time.
CHUNK = 1 << 20
# Groups with more links than this are counted by distinct tokens.
LARGE_GROUP = 1 << 12

RESULT = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones as they are, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Byte-level BPE from its JSON file, a SentencePiece model, and tables by token number."""

    def __init__(self, vocabulary: bytes, model: bytes):
        import sentencepiece
        import tiktoken

        stored, letters = json.loads(vocabulary), _byte_letters()
        special = {token["id"] for token in stored["added_tokens"]}
        # Token numbers are the merge order, which is what the encoder asks for.
        ranks = {bytes(map(letters.__getitem__, token)): number
                 for token, number in stored["model"]["vocab"].items() if number not in special}
        self.first = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks=ranks)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = list(map(len, ranks))
        self.lengths = lengths, np.array(list(map(len, self.pieces)))
        self.kinds = max(map(len, self.lengths))
        # Each token number is written with the sign that follows it in a list of groups.
        self.signed = [f"{i}{sign}" for i in range(self.kinds) for sign in ",|;"]

    def tokens(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Token numbers of both for each text, or None where the pieces do not give it back.

        Byte-level tokens always do. SentencePiece puts a space before a text itself.
        """
        for text, pieces in zip(texts, self.second.encode(texts, num_threads=1), strict=True):
            spaced = " " + text
            if b"".join(map(self.pieces.__getitem__, pieces)) == spaced.encode():
                yield tuple(np.array(ids, np.int64) for ids in (self.first.encode_ordinary(spaced), pieces))
            else:
                yield None


@cache
def tokenizer_pair(vocabulary: bytes, model: bytes) -> TokenizerPair:
    """One pair per worker process."""
    return TokenizerPair(vocabulary, model)


def divide(ends_a: np.ndarray, ends_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last token of either side in each group.

    Ends are increasing byte offsets over all texts, one after the other;
    ``last_a`` and ``last_b`` are the last tokens of each text, where both end.
    """
    a, b = np.append(0, last_a[:-1] + 1), np.append(0, last_b[:-1] + 1)
    to_a, to_b = last_a, last_b
    groups = []
    while len(a):
        cut_a, cut_b = np.full(len(a), -1), np.full(len(a), -1)
        # A side of one token has no end inside. Look from the middle outwards: 0, 1, -1, 2, -2...
        look, step = np.flatnonzero((a < to_a) & (b < to_b)), 0
        while len(look):
            first, last = a[look], to_a[look] - 1
            place = (first + last) // 2 + ((step + 1) // 2 if step % 2 else -(step // 2))
            inside = (place >= first) & (place <= last)
            place = np.where(inside, place, first)
            other = np.searchsorted(ends_b, ends_a[place])
            common = ends_b[other] == ends_a[place]
            cut_a[look[common]], cut_b[look[common]] = place[common], other[common]
            look, step = look[~common & (step <= last - first + 1)], step + 1
        whole = cut_a < 0
        groups.append((to_a[whole], to_b[whole]))
        a, b, to_a, to_b, cut_a, cut_b = (x[~whole] for x in (a, b, to_a, to_b, cut_a, cut_b))
        # Halves side by side keep the intervals in the order of the text.
        a, b, to_a, to_b = (np.stack(halves, axis=1).ravel() for halves in (
            (a, cut_a + 1), (b, cut_b + 1), (cut_a, to_a), (cut_b, to_b)))
    return tuple(np.sort(np.concatenate(side)) for side in zip(*groups, strict=True))


def _linked_pairs(a: np.ndarray, b: np.ndarray, from_a, from_b, size_a, size_b, text: np.ndarray, kinds: int):
    """Distinct keys of text and token pair, and how often each is linked."""
    links = size_a * size_b
    small = links <= LARGE_GROUP
    first, group = np.cumsum(links[small]) - links[small], np.repeat(np.flatnonzero(small), links[small])
    at = np.arange(len(group)) - np.repeat(first, links[small])
    wide = size_b[group]
    keys = [(text[group] * kinds + a[from_a[group] + at // wide]) * kinds + b[from_b[group] + at % wide]]
    times = [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(~small):
        ids_a, times_a = np.unique(a[from_a[g]:from_a[g] + size_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[from_b[g]:from_b[g] + size_b[g]], return_counts=True)
        keys.append(((text[g] * kinds + ids_a[:, None]) * kinds + ids_b).ravel())
        times.append(np.outer(times_a, times_b).ravel())
    if len(keys) == 1:
        keys = np.sort(keys[0])
        start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return keys[start], np.diff(np.append(start, len(keys)))
    keys, place = np.unique(np.concatenate(keys), return_inverse=True)
    return keys, np.bincount(place, np.concatenate(times)).astype(np.int64)


def align(texts: list[str | None], tokenizers: TokenizerPair) -> list[pa.Array]:
    """The columns of ``RESULT`` for some texts."""
    n, wanted = len(texts), [i for i, text in enumerate(texts) if text]
    known = [(i, *both) for i, both in zip(wanted, tokenizers.tokens([texts[i] for i in wanted]), strict=True) if both]
    counts, starts = np.zeros((4, n), np.int64), np.zeros(n + 1, np.int64)
    groups, pairs, times = [""] * n, np.empty(0, np.int64), np.empty(0, np.int64)
    if known:
        rows, in_a, in_b = zip(*known, strict=True)
        rows, a, b = np.array(rows), np.concatenate(in_a), np.concatenate(in_b)
        last_a, last_b = (np.cumsum(list(map(len, side))) - 1 for side in (in_a, in_b))
        kinds, (lengths_a, lengths_b) = tokenizers.kinds, tokenizers.lengths
        to_a, to_b = divide(np.cumsum(lengths_a[a]), np.cumsum(lengths_b[b]), last_a, last_b)
        from_a, from_b = np.append(0, to_a[:-1] + 1), np.append(0, to_b[:-1] + 1)
        size_a, size_b = to_a + 1 - from_a, to_b + 1 - from_b
        text = np.searchsorted(last_a, to_a)
        keys, times = _linked_pairs(a, b, from_a, from_b, size_a, size_b, text, kinds)
        pairs = (keys // kinds % kinds << 32) | keys % kinds
        starts[rows + 1] = np.bincount(keys // kinds ** 2, minlength=len(rows))
        counts[0, rows], counts[1, rows] = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        counts[2, rows] = np.bincount(text, minlength=len(rows))
        np.add.at(counts[3], rows[text], size_a * size_b)
        # Tokens in the order of the written groups: those of a, then those of b.
        place_a, place_b = np.arange(len(a)) + np.repeat(from_b, size_a), np.arange(len(b)) + np.repeat(to_a + 1, size_b)
        signed = np.empty(len(a) + len(b), np.int64)
        signed[place_a], signed[place_b] = a * 3, b * 3
        signed[place_a[to_a]] += 1
        signed[place_b[to_b]] += 2
        written, start = list(map(tokenizers.signed.__getitem__, signed.tolist())), 0
        for i, end in zip(rows.tolist(), (last_a + last_b + 2).tolist(), strict=True):
            groups[i], start = "".join(written[start:end])[:-1], end
    offsets = pa.array(np.cumsum(starts), pa.int32())
    return [*map(pa.array, counts), pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, pa.array(pairs)),
            pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))]


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Stretches of texts with about ``CHUNK`` characters together."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def align_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Alignment of the byte-level (a) and the SentencePiece (b) tokens of every document.

    Returns ``doc_id``; the numbers of tokens, groups and links; the ``groups``
    as text, ``a1,a2|b1;a3|b2,b3`` with token numbers in order; the distinct
    linked ``pairs``, a token of a in the upper half of a long and one of b in
    the lower; and how many ``times`` each is linked.

    The tokenizers' files (two megabytes, whatever the data) are read where the
    job starts, from ``folder`` or the one that ``TOKENIZER_DIR`` names.
    """
    files = []
    for name in (BYTE_FILE, PIECE_FILE):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(docs.sparkSession.sparkContext.broadcast(file.read()))
    chosen = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = StructType([chosen.schema["doc_id"], *StructType.fromDDL(RESULT)])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer_pair(*(file.value for file in files))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in _pieces(texts):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), *align(texts[start:end], tokenizers)], schema.names)

    return chosen.mapInArrow(each, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, the number of ``documents`` that link it, and whether that is the ``best`` count of its token of a."""
    counts = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count("*").alias("documents")).withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    return counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def score_links(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Numbers of tokens, groups and links per document, a digest of its groups, and two scores of its links.

    ``n_best`` counts the links whose pair is the most frequent one of its token
    of a, ties included; ``count_sum`` adds up the counts of all links.
    """
    aligned = align_tokens(docs, folder).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "pairs", "times")
    with small_text_batches(docs.sparkSession):
        aligned = materialize(aligned, "aligned-tokens")
    counts = materialize(pair_counts(aligned), "pair-scores")
    links = aligned.select("row", "times", F.posexplode("pairs").alias("i", "pair"))
    linked = F.expr("times[i]").cast("long")
    scores = links.join(small_side(counts), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), linked)).alias("n_best"), F.sum(linked * F.col("documents")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned tokens of all stored documents, with the scores of their links."""
    return score_links(read_stored(spark, folder, "documents"))
