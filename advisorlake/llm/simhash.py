"""Near-duplicate documents by SimHash, with pigeonring filtering of candidates.

A document's fingerprint has 64 bits; a bit is 1 if it is set in more than half
of the hashes of the document's word shingles, repeats included. Documents are
linked if their fingerprints differ in at most ``max_bits`` bits, and every
document gets the smallest ``doc_id`` that links lead to.

Candidates come from a pigeonring: the 64 bits are cut into a ring of more
segments than bits may differ. Whatever the differences, some segment of the
ring starts a chain in which the first ``l`` segments together differ in at most
``l / segments`` of the allowed bits, for every ``l``. The join key holds the
first two segments of such a chain (the first equal, the second with at most
its budget of changed bits); longer chains are then tested on the pair, and
only pairs that pass reach the full Hamming test. No link is lost.

Equal fingerprints are one node, so groups of exact copies cost one row.

Defined results for odd input: fewer words than a shingle make one shingle of
the whole text; NULL and blank texts have fingerprint zero and are linked like
any other; repeated rows get the same component; an empty table gives an empty
result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorlake.llm.common import materialize, packed, read_stored, small_side, with_text_key
from advisorlake.llm.components import connected_components

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
# Hashes counted at a time, which bounds memory for very long texts.
CHUNK = 1 << 15


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every shingle of the text with A-Z in lower case."""
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return np.empty(0, np.uint64)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.append(0, ends[:-1] + 1)
    count = max(1, len(ends) - words + 1)
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], SEED) for a, b in zip(
        starts[:count].tolist(), ends[min(words, len(ends)) - 1:].tolist(), strict=True)), np.uint64, count)


def fingerprint_of(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer."""
    hashes = shingle_hashes(text, words)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        octets = hashes[i:i + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, words) for t in texts], dtype="int64")

    return each(text)


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of distinct values of ``print`` that differ in at most ``max_bits`` bits."""
    ring = max(2, max_bits + 1)
    edges = [64 * i // ring for i in range(ring + 1)]

    def segment(value: Column, i: int) -> Column:
        i %= ring
        return F.shiftrightunsigned(value, edges[i]).bitwiseAND(F.lit((1 << (edges[i + 1] - edges[i])) - 1))

    def key(i: int, first: Column, second: Column) -> Column:
        return F.shiftleft(F.shiftleft(first, 16).bitwiseOR(second), 3 if ring <= 8 else 6) + F.lit(i)

    value = F.col("print")
    kept, probes = [], []
    for i in range(ring):
        width = edges[(i + 1) % ring + 1] - edges[(i + 1) % ring]
        first, second = segment(value, i), segment(value, i + 1)
        kept.append(key(i, first, second))
        # The second segment may differ in one bit at most: two segments share under two parts of the budget.
        masks = [0] + [1 << bit for bit in range(width)] if max_bits else [0]
        probes += [key(i, first, second.bitwiseXOR(F.lit(mask))) for mask in masks]

    def chain(i: int, a: Column, b: Column) -> Column:
        different = [F.bit_count(segment(a.bitwiseXOR(b), i + j)) for j in range(ring)]
        return reduce(and_, [reduce(lambda x, y: x + y, different[:n]) <= n * max_bits // ring for n in range(1, ring + 1)])

    left = prints.select(value.alias("a"), F.posexplode(F.array(*kept)).alias("start", "_text_key"))
    right = prints.select(value.alias("b"), F.explode(F.array(*probes)).alias("_text_key"))
    a, b = F.col("a"), F.col("b")
    chained = reduce(lambda other, i: F.when(F.col("start") == i, chain(i, a, b)).otherwise(other), range(ring), F.lit(False))
    # Both sides hold many rows per fingerprint, which Spark's size estimate of exploded arrays leaves out.
    return (left.join(right.hint("merge"), "_text_key").where((a < b) & chained)
            .where(F.bit_count(a.bitwiseXOR(b)) <= max_bits).select("a", "b"))


def _groups(docs: DataFrame, words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprint of every document, and the first document of the group of every fingerprint."""
    marked = materialize(with_text_key(docs.select("doc_id", "text")).select(
        "doc_id", "_text_key", "_text_key2", fingerprint(F.col("text"), words).alias("print")), "fingerprints")
    # NULL identifiers come last.
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_text_key", "_text_key2")
    prints = materialize(marked.groupBy("print").agg(F.min(order).alias("first")), "prints")
    groups = connected_components(similar_fingerprints(prints.select("print"), max_bits))
    named = prints.join(small_side(groups), prints["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    return marked, named.join(named.groupBy("component").agg(F.min("first").alias("stays")), "component")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document."""
    marked, groups = _groups(docs, words, max_bits)
    return marked.join(groups.select("print", "stays"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("stays.doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest identifier of every group, with its columns."""
    _, groups = _groups(docs, words, max_bits)
    stays = groups.select("stays._text_key", "stays._text_key2").distinct()
    return (packed(docs).join(stays, ["_text_key", "_text_key2"], "left_semi")
            .dropDuplicates(["_text_key", "_text_key2"]).select("document.*"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored documents: four-word shingles, four bits."""
    return near_duplicates(read_stored(spark, folder, "documents"))
