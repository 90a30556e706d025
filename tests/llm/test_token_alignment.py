"""Token alignment against the tokenizers' own libraries and a plain count of links."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from advisorlake.llm import token_alignment
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_FILE))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))


def plain_groups(text, libraries):
    """Groups of tokens between all byte offsets where a token of both ends."""
    first, second = libraries
    if not text:
        return []
    encoded = first.encode(" " + text, add_special_tokens=False)
    letters = {letter: bytes([value]) for letter, value in token_alignment._byte_letters().items()}
    a = [(i, b"".join(letters[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens)]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text) for p in [second.id_to_piece(i)]]
    if {b"".join(t for _, t in a), b"".join(t for _, t in b)} != {b" " + text.encode()}:
        return []
    sides = []
    for side in (a, b):
        end, ends = 0, []
        for i, token in side:
            end += len(token)
            ends.append((end, i))
        sides.append(ends)
    cuts = sorted({e for e, _ in sides[0]} & {e for e, _ in sides[1]})
    groups = [([], []) for _ in cuts]
    for n, side in enumerate(sides):
        for end, i in side:
            groups[bisect_left(cuts, end)][n].append(i)
    return groups


def plain_scores(rows, libraries):
    found = [(i, plain_groups(text, libraries)) for i, text in rows]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for _, groups in found]
    documents = Counter(pair for one in links for pair in one)
    best = {}
    for (a, _), n in documents.items():
        best[a] = max(n, best.get(a, 0))
    return sorted((i or 0, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(one.values()),
                   sum(n for pair, n in one.items() if documents[pair] == best[pair[0]]),
                   sum(n * documents[pair] for pair, n in one.items()),
                   hashlib.sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups).encode())
                   .hexdigest() if groups else "") for (i, groups), one in zip(found, links))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_documents(spark, libraries, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text")
    got = token_alignment.run_token_alignment(spark, data_dir(folder)).collect()
    assert sorted((r[0] or 0, *r[1:]) for r in got) == plain_scores([tuple(r) for r in docs.collect()], libraries)


def test_odd_texts(spark, libraries, monkeypatch):
    # Made-up texts: white space, signs of other scripts, special tokens' names, byte names.
    parts = ["a", "b", " ", "  ", "\n", "é", "漢", "▁", "'s", "<s>", "<|endoftext|>", "<0x41>", "\xa0", "123", "...", "😀", "\x00", "="]
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(1, 40)))) for i in range(400)]
    rows += [(500, None), (501, ""), (None, "one two"), (502, "same"), (502, "same"), (503, " " * 3000), (504, "=" * 3000)]
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 6)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, pairs int")
    got = token_alignment.score_links(docs).collect()
    assert sorted((r[0] or 0, *r[1:]) for r in got) == plain_scores(rows, libraries)
    assert token_alignment.score_links(docs.limit(0)).count() == 0


def test_division_finds_all_shared_cuts():
    rng = np.random.default_rng(6)
    for _ in range(200):
        size = int(rng.integers(1, 300))
        ends = [np.unique(np.append(rng.integers(1, size + 1, int(rng.integers(0, size))), size)) for _ in range(2)]
        groups = token_alignment.divide(*ends, *(np.array([len(side) - 1]) for side in ends))
        assert ends[0][groups[0]].tolist() == np.intersect1d(*ends).tolist() == ends[1][groups[1]].tolist()
