"""Removal of repeated passages against a plain reading of the rule."""

from __future__ import annotations

import hashlib
import random

import pytest

from advisorlake.llm import repeats
from tests.conftest import data_dir


def plain_removal(docs):
    """Words, removed words and hash of what is left, from a dictionary of all windows."""
    first = {}
    for i, text in sorted(docs):
        words = (text or "").encode().split()
        for s in range(len(words) - 49):
            first.setdefault(b" ".join(words[s:s + 50]), i)
    out = {}
    for i, text in docs:
        words = (text or "").encode().split()
        gone = set()
        for s in range(len(words) - 49):
            if first[b" ".join(words[s:s + 50])] < i:
                gone.update(range(s, s + 50))
        kept = b" ".join(w for n, w in enumerate(words) if n not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents_match_the_rule(spark, folder):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()]
    got = repeats.run_repeated_passages(spark, data_dir(folder)).collect()
    assert len(got) == len(docs)
    want = plain_removal(docs)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want
    assert any(removed for _, removed, _ in want.values())


def test_passages_at_every_edge(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    docs = [(1, base)]
    for i in range(2, 60):
        start, size = rng.randrange(340), rng.choice((49, 50, 51, 70, 120))
        noise = [f"n{rng.randrange(10**6)}" for _ in range(rng.randrange(40))]
        docs.append((i, noise + base[start:start + size] + noise[::-1] + base[start:start + size] * (i % 3 == 0)))
    docs += [(60, ["same"] * 300), (61, ["same"] * 120), (62, ["same"] * 49), (0, base[100:155])]
    docs = [(i, " ".join(words)) for i, words in docs] + [(70, None), (71, " \n")]
    got = repeats.without_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in got} == plain_removal(docs)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    schema = "doc_id long, text string, start int, key string, anchor int"
    docs = spark.createDataFrame([(i, text, 1, "k", 1) for i in (2, 2, None, 3)], schema)
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeats.without_repeats(docs).collect())
    assert got == [(0, 0), (2, 0), (2, 0), (3, 60)]
    assert repeats.without_repeats(docs.limit(0)).count() == 0
