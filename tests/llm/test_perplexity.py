"""Quality scores: a proper distribution, held-out labels, whole texts, odd rows."""

from __future__ import annotations

import os
import re
import tempfile
import tracemalloc
import uuid
from collections import Counter
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from advisorlake.llm import common, perplexity
from tests.conftest import data_dir


def test_smoothed_counts_are_a_distribution():
    rng = np.random.default_rng(3)
    counts = rng.poisson(0.4, (perplexity.SYMBOLS,) * 3)
    counts[5] = 0
    chance = perplexity.smoothed(counts)
    assert (chance > 0).all() and chance.sum(axis=-1) == pytest.approx(1)


def test_held_out_labels_are_separated(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    fresh = F.xxhash64("doc_id") % 4 == 0
    scored = perplexity.score_quality(docs, labels.where("quality = 1 AND toxic = 0").where(~fresh))
    rows = scored.join(labels.where(fresh), "doc_id").select("quality", "keep").collect()
    kept = {q: np.mean([r.keep for r in rows if r.quality == q]) for q in (0, 1)}
    assert kept[1] > 0.97 and kept[0] < 0.35, kept


def test_odd_rows(spark):
    # Invented sentences.
    text = "the cat sat on the mat and the dog lay by the door "
    rows = [(i, text * (i % 3 + 1), "en", 1.0, "x") for i in range(30)]
    rows += [(40, None, "en", 1.0, "x"), (41, " \n", None, 1.0, "x"), (42, "%$#~" * 50_000, None, 1.0, "x"), (None, text, "xx", 1.0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, perplexity double, own string")
    trusted = spark.createDataFrame([(i,) for i in range(30)] * 2 + [(999,), (None,)], "doc_id long")
    got = {r.doc_id: r for r in perplexity.score_quality(docs, trusted).collect()}
    assert len(got) == 34 and all(got[i].keep for i in range(30))
    assert [(got[i].perplexity is None, got[i].keep) for i in (40, 41, 42)] == [(True, False), (True, False), (False, False)]
    assert got[None].perplexity == pytest.approx(got[0].perplexity) and got[None].keep
    assert perplexity.score_quality(docs.limit(0), trusted).count() == 0
    assert perplexity.score_quality(docs, trusted.limit(0)).where("keep").count() == 32


def test_gains_add_up_to_the_interpolated_probability(spark, monkeypatch):
    # Invented words. With no frequent entries held by tasks, all gains come from the join.
    texts = ["ab ab ab ab ab cd cd cd  ef\tgh gh", "ab cd ij"]
    docs = spark.createDataFrame([(1, "AB  cd zz ab", "en"), (2, "ef", None)], "doc_id long, text string, lang string")
    pairs = Counter(p for t in texts for p in pairwise(["", *t.split(), ""]))
    follows = Counter(after for _, after in pairs)

    def off(n):
        return min(n, 3) / 2

    for held in (perplexity.FREQUENT, 0):
        monkeypatch.setattr(perplexity, "FREQUENT", held)
        model = perplexity.train(spark.createDataFrame([(t,) for t in texts], "text string"))
        assert len(model.frequent) == (len(follows) - 1 + len(pairs) if held else 0)

        def single(word):
            codes = np.array([ord(c) for c in perplexity.GAP + word], np.uint32)
            spelled = np.exp(model.spelling[perplexity._sequences(codes)].astype(float).sum()) if word else 0
            return (follows[word] - off(follows[word]) + sum(map(off, follows.values())) * spelled) / len(pairs)

        def chance(before, after):
            own = {b: n for (a, b), n in pairs.items() if a == before}
            n = own.get(after, 0)
            return (n - off(n) + sum(map(off, own.values())) * single(after)) / sum(own.values()) if own else single(after)

        got = {r.doc_id: r.perplexity for r in perplexity.perplexities(docs, model).collect()}
        for doc_id, text in ((1, "ab cd zz ab"), (2, "ef")):
            want = np.prod([chance(*p) for p in pairwise(["", *text.split(), ""])]) ** (-1 / (len(text) + 1))
            assert got[doc_id] == pytest.approx(want, rel=1e-5)


def test_shuffled_words_are_more_surprising(spark):
    # Invented sentences.
    text = "the cat sat on the mat and a dog lay by the door"
    model = perplexity.train(spark.createDataFrame([(text,)] * 5, "text string"))
    docs = spark.createDataFrame([(1, text, "en"), (2, " ".join(sorted(text.split())), "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.perplexity for r in perplexity.perplexities(docs, model).collect()}
    assert got[2] > 1.5 * got[1]


def test_each_language_gets_its_share_of_the_sample(spark):
    docs = spark.createDataFrame([(i, f"t{i}", "en" if i < 90 else None) for i in range(100)], "doc_id long, text string, lang string")
    ids = docs.where("doc_id % 2 = 0").select("doc_id")
    got = [int(r.text[1:]) for r in perplexity._texts_of(docs, ids).collect()]
    assert len(got) == len(set(got)) == 50 and sum(i >= 90 for i in got) == 5 and all(i % 2 == 0 for i in got)


def test_pairs_of_common_and_other_words_get_the_same_gains(spark, monkeypatch):
    # Invented words; each number of common words sends other pairs through the shuffle.
    texts = spark.createDataFrame([("ab ab ab cd ab cd ef gh",), ("ab cd ij ef",)], "text string")
    want = None
    for most in (perplexity.COMMON, 2, 0):
        monkeypatch.setattr(perplexity, "COMMON", most)
        model = perplexity.train(texts)
        got = dict(zip(model.frequent.tolist(), model.frequent_gains.tolist(), strict=True))
        want = want or got
        assert len(got) > 12 and got == pytest.approx(want)


def test_training_leaves_only_the_results_on_disk(spark, monkeypatch):
    # Invented sentences.
    docs = spark.createDataFrame([(i, "the cat sat on the mat", "en") for i in range(9)], "doc_id long, text string, lang string")
    root = tempfile.mkdtemp(prefix="quality-", dir="/tmp")
    monkeypatch.setattr(common, "new_run_dir", lambda spark, name: f"{root}/{name}-{uuid.uuid4().hex}")
    assert perplexity.score_quality(docs, docs.select("doc_id")).where("keep").count() == 9
    assert {name.split("-")[0] for name in os.listdir(root)} == {"trusted", "perplexity"}


def test_words_are_spelled_once(spark, monkeypatch, capsys):
    # Invented words.
    plans = {}

    @contextmanager
    def explained(session):
        with common.short_lived_tables(session) as store:
            def explain_and_store(df, name):
                capsys.readouterr()
                df.explain()
                plans[name] = capsys.readouterr().out
                return store(df, name)
            yield explain_and_store

    monkeypatch.setattr(perplexity, "short_lived_tables", explained)
    perplexity.train(spark.createDataFrame([("ab cd ab",)], "text string"))
    assert len(re.findall("ArrowEvalPython|MapInPandas", plans["vocabulary"])) == 1


def test_a_table_of_frequent_entries_is_searched_in_place():
    table = np.arange(0, 1 << 21, 2)
    tracemalloc.start()
    found, at = perplexity.among(table, np.array([-1, 0, 3, 8, 1 << 21]))
    assert tracemalloc.get_traced_memory()[1] < table.nbytes / 10
    tracemalloc.stop()
    assert found.tolist() == [False, True, False, True, False] and at.tolist() == [0, 4]
    assert not perplexity.among(table[:0], table[:3])[0].any()


def test_documents_are_scored_in_turns(spark, monkeypatch):
    # Invented sentences.
    docs = spark.createDataFrame([(i, "the cat sat on the mat", "en") for i in range(40)], "doc_id long, text string, lang string")
    model, root, held = perplexity.train(docs.select("text")), tempfile.mkdtemp(prefix="quality-", dir="/tmp"), []
    monkeypatch.setattr(common, "new_run_dir", lambda spark, name: f"{root}/{name}-{uuid.uuid4().hex}")

    def store(df, name):
        found = [f"{root}/{folder}" for folder in os.listdir(root) if folder.startswith("spelled-")]
        held.append(sum(spark.read.parquet(folder).count() for folder in found))
        return common.materialize(df, name)

    assert perplexity.perplexities(docs, model, store).count() == 40
    assert len(held) == perplexity.TURNS and sum(held) == 40 and max(held) < 40


def test_looking_up_does_not_shuffle_the_gains(spark, capsys):
    # Invented words.
    gains = perplexity.train(spark.createDataFrame([("ab cd ab",)], "text string")).gains
    capsys.readouterr()
    spark.range(9).withColumnRenamed("id", "hash").join(gains.hint("merge"), "hash").explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
