"""Language labels: held-out accuracy, code-switched text, forward-backward against enumeration, odd rows."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from advisorlake.llm import language
from tests.conftest import data_dir


def test_held_out_documents_get_their_language(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    rows = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == docs.count()
    fresh = [r for r in rows if r.held_out and r.lang and r.lang_pred != "und"]
    right = sum(r.lang == r.lang_pred for r in fresh) / len(fresh)
    assert len(fresh) > 2000 and right > 0.97, right
    assert all(0 <= r.score <= 1 for r in rows)


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(1)
    field = language.LanguageField(["a", "b", "c"], None, rng.normal(size=(3, 3)), None)
    scores = rng.normal(size=(9, 3))
    owner = np.array([0] * 4 + [1] + [3] * 4)
    got, _ = field.word_probabilities(scores, owner)
    for part in ([0, 1, 2, 3], [4], [5, 6, 7, 8]):
        want = np.zeros((len(part), 3))
        for path in product(range(3), repeat=len(part)):
            weight = np.exp(sum(scores[i, k] for i, k in zip(part, path)) + sum(field.transitions[a, b] for a, b in zip(path, path[1:])))
            want[range(len(part)), path] += weight
        assert got[part] == pytest.approx(want / want.sum(axis=1, keepdims=True))


def test_switches_and_odd_rows(spark):
    # Invented sentences in two toy languages.
    one, two = "the cat and the dog sat on that mat with this hat", "der hund und die katze auf einer matte mit dem hut"
    rows = [(i, (one, two)[i % 2], ("en", "de")[i % 2], 1, "x") for i in range(200)]
    rows += [(1000, None, "en", 1, "x"), (1001, "12 !?", "en", 1, "x"), (1002, "", None, 1, "x"), (1003, f"{one} {two} {two} {two}", None, 1, "x"),
             (1004, one * 5000, None, 1, "x"), (None, two, None, 1, "x"), (1005, "\U0001f600 ß", None, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, held_out string")
    got = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert [got[i].lang_pred for i in (0, 1, 1003, 1004, None)] == ["en", "de", "de", "en", "de"]
    assert [(got[i].lang_pred, got[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert got[1003].other_words == pytest.approx(12 / 45, abs=0.07)
    assert language.identify_languages(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in language.identify_languages(docs.where("lang is null")).collect()} == {"und"}


def test_mixed_documents_are_known_and_other_languages_are_not(spark):
    stored = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("text IS NOT NULL").select("doc_id", "text", "lang")
    learned = [r for r in stored.orderBy("doc_id").collect() if r.lang and len(r.text.split()) > 60]
    part = {lang: " ".join(next(r.text for r in learned if r.lang == lang).split()[:60]) for lang in ("de", "en", "es", "fr")}
    # Invented mixtures of stored texts, and invented sentences in languages without a label.
    texts = [" ".join(part.values()), f"{part['de']} {part['fr']}", f"{part['en']} {part['es']} {part['fr']}", part["es"],
             "съешь ещё этих мягких французских булок да выпей чаю", "12 !?", None,
             "tämä on suomenkielinen lause jossa kerrotaan että koira juoksee metsässä ja kissa nukkuu"]
    added = spark.createDataFrame([(-i, t, None) for i, t in enumerate(texts, 1)], stored.schema)
    kept = {r.doc_id for r in language.in_known_language(stored.unionByName(added)).select("doc_id").collect()}
    assert {i for i in kept if i < 0} == {-1, -2, -3, -4}
    assert len([r for r in learned if r.doc_id in kept]) > 0.99 * len(learned)


def test_rare_languages_get_all_their_passages(spark):
    # Invented texts: one label in a thousand is rare.
    rows = [(i, f"word{i} and more", "rare" if i % 1000 == 0 else "common") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = [lang for _, lang in language.training_passages(docs, limit=20)]
    assert (labels.count("rare"), labels.count("common")) == (5, 20)
