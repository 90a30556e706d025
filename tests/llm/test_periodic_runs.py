"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import hashlib
import random

import pytest

from advisorlake.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch of each period that no smaller period explains."""
    n, found = len(words), []
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            start = i
            while i + p < n and words[i] == words[i + p]:
                i += 1
            length = i - start + p
            if length >= max(12, 2 * p) and not any(
                    all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, p)):
                found.append((start, length, p))
            i += 1
    return sorted(found)


@pytest.mark.parametrize("kinds", [1, 2, 3, 30, 5000])
def test_runs_equal_a_search_over_all_periods(kinds):
    rng = random.Random(kinds)
    for _ in range(300):
        words = [b"%d" % rng.randrange(kinds) for _ in range(rng.randrange(80))]
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = [b"x%d" % rng.randrange(kinds) for _ in range(rng.randrange(1, 9))] * rng.randrange(1, 9)
        assert periodic_runs.runs_of(words) == plain_runs(words)


def test_long_texts():
    assert periodic_runs.runs_of([b"a"] * 50_000) == [(0, 50_000, 1)]
    part = [b"%d" % i for i in range(9_000)]
    assert periodic_runs.runs_of([b"x"] + part * 3 + part[:7]) == [(1, 27_007, 9_000)]


def test_documents_and_odd_rows(spark):
    rows = [(1, "a b c " * 5 + "end", "x"), (2, None, None), (3, "", "x"), (4, " \t\n", "x"), (None, "w " * 12, "x"),
            (1, "a b c " * 5 + "end", "x"), (5, "w " * 11, "x"), (6, "one\ttwo  three", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(periodic_runs.collapse_runs(docs).collect(), key=lambda r: r.doc_id or 0)
    assert [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in got] == [
        (None, 12, [(0, 12, 1)], "w"), (1, 16, [(0, 15, 3)], "a b c end"), (1, 16, [(0, 15, 3)], "a b c end"),
        (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (5, 11, [], " ".join("w" * 11)), (6, 3, [], "one two three")]
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(digests[2]) == (2, 0, None, None, None, None, empty, empty)
    assert tuple(digests[1])[1:7] == (1, 0, 15, 3, 5000, hashlib.sha256(b"0,15,3\n").hexdigest())
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


def test_session_setting_is_left_alone(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    periodic_runs.run_digests(docs).count()
    assert spark.conf.get(setting) == before
