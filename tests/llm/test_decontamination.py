"""Benchmark search against a plain window-by-window reading, and odd rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from advisorlake.llm import decontamination
from tests.conftest import data_dir


def plain_leaks(docs, items):
    """(doc_id, item_id) pairs with a window of similarity 0.8 or more, comparing every window."""
    def grams(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return [tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))]

    wanted = {i: (grams(t), Counter(grams(t))) for i, t in items}
    where = {}
    for i, (order, _) in wanted.items():
        for g in order:
            where.setdefault(g, set()).add(i)
    found = set()
    for doc_id, text in docs:
        own = grams(text)
        for item in set().union(*[where.get(g, set()) for g in own]):
            order, counts = wanted[item]
            for s in range(max(1, len(own) - len(order) + 1)):
                window = own[s:s + len(order)]
                common = (Counter(window) & counts).total()
                if common / (len(window) + len(order) - common) >= 0.8:
                    found.add((doc_id, item))
                    break
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_tables_match_a_plain_search(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{data_dir(folder)}/benchmark.parquet").select("item_id", "text").collect()
    got = decontamination.run_benchmark_leaks(spark, data_dir(folder)).collect()
    want = plain_leaks(docs, items)
    assert want and {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)


def test_altered_items_and_odd_rows(spark):
    item = " ".join(f"w{i}" for i in range(60))
    twice = "a b c d e f " * 6
    schema = "doc_id long, text string, key string, gram int, length int"
    docs = [(1, f"x y {item} z"), (2, item.replace("w1 ", "new ")), (3, item.replace("w30", "new").replace("w10", "new")),
            (4, item.upper().replace(" ", ",\n ")), (5, None), (6, ""), (None, item), (7, "w1 w2 w3"), (8, item), (8, item),
            (9, twice), (10, "a b c d e f " * 3), (11, " ".join(f"w{i}" for i in range(30)))]
    docs = spark.createDataFrame([(*d, "k", 1, 1) for d in docs], schema)
    items = spark.createDataFrame([(1, item), (2, "w1 w2"), (3, None), (4, twice)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.word_start, round(r.similarity, 3))
           for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert got == {(1, 1): (2, 1.0), (2, 1): (0, 0.931), (4, 1): (0, 1.0), (None, 1): (0, 1.0), (8, 1): (0, 1.0),
                   (9, 4): (0, 1.0)}
    kept = decontamination.without_leaks(docs, items)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 5, 6, 7, 10, 11] and kept.columns == docs.columns
    assert {r.key for r in kept.collect()} == {"k"}
    assert decontamination.benchmark_leaks(docs.limit(0), items).count() == 0
    assert decontamination.without_leaks(docs, items.limit(0)).count() == 13


def test_documents_shorter_than_an_item(spark):
    words = [f"w{i}" for i in range(25)]
    docs = [(1, " ".join(words[:23])), (2, " ".join(words[2:])), (3, " ".join(words[:20])), (4, " ".join(words[:21])), (5, "w1 w2")]
    items = [(7, " ".join(words))]
    want = {(1, 7), (2, 7), (4, 7)}
    assert plain_leaks(docs, items) == want
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert {r.doc_id: (r.word_start, r.words, round(r.similarity, 3)) for r in got}[1] == (0, 23, 0.905)
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {3, 5}


def test_short_items_are_found_as_whole_documents(spark):
    items = spark.createDataFrame([(i, " ".join("capital of france paris".split()[:i])) for i in range(5)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Capital of France: Paris!"), (2, "the capital of france paris"), (3, "CAPITAL"), (4, "")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.word_start, r.words) for r in decontamination.benchmark_leaks(docs, items).collect())
    assert got == [(1, 4, 0, 4), (3, 1, 0, 1)]
