"""Source mixing: targets against a plain reading, copies near targets, odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from advisorlake.llm import mixing
from advisorlake.llm.common import word_count
from tests.conftest import data_dir


def plain_targets(sizes: dict, weights=(5, 2, 1), cap=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    stopped, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in names if s not in stopped]
        left = total - sum(stopped.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > cap * sizes[s]]
        if not over:
            return stopped | share
        stopped |= {s: cap * sizes[s] for s in over}


def test_word_count_splits_on_ascii_white_space(spark):
    texts = [None, "", " ", "a", " a\tb\x0bc ", "a b c\n", "x\x1cy z"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(word_count(df.text)).collect()]
    assert got == [len((t or "").encode().split()) for t in texts]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sources_come_near_their_targets(spark, folder):
    rows = mixing.run_source_mix(spark, data_dir(folder)).collect()
    documents = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    assert len(rows) == documents.count()
    sizes, taken, target = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    want = plain_targets(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(want[s], rel=1e-9, abs=1e-6)
        assert taken[s] == pytest.approx(want[s], rel=0.03, abs=60)


def fitted(cells: dict, targets: list[dict], rounds=3000) -> dict:
    """Rates by proportional fitting: scale each column's values to their targets in turn."""
    rate = dict.fromkeys(cells, 1.0)
    for _ in range(rounds):
        for place, wanted in enumerate(targets):
            for value, target in wanted.items():
                of_value = [c for c in cells if c[place] == value]
                now = sum(rate[c] * cells[c] for c in of_value)
                rate |= {c: rate[c] * target / now for c in of_value}
    return rate


def test_overlapping_targets_match_proportional_fitting(spark):
    cells = {("web", "en"): 900, ("web", "de"): 100, ("books", "en"): 50, ("books", "de"): 300, (None, "en"): 80, (None, "fr"): 40}
    sources, langs = {"web": 700.0, "books": 500.0, None: 200.0}, {"en": 800.0, "de": 500.0}
    table = spark.createDataFrame([((s, lang), words) for (s, lang), words in cells.items()],
                                  "cell struct<source:string,lang:string>, words long")
    targets = {"source": spark.createDataFrame(list(sources.items()), "source string, target double"),
               "lang": spark.createDataFrame([*langs.items(), ("xx", 9.0)], "lang string, target double")}
    got = {tuple(r.cell): r.rate for r in mixing.balanced_rates(table, targets).collect()}
    assert got == pytest.approx(fitted(cells, [sources, langs]), rel=1e-4)


def test_documents_meet_targets_by_source_and_language(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    sizes = docs.select("source", "lang", word_count(docs.text).alias("target"))
    # The totals of a mix that takes every other source one and a half times can be met.
    wanted = sizes.withColumn("target", sizes.target * F.when(F.crc32("source") % 2 == 0, 1.5).otherwise(0.75))
    targets = {name: wanted.groupBy(name).agg(F.sum("target").alias("target")) for name in ("source", "lang")}
    mixed = mixing.mix_to_targets(docs, targets).cache()
    for name, table in targets.items():
        rated = {r[0]: r[1] for r in mixed.groupBy(f"cell.{name}").agg(F.sum(mixed.rate * mixed["size"])).collect()}
        assert rated == pytest.approx({r[name]: r.target for r in table.collect()}, rel=1e-4)
    # Whole copies stay within one document of each cell's rate.
    for r in mixed.groupBy("cell").agg(F.sum("taken").alias("taken"), F.sum(mixed.rate * mixed["size"]).alias("rated"),
                                       F.max("size").alias("longest")).collect():
        assert abs(r.taken - r.rated) <= r.longest + 1


def test_contradicting_targets_still_give_rates(spark):
    table = spark.createDataFrame([(("a", "x"), 100), (("b", "x"), 100)], "cell struct<source:string,lang:string>, words long")
    targets = {"source": spark.createDataFrame([("a", 100.0), ("b", 50.0)], "source string, target double"),
               "lang": spark.createDataFrame([("x", 300.0)], "lang string, target double")}
    rates = {r.cell.source: r.rate for r in mixing.balanced_rates(table, targets).collect()}
    assert 1.0 <= rates["a"] <= 2.0 and 0.5 <= rates["b"] <= 2.0


def test_reruns_and_partitioning_agree(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    first = sorted(map(tuple, mixing.mix_documents(docs).select("doc_id", "taken").collect()))
    again = sorted(map(tuple, mixing.mix_documents(docs.repartition(7)).select("doc_id", "taken").collect()))
    assert first == again


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, size string, target int"
    assert mixing.mix_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None, "a", "x", 1), (1, None, "a", "x", 1), (None, "one two", None, None, None), (2, "", "b", "", 0)]
    got = mixing.mix_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r["size"]) for r in got) == [(0, 2), (1, 0), (1, 0), (2, 0)]
