"""Nearest neighbours against a brute-force search, with ties and unusable vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from advisorlake.llm import neighbours
from tests.conftest import data_dir


def brute_force(rows, queries, k):
    usable = {i: np.array(v, float) for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = []
    for q in queries:
        if q in usable:
            a = usable[q]
            scored = sorted((-float((a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum()))), i)
                            for i, b in usable.items() if i != q and len(b) == len(a))
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_embeddings_match_brute_force(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet").select("vec_id", "embedding").collect()
    want = brute_force(rows, [r[0] for r in rows if r[0] % 50 == 0], 5)
    got = sorted(map(tuple, neighbours.run_nearest_embeddings(spark, data_dir(folder)).collect()))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], abs=1e-12)


def test_ties_few_candidates_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATE_TILE", 4)
    monkeypatch.setattr(neighbours, "QUERY_TILE", 2)
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(9)] + [
        (20, None), (21, []), (22, [0.0, 0.0, 0.0]), (23, [1.0, None, 2.0]), (24, [float("nan"), 1.0, 1.0]),
        (25, [float("inf"), 1.0, 1.0]), (30, [-1.0, 0.5, 1e30]), (31, [1.0, 0.0]), (32, [0.0, 5.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(df, df, k=5).collect()
    assert [tuple(r)[:3] for r in sorted(got) if r.query_id in (0, 8)] == [
        (0, r, r) for r in range(1, 6)] + [(8, r, r - 1) for r in range(1, 6)]
    assert [tuple(r) for r in got if r.query_id == 31] == [(31, 1, 32, 0.0)]
    assert {r.query_id for r in got} == {*range(9), 30, 31, 32}
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0), k=5).count() == 0


def test_repeated_queries_get_one_list(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(9)], "vec_id long, embedding array<double>")
    query = df.where("vec_id = 0")
    got = neighbours.nearest_neighbours(df, query.unionByName(query), k=5).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(i, i) for i in range(1, 6)]
