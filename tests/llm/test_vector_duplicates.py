"""Near-duplicate vectors against all pairs, with blocks small enough to be skipped."""

from __future__ import annotations

import math

import numpy as np
import pytest

from advisorlake.llm import vector_duplicates as vd
from tests.conftest import data_dir


def brute_force(rows, threshold=0.93):
    """Number of links, component and mark of every row from the full matrix of cosines."""
    used = [i for i, (vec_id, v, label) in enumerate(rows) if None not in (vec_id, v, label)
            and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links = {i: [] for i in range(len(rows))}
    for group in {(rows[i][2], len(rows[i][1])) for i in used}:
        own = [i for i in used if (rows[i][2], len(rows[i][1])) == group]
        matrix = np.array([rows[i][1] for i in own], float)
        matrix /= np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
        for x, y in zip(*np.nonzero(matrix @ matrix.T >= threshold)):
            if x != y:
                links[own[x]].append(own[y])
    out = []
    for i, (vec_id, _, _) in enumerate(rows):
        seen, new = {i}, [i]
        while new:
            new = [k for j in new for k in links[j] if k not in seen and not seen.add(k)]
        first = min((rows[j][0] for j in seen), default=None) if vec_id is not None else None
        out.append((vec_id, len(links[i]), first, vec_id == first))
    return sorted(out, key=str)


@pytest.mark.parametrize("threshold", [0.93, 0.4])
def test_stored_embeddings(spark, threshold, monkeypatch):
    monkeypatch.setattr(vd, "BLOCK_VALUES", 64 * 16)
    vectors = spark.read.parquet(f"{data_dir('odd')}/embeddings.parquet")
    want = brute_force([tuple(r) for r in vectors.select("vec_id", "embedding", "label").collect()], threshold)
    assert sorted(map(tuple, vd.vector_duplicates(vectors, threshold).collect()), key=str) == want
    assert threshold > 0.9 or any(links for _, links, _, _ in want)


def test_chains_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vd, "BLOCK_VALUES", 12)
    # Points on a circle: neighbours are linked, ends of the arc are not.
    rows = [(i, [math.cos(i / 10), math.sin(i / 10), 0.0], i // 30) for i in range(60)]
    rows += [(100 + i, [0.0, 0.0, 3.0], 0) for i in range(40)] + [(200, [0.0, 0.0, 1e-30], 0), (201, [0.0, 0.0, 5.0], 1)]
    rows += [(300, None, 0), (301, [], 0), (302, [0.0] * 3, 0), (303, [1.0, None, 0.0], 0), (304, [float("nan")] * 3, 0),
             (305, [1.0, 0.0, 0.0], None), (306, [1.0, 0.0], 0), (None, [1.0, 0.0, 0.0], 0), (7, rows[7][1], 0)]
    schema = "vec_id long, embedding array<double>, label int, node int"
    df = spark.createDataFrame([(*row, 1) for row in rows], schema)
    assert sorted(map(tuple, vd.vector_duplicates(df).collect()), key=str) == brute_force(rows)
    for few in (0, 1, 2):
        few_rows = sorted(map(tuple, vd.vector_duplicates(df.where("vec_id < 2").limit(few)).collect()))
        assert few_rows == [(i, few - 1, 0, i == 0) for i in range(few)]


def test_distant_blocks_are_skipped(spark):
    boxes = spark.createDataFrame([(0, 3, i, i / 4, i / 4 + 0.2) for i in range(50)], "label int, dims int, block long, low0 double, high0 double")
    got = sorted((r.a, r.b) for r in vd.near_blocks(boxes, 1, 0.3).collect())
    assert got == [(a, b) for a in range(50) for b in range(a, 50) if b - a <= 2 and b / 4 - a / 4 - 0.2 <= 0.3]
