"""SimHash groups against a brute-force reading, and links at the edge of the radius."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from advisorlake.llm import simhash
from advisorlake.llm.common import materialize
from advisorlake.llm.components import connected_components
from tests.conftest import data_dir


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over links of at most four bits, by comparing all pairs."""
    parent = {i: i for i in prints}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return {i: top(i) for i in ids}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents_match_brute_force(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").collect()
    prints = {d.doc_id: plain_fingerprint(d.text) for d in docs}
    groups = plain_components(prints)
    got = simhash.run_near_duplicates(spark, data_dir(folder)).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in prints}


@pytest.mark.parametrize("bits", [0, 1, 3, 4, 7])
def test_no_pair_within_the_radius_is_lost(spark, bits):
    rng = random.Random(bits)
    values = {rng.getrandbits(64) - (1 << 63) for _ in range(40)}
    for v in list(values):
        for n in range(bits + 2):
            mask = sum(1 << b for b in rng.sample(range(64), n))
            values.add(((v & (1 << 64) - 1) ^ mask) - (1 << 64 if ((v & (1 << 64) - 1) ^ mask) >> 63 else 0))
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}
    df = spark.createDataFrame([(v,) for v in values], "print long")
    assert {tuple(r) for r in simhash.similar_fingerprints(df, bits).distinct().collect()} == want


def test_exploded_sides_are_not_broadcast(spark, capsys):
    prints = materialize(spark.range(1000).select(F.xxhash64("id").alias("print")), "prints")
    simhash.similar_fingerprints(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, 400), (500, 500), (600, 600)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(101)} | {400: 400, 500: 400}


def test_odd_rows(spark):
    schema = "doc_id long, text string, print int, key string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(5, None, 1, "a"), (4, " \t", 1, "a"), (9, "One two", 1, "a"), (9, "One two", 1, "a"), (3, "one  TWO", 1, None)]
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(rows, schema)).collect())
    assert got == [(3, 3), (4, 4), (5, 4), (9, 3), (9, 3)]
    docs = spark.createDataFrame(rows + [(None, "something else entirely", 1, "a"), (None, "and once more", 2, "b")], schema)
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 3, 4]
