"""Token rollup: deltas against a recount, repeated and stopped batches, odd rows."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from advisorlake.llm import token_counts
from advisorlake.llm.token_counts import TokenRollup
from tests.conftest import data_dir

COLUMNS = "doc_id long, source string, lang string, tokenizer string, tokens long, batch string"


def rows(spark, *found):
    return spark.createDataFrame([(i, s, "en", "v1", n, "x") for i, s, n in found], COLUMNS)


def totals(rollup):
    return {(r.source, r.tokenizer): (r.documents, r.tokens) for r in rollup.totals().collect()}


def test_inserts_revisions_and_deletes(spark, tmp_path):
    rollup = TokenRollup.create(spark, f"{tmp_path}/{uuid.uuid4()}")
    assert totals(rollup) == {}
    first = rows(spark, (1, "a", 10), (2, "a", 20), (3, None, 5), (3, None, 5), (None, "a", 1))
    assert rollup.commit(1, first)
    assert totals(rollup) == {("a", "v1"): (3, 31), (None, "v1"): (2, 10)}
    gone = spark.createDataFrame([(3, "v1"), (99, "v1"), (1, "v0")], "doc_id long, tokenizer string")
    change = rows(spark, (2, "b", 7), (4, "a", 100))
    assert rollup.commit(2, change, gone)
    after = {("a", "v1"): (3, 111), ("b", "v1"): (1, 7)}
    assert totals(rollup) == after
    assert not rollup.commit(2, change, gone) and not rollup.commit(1, first)
    assert totals(rollup) == after
    other = change.withColumn("tokenizer", F.lit("v2"))
    assert rollup.commit(3, other) and totals(rollup) == after | {("a", "v2"): (1, 100), ("b", "v2"): (1, 7)}
    assert rollup.commit(4, change.limit(0)) and len(totals(rollup)) == 4


def test_batch_stopped_before_its_commit_is_applied_once(spark, tmp_path):
    rollup = TokenRollup.create(spark, f"{tmp_path}/{uuid.uuid4()}")
    rollup.commit(1, rows(spark, (1, "a", 10)))
    # What a stopped run leaves: changes and totals of batch 2 without its commit row.
    rows(spark, (7, "zz", 1)).drop("batch").write.parquet(f"{rollup.folder}/changes/batch=2")
    rows(spark, (7, "zz", 1)).drop("batch").write.parquet(f"{rollup.folder}/totals/batch=2")
    assert totals(rollup) == {("a", "v1"): (1, 10)}
    rollup.commit(2, rows(spark, (1, "a", 4)))
    assert totals(rollup) == {("a", "v1"): (1, 4)}


def test_stored_documents_match_the_encoder(spark):
    import base64
    import os

    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("plain", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect():
        n, t = want.get((r.source, r.lang), (0, 0))
        want[r.source, r.lang] = n + 1, t + len(encoding.encode_ordinary(r.text or ""))
    got = token_counts.run_token_totals(spark, data_dir("odd")).collect()
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in got} == want


def test_stored_documents_are_revised_without_a_change_of_totals(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_counts, "new_run_dir", lambda spark, name: str(tmp_path / name))
    totals = token_counts.run_token_totals(spark, data_dir("sf0.01")).groupBy().sum("documents").first()[0]
    assert totals == spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").count()
    assert spark.read.parquet(str(tmp_path / "token-rollup" / "changes")).where("documents < 0").count() > 0
