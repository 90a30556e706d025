"""Secret findings on held-out examples, stored documents and odd rows.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import random
import re

import pytest

from advisorlake.llm import secret_scan
from tests.conftest import data_dir

HEX = "04dbebab91ab85687d33eeaaf9ac699e1188f962"


@pytest.fixture(scope="module")
def forest(spark):
    return secret_scan.train(secret_scan.invented_findings(spark))


def test_forest_separates_held_out_examples(spark, forest):
    from pyspark.ml.functions import array_to_vector

    fresh = secret_scan.invented_findings(spark, 1000, seed=99).withColumn("vector", array_to_vector("features"))
    rows = forest.transform(fresh).select("label", "prediction").collect()
    assert sum(r.label == r.prediction for r in rows) / len(rows) > 0.95


def test_all_tokens_of_stored_documents_are_found(spark, forest):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    want = {(d.doc_id, m.start(1)) for d in docs.collect()
            for m in re.finditer(r'(?i)token\W*=\W*"([0-9a-f]{40})', d.text or "")}
    got = {(r.doc_id, r.start) for r in secret_scan.find_secrets(docs, forest).collect()}
    assert want and got == want


def test_odd_rows_and_redaction(spark, forest):
    texts = [None, "", f'é token = "{HEX}", api_key={HEX[::-1]} end', f"commit {HEX} of the build", f'key: "{HEX}"',
             "password = your-example-token-here-12", "a" * 100_000 + "1", f'key: "{HEX}"']
    docs = spark.createDataFrame([(1, t, None, 3, "x") for t in texts], "doc_id long, text string, source string, start int, key string")
    got = secret_scan.redact_secrets(docs, forest)
    assert got.columns == docs.columns
    changed = {2: "é token = \"[SECRET]\", api_key=[SECRET] end", 4: 'key: "[SECRET]"', 7: 'key: "[SECRET]"'}
    assert sorted(r.text or "" for r in got.collect()) == sorted(changed.get(i, t) or "" for i, t in enumerate(texts))
    assert secret_scan.redact_secrets(docs.limit(0), forest).count() == 0


def test_long_short_and_mixed_values_are_found(spark, forest):
    rng = random.Random(5)
    long = base64.b64encode(rng.randbytes(1500)).decode()
    texts = [f'private_key = "{long}"', 'password = "Tr0ub4dor&3" and more', "db_password: x7#kQ!9z, then", 'secret="qWzRtLpXvBnMkJhG"',
             "password = get_password()", 'password: required', "the key: a list of names", "see token=${TOKEN} here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'' AS source")
    got = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, forest).collect()}
    changed = ['private_key = "[SECRET]"', 'password = "[SECRET]" and more', "db_password: [SECRET], then", 'secret="[SECRET]"']
    assert [got[i] for i in range(len(texts))] == changed + texts[4:]
