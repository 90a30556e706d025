"""The pipeline's stages one by one: what they drop, change and leave alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from advisorlake.llm.common import materialize
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    columns, sizes, texts = docs.columns, [docs.count()], {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir(folder)), f"test-{name}")
        sizes.append(docs.count())
        if name != "source_mix":
            assert docs.columns == columns
            texts[name] = {r.doc_id: r.text for r in docs.collect()}
    assert sizes[1] > 0.95 * sizes[0] and sizes[1] > sizes[2] > 0.6 * sizes[1]
    assert sizes[2] > sizes[3] > 0.9 * sizes[2] and sizes[3] == sizes[4] == sizes[5]
    before, after = texts["decontamination"], texts["secret_scan"]
    changed = [i for i in before if before[i] != after[i]]
    assert changed and all("[SECRET]" in after[i] for i in changed)


def test_stages_leave_other_columns_alone(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").limit(60)
    for name in ("_text_key", "_text_key2", "_spans", "document", "meta.url"):
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")))
    docs = materialize(docs, "odd-names")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir("sf0.001"))
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows and all(r[c] == f"{c} {r.doc_id}" for r in rows for c in docs.columns[-5:]), name
