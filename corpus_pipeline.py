"""From raw documents to a training mix, stage by stage.

Every stage takes all documents that the stage before kept and returns a
DataFrame, which is written and read again before the next one starts. A stage
can therefore be repeated alone after a failure. All stages but the last return
documents with their columns; the last says how often the mix takes each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from advisorlake.llm import decontamination, language, mixing, secret_scan, simhash
from advisorlake.llm.common import bound_text_batches, materialize, read_stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the languages of the labelled ones."""
    bound_text_batches(spark)
    return language.in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    bound_text_batches(spark)
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.without_leaks(docs, read_stored(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    bound_text_batches(spark)
    return secret_scan.redact_secrets(docs, secret_scan.train(secret_scan.invented_findings(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Copies of each document that bring the sources to their target weights."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents of a table folder."""
    docs = read_stored(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
