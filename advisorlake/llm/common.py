"""Small helpers shared by the training-data jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorlake.session import new_run_dir

# Words are runs of anything but ASCII white space; bytes.split() in Python agrees.
WHITE_SPACE = "[ \\t-\\r]+"


def read_stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _write_and_read(df: DataFrame, path: str, key: str | None) -> DataFrame:
    spark = df.sparkSession
    if key is None:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    buckets, table = int(spark.conf.get("spark.sql.shuffle.partitions")), f"stored_{uuid.uuid4().hex}"
    # In two halves, so that the shuffle files of only one are there at a time.
    for half in range(2):
        rows = df.where(F.pmod(F.xxhash64(key), F.lit(2)) == half)
        rows.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).saveAsTable(table, format="parquet", mode="append")
    stored = spark.table(table)
    # Only the catalog entry goes; the files stay, and what was read keeps their buckets.
    spark.sql(f"DROP TABLE {table}")
    return stored


def materialize(df: DataFrame, name: str, key: str | None = None) -> DataFrame:
    """Write a result to shared storage once and read it back.

    Later steps then share one computation, and a lost executor costs a
    re-read of files instead of a recomputation. With a ``key``, rows are stored
    in buckets by that column, and joins on it do not shuffle them again.
    """
    return _write_and_read(df, f"{new_run_dir(df.sparkSession, name)}/data", key)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """A :func:`materialize` whose tables are removed when the block ends.

    For large intermediate results: nothing may read them after the block. Inside
    it, each query also removes its shuffle files as soon as it has finished.
    """
    folders = []

    def store(df: DataFrame, name: str, key: str | None = None) -> DataFrame:
        folders.append(new_run_dir(spark, name))
        return _write_and_read(df, folders[-1], key)

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield store
    finally:
        spark.conf.set(setting, before)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for NULL."""
    parts = F.split(text, WHITE_SPACE)
    blanks = (F.when(F.element_at(parts, 1) == "", 1).otherwise(0)
              + F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0))
    return F.coalesce(F.size(parts) - blanks, F.lit(0)).cast("long")


def with_text_key(docs: DataFrame) -> DataFrame:
    """Add ``key`` and ``key2``: 96 bits of hash over identifier and text.

    They find a document again after its rows were taken apart, also where the
    identifier is NULL or repeated; equal rows share them and any result.
    """
    return docs.withColumns({"_text_key": F.xxhash64("doc_id", "text"), "_text_key2": F.hash("text", "doc_id")})


def packed(docs: DataFrame) -> DataFrame:
    """Each row as one struct ``document`` beside its text keys, so that no name in the input can clash.

    ``select("document.*")`` gives the row back, whatever its columns are called.
    """
    return docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("_text_key"),
                       F.hash("text", "doc_id").alias("_text_key2"))


def bound_text_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand documents to Python workers in smaller batches, unless the session has its own setting.

    Spark's default of 10,000 rows suits short rows; whole documents need less.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, rows)


@contextmanager
def small_text_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand at most so many documents at a time to Python workers, for jobs that run inside the block.

    Spark's default of 10,000 rows suits short rows; whole documents need less.
    A smaller number that the session has set itself stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    if not 0 < int(before) <= rows:
        spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def small_side(df: DataFrame, lists: str | None = None, most: int = 1_000_000) -> DataFrame:
    """Mark a materialized join side of narrow columns for broadcast if its size allows it.

    The size is its row count, or the number of elements in the array column
    ``lists``; at the limit it is a few tens of megabytes. Beyond that it joins
    by shuffle, so nothing that grows is broadcast, however well its files compress.
    """
    size = df.agg(F.coalesce(F.sum(F.size(lists)) if lists else F.count("*"), F.lit(0))).first()[0]
    return F.broadcast(df) if size <= most else df.hint("merge")
