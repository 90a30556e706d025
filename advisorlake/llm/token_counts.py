"""Token totals by source, language and tokenizer version, kept current from deltas.

Every batch of changed documents becomes signed rows: the new count for an
inserted document, the recorded count taken back for a deleted one, and both for
a revised one. Their sums are additive, so totals never need a recount.

Layout below the rollup's folder:

* ``changes/batch=N``  signed counts per document
* ``totals/batch=N``   the batch's signed sums per source, language and version
* ``commits``          one row per finished batch, written last

Readers see committed batches only. A batch that stopped halfway is overwritten
when it is sent again; one that is already committed changes nothing.

Defined results for odd input: a NULL text has 0 tokens; NULL source or
language is a group of its own; rows that share an identifier within a batch
count each, and a later revision or deletion replaces them all; documents with
a NULL identifier can only be added; deleting an unknown document changes
nothing; empty batches are committed. Other columns are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorlake.llm.common import materialize, read_stored
from advisorlake.session import new_run_dir

TOKENIZER = "byte_bpe_50k"
# How the rank files split text into pieces before merging bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

GROUP = ["source", "lang", "tokenizer"]
CHANGES = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long, batch long"
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long, batch long"


@cache
def _encoding(name: str, ranks: bytes):
    """One encoder per worker process."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_counter(spark: SparkSession, tokenizer: str = TOKENIZER, folder: str | None = None):
    """A column function that counts tokens of a text.

    The vocabulary file (under a megabyte, whatever the data) is read where the
    job starts and sent to the workers.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{tokenizer}.tiktoken"), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(tokenizer, ranks.value)
        for texts in batches:
            yield pd.Series([len(encoding.encode_ordinary(text)) if text else 0 for text in texts], dtype="int64")

    return count


class TokenRollup:
    """Token totals in a folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @classmethod
    def create(cls, spark: SparkSession, folder: str) -> TokenRollup:
        """Start an empty rollup in a new folder."""
        spark.createDataFrame([], "batch long").write.parquet(f"{folder}/commits")
        return cls(spark, folder)

    def _committed(self, name: str, schema: str) -> DataFrame:
        batches = sorted({row.batch for row in self.spark.read.schema("batch long").parquet(f"{self.folder}/commits").collect()})
        if not batches:
            return self.spark.createDataFrame([], schema)
        # The list holds one number per batch and selects folders; no file of others is opened.
        return (self.spark.read.schema(schema).option("basePath", f"{self.folder}/{name}")
                .parquet(*[f"{self.folder}/{name}/batch={batch}" for batch in batches]))

    def commit(self, batch: int, counted: DataFrame, deleted: DataFrame | None = None) -> bool:
        """Apply one batch; False if it was applied before.

        ``counted`` holds the documents that are new or revised, with
        ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``tokens``;
        ``deleted`` the ``doc_id`` and ``tokenizer`` of those that are gone.
        """
        commits = self.spark.read.schema("batch long").parquet(f"{self.folder}/commits")
        if commits.where(F.col("batch") == batch).take(1):
            return False
        changes = counted.select("doc_id", *GROUP, F.lit(1).cast("long").alias("documents"), F.col("tokens").cast("long"))
        if commits.take(1):
            touched = counted.select("doc_id", "tokenizer")
            if deleted is not None:
                touched = touched.unionByName(deleted.select("doc_id", "tokenizer"))
            removed = (self._committed("changes", CHANGES)
                       .join(touched.distinct(), ["doc_id", "tokenizer"], "left_semi")
                       .groupBy("doc_id", *GROUP)
                       .agg((-F.sum("documents")).alias("documents"), (-F.sum("tokens")).alias("tokens"))
                       .where("documents < 0"))
            changes = changes.unionByName(removed)
        changes.write.mode("overwrite").parquet(f"{self.folder}/changes/batch={batch}")
        (self.spark.read.schema(changes.schema).parquet(f"{self.folder}/changes/batch={batch}")
         .groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
         .write.mode("overwrite").parquet(f"{self.folder}/totals/batch={batch}"))
        self.spark.createDataFrame([(batch,)], "batch long").coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer version."""
        return (self._committed("totals", TOTALS).groupBy(*GROUP)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents > 0"))


def run_token_totals(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Load all stored documents into a new rollup, batch by batch, and return its totals.

    The named documents of the first batch arrive once more as a revision, which
    takes back what was counted for them before.
    """
    rollup = TokenRollup.create(spark, new_run_dir(spark, "token-rollup"))
    count = token_counter(spark)
    counted = materialize(read_stored(spark, folder, "documents").select(
        "doc_id", "source", "lang", F.lit(TOKENIZER).alias("tokenizer"), count("text").alias("tokens")), "token-counts")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    for batch in range(batches):
        rollup.commit(batch + 1, counted.where(part == batch))
    rollup.commit(batches + 1, counted.where((part == 0) & F.col("doc_id").isNotNull()))
    return rollup.totals()
