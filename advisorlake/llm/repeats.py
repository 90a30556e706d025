"""Remove passages that repeat an earlier document.

A window is ``WINDOW`` consecutive words. Every word covered by a window whose
words also occur in sequence in a document with a smaller identifier is
removed; windows are judged on the documents as they came.

Suffixes are compared without moving them. Each window has an anchor: the
smallest hash among its eight-word grams. Equal windows have equal anchors, and
neighbouring windows mostly share one, so a document becomes a short list of
runs of windows with their anchor and a digest of all words that the run covers.

* Runs with equal digests are repeats as a whole, however many copies there are;
  the aggregation keeps only the smallest document of each.
* Where one anchor has runs with different words, one run of each kind is
  opened: the digests of its single windows are the nodes at depth ``WINDOW`` of
  a suffix tree over these runs, and a node's smallest document decides.

Both levels pre-aggregate before they shuffle, so a passage in a third of all
documents is no larger a group than any other.

Defined results for odd input: NULL texts have no words; documents of fewer
words than a window stay whole; a NULL identifier is neither smaller nor larger
than others, so such a document stays whole; rows that share an identifier do
not repeat each other; an empty table gives an empty result. Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorlake.llm.common import materialize, read_stored, small_side, with_text_key

WINDOW = 50
GRAM = 8
# An odd base and its inverse modulo 2**64 make digests of any stretch of words from running sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

KEY = ["_text_key", "_text_key2"]
RUN = ["anchor", "digest"]


class WordDigests:
    """Digests of stretches of a text's words, from one pass over the words."""

    def __init__(self, text: str | None):
        words = (text or "").encode().split()
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self.inverse = np.full(len(words) + 1, INVERSE, np.uint64)
        self.inverse[0] = 1
        self.inverse = np.multiply.accumulate(self.inverse)
        powers = np.full(len(words), BASE, np.uint64)
        powers[:1] = 1
        self.sums = np.append(np.uint64(0), np.add.accumulate(self.hashes * np.multiply.accumulate(powers)))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Digests of the words from each start up to each end."""
        mixed = (self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64)
        mixed ^= mixed >> np.uint64(32)
        return mixed * np.uint64(BASE)


def window_runs(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, digest, first window and number of windows of each run."""
    digests = WordDigests(text)
    windows = len(digests.hashes) - WINDOW + 1
    if windows < 1:
        return (np.empty(0, np.int64),) * 4
    first = np.arange(len(digests.hashes) - GRAM + 1)
    smallest, width, grams = digests.of(first, first + GRAM), 1, WINDOW - GRAM + 1
    while width < grams:  # minima over 2, 4, 8... grams, up to all grams of a window
        step = min(width, grams - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    start = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
    end = np.append(start[1:], windows)
    return smallest[start].view(np.int64), digests.of(start, end + WINDOW - 1).view(np.int64), start, end - start


def _runs(text: Column) -> Column:
    @F.pandas_udf("struct<anchor:array<long>,digest:array<long>,start:array<long>,count:array<long>>")
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([window_runs(t) for t in texts], columns=["anchor", "digest", "start", "count"])

    return each(text)


def _open_windows(text: Column, start: Column, count: Column) -> Column:
    """Digests of all single windows of some runs, run by run."""
    @F.pandas_udf("array<array<long>>")
    def each(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for rows in batches:
            opened = []
            for t, starts, counts in zip(*rows, strict=True):
                digests = WordDigests(t)
                places = [np.arange(s, s + n) for s, n in zip(starts, counts, strict=True)]
                opened.append([digests.of(p, p + WINDOW).view(np.int64) for p in places])
            yield pd.Series(opened, dtype=object)

    return each(text, start, count)


def _cut(text: Column, start: Column, count: Column) -> Column:
    """What is left of a text without the words of some runs of windows."""
    @F.pandas_udf("struct<n_words:long,n_removed:long,kept:string>")
    def each(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for t, starts, counts in zip(*rows, strict=True):
                words = (t or "").encode().split()
                kept = words
                if starts is not None:
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, np.asarray(starts, np.int64), 1)
                    np.add.at(edge, np.asarray(starts, np.int64) + np.asarray(counts, np.int64) + WINDOW - 1, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return each(text, start, count)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``start`` and ``count`` of the windows that repeat an earlier document, with the document's keys."""
    keyed = with_text_key(docs.select("doc_id", "text").where(F.col("doc_id").isNotNull()))
    runs = materialize(
        keyed.select("doc_id", *KEY, _runs(F.col("text")).alias("runs"))
        .select("doc_id", *KEY, F.explode(F.arrays_zip("runs.anchor", "runs.digest", "runs.start", "runs.count")).alias("run"))
        .select("doc_id", *KEY, "run.*"), "window-runs")
    kinds = materialize(runs.groupBy(*RUN).agg(
        F.min(F.struct("doc_id", *KEY, "start", "count")).alias("first"), F.max("doc_id").alias("last_id")), "run-kinds")
    whole = kinds.where(F.col("last_id") > F.col("first.doc_id")).select(
        *RUN, F.col("first.doc_id").alias("first_id"), F.lit(0).cast("long").alias("offset"), F.col("first.count").alias("windows"))

    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    to_open = materialize(
        kinds.join(several, "anchor").select(*RUN, "first.*").groupBy(*KEY)
        .agg(F.collect_list(F.struct(*RUN, "doc_id", "start", "count")).alias("runs")), "runs-to-open")
    opened = (keyed.drop("doc_id").join(small_side(to_open, "runs"), KEY)
              .select("runs", _open_windows(F.col("text"), F.col("runs.start"), F.col("runs.count")).alias("nodes"))
              .select(F.explode(F.arrays_zip("runs", "nodes")).alias("run"))
              .select("run.runs.anchor", "run.runs.digest", "run.runs.doc_id", F.posexplode("run.nodes").alias("offset", "node")))
    opened = materialize(opened, "nodes")
    nodes = opened.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where(
        "last_id > first_id").drop("last_id")
    # A run that is the first of its kind may still hold windows of an earlier document.
    single = opened.join(nodes, "node").where(F.col("first_id") < F.col("doc_id")).select(
        *RUN, "first_id", F.col("offset").cast("long"), F.lit(1).cast("long").alias("windows"))
    return (runs.join(whole.unionByName(single), RUN).where(F.col("doc_id") > F.col("first_id"))
            .select(*KEY, (F.col("start") + F.col("offset")).alias("start"), F.col("windows").alias("count")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words joined by one space."""
    cuts = repeated_runs(docs).groupBy(*KEY).agg(F.collect_set(F.struct("start", "count")).alias("cuts"))
    return (with_text_key(docs.select("doc_id", "text")).join(cuts, KEY, "left")
            .select("doc_id", _cut(F.col("text"), F.col("cuts.start"), F.col("cuts.count")).alias("cut"))
            .select("doc_id", "cut.*"))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What all stored documents keep once repeated passages are removed."""
    kept = without_repeats(read_stored(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
