"""Exact nearest neighbours by cosine as a block matrix join.

Queries and candidates are dealt into tiles and every query tile meets every
candidate tile once. Inside a pair of tiles, int8 copies of the unit vectors
give all cosines in one matrix product. The length of what quantisation took
from each vector bounds the error of each product, so a candidate whose upper
bound lies below the k-th best lower bound cannot be among the k nearest. The
others are computed again in double precision on the original vectors, and
heaps merge the lists that a query gets from its tiles.

The work is queries times candidates by definition; memory is bounded by the
tile sizes, and equal vectors spread over tiles like any others.

Defined results for odd input: vectors that are NULL, empty or all zero, or
hold a NULL or non-finite component, take no part; vectors of different length
never meet; a query with fewer than k candidates gets them all; ties go to the
smaller identifier; repeated candidate rows count each, repeated queries once
(with the smallest of their vectors); an empty table gives no
rows. Other columns are ignored.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorlake.llm.common import read_stored

QUERY_TILE = 1024
CANDIDATE_TILE = 8192
# int8 products of so many components stay exact in a float32 matrix product.
EXACT_DIMS = 1024
# Elements of one block of products, and of the survivors computed again at a time.
BLOCK = 1 << 21

RESULT = "query_id long, rank int, vec_id long, score double"
PARTIAL = "query_id long, scores array<double>, vec_ids array<long>"


def usable_vector(vector: Column) -> Column:
    """True for a vector of finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes (as float32) of the unit vectors, their scales and their error lengths."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    unit = vectors / largest
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    return codes.astype(np.float32), scale[:, 0], np.sqrt(((unit - codes * scale) ** 2).sum(axis=1))


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise cosine in double precision; equal rows give equal results wherever they stand."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def tile_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int):
    """Yield ``(query_id, scores, ids)`` of the k nearest candidates in one tile, nearest first."""
    codes, scale, error = _quantise(candidates)
    step = max(1, BLOCK // len(ids))
    for start in range(0, len(query_ids), step):
        own_ids, own = query_ids[start:start + step], queries[start:start + step]
        own_codes, own_scale, own_error = _quantise(own)
        product = np.zeros((len(own), len(ids)))
        for d in range(0, own.shape[1], EXACT_DIMS):
            product += own_codes[:, d:d + EXACT_DIMS] @ codes[:, d:d + EXACT_DIMS].T
        product *= own_scale[:, None] * scale
        # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'| with |y| = 1 and |x'| <= 1 + |x - x'|
        slack = own_error[:, None] + (1 + own_error[:, None]) * error + 1e-6
        own_row = own_ids[:, None] == ids
        lower = np.where(own_row, -np.inf, product - slack)
        floor = np.partition(lower, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
        rows, found = np.nonzero((product + slack >= floor[:, None]) & ~own_row)
        size = max(1, BLOCK // own.shape[1])
        score = np.concatenate([np.empty(0)] + [
            _cosine(own[rows[i:i + size]], candidates[found[i:i + size]]) for i in range(0, len(rows), size)])
        order = np.lexsort((ids[found], -score, rows))
        rows, found, score = rows[order], found[order], score[order]
        for i, (first, last) in enumerate(zip(np.searchsorted(rows, range(len(own))),
                                              np.searchsorted(rows, range(len(own)), side="right"), strict=True)):
            last = min(last, first + k)
            if last > first:
                yield own_ids[i], score[first:last], ids[found[first:last]]


def nearest_neighbours(candidates: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k nearest candidates of every query: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
                .where(F.col("id").isNotNull() & usable_vector(F.col("vector")))
                .withColumn("dims", F.size("vector")))

    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dims", F.size("vector"))
    all_rows = usable(candidates)
    query_tiles = max(1, -(-asked.count() // QUERY_TILE))
    candidate_tiles = max(1, -(-all_rows.count() // CANDIDATE_TILE))

    def tile(tiles: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")

    def every(tiles: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))

    left = asked.withColumn("q", tile(query_tiles)).withColumn("c", every(candidate_tiles))
    right = all_rows.withColumn("c", tile(candidate_tiles)).withColumn("q", every(query_tiles))

    def meet(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = [] if own.empty or others.empty else [
            (int(query), score.tolist(), near.tolist()) for query, score, near in tile_neighbours(
                own["id"].to_numpy(), np.stack(own["vector"]).astype(np.float64),
                others["id"].to_numpy(), np.stack(others["vector"]).astype(np.float64), k)]
        return pd.DataFrame(found, columns=["query_id", "scores", "vec_ids"])

    def merge(lists: pd.DataFrame) -> pd.DataFrame:
        sorted_lists = [[(-score, near) for score, near in zip(*pair, strict=True)]
                        for pair in zip(lists["scores"], lists["vec_ids"], strict=True)]
        best = [pair for pair, _ in zip(heapq.merge(*sorted_lists), range(k))]
        return pd.DataFrame({"query_id": lists["query_id"].iloc[0], "rank": range(1, len(best) + 1),
                             "vec_id": [near for _, near in best], "score": [-score for score, _ in best]})

    keys = ["dims", "q", "c"]
    partial = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(meet, PARTIAL)
    return partial.groupBy("query_id").applyInPandas(merge, RESULT)


def run_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest stored embeddings of every 50th one, by cosine."""
    vectors = read_stored(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)
