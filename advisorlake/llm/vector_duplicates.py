"""Near-duplicate vectors within a label, by an epsilon grid order join.

Vectors are linked if they have the same label and their cosine is at least a
threshold. Unit vectors with that cosine lie within a fixed reach of each other,
and so do their places on any perpendicular axes. The join uses the leading
principal axes of all vectors:

* A grid with cells as wide as the reach is laid over these axes, and each
  label's vectors are sorted by cell and cut into blocks of bounded size.
* The sorted sequence is joined with itself from the top: a pair of intervals is
  divided into pairs of smaller ones, and a pair whose boxes are further apart
  than the reach is dropped with everything in it.
* Blocks that remain are compared vector by vector in double precision.

Equal vectors are one node with a number of copies. A pair of blocks returns the
number of links and one connected neighbour per vector, not the links, so large
groups of near copies stay linear in rows while no link is lost.

Defined results for odd input: a NULL label, and a vector that is NULL, empty or
all zero or holds a NULL or non-finite component, link with nothing; neither do
vectors of different length; a row that links with nothing is its own component
and is kept, also with a NULL identifier; repeated rows are copies of each other
and link like other equal vectors; an empty table gives an empty result. Other
columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from advisorlake.llm.common import materialize, read_stored, small_side
from advisorlake.llm.components import connected_components
from advisorlake.llm.neighbours import usable_vector

THRESHOLD = 0.93
AXES = 4
# Components of all vectors in a block, and of the cosines computed at a time.
BLOCK_VALUES = 1 << 18
STRIP = 1 << 20
# An interval of the sequence is divided into 2**3 smaller ones.
DIVIDE_BITS = 3
# Cosines this close to the threshold are computed again without a matrix product.
ROUNDING = 1e-9

VECTOR = ["label", "_key", "_key2"]
SEQUENCE = ["label", "dims"]
PART = "node long, links long, neighbour long"


def _keyed(vectors: DataFrame) -> DataFrame:
    """Rows with 96 bits of hash over the vector, NULL where it links with nothing."""
    vector = F.col("embedding")
    counts = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable_vector(vector)
    return vectors.select("vec_id", "label", "embedding").withColumns(
        {"_key": F.when(counts, F.xxhash64(vector)), "_key2": F.when(counts, F.hash(vector))})


@F.pandas_udf(ArrayType(DoubleType()))
def unit_vector(vectors: pd.Series) -> pd.Series:
    """The vector at length one; dividing by the largest component first keeps squares finite."""
    scaled = [v / np.abs(v).max() for v in (np.asarray(v, np.float64) for v in vectors)]
    return pd.Series([v / np.sqrt((v * v).sum()) for v in scaled], dtype=object)


def _grid_order(classes: DataFrame, reach: float) -> DataFrame:
    """Distinct vectors with their ``place`` on the principal axes, numbered by ``node`` in grid order."""
    widest = classes.agg(F.max("dims")).first()[0]
    padded = F.concat("unit", F.array_repeat(F.lit(0.0), F.lit(widest) - F.col("dims")))
    placed = materialize(classes.withColumn("unit", unit_vector("embedding")), "unit-vectors").withColumn(
        "features", array_to_vector(padded))
    axes = min(AXES, widest)
    model = PCA(k=axes, inputCol="features", outputCol="axes").fit(placed)
    placed = model.transform(placed).withColumn("place", vector_to_array("axes")).drop("features", "axes", "embedding")
    order = [*SEQUENCE, *[F.floor(F.col("place")[i] / reach) for i in range(axes)], "_key", "_key2"]
    return materialize(placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "node", F.monotonically_increasing_id()), "grid-order")


def _apart(a: str, b: str, axes: int) -> Column:
    """Squared distance between two boxes."""
    def gap(i: int) -> Column:
        return F.greatest(F.lit(0.0), F.col(f"{a}.low{i}") - F.col(f"{b}.high{i}"), F.col(f"{b}.low{i}") - F.col(f"{a}.high{i}"))

    return reduce(add, [gap(i) * gap(i) for i in range(axes)])


def near_blocks(blocks: DataFrame, axes: int, reach: float) -> DataFrame:
    """Pairs ``a <= b`` of blocks of one sequence whose boxes lie within reach."""
    box = [f(f"{side}{i}").alias(f"{side}{i}") for i in range(axes) for side, f in (("low", F.min), ("high", F.max))]
    bits = int(blocks.agg(F.max("block")).first()[0]).bit_length()
    level = -(-bits // DIVIDE_BITS) * DIVIDE_BITS
    pairs = blocks.select(*SEQUENCE, F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).distinct()
    while level:
        level -= DIVIDE_BITS
        parts = blocks.groupBy(*SEQUENCE, F.shiftright("block", level).alias("part")).agg(*box)
        parts = parts.withColumn("whole", F.shiftright("part", DIVIDE_BITS))

        def within(side: str) -> Column:
            return reduce(and_, [F.col(f"pair.{c}") == F.col(f"part_{side}.{c}") for c in SEQUENCE]) & (
                F.col(f"pair.{side}") == F.col(f"part_{side}.whole"))

        pairs = materialize(
            pairs.alias("pair").join(parts.alias("part_a"), within("a")).join(parts.alias("part_b"), within("b"))
            .where((F.col("part_a.part") <= F.col("part_b.part")) & (_apart("part_a", "part_b", axes) <= reach * reach + ROUNDING))
            .select(*[f"pair.{c}" for c in SEQUENCE], F.col("part_a.part").alias("a"), F.col("part_b.part").alias("b")), "near-intervals")
    return pairs


def linked(own: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """Which unit vectors have a cosine of at least the threshold."""
    found = np.zeros((len(own), len(others)), bool)
    step = max(1, STRIP // len(others))
    for start in range(0, len(own), step):
        cosine = own[start:start + step] @ others.T
        found[start:start + step] = cosine >= threshold
        rows, columns = np.nonzero(np.abs(cosine - threshold) < ROUNDING)
        a, b = own[start + rows], others[columns]
        found[start + rows, columns] = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1)) >= threshold
    return found


def groups_of(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column, the first row that links lead to, or -1 without links."""
    rows, columns = np.full(links.shape[0], -1), np.full(links.shape[1], -1)
    for start in np.flatnonzero(links.any(axis=1)):
        new = np.array([start]) if rows[start] < 0 else np.empty(0, int)
        rows[new] = start
        while len(new):
            reached = np.flatnonzero(links[new].any(axis=0) & (columns < 0))
            columns[reached] = start
            new = np.flatnonzero(links[:, reached].any(axis=1) & (rows < 0))
            rows[new] = start
    return rows, columns


def _compare(threshold: float):
    def each(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        links = linked(np.stack(own["unit"]), np.stack(others["unit"]), threshold)
        same = own["node"].iloc[0] == others["node"].iloc[0]
        if same:
            np.fill_diagonal(links, True)
        rows, columns = groups_of(links)
        nodes, copies = own["node"].to_numpy(), own["copies"].to_numpy()
        parts = [(nodes, links @ others["copies"].to_numpy() - copies * same, rows)]
        if not same:
            parts.append((others["node"].to_numpy(), copies @ links, columns))
        return pd.concat([pd.DataFrame({"node": node[count > 0], "links": count[count > 0], "neighbour": nodes[group[count > 0]]})
                          for node, count, group in parts])

    return each


def _links_between_classes(classes: DataFrame, threshold: float) -> DataFrame:
    """Distinct vectors with ``links`` to others, copies counted, and the smallest identifier of their component."""
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold)))
    ordered = _grid_order(classes, reach)
    axes = len(ordered.first()["place"])
    # Row numbers hold the partition above bit 33; blocks are numbered without gaps between partitions.
    size = max(1, BLOCK_VALUES // int(classes.agg(F.max("dims")).first()[0]))
    chunk = F.expr(f"(node & {(1 << 33) - 1}) div {size}")
    chunks = ordered.agg(F.max(chunk)).first()[0] + 1
    ordered = ordered.withColumn("block", F.shiftright("node", 33) * chunks + chunk)
    boxes = materialize(ordered.groupBy(*SEQUENCE, "block").agg(*[
        f(F.col("place")[i]).alias(f"{side}{i}") for i in range(axes) for side, f in (("low", F.min), ("high", F.max))]), "boxes")
    pairs = small_side(near_blocks(boxes, axes, reach))
    keys = [*SEQUENCE, "a", "b"]
    own, others = (ordered.select(*[F.col(c).alias(c) for c in (*SEQUENCE, "node", "copies", "unit")], F.col("block").alias(side))
                   .join(pairs, [*SEQUENCE, side]) for side in "ab")
    parts = materialize(own.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(_compare(threshold), PART), "vector-links")
    links = parts.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(parts.select(F.col("node").alias("a"), F.col("neighbour").alias("b")))
    named = ordered.select("node", *VECTOR, "copies", "first").join(links, "node", "left").join(groups, "node", "left").select(
        *VECTOR, "copies", "first", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "node").alias("component"))
    named = materialize(named, "vector-groups")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return named.join(smallest, "component")


def vector_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest identifier that links lead to, and ``kept`` marks its row.
    """
    rows = _keyed(vectors)
    classes = materialize(rows.where(F.col("_key").isNotNull()).groupBy(*VECTOR).agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("dims", F.size("embedding")), "distinct-vectors")
    if len(classes.take(2)) == 2:
        found = _links_between_classes(classes, threshold)
    else:
        found = classes.withColumns({"links": F.lit(0), "component_id": F.col("first")})
    found = materialize(found.where("links > 0 or copies > 1").select(
        *VECTOR, (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id"), "linked-vectors")
    component = F.coalesce("component_id", "vec_id")
    return rows.drop("embedding").join(small_side(found), VECTOR, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def run_vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings with equal labels, from a cosine of 0.93."""
    return vector_duplicates(read_stored(spark, folder, "embeddings"))
