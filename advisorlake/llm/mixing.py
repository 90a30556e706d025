"""Mix documents to target word counts by entropy balancing.

Targets are words wanted per value of a column, for one column or for several
that overlap, such as source and language. Of all document rates that meet them,
the mix takes those closest to "each document once" in relative entropy over
words. A document's rate is then ``exp`` of the sum of its values' multipliers.

The multipliers solve a convex problem by Newton's method. Documents that agree
in all these columns share a rate, so Spark first sums their words into cells.
Each iteration is one Spark job over the cells: it sums the words that the
present rates take per target and per pair of targets. The driver receives these
sums, not documents, and solves for the next multipliers. Targets that
contradict each other are missed by similar shares: a slight penalty on large
multipliers keeps the solution unique.

Rates become whole copies in two steps that keep each cell near its rate:
the few documents that hold a 256th or more of their cell are settled one
after another, largest first, each taking over the rounding error so far; the
others get their extra copy in the order of a hash until the rest is used up.

``mix_documents`` has one target per source: a weighted share of all words, at
most ``cap`` times the words it has.

Defined results for odd input: a NULL text has size 0 and is taken as often as
its neighbours (0 words either way); a NULL source is a source of its own, last
in order; repeated rows count each; an empty table gives an empty mix; a value
without a target is bound only by its document's other values. Other columns
are ignored, whatever their names.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advisorlake.llm.common import materialize, read_stored, small_side, word_count

WEIGHTS = (5.0, 2.0, 1.0)
CAP = 3.0
NEWTON_STEPS = 60
# Weight of the penalty on squared multipliers, as a share of each target.
PENALTY = 1e-7
# A document is large if it holds more than this part of its cell's words.
LARGE_PART = 256
BUCKET_BITS = 12


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: float = CAP) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order (NULL last) take the weights in turn. Targets
    share the total by weight; one above ``cap`` times its source stops there,
    and the rest is shared again. The fixed point is ``min(cap * size, weight *
    level)``, and the level follows from running sums over the sources in the
    order in which they reach their cap. One row per source passes the window.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weighted = totals.select("source", "source_size", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum(cap * F.col("source_size")).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = weighted.withColumn("level", level).withColumn("place", F.row_number().over(order)).withColumn(
        "below", F.when(cap * F.col("source_size") > F.col("weight") * F.col("level"), F.col("place")))
    # The first source that stays below its cap has the final level.
    final = F.coalesce(F.min_by("level", "below").over(everything), F.lit(0.0))
    return levels.select("source", "source_size",
                         F.least(cap * F.col("source_size"), F.col("weight") * final).alias("target"))


def _newton_direction(first: np.ndarray, second: np.ndarray, joint: np.ndarray, slope: np.ndarray) -> np.ndarray:
    """Solve the Newton system by conjugate gradients.

    ``joint`` holds the matrix entries that are not zero, at rows ``first`` and
    columns ``second``, so targets that do not overlap cost one entry each.
    """
    n = len(slope)
    diagonal = np.bincount(first, np.where(first == second, joint, 0.0), n)
    found, rest = np.zeros(n), -slope
    toward = rest / diagonal
    left = start = rest @ toward
    for _ in range(4 * n + 20):
        if left <= 1e-24 * start:
            break
        pushed = np.bincount(first, joint * toward[second], n)
        length = left / (toward @ pushed)
        found, rest = found + length * toward, rest - length * pushed
        before, left = left, rest @ (rest / diagonal)
        toward = rest / diagonal + left / before * toward
    return found


def _tilt(multipliers: np.ndarray) -> Column:
    """Sum of the multipliers that apply to a cell."""
    values = F.lit([float(m) for m in multipliers])
    return F.aggregate("marks", F.lit(0.0), lambda total, mark: total + F.get(values, mark))


def balanced_rates(cells: DataFrame, targets: dict[str, DataFrame], steps: int = NEWTON_STEPS) -> DataFrame:
    """``cell``, ``words`` and the ``rate`` at which the mix takes the cell's words.

    ``cells`` has one row per combination of values, as the struct ``cell``, with
    its ``words``. ``targets`` gives for each field of ``cell`` a table of the
    field's values, one row each, with their ``target`` in words.
    """
    marked = cells.select("cell", "words", F.array().cast("array<int>").alias("marks"), (F.col("words") > 0).alias("open"))
    wanted: list[float] = []
    for field, table in targets.items():
        order = Window.orderBy(F.col(field).asc_nulls_last())
        numbered = materialize(table.select(
            F.col(field).alias("value"), F.col("target").cast("double").alias("target"),
            (F.row_number().over(order) + (len(wanted) - 1)).alias("mark")), "mix-targets")
        marked = marked.join(numbered, F.col("cell")[field].eqNullSafe(F.col("value")), "left").select(
            "cell", "words", F.when(F.col("mark").isNull(), F.col("marks")).otherwise(F.concat("marks", F.array("mark"))).alias("marks"),
            (F.col("open") & (F.coalesce("target", F.lit(1.0)) > 0)).alias("open"))
        wanted += [row.target or 0.0 for row in numbered.orderBy("mark").select("target").collect()]
    marked = materialize(marked, "mix-cells")
    target = np.array(wanted)
    pairs = F.flatten(F.transform("marks", lambda a: F.transform("marks", lambda b: F.struct(a.alias("a"), b.alias("b")))))
    everything = F.array(F.struct(F.lit(-1).alias("a"), F.lit(-1).alias("b")))

    multipliers = step = np.zeros(len(target))
    penalty, lowest = PENALTY * np.maximum(target, 1.0), np.inf
    for _ in range(steps):
        tried = multipliers + step
        sums = (marked.where("open")
                .select((F.col("words") * F.exp(_tilt(tried))).alias("words"), F.explode(F.concat(pairs, everything)).alias("pair"))
                .groupBy("pair.a", "pair.b").agg(F.sum("words")).collect())
        if len(sums) < 2:  # No words, or none with a target.
            break
        first, second, words = (np.array(column) for column in zip(*sorted(map(tuple, sums)), strict=True))
        total, first, second, words = words[0], first[1:], second[1:], words[1:]
        target[np.setdiff1d(np.arange(len(target)), first)] = 0.0  # No words can serve these.
        dual = total - tried @ target + penalty @ tried**2 / 2
        if dual > lowest + 1e-12 * abs(lowest):
            step = step / 2
            continue
        multipliers, lowest = tried, dual
        slope = np.bincount(first, np.where(first == second, words, 0.0), len(target)) - target + penalty * multipliers
        if np.all(np.abs(slope) <= 1e-9 * np.maximum(target, 1.0)):
            break
        every = np.arange(len(target))
        step = _newton_direction(np.append(first, every), np.append(second, every), np.append(words, penalty), slope)
    # Rounded, so that the order in which Spark adds up words never shows.
    rate = F.when(F.col("open"), F.exp(_tilt(np.round(multipliers, 10)))).otherwise(F.lit(0.0))
    return marked.select("cell", "words", rate.alias("rate"))


def _settle_large(large: DataFrame) -> DataFrame:
    """Extra copies for the large documents of each cell, and what they leave to the others.

    A cell has fewer than ``LARGE_PART`` large documents, so its array is short.
    """
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<boolean>").alias("extra"))

    def settle(state: Column, doc: Column) -> Column:
        owed = state["owed"] + doc["size"] * doc["part"]
        extra = owed * 2 >= doc["size"]
        return F.struct((owed - F.when(extra, doc["size"]).otherwise(0)).alias("owed"),
                        F.concat(state["extra"], F.array(extra)).alias("extra"))

    docs = F.sort_array(F.collect_list(F.struct("size", "order", "doc_id", "part")), asc=False)
    return (large.groupBy("cell").agg(docs.alias("docs"))
            .withColumn("settled", F.aggregate("docs", start, settle))
            .select("cell", F.col("settled.owed").alias("owed"),
                    F.arrays_zip("docs", F.col("settled.extra").alias("extra")).alias("docs")))


def _word_sizes(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``doc_id``, ``cell`` (the document's values in some columns) and ``size`` in words; reads the texts once."""
    return materialize(docs.select("doc_id", F.struct(*[F.col(name) for name in columns]).alias("cell"),
                                   word_count(F.col("text")).alias("size")), "mix-sizes")


def mix_to_targets(docs: DataFrame, targets: dict[str, DataFrame], cap: float = CAP) -> DataFrame:
    """Copies of each document that bring every value with a target near it.

    ``targets`` names columns of ``docs`` and gives for each a table of its
    values with their ``target`` in words. Returns ``doc_id``, ``cell`` (the
    document's values in these columns), ``size`` (words), ``rate``, ``copies``
    and ``taken`` (words taken, copies counted). No document is taken more than
    ``cap`` times; where targets would need that, they are missed.
    """
    return _copies(_word_sizes(docs, list(targets)), targets, cap)


def _copies(sizes: DataFrame, targets: dict[str, DataFrame], cap: float) -> DataFrame:
    """The mix of documents whose words are counted.

    Tables with one row per cell are broadcast while they are small, so that a
    cell with a third of all documents stays spread over all tasks.
    """
    rated = (balanced_rates(sizes.groupBy("cell").agg(F.sum("size").alias("words")), targets)
             .withColumn("rate", F.least("rate", F.lit(float(cap))))
             .withColumn("whole", F.floor(F.col("rate") + 1e-6))
             .withColumn("part", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0))))
    cells = materialize(rated, "mix-rates")
    known = sizes.join(small_side(cells), "cell").withColumn("order", F.xxhash64("doc_id", "size"))
    is_large = F.col("size") * LARGE_PART > F.col("words")
    settled = materialize(_settle_large(known.where(is_large)), "mix-large")
    large = (settled.select("cell", F.explode("docs").alias("doc"))
             .select("cell", "doc.docs.doc_id", "doc.docs.size", "doc.docs.order", "doc.extra"))

    # Small documents: the hash bucket in which the rest of a cell's words runs out.
    small = known.where(~is_large).withColumn("bucket", F.shiftrightunsigned("order", 64 - BUCKET_BITS))
    filled = small.groupBy("cell", "bucket").agg(F.sum("size").alias("filled"), F.first("part").alias("part"))
    running = Window.partitionBy("cell").orderBy("bucket")
    edges = (filled.withColumn("until", F.sum("filled").over(running))
             .withColumn("all_words", F.sum("filled").over(Window.partitionBy("cell")))
             .join(settled.select("cell", "owed"), "cell", "left")
             .withColumn("want", F.col("part") * F.col("all_words") + F.coalesce("owed", F.lit(0.0)))
             .groupBy("cell").agg(
                 F.first("want").alias("want"),
                 F.min(F.when(F.col("until") >= F.col("want"), F.col("bucket"))).alias("edge"),
                 F.max(F.when(F.col("until") < F.col("want"), F.col("until"))).alias("before")))
    placed = small.join(small_side(materialize(edges, "mix-edges")), "cell", "left")
    columns = ["cell", "doc_id", "size", "order", "extra"]
    outside = placed.where(~F.col("bucket").eqNullSafe(F.col("edge"))).withColumn(
        "extra", F.col("edge").isNull() | (F.col("bucket") < F.col("edge")))
    in_order = (Window.partitionBy("cell").orderBy("order", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    at_edge = placed.where(F.col("bucket") == F.col("edge")).withColumn(
        "extra", F.coalesce("before", F.lit(0)) + F.sum("size").over(in_order) - F.col("size") / 2 < F.col("want"))
    extras = reduce(DataFrame.unionByName, [part.select(*columns) for part in (large, outside, at_edge)])

    copies = F.least(F.col("whole") + F.col("extra").cast("int"), F.lit(int(cap)))
    return (extras.join(small_side(cells.select("cell", "rate", "whole")), "cell")
            .withColumn("copies", copies.cast("int"))
            .select("doc_id", "cell", "size", "rate", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: float = CAP) -> DataFrame:
    """Copies of each document that bring every source to its weighted share.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Returns ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target``, ``rate``,
    ``copies`` and ``taken`` (words taken, copies counted).
    """
    sizes = _word_sizes(docs, ["source"])
    totals = sizes.groupBy("cell.source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(totals, weights, cap), "mix-sources")
    mixed = _copies(sizes, {"source": targets}, cap)
    of = targets.select(F.col("source").alias("of"), "source_size", "target")
    return (mixed.join(small_side(of), F.col("cell.source").eqNullSafe(F.col("of")))
            .select("doc_id", "cell.source", "size", "source_size", "target", "rate", "copies", "taken"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all stored documents: weights 5, 2, 1 in turn, no document more than three times."""
    return mix_documents(read_stored(spark, folder, "documents"))
