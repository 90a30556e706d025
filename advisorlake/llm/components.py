"""Connected components of a graph of links, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisorlake.llm.common import materialize, small_side


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` holds pairs ``a``, ``b``. Each round gives every node the smallest
    label among its neighbours and then that label's own label, so paths halve
    from round to round. Links inside a settled component are dropped early by
    rewriting them to labels. Only counts reach the caller's process.
    """
    edges = materialize(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .where("a < b").distinct(), "links")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = materialize(nodes.select("node", F.col("node").alias("component")), "labels")
    while edges.take(1):
        # Every node points to its smallest neighbour or itself; following pointers twice shortens chains.
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy(F.col("a").alias("from")).agg(F.min("b").alias("to"))
        smallest = materialize(smallest.select("from", F.least("from", "to").alias("to")), "pointers")
        twice = (smallest.alias("p").join(small_side(smallest).alias("q"), F.col("p.to") == F.col("q.from"))
                 .select("p.from", "q.to"))
        pointers = small_side(materialize(twice, "pointers"))
        labels = materialize(
            labels.join(pointers, labels["component"] == pointers["from"], "left")
            .select("node", F.coalesce("to", "component").alias("component")), "labels")
        left = edges.join(pointers, edges["a"] == pointers["from"]).select(F.col("to").alias("a"), "b")
        both_ends = left.join(pointers, left["b"] == pointers["from"]).select("a", F.col("to").alias("b"))
        edges = materialize(both_ends.where("a != b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return labels
