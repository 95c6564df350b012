"""Connected components of a graph too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emolens.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the edges ``a``, ``b`` (never null).

    Every node is merged into the lowest node next to it, which leaves a smaller
    graph, until no edge is left; then the merges are followed back.  Node ids
    should be in random order, so that a fixed share of nodes goes each time.
    """
    shared_dir(edges.sparkSession)
    merges = []
    edges = edges.filter("a <> b").checkpoint()
    while not merges or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        merge = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
        merges.append(merge)
        edges = (
            edges.join(merge.toDF("a", "low_a"), "a").join(merge.toDF("b", "low_b"), "b")
            .filter("low_a <> low_b").select(F.col("low_a").alias("a"), F.col("low_b").alias("b")).distinct().checkpoint()
        )
    found = merges.pop()
    for merge in reversed(merges):
        later = found.toDF("component", "final")
        found = merge.join(later, "component", "left").select("node", F.coalesce("final", "component").alias("component"))
    return found
