"""Connected components of a graph given as an edge table.

The alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014): each round is a grouped
``min`` and a join, converging in O(log^2 n) rounds. The edges are checkpointed
every round to keep lineage short.

A hub may be an end of most edges. Its neighbours' ``min`` is partially
aggregated, and the joins compare keys null-safely so that both sides get a
shuffle of their own, whose large partitions adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    least = least.withColumnRenamed("u", "_u")
    return edges.join(least, edges["u"].eqNullSafe(least["_u"])).drop("_u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    least = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    out = _with_least(both.where(F.col("v") > F.col("u")), least).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    out = _with_least(down, least).select(F.col("v").alias("u"), "m").unionByName(least.select("u", "m"))
    return out.select(F.col("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component_id)``: the smallest node id reachable from each node.

    ``nodes`` has column ``node``; ``edges`` has ``u, v``. Edges with a null end are ignored.
    """
    current = edges.where(F.col("u") != F.col("v")).select("u", "v").distinct().checkpoint(eager=True)
    before = _fingerprint(current)
    while before[0]:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    # Every remaining edge leads from a node to the smallest id of its component.
    labels = current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("_m"))
    labelled = nodes.select("node").distinct().join(labels, "node", "left")
    return labelled.select("node", F.least(F.coalesce("_m", "node"), "node").alias("component_id"))
