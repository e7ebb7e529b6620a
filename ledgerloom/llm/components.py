"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import join_split, settled
from ledgerloom.operators.sizing import MAX_BROADCAST_ROWS, proven_small


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component): the smallest node reachable over ``links`` (a, b).

    Every node first points to its smallest neighbour.  Each round replaces a link by
    one between what its ends point to, and lets nodes follow those pointers, so paths
    shrink fast; rounds end when no link joins two different groups.  Only linked nodes
    are returned.
    """
    links = settled(links.where("a <> b").select("a", "b"))
    ends = links.union(links.select("b", "a"))
    labels = settled(ends.groupBy("a").agg(F.min("b").alias("m"))
                     .select(F.col("a").alias("node"), F.least("a", "m").alias("component")))
    while True:
        labels = _follow(labels)
        low = labels.select(F.col("node").alias("a"), F.col("component").alias("at_a"))
        high = labels.select(F.col("node").alias("b"), F.col("component").alias("at_b"))
        between = _look_up(_look_up(links, low, "a", "b"), high, "b", "a").where("at_a <> at_b")
        moves = settled(between.groupBy(F.greatest("at_a", "at_b").alias("component"))
                        .agg(F.min(F.least("at_a", "at_b")).alias("to")))
        if moves.isEmpty():
            return labels
        labels = settled(_look_up(labels, moves, "component", "node", how="left")
                         .select("node", F.coalesce("to", "component").alias("component")))


def _look_up(rows: DataFrame, values: DataFrame, key: str, spread_by: str,
             how: str = "inner") -> DataFrame:
    """Join ``values``, one row per ``key``, to ``rows``; small ones travel to the rows."""
    if proven_small(values, MAX_BROADCAST_ROWS):
        return rows.join(F.broadcast(values), key, how)
    return join_split(rows, values, key, spread_by, how=how)


def _follow(labels: DataFrame) -> DataFrame:
    """Let every node point to the end of its chain of pointers."""
    while True:
        onward = labels.where("component <> node").select(
            F.col("node").alias("component"), F.col("component").alias("to"))
        jumped = settled(_look_up(labels, onward, "component", "node", how="left").select(
            "node", F.coalesce("to", "component").alias("component"),
            F.col("to").isNotNull().alias("moved")))
        labels = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return labels
