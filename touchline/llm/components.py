"""Connected components of a large graph by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.tables import stored


def _towards_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least of its neighbourhood.

    ``larger_only``: moves only neighbours above the node; otherwise the node
    itself and its neighbours below it."""
    both = edges if not larger_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Here a is the node and b a neighbour.
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = both.join(least, "a")
    if larger_only:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for every node of
    the ``edges`` (``a``, ``b``) except those that are their component's least.

    Alternates two steps that keep components whole and turn them into stars.
    Rounds grow with the logarithm of a component's size. The edges are written
    to the shared folder after each round, so lost executors cost one round."""
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    now, before = stored(pairs, "links"), None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        now = stored(_towards_minimum(_towards_minimum(now, True), False), "links")
