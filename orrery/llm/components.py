"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, component).

    ``links`` has columns a and b of any type that can be ordered. Each round
    sends every node to the smallest of its neighbours, and links between what
    is left are kept for the next one, so long chains shrink quickly. Only
    minima are grouped, which are combined before the shuffle: a node with very
    many links is no burden.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    placed = None
    while placed is None or not links.isEmpty():
        ways = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = materialize(ways.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to")), "steps")
        twice = step.select(F.col("node").alias("to"), F.col("to").alias("further"))
        step = materialize(step.join(twice, "to").select("node", F.col("further").alias("to")), "steps")
        if placed is None:
            placed = step.select("node", F.col("to").alias("component"))
        else:
            moved = placed.join(step.withColumnRenamed("node", "component"), "component", "left")
            placed = moved.select("node", F.coalesce("to", "component").alias("component"))
        placed = materialize(placed, "placed")
        for end in ("a", "b"):
            links = links.join(step.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    return placed
