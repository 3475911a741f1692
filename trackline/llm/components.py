"""Connected components of a link table by alternating star contractions.

Every step replaces links by links to smaller neighbours (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) until each node points straight at the smallest
node of its component. Steps are aggregates and joins over the links; none gathers a
component in one place, and the number of steps grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.operators.joins import store


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    around = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = around.groupBy("node").agg(F.min("low").alias("least"))
    return (
        around.join(smallest, "node")
        .where(F.col("low") > F.col("node"))
        .select(F.col("low").alias("node"), F.least("least", "node").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("low").alias("least"))
    return (
        links.join(smallest, "node")
        .select(F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low")).alias("node"), F.col("least").alias("low"))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Components of undirected ``links`` (a, b: long): one row (node, component) per linked node.

    ``component`` is the smallest node of the component. Self-links, repeated links and rows
    with NULL count for nothing; no links give an empty table.
    """
    current = store(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    state = None
    while True:
        state_now = current.frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state_now == state or not state_now[0]:
            break
        state = state_now
        following = store(_small_star(_large_star(current.frame)), "links")
        current.remove()
        current = following
    roots = current.frame.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.frame.select("node", F.col("low").alias("component")).unionByName(roots)
