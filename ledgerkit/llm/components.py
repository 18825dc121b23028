"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    ``links`` has columns a and b, of any type with an order. Links with a null
    end and from a node to itself count as none; repeated links are harmless;
    no link gives no row.

    Each round relinks a node's neighbours to its smallest neighbour, first
    the larger ones, then the smaller ones, until every component is a star
    around its smallest node. The number of links never grows, and no round
    gathers a node's neighbours in one place.
    """
    star = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(star)
    while state[0]:
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        star = stored(smaller.union(low).distinct())
        before, state = state, _state(star)
        if state == before:
            break
    nodes = star.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(star.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
