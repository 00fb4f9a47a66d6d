"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.stages import staged


def _contract(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links ``a > b``."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    large = both.where("b > a").join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    moved = large.join(lowest.hint("merge"), "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` of every node that a link touches, except the roots themselves.

    ``links`` has two long columns, its order and repeats being irrelevant; rows
    with a null end or equal ends link nothing. The root is the smallest node
    that can be reached. The number of rounds grows with the logarithm of a
    component's size; every round is a pair of joins over the remaining links.
    These are merge joins: files of links are small for their number of rows, so that
    Spark would take them for tables that fit the driver.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links, before = staged(links, "links"), None
    while (now := links.agg(state).first()[0]) != before:
        links, before = staged(_contract(links), "links"), now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
