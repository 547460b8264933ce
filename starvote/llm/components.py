"""Connected components of a graph too large for one machine.

Edges always run from a larger node to a smaller one.  Each round first links
the larger neighbours of every node to the smallest of its neighbourhood, then
does the same with its smaller neighbours, until nothing changes and every
node points at the smallest of its component.  Both steps are a grouped
minimum and a join, so a node with very many links is reduced before its rows
meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import durable

SPREAD = 64


def with_lowest(links: DataFrame) -> DataFrame:
    """``links(a, b)`` with ``low``, the smallest ``b`` of all links of the same ``a``."""
    spread = links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(SPREAD)))
    parts = spread.groupBy("a", "part").agg(F.min("b").alias("low"))
    lowest = parts.groupBy("a").agg(F.min("low").alias("low"))
    return spread.join(parts.select("a", "part").join(lowest, "a"), ["a", "part"]).drop("part")


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return with_lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    # The smallest neighbour keeps its link to the node; the others get one to the smallest.
    return with_lowest(edges).select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                     F.col("low").alias("b"))


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one edge or is pointed at, but never both."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where(
        "out + into > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``edges(a, b)``.

    Edges have no direction; nulls and links of a node to itself are ignored.
    """
    edges = durable(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct())
    while not _settled(edges):
        edges = durable(_link_smaller(_link_larger(edges).distinct()).distinct())
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
