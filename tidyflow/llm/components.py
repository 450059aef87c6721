"""Connected components of a large set of links, by shrinking it to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; ``root`` is the smallest node of its component.

    ``links`` has two bigint columns, ``a`` and ``b``. Each step moves a node's
    larger neighbours to its smallest one, then its smaller neighbours, until
    every component is a star around its root: a few steps even for long
    chains. A node's neighbours are only ever reduced to their minimum, never
    gathered, and each step is checkpointed, so a lost executor costs one step.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != before:
        before = now
        links = _small_star(_large_star(links)).checkpoint()
    return links.select(F.col("b").alias("node"), F.col("a").alias("root"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").where("a <> b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    moved = links.join(least, "b").select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
    return moved.where("a <> b").distinct()
