"""Connected components of a graph given as links."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from deskflow.llm.common import cut

#: Links that one task handles in a round; a round over fewer needs no shuffle.
LINKS = 250_000


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. That turns
    every component into a star within about log(size) rounds, while no node's
    neighbours are ever gathered in one place. The number of tasks follows that of
    the links.
    """
    stars = cut(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _mark(stars)) != before:
        before, stars = now, stars.coalesce(max(1, math.ceil(now[0] / LINKS)))
        both = stars.union(stars.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a")
        stars = cut(
            smaller.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(smaller.select("a", F.col("m").alias("b")))
            .distinct()
        )
    roots = stars.select("b").distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("b", F.col("b"))).repartition("id")


def _mark(links: DataFrame) -> tuple[int, int | None]:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
