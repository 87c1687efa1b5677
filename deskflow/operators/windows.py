"""Window operators: one row per group, ranks and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, by: Sequence[str | Column], order: Sequence[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows per group in ``order``; add a unique tie-breaker to ``order``.

    Written as ``row_number() <= n``, which Spark plans as a window group
    limit, so each partition keeps only its top rows before the window runs.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")



def flag_preferred(df: DataFrame, by: Sequence[str | Column], tiers: Sequence[Column], order: Sequence[Column],
                   name: str) -> DataFrame:
    """Add boolean ``name``: true on one row per group, the first by ``tiers`` then ``order``.

    Rows meeting the first tier come before the rest, then the second tier
    decides, and so on; ``order`` (with a unique tie-breaker) picks among
    rows equal on every tier. Every row is kept.
    """
    ranking = [F.coalesce(t, F.lit(False)).desc() for t in tiers] + list(order)
    w = Window.partitionBy(*by).orderBy(*ranking)
    return df.withColumn(name, F.row_number().over(w) == 1)
