"""Aggregation operators: stage funnels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def funnel(
    df: DataFrame,
    keys: Sequence[str | Column],
    stages: Sequence[tuple[str, Column]],
    weight: str | Column,
    distinct: str | None = None,
    count_name: str = "count",
    volume_name: str = "volume",
    pct_name: str = "pct_of_first",
) -> DataFrame:
    """One row per key and stage: how many rows (or distinct ``distinct`` values) and how much
    ``weight`` passed every stage up to and including this one.

    ``stages`` are (name, condition) in funnel order; a row reaches stage k
    when the conditions of stages 1..k all hold. All stages come out of one
    conditional aggregate (one shuffle on ``keys``, partial aggregation
    before it), then are unpivoted with ``inline``. ``pct_name`` is the share
    of the first stage's count.
    """
    w = F.col(weight) if isinstance(weight, str) else weight
    passed = F.lit(True)
    aggs = []
    for i, (_, cond) in enumerate(stages):
        passed = passed & F.coalesce(cond, F.lit(False))
        hit = F.when(passed, F.col(distinct)) if distinct else F.when(passed, F.lit(1))
        aggs.append((F.count_distinct(hit) if distinct else F.count(hit)).alias(f"_n{i}"))
        aggs.append(F.coalesce(F.sum(F.when(passed, w)), F.lit(0.0)).alias(f"_v{i}"))
    g = df.groupBy(*keys).agg(*aggs)
    key_cols = [c for c in g.columns if not c.startswith("_n") and not c.startswith("_v")]
    rows = F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("stage"), F.lit(name).alias("stage_name"), F.col(f"_n{i}").alias(count_name),
                 F.col(f"_v{i}").alias(volume_name))
        for i, (name, _) in enumerate(stages)
    ]))
    out = g.select(*key_cols, F.col("_n0").alias("_first"), rows)
    return out.select(*key_cols, "stage", "stage_name", count_name, volume_name,
                      F.try_divide(F.col(count_name) * 100.0, F.col("_first")).alias(pct_name))
