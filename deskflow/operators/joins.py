"""Joins Spark has no single operator for, written as equi-joins and windows.

Each one keeps a shuffle on equality keys: a tolerance join equi-joins on a
time bucket and filters the gap; an as-of lookup unions both sides and carries
the last value forward in a window, so no side is compared with every row of
the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_within(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_ts: str,
    right_ts: str,
    tolerance_us: int,
    rank_by: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Rows of ``right`` within ``tolerance_us`` of each left row, nearest only.

    ``on`` must contain a bucket column (such as the second) so the join is an
    equi-join; the gap is a residual filter. ``keep`` filters matches before
    ranking, and per ``rank_by`` group every match at the smallest absolute gap
    stays (ties kept, as ``rank``). Both sides grow with the events they hold,
    so they are always joined by a shuffle: a broadcast would pass a whole side
    through the driver, again in every run of a scheduled job.
    """
    gap = F.abs(F.unix_micros(F.col(left_ts)) - F.unix_micros(F.col(right_ts)))
    joined = left.join(right.hint("merge"), list(on), "inner").withColumn("_gap_us", gap)
    joined = joined.where(F.col("_gap_us") <= F.lit(tolerance_us))
    if keep is not None:
        joined = joined.where(keep)
    w = Window.partitionBy(*rank_by).orderBy(F.col("_gap_us"))
    return joined.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank", "_gap_us")


def nearest_asof(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_ts: str,
    right_ts: str,
    values: Sequence[str],
    times: DataFrame | None = None,
) -> DataFrame:
    """For each left row, the right row nearest in time within the same ``by`` group.

    Both directions are searched; at equal distance the earlier right row
    wins. ``by`` should hold a time bucket (an hour, a day). The search runs
    on the distinct (group, time) keys of the left side, not on its rows, so
    a window partition holds at most one row per distinct left time plus
    the right rows of the group, however many left rows share a time; the
    answer is joined back to the left rows on (group, time). Left rows with
    no right row in their group get nulls. The result has the left columns
    plus ``values`` and ``right_ts``.

    Spark works ``left`` out twice, for its keys and for its rows. Where that is
    costly, ``times`` can name a cheaper frame that has at least the same keys.
    """
    keys = (left if times is None else times).select(*[F.col(b) for b in by], F.col(left_ts).alias("_t")).distinct()
    tagged_l = keys.select(
        *[F.col(b) for b in by], "_t", F.lit(1).alias("_side"),
        *[F.lit(None).cast(right.schema[v].dataType).alias(f"_r_{v}") for v in values],
        F.lit(None).cast("timestamp").alias("_r_ts"),
    )
    tagged_r = right.select(
        *[F.col(b) for b in by], F.col(right_ts).alias("_t"), F.lit(0).alias("_side"),
        *[F.col(v).alias(f"_r_{v}") for v in values], F.col(right_ts).alias("_r_ts"),
    )
    u = tagged_l.unionByName(tagged_r)
    payload = F.struct(F.col("_r_ts").alias("ts"), *[F.col(f"_r_{v}").alias(v) for v in values])
    u = u.withColumn("_payload", F.when(F.col("_side") == 0, payload))
    back = Window.partitionBy(*by).orderBy(F.col("_t"), F.col("_side")).rowsBetween(Window.unboundedPreceding, 0)
    fwd = Window.partitionBy(*by).orderBy(F.col("_t"), F.col("_side").desc()).rowsBetween(0, Window.unboundedFollowing)
    u = u.withColumn("_prev", F.last("_payload", ignorenulls=True).over(back))
    u = u.withColumn("_next", F.first("_payload", ignorenulls=True).over(fwd))
    u = u.where(F.col("_side") == 1)
    prev_gap = F.unix_micros(F.col("_t")) - F.unix_micros(F.col("_prev.ts"))
    next_gap = F.unix_micros(F.col("_next.ts")) - F.unix_micros(F.col("_t"))
    pick = (
        F.when(F.col("_prev").isNull(), F.col("_next"))
        .when(F.col("_next").isNull(), F.col("_prev"))
        .when(prev_gap <= next_gap, F.col("_prev"))
        .otherwise(F.col("_next"))
    )
    picked = u.select(
        *[F.col(b).alias(f"_k_{b}") for b in by], F.col("_t").alias("_k_t"),
        *[pick[v].alias(v) for v in values], pick["ts"].alias(right_ts),
    )
    cond = F.col(left_ts).eqNullSafe(F.col("_k_t"))
    for b in by:
        cond = cond & F.col(b).eqNullSafe(F.col(f"_k_{b}"))
    joined = left.join(picked, cond, "left")
    return joined.select(*[left[c] for c in left.columns], *[F.col(v) for v in values], F.col(right_ts))


def backward_asof(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_ts: str,
    right_ts: str,
    values: Sequence[str],
    strict: bool = True,
) -> DataFrame:
    """For each left row, the latest right row before it (strictly, by default).

    Left rows with no earlier right row keep nulls, so nothing is dropped.
    """
    lcols = left.columns
    tagged_l = left.select(
        *[F.col(c) for c in lcols],
        F.col(left_ts).alias("_t"),
        F.lit(1 if strict else 0).alias("_order"),
        F.lit(None).cast("struct<" + ",".join(f"`{v}`:{right.schema[v].dataType.simpleString()}" for v in values) + ">").alias("_payload"),
        F.lit(True).alias("_is_left"),
    )
    tagged_r = right.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols if c not in by],
        *[F.col(b) for b in by],
        F.col(right_ts).alias("_t"),
        F.lit(0 if strict else 1).alias("_order"),
        F.struct(*[F.col(v) for v in values]).alias("_payload"),
        F.lit(False).alias("_is_left"),
    ).select(tagged_l.columns)
    # Left rows sort before right rows at equal time when the match is strict.
    w = Window.partitionBy(*by).orderBy("_t", F.col("_order").desc() if strict else F.col("_order")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    u = tagged_l.unionByName(tagged_r).withColumn("_last", F.last("_payload", ignorenulls=True).over(w))
    u = u.where(F.col("_is_left"))
    return u.select(*[F.col(c) for c in lcols], *[F.col(f"_last.{v}").alias(v) for v in values])
