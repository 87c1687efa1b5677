"""Hourly rebuild of the trading marts for the recent closed hours, restartable.

Venue records (hedges, fees, corrections) arrive up to a day after their
transaction, so each run rebuilds every hour that they may still change. Only
the hours around those rebuilt are read from the sources (the time filters reach
the Parquet scans). The marts are rebuilt in dependency order: rival swaps and
deals first, then the hourly volumes and the opportunity outcomes, which read the
stored deal rows of those hours back. Each mart is a Parquet table partitioned by
``hour`` (UTC); an hour's partition is replaced as a whole (dynamic partition
overwrite), so a rerun never duplicates rows. After a mart is written a marker
records it under the run's name; a restart under the same name skips marts
already marked and resumes with the next one, and any other run builds them anew.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.plans.trading import VENUE_SLACK, TradingInputs, landed, opportunity_outcomes, rival_swaps, trading_volumes
from deskflow.plans.chain import block_last_public_tx
from deskflow.session import job_dir
from deskflow.sources.sinks import path_exists
from deskflow.sources.tables import read_table

MARKER = "model string, rows long, done_at timestamp, hour string"
MODELS = ("rival_swaps", "deals", "trading_volumes", "opportunity_outcomes")
# Rival swaps of the next block may fall just past the hour's end.
NEXT_BLOCK_SLACK = timedelta(minutes=5)
# Closed hours that late venue records may still change.
RECENT_HOURS = VENUE_SLACK // timedelta(hours=1) + 1


def _tag(hour: datetime) -> str:
    return hour.astimezone(timezone.utc).strftime("%Y-%m-%dT%H")


def _between(df: DataFrame, column: str, start: datetime, end: datetime) -> DataFrame:
    return df.where((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))


def refresh_trading_hour(spark: SparkSession, root: str, target_root: str, hour: datetime, hours: int = 1,
                         run: str | None = None) -> DataFrame:
    """Rebuild every mart's partitions for the ``hours`` up to and with ``hour`` below ``target_root``; return the run's markers.

    ``run`` names the run for a restart; without it, everything is built anew.
    """
    end = hour.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)
    start = end - timedelta(hours=hours)
    tags = [_tag(start + timedelta(hours=k)) for k in range(hours)]
    done = f"{target_root}/_done/{run or uuid.uuid4().hex}/{tags[0]}_{tags[-1]}"
    inputs = TradingInputs(spark, root, window=(start, end))

    def with_hour(name: str) -> DataFrame:
        at = "date_hour" if name == "trading_volumes" else "timestamp"
        return build(name).withColumn("hour", F.date_format(at, "yyyy-MM-dd'T'HH"))

    def stored(name: str) -> DataFrame:
        # The schema comes from the plan (analysis only), so an hour without rows reads as empty.
        return spark.read.schema(with_hour(name).schema).parquet(f"{target_root}/{name}").where(F.col("hour").isin(tags))

    def build(name: str) -> DataFrame:
        if name == "rival_swaps":
            return rival_swaps(_between(inputs.others(), "timestamp", start, end), inputs.opps())
        if name == "deals":
            return _between(inputs.deals(), "timestamp", start, end)
        opps = _between(inputs.opps(), "timestamp", start, end)
        if name == "trading_volumes":
            return trading_volumes(_between(inputs.market(), "timestamp", start, end), opps, stored("deals").drop("hour"), inputs.fb_blocks(), inputs.config)
        others = _between(inputs.others(), "timestamp", start, end + NEXT_BLOCK_SLACK)
        return opportunity_outcomes(opps, others, landed(inputs.arb_ops, inputs.swaps), inputs.fb_blocks(),
                                    block_last_public_tx(inputs.txs, inputs.mempool_log), inputs.config, inputs.treasury())

    for name in MODELS:
        marker = f"{done}/{name}"
        if path_exists(spark, marker):
            continue
        with_hour(name).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(f"{target_root}/{name}")
        rows = {r["hour"]: r["count"] for r in stored(name).groupBy("hour").count().collect()}
        now = datetime.now(timezone.utc)
        spark.createDataFrame([(name, rows.get(tag, 0), now, tag) for tag in tags], MARKER).coalesce(
            1).write.mode("overwrite").parquet(marker)
    return spark.read.schema(MARKER).parquet(*[f"{done}/{name}" for name in MODELS])


def last_closed_hour(arb_ops: DataFrame) -> datetime | None:
    """The hour before the hour of the newest opportunity: the last one no longer filling."""
    newest = arb_ops.agg(F.max("timestamp").alias("m")).first()["m"]
    if newest is None:
        return None
    return newest.replace(minute=0, second=0, microsecond=0) - timedelta(hours=1)


def run_hourly_trading_refresh(spark: SparkSession, root: str, target_root: str | None = None,
                               hour: datetime | None = None, run: str | None = None) -> DataFrame:
    """Refresh the recent hours up to the last closed one (or ``hour``) into ``target_root`` (a new shared folder by default)."""
    target_root = target_root or job_dir(spark, "trading_marts")
    hour = hour or last_closed_hour(read_table(spark, root, "arb_ops"))
    if hour is None:
        return spark.createDataFrame([], MARKER)
    return refresh_trading_hour(spark, root, target_root, hour, RECENT_HOURS, run)
