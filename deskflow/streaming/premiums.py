"""Hourly premium statistics as a stream, and the lookback refresh.

Closed-hour stream. Quotes arrive in load (``inserted_at``) order. A quote
counts only if it was loaded before its hour closed plus a grace period
(25 minutes); later quotes are ignored for good. The stream clock is the
newest load time read so far: once it passes an hour's end plus the grace,
no counted quote of that hour can still arrive, so the hour is computed once
and appended, never revised.

Each micro-batch, keyed by its batch id:

1. writes its counted quotes to ``stage/batch=<id>``, partitioned by hour;
2. records its clock in ``clock/batch=<id>``;
3. computes the hours whose deadline lies between the previous clock and
   this one from the staged quotes of just those hours (partition pruning)
   and writes them to ``out/batch=<id>``.

Every write replaces the batch's own folder, so a batch replayed after a
failure produces the same files again: the output is exactly-once. The
matching of trade and market quotes never crosses an hour (both lie in one
second), so an hour computed from its own staged rows is exact.

Lookback refresh. A scheduled run recomputes the hours starting at or after
``as_of - span`` from the quotes loaded by ``as_of`` and replaces exactly
those hour partitions (dynamic partition overwrite). The run reads the
source, never the table it writes.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.plans.premiums import algo_premiums, premiums_hourly
from deskflow.sources.sinks import path_exists
from deskflow.streaming.files import drain

GRACE = timedelta(minutes=25)
LOOKBACK_SPAN = timedelta(hours=12)


def counted_quotes(quotes: DataFrame, grace: timedelta = GRACE) -> DataFrame:
    """Quotes loaded before their hour closed plus ``grace``; the rest are lost."""
    deadline = F.date_trunc("hour", "timestamp") + F.expr("INTERVAL 1 HOUR") + F.lit(grace)
    return quotes.where(F.col("inserted_at") < deadline)


class ClosedHourPremiums:
    """Closed-hour premium statistics kept below ``root`` (stage, clock and output folders)."""

    def __init__(self, root: str, grace: timedelta = GRACE):
        self.root = root.rstrip("/")
        self.grace = grace
        self.stage = f"{self.root}/stage"
        self.clock = f"{self.root}/clock"
        self.out = f"{self.root}/out"

    def _last_clock(self, spark: SparkSession, before_batch: int | None = None):
        if not path_exists(spark, self.clock):
            return None
        clocks = spark.read.parquet(self.clock)
        if before_batch is not None:
            clocks = clocks.where(F.col("batch") < before_batch)
        return clocks.agg(F.max("clock").alias("c")).first()["c"]

    def _emit(self, spark: SparkSession, lo, hi, tag: str) -> None:
        """Compute the hours with deadline in (lo, hi] from the staged quotes and write them under ``tag``."""
        if not path_exists(spark, self.stage):
            return
        lag = int(self.grace.total_seconds()) + 3600
        hours = spark.read.parquet(self.stage)
        if lo is not None:
            hours = hours.where(F.col("hour_s") > F.unix_seconds(F.lit(lo)) - lag)
        if hi is not None:
            hours = hours.where(F.col("hour_s") <= F.unix_seconds(F.lit(hi)) - lag)
        hourly = premiums_hourly(algo_premiums(hours.drop("hour_s", "batch")))
        hourly.write.mode("overwrite").parquet(f"{self.out}/batch={tag}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = counted_quotes(batch, self.grace).withColumn(
            "hour_s", F.unix_seconds(F.date_trunc("hour", "timestamp"))
        )
        counted.write.mode("overwrite").partitionBy("hour_s").parquet(f"{self.stage}/batch={batch_id}")
        clock = batch.agg(F.max("inserted_at").alias("c")).first()["c"]
        previous = self._last_clock(spark, batch_id)
        if clock is None or (previous is not None and clock <= previous):
            clock = previous
        spark.createDataFrame([(clock,)], "clock timestamp").write.mode("overwrite").parquet(
            f"{self.clock}/batch={batch_id}"
        )
        if clock is not None and clock != previous:
            self._emit(spark, previous, clock, str(batch_id))

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Process every quote landed so far, then stop; call again when more land."""
        drain(stream.writeStream.foreachBatch(self.process), checkpoint)

    def close_input(self, spark: SparkSession) -> None:
        """At the end of the input: emit the hours whose deadline the clock never reached.

        Only for a source that is finished; a later quote of such an hour
        would otherwise be lost without its hour ever being emitted.
        """
        last = self._last_clock(spark)
        self._emit(spark, last, None, "closed")

    def read(self, spark: SparkSession) -> DataFrame:
        """Every hour emitted so far."""
        if not path_exists(spark, self.out):
            return premiums_hourly(algo_premiums(spark.createDataFrame([], QUOTE_COLUMNS)))
        return spark.read.parquet(self.out).drop("batch")


QUOTE_COLUMNS = "timestamp timestamp, host string, ticker string, side string, price double, size_quote double"


def refresh_premium_hours(
    quotes: DataFrame, table: str, as_of: datetime, span: timedelta = LOOKBACK_SPAN
) -> None:
    """Recompute the hours from ``as_of - span`` on and replace them in ``table``.

    Quotes loaded after ``as_of`` are not seen, so a run is reproducible.
    The table is partitioned by hour (``hour_s``, epoch seconds); only the
    recomputed hours are written. Trade and market quotes both come from
    these hours, so their quotes are read from the source once and kept for
    the run, on disk where memory is short.
    """
    spark = quotes.sparkSession
    start = (as_of - span).replace(minute=0, second=0, microsecond=0)
    if as_of - span > start:
        start = start + timedelta(hours=1)
    seen = quotes.where((F.col("inserted_at") <= F.lit(as_of)) & (F.col("timestamp") >= F.lit(start))).select(
        "timestamp", "host", "ticker", "side", "price", "size_quote"
    )
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    seen.persist()
    try:
        seen.count()  # fills it; both sides of the match, which start together, would each read the source otherwise
        hourly = premiums_hourly(algo_premiums(seen))
        hourly.withColumn("hour_s", F.unix_seconds("hour")).repartition("hour_s").write.mode(
            "overwrite"
        ).partitionBy("hour_s").parquet(table)
    finally:
        seen.unpersist()
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_premium_hours(spark: SparkSession, table: str) -> DataFrame:
    """The stored hourly table with its columns in the usual order."""
    df = spark.read.parquet(table)
    cols = ["hour", "host", "book", "side", "lifetime", "size", "p25", "p50", "p75", "p90", "mean_bps", "n"]
    return df.select(*cols)

