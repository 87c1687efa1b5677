"""Stream jobs over small hand-built inputs: restarts, replays and late rows."""

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from deskflow.plans.premiums import algo_premiums, premiums_hourly
from deskflow.streaming.premiums import ClosedHourPremiums, read_premium_hours, refresh_premium_hours
from tests.oracle import spark_rows

T0 = datetime(2024, 3, 5, 10, 0, 0)
QUOTE_SCHEMA = (
    "timestamp timestamp, host string, ticker string, side string, price double, size_quote double, "
    "inserted_at timestamp"
)


def _quotes(spark):
    rows = []
    for h in range(3):
        for k in range(4):
            ts = T0 + timedelta(hours=h, minutes=k, milliseconds=100)
            load = ts + timedelta(seconds=5)
            rows.append((ts, "ab01-x", "ETHUSDT3", "B", 101.0 + k + h, 10.0, load))
            rows.append((ts + timedelta(milliseconds=4), "ab01-x", "ETHUSDTq", "B", 100.0, 10.2, load))
    # A trade quote of 10:00 loaded at 11:40: past the 25-minute grace, so lost.
    late = T0 + timedelta(minutes=30, milliseconds=100)
    rows.append((late, "ab01-x", "ETHUSDT3", "B", 150.0, 10.0, T0 + timedelta(hours=1, minutes=40)))
    rows.append((late + timedelta(milliseconds=2), "ab01-x", "ETHUSDTq", "B", 100.0, 10.0, T0 + timedelta(minutes=31)))
    # A repeat that differs only in load time counts twice, as in the batch job.
    rows.append(rows[0][:6] + (rows[0][6] + timedelta(minutes=1),))
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def _land(df, folder, order_col, cuts):
    """Write ``df`` in slices at the given cut values of ``order_col``; yield after each."""
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        part = df
        if bounds[i] is not None:
            part = part.where(F.col(order_col) > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col(order_col) <= F.lit(bounds[i + 1]))
        part.write.parquet(f"{folder}/slice-{i:03d}")
        yield


def test_closed_hour_replayed_batch_writes_the_same_rows(spark):
    quotes = _quotes(spark)
    job = ClosedHourPremiums(os.path.join(tempfile.mkdtemp(prefix="replay-"), "t"))
    job.process(quotes, 0)
    first = spark_rows(job.read(spark))
    job.process(quotes, 0)
    assert spark_rows(job.read(spark)) == first


def test_lookback_replaces_recent_hours_only(spark):
    quotes = _quotes(spark)
    table = os.path.join(tempfile.mkdtemp(prefix="lookback-"), "t")
    refresh_premium_hours(quotes, table, T0 + timedelta(hours=1, minutes=10))
    refresh_premium_hours(quotes, table, T0 + timedelta(hours=4), span=timedelta(hours=2))
    got = spark_rows(read_premium_hours(spark, table))
    # 10:00 was computed once, before the late quote arrived at 11:40; later hours see everything.
    early = quotes.where(F.col("inserted_at") <= F.lit(T0 + timedelta(hours=1, minutes=10)))
    want = premiums_hourly(algo_premiums(early)).where(F.col("hour") == T0).unionByName(
        premiums_hourly(algo_premiums(quotes)).where(F.col("hour") > T0)
    )
    assert got == spark_rows(want)


def test_lookback_reads_each_quote_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def read(price):
        reads.add(1)
        return price

    quotes = _quotes(spark)
    # Not deterministic, so that Spark runs it for every row that the refresh reads.
    counted = quotes.withColumn("price", F.udf(read, "double").asNondeterministic()("price"))
    table = os.path.join(tempfile.mkdtemp(prefix="lookback-"), "t")
    refresh_premium_hours(counted, table, T0 + timedelta(hours=4))
    assert reads.value == quotes.count()
    assert spark_rows(read_premium_hours(spark, table)) == spark_rows(premiums_hourly(algo_premiums(quotes)))
