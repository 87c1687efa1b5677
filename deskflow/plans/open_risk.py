"""Transactions that left the desk with an open position."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.columns import micros_between
from deskflow.plans.opportunities import ARB_OPPORTUNITIES_SQL, arb_opportunities
from deskflow.sources.tables import read_table

# How soon after a trade is found its hedge has to be made.
HEDGE_LIMIT = timedelta(seconds=60)
# Deal ids of trade hedges hold one of these; fee and bribe records don't.
TRADE_HEDGE = "-r-[31]"


def unhedged_alerts(opportunities: DataFrame, otc: DataFrame, as_of: datetime, limit: timedelta = HEDGE_LIMIT) -> DataFrame:
    """Mined transactions without a trade hedge within ``limit`` of being found, with the later hedge if one came by ``as_of``.

    Opportunities are reduced to one row per transaction first, so each hedge record meets one row.
    """
    sent = opportunities.where(F.col("hash").startswith("0x")).groupBy("hash").agg(
        F.max("chain").alias("chain"), F.max("host").alias("host"), F.min("timestamp").alias("found_at"),
        F.max("size_usd").alias("size_usd"), F.bool_or("mined").alias("mined"),
    )
    due = sent.where("mined").withColumn("due_at", F.col("found_at") + F.lit(limit)).where(F.col("due_at") <= F.lit(as_of)).drop("mined")
    hedges = otc.where(F.col("user_deal_id").rlike(TRADE_HEDGE) & (F.col("ts") <= F.lit(as_of))).select(F.col("user_comment").alias("hash"), "ts")
    late = F.min(F.when(F.col("ts") > F.col("due_at"), F.col("ts")))
    found = due.join(hedges, "hash", "left").groupBy("hash", "chain", "host", "found_at", "size_usd").agg(
        late.alias("hedged_at"), F.count_if(F.col("ts").between(F.col("found_at"), F.col("due_at"))).alias("in_time"))
    return found.where("in_time = 0").drop("in_time").withColumn("delay_s", micros_between("found_at", "hedged_at") / 1e6)


def run_unhedged_alerts(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Alerts as of the newest record of the OTC venue, unless ``as_of`` says otherwise."""
    otc = read_table(spark, root, "otc")
    as_of = as_of or otc.agg(F.max("ts")).first()[0] or datetime.now()
    return unhedged_alerts(arb_opportunities(read_table(spark, root, "arb_ops")), otc, as_of)


UNHEDGED_ALERTS_SQL = f"""
WITH latest AS (SELECT max(ts) AS as_of FROM otc),
h AS (SELECT user_comment AS hash, ts FROM otc WHERE contains(user_deal_id, '-r-3') OR contains(user_deal_id, '-r-1')),
s AS (SELECT hash, max(chain) AS chain, max(host) AS host, min("timestamp") AS found_at, max(size_usd) AS size_usd
      FROM ({ARB_OPPORTUNITIES_SQL}) WHERE hash LIKE '0x%' GROUP BY hash HAVING bool_or(mined))
SELECT *, date_diff('microsecond', found_at, hedged_at) / 1e6 AS delay_s FROM (
  SELECT s.*, (SELECT min(ts) FROM h WHERE h.hash = s.hash AND ts > found_at + INTERVAL 60 SECOND) AS hedged_at
  FROM s, latest WHERE found_at + INTERVAL 60 SECOND <= as_of
    AND NOT EXISTS (SELECT 1 FROM h WHERE h.hash = s.hash AND ts BETWEEN found_at AND found_at + INTERVAL 60 SECOND))
"""
