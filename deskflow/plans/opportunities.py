"""The bot's opportunity feed: typed copy, valuation, data tests and alerts.

``arb_ops`` holds six feeds (setup and chain) of opportunities the bot found,
with repeats that differ only in load time. The typed copy keeps one row per
distinct source row and clamps bribes to the unsigned 64-bit range; the
valued table adds USD size, gross profit, fees and a bribe rank per block.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.functions.columns import clamp_uint64, hours_between
from deskflow.operators.aggregates import funnel
from deskflow.operators.windows import top_per_group
from deskflow.plans.hedges import SUCCESSFUL_HEDGES_SQL, successful_hedges
from deskflow.session import job_dir
from deskflow.sources.incremental import append_new, changed_days
from deskflow.sources.tables import read_table

ARB_OPS_COLUMNS = (
    "setup", "chain", "x", "hash", "host", "timestamp", "block_number", "symbol_base", "symbol_quote",
    "source_dex", "is_dex_buying", "mined", "is_canceled", "size", "price_dex", "price_cex",
    "price_eth_usd", "price_btc_usd", "profit_usd", "gas_used", "gas_price", "bribe",
)

# Pairs the desk treats as liquid; every other pair is 'Illiquid'.
LIQUID_PAIRS = (
    "WETHWBTC", "BTCUSDC", "WBTCUSDC", "WBTCUSDT", "BTCUSDT", "BTCDAI", "ETHUSDT", "ETHBTC",
    "ETHWBTC", "ETHUSDC", "ETHDAI", "BNBUSDT", "BNBUSDC",
)
# DEX name given to Arbitrum rows that arrive without one.
ARB_DEFAULT_DEX = "uniswap_V3_500"


def typed_arb_ops(arb_ops: DataFrame) -> DataFrame:
    """Source rows in the target shape: load time dropped, bribe clamped."""
    return arb_ops.select(*[clamp_uint64("bribe").alias("bribe") if c == "bribe" else F.col(c) for c in ARB_OPS_COLUMNS])


def distinct_arb_ops(arb_ops: DataFrame) -> DataFrame:
    """One row per distinct source row, rows differing only in ``inserted_at`` merged."""
    return typed_arb_ops(arb_ops).distinct()


def copy_arb_ops(spark: SparkSession, arb_ops: DataFrame, target: str) -> int:
    """Append the delivered rows that the copy at ``target`` lacks, whatever their age; return their number.

    The table is partitioned by day of ``timestamp``, so late rows land in their own day.
    """
    new, note = changed_days(arb_ops, F.to_date("timestamp"), f"{target}/_state")
    if new is None:
        return 0
    added = append_new(spark, distinct_arb_ops(new).withColumn("day", F.to_date("timestamp")), target, ARB_OPS_COLUMNS, ["day"])
    note()
    return added


def read_arb_ops_copy(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*ARB_OPS_COLUMNS)


def arb_opportunities(arb_ops: DataFrame) -> DataFrame:
    """Clean, value and rank opportunities.

    Dry runs and cancelled rows are dropped. ``tx_rank`` numbers rows by USD
    bribe within block, pair, side and DEX (chain is not part of that key).
    """
    d = distinct_arb_ops(arb_ops).where((F.col("hash") != "dryRun") & ~F.col("is_canceled")).drop("is_canceled")
    d = d.withColumn(
        "source_dex",
        F.when((F.col("chain") == "ARB") & (F.col("source_dex") == ""), F.lit(ARB_DEFAULT_DEX)).otherwise(F.col("source_dex")),
    )
    fx = (
        F.when(F.col("symbol_quote").isin("WBTC", "BTC"), F.col("price_btc_usd"))
        .when(F.col("symbol_quote") == "ETH", F.col("price_eth_usd"))
        .otherwise(F.lit(1.0))
    )
    selling = F.col("is_dex_buying") == 0
    size_usd = F.when(selling, F.col("size") * fx).otherwise(F.col("size") * F.col("price_cex") * fx)
    gross = F.when(
        selling, F.try_divide((F.col("price_dex") - F.col("price_cex")) * F.col("size"), F.col("price_dex")) * fx
    ).otherwise((F.col("price_cex") - F.col("price_dex")) * F.col("size") * fx)
    d = d.withColumns({
        "pair": F.concat("symbol_base", "symbol_quote"),
        "size_usd": size_usd,
        "gross_profit": gross,
        "base_fee_usd": F.col("gas_used") * F.col("gas_price").cast("double") * F.lit(1e-18) * F.col("price_eth_usd"),
        "bribe_usd": F.col("bribe").cast("double") * F.lit(1e-18) * F.col("price_eth_usd"),
    })
    d = d.withColumn("pair_class", F.when(F.col("pair").isin(*LIQUID_PAIRS), "Liquid").otherwise("Illiquid"))
    w = Window.partitionBy("block_number", "pair", "is_dex_buying", "source_dex").orderBy(
        F.col("bribe_usd").desc(), "x", "hash", "host", "setup", "chain", "timestamp"
    )
    return d.withColumn("tx_rank", F.row_number().over(w))


def arb_ops_quality_check(arb_ops: DataFrame) -> DataFrame:
    """Violation counts of five data tests, every row counted."""
    hash_ok = (F.col("hash") == "") | (F.col("hash") == "dryRun") | F.col("hash").rlike("^0x[0-9a-f]{64}$")
    checks = [
        ("profit_usd_not_null", F.col("profit_usd").isNull()),
        ("price_eth_usd_positive", F.col("price_eth_usd") <= 0),
        ("chain_accepted", ~F.col("chain").isin("ETH", "BSC", "ARB")),
        ("bribe_fits_uint64", F.col("bribe").cast("decimal(38,0)") > F.lit("18446744073709551615").cast("decimal(38,0)")),
        ("hash_accepted", ~hash_ok),
    ]
    counts = arb_ops.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks])
    stack = F.inline(F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).alias("violations")) for name, _ in checks]))
    return counts.select(stack)


def sent_tx_profit(opps: DataFrame) -> DataFrame:
    """Per sent hash, its highest-bribe opportunity and the expected net result."""
    sent = opps.where(F.col("hash").startswith("0x"))
    mined = sent.groupBy("hash").agg(F.bool_or("mined").alias("mined"))
    best = top_per_group(sent, ["hash"], [F.col("bribe_usd").desc(), F.col("x").asc(), F.col("gross_profit").asc()])
    best = best.select(
        "hash", "chain", "pair", "x", "size_usd", "gross_profit", "base_fee_usd", "bribe_usd",
        (F.col("gross_profit") - F.col("base_fee_usd") - F.col("bribe_usd")).alias("net_usd"),
    )
    return best.join(mined, "hash")


def heartbeat_rules_from(opps: DataFrame, arb_ops_hours: int = 2, deals_hours: int = 100, host_deals_hours: int = 3):
    """Default watch rules: every host and pair seen, with the given limits.

    Returns (host rules, pair rules) DataFrames with columns
    (host, enabled, deals_limit) and (host, pair, enabled, deals, arb_ops).
    """
    hosts = opps.select("host").distinct().select(
        "host", F.lit(True).alias("enabled"), F.lit(host_deals_hours).alias("deals_limit")
    )
    pairs = opps.select("host", "pair").distinct().select(
        "host", "pair", F.lit(True).alias("enabled"), F.lit(deals_hours).alias("deals"), F.lit(arb_ops_hours).alias("arb_ops")
    )
    return hosts, pairs


def heartbeat_alerts(opps: DataFrame, host_rules: DataFrame, pair_rules: DataFrame, as_of: datetime) -> DataFrame:
    """Hosts and pairs quiet for at least their limit, or never seen.

    The latest times are one aggregate per (host, pair) and per host; the
    rules are left-joined to them, so every enabled rule is judged.
    """
    seen = opps.where(F.col("timestamp") < F.lit(as_of))
    per_pair = seen.groupBy("host", "pair").agg(
        F.max("timestamp").alias("last_arb"), F.max(F.when(F.col("mined"), F.col("timestamp"))).alias("last_deal")
    )
    per_host = seen.groupBy("host").agg(F.max(F.when(F.col("mined"), F.col("timestamp"))).alias("last_at"))
    hosts = host_rules.where(F.col("enabled"))
    pairs = pair_rules.where(F.col("enabled")).join(hosts.select("host"), "host", "left_semi")
    pj = pairs.join(per_pair, ["host", "pair"], "left")

    def breach(last, limit, kind):
        since = hours_between(F.col(last), F.lit(as_of))
        return pj.select(
            "host", "pair", F.lit(kind).alias("kind"), F.col(last).alias("last_at"),
            since.alias("hours_since"), F.col(limit).cast("int").alias("limit_hours"),
        ).where(F.col("hours_since").isNull() | (F.col("hours_since") >= F.col("limit_hours")))

    hj = hosts.join(per_host, "host", "left")
    since = hours_between(F.col("last_at"), F.lit(as_of))
    host_rows = hj.select(
        "host", F.lit(None).cast("string").alias("pair"), F.lit("host_deals").alias("kind"), "last_at",
        since.alias("hours_since"), F.col("deals_limit").cast("int").alias("limit_hours"),
    ).where(F.col("hours_since").isNull() | (F.col("hours_since") >= F.col("limit_hours")))
    return breach("last_arb", "arb_ops", "arb_ops").unionByName(breach("last_deal", "deals", "deals")).unionByName(host_rows)


def opportunity_funnel(opps: DataFrame, trade_hedges: DataFrame) -> DataFrame:
    """Found, sent, mined and hedged opportunities per day and chain.

    The hedged hashes are reduced to distinct values before the join; each
    stage keeps the opportunities that passed the stages before it.
    """
    hedged = trade_hedges.select(F.col("tx_hash").alias("hash")).distinct().withColumn("_hedged", F.lit(True))
    o = opps.join(hedged, "hash", "left").withColumn("day", F.to_date("timestamp"))
    sent = F.col("hash").startswith("0x")
    stages = [("found", F.lit(True)), ("sent", sent), ("mined", F.col("mined")), ("hedged", F.col("_hedged").isNotNull())]
    return funnel(o, ["day", "chain"], stages, "size_usd", distinct="x", count_name="opportunities",
                  volume_name="volume_usd", pct_name="pct_of_found")


def _max_timestamp(df: DataFrame, column: str):
    return df.agg(F.max(column).alias("m")).first()["m"]


def run_raw_copy_arb_ops(spark: SparkSession, root: str, increments: int = 3) -> DataFrame:
    """Copy the feed in several increments (split by load time) into a new table."""
    source = read_table(spark, root, "arb_ops")
    bounds = source.agg(F.min("inserted_at").alias("lo"), F.max("inserted_at").alias("hi")).first()
    target = job_dir(spark, "arb_ops_copy") + "/table"
    if bounds["lo"] is not None:
        span = bounds["hi"] - bounds["lo"]
        for k in range(1, increments + 1):
            upto = bounds["hi"] if k == increments else bounds["lo"] + span * k / increments
            copy_arb_ops(spark, source.where(F.col("inserted_at") <= F.lit(upto)), target)
        return read_arb_ops_copy(spark, target)
    return typed_arb_ops(source)


def run_arb_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return arb_opportunities(read_table(spark, root, "arb_ops"))


def run_arb_ops_quality_check(spark: SparkSession, root: str) -> DataFrame:
    return arb_ops_quality_check(read_table(spark, root, "arb_ops"))


def run_sent_tx_profit(spark: SparkSession, root: str) -> DataFrame:
    return sent_tx_profit(run_arb_opportunities(spark, root))


def run_heartbeat_alerts(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Heartbeat over the whole feed; ``as_of`` defaults to one hour after the newest row."""
    opps = run_arb_opportunities(spark, root)
    if as_of is None:
        newest = _max_timestamp(opps, "timestamp")
        as_of = newest + timedelta(hours=1)
    hosts, pairs = heartbeat_rules_from(opps)
    return heartbeat_alerts(opps, hosts, pairs, as_of)


def run_opportunity_funnel(spark: SparkSession, root: str) -> DataFrame:
    hedges = successful_hedges(read_table(spark, root, "http_dumps")).where(F.col("kind") == "trade")
    return opportunity_funnel(run_arb_opportunities(spark, root), hedges)


ARB_OPS_DISTINCT_SQL = """
SELECT DISTINCT setup, chain, x, hash, host, timezone('UTC', "timestamp") AS "timestamp", block_number,
       symbol_base, symbol_quote, source_dex, is_dex_buying, mined, is_canceled, size, price_dex, price_cex,
       price_eth_usd, price_btc_usd, profit_usd, gas_used, gas_price,
       CAST(least(CAST(bribe AS DECIMAL(38,0)), CAST('18446744073709551615' AS DECIMAL(38,0))) AS DECIMAL(20,0)) AS bribe
FROM arb_ops
"""

RAW_COPY_ARB_OPS_SQL = ARB_OPS_DISTINCT_SQL

ARB_OPPORTUNITIES_SQL = f"""
WITH d AS (SELECT * EXCLUDE (is_canceled, source_dex),
                  CASE WHEN chain = 'ARB' AND source_dex = '' THEN 'uniswap_V3_500' ELSE source_dex END AS source_dex
           FROM ({ARB_OPS_DISTINCT_SQL}) WHERE hash <> 'dryRun' AND NOT is_canceled),
v AS (
  SELECT *, symbol_base || symbol_quote AS pair,
    CASE WHEN symbol_quote IN ('WBTC', 'BTC') THEN price_btc_usd WHEN symbol_quote = 'ETH' THEN price_eth_usd ELSE 1.0 END AS fx
  FROM d)
SELECT setup, chain, x, hash, host, "timestamp", block_number, symbol_base, symbol_quote, source_dex,
       is_dex_buying, mined, size, price_dex, price_cex, price_eth_usd, price_btc_usd, profit_usd, gas_used,
       gas_price, bribe, pair,
       CASE WHEN is_dex_buying = 0 THEN size * fx ELSE size * price_cex * fx END AS size_usd,
       CASE WHEN is_dex_buying = 0 THEN (price_dex - price_cex) * size / price_dex * fx
            ELSE (price_cex - price_dex) * size * fx END AS gross_profit,
       gas_used * CAST(gas_price AS DOUBLE) * 1e-18 * price_eth_usd AS base_fee_usd,
       CAST(bribe AS DOUBLE) * 1e-18 * price_eth_usd AS bribe_usd,
       CASE WHEN pair IN ('WETHWBTC', 'BTCUSDC', 'WBTCUSDC', 'WBTCUSDT', 'BTCUSDT', 'BTCDAI', 'ETHUSDT', 'ETHBTC',
                          'ETHWBTC', 'ETHUSDC', 'ETHDAI', 'BNBUSDT', 'BNBUSDC') THEN 'Liquid' ELSE 'Illiquid' END AS pair_class,
       CAST(row_number() OVER (PARTITION BY block_number, pair, is_dex_buying, source_dex
                               ORDER BY CAST(bribe AS DOUBLE) * 1e-18 * price_eth_usd DESC, x, hash, host, setup, chain, "timestamp") AS INTEGER) AS tx_rank
FROM v
"""

ARB_OPS_QUALITY_CHECK_SQL = """
SELECT 'profit_usd_not_null' AS "check", count(*) FILTER (WHERE profit_usd IS NULL) AS violations FROM arb_ops
UNION ALL SELECT 'price_eth_usd_positive', count(*) FILTER (WHERE price_eth_usd <= 0) FROM arb_ops
UNION ALL SELECT 'chain_accepted', count(*) FILTER (WHERE chain NOT IN ('ETH', 'BSC', 'ARB')) FROM arb_ops
UNION ALL SELECT 'bribe_fits_uint64', count(*) FILTER (WHERE CAST(bribe AS DECIMAL(38,0)) > CAST('18446744073709551615' AS DECIMAL(38,0))) FROM arb_ops
UNION ALL SELECT 'hash_accepted', count(*) FILTER (WHERE NOT (hash = '' OR hash = 'dryRun' OR regexp_full_match(hash, '0x[0-9a-f]{64}'))) FROM arb_ops
"""

SENT_TX_PROFIT_SQL = f"""
WITH o AS ({ARB_OPPORTUNITIES_SQL}),
s AS (SELECT *, row_number() OVER (PARTITION BY hash ORDER BY bribe_usd DESC, x, gross_profit) AS rn,
             bool_or(mined) OVER (PARTITION BY hash) AS any_mined
      FROM o WHERE starts_with(hash, '0x'))
SELECT hash, chain, pair, x, size_usd, gross_profit, base_fee_usd, bribe_usd,
       gross_profit - base_fee_usd - bribe_usd AS net_usd, any_mined AS mined
FROM s WHERE rn = 1
"""

HEARTBEAT_ALERTS_SQL = f"""
WITH o AS ({ARB_OPPORTUNITIES_SQL}),
a AS (SELECT date_trunc('hour', max("timestamp")) + INTERVAL 1 HOUR AS h0, max("timestamp") + INTERVAL 1 HOUR AS as_of FROM o),
pr AS (SELECT host, pair, max("timestamp") AS last_arb, max("timestamp") FILTER (WHERE mined) AS last_deal
       FROM o GROUP BY ALL),
hr AS (SELECT host, max("timestamp") FILTER (WHERE mined) AS last_at FROM o GROUP BY ALL),
p AS (
  SELECT host, pair, 'arb_ops' AS kind, last_arb AS last_at,
         CAST((epoch_us(date_trunc('hour', (SELECT as_of FROM a))) - epoch_us(date_trunc('hour', last_arb))) // 3600000000 AS BIGINT) AS hours_since,
         2 AS limit_hours FROM pr
  UNION ALL
  SELECT host, pair, 'deals', last_deal,
         CAST((epoch_us(date_trunc('hour', (SELECT as_of FROM a))) - epoch_us(date_trunc('hour', last_deal))) // 3600000000 AS BIGINT),
         100 FROM pr
  UNION ALL
  SELECT host, NULL, 'host_deals', last_at,
         CAST((epoch_us(date_trunc('hour', (SELECT as_of FROM a))) - epoch_us(date_trunc('hour', last_at))) // 3600000000 AS BIGINT),
         3 FROM hr)
SELECT host, pair, kind, last_at, hours_since, CAST(limit_hours AS INTEGER) AS limit_hours
FROM p WHERE hours_since IS NULL OR hours_since >= limit_hours
"""

OPPORTUNITY_FUNNEL_SQL = f"""
WITH o AS ({ARB_OPPORTUNITIES_SQL}),
h AS (SELECT DISTINCT tx_hash FROM ({SUCCESSFUL_HEDGES_SQL}) WHERE kind = 'trade'),
s AS (SELECT o.*, CAST(o."timestamp" AS DATE) AS day, starts_with(o.hash, '0x') AS sent, h.tx_hash IS NOT NULL AS hedged
      FROM o LEFT JOIN h ON h.tx_hash = o.hash),
st(stage, stage_name) AS (VALUES (1, 'found'), (2, 'sent'), (3, 'mined'), (4, 'hedged')),
f AS (SELECT s.*, st.stage, st.stage_name,
             (st.stage = 1 OR (st.stage = 2 AND sent) OR (st.stage = 3 AND sent AND mined)
              OR (st.stage = 4 AND sent AND mined AND hedged)) AS inside
      FROM s, st),
g AS (SELECT day, chain, stage, stage_name,
             count(DISTINCT CASE WHEN inside THEN x END) AS opportunities,
             coalesce(sum(CASE WHEN inside THEN size_usd END), 0) AS volume_usd,
             count(DISTINCT x) AS found
      FROM f GROUP BY ALL)
SELECT day, chain, stage, stage_name, opportunities, volume_usd, 100.0 * opportunities / found AS pct_of_found FROM g
"""

