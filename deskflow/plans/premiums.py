"""Quote premiums: how far the desk's trade quotes sit above the market.

A trade quote (ticker suffix a lifetime digit, here ``3``) is matched to the
nearest market quote (suffix ``q``) of the same pricer, side, book, second and
rounded size within 12 ms. The premium in basis points is then summarised per
hour; alerts compare the hourly p90 with per-book thresholds.

Scale: the match is an equi-join on (pricer, side, book, second, size), so the
shuffle is keyed by second and no hot book lands in one task; the window that
keeps the nearest match is partitioned by the trade quote. Quantiles are exact
(``percentile`` keeps a value-count map per group, merged map-side); the
``approx`` variant uses ``percentile_approx`` sketches for very large groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.functions.columns import round_half_even
from deskflow.operators.joins import nearest_within
from deskflow.sources.tables import read_table

TOLERANCE_US = 12_000
TRADE_SUFFIX = "3"
MARKET_SUFFIX = "q"
QUANTILES = (0.25, 0.5, 0.75, 0.9)
HOURLY_KEYS = ("hour", "host", "book", "side", "lifetime", "size")


def _quote_keys(quotes: DataFrame) -> DataFrame:
    return quotes.select(
        "timestamp", "host", "ticker", "side", "price",
        F.substring("host", 1, 4).alias("pricer"),
        F.substring("ticker", 1, 7).alias("book"),
        round_half_even("size_quote").cast("int").alias("size"),
        F.date_trunc("second", "timestamp").alias("second"),
    )


def algo_premiums(quotes: DataFrame, tolerance_us: int = TOLERANCE_US) -> DataFrame:
    """Premium of each trade quote over its nearest market quote (bps).

    Non-positive premiums are dropped before the nearest match is chosen;
    ties at the smallest gap are all kept. Repeated quotes give repeated rows.
    """
    q = _quote_keys(quotes)
    trade = q.where(F.col("ticker").endswith(TRADE_SUFFIX))
    market = q.where(F.col("ticker").endswith(MARKET_SUFFIX)).select(
        "pricer", "side", "book", "second", "size",
        F.col("timestamp").alias("m_timestamp"), F.col("price").alias("m_price"),
    )
    ratio = F.try_divide(F.col("price"), F.col("m_price"))
    premium = (
        F.when(F.col("side") == "B", (ratio - 1) * 10_000.0)
        .when(F.col("side") == "S", (1 - ratio) * 10_000.0)
    )
    matched = nearest_within(
        trade, market, on=["pricer", "side", "book", "second", "size"],
        left_ts="timestamp", right_ts="m_timestamp", tolerance_us=tolerance_us,
        rank_by=["pricer", "ticker", "side", "timestamp"],
        keep=premium > 0,
    )
    return matched.select("timestamp", "host", "ticker", "side", "size", premium.alias("premium_bps"))


def _hourly_groups(premiums: DataFrame) -> DataFrame:
    return premiums.select(
        F.date_trunc("hour", "timestamp").alias("hour"),
        "host",
        F.substring("ticker", 1, 7).alias("book"),
        "side",
        F.substring("ticker", -1, 1).alias("lifetime"),
        "size",
        "premium_bps",
    )


def premiums_hourly(premiums: DataFrame) -> DataFrame:
    """p25, p50, p75, p90 (linear interpolation), mean and count per hour and quote class."""
    g = _hourly_groups(premiums).groupBy(*HOURLY_KEYS).agg(
        F.percentile("premium_bps", list(QUANTILES)).alias("_q"),
        F.avg("premium_bps").alias("mean_bps"),
        F.count(F.lit(1)).alias("n"),
    )
    return g.select(
        *HOURLY_KEYS,
        *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)],
        "mean_bps", "n",
    )


def premiums_hourly_approx(premiums: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``premiums_hourly`` with quantiles from a sketch (rank error about 1/accuracy).

    Each quantile is a value that occurs in the group; mean and count stay exact.
    """
    g = _hourly_groups(premiums).groupBy(*HOURLY_KEYS).agg(
        F.percentile_approx("premium_bps", list(QUANTILES), accuracy).alias("_q"),
        F.avg("premium_bps").alias("mean_bps"),
        F.count(F.lit(1)).alias("n"),
    )
    return g.select(
        *HOURLY_KEYS,
        *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)],
        "mean_bps", "n",
    )


def premium_rules_frame(spark: SparkSession, rules: Sequence[tuple[str, float, bool]]) -> DataFrame:
    return spark.createDataFrame(
        [(t, float(th), bool(en)) for t, th, en in rules],
        "otc_ticker string, threshold double, enabled boolean",
    )


def premium_alerts(hourly: DataFrame, rules: DataFrame) -> DataFrame:
    """Hourly rows whose p90 exceeds an enabled threshold, and rows with no rule.

    The rule list is one row per book, so it is broadcast.
    """
    r = F.broadcast(rules.select(F.col("otc_ticker").alias("book"), "threshold", "enabled", F.lit(True).alias("_has_rule")))
    j = hourly.join(r, "book", "left")
    reason = (
        F.when(F.col("_has_rule").isNull(), F.lit("no_threshold"))
        .when(F.col("enabled") & (F.col("p90") > F.col("threshold")), F.lit("above_threshold"))
    )
    j = j.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return j.select(
        "hour", "host", "book", "side", "size", "p90", "n",
        F.when(F.col("reason") == "above_threshold", F.col("threshold")).cast("double").alias("threshold"),
        "reason",
    )


def missing_quote_days(quotes: DataFrame, start: date | None = None, end: date | None = None, chunk: int = 10) -> DataFrame:
    """Days on which a book had no quote, numbered into chunks of ``chunk`` for backfill.

    The calendar is generated per book with ``sequence`` between the first
    and last day (two scalars read once); the present days are removed with
    an anti-join on (book, day).
    """
    q = quotes.select(F.substring("ticker", 1, 7).alias("book"), F.to_date("timestamp").alias("day"))
    if start is None or end is None:
        # Two scalars, fetched once; the calendar is then built on the executors.
        lo, hi = q.agg(F.min("day"), F.max("day")).first()
        start = start if start is not None else lo
        end = end if end is not None else hi
    books = q.select("book").distinct()
    if start is None or end is None:
        return books.select("book", F.lit(None).cast("date").alias("day"), F.lit(0).alias("chunk")).limit(0)
    calendar = books.select("book", F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("day"))
    present = q.distinct()
    missing = calendar.join(present, ["book", "day"], "left_anti")
    w = Window.partitionBy("book").orderBy("day")
    return missing.select(
        "book", "day", F.floor((F.row_number().over(w) - 1) / chunk).cast("int").alias("chunk")
    )


# Example thresholds on the 90th-percentile premium per book, in bps; the
# disabled entries stay listed so they do not report as missing.
DEFAULT_PREMIUM_RULES = (
    ("ETHUSDT", 6.0, True),
    ("ETHUSDC", 6.0, True),
    ("BTCUSDT", 8.0, True),
    ("WBTCETH", 8.0, True),
    ("LINKETH", 7.0, False),
    ("AAVEETH", 7.0, False),
    ("PEPEETH", 7.0, False),
)


def run_algo_premiums(spark: SparkSession, root: str) -> DataFrame:
    return algo_premiums(read_table(spark, root, "quotes"))


def run_algo_premiums_hourly(spark: SparkSession, root: str) -> DataFrame:
    return premiums_hourly(run_algo_premiums(spark, root))


def run_algo_premiums_hourly_approx(spark: SparkSession, root: str) -> DataFrame:
    return premiums_hourly_approx(run_algo_premiums(spark, root))


def run_premium_alerts(spark: SparkSession, root: str, rules=DEFAULT_PREMIUM_RULES) -> DataFrame:
    return premium_alerts(run_algo_premiums_hourly(spark, root), premium_rules_frame(spark, rules))


def run_missing_quote_days(spark: SparkSession, root: str) -> DataFrame:
    return missing_quote_days(read_table(spark, root, "quotes"))


# DuckDB statements of the same results over the raw tables, written in the
# plain join-then-rank shape; tests compare the Spark jobs with them.
ALGO_PREMIUMS_SQL = """
WITH q AS (
  SELECT timezone('UTC', "timestamp") AS ts, host, ticker, side, price,
         left(host, 4) AS pricer, left(ticker, 7) AS book,
         CAST(round_even(size_quote, 0) AS INTEGER) AS size,
         date_trunc('second', timezone('UTC', "timestamp")) AS sec
  FROM quotes
), m AS (
  SELECT t.ts, t.host, t.ticker, t.side, t.size, t.pricer,
         abs(epoch_us(t.ts) - epoch_us(k.ts)) AS gap,
         CASE WHEN t.side = 'B' THEN (t.price / k.price - 1) * 10000
              WHEN t.side = 'S' THEN (1 - t.price / k.price) * 10000 END AS premium_bps
  FROM q t JOIN q k
    ON t.pricer = k.pricer AND t.side = k.side AND t.book = k.book
   AND t.sec = k.sec AND t.size = k.size
  WHERE right(t.ticker, 1) = '3' AND right(k.ticker, 1) = 'q'
    AND abs(epoch_us(t.ts) - epoch_us(k.ts)) <= 12000
), r AS (
  SELECT *, rank() OVER (PARTITION BY pricer, ticker, side, ts ORDER BY gap) AS rk
  FROM m WHERE premium_bps > 0
)
SELECT ts AS "timestamp", host, ticker, side, size, premium_bps FROM r WHERE rk = 1
"""

ALGO_PREMIUMS_HOURLY_SQL = f"""
WITH p AS ({ALGO_PREMIUMS_SQL})
SELECT date_trunc('hour', "timestamp") AS hour, host, left(ticker, 7) AS book, side,
       right(ticker, 1) AS lifetime, size,
       quantile_cont(premium_bps, 0.25) AS p25, quantile_cont(premium_bps, 0.5) AS p50,
       quantile_cont(premium_bps, 0.75) AS p75, quantile_cont(premium_bps, 0.9) AS p90,
       avg(premium_bps) AS mean_bps, count(*) AS n
FROM p GROUP BY ALL
"""

PREMIUM_ALERTS_SQL = f"""
WITH h AS ({ALGO_PREMIUMS_HOURLY_SQL}),
rules(otc_ticker, threshold, enabled) AS (VALUES
  ('ETHUSDT', 6.0, true), ('ETHUSDC', 6.0, true), ('BTCUSDT', 8.0, true), ('WBTCETH', 8.0, true),
  ('LINKETH', 7.0, false), ('AAVEETH', 7.0, false), ('PEPEETH', 7.0, false))
SELECT h.hour, h.host, h.book, h.side, h.size, h.p90, h.n,
       CASE WHEN r.otc_ticker IS NULL THEN NULL ELSE CAST(r.threshold AS DOUBLE) END AS threshold,
       CASE WHEN r.otc_ticker IS NULL THEN 'no_threshold' ELSE 'above_threshold' END AS reason
FROM h LEFT JOIN rules r ON r.otc_ticker = h.book
WHERE r.otc_ticker IS NULL OR (r.enabled AND h.p90 > r.threshold)
"""

MISSING_QUOTE_DAYS_SQL = """
WITH q AS (SELECT left(ticker, 7) AS book, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM quotes),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM q),
cal AS (SELECT DISTINCT q.book, CAST(d.day AS DATE) AS day
        FROM (SELECT DISTINCT book FROM q) q, b,
             LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS day) d),
m AS (SELECT * FROM cal WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.book = cal.book AND q.day = cal.day))
SELECT book, day, CAST((row_number() OVER (PARTITION BY book ORDER BY day) - 1) // 10 AS INTEGER) AS chunk FROM m
"""
