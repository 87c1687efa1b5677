"""Hedges at the OTC venue and the bot's timing events.

``http_dumps`` are the requests the bot sent to the venue, ``metric_records``
its timing events, ``otc`` the venue's own records of trades and fees. The jobs
stage these, measure latency from finding a trade to the venue's answer, split
hedges by kind and raise latency and stale-price alerts.

Scale: event tables are reduced to one row per (transaction, block, instance,
event) before any join, so a join never multiplies raw event rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.columns import first_like, like_any, ms_between, parse_double_text, round_half_even
from deskflow.operators.joins import nearest_asof
from deskflow.operators.windows import top_per_group
from deskflow.sources.tables import read_table

# The seven timing events the desk stages; others are noise.
TRADE_EVENTS = ("FoundManagerTx", "FoundTrade", "HttpStart", "SendOtc", "ParseHash", "ParseDone", "NetworkDelay")
# Order-id markers in request bodies, in priority order: trade, base fee, bribe.
HEDGE_KINDS = (("%-r-3%", "trade"), ("%_mf-0%", "fee"), ("%_mb-0%", "bribe"))
FEE_MARKERS = {"fee": "%_mf-0%", "bribe": "%_mb-0%"}
# Pairs whose venue price is quoted the other way round and is inverted.
INVERTED_PAIRS = (
    "WBTCETH", "DAIETH", "USDTETH", "USDCETH", "USDCWBTC", "USDTWBTC",
    "ETHNEXO", "ETHRLC", "ETHAAVE", "ETHMATIC", "ETHAPE", "ETHLDO",
)


def trade_events(metric_records: DataFrame) -> DataFrame:
    """The seven timing events, with ``time_delta`` and ``value`` in milliseconds."""
    return metric_records.where(F.col("event").isin(*TRADE_EVENTS)).select(
        "setup", "chain", "tag", "event", "instance", "block_height", "tx_hash", "time_app",
        (F.col("time_delta") * 1000.0).alias("time_delta"), (F.col("value") * 1000.0).alias("value"),
    )


def _no_result_type(body):
    t = F.get_json_object(body, "$.result[0].type")
    return t.isNull() | (t == "")


def successful_hedges(http_dumps: DataFrame) -> DataFrame:
    """Accepted requests (HTTP 200, success, no result type) tagged trade, fee or bribe."""
    body = F.col("body")
    ok = (F.col("status") == 200) & body.contains('"success":true') & _no_result_type(body)
    kind = first_like(body, HEDGE_KINDS)
    return http_dumps.where(ok).withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "setup", "chain", "instance", "tx_hash", "kind", "start", "finish", "body", "post"
    )


def _earliest(events: DataFrame, keys, wanted: dict[str, tuple[str, str]]) -> DataFrame:
    """Per key, for each ``name: (event, value)``, ``value`` of the earliest such event.

    Ties on time go to the smallest value. All events share one scan and one
    aggregation: each output is a conditional minimum over its own event.
    """
    names = sorted({ev for ev, _ in wanted.values()})
    return events.where(F.col("event").isin(*names)).groupBy(*keys).agg(*[
        F.min(F.when(F.col("event") == ev, F.struct(F.col("time_app"), F.col(value).alias("v")))).getField("v").alias(name)
        for name, (ev, value) in wanted.items()
    ])


def hedge_latency(hedges: DataFrame, events: DataFrame, otc: DataFrame, arb_ops: DataFrame) -> DataFrame:
    """The timing chain of each hedged transaction, in milliseconds."""
    trade = hedges.where(F.col("kind") == "trade").select(
        "tx_hash", "setup", "chain", F.col("start").alias("hedge_start"), "finish"
    )
    starts = events.where(F.col("event") == "HttpStart").select(
        "tx_hash", "block_height", F.col("instance").alias("event_instance"),
        F.col("time_app").alias("tx_sent_at"), F.col("time_delta").alias("tx_sent_ms"),
    )
    start_order = [F.col(c).asc_nulls_last() for c in ("event_instance", "block_height", "tx_sent_ms")]
    # Each request is matched to the HttpStart nearest in time within its
    # transaction (an as-of search, not every request against every start);
    # starts at one instant are first cut to the one the tie order prefers.
    timed = top_per_group(starts.where(F.col("tx_sent_at").isNotNull()), ["tx_hash", "tx_sent_at"], start_order)
    nearest = nearest_asof(trade.where(F.col("hedge_start").isNotNull()), timed, ["tx_hash"],
                           "hedge_start", "tx_sent_at", ["block_height", "event_instance", "tx_sent_ms"])
    pairs = nearest.where(F.col("tx_sent_at").isNotNull()).withColumn(
        "_gap", F.abs(F.unix_micros("tx_sent_at") - F.unix_micros("hedge_start"))
    )
    # Remaining ties prefer answered hedges and known values: nulls sort last.
    best = top_per_group(pairs, ["tx_hash"], [
        F.col(c).asc_nulls_last() for c in (
            "_gap", "tx_sent_at", "hedge_start", "finish", "event_instance",
            "block_height", "tx_sent_ms", "setup", "chain",
        )
    ]).drop("_gap")
    # A transaction whose requests or starts all lack a time has no distance
    # to rank by; its earliest start and earliest request still make its row.
    untimed = trade.join(best.select("tx_hash"), "tx_hash", "left_anti")
    first_start = top_per_group(starts, ["tx_hash"], [F.col("tx_sent_at").asc_nulls_last(), *start_order])
    first_hedge = top_per_group(untimed, ["tx_hash"], [
        F.col(c).asc_nulls_last() for c in ("hedge_start", "finish", "setup", "chain")
    ])
    best = best.unionByName(first_hedge.join(first_start, "tx_hash"))
    best = best.withColumn("answer_ms", ms_between("hedge_start", "finish"))

    tx_keys = ["tx_hash", "block_height", "instance"]
    per_tx = _earliest(events, tx_keys, {
        "trade_found_ms": ("FoundTrade", "time_delta"), "courier_ms": ("SendOtc", "time_delta"),
    })
    blk_keys = ["block_height", "instance"]
    per_block = _earliest(events, blk_keys, {
        "parse_start_ms": ("ParseHash", "time_delta"), "parse_done_ms": ("ParseDone", "time_delta"),
        "log_received_ms": ("NetworkDelay", "value"),
    })

    otc_rows = otc.where(like_any("user_deal_id", ["%-r-3%", "%-r1back%"]))
    latest_otc = top_per_group(
        otc_rows, ["user_comment"], [F.col("ts").desc(), F.col("user_deal_id").desc(), F.col("type").desc()]
    ).select(
        F.col("user_comment").alias("tx_hash"),
        F.when(F.col("user_deal_id").contains("back"), F.lit("REORG")).otherwise(F.col("type")).alias("tx_type"),
    )
    hosts = arb_ops.groupBy(F.col("hash").alias("tx_hash")).agg(F.max("host").alias("bot_host"))

    out = best.withColumn("instance", F.col("event_instance"))
    out = out.join(per_tx, tx_keys, "left").join(per_block, blk_keys, "left")
    out = out.join(latest_otc, "tx_hash", "left").join(hosts, "tx_hash", "left")
    zero = F.lit(0.0)
    return out.select(
        "tx_hash", "block_height", "event_instance", "setup", "chain", "hedge_start", "answer_ms",
        "tx_sent_at", "tx_sent_ms",
        F.coalesce("trade_found_ms", zero).alias("trade_found_ms"),
        F.coalesce("courier_ms", zero).alias("courier_ms"),
        F.coalesce("parse_start_ms", zero).alias("parse_start_ms"),
        F.coalesce("parse_done_ms", zero).alias("parse_done_ms"),
        F.coalesce("log_received_ms", zero).alias("log_received_ms"),
        "tx_type", "bot_host",
    )


def fee_latency(hedges: DataFrame, events: DataFrame, arb_ops: DataFrame, kind: str = "fee") -> DataFrame:
    """From finding the manager transaction to the fee or bribe request, and to the answer."""
    h = hedges.where(F.col("body").like(FEE_MARKERS[kind])).select(
        "tx_hash", "setup", "chain", F.col("start").alias("processed_at"), F.col("finish").alias("answered_at")
    )
    mgr = events.where(F.col("event") == "FoundManagerTx")
    mgr = top_per_group(mgr, ["tx_hash", "setup", "tag"], [
        F.col("time_app"), F.col("instance"), F.col("block_height"), F.col("time_delta"),
    ]).select(
        "tx_hash", "block_height", F.col("instance").alias("event_instance"),
        F.col("time_delta").alias("manager_found_ms"), F.col("time_app").alias("manager_found_at"),
    )
    hosts = arb_ops.select(F.col("hash").alias("tx_hash"), F.col("host").alias("bot_host")).distinct()
    j = h.join(mgr, "tx_hash").join(hosts, "tx_hash", "left")
    j = j.withColumns({
        "processed_ms": ms_between("manager_found_at", "processed_at"),
        "answered_ms": ms_between("processed_at", "answered_at"),
    }).where(F.col("processed_ms") > 0)
    return j.select(
        "tx_hash", "block_height", "event_instance", "setup", "bot_host", "chain", "manager_found_ms",
        "manager_found_at", "processed_at", "answered_at", "processed_ms", "answered_ms",
    )


def hedge_mix(otc: DataFrame) -> DataFrame:
    """Daily hedged deals split into RFQ, market and reorg hedges, with shares."""
    o = otc.where(like_any("user_deal_id", ["%-r-3%", "%-r1back%", "%-r-1%"])).withColumn("day", F.to_date("ts"))
    latest = top_per_group(o, ["day", "user_comment"], [F.col("ts").desc(), F.col("user_deal_id").desc(), F.col("type").desc()])
    latest = latest.withColumn("kind", F.when(F.col("user_deal_id").contains("back"), F.lit("REORG")).otherwise(F.col("type")))
    deal = F.col("user_deal_id")
    g = latest.groupBy("day").agg(
        F.count_distinct(F.when(F.col("kind") == "SERVICE", deal)).alias("s"),
        F.count_distinct(F.when(F.col("kind") == "MRK", deal)).alias("m"),
        F.count_distinct(F.when(F.col("kind") == "REORG", deal)).alias("g"),
        F.count_distinct(deal).alias("a"),
    )
    g = g.select(
        "day", (F.col("a") - F.col("g")).alias("total"), (F.col("s") - F.col("g")).alias("rfq"),
        (F.col("m") + F.col("g")).alias("market"), F.col("g").alias("reorg"),
    )

    def pct(c):
        return F.when(F.col("total") == 0, F.lit(0)).otherwise(
            round_half_even(F.col(c) * 100.0 / F.col("total")).cast("int")
        )

    return g.select("day", "total", "rfq", "market", "reorg", pct("rfq").alias("rfq_pct"), pct("market").alias("market_pct"))


def deal_hedge_fees(otc: DataFrame) -> DataFrame:
    """Per sent transaction: bribe and base fee paid at the venue, and the hedge price."""
    deal = F.col("user_deal_id")
    o = otc.distinct().where(like_any(deal, ["%_mb%", "%_mf%", "%-r-3%", "%-r-1%"]))
    price = parse_double_text("price")
    o = o.withColumn("_price", price)
    inverted = F.concat("currency_base", "currency_quote").isin(*INVERTED_PAIRS)
    hedge_price = F.when(inverted, F.try_divide(F.lit(1.0), F.col("_price"))).otherwise(F.col("_price"))
    g = o.groupBy(F.col("user_comment").alias("tx_hash")).agg(
        F.coalesce(F.sum(F.when(deal.like("%_mb%"), F.col("_price") * F.col("size"))), F.lit(0.0)).alias("bribe_usd"),
        F.coalesce(F.sum(F.when(deal.like("%_mf%"), F.col("_price") * F.col("size"))), F.lit(0.0)).alias("base_fee_usd"),
        F.max(F.when(like_any(deal, ["%-r-3%", "%-r-1%"]), hedge_price)).alias("hedge_cex_price"),
        F.count(F.lit(1)).alias("records"),
    )
    return g


def latency_alerts(latency: DataFrame, sent_limit: float = 500.0, found_limit: float = 50.0) -> DataFrame:
    """Every hedge sent or found too slowly, not just the first."""
    return latency.where((F.col("tx_sent_ms") > sent_limit) | (F.col("trade_found_ms") > found_limit)).select(
        "tx_hash", "event_instance", "tx_sent_at", "tx_sent_ms", "trade_found_ms", "bot_host"
    )


def stale_price_alerts(http_dumps: DataFrame, threshold: float = -15.0) -> DataFrame:
    """Trade hedges priced from a quote older than its lifetime by more than 15 s."""
    body = F.col("body")
    ok = (F.col("status") == 200) & body.contains("-r-3") & body.contains('"success":true') & _no_result_type(body)
    info = F.get_json_object("post", "$.additional_info")
    d = http_dumps.where(ok).select(
        "start", "tx_hash",
        F.get_json_object(info, "$.ticker_index").alias("ticker"),
        F.get_json_object(info, "$.pricer").alias("pricer"),
        F.try_to_timestamp(F.get_json_object(info, "$.price_timestamp")).alias("_price_ts"),
    )
    age = (
        F.unix_micros(F.date_trunc("millisecond", "start")) - F.unix_micros(F.date_trunc("millisecond", "_price_ts"))
    ).cast("double") / 1_000_000.0
    last = F.substring("ticker", -1, 1)
    lifetime = F.when(last.rlike("^[0-9]$"), last.cast("int"))
    d = d.withColumn("age_s", age).withColumn("out_of_lifetime", lifetime - F.col("age_s"))
    return d.where(F.col("out_of_lifetime") < threshold).select("start", "tx_hash", "ticker", "pricer", "age_s", "out_of_lifetime")


def run_trade_events(spark: SparkSession, root: str) -> DataFrame:
    return trade_events(read_table(spark, root, "metric_records"))


def run_successful_hedges(spark: SparkSession, root: str) -> DataFrame:
    return successful_hedges(read_table(spark, root, "http_dumps"))


def run_hedge_latency(spark: SparkSession, root: str) -> DataFrame:
    return hedge_latency(
        run_successful_hedges(spark, root), run_trade_events(spark, root),
        read_table(spark, root, "otc"), read_table(spark, root, "arb_ops"),
    )


def run_fee_latency(spark: SparkSession, root: str, kind: str = "fee") -> DataFrame:
    return fee_latency(run_successful_hedges(spark, root), run_trade_events(spark, root), read_table(spark, root, "arb_ops"), kind)


def run_bribe_latency(spark: SparkSession, root: str) -> DataFrame:
    """The same latency chain for bribe payments at the venue."""
    return run_fee_latency(spark, root, kind="bribe")


def run_hedge_mix(spark: SparkSession, root: str) -> DataFrame:
    return hedge_mix(read_table(spark, root, "otc"))


def run_deal_hedge_fees(spark: SparkSession, root: str) -> DataFrame:
    return deal_hedge_fees(read_table(spark, root, "otc"))


def run_latency_alerts(spark: SparkSession, root: str) -> DataFrame:
    return latency_alerts(run_hedge_latency(spark, root))


def run_stale_price_alerts(spark: SparkSession, root: str) -> DataFrame:
    return stale_price_alerts(read_table(spark, root, "http_dumps"))


TRADE_EVENTS_SQL = """
SELECT setup, chain, tag, event, instance, block_height, tx_hash, timezone('UTC', time_app) AS time_app,
       time_delta * 1000 AS time_delta, value * 1000 AS value
FROM metric_records
WHERE event IN ('FoundManagerTx', 'FoundTrade', 'HttpStart', 'SendOtc', 'ParseHash', 'ParseDone', 'NetworkDelay')
"""

SUCCESSFUL_HEDGES_SQL = """
SELECT setup, chain, instance, tx_hash,
       CASE WHEN body LIKE '%-r-3%' THEN 'trade' WHEN body LIKE '%_mf-0%' THEN 'fee' WHEN body LIKE '%_mb-0%' THEN 'bribe' END AS kind,
       timezone('UTC', start) AS start, timezone('UTC', finish) AS finish, body, post
FROM http_dumps
WHERE status = 200 AND contains(body, '"success":true')
  AND coalesce(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.result[0].type') END, '') = ''
  AND (body LIKE '%-r-3%' OR body LIKE '%_mf-0%' OR body LIKE '%_mb-0%')
"""

HEDGE_LATENCY_SQL = f"""
WITH h AS (SELECT * FROM ({SUCCESSFUL_HEDGES_SQL}) WHERE kind = 'trade'),
e AS ({TRADE_EVENTS_SQL}),
p AS (
  SELECT h.tx_hash, h.setup, h.chain, h.start AS hedge_start, h.finish, e.block_height, e.instance AS event_instance,
         e.time_app AS tx_sent_at, e.time_delta AS tx_sent_ms,
         row_number() OVER (PARTITION BY h.tx_hash ORDER BY abs(epoch_us(e.time_app) - epoch_us(h.start)), e.time_app,
                            h.start, h.finish, e.instance, e.block_height, e.time_delta, h.setup, h.chain) AS rn
  FROM h JOIN e ON e.tx_hash = h.tx_hash AND e.event = 'HttpStart'),
b AS (SELECT * FROM p WHERE rn = 1),
first_ev AS (
  SELECT event, tx_hash, block_height, instance, time_delta, value,
         row_number() OVER (PARTITION BY event, tx_hash, block_height, instance ORDER BY time_app, time_delta) AS rn_tx,
         row_number() OVER (PARTITION BY event, block_height, instance ORDER BY time_app, time_delta) AS rn_blk,
         row_number() OVER (PARTITION BY event, block_height, instance ORDER BY time_app, value) AS rn_val
  FROM e),
o AS (
  SELECT user_comment AS tx_hash, CASE WHEN contains(user_deal_id, 'back') THEN 'REORG' ELSE type END AS tx_type,
         row_number() OVER (PARTITION BY user_comment ORDER BY ts DESC, user_deal_id DESC, type DESC) AS rn
  FROM otc WHERE user_deal_id LIKE '%-r-3%' OR user_deal_id LIKE '%-r1back%'),
hosts AS (SELECT hash AS tx_hash, max(host) AS bot_host FROM arb_ops GROUP BY hash)
SELECT b.tx_hash, b.block_height, b.event_instance, b.setup, b.chain, b.hedge_start,
       (epoch_us(b.finish) - epoch_us(b.hedge_start)) / 1000.0 AS answer_ms,
       b.tx_sent_at, b.tx_sent_ms,
       coalesce((SELECT f.time_delta FROM first_ev f WHERE f.event = 'FoundTrade' AND f.rn_tx = 1 AND f.tx_hash = b.tx_hash
                 AND f.block_height = b.block_height AND f.instance = b.event_instance), 0) AS trade_found_ms,
       coalesce((SELECT f.time_delta FROM first_ev f WHERE f.event = 'SendOtc' AND f.rn_tx = 1 AND f.tx_hash = b.tx_hash
                 AND f.block_height = b.block_height AND f.instance = b.event_instance), 0) AS courier_ms,
       coalesce((SELECT f.time_delta FROM first_ev f WHERE f.event = 'ParseHash' AND f.rn_blk = 1
                 AND f.block_height = b.block_height AND f.instance = b.event_instance), 0) AS parse_start_ms,
       coalesce((SELECT f.time_delta FROM first_ev f WHERE f.event = 'ParseDone' AND f.rn_blk = 1
                 AND f.block_height = b.block_height AND f.instance = b.event_instance), 0) AS parse_done_ms,
       coalesce((SELECT f.value FROM first_ev f WHERE f.event = 'NetworkDelay' AND f.rn_val = 1
                 AND f.block_height = b.block_height AND f.instance = b.event_instance), 0) AS log_received_ms,
       o.tx_type, hosts.bot_host
FROM b LEFT JOIN o ON o.tx_hash = b.tx_hash AND o.rn = 1 LEFT JOIN hosts ON hosts.tx_hash = b.tx_hash
"""

LATENCY_ALERTS_SQL = f"""
SELECT tx_hash, event_instance, tx_sent_at, tx_sent_ms, trade_found_ms, bot_host
FROM ({HEDGE_LATENCY_SQL}) WHERE tx_sent_ms > 500 OR trade_found_ms > 50
"""

FEE_LATENCY_SQL = f"""
WITH h AS (SELECT * FROM ({SUCCESSFUL_HEDGES_SQL}) WHERE body LIKE '%_mf-0%'),
e AS (SELECT *, row_number() OVER (PARTITION BY tx_hash, setup, tag ORDER BY time_app, instance, block_height, time_delta) AS rn
      FROM ({TRADE_EVENTS_SQL}) WHERE event = 'FoundManagerTx'),
a AS (SELECT DISTINCT host, hash FROM arb_ops)
SELECT h.tx_hash, e.block_height, e.instance AS event_instance, h.setup, a.host AS bot_host, h.chain,
       e.time_delta AS manager_found_ms, e.time_app AS manager_found_at, h.start AS processed_at, h.finish AS answered_at,
       (epoch_us(h.start) - epoch_us(e.time_app)) / 1000.0 AS processed_ms,
       (epoch_us(h.finish) - epoch_us(h.start)) / 1000.0 AS answered_ms
FROM h JOIN e ON e.tx_hash = h.tx_hash AND e.rn = 1 LEFT JOIN a ON a.hash = h.tx_hash
WHERE (epoch_us(h.start) - epoch_us(e.time_app)) / 1000.0 > 0
"""

BRIBE_LATENCY_SQL = FEE_LATENCY_SQL.replace("'%_mf-0%'", "'%_mb-0%'")


HEDGE_MIX_SQL = """
WITH o AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM otc
           WHERE user_deal_id LIKE '%-r-3%' OR user_deal_id LIKE '%-r1back%' OR user_deal_id LIKE '%-r-1%'),
l AS (SELECT *, CASE WHEN contains(user_deal_id, 'back') THEN 'REORG' ELSE type END AS kind,
             row_number() OVER (PARTITION BY day, user_comment ORDER BY ts DESC, user_deal_id DESC, type DESC) AS rn FROM o),
g AS (SELECT day,
             count(DISTINCT user_deal_id) FILTER (WHERE kind = 'SERVICE') AS s,
             count(DISTINCT user_deal_id) FILTER (WHERE kind = 'MRK') AS m,
             count(DISTINCT user_deal_id) FILTER (WHERE kind = 'REORG') AS g,
             count(DISTINCT user_deal_id) AS a
      FROM l WHERE rn = 1 GROUP BY day)
SELECT day, a - g AS total, s - g AS rfq, m + g AS market, g AS reorg,
       CASE WHEN a - g = 0 THEN 0 ELSE CAST(round_even(100.0 * (s - g) / (a - g), 0) AS INTEGER) END AS rfq_pct,
       CASE WHEN a - g = 0 THEN 0 ELSE CAST(round_even(100.0 * (m + g) / (a - g), 0) AS INTEGER) END AS market_pct
FROM g
"""

DEAL_HEDGE_FEES_SQL = """
WITH o AS (SELECT DISTINCT * FROM otc
           WHERE user_deal_id LIKE '%_mb%' OR user_deal_id LIKE '%_mf%' OR user_deal_id LIKE '%-r-3%' OR user_deal_id LIKE '%-r-1%'),
p AS (SELECT *, CASE WHEN isfinite(TRY_CAST(price AS DOUBLE)) THEN TRY_CAST(price AS DOUBLE) END AS pr FROM o)
SELECT user_comment AS tx_hash,
       coalesce(sum(pr * size) FILTER (WHERE user_deal_id LIKE '%_mb%'), 0) AS bribe_usd,
       coalesce(sum(pr * size) FILTER (WHERE user_deal_id LIKE '%_mf%'), 0) AS base_fee_usd,
       max(CASE WHEN currency_base || currency_quote IN ('WBTCETH', 'DAIETH', 'USDTETH', 'USDCETH', 'USDCWBTC', 'USDTWBTC',
                     'ETHNEXO', 'ETHRLC', 'ETHAAVE', 'ETHMATIC', 'ETHAPE', 'ETHLDO')
                THEN CASE WHEN pr <> 0 THEN 1 / pr END ELSE pr END)
         FILTER (WHERE user_deal_id LIKE '%-r-3%' OR user_deal_id LIKE '%-r-1%') AS hedge_cex_price,
       count(*) AS records
FROM p GROUP BY user_comment
"""

STALE_PRICE_ALERTS_SQL = """
WITH d AS (
  SELECT timezone('UTC', start) AS start, tx_hash,
         json_extract_string(json_extract_string(post, '$.additional_info'), '$.ticker_index') AS ticker,
         json_extract_string(json_extract_string(post, '$.additional_info'), '$.pricer') AS pricer,
         timezone('UTC', TRY_CAST(json_extract_string(json_extract_string(post, '$.additional_info'), '$.price_timestamp') AS TIMESTAMPTZ)) AS pts
  FROM http_dumps
  WHERE status = 200 AND contains(body, '-r-3') AND contains(body, '"success":true')
    AND coalesce(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.result[0].type') END, '') = ''),
a AS (SELECT *, (epoch_us(date_trunc('millisecond', start)) - epoch_us(date_trunc('millisecond', pts))) / 1000000.0 AS age_s,
             CASE WHEN regexp_full_match(right(ticker, 1), '[0-9]') THEN CAST(right(ticker, 1) AS INTEGER) END AS lifetime
      FROM d)
SELECT start, tx_hash, ticker, pricer, age_s, lifetime - age_s AS out_of_lifetime
FROM a WHERE lifetime - age_s < -15
"""
