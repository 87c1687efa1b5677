"""DEX swaps against the bot's configuration: orientation, flows and strategies.

``swaps`` holds one row per swap leg; a transaction has one to four legs.
``config_docs`` holds the bot's configuration documents, one per host. The
jobs flatten the configuration, orient each leg against the configured pools,
net token flows per transaction, detect sandwich legs, label strategies and
attach ETH prices and next-block rivals.

Scale: the configuration is a dictionary (pairs per host), broadcast after a
size check. Transaction-level work groups by ``tx_hash``. Sandwich detection
and next-block rivals compare each leg or opportunity with pre-aggregated
per-key summaries (smallest and largest transaction per key, top two rivals),
so no key group is ever expanded into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.functions.columns import round_half_even, wrap_native_symbols, wrapped_ticker_pair
from deskflow.operators.broadcast import broadcast_if_small
from deskflow.operators.joins import nearest_asof
from deskflow.plans.opportunities import ARB_OPPORTUNITIES_SQL, arb_opportunities
from deskflow.sources.sinks import overwrite_if
from deskflow.sources.tables import read_table

STABLECOINS = ("USDC", "USDT", "DAI")
MAJORS = ("WBTC", "WETH", "WBNB")
NET_TYPE = "decimal(38,18)"

_DOC_SCHEMA = "struct<arbMode:string,dryRun:boolean,chain:string,slippage:double,tradingPairs:array<string>>"


def trading_config(config_docs: DataFrame) -> DataFrame:
    """One row per host and configured pair.

    A document may be wrapped in ``{"data": …}``. Pair fields are read by
    exact JSON path, so ``feeTier`` and its alias ``FeeTier`` stay distinct.
    """
    doc = F.coalesce(F.get_json_object("doc", "$.data"), F.col("doc"))
    d = config_docs.select("host", F.from_json(doc, _DOC_SCHEMA).alias("d"))
    p = d.select("host", "d.arbMode", "d.dryRun", "d.chain", "d.slippage", F.explode("d.tradingPairs").alias("tp"))

    def field(name, typ="string"):
        return F.get_json_object("tp", f"$.{name}").cast(typ) if typ != "string" else F.get_json_object("tp", f"$.{name}")

    ticker = field("ticker")
    return p.select(
        "host", "chain", F.col("arbMode").alias("arb_mode"), F.col("dryRun").alias("dry_run"),
        F.coalesce("slippage", F.lit(0.0)).alias("slippage"),
        ticker.alias("ticker"), wrapped_ticker_pair(ticker).alias("pair"),
        field("otcTicker").alias("otc_ticker"), field("pairAddress").alias("pair_address"),
        F.coalesce(field("feeTier", "int"), field("FeeTier", "int")).alias("fee_tier"),
        field("tradingIsEnabled", "boolean").alias("trading_is_enabled"),
        F.coalesce(field("minPremiumBps", "double"), F.lit(0.0)).alias("min_premium_bps"),
        field("minOrderSizeInQuote", "double").alias("min_order_size_in_quote"),
        field("maxOrderSizeInQuote", "double").alias("max_order_size_in_quote"),
    )


def refresh_trading_config(config: DataFrame, target: str) -> bool:
    """Overwrite the stored configuration only when the new one has more than one row."""
    return overwrite_if(config, target, min_rows=1)


def config_pools(config: DataFrame) -> DataFrame:
    """Configured pools: one row per (pair, lower-case address) with merged limits."""
    return config.groupBy("pair", F.lower("pair_address").alias("pool_id")).agg(
        F.max("chain").alias("chain"),
        F.bool_or(F.coalesce("trading_is_enabled", F.lit(False))).alias("trading_is_enabled"),
        F.min("min_order_size_in_quote").alias("min_size"),
        F.max("max_order_size_in_quote").alias("max_size"),
    )


def oriented_legs(swaps: DataFrame) -> DataFrame:
    """Add input and output token and amounts of each leg, from net amounts."""
    a0 = F.col("amount0Out") - F.col("amount0In")
    a1 = F.col("amount1Out") - F.col("amount1In")
    zero_in = a0 < 0
    return swaps.withColumns({
        "_a0": a0, "_a1": a1,
        "symbol_in": F.when(zero_in, F.col("token0")).otherwise(F.col("token1")),
        "symbol_out": F.when(zero_in, F.col("token1")).otherwise(F.col("token0")),
        "amount_in": F.when(zero_in, F.abs(a0)).otherwise(F.abs(a1)),
        "amount_out": F.when(zero_in, F.abs(a1)).otherwise(F.abs(a0)),
    })


def swaps_by_config(swaps: DataFrame, config: DataFrame) -> DataFrame:
    """Each swap leg with the configured pair, side, base/quote, chain and size class."""
    legs = oriented_legs(swaps).withColumn("pool_id", F.lower("pool_id"))
    pools = broadcast_if_small(config_pools(config).withColumnRenamed("pair", "c_pair").cache())
    t0t1 = F.concat("token0", "token1")
    t1t0 = F.concat("token1", "token0")
    # Equal pool plus a pair written in either token order: an equi-join on
    # the pool with the pair test as a residual.
    j = legs.join(pools.withColumnRenamed("pool_id", "c_pool"), (legs["pool_id"] == F.col("c_pool")) &
                  ((F.col("c_pair") == t0t1) | (F.col("c_pair") == t1t0)), "left")
    matched = F.col("c_pool").isNotNull()
    side = F.when(matched, F.when(F.concat("symbol_out", "symbol_in") == F.col("c_pair"), "B").otherwise("S"))
    size = (
        F.when(F.col("token0").isin(*STABLECOINS), F.abs("_a0"))
        .when(F.col("token1").isin(*STABLECOINS), F.abs("_a1"))
        .when(F.col("token0").isin(*MAJORS), F.abs("_a0"))
        .when(F.col("token1").isin(*MAJORS), F.abs("_a1"))
    )
    size_match = F.when(
        matched & size.isNotNull(),
        F.when(size < F.col("min_size"), "less").when(size > F.col("max_size"), "more").otherwise("between"),
    )
    j = j.withColumn("dex_side", side)
    return j.select(
        "tx_hash", "pool_id", "dex", "block", "block_timestamp", "symbol_in", "symbol_out", "amount_in", "amount_out",
        "amountUSD", F.col("c_pair").alias("pair"), "trading_is_enabled", "dex_side",
        F.when(matched, F.when(F.col("dex_side") == "B", F.col("symbol_out")).otherwise(F.col("symbol_in"))).alias("symbol_base"),
        F.when(matched, F.when(F.col("dex_side") == "B", F.col("symbol_in")).otherwise(F.col("symbol_out"))).alias("symbol_quote"),
        "chain", size_match.alias("size_match"),
    )


def distinct_legs(swaps: DataFrame) -> DataFrame:
    """The distinct rows, dealt out by transaction: grouping or joining them by ``tx_hash`` needs no further shuffle."""
    return swaps.repartition("tx_hash").distinct()


def _eth_or_arb(swaps: DataFrame) -> DataFrame:
    return distinct_legs(swaps.where(F.col("dex").contains("ETH") | F.col("dex").contains("ARB")))


def token_flows(swaps: DataFrame) -> DataFrame:
    """Net flow per transaction and token, summed exactly as decimals.

    Each leg becomes two signed rows (input +, output −), summed per
    (transaction, token); the arrays are then built per transaction, sorted
    by token so that tokens and amounts stay aligned.
    """
    legs = oriented_legs(_eth_or_arb(swaps))
    n_legs = legs.groupBy("tx_hash").agg(F.count(F.lit(1)).alias("legs"))
    signed = legs.select(
        "tx_hash",
        F.inline(F.array(
            F.struct(F.col("symbol_in").alias("token"), F.col("amount_in").cast(NET_TYPE).alias("amt")),
            F.struct(F.col("symbol_out").alias("token"), (-F.col("amount_out").cast(NET_TYPE)).alias("amt")),
        )),
    )
    net = signed.groupBy("tx_hash", "token").agg(F.sum("amt").alias("net"))
    per_tx = net.groupBy("tx_hash").agg(F.sort_array(F.collect_list(F.struct("token", "net"))).alias("_f"))
    pos = F.filter("_f", lambda s: s["net"] > 0)
    neg = F.filter("_f", lambda s: s["net"] < 0)
    mid = F.filter("_f", lambda s: s["net"] == 0)
    out = per_tx.select(
        "tx_hash",
        F.transform("_f", lambda s: s["token"]).alias("unique_tokens"),
        F.transform(pos, lambda s: s["token"]).alias("tokens_in"),
        F.transform(pos, lambda s: s["net"].cast("double")).alias("amounts_in"),
        F.transform(neg, lambda s: s["token"]).alias("tokens_out"),
        F.transform(neg, lambda s: s["net"].cast("double")).alias("amounts_out"),
        F.transform(mid, lambda s: s["token"]).alias("intermediate_tokens"),
    )
    return out.join(n_legs, "tx_hash").select(
        "tx_hash", "legs", "unique_tokens", "tokens_in", "amounts_in", "tokens_out", "amounts_out", "intermediate_tokens"
    )


def sandwich_swaps(swaps: DataFrame, bots: Sequence[str] = ()) -> DataFrame:
    """Transactions with an Ethereum leg that mirrors another transaction's leg.

    Another leg must share pool, recipient and block; amounts match when one
    leg's input equals the other's output to one decimal, or the leg's sender
    is a known bot. Each key is summarised by its smallest and largest
    transaction hash: another transaction exists exactly when the key holds a
    hash other than the leg's own.
    """
    legs = oriented_legs(swaps).select(
        "tx_hash", "dex", F.lower("sender").alias("sender"), F.lower("pool_id").alias("pool"),
        F.lower("recipient").alias("recipient"), "block",
        # As text, since Spark shuffles floating-point keys once more for a join after grouping by them.
        round_half_even("amount_in", 1).cast("string").alias("r_in"), round_half_even("amount_out", 1).cast("string").alias("r_out"),
    )
    keys = ["pool", "recipient", "block"]

    def summary(amount_col):
        cols = keys + ([F.col(amount_col).alias("amt")] if amount_col else [])
        return legs.groupBy(*cols).agg(F.min("tx_hash").alias("lo"), F.max("tx_hash").alias("hi"))

    s = legs.where(F.col("dex").contains("ETH"))
    other = ~((F.col("lo") == F.col("tx_hash")) & (F.col("hi") == F.col("tx_hash")))
    o_out = summary("r_out").withColumnRenamed("amt", "r_in")
    o_in = summary("r_in").withColumnRenamed("amt", "r_out")
    hit1 = s.join(o_out, keys + ["r_in"]).where(other).select("tx_hash")
    hit2 = s.join(o_in, keys + ["r_out"]).where(other).select("tx_hash")
    hits = hit1.unionByName(hit2)
    listed = [b.lower() for b in bots]
    if listed:
        hit3 = s.where(F.col("sender").isin(*listed)).join(summary(None), keys).where(other).select("tx_hash")
        hits = hits.unionByName(hit3)
    return hits.distinct()


def with_strategy(flows: DataFrame, sandwiches: DataFrame) -> DataFrame:
    """``flows`` plus each transaction's strategy label from its token-flow counts; first rule wins."""
    n, u = F.col("legs"), F.size("unique_tokens")
    i, m, o = F.size("tokens_in"), F.size("intermediate_tokens"), F.size("tokens_out")
    sw = sandwiches.select("tx_hash", F.lit(True).alias("_sandwich"))
    f = flows.join(sw, "tx_hash", "left")
    label = (
        F.when(F.col("_sandwich").isNotNull(), "sandwich")
        .when((n == 1) & (u == 2) & (i == 1) & (m == 0) & (o == 1), "dex-cex")
        .when((n == 2) & (u == 3) & (i == 1) & (m == 1) & (o == 1), "graph")
        .when((n > 1) & u.between(2, 4) & i.between(1, 2) & (m == 0) & o.between(1, 3), "dex-cex")
        .when(n.between(3, 4) & u.between(3, 4) & (i == 1) & (m == 1) & o.between(1, 2), "graph")
        .when((n >= 2) & (u >= 3) & (i == 1) & (m == u - 2) & (o == 1), "graph")
        .when((n > 1) & (u >= 2) & (i == 0) & (m > 0) & (o == 1), "dex-dex")
        .when((n == 4) & (u == 2) & (i == 1) & (m == 1) & (o == 0), "graph")
        .otherwise("unknown")
    )
    return f.withColumn("strategy", label).drop("_sandwich")


def swap_strategies(flows: DataFrame, sandwiches: DataFrame) -> DataFrame:
    """Strategy label and number of legs per transaction."""
    return with_strategy(flows, sandwiches).select("tx_hash", "legs", "strategy")


def dex_volume_hourly(swaps: DataFrame, config: DataFrame) -> DataFrame:
    """Hourly transactions and USD volume on enabled configured pools.

    Legs in other pools are dropped first, so that the search for repeated
    rows shuffles only the pools that count.
    """
    enabled = config_pools(config).cache().where("trading_is_enabled").select(F.col("pool_id").alias("c_pool"))
    traded = swaps.join(broadcast_if_small(enabled), F.lower("pool_id") == F.col("c_pool"), "left_semi")
    legs = swaps_by_config(traded.distinct(), config).where(F.col("trading_is_enabled"))
    return legs.groupBy(F.date_trunc("hour", "block_timestamp").alias("hour"), "chain", "pair", "size_match").agg(
        F.count_distinct("tx_hash").alias("txs"), F.coalesce(F.sum("amountUSD"), F.lit(0.0)).alias("volume_usd")
    )


def eth_price_per_second(arb_ops: DataFrame) -> DataFrame:
    """ETH price per second: the mean over setups of each setup's mean in that second."""
    ops = arb_ops.where((F.col("chain") == "ETH") & ~F.col("is_canceled") & (F.col("price_eth_usd") > 0))
    per_setup = ops.groupBy(F.date_trunc("second", "timestamp").alias("price_second"), "setup").agg(
        F.avg("price_eth_usd").alias("p")
    )
    return per_setup.groupBy("price_second").agg(F.avg("p").alias("eth_price_usd"))


def swap_eth_price_asof(swaps: DataFrame, arb_ops: DataFrame) -> DataFrame:
    """Each distinct Ethereum swap row with the ETH price of the nearest priced second in its hour.

    As-of lookup in both directions by union and window, partitioned by hour.
    """
    s = swaps.where(F.col("dex").contains("ETH")).distinct().withColumn("_hour", F.date_trunc("hour", "block_timestamp"))
    prices = eth_price_per_second(arb_ops).withColumn("_hour", F.date_trunc("hour", "price_second"))
    j = nearest_asof(s, prices, by=["_hour"], left_ts="block_timestamp", right_ts="price_second", values=["eth_price_usd"])
    return j.select("tx_hash", "pool_id", "block", "block_timestamp", "price_second", "eth_price_usd")


def next_block_rivals(opps: DataFrame, swaps: DataFrame) -> DataFrame:
    """Per Ethereum opportunity, rival swaps on its token pair in the next block.

    Rivals are summarised per (block, token pair): distinct transactions and
    the two largest by USD. The opportunity's own transaction is removed by
    looking it up in that summary, so no opportunity meets every rival row.
    """
    o = opps.where(F.col("chain") == "ETH")
    b, q = wrap_native_symbols(["symbol_base", "symbol_quote"])
    o = o.withColumns({"_b": b, "_q": q}).withColumns({
        "_lo": F.least("_b", "_q"), "_hi": F.greatest("_b", "_q"), "_blk": F.col("block_number") + 1,
    })
    s = swaps.where(F.col("dex").contains("ETH")).select(
        F.col("block").alias("_blk"), F.least("token0", "token1").alias("_lo"), F.greatest("token0", "token1").alias("_hi"),
        "tx_hash", "amountUSD",
    )
    key = ["_blk", "_lo", "_hi"]
    per_tx = s.groupBy(*key, "tx_hash").agg(F.max("amountUSD").alias("usd"))
    ranked = per_tx.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*key).orderBy(F.col("usd").desc_nulls_last(), "tx_hash"))
    )
    per_key = ranked.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.max(F.when(F.col("_r") == 1, F.col("tx_hash"))).alias("tx1"),
        F.max(F.when(F.col("_r") == 1, F.col("usd"))).alias("usd1"),
        F.max(F.when(F.col("_r") == 2, F.col("usd"))).alias("usd2"),
    )
    own = per_tx.select(*key, F.col("tx_hash").alias("hash"), F.lit(True).alias("_own"))
    j = o.join(per_key, key, "left").join(own, key + ["hash"], "left")
    is_own = F.col("_own").isNotNull()
    rival_txs = F.coalesce(F.col("n_tx"), F.lit(0)) - F.when(is_own, 1).otherwise(0)
    largest = F.when(F.col("tx1") == F.col("hash"), F.col("usd2")).otherwise(F.col("usd1"))
    return j.select("x", "block_number", "pair", "is_dex_buying", rival_txs.cast("bigint").alias("rival_txs"),
                    largest.alias("largest_rival_usd"))


def hourly_trading_summary(dex_hourly: DataFrame, opps: DataFrame) -> DataFrame:
    """DEX volume on enabled pools merged with opportunities and sent transactions per hour."""
    dex = dex_hourly.groupBy("hour", "chain", "pair").agg(
        F.sum("txs").alias("dex_txs"), F.sum("volume_usd").alias("dex_volume_usd")
    )
    b, q = wrap_native_symbols(["symbol_base", "symbol_quote"])
    sent = F.col("hash").startswith("0x")
    ops = opps.withColumn("pair", F.concat(b, q)).groupBy(
        F.date_trunc("hour", "timestamp").alias("hour"), "chain", "pair"
    ).agg(
        F.count_distinct("x").alias("opportunities"),
        F.sum("gross_profit").alias("gross_profit_usd"),
        F.count_distinct(F.when(sent, F.col("hash"))).alias("sent_txs"),
        F.count_distinct(F.when(sent & F.col("mined"), F.col("hash"))).alias("mined_txs"),
    )
    j = dex.join(ops, ["hour", "chain", "pair"], "full")
    return j.select(
        "hour", "chain", "pair",
        F.coalesce("dex_txs", F.lit(0)).cast("bigint").alias("dex_txs"),
        F.coalesce("dex_volume_usd", F.lit(0.0)).alias("dex_volume_usd"),
        F.coalesce("opportunities", F.lit(0)).cast("bigint").alias("opportunities"),
        F.coalesce("gross_profit_usd", F.lit(0.0)).alias("gross_profit_usd"),
        F.coalesce("sent_txs", F.lit(0)).cast("bigint").alias("sent_txs"),
        F.coalesce("mined_txs", F.lit(0)).cast("bigint").alias("mined_txs"),
    )


def top_gainers(swaps: DataFrame, as_of: date, k: int = 10, min_txs: int = 500, min_usd: float = 500_000.0,
                jump: float = 1.5) -> DataFrame:
    """Pairs whose transactions yesterday reached ``jump`` times their 30-day daily mean.

    The top ``k`` is a report limit, taken by an ordered limit.
    """
    d = F.to_date("block_timestamp")
    s = swaps.where(F.col("amountUSD").between(5, 10_000_000) & d.between(F.lit(as_of - timedelta(days=30)), F.lit(as_of - timedelta(days=1))))
    daily = s.groupBy(F.concat("token0", "token1").alias("pair"), d.alias("day")).agg(
        F.count_distinct("tx_hash").alias("txs"), F.sum("amountUSD").alias("usd")
    )
    y = F.col("day") == F.lit(as_of - timedelta(days=1))
    per_pair = daily.groupBy("pair").agg(
        F.coalesce(F.max(F.when(y, F.col("txs"))), F.lit(0)).alias("tx_yesterday"),
        F.coalesce(F.max(F.when(y, F.col("usd"))), F.lit(0.0)).alias("usd_yesterday"),
        F.avg("txs").alias("avg_txs"),
    )
    keep = per_pair.where(
        (F.col("tx_yesterday") >= F.col("avg_txs") * jump) & (F.col("tx_yesterday") > min_txs) & (F.col("usd_yesterday") > min_usd)
    )
    return keep.orderBy(F.col("tx_yesterday").desc(), F.col("pair").asc()).limit(k).select(
        "pair", F.col("tx_yesterday").cast("bigint").alias("tx_yesterday"), "usd_yesterday"
    )


def run_trading_config(spark: SparkSession, root: str) -> DataFrame:
    return trading_config(read_table(spark, root, "config_docs"))


def run_swaps_by_config(spark: SparkSession, root: str) -> DataFrame:
    return swaps_by_config(read_table(spark, root, "swaps"), run_trading_config(spark, root))


def run_token_flows(spark: SparkSession, root: str) -> DataFrame:
    return token_flows(read_table(spark, root, "swaps"))


def run_sandwich_swaps(spark: SparkSession, root: str, bots: Sequence[str] = ()) -> DataFrame:
    return sandwich_swaps(read_table(spark, root, "swaps"), bots)


def run_swap_strategies(spark: SparkSession, root: str, bots: Sequence[str] = ()) -> DataFrame:
    swaps = read_table(spark, root, "swaps")
    return swap_strategies(token_flows(swaps), sandwich_swaps(swaps, bots))


def run_dex_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    return dex_volume_hourly(read_table(spark, root, "swaps"), run_trading_config(spark, root))


def run_swap_eth_price_asof(spark: SparkSession, root: str) -> DataFrame:
    return swap_eth_price_asof(read_table(spark, root, "swaps"), read_table(spark, root, "arb_ops"))


def run_next_block_rivals(spark: SparkSession, root: str) -> DataFrame:
    return next_block_rivals(arb_opportunities(read_table(spark, root, "arb_ops")), read_table(spark, root, "swaps"))


def run_hourly_trading_summary(spark: SparkSession, root: str) -> DataFrame:
    return hourly_trading_summary(run_dex_volume_hourly(spark, root), arb_opportunities(read_table(spark, root, "arb_ops")))


def run_top_gainers(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    swaps = read_table(spark, root, "swaps")
    if as_of is None:
        as_of = swaps.agg(F.max(F.to_date("block_timestamp"))).first()[0] + timedelta(days=1)
    return top_gainers(swaps, as_of)


def _legs_sql(source: str) -> str:
    """Input/output orientation of swap legs, in DuckDB."""
    return f"""
  SELECT *, amount0Out - amount0In AS a0, amount1Out - amount1In AS a1,
         CASE WHEN amount0Out - amount0In < 0 THEN token0 ELSE token1 END AS symbol_in,
         CASE WHEN amount0Out - amount0In < 0 THEN token1 ELSE token0 END AS symbol_out,
         CASE WHEN amount0Out - amount0In < 0 THEN abs(amount0Out - amount0In) ELSE abs(amount1Out - amount1In) END AS amount_in,
         CASE WHEN amount0Out - amount0In < 0 THEN abs(amount1Out - amount1In) ELSE abs(amount0Out - amount0In) END AS amount_out
  FROM {source}"""


TRADING_CONFIG_SQL = """
WITH d AS (SELECT host, CASE WHEN json_type(doc, '$.data') = 'OBJECT' THEN json_extract(doc, '$.data') ELSE CAST(doc AS JSON) END AS j
           FROM config_docs),
p AS (SELECT host, j, unnest(json_extract(j, '$.tradingPairs[*]')) AS tp FROM d)
SELECT host, json_extract_string(j, '$.chain') AS chain, json_extract_string(j, '$.arbMode') AS arb_mode,
       CAST(json_extract_string(j, '$.dryRun') AS BOOLEAN) AS dry_run,
       coalesce(CAST(json_extract_string(j, '$.slippage') AS DOUBLE), 0) AS slippage,
       json_extract_string(tp, '$.ticker') AS ticker,
       array_to_string(list_transform(string_split(json_extract_string(tp, '$.ticker'), '/'),
                       lambda s: CASE s WHEN 'ETH' THEN 'WETH' WHEN 'BNB' THEN 'WBNB' ELSE s END), '') AS pair,
       json_extract_string(tp, '$.otcTicker') AS otc_ticker, json_extract_string(tp, '$.pairAddress') AS pair_address,
       CAST(coalesce(json_extract_string(tp, '$.feeTier'), json_extract_string(tp, '$.FeeTier')) AS INTEGER) AS fee_tier,
       CAST(json_extract_string(tp, '$.tradingIsEnabled') AS BOOLEAN) AS trading_is_enabled,
       coalesce(CAST(json_extract_string(tp, '$.minPremiumBps') AS DOUBLE), 0) AS min_premium_bps,
       CAST(json_extract_string(tp, '$.minOrderSizeInQuote') AS DOUBLE) AS min_order_size_in_quote,
       CAST(json_extract_string(tp, '$.maxOrderSizeInQuote') AS DOUBLE) AS max_order_size_in_quote
FROM p
"""

SWAPS_BY_CONFIG_SQL_TEMPLATE = """
WITH c AS ({config}),
g AS (SELECT pair, lower(pair_address) AS pool_id, max(chain) AS chain,
             bool_or(coalesce(trading_is_enabled, false)) AS trading_is_enabled,
             min(min_order_size_in_quote) AS min_size, max(max_order_size_in_quote) AS max_size
      FROM c GROUP BY ALL),
l AS ({legs}),
j AS (SELECT l.*, lower(l.pool_id) AS lpool, g.pair AS c_pair, g.pool_id AS c_pool, g.chain AS c_chain,
             g.trading_is_enabled AS c_enabled, g.min_size, g.max_size,
             CASE WHEN token0 IN ('USDC', 'USDT', 'DAI') THEN abs(a0) WHEN token1 IN ('USDC', 'USDT', 'DAI') THEN abs(a1)
                  WHEN token0 IN ('WBTC', 'WETH', 'WBNB') THEN abs(a0) WHEN token1 IN ('WBTC', 'WETH', 'WBNB') THEN abs(a1) END AS sz
      FROM l LEFT JOIN g ON g.pool_id = lower(l.pool_id) AND (g.pair = l.token0 || l.token1 OR g.pair = l.token1 || l.token0)),
s AS (SELECT *, CASE WHEN c_pool IS NOT NULL THEN CASE WHEN symbol_out || symbol_in = c_pair THEN 'B' ELSE 'S' END END AS dex_side FROM j)
SELECT tx_hash, lpool AS pool_id, dex, block, timezone('UTC', block_timestamp) AS block_timestamp, symbol_in, symbol_out,
       amount_in, amount_out, amountUSD, c_pair AS pair, c_enabled AS trading_is_enabled, dex_side,
       CASE WHEN c_pool IS NOT NULL THEN CASE WHEN dex_side = 'B' THEN symbol_out ELSE symbol_in END END AS symbol_base,
       CASE WHEN c_pool IS NOT NULL THEN CASE WHEN dex_side = 'B' THEN symbol_in ELSE symbol_out END END AS symbol_quote,
       c_chain AS chain,
       CASE WHEN c_pool IS NOT NULL AND sz IS NOT NULL THEN
            CASE WHEN sz < min_size THEN 'less' WHEN sz > max_size THEN 'more' ELSE 'between' END END AS size_match
FROM s
"""

SWAPS_BY_CONFIG_SQL = SWAPS_BY_CONFIG_SQL_TEMPLATE.format(config=TRADING_CONFIG_SQL, legs=_legs_sql("swaps"))

TOKEN_FLOWS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM swaps WHERE contains(dex, 'ETH') OR contains(dex, 'ARB')),
l AS ({_legs_sql("d")}),
n AS (SELECT tx_hash, count(*) AS legs FROM l GROUP BY tx_hash),
s AS (SELECT tx_hash, symbol_in AS token, CAST(CAST(amount_in AS VARCHAR) AS DECIMAL(38,18)) AS amt FROM l
      UNION ALL SELECT tx_hash, symbol_out, -CAST(CAST(amount_out AS VARCHAR) AS DECIMAL(38,18)) FROM l),
t AS (SELECT tx_hash, token, sum(amt) AS net FROM s GROUP BY ALL)
SELECT t.tx_hash, n.legs,
       list(token ORDER BY token) AS unique_tokens,
       coalesce(list(token ORDER BY token) FILTER (WHERE net > 0), []) AS tokens_in,
       coalesce(list(CAST(net AS DOUBLE) ORDER BY token) FILTER (WHERE net > 0), []) AS amounts_in,
       coalesce(list(token ORDER BY token) FILTER (WHERE net < 0), []) AS tokens_out,
       coalesce(list(CAST(net AS DOUBLE) ORDER BY token) FILTER (WHERE net < 0), []) AS amounts_out,
       coalesce(list(token ORDER BY token) FILTER (WHERE net = 0), []) AS intermediate_tokens
FROM t JOIN n USING (tx_hash) GROUP BY t.tx_hash, n.legs
"""

SANDWICH_SWAPS_SQL = f"""
WITH l AS (SELECT tx_hash, dex, lower(pool_id) AS pool, lower(recipient) AS rcpt, block,
                  round_even(amount_in * 10, 0) / 10 AS r_in, round_even(amount_out * 10, 0) / 10 AS r_out
           FROM ({_legs_sql("swaps")}))
SELECT DISTINCT s.tx_hash
FROM l s JOIN l o ON o.pool = s.pool AND o.rcpt = s.rcpt AND o.block = s.block AND o.tx_hash <> s.tx_hash
WHERE contains(s.dex, 'ETH') AND (s.r_in = o.r_out OR s.r_out = o.r_in)
"""

SWAP_STRATEGIES_SQL = f"""
WITH f AS ({TOKEN_FLOWS_SQL}), sw AS ({SANDWICH_SWAPS_SQL}),
c AS (SELECT f.tx_hash, f.legs AS n, len(unique_tokens) AS u, len(tokens_in) AS i, len(intermediate_tokens) AS m,
             len(tokens_out) AS o, sw.tx_hash IS NOT NULL AS sandwich
      FROM f LEFT JOIN sw USING (tx_hash))
SELECT tx_hash, n AS legs,
  CASE WHEN sandwich THEN 'sandwich'
       WHEN n = 1 AND u = 2 AND i = 1 AND m = 0 AND o = 1 THEN 'dex-cex'
       WHEN n = 2 AND u = 3 AND i = 1 AND m = 1 AND o = 1 THEN 'graph'
       WHEN n > 1 AND u BETWEEN 2 AND 4 AND i BETWEEN 1 AND 2 AND m = 0 AND o BETWEEN 1 AND 3 THEN 'dex-cex'
       WHEN n BETWEEN 3 AND 4 AND u BETWEEN 3 AND 4 AND i = 1 AND m = 1 AND o BETWEEN 1 AND 2 THEN 'graph'
       WHEN n >= 2 AND u >= 3 AND i = 1 AND m = u - 2 AND o = 1 THEN 'graph'
       WHEN n > 1 AND u >= 2 AND i = 0 AND m > 0 AND o = 1 THEN 'dex-dex'
       WHEN n = 4 AND u = 2 AND i = 1 AND m = 1 AND o = 0 THEN 'graph'
       ELSE 'unknown' END AS strategy
FROM c
"""

DEX_VOLUME_HOURLY_SQL = f"""
WITH s AS ({SWAPS_BY_CONFIG_SQL_TEMPLATE.format(config=TRADING_CONFIG_SQL, legs=_legs_sql("(SELECT DISTINCT * FROM swaps)"))})
SELECT date_trunc('hour', block_timestamp) AS hour, chain, pair, size_match,
       count(DISTINCT tx_hash) AS txs, coalesce(sum(amountUSD), 0) AS volume_usd
FROM s WHERE trading_is_enabled GROUP BY ALL
"""

SWAP_ETH_PRICE_ASOF_SQL = """
WITH s AS (SELECT DISTINCT * FROM swaps WHERE contains(dex, 'ETH')),
ps AS (SELECT date_trunc('second', timezone('UTC', "timestamp")) AS sec, setup, avg(price_eth_usd) AS p
       FROM arb_ops WHERE chain = 'ETH' AND NOT is_canceled AND price_eth_usd > 0 GROUP BY ALL),
p AS (SELECT sec, avg(p) AS price FROM ps GROUP BY sec),
c AS (SELECT s.tx_hash, s.pool_id, s.block, timezone('UTC', s.block_timestamp) AS bt, s.amount0In, s.amount0Out,
             s.amount1In, s.amount1Out, s.amountUSD, s.sender, s.recipient, s.dex, s.token0, s.token1,
             p.sec, p.price,
             row_number() OVER (PARTITION BY s.tx_hash, s.pool_id, s.block, s.block_timestamp, s.amount0In, s.amount0Out,
                                s.amount1In, s.amount1Out, s.amountUSD, s.sender, s.recipient, s.dex, s.token0, s.token1
                                ORDER BY abs(epoch_us(p.sec) - epoch_us(timezone('UTC', s.block_timestamp))), p.sec) AS rn
      FROM s LEFT JOIN p ON date_trunc('hour', p.sec) = date_trunc('hour', timezone('UTC', s.block_timestamp)))
SELECT tx_hash, pool_id, block, bt AS block_timestamp, sec AS price_second, price AS eth_price_usd FROM c WHERE rn = 1
"""

_WRAP_BASE = "CASE symbol_base WHEN 'ETH' THEN 'WETH' WHEN 'BNB' THEN 'WBNB' ELSE symbol_base END"
_WRAP_QUOTE = "CASE symbol_quote WHEN 'ETH' THEN 'WETH' WHEN 'BNB' THEN 'WBNB' ELSE symbol_quote END"

NEXT_BLOCK_RIVALS_SQL = f"""
WITH o AS (SELECT *, {_WRAP_BASE} AS b, {_WRAP_QUOTE} AS q, row_number() OVER () AS rid
           FROM ({ARB_OPPORTUNITIES_SQL}) WHERE chain = 'ETH'),
s AS (SELECT * FROM swaps WHERE contains(dex, 'ETH'))
SELECT o.x, o.block_number, o.pair, o.is_dex_buying, count(DISTINCT s.tx_hash) AS rival_txs,
       max(s.amountUSD) AS largest_rival_usd
FROM o LEFT JOIN s ON s.block = o.block_number + 1 AND s.tx_hash <> o.hash
 AND ((s.token0 = o.b AND s.token1 = o.q) OR (s.token0 = o.q AND s.token1 = o.b))
GROUP BY o.rid, o.x, o.block_number, o.pair, o.is_dex_buying
"""

HOURLY_TRADING_SUMMARY_SQL = f"""
WITH d AS ({DEX_VOLUME_HOURLY_SQL}),
dx AS (SELECT hour, chain, pair, sum(txs) AS dex_txs, sum(volume_usd) AS dex_volume_usd FROM d GROUP BY ALL),
o AS ({ARB_OPPORTUNITIES_SQL}),
op AS (SELECT date_trunc('hour', "timestamp") AS hour, chain, {_WRAP_BASE} || {_WRAP_QUOTE} AS pair,
              count(DISTINCT x) AS opportunities, sum(gross_profit) AS gross_profit_usd,
              count(DISTINCT hash) FILTER (WHERE starts_with(hash, '0x')) AS sent_txs,
              count(DISTINCT hash) FILTER (WHERE starts_with(hash, '0x') AND mined) AS mined_txs
       FROM o GROUP BY ALL)
SELECT coalesce(dx.hour, op.hour) AS hour, coalesce(dx.chain, op.chain) AS chain, coalesce(dx.pair, op.pair) AS pair,
       CAST(coalesce(dex_txs, 0) AS BIGINT) AS dex_txs, coalesce(dex_volume_usd, 0) AS dex_volume_usd,
       CAST(coalesce(opportunities, 0) AS BIGINT) AS opportunities, coalesce(gross_profit_usd, 0) AS gross_profit_usd,
       CAST(coalesce(sent_txs, 0) AS BIGINT) AS sent_txs, CAST(coalesce(mined_txs, 0) AS BIGINT) AS mined_txs
FROM dx FULL JOIN op ON dx.hour = op.hour AND dx.chain = op.chain AND dx.pair = op.pair
"""

TOP_GAINERS_SQL = """
WITH a AS (SELECT max(CAST(timezone('UTC', block_timestamp) AS DATE)) + 1 AS as_of FROM swaps),
s AS (SELECT token0 || token1 AS pair, CAST(timezone('UTC', block_timestamp) AS DATE) AS day, tx_hash, amountUSD
      FROM swaps, a
      WHERE amountUSD BETWEEN 5 AND 10000000
        AND CAST(timezone('UTC', block_timestamp) AS DATE) BETWEEN a.as_of - 30 AND a.as_of - 1),
d AS (SELECT pair, day, count(DISTINCT tx_hash) AS txs, sum(amountUSD) AS usd FROM s GROUP BY ALL),
p AS (SELECT pair,
             coalesce(max(txs) FILTER (WHERE day = (SELECT as_of FROM a) - 1), 0) AS tx_yesterday,
             coalesce(max(usd) FILTER (WHERE day = (SELECT as_of FROM a) - 1), 0) AS usd_yesterday,
             avg(txs) AS avg_txs
      FROM d GROUP BY pair)
SELECT pair, CAST(tx_yesterday AS BIGINT) AS tx_yesterday, CAST(usd_yesterday AS DOUBLE) AS usd_yesterday
FROM p WHERE tx_yesterday >= 1.5 * avg_txs AND tx_yesterday > 500 AND usd_yesterday > 500000
ORDER BY tx_yesterday DESC, pair LIMIT 10
"""
