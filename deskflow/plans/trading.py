"""The desk's trading marts: the market around the bot, its deals, and the reports on them.

* ``market_swaps`` has every exchange swap that matters to the bot, written the
  way its configuration writes the pair, with costs and the price at which the
  trader broke even. ``rival_swaps`` are those of others soon after an
  opportunity on the same market.
* ``deals`` has one row per transaction the bot sent, with what it cost and
  earned and who else took the market in the next block.
* ``opportunity_outcomes`` tells what would have had to change for each
  opportunity to be traded.
* ``trading_volumes`` sets exchange, opportunity, tradable and traded volume side
  by side; ``pnl_report`` adds what the deals earned.

Scale: every join is an equi-join on the transaction hash, the pool, the
hour or the block; the configuration is broadcast after a size check, and the
ETH price is an as-of lookup partitioned by hour. Transaction-level values are
aggregated per hash before any join, so no hash group is expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.functions.columns import classify, ms_between, round_half_even
from deskflow.operators.aggregates import funnel
from deskflow.operators.broadcast import broadcast_if_small
from deskflow.operators.joins import nearest_asof
from deskflow.operators.windows import flag_preferred, top_per_group
from deskflow.plans.dex import STABLECOINS, distinct_legs, oriented_legs, sandwich_swaps, token_flows, trading_config, with_strategy
from deskflow.plans.dex import eth_price_per_second
from deskflow.plans.chain import block_last_public_tx
from deskflow.plans.hedges import deal_hedge_fees
from deskflow.plans.opportunities import LIQUID_PAIRS, arb_opportunities
from deskflow.plans.treasury import treasury_check
from deskflow.sources.tables import read_records, read_table

# Tokens that prices are written in, the usual one first; for pairs that the desk hasn't configured.
MONEY = (*STABLECOINS, "WBTC", "WETH", "WBNB")
# Blocks after an opportunity in which others' swaps still count as near it.
NEAR_BLOCKS = 5
# Block-level events a host logs when a new block reaches it.
BLOCK_EVENTS = ("NetworkDelay", "ParseHash", "ParseDone")
ALGO_FEE_RATE = 0.0002
MAX_SLIPPAGE_BPS = 100.0
LOSS_ALERT_USD = -10.0
CONVERSION_SHARE = 0.02
VOLUMES = ("dex_volume", "dex_volume_in_size", "opportunity_volume", "tradable_volume", "traded_volume")


def plain_symbol(symbol: Column) -> Column:
    """Opportunities write ETH and BNB unwrapped; swaps hold the wrapped tokens."""
    return F.regexp_replace(symbol, "^W(ETH|BNB)$", "$1")


def dex_key(name: Column) -> Column:
    """One name per exchange and version: ``uniswap_v3_ETH``, ``uniswap_V3_500`` and ``UniswapV3`` are ``univ3``."""
    return F.regexp_replace(F.regexp_replace(F.lower(name), "_(eth|bsc|arb|[0-9]+)$", ""), "_|swap", "")


def _chain_of(dex: Column) -> Column:
    return F.when(dex.contains("ETH"), "ETH").when(dex.contains("BSC"), "BSC").when(dex.contains("ARB"), "ARB").otherwise("")


def desk_pools(config: DataFrame) -> DataFrame:
    """The configured pools with base and quote of their pair; order sizes (in quote) and switches are merged over hosts."""
    tokens = F.split("ticker", "/")
    return config.where(F.col("pair_address").isNotNull()).groupBy(F.lower("pair_address").alias("pool_id")).agg(
        F.max("chain").alias("pool_chain"), F.max(F.struct(tokens[0].alias("base"), tokens[1].alias("quote"))).alias("market"),
        F.bool_or(F.coalesce("trading_is_enabled", F.lit(False))).alias("trading_is_enabled"),
        F.min("min_order_size_in_quote").alias("min_size"), F.max("max_order_size_in_quote").alias("max_size"),
    )


def order_size(size_quote: Column, least: Column, most: Column) -> Column:
    """Whether a size is ``less``, ``between`` or ``more`` than the configured order sizes; null without any."""
    return F.when(least.isNull() & most.isNull(), None).when(size_quote < least, "less").when(size_quote > most, "more").otherwise("between")


def classify_swaps(swaps: DataFrame, config: DataFrame, bots: Sequence[str] = (),
                   chains: Sequence[str] = ("ETH", "BSC", "ARB")) -> DataFrame:
    """Every distinct swap leg of ``chains`` as the desk would write it, with its transaction's tokens and strategy.

    Base and quote are those of the configured pair of the same two tokens,
    whichever way the swap went and on whatever pool; for other tokens the quote
    is the one that prices are usually written in. ``dex_side`` is ``B`` when the
    trader received the base.
    """
    legs = oriented_legs(distinct_legs(swaps.where(_chain_of(F.col("dex")).isin(*chains)))).withColumn("pool_id", F.lower("pool_id"))
    pools = desk_pools(config).cache()
    both = lambda a, b: F.array_sort(F.array(a, b))
    markets = pools.groupBy(both("market.base", "market.quote").alias("tokens")).agg(F.max("market").alias("market"))
    legs = legs.withColumn("tokens", both(plain_symbol(F.col("token0")), plain_symbol(F.col("token1"))))
    legs = legs.join(broadcast_if_small(markets), "tokens", "left").join(broadcast_if_small(pools.drop("market")), "pool_id", "left")
    rank = lambda token: F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, MONEY)), F.col(token)), F.lit(0)), F.lit(len(MONEY) + 1))
    usual = F.when(rank("token0") < rank("token1"), F.col("token0")).otherwise(F.col("token1"))
    bought = F.when(F.col("market").isNotNull(), plain_symbol(F.col("symbol_out")) == F.col("market.base")).otherwise(F.col("symbol_out") != usual)
    legs = legs.withColumn("bought", bought)
    pick = lambda yes, no: F.when(F.col("bought"), F.col(yes)).otherwise(F.col(no))
    pair = F.concat(plain_symbol(pick("symbol_out", "symbol_in")), plain_symbol(pick("symbol_in", "symbol_out")))
    legs = legs.select(
        "tx_hash", "amountUSD", F.lower("sender").alias("sender"), F.lower("recipient").alias("recipient"),
        F.col("block_timestamp").alias("timestamp"), "pool_id", dex_key(F.col("dex")).alias("dex_key"), F.col("block").alias("block_number"),
        _chain_of(F.col("dex")).alias("chain"), pair.alias("pair"), F.when(F.col("bought"), "B").otherwise("S").alias("dex_side"),
        pick("amount_out", "amount_in").alias("size_base"), pick("amount_in", "amount_out").alias("size_quote"),
        F.col("pool_chain").isNotNull().alias("our_pools"), "trading_is_enabled", "min_size", "max_size",
    ).withColumns({
        "pair_type": F.when(F.col("pair").isin(*LIQUID_PAIRS), "Liquid").otherwise("Illiquid"),
        "order_size": order_size(F.col("size_quote"), F.col("min_size"), F.col("max_size")),
    })
    return legs.join(with_strategy(token_flows(swaps), sandwich_swaps(swaps, bots)), "tx_hash", "left")


def market_swaps(classified: DataFrame, txs: DataFrame, arb_ops: DataFrame, fb_blocks: DataFrame) -> DataFrame:
    """Legs on the bot's pools, and legs of routes over several exchanges, with costs and what the bot could do there.

    Bribe and gas are known for Ethereum and priced with the ETH price of the
    nearest second in the same hour. ``break_even_price`` is the price elsewhere
    at which the trader's costs ate up the gain; null without costs or a volume.
    ``trading_is_enabled``, ``order_size`` and ``builder_block`` say whether the
    bot's configuration and the block would have let it trade.
    """
    wanted = F.col("our_pools") | F.coalesce(F.col("strategy").isin("graph", "dex-dex"), F.lit(False))
    paid = txs.dropDuplicates(["tx_hash"]).select(
        "tx_hash", F.lower("miner").alias("miner"), F.col("bribe").alias("bribe_eth"),
        (F.col("gas_price") * F.col("gas_used")).alias("gas_eth"),
    )
    made = fb_blocks.select(F.lit("ETH").alias("chain"), "block_number", F.col("fb_block").alias("builder_block"))
    legs = classified.withColumn("hour", F.date_trunc("hour", "timestamp"))
    prices = eth_price_per_second(arb_ops).withColumn("hour", F.date_trunc("hour", "price_second"))
    priced = nearest_asof(
        legs.where(wanted).join(paid, "tx_hash", "left").join(made, ["chain", "block_number"], "left"),
        prices, by=["hour"], left_ts="timestamp", right_ts="price_second", values=["eth_price_usd"], times=legs,
    )
    part = F.try_divide("cost_usd", "amountUSD")
    return priced.withColumns({
        "bribe_usd": F.col("bribe_eth") * F.col("eth_price_usd"),
        "base_fee_usd": F.col("gas_eth") * F.col("eth_price_usd"),
        "dex_price": F.try_divide("size_quote", "size_base"),
    }).withColumn("cost_usd", F.col("bribe_usd") + F.col("base_fee_usd")).withColumn(
        "break_even_price", F.col("dex_price") * F.when(F.col("dex_side") == "B", 1 + part).otherwise(1 - part)
    ).select(
        "tx_hash", "timestamp", "chain", "block_number", "dex_key", "pool_id", "pair", "pair_type", "dex_side", "strategy", "legs",
        "sender", "recipient", "miner", "size_base", "size_quote", "amountUSD", "dex_price", "bribe_usd", "base_fee_usd",
        "cost_usd", "break_even_price", "our_pools", "trading_is_enabled", "order_size", "builder_block",
    )


def others_swaps(market: DataFrame, arb_ops: DataFrame) -> DataFrame:
    """The market's swaps without the transactions that the bot sent."""
    own = arb_ops.where(F.col("hash").startswith("0x")).select(F.col("hash").alias("tx_hash")).distinct()
    return market.join(own, "tx_hash", "left_anti")


def how_beaten() -> list[tuple[Column, str]]:
    """What the bot would have had to offer to beat the rival, the easiest change first.

    For rows with the bot's own figures and the rival's, those with the prefix ``rival_``.
    """
    cost = F.col("bribe_usd") + F.col("base_fee_usd")
    toward = F.when(F.col("is_dex_buying") == 1, 1).otherwise(-1)
    return [
        ((F.col("rival_cost_usd") > cost) & (F.col("rival_cost_usd") < F.col("gross_profit")), "bribe too low"),
        ((F.col("price_dex") - F.col("rival_dex_price")) * toward > 0, "worse price"),
        (F.col("rival_size_usd") > F.col("size_usd"), "trade too small"),
        (F.col("rival_cost_usd") >= F.col("gross_profit"), "rival overpaid"),
    ]


def rival_swaps(others: DataFrame, opps: DataFrame) -> DataFrame:
    """Others' swaps within ``NEAR_BLOCKS`` blocks after an opportunity of the bot on the same exchange and pair.

    Each swap has one row, with the latest such opportunity (of several in its
    block the one with the highest bribe) and how the bot was beaten.
    """
    key = ["chain", "dex_key", "pair", "block_number"]
    own = ["x", "hash", "is_dex_buying", "size_usd", "gross_profit", "bribe_usd", "base_fee_usd", "price_dex", "price_cex"]
    best = top_per_group(opps.withColumn("dex_key", dex_key(F.col("source_dex"))), key,
                         [F.col("bribe_usd").desc_nulls_last(), F.col("x"), F.col("hash"), F.col("host")])
    near = best.select(
        *key[:3], F.explode(F.sequence(F.col("block_number") + 1, F.col("block_number") + NEAR_BLOCKS)).alias("block_number"),
        F.struct(F.col("block_number").alias("found_block"), *own).alias("o"),
    ).groupBy(*key).agg(F.max("o").alias("o"))
    rivals = others.withColumnsRenamed({"bribe_usd": "rival_bribe_usd", "base_fee_usd": "rival_base_fee_usd", "cost_usd": "rival_cost_usd",
                                        "dex_price": "rival_dex_price", "amountUSD": "rival_size_usd"})
    return rivals.join(near, key).select(*rivals.columns, "o.*").withColumn("beaten_by", classify(how_beaten(), "unexplained"))


def with_next_block_rival(opps: DataFrame, rivals: DataFrame) -> DataFrame:
    """``opps`` plus the largest rival swap of the same chain, DEX and pair in the next block."""
    key = ["chain", "dex_key", "block_number", "pair"]
    before = rivals.withColumn("block_number", F.col("block_number") - 1)
    largest = top_per_group(before, key, [F.col("amountUSD").desc_nulls_last(), F.col("tx_hash"), F.col("pool_id")]).select(
        *key, F.col("tx_hash").alias("rival_hash"),
        F.col("amountUSD").alias("rival_size_usd"), F.col("bribe_usd").alias("rival_bribe_usd"),
        F.col("cost_usd").alias("rival_cost_usd"), F.col("dex_price").alias("rival_dex_price"),
        F.col("break_even_price").alias("rival_break_even_price"), F.col("strategy").alias("rival_strategy"),
    )
    return opps.withColumn("dex_key", dex_key(F.col("source_dex"))).join(largest, key, "left")


# Orders the legs of one transaction into a route: the leg whose input no
# other leg produced comes first, then each next leg takes the previous output;
# legs that do not chain follow in pool order.
_CHAIN_LEGS = """
aggregate(
  filter(sequence(1, size(l)), i -> i > 1),
  array(coalesce(try_element_at(filter(l, a -> NOT array_contains(transform(l, b -> b.symbol_out), a.symbol_in)), 1),
                 try_element_at(l, 1))),
  (acc, i) -> concat(acc, array(coalesce(
      try_element_at(filter(l, a -> a.symbol_in = element_at(acc, -1).symbol_out AND NOT array_contains(acc, a)), 1),
      try_element_at(filter(l, a -> NOT array_contains(acc, a)), 1)))))
"""


def swap_paths(arb_ops: DataFrame, swaps: DataFrame) -> DataFrame:
    """Route of each sent opportunity: one row per hop of its transaction, in route order.

    The legs of a transaction are gathered per hash (a handful of rows) and
    chained by tokens with SQL array functions, so the work stays in the JVM
    and scales with the number of transactions. ``path`` spells the route,
    e.g. ``USDC -> WETH -> WBTC``; ``hops`` is the number of legs.
    """
    ops = arb_ops.where(F.col("hash").startswith("0x")).select("x", F.col("hash").alias("tx_hash")).distinct()
    legs = oriented_legs(swaps.distinct()).select(
        "tx_hash",
        F.struct(F.lower("pool_id").alias("pool_id"), "symbol_in", "symbol_out", "amount_in", "amount_out").alias("leg"),
    ).join(ops.select("tx_hash").distinct(), "tx_hash", "left_semi")
    per_tx = legs.groupBy("tx_hash").agg(F.array_sort(F.collect_list("leg")).alias("l"))
    per_tx = per_tx.select("tx_hash", F.expr(_CHAIN_LEGS).alias("route"))
    per_tx = per_tx.withColumns({
        "hops": F.size("route"),
        "path": F.concat_ws(" -> ", F.concat(F.array(F.col("route")[0]["symbol_in"]), F.transform("route", lambda h: h["symbol_out"]))),
    })
    j = ops.join(per_tx, "tx_hash").select("x", "tx_hash", "path", "hops", F.posexplode("route").alias("hop", "leg"))
    return j.select(
        "x", "tx_hash", "path", "hops", (F.col("hop") + 1).alias("hop"), F.col("leg.pool_id").alias("pool_id"),
        F.col("leg.symbol_in").alias("token_in"), F.col("leg.symbol_out").alias("token_out"),
        F.col("leg.amount_in").alias("amount_in"), F.col("leg.amount_out").alias("amount_out"),
    )


def opportunity_routes(paths: DataFrame) -> DataFrame:
    """One row per opportunity with a multi-hop route: ``x`` and its ``path``."""
    return paths.where(F.col("hops") > 1).select("x", "path").dropDuplicates(["x"])


def block_arrivals(metric_records: DataFrame) -> DataFrame:
    """First time each bot host had each block, from the hosts' block-level timing events.

    A host logs a network delay, a parsed hash and a finished parse for each
    block it receives; the earliest of them per (chain, host, block) is the
    block's arrival there. ``host`` is the short host name.
    """
    blocks = metric_records.where((F.col("tx_hash") == "") & F.col("event").isin(*BLOCK_EVENTS))
    return blocks.groupBy("chain", F.col("instance").alias("host"), F.col("block_height").alias("block_number")).agg(
        F.min("time_app").alias("arrived_at")
    )


def executions(sent: DataFrame, swaps: DataFrame) -> DataFrame:
    """Per sent transaction found in the swaps: block, pools, and the price it got for its pair over all legs."""
    wanted = sent.select(F.col("hash").alias("tx_hash"), plain_symbol(F.col("symbol_base")).alias("base"),
                         plain_symbol(F.col("symbol_quote")).alias("quote"))
    legs = oriented_legs(swaps.distinct()).join(wanted, "tx_hash")

    def net(token: str) -> Column:
        got = F.when(plain_symbol(F.col("symbol_out")) == F.col(token), F.col("amount_out"))
        gave = F.when(plain_symbol(F.col("symbol_in")) == F.col(token), F.col("amount_in"))
        return F.abs(F.sum(F.coalesce(got, F.lit(0.0)) - F.coalesce(gave, F.lit(0.0))))

    return legs.groupBy(F.col("tx_hash").alias("hash")).agg(
        F.max("block").alias("mined_block"), F.array_sort(F.collect_set(F.lower("pool_id"))).alias("pool_ids"),
        F.try_divide(net("quote"), net("base")).alias("executed_price"),
    ).withColumn("executed_price", F.when(F.col("executed_price") > 0, F.col("executed_price")))


def deals(opps: DataFrame, swaps: DataFrame, otc: DataFrame, paths: DataFrame, arrivals: DataFrame,
          rivals: DataFrame) -> DataFrame:
    """One row per transaction the bot sent, landed or not.

    Its opportunity is the one with the highest bribe. The gross profit is
    restated twice: at the price the transaction got on the DEX, and at the
    price of its hedge too; an unknown price leaves the expected one. Slippage
    beyond ``MAX_SLIPPAGE_BPS`` is marked in ``large_slippage`` and counts in
    full. ``net`` is what stays after slippage, hedge, bribe, base fee and the
    desk's own fee. A transaction that isn't in the swaps failed.
    """
    sent = top_per_group(opps.where(F.col("hash").startswith("0x")), ["hash"],
                         [F.col("bribe_usd").desc_nulls_last(), F.col("x"), F.col("timestamp"), F.col("host"), F.col("setup")])
    fees = deal_hedge_fees(otc).select(
        F.col("tx_hash").alias("hash"), F.col("bribe_usd").alias("bribe_paid"), F.col("base_fee_usd").alias("base_fee_paid"),
        "hedge_cex_price")
    d = with_next_block_rival(sent, rivals).join(executions(sent, swaps), "hash", "left").join(fees, "hash", "left")
    d = d.join(opportunity_routes(paths), "x", "left").withColumn("instance", F.substring_index("host", ".", 1))
    d = d.join(arrivals.withColumnRenamed("host", "instance"), ["chain", "instance", "block_number"], "left")
    selling = F.col("is_dex_buying") == 0
    # USD gained per unit of price when the DEX price rises; the hedge at the CEX goes the other way.
    usd_per_price = F.when(selling, F.try_divide("size_usd", "price_dex")).otherwise(-F.try_divide("size_usd", "price_cex"))
    has_landed = F.col("mined_block").isNotNull()
    zero = F.lit(0.0)
    d = d.withColumns({
        "slippage": F.try_divide(F.col("executed_price") - F.col("price_dex"), F.col("price_dex")) * 10_000.0,
        "gross_profit_with_slippage": F.col("gross_profit")
        + F.coalesce((F.col("executed_price") - F.col("price_dex")) * usd_per_price, zero),
        "base_fee": F.coalesce("base_fee_paid", zero),
        "bribe": F.coalesce("bribe_paid", zero),
        "algo_fee": F.when(has_landed, F.col("size_usd") * ALGO_FEE_RATE).otherwise(zero),
    }).withColumn(
        "gross_profit_with_hedge_prices",
        F.col("gross_profit_with_slippage") - F.coalesce((F.col("hedge_cex_price") - F.col("price_cex")) * usd_per_price, zero),
    )
    earned = F.when(has_landed, F.col("gross_profit_with_hedge_prices")).otherwise(zero)
    return d.select(
        F.col("hash").alias("tx_hash"), "chain", "setup", "host", "timestamp", (~has_landed).alias("tx_failed"),
        (earned - F.col("bribe") - F.col("base_fee") - F.col("algo_fee")).alias("net"),
        "gross_profit", "gross_profit_with_slippage", "gross_profit_with_hedge_prices", "bribe", "base_fee", "algo_fee",
        "pair", F.col("pair_class").alias("pair_type"), "dex_key", "size_usd", "is_dex_buying",
        "price_dex", "executed_price", "slippage", (F.abs("slippage") > MAX_SLIPPAGE_BPS).alias("large_slippage"),
        "price_cex", "hedge_cex_price", F.col("mined_block").alias("block_number"), "pool_ids",
        F.coalesce("path", "pair").alias("path"), F.col("path").isNotNull().alias("is_graph"),
        F.when(F.col("mined"), "mined").otherwise("mempool").alias("trade_strategy"),
        "arrived_at", ms_between("arrived_at", "timestamp").alias("after_block_ms"),
        "rival_hash", "rival_size_usd", "rival_cost_usd", "rival_dex_price",
    )


def landed(arb_ops: DataFrame, swaps: DataFrame) -> DataFrame:
    """(hash, has_landed) of every transaction the bot sent; one that isn't in the swaps failed."""
    sent = arb_ops.where(F.col("hash").startswith("0x")).select("hash").distinct()
    found = swaps.select(F.col("tx_hash").alias("hash"), F.lit(True).alias("_found")).distinct()
    return sent.join(found, "hash", "left").select("hash", F.col("_found").isNotNull().alias("has_landed"))


def builder_block_flags(txs: DataFrame, builders: Sequence[str] = ()) -> DataFrame:
    """Per block: whether a listed builder or the miner's own payout made it (the bot can land there)."""
    listed = [b.lower() for b in builders]
    made = (F.lower("miner") == F.lower("sender")) | F.lower("miner").isin(*listed)
    return txs.groupBy("block_number").agg(F.bool_or(made).alias("fb_block"))


def trading_volumes(market: DataFrame, opps: DataFrame, deal_rows: DataFrame, fb_blocks: DataFrame, config: DataFrame) -> DataFrame:
    """Per hour, chain, instance, pair and pool: how much was swapped, could have been, and was traded, in USD.

    ``dex_volume`` is what went through the bot's enabled pools, ``dex_volume_in_size``
    the part within its order sizes; they belong to no instance, so theirs is empty.
    ``opportunity_volume`` counts each chance once, by its best-ranked opportunity.
    It was tradable unless a block of Ethereum was made without a builder.
    ``traded_volume`` is that of the deals that landed. Opportunities and failed
    deals are placed on the pool that is configured for their pair.
    """
    pools = desk_pools(config).groupBy(F.col("pool_chain").alias("chain"), F.concat("market.base", "market.quote").alias("pair")).agg(
        F.min("pool_id").alias("desk_pool"))
    made = fb_blocks.select(F.lit("ETH").alias("chain"), (F.col("block_number") - 1).alias("block_number"), "fb_block")
    chances = opps.where("tx_rank = 1").join(made, ["chain", "block_number"], "left")
    key = ["timestamp", "chain", "instance", "pair", "pool_id"]

    def part(rows: DataFrame, instance: Column, pool: Column, **volumes: Column) -> DataFrame:
        return rows.withColumns({"instance": instance, "pool_id": pool}).select(*key, *[v.alias(name) for name, v in volumes.items()])

    usd, unknown = F.col("size_usd"), F.lit(None).cast("string")
    parts = [
        part(market.where("our_pools and trading_is_enabled"), F.lit(""), F.col("pool_id"),
             dex_volume=F.col("amountUSD"), dex_volume_in_size=F.when(F.col("order_size") == "between", F.col("amountUSD"))),
        part(chances, F.col("host"), unknown, opportunity_volume=usd, tradable_volume=F.when(F.coalesce("fb_block", F.lit(True)), usd)),
        part(deal_rows, F.col("host"), F.get("pool_ids", F.lit(0)), traded_volume=F.when(~F.col("tx_failed"), usd)),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    placed = rows.join(broadcast_if_small(pools), ["chain", "pair"], "left")
    return placed.groupBy(
        F.date_trunc("hour", "timestamp").alias("date_hour"), "chain", "instance", "pair", F.coalesce("pool_id", "desk_pool", F.lit("")).alias("pool_id")
    ).agg(*[F.coalesce(F.sum(v), F.lit(0.0)).alias(v) for v in VOLUMES])


def pnl_report(volumes: DataFrame, deal_rows: DataFrame) -> DataFrame:
    """Profit and loss per day and hour, chain and instance, from the expected profit down to what stayed.

    ``grain`` is 'day' or 'hour'; subtotal rows have a null instance (chain
    subtotal) or a null chain and instance (period total). ``expected_profit`` of
    the landed deals, plus what slippage and hedging changed, less bribes, base fees
    and the desk's own fee, those of failed transactions included, is ``net``. Shares
    are percentages of the exchange volume within the order sizes; the net's basis
    points are per traded volume. A zero denominator gives 0.
    """
    if_landed = lambda value: F.when(~F.col("tx_failed"), value).otherwise(0.0)
    money = {
        "expected_profit": if_landed(F.col("gross_profit")),
        "slippage_usd": if_landed(F.col("gross_profit_with_slippage") - F.col("gross_profit")),
        "hedging_usd": if_landed(F.col("gross_profit_with_hedge_prices") - F.col("gross_profit_with_slippage")),
        "bribes": F.col("bribe"), "base_fees": F.col("base_fee"), "desk_fees": F.col("algo_fee"), "net": F.col("net"),
        "txs": F.lit(1), "deals": F.when(~F.col("tx_failed"), 1).otherwise(0),
    }
    earned = deal_rows.select(F.date_trunc("hour", "timestamp").alias("date_hour"), "chain", F.col("host").alias("instance"), *[c.alias(n) for n, c in money.items()])
    both = volumes.drop("pair", "pool_id").unionByName(earned, allowMissingColumns=True)
    hourly = both.groupBy("date_hour", "chain", "instance").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*VOLUMES, *money)])

    def at(grain: str, period: Column) -> DataFrame:
        totals = hourly.withColumn("period_start", period).rollup("period_start", "chain", "instance").agg(
            *[F.sum(c).alias(c) for c in (*VOLUMES, *money)])
        return totals.where(F.col("period_start").isNotNull()).select(F.lit(grain).alias("grain"), "*")

    ratio = lambda part, whole, scale: F.coalesce(F.try_divide(F.col(part) * scale, F.col(whole)), F.lit(0.0))
    return at("day", F.date_trunc("day", "date_hour")).unionByName(at("hour", F.col("date_hour"))).withColumns({
        **{f"{v}_pct": ratio(f"{v}_volume", "dex_volume_in_size", 100.0) for v in ("opportunity", "tradable", "traded")},
        "net_bps": ratio("net", "traded_volume", 10_000.0),
    })


def loss_alerts(deal_rows: DataFrame, threshold_usd: float = LOSS_ALERT_USD) -> DataFrame:
    """Successful deals whose net after slippage is at most ``threshold_usd``.

    Gross profit with slippage, bribe and base fee are each rounded to cents
    (half to even) before the net is taken.
    """
    cents = {c: round_half_even(F.col(c), 2) for c in ("gross_profit", "gross_profit_with_slippage", "bribe", "base_fee")}
    d = deal_rows.where(~F.col("tx_failed")).withColumns(cents).withColumns({
        "net": F.col("gross_profit") - F.col("bribe") - F.col("base_fee"),
        "net_with_slippage": F.col("gross_profit_with_slippage") - F.col("bribe") - F.col("base_fee"),
    })
    return d.where(F.col("net_with_slippage") <= threshold_usd).select(
        "tx_hash", "timestamp", "chain", "host", "pair", "size_usd", "gross_profit",
        "gross_profit_with_slippage", "slippage", "bribe", "base_fee", "net", "net_with_slippage",
    )


def conversion_alert(volumes: DataFrame, as_of: datetime, chain: str = "ETH", hours: int = 7,
                     share_pct: float = CONVERSION_SHARE * 100) -> DataFrame:
    """One row when traded volume is below ``share_pct`` % of in-size DEX volume, else none.

    The window is the ``hours`` closed hours before the hour of ``as_of``.
    """
    end = as_of.replace(minute=0, second=0, microsecond=0)
    start = end - timedelta(hours=hours)
    v = volumes.where((F.col("chain") == chain) & (F.col("date_hour") >= F.lit(start)) & (F.col("date_hour") < F.lit(end)))
    totals = v.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("dex_volume_in_size", "opportunity_volume", "traded_volume")])

    def pct(a, b):
        return F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)) * 100.0

    out = totals.select(
        F.lit(start).alias("window_start"), F.lit(end).alias("window_end"), F.lit(chain).alias("chain"), "*",
        pct("traded_volume", "dex_volume_in_size").alias("traded_dex_conv"),
        pct("traded_volume", "opportunity_volume").alias("traded_opportunity_conv"),
        pct("opportunity_volume", "dex_volume_in_size").alias("opportunity_dex_conv"),
    )
    return out.where(F.col("traded_dex_conv") < share_pct)


# What would have had to be different for an opportunity to be traded, in the order of a trade's way:
# money, configuration, profit, block, time, sending, and at last the rival.
LOSS_REASONS = (
    "reverted", "wallet short", "trading off", "below order size", "above order size", "no profit left", "block without builder",
    "private block", "found too late", "not sent", "left out", "bribe too low", "worse price", "trade too small", "rival overpaid", "unexplained",
)


def opportunity_outcomes(opps: DataFrame, others: DataFrame, fates: DataFrame, fb_blocks: DataFrame, last_public: DataFrame,
                         config: DataFrame, treasury: DataFrame) -> DataFrame:
    """Per opportunity: ``traded``, or the first of ``LOSS_REASONS`` that applies.

    ``fates`` has the transactions that the bot sent and whether they landed. Else the
    wallet must have held what the trade needed (``treasury`` has the gaps),
    the finding host's own configuration must have allowed it, and its costs must
    have left a profit. Then the next block had to be one that the bot can reach,
    with public transactions still to come. ``left out`` means sent, not landed, and
    no rival. A rival is the largest swap of others on the same exchange and pair in
    the next block. What is unknown rules nothing out. Every opportunity keeps its row.
    """
    next_block = [F.lit("ETH").alias("chain"), (F.col("block_number") - 1).alias("block_number")]
    cutoff = last_public.select(*next_block, "is_private", F.col("last_public_tx_at").alias("last_tx_at"))
    allowed = config.groupBy("host", F.replace(F.col("ticker"), F.lit("/"), F.lit("")).alias("pair")).agg(
        F.bool_or("trading_is_enabled").alias("trading_is_enabled"), F.min("min_order_size_in_quote").alias("min_size"),
        F.max("max_order_size_in_quote").alias("max_size"))
    short = treasury.where("gap").select("x", F.lit(True).alias("gap")).distinct()
    sent = F.col("hash").startswith("0x")
    # Most opportunities weren't sent and share one empty hash, so they stay out of the join.
    known = opps.where(sent).join(fates, "hash", "left").unionByName(opps.where(~sent).withColumn("has_landed", F.lit(False)))
    j = with_next_block_rival(known, others).join(fb_blocks.select(*next_block, "fb_block"), ["chain", "block_number"], "left").join(
        cutoff, ["chain", "block_number"], "left").join(broadcast_if_small(allowed), ["host", "pair"], "left").join(short, "x", "left")
    in_quote = F.when(F.col("is_dex_buying") == 1, F.col("size") * F.col("price_dex")).otherwise(F.col("size"))
    fits = order_size(in_quote, F.col("min_size"), F.col("max_size"))
    alone = F.col("rival_hash").isNull()
    outcome = classify([
        (F.col("has_landed"), "traded"),
        (sent & F.col("mined"), "reverted"),
        (F.col("gap"), "wallet short"),
        (~F.col("trading_is_enabled"), "trading off"),
        (fits == "less", "below order size"),
        (fits == "more", "above order size"),
        (F.col("gross_profit") <= F.col("bribe_usd") + F.col("base_fee_usd"), "no profit left"),
        (~F.col("fb_block"), "block without builder"),
        (F.col("is_private"), "private block"),
        (F.col("timestamp") > F.col("last_tx_at"), "found too late"),
        (alone & ~sent, "not sent"),
        (alone, "left out"),
        *how_beaten(),
    ], "unexplained")
    # One opportunity stands for its market and block: a traded one, else one in time, else any; best = highest bribe.
    j = flag_preferred(
        j.withColumn("outcome", outcome), ["chain", "block_number", "pair", "is_dex_buying", "dex_key"],
        [F.col("outcome") == "traded", F.col("outcome") != "found too late"],
        [F.col("bribe_usd").desc_nulls_last(), F.col("x"), F.col("hash"), F.col("host"), F.col("setup"), F.col("timestamp")],
        "representative",
    )
    return j.select(
        "x", "hash", "timestamp", "chain", "setup", "host", "block_number", "pair", "pair_class", "dex_key", "is_dex_buying",
        "size_usd", "gross_profit", "bribe_usd", "base_fee_usd", "price_cex", "price_dex", "rival_hash", "rival_size_usd",
        "rival_bribe_usd", "rival_cost_usd", "rival_dex_price", "rival_break_even_price", "rival_strategy",
        "last_tx_at", (F.col("outcome") == "traded").alias("traded"), "outcome", "representative",
    )


def loss_breakdown(outcomes: DataFrame) -> DataFrame:
    """Per day, chain and loss reason: lost opportunities, their volume, rival volume and share.

    Each (block, pair, side, DEX) counts once, through its representative
    opportunity. ``share_pct`` is the reason's part of the day's and chain's
    volume; a ``total`` row per day and chain carries the whole.
    """
    rep = outcomes.where(F.col("representative") & ~F.col("traded"))
    keys = [F.to_date("timestamp").alias("day"), "chain"]
    measures = [
        F.count(F.lit(1)).alias("opportunities"),
        F.coalesce(F.sum("size_usd"), F.lit(0.0)).alias("volume_usd"),
        F.coalesce(F.sum("rival_size_usd"), F.lit(0.0)).alias("rival_volume_usd"),
    ]
    per_reason = rep.groupBy(*keys, F.col("outcome").alias("reason")).agg(*measures)
    # The totals are rolled up from these few rows, so the outcomes are worked out once.
    both = per_reason.groupingSets([["day", "chain", "reason"], ["day", "chain"]], "day", "chain", "reason").agg(
        *[F.sum(c).alias(c) for c in ("opportunities", "volume_usd", "rival_volume_usd")]
    ).withColumn("reason", F.coalesce("reason", F.lit("total")))
    whole = F.max(F.when(F.col("reason") == "total", F.col("volume_usd"))).over(Window.partitionBy("day", "chain"))
    return both.withColumn("share_pct", F.coalesce(F.try_divide(F.col("volume_usd") * 100.0, whole), F.lit(0.0)))


FUNNEL_STAGES = (
    "dex_swaps", "our_config", "cex_price", "fb_block", "opportunity", "sent", "traded", "profitable",
)


def trading_funnel(market: DataFrame, opps: DataFrame, deal_rows: DataFrame) -> DataFrame:
    """Per day and chain, main DEX swaps on the bot's pools through eight stages.

    A swap is the largest per (block, pool, side, pair). It passes on when it
    is within the configured limits, has a price off the exchange (the bot's own
    opportunities on the pair that day carry one), lands in a builder
    block, met an opportunity of the bot in the block before on the same
    DEX, pair and side, was answered by a sent transaction, was traded and
    made a positive net. Each stage keeps only swaps that passed all before.
    """
    r = top_per_group(market.where("our_pools"), ["chain", "block_number", "pool_id", "dex_side", "pair"],
                      [F.col("amountUSD").desc_nulls_last(), F.col("tx_hash")])
    o = opps.select(
        "chain", (F.col("block_number") + 1).alias("block_number"), "pair",
        F.when(F.col("is_dex_buying") == 0, "S").otherwise("B").alias("dex_side"),
        dex_key(F.col("source_dex")).alias("dex_key"), "x", "hash", "bribe_usd",
    )
    key = ["chain", "block_number", "pair", "dex_side", "dex_key"]
    o = top_per_group(o, key, [F.col("hash").startswith("0x").desc(), F.col("bribe_usd").desc_nulls_last(), F.col("x")])
    d = deal_rows.select(F.col("tx_hash").alias("hash"), "tx_failed", "net")
    # Only sent opportunities have a deal; the others share one empty hash and stay out of the join.
    sent = F.col("hash").startswith("0x")
    o = o.where(sent).join(d, "hash", "left").unionByName(o.where(~sent), allowMissingColumns=True)
    priced = opps.where("price_cex > 0").select(F.to_date("timestamp").alias("day"), "chain", "pair", F.lit(True).alias("priced")).distinct()
    j = r.withColumn("day", F.to_date("timestamp")).join(o, key, "left").join(broadcast_if_small(priced), ["day", "chain", "pair"], "left")
    stages = [
        F.lit(True),
        F.col("trading_is_enabled") & (F.col("order_size") == "between"),
        F.col("priced"),
        (F.col("chain") != "ETH") | F.col("builder_block"),
        F.col("x").isNotNull(),
        F.col("hash").startswith("0x"),
        ~F.col("tx_failed"),
        F.col("net") > 0,
    ]
    return funnel(j, ["day", "chain"], list(zip(FUNNEL_STAGES, stages)),
                  "amountUSD", count_name="swaps", volume_name="volume_usd", pct_name="pct_of_dex")


# How far around a time window the sources are read, so that every row inside
# the window still sees everything it depends on: swaps, opportunities,
# transactions, sightings and timing events of the neighbouring hour, and
# venue records (hedges, fees, later corrections) up to a day after.
SOURCE_SLACK = timedelta(hours=1)
VENUE_SLACK = timedelta(hours=24)


class TradingInputs:
    """The shared intermediate frames of the trading marts, built once per run.

    With ``window=(start, end)`` every source is read only around that span;
    the time filters reach the Parquet scans, so an hourly rebuild reads a
    few hours of data however long the tables grow. Marts built from such
    inputs are exact for rows inside the window.
    """

    def __init__(self, spark: SparkSession, root: str, window: tuple[datetime, datetime] | None = None):
        def read(name: str, ts: str | None = None, after: timedelta = SOURCE_SLACK) -> DataFrame:
            df = read_table(spark, root, name)
            if window is not None and ts is not None:
                lo, hi = window
                df = df.where((F.col(ts) >= F.lit(lo - SOURCE_SLACK)) & (F.col(ts) < F.lit(hi + after)))
            return df

        self.arb_ops = read("arb_ops", "timestamp")
        self.swaps = read("swaps", "block_timestamp")
        self.txs = read("txs", "block_timestamp")
        self.otc = read("otc", "ts", VENUE_SLACK)
        self.config = trading_config(read("config_docs"))
        self.metric_records = read("metric_records", "time_app")
        self.mempool_log = read("mempool_log", "received_at")
        self.wallets = read_records(spark, root, "desk_records", "wallet_balances")
        self._frames: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        """Each intermediate is built once, so every mart that uses it shares one plan subtree
        (and Spark reuses its shuffles)."""
        if name not in self._frames:
            self._frames[name] = build()
        return self._frames[name]

    def opps(self) -> DataFrame:
        return self._once("opps", lambda: arb_opportunities(self.arb_ops))

    def classified(self) -> DataFrame:
        """Swap legs of every chain, classified once."""
        return self._once("classified", lambda: classify_swaps(self.swaps, self.config))

    def market(self) -> DataFrame:
        return self._once("market", lambda: market_swaps(self.classified(), self.txs, self.arb_ops, self.fb_blocks()))

    def others(self) -> DataFrame:
        return self._once("others", lambda: others_swaps(self.market(), self.arb_ops))

    def treasury(self) -> DataFrame:
        return self._once("treasury", lambda: treasury_check(self.opps(), self.wallets))

    def paths(self) -> DataFrame:
        return self._once("paths", lambda: swap_paths(self.arb_ops, self.swaps))

    def deals(self) -> DataFrame:
        return self._once("deals", lambda: deals(
            self.opps(), self.swaps, self.otc, self.paths(), block_arrivals(self.metric_records), self.others()))

    def fb_blocks(self) -> DataFrame:
        return self._once("fb_blocks", lambda: builder_block_flags(self.txs))

    def volumes(self) -> DataFrame:
        return trading_volumes(self.market(), self.opps(), self.deals(), self.fb_blocks(), self.config)

    def outcomes(self) -> DataFrame:
        return opportunity_outcomes(self.opps(), self.others(), landed(self.arb_ops, self.swaps), self.fb_blocks(),
                                    block_last_public_tx(self.txs, self.mempool_log), self.config, self.treasury())


def run_swap_paths(spark: SparkSession, root: str) -> DataFrame:
    return TradingInputs(spark, root).paths()


def run_block_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return block_arrivals(read_table(spark, root, "metric_records"))


def run_rival_swaps(spark: SparkSession, root: str) -> DataFrame:
    inputs = TradingInputs(spark, root)
    return rival_swaps(inputs.others(), inputs.opps())


def run_deals(spark: SparkSession, root: str) -> DataFrame:
    return TradingInputs(spark, root).deals()


def run_trading_volumes(spark: SparkSession, root: str) -> DataFrame:
    return TradingInputs(spark, root).volumes()


def run_pnl_report(spark: SparkSession, root: str) -> DataFrame:
    inputs = TradingInputs(spark, root)
    return pnl_report(inputs.volumes(), inputs.deals())


def run_loss_alerts(spark: SparkSession, root: str) -> DataFrame:
    return loss_alerts(run_deals(spark, root))


def run_conversion_alert(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """The alert as of ``as_of``; by default one hour after the newest swap hour."""
    inputs = TradingInputs(spark, root)
    if as_of is None:
        newest = inputs.swaps.agg(F.max("block_timestamp").alias("m")).first()["m"]
        as_of = (newest or datetime(1970, 1, 1)) + timedelta(hours=1)
    return conversion_alert(inputs.volumes(), as_of)


def run_opportunity_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return TradingInputs(spark, root).outcomes()


def run_loss_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return loss_breakdown(run_opportunity_outcomes(spark, root))


def run_trading_funnel(spark: SparkSession, root: str) -> DataFrame:
    inputs = TradingInputs(spark, root)
    return trading_funnel(inputs.market(), inputs.opps(), inputs.deals())
