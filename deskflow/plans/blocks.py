"""Block economics for a block builder: what each Ethereum block was worth and who earned it.

A builder that wins a block pays the proposer (validator) with a transaction
it sends from the block's fee recipient (``sender == miner``); what remains
of the priority fees and direct payments is the builder's margin. A block
without such a payout was built by the proposer itself or by a builder that
pays through the fee recipient directly; it counts as public.

Scale: transactions are deduplicated per (block, hash) and joined to the
sightings by hash only after the sightings are reduced to one row per hash;
the per-block aggregate is a single partial-then-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.columns import is_epoch
from deskflow.plans.chain import eth_price_by_block_bucket
from deskflow.sources.tables import read_table


def block_economics(txs: DataFrame, mempool_log: DataFrame, eth_prices: DataFrame) -> DataFrame:
    """Per block: value, proposer payout, builder margin, private and public flow, in ETH and USD.

    ``value_eth`` is what the block's transactions paid the fee recipient:
    priority fees (gas price less base fee) plus direct payments. Private
    transactions were never seen in the public mempool. ``eth_prices`` maps
    block numbers to an ETH price.
    """
    t = txs.dropDuplicates(["block_number", "tx_hash"])
    seen = mempool_log.where(~is_epoch("received_at")).select(F.col("hash").alias("tx_hash")).distinct().withColumn(
        "_seen", F.lit(True))
    t = t.join(seen, "tx_hash", "left")
    payout = F.lower("sender") == F.lower("miner")
    private = F.col("_seen").isNull() & ~payout
    tip = (F.col("gas_price") - F.col("base_fee")) * F.col("gas_used") + F.col("bribe")
    g = t.groupBy("block_number").agg(
        F.min("block_timestamp").alias("block_timestamp"), F.max(F.lower("miner")).alias("miner"),
        F.count(F.when(~payout, F.lit(1))).alias("txs"),
        F.count(F.when(private, F.lit(1))).alias("private_txs"),
        F.coalesce(F.sum(F.when(~payout, tip)), F.lit(0.0)).alias("value_eth"),
        F.coalesce(F.sum(F.when(private, tip)), F.lit(0.0)).alias("private_value_eth"),
        F.coalesce(F.sum(F.when(~payout, F.col("bribe"))), F.lit(0.0)).alias("bribes_eth"),
        (F.max("base_fee") * F.sum("gas_used")).alias("burnt_eth"),
        F.coalesce(F.sum(F.when(payout, F.col("value"))), F.lit(0.0)).alias("validator_reward_eth"),
        F.coalesce(F.sum(F.when(payout, F.col("gas_price") * F.col("gas_used"))), F.lit(0.0)).alias("payout_fee_eth"),
        F.count(F.when(payout, F.lit(1))).alias("payout_txs"),
    )
    g = g.withColumns({
        "public_value_eth": F.col("value_eth") - F.col("private_value_eth"),
        "is_public_block": F.col("payout_txs") == 0,
        "builder_margin_eth": F.when(F.col("payout_txs") > 0,
                                     F.col("value_eth") - F.col("validator_reward_eth") - F.col("payout_fee_eth")),
    })
    j = g.join(eth_prices.select("block_number", "eth_price_usd"), "block_number", "left")
    usd = {f"{c[:-4]}_usd": F.col(c) * F.col("eth_price_usd") for c in (
        "value_eth", "validator_reward_eth", "builder_margin_eth", "private_value_eth")}
    return j.withColumns(usd).drop("payout_txs")


def builder_report(economics: DataFrame, bids: DataFrame) -> DataFrame:
    """Per fee recipient (builder) and day: blocks won, value, payouts, margin, private flow, and the desk's bids against it.

    ``contested_blocks`` are those that the desk's own builder bid for, with ``desk_bids`` bids.
    """
    against = bids.distinct().groupBy("block_number").agg(F.count("*").alias("desk_bids"))
    return economics.join(against, "block_number", "left").groupBy(F.to_date("block_timestamp").alias("day"), F.col("miner").alias("builder")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count(F.when(F.col("is_public_block"), F.lit(1))).alias("public_blocks"),
        F.sum("txs").alias("txs"), F.sum("private_txs").alias("private_txs"),
        F.sum("value_eth").alias("value_eth"), F.sum("validator_reward_eth").alias("validator_reward_eth"),
        F.sum("builder_margin_eth").alias("builder_margin_eth"), F.sum("private_value_eth").alias("private_value_eth"),
        F.sum("value_usd").alias("value_usd"), F.sum("builder_margin_usd").alias("builder_margin_usd"),
        F.try_divide(F.sum("private_txs") * 100.0, F.sum("txs")).alias("private_txs_pct"),
        F.count("desk_bids").alias("contested_blocks"), F.coalesce(F.sum("desk_bids"), F.lit(0)).alias("desk_bids"),
    )


def run_block_economics(spark: SparkSession, root: str) -> DataFrame:
    txs = read_table(spark, root, "txs")
    prices = eth_price_by_block_bucket(txs, read_table(spark, root, "arb_ops"))
    return block_economics(txs, read_table(spark, root, "mempool_log"), prices)


def run_builder_report(spark: SparkSession, root: str) -> DataFrame:
    return builder_report(run_block_economics(spark, root), read_table(spark, root, "builder_bids"))
