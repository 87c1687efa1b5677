"""What became of the block builder's bids: the auction of each block as it stood at the block's time.

A later bid replaces an earlier one, so the bid that counts is the last one set by
the block's own time, and the best one may have been withdrawn for it. The price to
beat is what the winner paid the validator. In a block without such a payment the
proposer kept the block's whole value, so that value is the price.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.columns import classify
from deskflow.plans.blocks import run_block_economics
from deskflow.sources.tables import read_records, read_table


def block_bid_outcomes(economics: DataFrame, bids: DataFrame, pool: DataFrame, own_builders: Sequence[str] = ()) -> DataFrame:
    """Per block of ``economics``, the bids for it and one outcome.

    ``won``: one of ``own_builders`` made the block. ``no bid``. ``late``: all bids came after the block.
    ``lowered``: an earlier bid would have been enough, the standing one wasn't. ``outbid``. ``passed
    over``: the standing bid was enough, yet another block was taken. ``private_txs_bid`` counts the
    transactions of the standing bid that the builder received privately.
    """
    blocks = economics.select(
        "block_number", "block_timestamp", "miner", "is_public_block",
        F.when(F.col("is_public_block"), F.col("value_eth")).otherwise(F.col("validator_reward_eth")).alias("price_eth"), "eth_price_usd",
    )
    timed = bids.join(blocks.select("block_number", "block_timestamp"), "block_number")
    in_time = F.col("set_at") <= F.col("block_timestamp")
    auction = timed.groupBy("block_number").agg(
        F.count_distinct("set_at", "validator_reward").alias("bids"), F.count_if(in_time).alias("_in_time"),
        F.max(F.when(in_time, F.col("validator_reward"))).alias("best_bid_eth"),
        F.max(F.when(in_time, F.struct("set_at", "validator_reward", "tx_hashes"))).alias("_last"),
    )
    private = pool.groupBy("tx_hash").agg(F.max("flow").alias("flow")).where("flow = 1")
    flow = auction.select("block_number", F.explode(F.array_distinct("_last.tx_hashes")).alias("tx_hash")).join(
        private, "tx_hash", "left").groupBy("block_number").agg(F.count("*").alias("txs_bid"), F.count("flow").alias("private_txs_bid"))
    j = blocks.join(auction, "block_number", "left").join(flow, "block_number", "left").withColumns({
        "bids": F.coalesce("bids", F.lit(0)), "last_bid_at": F.col("_last.set_at"), "last_bid_eth": F.col("_last.validator_reward"),
    })
    outcome = classify([
        (F.col("miner").isin(*[b.lower() for b in own_builders]), "won"),
        (F.col("bids") == 0, "no bid"),
        (F.col("_in_time") == 0, "late"),
        (F.col("last_bid_eth") >= F.col("price_eth"), "passed over"),
        (F.col("best_bid_eth") >= F.col("price_eth"), "lowered"),
    ], "outbid")
    return j.withColumns({"outcome": outcome, "short_eth": F.greatest(F.col("price_eth") - F.col("last_bid_eth"), F.lit(0.0))}).drop("_in_time", "_last")


def block_loss_reasons(outcomes: DataFrame) -> DataFrame:
    """Per day and kind of block, how many blocks each reason lost, its share in percent, and what they were worth."""
    lost = outcomes.where("outcome != 'won'").groupBy(
        F.to_date("block_timestamp").alias("day"), "is_public_block", F.col("outcome").alias("reason")
    ).agg(F.count("*").alias("blocks"), F.sum("price_eth").alias("price_eth"), F.sum("short_eth").alias("short_eth"))
    total = lost.groupBy("day").agg(F.sum("blocks").alias("_all"))
    return lost.join(total, "day").withColumn("share_pct", F.col("blocks") * 100.0 / F.col("_all")).drop("_all")


def run_block_bid_outcomes(spark: SparkSession, root: str, own_builders: Sequence[str] = ()) -> DataFrame:
    """``own_builders``: addresses that the desk's builder collects fees with; without them no block counts as won."""
    return block_bid_outcomes(
        run_block_economics(spark, root), read_table(spark, root, "builder_bids"), read_records(spark, root, "desk_records", "builder_pool"), own_builders
    )


def run_block_loss_reasons(spark: SparkSession, root: str) -> DataFrame:
    return block_loss_reasons(run_block_bid_outcomes(spark, root))
