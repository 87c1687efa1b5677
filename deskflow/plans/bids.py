"""The desk's own block builder: failed bundles, order flow in its bids, and how far they were from winning.

Bids, transactions and bundles are joined by block or transaction hash only, and
every table is reduced to distinct rows first, since the feeds repeat rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.sources.tables import read_records, read_table

QUANTILES = {"p10": 0.1, "p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9}


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part * 100.0, whole), F.lit(0.0))


def bundle_failures(bundles: DataFrame) -> DataFrame:
    """Per builder and hour: bundles sent, how many failed, and their share in percent."""
    g = bundles.distinct().groupBy(F.date_trunc("hour", "sent_at").alias("hour"), "builder").agg(
        F.count("*").alias("bundles"), F.count_if(~F.col("is_success")).alias("failed"))
    return g.withColumn("failed_pct", _share(F.col("failed"), F.col("bundles")))


def bid_flow_mix(bids: DataFrame, pool: DataFrame, bundles: DataFrame) -> DataFrame:
    """Per day, the transactions in the builder's bids: the desk's own, others received privately, and public ones.

    A transaction counts once per day and block, however many bids hold it. One
    that the builder received both ways is private; one it has no record of is
    neither private nor public.
    """
    held = bids.select(F.to_date("set_at").alias("day"), "block_number", F.explode("tx_hashes").alias("tx_hash")).distinct()
    flow = pool.groupBy("tx_hash").agg(F.max("flow").alias("flow"))
    own = bundles.select(F.col("hash").alias("tx_hash"), F.lit(True).alias("own")).distinct()
    j = held.join(flow, "tx_hash", "left").join(own, "tx_hash", "left")
    others = F.col("own").isNull()
    g = j.groupBy("day").agg(
        F.count("*").alias("txs"), F.count("own").alias("own_txs"),
        F.count_if(others & (F.col("flow") == 1)).alias("private_txs"), F.count_if(others & (F.col("flow") == 0)).alias("public_txs"),
    )
    return g.withColumns({f"{k}_pct": _share(F.col(f"{k}_txs"), F.col("txs")) for k in ("own", "private", "public")})


def reward_gap(bids: DataFrame, txs: DataFrame) -> DataFrame:
    """Per day, quantiles of what the winner paid the validator minus the builder's last bid in time, in ETH.

    The payment is what the block's miner sent in the block; blocks without one
    don't count. A bid is in time until the block's own time.
    """
    payments = txs.dropDuplicates(["block_number", "tx_hash"]).where(F.lower("sender") == F.lower("miner")).groupBy(
        "block_number").agg(F.min("block_timestamp").alias("block_timestamp"), F.sum("value").alias("paid"))
    last = bids.join(payments, "block_number").where("set_at <= block_timestamp").groupBy("block_number").agg(
        F.first("block_timestamp").alias("block_timestamp"), F.first("paid").alias("paid"),
        F.max(F.struct("set_at", "validator_reward"))["validator_reward"].alias("bid"))
    gap = F.col("paid") - F.col("bid")
    return last.groupBy(F.to_date("block_timestamp").alias("day")).agg(
        F.count("*").alias("blocks"), *[F.percentile(gap, F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def run_bundle_failures(spark: SparkSession, root: str) -> DataFrame:
    return bundle_failures(read_records(spark, root, "desk_records", "bundles"))


def run_bid_flow_mix(spark: SparkSession, root: str) -> DataFrame:
    pool, bundles = (read_records(spark, root, "desk_records", kind) for kind in ("builder_pool", "bundles"))
    return bid_flow_mix(read_table(spark, root, "builder_bids"), pool, bundles)


def run_reward_gap(spark: SparkSession, root: str) -> DataFrame:
    return reward_gap(read_table(spark, root, "builder_bids"), read_table(spark, root, "txs"))
