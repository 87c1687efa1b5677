"""DEX volume that the bot could have traded but found no opportunity for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.columns import wrap_native_symbols
from deskflow.plans.dex import swaps_by_config, trading_config
from deskflow.plans.opportunities import arb_opportunities
from deskflow.sources.tables import read_table

#: Tokens whose pairs the desk doesn't count.
LEFT_OUT = ("DAI", "PEPE")


def unseen_volume(swaps: DataFrame, config: DataFrame, arb_ops: DataFrame) -> DataFrame:
    """Per day, chain and pair: volume of others' swaps within the configuration, and the part not seen.

    Of the swaps in one pool, block and direction the largest counts. It was seen
    if the bot had an opportunity on its pair and side in the block before.
    """
    counted = (F.col("size_match") == "between") & F.col("trading_is_enabled")
    for token in LEFT_OUT:
        counted &= ~F.col("pair").contains(token)
    own = arb_ops.where(F.col("hash").startswith("0x")).select(F.col("hash").alias("tx_hash")).distinct()
    usd = F.coalesce("amountUSD", F.lit(0.0))
    largest = (
        swaps_by_config(swaps.distinct(), config).where(counted).join(own, "tx_hash", "left_anti")
        .groupBy("chain", "block", "pool_id", "dex_side", "pair")
        .agg(F.min(F.struct((-usd).alias("minus_usd"), "tx_hash", "block_timestamp")).alias("swap"))
        .select("chain", "block", "dex_side", "pair", (-F.col("swap.minus_usd")).alias("usd"), F.to_date("swap.block_timestamp").alias("day"))
    )
    found = (
        arb_opportunities(arb_ops)
        .select(
            "chain", (F.col("block_number") + 1).alias("block"), F.concat(*wrap_native_symbols(["symbol_base", "symbol_quote"])).alias("pair"),
            F.when(F.col("is_dex_buying") == 1, "B").otherwise("S").alias("dex_side"),
        )
        .distinct()
        .withColumn("seen", F.lit(True))
    )
    unseen = F.col("seen").isNull()
    return (
        largest.join(found, ["chain", "block", "pair", "dex_side"], "left")
        .groupBy("day", "chain", "pair")
        .agg(
            F.count("*").alias("swaps"), F.sum("usd").alias("volume_usd"),
            F.count_if(unseen).alias("unseen_swaps"), F.sum(F.when(unseen, F.col("usd")).otherwise(0.0)).alias("unseen_volume_usd"),
        )
        .withColumn("unseen_share", F.try_divide("unseen_volume_usd", "volume_usd") * 100)
    )


def run_unseen_volume(spark: SparkSession, root: str) -> DataFrame:
    return unseen_volume(
        read_table(spark, root, "swaps"), trading_config(read_table(spark, root, "config_docs")), read_table(spark, root, "arb_ops")
    )
