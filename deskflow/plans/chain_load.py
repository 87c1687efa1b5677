"""Typed Ethereum transactions from raw blocks, receipts and traces of internal calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.columns import hex_to_decimal
from deskflow.operators.windows import top_per_group
from deskflow.sources.tables import read_records

NO_ADDRESS = "0x" + "0" * 40
WEI = 1e-18


def _one_each(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """One record for each key; repeated ones are equal, and of differing ones always the same stays."""
    return top_per_group(records, key, [F.xxhash64(*records.columns)])


def chain_transactions(blocks: DataFrame, receipts: DataFrame, traces: DataFrame) -> DataFrame:
    """One row per transaction, with the columns of ``txs`` and the exact amounts in wei.

    ``bribe`` is the first payment to the block's miner among the transaction's
    calls. Transactions that logged fewer than two events make none. One without a
    receipt keeps its row, with what only the receipt tells left null.
    """
    listed = _one_each(blocks, ["number"]).select(
        F.col("number").alias("block_number"), F.timestamp_seconds("timestamp").alias("block_timestamp"), F.lower("miner").alias("miner"),
        hex_to_decimal("base_fee_per_gas").alias("base_fee_wei"), F.inline("transactions"),
    ).withColumnRenamed("hash", "tx_hash")
    got = _one_each(receipts, ["block_number", "tx_hash"]).select(
        "block_number", "tx_hash", F.lower("from").alias("sender"), F.lower(F.coalesce("to", F.lit(NO_ADDRESS))).alias("recipient"),
        hex_to_decimal("gas_used").cast("long").alias("gas_used"), hex_to_decimal("effective_gas_price").alias("gas_price_wei"),
        F.coalesce(F.size("logs"), F.lit(0)).alias("num_logs"),
    )
    j = listed.join(got, ["block_number", "tx_hash"], "left").join(_one_each(traces, ["tx_hash"]), "tx_hash", "left")
    paid = F.filter("calls", lambda c: (F.lower(c["to"]) == F.col("miner")) & c["value"].isNotNull())
    zero = F.lit(0).cast("decimal(38,0)")
    typed = j.withColumns({
        "value_wei": hex_to_decimal("value"),
        "max_priority_fee_wei": F.coalesce(hex_to_decimal("max_priority_fee"), zero),
        "bribe_wei": F.when(F.col("num_logs") > 1, F.coalesce(hex_to_decimal(F.get(paid, F.lit(0))["value"]), zero)).otherwise(zero),
    })
    wei = ("gas_price", "base_fee", "bribe", "value", "max_priority_fee")
    return typed.select(
        "block_timestamp", "block_number", "miner", "tx_hash", "sender", "recipient", "gas_used", "num_logs", "transaction_index",
        *[(F.col(f"{c}_wei").cast("double") * WEI).alias(c) for c in wei], *[f"{c}_wei" for c in wei],
    )


def run_chain_transactions(spark: SparkSession, root: str) -> DataFrame:
    return chain_transactions(*(read_records(spark, root, "desk_records", kind) for kind in ("chain_blocks", "chain_receipts", "chain_traces")))
