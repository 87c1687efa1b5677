"""One table of the liquidations on all lending protocols, grown by appending.

An event is named by its feed, transaction and place in the log. New events are
found by that name, not by time, so one that is delivered a month late lands like
any other, and a restart or a repeated delivery adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.operators.windows import top_per_group
from deskflow.session import job_dir
from deskflow.sources.incremental import append_new
from deskflow.sources.tables import read_records

EVENT = ("feed", "tx_hash", "log_index")


def typed_liquidations(events: DataFrame) -> DataFrame:
    """One row per event, with protocol and chain from the name of its feed."""
    one = top_per_group(events, EVENT, [F.xxhash64(*events.columns)])
    return one.select(
        *EVENT, F.regexp_extract("feed", "^(.*)_", 1).alias("protocol"), F.regexp_extract("feed", "([^_]*)$", 1).alias("chain"),
        F.col("block_height").alias("block_number"), "block_timestamp", F.lower("borrower").alias("borrower"), F.lower("liquidator").alias("liquidator"),
        "collateral_token", "debt_token", "collateral_amount", "debt_amount", "debt_usd", F.to_date("block_timestamp").alias("day"),
    )


def append_liquidations(spark: SparkSession, events: DataFrame, target: str) -> int:
    """Append the events that the table at ``target`` lacks; return their number."""
    return append_new(spark, typed_liquidations(events), target, EVENT, ["day"])


def run_liquidations_append(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append all delivered events to ``target`` (a new table by default) and return the table."""
    target = target or f"{job_dir(spark, 'liquidations')}/table"
    events = read_records(spark, root, "desk_records", "liquidations")
    append_liquidations(spark, events, target)
    return spark.read.schema(typed_liquidations(events).schema).parquet(target)
