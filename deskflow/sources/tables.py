"""Source tables of the desk and the CRM, read from a folder of Parquet files.

Every job takes the folder as an argument; nothing here names a fixed path.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.session import ensure_utc

TRADING_TABLES = (
    "quotes", "arb_ops", "swaps", "txs", "mempool_log", "otc",
    "http_dumps", "metric_records", "config_docs",
)
CRM_TABLES = ("crm_leads", "crm_notes", "crm_events")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table as a DataFrame."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name))


def read_records(spark: SparkSession, root: str, name: str, kind: str) -> DataFrame:
    """The records of one kind from a table that holds several, each kind in a struct column of its name."""
    return read_table(spark, root, name).where(F.col("kind") == kind).select(f"{kind}.*")
