"""Incremental loading of lead records into the current-leads table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskflow.operators.normalize import conform
from deskflow.operators.windows import top_per_group
from deskflow.plans.crm import LEAD_FIELD_IDS, flat_leads, merge_leads
from deskflow.session import job_dir
from deskflow.sources.sinks import current_version, write_version

MAX_BAD_RECORDS = 3


def merge_newest(rows: DataFrame, table_root: str, newest: Sequence[Column]) -> None:
    """Merge ``rows`` by id into the versioned table at ``table_root``: the first row of each id in the order ``newest`` stays."""
    spark = rows.sparkSession
    held = current_version(spark, table_root)
    both = spark.read.schema(rows.schema).parquet(held).unionByName(rows) if held else rows
    write_version(top_per_group(both, ["id"], [*newest, F.xxhash64(*both.columns)]), table_root)


def leads_table_schema(field_ids=LEAD_FIELD_IDS) -> StructType:
    cols = [
        "id bigint", "name string", "price bigint", "responsible_user_id bigint", "group_id bigint", "status_id bigint",
        "pipeline_id bigint", "created_by bigint", "updated_by bigint", "created_at bigint", "updated_at bigint",
        "closed_at bigint", "is_deleted boolean", "tags string",
    ] + [f"CF_ID_{f} string" for f in field_ids] + ["fetched_at timestamp"]
    return StructType.fromDDL(", ".join(cols))


def load_leads_batch(spark: SparkSession, batch: DataFrame, table_root: str) -> str:
    """Upsert one batch of fetched lead records into the versioned leads table.

    Values are conformed to the table's types; more than three records that
    cannot be converted fail the load. A new version is written and made
    current; the previous version is left for readers still using it.
    """
    rows = conform(flat_leads(batch, keep_fetched=True), leads_table_schema(), max_bad=MAX_BAD_RECORDS)
    existing = current_version(spark, table_root)
    current = spark.read.parquet(existing) if existing else None
    return write_version(merge_leads(current, rows), table_root)


def load_leads_in_increments(spark: SparkSession, records: DataFrame, increments: int = 3) -> DataFrame:
    """Deliver the records in increments by fetch time and upsert each one."""
    table_root = job_dir(spark, "leads")
    b = records.agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).first()
    if b["lo"] is None:
        return flat_leads(records)
    span = b["hi"] - b["lo"]
    prev = None
    for k in range(1, increments + 1):
        upto = b["hi"] if k == increments else b["lo"] + span * k / increments
        part = records.where(F.col("fetched_at") <= F.lit(upto))
        if prev is not None:
            part = part.where(F.col("fetched_at") > F.lit(prev))
        load_leads_batch(spark, part, table_root)
        prev = upto
    return spark.read.parquet(current_version(spark, table_root)).drop("fetched_at")
