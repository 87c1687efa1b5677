"""Copies and versioned tables lose nothing when rows come late or a run stops halfway."""

import os

from pyspark.sql import functions as F

from deskflow.plans.opportunities import copy_arb_ops, distinct_arb_ops, read_arb_ops_copy
from tests.conftest import data_root


def test_late_rows_are_copied_once(spark, tmp_path):
    # Load times made up for the test: all rows within minutes, so that later deliveries carry equal and earlier times.
    minute = F.pmod(F.hash("x"), F.lit(4))
    ops = spark.read.parquet(os.path.join(data_root("sf0.01"), "arb_ops.parquet")).withColumn(
        "inserted_at", F.timestamp_seconds(F.lit(1_710_000_000) + minute * 60))
    target = str(tmp_path / "copy")
    first = copy_arb_ops(spark, ops.where("pmod(hash(x, 1), 3) > 0"), target)
    second = copy_arb_ops(spark, ops, target)
    assert first > 0 and second > 0 and copy_arb_ops(spark, ops, target) == 0
    copied = read_arb_ops_copy(spark, target)
    assert copied.count() == first + second == distinct_arb_ops(ops).count() == copied.distinct().count()


def test_rows_delivered_weeks_late_are_copied(spark, tmp_path):
    """The newest rows come first, then the rest, with load times weeks before those already taken in."""
    ops = spark.read.parquet(os.path.join(data_root("sf0.01"), "arb_ops.parquet"))
    middle = ops.agg(F.expr("timestamp_micros(cast(percentile(unix_micros(inserted_at), 0.5) as long))")).first()[0]
    target = str(tmp_path / "copy")
    added = copy_arb_ops(spark, ops.where(F.col("inserted_at") > middle), target) + copy_arb_ops(spark, ops.where(F.col("inserted_at") <= middle), target)
    assert read_arb_ops_copy(spark, target).count() == added == distinct_arb_ops(ops).count()
