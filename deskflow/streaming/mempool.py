"""First mempool sighting of each hash, maintained as sightings stream in.

The per-(hash, node) state lives in the stream's state store: a streaming
aggregation keeps the earliest sighting of each pair, combined map-side
before the shuffle, so a hash seen by many nodes or many times is spread
over tasks. Each micro-batch also stamps its rows with the batch time
(``current_timestamp`` is fixed per micro-batch and logged, so a replay sees
the same value); a pair whose first batch time equals its last one is new in
this batch.

Every micro-batch appends per-hash deltas to ``deltas/batch=<id>``: the
earliest sighting among the updated pairs and the number of new pairs. The
table is the aggregate over the deltas (minimum and sum), so it never shows
a first sighting later than one already read, and a replayed batch rewrites
its own folder only. Reading folds the deltas with a partial aggregation;
a long-running table is compacted by writing that fold as a new base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.columns import is_epoch
from deskflow.sources.sinks import path_exists
from deskflow.streaming.files import drain


def pair_updates(sightings: DataFrame) -> DataFrame:
    """Streaming aggregate per (hash, node): earliest known sighting and the batch times it was touched."""
    known = sightings.where(~is_epoch("received_at")).withColumn("_batch_ts", F.current_timestamp())
    return known.groupBy("hash", "node_id").agg(
        F.min("received_at").alias("first_seen"),
        F.min("_batch_ts").alias("since"),
        F.max("_batch_ts").alias("touched"),
    )


class FirstSeenTable:
    """The first-seen table kept below ``root`` as per-batch deltas."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.deltas = f"{self.root}/deltas"

    def process(self, updates: DataFrame, batch_id: int) -> None:
        delta = updates.groupBy("hash").agg(
            F.min("first_seen").alias("first_seen"),
            F.count(F.when(F.col("since") == F.col("touched"), F.lit(1))).alias("nodes"),
        )
        delta.write.mode("overwrite").parquet(f"{self.deltas}/batch={batch_id}")

    def run(self, sightings: DataFrame, checkpoint: str) -> None:
        """Fold every sighting landed so far into the table, then stop."""
        writer = pair_updates(sightings).writeStream.outputMode("update").foreachBatch(self.process)
        drain(writer, checkpoint)

    def read(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.deltas):
            return spark.createDataFrame([], "hash string, first_seen timestamp, nodes bigint")
        d = spark.read.parquet(self.deltas)
        return d.groupBy("hash").agg(F.min("first_seen").alias("first_seen"), F.sum("nodes").alias("nodes"))
