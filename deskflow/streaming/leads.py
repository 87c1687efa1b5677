"""Lead records applied to the current-leads table as micro-batches arrive.

Each micro-batch is reduced to the newest record per id and upserted into
the versioned leads table (a new version per batch; readers keep the version
they opened). The newest record wins by ``updated_at`` then ``fetched_at``,
so an older record arriving late never replaces a newer one, and replaying a
batch yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskflow.plans.crm_load import load_leads_batch
from deskflow.sources.sinks import current_version
from deskflow.streaming.files import drain


class LeadsUpsert:
    """The current-leads table at ``table_root``."""

    def __init__(self, table_root: str):
        self.table_root = table_root.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        load_leads_batch(batch.sparkSession, batch, self.table_root)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        drain(stream.writeStream.foreachBatch(self.process), checkpoint)

    def read(self, spark: SparkSession) -> DataFrame | None:
        version = current_version(spark, self.table_root)
        return spark.read.parquet(version).drop("fetched_at") if version else None
