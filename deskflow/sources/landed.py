"""Landed API payloads: paged JSON responses and tab-separated report files.

Fetchers (outside this library) land each API response as a file; these
readers turn a folder of them into typed rows with Spark's own readers, so
the files are split across executors and never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from deskflow.session import ensure_utc


def _as_struct(schema: StructType | str) -> StructType:
    t = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    if not isinstance(t, StructType):
        raise TypeError("an item schema must be a struct")
    return t


def page_schema(envelope: str, item: StructType | str) -> StructType:
    """The schema of a page whose items sit at the dotted ``envelope`` path, e.g. ``_embedded.leads``."""
    inner: DataType = ArrayType(_as_struct(item))
    for name in reversed(envelope.split(".")):
        inner = StructType([StructField(name, inner)])
    return inner


def read_pages(spark: SparkSession, path: str, envelope: str, item: StructType | str,
               multi_line: bool = True) -> DataFrame:
    """One row per item of every landed page below ``path``.

    Each file holds one JSON page (``multi_line``) or one page per line. Only
    the envelope path is parsed, with the given item schema; fields the
    schema does not name are skipped, missing ones are null, and a page
    without items contributes nothing.
    """
    ensure_utc(spark)
    pages = spark.read.schema(page_schema(envelope, item)).option("multiLine", multi_line).json(path)
    return pages.select(F.explode(F.col(envelope)).alias("_item")).select("_item.*")


def read_report(spark: SparkSession, path: str, schema: StructType | str, missing: str = "--",
                sep: str = "\t", header: bool = True) -> DataFrame:
    """Typed rows of delimited report files; ``missing`` marks an empty cell.

    Cells that do not parse as their column's type become null instead of
    failing the load; whole-empty lines are skipped.
    """
    ensure_utc(spark)
    return (
        spark.read.schema(_as_struct(schema))
        .option("sep", sep).option("header", header).option("nullValue", missing)
        .option("mode", "PERMISSIVE").csv(path)
    )
