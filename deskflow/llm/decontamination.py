"""Find benchmark items inside documents.

A test item that a model saw in training measures nothing. Items are short and
documents may be very long, so the search is for containment: the share of an
item's word shingles that a document holds. An item's signature is its smallest
shingle hashes. How many it takes follows from the item's size: enough that a
document holding the wanted share must hold one of them. So every leak becomes a
candidate, however long the document. Candidates are then verified by counting
the shingles that both hold.

Words are runs of letters and digits in lower case, so case and punctuation
don't hide a leak. Null and empty texts match nothing, nor do items of fewer
words than a shingle. Repeated rows of one id count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from deskflow.llm.common import cut, sized
from deskflow.sources.tables import read_table


def _shingles(df: DataFrame, id_col: str, width: int) -> DataFrame:
    """(id, h): a row for each place where a shingle stands."""
    inner = F.regexp_replace(F.lower("text"), r"^[^\p{L}\p{N}]+", "")
    words = df.select(F.col(id_col).alias("id"), F.split(inner, r"[^\p{L}\p{N}]+", -1).alias("w")).withColumn(
        "n", F.size("w") - F.when(F.element_at("w", -1) == "", 1).otherwise(0)
    )
    at: Column = F.col("at")
    return (
        words.where(F.col("n") >= width)
        .select("id", "w", F.explode(F.sequence(F.lit(0), F.col("n") - width)).alias("at"))
        .select("id", F.xxhash64(*[F.get("w", at + k) for k in range(width)]).alias("h"))
    )


def find_leaks(docs: DataFrame, items: DataFrame, width: int = 5, containment: float = 0.8) -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles, containment) of every leaked item.

    A pair is returned if the document holds at least ``containment`` of the
    item's distinct shingles of ``width`` words.
    """
    whole = cut(
        _shingles(items.where("item_id is not null"), "item_id", width)
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("h")).alias("hs"))
        .withColumn("need", F.ceil(F.size("hs") * F.lit(containment) - 1e-9).cast("int"))
    )
    signature = cut(
        whole.select(F.col("id").alias("item_id"), F.explode(F.slice("hs", 1, F.size("hs") - F.col("need") + 1)).alias("h"))
    )
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    candidates = cut(
        _shingles(docs, "doc_id", width)
        .join(sized(signature), "h")
        .select(F.col("id").alias("doc_id"), "item_id")
        .distinct()
    )
    wanted = candidates.join(
        whole.select(F.col("id").alias("item_id"), "need", F.size("hs").alias("n_shingles"), F.explode("hs").alias("h")),
        "item_id",
    )
    suspects = docs.join(sized(cut(candidates.select("doc_id").distinct())), "doc_id", "left_semi")
    held = _shingles(suspects, "doc_id", width).withColumnRenamed("id", "doc_id").distinct()
    return (
        held.join(wanted, ["doc_id", "h"])
        .groupBy("doc_id", "item_id")
        .agg(F.count("*").alias("n_shared"), F.first("need").alias("need"), F.first("n_shingles").cast("long").alias("n_shingles"))
        .where(F.col("n_shared") >= F.col("need"))
        .select("doc_id", "item_id", "n_shared", "n_shingles", (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
    )


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
