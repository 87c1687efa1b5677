"""Drop lines that many documents repeat.

Menus, notices and footers recur across documents and teach a model nothing.
Every line is reduced to a key (ends stripped, A-Z in lower case) and hashed;
counting distinct documents per hash finds the repeated ones, and each document
is put together again from the places of the lines that stay. Time grows with the
number of lines, however many of a document are repeated.

Null and empty texts count as one empty line and come back as ``""``. A
document without an id keeps all its lines and isn't counted. Rows that share an
id count as one document. Lines shorter than the minimum always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from deskflow.llm.common import SPACE, ascii_lower, cut, sized, with_results
from deskflow.sources.tables import read_table


def _hash(line: Column) -> Column:
    """128 bits of the line's key."""
    key = ascii_lower(F.btrim(line, F.lit(SPACE)))
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit("line"), key).alias("b"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` without the repeated lines, plus ``n_lines`` and ``n_dropped``.

    A line whose key has ``min_chars`` code points or more and occurs in
    ``min_docs`` documents or more stays only in the document with the largest
    ``doc_id`` among them.
    """
    long_enough = lambda line: F.char_length(F.btrim(line, F.lit(SPACE))) >= min_chars
    split = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("of"),  # tells rows apart that share an id
        F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"),
    )
    placed = F.filter(F.transform("lines", lambda line, at: F.when(long_enough(line), F.struct(at.alias("at"), _hash(line).alias("key")))), lambda l: l.isNotNull())
    held = split.where("id is not null").select("id", "of", F.inline(placed))
    repeated = cut(
        held.select("key", "id").distinct().groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_docs).select("key", "keeper")
    )
    dropped = held.join(sized(repeated), "key").where("id != keeper").groupBy("id", "of").agg(F.collect_set("at").alias("gone"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = split.join(dropped, ["id", "of"], "left").withColumn(
        "kept", F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.transform(left, lambda at: F.get("lines", at)))
    )
    out = kept.select(
        "row",
        F.array_join("kept", "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
    )
    return with_results(out, "row", ["text", "n_lines", "n_dropped"])


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and a digest of what stays."""
    out = drop_repeated_lines(read_table(spark, root, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
