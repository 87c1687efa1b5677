"""Turn raw documents into a training mix.

    from corpus_pipeline import run
    mix = run(spark, "/data/crawl")     # a folder with documents.parquet and benchmark.parquet

Five stages, each over all that the one before it kept: drop texts without a
language, drop lines that many documents repeat, keep one document of each group
of near copies, drop documents that hold benchmark items, and decide how often
the mix repeats what is left. Every stage's result is written to the shared
folder and read back, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from deskflow.llm.common import cut, sized
from deskflow.llm.decontamination import find_leaks
from deskflow.llm.language_id import UNDETERMINED, fit_sample, identify
from deskflow.llm.line_dedup import drop_repeated_lines
from deskflow.llm.similar_documents import group_similar
from deskflow.llm.source_mix import mix_sources
from deskflow.session import job_dir
from deskflow.sources.tables import read_table

#: A plain byte has 8 bits. Ordinary text needs 2 or 3, with numbers and codes in a short text up to 8.
MOST_BITS = 10


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones are in.

    Null texts and texts without letters go, and so do those that no language's model
    can write in fewer than ``MOST_BITS`` a byte: other languages, and coded data.
    """
    found = identify(docs.select(F.struct("*").alias("row"), "text"), fit_sample(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") < MOST_BITS)).select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them repeat. ``n_chars`` follows the text."""
    kept = drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies.

    Rows that share an id are one document and stay or go together. A document
    without an id can't stand for others or be told apart from them, so it stays.
    """
    repeated = group_similar(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(sized(cut(repeated)), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(sized(cut(leaks)), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mix_sources(docs)


STAGES = [
    ("language ID", keep_languages),
    ("line dedup", drop_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
