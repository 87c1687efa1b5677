"""Column expressions and small helpers that several operators share."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, functions as F

from deskflow.session import shared_dir

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"

#: Largest number of rows that a join side may have to be sent to every executor.
BROADCAST_ROWS = 500_000
#: Rows of a stored frame that are worth a task of their own.
TASK_ROWS = 50_000


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, everything else as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    inner = F.btrim(text, F.lit(SPACE))
    return F.when(F.coalesce(inner, F.lit("")) == "", F.lit(0)).otherwise(F.size(F.split(inner, SPACES))).cast("long")


def cut(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared folder, so that a lost executor repeats nothing before it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def fitted(df: DataFrame) -> DataFrame:
    """``df`` stored as by ``cut`` and read in no more tasks than its rows need. For rows of a few numbers.

    Two tasks at least, since Spark takes the other side of a join to a frame of one partition.
    """
    stored = cut(df)
    return stored.coalesce(max(2, math.ceil(stored.count() / TASK_ROWS)))


def sized(df: DataFrame) -> DataFrame:
    """A stored frame, marked for broadcast if it has at most BROADCAST_ROWS rows.

    Beyond that the join shuffles both sides. Only for frames of a few numbers a
    row that ``cut`` has stored, since counting them reads just the stored rows.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def with_results(df: DataFrame, row: str, results: list[str]) -> DataFrame:
    """The columns of the struct ``row`` and the result columns, which win where names clash."""
    kept = [c for c in df.schema[row].dataType.names if c not in results]
    return df.select(*[F.col(row).getField(c).alias(c) for c in kept], *results)
