"""Turn conversations into training examples, one for each assistant turn.

An example holds the conversation up to its assistant turn as one text, and the
place of that reply in it: only there does a loss apply. Turns after the last
reply, or a conversation without one, give a last example without a reply, so
that every turn is in the output.

Control strings that stand inside a role or text get a backslash after their
first character, and backslashes are doubled; ``unescaped`` reverses both. Turns
follow ``turn``, null first, equal ones by role and text; repeated rows are
repeated turns. Null roles and texts are empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: First characters and the rest of the control strings of common chat templates.
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"([<\[])" + _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, r"([<\[])\\" + _CONTROL, "$1"), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, example (from 0), n_turns, text, loss_start and loss_end (in
    code points; null without a reply) and whole (true for the example that holds
    all turns).
    """
    last = F.element_at("turns", F.col("upto"))
    upto = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == F.size("turns")) | (F.element_at("turns", i)["role"] == "assistant"),
    )
    end = F.char_length("text") - len(END)
    reply = F.col("role") == "assistant"
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
        .withColumn("turns", F.transform("turns", lambda t: F.struct(
            t["role"].alias("role"),
            F.char_length(escaped(t["text"])).alias("length"),
            F.concat(F.lit(START), escaped(t["role"]), F.lit(TEXT), escaped(t["text"]), F.lit(END)).alias("text"),
        )))
        .select("conv_id", "turns", F.posexplode(upto).alias("example", "upto"))
        .select(
            "conv_id", "example", F.col("upto").alias("n_turns"),
            F.array_join(F.slice("turns", F.lit(1), F.col("upto"))["text"], "").alias("text"),
            last["role"].alias("role"), last["length"].alias("length"),
            (F.col("upto") == F.size("turns")).alias("whole"),
        )
        .select(
            "conv_id", "example", "n_turns", "text",
            F.when(reply, end - F.col("length")).alias("loss_start"), F.when(reply, end).alias("loss_end"), "whole",
        )
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) of an example's text."""
    parts = F.filter(F.split(text, r"<\|end\|>"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescaped(F.substring_index(F.substring(part, len(START) + 1, 1 << 30), TEXT, 1)).alias("role"),
        unescaped(F.substring_index(part, TEXT, -1)).alias("text"),
    ))


def read_reply(example: DataFrame) -> Column:
    """The text under an example's loss; null if there is none."""
    start, end = example["loss_start"], example["loss_end"]
    return unescaped(F.substring(example["text"], start + 1, end - start))
