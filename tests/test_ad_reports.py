"""Ad reports, search queries and call scores over small made-up rows, and over the tables."""

import os
from datetime import date

import pytest

from deskflow.plans import call_reviews


def test_call_scores(spark):
    """Two sheets with different column order give equal scores; a dash lowers the target, not the score."""
    row = {"Lead": "5", "Caller": "Ann", "Date": "45352", **dict.fromkeys(call_reviews.CRITERIA, "1"), "Speech": "-", "Goodbye": "0.5"}
    sheet = lambda name, order, *rows: (name, [order, *[[r[c] for c in order] for r in rows]])
    names = list(row)
    sheets = spark.createDataFrame([sheet("a", names, row, {**row, "Lead": ""}), sheet("b", names[::-1], row), ("c", [names])], "sheet string, values array<array<string>>")
    users = spark.createDataFrame([(3, "Ann")], "id long, name string")
    calls = spark.createDataFrame([(1, "contacts", 9), (2, "leads", 5), (3, "leads", 6)], "id long, entity_type string, entity_id long")
    got = call_reviews.call_scores(sheets, users, calls, spark.createDataFrame([(9, 5)], "contact_id long, lead_id long")).collect()
    assert sorted((r["sheet"], r["lead_id"], r["score"], r["target"], r["day"], r["employee_id"], r["calls"]) for r in got) == [
        (s, 5, 5.5, 6, date(2024, 3, 1), 3, 2) for s in "ab"]
