"""Scores of reviewed sales calls, from worksheets whose columns stand in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.plans.crm import amo_calls, lead_contacts
from deskflow.sources.tables import read_records, read_table

CRITERIA = ("Greeting", "Primary qualification", "Additional qualification", "Invitation to UM", "Goodbye", "Speech", "Emotional tone and politeness")


def sheet_rows(sheets: DataFrame) -> DataFrame:
    """One row per worksheet row, as a map from the names in the sheet's first row to the cells."""
    rows = sheets.where(F.size("values") > 1).select("sheet", F.col("values")[0].alias("header"), F.posexplode(F.slice("values", 2, F.size("values"))).alias("number", "cells"))
    named = F.map_from_entries(F.filter(F.arrays_zip(F.col("header").alias("name"), F.col("cells").alias("cell")), lambda c: c["name"].isNotNull()))
    return rows.select("sheet", (F.col("number") + 1).alias("number"), named.alias("row"))


def call_scores(sheets: DataFrame, users: DataFrame, calls: DataFrame, bridge: DataFrame) -> DataFrame:
    """Score and target of every review that names a lead, with the employee and the lead's calls.

    The score sums the seven criteria. One marked ``-`` didn't apply: it lowers the
    target by one and adds nothing. Calls are those noted on the lead or its contacts.
    """
    cell = lambda name: F.trim(F.col("row")[name])
    reviews = sheet_rows(sheets).select(
        "sheet", "number", cell("Lead").try_cast("long").alias("lead_id"), cell("Caller").alias("caller"), cell("Language").alias("language"),
        F.date_add(F.lit("1899-12-30").cast("date"), F.coalesce(cell("Date").try_cast("double"), F.lit(None)).cast("int")).alias("day"),
        sum(F.coalesce(cell(c).try_cast("double"), F.lit(0.0)) for c in CRITERIA).alias("score"),
        (len(CRITERIA) - sum((F.coalesce(cell(c), F.lit("")) == "-").cast("int") for c in CRITERIA)).alias("target"),
    ).where("lead_id is not null").withColumn("score_pct", F.try_divide(F.col("score") * 100, F.col("target")))
    asked = reviews.select("lead_id").distinct()
    on_contacts = calls.where("entity_type = 'contacts'").join(bridge.join(asked, "lead_id"), F.col("entity_id") == F.col("contact_id")).select("lead_id", "id")
    on_leads = calls.where("entity_type = 'leads'").select(F.col("entity_id").alias("lead_id"), "id").join(asked, "lead_id", "left_semi")
    counted = on_contacts.union(on_leads).groupBy("lead_id").agg(F.count_distinct("id").alias("calls"))
    employees = users.groupBy(F.col("name").alias("caller")).agg(F.min("id").alias("employee_id"))
    return reviews.join(counted, "lead_id", "left").join(employees, "caller", "left").withColumn("calls", F.coalesce("calls", F.lit(0)))


def run_call_scores(spark: SparkSession, root: str) -> DataFrame:
    read = lambda kind: read_records(spark, root, "crm_records", kind)
    return call_scores(read("call_reviews"), read("crm_users"), amo_calls(read_table(spark, root, "crm_notes")), lead_contacts(read_table(spark, root, "crm_leads")))
