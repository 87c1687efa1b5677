"""How soon employees act on the leads they are given.

Scale: a contact can belong to many leads and receive many calls, so calls and
assignments never meet as pairs. Both are laid on one time line per contact and
employee, where each assignment takes the next call from a running minimum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.plans.crm import amo_calls, amo_events_split, lead_contacts
from deskflow.sources.tables import read_table

QUALIFIED_STATUS = 142


def _hours(start: str, end: str) -> Column:
    return (F.col(end) - F.col(start)) / 3600.0


def assignment_response(events: DataFrame, calls: DataFrame, bridge: DataFrame) -> DataFrame:
    """One row per lead and employee it was assigned to.

    ``events`` are the split CRM events, ``calls`` the current calls and
    ``bridge`` the contacts of each lead. Only what the employee did after the
    first assignment counts; what didn't happen is null.
    """
    on_leads = events.where("entity_type = 'lead'").withColumnRenamed("entity_id", "lead_id")
    assigned = (
        on_leads.where("kind = 'owner' and responsible_after is not null")
        .groupBy("lead_id", F.col("responsible_after").alias("employee_id"))
        .agg(F.min("created_at").alias("assigned"))
    )
    line = assigned.join(bridge.select("lead_id", "contact_id"), "lead_id").select(
        "contact_id", "employee_id", F.col("assigned").alias("at"), "lead_id",
        F.lit(None).cast("long").alias("call"), F.lit(None).cast("long").alias("answered"),
    )
    answered = F.col("params_duration").try_cast("double") > 0
    made = calls.where("entity_type = 'contacts'").select(
        F.col("entity_id").alias("contact_id"), F.col("created_by").alias("employee_id"), F.col("created_at").alias("at"),
        F.lit(None).cast("long").alias("lead_id"), F.col("created_at").alias("call"),
        F.when(answered, F.col("created_at")).alias("answered"),
    )
    # Newest first, so that the rows before one are those later in time.
    later = Window.partitionBy("contact_id", "employee_id").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    reached = (
        line.unionByName(made)
        .select("lead_id", "employee_id", F.min("call").over(later).alias("call"), F.min("answered").over(later).alias("answered"))
        .where("lead_id is not null")
        .groupBy("lead_id", "employee_id")
        .agg(F.min("call").alias("call"), F.min("answered").alias("answered"))
    )
    qualified = (
        on_leads.where((F.col("kind") == "status") & (F.col("status_after") == QUALIFIED_STATUS))
        .select("lead_id", F.col("created_by").alias("employee_id"), F.col("created_at").alias("qualified"))
        .join(assigned, ["lead_id", "employee_id"])
        .where("qualified > assigned")
        .groupBy("lead_id", "employee_id")
        .agg(F.min("qualified").alias("qualified"))
    )
    key = ["lead_id", "employee_id"]
    to_qualified = _hours("call", "qualified")
    return assigned.join(reached, key, "left").join(qualified, key, "left").select(
        *key,
        F.timestamp_seconds("assigned").alias("assigned_at"), F.timestamp_seconds("call").alias("first_call_at"),
        F.timestamp_seconds("answered").alias("reached_at"), F.timestamp_seconds("qualified").alias("qualified_at"),
        _hours("assigned", "answered").alias("reached_hours"), _hours("assigned", "qualified").alias("qualified_hours"),
        F.when(to_qualified > 0, to_qualified).alias("call_to_qualified_hours"),
    )


def run_assignment_response(spark: SparkSession, root: str) -> DataFrame:
    return assignment_response(
        amo_events_split(read_table(spark, root, "crm_events")),
        amo_calls(read_table(spark, root, "crm_notes")),
        lead_contacts(read_table(spark, root, "crm_leads")),
    )
