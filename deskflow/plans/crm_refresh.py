"""Keep the sales CRM's stored tables up to date.

A run takes in the records that are new and rebuilds the tables that depend on them.
Leads and calls are merged by id, events are appended; the order and the age of what
is delivered don't matter. Every other table notes which versions of its inputs it was
built from. So a run after a stop builds only what is missing, and a run without new
records writes nothing. A table that can't be built keeps its rows, and so do those
that need it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.operators.normalize import conform
from deskflow.plans import crm, crm_records, sales
from deskflow.plans.assignments import assignment_response
from deskflow.plans.crm_load import MAX_BAD_RECORDS, leads_table_schema, merge_newest
from deskflow.session import job_dir
from deskflow.sources.incremental import append_new, changed_days
from deskflow.sources.sinks import current_version, path_exists, version_note, write_version
from deskflow.sources.tables import read_records, read_table, table_path

log = logging.getLogger(__name__)

EVENT_KEY = "_record"
EVENTS = (
    "id string, type string, entity_type string, entity_id long, created_at long, created_by long, message_id string, origin string, talk_id long, "
    f"status_before long, status_after long, pipeline_id long, responsible_before long, responsible_after long, {EVENT_KEY} string, kind string, day date"
)
TASKS = (
    "id long, entity_type string, entity_id long, responsible_user_id long, group_id long, created_by long, updated_by long, created_at long, updated_at long, "
    "task_type_id long, text string, result struct<text: string>, duration long, complete_till long, is_completed boolean"
)

#: Every table that is computed from others: what it needs and how it is made, in the order of building.
DERIVED: dict[str, tuple[tuple[str, ...], Callable[..., DataFrame]]] = {
    "amo_leads_load": (("lead_records",), lambda records: conform(crm.flat_leads(records), leads_table_schema(), MAX_BAD_RECORDS).drop("fetched_at")),
    "lead_contacts": (("lead_records",), crm.lead_contacts),
    "stage_leads": (("amo_leads_load",), crm.stage_leads),
    "stage_calls": (("amo_calls_load",), crm.stage_calls),
    "stage_messages": (("amo_events_split",), crm.stage_messages),
    "lead_first_contact": (("lead_contacts", "stage_calls", "stage_messages"), crm.lead_first_contact),
    "assignment_response": (("amo_events_split", "amo_calls_load", "lead_contacts"), assignment_response),
    "lead_response": (
        ("stage_leads", "lead_contacts", "stage_calls", "stage_messages", "amo_events_split", "tasks"),
        lambda leads, bridge, calls, messages, split, tasks: sales.lead_response(leads, bridge, calls, messages, sales.status_paths(split), tasks),
    ),
    "employee_activity": (("lead_contacts", "stage_calls", "amo_events_split"), sales.employee_activity),
}
REPORTED = (
    "amo_leads_load", "amo_calls_load", "amo_events_split", "lead_contacts", "stage_leads", "stage_calls", "stage_messages",
    "lead_first_contact", "assignment_response",
)


class CrmTables:
    """The stored tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def version(self, table: str) -> str | None:
        """Names the content of a table; None when it was never built."""
        if table != "amo_events_split":
            return current_version(self.spark, self._path(table))
        # Events are only ever appended, so their number names their content.
        events = self.read(table)
        return str(events.count()) if events is not None else None

    def read(self, table: str) -> DataFrame | None:
        if table == "amo_events_split":
            path = self._path(table)
            return self.spark.read.schema(EVENTS).parquet(path).drop(EVENT_KEY, "day") if path_exists(self.spark, path) else None
        path = current_version(self.spark, self._path(table))
        return self.spark.read.parquet(path) if path else None

    def take_leads(self, records: DataFrame) -> None:
        merge_newest(records, self._path("lead_records"), [F.col("updated_at").desc(), F.col("fetched_at").desc()])

    def take_calls(self, notes: DataFrame) -> None:
        merge_newest(crm.amo_calls(notes), self._path("amo_calls_load"), [F.col("updated_at").desc(), F.col("created_at").desc()])

    def take_tasks(self, records: DataFrame) -> None:
        merge_newest(crm_records.tasks(records), self._path("tasks"), [F.col("updated_at").desc_nulls_last()])

    def take_events(self, events: DataFrame) -> None:
        """Append messages, status and owner changes, each kind to a folder of its own that reads as a table.

        A record is known by a digest of all its fields.
        """
        whole = F.sha2(F.to_json(F.struct(*events.columns), {"ignoreNullFields": "false"}), 256)
        rows = crm.amo_events_split(events, whole.alias(EVENT_KEY)).withColumn("day", F.to_date(F.timestamp_seconds("created_at")))
        append_new(self.spark, rows, self._path("amo_events_split"), [EVENT_KEY], ["kind", "day"])

    def build(self, table: str) -> None:
        """Build one of ``DERIVED``, unless it was built from its inputs' present versions."""
        needs, make = DERIVED[table]
        versions = [self.version(n) for n in needs]
        if None in versions:
            return
        note = " ".join(v.rsplit("/", 1)[-1] for v in versions)
        if version_note(self.spark, self._path(table)) != note:
            write_version(make(*[self.read(n) for n in needs]), self._path(table), note=note)


def refresh_crm(
    spark: SparkSession, leads: DataFrame, notes: DataFrame, events: DataFrame, target: str, tasks: DataFrame | None = None,
) -> dict[str, Exception]:
    """Take in delivered records and rebuild what depends on them below ``target``; returns what failed and why.

    Without ``tasks``, response times count no e-mails and no agreed calls.
    """
    tasks = spark.createDataFrame([], TASKS) if tasks is None else tasks
    tables, failed = CrmTables(spark, target), {}

    def attempt(table: str, work: Callable[[], None]) -> None:
        try:
            work()
        except Exception as error:  # one table's bad data must not stop the others
            log.exception("%s keeps its previous rows", table)
            failed[table] = error

    def take(table: str, source: DataFrame, changed: str, load: Callable[[DataFrame], None]) -> None:
        new, note = changed_days(source, F.to_date(F.timestamp_seconds(changed)), f"{tables.root}/_taken/{table}")
        if new is not None or tables.version(table) is None:
            load(source if new is None else new)  # the first delivery may be empty, and so is its table
            note()

    attempt("lead_records", lambda: take("lead_records", leads, "updated_at", tables.take_leads))
    attempt("amo_calls_load", lambda: take("amo_calls_load", notes, "updated_at", tables.take_calls))
    attempt("amo_events_split", lambda: take("amo_events_split", events, "created_at", tables.take_events))
    attempt("tasks", lambda: take("tasks", tasks, "updated_at", tables.take_tasks))
    for table, (needs, _) in DERIVED.items():
        blocked = [n for n in needs if n in failed]
        if blocked:
            failed[table] = RuntimeError(f"needs {', '.join(blocked)}")
        else:
            attempt(table, lambda table=table: tables.build(table))
    return failed


def run_crm_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Refresh the tables below ``target`` (new ones by default); returns each table with the number of its rows."""
    target = target or job_dir(spark, "crm")
    tasks = read_records(spark, root, "crm_records", "crm_tasks") if path_exists(spark, table_path(root, "crm_records")) else None
    refresh_crm(spark, *[read_table(spark, root, t) for t in ("crm_leads", "crm_notes", "crm_events")], target, tasks)
    tables = CrmTables(spark, target)
    held = {name: tables.read(name) for name in REPORTED}
    return spark.createDataFrame([(name, rows.count() if rows is not None else 0) for name, rows in held.items()], "table_name string, row_count long")
