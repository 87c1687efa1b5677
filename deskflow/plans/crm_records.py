"""Typed tables from the CRM's contacts, tasks, users and sales funnels, and from the telephony's call log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.operators.normalize import blank_strings_to_null, widen_custom_fields
from deskflow.operators.windows import top_per_group
from deskflow.plans.crm_load import merge_newest
from deskflow.session import job_dir
from deskflow.sources.sinks import current_version, write_version
from deskflow.sources.tables import read_records

# The contacts' custom fields that become columns, with their ids in the CRM.
CONTACT_FIELDS = {"position": 710201, "language": 710202, "segment": 710203}
WHO_AND_WHEN = ("responsible_user_id", "group_id", "created_by", "updated_by", "created_at", "updated_at")
# What a task's result says when the task was an e-mail.
EMAIL_SENT = "Email sent."


def sales_stages(pipelines: DataFrame) -> DataFrame:
    """One row per funnel and stage."""
    return pipelines.select(
        F.col("id").alias("pipeline_id"), F.col("name").alias("pipeline"), "is_main", "is_archive", F.explode("_embedded.statuses").alias("s")
    ).select(
        "pipeline_id", "pipeline", "is_main", "is_archive", F.col("s.id").alias("stage_id"), F.col("s.name").alias("stage"),
        F.col("s.sort").alias("position"), F.col("s.type").alias("stage_type"), F.col("s.color").alias("color"),
    ).distinct()


def call_log(calls: DataFrame) -> DataFrame:
    """One typed row per call; of several records of a call the last uploaded counts. Blank texts are null."""
    def at(name: str) -> Column:
        return F.timestamp_seconds(F.col(name).try_cast("long"))

    newest = top_per_group(calls.distinct(), ["db_call_id"], [F.col("upload_time").try_cast("long").desc_nulls_last(), F.xxhash64(*calls.columns)])
    return newest.select(
        F.col("db_call_id").alias("call_id"), "direction", "user_id", "user_account", "client_number",
        F.nullif(F.trim("client_name"), F.lit("")).alias("client_name"), at("start_time").alias("started_at"),
        at("answer_time").alias("answered_at"), at("end_time").alias("ended_at"), at("upload_time").alias("uploaded_at"),
        F.col("duration").try_cast("double").cast("long").alias("duration_s"), (F.col("answered") == 1).alias("answered"),
    )


def contacts(records: DataFrame) -> DataFrame:
    """Contact records as flat rows. Tags and leads stay lists, as a tag's name can hold a comma; blank texts are null."""
    fields = [c.alias(name) for name, c in zip(CONTACT_FIELDS, widen_custom_fields("custom_fields_values", list(CONTACT_FIELDS.values())), strict=True)]
    return blank_strings_to_null(records.select(
        "id", "name", "first_name", "last_name", *WHO_AND_WHEN, "closest_task_at", "is_deleted", *fields,
        F.transform("_embedded.tags", lambda t: t["name"]).alias("tags"), F.transform("_embedded.leads", lambda l: l["id"]).alias("lead_ids")))


def tasks(records: DataFrame) -> DataFrame:
    """Task records as flat rows; an open task has no result."""
    return blank_strings_to_null(records.select(
        "id", "entity_type", "entity_id", *WHO_AND_WHEN, "task_type_id", "text", F.col("result.text").alias("result"), "duration", "complete_till", "is_completed"))


def current(rows: DataFrame) -> DataFrame:
    """The newest version of each id."""
    return top_per_group(rows, ["id"], [F.col("updated_at").desc_nulls_last(), F.xxhash64(*rows.columns)])


def users(records: DataFrame) -> DataFrame:
    """One row per employee."""
    return blank_strings_to_null(records.select("id", "name", "email", "lang", "rights.group_id", "rights.role_id", "rights.is_admin", "rights.is_active")).distinct()


def run_contacts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the contact records into ``target`` (a new table by default) and return the table."""
    target = target or job_dir(spark, "contacts")
    merge_newest(contacts(read_records(spark, root, "crm_records", "crm_contacts")), target, [F.col("updated_at").desc_nulls_last()])
    return spark.read.parquet(current_version(spark, target))


def run_tasks_and_users(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge tasks by id and replace the users below ``target`` (new tables by default); returns both, each in a struct column of its name."""
    target = target or job_dir(spark, "tasks_users")
    merge_newest(tasks(read_records(spark, root, "crm_records", "crm_tasks")), f"{target}/tasks", [F.col("updated_at").desc_nulls_last()])
    write_version(users(read_records(spark, root, "crm_records", "crm_users")), f"{target}/users")
    task, user = [spark.read.parquet(current_version(spark, f"{target}/{t}")).select(F.lit(t[:-1]).alias("entity"), "id", F.struct("*").alias(t[:-1])) for t in ("tasks", "users")]
    return task.unionByName(user, allowMissingColumns=True)


def run_sales_stages(spark: SparkSession, root: str) -> DataFrame:
    return sales_stages(read_records(spark, root, "crm_records", "crm_pipelines"))


def run_call_log(spark: SparkSession, root: str) -> DataFrame:
    return call_log(read_records(spark, root, "crm_records", "phone_calls"))
