"""Reports on the second CRM's deals: times in each stage, and the feed that tells an ad network which clicks became clients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.operators.windows import top_per_group
from deskflow.plans.crm2 import typed_records
from deskflow.sources.tables import read_records

# The ad network marks its clicks with these sources.
FEED_SOURCES = ("search.ads", "context.ads", "banner.ads")
# Stages of a qualified deal, without the prefix of their funnel.
QUALIFIED_STAGES = ("QUALIFIED", "WARM", "SIGNING", "WON")
FEED_OFFSET = "interval 4 hours"


def _text(name: str) -> Column:
    return F.get_json_object("record", f"$.{name}")


def _whole(name: str) -> Column:
    text = F.trim(_text(name))
    return F.when(text.rlike("^-?[0-9]+$"), text.try_cast("long"))


def deal_stage_times(history: DataFrame, statuses: DataFrame) -> DataFrame:
    """Visits, deals, onward moves and the median stay of each stage.

    A visit lasts until the deal's next one in another stage; the last visit of a deal is
    open. ``history`` and ``statuses`` hold JSON records; the last fetched record of an id counts.
    """
    rows = history.select(
        _whole("ID").alias("id"), _whole("OWNER_ID").alias("deal_id"), _text("CREATED_TIME").try_cast("timestamp").alias("at"),
        _whole("CATEGORY_ID").alias("category_id"), _text("STAGE_ID").alias("stage_id"), "fetched_at")
    newest = top_per_group(rows.where("id is not null"), ["id"], [F.col("fetched_at").desc_nulls_last(), F.xxhash64(*rows.columns)])
    line = Window.partitionBy("deal_id").orderBy("at", "id")
    stage = F.struct("category_id", "stage_id")
    visits = (
        newest.where("deal_id is not null and at is not null")
        .withColumn("same", F.lag(stage).over(line).eqNullSafe(stage)).where("not same")
        .withColumn("stay", F.unix_micros(F.lead("at").over(line)) - F.unix_micros("at"))
    )
    names = statuses.where(_text("ENTITY_ID").startswith("DEAL_STAGE")).groupBy(_text("STATUS_ID").alias("stage_id")).agg(F.min(_text("NAME")).alias("stage_name"))
    return visits.groupBy("category_id", "stage_id").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("deal_id").alias("deals"), F.count("stay").alias("moved_on"),
        (F.percentile("stay", 0.5) / 3.6e9).alias("median_hours"),
    ).join(names, "stage_id", "left").select("category_id", "stage_id", "stage_name", "visits", "deals", "moved_on", "median_hours")


def conversion_feed(deals: DataFrame, statuses: DataFrame, sources: Sequence[str] = FEED_SOURCES, lost: Sequence[str] = ("C7:LOSE",)) -> DataFrame:
    """One row per deal that a click of the ad network led to, with the goal that it reached.

    ``goal_qualified`` marks deals in a qualified stage, ``goal_lead`` those in any other; both are 0 for
    stages that the CRM doesn't list. Deals that brokers brought in and those in ``lost`` stages are left out.
    """
    known = statuses.select(_text("STATUS_ID").alias("stage_id")).distinct()
    qualified = F.regexp_replace("stage_id", "^C[0-9]+:", "").isin(*QUALIFIED_STAGES)
    own = F.coalesce(F.size("broker_ids"), F.lit(0)) <= 0
    chosen = deals.where(F.col("utm_source").isin(*sources) & ~F.coalesce(F.col("stage_id").isin(*lost), F.lit(False)) & own)
    return chosen.join(known.withColumn("known", F.lit(True)), "stage_id", "left").select(
        F.to_date(F.col("created_at") + F.expr(FEED_OFFSET)).alias("date"), F.col("id").alias("order_id"),
        *[f"utm_{k}" for k in ("source", "medium", "campaign", "content", "term")],
        F.when(F.col("known") & qualified, 1).otherwise(0).alias("goal_qualified"), F.when(F.col("known") & ~qualified, 1).otherwise(0).alias("goal_lead"),
    )


def _statuses(spark: SparkSession, root: str) -> DataFrame:
    return read_records(spark, root, "crm_records", "crm2_dictionaries").where("entity = 'status'")


def run_deal_stage_times(spark: SparkSession, root: str) -> DataFrame:
    history = read_records(spark, root, "crm_records", "crm2_records").where("entity = 'stage_history'")
    return deal_stage_times(history, _statuses(spark, root))


def run_conversion_feed(spark: SparkSession, root: str) -> DataFrame:
    return conversion_feed(typed_records(read_records(spark, root, "crm_records", "crm2_records"), "deal"), _statuses(spark, root))


DEAL_STAGE_TIMES_SQL = """
WITH r AS (SELECT TRY_CAST(crm2_records.record->>'ID' AS BIGINT) AS id, TRY_CAST(crm2_records.record->>'OWNER_ID' AS BIGINT) AS deal_id,
                  TRY_CAST(crm2_records.record->>'CREATED_TIME' AS TIMESTAMPTZ) AS came, TRY_CAST(crm2_records.record->>'CATEGORY_ID' AS BIGINT) AS category_id,
                  crm2_records.record->>'STAGE_ID' AS stage_id, crm2_records.fetched_at AS fetched_at
           FROM crm_records WHERE crm2_records.entity = 'stage_history'),
n AS (SELECT * FROM r WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST) = 1),
v AS (SELECT *, lag({'c': category_id, 's': stage_id}) OVER (PARTITION BY deal_id ORDER BY came, id) AS before
      FROM n WHERE deal_id IS NOT NULL AND came IS NOT NULL),
t AS (SELECT *, date_diff('microsecond', came, lead(came) OVER (PARTITION BY deal_id ORDER BY came, id)) / 3.6e9 AS hours
      FROM v WHERE before IS DISTINCT FROM {'c': category_id, 's': stage_id}),
s AS (SELECT crm2_dictionaries.record->>'STATUS_ID' AS stage_id, min(crm2_dictionaries.record->>'NAME') AS stage_name
      FROM crm_records WHERE crm2_dictionaries.entity = 'status' AND starts_with(crm2_dictionaries.record->>'ENTITY_ID', 'DEAL_STAGE') GROUP BY 1)
SELECT category_id, t.stage_id, any_value(stage_name) AS stage_name, count(*) AS visits, count(DISTINCT deal_id) AS deals, count(hours) AS moved_on,
       median(hours) AS median_hours
FROM t LEFT JOIN s USING (stage_id) GROUP BY category_id, t.stage_id
"""
