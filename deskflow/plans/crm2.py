"""The second CRM's records and dictionaries, which arrive as JSON objects of uneven shape.

Numbers and times are text there, blanks stand for nothing, and one field can be a
list in one record and ``false`` in the next. Records are read as variants, so each
field is taken where it has the wanted type and is null where it hasn't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.operators.windows import top_per_group
from deskflow.session import job_dir
from deskflow.sources.sinks import current_version, write_version
from deskflow.sources.tables import read_records

_BY = {"assigned_by_id": ("ASSIGNED_BY_ID", "long"), "created_at": ("DATE_CREATE", "timestamp"), "modified_at": ("DATE_MODIFY", "timestamp")}
#: The columns of each kind of record: field and type.
ENTITIES = {
    "deal": {
        "id": ("ID", "long"), "title": ("TITLE", "string"), "category_id": ("CATEGORY_ID", "long"), "stage_id": ("STAGE_ID", "string"),
        "contact_id": ("CONTACT_ID", "long"), "amount": ("OPPORTUNITY", "double"), "currency": ("CURRENCY_ID", "string"),
        "closes_at": ("CLOSEDATE", "timestamp"), **_BY, **{f"utm_{k}": (f"UTM_{k.upper()}", "string") for k in ("source", "medium", "campaign", "content", "term")},
        "broker_ids": ("UF_BROKER", "array<long>"),
    },
    "contact": {
        "id": ("ID", "long"), "name": ("NAME", "string"), "last_name": ("LAST_NAME", "string"), "lead_id": ("LEAD_ID", "long"),
        "source_id": ("SOURCE_ID", "string"), "has_email": ("HAS_EMAIL", "boolean"), **_BY,
    },
    "stage_history": {
        "id": ("ID", "long"), "deal_id": ("OWNER_ID", "long"), "category_id": ("CATEGORY_ID", "long"), "stage_id": ("STAGE_ID", "string"),
        "semantics": ("STAGE_SEMANTIC_ID", "string"), "modified_at": ("CREATED_TIME", "timestamp"),
    },
    "user": {
        "id": ("ID", "long"), "name": ("NAME", "string"), "email": ("EMAIL", "string"), "is_active": ("ACTIVE", "boolean"),
        "department_ids": ("UF_DEPARTMENT", "array<long>"), "modified_at": ("DATE_MODIFY", "timestamp"),
    },
}
#: What a status is used for, by the name of its list; one can serve several routes.
ROUTES = {"lead": "^STATUS$", "deal": "^DEAL_STAGE", "lead or deal": "^(STATUS$|DEAL_STAGE)", "source": "^SOURCE$", "deal type": "^DEAL_TYPE$"}


def _field(record: Column, name: str, kind: str = "string") -> Column:
    if kind.startswith("array"):
        return F.try_variant_get(record, f"$.{name}", kind)
    text = F.nullif(F.trim(F.try_variant_get(record, f"$.{name}", "string")), F.lit(""))
    return text if kind == "string" else text.try_cast(kind)


def typed_records(records: DataFrame, entity: str) -> DataFrame:
    """The newest version of each ``entity`` record with the columns of ``ENTITIES``."""
    parsed = records.where(F.col("entity") == entity).select("fetched_at", F.try_parse_json("record").alias("r"))
    rows = parsed.select("fetched_at", *[_field(F.col("r"), *field).alias(name) for name, field in ENTITIES[entity].items()])
    return _newest(rows.where("id is not null"))


def _newest(rows: DataFrame) -> DataFrame:
    return top_per_group(rows, ["id"], [F.col("modified_at").desc_nulls_last(), F.col("fetched_at").desc_nulls_last(), F.xxhash64(*rows.columns)])


def load_entities(spark: SparkSession, records: DataFrame, target: str) -> None:
    """Merge ``records`` by id into one table for each kind of record below ``target``; older versions never replace newer ones."""
    for entity in ENTITIES:
        rows, held = typed_records(records, entity), current_version(spark, f"{target}/{entity}")
        write_version(_newest(rows.unionByName(spark.read.schema(rows.schema).parquet(held))) if held else rows, f"{target}/{entity}")


def run_entities(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load all records into ``target`` (new tables by default); returns their rows, each kind in a struct column of its name."""
    target = target or job_dir(spark, "crm2")
    users = _dictionary(spark, root).where("entity = 'user'").select("entity", F.lit(None).cast("timestamp").alias("fetched_at"), "record")
    load_entities(spark, read_records(spark, root, "crm_records", "crm2_records").select("entity", "fetched_at", "record").unionByName(users), target)
    tables = [spark.read.parquet(current_version(spark, f"{target}/{e}")).select(F.lit(e).alias("entity"), "id", F.struct("*").alias(e)) for e in ENTITIES]
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table, allowMissingColumns=True)
    return out


def _dictionary(spark: SparkSession, root: str) -> DataFrame:
    return read_records(spark, root, "crm_records", "crm2_dictionaries")


def dictionaries(entries: DataFrame) -> DataFrame:
    """Funnels, departments and the CRM's own enumerations as one table of names."""
    r = F.try_parse_json("record")
    either = lambda a, b, kind="string": F.coalesce(_field(r, a, kind), _field(r, b, kind))
    return entries.where("entity in ('category', 'department', 'activity_type', 'activity_status', 'owner_type')").select(
        F.col("entity").alias("dictionary"), either("ID", "id", "long").alias("id"), either("NAME", "name").alias("name"),
        _field(r, "SYMBOL_CODE").alias("code"), either("SORT", "sort", "int").alias("position"), _field(r, "PARENT", "long").alias("parent_id"),
        _field(r, "UF_HEAD", "long").alias("head_id"),
    ).distinct()


def status_routes(entries: DataFrame) -> DataFrame:
    """Every status on each of its routes, numbered from 1 in the order of its funnel."""
    r, name = F.try_parse_json("record"), F.col("list")
    s = entries.where("entity = 'status'").select(
        _field(r, "ENTITY_ID").alias("list"), F.coalesce(_field(r, "CATEGORY_ID", "long"), F.lit(0)).alias("category_id"),
        _field(r, "STATUS_ID").alias("status_id"), _field(r, "NAME").alias("status"), _field(r, "EXTRA.SEMANTICS").alias("semantics"), _field(r, "SORT", "int").alias("sort"),
    ).distinct()
    routes = F.array_compact(F.array(*[F.when(name.rlike(pattern), F.lit(route)) for route, pattern in ROUTES.items()]))
    order = Window.partitionBy("route", "list", "category_id").orderBy(F.col("sort").asc_nulls_last(), "status_id")
    return s.withColumn("route", F.explode(routes)).withColumn("position", F.row_number().over(order)).drop("sort")


def list_values(entries: DataFrame) -> DataFrame:
    """Every value of every list element with the name of its property, whatever properties the lists have.

    ``deal_fields`` names the deal fields that take their values from the list.
    """
    r = F.try_parse_json("record")
    of = lambda entity: entries.where(F.col("entity") == entity)
    lists = of("list").select(_field(r, "ID", "long").alias("list_id"), _field(r, "NAME").alias("list"))
    catalogue = of("list_fields").select(
        _field(r, "IBLOCK_ID", "long").alias("list_id"), F.explode(F.try_variant_get(r, "$.FIELDS", "map<string,variant>")).alias("property", "f")
    ).select("list_id", "property", _field(F.col("f"), "NAME").alias("property_name"), _field(F.col("f"), "LINK_IBLOCK_ID", "long").alias("linked_list_id"))
    values = of("list_element").select(
        _field(r, "IBLOCK_ID", "long").alias("list_id"), _field(r, "ID", "long").alias("element_id"), _field(r, "NAME").alias("element"),
        F.explode(F.try_variant_get(r, "$", "map<string,variant>")).alias("property", "v"),
    ).where("property not in ('ID', 'IBLOCK_ID')")
    # A property's value is a text, or an object of texts by the number of the value.
    several = F.map_values(F.try_variant_get("v", "$", "map<string,string>"))
    values = values.withColumn("value", F.explode(F.coalesce(several, F.array(F.try_variant_get("v", "$", "string"))))).drop("v")
    users = of("deal_field").where(_field(r, "USER_TYPE_ID") == "iblock_element").groupBy(_field(r, "SETTINGS.IBLOCK_ID", "long").alias("list_id")).agg(
        F.array_sort(F.collect_set(_field(r, "FIELD_NAME"))).alias("deal_fields"))
    return values.join(catalogue, ["list_id", "property"], "left").join(lists, "list_id", "left").join(users, "list_id", "left").distinct()


def field_items(entries: DataFrame) -> DataFrame:
    """One row per deal field and item that can be chosen there."""
    r = F.try_parse_json("record")
    items = entries.where("entity = 'deal_field'").select(
        _field(r, "FIELD_NAME").alias("field"), F.explode(F.try_variant_get(r, "$.items", "array<struct<ID:string,VALUE:string>>")).alias("i"))
    return items.select("field", F.col("i.ID").try_cast("long").alias("item_id"), F.col("i.VALUE").alias("name")).distinct()


def run_dictionaries(spark: SparkSession, root: str) -> DataFrame:
    return dictionaries(_dictionary(spark, root))


def run_status_routes(spark: SparkSession, root: str) -> DataFrame:
    return status_routes(_dictionary(spark, root))


def run_lists(spark: SparkSession, root: str) -> DataFrame:
    return list_values(_dictionary(spark, root))


def run_field_items(spark: SparkSession, root: str) -> DataFrame:
    return field_items(_dictionary(spark, root))
