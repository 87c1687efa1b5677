"""The second CRM's tables over small made-up records, and over the tables."""

import json
from datetime import datetime

import pytest

from deskflow.plans import crm2
from tests.conftest import data_root


def entries(spark, *rows):
    return spark.createDataFrame([(entity, json.dumps(record)) for entity, record in rows], "entity string, record string")


def test_status_routes(spark):
    status = lambda owner, name, sort, category: ("status", {"ENTITY_ID": owner, "STATUS_ID": name, "SORT": sort, "CATEGORY_ID": category})
    got = crm2.status_routes(entries(spark, status("DEAL_STAGE_4", "C4:WON", "20", "4"), status("DEAL_STAGE_4", "C4:NEW", "10", "4"),
                                     status("DEAL_STAGE", "NEW", "10", "0"), status("STATUS", "IN", "10", None), status("SOURCE", "WEB", "5", "")))
    routes = {(r["route"], r["status_id"]): (r["category_id"], r["position"]) for r in got.collect()}
    assert routes == {("deal", "C4:NEW"): (4, 1), ("deal", "C4:WON"): (4, 2), ("deal", "NEW"): (0, 1), ("lead or deal", "C4:NEW"): (4, 1),
                      ("lead or deal", "C4:WON"): (4, 2), ("lead or deal", "NEW"): (0, 1), ("lead", "IN"): (0, 1), ("lead or deal", "IN"): (0, 1), ("source", "WEB"): (0, 1)}


def test_new_properties_appear(spark):
    fields = {"PROPERTY_7": {"NAME": "Area", "LINK_IBLOCK_ID": "41"}, "PROPERTY_99": {"NAME": "Added", "LINK_IBLOCK_ID": None}}
    got = crm2.list_values(entries(
        spark, ("list", {"ID": "40", "NAME": "Homes"}), ("list_fields", {"IBLOCK_ID": "40", "FIELDS": fields}),
        ("list_element", {"ID": "1", "IBLOCK_ID": "40", "NAME": "Villa", "PROPERTY_7": {"900": "a", "901": "b"}, "PROPERTY_99": {"902": "c"}}),
        ("deal_field", {"FIELD_NAME": "UF_HOME", "USER_TYPE_ID": "iblock_element", "SETTINGS": {"IBLOCK_ID": "40"}, "items": None})))
    rows = {(r["property_name"], r["value"]) for r in got.collect()}
    assert rows == {("Area", "a"), ("Area", "b"), ("Added", "c"), (None, "Villa")} and got.first()["deal_fields"] == ["UF_HOME"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_over_the_tables(spark, folder):
    root = data_root(folder)
    loaded = crm2.run_entities(spark, root).cache()
    assert loaded.count() == loaded.select("entity", "id").distinct().count() and loaded.select("entity").distinct().count() == 4
    assert loaded.where("deal.broker_ids is not null").count() > 0 and loaded.where("deal is not null and deal.modified_at is null").count() == 0
    stages = crm2.run_status_routes(spark, root).where("route = 'deal'")
    assert stages.where("position = 1").count() == stages.select("category_id").distinct().count() > 1
    for run in (crm2.run_dictionaries, crm2.run_lists, crm2.run_field_items):
        assert run(spark, root).count() > 0
    assert crm2.run_lists(spark, root).where("property like 'PROPERTY%' and property_name is null").count() == 0
