"""Readers of landed API pages and report files, over small files written by the test."""

import json

from deskflow.sources.landed import page_schema, read_pages, read_report

LEAD_ITEM = "id long, name string, price long, _embedded struct<tags array<struct<id long, name string>>>"


def test_pages_unwrap_items(spark, tmp_path):
    # Made-up CRM pages: two pages of leads, one empty page and an extra field.
    pages = [
        {"_page": 1, "_embedded": {"leads": [{"id": 1, "name": "a", "price": 10, "extra": True},
                                             {"id": 2, "name": "b", "_embedded": {"tags": [{"id": 7, "name": "vip"}]}}]}},
        {"_page": 2, "_embedded": {"leads": [{"id": 3, "name": None, "price": 30}]}},
        {"_page": 3, "_embedded": {"leads": []}},
    ]
    for i, page in enumerate(pages):
        (tmp_path / f"page-{i}.json").write_text(json.dumps(page, indent=2))
    df = read_pages(spark, str(tmp_path), "_embedded.leads", LEAD_ITEM)
    rows = sorted(df.collect(), key=lambda r: r["id"])
    assert df.columns == ["id", "name", "price", "_embedded"]
    assert [(r["id"], r["name"], r["price"]) for r in rows] == [(1, "a", 10), (2, "b", None), (3, None, 30)]
    assert rows[1]["_embedded"]["tags"][0]["name"] == "vip"


def test_page_schema_nests_the_envelope(spark):
    s = page_schema("a.b", "x int")
    assert s.simpleString() == "struct<a:struct<b:array<struct<x:int>>>>"


def test_report_reads_missing_marker_and_bad_cells(spark, tmp_path):
    # Made-up campaign report: '--' marks a missing value, one cell does not parse.
    text = "Date\tCampaignId\tClicks\tCost\n2024-03-01\t11\t5\t1.5\n2024-03-02\t11\t--\t2.0\n2024-03-03\t12\tmany\t--\n"
    (tmp_path / "report.tsv").write_text(text)
    df = read_report(spark, str(tmp_path / "report.tsv"), "Date date, CampaignId long, Clicks long, Cost double")
    rows = [tuple(r) for r in df.orderBy("Date").collect()]
    assert [r[2] for r in rows] == [5, None, None]
    assert [r[3] for r in rows] == [1.5, 2.0, None]
