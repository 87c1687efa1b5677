"""Builder reports and CRM records over small made-up rows, and over the tables."""

from datetime import date, datetime

import pytest

from deskflow.plans import bids, crm_records
from tests.conftest import data_root


def at(hour, minute=0, second=0):
    return datetime(2024, 3, 1, hour, minute, second)


def test_bundle_failures(spark):
    rows = [("a", "b1", at(1), True), ("a", "b1", at(1), True), ("a", "b1", at(1, 5), False), ("c", "b1", at(2), False), ("c", "b2", at(1), True)]
    got = bids.bundle_failures(spark.createDataFrame(rows, "hash string, builder string, sent_at timestamp, is_success boolean"))
    assert {(r["hour"].hour, r["builder"]): (r["bundles"], r["failed"], r["failed_pct"]) for r in got.collect()} == {
        (1, "b1"): (2, 1, 50.0), (2, "b1"): (1, 1, 100.0), (1, "b2"): (1, 0, 0.0)}


def test_flow_and_gap(spark):
    offers = spark.createDataFrame(
        [(1, at(1), 1.0, ["o", "p"]), (1, at(1, 0, 5), 2.0, ["o", "p", "q", "r"]), (1, at(1, 1), 9.0, ["p"]), (2, at(2), 1.0, [])],
        "block_number long, set_at timestamp, validator_reward double, tx_hashes array<string>")
    pool = spark.createDataFrame([("o", 1), ("p", 0), ("p", 1), ("q", 0)], "tx_hash string, flow int")
    mix, = bids.bid_flow_mix(offers, pool, spark.createDataFrame([("o",), ("o",)], "hash string")).collect()
    assert (mix["txs"], mix["own_txs"], mix["private_txs"], mix["public_txs"], mix["own_pct"]) == (4, 1, 1, 1, 25.0)
    txs = spark.createDataFrame([(1, at(1, 0, 12), "t", "0xM", "0xm", 5.0)] * 2 + [(2, at(2), "u", "0xs", "0xm", 7.0)],
                                "block_number long, block_timestamp timestamp, tx_hash string, sender string, miner string, value double")
    gap, = bids.reward_gap(offers, txs).collect()
    assert (gap["day"], gap["blocks"], gap["median"]) == (date(2024, 3, 1), 1, 3.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_of_the_tables(spark, folder):
    root = data_root(folder)
    stages = crm_records.run_sales_stages(spark, root)
    assert 0 < stages.count() == stages.select("pipeline_id", "stage_id").distinct().count()
    calls = crm_records.run_call_log(spark, root)
    assert 0 < calls.count() == calls.select("call_id").distinct().count()
    assert calls.where("started_at is not null and duration_s is not null").count() > 0.9 * calls.count()
    for run in (bids.run_bundle_failures, bids.run_bid_flow_mix, bids.run_reward_gap):
        assert run(spark, root).count() > 0
