"""Wallets, raw transactions, bids and liquidations over small made-up rows, and over the tables."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from deskflow.plans import auctions, blocks, chain_load, liquidations
from deskflow.sources.tables import read_records
from tests.conftest import data_root

NOON = datetime(2024, 3, 2, 12)


def after(seconds):
    return NOON + timedelta(seconds=seconds)


def test_chain_transactions(spark):
    """Made-up block: exact large amounts, the first payment to the miner, and none without two logs."""
    big = 2**80 + 1
    tx = lambda name, value, fee, k: (name, hex(value), fee, k)
    txs = [tx("a", big, "0x5", 0), tx("b", 0, None, 1), tx("c", 7, "0x1", 2)]
    blocks = spark.createDataFrame([(1, 1709380800, "0xMiNer", "0x10", txs)] * 2, "number long, timestamp long, miner string, base_fee_per_gas string, "
                                   "transactions array<struct<hash string, value string, max_priority_fee string, transaction_index int>>")
    receipts = spark.createDataFrame(
        [("a", 1, "0xS", None, "0x5208", "0x20", [("l", 0), ("l", 1)]), ("b", 1, "0xS", "0xT", "0x1", "0x20", [("l", 0)])] * 2,
        "tx_hash string, block_number long, `from` string, `to` string, gas_used string, effective_gas_price string, logs array<struct<address string, log_index int>>")
    calls = [("CALL", "0xother", "0x9"), ("DELEGATECALL", "0xminer", None), ("CALL", "0xminer", hex(big)), ("CALL", "0xminer", "0x1")]
    traces = spark.createDataFrame([("a", calls), ("b", calls)], "tx_hash string, calls array<struct<type string, `to` string, value string>>")
    got = {r["tx_hash"]: r for r in chain_load.chain_transactions(blocks, receipts, traces).collect()}
    assert sorted(got) == ["a", "b", "c"]
    a, b, c = got["a"], got["b"], got["c"]
    assert (a["value_wei"], a["bribe_wei"], a["gas_used"], a["recipient"]) == (Decimal(big), Decimal(big), 21000, chain_load.NO_ADDRESS)
    assert a["block_timestamp"] == NOON and a["value"] == pytest.approx(big / 1e18)
    assert (b["bribe_wei"], b["max_priority_fee_wei"], b["num_logs"]) == (0, 0, 1)
    assert (c["value_wei"], c["bribe_wei"], c["gas_used"], c["sender"]) == (7, 0, None, None)


def test_block_bid_outcomes(spark):
    made = [(k, NOON, miner, public, 3.0, 2.0) for k, miner, public in [
        (1, "0xown", False), (2, "0xm", False), (3, "0xm", False), (4, "0xm", False), (5, "0xm", False), (6, "0xm", False), (7, "0xm", True)]]
    economics = spark.createDataFrame(made, "block_number long, block_timestamp timestamp, miner string, is_public_block boolean, value_eth double, "
                                              "validator_reward_eth double").withColumn("eth_price_usd", F.lit(2000.0))
    offers = [(1, after(-2), 1.0, ["p"]), (3, after(1), 9.0, ["p"]), (4, after(-3), 2.5, []), (4, after(-2), 1.5, ["p", "q", "p"]),
              (5, after(-2), 1.9, ["q"]), (5, after(2), 5.0, ["q"]), (6, after(0), 2.0, None), (7, after(-1), 2.5, ["q"])]
    bids = spark.createDataFrame(offers * 2, "block_number long, set_at timestamp, validator_reward double, tx_hashes array<string>")
    pool = spark.createDataFrame([("p", 0), ("p", 1), ("q", 0)], "tx_hash string, flow int")
    out = auctions.block_bid_outcomes(economics, bids, pool, ["0xOWN"])
    got = {r["block_number"]: r for r in out.collect()}
    assert {k: r["outcome"] for k, r in got.items()} == {1: "won", 2: "no bid", 3: "late", 4: "lowered", 5: "outbid", 6: "passed over", 7: "outbid"}
    assert (got[4]["bids"], got[4]["best_bid_eth"], got[4]["last_bid_eth"], got[4]["txs_bid"], got[4]["private_txs_bid"], got[4]["short_eth"]) == (2, 2.5, 1.5, 2, 1, 0.5)
    reasons = {(r["is_public_block"], r["reason"]): (r["blocks"], r["share_pct"]) for r in auctions.block_loss_reasons(out).collect()}
    assert len(reasons) == 6 and reasons[True, "outbid"] == (1, pytest.approx(100 / 6))


def test_builder_report(spark):
    """Made-up blocks of two builders on one day; the desk bid for two of them, once with a repeated record."""
    rows = [(1, "0xa", False, 10, 4, 3.0, 2.0), (2, "0xa", True, 10, 1, 1.0, 0.0), (3, "0xb", False, 0, 0, 5.0, 4.5)]
    economics = spark.createDataFrame(rows, "block_number long, miner string, is_public_block boolean, txs long, private_txs long, value_eth double, "
                                            "validator_reward_eth double").selectExpr(
        "*", "timestamp'2024-03-02' as block_timestamp", "value_eth - validator_reward_eth as builder_margin_eth", "0.5d as private_value_eth",
        "value_eth * 2000 as value_usd", "0d as builder_margin_usd")
    bids = spark.createDataFrame([(1, NOON, 1.0), (1, NOON, 1.0), (1, after(1), 1.5), (3, NOON, 2.0)], "block_number long, set_at timestamp, validator_reward double")
    got = {r["builder"]: r for r in blocks.builder_report(economics, bids).collect()}
    a, b = got["0xa"], got["0xb"]
    assert (a["blocks"], a["public_blocks"], a["contested_blocks"], a["desk_bids"], a["private_txs_pct"], a["builder_margin_eth"]) == (2, 1, 1, 2, 25.0, 2.0)
    assert (b["blocks"], b["contested_blocks"], b["desk_bids"], b["private_txs_pct"], b["validator_reward_eth"]) == (1, 1, 1, None, 4.5)


def test_liquidations_land_once(spark, tmp_path):
    """An event a month late lands once, also when a delivery is repeated after a restart."""
    events = read_records(spark, data_root("sf0.01"), "desk_records", "liquidations").cache()
    total = events.select(*liquidations.EVENT).distinct().count()
    late = events.where("block_timestamp < '2024-03-03'")
    first, target = events.subtract(late), str(tmp_path / "table")
    n = liquidations.append_liquidations(spark, first, target)
    assert liquidations.append_liquidations(spark, first, target) == 0
    assert liquidations.append_liquidations(spark, late.union(first.limit(50)), target) == total - n > 0
    table = spark.read.parquet(target)
    assert table.count() == total == table.select(*liquidations.EVENT).distinct().count()
    assert {(r["protocol"], r["chain"]) for r in table.collect()} >= {("aave_v3", "avalanche"), ("maker", "eth")}
