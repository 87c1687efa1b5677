"""Assignment response, unseen DEX volume and keyword residuals over small made-up rows, and over the tables."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from deskflow.plans import assignments, unseen
from deskflow.plans.dex import trading_config
from deskflow.sources.tables import read_table
from tests.conftest import data_root


def test_assignment_response(spark):
    events = spark.createDataFrame(
        [("owner", "lead", 1, 7, 1000, None, 5), ("owner", "lead", 1, 7, 9000, None, 5), ("owner", "lead", 2, 7, 100, None, 6),
         ("status", "lead", 1, 5, 900, 142, None), ("status", "lead", 1, 5, 8200, 142, None), ("status", "lead", 1, 6, 1100, 142, None)],
        "kind string, entity_type string, entity_id long, created_by long, created_at long, status_after long, responsible_after long")
    calls = spark.createDataFrame(
        [("contacts", 10, 5, 1000, "9"), ("contacts", 10, 5, 2800, "0"), ("contacts", 11, 5, 4600, "12.0"), ("contacts", 10, 6, 1200, "5"),
         ("leads", 1, 5, 1100, "5")],
        "entity_type string, entity_id long, created_by long, created_at long, params_duration string")
    bridge = spark.createDataFrame([(10, 1), (11, 1), (11, 2)], "contact_id long, lead_id long")
    got = {(r["lead_id"], r["employee_id"]): r for r in assignments.assignment_response(events, calls, bridge).collect()}
    assert set(got) == {(1, 5), (2, 6)}
    first = got[1, 5]
    assert (first["reached_hours"], first["qualified_hours"], first["call_to_qualified_hours"]) == (1.0, 2.0, 1.5)
    assert got[2, 6]["first_call_at"] is None and got[2, 6]["reached_hours"] is None


def test_unseen_volume(spark):
    root = data_root("sf0.001")
    pair = {"ticker": "ETH/USDT", "otcTicker": "ETHUSDT", "pairAddress": "0xAb", "feeTier": 5, "tradingIsEnabled": True,
            "minOrderSizeInQuote": 1, "maxOrderSizeInQuote": 1000}
    doc = json.dumps({"arbMode": "a", "dryRun": False, "chain": "ETH", "tradingPairs": [pair]})
    config = trading_config(spark.createDataFrame([("p", "h", datetime(2024, 3, 1), doc)], "path string, host string, fetched_at timestamp, doc string"))

    def swap(tx, block, usd):
        return read_table(spark, root, "swaps").limit(1).withColumns({
            "tx_hash": F.lit(tx), "block": F.lit(block).cast("long"), "amountUSD": F.lit(usd), "pool_id": F.lit("0xab"), "dex": F.lit("uniswapv3_ETH"),
            "token0": F.lit("WETH"), "token1": F.lit("USDT"), "amount0In": F.lit(0.0), "amount0Out": F.lit(0.1), "amount1In": F.lit(300.0),
            "amount1Out": F.lit(0.0), "block_timestamp": F.lit(datetime(2024, 3, 2, 5))})

    swaps = swap("0x1", 11, 300.0).union(swap("0x2", 11, 200.0)).union(swap("0x3", 12, 100.0)).union(swap("0x4", 13, 50.0))
    ops = read_table(spark, root, "arb_ops").limit(1).withColumns({
        "hash": F.lit("0x4"), "chain": F.lit("ETH"), "is_canceled": F.lit(False), "block_number": F.lit(10).cast("long"),
        "symbol_base": F.lit("ETH"), "symbol_quote": F.lit("USDT"), "is_dex_buying": F.lit(1)})
    row, = unseen.unseen_volume(swaps, config, ops).collect()
    assert (row["chain"], row["pair"], row["swaps"], row["volume_usd"]) == ("ETH", "WETHUSDT", 2, 400.0)
    assert (row["unseen_swaps"], row["unseen_volume_usd"], row["unseen_share"]) == (1, 100.0, 25.0)
