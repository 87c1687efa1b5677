"""Trading, sales and block marts checked against brute-force versions and invariants.

The marts have no single SQL statement that states them; instead each test
recomputes one property by a plain route (DuckDB or pandas over the same
tables) and compares: every input row lands in exactly one output row,
totals are conserved, and a hand-built route is ordered correctly.
"""

import math
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from deskflow.plans import blocks, chain, dex, refresh, trading
from tests.conftest import data_root
from tests.oracle import duck, spark_rows

ROOTS = [data_root("sf0.01"), os.path.join(os.environ["TEST_DATA_DIR"], "odd")]
IDS = ["sf0.01", "odd"]


def _close(a, b, rel=1e-6):
    a = a or 0.0
    b = b or 0.0
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)


@pytest.fixture(scope="module", params=ROOTS, ids=IDS)
def marts(request, spark):
    root = request.param
    inputs = trading.TradingInputs(spark, root)
    return {
        "root": root,
        "inputs": inputs,
        "market": inputs.market().cache(),
        "others": inputs.others().cache(),
        "deals": inputs.deals().cache(),
        "opps": inputs.opps().cache(),
    }


def test_route_orders_scrambled_legs(spark):
    # Made-up three-hop transaction whose legs are listed out of route order.
    swaps = spark.createDataFrame(
        [
            ("0xt", "0xp2", "WETH", "WBTC", 2.0, 0.0, 0.0, 0.1),
            ("0xt", "0xp3", "WBTC", "DAI", 0.1, 0.0, 0.0, 6000.0),
            ("0xt", "0xp1", "USDC", "WETH", 7000.0, 0.0, 0.0, 2.0),
            ("0xs", "0xp1", "USDC", "WETH", 0.0, 1.0, 3500.0, 0.0),
        ],
        "tx_hash string, pool_id string, token0 string, token1 string, amount0In double, amount0Out double, "
        "amount1In double, amount1Out double",
    )
    ops = spark.createDataFrame([("x1", "0xt"), ("x2", "0xs"), ("x3", "")], "x string, hash string")
    rows = {(r["x"], r["hop"]): r for r in trading.swap_paths(ops, swaps).collect()}
    assert set(rows) == {("x1", 1), ("x1", 2), ("x1", 3), ("x2", 1)}
    assert rows[("x1", 1)]["path"] == "USDC -> WETH -> WBTC -> DAI"
    assert [rows[("x1", h)]["pool_id"] for h in (1, 2, 3)] == ["0xp1", "0xp2", "0xp3"]
    assert rows[("x2", 1)]["path"] == "WETH -> USDC" and rows[("x2", 1)]["hops"] == 1


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_routes_keep_every_leg(spark, root):
    got = trading.run_swap_paths(spark, root)
    per_tx = {r["tx_hash"]: (r["hops"], r["n"]) for r in
              got.groupBy("tx_hash", "x").agg(F.max("hops").alias("hops"), F.count("*").alias("n")).collect()}
    con = duck(root)
    want = dict(con.sql("""
        with s as (select distinct * from swaps), a as (select distinct hash from arb_ops where hash like '0x%')
        select tx_hash, count(*) from s join a on s.tx_hash = a.hash group by 1""").fetchall())
    assert {h: v[0] for h, v in per_tx.items()} == want
    assert all(h == n for h, n in per_tx.values())


def test_deals_one_row_per_sent_transaction(marts):
    d = marts["deals"]
    assert d.count() == d.select("tx_hash").distinct().count()
    con = duck(marts["root"])
    sent = {r[0] for r in con.sql("select distinct hash from arb_ops where hash like '0x%' and not is_canceled").fetchall()}
    assert {r["tx_hash"] for r in d.collect()} == sent
    failed = {r["tx_hash"] for r in d.where("tx_failed").collect()}
    mined = {r[0] for r in con.sql("select distinct tx_hash from swaps").fetchall()}
    assert not (failed & mined)


def test_volumes_conserve_their_inputs(marts):
    inputs = marts["inputs"]
    v = inputs.volumes().cache()
    tot = v.agg(*[F.sum(c).alias(c) for c in trading.VOLUMES]).first()
    dex, in_size = marts["market"].where("our_pools and trading_is_enabled").agg(
        F.sum("amountUSD"), F.sum(F.when(F.col("order_size") == "between", F.col("amountUSD")))).first()
    assert _close(tot["dex_volume"], dex) and _close(tot["dex_volume_in_size"], in_size) and 0 < in_size < dex
    assert _close(tot["opportunity_volume"], marts["opps"].where("tx_rank = 1").agg(F.sum("size_usd")).first()[0])
    assert _close(tot["traded_volume"], marts["deals"].where("not tx_failed").agg(F.sum("size_usd")).first()[0])
    assert v.count() == v.select("date_hour", "chain", "instance", "pair", "pool_id").distinct().count()
    # A pair's exchange volume, chances and trades stand under one name and pool.
    markets = lambda volume: {tuple(r) for r in v.where(f"{volume} > 0").select("chain", "pair", "pool_id").distinct().collect()}
    assert len(markets("traded_volume") & markets("dex_volume") & markets("opportunity_volume")) > 10
    assert markets("dex_volume") <= markets("opportunity_volume") | markets("traded_volume")


def test_pnl_adds_up(marts):
    p = trading.pnl_report(marts["inputs"].volumes(), marts["deals"]).where("grain = 'day'").toPandas()
    leaf, total = p[p["instance"].notna()], p[p["chain"].isna()]
    for column in ("net", "traded_volume", "txs"):
        assert _close(leaf[column].sum(), total[column].sum())
    assert _close(total["net"].sum(), marts["deals"].agg(F.sum("net")).first()[0])
    steps = p["expected_profit"] + p["slippage_usd"] + p["hedging_usd"] - p["bribes"] - p["base_fees"] - p["desk_fees"]
    assert (abs(steps - p["net"]) < 1e-6 * (1 + abs(p["net"]))).all()


def test_loss_alerts_match_brute_force(marts):
    d = marts["deals"].where(~F.col("tx_failed")).toPandas()
    # Python's round() is half to even, like the job's rounding to cents.
    def cents(x):
        return round(x * 100) / 100

    net = [cents(g) - cents(b) - cents(f) for g, b, f in
           zip(d["gross_profit_with_slippage"], d["bribe"], d["base_fee"])]
    expect = {h for h, n in zip(d["tx_hash"], net) if n <= -10.0}
    got = {r["tx_hash"] for r in trading.loss_alerts(marts["deals"]).collect()}
    assert got == expect


def test_outcomes_keep_every_opportunity(marts):
    out = marts["inputs"].outcomes().cache()
    assert out.count() == marts["opps"].count()
    assert {r[0] for r in out.select("outcome").distinct().collect()} <= {"traded", *trading.LOSS_REASONS}
    groups = out.select("chain", "block_number", "pair", "is_dex_buying", "dex_key").distinct().count()
    assert out.where("representative").count() == groups
    assert trading.loss_breakdown(out).where("reason = 'traded'").count() == 0
    traded = out.where("traded").select("hash").distinct().count()
    assert traded == marts["deals"].where(~F.col("tx_failed")).join(
        out.select(F.col("hash").alias("tx_hash")), "tx_hash", "left_semi").count()


def test_loss_breakdown_works_the_outcomes_out_once(spark, capsys):
    # Made-up outcomes: a traded one and one that doesn't stand for its market don't count.
    rows = [("2024-03-01", "ETH", "no profit left", True, 10.0, None), ("2024-03-01", "ETH", "no profit left", True, 20.0, 5.0),
            ("2024-03-01", "ETH", "worse price", True, 10.0, 8.0), ("2024-03-01", "ETH", "worse price", False, 99.0, 99.0),
            ("2024-03-01", "ETH", "traded", True, 99.0, 99.0), ("2024-03-02", "BSC", "not sent", True, None, None)]
    out = spark.createDataFrame(rows, "day string, chain string, outcome string, representative boolean, size_usd double, rival_size_usd double")
    losses = trading.loss_breakdown(out.withColumns({"timestamp": F.to_timestamp("day"), "traded": F.col("outcome") == "traded"}))
    got = {(str(r["day"]), r["chain"], r["reason"]): (r["opportunities"], r["volume_usd"], r["rival_volume_usd"], r["share_pct"]) for r in losses.collect()}
    assert got == {
        ("2024-03-01", "ETH", "no profit left"): (2, 30.0, 5.0, 75.0), ("2024-03-01", "ETH", "worse price"): (1, 10.0, 8.0, 25.0),
        ("2024-03-01", "ETH", "total"): (3, 40.0, 13.0, 100.0),
        ("2024-03-02", "BSC", "not sent"): (1, 0.0, 0.0, 0.0), ("2024-03-02", "BSC", "total"): (1, 0.0, 0.0, 0.0),
    }
    capsys.readouterr()
    losses.explain("simple")
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert plan.count("Scan ExistingRDD") == 1


def test_funnel_stages_shrink(spark, marts):
    f = trading.trading_funnel(marts["market"], marts["opps"], marts["deals"])
    rows = f.orderBy("day", "chain", "stage").collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r["day"], r["chain"]), []).append(r["swaps"])
    assert by_key and all(len(v) == 8 and v == sorted(v, reverse=True) for v in by_key.values())
    assert sum(v[4] for v in by_key.values()) > 0 and {chain for _, chain in by_key} == {"ETH", "BSC", "ARB"}


def test_own_swaps_match_their_opportunities(marts):
    """Each swap that the bot sent has the pair and side of its opportunity."""
    own = marts["opps"].where("hash like '0x%'").select(F.col("hash").alias("tx_hash"), "pair", F.when(F.col("is_dex_buying") == 1, "B").otherwise("S").alias("dex_side"))
    swapped = marts["inputs"].classified().select("tx_hash", "pair", "dex_side").distinct()
    both = own.distinct().join(swapped.select("tx_hash").distinct(), "tx_hash", "left_semi")
    assert both.count() > 0 and both.join(swapped, ["tx_hash", "pair", "dex_side"], "left_anti").count() == 0


def test_pair_and_side_in_both_directions(spark):
    """Made-up swaps of WBTC and ETH on the configured pool and elsewhere, and of tokens that aren't configured."""
    config = spark.createDataFrame([("h", "ETH", "WBTC/ETH", "0xP", True, 1.0, 9.0), ("g", "ETH", "WBTC/ETH", "0xp", None, 2.0, 5.0)],
                                   "host string, chain string, ticker string, pair_address string, trading_is_enabled boolean, "
                                   "min_order_size_in_quote double, max_order_size_in_quote double")
    rows = [("buy", "0xp", "WBTC", "WETH", 0.0, 1.0, 20.0, 0.0), ("sell", "0xp", "WBTC", "WETH", 0.1, 0.0, 0.0, 2.0),
            ("other pool", "0xq", "WETH", "WBTC", 0.5, 0.0, 0.0, 0.1), ("unknown", "0xr", "USDT", "ABC", 0.0, 7.0, 70.0, 0.0)]
    swaps = spark.createDataFrame(rows, "tx_hash string, pool_id string, token0 string, token1 string, amount0In double, amount0Out double, "
                                        "amount1In double, amount1Out double").selectExpr(
        "*", "'uniswap_v3_ETH' as dex", "'s' as sender", "'r' as recipient", "1L as block", "timestamp'2024-03-01' as block_timestamp", "1d as amountUSD")
    got = {r["tx_hash"]: (r["pair"], r["dex_side"], r["size_base"], r["size_quote"], r["our_pools"], r["order_size"])
           for r in trading.classify_swaps(swaps, config).collect()}
    assert got == {
        "buy": ("WBTCETH", "B", 1.0, 20.0, True, "more"), "sell": ("WBTCETH", "S", 0.1, 2.0, True, "between"),
        "other pool": ("WBTCETH", "B", 0.1, 0.5, False, None), "unknown": ("ABCUSDT", "S", 70.0, 7.0, False, None)}


def test_reasons_of_lost_opportunities(spark):
    """Made-up opportunities that each lack one thing, and the rival swaps near them."""
    at = datetime(2024, 3, 1, 12)
    base = {"hash": "", "chain": "ETH", "host": "h", "setup": "s", "timestamp": at, "block_number": 7, "symbol_base": "ETH", "symbol_quote": "USDT",
            "pair": "ETHUSDT", "pair_class": "Liquid", "source_dex": "UniswapV3", "is_dex_buying": 1, "mined": False, "size": 1.0, "size_usd": 3000.0,
            "price_dex": 3000.0, "price_cex": 3020.0, "gross_profit": 20.0, "bribe_usd": 5.0, "base_fee_usd": 1.0}
    cases = {
        "traded": {"hash": "0x1"}, "reverted": {"hash": "0x2", "mined": True}, "wallet short": {}, "trading off": {"pair": "OFFUSDT"},
        "below order size": {"size": 0.01}, "above order size": {"size": 9.0}, "no profit left": {"bribe_usd": 19.5},
        "block without builder": {"block_number": 8}, "private block": {"block_number": 9}, "found too late": {"timestamp": at + timedelta(seconds=9)},
        "not sent": {"source_dex": "SushiSwap"}, "left out": {"source_dex": "SushiSwap", "hash": "0x3"}, "bribe too low": {},
        "worse price": {"block_number": 10}, "trade too small": {"block_number": 10, "price_dex": 2900.0},
        "rival overpaid": {"block_number": 10, "price_dex": 2900.0, "size_usd": 9000.0, "gross_profit": 8.0}, "unexplained": {"chain": "BSC", "price_dex": 2900.0, "size_usd": 9000.0},
    }
    assert set(cases) == {"traded", *trading.LOSS_REASONS}
    opps = spark.createDataFrame([{**base, "x": name, **changes} for name, changes in cases.items()])
    swaps = [("r1", "ETH", 8, 8.0, 2.0), ("r2", "ETH", 11, 30.0, 2.0), ("r3", "BSC", 8, None, None)]
    others = spark.createDataFrame(swaps, "tx_hash string, chain string, block_number long, bribe_usd double, base_fee_usd double").selectExpr(
        "*", "bribe_usd + base_fee_usd as cost_usd", "'univ3' as dex_key", "'ETHUSDT' as pair", "'p' as pool_id", "4000d as amountUSD",
        "2950d as dex_price", "1d as break_even_price", "'' as strategy")
    fates = spark.createDataFrame([("0x1", True), ("0x2", False), ("0x3", False)], "hash string, has_landed boolean")
    made = spark.createDataFrame([(8, True), (9, False), (10, True), (11, True)], "block_number long, fb_block boolean")
    public = spark.createDataFrame([(8, False, at + timedelta(seconds=5)), (10, True, None)], "block_number long, is_private boolean, last_public_tx_at timestamp")
    config = spark.createDataFrame([("h", "ETH/USDT", True, 100.0, 9000.0), ("h", "OFF/USDT", False, 100.0, 9000.0)],
                                   "host string, ticker string, trading_is_enabled boolean, min_order_size_in_quote double, max_order_size_in_quote double")
    gaps = spark.createDataFrame([("wallet short", True), ("bribe too low", False)], "x string, gap boolean")
    out = trading.opportunity_outcomes(opps, others, fates, made, public, config, gaps)
    assert {r["x"]: r["outcome"] for r in out.collect()} == {name: name for name in cases}
    near = {r["tx_hash"]: (r["x"], r["found_block"], r["beaten_by"]) for r in trading.rival_swaps(others, opps.where("x in ('bribe too low', 'worse price')")).collect()}
    assert near == {"r1": ("bribe too low", 7, "bribe too low"), "r2": ("worse price", 10, "worse price")}


def test_rivals_are_others(marts):
    own = marts["opps"].where(F.col("hash").startswith("0x")).select(F.col("hash").alias("tx_hash"))
    assert marts["others"].join(own, "tx_hash", "left_semi").count() == 0
    assert marts["others"].where("chain = 'BSC'").count() > 0


def test_repeated_blocks_and_transactions_count_once(spark):
    # Made-up block that carries two times, with one of its transactions repeated.
    at = lambda second: datetime(2024, 3, 1, 12, 0, second)
    rows = [(at(0), 1, "0xm", "0xa", "0xs", 10, 2.0, 1.0, 5.0), (at(1), 1, "0xm", "0xa", "0xs", 10, 2.0, 1.0, 5.0),
            (at(1), 1, "0xm", "0xb", "0xM", 10, 2.0, 1.0, 1.0)]
    txs = spark.createDataFrame(rows, "block_timestamp timestamp, block_number long, miner string, tx_hash string, sender string, "
                                      "gas_used long, gas_price double, base_fee double, bribe double")
    seen = spark.createDataFrame([("0xa", 1, at(0))], "hash string, node_id int, received_at timestamp")
    last, = chain.block_last_public_tx(txs, seen).collect()
    assert last["block_timestamp"] == at(0) and last["last_public_tx_at"] == at(0) and not last["is_private"]
    fees, = chain.block_fee_summary(txs, seen).collect()
    assert (fees["txs"], fees["miner_txs"], fees["fees_eth"], fees["bribes_eth"], fees["seen_txs"]) == (2, 1, 40.0, 6.0, 1)


def test_block_fees_count_transactions_without_multiplying_rows(spark, capsys):
    # Made-up transactions: a repeat, one hash in two blocks, no sender, no hash, and a block with two miners.
    rows = [(7, "0xM", "0xa", "0xm", 2.0), (7, "0xM", "0xa", "0xm", 2.0), (7, "0xM", "0xb", "0xs", 1.0), (7, "0xM", "0xc", None, 1.0),
            (7, "0xM", None, "0xs", 4.0), (7, "0xN", "0xd", "0xs", None), (8, "0xM", "0xa", "0xs", 3.0)]
    txs = spark.createDataFrame(rows, "block_number long, miner string, tx_hash string, sender string, gas_price double").selectExpr(
        "*", "10L as gas_used", "0.5d as base_fee", "1d as bribe")
    seen = spark.createDataFrame([("0xa", datetime(2024, 3, 1)), ("0xa", datetime(2024, 3, 2)), ("0xb", datetime(1970, 1, 1))],
                                 "hash string, received_at timestamp")
    fees = chain.block_fee_summary(txs, seen)
    assert {tuple(r) for r in fees.collect()} == {
        (7, "0xM", 3, 1, 80.0, 20.0, 4.0, 1, 1), (7, "0xN", 1, 0, None, 5.0, 1.0, 0, 1), (8, "0xM", 1, 0, 30.0, 5.0, 1.0, 1, 0),
    }
    fees.explain()
    assert "Expand" not in capsys.readouterr().out


def test_hourly_dex_volume_drops_other_pools_before_its_shuffles(spark, capsys):
    # Made-up pools: one enabled by a second host only, one for both token orders, one disabled, one without an address.
    pools = [("WETHUSDC", "0xA", False), ("WETHUSDC", "0xa", True), ("WETHDAI", "0xB", True), ("DAIWETH", "0xb", False), ("WETHUSDT", "0xC", None),
             ("WETHUSDC", None, True)]
    config = spark.createDataFrame(pools, "pair string, pair_address string, trading_is_enabled boolean").selectExpr(
        "*", "'ETH' as chain", "5d as min_order_size_in_quote", "50d as max_order_size_in_quote")
    # Swaps: a repeated row, two legs of one transaction, a leg without a value, and legs that don't count.
    legs = [("t1", "0xA", "USDC", 10.0), ("t1", "0xA", "USDC", 10.0), ("t1", "0xa", "USDC", 20.0), ("t2", "0xa", "USDC", None), ("t3", "0xb", "DAI", None),
            ("t4", "0xc", "USDT", 9.0), ("t5", "0xd", "USDC", 9.0), ("t6", None, "USDC", 9.0), ("t7", "0xa", "DAI", 9.0)]
    swaps = spark.createDataFrame(legs, "tx_hash string, pool_id string, token1 string, amountUSD double").selectExpr(
        "*", "'WETH' as token0", "'univ3' as dex", "1L as block", "timestamp'2024-03-01 10:20:00' as block_timestamp",
        "1d as amount0In", "0d as amount0Out", "0d as amount1In", "10d as amount1Out")
    volume = dex.dex_volume_hourly(swaps, config)
    hour = datetime(2024, 3, 1, 10)
    assert {tuple(r) for r in volume.collect()} == {
        (hour, "ETH", "WETHUSDC", "between", 2, 30.0), (hour, "ETH", "WETHDAI", "between", 1, 0.0),
    }
    volume.explain()
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan[plan.rindex("Exchange hashpartitioning(", 0, plan.index("Scan")):]


def test_rival_of_the_next_block(spark):
    # Made-up opportunity in block 7 and swaps around it; only the larger one on the same market in block 8 counts.
    opps = spark.createDataFrame([("ETH", "UniswapV3", 7, "ETHUSDT"), ("BSC", "UniswapV3", 7, "ETHUSDT")],
                                 "chain string, source_dex string, block_number long, pair string")
    swaps = [("small", 8, "univ3", 1.0), ("large", 8, "univ3", 2.0), ("early", 7, "univ3", 9.0), ("other dex", 8, "univ2", 9.0)]
    rivals = spark.createDataFrame(swaps, "tx_hash string, block_number long, dex_key string, amountUSD double").selectExpr(
        "*", "'ETH' as chain", "'ETHUSDT' as pair", "'p' as pool_id", "1d as bribe_usd", "1d as cost_usd", "1d as dex_price",
        "1d as break_even_price", "'' as strategy")
    got = {r["chain"]: r["rival_hash"] for r in trading.with_next_block_rival(opps, rivals).collect()}
    assert got == {"ETH": "large", "BSC": None}


def test_dex_names_meet(spark):
    names = ["uniswap_v3_ETH", "UniswapV3", "uniswap_V3_500", "pancakeswap_v2_BSC", "PancakeV2", "sushiswap_ETH", "SushiSwap"]
    df = spark.createDataFrame([(k, n) for k, n in enumerate(names)], "k int, name string")
    keys = [r[0] for r in df.orderBy("k").select(trading.dex_key(F.col("name"))).collect()]
    assert keys == ["univ3"] * 3 + ["pancakev2"] * 2 + ["sushi"] * 2


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_block_value_matches_brute_force(spark, root):
    got = {r["block_number"]: r for r in blocks.block_economics(
        spark.read.parquet(f"{root}/txs.parquet"), spark.read.parquet(f"{root}/mempool_log.parquet"),
        spark.createDataFrame([], "block_number long, eth_price_usd double")).collect()}
    con = duck(root)
    want = con.sql("""
        with t as (select distinct on (block_number, tx_hash) * from txs)
        select block_number,
               coalesce(sum(case when lower(sender) != lower(miner) then (gas_price - base_fee) * gas_used + bribe end), 0),
               coalesce(sum(case when lower(sender) = lower(miner) then value end), 0),
               count(*) filter (where lower(sender) != lower(miner)
                                and tx_hash not in (select hash from mempool_log where received_at > timestamp '1970-01-02'))
        from t group by 1""").fetchall()
    assert len(got) == len(want)
    for b, value, reward, private in want:
        assert _close(got[b]["value_eth"], value) and _close(got[b]["validator_reward_eth"], reward)
        assert got[b]["private_txs"] == private


def test_refresh_is_restartable(spark, tmp_path):
    root = data_root("sf0.01")
    full = trading.TradingInputs(spark, root)
    # The busiest hour for deals, so that every mart has rows to compare.
    hour = full.deals().groupBy(F.date_trunc("hour", "timestamp").alias("h")).count().orderBy(
        F.col("count").desc(), "h").first()["h"]
    end = hour + timedelta(hours=1)
    target = str(tmp_path / "marts")
    first = {r["model"]: r["rows"] for r in refresh.refresh_trading_hour(spark, root, target, hour).collect()}
    again = {r["model"]: r["rows"] for r in refresh.refresh_trading_hour(spark, root, target, hour).collect()}
    assert set(first) == set(refresh.MODELS) and again == first and first["deals"] > 0

    # The hour's rows, built from the whole tables, equal what the windowed rebuild stored.
    def in_hour(df):
        return df.where((F.col("timestamp") >= hour) & (F.col("timestamp") < end))

    def stored(name):
        return spark.read.parquet(f"{target}/{name}").drop("hour")

    assert first["rival_swaps"] == in_hour(trading.rival_swaps(full.others(), full.opps())).count()
    deals = stored("deals")
    assert sorted(spark_rows(deals)) == sorted(spark_rows(in_hour(full.deals()).select(deals.columns)))
    outcomes = in_hour(full.outcomes()).select("x", "hash", "host", "outcome", "representative")
    assert sorted(spark_rows(stored("opportunity_outcomes").select(outcomes.columns))) == sorted(spark_rows(outcomes))


def test_refresh_takes_late_fees(spark, tmp_path, monkeypatch):
    """A fee made up for the test is booked two hours after its transaction, when that hour has been built."""
    monkeypatch.setattr(refresh, "MODELS", ("deals",))
    tables, target = data_root("sf0.01"), str(tmp_path / "marts")
    roots = [tmp_path / "before", tmp_path / "after"]
    for root in roots:
        root.mkdir()
        for name in os.listdir(tables):
            if name != "otc.parquet":
                (root / name).symlink_to(os.path.join(tables, name))
    sent = spark.read.parquet(f"{tables}/arb_ops.parquet").where("hash like '0x%'").orderBy("timestamp", "hash").first()
    otc = spark.read.parquet(f"{tables}/otc.parquet").where(F.col("user_comment") != sent["hash"])
    fee = otc.limit(1).withColumns({
        "ts": F.lit(sent["timestamp"] + timedelta(hours=2)), "user_comment": F.lit(sent["hash"]),
        "user_deal_id": F.lit("late_mb"), "price": F.lit("2.5"), "size": F.lit(4.0),
    })
    otc.write.parquet(str(roots[0] / "otc.parquet"))
    otc.union(fee).write.parquet(str(roots[1] / "otc.parquet"))
    bribes = []
    for k, root in enumerate(roots):
        refresh.run_hourly_trading_refresh(spark, str(root), target, sent["timestamp"] + timedelta(hours=2 * k))
        rows = spark.read.parquet(f"{target}/deals").where(F.col("tx_hash") == sent["hash"]).collect()
        bribes += [r["bribe"] for r in rows]
    assert bribes == [0.0, 10.0]
