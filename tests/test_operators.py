"""Shared operators over small frames built here, against brute-force answers."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from deskflow.operators.aggregates import funnel
from deskflow.operators.joins import nearest_asof, nearest_within


def test_funnel_keeps_rows_that_passed_every_earlier_stage(spark):
    rows = [("a", 1, True, True, 10.0), ("a", 2, True, False, 20.0), ("a", 3, False, True, 30.0),
            ("a", 3, True, True, 5.0), ("b", 4, None, True, 1.0)]
    df = spark.createDataFrame(rows, "k string, id int, s1 boolean, s2 boolean, w double")
    stages = [("all", F.lit(True)), ("one", F.col("s1")), ("two", F.col("s2"))]
    got = {(r["k"], r["stage"]): (r["count"], r["volume"], r["pct_of_first"])
           for r in funnel(df, ["k"], stages, "w").collect()}
    assert got[("a", 1)] == (4, 65.0, 100.0)
    assert got[("a", 2)] == (3, 35.0, 75.0)
    assert got[("a", 3)] == (2, 15.0, 50.0)
    assert got[("b", 2)] == (0, 0.0, 0.0) and got[("b", 3)] == (0, 0.0, 0.0)
    distinct = {(r["k"], r["stage"]): r["count"] for r in funnel(df, ["k"], stages, "w", distinct="id").collect()}
    assert distinct[("a", 1)] == 3 and distinct[("a", 3)] == 2


def test_nearest_asof_matches_brute_force_with_repeated_times(spark):
    rnd = random.Random(7)
    t0 = datetime(2024, 3, 1, 10, 0, 0)
    # Made-up swaps and prices: many swaps share a second, some groups have no price.
    left = [(i, ("h1", "h2", "h3")[i % 3], t0 + timedelta(seconds=rnd.randrange(0, 120))) for i in range(400)]
    right = [(g, t0 + timedelta(seconds=s), float(s)) for g in ("h1", "h2") for s in sorted(rnd.sample(range(0, 120), 9))]
    ldf = spark.createDataFrame(left, "id int, g string, ts timestamp")
    rdf = spark.createDataFrame(right, "g string, pts timestamp, price double")
    got = {r["id"]: (r["price"], r["pts"]) for r in nearest_asof(ldf, rdf, ["g"], "ts", "pts", ["price"]).collect()}
    assert len(got) == len(left)
    listed = nearest_asof(ldf, rdf, ["g"], "ts", "pts", ["price"], times=ldf.select("g", "ts").union(ldf.selectExpr("g", "ts + interval 1 hour")))
    assert {r["id"]: (r["price"], r["pts"]) for r in listed.collect()} == got
    for i, g, ts in left:
        cands = [(abs((p - ts).total_seconds()), p, v) for gg, p, v in right if gg == g]
        if not cands:
            assert got[i] == (None, None)
            continue
        best = min(cands, key=lambda c: (c[0], c[1]))
        assert got[i] == (best[2], best[1])


def test_nearest_within_joins_by_a_shuffle(spark, capsys):
    t0 = datetime(2024, 3, 1, 10, 0, 0)
    # Made-up times in microseconds after t0; the second group has no near time.
    at = lambda us: t0 + timedelta(microseconds=us)
    left = spark.createDataFrame([("a", at(100)), ("a", at(5000)), ("b", at(0))], "g string, ts timestamp")
    right = spark.createDataFrame([("a", at(90)), ("a", at(110)), ("a", at(400)), ("b", at(2000))], "g string, rts timestamp")
    near = nearest_within(left, right, ["g"], "ts", "rts", 1000, ["g", "ts"]).select("g", "ts", "rts")
    assert sorted(map(tuple, near.collect())) == [("a", at(100), at(90)), ("a", at(100), at(110))]
    near.explain()  # the plan as it ran
    assert "Broadcast" not in capsys.readouterr().out
