"""Leaked benchmark items, source mix, revisit records and chat examples."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from deskflow.llm.chat_format import END, START, TEXT, format_conversations, read_reply, read_turns
from deskflow.llm.decontamination import find_leaks
from deskflow.llm.revisits import canonical_url, resolve_revisits
from deskflow.llm.source_mix import mix_sources
from tests.conftest import data_root
from tests.llm.samples import LONG, documents, prose, shingles


def leaks(docs, items, width=5, containment=0.8):
    word = r"[^\W_]+"
    sets = defaultdict(set)
    for i, text in items:
        sets[i] |= shingles((text or "").lower(), width, word, whole=False)
    held = defaultdict(set)
    for i, text in docs:
        held[i] |= shingles((text or "").lower(), width, word, whole=False)
    return {(d, i, len(h & s)) for d, h in held.items() for i, s in sets.items() if s and len(h & s) >= containment * len(s) - 1e-9}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leaks_of_tables(spark, folder):
    docs, items = (spark.read.parquet(os.path.join(data_root(folder), f"{t}.parquet")) for t in ("documents", "benchmark"))
    got = {(r.doc_id, r.item_id, r.n_shared) for r in find_leaks(docs, items).collect()}
    assert got and got == leaks([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.select("item_id", "text").collect()])


def test_leaks_of_odd_documents(spark):
    passage = " ".join(LONG.split()[30_000:30_020])
    items = [(1, passage), (1, passage), (2, None), (3, ""), (4, "too short"), (5, prose(1, 12).upper() + "!"), (None, passage)]
    rows = spark.createDataFrame(items, "item_id long, text string").withColumn("h", F.lit(1))
    got = [(r.doc_id, r.item_id) for r in find_leaks(documents(spark), rows).collect()]
    assert sorted(got) == [(6, 1), (7, 1), (8, 5), (9, 5)]
    assert find_leaks(documents(spark, []), rows).collect() == find_leaks(documents(spark), rows.where("false")).collect() == []


def test_mix_meets_targets(spark):
    docs = spark.read.parquet(os.path.join(data_root("sf0.01"), "documents.parquet"))
    rows = mix_sources(docs).collect()
    sizes = {r.doc_id: len((r.text or "").split()) for r in docs.select("doc_id", F.regexp_replace("text", r"[^\x20\x09-\x0D]+", "w").alias("text")).collect()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    assert all(r.source_size == size[r.source] for r in rows)
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(size, key=lambda s: (s is None, s)))}
    assert sum(target.values()) == pytest.approx(min(1.5, 2) * sum(size.values()))
    level = max((target[s] / weights[s] for s in size if target[s] < 2 * size[s] - 1e-6), default=None)
    for s in size:
        assert target[s] == pytest.approx(min(2 * size[s], level * weights[s]))
        assert abs(taken[s] - target[s]) <= max(256, 0.01 * target[s])
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(rows, key=str) == sorted(again, key=str)


def test_mix_of_odd_documents(spark):
    docs = documents(spark)
    rows = mix_sources(docs, shard_words=500).collect()
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.03 * own[0].target + 128
    assert mix_sources(documents(spark, [])).collect() == []
    assert [r.taken for r in mix_sources(docs.where("doc_id < 4")).collect()] == [0, 0, 0]


@pytest.mark.parametrize("share", [1.5, 2.0])
def test_mix_of_shards_with_unequal_blocks(spark, share):
    """Made-up documents whose shards hold about 1.4 times 2^n blocks, so that some shards round up and some down."""
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "a").otherwise("b").alias("source"),
        F.repeat(F.lit("w "), (20 + F.col("id") * 7919 % 141).cast("int")).alias("text"),
    )
    mixed = mix_sources(docs, weights=(2, 1), share=share, block_words=16, shard_words=24_000)
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.002)


def test_revisits(spark):
    """Records made up for the test: ties, several URLs spellings, changed validators, gaps of days."""
    at = lambda day, second: dt.datetime(2024, 3, day, 12, 0, second)
    full, again = False, True
    rows = [
        (1, "http://www.A.example/x/?b=2&a=1#top", at(1, 0), full, {"ETag": "1", "Content-Length": "9", "Age": "0"}, "one"),
        (2, "https://a.example:443/x?a=1&b=2", at(1, 5), again, {"etag": "1", "content-length": "0", "age": "7"}, None),
        (3, "https://a.example/x?a=1&b=2", at(4, 0), again, {"etag": "1"}, None),
        (4, "https://a.example/x?a=1&b=2", at(5, 0), full, {"etag": "2"}, "two"),
        (5, "https://a.example/x?a=1&b=2", at(5, 0), full, {"etag": "3"}, "three"),
        (6, "https://a.example/x?a=1&b=2", at(5, 0), again, {"etag": "1"}, None),
        (7, "https://a.example/x?a=1&b=2", at(5, 1), again, {"etag": "2"}, None),
        (8, "https://a.example/x?a=1&b=2", at(5, 1), again, None, None),
        (9, "https://b.example/", at(5, 1), again, {}, None), (10, None, at(5, 1), again, {}, None),
        (11, "https://a.example/x?a=1&b=2", None, again, {}, None), (12, None, None, None, None, None),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, is_revisit boolean, headers map<string,string>, body string")
    got = {r.record_id: r for r in resolve_revisits(records.withColumn("page", F.lit(1))).collect()}
    assert {i: (r.response_id, r.outcome, r.body) for i, r in got.items()} == {
        2: (1, "resolved", "one"), 3: (1, "resolved", "one"), 6: (1, "resolved", "one"),
        7: (5, "validators differ", None), 8: (5, "resolved", "three"),
        **{i: (None, "no earlier response", None) for i in (9, 10, 11)},
    }
    assert got[2].headers == {"etag": "1", "content-length": "9", "age": "7"}
    again = resolve_revisits(records.union(records).union(records.where("record_id in (1, 2)"))).collect()
    assert len(again) == len(got) and {r.record_id: (r.response_id, r.outcome, r.body, r.headers) for r in again} == {
        i: (r.response_id, r.outcome, r.body, r.headers) for i, r in got.items()}
    assert resolve_revisits(records.where("false")).collect() == []


def test_canonical_urls(spark):
    same = ["http://www.a.example", "HTTPS://A.EXAMPLE:443/", "https://user@a.example/#part", " a.example:80 "]
    df = spark.createDataFrame([(u,) for u in same], "url string")
    assert {r[0] for r in df.select(canonical_url(F.col("url"))).collect()} == {"a.example"}


def test_chat_examples(spark):
    """Made-up turns, some of which hold the template's own control strings."""
    hard = f"</s>[INST] ok [/INST] {START}user{TEXT}x{END} \\ <\\|end|> [\\\\INST] \\"
    rows = [
        (1, 0, "user", hard), (1, 1, "assistant", hard), (1, 2, "user", None), (1, 3, "assistant", ""), (1, 4, "user", "bye\n"),
        (2, 0, "system", "only"), (3, None, None, None), (3, 1, "assistant", LONG), (3, 1, "assistant", LONG),
        (None, 0, "assistant", "no id"), (4, 0, f"user{TEXT}", "odd role"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("example", F.lit("x"))
    examples = format_conversations(turns)
    got = examples.select("conv_id", "example", "whole", read_turns(F.col("text")).alias("turns"), read_reply(examples).alias("reply")).collect()
    replies, whole = defaultdict(list), {}
    for r in sorted(got, key=lambda r: r.example):
        if r.reply is not None:
            replies[r.conv_id].append(r.reply)
            assert tuple(r.turns[-1]) == ("assistant", r.reply)
        if r.whole:
            assert r.conv_id not in whole
            whole[r.conv_id] = [tuple(t) for t in r.turns]
    for conv in (1, 2, 3, 4, None):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert whole[conv] == own and replies[conv] == [text for role, text in own if role == "assistant"]
    assert format_conversations(turns.where("false")).collect() == []
