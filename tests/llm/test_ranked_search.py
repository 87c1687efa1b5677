"""Ranks agree with scoring every document for every query."""

import math
import os
import re
from collections import Counter

import pytest

from deskflow.llm import ranked_search
from deskflow.llm.ranked_search import search
from tests.conftest import data_root
from tests.llm.samples import LOWER, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def expected(docs, items, k):
    held = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    held = [(i, terms, terms.total()) for i, terms in held if terms]
    n, length = len(held), sum(size for *_, size in held)
    frequency = Counter(t for _, terms, _ in held for t in terms)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in frequency.items()}
    out = []
    for item, text in set(items):
        asked = Counter(TERM.findall((text or "").translate(LOWER)))
        scores = []
        for i, terms, size in held:
            m = 75 + 25 * size * n // length
            score = sum(q * weight[t] * (1_000_000_000 * terms[t] // (1000 * terms[t] + 12 * m)) for t, q in asked.items() if t in terms)
            if score > 0:
                scores.append((-score, i is not None, i or 0))
        out += [(item, rank, i if some else None, -score) for rank, (score, some, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def result(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, folder):
    docs, items = (spark.read.parquet(os.path.join(data_root(folder), f"{t}.parquet")) for t in ("documents", "benchmark"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert result(search(docs, items)) == expected(rows, [tuple(r) for r in items.select("item_id", "text").collect()], 20)


@pytest.mark.parametrize("cells", [2_000_000, 40])
def test_odd_rows_and_shards(spark, monkeypatch, cells):
    """Nulls, ties, repeated rows and queries, very long texts; also with shards of few documents and many bundles."""
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    if cells < 100:
        monkeypatch.setattr(ranked_search, "BUNDLE", 200)
    docs = documents(spark)
    items = [(1, prose(1, 12)), (1, prose(1, 12)), (1, "Notice!"), (2, None), (3, ""), (4, "ünï Ünï été"), (None, prose(2, 30)), (5, "the the fox"), (6, "zzz")]
    asked = spark.createDataFrame(items, "item_id int, text string").selectExpr("*", "'x' as doc_id", "1 as score")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert result(search(docs, asked, k=3)) == expected(rows, items, 3)
    assert search(docs.limit(0), asked).count() == 0
    assert search(docs, asked.limit(0)).count() == 0
