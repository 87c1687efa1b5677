"""Codes, errors and codebooks agree with a plain version that compares a part with every entry."""

import hashlib
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from deskflow.llm.vector_codes import encode_vectors, nearest_entries
from tests.conftest import data_root


def nearest(point, entries):
    return min((sum((x - y) ** 2 for x, y in zip(point, e, strict=True)), k) for k, e in enumerate(entries))


def expected(rows):
    """Only for vectors of one length, a multiple of 16."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(kept[0][1]) // 16
    parts = [[v[p * width : (p + 1) * width] for _, v, _ in kept] for p in range(16)]
    books = [points[:64] for points in parts]
    for _ in range(2):
        for p, points in enumerate(parts):
            own = defaultdict(list)
            for x in points:
                own[nearest(x, books[p])[1]].append(x)
            books[p] = [[sum(c) // len(c) for c in zip(*own[k], strict=True)] if own[k] else e for k, e in enumerate(books[p])]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found, labels = [], defaultdict(int)
    for n, (i, _, label) in enumerate(kept):
        near = [nearest(parts[p][n], books[p]) for p in range(16)]
        error = sum(d for d, _ in near)
        labels[label] += error
        found.append((i, "".join(f"{k:02x}" for _, k in near), error, label))
    return sorted(((i, code, error, labels[label], digest) for i, code, error, label in found), key=str)


def result(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, folder):
    vectors = spark.read.parquet(os.path.join(data_root(folder), "embeddings.parquet"))
    assert result(encode_vectors(vectors)) == expected([(r.vec_id, r.embedding, r.label) for r in vectors.collect()])


def test_odd_vectors(spark):
    """Nulls, infinities, ties, copies, large components, fewer vectors than entries, and other lengths."""
    grid = np.random.default_rng(1).integers(-2, 3, (40, 32)) / 256
    vectors = [*grid.tolist(), *grid[:9].tolist(), [0.0] * 32, [70_000.5] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, None]
    rows = [(None if k == 5 else k, v, None if k % 3 else k % 2) for k, v in enumerate(vectors)] + [(7, vectors[7], 1)]
    make = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'x' as code", "2 as length")
    assert result(encode_vectors(make(rows))) == expected(rows)
    other = [(100, [1.0, 2.0], 0), (101, [], 0), (102, [1e300] * 20, 0), (103, [-1e300] * 20, 0)]
    got = {r.vec_id: r for r in encode_vectors(make([r for r in rows if r[0] not in (None, 7)] + other)).collect()}
    assert got[100].error == got[101].error == got[102].error == got[103].error == 0 and got[102].code != got[103].code
    assert encode_vectors(make([])).count() == 0


def test_search_finds_the_nearest():
    rng = np.random.default_rng(2)
    for spread in (3, 50, 5000):
        entries, points = rng.integers(-spread, spread, (64, 4)), rng.integers(-spread, spread, (3000, 4))
        gaps = ((points[:, None] - entries) ** 2).sum(axis=2)
        found, distance = nearest_entries(points, entries)
        assert (found == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()
