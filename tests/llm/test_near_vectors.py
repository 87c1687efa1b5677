"""Linked vectors agree with comparing all pairs of a label."""

import os

import numpy as np
import pytest

from deskflow.llm import near_vectors
from deskflow.llm.near_vectors import link_vectors
from tests.conftest import data_root
from tests.llm.samples import components


def expected(rows, cosine=0.98):
    usable = {}
    for i, v, label in rows:
        fine = label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
        if fine and i is not None:
            v = np.array(v, np.float64)
            usable.setdefault((label, len(v)), []).append((i, v / np.linalg.norm(v)))
    links = []
    for group in usable.values():
        ids, unit = [i for i, _ in group], np.stack([v for _, v in group])
        a, b = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
        links += [(ids[x], ids[y]) for x, y in zip(a, b, strict=True)]
    found = components([i for i, _, _ in rows if i is not None], links)
    n = dict.fromkeys(found, 0)
    for a, b in links:
        n[a] += 1
        n[b] += 1
    return {i: (n[i], found[i], found[i] == i) for i in found}


def result(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect() if r.vec_id is not None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, folder):
    vectors = spark.read.parquet(os.path.join(data_root(folder), "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    got = link_vectors(vectors)
    assert got.count() == len(rows)
    assert result(got) == expected(rows)


def test_odd_vectors(spark):
    """Nulls, zeros, infinities, copies, two lengths, and a family around each of some directions."""
    rng = np.random.default_rng(5)
    family = lambda spread: [(c + spread * rng.standard_normal(16)).tolist() for c in rng.standard_normal((12, 16)) for _ in range(25)]
    vectors = [*family(0.02), *family(0.1), *[[1.0] * 16] * 40, [2.0] * 16, [1.0] * 5, [0.0] * 16, [float("nan")] * 16, [float("inf"), 1.0], [None, 1.0], [], None]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)] + [(None, [1.0] * 16, 0), (9000, [1.0] * 16, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'x' as rep", "1 as copies", "2 as cell")
    got = link_vectors(df)
    assert got.count() == len(rows)
    got, right = result(got), expected(rows)
    links = sum(n for n, _, _ in right.values())
    assert all(got[i][0] <= right[i][0] for i in right)
    assert sum(n for n, _, _ in got.values()) >= 0.995 * links
    assert sum(got[i][1:] == right[i][1:] for i in right) >= 0.98 * len(right)


@pytest.mark.parametrize("crowd", [near_vectors.CROWD, 100])
def test_groups_of_a_large_label_are_bounded(spark, monkeypatch, crowd):
    """One label whose vectors mostly share a cell, with small pieces; then with more lines for its cells."""
    piece, compared = 64, near_vectors._comparison

    def bounded(*args):
        compare = compared(*args)

        def checked(group):
            assert group.num_rows <= 8 * piece
            return compare(group)

        return checked

    monkeypatch.setattr(near_vectors, "PIECE", piece)
    monkeypatch.setattr(near_vectors, "CROWD", crowd, raising=False)
    monkeypatch.setattr(near_vectors, "_comparison", bounded)
    rng = np.random.default_rng(3)
    rows = [(k, (1 + 0.2 * rng.standard_normal(16)).tolist(), 0) for k in range(1500)]
    got, right = result(link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))), expected(rows)
    assert all(got[i][0] <= right[i][0] for i in right)
    assert sum(n for n, _, _ in got.values()) >= 0.995 * sum(n for n, _, _ in right.values()) > 0


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
