"""Groups of similar documents agree with comparing all pairs."""

import os

import pytest

from deskflow.llm.components import connected_components
from deskflow.llm.similar_documents import group_similar
from tests.conftest import data_root
from tests.llm.samples import SCHEMA, components, documents, overlaps, prose, shingles


def expected(rows, width, percent):
    sets = {i: set() for i, _ in rows}
    for i, text in rows:
        sets[i] |= shingles(text, width)
    links = [
        (a, b) for (a, b), both in overlaps(sets).items()
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both)
    ]
    found = components(sets, links)
    return {i: (len(s), found[i]) for i, s in sets.items()}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (1, 50)])
def test_odd_documents(spark, width, percent):
    docs = documents(spark)
    got = group_similar(docs, width, percent)
    assert got.count() == docs.count()
    rows = [(r.doc_id, r.text) for r in docs.where("doc_id is not null").collect()]
    assert {k: v for k, v in result(got).items() if k is not None} == expected(rows, width, percent)


@pytest.mark.parametrize("folder,width,percent", [("sf0.01", 3, 90), ("odd", 3, 90), ("sf0.01", 5, 80), ("odd", 2, 60)])
def test_tables(spark, folder, width, percent):
    docs = spark.read.parquet(os.path.join(data_root(folder), "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert result(group_similar(docs, width, percent)) == expected(rows, width, percent)


def test_chains_and_large_groups(spark):
    """A chain of documents that each differ a little from the next, beside many copies and near copies."""
    words = prose(4, 400).split()
    chain = [(k, " ".join(words[3 * k : 3 * k + 60])) for k in range(100)]
    copies = [(1000 + k, prose(9, 50)) for k in range(300)]
    near = [(2000 + k, prose(11, 50) + f" end{k}") for k in range(300)]
    rows = chain + copies + near
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)
    assert result(group_similar(docs, 3, 80)) == expected(rows, 3, 80)


def test_no_documents(spark):
    assert group_similar(documents(spark, [])).collect() == []


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 300), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(201)} | {300: 300, 500: 300}
