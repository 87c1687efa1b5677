"""The corpus pipeline stage by stage over odd documents, and as a whole."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root
from tests.llm.samples import LONG, documents


@pytest.fixture
def folder(spark, tmp_path):
    items = [(1, " ".join(LONG.split()[500:530])), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_on_odd_documents(spark, folder):
    docs = documents(spark).selectExpr("*", "length(text) as n_chars")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs, docs.where("false")):
            out = stage(spark, rows, folder)
            found = out.collect()
            if stage is not corpus_pipeline.STAGES[-1][1]:
                assert out.columns == docs.columns
        out = stage(spark, docs, folder)
        kept[name] = sorted(r.doc_id or 0 for r in out.collect())
    every = sorted(r.doc_id or 0 for r in docs.collect())
    assert kept["language ID"] == [i for i in every if i not in (1, 2, 3)]
    assert kept["line dedup"] == kept["source mix"] == every
    assert kept["near duplicates"] == [i for i in every if i not in (5, 7, 9, 11)]
    assert kept["benchmark decontamination"] == [i for i in every if i not in (6, 7)]


def test_texts_in_no_learned_language_go(spark, folder):
    """A text in another script and coded data, both made up, between the documents of the tables."""
    docs = spark.read.parquet(f"{data_root('sf0.01')}/documents.parquet").drop("n_chars").withColumn("lang", F.when(F.col("doc_id") % 7 > 0, F.col("lang")))
    added = [(-1, "Η γρήγορη αλεπού πηδά πάνω από τον σκύλο", None, "web"), (-2, "aGVsbG8gd29ybGQgdGhpcyBpcyBjb2RlZA==" * 3, None, "web")]
    out = corpus_pipeline.keep_languages(spark, docs.union(spark.createDataFrame(added, docs.schema)), folder)
    lettered = docs.where("regexp_like(text, '\\\\p{L}')").count()
    assert out.where("doc_id < 0").count() == 0 and out.count() == lettered > 900


def test_whole_pipeline(spark):
    out = corpus_pipeline.run(spark, data_root("sf0.01"))
    assert 0 < out.count() < 1000 and {"doc_id", "taken"} <= set(out.columns)
