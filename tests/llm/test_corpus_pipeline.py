"""The corpus pipeline's stages, on their own and one after another. All texts are made up."""

import os

import pytest

import corpus_pipeline
from barworks.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def odd_docs(spark):
    text = " ".join(f"river{i} boat{i}" for i in range(40))
    rows = [(1, text, "en", "a", 1), (2, text, "en", "a", 1), (2, text, "en", "a", 1), (3, None, None, None, None),
            (None, text + " x@y.example 10.1.2.3", None, "b", 5), (None, None, None, None, None), (4, "", "de", "a", 0)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_accept_odd_and_empty_tables(spark, tables, odd_docs, name, stage):
    out = stage(spark, odd_docs, tables)
    assert out.count() > 0
    assert stage(spark, odd_docs.limit(0), tables).count() == 0
    if name != corpus_pipeline.STAGES[-1][0]:
        assert out.columns == odd_docs.columns


def test_one_document_of_each_group_stays(spark, tables, odd_docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd_docs, tables).collect()
    assert sorted(str(r.doc_id) for r in kept if r.text and "@" not in r.text) == ["1"]
    assert [r.doc_id for r in kept if not r.text] == [3]


def test_rows_that_differ_only_in_where_a_null_is(spark, tables):
    rows = [(None, "some words", None, "a", None), (None, None, "some words", "a", None), (None, "x y", None, "en", 1), (None, "x y", "en", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert docs.select(corpus_pipeline._row_key(docs)).distinct().count() == 4
    assert sorted(map(str, corpus_pipeline.drop_near_duplicates(spark, docs, tables).select("text").collect())) == [
        "Row(text='some words')", "Row(text='x y')", "Row(text=None)"]


def test_no_documents_at_all(spark, odd_docs, scratch):
    for name, table in (("documents", odd_docs), ("labels", spark.createDataFrame([], "doc_id long, quality int, toxic int"))):
        table.limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert queries.toxic_documents(spark, scratch).collect() == []
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_mix_takes_no_document_more_than_twice(spark, tables, odd_docs):
    mixed = corpus_pipeline.mix(spark, odd_docs.where("doc_id is not null"), tables).groupBy("doc_id").count()
    assert all(r["count"] <= (4 if r.doc_id == 2 else 2) for r in mixed.collect())


def test_all_stages(spark, tables):
    out = corpus_pipeline.run(spark, tables)
    assert out.count() > 100 and {"doc_id", "ids"} <= set(out.columns) and "text" not in out.columns
