"""All stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_links long, length int"


def run(spark, folder, rows):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder)).toPandas()


def story(i: int) -> str:
    return " ".join(f"word{i * 31 + k * k} the tale" for k in range(40))


def test_one_document_of_each_group_reaches_the_sequences(spark, tmp_path):
    same, near = story(1), story(2)
    rows = [(1, same, "en", "a"), (2, same.upper(), "en", "b"), (3, near, "en", "a"), (4, near + " end", "en", None), (5, story(5), None, "b"),
            (6, None, "en", "a"), (7, "12 %", "en", "a"), (8, "", None, None), (9, story(9), "en", "a"), (9, story(9), "en", "a"), (None, story(10), None, None)]
    got = run(spark, tmp_path, [(*r, None, 1) for r in rows])
    assert set(got["doc_id"]) == {2, 3, 5, 9}


def test_documents_without_usable_labels_stay(spark, tmp_path):
    got = run(spark, tmp_path, [(i, story(i), None, "a", 0, 0) for i in range(20)])
    assert set(got["doc_id"]) == set(range(20))


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    assert len(run(spark, tmp_path, [])) == 0


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns(spark, tmp_path, name):
    docs = spark.createDataFrame([(1, story(1), "en", "a", 0, 0)], COLUMNS)
    stage = dict(corpus_pipeline.STAGES)[name]
    got = stage(spark, docs, str(tmp_path))
    assert got.columns == docs.columns and got.count() == 1
