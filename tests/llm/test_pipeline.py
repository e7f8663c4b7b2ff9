"""All stages of the corpus pipeline, on small made-up documents."""

import os

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, row_key long, marked int, bitmap string, document int, `a.b` string, chars int, "
          "replaced int, text_replaced int, id int, row string, kept boolean")


@pytest.fixture(scope="module")
def tables(spark, small, tmp_path_factory):
    """The small tables, with documents that have other columns, repeated and missing ids, and null and empty texts."""
    folder = tmp_path_factory.mktemp("tables")
    for name in os.listdir(small):
        if name != "documents.parquet":
            os.symlink(os.path.join(small, name), folder / name)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    docs += [docs[0], docs[1], (None, docs[2][1]), (None, docs[3][1]), (None, None), (-1, ""), (-1, None), (docs[4][0], docs[5][1])]
    rows = [(i, t, "en", 1, 2, "b", 3, "c", 4, 5, 6, 7, "r", False) for i, t in docs]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def test_stages_keep_columns_and_one_row_of_each_group(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, texts = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, tables), spark, name)
        assert docs.columns == columns
        texts.append(["".join((r.text or "").split()) for r in docs.select("text").collect()])
    accepted, exact, near, replaced = texts
    assert sorted(set(accepted)) == sorted(exact)
    assert set(near) < set(exact) and len(near) == len(replaced)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert pieces.count() >= len(replaced)


def test_run_and_empty_documents(spark, tables, tmp_path):
    assert corpus_pipeline.run(spark, tables).count() > 0
    for name in os.listdir(tables):
        if name != "documents.parquet":
            os.symlink(os.path.join(tables, name), tmp_path / name)
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
