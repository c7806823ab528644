"""Stages of the corpus pipeline on small tables that are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts: list[tuple]):
    return spark.createDataFrame([(i, t, None, None, None) for i, t in texts], SCHEMA)


def words(start: int, count: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + count))


def test_near_duplicates_never_take_another_text_along(spark):
    """Id 2 has a copy of id 1 and a text of its own; id 5 repeats its whole row."""
    rows = [(1, words(0, 80)), (2, words(0, 80)), (2, words(500, 80)), (5, words(900, 80)), (5, words(900, 80)), (6, None), (7, ""), (None, "x")]
    kept = corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), "")
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    found = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([rows[0], rows[2], rows[3], rows[5], rows[7]], key=str)


def test_toxic_documents_go(spark, tmp_path):
    """Every third text holds a made-up word that marks it as toxic."""
    rows = [(i, f"{words(i % 7, 20)} {'vilescum' if i % 3 == 0 else 'friendly'} {words(i % 5, 9)}") for i in range(240)]
    labels = [(i, 1, int(i % 3 == 0)) for i in range(0, 240, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = table(spark, [*rows, (900, None), (901, "")])
    kept = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert kept == {i for i in range(240) if i % 3} | {900, 901}


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_repeated_passages])
def test_a_repeated_passage_stays_once(spark, stage):
    passage = words(0, 60)
    docs = table(spark, [(1, f"{passage}\nfirst of its kind, nothing else here"), (2, f"second text stands alone here\n{passage}"), (3, None)])
    found = {r["doc_id"]: r for r in stage(spark, docs, "").collect()}
    assert passage in found[1]["text"] and found[3]["text"] is None
    assert "w30" not in found[2]["text"] and "second text stands alone here" in found[2]["text"]
    assert found[2]["n_chars"] == len(found[2]["text"])


def test_all_stages_pack_what_is_left(spark, tmp_path):
    copy = words(0, 70)
    rows = [(1, copy), (2, copy), (3, words(200, 70)), (4, None)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    lengths = {r["doc_id"]: r["n"] for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert lengths[1] > 70 and lengths[3] > 70
    assert lengths.get(2, 1) == lengths.get(4, 1) == 1  # nothing but the closing token


def test_empty_corpus(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
