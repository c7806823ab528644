"""Clean a text corpus for training and pack it into sequences.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, source_dir)`` and returns
the documents it keeps; the last returns the pieces of packed sequences.  ``run``
stores each step's result before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import line_dedup, queries, simhash, substring_dedup, toxicity
from dimflow.session import ensure_checkpoint_dir


def _measured(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of changed texts."""
    return result.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    ensure_checkpoint_dir(spark)
    labels = queries.read_table(spark, source_dir, "labels")
    model = toxicity.train_toxicity(docs, labels)
    scored = toxicity.with_evidence(docs, model).checkpoint()
    toxicity.set_thresholds(model, scored, labels)
    return scored.where(toxicity.score_of(model) < toxicity.THRESHOLD).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without lines that (nearly) equal an earlier line."""
    return _measured(line_dedup.without_repeated_lines(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    A document is known by its id and a hash of its text, so a copy never takes another text of
    the same id with it.  Of rows that repeat both, one stays.  Rows with a NULL id all stay.
    """
    ensure_checkpoint_dir(spark)
    keyed = docs.withColumn("_version", F.xxhash64("text"))
    key = ["doc_id", "_version"]
    prints = simhash.with_fingerprint(keyed.select(*key, "text"), shingle=3).select(*key, "fingerprint").checkpoint()
    groups = simhash.near_duplicates(prints, radius=2).where("doc_id IS NOT NULL")
    own = groups.where("doc_id = component_id")  # the texts of one id, however large its group is
    first = own.groupBy("doc_id").agg(F.min("_version").alias("first"))
    later = own.join(first, "doc_id").where("_version <> first")
    copies = groups.where("doc_id <> component_id").select(*key).unionAll(later.select(*key)).distinct()
    kept = keyed.join(copies, key, "left_anti")
    repeated = prints.where("doc_id IS NOT NULL").groupBy(*key).count().where("count > 1").select(*key).checkpoint()
    if not repeated.isEmpty():
        once = kept.join(repeated, key, "left_semi").dropDuplicates(key)
        kept = kept.join(repeated, key, "left_anti").unionByName(once)
    return kept.select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without passages of 20 words or more that occur earlier."""
    return _measured(substring_dedup.without_repeats(docs), docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of fixed length."""
    return queries.packed_sequences(spark, source_dir, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is a Parquet table in the checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = queries.read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
