"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_labels(labels: DataFrame, label: str, learnable: Column | None = None) -> DataFrame:
    """``doc_id, y`` of the labels that can be learned from."""
    usable = labels.select("doc_id", F.col(label).cast("int").alias("y")).where("doc_id IS NOT NULL AND y IN (0, 1)")
    return usable if learnable is None else usable.where(learnable)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    per_class: int,
    learnable: Column | None = None,
) -> pd.DataFrame:
    """Up to ``per_class`` whole documents of each class, as ``doc_id, text, lang, y, weight``.

    The sample is the same whenever the tables are: ids are taken in the order of
    a hash.  ``learnable`` is a condition on ``doc_id`` that keeps held-out rows
    away.  ``weight`` makes the classes count as they do in all usable labels.
    Rows with a NULL id, label or text are not used.
    """
    usable = usable_labels(labels, label, learnable)
    counts = {r["y"]: r["count"] for r in usable.groupBy("y").count().collect()}
    order = F.xxhash64("doc_id")
    picked = None
    for y in counts:
        part = usable.where(F.col("y") == y).orderBy(order, "doc_id").limit(per_class)
        picked = part if picked is None else picked.unionAll(part)
    if picked is None:
        return pd.DataFrame({"doc_id": [], "text": [], "lang": [], "y": [], "weight": []})
    picked = picked.groupBy("doc_id").agg(F.max("y").alias("y"))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string").alias("lang")
    rows = (
        docs.select("doc_id", "text", lang)
        .where("text IS NOT NULL")
        .join(F.broadcast(picked), "doc_id")  # at most 2 * per_class ids
        .toPandas()
        .sort_values(["doc_id", "text"], ignore_index=True)
    )
    found = rows["y"].value_counts()
    total = sum(counts.values())
    share = {y: counts[y] / total * len(rows) / found[y] for y in found.index}
    return rows.assign(weight=rows["y"].map(share))
