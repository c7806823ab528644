"""Exact top-k search by inner product with vector-approximation files.

Each block of vectors is first scanned as small quantised cells, which bound every
inner product from above.  Exact vectors are then read in the order of their bounds,
until the best bound left can't reach the k-th score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 256
STEP = 32  # exact vectors read at a time


class ApproximationFile:
    """Integer vectors with one byte for each component's cell."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        low, high = vectors.min(0), vectors.max(0)
        self.width = np.maximum(-(-(high - low + 1) // CELLS), 1)
        self.low = low
        self.cells = ((vectors - low) // self.width).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query, an upper bound of its inner product with every vector."""
        bottom = (self.low + self.cells * self.width).astype(float)
        span = (self.width - 1).astype(float)
        return queries.astype(float) @ bottom.T + (np.maximum(queries, 0) @ span)[:, None]

    def best(self, query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, own: int, k: int) -> Iterator[tuple[int, int]]:
        """Ids and scores of the ``k`` best vectors but ``own``; ties go to the smaller id."""
        size = STEP
        slack = 1 + np.abs(bounds).max() * 1e-12  # for rounding in the bounds
        while True:
            near = np.argpartition(-bounds, size)[:size] if size < len(bounds) else np.arange(len(bounds))
            score = self.vectors[near] @ query
            other = ids[near] != own
            near, score = near[other], score[other]
            order = np.lexsort((ids[near], -score))[:k]
            left = np.partition(-bounds, size)[size] if size < len(bounds) else np.inf
            if size >= len(bounds) or len(order) == k and score[order[-1]] > -left + slack:
                return zip(ids[near[order]].tolist(), score[order].tolist(), strict=True)
            size *= 4


def top_k(vectors: DataFrame, query: Column, k: int, block: int = 50_000, queries_at_once: int = 1000) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best other vectors for each query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of longs; ``query`` is the condition
    on its rows that picks queries.  Blocks of queries meet blocks of vectors, so a
    task holds a bounded part of both, and each sends on ``k`` rows a query.  Shorter
    vectors count as filled up with zeros.  Rows with a NULL in either column take no part.
    """
    usable = vectors.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL")
    total, asked, longest = usable.agg(F.count("*"), F.count_if(query), F.max(F.size("vector"))).first()
    parts, groups = total // block + 1, (asked or 0) // queries_at_once + 1

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other)
        return rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).cast("int").alias(own), every)

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        filled = np.zeros((len(rows), longest or 0), np.int64)
        for row, values in zip(filled, rows["vector"], strict=True):
            row[: len(values)] = values
        return filled

    def search(asking: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(stored):
            file, ids = ApproximationFile(matrix(stored)), stored["vec_id"].to_numpy(np.int64)
            queries, names = matrix(asking), asking["vec_id"].tolist()
            for first in range(0, len(names), 100):
                part = queries[first : first + 100]
                for name, q, bounds in zip(names[first : first + 100], part, file.bounds(part), strict=True):
                    found += [(name, i, s) for i, s in file.best(q, bounds, ids, name, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    asking = dealt(usable.where(query), "g", groups, "p", parts).groupBy("g", "p")
    stored = dealt(usable, "p", parts, "g", groups).groupBy("g", "p")
    found = asking.cogroup(stored).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
