"""Sorting, numbering, top-k and previews.

Numbering every row of a sorted table is done without moving all rows
into one task: exact copies are collapsed, the table is range-partitioned
and sorted by Spark, stored once as a reliable checkpoint so the partition
bounds cannot change, and each row's position is the number of rows in
earlier partitions plus the copies before it inside its own partition.
Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from dimflow.session import ensure_checkpoint_dir

# monotonically_increasing_id keeps the partition index above bit 33 and the
# record number inside the partition in the low 33 bits.
_RECORD_BITS = 33


def _number_unique_rows(df: DataFrame, order: Sequence[Column], position: str) -> DataFrame:
    """``number_rows`` for rows known to be distinct (a grouped report):
    no copies to collapse, so a row's place in its partition is its record
    number there."""
    spark = df.sparkSession
    tie_break = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    ordered = df.orderBy(*order, tie_break).checkpoint(eager=True)
    marked = ordered.select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__row_id"),
    )
    counts = sorted(
        (r["__part"], r["n"])
        for r in marked.groupBy("__part").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "__part int, __offset long")
    in_partition = F.col("__row_id") - F.shiftleft(F.col("__part").cast("long"), _RECORD_BITS)
    return marked.join(F.broadcast(offset_df), "__part").select(
        (F.col("__offset") + in_partition + 1).alias(position),
        *[F.col(f"`{c}`") for c in df.columns],
    )


def number_rows(
    df: DataFrame, order: Sequence[Column], position: str = "position", rows_unique: bool = False
) -> DataFrame:
    """Sort ``df`` by ``order`` and add a 1-based ``position`` column.

    The order should be total (or tied rows identical) for positions to be
    repeatable.  Exact copies are first collapsed into one row with a copy
    count (combined per task before the shuffle), so a group of copies
    holding a large share of the rows never lands in one partition; a hash
    of each row breaks the remaining ties, so the range partitioning can
    split rows that share a sort key.  Each copy then gets its own position.
    ``rows_unique`` skips the collapse for rows known to be distinct.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if rows_unique:
        return _number_unique_rows(df, order, position)
    cols = [F.col(f"`{c}`") for c in df.columns]
    groupable = not any(isinstance(f.dataType, MapType) for f in df.schema.fields)
    if groupable:
        collapsed = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    else:
        collapsed = df.withColumn("__copies", F.lit(1).cast("long"))
    tie_break = F.xxhash64(*cols)
    ordered = collapsed.orderBy(*order, tie_break).checkpoint(eager=True)
    marked = ordered.select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__row_id"),
    )
    totals = sorted(
        (r["__part"], r["n"])
        for r in marked.groupBy("__part").agg(F.sum("__copies").alias("n")).collect()
    )
    offsets, total = [], 0
    for part, n in totals:
        offsets.append((part, total))
        total += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "__part int, __offset long")
    # Copies before each row inside its partition: a window per partition,
    # in the stored (sorted) order; one partition is a bounded share of rows.
    within = Window.partitionBy("__part").orderBy("__row_id").rowsBetween(Window.unboundedPreceding, -1)
    started = marked.join(F.broadcast(offset_df), "__part").withColumn(
        "__first", F.col("__offset") + F.coalesce(F.sum("__copies").over(within), F.lit(0)) + 1
    )
    return started.select(
        F.explode(F.sequence(F.col("__first"), F.col("__first") + F.col("__copies") - 1)).alias(position),
        *[F.col(f"`{c}`") for c in df.columns],
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1 to ``k``.

    Each task keeps only its own best ``k`` rows before they are merged, so
    at most ``k`` rows per task move; the numbering window sees ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias(position),
        *[F.col(f"`{c}`") for c in df.columns],
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of ``df``, in no stated order, for inspection."""
    return df.limit(n)
