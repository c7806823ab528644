"""Comparison of a loaded table with its source, content included."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

MAX_LISTED_RANGES = 1000


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def row_hashes(frame: DataFrame) -> list[Column]:
    """Two independent 64-bit hashes of a row's values.

    Hashing skips NULLs, so which values are NULL is hashed too; nested values are hashed as JSON text.
    """
    nested = (ArrayType, MapType, StructType)
    values = [
        F.to_json(F.struct(_column(f.name)), {"ignoreNullFields": "false"}) if isinstance(f.dataType, nested) else _column(f.name)
        for f in frame.schema.fields
    ]
    missing = F.concat(*[F.when(_column(c).isNull(), "1").otherwise("0") for c in frame.columns])
    return [F.xxhash64(F.lit(seed), missing, *values) for seed in (1, 2)]


def differing_ranges(source: DataFrame, target: DataFrame, ranges: list[str]) -> DataFrame:
    """Values of ``ranges`` whose rows differ between the two tables, found by checksums.

    The source's rows count up and the target's count down, so equal ranges end at zero.  Each task
    sums its own rows first, and only one row for each range is shuffled.
    """

    def signed(frame: DataFrame, sign: int) -> DataFrame:
        hashes = [(h.cast("decimal(20,0)") * sign).cast("decimal(21,0)").alias(f"_hash{i}") for i, h in enumerate(row_hashes(frame))]
        return frame.select(*map(_column, ranges), F.lit(sign).alias("_rows"), *hashes)

    sums = ["_rows", "_hash0", "_hash1"]
    totals = signed(source, 1).unionAll(signed(target, -1)).groupBy(*map(_column, ranges)).agg(*[F.sum(c).alias(c) for c in sums])
    return totals.where(reduce(Column.__or__, [F.col(c) != 0 for c in sums])).select(*map(_column, ranges))


def table_differences(source: DataFrame, target: DataFrame, unit: list[str], ranges: list[str]) -> DataFrame:
    """Units of rows that are missing from the target, extra in it or changed.

    A unit is all rows with the same values in the ``unit`` columns.  It is equal if both tables hold
    the same rows equally often; NULL equals NULL and NaN equals NaN.  ``ranges`` are one or more of the
    unit's columns that split the tables coarsely, such as the load a row came with.  Ranges with equal
    checksums are left out, and only rows of the others are compared, each in full.  Exact copies collapse
    before the shuffle, so one unit may hold any share of the rows.

    Both tables need the same columns, in any order.  Columns: those of ``unit``, ``source_rows``,
    ``target_rows`` and ``difference``.
    """
    if sorted(source.columns) != sorted(target.columns):
        raise ValueError(f"the tables differ in columns: {sorted(set(source.columns) ^ set(target.columns))}")
    if not ranges or not set(ranges) <= set(unit):
        raise ValueError("ranges must be one or more of the unit's columns")
    target = target.select(*[_column(c).cast(source.schema[c].dataType).alias(c) for c in source.columns])
    differing = differing_ranges(source, target, ranges)
    listed = differing.limit(MAX_LISTED_RANGES + 1).collect()

    def narrowed(frame: DataFrame) -> DataFrame:
        if len(listed) > MAX_LISTED_RANGES:
            same = [frame[f"`{c}`"].eqNullSafe(differing[f"`{c}`"]) for c in ranges]
            return frame.join(differing, reduce(Column.__and__, same), "left_semi")
        # Few ranges become a filter, which the scan can use to skip files.
        first = [row[0] for row in listed]
        kept = frame.where(_column(ranges[0]).isin([v for v in first if v is not None]) | (_column(ranges[0]).isNull() & F.lit(None in first)))
        return kept if len(ranges) == 1 else kept.join(
            F.broadcast(differing), reduce(Column.__and__, [kept[f"`{c}`"].eqNullSafe(differing[f"`{c}`"]) for c in ranges]), "left_semi"
        )

    sides = narrowed(source).withColumns({"_source": F.lit(1), "_target": F.lit(0)}).unionAll(
        narrowed(target).withColumns({"_source": F.lit(0), "_target": F.lit(1)})
    )
    rows = sides.groupBy(*map(_column, source.columns)).agg(F.sum("_source").alias("_source"), F.sum("_target").alias("_target"))
    units = rows.groupBy(*map(_column, unit)).agg(
        F.sum("_source").alias("source_rows"), F.sum("_target").alias("target_rows"), F.max(F.col("_source") != F.col("_target")).alias("_unequal")
    )
    difference = F.when(F.col("target_rows") == 0, "missing").when(F.col("source_rows") == 0, "extra").otherwise("changed")
    return units.where("_unequal").withColumn("difference", difference).drop("_unequal")
