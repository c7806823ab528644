"""The date dimension, generated rather than imported.

One row per calendar day with the attributes the sales fact reports by:
``Date``, ``MonthName`` (full English month name), ``WeekDayName`` (full
English weekday name), ``Day`` (day of month) and ``Year``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_DIMENSION_COLUMNS = ["Date", "MonthName", "WeekDayName", "Day", "Year"]


def calendar_day(ts: Column) -> Column:
    """The calendar day of a timestamp's stored wall-clock value.

    For ``timestamp_ntz`` the cast ignores the session time zone; for a
    zoned ``timestamp`` it uses the session zone, which is also the zone the
    value was parsed in, so a wall-clock value read from text keeps its day.
    """
    return ts.cast("date")


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Generate one row per day from ``start`` to ``end``, both included.

    The row count is known before anything runs (days in the span), so the
    table is safe to broadcast into any join.
    """
    if end < start:
        raise ValueError(f"calendar end {end} is before its start {start}")
    days = (end - start).days + 1
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(0, days, numPartitions=1)
        .select(day.alias("Date"))
        .select(
            "Date",
            F.date_format("Date", "MMMM").alias("MonthName"),
            F.date_format("Date", "EEEE").alias("WeekDayName"),
            F.dayofmonth("Date").alias("Day"),
            F.year("Date").alias("Year"),
        )
    )


def covering_years(df: DataFrame, *timestamp_columns: str) -> tuple[dt.date, dt.date]:
    """Whole calendar years that cover every value of the given columns.

    One aggregate pass over just those columns; NULLs are ignored.  Used to
    size a calendar for a batch of facts when the caller gives no span.
    """
    if not timestamp_columns:
        raise ValueError("name at least one timestamp column")
    days = [calendar_day(F.col(c)) for c in timestamp_columns]
    row = df.agg(
        F.least(*[F.min(d) for d in days]).alias("lo"),
        F.greatest(*[F.max(d) for d in days]).alias("hi"),
    ).first()
    if row is None or row["lo"] is None:
        today = dt.date.today()
        return dt.date(today.year, 1, 1), dt.date(today.year, 12, 31)
    return dt.date(row["lo"].year, 1, 1), dt.date(row["hi"].year, 12, 31)
