"""Case- and accent-insensitive text, as the warehouse's text collation
compares it.

Spark's ``UNICODE_CI_AI`` collation folds letter case and compares letters
by their base letter, so ``Núñez`` and ``nunez`` are one value; spaces stay
significant.  Grouping by a collated column hashes its collation key, so it
runs as an ordinary partial-then-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def collated(text: Column, collation: str = CASE_ACCENT_INSENSITIVE) -> Column:
    """``text`` under ``collation`` (case- and accent-insensitive by default)."""
    return F.collate(text, collation)


def collated_groups(
    df: DataFrame,
    text_column: str,
    id_column: str,
    label: str,
    collation: str = CASE_ACCENT_INSENSITIVE,
) -> DataFrame:
    """One row per group of equal texts under ``collation``.

    ``label`` is the group's smallest member by code point, ``documents``
    counts its rows and ``customers`` its distinct non-NULL ids.  NULL texts
    form one group.
    """
    binary = F.collate(F.col(text_column), "UTF8_BINARY")
    return (
        df.groupBy(collated(F.col(text_column), collation).alias("__group"))
        .agg(
            F.min(binary).alias(label),
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct(F.col(id_column)).alias("customers"),
        )
        .select(label, "documents", "customers")
    )
