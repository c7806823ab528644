"""Keys of dimension and fact tables: checks, quarantine, fills and
key-checked appends.

Parquet tables have no primary key, identity column or merge statement, so
the warehouse enforces keys in its loads: check before writing, quarantine
what fails, number missing keys, and append only new keys.  Every check is
one aggregation by key (partial per task before the shuffle) and a join
back that salts hot keys, so a key held by a third of the rows is spread
over many tasks rather than sent to one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.operators.columns import column
from dimflow.operators.joins import skew_safe_join
from dimflow.operators.ordering import number_rows
from dimflow.session import ensure_checkpoint_dir
from dimflow.warehouse.catalog import qualified

NULL_KEY = "null key"
REPEATED_KEY = "repeated key"
EXISTING_KEY = "existing key"


class KeyViolation(ValueError):
    """A load was refused because its key repeats or is NULL."""


def repeated_or_null_keys(df: DataFrame, key: str, rows: str = "rows") -> DataFrame:
    """Every key value held by more than one row, and the NULL key if any
    row has one, with the number of rows holding it."""
    return (
        df.groupBy(column(key).alias(key))
        .agg(F.count(F.lit(1)).alias(rows))
        .where((F.col(rows) > 1) | column(key).isNull())
    )


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Refuse a load whose key repeats or is NULL; returns the (empty) report.

    Raises ``KeyViolation`` naming the number of offending key values.
    """
    report = repeated_or_null_keys(df, key)
    bad = report.limit(1).count()
    if bad:
        raise KeyViolation(f"key {key!r} repeats or is NULL; load refused")
    return report


def key_status(df: DataFrame, key: str, status: str = "key_status") -> DataFrame:
    """Tag every row with NULL (key usable), ``null key`` or ``repeated key``."""
    counts = (
        df.where(column(key).isNotNull())
        .groupBy(column(key).alias("__key"))
        .agg(F.count(F.lit(1)).alias("__holders"))
    )
    joined = skew_safe_join(df, counts, key, "__key", how="left")
    tag = F.when(column(key).isNull(), F.lit(NULL_KEY)).when(
        F.col("__holders") > 1, F.lit(REPEATED_KEY)
    )
    return joined.select(*[column(c) for c in df.columns], tag.alias(status))


def split_by_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows with a single non-NULL key, and the rest with a ``reason``."""
    tagged = key_status(df, key, "reason")
    passing = tagged.where(F.col("reason").isNull()).drop("reason")
    failing = tagged.where(F.col("reason").isNotNull())
    return passing, failing


def fill_missing_keys(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Keep supplied keys; give rows with a NULL key the next values.

    Missing keys become ``m + 1, m + 2, ...`` where ``m`` is the largest
    supplied key (0 when none is), numbered in ``order``.  The numbering is
    distributed (range-partitioned sort plus per-partition offsets).  Zero
    is a valid supplied key.
    """
    supplied = df.where(column(key).isNotNull())
    missing = df.where(column(key).isNull())
    top = supplied.agg(F.max(column(key)).alias("m")).first()["m"]
    base = int(top) if top is not None else 0
    numbered = number_rows(missing, order, "__position")
    key_type = df.schema[key].dataType
    filled = numbered.select(
        *[
            (F.lit(base) + F.col("__position")).cast(key_type).alias(c) if c == key else column(c)
            for c in df.columns
        ]
    )
    return supplied.unionByName(filled)


def key_checked_append(
    target_database: str,
    target_table: str,
    incoming: DataFrame,
    key: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Append incoming rows whose key is new; return the refused rows.

    A row is refused when its key is NULL, already in the target, or held
    by more than one incoming row (``reason`` says which).  The target is
    only appended to, never rewritten.  The classification is stored as a
    reliable checkpoint first, so the report does not change once the
    target has grown.
    """
    spark = incoming.sparkSession
    ensure_checkpoint_dir(spark)
    name = qualified(target_database, target_table)
    existing = spark.table(name).select(column(key).alias("__existing")).distinct()
    tagged = key_status(incoming, key, "reason")
    tagged = skew_safe_join(tagged, existing, key, "__existing", how="left")
    classified = tagged.select(
        *[column(c) for c in incoming.columns],
        F.coalesce(
            F.col("reason"),
            F.when(F.col("__existing").isNotNull(), F.lit(EXISTING_KEY)),
        ).alias("reason"),
    ).checkpoint(eager=True)
    accepted = classified.where(F.col("reason").isNull()).drop("reason")
    accepted.write.format(fmt).mode("append").saveAsTable(name)
    return classified.where(F.col("reason").isNotNull())
