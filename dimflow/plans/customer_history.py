"""The customer dimension with history: one row for each version of a customer's details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.sources.tables import CUSTOMER_DOCS, read_source
from dimflow.warehouse.catalog import ensure_database, new_run_database, save_table

DETAILS = ["Title", "FirstName", "MiddleName", "LastName", "Suffix", "CompanyName", "SalesPerson", "EmailAddress", "Phone"]


def customer_versions(documents: DataFrame) -> DataFrame:
    """Versions of each customer's details, with the period in which each held.

    A document is the customer's state at its ``ModifiedDate``; one without a date is the
    earliest.  Of several states at one date the greatest counts, compared detail by detail
    with NULL lowest, so copies and row order don't matter.  A state opens a version if any
    detail differs from the state before it.  The first version has no known start and the
    last no end.  Documents without a ``CustomerID`` form one customer of their own.

    The aggregate runs before the shuffle and leaves one row a customer and date, so
    repeated documents don't pile up in one task.
    """
    states = documents.groupBy("CustomerID", "ModifiedDate").agg(F.max(F.struct(*DETAILS)).alias("details"))
    in_order = Window.partitionBy("CustomerID").orderBy(F.col("ModifiedDate").asc_nulls_first())
    numbered = states.select("*", F.row_number().over(in_order).alias("n"), F.lag("details").over(in_order).alias("previous"))
    versions = numbered.where((F.col("n") == 1) | ~F.col("details").eqNullSafe(F.col("previous")))
    return versions.select(
        "CustomerID",
        "details.*",
        F.when(F.col("n") > 1, F.col("ModifiedDate")).alias("valid_from"),
        F.lead("ModifiedDate").over(in_order).alias("valid_to"),
        F.lead("n").over(in_order).isNull().alias("is_current"),
    )


def load_customer_history(
    spark: SparkSession, source_dir: str, database: str | None = None, table: str = "dim_customer_history"
) -> DataFrame:
    """Store the customer versions and return the stored table.

    Without a ``database`` name each run stores into a new one.
    """
    database = database or new_run_database(spark, "sales_dw")
    ensure_database(spark, database)
    return spark.table(save_table(customer_versions(read_source(spark, source_dir, CUSTOMER_DOCS)), database, table))


CUSTOMER_HISTORY_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY CustomerID, ModifiedDate
        ORDER BY Title DESC NULLS LAST, FirstName DESC NULLS LAST, MiddleName DESC NULLS LAST,
                 LastName DESC NULLS LAST, Suffix DESC NULLS LAST, CompanyName DESC NULLS LAST,
                 SalesPerson DESC NULLS LAST, EmailAddress DESC NULLS LAST, Phone DESC NULLS LAST) AS choice
    FROM customer_docs
), states AS (
    SELECT CustomerID, ModifiedDate,
           [Title, FirstName, MiddleName, LastName, Suffix, CompanyName, SalesPerson, EmailAddress, Phone] AS details,
           row_number() OVER (PARTITION BY CustomerID ORDER BY ModifiedDate NULLS FIRST) AS n
    FROM ranked WHERE choice = 1
), versions AS (
    SELECT now.* FROM states AS now
    LEFT JOIN states AS earlier ON now.CustomerID IS NOT DISTINCT FROM earlier.CustomerID AND earlier.n = now.n - 1
    WHERE now.n = 1 OR now.details IS DISTINCT FROM earlier.details
)
SELECT CustomerID, details[1] AS Title, details[2] AS FirstName, details[3] AS MiddleName, details[4] AS LastName,
       details[5] AS Suffix, details[6] AS CompanyName, details[7] AS SalesPerson, details[8] AS EmailAddress,
       details[9] AS Phone,
       CASE WHEN n > 1 THEN ModifiedDate END AS valid_from,
       lead(ModifiedDate) OVER later AS valid_to,
       lead(n) OVER later IS NULL AS is_current
FROM versions
WINDOW later AS (PARTITION BY CustomerID ORDER BY n)
"""
