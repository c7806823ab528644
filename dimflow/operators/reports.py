"""Grouped reports over order lines and the sales fact.

Every report is one ``groupBy``: Spark aggregates each task's rows before
the shuffle, so a hot customer or product sends one partial row per task,
not all its lines.  Money is summed as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.dates import calendar_day
from dimflow.operators.ordering import number_rows, top_k

REPORT_KEYS = ["CustomerID", "LastName", "FirstName", "OrderMonth"]


def month_name(ts_column: str) -> F.Column:
    """Full English month name of a timestamp's calendar day."""
    return F.date_format(calendar_day(F.col(ts_column)), "MMMM")


def customer_month_counts(fact: DataFrame) -> DataFrame:
    """Order lines per customer, name and order month name over the fact.

    ``ProductCount`` counts fact rows (lines, not distinct products), and
    the month is the name only, so the same month of different years
    merges.  Names group exactly as stored.
    """
    return fact.groupBy(*REPORT_KEYS).agg(F.count("ProductID").alias("ProductCount"))


def customer_month_report(fact: DataFrame) -> DataFrame:
    """The customer-month counts sorted by the count, largest first."""
    return customer_month_counts(fact).orderBy(F.desc("ProductCount"))


def lines_per_customer_month(lines: DataFrame) -> DataFrame:
    """Order lines with a product per customer and order month name.

    Every line counts, repeats included; a NULL customer forms its own group.
    """
    return lines.groupBy("CustomerID", month_name("OrderDate").alias("OrderMonth")).agg(
        F.count("ProductID").alias("ProductCount")
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Quantity and exact amount per order over all of its lines.

    NULLs are skipped; a group of only NULLs sums to NULL.
    """
    return lines.groupBy("SalesOrderID").agg(
        F.sum("OrderQty").cast("bigint").alias("total_qty"),
        F.sum("LineTotal").alias("total_amount"),
    )


def rank_by_count(report: DataFrame) -> DataFrame:
    """Number the customer-month counts: largest count first, then customer
    (NULL last), then month name by code point."""
    order = [
        F.col("ProductCount").desc(),
        F.col("CustomerID").asc_nulls_last(),
        F.col("OrderMonth").asc_nulls_last(),
    ]
    # One row per (CustomerID, OrderMonth): the rows are distinct.
    return number_rows(report, order, rows_unique=True).select(
        "position", "CustomerID", "OrderMonth", "ProductCount"
    )


def busiest_customer_months(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest customer-months of the sales report, in a total order."""
    order = [
        F.col("ProductCount").desc(),
        F.col("CustomerID").asc_nulls_last(),
        F.col("LastName").asc_nulls_last(),
        F.col("FirstName").asc_nulls_last(),
        F.col("OrderMonth").asc_nulls_last(),
    ]
    return top_k(report, order, k)


def product_sales_totals(fact: DataFrame) -> DataFrame:
    """Lines, quantity and exact amount per product, largest amount first."""
    return (
        fact.groupBy("ProductID", "ProductNumber")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("OrderQty").cast("bigint").alias("total_qty"),
            F.sum("LineTotal").alias("total_amount"),
        )
        .orderBy(F.desc("total_amount"))
    )


def ship_state_month_totals(fact: DataFrame) -> DataFrame:
    """Lines and exact amount per ship-to state, order year and month name.

    State names group as stored: case and accent variants stay apart.
    """
    return fact.groupBy("ShipToStateProvince", "OrderYear", "OrderMonth").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("LineTotal").alias("total_amount"),
    )
