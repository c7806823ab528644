"""Batch sales jobs over a folder of raw source tables.

Each job reads the raw order lines and the dimension sources it needs from
``source_dir`` (one Parquet dataset per source) and returns a lazy
DataFrame.  The dimensions are used as their loading jobs store them:
customer documents and product rows unchanged, address rows with their
text ``AddressID``, and a generated calendar covering the order lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.casts import lenient_bigint
from dimflow.functions.dates import calendar_day, covering_years, date_dimension
from dimflow.operators import reports
from dimflow.operators.joins import dimension_join
from dimflow.operators.ordering import preview
from dimflow.operators.star import (
    ADDRESS_FIELDS,
    ADDRESS_ROLES,
    DATE_FIELDS,
    DATE_ROLES,
    STAR_COLUMNS,
    Dimensions,
    address_roles,
    date_roles,
    plan_joins,
    star_fact,
    unmatched_lines,
)
from dimflow.sources.tables import (
    ADDRESSES,
    CUSTOMER_DOCS,
    ORDER_LINES,
    PRODUCTS,
    read_source,
)
from dimflow.warehouse.catalog import ensure_database, new_run_database, save_table

DATE_COLUMNS = ("OrderDate", "DueDate", "ShipDate")


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw order lines."""
    return read_source(spark, source_dir, ORDER_LINES)


def sales_calendar(spark: SparkSession, lines: DataFrame, span: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """The date dimension: the given span, or whole years covering every
    order, due and ship date of ``lines``."""
    start, end = span or covering_years(lines, *DATE_COLUMNS)
    return date_dimension(spark, start, end)


def source_dimensions(
    spark: SparkSession, source_dir: str, lines: DataFrame, span: tuple[dt.date, dt.date] | None = None
) -> Dimensions:
    """The four dimensions of the star, from the source folder."""
    return Dimensions(
        customers=read_source(spark, source_dir, CUSTOMER_DOCS),
        addresses=read_source(spark, source_dir, ADDRESSES),
        products=read_source(spark, source_dir, PRODUCTS),
        dates=sales_calendar(spark, lines, span),
    )


def calendar_for_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension the sales star joins: whole years covering every
    order, due and ship date."""
    return sales_calendar(spark, order_lines(spark, source_dir))


def build_star_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 48-column sales fact over every order line."""
    lines = order_lines(spark, source_dir)
    return star_fact(lines, source_dimensions(spark, source_dir, lines))


def batch_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines per customer and order month name, from the star fact in
    one batch run."""
    return reports.customer_month_report(build_star_fact(spark, source_dir))


def busiest_customer_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest customer-months of the sales report."""
    return reports.busiest_customer_months(reports.customer_month_counts(build_star_fact(spark, source_dir)), 10)


def product_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, quantity and amount per product over the fact."""
    return reports.product_sales_totals(build_star_fact(spark, source_dir))


def ship_state_month_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and amount per ship-to state and order month over the fact."""
    return reports.ship_state_month_totals(build_star_fact(spark, source_dir))


def customer_product_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names and product number of each order line (inner joins)."""
    return dimension_join(
        order_lines(spark, source_dir),
        read_source(spark, source_dir, CUSTOMER_DOCS),
        read_source(spark, source_dir, PRODUCTS),
    )


def ship_and_bill_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ship-to and bill-to address of each order line."""
    return address_roles(order_lines(spark, source_dir), read_source(spark, source_dir, ADDRESSES))


def order_due_ship_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes of each line's order, due and ship day."""
    lines = order_lines(spark, source_dir)
    return date_roles(lines, sales_calendar(spark, lines))


def address_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each address row's text id beside the integer it spells (or NULL)."""
    addresses = read_source(spark, source_dir, ADDRESSES)
    return addresses.select("AddressID", lenient_bigint(F.col("AddressID")).alias("address_key"))


def order_and_ship_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and ship timestamps truncated to their calendar days."""
    return order_lines(spark, source_dir).select(
        "SalesOrderDetailID",
        "OrderDate",
        calendar_day(F.col("OrderDate")).alias("order_day"),
        calendar_day(F.col("ShipDate")).alias("ship_day"),
    )


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity and exact amount per order."""
    return reports.order_totals(order_lines(spark, source_dir))


def lines_per_customer_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines per customer and order month name."""
    return reports.lines_per_customer_month(order_lines(spark, source_dir))


def ranked_customer_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer-month counts, numbered largest first."""
    return reports.rank_by_count(reports.lines_per_customer_month(order_lines(spark, source_dir)))


def order_lines_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five order lines, for inspection."""
    return preview(order_lines(spark, source_dir), 5)


def load_fact_with_quarantine(
    spark: SparkSession,
    source_dir: str,
    database: str | None = None,
    fact_table: str = "fact_sales",
    quarantine_table: str = "fact_sales_quarantine",
    location: str | None = None,
) -> DataFrame:
    """Store the sales fact and, beside it, the order lines its joins drop.

    Returns the stored quarantine table: one row per dropped line with the
    join or joins it fails.  Without a ``database`` name each run stores into a
    new one, so earlier results stay readable.
    """
    database = database or new_run_database(spark, "sales_dw")
    lines = order_lines(spark, source_dir)
    dims = source_dimensions(spark, source_dir, lines)
    plan = plan_joins(lines, dims)
    ensure_database(spark, database, location=location)
    save_table(star_fact(lines, dims, plan=plan), database, fact_table)
    save_table(unmatched_lines(lines, dims, plan=plan), database, quarantine_table)
    return spark.table(f"{database}.{quarantine_table}")


# The expected results as SQL (DuckDB dialect) over the raw sources, registered as views
# under their names.  Tests compare each job with the statement named for
# what it computes.

SALES_CALENDAR_CTE = """
calendar AS (
  SELECT CAST(g.d AS DATE) AS Date,
         strftime(g.d, '%B') AS MonthName,
         strftime(g.d, '%A') AS WeekDayName,
         CAST(day(g.d) AS INTEGER) AS Day,
         CAST(year(g.d) AS INTEGER) AS Year
  FROM (SELECT make_date(CAST(year(least(min(OrderDate), min(DueDate), min(ShipDate))) AS INTEGER), 1, 1) AS lo,
               make_date(CAST(year(greatest(max(OrderDate), max(DueDate), max(ShipDate))) AS INTEGER), 12, 31) AS hi
        FROM order_lines) span,
       generate_series(CAST(span.lo AS TIMESTAMP), CAST(span.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
)"""

_KEYED_ADDRESSES_CTE = """
keyed_addresses AS (
  SELECT CASE WHEN regexp_matches(trim(AddressID), '^[0-9]+$')
              THEN TRY_CAST(trim(AddressID) AS BIGINT) END AS address_key, *
  FROM addresses
)"""

CALENDAR_SQL = f"""
WITH {SALES_CALENDAR_CTE}
SELECT Date, MonthName, WeekDayName, Day, Year FROM calendar
"""

# Each dimension role as a table of its key and the fact columns it gives, so that
# every name is unique and the fact is a plain choice of columns.
_ROLE_TABLES = [
    "customer AS (SELECT CustomerID, FirstName, LastName FROM customer_docs)",
    "product AS (SELECT ProductID, ProductNumber FROM products)",
    *[
        f"{role}Place AS (SELECT address_key AS {id_column}, "
        + ", ".join(f"{field} AS {role}{field}" for field in ADDRESS_FIELDS)
        + " FROM keyed_addresses)"
        for role, id_column in ADDRESS_ROLES
    ],
    *[
        f"{role}Calendar AS (SELECT Date AS {role}Key, "
        + ", ".join(f"{field} AS {role}{suffix}" for field, suffix in DATE_FIELDS)
        + " FROM calendar)"
        for role, _ in DATE_ROLES
    ],
]

STAR_FACT_SQL = f"""
WITH {SALES_CALENDAR_CTE}, {_KEYED_ADDRESSES_CTE}, {", ".join(_ROLE_TABLES)}
SELECT {", ".join(STAR_COLUMNS)}
FROM order_lines
JOIN customer USING (CustomerID)
{" ".join(f"JOIN {role}Place USING ({id_column})" for role, id_column in ADDRESS_ROLES)}
JOIN product USING (ProductID)
{" ".join(f"JOIN {role}Calendar ON {role}Key = CAST({column} AS DATE)" for role, column in DATE_ROLES)}
"""

CUSTOMER_MONTH_REPORT_SQL = f"""
SELECT CustomerID, LastName, FirstName, OrderMonth, COUNT(ProductID) AS ProductCount
FROM ({STAR_FACT_SQL}) star
GROUP BY CustomerID, LastName, FirstName, OrderMonth
ORDER BY ProductCount DESC
"""

BUSIEST_CUSTOMER_MONTHS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ProductCount DESC, CustomerID ASC NULLS LAST,
            LastName ASC NULLS LAST, FirstName ASC NULLS LAST, OrderMonth ASC NULLS LAST) AS BIGINT) AS position,
       CustomerID, LastName, FirstName, OrderMonth, ProductCount
FROM ({CUSTOMER_MONTH_REPORT_SQL}) report
ORDER BY position
LIMIT 10
"""

PRODUCT_SALES_TOTALS_SQL = f"""
SELECT ProductID, ProductNumber, COUNT(*) AS lines, CAST(SUM(OrderQty) AS BIGINT) AS total_qty,
       CAST(SUM(LineTotal) AS DECIMAL(28,2)) AS total_amount
FROM ({STAR_FACT_SQL}) star
GROUP BY ProductID, ProductNumber
ORDER BY total_amount DESC
"""

SHIP_STATE_MONTH_TOTALS_SQL = f"""
SELECT ShipToStateProvince, OrderYear, OrderMonth, COUNT(*) AS lines,
       CAST(SUM(LineTotal) AS DECIMAL(28,2)) AS total_amount
FROM ({STAR_FACT_SQL}) star
GROUP BY ShipToStateProvince, OrderYear, OrderMonth
"""

CUSTOMER_PRODUCT_LOOKUP_SQL = """
SELECT t.SalesOrderDetailID, t.CustomerID, c.FirstName, c.LastName, t.ProductID, p.ProductNumber
FROM order_lines t
JOIN customer_docs c ON t.CustomerID = c.CustomerID
JOIN products p ON t.ProductID = p.ProductID
"""

SHIP_AND_BILL_ADDRESSES_SQL = f"""
WITH {_KEYED_ADDRESSES_CTE}
SELECT t.SalesOrderDetailID,
       t.ShipToAddressID, sa.City AS ShipToCity, sa.StateProvince AS ShipToStateProvince,
       sa.PostalCode AS ShipToPostalCode,
       t.BillToAddressID, ba.City AS BillToCity, ba.StateProvince AS BillToStateProvince,
       ba.PostalCode AS BillToPostalCode
FROM order_lines t
JOIN keyed_addresses sa ON t.ShipToAddressID = sa.address_key
JOIN keyed_addresses ba ON t.BillToAddressID = ba.address_key
"""

ORDER_DUE_SHIP_DAYS_SQL = f"""
WITH {SALES_CALENDAR_CTE}
SELECT t.SalesOrderDetailID,
       od.MonthName AS OrderMonth, od.WeekDayName AS OrderDayName, od.Day AS OrderDay, od.Year AS OrderYear,
       dd.MonthName AS DueMonth, dd.WeekDayName AS DueDayName, dd.Day AS DueDay, dd.Year AS DueYear,
       sd.MonthName AS ShipMonth, sd.WeekDayName AS ShipDayName, sd.Day AS ShipDay, sd.Year AS ShipYear
FROM order_lines t
JOIN calendar od ON CAST(t.OrderDate AS DATE) = od.Date
JOIN calendar dd ON CAST(t.DueDate AS DATE) = dd.Date
JOIN calendar sd ON CAST(t.ShipDate AS DATE) = sd.Date
"""

ADDRESS_KEYS_SQL = """
SELECT AddressID,
       CASE WHEN regexp_matches(trim(AddressID), '^[+-]?[0-9]+$')
            THEN TRY_CAST(trim(AddressID) AS BIGINT) END AS address_key
FROM addresses
"""

ORDER_AND_SHIP_DAYS_SQL = """
SELECT SalesOrderDetailID, OrderDate, CAST(OrderDate AS DATE) AS order_day, CAST(ShipDate AS DATE) AS ship_day
FROM order_lines
"""

ORDER_TOTALS_SQL = """
SELECT SalesOrderID, CAST(SUM(OrderQty) AS BIGINT) AS total_qty,
       CAST(SUM(LineTotal) AS DECIMAL(28,2)) AS total_amount
FROM order_lines
GROUP BY SalesOrderID
"""

LINES_PER_CUSTOMER_MONTH_SQL = """
SELECT CustomerID, strftime(CAST(OrderDate AS DATE), '%B') AS OrderMonth, COUNT(ProductID) AS ProductCount
FROM order_lines
GROUP BY 1, 2
"""

RANKED_CUSTOMER_MONTHS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ProductCount DESC, CustomerID ASC NULLS LAST, OrderMonth ASC) AS BIGINT)
         AS position, CustomerID, OrderMonth, ProductCount
FROM ({LINES_PER_CUSTOMER_MONTH_SQL}) counts
"""

UNMATCHED_ORDER_LINES_SQL = f"""
WITH {SALES_CALENDAR_CTE}, {_KEYED_ADDRESSES_CTE}
SELECT * FROM (
  SELECT t.SalesOrderDetailID, t.batch_file,
         t.CustomerID IS NULL OR t.CustomerID NOT IN (SELECT CustomerID FROM customer_docs WHERE CustomerID IS NOT NULL)
           AS missing_customer,
         t.ShipToAddressID IS NULL OR t.ShipToAddressID NOT IN
           (SELECT address_key FROM keyed_addresses WHERE address_key IS NOT NULL) AS missing_ship_to,
         t.BillToAddressID IS NULL OR t.BillToAddressID NOT IN
           (SELECT address_key FROM keyed_addresses WHERE address_key IS NOT NULL) AS missing_bill_to,
         t.ProductID IS NULL OR t.ProductID NOT IN (SELECT ProductID FROM products WHERE ProductID IS NOT NULL)
           AS missing_product,
         t.OrderDate IS NULL OR t.DueDate IS NULL OR t.ShipDate IS NULL
           OR CAST(t.OrderDate AS DATE) NOT IN (SELECT Date FROM calendar)
           OR CAST(t.DueDate AS DATE) NOT IN (SELECT Date FROM calendar)
           OR CAST(t.ShipDate AS DATE) NOT IN (SELECT Date FROM calendar) AS missing_date
  FROM order_lines t
) flagged
WHERE missing_customer OR missing_ship_to OR missing_bill_to OR missing_product OR missing_date
"""
