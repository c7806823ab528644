"""The current sales fact: each order line once, with the customer as known when it was ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.casts import digits_key
from dimflow.operators.asof import as_of_join
from dimflow.operators.joins import skew_safe_join
from dimflow.plans.customer_history import CUSTOMER_HISTORY_SQL, customer_versions
from dimflow.sources.tables import ADDRESSES, CUSTOMER_DOCS, ORDER_LINES, PRODUCTS, read_source
from dimflow.streaming.current import CURRENT_LINES_SQL, current_lines
from dimflow.warehouse.catalog import ensure_database, new_run_database, save_table

CUSTOMER_COLUMNS = ["FirstName", "LastName", "CompanyName"]
PLACE_COLUMNS = ["City", "StateProvince"]
FACT_COLUMNS = [
    "SalesOrderID", "SalesOrderDetailID", "OrderDate", "Status", "CustomerID", *CUSTOMER_COLUMNS,
    "ShipToAddressID", "ShipToCity", "ShipToStateProvince", "BillToAddressID", "BillToCity", "BillToStateProvince",
    "ProductID", "ProductNumber", "ProductCategory", "OrderQty", "LineTotal",
]


def newest_places(addresses: DataFrame) -> DataFrame:
    """One row for each numeric ``AddressID``: the latest change, then the greatest city and state."""
    newest = F.max(F.struct("ModifiedDate", *PLACE_COLUMNS)).alias("newest")
    keyed = addresses.withColumn("place_key", digits_key(F.col("AddressID"))).where("place_key IS NOT NULL")
    return keyed.groupBy("place_key").agg(newest).select("place_key", *[f"newest.{c}" for c in PLACE_COLUMNS])


def current_sales(lines: DataFrame, customers: DataFrame, addresses: DataFrame, products: DataFrame) -> DataFrame:
    """The fact over current order ``lines``, which come out exactly as often as they go in.

    Every lookup has at most one row for an id, and a line whose id is NULL or unknown keeps NULL in
    the columns looked up.  ``customers`` are versions as :func:`customer_versions` gives them.
    """
    wanted = [c for c in FACT_COLUMNS if c in lines.columns]
    fact = as_of_join(lines.select(wanted), customers, "CustomerID", "OrderDate", "valid_from", CUSTOMER_COLUMNS)
    places = newest_places(addresses)
    for role in ("ShipTo", "BillTo"):
        named = places.select(F.col("place_key").alias(f"{role}Key"), *[F.col(c).alias(f"{role}{c}") for c in PLACE_COLUMNS])
        fact = skew_safe_join(fact, named, f"{role}AddressID", f"{role}Key", how="left")
    articles = products.select(F.col("ProductID").alias("ProductKey"), "ProductNumber", "ProductCategory")
    return skew_safe_join(fact, articles, "ProductID", "ProductKey", how="left").select(FACT_COLUMNS)


def load_current_sales(spark: SparkSession, source_dir: str, database: str | None = None, table: str = "current_sales_fact") -> DataFrame:
    """Rebuild the current sales fact, replacing an earlier one, and return the stored table.

    Without a ``database`` name each run stores into a new one.
    """
    lines, documents, addresses, products = (
        read_source(spark, source_dir, name) for name in (ORDER_LINES, CUSTOMER_DOCS, ADDRESSES, PRODUCTS)
    )
    database = database or new_run_database(spark, "sales_dw")
    ensure_database(spark, database)
    fact = current_sales(current_lines(lines), customer_versions(documents), addresses, products)
    return spark.table(save_table(fact, database, table))


CURRENT_SALES_SQL = f"""
WITH lines AS ({CURRENT_LINES_SQL}),
versions AS ({CUSTOMER_HISTORY_SQL}),
places AS (
    SELECT TRY_CAST(trim(AddressID, ' ') AS BIGINT) AS place_key, City, StateProvince
    FROM addresses WHERE regexp_full_match(trim(AddressID, ' '), '[0-9]+')
    QUALIFY row_number() OVER (
        PARTITION BY place_key
        ORDER BY ModifiedDate DESC NULLS LAST, City DESC NULLS LAST, StateProvince DESC NULLS LAST) = 1
)
SELECT l.SalesOrderID, l.SalesOrderDetailID, l.OrderDate, l.Status, l.CustomerID, v.FirstName, v.LastName, v.CompanyName,
       l.ShipToAddressID, s.City AS ShipToCity, s.StateProvince AS ShipToStateProvince,
       l.BillToAddressID, b.City AS BillToCity, b.StateProvince AS BillToStateProvince,
       l.ProductID, p.ProductNumber, p.ProductCategory, l.OrderQty, l.LineTotal
FROM lines l
LEFT JOIN versions v ON v.CustomerID = l.CustomerID AND (v.valid_from IS NULL OR v.valid_from <= l.OrderDate)
                    AND (v.valid_to IS NULL OR l.OrderDate < v.valid_to)
LEFT JOIN places s ON s.place_key = l.ShipToAddressID
LEFT JOIN places b ON b.place_key = l.BillToAddressID
LEFT JOIN products p ON p.ProductID = l.ProductID
"""
