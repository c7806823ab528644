"""Reading stored tables: Parquet folders and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw sources a warehouse load receives, by name.  Each is one Parquet
# dataset ``<root>/<name>.parquet``.
ORDER_LINES = "order_lines"
CUSTOMER_DOCS = "customer_docs"
ADDRESSES = "addresses"
PRODUCTS = "products"
CYTOLOGY_SAMPLES = "cytology_samples"
DIAGNOSIS_CASES = "diagnosis_cases"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet source ``name`` under ``root``.

    The scan is lazy: Catalyst prunes columns and pushes filters of the
    query that uses it down to the Parquet reader.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Read a whole catalog table by its ``database.table`` name.

    The name is resolved in the catalog, not against the current database,
    so a table of another database reads the same as a local one.
    """
    return spark.table(qualified_name)
