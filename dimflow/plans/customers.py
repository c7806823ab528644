"""Jobs over the customer documents: document queries, text collation and
the key-checked customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.functions.collation import collated_groups
from dimflow.operators import documents
from dimflow.operators.keys import split_by_key
from dimflow.sources.tables import CUSTOMER_DOCS, read_source
from dimflow.warehouse.catalog import ensure_database, new_run_database, save_table


def customer_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer documents, one row per document."""
    return read_source(spark, source_dir, CUSTOMER_DOCS)


def loyal_customers_not_mr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with loyalty tier 3 or more whose title is not ``Mr.``,
    keeping id, last name and title."""
    return documents.find(
        customer_documents(spark, source_dir),
        condition={"profile.loyalty_tier": {"$gte": 3}, "Title": {"$ne": "Mr."}},
        projection={"CustomerID": 1, "LastName": 1, "Title": 1},
    )


def customers_without_vip_or_bulk_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with neither a vip nor a bulk tag, without the notes,
    profile and tags fields."""
    return documents.find(
        customer_documents(spark, source_dir),
        condition={"tags": {"$nin": ["vip", "bulk"]}},
        projection={"Notes": 0, "profile": 0, "tags": 0},
    )


def customers_by_latest_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, newest change first, numbered."""
    return documents.find(
        customer_documents(spark, source_dir),
        projection={"CustomerID": 1, "ModifiedDate": 1, "LastName": 1},
        sort=[("ModifiedDate", -1), ("CustomerID", 1), ("LastName", 1)],
    )


def business_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reseller, corporate or vip-tagged customers by company, numbered."""
    return documents.find(
        customer_documents(spark, source_dir),
        condition={
            "$or": [{"profile.segment": {"$in": ["reseller", "corporate"]}}, {"tags": "vip"}]
        },
        projection={"CustomerID": 1, "CompanyName": 1, "profile.segment": "segment"},
        sort=[("CompanyName", 1), ("CustomerID", 1), ("segment", 1)],
    )


def last_name_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer last names grouped ignoring case and accents."""
    return collated_groups(customer_documents(spark, source_dir), "LastName", "CustomerID", "last_name")


def load_customer_dimension_with_quarantine(
    spark: SparkSession,
    source_dir: str,
    database: str | None = None,
    dimension_table: str = "dim_customer",
    quarantine_table: str = "dim_customer_quarantine",
    location: str | None = None,
) -> DataFrame:
    """Store documents with a single non-NULL ``CustomerID`` as the customer
    dimension and the others apart; returns the stored quarantine.

    Without a ``database`` name each run stores into a new one, so earlier results
    stay readable."""
    database = database or new_run_database(spark, "sales_dw")
    passing, failing = split_by_key(customer_documents(spark, source_dir), "CustomerID")
    ensure_database(spark, database, location=location)
    save_table(passing, database, dimension_table)
    save_table(failing.select("CustomerID", "ModifiedDate", "reason"), database, quarantine_table)
    return spark.table(f"{database}.{quarantine_table}")


LOYAL_CUSTOMERS_NOT_MR_SQL = """
SELECT CustomerID, LastName, Title FROM customer_docs
WHERE profile.loyalty_tier >= 3 AND (Title IS NULL OR Title <> 'Mr.')
"""

CUSTOMERS_WITHOUT_VIP_OR_BULK_TAGS_SQL = """
SELECT CustomerID, NameStyle, Title, FirstName, MiddleName, LastName, Suffix, CompanyName,
       SalesPerson, EmailAddress, Phone, ModifiedDate
FROM customer_docs
WHERE NOT coalesce(list_has_any(tags, ['vip', 'bulk']), false)
"""

CUSTOMERS_BY_LATEST_CHANGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ModifiedDate DESC NULLS LAST, CustomerID ASC NULLS FIRST,
            LastName ASC NULLS FIRST) AS BIGINT) AS position, CustomerID, ModifiedDate, LastName
FROM customer_docs
"""

BUSINESS_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CompanyName ASC NULLS FIRST, CustomerID ASC NULLS FIRST,
            segment ASC NULLS FIRST) AS BIGINT) AS position, CustomerID, CompanyName, segment
FROM (SELECT CustomerID, CompanyName, profile.segment AS segment FROM customer_docs
      WHERE coalesce(profile.segment IN ('reseller', 'corporate'), false)
         OR coalesce(list_contains(tags, 'vip'), false)) found
"""

LAST_NAME_GROUPS_SQL = """
SELECT min(LastName) AS last_name, COUNT(*) AS documents, COUNT(DISTINCT CustomerID) AS customers
FROM customer_docs
GROUP BY lower(strip_accents(LastName))
"""

CUSTOMER_KEY_QUARANTINE_SQL = """
SELECT CustomerID, ModifiedDate,
       CASE WHEN CustomerID IS NULL THEN 'null key' ELSE 'repeated key' END AS reason
FROM customer_docs
WHERE CustomerID IS NULL
   OR CustomerID IN (SELECT CustomerID FROM customer_docs GROUP BY CustomerID HAVING COUNT(*) > 1)
"""
