"""Warehouse databases and tables in the Spark catalog.

Tables are stored as Parquet by default; every writer takes a ``fmt`` so a
cluster with a transactional table format can pass its name instead.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
WRITE_MODES = ("overwrite", "append")


def quote(name: str) -> str:
    """Backtick-quote one identifier part."""
    return "`" + name.replace("`", "``") + "`"


def check_identifier(name: str, what: str = "name") -> str:
    """Refuse names Spark cannot use unquoted in every statement (hyphens,
    spaces, dots)."""
    if not _IDENTIFIER.match(name or ""):
        raise ValueError(f"invalid {what} {name!r}: use letters, digits and underscores")
    return name


def qualified(database: str, table: str) -> str:
    """A quoted ``database.table`` name, both parts checked."""
    return f"{quote(check_identifier(database, 'database name'))}.{quote(check_identifier(table, 'table name'))}"


def _sql_string(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(
    spark: SparkSession,
    name: str,
    comment: str | None = None,
    location: str | None = None,
    properties: dict[str, str] | None = None,
    if_not_exists: bool = True,
) -> None:
    """Create a warehouse database with optional comment, location and properties."""
    check_identifier(name, "database name")
    parts = ["CREATE DATABASE"]
    if if_not_exists:
        parts.append("IF NOT EXISTS")
    parts.append(quote(name))
    if comment is not None:
        parts.append(f"COMMENT {_sql_string(comment)}")
    if location is not None:
        parts.append(f"LOCATION {_sql_string(location)}")
    if properties:
        props = ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in properties.items())
        parts.append(f"WITH DBPROPERTIES ({props})")
    spark.sql(" ".join(parts))


def fresh_database_location(spark: SparkSession, name: str) -> str:
    """A new folder for a database under the session's warehouse folder.

    The name carries a time stamp and a random part, so it never collides
    with files a catalog has forgotten (an in-memory catalog forgets its
    tables when the session ends, while their folders stay).
    """
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/{check_identifier(name, 'database name')}-{stamp}-{uuid.uuid4().hex[:8]}.db"


def ensure_database(
    spark: SparkSession,
    name: str,
    comment: str | None = None,
    location: str | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Use database ``name`` if the catalog has it, else create it.

    A new database without an explicit location gets a fresh folder.
    """
    check_identifier(name, "database name")
    if spark.catalog.databaseExists(name):
        return
    create_database(
        spark, name, comment, location or fresh_database_location(spark, name), properties
    )


def new_run_database(spark: SparkSession, prefix: str, comment: str | None = None) -> str:
    """Create a database with a name and folder no earlier run used.

    Jobs that must start from an empty warehouse (rebuilds, audits of
    exactly the tables they load) use one per run.
    """
    name = f"{check_identifier(prefix, 'database prefix')}_{uuid.uuid4().hex[:10]}"
    create_database(spark, name, comment, fresh_database_location(spark, name), if_not_exists=False)
    return name


def drop_database(spark: SparkSession, name: str) -> None:
    """Drop a database with all its tables, if it exists."""
    check_identifier(name, "database name")
    spark.sql(f"DROP DATABASE IF EXISTS {quote(name)} CASCADE")


def save_table(
    df: DataFrame,
    database: str,
    table: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> str:
    """Store ``df`` as a catalog table, replacing or appending to it.

    An unknown mode is an error rather than a silent no-op.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {WRITE_MODES}")
    name = qualified(database, table)
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return name


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    """Whether the catalog has ``database.table``."""
    return spark.catalog.tableExists(f"{quote(database)}.{quote(table)}")


def create_table_as_select_if_absent(
    spark: SparkSession,
    database: str,
    table: str,
    query: DataFrame,
    comment: str | None = None,
    location: str | None = None,
    fmt: str = "parquet",
) -> bool:
    """Store a query result as a table with a comment and location, unless
    the table exists.  Returns whether a table was created.

    The query is exposed under a temporary view name so the statement is a
    plain ``CREATE TABLE IF NOT EXISTS ... AS SELECT``.
    """
    name = qualified(database, table)
    view = f"__ctas_source_{check_identifier(database)}_{check_identifier(table)}"
    existed = table_exists(spark, database, table)
    query.createOrReplaceTempView(view)
    try:
        clauses = [f"CREATE TABLE IF NOT EXISTS {name} USING {fmt}"]
        if comment is not None:
            clauses.append(f"COMMENT {_sql_string(comment)}")
        if location is not None:
            clauses.append(f"LOCATION {_sql_string(location)}")
        clauses.append(f"AS SELECT * FROM {quote(view)}")
        spark.sql(" ".join(clauses))
    finally:
        spark.catalog.dropTempView(view)
    return not existed


def table_comment(spark: SparkSession, database: str, table: str) -> str | None:
    """The comment stored in a table's metadata, if any."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}").collect():
        if row["col_name"] == "Comment":
            return row["data_type"]
    return None


def table_location(spark: SparkSession, database: str, table: str) -> str | None:
    """Where a table's files are stored, from its catalog metadata."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None
