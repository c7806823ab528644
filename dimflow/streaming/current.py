"""A table of the current version of every order line, kept up to date from the landed files.

Each micro-batch is stored as it arrives in a partition of its own, so a batch that is
replayed after a stop replaces itself.  The current version is the greatest record
of a line, which doesn't depend on the order of arrival, nor on how often a record arrives.
The table's name is a view over the last snapshot and the changes since; a new snapshot folds them in.
Only lines that changed since the snapshot are compared again; the others are read as they stand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimflow.streaming.orders import ORDER_RECORD_COLUMNS, drain, has_fields, read_landed_orders
from dimflow.warehouse.catalog import create_table_as_select_if_absent, qualified, save_table, table_exists

LINE_KEY = ["SalesOrderID", "SalesOrderDetailID"]


def current_lines(records: DataFrame) -> DataFrame:
    """One whole record for each order line: the highest revision, then the latest change.

    Records still tied compare column by column with NULL lowest.  Each task keeps
    one record a line before the shuffle, so repeats of a line don't pile up.
    """
    columns = [c for c in ORDER_RECORD_COLUMNS if c in records.columns]
    record = F.struct(F.col("RevisionNumber").alias("_revision"), F.col("ModifiedDate").alias("_modified"), *columns)
    greatest = records.groupBy(*[F.col(c).alias(f"_{c}") for c in LINE_KEY]).agg(F.max(record).alias("record"))
    return greatest.select(*[f"record.{c}" for c in columns])


def _describe_current(spark: SparkSession, database: str, table: str, snapshot: str | None, after: int) -> None:
    """Point the view ``table`` at a snapshot and the batches after it; both are noted in its properties."""
    columns = ", ".join(ORDER_RECORD_COLUMNS)
    changes = f"{qualified(database, f'{table}_changes')} WHERE batch > {after}"
    source, unchanged = f"SELECT {columns} FROM {changes}", ""
    if snapshot:
        stored = f"SELECT {', '.join(f's.{c}' for c in ORDER_RECORD_COLUMNS)} FROM {qualified(database, snapshot)} s"
        changed = f"JOIN (SELECT {', '.join(LINE_KEY)} FROM {changes}) c ON {' AND '.join(f's.{c} <=> c.{c}' for c in LINE_KEY)}"
        source = f"{source} UNION ALL {stored} LEFT SEMI {changed}"
        unchanged = f" UNION ALL {stored} LEFT ANTI {changed}"
    record = ", ".join(["RevisionNumber AS _revision", "ModifiedDate AS _modified", *ORDER_RECORD_COLUMNS])
    fields = ", ".join(f"record.{c}" for c in ORDER_RECORD_COLUMNS)
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(database, table)} TBLPROPERTIES ('snapshot' = '{snapshot or ''}', 'after' = '{after}') AS "
        f"SELECT {fields} FROM (SELECT max(struct({record})) AS record FROM ({source}) GROUP BY {', '.join(LINE_KEY)}){unchanged}"
    )


def update_current_lines(
    spark: SparkSession, landing: str, schema: StructType, database: str, checkpoint: str,
    table: str = "current_order_lines", max_files_per_trigger: int = 1000,
) -> str:
    """Take in every file that has landed since the last run, and return the name of the current table.

    Keep or discard the checkpoint together with the tables.
    """
    changes = f"{table}_changes"
    empty = spark.createDataFrame([], schema).select(*ORDER_RECORD_COLUMNS).withColumn("batch", F.lit(0).cast("long")).limit(0)
    if not table_exists(spark, database, changes):
        save_table(empty, database, changes, partition_by=["batch"])
    if not table_exists(spark, database, table):
        _describe_current(spark, database, table, None, -1)

    def store(batch: DataFrame, number: int) -> None:
        batch.select(ORDER_RECORD_COLUMNS).createOrReplaceTempView("latest_order_lines")
        batch.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {qualified(database, changes)} PARTITION (batch = {number}) SELECT * FROM latest_order_lines"
        )

    records = read_landed_orders(spark, landing, schema, view_name=None, max_files_per_trigger=max_files_per_trigger)
    writer = records.where(has_fields(schema)).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    drain(writer.trigger(availableNow=True).start())
    spark.catalog.refreshTable(qualified(database, changes))  # a replayed batch has new files
    return qualified(database, table)


def snapshot_current_lines(spark: SparkSession, database: str, table: str = "current_order_lines") -> str | None:
    """Store the current version of every line in a new snapshot, which the view reads from then on.

    Run it when reading the changes gets slow.  The view changes last, so a stop in between leaves it
    valid.  Earlier snapshots stay for readers that still use them.  Without new changes nothing is stored.
    """
    known = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {qualified(database, table)}").collect()}
    newest = spark.table(qualified(database, f"{table}_changes")).agg(F.max("batch")).first()[0]
    if newest is None or newest <= int(known["after"]):
        return None
    snapshot = f"{table}_{newest}_{uuid.uuid4().hex[:8]}"
    save_table(spark.table(qualified(database, table)), database, snapshot)
    _describe_current(spark, database, table, snapshot, newest)
    return snapshot


CURRENT_LINES_SQL = f"""
SELECT {', '.join(ORDER_RECORD_COLUMNS)}
FROM order_lines
QUALIFY row_number() OVER (
    PARTITION BY SalesOrderID, SalesOrderDetailID
    ORDER BY RevisionNumber DESC NULLS LAST, ModifiedDate DESC NULLS LAST,
             {', '.join(f'{c} DESC NULLS LAST' for c in ORDER_RECORD_COLUMNS)}) = 1
"""
