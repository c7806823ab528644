"""The streaming sales job: landed order files to bronze and silver tables,
then the customer-month report in batch over silver.

Dimensions are stored before the streams start and do not change while
they run.  The bronze stream appends every landed record with its lineage;
the silver stream reads the rows appended to bronze and joins them to the
dimensions.  Both drain what has landed (``availableNow``) and record their
progress in their own checkpoint, so the job can be stopped and started
again: files already processed are never read twice and none is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimflow.operators.reports import customer_month_report
from dimflow.operators.star import Dimensions
from dimflow.streaming.orders import (
    RECORD_HINTS,
    append_to_table,
    bronze_orders,
    declared_order_schema,
    drain,
    relative_file,
    rows_per_file,
    silver_orders,
    table_stream,
    tracked_schema,
    unreadable_files,
)
from dimflow.warehouse.catalog import create_table_as_select_if_absent, qualified, save_table


@dataclass(frozen=True)
class StreamLayout:
    """Where one streaming job keeps its tables, checkpoints and schema."""

    database: str
    landing: str
    checkpoint_root: str
    bronze_table: str = "orders_bronze"
    silver_table: str = "fact_orders_silver"
    quarantine_table: str = "orders_unreadable"

    @property
    def bronze(self) -> str:
        return qualified(self.database, self.bronze_table)

    @property
    def silver(self) -> str:
        return qualified(self.database, self.silver_table)

    @property
    def quarantine(self) -> str:
        return qualified(self.database, self.quarantine_table)

    def checkpoint(self, stage: str) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/{stage}"

    @property
    def schema_location(self) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/schema"


def run_bronze(spark: SparkSession, layout: StreamLayout) -> str:
    """Drain landed files into the bronze table, and list unreadable ones apart.

    A first start before any file has landed creates an empty table of the
    declared record schema; there is no schema to track yet.
    """
    schema = tracked_schema(spark, layout.landing, layout.schema_location, RECORD_HINTS)
    if schema is None:
        empty = spark.createDataFrame([], declared_order_schema().add("receipt_time", "timestamp").add("source_file", "string"))
        create_table_as_select_if_absent(spark, layout.database, layout.bronze_table, empty)
        return layout.bronze
    drain(append_to_table(bronze_orders(spark, layout.landing, schema), layout.bronze, layout.checkpoint("bronze")))
    quarantine_unreadable(spark, layout, schema)
    return layout.bronze


def quarantine_unreadable(spark: SparkSession, layout: StreamLayout, schema: StructType) -> None:
    """List landed files that can't be parsed in the quarantine table, each once however often this runs."""
    create_table_as_select_if_absent(
        spark, layout.database, layout.quarantine_table, spark.createDataFrame([], "source_file string, receipt_time timestamp")
    )
    known = spark.table(layout.bronze).select("source_file").distinct().unionAll(spark.table(layout.quarantine).select("source_file"))
    save_table(unreadable_files(spark, layout.landing, schema, known), layout.database, layout.quarantine_table, mode="append")


def landing_recovery(
    spark: SparkSession, layout: StreamLayout, first_rows: DataFrame, landing_root: str, redelivered: str = "redelivered/"
) -> DataFrame:
    """What became of each file of a first delivery, some of which landed again in the folder ``redelivered``.

    ``first_rows`` is :func:`deliveries` as it was before.  ``final_rows`` adds the rows of a file's second delivery.
    """
    later = deliveries(spark, layout, landing_root)
    original = F.when(F.col("batch_file").startswith(redelivered), F.substring("batch_file", len(redelivered) + 1, 1 << 30))
    totals = later.groupBy(F.coalesce(original, "batch_file").alias("batch_file")).agg(F.sum("rows").alias("final_rows"))
    first = first_rows.select("batch_file", "quarantined", F.col("rows").alias("first_rows"))
    return first.join(totals, "batch_file").select("batch_file", "quarantined", "first_rows", "final_rows")


def deliveries(spark: SparkSession, layout: StreamLayout, landing_root: str) -> DataFrame:
    """``batch_file, quarantined, rows`` for each landed file that is in the bronze or the quarantine table."""
    broken = spark.table(layout.quarantine).select(
        relative_file(F.col("source_file"), landing_root).alias("batch_file"), F.lit(True).alias("quarantined"), F.lit(0).cast("long").alias("rows")
    )
    sound = rows_per_file(spark.table(layout.bronze), landing_root).select("batch_file", F.lit(False).alias("quarantined"), "rows")
    return sound.unionAll(broken)


def run_silver(spark: SparkSession, layout: StreamLayout, dims: Dimensions) -> str:
    """Drain rows appended to bronze into the silver fact table.

    Hot keys for salting are counted on what bronze holds at the start.  Every micro-batch reads the
    dimensions anew, so all rows that wait are taken in one.
    """
    waiting = table_stream(spark, layout.bronze, max_files_per_trigger=None)
    stream = silver_orders(waiting, dims, stored_bronze=spark.table(layout.bronze))
    drain(append_to_table(stream, layout.silver, layout.checkpoint("silver")))
    return layout.silver


def run_order_streams(spark: SparkSession, layout: StreamLayout, dims: Dimensions) -> tuple[str, str]:
    """Bronze, then silver, each until everything landed is processed."""
    return run_bronze(spark, layout), run_silver(spark, layout, dims)


def streaming_sales_report(spark: SparkSession, layout: StreamLayout, dims: Dimensions) -> DataFrame:
    """Run both streams to the end, then report from the stored silver table."""
    _, silver = run_order_streams(spark, layout, dims)
    return customer_month_report(spark.table(silver))
