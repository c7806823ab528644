"""Streaming ingestion of landed order files: raw, bronze and silver.

Order lines land as files that each hold one JSON array of records, in
dated folders under a landing folder.  The pipeline stages are:

* **raw** -- a file stream over the landing folder, parsed with the
  tracked schema in permissive mode: a value that does not fit its type
  becomes NULL, and the other fields and records of the array file are
  kept.
* **bronze** -- raw rows plus ``receipt_time`` (processing time) and
  ``source_file`` (the file's full path), captured at the file scan.
* **silver** -- the bronze stream joined to static dimensions as the sales
  star joins them (stateless stream-static joins), with lineage kept.

Each stage appends to a catalog table through its own checkpoint, so a
stopped job resumes without loss or repeats, and a rerun with no new files
adds nothing.  ``availableNow`` drains what has landed and stops; a long
running job can pass a processing-time trigger instead.

Schema tracking: the schema is inferred once over the files that have
landed, hints override named columns, and the result is stored at a schema
location.  Later starts reuse the stored schema (new fields are ignored)
until a refresh adds the fields seen since.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dimflow.functions.schema import (
    infer_json_schema,
    parse_hints,
    schema_from_text,
    schema_to_text,
)
from dimflow.operators.joins import DEFAULT_BROADCAST_ROWS, DEFAULT_ROWS_PER_TASK
from dimflow.operators.star import Dimensions, star_fact

# Type hints for the order records: the warehouse's 26 hints, widened where
# narrower types lose data (ids are 64-bit, the line total is an exact
# decimal, the online flag is a boolean).
ORDER_HINTS = (
    "SalesOrderID BIGINT, RevisionNumber TINYINT, OrderDate TIMESTAMP, DueDate TIMESTAMP, "
    "ShipDate TIMESTAMP, Status TINYINT, OnlineOrderFlag BOOLEAN, SalesOrderNumber STRING, "
    "PurchaseOrderNumber STRING, AccountNumber STRING, CustomerID BIGINT, ShipToAddressID BIGINT, "
    "BillToAddressID BIGINT, ShipMethod STRING, SubTotal FLOAT, TaxAmt FLOAT, Freight FLOAT, "
    "TotalDue FLOAT, SalesOrderDetailID BIGINT, OrderQty SMALLINT, ProductID BIGINT, "
    "UnitPrice FLOAT, UnitPriceDiscount FLOAT, LineTotal DECIMAL(18,2), rowguid STRING, "
    "ModifiedDate TIMESTAMP"
)

# The same with the free-text comment, which only later files carry.
RECORD_HINTS = ORDER_HINTS + ", Comment STRING"

# Field order of a landed order record; fields outside it follow.
ORDER_RECORD_COLUMNS = [
    "SalesOrderDetailID", "SalesOrderID", "RevisionNumber", "OrderDate", "DueDate", "ShipDate",
    "Status", "OnlineOrderFlag", "SalesOrderNumber", "PurchaseOrderNumber", "AccountNumber",
    "CustomerID", "ShipToAddressID", "BillToAddressID", "ShipMethod", "SubTotal", "TaxAmt",
    "Freight", "TotalDue", "OrderQty", "ProductID", "UnitPrice", "UnitPriceDiscount", "LineTotal",
    "rowguid", "ModifiedDate", "Comment",
]

RAW_VIEW = "orders_raw_tempview"
# Landed files taken per micro-batch: a backlog drains in bounded batches.
DEFAULT_FILES_PER_TRIGGER = 1000


def decoded_path(path: Column) -> Column:
    """A scanned file's path as the file system names it; scans give it URL-encoded."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(F.contains(path, F.lit("%")), decoded).otherwise(path)


def declared_order_schema() -> StructType:
    """The full order record schema, declared rather than inferred: the
    hinted fields plus the free-text ``Comment``."""
    return record_order(parse_hints(RECORD_HINTS))


def record_order(schema: StructType) -> StructType:
    """Put known record fields first, in landed order."""
    known = [schema[c] for c in ORDER_RECORD_COLUMNS if c in schema.names]
    rest = [f for f in schema.fields if f.name not in ORDER_RECORD_COLUMNS]
    return StructType(known + rest)


def infer_order_schema(
    spark: SparkSession, landing: str, hints: str | None = ORDER_HINTS
) -> StructType | None:
    """Infer the record schema over every landed file, hints applied.

    Returns None while nothing has landed.
    """
    try:
        schema = infer_json_schema(spark, landing.rstrip("/"), hints, multi_line=True, recursive=True)
    except AnalysisException:
        return None
    return record_order(schema)


class SchemaLocation:
    """Versions of a stream's schema stored as text datasets under a folder.

    Each version is a new sub-folder; nothing is overwritten or removed.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def latest(self) -> tuple[int, StructType] | None:
        try:
            rows = self.spark.read.text(self.location).select("value", "version").collect()
        except AnalysisException:
            return None
        if not rows:
            return None
        version, text = max((int(r["version"]), r["value"]) for r in rows)
        return version, schema_from_text(text)

    def store(self, version: int, schema: StructType) -> None:
        (
            self.spark.createDataFrame([(schema_to_text(schema),)], "value string")
            .coalesce(1)
            .write.mode("errorifexists")
            .text(f"{self.location}/version={version:05d}")
        )


def tracked_schema(
    spark: SparkSession,
    landing: str,
    schema_location: str,
    hints: str | None = ORDER_HINTS,
    refresh: bool = False,
) -> StructType | None:
    """The stored stream schema, inferring and storing it on first start.

    ``refresh`` infers again over everything landed and stores a new version
    that adds the new fields (stored fields keep their types).  While
    nothing has landed there is nothing to infer: None, and nothing stored.
    """
    store = SchemaLocation(spark, schema_location)
    latest = store.latest()
    if latest is not None and not refresh:
        return latest[1]
    inferred = infer_order_schema(spark, landing, hints)
    if inferred is None:
        return latest[1] if latest is not None else None
    if latest is None:
        store.store(1, inferred)
        return inferred
    version, stored = latest
    merged = StructType(stored.fields + [f for f in inferred.fields if f.name not in stored.names])
    store.store(version + 1, merged)
    return merged


def read_landed_orders(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    view_name: str | None = RAW_VIEW,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    lineage: bool = False,
) -> DataFrame:
    """A stream of order records from files landing under ``landing``.

    Each new file is read once (the checkpoint of the query that consumes
    the stream records which).  With ``lineage`` the rows carry
    ``receipt_time`` and ``source_file``.  With ``view_name`` the raw stream
    is also exposed under that session view.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.json(landing)
    cols = [F.col("`" + f.name.replace("`", "``") + "`") for f in schema.fields]
    if lineage:
        cols += [
            F.current_timestamp().alias("receipt_time"),
            decoded_path(F.col("_metadata.file_path")).alias("source_file"),
        ]
    typed = records.select(*cols)
    if view_name:
        typed.createOrReplaceTempView(view_name)
    return typed


def has_fields(schema: StructType) -> Column:
    """Whether a row holds any value of a record; what can't be parsed has none."""
    return reduce(Column.__or__, [F.col("`" + f.name.replace("`", "``") + "`").isNotNull() for f in schema.fields])


def bronze_orders(spark: SparkSession, landing: str, schema: StructType) -> DataFrame:
    """Raw order records plus receipt time and source file."""
    rows = read_landed_orders(spark, landing, schema, view_name="orders_bronze_tempview", lineage=True)
    return rows.where(has_fields(schema))


def unreadable_files(spark: SparkSession, landing: str, schema: StructType, known: DataFrame) -> DataFrame:
    """Landed files whose content can't be parsed, and when that was found.

    ``known`` lists the ``source_file`` of every file that needs no look, such as those with
    rows in the bronze table.  The others are few: broken files and empty ones, and only they are
    read here.  A file that is cut off gives no records, so it has to land again, under a new name.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
    unknown = listing.select(F.col("path").alias("source_file")).join(known, "source_file", "left_anti")
    # names of files without a record, with the signs escaped that would make them patterns
    paths = [re.sub(r"([\[\]{}*?\\])", r"\\\1", row["source_file"]) for row in unknown.collect()]
    if not paths:
        return spark.createDataFrame([], "source_file string, receipt_time timestamp")
    rows = spark.read.schema(schema).option("multiLine", "true").option("mode", "PERMISSIVE").json(paths)
    found = rows.groupBy(decoded_path(F.col("_metadata.file_path")).alias("source_file")).agg(F.max(has_fields(schema)).alias("readable"))
    return found.where("NOT readable").select("source_file", F.current_timestamp().alias("receipt_time"))


def silver_orders(
    bronze: DataFrame,
    dims: Dimensions,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    stored_bronze: DataFrame | None = None,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """The sales star over a stream of bronze rows, lineage kept.

    ``stored_bronze`` (the bronze table as a batch frame) is where hot keys
    are counted when a dimension is too large to broadcast.
    """
    return star_fact(
        bronze, dims, lineage=True, max_broadcast_rows=max_broadcast_rows,
        rows_per_task=rows_per_task, key_sample=stored_bronze,
    )


def append_to_table(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to catalog table ``table`` through ``checkpoint``.

    With ``available_now`` the query drains what has landed and stops
    (``wait`` for it with ``drain``); otherwise it runs on a processing-time
    trigger until stopped.  The table is queryable by name while it runs.
    """
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.toTable(table)


def drain(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def relative_file(source_file, landing_root: str):
    """A lineage path relative to the landing root folder."""
    root = landing_root.rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return F.regexp_extract(source_file, re.escape(root) + r"/(.*)$", 1)


def rows_per_file(bronze: DataFrame, landing_root: str) -> DataFrame:
    """Bronze rows per source file, and how many lack a receipt time."""
    return bronze.groupBy(relative_file(F.col("source_file"), landing_root).alias("batch_file")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("receipt_time").isNull()).alias("missing_receipt"),
    )


def landing_manifest(spark: SparkSession, landing: str, landing_root: str) -> DataFrame:
    """Every landed file with its stored size and its number of records.

    The listing reads only file metadata; the record count parses each file
    once (one task per file) with a one-field schema.  Empty files are
    listed with zero records.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(landing)
        .select(F.col("path"), F.col("length").alias("size_bytes"))
    )
    records = (
        spark.read.schema("SalesOrderDetailID string")
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .json(landing)
        .groupBy(F.col("_metadata.file_path").alias("scanned"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(decoded_path(F.col("scanned")).alias("path"), "records")
    )
    return listing.join(records, "path", "left").select(
        relative_file(F.col("path"), landing_root).alias("batch_file"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
    )


def reconcile_landing(
    manifest: DataFrame, bronze: DataFrame, silver: DataFrame, landing_root: str
) -> DataFrame:
    """Per landed file: records in the file, bronze rows and silver rows."""

    def per_file(df: DataFrame, name: str) -> DataFrame:
        # names are taken apart once a file, not once a row
        files = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
        return files.groupBy(relative_file(F.col("source_file"), landing_root).alias("batch_file")).agg(
            F.sum("rows").alias(name)
        )

    return (
        manifest.select("batch_file", F.col("records").alias("file_records"))
        .join(per_file(bronze, "bronze_rows"), "batch_file", "left")
        .join(per_file(silver, "silver_rows"), "batch_file", "left")
        .select(
            "batch_file",
            "file_records",
            F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint").alias("bronze_rows"),
            F.coalesce(F.col("silver_rows"), F.lit(0)).cast("bigint").alias("silver_rows"),
        )
    )


def table_stream(
    spark: SparkSession, table: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """A stream of the rows appended to a catalog table."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.table(table)
