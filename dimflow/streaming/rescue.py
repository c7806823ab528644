"""A bronze table that loses no value: what doesn't fit its column's type is kept beside the row.

Every field is parsed as a variant, which holds any JSON value, and brought to its declared type
afterwards, so each file is parsed once.  A value that doesn't fit is NULL in its column and appears in the row's
``rescued`` array with the field's name and the value as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, IntegralType, StructField, StructType, VariantType

from dimflow.streaming.orders import DEFAULT_FILES_PER_TRIGGER, append_to_table, drain, has_fields, read_landed_orders, relative_file

RESCUED = "rescued"


def _typed(field: StructField) -> Column:
    """The field's value in its declared type, or NULL if that would change it."""
    raw = F.col("`" + field.name.replace("`", "``") + "`")
    value = F.try_variant_get(raw, "$", field.dataType.simpleString())
    if isinstance(field.dataType, (IntegralType, DecimalType)):
        # a plain cast would round 2.5 to a whole number; whole numbers need no second look
        return F.when((F.schema_of_variant(raw) == "BIGINT") | (F.try_variant_get(raw, "$", "decimal(38,12)") == value), value)
    if isinstance(field.dataType, BooleanType):
        return F.when(F.schema_of_variant(raw) == "BOOLEAN", value)
    return value


def with_rescued_values(records: DataFrame, schema: StructType) -> DataFrame:
    """Bring variant columns to the types of ``schema`` and add the array ``rescued``.

    Its elements are structs ``field, value``; text comes without its quotes.  It is empty where every value
    fits.  Missing fields and JSON nulls are NULL and count as fitting.  Other columns stay.
    """
    names = {field.name: f"_typed_{number}" for number, field in enumerate(schema.fields)}
    others = [F.col(c) for c in records.columns if c not in schema.names]
    # each value is brought to its type once, and only those left without one are looked at as text
    typed = records.select("*", *[_typed(field).alias(names[field.name]) for field in schema.fields])
    misfits = []
    for name in schema.names:
        written = F.try_variant_get(F.col("`" + name.replace("`", "``") + "`"), "$", "string")
        misfit = F.struct(F.lit(name).alias("field"), written.alias("value"))
        misfits.append(F.when(F.col(names[name]).isNull() & written.isNotNull(), misfit))
    return typed.select(*[F.col(names[n]).alias(n) for n in schema.names], F.array_compact(F.array(*misfits)).alias(RESCUED), *others)


def rescue_bronze(
    spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> str:
    """Append every file that has landed since the last run to the bronze ``table``, and return its name.

    Rows carry ``receipt_time`` and ``source_file``.  Files that can't be parsed give no rows.
    """
    variants = StructType([StructField(f.name, VariantType()) for f in schema.fields])
    records = read_landed_orders(spark, landing, variants, None, max_files_per_trigger, lineage=True)
    drain(append_to_table(with_rescued_values(records.where(has_fields(variants)), schema), table, checkpoint))
    return table


def rescued_values(bronze: DataFrame, landing_root: str, key: str = "SalesOrderDetailID") -> DataFrame:
    """One row for each value that didn't fit: the row's ``key``, its file below ``landing_root``, field and value."""
    values = bronze.select(key, relative_file(F.col("source_file"), landing_root).alias("batch_file"), F.explode(RESCUED).alias("found"))
    return values.select(key, "batch_file", "found.field", "found.value")
