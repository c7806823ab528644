"""Schema inference with type hints, and schema storage.

JSON carries no types for timestamps, small integers or decimals, so a
reader infers what it can from the data and a caller's hints override
named columns.  Hinted columns come first, in hint order, then the other
inferred columns; a hinted column the data never shows is still declared.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType


def parse_hints(hints: str | StructType | None) -> StructType:
    """Hints as a ``StructType``, from a DDL string such as
    ``"OrderDate TIMESTAMP, LineTotal DECIMAL(18,2)"``."""
    if hints is None:
        return StructType([])
    if isinstance(hints, StructType):
        return hints
    return StructType.fromDDL(hints)


def apply_hints(inferred: StructType, hints: str | StructType | None) -> StructType:
    """Override the types of hinted top-level columns of an inferred schema."""
    hinted = parse_hints(hints)
    hinted_names = {f.name for f in hinted.fields}
    fields = [StructField(f.name, f.dataType, True, f.metadata) for f in hinted.fields]
    fields += [f for f in inferred.fields if f.name not in hinted_names]
    return StructType(fields)


def infer_json_schema(
    spark: SparkSession,
    paths: str | list[str],
    hints: str | StructType | None = None,
    multi_line: bool = True,
    sampling_ratio: float = 1.0,
    recursive: bool = False,
) -> StructType:
    """Infer the schema of JSON files (a distributed pass) and apply hints.

    ``multi_line`` reads each file as one JSON document or array, as landed
    exports are; JSON Lines need ``multi_line=False``.  ``recursive`` reads
    files in nested folders (dated landing folders).
    """
    reader = spark.read.option("multiLine", str(multi_line).lower())
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if sampling_ratio < 1.0:
        reader = reader.option("samplingRatio", str(sampling_ratio))
    inferred = reader.json(paths).schema
    inferred = StructType([f for f in inferred.fields if f.name != "_corrupt_record"])
    return apply_hints(inferred, hints)


def schema_to_text(schema: StructType) -> str:
    """A schema as JSON text, for storing at a schema location."""
    return schema.json()


def schema_from_text(text: str) -> StructType:
    """The schema stored by ``schema_to_text``."""
    return StructType.fromJson(json.loads(text))


def schema_table(schema: StructType) -> list[tuple[str, str]]:
    """Column names with lower-case SQL type names."""
    return [(f.name, f.dataType.simpleString().lower()) for f in schema.fields]
