"""Document queries: a condition document, a projection and a sort.

Conditions use the operators of document databases and become one Spark
``Column``, so they run inside the scan's generated code and, where they
are plain comparisons, reach the Parquet reader as pushed filters:

* ``{"field": value}`` or ``{"field": {"$eq": value}}`` -- equal; a list
  field equals a value when any element does;
* ``$ne``, ``$gt``, ``$gte``, ``$lt``, ``$lte``, ``$in``, ``$nin``;
* ``{"$and": [...]}``, ``{"$or": [...]}``; several keys in one document
  must all hold;
* dotted paths such as ``"profile.loyalty_tier"`` reach into nested
  fields.

A missing field reads as NULL: it fails ``$eq``, the ordering operators
and ``$in``, and passes ``$ne`` and ``$nin``; equality with ``None``
matches exactly the missing or NULL fields.  Any other operator raises.

Scalar fields become plain SQL predicates, so Parquet scans receive them as
pushed filters.  Only orderings may be NULL where a field is missing; a filter
treats that as false, and they are never negated, so the result is that of
two-valued logic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from dimflow.operators.ordering import number_rows

_COMPARISONS = {"$gt", "$gte", "$lt", "$lte"}
_SUPPORTED = {"$eq", "$ne", "$in", "$nin"} | _COMPARISONS


def _path_column(path: str) -> Column:
    return F.col(".".join("`" + part.replace("`", "``") + "`" for part in path.split(".")))


def _path_type(schema: StructType, path: str) -> DataType:
    current: DataType = schema
    for part in path.split("."):
        if not isinstance(current, StructType) or part not in current.names:
            raise KeyError(f"unknown document field {path!r}")
        current = current[part].dataType
    return current


def _any_element(values: Column, predicate) -> Column:
    """True when some element satisfies ``predicate``; NULL elements do not."""
    return F.coalesce(F.exists(values, lambda x: F.coalesce(predicate(x), F.lit(False))), F.lit(False))


def _equals_any(col: Column, values: list[Any], is_list: bool) -> Column:
    """True when the field equals one of ``values``; never NULL.

    ``None`` stands for a missing field, and a list field also equals what any of its
    elements does.
    """
    known = [v for v in values if v is not None]
    missing = len(known) < len(values)
    if is_list:
        hit = _any_element(col, lambda x: x.isin(known)) if known else F.lit(False)
        return hit | col.isNull() | F.coalesce(F.exists(col, lambda x: x.isNull()), F.lit(False)) if missing else hit
    hit = col.isNotNull() & col.isin(known) if known else F.lit(False)
    return hit | col.isNull() if missing else hit


def _field_condition(schema: StructType, path: str, spec: Any) -> Column:
    col = _path_column(path)
    is_list = isinstance(_path_type(schema, path), ArrayType)
    ops = spec if isinstance(spec, Mapping) and spec and all(str(k).startswith("$") for k in spec) else {"$eq": spec}
    parts = []
    for op, value in ops.items():
        if op not in _SUPPORTED:
            raise ValueError(f"unsupported condition operator {op!r} on {path!r}")
        if op in ("$in", "$nin"):
            if not isinstance(value, (list, tuple, set)):
                raise ValueError(f"{op} on {path!r} needs a list")
            hit = _equals_any(col, list(value), is_list)
            parts.append(hit if op == "$in" else ~hit)
        elif op in ("$eq", "$ne"):
            hit = _equals_any(col, [value], is_list)
            parts.append(hit if op == "$eq" else ~hit)
        else:
            if is_list:
                compare = {
                    "$gt": lambda x, v=value: x > F.lit(v),
                    "$gte": lambda x, v=value: x >= F.lit(v),
                    "$lt": lambda x, v=value: x < F.lit(v),
                    "$lte": lambda x, v=value: x <= F.lit(v),
                }[op]
                parts.append(_any_element(col, compare))
            else:
                cmp = {
                    "$gt": col > F.lit(value),
                    "$gte": col >= F.lit(value),
                    "$lt": col < F.lit(value),
                    "$lte": col <= F.lit(value),
                }[op]
                parts.append(cmp)
    return _all(parts)


def _all(parts: Sequence[Column]) -> Column:
    out = parts[0] if parts else F.lit(True)
    for p in parts[1:]:
        out = out & p
    return out


def condition_column(schema: StructType, condition: Mapping[str, Any] | None) -> Column:
    """Translate a condition document into a boolean filter Column (NULL
    where a compared field is missing, which a filter treats as false)."""
    if not condition:
        return F.lit(True)
    parts = []
    for key, spec in condition.items():
        if key in ("$and", "$or"):
            if not isinstance(spec, (list, tuple)) or not spec:
                raise ValueError(f"{key} needs a non-empty list of conditions")
            subs = [condition_column(schema, c) for c in spec]
            if key == "$and":
                parts.append(_all(subs))
            else:
                out = subs[0]
                for sub in subs[1:]:
                    out = out | sub
                parts.append(out)
        elif key.startswith("$"):
            raise ValueError(f"unsupported condition operator {key!r}")
        else:
            parts.append(_field_condition(schema, key, spec))
    return _all(parts)


def project(df: DataFrame, projection: Mapping[str, Any] | None) -> DataFrame:
    """Keep or exclude fields.

    Values of 1 or True include a field (under its last path part), a string
    includes it under that name, and 0 or False exclude it; inclusion and
    exclusion cannot be mixed.  Included fields come in projection order,
    remaining fields after an exclusion in document order.
    """
    if not projection:
        return df
    includes = {k: v for k, v in projection.items() if v not in (0, False)}
    excludes = [k for k, v in projection.items() if v in (0, False)]
    if includes and excludes:
        raise ValueError("a projection either includes or excludes fields")
    if excludes:
        for name in excludes:
            _path_type(df.schema, name)
        kept = df.select(*[_path_column(c) for c in df.columns if c not in excludes])
        for name in excludes:
            column, _, inner = name.partition(".")
            if inner and column not in excludes:
                kept = kept.withColumn(column, _path_column(column).dropFields(inner))
        return kept
    cols = []
    for path, how in includes.items():
        _path_type(df.schema, path)
        name = how if isinstance(how, str) else path.split(".")[-1]
        cols.append(_path_column(path).alias(name))
    return df.select(*cols)


def sort_columns(sort: Sequence[tuple[str, int]]) -> list[Column]:
    """Sort keys with missing values lowest: first ascending, last descending."""
    cols = []
    for name, direction in sort:
        if direction not in (1, -1):
            raise ValueError(f"sort direction of {name!r} must be 1 or -1")
        col = _path_column(name)
        cols.append(col.asc_nulls_first() if direction == 1 else col.desc_nulls_last())
    return cols


def find(
    documents: DataFrame,
    condition: Mapping[str, Any] | None = None,
    projection: Mapping[str, Any] | None = None,
    sort: Sequence[tuple[str, int]] | None = None,
    position: str | None = "position",
) -> DataFrame:
    """Run a document query; each argument applies on its own.

    With ``sort`` the rows are numbered 1.. in sort order (sort fields refer
    to the projected names).
    """
    matched = documents.where(condition_column(documents.schema, condition))
    projected = project(matched, projection)
    if not sort:
        return projected
    order = sort_columns(sort)
    if position is None:
        return projected.orderBy(*order)
    return number_rows(projected, order, position)
