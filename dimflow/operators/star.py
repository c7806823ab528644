"""The sales star: order lines joined to customer, address, product and date.

Seven inner joins build one fact row per combination of an order line with
one matching row of every join:

* customer on ``CustomerID``;
* the address dimension twice, as ship-to and bill-to, on the digits of
  ``AddressID`` (role-playing dimension);
* product on ``ProductID``;
* the date dimension three times, on the calendar day of ``OrderDate``,
  ``DueDate`` and ``ShipDate``.

A line failing any join is dropped and a repeated dimension key multiplies
its lines, exactly as inner joins do.  ``unmatched_lines`` lists the
dropped lines with the joins they fail, so nothing disappears unaccounted.

The same functions serve batch and streaming input: a streaming frame of
order lines joined to static dimensions gives a stateless stream-static
join.

Scale: each dimension is projected to its key and the columns the fact
needs, and broadcast when its size is proven small, so the fact is never
shuffled for a lookup.  A dimension too large to broadcast takes a shuffle
join; adaptive execution splits the partitions of hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.casts import digits_key
from dimflow.functions.dates import calendar_day
from dimflow.operators.joins import (
    DEFAULT_BROADCAST_ROWS,
    DEFAULT_ROWS_PER_TASK,
    hot_keys,
    provably_small,
    provably_small_all,
    skew_safe_join,
)

# Date roles: output prefix and the order-line timestamp it is keyed by.
DATE_ROLES = (("Order", "OrderDate"), ("Due", "DueDate"), ("Ship", "ShipDate"))
# Address roles: output prefix and the order-line id column it is keyed by.
ADDRESS_ROLES = (("ShipTo", "ShipToAddressID"), ("BillTo", "BillToAddressID"))
ADDRESS_FIELDS = ("AddressLine1", "AddressLine2", "City", "StateProvince", "PostalCode")
# Date dimension attribute -> suffix of the fact column that carries it.
DATE_FIELDS = (("MonthName", "Month"), ("WeekDayName", "DayName"), ("Day", "Day"), ("Year", "Year"))

LINEAGE_COLUMNS = ("receipt_time", "source_file")


def _date_columns(prefix: str) -> list[str]:
    return [prefix + suffix for _, suffix in DATE_FIELDS]


def _address_columns(prefix: str) -> list[str]:
    return [prefix + field for field in ADDRESS_FIELDS]


# Column order of the sales fact.
STAR_COLUMNS = (
    ["SalesOrderID", "RevisionNumber"]
    + _date_columns("Order")
    + _date_columns("Due")
    + _date_columns("Ship")
    + ["Status", "OnlineOrderFlag", "SalesOrderNumber", "PurchaseOrderNumber", "AccountNumber"]
    + ["CustomerID", "FirstName", "LastName"]
    + ["ShipToAddressID"]
    + _address_columns("ShipTo")
    + ["BillToAddressID"]
    + _address_columns("BillTo")
    + ["ShipMethod", "SubTotal", "TaxAmt", "Freight", "TotalDue"]
    + ["SalesOrderDetailID", "OrderQty", "ProductID", "ProductNumber"]
    + ["UnitPrice", "UnitPriceDiscount", "LineTotal", "rowguid", "ModifiedDate"]
)

# Order-line fields the fact carries unchanged.
_LINE_FIELDS = [
    "SalesOrderID", "RevisionNumber", "Status", "OnlineOrderFlag", "SalesOrderNumber",
    "PurchaseOrderNumber", "AccountNumber", "CustomerID", "ShipToAddressID", "BillToAddressID",
    "ShipMethod", "SubTotal", "TaxAmt", "Freight", "TotalDue", "SalesOrderDetailID", "OrderQty",
    "ProductID", "UnitPrice", "UnitPriceDiscount", "LineTotal", "rowguid", "ModifiedDate",
]


@dataclass(frozen=True)
class Dimensions:
    """The four dimension frames of the sales star."""

    customers: DataFrame
    addresses: DataFrame
    products: DataFrame
    dates: DataFrame


def customer_side(customers: DataFrame) -> DataFrame:
    """Customer rows keyed for the join, with the names the fact carries."""
    return customers.select(
        F.col("CustomerID").alias("__customer_key"), "FirstName", "LastName"
    ).where(F.col("__customer_key").isNotNull())


def address_side(addresses: DataFrame) -> DataFrame:
    """Address rows keyed by the integer their ``AddressID`` spells."""
    return addresses.select(
        digits_key(F.col("AddressID")).alias("__address_key"), *ADDRESS_FIELDS
    ).where(F.col("__address_key").isNotNull())


def product_side(products: DataFrame) -> DataFrame:
    """Product rows keyed for the join, with the product number."""
    return products.select(F.col("ProductID").alias("__product_key"), "ProductNumber").where(
        F.col("__product_key").isNotNull()
    )


def _address_role(side: DataFrame, prefix: str) -> DataFrame:
    return side.select(
        F.col("__address_key").alias(f"__{prefix}_key"),
        *[F.col(f).alias(prefix + f) for f in ADDRESS_FIELDS],
    )


def _date_role(dates: DataFrame, prefix: str, small: bool = True) -> DataFrame:
    role = dates.select(
        F.col("Date").alias(f"__{prefix}_day"),
        *[F.col(src).alias(prefix + suffix) for src, suffix in DATE_FIELDS],
    )
    return F.broadcast(role) if small else role


def with_line_days(lines: DataFrame) -> DataFrame:
    """Add the calendar day of each date role's timestamp as a join key."""
    return lines.select(
        "*",
        *[calendar_day(F.col(ts)).alias(f"__{prefix}_line_day") for prefix, ts in DATE_ROLES],
    )


def join_customer(
    fact: DataFrame,
    customers: DataFrame,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    hot: DataFrame | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Inner join of the fact to the customer dimension."""
    side = customer_side(customers)
    return skew_safe_join(
        fact, side, "CustomerID", "__customer_key", max_broadcast_rows, rows_per_task, hot, small=small
    )


def join_address_roles(
    fact: DataFrame,
    addresses: DataFrame,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    hot: dict[str, DataFrame] | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Join the address dimension once per role, with role-prefixed columns."""
    side = address_side(addresses)
    small = small if small is not None else provably_small(side, max_broadcast_rows)
    for prefix, id_column in ADDRESS_ROLES:
        role = _address_role(side, prefix)
        if small:
            fact = fact.join(F.broadcast(role), fact[id_column] == role[f"__{prefix}_key"], "inner")
        else:
            role_hot = (hot or {}).get(id_column)
            fact = skew_safe_join(fact, role, id_column, f"__{prefix}_key", None, rows_per_task, role_hot)
    return fact


def join_product(
    fact: DataFrame,
    products: DataFrame,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    hot: DataFrame | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Inner join of the fact to the product dimension."""
    side = product_side(products)
    return skew_safe_join(
        fact, side, "ProductID", "__product_key", max_broadcast_rows, rows_per_task, hot, small=small
    )


def join_date_roles(fact: DataFrame, dates: DataFrame, small: bool = True) -> DataFrame:
    """Join the calendar once per date role on the line's calendar day.

    ``fact`` must carry the day keys of ``with_line_days``.  The calendar has
    one row per day of its span and is broadcast unless ``small`` is false
    (a span too wide to prove small, e.g. from a far-future date).
    """
    for prefix, _ in DATE_ROLES:
        role = _date_role(dates, prefix, small)
        fact = fact.join(role, fact[f"__{prefix}_line_day"] == role[f"__{prefix}_day"], "inner")
    return fact


# The calendar has its own bound: a day row is small, and a span wider than
# this (some far-future date in the data) is joined without broadcast.
CALENDAR_BROADCAST_ROWS = 1_000_000


def dimension_sizes(dims: Dimensions, max_broadcast_rows: int | None) -> dict[str, bool]:
    """Which dimension sides are proven small enough to broadcast (one job)."""
    return provably_small_all(
        {
            "customer": customer_side(dims.customers),
            "address": address_side(dims.addresses),
            "product": product_side(dims.products),
            "dates": dims.dates,
        },
        {
            "customer": max_broadcast_rows,
            "address": max_broadcast_rows,
            "product": max_broadcast_rows,
            "dates": CALENDAR_BROADCAST_ROWS,
        },
    )


def _hot_line_keys(
    lines: DataFrame, small: dict[str, bool], rows_per_task: int, key_sample: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Hot keys of the order lines, for each dimension too large to broadcast.

    Counted on the raw lines (one key column each), before any join, so the
    joins are not computed twice.  A stream cannot be counted ahead, so for
    streaming lines the keys are counted on ``key_sample`` instead: a batch
    frame with the same key columns, such as the rows already stored from
    the stream.  Adaptive execution splits skewed partitions of stateless
    streams too, but not a partition that a join key alone fills on both sides.
    """
    if lines.isStreaming:
        if key_sample is None:
            return {}
        lines = key_sample
    hot: dict[str, DataFrame] = {}
    if not small["customer"]:
        hot["CustomerID"] = hot_keys(lines, "CustomerID", rows_per_task)
    if not small["address"]:
        for _, id_column in ADDRESS_ROLES:
            hot[id_column] = hot_keys(lines, id_column, rows_per_task)
    if not small["product"]:
        hot["ProductID"] = hot_keys(lines, "ProductID", rows_per_task)
    return hot


@dataclass(frozen=True)
class JoinPlan:
    """Size and hot-key decisions for joining order lines to the dimensions."""

    small: dict[str, bool]
    hot: dict[str, DataFrame]


def plan_joins(
    lines: DataFrame,
    dims: Dimensions,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    key_sample: DataFrame | None = None,
) -> JoinPlan:
    """Decide once which dimensions broadcast and which line keys are hot,
    for every job that joins the same lines to the same dimensions."""
    small = dimension_sizes(dims, max_broadcast_rows)
    return JoinPlan(small, _hot_line_keys(lines, small, rows_per_task, key_sample))


def star_fact(
    lines: DataFrame,
    dims: Dimensions,
    lineage: bool = False,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    key_sample: DataFrame | None = None,
    plan: JoinPlan | None = None,
) -> DataFrame:
    """Build the sales fact from order lines (batch or streaming).

    With ``lineage`` the fact also carries ``receipt_time`` and
    ``source_file``, captured when the lines were read.  Joins run in the
    order customer, ship-to, bill-to, product, order, due and ship date.
    Dimensions too large to broadcast are joined with hot keys salted over
    partitions of about ``rows_per_task`` fact rows; for a stream the hot
    keys are counted on ``key_sample``.  ``plan`` reuses size and hot-key
    decisions made for the same lines (see ``plan_joins``).
    """
    keep = list(_LINE_FIELDS) + [ts for _, ts in DATE_ROLES]
    keep += list(LINEAGE_COLUMNS) if lineage else []
    plan = plan or plan_joins(lines, dims, max_broadcast_rows, rows_per_task, key_sample)
    small, hot = plan.small, plan.hot
    fact = with_line_days(lines.select(*keep))
    fact = join_customer(
        fact, dims.customers, max_broadcast_rows, rows_per_task, hot.get("CustomerID"), small["customer"]
    )
    fact = join_address_roles(fact, dims.addresses, max_broadcast_rows, rows_per_task, hot, small["address"])
    fact = join_product(
        fact, dims.products, max_broadcast_rows, rows_per_task, hot.get("ProductID"), small["product"]
    )
    fact = join_date_roles(fact, dims.dates, small["dates"])
    columns = STAR_COLUMNS + (list(LINEAGE_COLUMNS) if lineage else [])
    return fact.select(*columns)


ROLE_PLAYING_COLUMNS = ["SalesOrderDetailID"] + [
    c
    for prefix, id_column in ADDRESS_ROLES
    for c in [id_column] + [prefix + f for f in ("City", "StateProvince", "PostalCode")]
]

DATE_ROLE_COLUMNS = ["SalesOrderDetailID"] + [
    c for prefix, _ in DATE_ROLES for c in _date_columns(prefix)
]


def address_roles(
    lines: DataFrame, addresses: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Ship-to and bill-to address of each order line (both must match)."""
    fact = lines.select("SalesOrderDetailID", "ShipToAddressID", "BillToAddressID")
    return join_address_roles(fact, addresses, max_broadcast_rows).select(*ROLE_PLAYING_COLUMNS)


def date_roles(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Calendar attributes of each line's order, due and ship day."""
    fact = with_line_days(lines.select("SalesOrderDetailID", *[ts for _, ts in DATE_ROLES]))
    return join_date_roles(fact, dates, provably_small(dates, CALENDAR_BROADCAST_ROWS)).select(*DATE_ROLE_COLUMNS)


UNMATCHED_COLUMNS = [
    "SalesOrderDetailID", "batch_file", "missing_customer", "missing_ship_to",
    "missing_bill_to", "missing_product", "missing_date",
]


def _key_flags(keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct non-NULL keys with a constant true ``flag`` column."""
    return keys.where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def unmatched_lines(
    lines: DataFrame,
    dims: Dimensions,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    plan: JoinPlan | None = None,
) -> DataFrame:
    """Order lines that yield no star fact row, with the joins each fails.

    One row per dropped line, repeats kept: the checks join each line to the
    distinct keys of every dimension, so dimension repeats cannot multiply
    the report.  A line with a NULL key fails that join.
    """
    fact = lines.select(
        "SalesOrderDetailID", "batch_file", "CustomerID", "ShipToAddressID", "BillToAddressID",
        "ProductID",
        *[calendar_day(F.col(ts)).alias(f"__{prefix}_line_day") for prefix, ts in DATE_ROLES],
    )
    plan = plan or plan_joins(lines, dims, max_broadcast_rows, rows_per_task)
    small, hot = plan.small, plan.hot
    customers = _key_flags(customer_side(dims.customers).select("__customer_key"), "__customer_key", "__has_customer")
    fact = skew_safe_join(
        fact, customers, "CustomerID", "__customer_key", max_broadcast_rows, rows_per_task,
        hot.get("CustomerID"), how="left", small=small["customer"],
    )

    address_keys = _key_flags(address_side(dims.addresses).select("__address_key"), "__address_key", "__has_address")
    for prefix, id_column in ADDRESS_ROLES:
        role = address_keys.select(
            F.col("__address_key").alias(f"__{prefix}_key"),
            F.col("__has_address").alias(f"__has_{prefix}"),
        )
        fact = skew_safe_join(
            fact, role, id_column, f"__{prefix}_key", max_broadcast_rows, rows_per_task,
            hot.get(id_column), how="left", small=small["address"],
        )

    products = _key_flags(product_side(dims.products).select("__product_key"), "__product_key", "__has_product")
    fact = skew_safe_join(
        fact, products, "ProductID", "__product_key", max_broadcast_rows, rows_per_task,
        hot.get("ProductID"), how="left", small=small["product"],
    )

    for prefix, _ in DATE_ROLES:
        days = (
            dims.dates.select(F.col("Date").alias(f"__{prefix}_day"))
            .distinct()
            .withColumn(f"__has_{prefix}_day", F.lit(True))
        )
        days = F.broadcast(days) if small["dates"] else days
        fact = fact.join(days, fact[f"__{prefix}_line_day"] == days[f"__{prefix}_day"], "left")

    def missing(flag: str):
        return F.col(flag).isNull()

    flagged = fact.select(
        "SalesOrderDetailID",
        "batch_file",
        missing("__has_customer").alias("missing_customer"),
        missing("__has_ShipTo").alias("missing_ship_to"),
        missing("__has_BillTo").alias("missing_bill_to"),
        missing("__has_product").alias("missing_product"),
        (missing("__has_Order_day") | missing("__has_Due_day") | missing("__has_Ship_day")).alias(
            "missing_date"
        ),
    )
    return flagged.where(
        F.col("missing_customer")
        | F.col("missing_ship_to")
        | F.col("missing_bill_to")
        | F.col("missing_product")
        | F.col("missing_date")
    )
