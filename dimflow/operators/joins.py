"""Equi-joins: dimension lookups, table-style merges and self-joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

# A dimension is broadcast to every task, so that the fact side of a lookup is
# never shuffled, if it has at most this many rows and bytes.  Larger ones take a
# shuffle join, whose skewed partitions (a hot customer) adaptive execution splits.
DEFAULT_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 128 << 20


def measured_size(df: DataFrame) -> DataFrame:
    """One row with the ``rows`` and ``bytes`` of a frame.

    Each task sums its own part, so one row a task is shuffled.  Text and nested
    values count with the length of their text, others with eight bytes.
    """
    size = F.lit(0)
    for field in df.schema.fields:
        column = F.col(_quoted(field.name))
        fixed = isinstance(field.dataType, (NumericType, BooleanType, DatetimeType))
        size = size + (F.lit(8) if fixed else F.coalesce(F.octet_length(column.cast("string")), F.lit(0)) + 8)
    return df.select(size.alias("size")).agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"))


def provably_small(df: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``MAX_BROADCAST_BYTES`` bytes.

    ``max_rows=None`` or ``0`` never proves anything.
    """
    return provably_small_all({"": df}, max_rows)[""]


def provably_small_all(
    frames: dict[str, DataFrame], max_rows: int | None | dict[str, int | None] = DEFAULT_BROADCAST_ROWS
) -> dict[str, bool]:
    """``provably_small`` for several frames in one Spark job.

    ``max_rows`` is one bound for all frames or a bound per frame name.
    """
    bounds = max_rows if isinstance(max_rows, dict) else {name: max_rows for name in frames}
    sizes = [measured_size(df).withColumn("frame", F.lit(name)) for name, df in frames.items() if bounds.get(name)]
    result = {name: False for name in frames}
    if sizes:
        for row in reduce(DataFrame.unionByName, sizes).collect():  # one row for each frame
            result[row["frame"]] = row["rows"] <= bounds[row["frame"]] and row["bytes"] <= MAX_BROADCAST_BYTES
    return result


def sized_broadcast(dim: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only if it provably has at most ``max_rows`` rows.

    Otherwise the frame is returned as it is and the optimizer picks a
    shuffle join (or a runtime broadcast from measured sizes).
    """
    return F.broadcast(dim) if provably_small(dim, max_rows) else dim


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# A key holding at least this many fact rows is hot: its rows are spread
# over several shuffle partitions instead of one.
DEFAULT_ROWS_PER_TASK = 2_000_000


def hot_keys(
    fact: DataFrame,
    key: str,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    null_safe: bool = False,
    buckets_column: str = "__buckets",
) -> DataFrame:
    """The hot join keys of a frame with the salt buckets each needs.

    One aggregation over the key column (combined per task before its
    shuffle) finds keys holding at least ``rows_per_task`` rows; each gets
    ``ceil(rows / rows_per_task)`` buckets.  A hot key fills a task at least,
    so there are fewer of them than the join has tasks, and the result is a
    small literal table.  With ``null_safe`` the NULL key counts too (for
    joins where NULL keys match each other).
    """
    keyed = fact if null_safe else fact.where(F.col(_quoted(key)).isNotNull())
    counts = (
        keyed.groupBy(F.col(_quoted(key)).alias("__hot_key"))
        .agg(F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__rows") >= rows_per_task)
        .collect()
    )
    spark = fact.sparkSession
    key_type = fact.schema[key].dataType.simpleString()
    rows = [(r["__hot_key"], int(-(-r["__rows"] // rows_per_task))) for r in counts]
    return spark.createDataFrame(rows, f"__hot_key {key_type}, {buckets_column} int")


def _hot_table(fact_hot: DataFrame | None, side_hot: DataFrame | None) -> DataFrame:
    """One row per hot key: buckets over the fact rows and over the side rows."""
    if fact_hot is None:
        fact_hot = side_hot.select("__hot_key", F.lit(1).alias("__buckets")).limit(0)
    if "__side_buckets" in fact_hot.columns:
        fact_hot = fact_hot.drop("__side_buckets")
    if side_hot is None:
        return fact_hot.withColumn("__side_buckets", F.lit(1))
    both = fact_hot.join(side_hot, fact_hot["__hot_key"].eqNullSafe(side_hot["__hot_key"]), "full")
    return both.select(
        F.coalesce(fact_hot["__hot_key"], side_hot["__hot_key"]).alias("__hot_key"),
        F.coalesce(fact_hot["__buckets"], F.lit(1)).alias("__buckets"),
        F.coalesce(side_hot["__side_buckets"], F.lit(1)).alias("__side_buckets"),
    )


def salted_join(
    fact: DataFrame,
    side: DataFrame,
    fact_key: str,
    side_key: str,
    hot: DataFrame,
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Inner or left equi-join that spreads each hot key over several
    partitions, on whichever side it is hot.

    ``hot`` lists keys with ``__buckets`` (how many ways the key's fact rows
    are split) and optionally ``__side_buckets`` (the same for its side
    rows).  A row is split by a hash of its own values, so a retried task
    computes the same salt, and the other side's rows of that key are
    repeated once per salt, so every matching pair meets exactly once.  For
    a left join, copies of a fact row that meet nothing are dropped when its
    key is hot on the side, where the key is known to exist; other keys keep
    one copy, so unmatched rows stay.  The result equals the plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"salted joins keep every fact row's matches only for inner or left joins, not {how!r}")
    if "__side_buckets" not in hot.columns:
        hot = hot.withColumn("__side_buckets", F.lit(1))

    def equal(a, b):
        return a.eqNullSafe(b) if null_safe else a == b

    hot = F.broadcast(hot)
    one = F.lit(1)
    f = fact.join(hot, equal(fact[_quoted(fact_key)], hot["__hot_key"]), "left")
    fb, fs = F.coalesce(f["__buckets"], one), F.coalesce(f["__side_buckets"], one)
    salted_fact = f.select(
        *[f[_quoted(c)] for c in fact.columns],
        F.pmod(F.xxhash64(*[f[_quoted(c)] for c in fact.columns]), fb).cast("int").alias("__f_salt"),
        F.explode(F.sequence(F.lit(0), fs - 1)).alias("__s_salt"),
        (fs > 1).alias("__side_hot"),
    )
    d = side.join(hot, equal(side[_quoted(side_key)], hot["__hot_key"]), "left")
    db, ds = F.coalesce(d["__buckets"], one), F.coalesce(d["__side_buckets"], one)
    salted_side = d.select(
        *[d[_quoted(c)] for c in side.columns],
        F.explode(F.sequence(F.lit(0), db - 1)).alias("__side_f_salt"),
        F.pmod(F.xxhash64(*[d[_quoted(c)] for c in side.columns]), ds).cast("int").alias("__side_s_salt"),
        F.lit(True).alias("__matched"),
    )
    cond = (
        equal(salted_fact[_quoted(fact_key)], salted_side[_quoted(side_key)])
        & (salted_fact["__f_salt"] == salted_side["__side_f_salt"])
        & (salted_fact["__s_salt"] == salted_side["__side_s_salt"])
    )
    joined = salted_fact.join(salted_side, cond, how)
    if how == "left":
        joined = joined.where(~(F.col("__side_hot") & F.col("__matched").isNull()))
    return joined.drop("__f_salt", "__s_salt", "__side_hot", "__side_f_salt", "__side_s_salt", "__matched")


def skew_safe_join(
    fact: DataFrame,
    side: DataFrame,
    fact_key: str,
    side_key: str,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    hot: DataFrame | None = None,
    how: str = "inner",
    small: bool | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Inner (or left) lookup join choosing its strategy from proven sizes.

    * a dimension side proven small is broadcast: the fact is not shuffled;
    * otherwise keys holding at least ``rows_per_task`` rows on either side
      are salted over several partitions; ``hot`` may pass fact-side keys
      found earlier, and for a stream it must (a stream cannot be counted
      ahead), else the stream joins plainly.

    ``small`` passes a size decision made earlier, skipping the check.
    With ``null_safe`` NULL keys match each other.
    """
    fk, sk = fact[_quoted(fact_key)], side[_quoted(side_key)]
    cond = fk.eqNullSafe(sk) if null_safe else fk == sk
    if small if small is not None else provably_small(side, max_broadcast_rows):
        return fact.join(F.broadcast(side), cond, how)
    if hot is None and fact.isStreaming:
        return fact.join(side, cond, how)
    fact_hot = hot if hot is not None else hot_keys(fact, fact_key, rows_per_task, null_safe=null_safe)
    side_hot = hot_keys(side, side_key, rows_per_task, null_safe=null_safe, buckets_column="__side_buckets")
    table = _hot_table(fact_hot, side_hot)
    if table.limit(1).count() == 0:
        return fact.join(side, cond, how)
    return salted_join(fact, side, fact_key, side_key, table, how, null_safe)


def right_merge(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
    null_keys_match: bool = True,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Right outer merge on a shared key column, as a table-merge library does.

    Every right row is kept, once per matching left row or once with NULL
    left columns; unmatched left rows vanish.  The output holds one key
    column, taken from the right, and puts the left columns first, then the
    right columns other than the key.  Other names present on both sides get
    the suffixes.  NULL keys match each other unless ``null_keys_match`` is
    false, which gives SQL semantics.

    It runs as a left join from the right side, so the left side is
    broadcast when proven small and hot keys (NULL included when NULLs
    match) are salted otherwise.
    """
    if on not in left.columns or on not in right.columns:
        raise ValueError(f"merge key {on!r} must be a column of both sides")
    clashes = (set(left.columns) & set(right.columns)) - {on}

    def left_name(c: str) -> str:
        return c + suffixes[0] if c in clashes else c

    def right_name(c: str) -> str:
        return c + suffixes[1] if c in clashes else c

    lkey, rkey = "__merge_left_key", "__merge_right_key"
    lhs = left.select(
        *[F.col(_quoted(c)).alias(lkey if c == on else left_name(c)) for c in left.columns]
    )
    rhs = right.select(
        *[F.col(_quoted(c)).alias(rkey if c == on else right_name(c)) for c in right.columns]
    )
    joined = skew_safe_join(
        rhs, lhs, rkey, lkey, max_broadcast_rows, rows_per_task, how="left", null_safe=null_keys_match
    )
    out = [
        F.col(rkey).alias(on) if c == on else F.col(_quoted(left_name(c)))
        for c in left.columns
    ]
    out += [F.col(_quoted(right_name(c))) for c in right.columns if c != on]
    return joined.select(*out)


def self_join(
    df: DataFrame,
    key: str,
    left_columns: dict[str, str],
    right_columns: dict[str, str],
    key_alias: str | None = None,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Inner join of ``df`` with itself on ``key``, hot keys split as in other joins.

    Every ordered pair of rows with equal non-NULL keys is returned, a row
    paired with itself included.  ``left_columns`` and ``right_columns`` map
    source columns of each alias to output names.
    """
    key_column = F.col(_quoted(key))
    rows = df.where(key_column.isNotNull())
    left = rows.select(key_column.alias("__left_key"), *[F.col(_quoted(c)).alias(n) for c, n in left_columns.items()])
    right = rows.select(key_column.alias("__right_key"), *[F.col(_quoted(c)).alias(n) for c, n in right_columns.items()])
    joined = skew_safe_join(left, right, "__left_key", "__right_key", max_broadcast_rows, rows_per_task)
    names = [_quoted(n) for n in [*left_columns.values(), *right_columns.values()]]
    return joined.select(F.col("__left_key").alias(key_alias or key), *names)


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    dim_columns: Sequence[str],
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Inner lookup of ``dim_columns`` from ``dim`` for each fact row.

    Unmatched and NULL-keyed fact rows are dropped; a repeated dimension key
    multiplies its fact rows.  Only the key and the wanted columns of the
    dimension are read.  The dimension is broadcast when proven small, else
    hot fact keys are salted (``skew_safe_join``).
    """
    key_name = "__lookup_key"
    side = dim.select(F.col(_quoted(dim_key)).alias(key_name), *[_quoted(c) for c in dim_columns])
    side = side.where(F.col(key_name).isNotNull())
    joined = skew_safe_join(fact, side, fact_key, key_name, max_broadcast_rows, rows_per_task)
    return joined.drop(key_name)


def dimension_join(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Look up customer names and the product number of each order line."""
    facts = lines.select("SalesOrderDetailID", "CustomerID", "ProductID")
    with_customer = lookup_join(
        facts, customers, "CustomerID", "CustomerID", ["FirstName", "LastName"], max_broadcast_rows
    )
    with_product = lookup_join(
        with_customer, products, "ProductID", "ProductID", ["ProductNumber"], max_broadcast_rows
    )
    return with_product.select(
        "SalesOrderDetailID", "CustomerID", "FirstName", "LastName", "ProductID", "ProductNumber"
    )
