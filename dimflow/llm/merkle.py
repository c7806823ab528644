"""A Merkle tree over the rows of a dataset, with a proof for every row.

Rows form one tree for each group; the groups' roots form the tree above them.  A level
is a table of nodes, numbered from 0 in each tree.  Its self-joins find the siblings of
every node by their computed numbers, and the node in slot 0 of each run then emits the
parent.  On the way back down each node hands its path to its children, so a row
ends with all hashes that lead from it to the root.

Every join is by tree and node number, which are unique, so a group that holds
most of the rows is spread like any other.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.operators.joins import skew_safe_join
from dimflow.operators.ordering import number_rows
from dimflow.session import ensure_checkpoint_dir

SMALL_LEVEL = 1 << 14  # nodes up to which a level is kept in one task and broadcast: 60 MB at most, paths included


def _stored(frame: DataFrame) -> DataFrame:
    """The frame as a Parquet table in the checkpoint folder.

    A checkpoint would hand on what the optimizer knows about its columns, which grows
    from level to level until planning takes longer than the work.
    """
    spark = frame.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/manifest-{uuid.uuid4()}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 text."""
    return F.sha2(text.cast("binary"), 256)


def counted_value(value: Column) -> Column:
    """A value with its length in bytes before it, or ``-`` for NULL, so that joined values can't be confused."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, leaf, lambda own, run: digest(F.concat(run["before"], own, run["after"])))


def siblings(path: Column) -> Column:
    """All digests of a path joined, level by level and from left to right."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), "")


def _level_sizes(trees: DataFrame, arity: int) -> list[int]:
    """Nodes on each level, roots included, over all ``trees`` with their number of leaves, ``width``."""
    steps = [arity**k for k in range(62) if arity**k < 1 << 61]
    sums = [F.sum(F.expr(f"(width + {step - 1}) div {step}")) for step in steps[:1]]
    sums += [F.sum(F.when(F.col("width") > low, F.expr(f"(width + {step - 1}) div {step}"))) for low, step in zip(steps, steps[1:], strict=False)]
    return [int(n) for n in trees.agg(*[s.alias(f"_{k}") for k, s in enumerate(sums)]).first() if n]


def _with_siblings(nodes: DataFrame, arity: int, small: bool) -> DataFrame:
    """Add the joined digests of the siblings ``before`` and ``after`` each node of its run."""
    slot = F.col("place") % arity
    joined = nodes
    for shift in range(1, arity):
        sibling = F.col("place").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("place") - slot + (slot + shift) % arity
        other = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("digest").alias(f"_{shift}"))
        found = (F.col("tree") == F.col("_tree")) & (sibling == F.col("_place"))
        joined = joined.join(F.broadcast(other) if small else other, found, "left").drop("_tree", "_place")
    before = [F.when(slot + shift >= arity, F.col(f"_{shift}")) for shift in range(1, arity)]
    after = [F.when(slot + shift < arity, F.col(f"_{shift}")) for shift in range(1, arity)]
    return joined.select(*nodes.columns, F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))


def _grow(leaves: DataFrame, sizes: list[int], arity: int) -> tuple[list[DataFrame], DataFrame]:
    """Every level below the highest root, siblings included, and the root of each tree as ``tree, digest``.

    ``leaves`` are rows ``tree, place, width, digest``: ``place`` counts from 0 in each tree and
    ``width`` is the number of nodes beside each other there.
    """
    nodes, levels, roots = leaves, [], []
    for k, size in enumerate(sizes[:-1]):
        small = size <= SMALL_LEVEL
        level = _stored(_with_siblings(nodes.coalesce(1) if small and k else nodes, arity, small))
        levels.append(level)
        roots.append(level.where("width = 1").select("tree", "digest"))
        nodes = level.where((F.col("width") > 1) & (F.col("place") % arity == 0)).select(
            "tree", F.expr(f"place div {arity}").alias("place"), F.expr(f"(width + {arity - 1}) div {arity}").alias("width"),
            digest(F.concat("before", "digest", "after")).alias("digest"),
        )
    return levels, reduce(DataFrame.unionAll, [*roots, nodes.select("tree", "digest")])


def _descend(leaves: DataFrame, levels: list[DataFrame], sizes: list[int], tops: DataFrame, arity: int) -> DataFrame:
    """Add ``path`` and ``subroot`` to the leaves.

    ``tops`` has the path of each tree's root, with the tree's ``leaves`` and ``subroot``.
    """

    def ended(k: int) -> DataFrame:
        """Roots that stand on level ``k``, as nodes whose path is known."""
        lowest = arity ** (k - 1) if k else 0
        here = tops.where((F.col("leaves") > lowest) & (F.col("leaves") <= arity**k))
        return here.select(F.col("tree").alias("_tree"), F.lit(0).cast("long").alias("_place"), F.col("path").alias("_path"), "subroot")

    def below(level: DataFrame, above: DataFrame, small: bool) -> DataFrame:
        """The nodes of a level with their parents' paths; a root among the leaves takes its own."""
        met = (F.col("tree") == F.col("_tree")) & (F.expr(f"place div {arity}") == F.col("_place"))
        own = F.array(F.struct("before", "after"))
        path = F.when(F.col("width") > 1, F.concat(own, F.col("_path"))).otherwise(F.col("_path"))
        return level.join(F.broadcast(above) if small else above, met).withColumn("path", path)

    above = ended(len(levels))
    for k in reversed(range(1, len(levels))):
        found = below(levels[k].where("width > 1"), above, sizes[k + 1] <= SMALL_LEVEL)
        above = _stored(found.select("tree", "place", "path", "subroot").toDF(*above.columns).unionAll(ended(k)))
    if not levels:
        return below(leaves.withColumns({"before": F.lit(""), "after": F.lit("")}), above, False)
    return below(levels[0], above.unionAll(ended(0)), False)


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str, arity: int = 3) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row of ``rows``.

    ``leaf`` names the column with each row's digest in hex.  The rows of each ``group`` form a
    tree in the ``order`` of that column; ties go by digest, so equal rows may trade places and
    nothing else.  In a tree every ``arity`` nodes in a row, or what is left at the end, become the digest
    of their joined digests, until one is left.  The groups' roots, in the order of ``group``,
    form the tree above.  NULL comes first in either order and is a group of its own.

    ``path`` has one element a level with the joined siblings ``before`` and ``after`` the node.
    Columns that have one of the three new names are replaced.  An empty table stays empty.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "root", "path")]
    keyed = rows.select(F.col(group).alias("_group"), F.col(order).alias("_order"), F.col(leaf).alias("digest"), F.struct(*kept).alias("_row"))
    in_order = [F.col("_group").asc_nulls_first(), F.col("_order").asc_nulls_first(), F.col("digest")]
    numbered = number_rows(keyed, in_order, rows_unique=True).drop("_order")
    groups = numbered.groupBy(F.col("_group").alias("_name")).agg(F.min("position").alias("first"), F.count("*").alias("leaves"))
    trees = _stored(number_rows(groups, [F.col("first")], "tree", rows_unique=True))
    leaves = skew_safe_join(numbered, trees, "_group", "_name", null_safe=True).select(
        "tree", (F.col("position") - F.col("first")).alias("place"), F.col("leaves").alias("width"), "digest", "_row"
    )
    sizes = _level_sizes(trees.select(F.col("leaves").alias("width")), arity)
    levels, subroots = _grow(leaves, sizes, arity)

    count = trees.count()
    upper = subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(count).cast("long").alias("width"), "digest")
    upper = _stored(upper)
    upper_sizes = _level_sizes(upper.select("width").limit(1), arity)
    upper_levels, roots = _grow(upper, upper_sizes, arity)
    top = rows.sparkSession.createDataFrame(
        [(r["tree"], count, r["digest"], []) for r in roots.take(1)],
        "tree long, leaves long, subroot string, path array<struct<before: string, after: string>>",
    )
    known = _descend(upper, upper_levels, upper_sizes, top, arity)
    tops = known.select((F.col("place") + 1).alias("tree"), "path", F.col("digest").alias("_subroot"), F.col("subroot").alias("_root"))
    tops = tops.join(trees.select("tree", "leaves"), "tree")
    tops = tops.select("tree", "leaves", "path", F.struct(F.col("_subroot").alias("subroot"), F.col("_root").alias("root")).alias("subroot"))
    tops = _stored(tops)
    found = _descend(leaves, levels, sizes, tops, arity)
    return found.select("_row.*", "subroot.*", "path")
