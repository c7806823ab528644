"""As-of joins: the version of a dimension row that held at a fact's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.session import ensure_checkpoint_dir

_ROW = "__row"


def as_of_join(facts: DataFrame, versions: DataFrame, key: str, time: str, since: str, columns: list[str]) -> DataFrame:
    """Every fact with ``columns`` of the latest of its key's versions that began by ``time``.

    A version begins at ``since``, inclusive; NULL means it always held.  ``versions`` has one row
    for each key and start.  A fact whose key or time is NULL, or whose key has no version yet,
    keeps NULL in these columns, and no fact is dropped or repeated.

    Facts and versions are sorted together by key and time, and a fact takes the last version before it.
    That pairs no fact with more than one version, and a key that holds most facts is split over
    many partitions, since its times differ and a hash of the row parts equal ones.
    The last version of each partition is handed on to the next ones.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    names = facts.columns
    kind = f"struct<{', '.join(f'`{f.name}`: {f.dataType.simpleString()}' for f in facts.schema.fields)}>"
    details = versions.select(F.struct(*columns).alias("details"))
    shape = details.schema["details"].dataType
    past = versions.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.coalesce(F.col(since).isNotNull(), F.lit(False)).cast("int").alias("rank"), F.col(since).alias("at"),
        F.lit(0).alias("turn"), F.struct(*columns).alias("details"), F.lit(None).cast(kind).alias(_ROW),
    )
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    dated = facts.select(
        F.when(known, F.col(key)).alias("key"), F.lit(1).alias("rank"), F.col(time).alias("at"),
        F.lit(1).alias("turn"), F.lit(None).cast(shape).alias("details"), F.struct(*names).alias(_ROW),
    )
    order = [F.col(c).asc_nulls_first() for c in ("key", "rank", "at", "turn")]
    ordered = dated.unionByName(past).orderBy(*order, F.xxhash64(_ROW)).checkpoint()
    marked = ordered.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
    version = F.when(F.col("turn") == 0, F.struct("key", "details"))
    lasts = marked.where("turn = 0").groupBy("part").agg(F.max_by(F.struct("key", "details"), "place").alias("last"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    parts = marked.select("part").distinct().join(lasts, "part", "left")
    handed = parts.select("part", F.last("last", ignorenulls=True).over(earlier).alias("handed"))
    before = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    filled = marked.withColumn("own", F.last(version, ignorenulls=True).over(before)).where("turn = 1").join(F.broadcast(handed), "part")
    latest = F.coalesce("own", "handed")
    return filled.withColumn("latest", F.when(latest["key"] == F.col("key"), latest["details"])).select(f"{_ROW}.*", "latest.*")
