"""Spark session helpers shared by every job.

The library never assumes it owns the session: jobs take a ``SparkSession``
and only read settings from it.  ``build_session`` is a convenience for
scripts and tests that start their own local session.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins from
# runtime sizes, splits skewed shuffle partitions (one customer can hold a
# large share of all order lines) and coalesces small ones.  Timestamps are
# read and written as wall-clock values, so a fixed session zone keeps the
# calendar day of a timestamp stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "dimflow",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Start (or reuse) a session with the recommended settings.

    Without ``master`` or ``shuffle_partitions`` those given to ``spark-submit`` hold.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder the session names.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder; the
    library refuses to invent one there.  Only a local session without the
    setting gets a fresh private folder, as tests do.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="dimflow-checkpoint-")
        sc.setCheckpointDir(folder)
        return folder
    raise ValueError(
        "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
    )
