"""Spark session helpers.

`build_session` is for local runs and tests.  On a cluster, jobs take the
session the platform hands them; `shared_dir` then resolves the shared
folder named by ``spark.checkpoint.dir`` for checkpoints and job outputs.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "kpistar", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a local session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(LOCAL_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Pin the settings the jobs rely on.

    Times are wall-clock UTC, and writes that replace partitions replace only
    the partitions they write (so a rerun of one run id or one month never
    touches the others).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    shared_dir(spark)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  A local session that has none gets a
    fresh local folder; on a cluster executors could not reach such a folder,
    so the setting is required there.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not _context_checkpoint_dir(spark):
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = _context_checkpoint_dir(spark)
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors can reach")
    local = tempfile.mkdtemp(prefix="kpistar-")
    spark.sparkContext.setCheckpointDir(local)
    return _context_checkpoint_dir(spark).rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for job outputs of the entry jobs."""
    return "/".join([shared_dir(spark), "kpistar", *parts])
