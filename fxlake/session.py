"""Session helpers: a UTC session with adaptive execution, and a shared
folder for checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "fxlake",
                shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for UTC event times and AQE.

    On a cluster leave ``master`` unset so the launcher decides.  All
    timestamps in the library are read and written under a UTC session.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``.  Where that is unset, a
    folder on the cluster's default file system is chosen and set for this
    session; a default file system that is local to one machine is accepted
    only when Spark runs on that machine alone.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = _default_shared_dir(spark)
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _default_shared_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    files = context._jvm.org.apache.hadoop.fs.FileSystem.get(context._jsc.hadoopConfiguration())
    if files.getUri().getScheme() != "file":
        return f"{files.getHomeDirectory().toString()}/fxlake-work"
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix="fxlake-")
