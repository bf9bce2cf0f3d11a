"""Session helpers: a sensible builder for batch feature jobs and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the folder the cluster
names in ``spark.checkpoint.dir``. That folder must be visible to every executor (HDFS,
S3, a shared mount), so on a cluster the library never invents a machine-local one.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "foldframe", **conf: str) -> SparkSession:
    """Return a session tuned for wide, skew-prone aggregation jobs.

    Adaptive execution coalesces small shuffle partitions, splits skewed join partitions and
    switches sort-merge joins to broadcast joins only when the runtime size of a side is known to
    be small. The Spark UI stays off: batch jobs need no web server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def with_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session of the same application with some settings changed; ``spark`` itself stays as it is."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    for key, value in settings.items():
        own.conf.set(key, value)
    return own


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session in which names that differ only in case are different columns.

    One-hot encoding names columns after values, so ``Sold`` and ``sold`` need one each, and only
    such a session can write both.
    """
    return with_settings(spark, {"spark.sql.caseSensitive": "true"})


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors "
            "(for example with spark.sparkContext.setCheckpointDir(path))"
        )
    return root.rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """Where jobs write their tables: the checkpoint folder.

    Only a session that runs in one process may do without: it then uses its warehouse folder.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            raise
        root = spark.conf.get("spark.sql.warehouse.dir")
        return root[len("file:"):] if root.startswith("file:") and not root.startswith("file://") else root


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared folder, optionally made unique for one run."""
    pieces = [shared_root(spark).rstrip("/"), "foldframe", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex[:12])
    return os.path.join(*pieces) if not pieces[0].count("://") else "/".join(pieces)


def materialize(df):
    """Write ``df`` once as Parquet to the shared folder and read it back.

    This cuts a long lineage and survives lost executors; later readers load only the columns they
    use. The column names must differ in more than case.
    """
    path = work_path(df.sparkSession, "tables", unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_unused(spark: SparkSession) -> None:
    """Let Spark drop the broadcasts and shuffle files that nothing refers to any more.

    Spark drops them when the driver collects its garbage, which may be long after a job has ended.
    Hundreds of short jobs, as in training, would fill the driver's memory with their broadcasts.
    """
    spark.sparkContext._jvm.System.gc()
