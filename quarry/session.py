"""Session defaults and the shared folder that jobs write into.

Every job that persists a table, a CSV export or a stream checkpoint writes
below the cluster's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster is a shared file system visible to all executors. The folder is read
from the session; a temporary one is set only where it is unset and driver and
executors are one local process (tests, a laptop).

Outputs lie in a folder per run. A run is named by a random id of the Python
process, or by the session setting ``spark.quarry.run``: a process that is
given the name of an earlier run goes on with its tables, models and streams.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The run's name where the session gives none: every path this run writes lives
# below it, so a job only ever overwrites what the same run created.
RUN_ID = uuid.uuid4().hex[:12]
RUN_SETTING = "spark.quarry.run"
# Whether a query's shuffle files go as soon as it ends, not when the driver's memory is cleaned.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "quarry",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and the UI off."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The checkpoint folder the session already names, or None."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    root = checkpoint_root(spark)
    if root:
        return root
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A folder for this run's written tables, below the checkpoint folder."""
    root = checkpoint_root(spark)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a folder "
                               "that the driver and all executors share")
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="quarry-"))
    run = spark.conf.get(RUN_SETTING, RUN_ID)
    return "/".join([root.rstrip("/"), "quarry", run, *parts])


def stored(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps then see one fixed result, however often tasks are repeated,
    and a lost executor costs nothing that came before the write. The shuffle
    files that led to the table are freed once it is written.
    """
    spark = df.sparkSession
    path = work_path(spark, "steps", f"{label}-{uuid.uuid4().hex[:12]}")
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before or "false")
    return spark.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(there)


def input_tag(location: str) -> str:
    """A short stable tag for an input folder, to keep tables of different inputs apart."""
    return hashlib.md5(location.rstrip("/").encode("utf-8")).hexdigest()[:10]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def job_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job writes its output for one input folder, in this run."""
    return work_path(spark, name, input_tag(data_dir))
