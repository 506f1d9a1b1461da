"""Spark session settings and the shared working folder.

Every job in this package runs on a plain SparkSession. The settings here
are the ones the jobs rely on: adaptive execution (runtime re-planning,
partition coalescing and skew-join splitting for the hot ISBN and the
heavy readers), UTC as the session time zone (timestamps are UTC), and
Arrow for the vectorized per-partition steps of the factorization, and
domain sockets to the Python workers, which halve the time of short steps.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfrank",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``, the same one
    in every session, so stored tables are found again after a restart. (Spark's
    own ``getCheckpointDir`` is a new subfolder of it for each session.) When the
    setting is absent and the session runs in local mode (one machine), a fresh
    folder under the system temporary directory is taken and recorded in the
    session; on a cluster the setting is required, because a machine-local folder
    would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="shelfrank-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A path for written tables, below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "shelfrank", *parts])


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared folder for one run of a job."""
    return work_folder(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per context.

    Steps that run Python inside tasks (Arrow batch maps, pandas UDFs) import
    helpers from this package on the executors. When the package is not
    installed there, a zip of it is added to the context with ``addPyFile``,
    which distributes it to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="shelfrank-py-"), "shelfrank.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(key)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def path_version(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of the files at a path; it changes when they do."""
    fs, hpath = _hadoop_path(spark, path)
    return tuple(sorted((s.getPath().getName(), s.getLen(), s.getModificationTime())
                        for s in fs.listStatus(hpath)))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))
