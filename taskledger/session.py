"""Session settings and shared scratch storage.

The operators only rely on standard Spark SQL behaviour, but a few session
settings make them fast and deterministic: UTC as the session time zone,
adaptive execution (runtime join selection, partition coalescing and
skew-join splitting), and a shuffle partition count sized for the cluster.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "taskledger",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage files write below this folder, which a
    cluster configures on shared storage.  It must be set; the library never
    falls back to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that stage data need a shared folder")
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared root, for one run.

    The folder is created through the Hadoop file system of the root's
    scheme, so the root may be on HDFS or an object store.  A ``file:``
    root is returned as a plain path.
    """
    root = shared_root(spark).rstrip("/")
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if not make_dirs(spark, path):
        raise RuntimeError(f"could not create {path}")
    return local_path(path) if path.startswith("file:") else path


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds ``path`` on the local file system, where cluster members see the storage they mount."""
    return _file_system(spark, path)[0].getUri().getScheme() == "file"


def make_dirs(spark: SparkSession, path: str) -> bool:
    """Create ``path`` and its parents on whatever file system its scheme names."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.mkdirs(hadoop_path))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def put_in_place(spark: SparkSession, written: str, path: str) -> None:
    """Rename the folder ``written`` to ``path``, which must not exist yet."""
    fs, target = _file_system(spark, path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written), target):
        raise RuntimeError(f"could not put {written} in place as {path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly in folder ``path``; empty when it does not exist."""
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hadoop_path))


def local_path(path: str) -> str:
    """The path for Python's file functions, without a ``file:`` scheme.

    A path of any other scheme is refused: it names no folder that the executors mount.
    """
    scheme = path.partition(":")[0] if "://" in path else ""
    if scheme not in ("", "file"):
        raise ValueError(f"not a mounted folder: {path}")
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_checkpoint_dir(spark: SparkSession, default_root: str) -> str:
    """Use the configured checkpoint folder, or set ``default_root`` when none is set.

    Intended for tests and local runs; a cluster names its own shared folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    os.makedirs(default_root, exist_ok=True)
    spark.sparkContext.setCheckpointDir(default_root)
    return spark.sparkContext.getCheckpointDir() or default_root
