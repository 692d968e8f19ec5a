"""Intermediate tables kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskledger.session import new_work_dir

# How Spark bounds the bytes, not only the rows, that it hands to a Python worker at once.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of a few megabytes, unless the session has a bound of its own.

    Spark's usual 10,000 whole texts are held several times, by the executor and by each of its workers.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: what follows neither recomputes ``df`` nor depends on the executors that made it.
    """
    path = f"{new_work_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, by which a cluster sizes its tasks."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
