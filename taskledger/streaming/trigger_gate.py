"""Gating job firings as they arrive, against the task table as a static side."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from taskledger.operators import runs
from taskledger.sources.batches import read_batches, start_batches, write_batch

TRIGGER_SCHEMA = "trigger_id long, task_uid string, triggered_at timestamp_ntz, is_writable boolean"


def read_trigger_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Trigger records arriving as parquet files in ``folder``, oldest files first.

    Each micro-batch takes every file that arrived since the last one, or at
    most ``files_per_batch`` files when that is given.
    """
    reader = spark.readStream.schema(TRIGGER_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def start_trigger_gate(triggers: DataFrame, read_tasks: Callable[[], DataFrame], sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Label each arriving trigger as ``eligible_runs`` does and append ``(trigger_id, status)``.

    ``read_tasks`` is called for every micro-batch, so a task that is disabled stops running at once.  A
    batch repeated after a failure keeps the rows it has written, so each trigger appears exactly once.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(runs.eligible_runs(batch, read_tasks()), sink, batch_id)

    return start_batches(triggers, each, checkpoint, available_now)


def read_gated(spark: SparkSession, sink: str) -> DataFrame:
    """The triggers labelled so far."""
    return read_batches(spark, sink, "trigger_id long, status string")
