"""Version history of the task table, from its change feed.

A version is valid over ``[sys_start_time, sys_end_time)``.  Each upsert opens
one; the key's next change of either kind closes it, and a delete opens none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskledger.functions import epoch_micros, instant
from taskledger.operators.changes import distinct_changes, end_of_time
from taskledger.schema import TASK_COLUMNS


def next_change_time(changes: DataFrame, key: str = "task_key", bucket_seconds: int = 3600) -> DataFrame:
    """Add ``next_ts``: the ``change_ts`` of the key's next change by ``(change_ts, seq)``.

    A plain ``lead`` over the key would send all of a key's changes to one
    task.  Instead the lead runs within ``(key, time bucket)`` windows, and
    the last change of each bucket takes the first change time of the key's
    next non-empty bucket, found on the much smaller table of per-bucket
    first changes.  A key whose feed is huge is spread over its buckets.
    """
    with_bucket = changes.withColumn(
        "_bucket", F.floor(epoch_micros(F.col("change_ts")) / F.lit(bucket_seconds * 1_000_000)))
    inner = Window.partitionBy(key, "_bucket").orderBy("change_ts", "seq")
    local = with_bucket.withColumn("_lead", F.lead("change_ts").over(inner))
    firsts = (with_bucket.groupBy(key, "_bucket").agg(F.min("change_ts").alias("_first"))
              .withColumn("_next_first", F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket")))
              .select(key, "_bucket", "_next_first"))
    return (local.join(firsts, [key, "_bucket"], "left")
            .withColumn("next_ts", F.coalesce(F.col("_lead"), F.col("_next_first")))
            .drop("_bucket", "_lead", "_next_first"))


def build_history(changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Row versions from an upsert / delete change feed of any table: ``key``, ``columns``, ``seq`` and the period.

    Replayed copies (same ``seq``) count once; text keys are trimmed and lower-cased; an upsert equal to the
    previous one still makes a version, and versions of zero length are kept.  Per key, versions never overlap.
    """
    timed = next_change_time(distinct_changes(changes, key))
    return timed.where(F.lower(F.trim("op")) == "upsert").select(
        F.col("task_key").alias(key), *[c for c in columns if c != key], "seq",
        F.col("change_ts").alias("sys_start_time"),
        F.coalesce(F.col("next_ts"), end_of_time()).alias("sys_end_time"))


def build_task_history(changes: DataFrame) -> DataFrame:
    """``build_history`` of the task table."""
    return build_history(changes, "task_uid", TASK_COLUMNS)


def tasks_as_of(versions: DataFrame, at, until=None) -> DataFrame:
    """The table as it stood at instant ``at``; zero-length versions are left out.

    With ``until``, every version current at some moment of ``[at, until)``
    instead (see ``task_versions_between``).
    """
    if until is not None:
        return task_versions_between(versions, at, until)
    t = instant(at)
    return versions.where((F.col("sys_start_time") <= t) & (t < F.col("sys_end_time"))
                          & (F.col("sys_start_time") < F.col("sys_end_time")))


def task_versions_between(versions: DataFrame, start, until) -> DataFrame:
    """All versions current at some moment of ``[start, until)``; zero-length ones left out."""
    a, b = instant(start), instant(until)
    return versions.where((F.col("sys_start_time") < b) & (F.col("sys_end_time") > a)
                          & (F.col("sys_start_time") < F.col("sys_end_time")))


def previous_change(changes: DataFrame, cols, key: str = "task_key", bucket_seconds: int = 3600) -> DataFrame:
    """Add ``prev``: the key's previous change by ``(change_ts, seq)`` as a struct of ``cols``,
    ``op``, ``change_ts`` and ``seq``; null for the key's first change.

    Split like ``next_change_time``: a ``lag`` within ``(key, time bucket)``,
    and the first change of a bucket takes the last change of the key's
    previous non-empty bucket, found on the table of per-bucket last changes.
    """
    payload = F.struct(*cols, "op", "change_ts", "seq")
    with_bucket = changes.withColumn(
        "_bucket", F.floor(epoch_micros(F.col("change_ts")) / F.lit(bucket_seconds * 1_000_000)))
    inner = Window.partitionBy(key, "_bucket").orderBy("change_ts", "seq")
    local = with_bucket.withColumn("_lag", F.lag(payload).over(inner))
    lasts = (with_bucket.groupBy(key, "_bucket")
             .agg(F.max_by(payload, F.struct("change_ts", "seq")).alias("_last"))
             .withColumn("_prev_last", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")))
             .select(key, "_bucket", "_prev_last"))
    return (local.join(lasts, [key, "_bucket"], "left")
            .withColumn("prev", F.coalesce(F.col("_lag"), F.col("_prev_last")))
            .drop("_bucket", "_lag", "_prev_last"))


def change_frequency(changes: DataFrame, start, until) -> DataFrame:
    """Churn per task over the changes of ``[start, until)``.

    ``versions`` counts upserts (each opens a version), ``creates`` those
    whose previous change is a delete or absent, ``updates`` those that
    replace a previous upsert and ``deletes`` the deletes.  For each task
    column, ``<column>_changes`` counts the updates that changed it, null
    against a value counting as a change; ``top_column`` is the column
    changed most (ties to the first in table order), null when none
    changed, with its count in ``top_changes``.  A change just before
    ``start`` still serves as the previous one of the first change in range.
    """
    cols = [c for c in TASK_COLUMNS if c != "task_uid"]
    a, b = instant(start), instant(until)
    keyed = distinct_changes(changes.where(F.col("change_ts") < b))
    ranged = previous_change(keyed, cols).where(F.col("change_ts") >= a)
    upsert = F.lower(F.trim("op")) == "upsert"
    after_upsert = F.coalesce(F.lower(F.trim("prev.op")) == "upsert", F.lit(False))
    update = upsert & after_upsert
    counts = [F.count_if(update & ~F.col(c).eqNullSafe(F.col(f"prev.{c}"))).alias(f"{c}_changes")
              for c in cols]
    per_task = ranged.groupBy(F.col("task_key").alias("task_uid")).agg(
        F.count_if(upsert).alias("versions"),
        F.count_if(upsert & ~after_upsert).alias("creates"),
        F.count_if(update).alias("updates"),
        F.count_if(F.lower(F.trim("op")) == "delete").alias("deletes"),
        *counts)
    top = F.greatest(*[F.col(f"{c}_changes") for c in cols])
    pick = F.lit(None).cast("string")
    for c in reversed(cols):
        pick = F.when(F.col(f"{c}_changes") == top, F.lit(c)).otherwise(pick)
    return (per_task.withColumn("top_column", F.when(top > 0, pick))
            .withColumn("top_changes", top))
