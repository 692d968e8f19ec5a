"""Jobs that read and write stores: the task table, task folders and the execution log.

Everything written goes to a fresh folder below ``spark.checkpoint.dir``
(shared storage), and jobs return what they read back, so a job's result
is what a later reader of the store sees.  A store being read is never
overwritten by the same job: next snapshots go to new locations.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskledger.functions import instant
from taskledger.operators import changes, documents, quality, sync
from taskledger.plans import params
from taskledger.plans.runs import BUILD_EXECUTION_LOG_SQL, CLOSE_OPEN_EXECUTIONS_SQL, MONTHS_TO_KEEP, ROTATE_AT
from taskledger.schema import TASK_COLUMNS, TASK_TABLE_COLUMNS
from taskledger.session import new_work_dir
from taskledger.sources import execution_log
from taskledger.sources import tables
from taskledger.sources.batches import write_once
from taskledger.sources.tables import read_table
from taskledger.plans.documents import first_task_uid
from taskledger.plans.documents import folder_updates as _folder_updates
from taskledger.sources.task_folder import (
    TASK_SUFFIX, copy_folder, file_names, list_document_files, parse_task_documents, read_task_folder,
    write_task_documents,
)

# Month partition read by the single-partition log scan.
LOG_MONTH = 1
# Stamp of the table-to-table mirror, one second after the upsert it mirrors onto.
MIRROR_AT = "2024-02-01 00:00:01"


# ---------------------------------------------------------------------------
# Task table


def read_task_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The task table with its period columns, soft-deleted and disabled tasks included."""
    return tables.read_task_table(spark, tables.table_path(base_dir, "tasks"), with_period=True)


READ_TASK_TABLE_SQL = "select " + ", ".join(TASK_TABLE_COLUMNS) + " from tasks"


def read_task_table_one(spark: SparkSession, base_dir: str) -> DataFrame:
    """One task's 11 business columns, looked up by uid ignoring case and blanks."""
    return tables.read_task_table(spark, tables.table_path(base_dir, "tasks"),
                                  task_uid=first_task_uid(spark, base_dir))


READ_TASK_TABLE_ONE_SQL = ("select " + ", ".join(TASK_COLUMNS) + " from tasks where lower(trim(task_uid)) = "
                           "lower(trim((select min_by(task_uid, identifier) from tasks)))")


# ---------------------------------------------------------------------------
# Task folders


def write_task_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every task written as a task document into a new folder, read back by file name."""
    folder = new_work_dir(spark, "task-folder")
    write_task_documents(read_table(spark, base_dir, "tasks"), folder)
    return file_names(read_task_folder(spark, folder))


WRITE_TASK_FOLDER_SQL = ("select lower(trim(task_uid)) || '.task.json' as path, lower(trim(task_uid)) as task_uid, "
                         + ", ".join(TASK_COLUMNS[1:]) + " from tasks")


@dataclass
class MigrationResult:
    """Outcome of a folder migration: the folder written and the rejected documents."""
    folder: str
    rejected: DataFrame


def migrate_folder(spark: SparkSession, legacy_docs: DataFrame, folder: str) -> MigrationResult:
    """Convert first-version documents and write the migrated ones as task documents.

    Two documents with the same name (ignoring case) share a uid; the one
    whose path sorts last is written.
    """
    converted = documents.migrate_v1_tasks(legacy_docs)
    migrated = changes.last_per_key(converted.where(F.col("status") == "migrated").drop("status"), "path")
    write_task_documents(migrated, folder)
    return MigrationResult(folder, converted.where(F.col("status") == "rejected").select("path"))


def migrate_v1_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole first-version migration: convert, write the documents, read the folder back."""
    result = migrate_folder(spark, read_table(spark, base_dir, "legacy_task_docs"),
                            new_work_dir(spark, "migrated-tasks"))
    return file_names(read_task_folder(spark, result.folder))


# ---------------------------------------------------------------------------
# Syncs


@dataclass
class SyncResult:
    """Outcome of a sync: per-key outcome, change counts and where the next store was written."""
    outcome: DataFrame
    counts: DataFrame
    rejected: DataFrame
    target: str | None


def _folder_side(spark: SparkSession, folder: str) -> DataFrame:
    """A folder's top-level task documents, conformed, one per uid (the path sorting last)."""
    parsed = parse_task_documents(list_document_files(spark, folder, glob="*" + TASK_SUFFIX))
    return changes.last_per_key(quality.conform_tasks(parsed).checkpoint(), "path")


def sync_folder_into_table(spark: SparkSession, folder_tasks: DataFrame, tasks: DataFrame, now, target: str,
                           dry_run: bool = False) -> SyncResult:
    """Mirror conformed folder tasks (one per uid) into a task table.

    The diff is written to ``target/diff`` first, so the folder is parsed and
    compared once and the outcome and the next table both derive from that
    one result.  The next snapshot goes to ``target/tasks`` (a new location);
    a dry run writes nothing and returns the outcome as planned.
    """
    diff = changes.diff_tasks(folder_tasks, quality.conform_table_tasks(tasks))
    if dry_run:
        outcome, _ = sync.folder_to_table(diff, tasks, now)
        return SyncResult(outcome, changes.change_counts(diff), outcome.where(~F.col("applied")), None)
    diff.write.mode("errorifexists").parquet(f"{target}/diff")
    outcome, next_table = sync.folder_to_table(spark.read.parquet(f"{target}/diff"), tasks, now)
    outcome.write.mode("errorifexists").parquet(f"{target}/outcome")
    next_table.write.mode("errorifexists").parquet(f"{target}/tasks")
    outcome = spark.read.parquet(f"{target}/outcome")
    return SyncResult(outcome, changes.change_counts(outcome), outcome.where(~F.col("applied")),
                      f"{target}/tasks")


def sync_folder_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mirror the task folder into the task table; the next snapshot is written to a new location."""
    result = sync_folder_into_table(spark, _folder_updates(spark, base_dir), read_table(spark, base_dir, "tasks"),
                                    params.SNAPSHOT_AT, new_work_dir(spark, "sync-folder-table"))
    return result.outcome


def sync_tables(spark: SparkSession, source: DataFrame, dest: DataFrame, now, target: str,
                dry_run: bool = False) -> DataFrame:
    """Mirror one task table into another; the result is written to ``target`` unless a dry run."""
    diff = changes.diff_tasks(quality.conform_table_tasks(source), quality.conform_table_tasks(dest))
    next_table = sync.table_to_table(diff, source, dest, now)
    if dry_run:
        return next_table
    next_table.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def sync_table_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mirror the task table onto the table an upsert of the folder produced."""
    work = new_work_dir(spark, "sync-table-table")
    dest_path = f"{work}/destination"
    changes.upsert_tasks(read_table(spark, base_dir, "tasks"), _folder_updates(spark, base_dir),
                         now=params.SNAPSHOT_AT).write.parquet(dest_path)
    return sync_tables(spark, read_table(spark, base_dir, "tasks"), spark.read.parquet(dest_path),
                       MIRROR_AT, f"{work}/next")


def mirror_table(source: DataFrame, dest: DataFrame, key: str, columns: Sequence[str], target: str | None,
                 history: str | None = None, now: str | None = None) -> DataFrame:
    """Mirror any keyed table into another: its changes, as ``changes.mirror_rows`` labels them, one whole row each.

    The mirrored table (all rows but the removed ones) is written to the new location ``target``; without one,
    nothing is written.  The rows that it replaces or removes are appended to the table ``history``, with the change
    and the instant ``now``.
    """
    labelled = changes.mirror_rows(source, dest, key, columns)
    if target is None:
        return labelled.select("change_type", "row.*")
    spark = source.sparkSession
    labelled = write_once(spark, f"{target}/changes", lambda: labelled)
    if history:
        # A job that is run again adds its history only once.
        write_once(spark, f"{history}/run={hashlib.sha256(target.encode()).hexdigest()[:16]}", lambda: labelled.where(F.col("replaced").isNotNull()).select(
            "change_type", instant(now).alias("replaced_at"), "replaced.*"))
    write_once(spark, f"{target}/rows", lambda: labelled.where("change_type <> 'Remove'").select("row.*"))
    return labelled.select("change_type", "row.*")


def sync_into_folder(spark: SparkSession, source: DataFrame, folder: str, work: str,
                     dry_run: bool = False) -> tuple[str, DataFrame]:
    """Mirror conformed source tasks (one per uid) into a copy of a task folder.

    The folder is first copied to ``work/folder`` and only the copy is
    changed: Adds and Updates write ``<uid>.task.json``, Removes delete the
    destination's file; other files and subfolders are left as they are.
    Returns the folder holding the result and the diff.  A dry run copies
    and writes nothing and returns ``folder`` itself.
    """
    dest = _folder_side(spark, folder)
    diff = changes.diff_tasks(source, dest)
    if dry_run:
        return folder, diff
    target = f"{work}/folder"
    copy_folder(spark, folder, target)
    diff_path = f"{work}/diff"
    labels = diff.select("change_type", "task_uid")
    removed_files = dest.join(labels.where(F.col("change_type") == "Remove"), "task_uid", "left_semi") \
                        .select("task_uid", "path")
    (source.join(labels.where(F.col("change_type").isin("Add", "Update")), "task_uid", "left_semi")
     .select(*TASK_COLUMNS).withColumn("_remove_path", F.lit(None).cast("string"))
     .unionByName(removed_files.select(
         "task_uid", *[F.lit(None).alias(c) for c in TASK_COLUMNS[1:]], F.col("path").alias("_remove_path")),
         allowMissingColumns=True)
     .write.mode("errorifexists").parquet(diff_path))
    staged = spark.read.parquet(diff_path)
    writes = staged.where(F.col("_remove_path").isNull()).select(*TASK_COLUMNS)
    gone = staged.where(F.col("_remove_path").isNotNull()).select(
        F.concat(F.lit(target.rstrip("/") + "/"), F.regexp_extract("_remove_path", r"([^/]+)$", 1)).alias("path"))
    write_task_documents(writes, target, remove_files=gone)
    return target, diff


def sync_table_to_folder_job(spark: SparkSession, tasks: DataFrame, folder: str,
                             dry_run: bool = False) -> DataFrame:
    """Mirror a task table into a copy of a task folder and read the result back by file name."""
    result, _ = sync_into_folder(spark, quality.conform_table_tasks(tasks).select(*TASK_COLUMNS), folder,
                                 new_work_dir(spark, "sync-table-folder"), dry_run=dry_run)
    return file_names(read_task_folder(spark, result))


def sync_folder_to_folder_job(spark: SparkSession, source_folder: str, tasks: DataFrame,
                              dry_run: bool = False) -> DataFrame:
    """Mirror a task folder into a new folder written from a task table; read it back by file name."""
    work = new_work_dir(spark, "sync-folder-folder")
    dest = f"{work}/destination"
    write_task_documents(tasks, dest)
    result, _ = sync_into_folder(spark, _folder_side(spark, source_folder), dest, work, dry_run=dry_run)
    return file_names(read_task_folder(spark, result))


# ---------------------------------------------------------------------------
# Execution log


def new_log_table(spark: SparkSession) -> str:
    """Name of an execution-log table that does not exist yet, in a database of its own."""
    database = f"taskledger_log_{uuid.uuid4().hex[:12]}"
    execution_log.create_log_database(spark, database, new_work_dir(spark, "log-db"))
    return f"{database}.executions"


def write_execution_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The execution log appended to a new month-partitioned table, read back."""
    table = new_log_table(spark)
    execution_log.write_execution_log(read_table(spark, base_dir, "executions"), table)
    return execution_log.read_execution_log(spark, table)


WRITE_EXECUTION_LOG_SQL = ("select execution_id, task_uid, start_date_time, end_date_time, is_error, "
                           "result_message, month(start_date_time)::int as month_of_year from executions")


def read_execution_log_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """One month partition of the stored log; only that partition's files are scanned."""
    table = new_log_table(spark)
    execution_log.write_execution_log(read_table(spark, base_dir, "executions"), table)
    return execution_log.read_execution_log(spark, table, month=LOG_MONTH)


READ_EXECUTION_LOG_MONTH_SQL = f"select * from ({WRITE_EXECUTION_LOG_SQL}) where month_of_year = {LOG_MONTH}"


def rotate_log_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop the stored log's expired month partitions and report each month's rows and fate."""
    table = new_log_table(spark)
    execution_log.write_execution_log(read_table(spark, base_dir, "executions"), table)
    return execution_log.rotate_log_partitions(spark, table, ROTATE_AT, MONTHS_TO_KEEP)


ROTATE_LOG_PARTITIONS_SQL = f"""
select month_of_year, count(*) as rows,
       ((month(timestamp '{ROTATE_AT}') - month_of_year) % 12 + 12) % 12 < {MONTHS_TO_KEEP} as kept
from ({WRITE_EXECUTION_LOG_SQL}) group by 1
"""


def ingest_run_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole logging job: the stored log after folding in the week's run events."""
    table = new_log_table(spark)
    execution_log.write_execution_log(read_table(spark, base_dir, "executions"), table)
    execution_log.ingest_run_events(spark, table, read_table(spark, base_dir, "run_events"),
                                    new_work_dir(spark, "ingest"))
    return execution_log.read_execution_log(spark, table)


_LOG_COLUMNS = "execution_id, task_uid, start_date_time, end_date_time, is_error, result_message, month_of_year"

INGEST_RUN_EVENTS_SQL = f"""
with x as ({WRITE_EXECUTION_LOG_SQL}), c as ({CLOSE_OPEN_EXECUTIONS_SQL}), b as ({BUILD_EXECUTION_LOG_SQL})
select {_LOG_COLUMNS} from x where execution_id not in (select execution_id from c)
union all select {_LOG_COLUMNS} from c
union all select {_LOG_COLUMNS} from b where execution_id not in (select execution_id from executions)
"""
