"""Whole jobs over several stores (deploying a task folder, rolling the task table back, archiving the log), and what
a change to a stored procedure affects."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskledger.functions import ci_key, instant
from taskledger.operators import catalog, changes, documents, quality, sync
from taskledger.plans import params
from taskledger.plans.catalog import INSTANCE_JOBS_SQL
from taskledger.plans.changes import APPLY_CHANGE_FEED_SQL
from taskledger.plans.documents import LAST_PER_UID_SQL, TABLE_CONFORMED_SQL, folder_updates
from taskledger.plans.runs import MONTHS_TO_KEEP, ROTATE_AT
from taskledger.plans.stores import new_log_table
from taskledger.schema import DOCUMENT_PROPERTIES, TASK_COLUMNS, TASK_TEXT_COLUMNS
from taskledger.session import new_work_dir
from taskledger.sources import execution_log
from taskledger.sources.batches import write_once
from taskledger.sources.tables import read_table, table_path
from taskledger.sources.task_folder import in_folder, parse_task_documents, write_task_documents

# Replicas that the clean-up after deleted tasks can change.
REACHED_REPLICAS = ["replica-a", "replica-b"]
ROLL_BACK_TO, ROLLED_BACK_AT = "2024-02-04 12:00:00", "2024-02-08 00:00:00"


@dataclass
class Deployment:
    """What a deployment did, or would do: its actions, what it refused, and the next task table and job catalog."""

    actions: DataFrame
    failed_documents: DataFrame
    rejected_changes: DataFrame
    tasks: DataFrame
    jobs: DataFrame


def deploy_folder(spark: SparkSession, listing: DataFrame, folder: str, task_table: str, jobs: DataFrame,
                  job_schedules: DataFrame, operators: DataFrame, now: str, target: str | None, database: str,
                  instance_id: str, replicas: Sequence[str]) -> Deployment:
    """Bring a task folder into the task table, then every replica's job catalog in line with that table.

    ``listing`` holds the ``path`` and ``content`` of the folder's files; ``task_table`` is the name of a catalog table
    or the path of a stored one.  A bad document or task is reported and never stops the others.  ``actions`` has
    one row per job to create, replace, delete or reject, with the task's ``change_type`` in the folder sync.

    Every step writes its own table below ``target``, each from those before it.  A run that stopped goes on with
    the first missing table when it is repeated with the same ``target``.  Without ``target`` nothing is written.
    """
    def step(name: str, rows) -> DataFrame:
        return rows() if target is None else write_once(spark, f"{target}/{name}", rows)

    tasks = spark.read.parquet(task_table) if "/" in task_table else spark.table(task_table)
    failed = step("failed_documents", lambda: documents.audit_task_documents(
        listing.where(in_folder(folder, suffix=".json"))).where("status <> 'ok'"))
    conformed = quality.conform_tasks(parse_task_documents(listing.where(in_folder(folder))))
    found = step("documents", lambda: conformed)
    diff = step("diff", lambda: changes.diff_tasks(changes.last_per_key(found, "path"), quality.conform_table_tasks(tasks)))
    outcome, synced = sync.folder_to_table(diff, tasks, now)
    outcome, next_tasks = step("outcome", lambda: outcome), step("tasks", lambda: synced)
    labels = outcome.select(ci_key("task_uid").alias("task_uid"), "change_type")
    actions = step("actions", lambda: catalog.reconcile_job_catalog(next_tasks, jobs, job_schedules, operators, instance_id, replicas)
                   .join(labels, "task_uid", "left")
                   .select("replica", "task_uid", "change_type", "action", "job_id", "reason"))
    next_jobs = step("jobs", lambda: catalog.next_job_catalog(jobs, actions, next_tasks, database, instance_id, now))
    return Deployment(actions, failed, outcome.where(~F.col("applied")), next_tasks, next_jobs)


def deploy_task_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole deployment of the task folder: what happens to each task's job on each replica."""
    return deploy_folder(spark, read_table(spark, base_dir, "task_docs"), params.TASK_FOLDER, table_path(base_dir, "tasks"),
                         *[read_table(spark, base_dir, name) for name in ("jobs", "job_schedules", "operators")],
                         params.SNAPSHOT_AT, new_work_dir(spark, "deployment"), params.DATABASE, params.INSTANCE_ID,
                         params.REPLICAS).actions


def roll_back(spark: SparkSession, tasks: DataFrame, feed: DataFrame, at: str, now: str, target: str | None) -> DataFrame:
    """The task table without the changes made after ``at``, written to ``target`` unless that is None."""
    rows = changes.rollback_tasks(tasks, feed, at, now)
    return rows if target is None else write_once(spark, target, lambda: rows)


def rollback_task_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undo every task change made after a given instant, for instance after a bad sync."""
    return roll_back(spark, read_table(spark, base_dir, "tasks"), read_table(spark, base_dir, "task_changes"),
                     ROLL_BACK_TO, ROLLED_BACK_AT, new_work_dir(spark, "rollback") + "/tasks")


_VALUES = ("identifier, command, start_time, frequency, frequency_interval, notify_operator, is_notify_on_failure, "
           "is_enabled, is_deleted, notify_level")


def _replay_sql(where: str) -> str:
    """Every task after the changes that ``where`` lets through, one change after another."""
    values = [c.strip() for c in _VALUES.split(",")]
    picks = ", ".join("case when l.op = 'delete' then true when u.k is not null then u.is_deleted else t.is_deleted end as is_deleted"
                      if c == "is_deleted" else f"case when u.k is not null then u.{c} else t.{c} end as {c}" for c in values)
    return f"""
  select k, {picks}, coalesce(l.change_ts, t.sys_start_time) as sys_start_time
  from (select lower(trim(task_uid)) as k, * from tasks) t
  full join (select * from c where {where} and op = 'upsert' qualify row_number() over (partition by k order by change_ts desc, seq desc) = 1) u using (k)
  left join (select * from c where {where} qualify row_number() over (partition by k order by change_ts desc, seq desc) = 1) l using (k)"""


def _rollback_sql() -> str:
    values = [c.strip() for c in _VALUES.split(",")]
    differs = " or ".join(f"n.{c} is distinct from o.{c}" for c in values)
    picks = ", ".join(f"case action when 'restored' then o_{c} when 'retired' then {'true' if c == 'is_deleted' else c} else {c} end as {c}"
                      for c in values)
    return f"""
with c as (select distinct lower(trim(task_uid)) as k, * exclude (task_uid, op), lower(trim(op)) as op from task_changes),
n as ({_replay_sql("true")}), o as ({_replay_sql(f"change_ts <= timestamp '{ROLL_BACK_TO}'")}),
b as (select n.*, {", ".join(f"o.{c} as o_{c}" for c in values)},
             case when o.k is not null and ({differs}) then 'restored' when o.k is null and not n.is_deleted then 'retired'
                  else 'unchanged' end as action from n left join o using (k))
select action, k as task_uid, {picks},
       case when action = 'unchanged' then sys_start_time else timestamp '{ROLLED_BACK_AT}' end as sys_start_time from b
"""


ROLLBACK_TASK_TABLE_SQL = _rollback_sql()


def archive_execution_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum up the stored log's expired months per task, keep the summary and drop the months."""
    table, archive = new_log_table(spark), new_work_dir(spark, "log-archive")
    execution_log.write_execution_log(read_table(spark, base_dir, "executions"), table)
    execution_log.archive_execution_log(spark, table, archive, ROTATE_AT, MONTHS_TO_KEEP)
    return execution_log.read_log_archive(spark, archive)


ARCHIVE_EXECUTION_LOG_SQL = f"""
select lower(trim(task_uid)) as task_uid, year(start_date_time)::int as year, month_of_year, count(*) as runs,
       count(*) filter (where is_error) as failures, count(*) filter (where end_date_time is null) as open_runs,
       sum((epoch_us(end_date_time) - epoch_us(start_date_time)) / 1e6) as total_seconds,
       max((epoch_us(end_date_time) - epoch_us(start_date_time)) / 1e6) as max_seconds
from executions where ((month(timestamp '{ROTATE_AT}') - month_of_year) % 12 + 12) % 12 >= {MONTHS_TO_KEEP}
group by 1, 2, 3
"""


def merge_folder(spark: SparkSession, base: DataFrame, folder: DataFrame, table: DataFrame, now: str,
                 target: str | None) -> DataFrame:
    """Bring edited task documents back into a task table that changed since ``base``, as ``sync.merge_edits`` does.

    Writes below ``target`` the ``merge``, the merged task table ``tasks`` without removed rows, and its ``violations`` of
    the table's constraints.  Rows in which nothing changed keep their stamp; without ``target`` nothing is written.
    """
    merged = sync.merge_edits(quality.conform_table_tasks(base), folder, quality.conform_table_tasks(table))
    if target is None:
        return merged
    merged = write_once(spark, f"{target}/merge", lambda: merged)
    stamps = table.select(ci_key("task_uid").alias("task_uid"), "sys_start_time")
    edited = F.col("outcome").isin("added", "updated") | F.col("sys_start_time").isNull()
    tasks = write_once(spark, f"{target}/tasks", lambda: merged.where("outcome <> 'removed'").join(stamps, "task_uid", "left").select(
        *TASK_COLUMNS, F.when(edited, instant(now)).otherwise(F.col("sys_start_time")).alias("sys_start_time"),
        changes.end_of_time().alias("sys_end_time")))
    write_once(spark, f"{target}/violations", lambda: quality.check_task_constraints(tasks))
    return merged


def merge_task_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The task folder's edits merged with those that the change feed made to the table, conflicts shown."""
    tasks = read_table(spark, base_dir, "tasks")
    return merge_folder(spark, tasks, folder_updates(spark, base_dir),
                        changes.apply_change_feed(tasks, read_table(spark, base_dir, "task_changes")), ROLLED_BACK_AT,
                        new_work_dir(spark, "merge"))


def _merge_sql() -> str:
    fields = [c.strip() for c in _VALUES.split(",")]

    def differ(a: str, b: str, c: str) -> str:
        a, b = (f"lower({x}.{c})" if c in TASK_TEXT_COLUMNS else f"{x}.{c}" for x in (a, b))
        return f"({a} is distinct from {b})"

    takes = {c: f"(t.task_uid is null or f.task_uid is not null and {differ('f', 'b', c)} and not {differ('t', 'b', c)})" for c in fields}
    conflicts = ", ".join(
        f"case when f.task_uid is null and b.task_uid is not null and not t.is_deleted and {differ('t', 'b', c)} then '{c}' "
        f"when f.task_uid is not null and t.task_uid is not null and {differ('f', 'b', c)} and {differ('t', 'b', c)} "
        f"and {differ('f', 't', c)} then '{c}' end" for c in fields)
    return f"""
with b as ({TABLE_CONFORMED_SQL}), f as ({LAST_PER_UID_SQL}),
t as ({TABLE_CONFORMED_SQL.replace("from tasks", f"from ({APPLY_CHANGE_FEED_SQL})")}),
m as (select coalesce(f.task_uid, t.task_uid) as task_uid, list_filter([{conflicts}], lambda x: x is not null) as conflicts,
             f.task_uid is null and b.task_uid is not null as gone, t.task_uid is null as added,
             {" or ".join(f"({takes[c]} and {differ('f', 't', c)})" for c in fields)} as updated,
             {", ".join(f"case when {takes[c]} then f.{c} else t.{c} end as {c}" for c in fields)}
      from f full join t on f.task_uid = t.task_uid left join b on b.task_uid = coalesce(f.task_uid, t.task_uid))
select task_uid, case when len(conflicts) > 0 then 'conflict' when gone then 'removed' when added then 'added'
                      when updated then 'updated' else 'kept' end as outcome, conflicts, {_VALUES} from m
"""


MERGE_TASK_EDITS_SQL = _merge_sql()


def retire_tasks(spark: SparkSession, tasks: DataFrame, jobs: DataFrame, job_schedules: DataFrame, instance_id: str,
                 reached: Sequence[str], target: str | None) -> DataFrame:
    """Remove the jobs of deleted tasks from the ``reached`` replicas, and the tasks that then have no job left.

    Writes below ``target`` the ``report``, the next ``jobs``, ``job_schedules`` and ``tasks``, and the purged tasks as
    ``history``.  Without ``target`` nothing is written.
    """
    owned = catalog.jobs_for_instance(jobs, instance_id)
    report = catalog.retire_deleted_tasks(tasks, owned, reached)
    if target is None:
        return report
    report = write_once(spark, f"{target}/report", lambda: report)
    removed = (owned.where(F.col("replica").isin(list(reached)))
               .join(report.select(ci_key("task_uid").alias("task_uid")), "task_uid", "left_semi"))
    purged = report.where("outcome = 'purged'")
    write_once(spark, f"{target}/history", lambda: tasks.join(purged.select("task_uid"), "task_uid", "left_semi"))
    write_once(spark, f"{target}/jobs", lambda: changes.delete_rows(jobs, removed, "job_id"))
    write_once(spark, f"{target}/job_schedules", lambda: changes.delete_rows(job_schedules, removed, "job_id"))
    write_once(spark, f"{target}/tasks", lambda: changes.delete_rows(tasks, purged, "task_uid"))
    return report


def retire_deleted_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean up after deleted tasks on the replicas within reach, and say which tasks still wait."""
    return retire_tasks(spark, *[read_table(spark, base_dir, name) for name in ("tasks", "jobs", "job_schedules")],
                        params.INSTANCE_ID, REACHED_REPLICAS, new_work_dir(spark, "retire"))


RETIRE_DELETED_TASKS_SQL = f"""
select t.task_uid, t.identifier, count(*) filter (where j.replica in {tuple(REACHED_REPLICAS)}) as jobs_removed,
       count(*) filter (where j.replica not in {tuple(REACHED_REPLICAS)}) as jobs_left,
       case when jobs_left = 0 then 'purged' else 'waiting' end as outcome
from tasks t left join ({INSTANCE_JOBS_SQL}) j on j.task_uid = lower(trim(t.task_uid)) where t.is_deleted group by 1, 2
"""


def upgrade_installation(spark: SparkSession, legacy_docs: DataFrame, operators: DataFrame, now: str, target: str, database: str,
                         instance_id: str, replicas: Sequence[str]) -> DataFrame:
    """Move first-version documents to a new installation: documents, task table and a job catalog for every replica.

    Returns the report, one row per document, as ``documents.upgrade_outcomes`` gives it.  Below ``target``, ``documents``
    holds each migrated task as a current document, ``tasks`` the new task table, inactive and undeployable tasks
    included, and ``jobs`` one job per deployed task and replica.  A bad document never stops the others.
    """
    migrated = write_once(spark, f"{target}/migrated", lambda: documents.migrate_v1_tasks(legacy_docs))
    every_property = F.array(*[F.lit(p.lower()) for p in DOCUMENT_PROPERTIES.values()])
    conformed = quality.conform_tasks(migrated.withColumn("present", every_property))
    report = write_once(spark, f"{target}/report", lambda: documents.upgrade_outcomes(migrated, conformed, operators))
    current = conformed.join(report.where("outcome not in ('rejected', 'superseded')").select("path"), "path", "left_semi")
    write_task_documents(current.select(*TASK_COLUMNS), f"{target}/documents")
    valid = conformed.join(report.where("outcome in ('inactive', 'undeployable', 'deployed')").select("path"), "path", "left_semi")
    tasks = write_once(spark, f"{target}/tasks", lambda: valid.select(
        *TASK_COLUMNS, instant(now).alias("sys_start_time"), changes.end_of_time().alias("sys_end_time")))
    no_jobs = spark.createDataFrame([], "job_id string, job_name string, description string, date_modified timestamp_ntz, replica string")
    no_schedules = spark.createDataFrame([], "job_id string, schedule_id long")
    actions = catalog.reconcile_job_catalog(tasks, no_jobs, no_schedules, operators, instance_id, replicas)
    write_once(spark, f"{target}/jobs", lambda: catalog.next_job_catalog(no_jobs, actions, tasks, database, instance_id, now))
    return report


def upgrade_v1_installation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole upgrade of a first-version installation, and how far each document got."""
    return upgrade_installation(spark, read_table(spark, base_dir, "legacy_task_docs"), read_table(spark, base_dir, "operators"),
                                params.SNAPSHOT_AT, new_work_dir(spark, "upgrade"), params.DATABASE, params.INSTANCE_ID,
                                params.REPLICAS)


def procedure_callers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tasks call which stored procedure, to know what a change to the procedure affects."""
    return catalog.procedure_callers(read_table(spark, base_dir, "tasks"))
