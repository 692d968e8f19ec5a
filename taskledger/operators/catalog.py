"""Reconciling task definitions with the deployed job catalog.

The catalog is an input table (one row per deployed job, per replica).  These
operators compute what should change and what the next catalog looks like;
they never contact a scheduler.  Every comparison between tasks and jobs is an
equi-join on a normalised key, after the job side has been aggregated to one
row per key, so a task with many jobs never fans out a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskledger.functions import ci_key, guid_or_null, hhmmss_int, instant, is_guid, is_json_object, md5_guid
from taskledger.functions.json import STRICT_JSON
from taskledger.functions.sql_calls import procedure_calls
from taskledger.operators.quality import undeployable_tasks

DESCRIPTION_SCHEMA = "instanceId string, taskUid string"


def jobs_for_instance(jobs: DataFrame, instance_id: str) -> DataFrame:
    """This instance's scheduler jobs: ``(job_id, task_uid, date_modified, replica)``.

    The owner is read from the job description, a JSON object holding
    ``instanceId`` and ``taskUid``.  Null, plain-text, single-quoted or
    non-object descriptions, other instances and malformed uids are skipped,
    never an error.
    """
    desc = F.from_json(F.col("description"), DESCRIPTION_SCHEMA, STRICT_JSON)
    parsed = jobs.select("job_id", "date_modified", "replica", desc.alias("d"), is_json_object("description").alias("obj"))
    return (parsed
            .where(F.col("obj") & (F.lower(F.trim(F.col("d.instanceId"))) == F.lit(instance_id.lower()))
                   & is_guid(F.col("d.taskUid")))
            .select("job_id", guid_or_null(F.col("d.taskUid")).alias("task_uid"), "date_modified", "replica"))


def _live_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.where(~F.col("is_deleted")).select(
        ci_key("task_uid").alias("task_uid"), "sys_start_time")


def stale_tasks(tasks: DataFrame, instance_jobs: DataFrame) -> DataFrame:
    """Live tasks whose job is missing (``no_job``) or older than the task (``outdated``).

    All replicas form one catalog.  A job modified exactly at the task's last
    change is fresh.  Disabled tasks are included.
    """
    newest = instance_jobs.groupBy("task_uid").agg(F.max("date_modified").alias("newest"))
    return (_live_tasks(tasks).join(newest, "task_uid", "left")
            .where(F.col("newest").isNull() | (F.col("newest") < F.col("sys_start_time")))
            .select("task_uid", F.when(F.col("newest").isNull(), "no_job").otherwise("outdated")
                    .alias("reason")))


def stale_tasks_by_replica(tasks: DataFrame, instance_jobs: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Per replica, live tasks whose job there is missing or outdated.

    The replica list is an argument so an empty replica shows up as missing
    every job.  Each task row is expanded over the short replica list with a
    generator, not a cross join.
    """
    newest = (instance_jobs.groupBy("replica", "task_uid")
              .agg(F.max("date_modified").alias("newest"),
                   F.min("job_id").alias("old_job_id")))
    per_replica = _live_tasks(tasks).select(
        F.explode(F.array(*[F.lit(r) for r in replicas])).alias("replica"), "task_uid", "sys_start_time")
    return (per_replica.join(newest, ["replica", "task_uid"], "left")
            .where(F.col("newest").isNull() | (F.col("newest") < F.col("sys_start_time")))
            .select("replica", "task_uid",
                    F.when(F.col("newest").isNull(), "no_job").otherwise("outdated").alias("reason"),
                    "old_job_id"))


def jobs_to_remove(tasks: DataFrame, instance_jobs: DataFrame, job_schedules: DataFrame) -> DataFrame:
    """Jobs (and their schedules) of soft-deleted tasks: ``(task_uid, job_id, replica, schedule_id)``.

    Every matching job is listed; the schedule is null for a job without one.
    Jobs of live tasks or of tasks missing from the table give no row.
    """
    deleted = tasks.where(F.col("is_deleted")).select(ci_key("task_uid").alias("task_uid")).distinct()
    doomed = instance_jobs.join(deleted, "task_uid", "left_semi").select("task_uid", "job_id", "replica")
    return doomed.join(job_schedules.select("job_id", "schedule_id"), "job_id", "left") \
                 .select("task_uid", "job_id", "replica", "schedule_id")


def derive_job_specs(tasks: DataFrame, database: str, instance_id: str, now) -> DataFrame:
    """Desired catalog row of each live task's job.

    Name ``database-identifier`` (at most 128 characters), an ownership
    description in JSON that ``jobs_for_instance`` reads back, and the coded
    daily schedule and notification settings of the job.
    """
    now_ts = instant(now)
    level = F.lower(F.trim(F.col("notify_level")))
    freq = F.lower(F.trim(F.col("frequency")))
    uid = F.lower(F.trim(F.col("task_uid")))
    description = F.to_json(F.struct(
        F.lit(database).alias("db"),
        F.lit(instance_id.lower()).alias("instanceId"),
        uid.alias("taskUid"),
        F.date_format(now_ts, "yyyy-MM-dd'T'HH:mm:ss.SSS").alias("updateCreateDate")))
    return tasks.where(~F.col("is_deleted")).select(
        uid.alias("task_uid"),
        F.substring(F.concat(F.lit(database + "-"), F.col("identifier")), 1, 128).alias("job_name"),
        description.alias("description"),
        (F.when(level == "never", 0).when(level == "onsuccess", 1).when(level == "onfailure", 2)
         .when(level == "always", 3).otherwise(2)).alias("eventlog_code"),
        F.lit(2).alias("email_code"),
        F.lit(4).alias("freq_type"),
        F.lit(1).alias("freq_interval"),
        (F.when(freq == "day", 1).when(freq == "second", 2).when(freq == "minute", 4)
         .when(freq == "hour", 8)).alias("freq_subday_type"),
        F.col("frequency_interval").alias("freq_subday_interval"),
        F.date_format(now_ts, "yyyyMMdd").cast("int").alias("active_start_date"),
        hhmmss_int(F.col("start_time")).alias("active_start_time"),
        F.lit(99991231).alias("active_end_date"),
        F.lit(235959).alias("active_end_time"),
    )


def reconcile_job_catalog(tasks: DataFrame, jobs: DataFrame, job_schedules: DataFrame,
                          operators: DataFrame, instance_id: str,
                          replicas: Sequence[str]) -> DataFrame:
    """Action table ``(replica, task_uid, action, job_id, reason)``.

    Each stale (replica, task) pair is ``create`` (no job), ``replace`` (the
    lowest old job id of that pair) or ``reject`` with the fatal rule codes
    when deployment validation fails; a rejected task keeps its old job and
    never stops the others.  Each job of a soft-deleted task gets ``delete``.
    """
    instance_jobs = jobs_for_instance(jobs, instance_id)
    stale = stale_tasks_by_replica(tasks, instance_jobs, replicas)
    bad = (undeployable_tasks(tasks, operators)
           .select(ci_key("task_uid").alias("task_uid"), "fatal_rules")
           .groupBy("task_uid").agg(F.min("fatal_rules").alias("fatal_rules")))
    upserts = stale.join(bad, "task_uid", "left").select(
        "replica", "task_uid",
        F.when(F.col("fatal_rules").isNotNull(), "reject")
         .when(F.col("reason") == "no_job", "create").otherwise("replace").alias("action"),
        F.when(F.col("fatal_rules").isNull() & (F.col("reason") == "outdated"), F.col("old_job_id"))
         .alias("job_id"),
        F.when(F.col("fatal_rules").isNotNull(), F.array_join("fatal_rules", ",")).alias("reason"))
    deletes = (jobs_to_remove(tasks, instance_jobs, job_schedules)
               .select("replica", "task_uid", F.lit("delete").alias("action"), "job_id",
                       F.lit(None).cast("string").alias("reason"))
               .distinct())
    return upserts.unionByName(deletes)


def new_job_id(replica: Column, instance_id: str, task_uid: Column) -> Column:
    """Deterministic id of a created job: md5 of ``replica:instance:task`` as an upper-case GUID."""
    return md5_guid(F.concat(replica, F.lit(":" + instance_id + ":"), F.lower(task_uid)), upper=True)


def next_job_catalog(jobs: DataFrame, actions: DataFrame, tasks: DataFrame, database: str,
                     instance_id: str, now) -> DataFrame:
    """The job catalog after applying ``actions``.

    Deleted jobs and every instance job of a replaced (replica, task) pair go;
    each create and replace adds one job with a deterministic id, the derived
    name and description, and ``date_modified = now``.  Rejected pairs keep
    their old jobs; other rows are unchanged.
    """
    instance_jobs = jobs_for_instance(jobs, instance_id)
    replaced = actions.where(F.col("action") == "replace").select("replica", "task_uid")
    dropped = (instance_jobs.join(replaced, ["replica", "task_uid"], "left_semi").select("job_id")
               .unionByName(actions.where(F.col("action") == "delete").select("job_id")))
    kept = jobs.join(dropped, "job_id", "left_anti").select("job_id", "job_name", "description",
                                                            "date_modified", "replica")
    specs = derive_job_specs(tasks, database, instance_id, now) \
        .groupBy("task_uid").agg(F.min_by(F.struct("job_name", "description"), "job_name").alias("s"))
    added = (actions.where(F.col("action").isin("create", "replace")).select("replica", "task_uid")
             .join(specs, "task_uid", "inner")
             .select(new_job_id(F.col("replica"), instance_id, F.col("task_uid")).alias("job_id"),
                     F.col("s.job_name").alias("job_name"), F.col("s.description").alias("description"),
                     instant(now).alias("date_modified"), "replica"))
    return kept.unionByName(added)


def orphan_jobs(instance_jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """This instance's jobs whose task is missing from the task table (hard-deleted)."""
    keys = tasks.select(ci_key("task_uid").alias("task_uid"))
    return instance_jobs.join(keys, "task_uid", "left_anti").select(*instance_jobs.columns)


def duplicate_task_jobs(instance_jobs: DataFrame) -> DataFrame:
    """Tasks deployed as more than one job on one replica, with the sorted job ids."""
    return (instance_jobs.groupBy("replica", "task_uid")
            .agg(F.count(F.lit(1)).alias("job_count"), F.array_sort(F.collect_list("job_id")).alias("job_ids"))
            .where(F.col("job_count") >= 2))


def retire_deleted_tasks(tasks: DataFrame, instance_jobs: DataFrame, reached: Sequence[str]) -> DataFrame:
    """Per task marked deleted, how many of its jobs go and stay when only the replicas ``reached`` can be changed.

    Returns ``(task_uid, identifier, jobs_removed, jobs_left, outcome)``.  A task with no job left is ``purged`` from
    the task table; the others are ``waiting``, so no job is ever left without its task.
    """
    gone = F.col("replica").isin(list(reached))
    jobs = instance_jobs.groupBy(ci_key("task_uid").alias("task_key")).agg(
        F.count_if(gone).alias("removed"), F.count_if(~gone).alias("left"))
    deleted = tasks.where(F.col("is_deleted")).select("task_uid", "identifier", ci_key("task_uid").alias("task_key"))
    none = F.lit(0).cast("long")
    return deleted.join(jobs, "task_key", "left").select(
        "task_uid", "identifier", F.coalesce("removed", none).alias("jobs_removed"), F.coalesce("left", none).alias("jobs_left"),
        F.when(F.coalesce("left", none) == 0, "purged").otherwise("waiting").alias("outcome"))


def procedure_callers(tasks: DataFrame) -> DataFrame:
    """Which tasks call which stored procedure, and how often: ``(procedure, task_uid, identifier, is_enabled, calls)``.

    Covers the commands of all tasks that are not deleted.  Only commands with the letters of a call reach Python.
    """
    calling = tasks.where(~F.col("is_deleted") & F.lower("command").contains("exec"))
    calls = calling.select(ci_key("task_uid").alias("task_uid"), "identifier", "is_enabled",
                           F.explode(procedure_calls("command")).alias("procedure"))
    return (calls.groupBy("procedure", "task_uid", "identifier", "is_enabled").agg(F.count("*").alias("calls"))
            .select("procedure", "task_uid", "identifier", "is_enabled", "calls"))
