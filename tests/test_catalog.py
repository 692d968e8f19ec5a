"""Reconciling tasks with the deployed job catalog."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from taskledger.operators import catalog

from task_builders import T0, UID_A, UID_B, UID_C, operators_df, task_row, tasks_df

INSTANCE = "3f6c2a9e-81d4-4b7a-9c15-7e0d2b6a4f18"
OTHER = "a2d94b71-05ce-4e3f-b8a6-19c7f3e5d042"
JOB_SCHEMA = "job_id string, job_name string, description string, date_modified timestamp_ntz, replica string"


def desc(uid, instance=INSTANCE):
    return json.dumps({"db": "opsdb", "instanceId": instance, "taskUid": uid, "updateCreateDate": "2024-01-01"})


def jobs_df(spark, rows):
    return spark.createDataFrame(rows, JOB_SCHEMA)


def test_jobs_for_instance_skips_foreign_and_malformed(spark):
    jobs = jobs_df(spark, [
        ("J1", "opsdb-a", desc(UID_A.upper()), T0, "replica-a"),
        ("J2", "opsdb-b", desc(UID_B, OTHER), T0, "replica-a"),
        ("J3", "opsdb-c", "nightly maintenance", T0, "replica-a"),
        ("J4", "opsdb-d", None, T0, "replica-a"),
        ("J5", "opsdb-e", desc(UID_C).replace('"', "'"), T0, "replica-a"),
        ("J6", "opsdb-f", desc("not-a-guid"), T0, "replica-a"),
        ("J7", "opsdb-g", '{"instanceId": "' + INSTANCE, T0, "replica-a"),
    ])
    got = catalog.jobs_for_instance(jobs, INSTANCE).collect()
    assert [(r["job_id"], r["task_uid"]) for r in got] == [("J1", UID_A)]


def test_job_modified_at_task_change_is_fresh_and_missing_job_is_stale(spark):
    tasks = tasks_df(spark, [task_row(UID_A, sys_start_time=T0), task_row(UID_B, is_enabled=False),
                             task_row(UID_C, sys_start_time=T0 + dt.timedelta(hours=1))])
    jobs = catalog.jobs_for_instance(jobs_df(spark, [
        ("J1", "opsdb-a", desc(UID_A), T0, "replica-a"),
        ("J3", "opsdb-c", desc(UID_C), T0, "replica-a"),
    ]), INSTANCE)
    got = {r["task_uid"]: r["reason"] for r in catalog.stale_tasks(tasks, jobs).collect()}
    assert got == {UID_B: "no_job", UID_C: "outdated"}


def test_empty_replica_misses_every_job(spark):
    tasks = tasks_df(spark, [task_row(UID_A), task_row(UID_B, is_deleted=True)])
    jobs = catalog.jobs_for_instance(jobs_df(spark, [("J1", "opsdb-a", desc(UID_A), T0, "replica-a")]), INSTANCE)
    got = sorted((r["replica"], r["task_uid"], r["reason"])
                 for r in catalog.stale_tasks_by_replica(tasks, jobs, ["replica-a", "replica-b"]).collect())
    assert got == [("replica-b", UID_A, "no_job")]


def test_jobs_of_removed_tasks(spark):
    tasks = tasks_df(spark, [task_row(UID_A, is_deleted=True)])
    jobs = catalog.jobs_for_instance(jobs_df(spark, [
        ("J1", "opsdb-a", desc(UID_A), T0, "replica-a"),
        ("J2", "opsdb-a", desc(UID_A), T0, "replica-b"),
        ("J9", "opsdb-gone", desc(UID_C), T0, "replica-a"),
    ]), INSTANCE)
    schedules = spark.createDataFrame([("J1", 11), ("J1", 12)], "job_id string, schedule_id long")
    got = sorted(tuple(r) for r in catalog.jobs_to_remove(tasks, jobs, schedules).collect())
    assert got == [(UID_A, "J1", "replica-a", 11), (UID_A, "J1", "replica-a", 12), (UID_A, "J2", "replica-b", None)]
    assert [r["job_id"] for r in catalog.orphan_jobs(jobs, tasks).collect()] == ["J9"]


def test_job_spec_of_hourly_task(spark):
    tasks = tasks_df(spark, [task_row(UID_A, frequency="Hour", frequency_interval=6, start_time="09:05:07",
                                      identifier="x" * 140, notify_level=None)])
    spec = catalog.derive_job_specs(tasks, "opsdb", INSTANCE, "2024-02-01 00:00:00").first()
    assert (spec["freq_subday_type"], spec["freq_subday_interval"], spec["active_start_time"]) == (8, 6, 90507)
    assert len(spec["job_name"]) == 128 and spec["job_name"].startswith("opsdb-x")
    assert spec["eventlog_code"] == 2 and spec["active_start_date"] == 20240201
    owner = json.loads(spec["description"])
    assert (owner["instanceId"], owner["taskUid"]) == (INSTANCE, UID_A)


def test_second_reconcile_pass_leaves_only_rejects(spark):
    tasks = tasks_df(spark, [task_row(UID_A), task_row(UID_B, frequency="Hour", frequency_interval=24),
                             task_row(UID_C, is_deleted=True)])
    jobs = jobs_df(spark, [("J3", "opsdb-c", desc(UID_C), T0, "replica-a"),
                           ("JX", "other", None, T0, "replica-a")])
    schedules = spark.createDataFrame([("J3", 1)], "job_id string, schedule_id long")
    ops = operators_df(spark)
    replicas = ["replica-a", "replica-b"]
    now = "2024-02-01 00:00:00"
    first = catalog.reconcile_job_catalog(tasks, jobs, schedules, ops, INSTANCE, replicas)
    assert sorted((r["replica"], r["action"]) for r in first.where(F.col("task_uid") == UID_A).collect()) == \
        [("replica-a", "create"), ("replica-b", "create")]
    assert {r["action"] for r in first.where(F.col("task_uid") == UID_B).collect()} == {"reject"}
    assert [r["job_id"] for r in first.where(F.col("action") == "delete").collect()] == ["J3"]
    nxt = catalog.next_job_catalog(jobs, first, tasks, "opsdb", INSTANCE, now)
    assert sorted(r["job_id"] for r in nxt.collect() if r["job_id"] in ("J3", "JX")) == ["JX"]
    second = catalog.reconcile_job_catalog(tasks, nxt, schedules, ops, INSTANCE, replicas)
    assert {r["action"] for r in second.collect()} == {"reject"}


def test_duplicate_task_jobs(spark):
    jobs = catalog.jobs_for_instance(jobs_df(spark, [
        ("J2", "a", desc(UID_A), T0, "replica-a"), ("J1", "a", desc(UID_A), T0, "replica-a"),
        ("J3", "a", desc(UID_A), T0, "replica-b")]), INSTANCE)
    got = [(r["replica"], r["job_count"], list(r["job_ids"])) for r in catalog.duplicate_task_jobs(jobs).collect()]
    assert got == [("replica-a", 2, ["J1", "J2"])]
