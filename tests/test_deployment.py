"""Deployment, rollback, the log archive and mirroring: their laws, and stops halfway."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

from taskledger.functions.sql_calls import called_procedures
from taskledger.operators import catalog, changes, history
from taskledger.plans import deployment, stores
from taskledger.schema import TASK_COLUMNS, WRITTEN_PROPERTIES

from task_builders import T0, UID_A, UID_B, UID_C, operators_df, task_row, tasks_df

FOLDER, NOW, INSTANCE = "/srv/tasks/", "2024-03-01 00:00:00", "3f6c2a9e-81d4-4b7a-9c15-7e0d2b6a4f18"
JOBS = "job_id string, job_name string, description string, date_modified timestamp_ntz, replica string"


def _document(row):
    return f"{FOLDER}{row['task_uid']}.task.json", json.dumps({WRITTEN_PROPERTIES[c]: row[c] for c in TASK_COLUMNS})


def _deploy(spark, listing, tasks_path, jobs, target):
    return deployment.deploy_folder(spark, listing, FOLDER, tasks_path, jobs, spark.createDataFrame([], "job_id string, schedule_id long"),
                                    operators_df(spark), NOW, target, "opsdb", INSTANCE, ["replica-a", "replica-b"])


def test_rolling_back_twice_changes_nothing(spark):
    hour = dt.timedelta(hours=1)
    tasks = tasks_df(spark, [task_row(UID_A), task_row(UID_B)])

    def change(seq, uid, op, **values):
        row = task_row(uid, **values) if op == "upsert" else {"task_uid": uid}
        return tuple(row.get(c) for c in TASK_COLUMNS) + (op, T0 + seq * hour, seq)

    feed = [change(1, UID_A, "upsert", command="kept"), change(3, UID_A, "upsert", command="bad"), change(4, UID_A, "delete"),
            change(5, UID_C, "upsert"), change(6, UID_B.replace("c02", "eee"), "delete")]
    schema = tasks.select(*TASK_COLUMNS).schema.add("op", "string").add("change_ts", "timestamp_ntz").add("seq", "long")
    rolled = changes.rollback_tasks(tasks, spark.createDataFrame([*feed, feed[0]], schema), T0 + 2 * hour, NOW)
    found = {r["task_uid"]: (r["action"], r["command"], r["is_deleted"]) for r in rolled.collect()}
    assert found == {UID_A: ("restored", "kept", False), UID_B: ("unchanged", "exec dbo.DoWork;", False),
                     UID_C: ("retired", "exec dbo.DoWork;", True)}
    # The rolled-back rows, as upserts at the end of the feed, leave the next rollback to that instant nothing to do.
    end = dt.datetime.fromisoformat(NOW)
    fixes = [tuple(r[c] for c in TASK_COLUMNS) + ("upsert", end, 100 + i)
             for i, r in enumerate(rolled.where("action <> 'unchanged'").collect())]
    again = changes.rollback_tasks(tasks, spark.createDataFrame([*feed, *fixes], schema), end, NOW)
    assert {r["action"] for r in again.collect()} == {"unchanged"}


def _conformed(spark, *rows):
    return tasks_df(spark, list(rows)).select(*TASK_COLUMNS)


def test_merged_edits_keep_both_sides(spark, scratch):
    uids = [f"0b8e3c1a-6f2d-4c7e-9a41-2d5f8e7b1c{i:02d}" for i in range(8)]
    base = [task_row(u) for u in uids[:6]]
    folder = [task_row(uids[0], command="EXEC dbo.DoWork;"), task_row(uids[1], command="new"), task_row(uids[2], command="new"),
              task_row(uids[6], command="added")]
    table = [task_row(uids[0], frequency_interval=9), task_row(uids[1], frequency_interval=9), task_row(uids[2], command="other"),
             task_row(uids[3]), task_row(uids[4], command="other"), task_row(uids[5], command="other", is_deleted=True), task_row(uids[7])]
    merged = deployment.merge_folder(spark, tasks_df(spark, base), _conformed(spark, *folder), tasks_df(spark, table), NOW, scratch)
    found = {r["task_uid"]: (r["outcome"], r["conflicts"], r["command"], r["frequency_interval"]) for r in merged.collect()}
    assert found == {
        uids[0]: ("kept", [], "exec dbo.DoWork;", 9), uids[1]: ("updated", [], "new", 9), uids[2]: ("conflict", ["command"], "other", 5),
        uids[3]: ("removed", [], "exec dbo.DoWork;", 5), uids[4]: ("conflict", ["command"], "other", 5),
        uids[5]: ("removed", [], "other", 5), uids[6]: ("added", [], "added", 5), uids[7]: ("kept", [], "exec dbo.DoWork;", 5)}
    written = {r["task_uid"]: r["sys_start_time"] for r in spark.read.parquet(f"{scratch}/tasks").collect()}
    now = dt.datetime.fromisoformat(NOW)
    assert written == {u: now if u in (uids[1], uids[6]) else T0 for u in uids if u not in (uids[3], uids[5])}


def test_deleted_tasks_go_when_their_last_job_is_gone(spark, scratch):
    tasks = tasks_df(spark, [task_row(UID_A.upper(), is_deleted=True), task_row(UID_B, is_deleted=True), task_row(UID_C)])
    jobs = [(f"{uid[-2:]}{replica}", "n", json.dumps({"instanceId": INSTANCE, "taskUid": uid}), T0, replica)
            for uid, replicas in ((UID_A, "aa"), (UID_B, "ac"), (UID_C, "a")) for replica in replicas]
    jobs = [(f"{job[0]}{i}", *job[1:]) for i, job in enumerate(jobs)] + [("other", "n", None, T0, "a")]
    jobs, schedules = spark.createDataFrame(jobs, JOBS), spark.createDataFrame([(j[0], i) for i, j in enumerate(jobs)], "job_id string, schedule_id long")
    for name, expected in (("one", {(UID_A.upper(), 2, 0, "purged"), (UID_B, 1, 1, "waiting")}), ("two", {(UID_B, 0, 1, "waiting")})):
        target = os.path.join(scratch, name)
        report = deployment.retire_tasks(spark, tasks, jobs, schedules, INSTANCE, ["a", "b"], target)
        assert {(r["task_uid"], r["jobs_removed"], r["jobs_left"], r["outcome"]) for r in report.collect()} == expected
        tasks, jobs, schedules = (spark.read.parquet(f"{target}/{t}") for t in ("tasks", "jobs", "job_schedules"))
        assert {r["job_id"] for r in jobs.collect()} == {r["job_id"] for r in schedules.collect()} == {"02c3", "03a4", "other"}
        assert catalog.orphan_jobs(catalog.jobs_for_instance(jobs, INSTANCE), tasks).count() == 0


def test_upgrade_says_how_far_each_document_got(spark, scratch):
    whole = {"Identifier": "a", "TSQLCommand": "select 1;", "StartTime": "00:00", "FrequencyType": 2, "FrequencyInterval": 5,
             "NotifyOnFailureOperator": "ops-team", "IsNotifyOnFailure": True, "IsEnabled": False, "IsDeleted": False, "NotifyLevelEventlog": 2}
    documents = {"1": whole, "2": whole | {"Identifier": "A"}, "3": whole | {"Identifier": "twin"}, "4": whole | {"Identifier": "twin "},
                 "5": whole | {"Identifier": "gone", "IsDeleted": True}, "6": whole | {"Identifier": "mute", "NotifyOnFailureOperator": "x"},
                 "7": whole | {"Identifier": None}, "8": whole | {"Identifier": "b", "FrequencyType": 9}, "9": whole | {"Identifier": "c", "StartTime": "25:00"}}
    listing = spark.createDataFrame([(path, json.dumps(d)) for path, d in documents.items()], "path string, content string")
    report = deployment.upgrade_installation(spark, listing, operators_df(spark), NOW, scratch, "opsdb", INSTANCE, ["a", "b"])
    assert {r["path"]: r["outcome"] for r in report.collect()} == {
        "1": "superseded", "2": "deployed", "3": "invalid", "4": "invalid", "5": "inactive", "6": "undeployable", "7": "invalid",
        "8": "rejected", "9": "invalid"}
    assert {r["identifier"] for r in spark.read.parquet(f"{scratch}/tasks").collect()} == {"A", "gone", "mute"}
    assert sorted((r["job_name"], r["replica"]) for r in spark.read.parquet(f"{scratch}/jobs").collect()) == [("opsdb-A", "a"), ("opsdb-A", "b")]


def test_mirroring_any_table(spark, scratch):
    schema = "code string, size double, note string"
    source = spark.createDataFrame([("a", 1.0, "x"), ("b", None, "X"), ("C", 3.0, None), ("new", 4.0, None)], schema)
    dest = spark.createDataFrame([("a", 1.0, "other"), ("b", 2.0, "x"), ("c", 3.0, "kept"), ("old", 5.0, None)], schema)
    target, log = os.path.join(scratch, "next"), os.path.join(scratch, "history")
    labels = {"a": "NoChange", "b": "Update", "c": "NoChange", "new": "Add", "old": "Remove"}
    planned = stores.mirror_table(source, dest, "code", ["size"], None)
    assert {r["code"]: r["change_type"] for r in planned.collect()} == labels and not os.listdir(scratch)
    for _ in range(2):
        stores.mirror_table(source, dest, "code", ["size"], target, log, NOW)
    mirrored = spark.read.parquet(f"{target}/rows")
    assert {tuple(r) for r in mirrored.collect()} == {("a", 1.0, "other"), ("b", None, "X"), ("c", 3.0, "kept"), ("new", 4.0, None)}
    assert {(r["code"], r["size"], r["change_type"]) for r in spark.read.parquet(log).collect()} == {("b", 2.0, "Update"), ("old", 5.0, "Remove")}
    assert {r[0] for r in stores.mirror_table(source, mirrored, "code", ["size"], None).select("change_type").collect()} == {"NoChange"}
    assert {r["code"] for r in changes.delete_rows(dest, source, "code").collect()} == {"old"}


def test_history_of_any_table(spark):
    feed = spark.createDataFrame([(1, "x", "upsert", T0, 1), (1, "y", "upsert", T0 + dt.timedelta(1), 2),
                                  (1, None, "delete", T0 + dt.timedelta(2), 3)], "id long, v string, op string, change_ts timestamp_ntz, seq long")
    assert [(r["id"], r["v"], r["sys_end_time"]) for r in history.build_history(feed, "id", ["v"]).orderBy("seq").collect()] == [
        (1, "x", T0 + dt.timedelta(1)), (1, "y", T0 + dt.timedelta(2))]


@pytest.mark.parametrize("sql,calls", [
    ("exec dbo.DoWork; EXECUTE dbo.dowork 1, 'exec x'", ["dbo.dowork", "dbo.dowork"]),
    ("exec /* a /* nested */ exec b */ @rc -- exec c\n = [My DB]..[odd]]name] @p = 1", ["my db..odd]name"]),
    ('exec "Se""lf" . proc', ['se"lf.proc']), ("exec srv.db.dbo.p.x", ["srv.db.dbo.p"]), ("exec a", ["a"]), ("exec [a", ["a"]),
    ("exec @sql; exec (@sql); exec ('exec a'); exec 'a'; exec N'a'; execute as user = 'u'", []),
    ("select [exec a], \"exec b\", 'it''s exec c' -- exec d", []), ("myexec a; exec_b c; @exec d; executed e", []),
    ("/* exec a /* */ exec b", []), ("exec", []), ("exec a.", ["a"]), ("", []), ("EXEC\tÉtat#1$x", ["état#1$x"]),
])
def test_called_procedures(sql, calls):
    assert called_procedures(sql) == calls


def test_callers_are_counted_per_task(spark):
    tasks = tasks_df(spark, [task_row(UID_A.upper(), command="exec a exec A exec b", is_enabled=False), task_row(UID_B, command="select 1"),
                             task_row(UID_C, is_deleted=True)])
    assert sorted(map(tuple, catalog.procedure_callers(tasks).collect())) == [
        ("a", UID_A, "task-01", False, 2), ("b", UID_A, "task-01", False, 1)]
