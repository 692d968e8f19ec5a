"""Task documents: parsing, conforming, constraints, profile rules, audit, migration and diff."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from taskledger.functions import normalize_time, seconds_of_day
from taskledger.operators import changes, quality
from taskledger.sources.task_folder import parse_task_documents

from task_builders import UID_A, UID_B, UID_C, operators_df, task_row, tasks_df

DOC_KEYS = ["TaskUid", "Identifier", "TSQLCommand", "StartTime", "Frequency", "FrequencyInterval",
            "NotifyOnFailureOperator", "IsNotifyOnFailure", "IsEnabled", "IsDeleted", "NotifyLevelEventlog"]


def listing(spark, docs):
    return spark.createDataFrame(list(docs.items()), "path string, content string")


def full_doc(uid=UID_A, **overrides):
    doc = {"TaskUid": uid, "Identifier": "nightly-load", "TSQLCommand": "exec dbo.Load;",
           "StartTime": "01:30:00", "Frequency": "Day", "FrequencyInterval": 0,
           "NotifyOnFailureOperator": "ops-team", "IsNotifyOnFailure": True, "IsEnabled": True,
           "IsDeleted": False, "NotifyLevelEventlog": "OnFailure"}
    doc.update(overrides)
    return doc


def test_time_normalisation(spark):
    df = spark.createDataFrame([("00:00",), ("9:05:07.0000000",), ("23:59:59",), ("24:00",), ("noon",), (None,)],
                               "t string")
    got = df.select(normalize_time("t").alias("n"), seconds_of_day("t").alias("s")).collect()
    assert [tuple(r) for r in got] == [("00:00:00", 0), ("09:05:07", 32707), ("23:59:59", 86399),
                                       (None, None), (None, None), (None, None)]


def test_misspelled_key_and_byte_order_mark_load(spark):
    doc = full_doc()
    doc["IsNotifyOnfailure"] = doc.pop("IsNotifyOnFailure")
    doc["IsNotifyOnfailure"] = False
    text = json.dumps(doc)
    rows = parse_task_documents(listing(spark, {"/f/a.task.json": text, "/f/b.task.json": "﻿" + text})).collect()
    assert len(rows) == 2
    assert all(r["is_notify_on_failure"] is False and r["identifier"] == "nightly-load" for r in rows)


def test_conform_defaults_for_absent_properties(spark):
    doc = {k: v for k, v in full_doc(StartTime="00:00").items()
           if k not in ("IsNotifyOnFailure", "IsEnabled", "IsDeleted", "NotifyLevelEventlog")}
    row = quality.conform_tasks(parse_task_documents(listing(spark, {"/f/a.task.json": json.dumps(doc)}))).first()
    assert row["start_time"] == "00:00:00"
    assert (row["is_notify_on_failure"], row["is_enabled"], row["is_deleted"], row["notify_level"]) == \
        (True, True, False, "OnFailure")


def test_conform_keeps_explicit_nulls_and_derives_missing_uid(spark):
    doc = full_doc(NotifyLevelEventlog=None, IsEnabled=None)
    no_uid = {k: v for k, v in full_doc(Identifier="Report").items() if k != "TaskUid"}
    docs = {"/f/a.task.json": json.dumps(doc), "/f/b.task.json": json.dumps(no_uid)}
    rows = {r["path"]: r for r in quality.conform_tasks(parse_task_documents(listing(spark, docs))).collect()}
    assert rows["/f/a.task.json"]["notify_level"] is None
    assert rows["/f/a.task.json"]["is_enabled"] is None
    derived = rows["/f/b.task.json"]["task_uid"]
    assert len(derived) == 36 and derived.count("-") == 4
    again = quality.conform_tasks(parse_task_documents(listing(spark, docs))).where("path = '/f/b.task.json'")
    assert again.first()["task_uid"] == derived


def test_constraints_names_differing_in_case_both_violate(spark):
    rows = [task_row(UID_A, identifier="a"), task_row(UID_B, identifier="A"), task_row(UID_C, identifier="c")]
    got = quality.check_task_constraints(tasks_df(spark, rows)).collect()
    assert sorted((r["identifier"], r["constraint"]) for r in got) == [("A", "unique_identifier"),
                                                                      ("a", "unique_identifier")]


def test_constraints_accept_null_level_and_hour_24(spark):
    rows = [task_row(UID_A, notify_level=None), task_row(UID_B, frequency="Hour", frequency_interval=24)]
    assert quality.check_task_constraints(tasks_df(spark, rows)).count() == 0


def test_constraints_reject_day_with_interval_and_bad_level(spark):
    rows = [task_row(UID_A, frequency="Day", frequency_interval=1), task_row(UID_B, notify_level="Sometimes"),
            task_row(UID_C, frequency="Weekly")]
    got = sorted((r["task_uid"], r["constraint"]) for r in quality.check_task_constraints(tasks_df(spark, rows)).collect())
    assert got == [(UID_A, "interval"), (UID_B, "level_domain"), (UID_C, "frequency_domain")]


def _rules(spark, rows, tasks=None, jobs=None, overwrite=False):
    out = quality.validate_task_profiles(tasks_df(spark, rows).drop("sys_start_time", "sys_end_time"),
                                         tasks, jobs, operators_df(spark), overwrite=overwrite)
    return {r["task_uid"]: (list(r["fired_rules"]), r["is_valid_task"]) for r in out.collect()}


def test_profile_rules_on_intervals(spark):
    uids = [f"0b8e3c1a-6f2d-4c7e-9a41-2d5f8e7b1d{i:02d}" for i in range(6)]
    rows = [task_row(uids[0], frequency="Day", frequency_interval=1),
            task_row(uids[1], frequency="Hour", frequency_interval=0),
            task_row(uids[2], frequency="Minute", frequency_interval=3600),
            task_row(uids[3], frequency="Second", frequency_interval=3599),
            task_row(uids[4], frequency="Hour", frequency_interval=24),
            task_row(uids[5], notify_level=None)]
    got = _rules(spark, rows)
    assert got[uids[0]] == (["V10"], False)
    assert got[uids[1]] == (["V12"], False)
    assert got[uids[2]] == (["V13"], False)
    assert got[uids[3]] == ([], True)
    assert got[uids[4]] == (["V11", "V12"], False)
    assert got[uids[5]] == (["V08"], False)


def test_profile_rules_on_nulls(spark):
    rows = [task_row(UID_A, frequency=None), task_row(UID_B, notify_operator=None)]
    got = _rules(spark, rows)
    assert got[UID_A][0] == ["V04"]
    assert got[UID_B][0] == ["V07", "V17"]


def test_profile_existing_name_and_job_only_warn_with_overwrite(spark):
    row = task_row(UID_A, identifier="Nightly ")
    existing = tasks_df(spark, [task_row(UID_B, identifier="nightly")])
    jobs = spark.createDataFrame([("JOB-1", UID_A.upper())], "job_id string, task_uid string")
    strict = _rules(spark, [row], existing, jobs)
    loose = _rules(spark, [row], existing, jobs, overwrite=True)
    assert strict[UID_A] == (["V15", "V16"], False)
    assert loose[UID_A] == (["V15", "V16"], True)


def _v1(**overrides):
    doc = {"Identifier": "Legacy", "TSQLCommand": "select 1;", "StartTime": "00:00:00", "FrequencyType": 1,
           "FrequencyInterval": 2, "NotifyOnFailureOperator": "ops-team", "IsNotifyOnFailure": True,
           "IsEnabled": True, "IsDeleted": False, "NotifyLevelEventlog": 2}
    doc.update(overrides)
    return json.dumps(doc)


def test_diff_case_only_edit_is_no_change(spark):
    src = tasks_df(spark, [task_row(UID_A, command="EXEC DBO.DOWORK;")])
    dst = tasks_df(spark, [task_row(UID_A)])
    assert changes.diff_tasks(src, dst).first()["change_type"] == "NoChange"
    assert changes.diff_tasks(src, dst, case_sensitive=True).first()["change_type"] == "Update"


def test_diff_labels_every_kind_and_empty_source_removes_all(spark):
    src = tasks_df(spark, [task_row(UID_A), task_row(UID_B, frequency_interval=10)])
    dst = tasks_df(spark, [task_row(UID_B), task_row(UID_C)])
    got = {r["task_uid"]: r["change_type"] for r in changes.diff_tasks(src, dst).collect()}
    assert got == {UID_A: "Add", UID_B: "Update", UID_C: "Remove"}
    empty = src.limit(0)
    assert {r["change_type"] for r in changes.diff_tasks(empty, dst).collect()} == {"Remove"}


def test_repeated_uid_keeps_highest_order(spark):
    rows = spark.createDataFrame([(UID_A, "/f/a.task.json", "first"), (UID_A, "/f/archive/a.task.json", "second"),
                                  (None, "/f/z.task.json", "no uid")],
                                 "task_uid string, path string, identifier string")
    got = changes.last_per_key(rows, "path").collect()
    assert [(r["task_uid"], r["identifier"]) for r in got] == [(UID_A, "second")]


def test_conditions_on_documents_do_not_parse_them_again(spark):
    parsed = parse_task_documents(listing(spark, {"/f/a.task.json": json.dumps(full_doc())}))
    conflicts = quality.name_conflicts(quality.conform_tasks(parsed), tasks_df(spark, [task_row(UID_B, identifier="Nightly-Load")]))
    assert [(r["task_uid"], r["holder_task_uid"]) for r in conflicts.collect()] == [(UID_A, UID_B)]
    plan = conflicts._jdf.queryExecution().optimizedPlan().toString()
    assert all("Generate explode" in line for line in plan.splitlines() if "from_json" in line)


def test_odd_documents_give_no_row_and_odd_keys_are_found(spark):
    # Made-up documents: damaged, empty or missing texts, and keys that are repeated or spelt otherwise.
    docs = {"/f/0": None, "/f/1": "", "/f/2": "[{}]", "/f/3": "null", "/f/4": '{"TaskUid":"x"} more', "/f/5": "{}",
            "/f/6": '{"isenabled":true,"TASKUID":"x","Other":1,"taskUid":"y","Identifier":null}'}
    rows = parse_task_documents(listing(spark, docs)).orderBy("path").collect()
    assert [(r["path"], r["task_uid"], r["identifier"], r["is_enabled"], r["present"]) for r in rows] == [
        ("/f/5", None, None, None, []), ("/f/6", "y", None, True, ["taskuid", "identifier", "isenabled"])]


def test_change_feed_rejects_counts_replays_once(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/task_changes.parquet")
    doubled = feed.unionByName(feed)
    assert quality.change_feed_rejects(doubled).count() == quality.change_feed_rejects(feed).count()
    bad = quality.change_feed_rejects(feed).select("seq").distinct()
    assert bad.join(feed.where(F.lower("op") == "delete"), "seq").count() == 0
