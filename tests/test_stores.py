"""Stores: task folders written and read back, the month-partitioned execution log."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from taskledger.operators import quality
from taskledger.plans import stores
from taskledger.schema import TASK_COLUMNS
from taskledger.session import local_path
from taskledger.sources.tables import read_task_table
from taskledger.sources.task_folder import copy_folder, list_document_files, read_task_folder, write_task_documents

from task_builders import UID_A, UID_B, UID_C, task_row, tasks_df

LOG_SCHEMA = ("execution_id long, task_uid string, start_date_time timestamp_ntz, end_date_time timestamp_ntz, "
              "is_error boolean, result_message string, month_of_year int")
EVENT_SCHEMA = ("execution_id long, task_uid string, kind string, event_ts timestamp_ntz, error_number int, "
                "error_message string, received_at timestamp_ntz")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_folder_write_reads_back_equal(spark, scratch):
    rows = [task_row(UID_A.upper(), command="select 'é';\nselect 2;", notify_level=None), task_row(UID_B),
            task_row("not-a-guid")]
    tasks = tasks_df(spark, rows)
    folder = os.path.join(scratch, "tasks")
    write_task_documents(tasks, folder)
    assert sorted(os.listdir(folder)) == [f"{UID_A}.task.json", f"{UID_B}.task.json"]
    back = read_task_folder(spark, folder)
    expected = quality.conform_table_tasks(tasks.where(F.col("task_uid") != "not-a-guid"))
    assert _rows(back, TASK_COLUMNS) == _rows(expected, TASK_COLUMNS)
    with open(os.path.join(folder, f"{UID_A}.task.json"), encoding="utf-8") as fh:
        assert json.load(fh)["NotifyLevelEventLog"] is None
    one = read_task_folder(spark, folder, task_uid=UID_B.upper())
    assert [r["task_uid"] for r in one.collect()] == [UID_B]


def test_removes_delete_only_named_files(spark, scratch):
    folder = os.path.join(scratch, "tasks")
    write_task_documents(tasks_df(spark, [task_row(UID_A), task_row(UID_B)]), folder)
    with open(os.path.join(folder, "notes.json"), "w", encoding="utf-8") as fh:
        fh.write("{}")
    removes = spark.createDataFrame([(UID_A,), (UID_C,)], "task_uid string")
    write_task_documents(tasks_df(spark, [task_row(UID_C)]).limit(0), folder, removes=removes)
    assert sorted(os.listdir(folder)) == [f"{UID_B}.task.json", "notes.json"]
    listed = list_document_files(spark, folder)
    assert listed.count() == 2


def test_sync_table_into_folder_then_no_change(spark, scratch):
    folder = os.path.join(scratch, "tasks")
    write_task_documents(tasks_df(spark, [task_row(UID_A), task_row(UID_B)]), folder)
    source = tasks_df(spark, [task_row(UID_A, identifier="renamed"), task_row(UID_C)])
    result, diff = stores.sync_into_folder(spark, quality.conform_table_tasks(source).select(*TASK_COLUMNS),
                                           folder, os.path.join(scratch, "work"))
    assert sorted(r["change_type"] for r in diff.collect()) == ["Add", "Remove", "Update"]
    assert sorted(os.listdir(folder)) == [f"{UID_A}.task.json", f"{UID_B}.task.json"]
    assert sorted(os.listdir(result)) == [f"{UID_A}.task.json", f"{UID_C}.task.json"]
    _, again = stores.sync_into_folder(spark, quality.conform_table_tasks(source).select(*TASK_COLUMNS),
                                       result, os.path.join(scratch, "work2"), dry_run=True)
    assert {r["change_type"] for r in again.collect()} == {"NoChange"}


def _log_rows():
    rows = []
    for i, month in enumerate([1, 2, 2, 5, 12]):
        start = dt.datetime(2023, month, 3, 10, 0, 0)
        end = None if i == 2 else start + dt.timedelta(seconds=30)
        rows.append((i + 1, UID_A, start, end, False, None, 99))
    return rows


def test_read_task_table_by_key_and_period(spark, scratch):
    path = os.path.join(scratch, "tasks")
    tasks_df(spark, [task_row(UID_A.upper()), task_row(UID_B, is_deleted=True)]).write.parquet(path)
    everything = read_task_table(spark, path, with_period=True)
    assert everything.count() == 2 and "sys_start_time" in everything.columns
    one = read_task_table(spark, path, task_uid=f"  {UID_A} ")
    assert [r["task_uid"] for r in one.collect()] == [UID_A.upper()]
    assert one.columns == TASK_COLUMNS
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "sys_end_time" not in plan
    assert read_task_table(spark, spark.read.parquet(path), with_period=True).collect() == everything.collect()


def test_folder_copy_holds_every_file(spark, scratch):
    files = {"a.task.json": "{}", "empty.json": "", "_notes.txt": "x", ".hidden": "y", "archive/b.task.json": "é"}
    source, target = os.path.join(scratch, "source"), os.path.join(scratch, "target")
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(source, name)), exist_ok=True)
        with open(os.path.join(source, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    copy_folder(spark, source, target)
    copied = {}
    for folder, _, names in os.walk(target):
        for name in names:
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                copied[os.path.relpath(os.path.join(folder, name), target)] = fh.read()
    assert copied == files


def test_folder_outside_mounted_storage_is_refused():
    assert local_path("file:///data/tasks") == local_path("file:/data/tasks") == "/data/tasks"
    with pytest.raises(ValueError, match="not a mounted folder"):
        local_path("hdfs://store/tasks")


def test_folder_listing_reads_whole_files_on_the_executors(spark, scratch):
    folder = os.path.join(scratch, "tasks")
    os.makedirs(os.path.join(folder, "archive"))
    texts = {"a.task.json": "{\n\"é\": 1}\n", "b c.task.json": "{}", "empty.task.json": "", "_x.task.json": "{}", ".y.task.json": "{}",
             "notes.json": "{}", "archive/d.task.json": "{}"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    listed = list_document_files(spark, folder, glob="*.task.json")
    assert dict(listed.collect()) == {os.path.join(folder, name): texts[name] for name in ("a.task.json", "b c.task.json")}
    assert not listed.inputFiles()


def test_many_documents_are_written_and_read_by_all_tasks(spark, scratch):
    ids = [f"00000000-0000-0000-0000-{n:012d}" for n in range(300)]
    tasks = tasks_df(spark, [task_row(uid) for uid in ids]).coalesce(1)
    write_task_documents(tasks, scratch)
    assert sorted(os.listdir(scratch)) == [f"{uid}.task.json" for uid in ids]
    assert list_document_files(spark, scratch).select(F.spark_partition_id()).distinct().count() == 8


def test_removed_document_does_not_take_a_written_one_of_its_name_along(spark, scratch):
    folder, work = os.path.join(scratch, "tasks"), os.path.join(scratch, "work")
    write_task_documents(tasks_df(spark, [task_row(UID_C)]), folder)
    os.rename(os.path.join(folder, f"{UID_C}.task.json"), os.path.join(folder, f"{UID_A}.task.json"))
    source = quality.conform_table_tasks(tasks_df(spark, [task_row(UID_A), task_row(UID_B)])).select(*TASK_COLUMNS)
    result, _ = stores.sync_into_folder(spark, source, folder, work)
    assert sorted(r["task_uid"] for r in read_task_folder(spark, result).collect()) == [UID_A, UID_B]
