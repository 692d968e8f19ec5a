"""Run lifecycle: trigger gating, execution log building, alerts, schedules and retention."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taskledger.operators import runs

from task_builders import UID_A, UID_B, UID_C, task_row, tasks_df

EVENT_SCHEMA = ("execution_id long, task_uid string, kind string, event_ts timestamp_ntz, error_number int, "
                "error_message string, received_at timestamp_ntz")
LOG_SCHEMA = ("execution_id long, task_uid string, start_date_time timestamp_ntz, end_date_time timestamp_ntz, "
              "is_error boolean, result_message string, month_of_year int")
D = dt.datetime(2024, 2, 1)


def at(seconds):
    return D + dt.timedelta(seconds=seconds)


def test_hourly_schedule_restarts_each_day(spark):
    tasks = tasks_df(spark, [task_row(UID_A, frequency="Hour", frequency_interval=7),
                             task_row(UID_B, is_deleted=True), task_row(UID_C, frequency="Day", frequency_interval=0,
                                                                       start_time="23:30")])
    got = runs.expand_schedules(tasks, "2024-02-01", "2024-02-02").collect()
    hourly = sorted(r["scheduled_at"] for r in got if r["task_uid"] == UID_A)
    assert hourly == [dt.datetime(2024, 2, d, h) for d in (1, 2) for h in (0, 7, 14, 21)]
    assert sorted(r["scheduled_at"] for r in got if r["task_uid"] == UID_C) == \
        [dt.datetime(2024, 2, 1, 23, 30), dt.datetime(2024, 2, 2, 23, 30)]
    assert all(r["task_uid"] != UID_B for r in got)


def test_missed_runs_match_brute_force(spark):
    tasks = tasks_df(spark, [task_row(UID_A, frequency="Minute", frequency_interval=30),
                             task_row(UID_B, frequency="Hour", frequency_interval=6, is_enabled=False)])
    # Starts on time, 59 s late, exactly 60 s late (a miss), early (a miss) and in another case.
    starts = [0, 1800 + 59, 3600 + 60, 5400 - 1, 7200, 7200]
    events = spark.createDataFrame(
        [(i, UID_A.upper() if i == 4 else UID_A, "start" if i % 2 else "START", at(s), None, None, at(s))
         for i, s in enumerate(starts)], EVENT_SCHEMA)
    got = {r["scheduled_at"] for r in runs.missed_runs(tasks, events, "2024-02-01", "2024-02-01").collect()
           if r["scheduled_at"] < at(4 * 3600)}
    slots = [at(s) for s in range(0, 4 * 3600, 1800)]
    expected = {s for s in slots if not any(s <= at(e) < s + dt.timedelta(seconds=60) for e in starts)}
    assert got == expected == {at(3600), at(5400), at(9000), at(10800), at(12600)}


def test_execution_log_from_messy_events(spark):
    events = spark.createDataFrame([
        (1, UID_A.upper(), "start", at(0), None, None, at(0)),
        (1, UID_A, "start", at(0), None, None, at(5)),
        (1, UID_A, "Finish", at(30), 50000, "deadlock", at(40)),
        (1, UID_A, "finish", at(90), None, None, at(95)),
        (2, UID_B, "START", at(10), None, None, at(10)),
        (3, UID_C, "finish", at(20), None, None, at(20)),
    ], EVENT_SCHEMA)
    got = {r["execution_id"]: r for r in runs.build_execution_log(events).collect()}
    assert set(got) == {1, 2}
    assert (got[1]["task_uid"], got[1]["end_date_time"], got[1]["is_error"], got[1]["result_message"]) == \
        (UID_A, at(30), True, "50000 - deadlock")
    assert (got[2]["end_date_time"], got[2]["is_error"], got[2]["month_of_year"]) == (None, False, 2)


def test_close_open_executions(spark):
    log = spark.createDataFrame([(1, UID_A, at(0), None, False, None, 2), (2, UID_A, at(5), at(9), False, None, 2)],
                                LOG_SCHEMA)
    events = spark.createDataFrame([(1, UID_A, "finish", at(60), None, None, at(61)),
                                    (2, UID_A, "finish", at(70), 1, "x", at(71))], EVENT_SCHEMA)
    got = runs.close_open_executions(log, events).collect()
    assert [(r["execution_id"], r["end_date_time"]) for r in got] == [(1, at(60))]


def test_failed_run_without_notification_counts_as_success(spark):
    tasks = tasks_df(spark, [task_row(UID_A, is_notify_on_failure=False, notify_level="OnSuccess"),
                             task_row(UID_B, notify_level="always"), task_row(UID_C, notify_level=None)])
    log = spark.createDataFrame([
        (1, UID_A, at(0), at(1), True, "1 - boom", 2),
        (2, UID_B.upper(), at(0), at(1), True, "2 - bang", 2),
        (3, UID_C, at(0), at(1), False, None, 2),
        (4, UID_C, at(0), None, False, None, 2),
    ], LOG_SCHEMA)
    got = sorted((r["execution_id"], r["channel"], r["recipient"])
                 for r in runs.route_notifications(log, tasks).collect())
    assert got == [(1, "eventlog", None), (2, "email", "ops-team"), (2, "eventlog", None)]


def test_retention_months():
    assert runs.kept_months("2024-02-15 00:00:00", 3) == [1, 2, 12]
    assert runs.kept_months("2024-02-15 00:00:00", 0) == []
    assert runs.kept_months("2024-02-15 00:00:00", 12) == list(range(1, 13))
    with pytest.raises(ValueError):
        runs.kept_months("2024-02-15 00:00:00", 13)


def test_trigger_gating(spark):
    tasks = tasks_df(spark, [task_row(UID_A), task_row(UID_B, is_enabled=False)])
    triggers = spark.createDataFrame([(1, UID_A.upper(), at(0), True), (2, UID_A, at(0), False),
                                      (3, UID_B, at(0), True), (4, UID_C, at(0), True), (5, None, at(0), True),
                                      (6, " ", at(0), True)],
                                     "trigger_id long, task_uid string, triggered_at timestamp_ntz, is_writable boolean")
    got = {r["trigger_id"]: r["status"] for r in runs.eligible_runs(triggers, tasks).collect()}
    assert got == {1: "eligible", 2: "skipped", 3: "skipped", 4: "unknown_task", 5: "missing_uid", 6: "missing_uid"}


def test_schedules_split_into_chunks_lose_and_repeat_no_slot(spark):
    tasks = tasks_df(spark, [task_row(UID_A, frequency="Second", frequency_interval=1),
                             task_row(UID_B, frequency="Second", frequency_interval=7, start_time="00:00:05")])
    slots = runs.expand_schedules(tasks, "2024-02-01", "2024-02-01")
    got = {r["task_uid"]: (r["n"], r["d"], r["lo"], r["hi"]) for r in slots.groupBy("task_uid").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("scheduled_at").alias("d"),
        F.min("scheduled_at").alias("lo"), F.max("scheduled_at").alias("hi")).collect()}
    n_b = (86399 - 5) // 7 + 1
    assert got[UID_A] == (86400, 86400, D, at(86399))
    assert got[UID_B] == (n_b, n_b, at(5), at(5 + (n_b - 1) * 7))


def test_start_delays_match_brute_force(spark):
    tasks = tasks_df(spark, [task_row(UID_A, frequency="Minute", frequency_interval=30),
                             task_row(UID_B, frequency="Hour", frequency_interval=12),
                             task_row(UID_C, frequency="Hour", frequency_interval=6, is_enabled=False)])
    # Starts on time, 2.5 s late, 59 s late, 60 s late (a miss), a repeated start and one in upper case.
    starts_a = [0, 1800 + 2.5, 3600 + 59, 5400 + 60, 7200 + 10, 7200 + 10, 9000 + 30]
    rows = [(i, UID_A.upper() if i == 6 else UID_A, "start", at(s), None, None, at(s))
            for i, s in enumerate(starts_a)]
    got = {r["task_uid"]: tuple(r)[1:] for r in
           runs.run_start_delays(tasks, spark.createDataFrame(rows, EVENT_SCHEMA), "2024-02-01", "2024-02-01")
           .collect()}
    slots = range(0, 86400, 1800)
    delays = sorted(min(e - s for e in starts_a if s <= e < s + 60) for s in slots
                    if any(s <= e < s + 60 for e in starts_a))
    assert delays == [0, 2.5, 10, 30, 59]
    assert got[UID_A] == (48, 5, 10.0, 59.0, 59.0)
    assert got[UID_B] == (2, 0, None, None, None)
    assert UID_C not in got


def test_slot_counts_equal_the_listed_calendar(spark, small_dir):
    tasks = spark.read.parquet(f"{small_dir}/tasks.parquet")
    listed = runs.expand_schedules(tasks, "2024-02-01", "2024-02-03").groupBy("task_uid").count()
    counted = runs.schedule_slot_counts(tasks, "2024-02-01", "2024-02-03")
    assert sorted(tuple(r) for r in listed.collect()) == sorted(tuple(r) for r in counted.collect())


def test_slots_met_across_midnight_and_chunks(spark):
    tasks = tasks_df(spark, [task_row(UID_A, frequency="Second", frequency_interval=1)])
    starts = [-0.5, 50_000.25, 86_399]
    events = spark.createDataFrame([(i, UID_A, "start", at(s), None, None, at(s)) for i, s in enumerate(starts)], EVENT_SCHEMA)
    missed = {r["scheduled_at"] for r in runs.missed_runs(tasks, events, "2024-01-31", "2024-02-01", 120).collect()}
    met = {at(s) for s in range(-86_400, 86_400)} - missed
    assert met == {at(s) for e in starts for s in range(-200, 86_400) if s <= e < s + 120}


def test_missed_runs_of_odd_uids(spark):
    tasks = tasks_df(spark, [task_row(f" {UID_A.upper()} ", frequency="Hour", frequency_interval=12), task_row(frequency="Day") | {"task_uid": None},
                             task_row(UID_B, frequency="Day"), task_row(UID_B, frequency="Day")])
    events = spark.createDataFrame([(UID_A, "START ", D), (UID_A, "start", D), (None, "start", D), (UID_B, "finish", D),
                                    (UID_B, "start", None)], "task_uid string, kind string, event_ts timestamp_ntz")
    got = runs.missed_runs(tasks, events, "2024-02-01", "2024-02-01").collect()
    assert sorted(((r["task_uid"] or "", r["scheduled_at"].hour) for r in got)) == sorted(
        [(f" {UID_A.upper()} ", 12), ("", 0), (UID_B, 0), (UID_B, 0)])


def test_missed_slots_are_not_shuffled(spark, small_dir):
    tasks, events = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("tasks", "run_events"))
    # Stored tables of any size are joined as large ones are.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = runs.missed_runs(tasks, events, "2024-02-01", "2024-02-07")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("Generate explode") < plan.index("Exchange")
    # The task-days and the starts of each day are shuffled once, the starts also to leave one in each second.
    assert plan.count("Exchange") == 3


def test_start_delays_list_only_met_slots(spark, small_dir):
    tasks, events = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("tasks", "run_events"))
    plan = runs.run_start_delays(tasks, events, "2024-02-01", "2024-02-07")._jdf.queryExecution().executedPlan().toString()
    listing = next(line for line in plan.splitlines() if "Generate explode" in line)
    assert "Join" in plan[plan.index(listing):]
