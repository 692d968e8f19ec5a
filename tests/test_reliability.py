"""Outages, crashes, digests, task versions and the load forecast, against brute force with one dominant task."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from taskledger.operators import reliability
from taskledger.schema import EXECUTION_SCHEMA

from task_builders import UID_A, UID_B, UID_C, T0, task_row, tasks_df

CHANGES = "task_uid string, op string, change_ts timestamp_ntz, seq long"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def log():
    """Made-up runs: most belong to one task, some are open, and ids do not follow the ends."""
    rnd = random.Random(1)
    rows = []
    for i in range(400):
        start = 60 * i
        end = None if rnd.random() < 0.1 else at(start + rnd.randrange(200))
        failed = end is not None and rnd.random() < 0.6
        uid = rnd.choice([UID_A, UID_A.upper(), UID_A, UID_A, UID_B])
        rows.append((i, uid, at(start), end, failed, f"5 - run {i}" if failed else None, 1))
    rnd.shuffle(rows)
    return rows


@pytest.fixture(autouse=True)
def narrow_slices(monkeypatch):
    monkeypatch.setattr(reliability, "SLICE_IDS", 7)
    monkeypatch.setattr(reliability, "SLICE_SECONDS", 600)


def of_task(rows):
    runs = defaultdict(list)
    for row in sorted(rows):
        runs[row[1].lower()].append(row)
    return runs


def test_incidents(spark, log):
    expected = set()
    for uid, runs in of_task(log).items():
        current = None
        for i, _, _, end, failed, message, _ in [*(r for r in runs if r[3])]:
            if failed:
                current = current or [uid, i, 0, end, None, None, message]
                current[2] += 1
            elif current:
                expected.add((*current[:4], end, (end - current[3]).total_seconds(), current[6]))
                current = None
        if current:
            expected.add(tuple(current))
    found = reliability.failure_incidents(spark.createDataFrame(log, EXECUTION_SCHEMA)).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_crashed_runs(spark, log):
    live = {r[0] for r in log if r[3] is None and r[0] % 3 == 0}
    expected = set()
    for uid, runs in of_task(log).items():
        for run, following in zip(runs, [*runs[1:], None]):
            if run[3] is None and run[0] not in live:
                expected.add((run[0], uid, run[2], following and following[2]))
    found = reliability.crashed_runs(spark.createDataFrame(log, EXECUTION_SCHEMA),
                                     spark.createDataFrame([(i,) for i in [*live, None]], "execution_id long"))
    assert set(map(tuple, found.collect())) == expected


def test_runs_by_version(spark, log):
    rnd = random.Random(2)
    # Some changes fall on the very start of a run or share their instant; one comes twice.
    feed = [(rnd.choice([UID_A, UID_A.upper(), UID_B]), rnd.choice(["upsert", "Delete"]), at(60 * rnd.randrange(50, 400)), seq)
            for seq in range(30)]
    rows = [*log, (900, UID_C, at(5), at(6), False, None, 1)]
    tasks = tasks_df(spark, [task_row(UID_A.upper()), task_row(UID_B)])
    expected = defaultdict(list)
    for _, uid, start, end, failed, _, _ in rows:
        before = max(((ts, seq, op.lower()) for u, op, ts, seq in feed if u.lower() == uid.lower() and ts <= start), default=None)
        version = (before[2], before[1], before[0]) if before else ("unknown", None, None) if uid == UID_C else ("snapshot", None, T0)
        expected[(uid.lower(), *version)].append((end and (end - start).total_seconds(), failed))
    found = reliability.runs_by_task_version(spark.createDataFrame(rows, EXECUTION_SCHEMA),
                                             spark.createDataFrame([*feed, feed[3]], CHANGES), tasks).collect()
    assert len(found) == len(expected)
    for row in found:
        seconds = [s for s, _ in expected[tuple(row[:4])] if s is not None]
        assert (row["runs"], row["finished_runs"]) == (len(expected[tuple(row[:4])]), len(seconds))
        assert row["failures"] == sum(f for _, f in expected[tuple(row[:4])])
        assert row["avg_duration_seconds"] == (pytest.approx(sum(seconds) / len(seconds)) if seconds else None)


def test_digest_says_who_is_not_reached(spark):
    tasks = tasks_df(spark, [task_row(UID_A, notify_operator="Ops-Team "), task_row(UID_B, notify_operator="gone"),
                             task_row(UID_C, notify_operator="asleep")])
    operators = spark.createDataFrame([("ops-team", "b@example.test", True), ("OPS-TEAM", "a@example.test", True),
                                       ("ops-team  ", "z@example.test", False), ("Asleep", "c@example.test", False)],
                                      "name string, email_address string, is_enabled boolean")
    rows = [(i, uid, at(0), at(5), True, f"1 - {i}", 1) for i, uid in enumerate([UID_A, UID_A.upper(), UID_B, UID_C])]
    found = reliability.failure_digest(spark.createDataFrame(rows, EXECUTION_SCHEMA), tasks, operators).collect()
    assert sorted((r["recipient"], r["failures"], r["last_message"], r["delivery"], r["email_address"]) for r in found) == [
        ("asleep", 1, "1 - 3", "disabled", None), ("gone", 1, "1 - 2", "unregistered", None),
        ("ops-team", 2, "1 - 1", "send", "a@example.test")]


def test_forecast_cuts_runs_at_midnight_and_counts_overlaps(spark):
    tasks = tasks_df(spark, [task_row(UID_A, start_time="23:30:00", frequency="Minute", frequency_interval=7),
                             task_row(UID_B, start_time="00:00:30", frequency="Day", frequency_interval=0),
                             task_row(UID_C, is_enabled=False)])
    lasts = {UID_A: 900.5, UID_B: 45.25}
    rows = [(i, uid.upper(), at(0), at(s), False, None, 1) for i, (uid, s) in enumerate(lasts.items())]
    slots = [(s, lasts[UID_A]) for s in range(23 * 3600 + 1800, 86400, 420)] + [(30, lasts[UID_B])]
    starts = Counter(s // 60 for s, _ in slots)
    found = reliability.schedule_load_forecast(tasks, spark.createDataFrame(rows, EXECUTION_SCHEMA), "2024-01-01").collect()
    assert [r["minute_start"] for r in found] == [at(60 * m) for m in range(1440)]
    for m, row in enumerate(found):
        load = sum(max(0, min(s + n, 60 * m + 60) - max(s, 60 * m)) for s, n in slots) / 60
        assert (row["starts"], row["expected_open"]) == (starts[m], pytest.approx(load, abs=1e-6))


@pytest.mark.parametrize("down,up", [(0, 0), (600, 3000), (3600 * 23, 3600 * 25), (1000, 86400 * 3 + 61)])
def test_missed_slots_are_counted_without_listing_them(spark, down, up):
    tasks = tasks_df(spark, [task_row(UID_A, start_time="00:10:00", frequency="Minute", frequency_interval=7),
                             task_row(UID_B, start_time="22:30:00", frequency="Day", frequency_interval=0), task_row(UID_C, is_enabled=False)])
    slots = {UID_A: [86400 * d + s for d in range(6) for s in range(600, 86400, 420)], UID_B: [86400 * d + 81000 for d in range(6)]}
    log = [(1, UID_A.upper(), at(-90), at(-80), False, None, 12), (2, UID_A, at(-70), at(-60), True, "1 - x", 12), (3, UID_A, at(-50), None, False, None, 12),
           (4, UID_B, at(-50), at(-40), True, "1 - x", 12)]
    found = reliability.catch_up_after_outage(tasks, spark.createDataFrame(log, EXECUTION_SCHEMA), at(down), at(up)).collect()
    expected = {(uid, f"task-{uid[-2:]}", sum(down <= s < up for s in times), 3 if uid == UID_A else None,
                 at(-80) if uid == UID_A else None, at(min(s for s in times if s >= up))) for uid, times in slots.items()}
    assert set(map(tuple, found)) == {row for row in expected if row[2] or row[3]}
