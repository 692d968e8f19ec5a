"""Monitoring: live session tags, running report, last runs, streaks and statistics."""

from __future__ import annotations

import datetime as dt

from taskledger.operators import monitor

from task_builders import UID_A, UID_B, task_row, tasks_df

INSTANCE = "3f6c2a9e-81d4-4b7a-9c15-7e0d2b6a4f18"
OTHER = "a2d94b71-05ce-4e3f-b8a6-19c7f3e5d042"
LOG_SCHEMA = ("execution_id long, task_uid string, start_date_time timestamp_ntz, end_date_time timestamp_ntz, "
              "is_error boolean, result_message string, month_of_year int")
NOW = dt.datetime(2024, 2, 1)


def tag(instance, uid, execution_id):
    text = '{ "i":"%s","t":"%s","e":%d}' % (instance, uid, execution_id)
    return bytearray(text.encode("utf-8").ljust(128, b"\x00"))


def requests_df(spark, rows):
    return spark.createDataFrame(rows, "session_id long, context_info binary")


def log_df(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_bad_tags_are_dropped(spark):
    reqs = requests_df(spark, [
        (1, tag(INSTANCE, UID_A.upper(), 7)),
        (2, bytearray(128)),
        (3, bytearray(b"\xff\xfe")),
        (4, tag(INSTANCE, "not-a-guid", 8)),
        (5, tag(OTHER, UID_B, 9)),
        (6, None),
        (7, bytearray(b"plain text".ljust(128, b"\x00"))),
    ])
    got = [tuple(r) for r in monitor.currently_executing(reqs, INSTANCE).collect()]
    assert got == [(INSTANCE, UID_A, 7, 1)]


def _report(spark, running_id, log_rows):
    reqs = requests_df(spark, [(1, tag(INSTANCE, UID_A, running_id))])
    tasks = tasks_df(spark, [task_row(UID_A, identifier="probe")])
    return monitor.running_task_report(reqs, tasks, log_df(spark, log_rows), INSTANCE, NOW).collect()


def test_last_other_run(spark):
    t = NOW - dt.timedelta(hours=1)
    rows = [(1, UID_A, t, t + dt.timedelta(seconds=5), False, None, 1),
            (2, UID_A, t + dt.timedelta(minutes=1), None, False, None, 1),
            (3, UID_A.upper(), t + dt.timedelta(minutes=2), t + dt.timedelta(minutes=3), True, "1 - x", 1)]
    two = _report(spark, 2, rows)
    assert [(r["identifier"], r["last_start_time"], r["last_is_error"]) for r in two] == \
        [("probe", t + dt.timedelta(minutes=2), True)]
    assert two[0]["duration_seconds"] == 59 * 60
    three = _report(spark, 3, rows)
    assert three[0]["last_start_time"] == t + dt.timedelta(minutes=1)
    assert three[0]["last_duration_seconds"] is None
    single = _report(spark, 1, rows[:1])
    assert (single[0]["last_start_time"], single[0]["last_is_error"]) == (None, None)


def test_durations_count_second_boundaries(spark):
    start = NOW.replace(microsecond=900_000)
    rows = [(1, UID_A, start, start + dt.timedelta(milliseconds=200), False, None, 2)]
    last = monitor.last_run_per_task(log_df(spark, rows), tasks_df(spark, [task_row(UID_A)])).first()
    assert (last["duration_seconds"], last["status"]) == (1, "succeeded")


def test_failure_streaks_match_brute_force(spark):
    t = NOW - dt.timedelta(days=1)
    outcomes = {UID_A: [False, True, True, None, True], UID_B: [True, True]}
    rows, i = [], 0
    for uid, seq in outcomes.items():
        for err in seq:
            i += 1
            rows.append((i, uid, t, None if err is None else t, bool(err), f"{i} - e" if err else None, 1))
    got = {r["task_uid"]: (r["streak"], r["last_error_message"])
           for r in monitor.failure_streaks(log_df(spark, rows)).collect()}
    expected = {}
    for uid in outcomes:
        finished = sorted((r for r in rows if r[1] == uid and r[3] is not None), key=lambda r: -r[0])
        n = 0
        for r in finished:
            if not r[4]:
                break
            n += 1
        if n:
            expected[uid] = (n, finished[0][5])
    assert got == expected == {UID_A: (3, "5 - e"), UID_B: (2, "7 - e")}


def test_run_stats_and_hung_runs(spark):
    t = NOW - dt.timedelta(hours=10)
    rows = [(1, UID_A, t, t + dt.timedelta(seconds=10), False, None, 1),
            (2, UID_A, t, t + dt.timedelta(seconds=20), True, "1 - x", 1),
            (3, UID_A.upper(), t, None, False, None, 1),
            (4, UID_B, NOW - dt.timedelta(hours=1), None, False, None, 1)]
    stats = monitor.task_run_stats(log_df(spark, rows)).where(f"task_uid = '{UID_A}'").first()
    assert (stats["runs"], stats["failures"], stats["open_runs"], stats["avg_duration_seconds"],
            stats["max_duration_seconds"]) == (3, 1, 1, 15.0, 20.0)
    hung = monitor.hung_runs(log_df(spark, rows), NOW, 6).collect()
    assert [(r["execution_id"], r["open_seconds"]) for r in hung] == [(3, 36000)]
    pct = monitor.run_duration_percentiles(log_df(spark, rows)).where(f"task_uid = '{UID_A}'").first()
    assert (pct["finished_runs"], pct["p50_seconds"], pct["p95_seconds"]) == (2, 10.0, 20.0)


def test_concurrent_runs_match_brute_force(spark):
    base = dt.datetime(2024, 1, 30, 23, 58, 0)

    def t(seconds, ms=0):
        return base + dt.timedelta(seconds=seconds, milliseconds=ms)

    # Runs across a day boundary, one left open, one of zero length, ends and starts at the same instant.
    spans = [(t(0), t(90)), (t(30), t(60)), (t(60), t(61)), (t(60), None), (t(100), t(100)),
             (t(120), t(200)), (t(125, 500), t(126)), (t(3 * 86400), t(3 * 86400 + 5))]
    rows = [(i, UID_A, s, e, False, None, s.month) for i, (s, e) in enumerate(spans)]
    got = {r["minute"]: (r["open_at_start"], r["peak_open"], r["starts"], r["ends"])
           for r in monitor.concurrent_runs(log_df(spark, rows)).collect()}

    def level(at):
        return sum(1 for s, e in spans if s <= at and (e is None or at < e))

    events = sorted({s for s, _ in spans} | {e for _, e in spans if e is not None})
    expected = {}
    for minute in sorted({x.replace(second=0, microsecond=0) for x in events}):
        inside = [x for x in events if minute <= x < minute + dt.timedelta(minutes=1)]
        expected[minute] = (level(minute), max([level(minute)] + [level(x) for x in inside]),
                            sum(1 for s, _ in spans if s in inside), sum(1 for _, e in spans if e in inside))
    assert got == expected


def test_error_summary_groups_by_leading_number(spark):
    t = NOW - dt.timedelta(days=2)
    rows = [(1, UID_A, t, t, True, "1205 - deadlock victim", 1),
            (2, UID_A.upper(), t + dt.timedelta(hours=1), t, True, " 1205 - deadlock again", 1),
            (3, UID_A, t, t, True, "timeout without a number", 1),
            (4, UID_A, t, t, True, None, 1),
            (5, UID_A, t, t, False, None, 1),
            (6, UID_B, t, t, True, "-2 - connection lost", 1)]
    got = {(r["task_uid"], r["error_number"]): (r["failures"], r["last_seen"], r["last_message"])
           for r in monitor.error_summary(log_df(spark, rows)).collect()}
    assert got == {(UID_A, 1205): (2, t + dt.timedelta(hours=1), " 1205 - deadlock again"),
                   (UID_A, None): (2, t, None),
                   (UID_B, -2): (1, t, "-2 - connection lost")}
