"""Change feed, version history, upsert, delete and sync properties."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taskledger.operators import changes, history
from taskledger.schema import TASK_COLUMNS

from task_builders import UID_A, UID_B, UID_C, task_row, tasks_df

FEED_SCHEMA = ("task_uid string, identifier string, command string, start_time string, frequency string, "
               "frequency_interval int, notify_operator string, is_notify_on_failure boolean, "
               "is_enabled boolean, is_deleted boolean, notify_level string, op string, "
               "change_ts timestamp_ntz, seq long")
T1 = dt.datetime(2024, 2, 2, 8, 0, 0)
T2 = dt.datetime(2024, 2, 3, 8, 0, 0)
T3 = dt.datetime(2024, 2, 4, 8, 0, 0)


def change(uid, op, ts, seq, **overrides):
    row = task_row(uid, **overrides)
    if op == "delete":
        values = [uid] + [None] * 10
    else:
        values = [row[c] for c in TASK_COLUMNS]
    return tuple(values) + (op, ts, seq)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_history_upserts_then_delete(spark):
    f = feed(spark, [change(UID_A, "upsert", T1, 1), change(UID_A.upper(), "upsert", T2, 2, frequency_interval=9),
                     change(UID_A, "delete", T3, 3), change(UID_A, "upsert", T2, 2, frequency_interval=9)])
    versions = history.build_task_history(f).orderBy("sys_start_time").collect()
    assert [(v["sys_start_time"], v["sys_end_time"]) for v in versions] == [(T1, T2), (T2, T3)]
    assert versions[1]["frequency_interval"] == 9
    assert history.tasks_as_of(history.build_task_history(f), T3).count() == 0
    assert history.tasks_as_of(history.build_task_history(f), T2).first()["seq"] == 2
    between = history.task_versions_between(history.build_task_history(f), T1, T2)
    assert [r["seq"] for r in between.collect()] == [1]
    ranged = history.tasks_as_of(history.build_task_history(f), T1, until=T3)
    assert sorted(r["seq"] for r in ranged.collect()) == [1, 2]


def test_history_versions_never_overlap(spark, small_dir):
    versions = history.build_task_history(spark.read.parquet(f"{small_dir}/task_changes.parquet"))
    a, b = versions.alias("a"), versions.alias("b")
    overlaps = a.join(b, (F.col("a.task_uid") == F.col("b.task_uid")) & (F.col("a.seq") < F.col("b.seq"))
                      & (F.col("a.sys_start_time") < F.col("b.sys_end_time"))
                      & (F.col("b.sys_start_time") < F.col("a.sys_end_time"))
                      & (F.col("a.sys_start_time") < F.col("a.sys_end_time"))
                      & (F.col("b.sys_start_time") < F.col("b.sys_end_time")))
    assert overlaps.count() == 0


def test_history_spans_buckets_like_a_plain_lead(spark):
    # Changes an hour apart and more land in different time buckets.
    times = [dt.datetime(2024, 2, 2, h, m) for h, m in [(0, 5), (0, 50), (3, 0), (7, 30), (7, 31)]]
    rows = [change(UID_A, "upsert", t, i) for i, t in enumerate(times)]
    versions = history.build_task_history(feed(spark, rows)).orderBy("seq").collect()
    assert [v["sys_end_time"] for v in versions] == times[1:] + [dt.datetime(9999, 12, 31, 23, 59, 59)]


def test_latest_change_ignores_replays_and_orders_late_rows(spark):
    rows = [change(UID_A, "upsert", T2, 1, identifier="new"), change(UID_A, "upsert", T1, 2, identifier="late"),
            change(UID_A, "upsert", T2, 1, identifier="new"), change(UID_B, "upsert", T1, 3),
            change(UID_B, "delete", T1, 4)]
    got = {r["task_uid"]: (r["op"], r["identifier"], r["seq"]) for r in changes.latest_task_changes(feed(spark, rows)).collect()}
    assert got == {UID_A: ("upsert", "new", 1), UID_B: ("delete", None, 4)}


def test_apply_change_feed(spark):
    snapshot = tasks_df(spark, [task_row(UID_A), task_row(UID_B)])
    rows = [change(UID_A.upper(), "upsert", T1, 1, identifier="renamed"), change(UID_B, "delete", T2, 2),
            change(UID_C, "delete", T2, 3)]
    got = {r["task_uid"]: r for r in changes.apply_change_feed(snapshot, feed(spark, rows)).collect()}
    assert set(got) == {UID_A, UID_B}
    assert (got[UID_A]["identifier"], got[UID_A]["sys_start_time"]) == ("renamed", T1)
    assert (got[UID_B]["is_deleted"], got[UID_B]["identifier"], got[UID_B]["sys_start_time"]) == \
        (True, task_row(UID_B)["identifier"], T2)


def test_hard_and_soft_delete(spark):
    snapshot = tasks_df(spark, [task_row(UID_A), task_row(UID_B, is_deleted=True)])
    keys = changes.delete_keys(feed(spark, [change(UID_B.upper(), "delete", T1, 1), change(UID_B, "delete", T2, 2),
                                            change(UID_C, "delete", T2, 3)]))
    assert [r["task_uid"] for r in changes.delete_tasks(snapshot, keys).collect()] == [UID_A]
    soft = {r["task_uid"]: r for r in changes.delete_tasks(snapshot, keys, soft=True, now=T3).collect()}
    assert soft[UID_B]["is_deleted"] and soft[UID_B]["sys_start_time"] == T3
    assert soft[UID_A]["sys_start_time"] == task_row(UID_A)["sys_start_time"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_idempotent(spark):
    target = tasks_df(spark, [task_row(UID_A), task_row(UID_B)])
    updates = tasks_df(spark, [task_row(UID_B.upper(), identifier="b2"), task_row(UID_C)]).select(*TASK_COLUMNS)
    once = changes.upsert_tasks(target, updates, T1)
    twice = changes.upsert_tasks(once, updates, T1)
    assert _rows(once) == _rows(twice)
    assert once.count() == 3


def _brute_frequency(rows, start, until):
    cols = [c for c in TASK_COLUMNS if c != "task_uid"]
    seen, by_key = set(), {}
    for r in rows:
        if r[-1] in seen or r[-2] >= until:
            continue
        seen.add(r[-1])
        by_key.setdefault(r[0].strip().lower(), []).append(r)
    out = {}
    for key, changes_ in by_key.items():
        changes_.sort(key=lambda r: (r[-2], r[-1]))
        stats, prev = None, None
        for r in changes_:
            if r[-2] >= start:
                stats = stats or dict(versions=0, creates=0, updates=0, deletes=0, **{c: 0 for c in cols})
                up = r[-3].strip().lower() == "upsert"
                after_up = prev is not None and prev[-3].strip().lower() == "upsert"
                stats["versions"] += up
                stats["creates"] += up and not after_up
                stats["updates"] += up and after_up
                stats["deletes"] += r[-3].strip().lower() == "delete"
                for i, c in enumerate(cols, start=1):
                    stats[c] += up and after_up and r[i] != prev[i]
            prev = r
        if stats:
            top = max(stats[c] for c in cols)
            stats["top"] = (next(c for c in cols if stats[c] == top) if top else None, top)
            out[key] = stats
    return out


def test_change_frequency_matches_a_plain_fold(spark):
    import random
    rnd = random.Random(7)
    start, until = dt.datetime(2024, 2, 3), dt.datetime(2024, 2, 6)
    rows, seq = [], 0
    # One hot key with changes spread over many hour buckets, before, inside and after the range.
    for i in range(400):
        seq += 1
        ts = dt.datetime(2024, 2, 2, 20) + dt.timedelta(minutes=rnd.randrange(0, 60 * 90))
        op = "delete" if rnd.random() < 0.1 else "upsert"
        rows.append(change(UID_A if i % 3 else f"  {UID_A.upper()} ", op, ts, seq,
                           command=rnd.choice(["exec a;", "exec b;"]),
                           notify_operator=rnd.choice(["ops-team", None]),
                           frequency_interval=rnd.choice([5, 10])))
    rows.append(rows[5])
    rows.append(rows[200])
    # Equal change times, a delete and a re-creation, and changes at the range edges.
    rows += [change(UID_B, "upsert", dt.datetime(2024, 2, 2, 23), 1001),
             change(UID_B, "upsert", start, 1002, identifier="renamed"),
             change(UID_B, "upsert", start, 1003, identifier="renamed", is_enabled=False),
             change(UID_B, "delete", dt.datetime(2024, 2, 4), 1004),
             change(UID_B, " UPSERT ", dt.datetime(2024, 2, 4), 1005),
             change(UID_B, "upsert", until, 1006, identifier="too late"),
             change(UID_C, "upsert", dt.datetime(2024, 2, 1), 1007)]
    got = {r["task_uid"]: r for r in history.change_frequency(feed(spark, rows), start, until).collect()}
    want = _brute_frequency(rows, start, until)
    assert set(got) == set(want) and UID_C not in got
    for key, w in want.items():
        g = got[key]
        assert (g["versions"], g["creates"], g["updates"], g["deletes"]) == \
            (w["versions"], w["creates"], w["updates"], w["deletes"])
        assert all(g[f"{c}_changes"] == w[c] for c in TASK_COLUMNS if c != "task_uid")
        assert (g["top_column"], g["top_changes"]) == w["top"]
    b = got[UID_B]
    assert (b["versions"], b["creates"], b["updates"], b["deletes"]) == (3, 1, 2, 1)
    assert (b["identifier_changes"], b["is_enabled_changes"], b["top_column"]) == (1, 1, "identifier")


def test_change_frequency_counts_add_up(spark, small_dir):
    f = history.change_frequency(spark.read.parquet(f"{small_dir}/task_changes.parquet"),
                                 dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1))
    cols = [c for c in TASK_COLUMNS if c != "task_uid"]
    broken = f.where((F.col("versions") != F.col("creates") + F.col("updates"))
                     | (F.col("top_changes") > F.col("updates"))
                     | (F.greatest(*[F.col(f"{c}_changes") for c in cols]) != F.col("top_changes"))
                     | (F.col("top_column").isNull() != (F.col("top_changes") == 0)))
    assert f.count() > 0 and broken.count() == 0
    total = spark.read.parquet(f"{small_dir}/task_changes.parquet").dropDuplicates(["seq"]).count()
    assert f.agg(F.sum(F.col("versions") + F.col("deletes"))).first()[0] == total


def test_diff_and_upsert_of_other_tables(spark):
    old = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("c", 3, "z")], "name string, size int, note string")
    new = spark.createDataFrame([("a", 1, "X"), ("b", 5, "y"), ("d", 4, None)], "name string, size int, note string")
    diff = changes.diff_rows(new, old, "name", ["name", "size", "note"], ignore_case=["note"])
    assert {(r["name"], r["change_type"]) for r in diff.collect()} == {
        ("a", "NoChange"), ("b", "Update"), ("c", "Remove"), ("d", "Add")}
    merged = changes.upsert_rows(old, new.where("name <> 'a'"), "name")
    assert sorted(tuple(r)[:2] for r in merged.collect()) == [("a", 1), ("b", 5), ("c", 3), ("d", 4)]
