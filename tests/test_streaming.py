"""Streams equal their batch forms on timely input, also across a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os

from taskledger.operators import  runs
from taskledger.streaming import  trigger_gate
from taskledger.schema import TASK_COLUMNS

from task_builders import UID_A, UID_B, UID_C, T0, task_row, tasks_df
INSTANCE = "3f6c2a9e-81d4-4b7a-9c15-7e0d2b6a4f18"
D = dt.datetime(2024, 2, 1)


def at(seconds):
    return D + dt.timedelta(seconds=seconds)


def _append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_trigger_gate_stream_equals_batch(spark, scratch):
    tasks = tasks_df(spark, [task_row(UID_A), task_row(UID_B, is_deleted=True)])
    rows = [(i, [UID_A, UID_B, UID_C, None][i % 4], at(i), i % 3 != 0) for i in range(12)]
    source, sink, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    _append(spark, rows[:6], trigger_gate.TRIGGER_SCHEMA, source)
    trigger_gate.start_trigger_gate(trigger_gate.read_trigger_stream(spark, source), lambda: tasks, sink, ckpt) \
        .awaitTermination()
    _append(spark, rows[6:], trigger_gate.TRIGGER_SCHEMA, source)
    trigger_gate.start_trigger_gate(trigger_gate.read_trigger_stream(spark, source), lambda: tasks, sink, ckpt) \
        .awaitTermination()
    batch = runs.eligible_runs(spark.createDataFrame(rows, trigger_gate.TRIGGER_SCHEMA), tasks)
    assert _rows(trigger_gate.read_gated(spark, sink), ["trigger_id", "status"]) == _rows(batch, ["trigger_id", "status"])


def _events():
    # Run 1 fails, run 2 succeeds with a repeated finish, run 3 never finishes, run 4's finish comes first.
    return [
        (1, UID_A, "start", at(0), None, None, at(0)),
        (1, UID_A, "finish", at(20), 547, "constraint", at(21)),
        (2, UID_B, "START", at(30), None, None, at(30)),
        (2, UID_B, "finish", at(40), None, None, at(41)),
        (2, UID_B, "finish", at(40), None, None, at(42)),
        (3, UID_A, "start", at(60), None, None, at(60)),
        (4, UID_B, "Finish", at(100), None, None, at(100)),
        (4, UID_B, "start", at(90), None, None, at(101)),
    ]


def _change(seq, uid, op, **values):
    row = task_row(uid, **values) if op == "upsert" else {"task_uid": uid}
    return tuple(row.get(c) for c in TASK_COLUMNS) + (op, T0 + dt.timedelta(hours=seq + 1), seq)
