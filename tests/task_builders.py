"""Small valid tasks and recipients for tests, which change only what they state."""

from __future__ import annotations

import datetime as dt

from taskledger.schema import TASK_SCHEMA, TASK_TABLE_COLUMNS

UID_A = "0b8e3c1a-6f2d-4c7e-9a41-2d5f8e7b1c01"
UID_B = "0b8e3c1a-6f2d-4c7e-9a41-2d5f8e7b1c02"
UID_C = "0b8e3c1a-6f2d-4c7e-9a41-2d5f8e7b1c03"
T0 = dt.datetime(2024, 1, 1, 0, 0, 0)
END = dt.datetime(9999, 12, 31, 23, 59, 59)


def task_row(uid=UID_A, **overrides) -> dict:
    """A valid, new task; tests change only what they state."""
    row = {
        "task_uid": uid, "identifier": f"task-{uid[-2:]}", "command": "exec dbo.DoWork;",
        "start_time": "00:00:00", "frequency": "Minute", "frequency_interval": 5,
        "notify_operator": "ops-team", "is_notify_on_failure": True, "is_enabled": True,
        "is_deleted": False, "notify_level": "OnFailure",
        "sys_start_time": T0, "sys_end_time": END,
    }
    row.update(overrides)
    return row


def tasks_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in TASK_TABLE_COLUMNS) for r in rows], TASK_SCHEMA)


def operators_df(spark, names=("ops-team",)):
    return spark.createDataFrame([(n, f"{n}@example.test", True) for n in names],
                                 "name string, email_address string, is_enabled boolean")
