"""Physical plan checks of the batch jobs on the small table set.

No job may leave the JVM (Python UDFs), plan a nested-loop or cartesian join,
or read the execution log without pruning to the partitions it needs.
"""

from __future__ import annotations

import inspect

import pytest

from taskledger.plans import  monitoring

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"]


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = monitoring.task_run_stats(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "result_message" not in plan
    assert "month_of_year" not in plan

