"""Reading the stored tables of a scheduler database export.

Each table is one parquet dataset below a base folder.  Reads only declare the
scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskledger.functions import ci_key
from taskledger.schema import TASK_COLUMNS, TASK_TABLE_COLUMNS

TABLE_NAMES = ["tasks", "task_docs", "legacy_task_docs", "task_changes", "jobs",
               "job_schedules", "operators", "executions", "run_events", "requests", "triggers"]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one stored table."""
    return spark.read.parquet(table_path(base_dir, name))


def read_task_table(spark: SparkSession, source: str | DataFrame, task_uid: str | None = None,
                    with_period: bool = False) -> DataFrame:
    """Scan a task table, soft-deleted tasks included.

    ``source`` is the path of a parquet table or any DataFrame with its
    columns, such as ``spark.table(name)`` for a table of the catalog.
    Returns the 11 business columns, plus ``sys_start_time`` and
    ``sys_end_time`` with ``with_period``.  With ``task_uid`` only that task
    is returned, its uid compared ignoring case and surrounding blanks.  Only
    the selected columns are read from the files.
    """
    tasks = source if isinstance(source, DataFrame) else spark.read.parquet(source)
    if task_uid is not None:
        tasks = tasks.where(ci_key("task_uid") == F.lit(task_uid.strip().lower()))
    return tasks.select(*(TASK_TABLE_COLUMNS if with_period else TASK_COLUMNS))
