"""Run lifecycle: trigger gating, execution log building, alerts, schedules and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskledger.functions import ci_key, seconds_of_day
from taskledger.schema import EXECUTION_COLUMNS


def task_flags(tasks: DataFrame, *columns: str) -> DataFrame:
    """One row per case-blind uid (``task_key``) with the given columns of that task.

    The result is stored: Spark splits the rows of a very busy task in a join to
    a stored table, but not in one to an aggregate on the same key.
    """
    return (tasks.groupBy(ci_key("task_uid").alias("task_key"))
            .agg(F.min_by(F.struct(*columns), "task_uid").alias("t"))
            .select("task_key", *[F.col(f"t.{c}").alias(c) for c in columns]).checkpoint())


def eligible_runs(triggers: DataFrame, tasks: DataFrame) -> DataFrame:
    """Label each trigger: ``missing_uid``, ``unknown_task``, ``skipped`` or ``eligible``.

    First match wins.  A trigger is skipped when its task is disabled or
    deleted, or the database was not writable (a secondary replica).  Only
    eligible triggers produce an execution-log row.
    """
    # The marker column tells a matched task with null flags apart from a missing task.
    flags_known = task_flags(tasks, "is_enabled", "is_deleted").withColumn("known", F.lit(True))
    known = F.col("known").isNotNull()
    gated = (triggers.select("trigger_id", "task_uid", "is_writable",
                             ci_key("task_uid").alias("task_key"))
             .join(flags_known, "task_key", "left"))
    status = (F.when(F.col("task_uid").isNull() | (F.trim("task_uid") == ""), "missing_uid")
              .when(~known, "unknown_task")
              .when(~F.coalesce(F.col("is_enabled"), F.lit(False))
                    | F.coalesce(F.col("is_deleted"), F.lit(False))
                    | ~F.coalesce(F.col("is_writable"), F.lit(False)), "skipped")
              .otherwise("eligible"))
    return gated.select("trigger_id", status.alias("status"))


def _kind(c: str = "kind") -> Column:
    return F.lower(F.trim(F.col(c)))


def _error_message(number: Column, message: Column) -> Column:
    return F.when(number.isNotNull(), F.concat(number.cast("string"), F.lit(" - "), message))


def earliest_finishes(run_events: DataFrame) -> DataFrame:
    """Earliest finish event per execution: ``(execution_id, end_date_time, is_error, result_message)``.

    Ties on the event time resolve deterministically, and repeated deliveries
    of an event change nothing.
    """
    finishes = run_events.where(_kind() == "finish")
    first = (finishes.groupBy("execution_id")
             .agg(F.min(F.struct("event_ts", "error_number", "error_message")).alias("f")))
    return first.select(
        "execution_id",
        F.col("f.event_ts").alias("end_date_time"),
        F.col("f.error_number").isNotNull().alias("is_error"),
        _error_message(F.col("f.error_number"), F.col("f.error_message")).alias("result_message"))


def build_execution_log(run_events: DataFrame) -> DataFrame:
    """Pair start and finish events into execution-log rows.

    One row per execution with a start event: the earliest start gives task
    and start time, the earliest finish gives end, error flag and message.  A
    run without a finish stays open (null end, no error); a finish without a
    start gives no row.  Events count by ``event_ts``, whatever their arrival
    order, and the grouping key is the execution id, so no task's volume
    concentrates in one partition.
    """
    first = F.struct("event_ts", ci_key("task_uid").alias("task_uid"))
    last = F.struct("event_ts", "error_number", "error_message")
    log = (run_events.groupBy("execution_id")
           .agg(F.min(F.when(_kind() == "start", first)).alias("s"), F.min(F.when(_kind() == "finish", last)).alias("f"))
           .where(F.col("s").isNotNull()))
    return log.select(
        "execution_id",
        F.col("s.task_uid").alias("task_uid"),
        F.col("s.event_ts").alias("start_date_time"),
        F.col("f.event_ts").alias("end_date_time"),
        F.col("f.error_number").isNotNull().alias("is_error"),
        _error_message(F.col("f.error_number"), F.col("f.error_message")).alias("result_message"),
        F.month(F.col("s.event_ts")).alias("month_of_year"))


def close_open_executions(executions: DataFrame, run_events: DataFrame) -> DataFrame:
    """Complete open log rows whose finish event arrived later; other rows are not returned."""
    open_rows = executions.where(F.col("end_date_time").isNull()).select(
        "execution_id", "task_uid", "start_date_time", "month_of_year")
    return (open_rows.join(earliest_finishes(run_events), "execution_id", "inner")
            .select(*EXECUTION_COLUMNS))


def route_notifications(executions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Alerts for finished runs: ``(execution_id, channel, recipient, message)``.

    ``raised`` (an error with failure notification on) sends mail to the
    task's operator.  The event log gets a row for level Always, for OnFailure
    (or an unknown or missing level) when raised, and for OnSuccess when not
    raised; Never gives none.  A failure with notification off counts as a
    success, as the scheduler reports it.
    """
    flags = task_flags(tasks, "is_notify_on_failure", "notify_operator", "notify_level")
    finished = (executions.where(F.col("end_date_time").isNotNull())
                .select("execution_id", "is_error", "result_message",
                        ci_key("task_uid").alias("task_key"))
                .join(flags, "task_key", "inner"))
    raised = F.coalesce(F.col("is_error") & F.col("is_notify_on_failure"), F.lit(False))
    level = F.lower(F.trim(F.col("notify_level")))
    eventlog = (F.when(level == "always", True)
                .when(level == "never", False)
                .when(level == "onsuccess", ~raised)
                .otherwise(raised))
    alerts = F.array_compact(F.array(
        F.when(raised, F.struct(F.lit("email").alias("channel"),
                                F.col("notify_operator").alias("recipient"))),
        F.when(eventlog, F.struct(F.lit("eventlog").alias("channel"),
                                  F.lit(None).cast("string").alias("recipient")))))
    return (finished.select("execution_id", "result_message", F.explode(alerts).alias("a"))
            .select("execution_id", F.col("a.channel").alias("channel"),
                    F.col("a.recipient").alias("recipient"),
                    F.col("result_message").alias("message")))


def kept_months(now, months_to_keep: int) -> list[int]:
    """Months kept by the retention rule: ``(month(now) - m) mod 12 < months_to_keep``.

    Years are ignored.  0 keeps nothing and 12 keeps everything; anything else
    outside 0-12, or None, is an error.
    """
    if months_to_keep is None or isinstance(months_to_keep, bool) or not isinstance(months_to_keep, int):
        raise ValueError("months_to_keep must be an integer from 0 to 12")
    if not 0 <= months_to_keep <= 12:
        raise ValueError("months_to_keep must be an integer from 0 to 12")
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    return sorted(m for m in range(1, 13) if (now.month - m) % 12 < months_to_keep)


def rotate_execution_log(log: DataFrame, now, months_to_keep: int = 3) -> DataFrame:
    """The log rows the retention rule keeps.

    The kept months become a literal ``month_of_year IN (...)`` filter, so on a
    table partitioned by month it prunes whole partitions at planning time.
    """
    months = kept_months(now, months_to_keep)
    return log.where(F.col("month_of_year").isin(months) if months else F.lit(False))


def _step_seconds() -> Column:
    freq = F.lower(F.trim(F.col("frequency")))
    interval = F.col("frequency_interval")
    return (F.when(freq == "day", F.lit(86400))
            .when(interval > 0, F.when(freq == "hour", interval * 3600)
                  .when(freq == "minute", interval * 60)
                  .when(freq == "second", interval)))


def daily_slots(tasks: DataFrame, *columns: str) -> DataFrame:
    """Each task's daily schedule: seconds of its ``first`` slot and between slots (``step``), and how many ``slots`` it has.

    All three are null for a task whose schedule gives no slot.  ``task_key`` is the case-blind uid.
    """
    first, step = seconds_of_day("start_time"), _step_seconds()
    valid = first.isNotNull() & step.isNotNull()
    return (tasks.select("task_uid", *columns, ci_key("task_uid").alias("task_key"), F.when(valid, first).cast("long").alias("first"),
                         F.when(valid, step).cast("long").alias("step"))
            .withColumn("slots", F.floor((F.lit(86399) - F.col("first")) / F.col("step")) + 1))


# Slots generated by one row before the shuffle, and slots per partition after it.
SLOTS_PER_CHUNK = 50_000
SLOTS_PER_PARTITION = 1_000_000


def _schedule_days(tasks: DataFrame, from_date, to_date, enabled_only: bool = False) -> DataFrame:
    """One row per live task and day: seconds of its ``first`` slot and between slots (``step``), and its ``n`` slots."""
    live = tasks.where(~F.col("is_deleted"))
    if enabled_only:
        live = live.where(F.col("is_enabled"))
    plans = (live.select("task_uid", _step_seconds().alias("step"),
                         seconds_of_day("start_time").alias("first"))
             .where(F.col("step").isNotNull() & F.col("first").isNotNull())
             .withColumn("n", F.floor((F.lit(86399) - F.col("first")) / F.col("step")).cast("long") + 1))
    return plans.select("*", F.explode(F.sequence(F.lit(str(from_date)).cast("date"),
                                                  F.lit(str(to_date)).cast("date"))).alias("day"))


def _slot_partitions(days: DataFrame) -> int:
    """How many partitions the slots of these task-days need; only their total number reaches the driver."""
    total = days.agg(F.sum("n")).first()[0] or 0
    return max(days.sparkSession.sparkContext.defaultParallelism, -(-int(total) // SLOTS_PER_PARTITION), 1)


def _slot_chunks(days: DataFrame, *columns: str) -> DataFrame:
    """Task-days cut into chunks of ``size`` slots from second ``lo``."""
    chunk_count = F.ceil(F.col("n") / F.lit(SLOTS_PER_CHUNK)).cast("long")
    chunks = days.select("task_uid", "step", "first", "n", "day", *columns,
                         F.explode(F.sequence(F.lit(0).cast("long"), chunk_count - 1)).alias("chunk"))
    return chunks.select(
        "task_uid", "step", "day", "chunk", *columns,
        (F.col("first") + F.col("chunk") * F.lit(SLOTS_PER_CHUNK) * F.col("step")).alias("lo"),
        F.least(F.col("n") - F.col("chunk") * F.lit(SLOTS_PER_CHUNK), F.lit(SLOTS_PER_CHUNK)).alias("size"))


def _slot_time(second: Column) -> Column:
    return F.timestamp_add("SECOND", second, F.col("day").cast("timestamp_ntz"))


def expand_schedules(tasks: DataFrame, from_date, to_date, enabled_only: bool = False) -> DataFrame:
    """Calendar ``(task_uid, scheduled_at)`` of live tasks over an inclusive date range.

    Every schedule is daily and active from the start time to 23:59:59, so
    slots restart each day and never carry past midnight.  The output is far
    larger than the input (a one-second task yields 86,400 slots a day), so
    the work is laid out before any slot exists: each task-day is cut into
    chunks of at most ``SLOTS_PER_CHUNK`` slots, the total slot count is
    computed from the schedules (one number reaches the driver), and the chunks
    are spread over enough partitions for ``SLOTS_PER_PARTITION`` slots each.
    An explicit partition count keeps adaptive execution from coalescing the
    shuffle by its small pre-explode size, and the chunks keep one hot task
    from filling a partition.
    """
    days = _schedule_days(tasks, from_date, to_date, enabled_only)
    chunks = _slot_chunks(days).repartition(_slot_partitions(days), "task_uid", "day", "chunk")
    last = F.col("lo") + (F.col("size") - 1) * F.col("step")
    slots = chunks.select("task_uid", "day",
                          F.explode(F.sequence(F.col("lo"), last.cast("int"), F.col("step"))).alias("sec"))
    return slots.select("task_uid", _slot_time(F.col("sec")).alias("scheduled_at"))


def schedule_slot_counts(tasks: DataFrame, from_date, to_date, enabled_only: bool = False) -> DataFrame:
    """``(task_uid, slots)``: how many rows ``expand_schedules`` gives each task, computed without listing them.

    A daily schedule from ``first`` with step ``step`` has
    ``floor((86399 - first) / step) + 1`` slots a day, the same every day.
    """
    live = tasks.where(~F.col("is_deleted"))
    if enabled_only:
        live = live.where(F.col("is_enabled"))
    days = F.datediff(F.lit(str(to_date)).cast("date"), F.lit(str(from_date)).cast("date")) + 1
    per_day = F.floor((F.lit(86399) - seconds_of_day("start_time")) / _step_seconds()).cast("long") + 1
    return (live.select("task_uid", (per_day * F.greatest(days, F.lit(0))).alias("slots"))
            .where(F.col("slots").isNotNull())
            .groupBy("task_uid").agg(F.sum("slots").alias("slots")))


def _starts_by_day(run_events: DataFrame, tol: int) -> DataFrame:
    """``(task_key, day, sec, started_at)``: the first start in each second, offered to every day whose slots it can meet.

    Slots lie on whole seconds, so later starts in the same second meet the same slots and change nothing.  That bounds
    the rows of a task and day, however busy the task is.  ``sec`` counts from the day's midnight and may exceed a day.
    """
    day = F.col("event_ts").cast("date")
    starts = (run_events.where(_kind() == "start")
              .groupBy(ci_key("task_uid").alias("task_key"), day.alias("started"),
                       F.timestamp_diff("SECOND", day.cast("timestamp_ntz"), F.col("event_ts")).alias("sec"))
              .agg(F.min("event_ts").alias("started_at")))
    days_back = F.floor((F.lit(86398 + tol) - F.col("sec")) / 86400).cast("int")
    return (starts.select("*", F.explode(F.sequence(F.lit(0), days_back)).alias("back"))
            .select("task_key", F.date_sub("started", F.col("back")).alias("day"),
                    (F.col("sec") + F.col("back") * 86400).alias("sec"), "started_at"))


def _met_slots(sec: Column, lo: str, size: str, tol: int) -> Column:
    """Numbers of the slots, counted from second ``lo`` in steps, that a start at ``sec`` meets; null if none."""
    first = F.greatest(F.lit(0), F.ceil((sec - tol + 1 - F.col(lo)) / F.col("step"))).cast("int")
    last = F.least(F.col(size) - 1, F.floor((sec - F.col(lo)) / F.col("step"))).cast("int")
    return F.when(first <= last, F.sequence(first, last))


def missed_runs(tasks: DataFrame, run_events: DataFrame, from_date, to_date,
                tolerance_seconds: int = 60) -> DataFrame:
    """Scheduled slots of enabled tasks with no start event within ``tolerance_seconds``.

    A slot at ``s`` is met by a start at ``e`` with ``s <= e < s + tolerance``.
    Which slots a start meets follows from the schedule, so starts are joined to
    task-days, and slots are listed only afterwards, without the met ones.  No
    slot is ever shuffled, only the far fewer task-days, and those once: the
    join already has the partitions that the slots need.
    """
    tol = int(tolerance_seconds)
    days = _schedule_days(tasks, from_date, to_date, enabled_only=True)
    parts = max(_slot_partitions(days), int(days.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    starts = (_starts_by_day(run_events, tol).withColumnRenamed("day", "start_day").repartition(parts, "task_key", "start_day")
              .groupBy("task_key", "start_day").agg(F.collect_set("sec").alias("starts")))
    offered = (days.repartition(parts, ci_key("task_uid"), "day")
               .join(starts, (ci_key("task_uid") == F.col("task_key")) & (F.col("day") == F.col("start_day")), "left"))
    chunks = _slot_chunks(offered, "starts")
    met = F.flatten(F.array_compact(F.transform("starts", lambda sec: _met_slots(sec, "lo", "size", tol))))
    every = F.sequence(F.lit(0), F.col("size").cast("int") - 1)
    missed = F.when(F.col("starts").isNull(), every).otherwise(F.array_except(every, met))
    return (chunks.select("task_uid", "day", "lo", "step", F.explode(missed).alias("slot"))
            .select("task_uid", _slot_time(F.col("lo") + F.col("slot") * F.col("step")).alias("scheduled_at")))


def run_start_delays(tasks: DataFrame, run_events: DataFrame, from_date, to_date,
                     tolerance_seconds: int = 60, accuracy: int = 10_000) -> DataFrame:
    """Per enabled task: its slots, the slots met by a start, and how late the first such start came.

    Slots are met as in ``missed_runs``.  A met slot's delay is the time from
    the slot to its earliest matching start, in seconds.  Returns
    ``(task_uid, slots, met_slots, p50_delay_seconds, p95_delay_seconds,
    max_delay_seconds)``; a task with no met slot has null delays.  Only met
    slots are listed, from the starts that meet them.  Each task's slot count
    comes from its schedule arithmetic (``schedule_slot_counts``).
    The percentiles are bounded sketches merged across partitions.
    """
    tol = int(tolerance_seconds)
    days = _schedule_days(tasks, from_date, to_date, enabled_only=True).withColumn("task_key", ci_key("task_uid"))
    firsts = (days.join(_starts_by_day(run_events, tol), ["task_key", "day"])
              .select("task_uid", "day", "first", "step", "started_at", F.explode(_met_slots(F.col("sec"), "first", "n", tol)).alias("slot"))
              .groupBy("task_uid", _slot_time(F.col("first") + F.col("slot") * F.col("step")).alias("scheduled_at"))
              .agg(F.min("started_at").alias("first_start")))
    delay = F.timestamp_diff("MICROSECOND", F.col("scheduled_at"), F.col("first_start")) / F.lit(1e6)
    met = (firsts.groupBy("task_uid")
           .agg(F.count(F.lit(1)).alias("met_slots"),
                F.percentile_approx(delay, [0.5, 0.95], accuracy).alias("p"),
                F.max(delay).alias("max_delay_seconds")))
    planned = schedule_slot_counts(tasks, from_date, to_date, enabled_only=True)
    return (planned.join(met, "task_uid", "left")
            .select("task_uid", "slots",
                    F.coalesce(F.col("met_slots"), F.lit(0)).cast("long").alias("met_slots"),
                    F.col("p")[0].cast("double").alias("p50_delay_seconds"),
                    F.col("p")[1].cast("double").alias("p95_delay_seconds"),
                    F.col("max_delay_seconds").cast("double").alias("max_delay_seconds")))
