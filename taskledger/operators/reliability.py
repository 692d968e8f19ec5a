"""Questions after a failure: outages, crashes, who was told, and which task version was to blame.

One task may own a large share of all runs.  Results that depend on the order of a task's runs are therefore put
together from slices of its history: each slice is summed up on its own, and a running total over the few
slices of a task tells each of them what went before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskledger.functions import ci_key, epoch_micros, instant, name_key
from taskledger.operators import runs
from taskledger.operators.changes import distinct_changes

# Execution ids, and seconds of time, that one slice of a task's history spans.
SLICE_IDS = 50_000
SLICE_SECONDS = 3600


def _seconds(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(1e6)


def _sliced(log: DataFrame) -> DataFrame:
    """Log rows with a case-blind ``task_uid`` and their ``slice`` of execution ids."""
    return log.withColumn("task_uid", ci_key("task_uid")).withColumn(
        "slice", F.col("execution_id") - F.pmod("execution_id", F.lit(SLICE_IDS)))


def failure_incidents(executions: DataFrame) -> DataFrame:
    """Each task's outages: an unbroken series of failed runs, up to the next successful one.

    Finished runs count in the order of their ids; open ones neither count nor interrupt.  Returns ``task_uid``,
    ``first_execution_id``, ``failed_runs``, ``failed_at`` (end of the first failed run), ``recovered_at`` (end of
    the successful run after the last), ``downtime_seconds`` and ``first_message``.

    A run's series is numbered by the successful runs before it, and the successful run that ends a series
    belongs to it too, so one aggregation with partial results finds all series, however long.
    """
    finished = _sliced(executions.where(F.col("end_date_time").isNotNull()))
    ok = (~F.coalesce(F.col("is_error"), F.lit(False))).cast("long")
    earlier = Window.partitionBy("task_uid").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (finished.groupBy("task_uid", "slice").agg(F.sum(ok).alias("n"))
              .select(F.col("task_uid").alias("task"), F.col("slice").alias("in_slice"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    here = Window.partitionBy("task_uid", "slice").orderBy("execution_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = finished.withColumn("here", F.coalesce(F.sum(ok).over(here), F.lit(0)))
    numbered = numbered.join(before, F.col("task_uid").eqNullSafe(F.col("task")) & (F.col("slice") == F.col("in_slice")))
    failed_id = F.when(F.col("is_error"), F.col("execution_id"))
    series = numbered.groupBy("task_uid", (F.col("before") + F.col("here")).alias("series")).agg(
        F.min(failed_id).alias("first_execution_id"), F.count(failed_id).alias("failed_runs"),
        F.min_by("end_date_time", failed_id).alias("failed_at"),
        F.max(F.when(~F.coalesce("is_error", F.lit(False)), F.col("end_date_time"))).alias("recovered_at"),
        F.min_by("result_message", failed_id).alias("first_message"))
    return series.where("failed_runs > 0").select(
        "task_uid", "first_execution_id", "failed_runs", "failed_at", "recovered_at",
        _seconds("failed_at", "recovered_at").alias("downtime_seconds"), "first_message")


def crashed_runs(executions: DataFrame, live: DataFrame) -> DataFrame:
    """Open log rows whose ``execution_id`` no session of ``live`` runs, however recently they started.

    ``next_start`` is the start of the task's next run by execution id, null if it has not run since.
    """
    log = _sliced(executions).select("execution_id", "task_uid", "slice", "start_date_time", "end_date_time")
    later = Window.partitionBy("task_uid").orderBy("slice")
    after = (log.groupBy("task_uid", "slice").agg(F.min_by("start_date_time", "execution_id").alias("first"))
             .select(F.col("task_uid").alias("task"), F.col("slice").alias("in_slice"), F.lead("first").over(later).alias("after")))
    here = Window.partitionBy("task_uid", "slice").orderBy("execution_id")
    gone = (log.withColumn("next", F.lead("start_date_time").over(here)).where(F.col("end_date_time").isNull())
            .join(live.select("execution_id").distinct(), "execution_id", "left_anti"))
    return (gone.join(after, F.col("task_uid").eqNullSafe(F.col("task")) & (F.col("slice") == F.col("in_slice")), "left")
            .select("execution_id", "task_uid", "start_date_time", F.coalesce("next", "after").alias("next_start")))


def failure_digest(executions: DataFrame, tasks: DataFrame, operators: DataFrame) -> DataFrame:
    """Failure mails gathered by recipient, day and task, and whether they reach anybody.

    ``delivery`` is ``send`` if an enabled row of ``operators`` has the recipient's name, ``disabled`` if only
    disabled ones have it and ``unregistered`` if none has.  Names compare ignoring case and trailing blanks.
    """
    mails = runs.route_notifications(executions, tasks).where("channel = 'email'")
    log = executions.select("execution_id", ci_key("task_uid").alias("task_uid"), F.col("end_date_time").cast("date").alias("day"))
    daily = (mails.join(log, "execution_id").groupBy(name_key("recipient").alias("recipient"), "day", "task_uid")
             .agg(F.count("*").alias("failures"), F.max_by("message", "execution_id").alias("last_message")))
    enabled = F.when(F.col("is_enabled"), F.col("name"))
    known = operators.groupBy(name_key("name").alias("recipient")).agg(
        F.min_by("email_address", enabled).alias("address"), F.count(enabled).alias("enabled"))
    names = runs.task_flags(tasks, "identifier").withColumnRenamed("task_key", "task_uid")
    sent = F.col("enabled") > 0
    return (daily.join(names, "task_uid", "left").join(known, "recipient", "left")
            .select("recipient", "day", "task_uid", "identifier", "failures", "last_message",
                    F.when(sent, "send").when(F.col("enabled") == 0, "disabled").otherwise("unregistered").alias("delivery"),
                    F.when(sent, F.col("address")).alias("email_address")))


def runs_by_task_version(log: DataFrame, changes: DataFrame, tasks: DataFrame) -> DataFrame:
    """Runs, failures and mean duration of each task version, by the version in force when a run started.

    That is the task's last change at or before the start (by ``change_ts``, then ``seq``), else its row in
    ``tasks`` (``snapshot``), else ``unknown``.  Runs after a delete count under the delete.

    Runs and changes are merged in the order of time, hour by hour, and the last change of each hour is carried
    on to the task's later hours, so a busy task is spread over as many tasks of the job as it has hours.
    """
    hour = F.floor(epoch_micros(F.col("at")) / F.lit(SLICE_SECONDS * 1_000_000)).alias("hour")
    version = F.struct(F.col("change_ts").alias("version_start"), F.col("seq").alias("version_seq"), F.lower(F.trim("op")).alias("op"))
    moves = distinct_changes(changes).select("task_key", F.col("change_ts").alias("at"), version.alias("version"))
    moves = moves.select("*", hour)
    earlier = Window.partitionBy("task_key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    started = log.select(ci_key("task_uid").alias("task_key"), F.col("start_date_time").alias("at"), "is_error",
                         _seconds("start_date_time", "end_date_time").alias("seconds")).select("*", hour)
    both = started.withColumn("run", F.lit(True)).unionByName(moves, allowMissingColumns=True)
    carried = (both.groupBy("task_key", "hour").agg(F.max("version").alias("last"))
               .select(F.col("task_key").alias("task"), F.col("hour").alias("in_hour"),
                       F.last("last", ignorenulls=True).over(earlier).alias("carried")))
    # Of rows at the same instant, changes come first.
    so_far = (Window.partitionBy("task_key", "hour").orderBy("at", F.col("run").asc_nulls_first(), "version")
              .rowsBetween(Window.unboundedPreceding, 0))
    placed = both.withColumn("here", F.last("version", ignorenulls=True).over(so_far)).where("run")
    placed = placed.join(carried, F.col("task_key").eqNullSafe(F.col("task")) & (F.col("hour") == F.col("in_hour")), "left")
    counts = placed.groupBy("task_key", F.coalesce("here", "carried").alias("v")).agg(
        F.count("*").alias("runs"), F.count("seconds").alias("finished_runs"), F.count_if("is_error").alias("failures"),
        F.avg("seconds").alias("avg_duration_seconds"))
    stored = tasks.groupBy(ci_key("task_uid").alias("task_key")).agg(F.min_by("sys_start_time", "task_uid").alias("stored"),
                                                                    F.lit(True).alias("known"))
    return counts.join(stored, "task_key", "left").select(
        F.col("task_key").alias("task_uid"),
        F.when(F.col("v").isNotNull(), F.col("v.op")).when(F.col("known"), "snapshot").otherwise("unknown").alias("version"),
        F.col("v.version_seq").alias("version_seq"),
        F.when(F.col("v").isNotNull(), F.col("v.version_start")).otherwise(F.col("stored")).alias("version_start"),
        "runs", "finished_runs", "failures", "avg_duration_seconds")


def schedule_load_forecast(tasks: DataFrame, executions: DataFrame, day: str) -> DataFrame:
    """For each minute of ``day``, how many runs will start and how many will be open on average.

    Every slot of an enabled task is one run, expected to last as long as the task's finished runs did on average
    (0 if none finished) and cut at midnight.  A run adds to a table of differences at its first and last
    minute only, and running totals over the day's 1440 minutes give the load, so a long run costs no more
    than a short one.
    """
    lasting = executions.where(F.col("end_date_time").isNotNull()).groupBy(ci_key("task_uid").alias("task_key")).agg(
        F.greatest(F.avg(_seconds("start_date_time", "end_date_time")), F.lit(0.0)).alias("seconds"))
    midnight = F.lit(day).cast("timestamp_ntz")
    slots = (runs.expand_schedules(tasks, day, day, enabled_only=True)
             .groupBy(ci_key("task_uid").alias("task_key"), "scheduled_at").agg(F.count("*").alias("n"))
             .join(lasting, "task_key", "left"))
    start = F.timestamp_diff("SECOND", midnight, F.col("scheduled_at")).cast("double")
    spans = slots.select("n", start.alias("start"),
                         F.least(start + F.coalesce("seconds", F.lit(0.0)), F.lit(86400.0)).alias("end"))
    edges = spans.select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.col("n").alias("n"), F.col("n").alias("starts")),
        F.struct(F.col("end").alias("at"), (-F.col("n")).alias("n"), F.lit(0).cast("long").alias("starts")))).alias("e")).select("e.*")
    minute = F.floor(F.col("at") / 60)
    changes = edges.groupBy(minute.alias("minute")).agg(
        F.sum("starts").alias("starts"), F.sum("n").alias("more"), F.sum(F.col("n") * ((minute + 1) * 60 - F.col("at"))).alias("partial"))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    load = (F.coalesce("partial", F.lit(0.0)) + 60 * F.coalesce(F.sum("more").over(earlier), F.lit(0))) / 60
    return (tasks.sparkSession.range(1440).withColumnRenamed("id", "minute").join(changes, "minute", "left")
            .select(F.timestamp_add("MINUTE", F.col("minute"), midnight).alias("minute_start"),
                    F.coalesce("starts", F.lit(0)).cast("long").alias("starts"), load.alias("expected_open")))


def log_until(executions: DataFrame, run_events: DataFrame, moment) -> DataFrame:
    """The execution log as it stood at ``moment``: stored runs, and those that ``run_events`` from before it add or finish."""
    known = run_events.where(F.col("event_ts") < instant(moment))
    closed = runs.close_open_executions(executions, known)
    columns = closed.columns
    stored = executions.select(*columns).join(closed.select("execution_id"), "execution_id", "left_anti")
    new = runs.build_execution_log(known).join(executions.select("execution_id"), "execution_id", "left_anti")
    return stored.unionByName(closed).unionByName(new.select(*columns))


def catch_up_after_outage(tasks: DataFrame, log: DataFrame, down, up) -> DataFrame:
    """Enabled tasks that an outage from ``down`` until ``up`` cut off or made miss their slots.

    ``log`` is the execution log at ``down``.  Returns ``task_uid``, ``identifier``, ``missed_slots`` (from ``down`` up to but
    not including ``up``), ``interrupted_execution_id`` (the task's last run, if it has not ended), ``last_success`` and
    ``next_slot`` (the first at or after ``up``).  Slots are counted from each schedule's arithmetic, not listed, so
    a long outage costs no more than a short one.
    """
    last = F.max_by(F.struct("execution_id", "end_date_time"), F.struct("start_date_time", "execution_id"))
    ended_well = F.when(~F.coalesce("is_error", F.lit(False)), F.col("end_date_time"))
    history = log.groupBy(ci_key("task_uid").alias("task_key")).agg(last.alias("last"), F.max(ended_well).alias("last_success"))
    live = runs.daily_slots(tasks.where(~F.col("is_deleted") & F.col("is_enabled")), "identifier")

    def slots_before(moment: Column) -> tuple[Column, Column]:
        """The day of ``moment``, and how many of the day's slots lie before it."""
        day = F.date_trunc("DAY", moment).cast("timestamp_ntz")
        second = F.ceil(F.timestamp_diff("MICROSECOND", day, moment) / F.lit(1e6))
        return day, F.least(F.greatest(F.ceil((second - F.col("first")) / F.col("step")), F.lit(0)), F.col("slots"))

    (day_down, before_down), (day_up, before_up) = slots_before(instant(down)), slots_before(instant(up))
    missed = F.timestamp_diff("DAY", day_down, day_up) * F.col("slots") + before_up - before_down
    later_today = F.timestamp_add("SECOND", F.col("first") + before_up * F.col("step"), day_up)
    next_slot = F.when(before_up < F.col("slots"), later_today).otherwise(
        F.timestamp_add("SECOND", F.col("first"), F.timestamp_add("DAY", F.lit(1), day_up)))
    interrupted = F.when(F.col("last.end_date_time").isNull(), F.col("last.execution_id"))
    return (live.join(history, live["task_key"] == history["task_key"], "left").select(
        "task_uid", "identifier", F.coalesce(missed, F.lit(0)).cast("long").alias("missed_slots"),
        interrupted.alias("interrupted_execution_id"), "last_success", next_slot.alias("next_slot"))
        .where("missed_slots > 0 or interrupted_execution_id is not null"))
