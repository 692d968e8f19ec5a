"""Monitoring queries over live sessions and the execution log.

The execution log is the largest table and one task (a high-frequency probe)
may own a large share of its rows.  Every per-task result here is therefore an
aggregation with map-side partial results (``max_by``, counts,
``percentile_approx``) or a top-k window that Spark limits before the shuffle;
no operator gathers a task's whole history into one task.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskledger.functions import boundary_seconds, ci_key, epoch_micros, guid_or_null, instant, is_guid, is_json_object
from taskledger.functions.json import STRICT_JSON

TAG_SCHEMA = "i string, t string, e long"


def currently_executing(requests: DataFrame, instance_id: str) -> DataFrame:
    """Decode binary session tags into ``(instance_id, task_uid, execution_id, session_id)``.

    A tag is UTF-8 JSON ``{"i": instance, "t": task uid, "e": execution id}``
    padded with NUL bytes.  Null, all-NUL, invalid UTF-8, non-JSON, other
    instances' and malformed-uid tags are dropped without an error.
    """
    text = F.expr("try_validate_utf8(cast(context_info as string))")
    text = F.regexp_replace(text, "\u0000+$", "")
    tag = F.when(is_json_object(text), F.from_json(text, TAG_SCHEMA, STRICT_JSON))
    decoded = requests.select("session_id", tag.alias("tag"))
    return (decoded
            .where((F.lower(F.trim(F.col("tag.i"))) == F.lit(instance_id.lower()))
                   & is_guid(F.col("tag.t")) & F.col("tag.e").isNotNull())
            .select(F.lower(F.trim(F.col("tag.i"))).alias("instance_id"),
                    guid_or_null(F.col("tag.t")).alias("task_uid"),
                    F.col("tag.e").alias("execution_id"),
                    F.col("session_id")))


def task_names(tasks: DataFrame) -> DataFrame:
    """One ``(task_key, identifier)`` row per case-blind uid."""
    return (tasks.select(ci_key("task_uid").alias("task_key"), "identifier", "task_uid")
            .groupBy("task_key")
            .agg(F.min_by("identifier", "task_uid").alias("identifier")))


def running_task_report(requests: DataFrame, tasks: DataFrame, executions: DataFrame,
                        instance_id: str, now) -> DataFrame:
    """For each running execution: start, elapsed seconds, task name, and the task's last other run.

    "Last other run" is the task's highest-numbered execution other than the
    running one, even if it is newer or still open.  Only the two highest ids
    of each running task are needed, so the log is first reduced to the
    running tasks (a semi join against the small set of live sessions) and
    then to a top-2 per task, which Spark limits on each map partition before
    the shuffle.
    """
    now_ts = instant(now)
    running = currently_executing(requests, instance_id)
    log = executions.select("execution_id", ci_key("task_uid").alias("task_key"),
                            "start_date_time", "end_date_time", "is_error")
    names = task_names(tasks)
    current = (running.select("execution_id", F.col("task_uid").alias("task_key"))
               .join(log.drop("task_key"), "execution_id", "inner")
               .join(names, "task_key", "inner"))
    running_keys = current.select("task_key").distinct()
    ranked = (log.join(running_keys, "task_key", "left_semi")
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("task_key").orderBy(F.col("execution_id").desc())))
              .where(F.col("rank") <= 2))
    top2 = (ranked.groupBy("task_key")
            .agg(F.max_by(F.struct("execution_id", "start_date_time", "end_date_time", "is_error"),
                          F.when(F.col("rank") == 1, 1)).alias("r1"),
                 F.max_by(F.struct("execution_id", "start_date_time", "end_date_time", "is_error"),
                          F.when(F.col("rank") == 2, 1)).alias("r2")))
    joined = current.join(top2, "task_key", "left")
    last = F.when(F.col("r1.execution_id") != F.col("execution_id"), F.col("r1")).otherwise(F.col("r2"))
    return (joined.select(
        "execution_id", "start_date_time",
        boundary_seconds(F.col("start_date_time"), now_ts).alias("duration_seconds"),
        "identifier", last.alias("last"))
        .select("execution_id", "start_date_time", "duration_seconds", "identifier",
                F.col("last.start_date_time").alias("last_start_time"),
                boundary_seconds(F.col("last.start_date_time"), F.col("last.end_date_time"))
                .alias("last_duration_seconds"),
                F.col("last.is_error").alias("last_is_error")))


def last_run_per_task(executions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each task's most recent logged run (highest execution id) and its outcome."""
    keyed = executions.withColumn("task_uid", ci_key("task_uid"))
    last_ids = keyed.groupBy("task_uid").agg(F.max("execution_id").alias("execution_id"))
    latest = (keyed.join(last_ids, ["task_uid", "execution_id"], "left_semi")
              .select("task_uid", F.struct("execution_id", "start_date_time", "end_date_time",
                                           "is_error", "result_message").alias("r")))
    names = task_names(tasks).withColumnRenamed("task_key", "task_uid")
    status = (F.when(F.col("r.end_date_time").isNull(), "running")
              .when(F.col("r.is_error"), "failed").otherwise("succeeded"))
    return (latest.join(names, "task_uid", "left")
            .select("task_uid", "identifier",
                    F.col("r.execution_id").alias("execution_id"),
                    F.col("r.start_date_time").alias("start_date_time"),
                    status.alias("status"),
                    boundary_seconds(F.col("r.start_date_time"), F.col("r.end_date_time"))
                    .alias("duration_seconds"),
                    F.col("r.result_message").alias("result_message")))


def hung_runs(executions: DataFrame, now, limit_hours: float = 6) -> DataFrame:
    """Log rows still open more than ``limit_hours`` after their start."""
    now_ts = instant(now)
    cutoff = now_ts - F.expr(f"make_dt_interval(0, 0, 0, {float(limit_hours) * 3600})")
    return (executions
            .where(F.col("end_date_time").isNull() & (F.col("start_date_time") < cutoff))
            .select("execution_id", ci_key("task_uid").alias("task_uid"), "start_date_time",
                    boundary_seconds(F.col("start_date_time"), now_ts).alias("open_seconds")))


def _duration_seconds() -> Column:
    return (F.timestamp_diff("MILLISECOND", F.col("start_date_time"), F.col("end_date_time"))
            / F.lit(1000.0))


def task_run_stats(executions: DataFrame) -> DataFrame:
    """Per task: runs, failures, open runs, first and last start, mean and max duration."""
    finished = F.col("end_date_time").isNotNull()
    duration = F.when(finished, _duration_seconds())
    return (executions
            .groupBy(ci_key("task_uid").alias("task_uid"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("is_error")).alias("failures"),
                 F.count_if(~finished).alias("open_runs"),
                 F.min("start_date_time").alias("first_start"),
                 F.max("start_date_time").alias("last_start"),
                 F.avg(duration).alias("avg_duration_seconds"),
                 F.max(duration).alias("max_duration_seconds")))


def run_duration_percentiles(executions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of finished-run duration per task.

    ``percentile_approx`` keeps a bounded sketch per task and merges partial
    sketches after the shuffle, so a task with billions of runs costs the same
    memory as a small one.  The rank error is at most ``1 / accuracy`` of the
    task's run count.
    """
    finished = executions.where(F.col("end_date_time").isNotNull())
    return (finished
            .groupBy(ci_key("task_uid").alias("task_uid"))
            .agg(F.count(F.lit(1)).alias("finished_runs"),
                 F.percentile_approx(_duration_seconds(), [0.5, 0.95], accuracy).alias("p"))
            .select("task_uid", "finished_runs",
                    F.col("p")[0].cast("double").alias("p50_seconds"),
                    F.col("p")[1].cast("double").alias("p95_seconds")))


def orphan_executions(executions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Logged runs of tasks missing from the task table: run count and last start per uid."""
    per_task = (executions
                .groupBy(ci_key("task_uid").alias("task_uid"))
                .agg(F.count(F.lit(1)).alias("runs"), F.max("start_date_time").alias("last_start")))
    keys = tasks.select(ci_key("task_uid").alias("task_uid"))
    return per_task.join(keys, "task_uid", "left_anti")


def failure_streaks(executions: DataFrame) -> DataFrame:
    """Per task, the number of consecutive failed runs at the end of its log.

    Finished runs are read in descending execution id; the streak counts
    errors before the first success.  Two aggregations replace an ordered scan
    of each task's history: the highest successful id per task, then the
    errors above it.  The first is stored, so that the join to it can split
    the rows of a very busy task.
    """
    finished = (executions.where(F.col("end_date_time").isNotNull())
                .select(ci_key("task_uid").alias("task_uid"), "execution_id", "is_error",
                        "result_message"))
    last_success = (finished.groupBy("task_uid")
                    .agg(F.max(F.when(~F.col("is_error"), F.col("execution_id"))).alias("last_ok"))
                    .checkpoint())
    errors = finished.where(F.col("is_error"))
    return (errors.join(last_success, "task_uid", "inner")
            .where(F.col("last_ok").isNull() | (F.col("execution_id") > F.col("last_ok")))
            .groupBy("task_uid")
            .agg(F.count(F.lit(1)).alias("streak"),
                 F.max_by("result_message", "execution_id").alias("last_error_message")))


def overlapping_runs(executions: DataFrame, now) -> DataFrame:
    """Runs that started while their task's previous run was still open, and for how long both were.

    A task's runs are ordered by start, then execution id.  The previous run is
    found within each task and day; only the first run of a day looks it up
    among the days' last runs, so a very busy task is spread over its days.
    """
    runs = executions.select(ci_key("task_uid").alias("task_uid"), F.to_date("start_date_time").alias("day"),
                             F.struct("start_date_time", "execution_id", "end_date_time").alias("run"))
    within = Window.partitionBy("task_uid", "day").orderBy("run.start_date_time", "run.execution_id")
    days = Window.partitionBy("task_uid").orderBy("day")
    lasts = (runs.groupBy("task_uid", "day").agg(F.max("run").alias("last"))
             .select("task_uid", "day", F.lag("last").over(days).alias("day_before")))
    pairs = (runs.withColumn("previous", F.lag("run").over(within)).join(lasts, ["task_uid", "day"])
             .withColumn("previous", F.coalesce("previous", "day_before")).where(F.col("previous").isNotNull()))
    start, end, previous_end = (F.col(c) for c in ("run.start_date_time", "run.end_date_time", "previous.end_date_time"))
    both_end = F.least(F.coalesce(end, instant(now)), F.coalesce(previous_end, instant(now)))
    return (pairs.where(previous_end.isNull() | (previous_end > start))
            .select("task_uid", F.col("run.execution_id").alias("execution_id"), start.alias("start_date_time"),
                    F.col("previous.execution_id").alias("previous_execution_id"),
                    F.col("previous.start_date_time").alias("previous_start"), previous_end.alias("previous_end"),
                    F.greatest(F.lit(0.0), (epoch_micros(both_end) - epoch_micros(start)) / 1e6)
                    .alias("overlap_seconds")))


def operator_coverage(tasks: DataFrame, operators: DataFrame) -> DataFrame:
    """Per notification recipient named by live tasks: task count and whether it is registered."""
    used = (tasks.where(~F.col("is_deleted"))
            .groupBy("notify_operator").agg(F.count(F.lit(1)).alias("task_count")))
    registered = operators.select(F.lower(F.rtrim("name")).alias("op_key")).distinct()
    return (used.join(registered, F.lower(F.rtrim(used["notify_operator"])) == registered["op_key"], "left")
            .select("notify_operator", "task_count",
                    F.col("op_key").isNotNull().alias("is_registered")))


def concurrent_runs(executions: DataFrame) -> DataFrame:
    """Per minute with a start or end: runs open at its first instant, the peak within it, starts and ends.

    A run is open over ``[start, end)``; a run with no end stays open.  This
    is a sweep over +1 / -1 events, done as prefix sums at three levels so no
    window holds more than a bounded partition: events are first summed per
    timestamp (a minute holds at most 60,000 distinct millisecond times,
    whatever the number of runs), minutes are summed within their day (1,440
    at most), and only the one-row-per-day table takes a window over all
    days.  A long-open run costs two events, not one row per minute.
    """
    minute_of = F.floor(epoch_micros(F.col("ts")) / F.lit(60_000_000)).cast("long")
    events = (executions.select(F.col("start_date_time").alias("ts"), F.lit(1).alias("d"))
              .unionByName(executions.where(F.col("end_date_time").isNotNull())
                           .select(F.col("end_date_time").alias("ts"), F.lit(-1).alias("d"))))
    # Every later step reads the per-timestamp sums; checkpointing them (to the
    # session's checkpoint folder) keeps the log from being scanned and
    # aggregated once per step.
    per_ts = (events.groupBy("ts")
              .agg(F.sum("d").alias("d"), F.count_if(F.col("d") > 0).alias("starts"),
                   F.count_if(F.col("d") < 0).alias("ends"))
              .withColumn("minute_id", minute_of)
              .checkpoint())
    per_minute = (per_ts.groupBy("minute_id")
                  .agg(F.sum("d").alias("net"), F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
                  .withColumn("day_id", F.floor(F.col("minute_id") / F.lit(1440)).cast("long")))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = (per_minute.groupBy("day_id").agg(F.sum("net").alias("day_net"))
            .withColumn("day_carry", F.coalesce(F.sum("day_net").over(before.orderBy("day_id")), F.lit(0)))
            .select("day_id", "day_carry"))
    minutes = (per_minute.join(days, "day_id")
               .withColumn("carry", F.col("day_carry") + F.coalesce(
                   F.sum("net").over(before.partitionBy("day_id").orderBy("minute_id")), F.lit(0)))
               .select("minute_id", "carry", "starts", "ends"))
    upto = Window.partitionBy("minute_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    levels = (per_ts.select("minute_id", "ts", "d").join(minutes.select("minute_id", "carry"), "minute_id")
              .withColumn("level", F.col("carry") + F.sum("d").over(upto))
              .withColumn("at_start", F.col("ts") == F.timestamp_add(
                  "MINUTE", F.col("minute_id"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))))
    peaks = levels.groupBy("minute_id").agg(
        F.max("level").alias("peak"),
        F.max(F.when(F.col("at_start"), F.col("level"))).alias("level_at_start"))
    open_at_start = F.coalesce(F.col("level_at_start"), F.col("carry"))
    return (minutes.join(peaks, "minute_id").select(
        F.timestamp_add("MINUTE", F.col("minute_id"),
                        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("minute"),
        open_at_start.cast("long").alias("open_at_start"),
        F.greatest(F.col("peak"), open_at_start).cast("long").alias("peak_open"),
        F.col("starts").cast("long").alias("starts"), F.col("ends").cast("long").alias("ends")))


def error_summary(executions: DataFrame) -> DataFrame:
    """Per task and error number: failures, first and last start, and the latest message.

    The number is the leading ``<number> - `` of the result message; a
    failure whose message has none, or no message, counts under a null
    number.  One aggregation with map-side partial results; only the latest
    message of each group is kept, never the group's messages.
    """
    number = F.regexp_extract(F.col("result_message"), r"^\s*(-?\d+) - ", 1)
    failed = executions.where(F.col("is_error")).select(
        ci_key("task_uid").alias("task_uid"),
        F.when(number != "", number).try_cast("int").alias("error_number"),
        "execution_id", "start_date_time", "result_message")
    return (failed.groupBy("task_uid", "error_number")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.min("start_date_time").alias("first_seen"),
                 F.max("start_date_time").alias("last_seen"),
                 F.max_by("result_message", "execution_id").alias("last_message")))
