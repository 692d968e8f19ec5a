"""Monitoring jobs: live executions and execution-log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskledger.operators import monitor
from taskledger.plans import params
from taskledger.sources.tables import read_table


def currently_executing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Executions this instance is running now, decoded from live session tags."""
    return monitor.currently_executing(read_table(spark, base_dir, "requests"), params.INSTANCE_ID)


CURRENTLY_EXECUTING_SQL = """
with tags as (
  select session_id,
         try(rtrim(decode(context_info), chr(0))) as txt
  from requests
), parsed as (
  select session_id, txt,
         json_extract_string(txt, '$.i') as i,
         json_extract_string(txt, '$.t') as t,
         json_extract(txt, '$.e') as e
  from tags where txt is not null and json_valid(txt) and json_type(txt) = 'OBJECT'
)
select lower(trim(i)) as instance_id, lower(trim(t)) as task_uid,
       cast(e as bigint) as execution_id, session_id
from parsed
where lower(trim(i)) = '3f6c2a9e-81d4-4b7a-9c15-7e0d2b6a4f18'
  and regexp_full_match(trim(t), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
  and json_type(e) in ('UBIGINT', 'BIGINT')
"""


def running_task_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running executions with elapsed time and how each task's last other run went."""
    return monitor.running_task_report(
        read_table(spark, base_dir, "requests"), read_table(spark, base_dir, "tasks"),
        read_table(spark, base_dir, "executions"), params.INSTANCE_ID, params.SNAPSHOT_AT)


RUNNING_TASK_REPORT_SQL = f"""
with cur as ({CURRENTLY_EXECUTING_SQL}),
x as (select *, lower(trim(task_uid)) as k from executions),
t as (select lower(trim(task_uid)) as k, min(identifier) as identifier from tasks group by 1)
select c.execution_id, x.start_date_time,
       epoch(date_trunc('second', timestamp '2024-02-01 00:00:00'))::bigint
         - epoch(date_trunc('second', x.start_date_time))::bigint as duration_seconds,
       t.identifier,
       l.start_date_time as last_start_time,
       (epoch(date_trunc('second', l.end_date_time)) - epoch(date_trunc('second', l.start_date_time)))::bigint
         as last_duration_seconds,
       l.is_error as last_is_error
from cur c
join x on x.execution_id = c.execution_id
join t on t.k = x.k
left join lateral (
  select * from x x2 where x2.k = x.k and x2.execution_id <> c.execution_id
  order by x2.execution_id desc limit 1
) l on true
"""


def last_run_per_task(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each task's most recent logged run and its outcome."""
    return monitor.last_run_per_task(read_table(spark, base_dir, "executions"),
                                     read_table(spark, base_dir, "tasks"))


LAST_RUN_PER_TASK_SQL = """
with x as (
  select *, lower(trim(task_uid)) as k,
         row_number() over (partition by lower(trim(task_uid)) order by execution_id desc) as rn
  from executions
), t as (select lower(trim(task_uid)) as k, min(identifier) as identifier from tasks group by 1)
select x.k as task_uid, t.identifier, x.execution_id, x.start_date_time,
       case when x.end_date_time is null then 'running' when x.is_error then 'failed' else 'succeeded' end as status,
       (epoch(date_trunc('second', x.end_date_time)) - epoch(date_trunc('second', x.start_date_time)))::bigint
         as duration_seconds,
       x.result_message
from x left join t on t.k = x.k
where x.rn = 1
"""


def hung_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log rows open long after their start: probably hung or crashed."""
    return monitor.hung_runs(read_table(spark, base_dir, "executions"), params.SNAPSHOT_AT,
                             params.HUNG_AFTER_HOURS)


HUNG_RUNS_SQL = """
select execution_id, lower(trim(task_uid)) as task_uid, start_date_time,
       (epoch(timestamp '2024-02-01 00:00:00') - epoch(date_trunc('second', start_date_time)))::bigint
         as open_seconds
from executions
where end_date_time is null and start_date_time < timestamp '2024-02-01 00:00:00' - interval 6 hour
"""


def task_run_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-task run, failure and open-run counts and run-duration summary."""
    return monitor.task_run_stats(read_table(spark, base_dir, "executions"))


TASK_RUN_STATS_SQL = """
select lower(trim(task_uid)) as task_uid, count(*) as runs,
       count(*) filter (where is_error) as failures,
       count(*) filter (where end_date_time is null) as open_runs,
       min(start_date_time) as first_start, max(start_date_time) as last_start,
       avg(date_diff('millisecond', start_date_time, end_date_time) / 1000.0) as avg_duration_seconds,
       max(date_diff('millisecond', start_date_time, end_date_time) / 1000.0) as max_duration_seconds
from executions group by 1
"""


def run_duration_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile run duration per task."""
    return monitor.run_duration_percentiles(read_table(spark, base_dir, "executions"))


def orphan_executions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged runs of tasks that are no longer in the task table."""
    return monitor.orphan_executions(read_table(spark, base_dir, "executions"),
                                     read_table(spark, base_dir, "tasks"))


ORPHAN_EXECUTIONS_SQL = """
select lower(trim(task_uid)) as task_uid, count(*) as runs, max(start_date_time) as last_start
from executions
where lower(trim(task_uid)) not in (select lower(trim(task_uid)) from tasks)
group by 1
"""


def failure_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive failed runs at the end of each task's log."""
    return monitor.failure_streaks(read_table(spark, base_dir, "executions"))


FAILURE_STREAKS_SQL = """
with f as (
  select lower(trim(task_uid)) as k, execution_id, is_error, result_message
  from executions where end_date_time is not null
), ok as (select k, max(execution_id) filter (where not is_error) as last_ok from f group by k)
select f.k as task_uid, count(*) as streak, arg_max(f.result_message, f.execution_id) as last_error_message
from f join ok using (k)
where f.is_error and (ok.last_ok is null or f.execution_id > ok.last_ok)
group by f.k
"""


def operator_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notification recipients named by live tasks, with task counts and registration."""
    return monitor.operator_coverage(read_table(spark, base_dir, "tasks"),
                                     read_table(spark, base_dir, "operators"))


OPERATOR_COVERAGE_SQL = """
select t.notify_operator, count(*) as task_count,
       bool_or(o.name is not null) as is_registered
from tasks t
left join (select distinct lower(rtrim(name)) as name from operators) o
  on lower(rtrim(t.notify_operator)) = o.name
where not t.is_deleted
group by t.notify_operator
"""


def concurrent_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute of the log with a start or end: runs open at its start and at its peak."""
    return monitor.concurrent_runs(read_table(spark, base_dir, "executions"))


CONCURRENT_RUNS_SQL = """
with e as (select start_date_time as ts, 1 as d, 1 as s, 0 as f from executions
           union all select end_date_time, -1, 0, 1 from executions where end_date_time is not null),
t as (select ts, sum(d) as d, sum(s) as s, sum(f) as f from e group by ts),
l as (select ts, date_trunc('minute', ts) as m, d, s, f,
             sum(d) over (order by ts rows between unbounded preceding and current row) as lvl from t),
g as (select m, arg_min(case when ts = m then lvl else lvl - d end, ts) as open_at_start,
             max(lvl) as peak, sum(s) as starts, sum(f) as ends from l group by m)
select m as minute, open_at_start::bigint as open_at_start, greatest(peak, open_at_start)::bigint as peak_open,
       starts::bigint as starts, ends::bigint as ends
from g
"""


def error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per task and error number of the logged failures: count, first and last time, latest message."""
    return monitor.error_summary(read_table(spark, base_dir, "executions"))


ERROR_SUMMARY_SQL = r"""
select lower(trim(task_uid)) as task_uid,
       try_cast(nullif(regexp_extract(result_message, '^\s*(-?\d+) - ', 1), '') as int) as error_number,
       count(*) as failures, min(start_date_time) as first_seen, max(start_date_time) as last_seen,
       arg_max_null(result_message, execution_id) as last_message
from executions where is_error group by 1, 2
"""


def overlapping_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs that started while their task's previous run was still open."""
    return monitor.overlapping_runs(read_table(spark, base_dir, "executions"), params.SNAPSHOT_AT)


OVERLAPPING_RUNS_SQL = f"""
select task_uid, execution_id, start_date_time, previous_execution_id, previous_start, previous_end,
  greatest(0.0, (epoch_us(least(coalesce(end_date_time, timestamp '{params.SNAPSHOT_AT}'),
    coalesce(previous_end, timestamp '{params.SNAPSHOT_AT}'))) - epoch_us(start_date_time)) / 1e6) as overlap_seconds
from (select lower(trim(task_uid)) as task_uid, execution_id, start_date_time, end_date_time,
        lag(execution_id) over w as previous_execution_id, lag(start_date_time) over w as previous_start,
        lag(end_date_time) over w as previous_end
      from executions window w as (partition by lower(trim(task_uid)) order by start_date_time, execution_id))
where previous_execution_id is not null and (previous_end is null or previous_end > start_date_time)
"""
