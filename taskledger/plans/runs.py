"""Run lifecycle jobs: gating triggers, building the log, alerts, schedules and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskledger.operators import runs
from taskledger.plans import params
from taskledger.sources.tables import read_table

# The week after the snapshot, covered by the run events and triggers.
EVENT_WEEK = ("2024-02-01", "2024-02-07")
# Retention run: the instant and the number of monthly partitions kept.
ROTATE_AT = "2024-02-15 00:00:00"
MONTHS_TO_KEEP = 3


def eligible_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label every trigger as missing_uid, unknown_task, skipped or eligible."""
    return runs.eligible_runs(read_table(spark, base_dir, "triggers"), read_table(spark, base_dir, "tasks"))


ELIGIBLE_RUNS_SQL = """
with t as (select lower(trim(task_uid)) as k, arg_min(is_enabled, task_uid) as is_enabled,
                  arg_min(is_deleted, task_uid) as is_deleted from tasks group by 1)
select g.trigger_id,
  case when g.task_uid is null or trim(g.task_uid) = '' then 'missing_uid'
       when t.k is null then 'unknown_task'
       when not coalesce(t.is_enabled, false) or coalesce(t.is_deleted, false)
            or not coalesce(g.is_writable, false) then 'skipped'
       else 'eligible' end as status
from triggers g left join t on t.k = lower(trim(g.task_uid))
"""


def build_execution_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair the week's start and finish events into execution-log rows."""
    return runs.build_execution_log(read_table(spark, base_dir, "run_events"))


BUILD_EXECUTION_LOG_SQL = """
with e as (select *, lower(trim(kind)) as k from run_events),
s as (
  select execution_id, min(event_ts) as start_ts,
         arg_min(lower(trim(task_uid)), (event_ts, lower(trim(task_uid)))) as task_uid
  from e where k = 'start' group by 1
),
f as (
  select execution_id,
         arg_min((event_ts, error_number, error_message), (event_ts, error_number, error_message)) as r
  from e where k = 'finish' group by 1
)
select s.execution_id, s.task_uid, s.start_ts as start_date_time, f.r[1] as end_date_time,
       coalesce(f.r[2] is not null, false) as is_error,
       case when f.r[2] is not null then cast(f.r[2] as varchar) || ' - ' || f.r[3] end as result_message,
       month(s.start_ts)::int as month_of_year
from s left join f using (execution_id)
"""


def close_open_executions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete open log rows from finish events that arrived later."""
    return runs.close_open_executions(read_table(spark, base_dir, "executions"),
                                      read_table(spark, base_dir, "run_events"))


CLOSE_OPEN_EXECUTIONS_SQL = """
with f as (
  select execution_id,
         arg_min((event_ts, error_number, error_message), (event_ts, error_number, error_message)) as r
  from run_events where lower(trim(kind)) = 'finish' group by 1
)
select x.execution_id, x.task_uid, x.start_date_time, f.r[1] as end_date_time,
       f.r[2] is not null as is_error,
       case when f.r[2] is not null then cast(f.r[2] as varchar) || ' - ' || f.r[3] end as result_message,
       x.month_of_year
from executions x join f using (execution_id)
where x.end_date_time is null
"""


def route_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mail and event-log alerts for the finished runs of the log."""
    return runs.route_notifications(read_table(spark, base_dir, "executions"),
                                    read_table(spark, base_dir, "tasks"))


ROUTE_NOTIFICATIONS_SQL = """
with t as (select lower(trim(task_uid)) as k,
                  arg_min(is_notify_on_failure, task_uid) as notify,
                  arg_min(notify_operator, task_uid) as op,
                  arg_min(notify_level, task_uid) as lvl from tasks group by 1),
r as (
  select x.execution_id, x.result_message, t.op, lower(trim(t.lvl)) as lvl,
         coalesce(x.is_error and t.notify, false) as raised
  from executions x join t on t.k = lower(trim(x.task_uid))
  where x.end_date_time is not null
)
select execution_id, 'email' as channel, op as recipient, result_message as message from r where raised
union all
select execution_id, 'eventlog', null, result_message from r
where case when lvl = 'always' then true when lvl = 'never' then false
           when lvl = 'onsuccess' then not raised else raised end
"""


def rotate_execution_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The execution-log rows kept by the monthly retention rule."""
    return runs.rotate_execution_log(read_table(spark, base_dir, "executions"), ROTATE_AT, MONTHS_TO_KEEP)


ROTATE_EXECUTION_LOG_SQL = """
select * from executions where ((2 - month_of_year) % 12 + 12) % 12 < 3
"""


def expand_schedules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every scheduled run time of live tasks on the first day after the snapshot."""
    day = params.SNAPSHOT_AT[:10]
    return runs.expand_schedules(read_table(spark, base_dir, "tasks"), day, day)


EXPAND_SCHEDULES_SQL_TEMPLATE = """
with p as (
  select task_uid, is_enabled,
    case when lower(trim(frequency)) = 'day' then 86400
         when frequency_interval > 0 and lower(trim(frequency)) = 'hour' then frequency_interval * 3600
         when frequency_interval > 0 and lower(trim(frequency)) = 'minute' then frequency_interval * 60
         when frequency_interval > 0 and lower(trim(frequency)) = 'second' then frequency_interval
    end as step,
    case when regexp_full_match(trim(start_time), '\\d{{1,2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?')
      then cast(split_part(trim(start_time), ':', 1) as int) * 3600
         + cast(split_part(trim(start_time), ':', 2) as int) * 60
         + coalesce(cast(nullif(split_part(split_part(trim(start_time), ':', 3), '.', 1), '') as int), 0)
    end as first
  from tasks where not is_deleted {enabled}
), d as (
  select p.*, unnest(generate_series(date '{start}', date '{end}', interval 1 day)) as day
  from p where step is not null and first is not null
)
select task_uid, day + to_seconds(s) as scheduled_at
from (select task_uid, day, unnest(generate_series(first, 86399, step)) as s from d)
"""

EXPAND_SCHEDULES_SQL = EXPAND_SCHEDULES_SQL_TEMPLATE.format(
    enabled="", start="2024-02-01", end="2024-02-01")


def missed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled slots of the event week at which an enabled task did not start."""
    return runs.missed_runs(read_table(spark, base_dir, "tasks"), read_table(spark, base_dir, "run_events"),
                            *EVENT_WEEK)


MISSED_RUNS_SQL = f"""
with slots as ({EXPAND_SCHEDULES_SQL_TEMPLATE.format(enabled="and is_enabled", start="2024-02-01",
                                                      end="2024-02-07")}),
st as (select distinct lower(trim(task_uid)) as k, event_ts from run_events where lower(trim(kind)) = 'start')
select s.task_uid, s.scheduled_at from slots s
where not exists (
  select 1 from st where st.k = lower(trim(s.task_uid))
    and st.event_ts >= s.scheduled_at and st.event_ts < s.scheduled_at + interval 60 second)
"""


def run_start_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per enabled task over the event week: slots, slots met by a start, and the start delays."""
    return runs.run_start_delays(read_table(spark, base_dir, "tasks"), read_table(spark, base_dir, "run_events"),
                                 *EVENT_WEEK)
