"""Jobs for the questions after a failure, and for the load of the next day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskledger.operators import monitor, reliability, runs
from taskledger.plans import params
from taskledger.plans.monitoring import CURRENTLY_EXECUTING_SQL
from taskledger.plans.runs import BUILD_EXECUTION_LOG_SQL, EXPAND_SCHEDULES_SQL_TEMPLATE, ROUTE_NOTIFICATIONS_SQL
from taskledger.sources.tables import read_table

FORECAST_DAY = "2024-02-01"
OUTAGE = ("2024-02-03 01:00:00", "2024-02-03 05:00:00")


def failure_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each task's outages, from the first failed run to the next success, with the time to recover."""
    return reliability.failure_incidents(read_table(spark, base_dir, "executions"))


FAILURE_INCIDENTS_SQL = """
with x as (select *, lower(trim(task_uid)) as k from executions where end_date_time is not null),
n as (select *, count(*) filter (where not is_error) over (partition by k order by execution_id) as successes from x),
f as (select k, successes, min(execution_id) as first_execution_id, count(*) as failed_runs,
             arg_min(end_date_time, execution_id) as failed_at, max(execution_id) as last_id
      from n where is_error group by 1, 2)
select f.k as task_uid, f.first_execution_id, f.failed_runs, f.failed_at, s.end_date_time as recovered_at,
       epoch_us(s.end_date_time) / 1e6 - epoch_us(f.failed_at) / 1e6 as downtime_seconds, m.result_message as first_message
from f join x m on m.execution_id = f.first_execution_id
left join n s on s.k = f.k and not s.is_error and s.successes = f.successes + 1
"""


def crashed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log rows left open although no live session runs them any more."""
    live = monitor.currently_executing(read_table(spark, base_dir, "requests"), params.INSTANCE_ID)
    return reliability.crashed_runs(read_table(spark, base_dir, "executions"), live)


CRASHED_RUNS_SQL = f"""
with x as (select *, lead(start_date_time) over (partition by lower(trim(task_uid)) order by execution_id) as next_start
           from executions)
select execution_id, lower(trim(task_uid)) as task_uid, start_date_time, next_start from x
where end_date_time is null and execution_id not in (
  select execution_id from ({CURRENTLY_EXECUTING_SQL}) where execution_id is not null)
"""


def failure_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure mails as one daily digest per recipient, with the failures that nobody would be told about."""
    return reliability.failure_digest(read_table(spark, base_dir, "executions"), read_table(spark, base_dir, "tasks"),
                                      read_table(spark, base_dir, "operators"))


FAILURE_DIGEST_SQL = f"""
with o as (select lower(rtrim(name)) as k, bool_or(is_enabled) as live,
                  arg_min(email_address, name) filter (where is_enabled) as address from operators group by 1)
select lower(rtrim(a.recipient)) as recipient, x.end_date_time::date as day, lower(trim(x.task_uid)) as task_uid,
       t.identifier, count(*) as failures, list(a.message order by a.execution_id desc)[1] as last_message,
       case when o.live then 'send' when o.k is not null then 'disabled' else 'unregistered' end as delivery,
       case when o.live then o.address end as email_address
from ({ROUTE_NOTIFICATIONS_SQL}) a join executions x using (execution_id)
join tasks t on lower(trim(t.task_uid)) = lower(trim(x.task_uid)) left join o on o.k = lower(rtrim(a.recipient))
where a.channel = 'email' group by 1, 2, 3, 4, 7, 8
"""


def runs_by_task_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The week's runs by the task version in force when they started, to see which edit did harm."""
    return reliability.runs_by_task_version(runs.build_execution_log(read_table(spark, base_dir, "run_events")),
                                            read_table(spark, base_dir, "task_changes"), read_table(spark, base_dir, "tasks"))


RUNS_BY_TASK_VERSION_SQL = f"""
with x as ({BUILD_EXECUTION_LOG_SQL}),
c as (select lower(trim(task_uid)) as k, change_ts, max(seq) as seq, arg_max(lower(trim(op)), seq) as op
      from task_changes group by 1, 2),
v as (select x.*, c.op, c.seq, c.change_ts from x asof left join c on x.task_uid = c.k and x.start_date_time >= c.change_ts)
select v.task_uid, coalesce(v.op, case when t.task_uid is not null then 'snapshot' else 'unknown' end) as version,
       v.seq as version_seq, coalesce(v.change_ts, t.sys_start_time) as version_start, count(*) as runs,
       count(v.end_date_time) as finished_runs, count(*) filter (where v.is_error) as failures,
       avg((epoch_us(v.end_date_time) - epoch_us(v.start_date_time)) / 1e6) as avg_duration_seconds
from v left join tasks t on lower(trim(t.task_uid)) = v.task_uid group by 1, 2, 3, 4
"""


def schedule_load_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many runs start and are open in each minute of the next day, to spread schedules in time."""
    return reliability.schedule_load_forecast(read_table(spark, base_dir, "tasks"), read_table(spark, base_dir, "executions"),
                                              FORECAST_DAY)


SCHEDULE_LOAD_FORECAST_SQL = f"""
with d as (select lower(trim(task_uid)) as k,
                  greatest(avg((epoch_us(end_date_time) - epoch_us(start_date_time)) / 1e6), 0) as seconds
           from executions where end_date_time is not null group by 1),
s as (select epoch(scheduled_at - timestamp '{FORECAST_DAY}') as a, coalesce(d.seconds, 0) as seconds
      from ({EXPAND_SCHEDULES_SQL_TEMPLATE.format(enabled="and is_enabled", start=FORECAST_DAY, end=FORECAST_DAY)}) x
      left join d on d.k = lower(trim(x.task_uid))),
m as (select a, least(a + seconds, 86400) as b, unnest(generate_series(floor(a / 60)::int, least(floor((a + seconds) / 60), 1439)::int)) as i
      from s),
t as (select i, count(*) filter (where floor(a / 60) = i) as starts,
             sum(greatest(least(b, i * 60 + 60) - greatest(a, i * 60), 0)) / 60 as expected_open from m group by 1)
select timestamp '{FORECAST_DAY}' + to_minutes(r.range) as minute_start, coalesce(t.starts, 0) as starts,
       coalesce(t.expected_open, 0.0) as expected_open
from range(1440) r left join t on t.i = r.range
"""


def catch_up_after_outage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tasks an outage cut off or made miss their slots, and when each runs next by itself."""
    log = reliability.log_until(read_table(spark, base_dir, "executions"), read_table(spark, base_dir, "run_events"), OUTAGE[0])
    return reliability.catch_up_after_outage(read_table(spark, base_dir, "tasks"), log, *OUTAGE)


def _catch_up_sql(down: str, up: str) -> str:
    known = f"(select * from run_events where event_ts < timestamp '{down}')"
    built = BUILD_EXECUTION_LOG_SQL.replace("from run_events", f"from {known}")
    slots = EXPAND_SCHEDULES_SQL_TEMPLATE.format(enabled="and is_enabled", start=down[:10], end="2024-02-05")
    return f"""
with n as ({built}), f as (
  select execution_id, arg_min(event_ts, (event_ts, error_number, error_message)) as finish,
         arg_min(error_number is not null, (event_ts, error_number, error_message)) as failed
  from {known} where lower(trim(kind)) = 'finish' group by 1),
x as (
  select execution_id, lower(trim(task_uid)) as k, start_date_time, coalesce(end_date_time, finish) as ended,
         case when end_date_time is null and finish is not null then failed else is_error end as failed
  from executions left join f using (execution_id)
  union all select execution_id, task_uid, start_date_time, end_date_time, is_error from n
  where execution_id not in (select execution_id from executions)),
h as (select k, arg_max(execution_id, (start_date_time, execution_id)) as last_id, max(ended) filter (where not failed) as last_success
      from x group by 1),
s as (select task_uid, count(*) filter (where scheduled_at >= timestamp '{down}' and scheduled_at < timestamp '{up}') as missed_slots,
             min(scheduled_at) filter (where scheduled_at >= timestamp '{up}') as next_slot from ({slots}) group by 1)
select t.task_uid, t.identifier, coalesce(s.missed_slots, 0) as missed_slots, x.execution_id as interrupted_execution_id,
       h.last_success, s.next_slot
from tasks t left join s using (task_uid) left join h on h.k = lower(trim(t.task_uid))
left join x on x.execution_id = h.last_id and x.ended is null
where not t.is_deleted and t.is_enabled and (coalesce(s.missed_slots, 0) > 0 or x.execution_id is not null)
"""


CATCH_UP_AFTER_OUTAGE_SQL = _catch_up_sql(*OUTAGE)
