"""Change-feed jobs: newest change per task, applying the feed, deletes and version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskledger.operators import changes, history, quality
from taskledger.plans import params
from taskledger.session import new_work_dir
from taskledger.sources.tables import read_table

_BUSINESS = ("identifier, command, start_time, frequency, frequency_interval, notify_operator, "
             "is_notify_on_failure, is_enabled, is_deleted, notify_level")


def latest_task_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest change (upsert or delete) of each task in the change feed."""
    return changes.latest_task_changes(read_table(spark, base_dir, "task_changes"))


LATEST_TASK_CHANGES_SQL = f"""
select task_uid, {_BUSINESS}, op, change_ts, seq from (
  select lower(trim(task_uid)) as task_uid, {_BUSINESS}, op, change_ts, seq,
         row_number() over (partition by lower(trim(task_uid)) order by change_ts desc, seq desc) as r
  from (select distinct * from task_changes)
) where r = 1
"""


def apply_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The task snapshot with each task's last change applied."""
    return changes.apply_change_feed(read_table(spark, base_dir, "tasks"),
                                     read_table(spark, base_dir, "task_changes"))


def _apply_change_feed_sql() -> str:
    cols = [c.strip() for c in _BUSINESS.split(",")]
    picks = []
    for c in cols:
        if c == "is_deleted":
            picks.append("case when l.op = 'upsert' then l.is_deleted when l.op = 'delete' then true "
                         "else t.is_deleted end as is_deleted")
        else:
            picks.append(f"case when l.op = 'upsert' then l.{c} else t.{c} end as {c}")
    return f"""
with l as (select * replace (lower(trim(op)) as op) from ({LATEST_TASK_CHANGES_SQL})),
t as (select * replace (lower(trim(task_uid)) as task_uid) from tasks)
select coalesce(t.task_uid, l.task_uid) as task_uid,
  {", ".join(picks)},
  case when l.op in ('upsert', 'delete') then l.change_ts else t.sys_start_time end as sys_start_time,
  timestamp '9999-12-31 23:59:59' as sys_end_time
from t full outer join l on t.task_uid = l.task_uid
where l.op = 'upsert' or t.task_uid is not null
"""


APPLY_CHANGE_FEED_SQL = _apply_change_feed_sql()


def delete_tasks_hard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The task table without the tasks named by change-feed deletes."""
    keys = changes.delete_keys(read_table(spark, base_dir, "task_changes"))
    return changes.delete_tasks(read_table(spark, base_dir, "tasks"), keys)


DELETE_TASKS_HARD_SQL = """
select * from tasks
where lower(trim(task_uid)) not in (
  select lower(trim(task_uid)) from task_changes where lower(trim(op)) = 'delete')
"""


def delete_tasks_soft(spark: SparkSession, base_dir: str) -> DataFrame:
    """The task table with the tasks named by change-feed deletes marked deleted."""
    keys = changes.delete_keys(read_table(spark, base_dir, "task_changes"))
    return changes.delete_tasks(read_table(spark, base_dir, "tasks"), keys, soft=True,
                                now=params.SNAPSHOT_AT)


DELETE_TASKS_SOFT_SQL = """
with k as (select distinct lower(trim(task_uid)) as k from task_changes where lower(trim(op)) = 'delete')
select t.* replace (
         case when k.k is not null then true else t.is_deleted end as is_deleted,
         case when k.k is not null then timestamp '2024-02-01 00:00:00' else t.sys_start_time end
           as sys_start_time)
from tasks t left join k on k.k = lower(trim(t.task_uid))
"""


def _versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.build_task_history(read_table(spark, base_dir, "task_changes"))


def build_task_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task versions from the change feed, written as a versions table and read back.

    The table is sorted by key and start within its files, so as-of reads of
    a few keys or instants skip most row groups by their statistics.
    """
    path = new_work_dir(spark, "task-history") + "/versions"
    (_versions(spark, base_dir).sortWithinPartitions("task_uid", "sys_start_time")
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


BUILD_TASK_HISTORY_SQL = f"""
with k as (select *, lower(trim(task_uid)) as key from (select distinct * from task_changes)),
v as (select *, lead(change_ts) over (partition by key order by change_ts, seq) as nxt from k)
select key as task_uid, {_BUSINESS}, seq, change_ts as sys_start_time,
       coalesce(nxt, timestamp '9999-12-31 23:59:59') as sys_end_time
from v where lower(trim(op)) = 'upsert'
"""


def tasks_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The task table as it stood at the audit instant, from the version history."""
    return history.tasks_as_of(_versions(spark, base_dir), params.HISTORY_AS_OF)


def _as_of_sql(at: str) -> str:
    return (f"select * from ({BUILD_TASK_HISTORY_SQL}) where sys_start_time <= timestamp '{at}' "
            f"and timestamp '{at}' < sys_end_time and sys_start_time < sys_end_time")


TASKS_AS_OF_SQL = _as_of_sql(params.HISTORY_AS_OF)


def task_versions_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every task version current at some moment of the audit range."""
    start, until = params.HISTORY_RANGE
    return history.task_versions_between(_versions(spark, base_dir), start, until)


TASK_VERSIONS_BETWEEN_SQL = f"""
select * from ({BUILD_TASK_HISTORY_SQL})
where sys_start_time < timestamp '{params.HISTORY_RANGE[1]}'
  and sys_end_time > timestamp '{params.HISTORY_RANGE[0]}' and sys_start_time < sys_end_time
"""


def task_changes_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """What changed in the task table between two instants, labelled like a task diff."""
    old_at, new_at = params.CHANGES_BETWEEN
    versions = _versions(spark, base_dir)
    return changes.diff_tasks(history.tasks_as_of(versions, new_at), history.tasks_as_of(versions, old_at))


def _diff_sql(source: str, dest: str, case_sensitive: bool = False) -> str:
    cols = ["task_uid"] + [c.strip() for c in _BUSINESS.split(",")]
    texts = {"task_uid", "identifier", "command", "start_time", "frequency", "notify_operator", "notify_level"}

    def same(c: str) -> str:
        if c in texts and not case_sensitive:
            return f"lower(s.{c}) is not distinct from lower(d.{c})"
        return f"s.{c} is not distinct from d.{c}"

    equal = " and ".join(same(c) for c in cols)
    picks = ", ".join(f"case when s.task_uid is null then d.{c} else s.{c} end as {c}" for c in cols)
    return f"""
select case when d.task_uid is null then 'Add' when s.task_uid is null then 'Remove'
            when {equal} then 'NoChange' else 'Update' end as change_type,
       {picks}
from ({source}) s full outer join ({dest}) d on s.task_uid = d.task_uid
"""


TASK_CHANGES_BETWEEN_SQL = _diff_sql(_as_of_sql(params.CHANGES_BETWEEN[1]), _as_of_sql(params.CHANGES_BETWEEN[0]))


def task_change_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per task, the versions, creates, updates and deletes of the audit range and which columns changed."""
    start, until = params.HISTORY_RANGE
    return history.change_frequency(read_table(spark, base_dir, "task_changes"), start, until)


def _change_frequency_sql(start: str, until: str) -> str:
    cols = [c.strip() for c in _BUSINESS.split(",")]
    lags = ", ".join(f"lag({c}) over w as p_{c}" for c in cols)
    counts = ", ".join(f"count(*) filter (where up and pup and {c} is distinct from p_{c}) as {c}_changes"
                       for c in cols)
    top = "greatest(" + ", ".join(f"{c}_changes" for c in cols) + ")"
    pick = " ".join(f"when {c}_changes = {top} then '{c}'" for c in cols)
    return f"""
with k as (select *, lower(trim(task_uid)) as key from (select distinct * from task_changes)
           where change_ts < timestamp '{until}'),
p as (select *, lag(op) over w as p_op, {lags} from k window w as (partition by key order by change_ts, seq)),
f as (select *, lower(trim(op)) = 'upsert' as up, coalesce(lower(trim(p_op)) = 'upsert', false) as pup
      from p where change_ts >= timestamp '{start}'),
a as (select key as task_uid, count(*) filter (where up) as versions,
             count(*) filter (where up and not pup) as creates, count(*) filter (where up and pup) as updates,
             count(*) filter (where lower(trim(op)) = 'delete') as deletes, {counts}
      from f group by key)
select *, case when {top} > 0 then case {pick} end end as top_column, {top} as top_changes from a
"""


TASK_CHANGE_FREQUENCY_SQL = _change_frequency_sql(*params.HISTORY_RANGE)


def change_feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change-feed upserts that break per-row task constraints, written to a quarantine table."""
    path = new_work_dir(spark, "change-rejects") + "/quarantine"
    quality.change_feed_rejects(read_table(spark, base_dir, "task_changes")).write.parquet(path)
    return spark.read.parquet(path)


CHANGE_FEED_REJECTS_SQL = """
with u as (select distinct * from task_changes where lower(trim(op)) = 'upsert'),
c as (
  select seq, task_uid, unnest([
    case when task_uid is null then 'not_null_task_uid' end,
    case when identifier is null then 'not_null_identifier' end,
    case when command is null then 'not_null_command' end,
    case when start_time is null then 'not_null_start_time' end,
    case when frequency is null then 'not_null_frequency' end,
    case when frequency_interval is null then 'not_null_frequency_interval' end,
    case when notify_operator is null then 'not_null_notify_operator' end,
    case when is_notify_on_failure is null then 'not_null_is_notify_on_failure' end,
    case when is_enabled is null then 'not_null_is_enabled' end,
    case when is_deleted is null then 'not_null_is_deleted' end,
    case when length(identifier) > 128 then 'identifier_length' end,
    case when length(notify_operator) > 128 then 'operator_length' end,
    case when lower(trim(frequency)) not in ('day', 'hour', 'minute', 'second') then 'frequency_domain' end,
    case when lower(trim(frequency)) = 'day' and frequency_interval <> 0 then 'interval'
         when lower(trim(frequency)) <> 'day' and frequency_interval <= 0 then 'interval' end,
    case when lower(trim(notify_level)) not in ('never', 'onsuccess', 'onfailure', 'always') then 'level_domain' end
  ]) as "constraint"
  from u
)
select seq, task_uid, "constraint" from c where "constraint" is not null
"""
