"""Task-folder jobs: parsing, conforming, checking, validating and diffing task documents.

The folder is given as the ``task_docs`` listing (one row per file with its
text), so millions of documents parse in parallel like any other column.
``read_task_folder`` in ``taskledger.sources.task_folder`` reads a real folder
into the same listing shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskledger.operators import catalog, changes, documents, quality
from taskledger.plans import params
from taskledger.schema import DOCUMENT_PROPERTIES, TASK_COLUMNS
from taskledger.sources.tables import read_table
from taskledger.sources.task_folder import in_folder, parse_task_documents, read_task_documents


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "task_docs")


def _conformed(spark: SparkSession, base_dir: str) -> DataFrame:
    listing = _docs(spark, base_dir).where(in_folder(params.TASK_FOLDER))
    return quality.conform_tasks(parse_task_documents(listing))


def folder_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed folder tasks with a uid, one per uid: the file whose path sorts last.

    The conformed rows are stored, so that each document is parsed once whatever is done with them.
    """
    return changes.last_per_key(_conformed(spark, base_dir).checkpoint(), "path")


def first_task_uid(spark: SparkSession, base_dir: str) -> str:
    """The stored uid of the task whose name sorts first: the sample key of the one-task reads."""
    return read_table(spark, base_dir, "tasks").agg(F.min_by("task_uid", "identifier")).first()[0]


def read_task_folder_one(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one task document named by a uid, read from the folder listing by its file name."""
    return read_task_documents(_docs(spark, base_dir), params.TASK_FOLDER,
                               task_uid=first_task_uid(spark, base_dir))


def conform_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folder documents cast to the canonical task schema with table defaults."""
    return _conformed(spark, base_dir)


def check_task_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every task-table constraint the conformed folder tasks would violate."""
    return quality.check_task_constraints(_conformed(spark, base_dir))


def audit_task_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each JSON file of the task folder with its first problem, or ok."""
    listing = _docs(spark, base_dir).where(in_folder(params.TASK_FOLDER, suffix=".json"))
    return documents.audit_task_documents(listing)


def audit_task_folder_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """One continuous-integration verdict on whether every task document is well formed."""
    return documents.folder_verdict(audit_task_documents(spark, base_dir))


def duplicate_task_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uids defined by more than one JSON file anywhere in the folder tree."""
    listing = _docs(spark, base_dir).where(in_folder(params.TASK_FOLDER, recursive=True, suffix=".json"))
    return documents.duplicate_task_documents(parse_task_documents(listing))


def name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folder tasks whose name is already held by a different uid in the task table."""
    return quality.name_conflicts(_conformed(spark, base_dir), read_table(spark, base_dir, "tasks"))


def _validate(spark: SparkSession, base_dir: str, overwrite: bool) -> DataFrame:
    jobs = catalog.jobs_for_instance(read_table(spark, base_dir, "jobs"), params.INSTANCE_ID)
    checked = quality.validate_task_profiles(
        _conformed(spark, base_dir), read_table(spark, base_dir, "tasks"), jobs,
        read_table(spark, base_dir, "operators"), overwrite=overwrite)
    return checked.select("path", "task_uid", "is_valid_task", "fired_rules", "existing_job_id")


def validate_task_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile rules applied to every folder task: verdict, fired rules and existing job."""
    return _validate(spark, base_dir, overwrite=False)


def validate_task_profiles_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile validation with overwrite on: existing names and jobs only warn."""
    return _validate(spark, base_dir, overwrite=True)


def _diff(spark: SparkSession, base_dir: str, case_sensitive: bool = False) -> DataFrame:
    dest = quality.conform_table_tasks(read_table(spark, base_dir, "tasks"))
    return changes.diff_tasks(folder_updates(spark, base_dir), dest, case_sensitive=case_sensitive)


def diff_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add / Update / NoChange / Remove per uid between the task folder and the task table."""
    return _diff(spark, base_dir)


def diff_tasks_case_sensitive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The folder-to-table diff with texts compared exactly, case included."""
    return _diff(spark, base_dir, case_sensitive=True)


def dry_run_sync_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tasks a folder-to-table sync would add, update, leave and remove; writes nothing."""
    return changes.change_counts(diff_tasks(spark, base_dir))


def upsert_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The task table with the folder's tasks inserted or replacing their stored rows."""
    return changes.upsert_tasks(read_table(spark, base_dir, "tasks"), folder_updates(spark, base_dir),
                                now=params.SNAPSHOT_AT)


def migrate_v1_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-version documents converted to the current schema, incomplete ones rejected."""
    return documents.migrate_v1_tasks(read_table(spark, base_dir, "legacy_task_docs"))


def migrate_v1_tasks_faithful(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first-version conversion exactly as the published script performs it."""
    return documents.migrate_v1_tasks(read_table(spark, base_dir, "legacy_task_docs"), faithful=True)


# ---------------------------------------------------------------------------
# DuckDB reference queries over the same tables.

_GUID_RE = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_TIME_RE = r"^(\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?$"
_TYPES = {"frequency_interval": "integer", "is_notify_on_failure": "boolean",
          "is_enabled": "boolean", "is_deleted": "boolean"}


def _prop_sql(prop: str, keys: str = "ks", text: str = "txt") -> str:
    key = f"list_last(list_filter({keys}, lambda k: lower(k) = '{prop.lower()}'))"
    return f"json_extract_string({text}, '$.\"' || {key} || '\"')"


def _has_sql(prop: str, keys: str = "ks") -> str:
    return f"len(list_filter({keys}, lambda k: lower(k) = '{prop.lower()}')) > 0"


def _parsed_sql(where: str, table: str = "task_docs") -> str:
    cols = []
    for c in TASK_COLUMNS:
        v = _prop_sql(DOCUMENT_PROPERTIES[c])
        if c in _TYPES:
            v = f"try_cast({v} as {_TYPES[c]})"
        cols.append(f"{v} as {c}")
    flags = [f"{_has_sql(p)} as has_{p.lower()}" for p in DOCUMENT_PROPERTIES.values()]
    return f"""
select path, {", ".join(cols)}, {", ".join(flags)} from (
  select path, txt, json_keys(txt) as ks from (
    select path, regexp_replace(content, '^' || chr(65279), '') as txt from {table} where {where})
  where txt is not null and json_valid(txt) and json_type(txt) = 'OBJECT')
"""


def _folder_where(recursive: bool = False, suffix: str = ".task.json") -> str:
    w = f"starts_with(path, '{params.TASK_FOLDER}') and ends_with(path, '{suffix}')"
    if not recursive:
        w += f" and strpos(substr(path, {len(params.TASK_FOLDER) + 1}), '/') = 0"
    return w


def _canonical_sql(c: str, values: list[str]) -> str:
    whens = " ".join(f"when lower(trim({c})) = '{v.lower()}' then '{v}'" for v in values)
    return f"case {whens} else trim({c}) end"


def _md5_guid_sql(c: str) -> str:
    h = f"md5({c})"
    return (f"concat_ws('-', substr({h}, 1, 8), substr({h}, 9, 4), substr({h}, 13, 4), "
            f"substr({h}, 17, 4), substr({h}, 21, 12))")


def _time_sql(c: str) -> str:
    t = f"trim({c})"
    h = f"try_cast(regexp_extract({t}, '{_TIME_RE}', 1) as int)"
    m = f"try_cast(regexp_extract({t}, '{_TIME_RE}', 2) as int)"
    s = f"coalesce(try_cast(nullif(regexp_extract({t}, '{_TIME_RE}', 3), '') as int), 0)"
    return (f"case when regexp_matches({t}, '{_TIME_RE}') and {h} <= 23 and {m} <= 59 and {s} <= 59 "
            f"then printf('%02d:%02d:%02d', {h}, {m}, {s}) end")


READ_TASK_FOLDER_SQL = ("select path, " + ", ".join(TASK_COLUMNS) + " from ("
                        + _parsed_sql(_folder_where()) + ")")

CONFORM_TASKS_SQL = f"""
select path,
  case when not has_taskuid then {_md5_guid_sql('lower(identifier)')}
       when regexp_full_match(trim(task_uid), '{_GUID_RE}') then lower(trim(task_uid)) end as task_uid,
  identifier, command, {_time_sql('start_time')} as start_time,
  {_canonical_sql('frequency', ['Day', 'Hour', 'Minute', 'Second'])} as frequency,
  frequency_interval, notify_operator,
  case when not has_isnotifyonfailure then true else is_notify_on_failure end as is_notify_on_failure,
  case when not has_isenabled then true else is_enabled end as is_enabled,
  case when not has_isdeleted then false else is_deleted end as is_deleted,
  case when not has_notifyleveleventlog then 'OnFailure'
       else {_canonical_sql('notify_level', ['Never', 'OnSuccess', 'OnFailure', 'Always'])} end as notify_level
from ({_parsed_sql(_folder_where())})
"""

CHECK_TASK_CONSTRAINTS_SQL = f"""
with c as ({CONFORM_TASKS_SQL}),
u as (select task_uid from c where task_uid is not null group by 1 having count(*) > 1),
n as (select lower(rtrim(identifier)) as k from c where identifier is not null group by 1 having count(*) > 1),
v as (
  select c.task_uid, c.identifier, unnest([
    case when c.task_uid is null then 'not_null_task_uid' end,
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
    case when frequency_interval < -32768 or frequency_interval > 32767 then 'interval_range' end,
    case when lower(frequency) not in ('day', 'hour', 'minute', 'second') then 'frequency_domain' end,
    case when lower(frequency) = 'day' and frequency_interval <> 0 then 'interval'
         when lower(frequency) <> 'day' and frequency_interval <= 0 then 'interval' end,
    case when lower(trim(notify_level)) not in ('never', 'onsuccess', 'onfailure', 'always') then 'level_domain' end,
    case when u.task_uid is not null then 'primary_key' end,
    case when n.k is not null then 'unique_identifier' end
  ]) as "constraint"
  from c left join u on u.task_uid = c.task_uid left join n on n.k = lower(rtrim(c.identifier))
)
select distinct task_uid, identifier, "constraint" from v where "constraint" is not null
"""

_AUDIT_NAMES = ", ".join(f"'{p}'" for p in DOCUMENT_PROPERTIES.values())

AUDIT_TASK_DOCUMENTS_SQL = f"""
with r as (
  select path, regexp_replace(content, '^' || chr(65279), '') as txt
  from task_docs where {_folder_where(suffix='.json')}
), v as (
  select path, txt, coalesce(trim(txt) <> '' and json_valid(txt), false) as ok from r
), k as (
  select path, ok, case when ok then json_type(txt) end as jt,
         case when ok and json_type(txt) = 'OBJECT' then json_keys(txt) else [] end as ks
  from v
), m as (
  select path, ok, jt, ks,
         list_filter([{_AUDIT_NAMES}], lambda p: not list_contains(list_transform(ks, lambda x: lower(x)), lower(p))) as miss
  from k
)
select path,
  case when not ok then 'invalid_json'
       when jt = 'NULL' or (jt = 'OBJECT' and len(ks) = 0) then 'no_properties'
       when len(miss) > 0 then 'missing_properties' else 'ok' end as status,
  case when ok and jt <> 'NULL' and not (jt = 'OBJECT' and len(ks) = 0) and len(miss) > 0
       then len(miss)::int end as missing_count,
  case when ok and jt <> 'NULL' and not (jt = 'OBJECT' and len(ks) = 0) and len(miss) > 0
       then array_to_string(miss, ',') end as missing_names
from m
"""

AUDIT_TASK_FOLDER_VERDICT_SQL = f"""
select count(*) as files, count(*) filter (where status = 'ok') as ok_files,
       count(*) filter (where status <> 'ok') as failed_files,
       count(*) filter (where status <> 'ok') = 0 as is_valid
from ({AUDIT_TASK_DOCUMENTS_SQL})
"""

DUPLICATE_TASK_DOCUMENTS_SQL = f"""
select lower(trim(task_uid)) as task_uid, count(*) as file_count, list_sort(list(path)) as paths
from ({_parsed_sql(_folder_where(recursive=True, suffix='.json'))})
where task_uid is not null
group by 1 having count(*) >= 2
"""

NAME_CONFLICTS_SQL = f"""
select c.path, c.task_uid, t.task_uid as holder_task_uid, t.identifier
from ({CONFORM_TASKS_SQL}) c join tasks t on lower(rtrim(c.identifier)) = lower(rtrim(t.identifier))
where c.task_uid is not null and c.identifier is not null
  and lower(trim(c.task_uid)) <> lower(trim(t.task_uid))
"""

LAST_PER_UID_SQL = f"""
select * exclude (rn) from (
  select *, row_number() over (partition by task_uid order by path desc) as rn
  from ({CONFORM_TASKS_SQL}) where task_uid is not null
) where rn = 1
"""

TABLE_CONFORMED_SQL = f"""
select lower(trim(task_uid)) as task_uid, identifier, command, {_time_sql('start_time')} as start_time,
  {_canonical_sql('frequency', ['Day', 'Hour', 'Minute', 'Second'])} as frequency,
  frequency_interval, notify_operator, is_notify_on_failure, is_enabled, is_deleted,
  {_canonical_sql('notify_level', ['Never', 'OnSuccess', 'OnFailure', 'Always'])} as notify_level
from tasks
"""


def _diff_sql(source: str, dest: str, case_sensitive: bool = False) -> str:
    texts = {"task_uid", "identifier", "command", "start_time", "frequency", "notify_operator", "notify_level"}

    def same(c: str) -> str:
        if c in texts and not case_sensitive:
            return f"lower(s.{c}) is not distinct from lower(d.{c})"
        return f"s.{c} is not distinct from d.{c}"

    equal = " and ".join(same(c) for c in TASK_COLUMNS)
    picks = ", ".join(f"case when s.task_uid is null then d.{c} else s.{c} end as {c}" for c in TASK_COLUMNS)
    return f"""
select case when d.task_uid is null then 'Add' when s.task_uid is null then 'Remove'
            when {equal} then 'NoChange' else 'Update' end as change_type,
       {picks}
from ({source}) s full outer join ({dest}) d on s.task_uid = d.task_uid
"""


DIFF_TASKS_SQL = _diff_sql(LAST_PER_UID_SQL, TABLE_CONFORMED_SQL)
DIFF_TASKS_CASE_SENSITIVE_SQL = _diff_sql(LAST_PER_UID_SQL, TABLE_CONFORMED_SQL, case_sensitive=True)

DRY_RUN_SYNC_REPORT_SQL = f"""
select count(*) filter (where change_type = 'Add') as adds,
       count(*) filter (where change_type = 'Update') as updates,
       count(*) filter (where change_type = 'NoChange') as no_changes,
       count(*) filter (where change_type = 'Remove') as removes
from ({DIFF_TASKS_SQL})
"""

UPSERT_TASKS_SQL = f"""
with u as ({LAST_PER_UID_SQL})
select * from tasks where lower(trim(task_uid)) not in (select lower(trim(task_uid)) from u)
union all
select {", ".join(TASK_COLUMNS)}, timestamp '2024-02-01 00:00:00' as sys_start_time,
       timestamp '9999-12-31 23:59:59' as sys_end_time
from u
"""

_RULES_SQL = """
  [case when task_uid is null then 'V01' end,
   case when identifier is null then 'V02' end,
   case when command is null or trim(command) = '' then 'V03' end,
   case when frequency is null then 'V04' end,
   case when frequency_interval is null then 'V05' end,
   case when start_time is null then 'V06' end,
   case when notify_operator is null then 'V07' end,
   case when notify_level is null or lower(rtrim(notify_level)) not in ('never', 'onsuccess', 'onfailure', 'always') then 'V08' end,
   case when lower(rtrim(frequency)) not in ('day', 'hour', 'minute', 'second') then 'V09' end,
   case when lower(rtrim(frequency)) = 'day' and frequency_interval <> 0 then 'V10' end,
   case when lower(rtrim(frequency)) = 'hour' and frequency_interval > 23 then 'V11' end,
   case when lower(rtrim(frequency)) = 'hour' and (frequency_interval < 1 or frequency_interval > 23) then 'V12' end,
   case when lower(rtrim(frequency)) = 'minute' and (frequency_interval < 1 or frequency_interval > 3599) then 'V13' end,
   case when lower(rtrim(frequency)) = 'second' and (frequency_interval < 1 or frequency_interval > 3599) then 'V14' end,
   case when name_taken then 'V15' end,
   case when existing_job_id is not null then 'V16' end,
   case when not op_known then 'V17' end]
"""


def _validate_sql(overwrite: bool) -> str:
    from taskledger.plans.catalog import INSTANCE_JOBS_SQL
    fatal = "r not in ('V15', 'V16')" if overwrite else "true"
    return f"""
with c as ({CONFORM_TASKS_SQL}),
j as (select lower(trim(task_uid)) as k, min(job_id) as existing_job_id from ({INSTANCE_JOBS_SQL}) group by 1),
x as (
  select c.*, j.existing_job_id,
         lower(rtrim(c.identifier)) in (select lower(rtrim(identifier)) from tasks) as name_taken,
         coalesce(lower(rtrim(c.notify_operator)) in (select lower(rtrim(name)) from operators), false) as op_known
  from c left join j on j.k = lower(trim(c.task_uid))
), f as (select *, list_filter({_RULES_SQL}, lambda r: r is not null) as fired_rules from x)
select path, task_uid, len(list_filter(fired_rules, lambda r: {fatal})) = 0 as is_valid_task,
       fired_rules, existing_job_id
from f
"""


VALIDATE_TASK_PROFILES_SQL = _validate_sql(False)
VALIDATE_TASK_PROFILES_OVERWRITE_SQL = _validate_sql(True)


def _migrate_sql(faithful: bool) -> str:
    props = ["Identifier", "TSQLCommand", "StartTime", "FrequencyType", "FrequencyInterval",
             "NotifyOnFailureOperator", "IsNotifyOnFailure", "IsEnabled", "IsDeleted", "NotifyLevelEventlog"]
    has_all = " and ".join(_has_sql(p) for p in props)
    fsrc = "FrequencyInterval" if faithful else "FrequencyType"
    freq = (f"case trim({_prop_sql(fsrc)}) when '0' then 'Day' when '1' then 'Hour' "
            f"when '2' then 'Minute' when '3' then 'Second' end")
    level = (f"case trim({_prop_sql('NotifyLevelEventlog')}) when '0' then 'Never' when '1' then 'OnSuccess' "
             f"when '2' then 'OnFailure' when '3' then 'Always' end")
    notify = "false" if faithful else f"try_cast({_prop_sql('IsNotifyOnFailure')} as boolean)"
    ok = f"(ks is not null and {has_all} and {freq} is not null and {level} is not null)"
    vals = {
        "task_uid": _md5_guid_sql(f"lower({_prop_sql('Identifier')})"),
        "identifier": _prop_sql("Identifier"),
        "command": _prop_sql("TSQLCommand"),
        "start_time": _prop_sql("StartTime"),
        "frequency": freq,
        "frequency_interval": f"try_cast({_prop_sql('FrequencyInterval')} as integer)",
        "notify_operator": _prop_sql("NotifyOnFailureOperator"),
        "is_notify_on_failure": notify,
        "is_enabled": f"try_cast({_prop_sql('IsEnabled')} as boolean)",
        "is_deleted": f"try_cast({_prop_sql('IsDeleted')} as boolean)",
        "notify_level": level,
    }
    cols = ", ".join(f"case when ok then {vals[c]} end as {c}" for c in TASK_COLUMNS)
    return f"""
with r as (
  select path, regexp_replace(content, '^' || chr(65279), '') as txt from legacy_task_docs
), k as (
  select path, txt,
         case when txt is not null and json_valid(txt) and json_type(txt) = 'OBJECT' then json_keys(txt) end as ks
  from r
), o as (select *, coalesce({ok}, false) as ok from k)
select path, case when ok then 'migrated' else 'rejected' end as status, {cols} from o
"""


MIGRATE_V1_TASKS_SQL = _migrate_sql(False)
MIGRATE_V1_TASKS_FAITHFUL_SQL = _migrate_sql(True)

READ_TASK_FOLDER_ONE_SQL = (
    "select path, " + ", ".join(TASK_COLUMNS) + " from ("
    + _parsed_sql("path = '" + params.TASK_FOLDER + "' || lower((select min_by(task_uid, identifier) from tasks))"
                  " || '.task.json'") + ")")
