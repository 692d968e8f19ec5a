"""Data quality of task definitions: conforming, table constraints and profile validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskledger.functions import canonical, ci_key, guid_or_null, md5_guid, name_key, normalize_time
from taskledger.schema import FREQUENCIES, NOTIFY_LEVELS, TASK_COLUMNS

# Validation rule codes, in output order.
RULES = [f"V{i:02d}" for i in range(1, 18)]
# Rules that only warn when an existing task or job may be overwritten.
OVERWRITABLE_RULES = ["V15", "V16"]


def conform_tasks(parsed: DataFrame) -> DataFrame:
    """Cast parsed task documents to the canonical task schema.

    ``parsed`` holds one row per document with the 11 task columns as read
    (see ``sources.task_folder``) plus ``present``, the set of properties the
    document names.  GUID-shaped uids are trimmed and lower-cased (others
    become null); a document without TaskUid gets a deterministic uid from its
    lower-cased name.  Frequency and level take their canonical spelling when
    they match one ignoring case; times become ``HH:mm:ss``.  Absent flags
    and level take the table defaults, while explicit JSON nulls stay null.
    """
    def absent(prop: str) -> Column:
        return ~F.array_contains(F.col("present"), prop.lower())

    uid = (F.when(absent("TaskUid"), md5_guid(F.lower(F.col("identifier"))))
           .otherwise(guid_or_null(F.col("task_uid"))))
    level = canonical(F.col("notify_level"), NOTIFY_LEVELS)
    return parsed.select(
        "path",
        uid.alias("task_uid"),
        "identifier", "command",
        normalize_time(F.col("start_time")).alias("start_time"),
        canonical(F.col("frequency"), FREQUENCIES).alias("frequency"),
        "frequency_interval", "notify_operator",
        F.when(absent("IsNotifyOnFailure"), F.lit(True)).otherwise(F.col("is_notify_on_failure"))
        .alias("is_notify_on_failure"),
        F.when(absent("IsEnabled"), F.lit(True)).otherwise(F.col("is_enabled")).alias("is_enabled"),
        F.when(absent("IsDeleted"), F.lit(False)).otherwise(F.col("is_deleted")).alias("is_deleted"),
        F.when(absent("NotifyLevelEventlog"), F.lit("OnFailure")).otherwise(level).alias("notify_level"),
    )


def conform_table_tasks(tasks: DataFrame) -> DataFrame:
    """Conform a task table the way documents are conformed, for comparisons.

    Uids lower-cased, times as ``HH:mm:ss`` and canonical enumeration spellings.
    Period columns, when present, are kept.
    """
    extra = [c for c in tasks.columns if c not in TASK_COLUMNS]
    return tasks.select(
        F.lower(F.trim(F.col("task_uid"))).alias("task_uid"),
        "identifier", "command",
        normalize_time(F.col("start_time")).alias("start_time"),
        canonical(F.col("frequency"), FREQUENCIES).alias("frequency"),
        "frequency_interval", "notify_operator", "is_notify_on_failure", "is_enabled", "is_deleted",
        canonical(F.col("notify_level"), NOTIFY_LEVELS).alias("notify_level"),
        *extra)


def _in_ci(c: Column, values: Sequence[str]) -> Column:
    return F.lower(F.trim(c)).isin([v.lower() for v in values])


def row_constraint_checks(freq_trim: bool = True) -> list[tuple[str, Column]]:
    """Per-row constraints of the task table as ``(name, violated)`` pairs.

    A check on a null value does not fire (SQL CHECK semantics); the not-null
    checks cover the nulls.
    """
    freq = F.lower(F.trim(F.col("frequency")) if freq_trim else F.col("frequency"))
    interval = F.col("frequency_interval")
    checks: list[tuple[str, Column]] = []
    for c in TASK_COLUMNS:
        if c != "notify_level":
            checks.append((f"not_null_{c}", F.col(c).isNull()))
    checks += [
        ("identifier_length", F.length("identifier") > 128),
        ("operator_length", F.length("notify_operator") > 128),
        ("interval_range", (interval < -32768) | (interval > 32767)),
        ("frequency_domain", ~freq.isin([f.lower() for f in FREQUENCIES])),
        ("interval", F.when(freq.isNull(), F.lit(None)).when(freq == "day", interval != 0)
         .otherwise(interval <= 0)),
        ("level_domain", ~_in_ci(F.col("notify_level"), NOTIFY_LEVELS)),
    ]
    return checks


def _violations(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def check_task_constraints(tasks: DataFrame) -> DataFrame:
    """Every constraint violation as ``(task_uid, identifier, constraint)``, distinct.

    Besides the per-row checks: ``primary_key`` when a uid occurs more than
    once and ``unique_identifier`` when a name (lower-cased, right-trimmed)
    does.  Duplicates are found by aggregating keys and joining back, so a
    repeated key never needs a window over all of its rows.
    """
    rows = tasks.select(*TASK_COLUMNS)
    uid_dups = (rows.where(F.col("task_uid").isNotNull()).groupBy("task_uid")
                .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("task_uid", F.lit(True).alias("dup_uid")))
    name_dups = (rows.where(F.col("identifier").isNotNull())
                 .groupBy(name_key("identifier").alias("name_key"))
                 .agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                 .select("name_key", F.lit(True).alias("dup_name")))
    marked = (rows.withColumn("name_key", name_key("identifier"))
              .join(uid_dups, "task_uid", "left")
              .join(name_dups, "name_key", "left"))
    checks = row_constraint_checks(freq_trim=False) + [
        ("primary_key", F.col("dup_uid").isNotNull()),
        ("unique_identifier", F.col("dup_name").isNotNull()),
    ]
    return (marked.select("task_uid", "identifier", F.explode(_violations(checks)).alias("constraint"))
            .distinct())


def row_violations(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Per-row constraint violations ``(*key_columns, constraint)`` of candidate task rows."""
    return rows.select(*key_columns, F.explode(_violations(row_constraint_checks())).alias("constraint"))


def instance_job_index(instance_jobs: DataFrame) -> DataFrame:
    """Lowest job id of this instance per task key: ``(task_key, existing_job_id)``."""
    return (instance_jobs.groupBy(ci_key("task_uid").alias("task_key"))
            .agg(F.min("job_id").alias("existing_job_id")))


def validate_task_profiles(candidates: DataFrame, tasks: DataFrame | None, instance_jobs: DataFrame | None,
                           operators: DataFrame, overwrite: bool = False,
                           skip_rules: Sequence[str] = ()) -> DataFrame:
    """Apply the profile rules V01-V17 to every candidate row.

    Adds ``fired_rules`` (codes in rule order), ``is_valid_task`` and
    ``existing_job_id``.  All rules run; none stops another.  Texts compare
    ignoring case and trailing blanks, uids ignoring case, and a comparison
    with null does not fire.  With ``overwrite`` an existing name (V15) or job
    (V16) only warns.  The three lookups (names, jobs, operators) are
    de-duplicated aggregates joined on equality keys; the operator list is
    broadcast when it is small.
    """
    freq = F.lower(F.rtrim(F.col("frequency")))
    interval = F.col("frequency_interval")
    out = candidates.withColumn("_name_key", name_key("identifier")) \
                    .withColumn("_uid_key", ci_key("task_uid")) \
                    .withColumn("_op_key", name_key("notify_operator"))
    if tasks is not None and "V15" not in skip_rules:
        names = tasks.select(name_key("identifier").alias("_name_key")).distinct() \
                     .withColumn("_name_taken", F.lit(True))
        out = out.join(names, "_name_key", "left")
    else:
        out = out.withColumn("_name_taken", F.lit(None).cast("boolean"))
    if instance_jobs is not None:
        jobs = instance_job_index(instance_jobs).withColumnRenamed("task_key", "_uid_key")
        out = out.join(jobs, "_uid_key", "left")
    else:
        out = out.withColumn("existing_job_id", F.lit(None).cast("string"))
    ops = operators.select(name_key("name").alias("_op_key")).distinct().withColumn("_op_known", F.lit(True))
    out = out.join(ops, "_op_key", "left")

    def in_range(lo: int, hi: int) -> Column:
        return (interval < lo) | (interval > hi)

    rules = {
        "V01": F.col("task_uid").isNull(),
        "V02": F.col("identifier").isNull(),
        "V03": F.col("command").isNull() | (F.trim(F.col("command")) == ""),
        "V04": F.col("frequency").isNull(),
        "V05": interval.isNull(),
        "V06": F.col("start_time").isNull(),
        "V07": F.col("notify_operator").isNull(),
        "V08": F.col("notify_level").isNull()
        | ~F.lower(F.rtrim(F.col("notify_level"))).isin([v.lower() for v in NOTIFY_LEVELS]),
        "V09": ~freq.isin([f.lower() for f in FREQUENCIES]),
        "V10": (freq == "day") & (interval != 0),
        "V11": (freq == "hour") & (interval > 23),
        "V12": (freq == "hour") & in_range(1, 23),
        "V13": (freq == "minute") & in_range(1, 3599),
        "V14": (freq == "second") & in_range(1, 3599),
        "V15": F.col("_name_taken").isNotNull(),
        "V16": F.col("existing_job_id").isNotNull(),
        "V17": F.col("_op_known").isNull(),
    }
    active = [r for r in RULES if r not in skip_rules]
    fired = F.array_compact(F.array(*[F.when(F.coalesce(rules[r], F.lit(False)), F.lit(r))
                                      for r in active]))
    fatal = [r for r in active if not (overwrite and r in OVERWRITABLE_RULES)]
    out = out.withColumn("fired_rules", fired)
    is_valid = F.forall(F.col("fired_rules"), lambda r: ~r.isin(fatal))
    return (out.withColumn("is_valid_task", is_valid)
            .drop("_name_key", "_uid_key", "_op_key", "_name_taken", "_op_known"))


def undeployable_tasks(tasks: DataFrame, operators: DataFrame) -> DataFrame:
    """Undeleted tasks whose deployment validation would fail, with their fatal rules.

    Deployment validates with overwrite on and checks the generated job
    command, not the task's own, so V03, V15 and V16 are not evaluated.
    """
    live = tasks.where(~F.col("is_deleted")).select(*TASK_COLUMNS)
    checked = validate_task_profiles(live, None, None, operators, overwrite=True,
                                     skip_rules=["V03", "V15", "V16"])
    return (checked.where(F.size("fired_rules") > 0)
            .select(F.col("task_uid"), "identifier", F.col("fired_rules").alias("fatal_rules")))


def change_feed_rejects(changes: DataFrame) -> DataFrame:
    """Upserts of a change feed that break per-row task constraints: ``(seq, task_uid, constraint)``.

    Replayed copies (same ``seq``) count once.
    """
    upserts = changes.where(F.lower(F.trim("op")) == "upsert").dropDuplicates(["seq"])
    checks = [(n, c) for n, c in row_constraint_checks() if n != "interval_range"]
    return upserts.select("seq", "task_uid", F.explode(_violations(checks)).alias("constraint"))


def name_conflicts(folder_tasks: DataFrame, tasks: DataFrame) -> DataFrame:
    """Folder tasks whose name is held by a different uid in the task table."""
    left = (folder_tasks.where(F.col("task_uid").isNotNull() & F.col("identifier").isNotNull())
            .select("path", "task_uid", name_key("identifier").alias("k")))
    right = tasks.select(F.col("task_uid").alias("holder_task_uid"),
                         F.col("identifier").alias("holder_identifier"),
                         name_key("identifier").alias("k"))
    return (left.join(right, "k", "inner")
            .where(ci_key("task_uid") != ci_key("holder_task_uid"))
            .select("path", "task_uid", "holder_task_uid", F.col("holder_identifier").alias("identifier")))
