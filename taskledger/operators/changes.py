"""Keyed set operations on task tables: diff, upsert, delete and change-feed application."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskledger.functions import ci_key, instant
from taskledger.schema import END_OF_TIME, TASK_COLUMNS, TASK_TEXT_COLUMNS

CHANGE_TYPES = ["Add", "Update", "NoChange", "Remove"]


def end_of_time() -> Column:
    return F.lit(END_OF_TIME).cast("timestamp_ntz")


def row_key(rows: DataFrame, key: str) -> Column:
    """The key of any table for comparisons: texts ignore case and surrounding blanks."""
    return ci_key(key) if isinstance(rows.schema[key].dataType, T.StringType) else F.col(key)


def distinct_changes(changes: DataFrame, key: str = "task_uid") -> DataFrame:
    """The change feed with replayed copies (same ``seq``) counted once and a normalised key."""
    return changes.dropDuplicates(["seq"]).withColumn("task_key", row_key(changes, key))


def latest_task_changes(changes: DataFrame) -> DataFrame:
    """The newest change of each task, by ``change_ts`` then ``seq``.

    One aggregation with map-side partial results; a task with a long feed
    costs one running maximum per partition.  Replayed copies need no removal,
    as they leave a maximum unchanged.
    """
    cols = [c for c in TASK_COLUMNS if c != "task_uid"] + ["op", "change_ts", "seq"]
    latest = (changes.groupBy(ci_key("task_uid").alias("task_key"))
              .agg(F.max_by(F.struct(*cols), F.struct("change_ts", "seq")).alias("c")))
    return latest.select(F.col("task_key").alias("task_uid"), *[F.col(f"c.{c}").alias(c) for c in cols])


def merge_latest_changes(latest: DataFrame, changes: DataFrame) -> DataFrame:
    """Fold a batch of changes into a table of latest changes per key.

    ``latest`` has the shape of ``latest_task_changes``.  The result is the
    latest change per key over both, so folding batch after batch equals
    ``latest_task_changes`` over the whole feed; a replayed change (same
    ``seq``) or a change older than the stored one leaves a key as it was.
    The work grows with the number of keys, not the length of the feed.
    """
    return latest_task_changes(latest.unionByName(changes.select(*latest.columns)))


def apply_latest_changes(tasks: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply each key's last change (as from ``latest_task_changes``) to the snapshot.

    An upsert replaces the row (stamped with its ``change_ts``); a delete
    keeps the old row marked deleted and stamped; a delete of an unknown key
    gives nothing.  Untouched rows stay as stored.  Values are not validated.
    Keys are uids trimmed and lower-cased.
    """
    current = tasks.select(ci_key("task_uid").alias("task_uid"),
                           *[c for c in TASK_COLUMNS if c != "task_uid"], "sys_start_time").alias("t")
    joined = current.join(latest.alias("c"), F.col("t.task_uid") == F.col("c.task_uid"), "full_outer")
    is_upsert = F.lower(F.trim(F.col("c.op"))) == "upsert"
    is_delete = F.lower(F.trim(F.col("c.op"))) == "delete"
    has_old = F.col("t.task_uid").isNotNull()
    out = []
    for c in TASK_COLUMNS:
        if c == "task_uid":
            out.append(F.coalesce(F.col("t.task_uid"), F.col("c.task_uid")).alias(c))
        elif c == "is_deleted":
            out.append(F.when(is_upsert, F.col("c.is_deleted")).when(is_delete, F.lit(True))
                       .otherwise(F.col("t.is_deleted")).alias(c))
        else:
            out.append(F.when(is_upsert, F.col(f"c.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    out.append(F.when(is_upsert | is_delete, F.col("c.change_ts"))
               .otherwise(F.col("t.sys_start_time")).alias("sys_start_time"))
    out.append(end_of_time().alias("sys_end_time"))
    return joined.where(is_upsert | has_old).select(*out)


def apply_change_feed(tasks: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each task's last change in the feed to the snapshot (see ``apply_latest_changes``)."""
    return apply_latest_changes(tasks, latest_task_changes(changes))


def _replayed(changes: DataFrame, until: Column | None = None) -> list[Column]:
    """Aggregates per task over the changes up to ``until``: the last upsert, and the last change of any kind."""
    order, kind = F.struct("change_ts", "seq"), F.lower(F.trim("op"))
    counts = F.lit(True) if until is None else F.col("change_ts") <= until
    values = F.struct(*[c for c in TASK_COLUMNS if c != "task_uid"])
    return [F.max_by(values, F.when(counts & (kind == "upsert"), order)).alias("row"),
            F.max(F.when(counts, F.struct("change_ts", "seq", kind.alias("op")))).alias("last")]


def rollback_tasks(tasks: DataFrame, changes: DataFrame, at, now) -> DataFrame:
    """Undo every change made to the task table after the instant ``at``.

    ``changes`` are replayed over the snapshot ``tasks`` twice, in full and up to ``at``: an upsert replaces the
    task's row and a delete marks the row it finds.  Returns one row per task of the full replay: ``action``, the
    11 task columns and ``sys_start_time``.  ``restored`` tasks differed and take their old values, ``retired`` ones
    did not exist at ``at`` and are marked deleted, so that their jobs get removed; both are stamped ``now``.  All
    others are ``unchanged``.  Both replays come from one aggregation of the feed.
    """
    others = [c for c in TASK_COLUMNS if c != "task_uid"]
    full, old = _replayed(changes), _replayed(changes, instant(at))
    replays = changes.groupBy(ci_key("task_uid").alias("task_uid")).agg(
        F.struct(*full).alias("full"), F.struct(*old).alias("old"))
    stored = tasks.select(ci_key("task_uid").alias("task_uid"), F.struct(*others).alias("stored"), F.col("sys_start_time").alias("since"))
    both = stored.join(replays, "task_uid", "full_outer")

    def state(replay: str) -> Column:
        """The task's row after a replay, null if it has none."""
        row, last = F.coalesce(F.col(f"{replay}.row"), F.col("stored")), F.col(f"{replay}.last")
        deleted = F.when(last["op"] == "delete", F.lit(True)).otherwise(row["is_deleted"])
        fields = [deleted.alias(c) if c == "is_deleted" else row[c].alias(c) for c in others]
        return F.when(row.isNotNull(), F.struct(*fields))

    both = both.select("task_uid", state("full").alias("now"), state("old").alias("then"),
                       F.coalesce("full.last.change_ts", "since").alias("since")).where("now is not null")
    action = (F.when(F.col("then").isNotNull() & ~F.col("then").eqNullSafe(F.col("now")), "restored")
              .when(F.col("then").isNull() & ~F.coalesce("now.is_deleted", F.lit(False)), "retired").otherwise("unchanged"))
    marked = both.withColumn("action", action)
    restored, retired = F.col("action") == "restored", F.col("action") == "retired"
    values = [F.when(restored, F.col(f"then.{c}")).otherwise(F.col(f"now.{c}")) for c in others]
    values = [F.when(retired, F.lit(True)).otherwise(v) if c == "is_deleted" else v for c, v in zip(others, values)]
    return marked.select("action", "task_uid", *[v.alias(c) for c, v in zip(others, values)],
                         F.when(restored | retired, instant(now)).otherwise(F.col("since")).alias("sys_start_time"))


def delete_keys(changes: DataFrame) -> DataFrame:
    """Distinct keys named by the feed's deletes."""
    return (changes.where(F.lower(F.trim("op")) == "delete")
            .select(ci_key("task_uid").alias("task_key")).distinct())


def delete_tasks(target: DataFrame, keys: DataFrame, soft: bool = False, now=None) -> DataFrame:
    """Remove the rows whose uid is in ``keys`` (``task_key``), or mark them deleted.

    Unknown keys are ignored and repeated keys act once.  A soft delete sets
    ``is_deleted`` and stamps ``sys_start_time = now`` on the matched rows,
    also when they were already deleted.
    """
    keyed = target.withColumn("task_key", ci_key("task_uid"))
    if not soft:
        return keyed.join(keys, "task_key", "left_anti").drop("task_key")
    marked = keyed.join(keys.withColumn("hit", F.lit(True)), "task_key", "left")
    cols = []
    for c in target.columns:
        if c == "is_deleted":
            cols.append(F.when(F.col("hit"), F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c == "sys_start_time":
            cols.append(F.when(F.col("hit"), instant(now)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return marked.select(*cols)


def delete_rows(target: DataFrame, deleted: DataFrame, key: str) -> DataFrame:
    """The rows of any table whose ``key`` is not among those of ``deleted``."""
    gone = deleted.select(row_key(deleted, key).alias("deleted_key"))
    return target.join(gone, row_key(target, key) == F.col("deleted_key"), "left_anti")


def last_per_key(rows: DataFrame, order_by: str = "path") -> DataFrame:
    """One row per non-null ``task_uid``: the one with the highest ``order_by`` value."""
    cols = [c for c in rows.columns if c != "task_uid"]
    return (rows.where(F.col("task_uid").isNotNull()).groupBy("task_uid")
            .agg(F.max_by(F.struct(*cols), F.col(order_by)).alias("r"))
            .select("task_uid", *[F.col(f"r.{c}").alias(c) for c in cols]))


def upsert_rows(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """All ``updates``, and the rows of ``target`` whose ``key`` (compared ignoring case) they do not name."""
    return delete_rows(target, updates, key).unionByName(updates)


def upsert_tasks(target: DataFrame, updates: DataFrame, now) -> DataFrame:
    """Insert new keys and replace matched keys (compared ignoring case).

    Every update row is written with ``sys_start_time = now``, even when
    nothing changed, as the database stamps every write.
    """
    new = updates.select(*TASK_COLUMNS, instant(now).alias("sys_start_time"), end_of_time().alias("sys_end_time"))
    return upsert_rows(target.select(*new.columns), new, "task_uid")


def diff_tasks(source: DataFrame, dest: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """``diff_rows`` over the 11 task columns; texts ignore case unless ``case_sensitive``."""
    return diff_rows(source, dest, "task_uid", TASK_COLUMNS, [] if case_sensitive else TASK_TEXT_COLUMNS)


def diff_rows(source: DataFrame, dest: DataFrame, key: str, columns: Sequence[str],
              ignore_case: Sequence[str] = ()) -> DataFrame:
    """Label each key ``Add``, ``Update``, ``NoChange`` or ``Remove``.

    Both sides must hold one row per ``key``, which is one of ``columns``.  All
    ``columns`` compare null-safely, those in ``ignore_case`` ignoring case.
    Remove rows carry the destination's values, the others the source's.  A
    shuffled full outer join on the key, so both sides may be large.
    """
    s = source.select(*columns).alias("s")
    d = dest.select(*columns).alias("d")
    joined = s.join(d, F.col(f"s.{key}") == F.col(f"d.{key}"), "full_outer")

    def same(c: str) -> Column:
        a, b = F.col(f"s.{c}"), F.col(f"d.{c}")
        if c in ignore_case:
            a, b = F.lower(a), F.lower(b)
        return a.eqNullSafe(b)

    equal = F.lit(True)
    for c in columns:
        equal = equal & same(c)
    change = (F.when(F.col(f"d.{key}").isNull(), "Add")
              .when(F.col(f"s.{key}").isNull(), "Remove")
              .when(equal, "NoChange").otherwise("Update"))
    removed = F.col(f"s.{key}").isNull()
    return joined.select(change.alias("change_type"),
                         *[F.when(removed, F.col(f"d.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
                           for c in columns])


def mirror_rows(source: DataFrame, dest: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """How ``dest`` changes when it mirrors ``source``: one row per ``key``, with ``change_type``, ``row`` and ``replaced``.

    Both tables hold one row per key, with the same columns.  Keys in both are ``Update`` if one of the compared
    ``columns`` differs (null equals null, texts ignore case), else ``NoChange``; the other columns never matter.
    ``row`` is the source's whole row for ``Add`` and ``Update`` and the destination's for the others.  ``replaced`` is
    what an ``Update`` or ``Remove`` takes out of the destination.
    """
    s = source.select(row_key(source, key).alias("new_key"), F.struct(*source.columns).alias("new"))
    d = dest.select(row_key(dest, key).alias("old_key"), F.struct(*source.columns).alias("old"))

    def same(c: str) -> Column:
        a, b = F.col("new").getField(c), F.col("old").getField(c)
        text = isinstance(source.schema[c].dataType, T.StringType)
        return F.lower(a).eqNullSafe(F.lower(b)) if text else a.eqNullSafe(b)

    equal = F.lit(True)
    for c in columns:
        equal = equal & same(c)
    change = (F.when(F.col("old").isNull(), "Add").when(F.col("new").isNull(), "Remove")
              .when(equal, "NoChange").otherwise("Update"))
    labelled = s.join(d, F.col("new_key") == F.col("old_key"), "full_outer").withColumn("change_type", change)
    return labelled.select(
        "change_type", F.when(F.col("change_type").isin("Add", "Update"), F.col("new")).otherwise(F.col("old")).alias("row"),
        F.when(F.col("change_type").isin("Update", "Remove"), F.col("old")).alias("replaced"))


def change_counts(diff: DataFrame) -> DataFrame:
    """One row with the number of keys of each change type."""
    return diff.agg(F.count_if(F.col("change_type") == "Add").alias("adds"),
                    F.count_if(F.col("change_type") == "Update").alias("updates"),
                    F.count_if(F.col("change_type") == "NoChange").alias("no_changes"),
                    F.count_if(F.col("change_type") == "Remove").alias("removes"))
