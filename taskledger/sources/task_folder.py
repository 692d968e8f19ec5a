"""The task folder: one JSON document per task, ``<uid>.task.json``.

A folder is handled as a listing DataFrame ``(path, content)``: one row per
file with its whole text.  ``list_document_files`` builds such a listing from
real files with Spark's whole-text file source; a table that already holds a
folder's files can be used directly.  Parsing, checking and conforming all
work on the listing, so a folder of millions of documents is parsed in
parallel like any other column.

Writing goes through ``write_task_documents``: documents are rendered with
``to_json`` on the executors and each partition writes its own files onto the
shared folder, so nothing passes through the driver.
"""

from __future__ import annotations

import fnmatch
import os
import re
import shutil
import tempfile
from collections.abc import Iterator
from functools import cache, partial
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskledger.functions import is_guid, json_objects, lower_keys, property_value, strip_bom
from taskledger.schema import DOCUMENT_PROPERTIES, TASK_COLUMNS, TASK_TYPES, WRITTEN_PROPERTIES
from taskledger.session import is_local, local_path

TASK_SUFFIX = ".task.json"
# Entries of a folder, and whole files, that a task holds at once.
NAMES_AT_ONCE, FILES_AT_ONCE = 10_000, 200


def list_document_files(spark: SparkSession, folder: str, recursive: bool = False,
                        glob: str = "*.json") -> DataFrame:
    """List a folder's files as ``(path, content)`` with each file's whole text.

    Not recursive unless asked.  Empty files and names starting with ``_`` or
    ``.`` are left out.  On storage that every executor mounts, the executors
    list the folder and read the files, so the driver holds no file names; on
    any other storage, and for a recursive listing, Spark's file source does it.
    """
    mounted = is_local(spark, folder) and os.path.isdir(local_path(folder))
    if recursive or not mounted:
        reader = (spark.read.format("text").option("wholetext", "true")
                  .option("pathGlobFilter", glob).option("recursiveFileLookup", str(recursive).lower()))
        files = reader.load(folder)
        path = F.regexp_replace(F.col("_metadata.file_path"), "^file:(//)?", "")
        return files.select(path.alias("path"), F.col("value").alias("content"))
    root = os.path.abspath(local_path(folder))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            for at in range(0, len(names), FILES_AT_ONCE):
                paths = [os.path.join(root, name) for name in names[at:at + FILES_AT_ONCE]]
                contents = [_read_file(path) for path in paths]
                yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(contents, pa.binary())],
                                                 ["path", "content"])

    named = _list_folders(spark.createDataFrame([("",)], "name string"), root).where(
        ~F.col("is_folder") & ~F.col("name").rlike("^[_.]") & F.col("name").rlike("^" + fnmatch.translate(glob)))
    files = spread(named.select("name"), "name").mapInArrow(read, "path string, content binary")
    return files.where(F.octet_length("content") > 0).select("path", F.col("content").cast("string").alias("content"))


def _read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Deal rows evenly over the session's shuffle partitions: each stands for a file, which costs far more than its row.

    The explicit count keeps adaptive execution from merging partitions that are small in bytes.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def in_folder(folder: str, recursive: bool = False, suffix: str = TASK_SUFFIX) -> Column:
    """Predicate on ``path``: the file lies in ``folder`` (directly unless recursive) and ends with suffix."""
    prefix = folder if folder.endswith("/") else folder + "/"
    inside = F.col("path").startswith(prefix)
    rest = F.expr(f"substring(path, {len(prefix) + 1})")
    direct = ~rest.contains("/")
    ok = inside & F.col("path").endswith(suffix)
    return ok if recursive else ok & direct


def parse_task_documents(docs: DataFrame) -> DataFrame:
    """Parse ``(path, content)`` into the 11 task columns plus ``present``.

    One leading byte-order mark is stripped.  Property names match ignoring
    case and the last matching key in the text wins.  Absent properties and
    JSON null give null, as does a value that does not convert to the column
    type.  Texts are kept exactly as written.  ``present`` lists the
    lower-cased names of the task properties the document has.  Files that
    are empty, not JSON or not a JSON object give no row.
    """
    # Spark moves conditions on computed columns below them and computes them again there, but not below an explode.
    parsed = (docs.select("path", F.explode(json_objects(strip_bom(F.col("content")))).alias("doc"))
              .withColumn("_keys", lower_keys("doc")))
    cols = []
    for c in TASK_COLUMNS:
        value = property_value("doc", "_keys", DOCUMENT_PROPERTIES[c])
        t = TASK_TYPES[c]
        if t.simpleString() != "string":
            value = value.try_cast(t)
        cols.append(value.alias(c))
    present = F.array_intersect(F.array(*[F.lit(p.lower()) for p in DOCUMENT_PROPERTIES.values()]), "_keys")
    return parsed.select("path", *cols, present.alias("present"))


def read_task_documents(docs: DataFrame, folder: str, task_uid: str | None = None) -> DataFrame:
    """Typed task rows of the ``.task.json`` files directly in ``folder``.

    With ``task_uid`` only the file ``<uid lower-cased>.task.json`` is read
    (file names compare exactly), which gives at most one row.
    """
    listing = docs.where(in_folder(folder))
    if task_uid is not None:
        prefix = folder if folder.endswith("/") else folder + "/"
        listing = listing.where(F.col("path") == F.lit(prefix + task_uid.strip().lower() + TASK_SUFFIX))
    return parse_task_documents(listing).drop("present")


def read_task_folder(spark: SparkSession, folder: str, task_uid: str | None = None) -> DataFrame:
    """Read a real task folder (not recursively) as typed task rows, ``path`` being the file path."""
    glob = "*" + TASK_SUFFIX if task_uid is None else task_uid.strip().lower() + TASK_SUFFIX
    listing = list_document_files(spark, folder, recursive=False, glob=glob)
    return parse_task_documents(listing).drop("present")


def render_task_document(uid: Column | None = None) -> Column:
    """The JSON text of a task row, nulls written as null, period columns left out."""
    fields = []
    for c in TASK_COLUMNS:
        value = F.col(c) if c != "task_uid" or uid is None else uid
        fields.append(value.alias(WRITTEN_PROPERTIES[c]))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _write_partition(folder: str, dry_run: bool):
    root = os.path.realpath(folder)

    def write(rows):
        # Files are written in a folder of the task's own: tasks that create files in one folder wait for each other.
        own = None
        for row in rows:
            path = os.path.join(root, row["file_name"])
            if os.path.dirname(path) != root or os.path.islink(path):
                path = os.path.realpath(path)
            if os.path.dirname(path) != root:
                raise ValueError(f"refusing to touch a file outside {root}: {path}")
            if row["op"] == "remove":
                if not dry_run and os.path.exists(path):
                    os.remove(path)
            elif not dry_run:
                own = own or tempfile.mkdtemp(prefix=".writing-", dir=root)
                tmp = os.path.join(own, "document")
                with open(tmp, "w", encoding="utf-8") as fh:
                    fh.write(row["document"])
                os.replace(tmp, path)
        if own:
            os.rmdir(own)
    return write


def write_task_documents(tasks: DataFrame, folder: str, removes: DataFrame | None = None,
                         dry_run: bool = False, remove_files: DataFrame | None = None) -> None:
    """Write ``<uid>.task.json`` for every task row; delete the files of ``removes``.

    ``tasks`` holds the 11 task columns; the file name is the lower-cased uid
    and only GUID-shaped uids ever name a file.  ``removes`` names files by
    ``task_uid``; ``remove_files`` by ``path``, which must lie directly in
    ``folder``.  Files not named by a written or removed uid stay untouched.
    Each file is written to a temporary name and renamed, so a retried task
    leaves a whole document.  ``folder`` must be on storage every executor
    mounts.  A dry run writes nothing.
    """
    target = local_path(folder)
    if not dry_run:
        os.makedirs(target, exist_ok=True)
    uid = F.lower(F.trim(F.col("task_uid")))
    ops = (tasks.where(is_guid(F.col("task_uid")))
           .select(F.concat(uid, F.lit(TASK_SUFFIX)).alias("file_name"), F.lit("write").alias("op"),
                   render_task_document(uid).alias("document")))
    no_doc = F.lit(None).cast("string").alias("document")
    if removes is not None:
        gone = (removes.where(is_guid(F.col("task_uid")))
                .select(F.concat(F.lower(F.trim("task_uid")), F.lit(TASK_SUFFIX)).alias("file_name"),
                        F.lit("remove").alias("op"), no_doc))
        ops = ops.unionByName(gone)
    if remove_files is not None:
        gone = remove_files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                                   F.lit("remove").alias("op"), no_doc)
        ops = ops.unionByName(gone)
    # A document that is removed may have the name of one that is written: removes come first.
    spread(ops, "file_name").sortWithinPartitions("op").foreachPartition(_write_partition(target, dry_run))


def _list_folders(folders: DataFrame, root: str) -> DataFrame:
    """The entries of each folder ``name`` below ``root``, listed by the executors: ``name`` and ``is_folder``."""
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder in batch["name"]:
                with os.scandir(os.path.join(root, folder)) as found:
                    while some := [(os.path.join(folder, e.name), e.is_dir()) for e in islice(found, NAMES_AT_ONCE)]:
                        yield pd.DataFrame(some, columns=["name", "is_folder"])

    return folders.repartition("name").mapInPandas(entries, "name string, is_folder boolean")


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy every file below ``source`` to ``target``, keeping relative paths.

    The executors list the folders, one level after the other, and copy the files: Spark's file source would
    skip empty files and names starting with ``_`` or ``.``.  Checksum files (``.NAME.crc``) are left out, as they
    would no longer fit a document that is rewritten in the copy.
    """
    src, dst = local_path(source), local_path(target)

    def copy(rows):
        make_folder = cache(partial(os.makedirs, exist_ok=True))
        for row in rows:
            dest = os.path.join(dst, row["name"])
            make_folder(os.path.dirname(dest))
            shutil.copyfile(os.path.join(src, row["name"]), dest)

    os.makedirs(dst, exist_ok=True)
    folders = spark.createDataFrame([("",)], "name string")
    while not folders.isEmpty():
        found = _list_folders(folders, src).checkpoint()
        files = found.where(~F.col("is_folder") & ~F.col("name").rlike(r"(^|/)\.[^/]*\.crc$"))
        spread(files, "name").foreachPartition(copy)
        folders = found.where("is_folder").select("name")


def file_names(listing: DataFrame) -> DataFrame:
    """The listing with ``path`` reduced to the file name."""
    return listing.withColumn("path", F.regexp_extract("path", r"([^/]+)$", 1))


def write_raw_documents(docs: DataFrame, folder: str, strip_prefix: str) -> None:
    """Lay out a ``(path, content)`` listing as files below ``folder``.

    ``strip_prefix`` is removed from each path to form the relative file
    name.  Rows with null content (unreadable files) are not written.
    """
    target = local_path(folder)
    rel = F.regexp_replace(F.col("path"), "^" + _regex_escape(strip_prefix), "")

    def write(rows):
        make_folder = cache(partial(os.makedirs, exist_ok=True))
        for row in rows:
            dest = os.path.join(target, row["rel"])
            make_folder(os.path.dirname(dest))
            with open(dest, "w", encoding="utf-8") as fh:
                fh.write(row["content"])

    files = docs.where(F.col("content").isNotNull() & F.col("path").startswith(strip_prefix)).select(rel.alias("rel"), "content")
    spread(files, "rel").foreachPartition(write)


def _regex_escape(text: str) -> str:
    return re.escape(text)
