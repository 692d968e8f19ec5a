"""Text normalisation: uids, enumerations, names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

GUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_key(c) -> Column:
    """Join key of a uid: trimmed and lower-cased, so case and blanks never split a key."""
    return F.lower(F.trim(_col(c)))


def name_key(c) -> Column:
    """Key of a task name: lower-cased with trailing blanks removed (database text equality)."""
    return F.lower(F.rtrim(_col(c)))


def is_guid(c) -> Column:
    """True when the trimmed text has the 8-4-4-4-12 hexadecimal GUID shape."""
    return F.coalesce(F.trim(_col(c)).rlike(GUID_PATTERN), F.lit(False))


def guid_or_null(c) -> Column:
    """The uid trimmed and lower-cased when it is GUID-shaped, else null."""
    return F.when(is_guid(c), F.lower(F.trim(_col(c))))


def md5_guid(c, upper: bool = False) -> Column:
    """A deterministic uid: md5 of the text as 32 hex digits split 8-4-4-4-12.

    Deterministic so that a retried task or a re-run produces the same uid.
    """
    h = F.md5(_col(c))
    if upper:
        h = F.upper(h)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def canonical(c, values: Sequence[str]) -> Column:
    """Trim the text; a case-blind match to one of ``values`` takes that spelling."""
    trimmed = F.trim(_col(c))
    expr = None
    for v in values:
        cond = F.lower(trimmed) == F.lit(v.lower())
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(trimmed)


def strip_bom(c) -> Column:
    """Remove one leading UTF-8 byte-order mark, which breaks JSON parsing."""
    return F.regexp_replace(_col(c), "^﻿", "")
