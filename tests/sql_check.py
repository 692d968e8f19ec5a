"""Compare a Spark result with DuckDB SQL over the same parquet tables, as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["tasks", "task_docs", "legacy_task_docs", "task_changes", "jobs", "job_schedules",
          "operators", "executions", "run_events", "requests", "triggers"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    cur = con.execute(sql)
    return pd.DataFrame.from_records(cur.fetchall(), columns=[d[0] for d in cur.description])


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(records, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in records),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def difference(df, base_dir: str, sql: str) -> str | None:
    """None when the rows are equal as multisets, else a short description."""
    cols = list(df.columns)
    exp = duck(base_dir, sql)
    if sorted(cols) != sorted(exp.columns):
        return f"columns differ: {cols} vs {list(exp.columns)}"
    a = _rows([r.asDict() for r in df.collect()], cols)
    b = _rows(exp.to_dict("records"), cols)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return (f"rows {len(a)} vs {len(b)}; only spark {len(sa - sb)} e.g. {sorted(sa - sb, key=str)[:2]}; "
            f"only sql {len(sb - sa)} e.g. {sorted(sb - sa, key=str)[:2]}")
