"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["sql_audit_log", "host_event_log", "history_audit", "history_uploads",
          "behavior_analytics", "security_alerts", "access_profiles", "sensitive_catalog"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return str(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def compare(spark_df, con, sql: str) -> tuple[list, list]:
    """(spark rows, duckdb rows), each normalised and sorted."""
    cols = spark_df.columns
    srows = rows_of([tuple(r[c] for c in cols) for r in spark_df.collect()])
    rel = con.sql(sql)
    dcols = rel.columns
    index = [dcols.index(c) for c in cols]
    drows = rows_of([tuple(r[i] for i in index) for r in rel.fetchall()])
    return srows, drows


def diff(srows, drows, limit: int = 5) -> str:
    from collections import Counter
    a, b = Counter(srows), Counter(drows)
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"spark={len(srows)} duck={len(drows)}\nonly spark: {only_s}\nonly duck: {only_d}"
