"""Source frames that the jobs share."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions.timecols import ts_lit
from auditlens.sources.normalize import (normalize_history, normalize_native, parse_event_log,
                                         stored_view, union_sources)
from auditlens.sources.readers import read_table


def native_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows of the cloud audit log only (what the deployed alerts read)."""
    return normalize_native(read_table(spark, tables_dir, "sql_audit_log"))


def audit(spark: SparkSession, tables_dir: str, since: datetime | None = None) -> DataFrame:
    """Audit rows of all three sources, optionally only those from ``since`` on.

    The limit is set on the tables' own time columns, so that the scans skip
    what lies before it.
    """
    native, host, history = (read_table(spark, tables_dir, t) for t in ("sql_audit_log", "host_event_log", "history_audit"))
    if since is not None:
        recent = F.col("TimeGenerated") >= ts_lit(since)
        native, host = native.where(recent), host.where(recent)
        history = history.where((F.col("EventTime_t") >= ts_lit(since)) | (F.col("EventTime_t").isNull() & recent))
    return union_sources(normalize_native(native), parse_event_log(host), normalize_history(history))


def stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored-history view with its ingested labels."""
    return stored_view(read_table(spark, tables_dir, "history_audit"))
