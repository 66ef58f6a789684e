"""Bring the three audit sources into the common ``audit`` shape.

* ``normalize_native``: the cloud audit log, renamed column by column.
* ``parse_event_log``: host event-log text holding ``key:value`` pairs.
* ``normalize_history``: stored history, type suffixes dropped, labels dropped.
* ``union_sources``: bag union by column name.

Text is kept as written; null strings become ``""`` so that string tests never
see null.  ``Succeeded`` and ``AffectedRows`` stay nullable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.terms import has_any
from auditlens.sources.schemas import AUDIT_COLUMNS

_STRING_COLUMNS = ["SourceType", "ServerName", "DatabaseName", "UserName", "ClientIp",
                   "ApplicationName", "Action", "ObjectName", "SchemaName", "Statement",
                   "RawRecord"]


def _s(df: DataFrame, name: str) -> Column:
    """A string column, or null when the frame lacks it."""
    return F.col(name).cast("string") if name in df.columns else F.lit(None).cast("string")


def _audit(cols: dict[str, Column]) -> list[Column]:
    out = []
    for name in AUDIT_COLUMNS:
        c = cols[name]
        if name in _STRING_COLUMNS:
            c = F.coalesce(c, F.lit(""))
        out.append(c.alias(name))
    return out


def normalize_native(raw: DataFrame) -> DataFrame:
    """Cloud audit log rows as audit rows, one for one."""
    server = _s(raw, "ServerName")
    server = F.when(server.isNull() | (server == ""), _s(raw, "LogicalServerName_s")).otherwise(server)
    return raw.select(*_audit({
        "SourceType": F.lit("AzureSQL"),
        "EventTime": F.col("TimeGenerated").cast("timestamp"),
        "ServerName": server,
        "DatabaseName": _s(raw, "DatabaseName"),
        "UserName": _s(raw, "ServerPrincipalName"),
        "ClientIp": _s(raw, "ClientIp"),
        "ApplicationName": _s(raw, "ApplicationName"),
        "Action": _s(raw, "ActionName"),
        "ObjectName": _s(raw, "ObjectName"),
        "SchemaName": _s(raw, "SchemaName"),
        "Statement": _s(raw, "Statement"),
        "RawRecord": _s(raw, "Statement"),
        "Succeeded": (F.col("Succeeded").cast("boolean") if "Succeeded" in raw.columns
                      else F.lit(None).cast("boolean")),
        "AffectedRows": (F.col("AffectedRows").cast("bigint") if "AffectedRows" in raw.columns
                         else F.lit(None).cast("bigint")),
    }))


# Keys of the host audit text; a value that may hold spaces ends at the next one.
EVENT_KEYS = ("event_time", "sequence_number", "action_id", "succeeded", "session_id",
              "server_principal_name", "target_server_principal_name", "client_ip",
              "application_name", "database_name", "schema_name", "object_name",
              "statement", "additional_information")

# What the value of a key looks like, where it does not simply end at white space.
VALUE_FORMS = {
    "client_ip": r"[0-9.]*",
    "action_id": r"\w*",
    "application_name": r"[^\r\n]*?(?=\s+(?:" + "|".join(EVENT_KEYS) + r"):|[\r\n]|\z)",
    "statement": r"(?s:.*?)(?=\s+additional_information|\z)",
}
EVENT_COLUMNS = {"DatabaseName": "database_name", "UserName": "server_principal_name", "ClientIp": "client_ip",
                 "ApplicationName": "application_name", "Action": "action_id", "ObjectName": "object_name",
                 "SchemaName": "schema_name", "Statement": "statement"}


def event_value(text: Column, key: str) -> Column:
    """The value of the first ``key:value`` pair with this key, ``""`` without one.

    A key counts at the start of the text or after white space only, so
    ``target_server_principal_name`` never answers for ``server_principal_name``.
    """
    # The look-behind stands after the key, so that the search is one for a fixed text.
    return F.regexp_extract(text, rf"{key}:(?<!\S{key}:)({VALUE_FORMS.get(key, r'\S*')})", 1)


def parse_event_log(raw: DataFrame) -> DataFrame:
    """Host event-log audit messages as audit rows.

    Keeps rows whose source has the term MSSQL or whose text has the term
    audit, and whose text carries one of the audit keys; other messages are
    unrelated services and are dropped.
    """
    text = F.coalesce(_s(raw, "RenderedDescription"), F.lit(""))
    source = F.coalesce(_s(raw, "Source"), F.lit(""))
    accepted = ((has_any(source, ["MSSQL"]) | has_any(text, ["audit"]))
                & (text.contains("server_principal_name:") | text.contains("action_id:")
                   | text.contains("statement:")))
    return raw.where(accepted).select(*_audit({
        "SourceType": F.lit("SqlServerVM"),
        "EventTime": F.col("TimeGenerated").cast("timestamp"),
        "ServerName": _s(raw, "Computer"),
        **{column: event_value(text, key) for column, key in EVENT_COLUMNS.items()},
        "RawRecord": text,
        "Succeeded": F.lit(None).cast("boolean"),
        "AffectedRows": F.lit(None).cast("bigint"),
    }))


def normalize_history(raw: DataFrame, label: str | None = None) -> DataFrame:
    """Stored history rows as audit rows; the stored labels are dropped.

    With ``label``, the stored detection name is kept in a column of that name.

    The event time is ``EventTime_t``; ``TimeGenerated`` is ingest time and is
    only the fallback when the event time is missing.
    """
    source = _s(raw, "SourceType_s")
    event_time = (F.coalesce(F.col("EventTime_t"), F.col("TimeGenerated"))
                  if "EventTime_t" in raw.columns else F.col("TimeGenerated"))
    return raw.select(*_audit({
        "SourceType": F.when(source.isNull() | (source == ""), F.lit("History")).otherwise(source),
        "EventTime": event_time.cast("timestamp"),
        "ServerName": _s(raw, "ServerName_s"),
        "DatabaseName": _s(raw, "DatabaseName_s"),
        "UserName": _s(raw, "UserName_s"),
        "ClientIp": _s(raw, "ClientIp_s"),
        "ApplicationName": _s(raw, "ApplicationName_s"),
        "Action": _s(raw, "Action_s"),
        "ObjectName": _s(raw, "ObjectName_s"),
        "SchemaName": _s(raw, "SchemaName_s"),
        "Statement": _s(raw, "Statement_s"),
        "RawRecord": _s(raw, "Statement_s"),
        "Succeeded": F.lit(None).cast("boolean"),
        "AffectedRows": F.lit(None).cast("bigint"),
    }), *([_s(raw, "DetectionName_s").alias(label)] if label else []))


def union_sources(*frames: DataFrame | None) -> DataFrame:
    """Bag union by column name; absent (``None``) inputs are skipped."""
    present = [f for f in frames if f is not None]
    if not present:
        raise ValueError("union_sources needs at least one frame")
    out = present[0]
    for f in present[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def stored_view(raw: DataFrame) -> DataFrame:
    """Stored history with its ingested labels, as an 18-column view.

    Rows lacking an event time are dropped; values stay as stored (null stays
    null) and the score is truncated toward zero.
    """
    return (raw.where(F.col("EventTime_t").isNotNull())
            .select(F.col("EventTime_t").alias("EventTime"),
                    *[_s(raw, f"{c}_s").alias(c) for c in
                      ["SourceType", "ServerName", "DatabaseName", "UserName", "ClientIp",
                       "ApplicationName", "Action", "ObjectName", "SchemaName", "Statement",
                       "RiskCategory", "DetectionName"]],
                    *[F.col(f"{c}_b").cast("boolean").alias(c) for c in
                      ["IsPrivilegedUser", "IsSensitiveObject", "IsAfterHours"]],
                    F.col("AnomalyScore_d").cast("double").try_cast("int").alias("AnomalyScore"),
                    _s(raw, "BehaviorExplanation_s").alias("BehaviorExplanation")))
