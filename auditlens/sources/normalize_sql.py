"""Reference SQL (DuckDB) for the normalised audit table and the stored view.

Tables are referenced by their names (sql_audit_log, host_event_log,
history_audit).  ``AUDIT_CTE`` defines ``audit`` for reuse by other
reference queries.
"""

from auditlens.functions.sqltext import has_sql
from auditlens.sources.normalize import EVENT_KEYS

_KEYS = "|".join(EVENT_KEYS)


def _value(key: str, form: str = "[^[:space:]]*", end: str = "") -> str:
    """The value of a ``key:value`` pair in the text ``t``."""
    return f"regexp_extract(t, '(?:^|[[:space:]]){key}:({form}){end}', 1)"


AUDIT_CTE = rf"""
host_text AS (
  SELECT *, coalesce(RenderedDescription, '') AS t FROM host_event_log
),
audit AS (
  SELECT 'AzureSQL' AS SourceType, TimeGenerated AS EventTime,
         coalesce(CASE WHEN ServerName IS NULL OR ServerName = '' THEN LogicalServerName_s
                       ELSE ServerName END, '') AS ServerName,
         coalesce(DatabaseName, '') AS DatabaseName, coalesce(ServerPrincipalName, '') AS UserName,
         coalesce(ClientIp, '') AS ClientIp, coalesce(ApplicationName, '') AS ApplicationName,
         coalesce(ActionName, '') AS Action, coalesce(ObjectName, '') AS ObjectName,
         coalesce(SchemaName, '') AS SchemaName, coalesce(Statement, '') AS Statement,
         coalesce(Statement, '') AS RawRecord, Succeeded, AffectedRows
  FROM sql_audit_log
  UNION ALL
  SELECT 'SqlServerVM', TimeGenerated, coalesce(Computer, ''),
         {_value("database_name")}, {_value("server_principal_name")}, {_value("client_ip", "[0-9.]*")},
         {_value("application_name", "[^\r\n]*?", f"(?:[[:space:]]+(?:{_KEYS}):|[\r\n]|$)")},
         {_value("action_id", "[0-9A-Za-z_]*")}, {_value("object_name")}, {_value("schema_name")},
         {_value("statement", "(?s:.*?)", "(?:[[:space:]]+additional_information|$)")},
         t, CAST(NULL AS BOOLEAN), CAST(NULL AS BIGINT)
  FROM host_text
  WHERE ({has_sql("coalesce(Source, '')", "MSSQL")} OR {has_sql("t", "audit")})
    AND (contains(t, 'server_principal_name:') OR contains(t, 'action_id:')
         OR contains(t, 'statement:'))
  UNION ALL
  SELECT CASE WHEN SourceType_s IS NULL OR SourceType_s = '' THEN 'History' ELSE SourceType_s END,
         coalesce(EventTime_t, TimeGenerated), coalesce(ServerName_s, ''),
         coalesce(DatabaseName_s, ''), coalesce(UserName_s, ''), coalesce(ClientIp_s, ''),
         coalesce(ApplicationName_s, ''), coalesce(Action_s, ''), coalesce(ObjectName_s, ''),
         coalesce(SchemaName_s, ''), coalesce(Statement_s, ''), coalesce(Statement_s, ''),
         CAST(NULL AS BOOLEAN), CAST(NULL AS BIGINT)
  FROM history_audit
)
"""

NATIVE_CTE = r"""
native AS (
  SELECT 'AzureSQL' AS SourceType, TimeGenerated AS EventTime,
         coalesce(CASE WHEN ServerName IS NULL OR ServerName = '' THEN LogicalServerName_s
                       ELSE ServerName END, '') AS ServerName,
         coalesce(DatabaseName, '') AS DatabaseName, coalesce(ServerPrincipalName, '') AS UserName,
         coalesce(ClientIp, '') AS ClientIp, coalesce(ApplicationName, '') AS ApplicationName,
         coalesce(ActionName, '') AS Action, coalesce(ObjectName, '') AS ObjectName,
         coalesce(SchemaName, '') AS SchemaName, coalesce(Statement, '') AS Statement,
         coalesce(Statement, '') AS RawRecord, Succeeded, AffectedRows
  FROM sql_audit_log
)
"""

NORMALIZED_AUDIT_SQL = "WITH " + AUDIT_CTE + " SELECT * FROM audit"

STORED_AUDIT_VIEW_SQL = """
SELECT EventTime_t AS EventTime, SourceType_s AS SourceType, ServerName_s AS ServerName,
       DatabaseName_s AS DatabaseName, UserName_s AS UserName, ClientIp_s AS ClientIp,
       ApplicationName_s AS ApplicationName, Action_s AS Action, ObjectName_s AS ObjectName,
       SchemaName_s AS SchemaName, Statement_s AS Statement, RiskCategory_s AS RiskCategory,
       DetectionName_s AS DetectionName, IsPrivilegedUser_b AS IsPrivilegedUser,
       IsSensitiveObject_b AS IsSensitiveObject, IsAfterHours_b AS IsAfterHours,
       CAST(trunc(AnomalyScore_d) AS INTEGER) AS AnomalyScore,
       BehaviorExplanation_s AS BehaviorExplanation
FROM history_audit WHERE EventTime_t IS NOT NULL
"""
