"""Reference SQL (DuckDB) for the unified view.

``UNIFIED_CTE`` extends ``AUDIT_CTE`` with ``unified`` for reuse by the
report queries.
"""

from auditlens.functions.sqltext import has_sql, in_list, kw_sql
from auditlens.policy import DEFAULT_POLICY as P
from auditlens.sources.normalize_sql import AUDIT_CTE

AS_OF_SQL = "TIMESTAMPTZ '2026-12-01 00:00:00+00'"


def utc_hour_sql(col: str) -> str:
    """UTC hour of a timestamp expression."""
    return f"extract(hour FROM ({col}) AT TIME ZONE 'UTC')"


def _either(members) -> str:
    return f"({has_sql('ObjectName', members)} OR {has_sql('Statement', members)})"


def _scope_case() -> str:
    parts = " ".join(f"WHEN ul = '{u}' THEN '{s}'" for u, s in P.scope5)
    return f"CASE {parts} END"


def _outside_case() -> str:
    schemas = sorted({s for _, s in P.scope5})
    parts = " ".join(
        f"WHEN ExpectedSchema = '{s}' THEN NOT ({has_sql('ObjectName', s)} OR {has_sql('Statement', s)})"
        for s in schemas)
    return f"CASE {parts} ELSE false END"


FLAGGED_CTE = f"""
flagged0 AS (
  SELECT *, lower(UserName) AS ul FROM audit
),
flagged AS (
  SELECT *,
    ul IN {in_list(P.priv3)} AS IsPrivilegedUser,
    {_either(P.sens8)} AS IsSensitiveObject,
    coalesce({utc_hour_sql('EventTime')} < 6 OR {utc_hour_sql('EventTime')} >= 18, false) AS IsAfterHours,
    {kw_sql('Statement', P.kw_flag)} AS IsHighRiskStatement,
    {_scope_case()} AS ExpectedSchema
  FROM flagged0
),
roled AS (
  SELECT *, IsSensitiveObject AND ExpectedSchema IS NOT NULL AND ({_outside_case()})
         AS IsOutsideExpectedRole
  FROM flagged
),
baseline AS (
  SELECT DISTINCT UserName, ObjectName FROM roled
  WHERE EventTime BETWEEN {AS_OF_SQL} - INTERVAL 7 DAY AND {AS_OF_SQL} - INTERVAL 1 DAY
    AND IsSensitiveObject AND ObjectName <> ''
),
firsted AS (
  SELECT r.*, r.IsSensitiveObject AND r.ObjectName <> '' AND b.UserName IS NULL AS IsNewObjectForUser
  FROM roled r LEFT JOIN baseline b ON r.UserName = b.UserName AND r.ObjectName = b.ObjectName
),
laddered AS (
  SELECT *,
    CASE WHEN {kw_sql('Statement', P.kw_permission)} OR {has_sql('Action', P.act_permission)} THEN 'PermissionChange'
         WHEN ul = '{P.break_glass}' THEN 'BreakGlass'
         WHEN {kw_sql('Statement', P.kw_schema)} OR {has_sql('Action', P.act_schema)} THEN 'SchemaChange'
         WHEN IsSensitiveObject THEN 'SensitiveDataAccess'
         WHEN {kw_sql('Statement', P.kw_dml)} THEN 'DataModification'
         WHEN {has_sql('Action', 'LOGIN')} OR {has_sql('Statement', 'LOGIN')} THEN 'Authentication'
         ELSE 'Normal' END AS RiskCategory
  FROM firsted
),
unified AS (
  SELECT SourceType, EventTime, ServerName, DatabaseName, UserName, ClientIp, ApplicationName,
    Action, ObjectName, SchemaName, Statement, RiskCategory,
    CASE WHEN ul = '{P.break_glass}' THEN 'Break-glass account used'
         WHEN IsPrivilegedUser AND IsSensitiveObject AND IsAfterHours THEN 'DBA after-hours sensitive access'
         WHEN ul = '{P.normal_user}' AND IsSensitiveObject THEN 'Normal user accessing sensitive table'
         WHEN {has_sql('Statement', 'DELETE')} AND {has_sql('ObjectName', P.money)} THEN 'Suspicious DELETE on financial object'
         WHEN RiskCategory = 'PermissionChange' THEN 'Permission escalation'
         WHEN IsOutsideExpectedRole THEN 'Out-of-role data access'
         WHEN IsNewObjectForUser THEN 'First-time sensitive object access'
         WHEN IsHighRiskStatement THEN 'High-risk statement'
         ELSE 'None' END AS DetectionName,
    IsPrivilegedUser, IsSensitiveObject, IsAfterHours, IsNewObjectForUser, IsOutsideExpectedRole,
    IsHighRiskStatement,
    CAST(20 * IsPrivilegedUser::INT + 30 * IsSensitiveObject::INT + 20 * IsAfterHours::INT
         + 40 * IsHighRiskStatement::INT + 30 * IsOutsideExpectedRole::INT
         + 25 * IsNewObjectForUser::INT + 50 * (ul = '{P.break_glass}')::INT AS INTEGER) AS AnomalyScore,
    concat(CASE WHEN IsPrivilegedUser THEN 'privileged user; ' ELSE '' END,
           CASE WHEN IsSensitiveObject THEN 'sensitive object; ' ELSE '' END,
           CASE WHEN IsAfterHours THEN 'after-hours; ' ELSE '' END,
           CASE WHEN IsOutsideExpectedRole THEN 'out-of-role for user; ' ELSE '' END,
           CASE WHEN IsNewObjectForUser THEN 'first-time access; ' ELSE '' END,
           CASE WHEN IsHighRiskStatement THEN 'high-risk statement; ' ELSE '' END) AS BehaviorExplanation,
    RawRecord
  FROM laddered
)
"""

UNIFIED_CTE = AUDIT_CTE + "," + FLAGGED_CTE

UNIFIED_AUDIT_SQL = "WITH " + UNIFIED_CTE + " SELECT * FROM unified"
