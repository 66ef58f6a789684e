"""Reference SQL (DuckDB) for the dashboard datasets and identity queries."""

from auditlens.functions.sqltext import has_sql, in_list
from auditlens.operators.enrich_sql import AS_OF_SQL
from auditlens.operators.dashboard import HIGH_RISK_NAMES, TILE_NAMES
from auditlens.policy import DEFAULT_POLICY as P

SINCE = f"{AS_OF_SQL} - INTERVAL 30 DAY"
ROWS_CTE = f"""
stored AS (
  SELECT EventTime_t AS EventTime, UserName_s AS U, ObjectName_s AS O, DetectionName_s AS D,
         coalesce(IsPrivilegedUser_b, false) AS P
  FROM history_audit WHERE EventTime_t IS NOT NULL AND EventTime_t >= {SINCE}
),
live AS (
  SELECT TimeGenerated AS EventTime, ServerPrincipalName AS U, ObjectName AS O, '' AS D,
         coalesce(lower(ServerPrincipalName) IN {in_list(P.priv3)}, false) AS P
  FROM sql_audit_log WHERE TimeGenerated >= {SINCE}
),
allrows AS (SELECT * FROM stored UNION ALL SELECT * FROM live)
"""
LAB = "(D IS NOT NULL AND D <> '' AND D <> 'None')"

FILTER_OPTIONS_SQL = """
SELECT DISTINCT field, value FROM (
  SELECT 'UserName' AS field, UserName_s AS value FROM history_audit
  UNION ALL SELECT 'DetectionName', DetectionName_s FROM history_audit WHERE DetectionName_s <> 'None'
  UNION ALL SELECT 'DatabaseName', DatabaseName_s FROM history_audit)
WHERE value IS NOT NULL AND value <> '' ORDER BY field, value
"""

EXECUTIVE_KPIS_SQL = f"""
WITH {ROWS_CTE},
a AS (SELECT count(*) AS a1, count_if({LAB}) AS a2, count_if(D IN {in_list(HIGH_RISK_NAMES)}) AS a3,
             count_if(P AND {LAB}) AS a4, count_if({has_sql('O', P.scd)}) AS a5,
             count_if(lower(U) = '{P.break_glass}') AS a6 FROM allrows)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT '1 Audit events' AS metric, a1 AS value FROM a
  UNION ALL SELECT '2 Behaviour anomalies', a2 FROM a
  UNION ALL SELECT '3 High-risk anomalies', a3 FROM a
  UNION ALL SELECT '4 Privileged-user anomalies', a4 FROM a
  UNION ALL SELECT '5 Sensitive-data accesses', a5 FROM a
  UNION ALL SELECT '6 Break-glass uses', a6 FROM a)
"""

DAILY_VOLUME_SQL = f"""
SELECT to_timestamp((epoch_us(EventTime_t) // 86400000000) * 86400) AS Day,
       SourceType_s AS SourceType, count(*) AS Events
FROM history_audit WHERE EventTime_t IS NOT NULL AND EventTime_t >= {SINCE} GROUP BY ALL
"""

_CLASS = f"CASE WHEN lower(U) IN {in_list(P.priv3)} THEN 'Privileged' ELSE 'Standard' END"

USER_ACTIVITY_SQL = f"""
WITH {ROWS_CTE}
SELECT U, count(*) AS Events, count(DISTINCT O) AS DistinctObjects, {_CLASS} AS Class
FROM allrows WHERE U IS NOT NULL AND U <> '' GROUP BY U ORDER BY Events DESC, U LIMIT 20
"""

PRIVILEGE_SPLIT_SQL = f"""
WITH {ROWS_CTE}
SELECT {_CLASS} AS Class, count(*) AS Events FROM allrows WHERE U IS NOT NULL AND U <> '' GROUP BY ALL
"""

SENSITIVE_FEED_SQL = f"""
SELECT EventTime_t AS EventTime, UserName_s AS "User", DatabaseName_s AS DatabaseName,
       ObjectName_s AS ObjectName, Statement_s AS Statement
FROM history_audit
WHERE EventTime_t IS NOT NULL AND EventTime_t >= {SINCE}
  AND ({has_sql('ObjectName_s', P.scd)} OR {has_sql('Statement_s', [P.scd, *P.fields, P.vip_flag])})
ORDER BY EventTime DESC, "User" NULLS FIRST, DatabaseName NULLS FIRST, ObjectName NULLS FIRST,
         Statement NULLS FIRST LIMIT 100
"""

TOP_SCORED_SQL = f"""
SELECT EventTime_t AS EventTime, UserName_s AS UserName, ObjectName_s AS ObjectName,
       DetectionName_s AS DetectionName, RiskCategory_s AS RiskCategory,
       CAST(trunc(AnomalyScore_d) AS INTEGER) AS AnomalyScore, BehaviorExplanation_s AS AISignals
FROM history_audit
WHERE EventTime_t IS NOT NULL AND EventTime_t >= {SINCE}
  AND DetectionName_s IS NOT NULL AND DetectionName_s <> '' AND DetectionName_s <> 'None'
ORDER BY AnomalyScore DESC NULLS LAST, EventTime, UserName NULLS FIRST, ObjectName NULLS FIRST,
         DetectionName NULLS FIRST, RiskCategory NULLS FIRST, AISignals NULLS FIRST
LIMIT 25
"""

_TILES = "(VALUES " + ", ".join(f"('{t}')" for t in TILE_NAMES) + ") AS t(Detection)"
DETECTION_TILES_SQL = f"""
WITH {ROWS_CTE}
SELECT t.Detection, CAST(count(a.D) AS BIGINT) AS C
FROM {_TILES} LEFT JOIN allrows a ON a.D = t.Detection GROUP BY t.Detection
"""

INVESTIGATE_SQL = f"""
SELECT EventTime_t AS EventTime, SourceType_s AS SourceType, UserName_s AS UserName,
       DatabaseName_s AS DatabaseName, ObjectName_s AS ObjectName, Action_s AS Action,
       DetectionName_s AS DetectionName, RiskCategory_s AS RiskCategory,
       CAST(trunc(AnomalyScore_d) AS INTEGER) AS AnomalyScore,
       BehaviorExplanation_s AS BehaviorExplanation, Statement_s AS Statement
FROM history_audit WHERE EventTime_t IS NOT NULL AND EventTime_t >= {SINCE}
ORDER BY AnomalyScore DESC NULLS LAST, EventTime DESC, SourceType NULLS FIRST, UserName NULLS FIRST,
         DatabaseName NULLS FIRST, ObjectName NULLS FIRST, Action NULLS FIRST,
         DetectionName NULLS FIRST, RiskCategory NULLS FIRST, BehaviorExplanation NULLS FIRST,
         Statement NULLS FIRST
LIMIT 500
"""

IDENTITY_PRIORITY_SQL = f"""
SELECT UserPrincipalName AS "User", CAST(max(InvestigationPriority) AS INTEGER) AS InvestigationPriority,
       count(*) AS Activities
FROM behavior_analytics WHERE TimeGenerated > {AS_OF_SQL} - INTERVAL 7 DAY
GROUP BY ALL ORDER BY InvestigationPriority DESC NULLS LAST, "User" LIMIT 50
"""

SOURCE_COVERAGE_SQL = """
SELECT 'sql_audit_log' AS source, count(*) AS "rows",
       count(DISTINCT CAST(TimeGenerated AT TIME ZONE 'UTC' AS DATE)) AS days FROM sql_audit_log
UNION ALL
SELECT 'host_event_log', count(*), count(DISTINCT CAST(TimeGenerated AT TIME ZONE 'UTC' AS DATE))
FROM host_event_log
UNION ALL
SELECT 'history_audit', count(*),
       count(DISTINCT CAST(coalesce(EventTime_t, TimeGenerated) AT TIME ZONE 'UTC' AS DATE))
FROM history_audit
"""

RECENT_SECURITY_ALERTS_SQL = f"""
SELECT SystemAlertId, TimeGenerated AS AlertTime, AlertName, AlertSeverity, Entities
FROM security_alerts
WHERE TimeGenerated > {AS_OF_SQL} - INTERVAL 7 DAY AND AlertName IS NOT NULL AND AlertName <> ''
"""

POLICY_LOOKUPS_SQL = r"""
SELECT DISTINCT * FROM (
  SELECT 'hours' AS lookup, UserName AS name, CAST(NULL AS VARCHAR) AS value,
         CAST(NormalWorkingHoursStart AS INTEGER) AS start_hour,
         CAST(NormalWorkingHoursEnd AS INTEGER) AS end_hour
  FROM access_profiles
  UNION ALL
  SELECT 'scope', name, value, NULL, NULL FROM (
    SELECT UserName AS name, regexp_replace(unnest(string_split(ExpectedSchemas, ',')), '^\s+|\s+$', '', 'g') AS value
    FROM access_profiles WHERE ExpectedSchemas IS NOT NULL) WHERE value <> ''
  UNION ALL
  SELECT 'sensitive', lower(regexp_replace(ObjectName, '^\s+|\s+$', '', 'g')),
         lower(regexp_replace(SensitivityLevel, '^\s+|\s+$', '', 'g')), NULL, NULL
  FROM sensitive_catalog)
"""
