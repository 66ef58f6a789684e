"""Reference SQL (DuckDB) for identity correlation and the evidence retrievals."""

from auditlens.functions.sqltext import first_distinct_sql, has_sql, in_list, kw_sql
from auditlens.operators.enrich_sql import AS_OF_SQL, utc_hour_sql
from auditlens.operators.findings_sql import UL, either
from auditlens.policy import DEFAULT_POLICY as P
from auditlens.sources.normalize_sql import AUDIT_CTE

RECENT = f"EventTime > {AS_OF_SQL} - INTERVAL 1 DAY"
RISKY = (f"({UL} = '{P.break_glass}' OR {has_sql('ObjectName', P.scd)} "
         f"OR {kw_sql('Statement', P.kw_triage)})")

RISKY_ENTITIES_SQL = f"""
WITH {AUDIT_CTE}
SELECT UserName, count(*) AS SqlEvents, max(EventTime) AS LastSeen,
       {first_distinct_sql('ObjectName', 10)} AS Objects
FROM audit WHERE {RECENT} AND {RISKY} GROUP BY UserName
"""

CORRELATE_IDENTITY_SQL = f"""
WITH {AUDIT_CTE},
risky AS (
  SELECT UserName, count(*) AS SqlEvents, max(EventTime) AS LastSeen,
         {first_distinct_sql('ObjectName', 10)} AS Objects
  FROM audit WHERE {RECENT} AND {RISKY} GROUP BY UserName
),
roll AS (
  SELECT UserPrincipalName, CAST(max(InvestigationPriority) AS INTEGER) AS InvestigationPriority,
         count(*) AS UebaActivities, {first_distinct_sql('ActivityType', 10)} AS ActivityTypes
  FROM behavior_analytics WHERE TimeGenerated > {AS_OF_SQL} - INTERVAL 7 DAY GROUP BY ALL
)
SELECT r.UserName, r.SqlEvents, r.LastSeen, r.Objects, b.InvestigationPriority, b.UebaActivities,
       b.ActivityTypes,
       CASE WHEN b.InvestigationPriority IS NOT NULL
            THEN concat('UEBA priority ', CAST(b.InvestigationPriority AS VARCHAR))
            ELSE 'No UEBA context available yet' END AS UebaContext
FROM risky r LEFT JOIN roll b ON r.UserName = b.UserPrincipalName
"""

_PRIV = f"{UL} IN {in_list(P.priv3)}"
_SENS = either(P.sens7)
_AFTER = f"coalesce({utc_hour_sql('EventTime')} < 6 OR {utc_hour_sql('EventTime')} >= 18, false)"
_RISK = kw_sql("Statement", P.kw_evid)
_BG = f"{UL} = '{P.break_glass}'"

TOP_ANOMALIES_SQL = f"""
WITH {AUDIT_CTE},
f AS (SELECT *, {_PRIV} AS pv, {_SENS} AS sn, {_AFTER} AS af, {_RISK} AS hr, {_BG} AS bg
      FROM audit WHERE {RECENT}),
n AS (
  SELECT EventTime, UserName, DatabaseName, ObjectName, ClientIp, substr(Statement, 1, 400) AS Statement,
    CASE WHEN {kw_sql('Statement', ['GRANT', 'REVOKE', 'ALTER ROLE', 'ADD MEMBER'])} THEN 'PermissionChange'
         WHEN bg THEN 'BreakGlass' WHEN sn THEN 'SensitiveDataAccess'
         WHEN {kw_sql('Statement', P.kw_dml)} THEN 'DataModification' ELSE 'Normal' END AS RiskCategory,
    CASE WHEN bg THEN 'Break-glass account used'
         WHEN pv AND sn AND af THEN 'DBA after-hours sensitive access'
         WHEN lower(UserName) = '{P.normal_user}' AND sn THEN 'Normal user accessing sensitive table'
         WHEN {has_sql('Statement', 'DELETE')} AND {has_sql('ObjectName', P.money)} THEN 'Suspicious DELETE on financial object'
         WHEN hr AND {kw_sql('Statement', ['GRANT', 'ALTER ROLE', 'ADD MEMBER'])} THEN 'Permission escalation'
         WHEN hr THEN 'High-risk statement'
         WHEN sn THEN 'Sensitive object access' ELSE 'None' END AS DetectionName,
    CAST(20 * pv::INT + 30 * sn::INT + 20 * af::INT + 40 * hr::INT + 50 * bg::INT AS INTEGER) AS AnomalyScore
  FROM f)
SELECT * FROM n WHERE DetectionName <> 'None'
ORDER BY AnomalyScore DESC, EventTime DESC, UserName, DatabaseName, ObjectName, ClientIp, Statement,
         RiskCategory, DetectionName
LIMIT 25
"""

PRIVILEGED_SUMMARY_SQL = f"""
WITH {AUDIT_CTE}
SELECT UserName, count(*) AS Events, {first_distinct_sql('ObjectName', 15)} AS Objects,
       min(EventTime) AS FirstSeen, max(EventTime) AS LastSeen
FROM audit WHERE {RECENT} AND {_PRIV} GROUP BY UserName ORDER BY Events DESC, UserName
"""

SENSITIVE_EVIDENCE_SQL = f"""
WITH {AUDIT_CTE}
SELECT EventTime, UserName, DatabaseName, ObjectName, ClientIp, substr(Statement, 1, 400) AS Statement
FROM audit WHERE {RECENT} AND ({has_sql('ObjectName', P.scd)} OR {has_sql('Statement', [*P.fields, P.vip_flag])})
ORDER BY EventTime DESC, UserName, DatabaseName, ObjectName, ClientIp, Statement LIMIT 50
"""

USER_EVIDENCE_SQL = f"""
WITH {AUDIT_CTE}
SELECT EventTime, UserName, DatabaseName, ObjectName, ClientIp, substr(Statement, 1, 400) AS Statement
FROM audit WHERE {RECENT} AND UserName = 'dba_user'
ORDER BY EventTime DESC, UserName, DatabaseName, ObjectName, ClientIp, Statement LIMIT 20
"""
