"""Reference SQL (DuckDB) for the rule and behavioural detections over ``audit``."""

import re

from auditlens.functions.sqltext import (bucket_sql, first_distinct_sql, has_sql, in_list,
                                         kw_sql, quote, names_sql)
from auditlens.operators.enrich_sql import AS_OF_SQL, utc_hour_sql
from auditlens.operators.findings import WORDING
from auditlens.policy import DEFAULT_POLICY as P
from auditlens.sources.normalize_sql import AUDIT_CTE

UL = "lower(UserName)"
RECENT = f"EventTime > {AS_OF_SQL} - INTERVAL 1 DAY"
BASE = f"EventTime BETWEEN {AS_OF_SQL} - INTERVAL 7 DAY AND {AS_OF_SQL} - INTERVAL 1 DAY"


def either(members) -> str:
    """ObjectName or Statement has a member as a whole term."""
    return f"({has_sql('ObjectName', members)} OR {has_sql('Statement', members)})"


def worded_sql(key: str, table: str = "", **values: str) -> str:
    """The Reason and RecommendedAction columns of a detection."""
    def filled(text: str) -> str:
        parts = re.split(r"\{(\w+)\}", text)
        return "concat(" + ", ".join(values.get(part, table + part) if i % 2 else quote(part)
                                     for i, part in enumerate(parts)) + ")"
    return "{} AS Reason, {} AS RecommendedAction".format(*map(filled, WORDING[key]))


def _rows(where: str, key: str, name: str, category: str, score: int) -> str:
    return (f"WITH {AUDIT_CTE} SELECT EventTime, UserName, DatabaseName, ObjectName, Statement, "
            f"{quote(name)} AS DetectionName, {quote(category)} AS RiskCategory, "
            f"CAST({score} AS INTEGER) AS AnomalyScore, {worded_sql(key)} "
            f"FROM audit WHERE {where}")


HIGH_RISK_RULE = (f"({kw_sql('Statement', P.kw_rule)} OR ({kw_sql('Statement', ['DELETE'])} "
                  f"AND {has_sql('Statement', P.money)}))")
ESCALATION = f"({kw_sql('Statement', P.kw_esc)} OR {has_sql('Action', P.act_escalation)})"
BREAK_GLASS_NAMED = f"({UL} = '{P.break_glass}' OR {names_sql('Statement', P.break_glass)})"
STANDARD_SENSITIVE = f"({UL} IN {in_list(P.standard)} AND {either(P.sens5)})"

HIGH_RISK_STATEMENT_SQL = _rows(HIGH_RISK_RULE, "high_risk_statement", "High-risk statement",
                                "HighRiskStatement", 80)
SENSITIVE_BY_STANDARD_USER_SQL = _rows(STANDARD_SENSITIVE, "sensitive_by_standard_user",
                                       "Normal user accessing sensitive table",
                                       "SensitiveDataAccess", 75)
BREAK_GLASS_USED_SQL = _rows(BREAK_GLASS_NAMED, "break_glass_used", "Break-glass account used",
                             "BreakGlass", 100)
PERMISSION_ESCALATION_SQL = _rows(ESCALATION, "permission_escalation", "Permission escalation",
                                  "PermissionChange", 85)
SCHEMA_TAMPERING_SQL = _rows(f"({kw_sql('Statement', P.kw_ddl)} OR {has_sql('Action', P.act_schema)})",
                             "schema_tampering", "Schema tampering", "SchemaChange", 80)
RISKY_STATEMENT_ANOMALY_SQL = _rows(kw_sql("Statement", P.kw_broad), "risky_statement_anomaly",
                                    "High-risk statement anomaly", "HighRiskStatement", 80)
BREAK_GLASS_ACTIVITY_SQL = _rows(f"{UL} = '{P.break_glass}'", "break_glass_activity",
                                 "Break-glass account used", "BreakGlass", 100)

FAILED_LOGIN_BURST_SQL = f"""
WITH {AUDIT_CTE},
g AS (
  SELECT UserName, DatabaseName, {bucket_sql('EventTime', 300)} AS b, count(*) AS n,
         to_json(list_slice(list(Statement ORDER BY EventTime, Statement), 1, 3)) AS stmts
  FROM audit WHERE Action IN ('DATABASE AUTHENTICATION FAILED', 'LOGIN FAILED')
  GROUP BY ALL
)
SELECT b AS EventTime, UserName, DatabaseName, '' AS ObjectName, stmts AS Statement,
       'Failed login burst' AS DetectionName, 'Authentication' AS RiskCategory,
       CAST(60 AS INTEGER) AS AnomalyScore,
       {worded_sql('failed_login_burst', count='n')}
FROM g WHERE n >= 5
"""

SENSITIVE_ACCESS_ANOMALY_SQL = f"""
WITH {AUDIT_CTE},
base AS (SELECT DISTINCT UserName, ObjectName FROM audit
         WHERE {BASE} AND {has_sql('ObjectName', P.scd)})
SELECT a.EventTime, a.UserName, a.DatabaseName, a.ObjectName, a.Statement,
       'Sensitive object access anomaly' AS DetectionName, 'SensitiveDataAccess' AS RiskCategory,
       CAST(70 AS INTEGER) AS AnomalyScore,
       {worded_sql('sensitive_access_anomaly', 'a.')}
FROM audit a ANTI JOIN base b ON a.UserName = b.UserName AND a.ObjectName = b.ObjectName
WHERE a.{RECENT} AND ({has_sql('a.ObjectName', P.scd)} OR {has_sql('a.Statement', P.scd)})
"""

_HOURS = "(VALUES " + ", ".join(f"('{u}', {s}, {e})" for u, s, e in P.hours) + ") AS h(u, s, e)"

OUTSIDE_WORKING_HOURS_SQL = f"""
WITH {AUDIT_CTE},
j AS (SELECT a.*, h.s, h.e, {utc_hour_sql('a.EventTime')} AS hr
      FROM audit a JOIN {_HOURS} ON lower(a.UserName) = h.u)
SELECT EventTime, UserName, DatabaseName, ObjectName, Statement,
       'After-hours behavioural anomaly' AS DetectionName, 'BehaviorAnomaly' AS RiskCategory,
       CAST(55 AS INTEGER) AS AnomalyScore,
       {worded_sql('outside_working_hours', hour='hr', start='s', end='e')}
FROM j WHERE hr < s OR hr >= e
"""

_SCOPE = "(VALUES " + ", ".join(f"('{u}', '{s}')" for u, s in P.scope5) + ") AS r(u, allowed)"


def _has_col(col: str, term_col: str) -> str:
    return (f"coalesce(regexp_matches({col}, '(?i)(^|[^A-Za-z0-9])' || {term_col} || "
            f"'($|[^A-Za-z0-9])'), false)")


OUT_OF_ROLE_ACCESS_SQL = f"""
WITH {AUDIT_CTE}
SELECT a.EventTime, a.UserName, a.DatabaseName, a.ObjectName, a.Statement,
       'Out-of-role data access' AS DetectionName, 'SegregationOfDuties' AS RiskCategory,
       CAST(70 AS INTEGER) AS AnomalyScore,
       {worded_sql('out_of_role_access', 'a.', allowed='r.allowed')}
FROM audit a JOIN {_SCOPE} ON lower(a.UserName) = r.u
WHERE a.ObjectName <> '' AND NOT {_has_col('a.ObjectName', 'r.allowed')}
  AND NOT {_has_col('a.Statement', 'r.allowed')} AND {has_sql('a.ObjectName', P.sens7)}
"""

PRIVILEGED_UNUSUAL_OBJECT_SQL = f"""
WITH {AUDIT_CTE},
base AS (SELECT DISTINCT UserName, ObjectName FROM audit
         WHERE {BASE} AND {UL} IN {in_list(P.priv2)})
SELECT a.EventTime, a.UserName, a.DatabaseName, a.ObjectName, a.Statement,
       'Privileged unusual object access' AS DetectionName, 'SensitiveDataAccess' AS RiskCategory,
       CAST(75 AS INTEGER) AS AnomalyScore,
       {worded_sql('privileged_unusual_object', 'a.')}
FROM audit a ANTI JOIN base b ON a.UserName = b.UserName AND a.ObjectName = b.ObjectName
WHERE a.{RECENT} AND lower(a.UserName) IN {in_list(P.priv2)} AND {has_sql('a.ObjectName', P.sens4p)}
"""

OBJECT_ENUMERATION_SQL = f"""
WITH {AUDIT_CTE},
g AS (SELECT UserName, {bucket_sql('EventTime', 300)} AS b, count(DISTINCT ObjectName) AS d,
             {first_distinct_sql('ObjectName', 15)} AS objs
      FROM audit WHERE ObjectName <> '' GROUP BY ALL)
SELECT b AS EventTime, UserName, '' AS DatabaseName, objs AS ObjectName, '' AS Statement,
       'High velocity object enumeration' AS DetectionName, 'BehaviorAnomaly' AS RiskCategory,
       CAST(50 + d AS INTEGER) AS AnomalyScore,
       {worded_sql('object_enumeration', count='d')}
FROM g WHERE d >= 8
"""

VIP_ACCESS_SPIKE_SQL = f"""
WITH {AUDIT_CTE},
g AS (SELECT UserName, DatabaseName, ObjectName, {bucket_sql('EventTime', 600)} AS b,
             count(*) AS hits, min(Statement) AS stmt
      FROM audit WHERE {has_sql('ObjectName', P.scd)}
        AND {has_sql('Statement', [*P.fields, P.vip_flag])} GROUP BY ALL)
SELECT b AS EventTime, UserName, DatabaseName, ObjectName, stmt AS Statement,
       'VIP record access spike' AS DetectionName, 'SensitiveDataAccess' AS RiskCategory,
       CAST(60 + hits AS INTEGER) AS AnomalyScore,
       {worded_sql('vip_access_spike', count='hits')}
FROM g WHERE hits >= 1
"""

_FORBIDDEN = ("(VALUES " + ", ".join(f"('{u}', '{t}', {quote(lbl)})" for u, t, lbl in P.forbidden)
              + ") AS f(u, term, label)")

CROSS_DOMAIN_ACCESS_SQL = f"""
WITH {AUDIT_CTE}
SELECT a.EventTime, a.UserName, a.DatabaseName, a.ObjectName, a.Statement,
       'Cross-domain access anomaly' AS DetectionName, 'SegregationOfDuties' AS RiskCategory,
       CAST(72 AS INTEGER) AS AnomalyScore,
       {worded_sql('cross_domain_access', 'a.', label='f.label')}
FROM audit a JOIN {_FORBIDDEN} ON lower(a.UserName) = f.u
WHERE {_has_col('a.ObjectName', 'f.term')} OR {_has_col('a.Statement', 'f.term')}
"""
