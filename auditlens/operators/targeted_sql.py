"""Reference SQL (DuckDB) for the targeted detections and the alert rules."""

from auditlens.functions.sqltext import bucket_sql, first_distinct_sql, has_sql, in_list, kw_sql
from auditlens.operators.enrich_sql import AS_OF_SQL, utc_hour_sql
from auditlens.operators.findings_sql import (BREAK_GLASS_NAMED, ESCALATION, STANDARD_SENSITIVE,
                                              UL, either)
from auditlens.policy import DEFAULT_POLICY as P
from auditlens.sources.normalize_sql import AUDIT_CTE, NATIVE_CTE

NIGHT = f"({utc_hour_sql('EventTime')} < 6 OR {utc_hour_sql('EventTime')} >= 18)"


def _select(cols: str, where: str, source: str = "audit") -> str:
    cte = AUDIT_CTE if source == "audit" else NATIVE_CTE
    return f"WITH {cte} SELECT {cols} FROM {source} WHERE {where}"


DBA_NIGHT_VIP_SQL = _select(
    "EventTime, UserName, DatabaseName, ObjectName, Statement",
    f"{UL} IN {in_list(P.priv2)} AND {NIGHT} AND ({has_sql('ObjectName', P.scd)} "
    f"OR {has_sql('Statement', P.fields)})")

NORMAL_USER_SENSITIVE_SQL = _select(
    "EventTime, UserName, ObjectName, Succeeded, Statement",
    f"{UL} = '{P.normal_user}' AND {either(P.sens4n)}")

FINANCIAL_DELETE_SQL = _select(
    "EventTime, UserName, DatabaseName, ObjectName, Statement",
    f"{kw_sql('Statement', ['DELETE'])} AND {either(P.money)}")

FRAUD_ANALYST_HR_SQL = _select(
    "EventTime, UserName, ObjectName, Statement",
    f"{UL} = '{P.fraud_analyst}' AND ({has_sql('ObjectName', ['EmployeeAccessProfiles', P.scd])} "
    f"OR {has_sql('Statement', ['hr.', 'SalaryBand', 'EmployeeAccessProfiles'])})")

PAYMENTS_ANALYST_RISK_SQL = _select(
    "EventTime, UserName, ObjectName, Statement",
    f"{UL} = '{P.payments_analyst}' AND {either(['SanctionsScreening', 'FraudSignals'])}")

FIRST_SENSITIVE_ACCESS_SQL = f"""
WITH {AUDIT_CTE},
base AS (SELECT DISTINCT UserName, ObjectName FROM audit
         WHERE EventTime BETWEEN {AS_OF_SQL} - INTERVAL 7 DAY AND {AS_OF_SQL} - INTERVAL 1 DAY
           AND {has_sql('ObjectName', P.scd)})
SELECT a.EventTime, a.UserName, a.ObjectName, a.Statement
FROM audit a ANTI JOIN base b ON a.UserName = b.UserName AND a.ObjectName = b.ObjectName
WHERE a.EventTime > {AS_OF_SQL} - INTERVAL 1 DAY AND {has_sql('a.ObjectName', P.scd)}
"""

BULK_READ_BURST_SQL = f"""
WITH {AUDIT_CTE}
SELECT UserName, {bucket_sql('EventTime', 300)} AS EventTime, count(*) AS QueryCount,
       CAST(sum(coalesce(AffectedRows, 0)) AS BIGINT) AS AffectedRows
FROM audit WHERE Action = 'BATCH COMPLETED' GROUP BY ALL HAVING count(*) >= 50
ORDER BY QueryCount DESC, UserName, EventTime
"""

MULTI_CLIENT_SESSION_SQL = f"""
WITH {AUDIT_CTE},
c AS (SELECT UserName, {bucket_sql('EventTime', 300)} AS EventTime,
             concat(ClientIp, '|', ApplicationName) AS client
      FROM audit WHERE ClientIp <> '' OR ApplicationName <> '')
SELECT UserName, EventTime, count(DISTINCT client) AS DistinctClients,
       {first_distinct_sql('client', 10)} AS Clients
FROM c GROUP BY ALL HAVING count(DISTINCT client) >= 2
"""

VIP_FLAG_LOOKUPS_SQL = f"""
WITH {AUDIT_CTE}
SELECT UserName, {bucket_sql('EventTime', 600)} AS EventTime, count(*) AS VIPAccesses
FROM audit WHERE {has_sql('ObjectName', P.scd)} AND {has_sql('Statement', P.vip_flag)}
GROUP BY ALL ORDER BY VIPAccesses DESC, UserName, EventTime
"""

_ALERT_COLS = "EventTime, UserName, DatabaseName, ObjectName, Action, Statement"
FAILED = "Action IN ('DATABASE AUTHENTICATION FAILED', 'LOGIN FAILED')"
ALERT_HIGH_RISK = (f"({kw_sql('Statement', P.kw_alert)} OR ({kw_sql('Statement', ['DELETE'])} AND "
                   "coalesce(regexp_matches(Statement, '(?i)(Transactions|PaymentInstructions|"
                   "WireTransfers)'), false)))")
ALERT_PRIV_NIGHT = (f"({UL} IN {in_list(P.priv3)} AND {NIGHT} AND ({has_sql('ObjectName', P.scd)} "
                    f"OR {has_sql('Statement', [*P.fields, P.national_id])}))")

ALERT_FAILED_LOGINS_SQL = f"""
WITH {NATIVE_CTE}
SELECT UserName, {bucket_sql('EventTime', 300)} AS EventTime, count(*) AS FailedLogins
FROM native WHERE {FAILED} GROUP BY ALL HAVING count(*) >= 5
"""
ALERT_VOLUME_SPIKE_SQL = f"""
WITH {NATIVE_CTE}
SELECT UserName, {bucket_sql('EventTime', 300)} AS EventTime, count(*) AS StatementCount
FROM native WHERE Action = 'BATCH COMPLETED' GROUP BY ALL HAVING count(*) >= 50
"""
ALERT_HIGH_RISK_SQL = _select(_ALERT_COLS, ALERT_HIGH_RISK, "native")
ALERT_SENSITIVE_ACCESS_SQL = _select(_ALERT_COLS, STANDARD_SENSITIVE, "native")
ALERT_PRIVILEGED_NIGHT_SQL = _select("EventTime, UserName, DatabaseName, ObjectName, Statement",
                                     ALERT_PRIV_NIGHT, "native")
ALERT_BREAK_GLASS_SQL = _select(_ALERT_COLS, BREAK_GLASS_NAMED, "native")
ALERT_ESCALATION_SQL = _select(_ALERT_COLS, ESCALATION, "native")

ALERT_REPLAY_SQL = f"""
WITH {NATIVE_CTE},
hits AS (
  SELECT 'alert_high_risk' AS Rule, 1 AS Severity, UserName, EventTime AS t FROM native WHERE {ALERT_HIGH_RISK}
  UNION ALL SELECT 'alert_sensitive_access', 1, UserName, EventTime FROM native WHERE {STANDARD_SENSITIVE}
  UNION ALL SELECT 'alert_privileged_night', 1, UserName, EventTime FROM native WHERE {ALERT_PRIV_NIGHT}
  UNION ALL SELECT 'alert_break_glass', 0, UserName, EventTime FROM native WHERE {BREAK_GLASS_NAMED}
  UNION ALL SELECT 'alert_escalation', 1, UserName, EventTime FROM native WHERE {ESCALATION}
  UNION ALL SELECT 'alert_failed_logins', 2, UserName, b + INTERVAL 299999999 MICROSECOND FROM (
      SELECT UserName, {bucket_sql('EventTime', 300)} AS b FROM native WHERE {FAILED}
      GROUP BY ALL HAVING count(*) >= 5)
  UNION ALL SELECT 'alert_volume_spike', 2, UserName, b + INTERVAL 299999999 MICROSECOND FROM (
      SELECT UserName, {bucket_sql('EventTime', 300)} AS b FROM native WHERE Action = 'BATCH COMPLETED'
      GROUP BY ALL HAVING count(*) >= 50)
),
w AS (
  SELECT Rule, Severity, UserName, to_timestamp((epoch_us(t) // 300000000) * 300) AS s0 FROM hits
)
SELECT Rule, CAST(Severity AS INTEGER) AS Severity, UserName, ws AS WindowStart,
       ws + INTERVAL 10 MINUTE AS WindowEnd, count(*) AS ResultCount
FROM (SELECT Rule, Severity, UserName, s0 AS ws FROM w
      UNION ALL SELECT Rule, Severity, UserName, s0 - INTERVAL 5 MINUTE FROM w)
GROUP BY ALL
"""

ALERT_DIGEST_SQL = f"""
SELECT Rule, Severity, UserName, CAST(WindowStart AT TIME ZONE 'UTC' AS DATE) AS Day, count(*) AS Windows,
       CAST(sum(ResultCount) AS BIGINT) AS Results, min(WindowStart) AS FirstWindow,
       max(WindowStart) AS LastWindow
FROM ({ALERT_REPLAY_SQL}) GROUP BY ALL
"""
