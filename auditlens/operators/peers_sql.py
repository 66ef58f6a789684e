"""Reference SQL (DuckDB) for the comparisons within a role."""

from auditlens.functions.sqltext import bucket_sql
from auditlens.operators.enrich_sql import UNIFIED_AUDIT_SQL


def _account(col: str) -> str:
    return f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"


ROLES_CTE = f"""
roles AS (SELECT DISTINCT {_account("UserName")} AS Account, {_account("RoleName")} AS Role FROM access_profiles)
"""

VOLUME_TUNING_SQL = f"""
WITH {ROLES_CTE},
windows AS (
  SELECT coalesce(ServerPrincipalName, '') AS UserName, {bucket_sql("TimeGenerated", 300)} AS b, count(*) AS n
  FROM sql_audit_log WHERE ActionName = 'BATCH COMPLETED' GROUP BY ALL
)
SELECT coalesce(Role, '') AS Role, count(DISTINCT w.Account) AS Accounts, count(*) AS Windows,
       quantile_cont(n, 0.5) AS P50, quantile_cont(n, 0.95) AS P95, quantile_cont(n, 0.99) AS P99,
       max(n) AS MaxCount, count(*) FILTER (n >= 50) AS Alerts
FROM (SELECT {_account("UserName")} AS Account, n FROM windows) AS w LEFT JOIN roles USING (Account)
GROUP BY 1
"""

PEER_COMPARISON_SQL = f"""
WITH {ROLES_CTE},
unified AS ({UNIFIED_AUDIT_SQL}),
own AS (
  SELECT {_account("UserName")} AS Account, count(*) AS Events, count(DISTINCT nullif(ObjectName, '')) AS Objects,
         count(*) FILTER (IsSensitiveObject) AS Sensitive, count(*) FILTER (IsAfterHours) AS AfterHours
  FROM unified GROUP BY 1 HAVING Account <> ''
),
placed AS (SELECT coalesce(Role, '') AS Role, own.* FROM own LEFT JOIN roles USING (Account))
SELECT a.Role, a.Account, a.Events, a.Objects, a.Sensitive, a.AfterHours, count(b.Account) AS Peers,
       median(b.Events) AS PeerEvents, median(b.Objects) AS PeerObjects,
       median(b.Sensitive) AS PeerSensitive, median(b.AfterHours) AS PeerAfterHours
FROM placed AS a LEFT JOIN placed AS b ON a.Role = b.Role AND a.Account <> b.Account
GROUP BY ALL
"""
