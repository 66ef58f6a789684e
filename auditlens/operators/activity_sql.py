"""Reference SQL (DuckDB) for silent servers, breached logins and detection accuracy."""

from auditlens.functions.sqltext import in_list
from auditlens.operators.breaches import FAILED, SUCCEEDED
from auditlens.operators.enrich_sql import AS_OF_SQL, UNIFIED_CTE
from auditlens.sources.normalize_sql import AUDIT_CTE


def _trimmed(col: str) -> str:
    return f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"


AUDIT_GAPS_SQL = f"""
WITH {AUDIT_CTE},
e AS (
  SELECT {_trimmed("ServerName")} AS Server, EventTime AS t FROM audit
  WHERE SourceType IN ('AzureSQL', 'SqlServerVM') AND EventTime <= {AS_OF_SQL}
),
following AS (SELECT Server, t, lead(t) OVER (PARTITION BY Server ORDER BY t) AS next FROM e WHERE Server <> ''),
gaps AS (
  SELECT Server, t AS GapStart, coalesce(next, {AS_OF_SQL}) AS GapEnd, next IS NULL AS IsOpen FROM following
  WHERE coalesce(next, {AS_OF_SQL}) - t > INTERVAL 1 HOUR
)
SELECT g.*, (SELECT count(*) FROM e WHERE e.Server = g.Server AND e.t > g.GapStart - INTERVAL 7 DAY
             AND e.t < g.GapEnd - INTERVAL 7 DAY) AS WeekBefore
FROM gaps AS g
"""

BREACHED_LOGINS_SQL = f"""
WITH {AUDIT_CTE},
logins AS (
  SELECT {_trimmed("UserName")} AS Account, EventTime AS t, Action IN {in_list(FAILED)} AS failed, ClientIp
  FROM (SELECT DISTINCT * FROM audit WHERE Action IN {in_list((*FAILED, *SUCCEEDED))})
),
good AS (SELECT Account, t, min(ClientIp) AS ClientIp FROM logins WHERE NOT failed AND Account <> '' GROUP BY ALL),
bad AS (SELECT Account, t FROM logins WHERE failed)
SELECT g.Account, g.t AS LoginTime, g.ClientIp, count(*) AS Failures, min(b.t) AS FirstFailure, max(b.t) AS LastFailure
FROM bad AS b ASOF JOIN good AS g ON b.Account = g.Account AND b.t <= g.t
GROUP BY ALL HAVING count(*) >= 5
"""

DETECTION_ACCURACY_SQL = f"""
WITH {UNIFIED_CTE},
named AS (SELECT DISTINCT EventTime, UserName, Action, ObjectName, Statement, DetectionName FROM unified),
pairs AS (
  SELECT coalesce(nullif(h.DetectionName_s, ''), 'None') AS label, n.DetectionName AS found
  FROM history_audit AS h JOIN named AS n
    ON coalesce(h.EventTime_t, h.TimeGenerated) = n.EventTime AND coalesce(h.UserName_s, '') = n.UserName
   AND coalesce(h.Action_s, '') = n.Action AND coalesce(h.ObjectName_s, '') = n.ObjectName AND coalesce(h.Statement_s, '') = n.Statement
),
names AS (SELECT label AS name FROM pairs UNION SELECT found FROM pairs)
SELECT name AS DetectionName, count(*) FILTER (label = name) AS Labelled, count(*) FILTER (found = name) AS Detected,
       count(*) FILTER (label = name AND found = name) AS Agreed,
       Agreed / nullif(Detected, 0) AS "Precision", Agreed / nullif(Labelled, 0) AS Recall
FROM names JOIN pairs ON name IN (label, found)
WHERE name <> 'None' GROUP BY name
"""
