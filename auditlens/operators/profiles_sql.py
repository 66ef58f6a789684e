"""Reference SQL (DuckDB) for the detections driven by profiles and catalogue.

It matches names letter by letter between term boundaries, which is the
whole-term test for names of one term.
"""

from auditlens.operators.enrich_sql import utc_hour_sql
from auditlens.sources.normalize_sql import AUDIT_CTE

HOUR = utc_hour_sql("EventTime")


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def _has(text: str, member: str) -> str:
    return f"regexp_matches({text}, '(?i)(^|[^A-Za-z0-9])' || regexp_escape({member}) || '($|[^A-Za-z0-9])')"


PROFILE_FINDINGS_SQL = f"""
WITH {AUDIT_CTE},
shifts AS (
  SELECT DISTINCT lower({_trim("UserName")}) AS account, NormalWorkingHoursStart AS a, NormalWorkingHoursEnd AS b
  FROM access_profiles
),
rosters AS (
  SELECT account, list((a, b)) AS ranges, string_agg(a || '-' || b, ', ' ORDER BY a, b) AS shown FROM shifts GROUP BY account
),
schemas AS (
  SELECT DISTINCT account, name FROM (
    SELECT lower({_trim("UserName")}) AS account, {_trim("unnest(string_split(ExpectedSchemas, ','))")} AS name
    FROM access_profiles) WHERE name <> ''
),
scopes AS (
  SELECT account, list(name) AS names, string_agg(name, ', ' ORDER BY name) AS shown
  FROM schemas GROUP BY account HAVING NOT bool_or(upper(name) = 'ALL')
),
entries AS (SELECT DISTINCT {_trim("ObjectName")} AS entry FROM sensitive_catalog),
objects AS (
  SELECT DISTINCT o.ObjectName FROM (SELECT DISTINCT ObjectName FROM audit) AS o, entries
  WHERE entry <> '' AND {_has("o.ObjectName", "entry")}
),
named AS (SELECT *, lower({_trim("UserName")}) AS account, {HOUR} AS h FROM audit)
SELECT EventTime, UserName, DatabaseName, ObjectName, Statement, 'After-hours behavioural anomaly' AS DetectionName,
       'BehaviorAnomaly' AS RiskCategory, CAST(55 AS INTEGER) AS AnomalyScore,
       concat(h, ':00 UTC is in none of the shifts kept for ', UserName, ': ', shown) AS Reason,
       concat('Ask the roster owner whether ', UserName, ' changed shifts, then correct the profile or the access') AS RecommendedAction
FROM named JOIN rosters USING (account)
WHERE NOT EXISTS (SELECT 1 FROM shifts WHERE shifts.account = named.account AND h >= a AND h < b)
UNION ALL
SELECT EventTime, UserName, DatabaseName, ObjectName, Statement, 'Out-of-role data access', 'SegregationOfDuties', CAST(70 AS INTEGER),
       concat(ObjectName, ' is in the catalogue of sensitive objects; the profiles of ', UserName, ' cover: ', shown),
       'Have the owner of the object confirm the need, then add the schema to the profile or remove the right'
FROM named JOIN scopes USING (account) SEMI JOIN objects USING (ObjectName)
WHERE NOT EXISTS (SELECT 1 FROM schemas WHERE schemas.account = named.account
                  AND ({_has("named.ObjectName", "name")} OR {_has("named.Statement", "name")}))
"""
