"""Reference SQL (DuckDB) for the dashboard reports and hunting queries over ``unified``."""

from auditlens.functions.sqltext import bucket_sql, first_distinct_sql, has_sql, kw_sql
from auditlens.operators.enrich_sql import AS_OF_SQL, UNIFIED_CTE, utc_hour_sql
from auditlens.policy import DEFAULT_POLICY as P

W = "WITH " + UNIFIED_CTE
RECENT = f"EventTime > {AS_OF_SQL} - INTERVAL 1 DAY"
BASE = f"EventTime BETWEEN {AS_OF_SQL} - INTERVAL 7 DAY AND {AS_OF_SQL} - INTERVAL 1 DAY"

EVENTS_OVER_TIME_SQL = f"{W} SELECT {bucket_sql('EventTime', 900)} AS EventTime, count(*) AS Events FROM unified GROUP BY ALL"
EVENTS_BY_SOURCE_SQL = f"{W} SELECT SourceType, count(*) AS Events FROM unified GROUP BY ALL"
TOP_USERS_SQL = (f"{W} SELECT UserName, count(*) AS Events FROM unified WHERE UserName <> '' "
                 "GROUP BY ALL ORDER BY Events DESC, UserName LIMIT 20")
TOP_PRIVILEGED_USERS_SQL = (f"{W} SELECT UserName, count(*) AS Events FROM unified WHERE IsPrivilegedUser "
                            "GROUP BY ALL ORDER BY Events DESC, UserName LIMIT 10")
TOP_OBJECTS_SQL = (f"{W} SELECT ObjectName, count(*) AS Accesses FROM unified WHERE ObjectName <> '' "
                   "GROUP BY ALL ORDER BY Accesses DESC, ObjectName LIMIT 20")
SENSITIVE_ACCESS_COUNTS_SQL = (f"{W} SELECT UserName, ObjectName, count(*) AS Accesses FROM unified "
                               "WHERE IsSensitiveObject GROUP BY ALL ORDER BY Accesses DESC, UserName, ObjectName")
FAILED_LOGINS_SQL = (f"{W} SELECT UserName, {bucket_sql('EventTime', 300)} AS EventTime, count(*) AS Failures "
                     f"FROM unified WHERE RiskCategory = 'Authentication' AND ({has_sql('Action', 'FAILED')} "
                     f"OR {has_sql('Statement', 'FAILED')}) GROUP BY ALL ORDER BY EventTime DESC, UserName")
HIGH_RISK_LOG_SQL = (f"{W} SELECT EventTime, SourceType, UserName, DatabaseName, ObjectName, Action, Statement "
                     "FROM unified WHERE RiskCategory IN ('PermissionChange', 'SchemaChange') OR "
                     f"({kw_sql('Statement', ['DELETE'])} AND {has_sql('ObjectName', P.money)}) "
                     "ORDER BY EventTime DESC, SourceType, UserName, DatabaseName, ObjectName, Action, Statement")
AFTER_HOURS_BY_USER_SQL = (f"{W} SELECT UserName, IsPrivilegedUser, count(*) AS Events FROM unified "
                           "WHERE IsAfterHours GROUP BY ALL ORDER BY Events DESC, UserName, IsPrivilegedUser")
NEW_CLIENT_IPS_SQL = f"""{W},
base AS (SELECT DISTINCT UserName, ClientIp FROM unified WHERE {BASE})
SELECT u.UserName, u.ClientIp, min(u.EventTime) AS FirstSeen, count(*) AS Events
FROM unified u ANTI JOIN base b ON u.UserName = b.UserName AND u.ClientIp = b.ClientIp
WHERE u.{RECENT} AND u.ClientIp <> '' GROUP BY ALL ORDER BY FirstSeen DESC, UserName, ClientIp
"""
ACTIVITY_HEATMAP_SQL = (f"{W} SELECT CAST(dayofweek(EventTime AT TIME ZONE 'UTC') AS INTEGER) AS DayOfWeek, "
                        f"CAST({utc_hour_sql('EventTime')} AS INTEGER) AS Hour, count(*) AS Events "
                        "FROM unified GROUP BY ALL")
PRIVILEGED_TIMELINE_SQL = (f"{W} SELECT {bucket_sql('EventTime', 900)} AS EventTime, UserName, "
                           "count(*) AS Events FROM unified WHERE IsPrivilegedUser GROUP BY ALL")
INVESTIGATION_TABLE_SQL = f"""{W}
SELECT EventTime AS "When", UserName AS Who, IsPrivilegedUser AS Privileged, ClientIp AS FromWhere,
       SourceType AS Source, DatabaseName AS "Database", ObjectName AS Against, Action AS What,
       RiskCategory AS Risk,
       CASE WHEN RiskCategory = 'Normal' AND NOT IsAfterHours THEN 'Normal' ELSE 'Review' END AS Verdict,
       Statement
FROM unified
ORDER BY "When" DESC, Who, Privileged, FromWhere, Source, "Database", Against, What, Risk, Verdict,
         Statement
LIMIT 500
"""
USER_PROFILE_SQL = f"""{W}
SELECT UserName, IsPrivilegedUser, count(*) AS Events, count(DISTINCT ObjectName) AS DistinctObjects,
       CAST(count_if(IsSensitiveObject) AS BIGINT) AS SensitiveHits,
       CAST(count_if(IsAfterHours) AS BIGINT) AS AfterHours,
       count(DISTINCT ClientIp) AS DistinctClientIps, min(EventTime) AS FirstSeen,
       max(EventTime) AS LastSeen
FROM unified GROUP BY ALL ORDER BY SensitiveHits DESC, Events DESC, UserName, IsPrivilegedUser
"""
RARE_OBJECTS_SQL = f"""{W}
SELECT ObjectName, count(DISTINCT UserName) AS Users, count(*) AS Accesses,
       {first_distinct_sql('UserName', 10)} AS UserList
FROM unified WHERE ObjectName <> '' GROUP BY ALL HAVING count(DISTINCT UserName) <= 2
ORDER BY Accesses DESC, ObjectName
"""
FIRST_TIME_SENSITIVE_SQL = f"""{W},
base AS (SELECT DISTINCT UserName, ObjectName FROM unified WHERE IsSensitiveObject AND {BASE})
SELECT u.EventTime, u.UserName, u.ObjectName, u.DatabaseName, u.Statement
FROM unified u ANTI JOIN base b ON u.UserName = b.UserName AND u.ObjectName = b.ObjectName
WHERE u.IsSensitiveObject AND u.{RECENT}
ORDER BY u.EventTime DESC, u.UserName, u.ObjectName, u.DatabaseName, u.Statement
"""
OFF_HOURS_PRIVILEGED_SQL = (f"{W} SELECT EventTime, UserName, ObjectName, RiskCategory, Statement FROM unified "
                            "WHERE IsPrivilegedUser AND IsAfterHours ORDER BY EventTime DESC, UserName, ObjectName, RiskCategory, Statement")
_SCOPE3 = " OR ".join(
    f"(UserName = '{u}' AND NOT ({has_sql('ObjectName', s)} OR {has_sql('SchemaName', s)}))"
    for u, s in P.scope3)
DUTY_BREACHES_SQL = (f"{W} SELECT EventTime, UserName, ObjectName, SchemaName, Statement FROM unified "
                     f"WHERE ObjectName <> '' AND ({_SCOPE3}) AND (IsSensitiveObject OR "
                     "RiskCategory = 'SensitiveDataAccess') ORDER BY EventTime DESC, UserName, ObjectName, SchemaName, Statement")
MINUTE_BURSTS_SQL = (f"{W} SELECT UserName, {bucket_sql('EventTime', 60)} AS EventTime, count(*) AS StatementsPerMin "
                     "FROM unified GROUP BY ALL HAVING count(*) >= 20")
IP_FANOUT_SQL = (f"{W} SELECT UserName, count(DISTINCT ClientIp) AS IpCount, {first_distinct_sql('ClientIp', 20)} AS Ips "
                 "FROM unified WHERE ClientIp <> '' GROUP BY ALL HAVING count(DISTINCT ClientIp) >= 2")
CHANGE_TRAIL_SQL = (f"{W} SELECT EventTime, UserName, ObjectName, Action, RiskCategory, Statement FROM unified "
                    "WHERE RiskCategory IN ('PermissionChange', 'SchemaChange') "
                    "ORDER BY EventTime DESC, UserName, ObjectName, Action, RiskCategory, Statement")
