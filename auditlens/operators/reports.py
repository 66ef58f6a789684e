"""Dashboard reports and hunting queries over the unified view.

"Top n" is an ordered limit with a full tie-break, which Spark runs as a
per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.lists import distinct_values
from auditlens.functions.terms import has_any, kw
from auditlens.functions.timecols import bucket_start, ts_lit, utc_hour, utc_weekday
from auditlens.operators.joins import broadcast_if_small, stored_once
from auditlens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy


def newest_first(df: DataFrame, store: bool = True) -> DataFrame:
    """Newest rows first; equal times are ordered by the remaining columns.

    A sort reads its rows twice, the first time to find the ranges.  They are
    stored before, so that the events behind them are searched once.  Without
    ``store`` they are not, for questions about the last days only.
    """
    rest = [F.col(c).asc() for c in df.columns if c != "EventTime"]
    return (stored_once(df) if store else df).orderBy(F.col("EventTime").desc(), *rest)


def _count(name: str = "Events"):
    return F.count(F.lit(1)).alias(name)


def events_over_time(u: DataFrame, step_seconds: int = 900) -> DataFrame:
    """Events per epoch-aligned bucket (empty buckets absent)."""
    return u.groupBy(bucket_start("EventTime", step_seconds).alias("EventTime")).agg(_count())


def events_by_source(u: DataFrame, since: datetime | None = None) -> DataFrame:
    """Events per source type, optionally from ``since`` on."""
    rows = u if since is None else u.where(F.col("EventTime") >= ts_lit(since))
    return rows.groupBy("SourceType").agg(_count())


def _top(df: DataFrame, key: str, n: int, name: str) -> DataFrame:
    return (df.groupBy(key).agg(_count(name))
            .orderBy(F.col(name).desc(), F.col(key).asc()).limit(n))


def top_users(u: DataFrame, n: int = 20) -> DataFrame:
    """The busiest non-empty users by event count."""
    return _top(u.where(F.col("UserName") != ""), "UserName", n, "Events")


def top_privileged_users(u: DataFrame, n: int = 10) -> DataFrame:
    """The busiest privileged users by event count."""
    return _top(u.where(F.col("IsPrivilegedUser")), "UserName", n, "Events")


def top_objects(u: DataFrame, n: int = 20) -> DataFrame:
    """The most accessed non-empty objects."""
    return _top(u.where(F.col("ObjectName") != ""), "ObjectName", n, "Accesses")


def sensitive_access_counts(u: DataFrame) -> DataFrame:
    """Sensitive-object events per user and object, most first."""
    return (u.where(F.col("IsSensitiveObject")).groupBy("UserName", "ObjectName")
            .agg(_count("Accesses")).orderBy(F.col("Accesses").desc(), "UserName", "ObjectName"))


def failed_logins(u: DataFrame) -> DataFrame:
    """Authentication rows saying FAILED, per user and 5 minutes, newest first."""
    rows = u.where((F.col("RiskCategory") == "Authentication")
                   & (has_any("Action", ["FAILED"]) | has_any("Statement", ["FAILED"])))
    return (rows.groupBy("UserName", bucket_start("EventTime", 300).alias("EventTime"))
            .agg(_count("Failures")).orderBy(F.col("EventTime").desc(), "UserName"))


def high_risk_log(u: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Permission and schema changes and deletes on money tables, newest first."""
    cond = (F.col("RiskCategory").isin("PermissionChange", "SchemaChange")
            | (kw("Statement", ["DELETE"]) & has_any("ObjectName", policy.money)))
    return newest_first(u.where(cond).select("EventTime", "SourceType", "UserName",
                                             "DatabaseName", "ObjectName", "Action", "Statement"))


def after_hours_by_user(u: DataFrame) -> DataFrame:
    """After-hours events per user and privilege flag."""
    return (u.where(F.col("IsAfterHours")).groupBy("UserName", "IsPrivilegedUser").agg(_count())
            .orderBy(F.col("Events").desc(), "UserName", "IsPrivilegedUser"))


def new_client_ips(u: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Client addresses used in the last day but not in the baseline week."""
    lo, hi = ts_lit(as_of - timedelta(days=7)), ts_lit(as_of - timedelta(days=1))
    base = (u.where(F.col("EventTime").between(lo, hi)).select("UserName", "ClientIp").distinct())
    base = broadcast_if_small(base, policy.broadcast_max_rows)
    recent = u.where((F.col("EventTime") > hi) & (F.col("ClientIp") != ""))
    return (recent.join(base, ["UserName", "ClientIp"], "left_anti")
            .groupBy("UserName", "ClientIp")
            .agg(F.min("EventTime").alias("FirstSeen"), _count())
            .orderBy(F.col("FirstSeen").desc(), "UserName", "ClientIp"))


def activity_heatmap(u: DataFrame) -> DataFrame:
    """Events per UTC weekday (Sunday 0) and hour."""
    return (u.groupBy(utc_weekday("EventTime").alias("DayOfWeek"),
                      utc_hour("EventTime").alias("Hour")).agg(_count()))


def privileged_timeline(u: DataFrame, step_seconds: int = 900) -> DataFrame:
    """Privileged users' events per bucket and user."""
    return (u.where(F.col("IsPrivilegedUser"))
            .groupBy(bucket_start("EventTime", step_seconds).alias("EventTime"), "UserName")
            .agg(_count()))


INVESTIGATION_COLUMNS = ["When", "Who", "Privileged", "FromWhere", "Source", "Database",
                         "Against", "What", "Risk", "Verdict", "Statement"]


def investigation_table(u: DataFrame, n: int = 500) -> DataFrame:
    """The newest ``n`` events as who / what / when / where, with a review verdict."""
    verdict = F.when((F.col("RiskCategory") == "Normal") & ~F.col("IsAfterHours"),
                     "Normal").otherwise("Review")
    rows = u.select(F.col("EventTime").alias("When"), F.col("UserName").alias("Who"),
                    F.col("IsPrivilegedUser").alias("Privileged"),
                    F.col("ClientIp").alias("FromWhere"), F.col("SourceType").alias("Source"),
                    F.col("DatabaseName").alias("Database"), F.col("ObjectName").alias("Against"),
                    F.col("Action").alias("What"), F.col("RiskCategory").alias("Risk"),
                    verdict.alias("Verdict"), "Statement")
    return rows.orderBy(F.col("When").desc(), *[F.col(c).asc() for c in INVESTIGATION_COLUMNS[1:]]
                        ).limit(n)


def user_profile(u: DataFrame) -> DataFrame:
    """Per (user, privileged): events, distinct objects and addresses, hits, first and last."""
    return (u.groupBy("UserName", "IsPrivilegedUser")
            .agg(_count(), F.count_distinct("ObjectName").alias("DistinctObjects"),
                 F.count_if(F.col("IsSensitiveObject")).alias("SensitiveHits"),
                 F.count_if(F.col("IsAfterHours")).alias("AfterHours"),
                 F.count_distinct("ClientIp").alias("DistinctClientIps"),
                 F.min("EventTime").alias("FirstSeen"), F.max("EventTime").alias("LastSeen"))
            .orderBy(F.col("SensitiveHits").desc(), F.col("Events").desc(), "UserName",
                     "IsPrivilegedUser"))


def user_profile_approx(u: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``user_profile`` but with HyperLogLog++ distinct estimates (one pass, no shuffle
    of distinct values)."""
    return (u.groupBy("UserName", "IsPrivilegedUser")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("ObjectName", rsd).alias("objects"),
                 F.count_if(F.col("IsSensitiveObject")).alias("sensitive_hits"),
                 F.count_if(F.col("IsAfterHours")).alias("after_hours_hits"),
                 F.approx_count_distinct("ClientIp", rsd).alias("client_ips"),
                 F.min("EventTime").alias("first_seen"), F.max("EventTime").alias("last_seen")))


def rare_objects(u: DataFrame, max_users: int = 2) -> DataFrame:
    """Objects touched by at most ``max_users`` users, with the users' names."""
    rows = u.where(F.col("ObjectName") != "")
    users = distinct_values(rows, ["ObjectName"], "UserName", 10, "Users", "UserList", at_most=max_users)
    accesses = rows.groupBy("ObjectName").agg(_count("Accesses"))
    return (users.join(accesses, "ObjectName", "inner")
            .select("ObjectName", "Users", "Accesses", "UserList")
            .orderBy(F.col("Accesses").desc(), "ObjectName"))


def first_time_sensitive(u: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Recent sensitive events whose (user, object) is absent from the sensitive baseline week."""
    lo, hi = ts_lit(as_of - timedelta(days=7)), ts_lit(as_of - timedelta(days=1))
    sens = F.col("IsSensitiveObject")
    base = u.where(sens & F.col("EventTime").between(lo, hi)).select("UserName", "ObjectName").distinct()
    base = broadcast_if_small(base, policy.broadcast_max_rows)
    return (u.where(sens & (F.col("EventTime") > hi))
            .join(base, ["UserName", "ObjectName"], "left_anti")
            .select("EventTime", "UserName", "ObjectName", "DatabaseName", "Statement")
            .transform(newest_first, store=False))


def off_hours_privileged(u: DataFrame) -> DataFrame:
    """Privileged users' after-hours events, newest first."""
    return newest_first(u.where(F.col("IsPrivilegedUser") & F.col("IsAfterHours"))
                        .select("EventTime", "UserName", "ObjectName", "RiskCategory", "Statement"))


def duty_breaches(u: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sensitive accesses by scoped analysts outside their schema (exact user match)."""
    cond = None
    for user, schema in policy.scope3:
        c = (F.col("UserName") == user) & ~(has_any("ObjectName", [schema])
                                            | has_any("SchemaName", [schema]))
        cond = c if cond is None else cond | c
    rows = u.where((F.col("ObjectName") != "") & cond
                   & (F.col("IsSensitiveObject") | (F.col("RiskCategory") == "SensitiveDataAccess")))
    return newest_first(rows.select("EventTime", "UserName", "ObjectName", "SchemaName",
                                    "Statement"))


def minute_bursts(u: DataFrame, n: int = 20) -> DataFrame:
    """Users with at least ``n`` statements of any kind in one minute."""
    return (u.groupBy("UserName", bucket_start("EventTime", 60).alias("EventTime"))
            .agg(_count("StatementsPerMin")).where(F.col("StatementsPerMin") >= n))


def ip_fanout(u: DataFrame, n: int = 2) -> DataFrame:
    """Users seen from at least ``n`` non-empty client addresses, listing them."""
    rows = u.where(F.col("ClientIp") != "")
    return distinct_values(rows, ["UserName"], "ClientIp", 20, "IpCount", "Ips", at_least=n)


def change_trail(u: DataFrame) -> DataFrame:
    """Permission and schema changes, newest first."""
    return newest_first(u.where(F.col("RiskCategory").isin("PermissionChange", "SchemaChange"))
                        .select("EventTime", "UserName", "ObjectName", "Action", "RiskCategory",
                                "Statement"))
