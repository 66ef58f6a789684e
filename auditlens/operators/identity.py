"""Identity correlation: risky SQL users enriched with identity analytics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.lists import first_distinct_json
from auditlens.functions.terms import has_any, kw
from auditlens.functions.timecols import MICROS_PER_SECOND, ts_lit
from auditlens.operators.incidents import account_name, detection_names
from auditlens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy


def risky_entities(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Users behind recent break-glass use, sensitive-table access or triage keywords."""
    rows = audit.where((F.col("EventTime") > ts_lit(as_of - timedelta(days=1)))
                       & ((F.lower(F.col("UserName")) == policy.break_glass)
                          | has_any("ObjectName", policy.scd) | kw("Statement", policy.kw_triage)))
    stats = rows.groupBy("UserName").agg(F.count(F.lit(1)).alias("SqlEvents"),
                                         F.max("EventTime").alias("LastSeen"))
    objects = first_distinct_json(rows, ["UserName"], "ObjectName", 10, "Objects")
    return stats.join(objects, "UserName", "inner").select("UserName", "SqlEvents", "LastSeen",
                                                           "Objects")


def identity_rollup(ueba: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per identity over 7 days: highest priority, activity count, activity types."""
    rows = ueba.where(F.col("TimeGenerated") > ts_lit(as_of - timedelta(days=7)))
    stats = rows.groupBy("UserPrincipalName").agg(
        F.max("InvestigationPriority").cast("int").alias("InvestigationPriority"),
        F.count(F.lit(1)).alias("UebaActivities"))
    types = first_distinct_json(rows, ["UserPrincipalName"], "ActivityType", 10, "ActivityTypes")
    return stats.join(types, "UserPrincipalName", "left")


def correlate_identity(audit: DataFrame, ueba: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Risky users left-joined on the exact account name to their identity rollup."""
    risky = risky_entities(audit, as_of, policy)
    roll = identity_rollup(ueba, as_of)
    joined = risky.join(roll, risky["UserName"] == roll["UserPrincipalName"], "left")
    context = F.when(F.col("InvestigationPriority").isNotNull(),
                     F.concat(F.lit("UEBA priority "), F.col("InvestigationPriority").cast("string"))
                     ).otherwise(F.lit("No UEBA context available yet"))
    return joined.select("UserName", "SqlEvents", "LastSeen", "Objects", "InvestigationPriority",
                         "UebaActivities", "ActivityTypes", context.alias("UebaContext"))


def recent_security_alerts(alerts: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Named external alerts of the last seven days."""
    rows = alerts.where((F.col("TimeGenerated") > ts_lit(as_of - timedelta(days=7)))
                        & F.col("AlertName").isNotNull() & (F.col("AlertName") != ""))
    return rows.select("SystemAlertId", F.col("TimeGenerated").alias("AlertTime"), "AlertName",
                       "AlertSeverity", "Entities")


def _identity(col: Column | str) -> Column:
    """An account as products and databases both know it: without a domain from ``@`` on."""
    return account_name(F.substring_index(account_name(col), "@", 1))


def named_accounts(alerts: DataFrame) -> DataFrame:
    """One row per alert and distinct account in its ``Entities``; ``""`` where it names none.

    Entities are read one by one, so one that can't be read hides no other.
    """
    entities = F.transform(F.from_json("Entities", "array<string>"), lambda e: F.from_json(e, "struct<Type:string,Name:string>"))
    names = F.transform(F.filter(entities, lambda e: F.lower(e["Type"]) == "account"), lambda e: _identity(e["Name"]))
    known = F.array_distinct(F.filter(names, lambda n: n != ""))
    return alerts.withColumn("UserName", F.explode(F.when(F.size(known) > 0, known).otherwise(F.array(F.lit(""))))).drop("Entities")


def alert_correlation(alerts: DataFrame, found: DataFrame, around: timedelta = timedelta(days=1)) -> DataFrame:
    """Each recent alert and account with the account's findings within ``around`` of it, ends included.

    Findings are summed up per account and hour.  An alert adds up the whole
    hours of its window and looks at single findings only in the hours where
    the window begins and ends, so an account with many alerts and many
    findings doesn't multiply them.
    """
    hour = 3600 * MICROS_PER_SECOND
    asked = named_accounts(alerts)
    mid, width = F.unix_micros("AlertTime"), int(around / timedelta(microseconds=1))
    window = (asked.where(F.col("UserName") != "").select("SystemAlertId", "UserName", (mid - width).alias("low"), (mid + width).alias("high"))
              .withColumn("first", F.floor(F.col("low") / hour)).withColumn("last", F.floor(F.col("high") / hour)))
    events = (found.select(_identity("UserName").alias("UserName"), F.unix_micros("EventTime").alias("at"), "AnomalyScore", "DetectionName")
              .withColumn("hour", F.floor(F.col("at") / hour)))
    summary = [F.count(F.lit(1)).alias("n"), F.max("AnomalyScore").alias("score"), F.collect_set("DetectionName").alias("names")]
    whole = (window.where("last > first + 1").withColumn("hour", F.explode(F.expr("sequence(first + 1, last - 1)")))
             .join(events.groupBy("UserName", "hour").agg(*summary), ["UserName", "hour"])
             .select("SystemAlertId", "UserName", "n", "score", "names"))
    edges = (window.withColumn("hour", F.explode(F.array_distinct(F.array("first", "last")))).join(events, ["UserName", "hour"])
             .where("at between low and high").groupBy("SystemAlertId", "UserName").agg(*summary))
    near = (whole.unionByName(edges).groupBy("SystemAlertId", "UserName")
            .agg(F.sum("n").alias("n"), F.max("score").alias("MaxScore"), detection_names(F.collect_list("names")).alias("names")))
    return (asked.join(near, ["SystemAlertId", "UserName"], "left")
            .select("SystemAlertId", "AlertTime", "AlertName", "AlertSeverity", "UserName", F.coalesce("n", F.lit(0)).cast("long").alias("Findings"),
                    "MaxScore", F.coalesce("names", F.lit("[]")).alias("Detections")))
