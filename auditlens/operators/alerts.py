"""The seven scheduled alert rules and their replay over a table.

Each rule takes the native audit rows (the deployed rules read the cloud
audit log) and returns its result rows.  ``alert_hits`` turns the results of
all rules into one (Rule, Severity, UserName, t) frame, where t is the row's
event time, or for the two bucketed rules the end of the 5-minute bucket
minus one microsecond (the instant a scheduler would first see the bucket
complete).  ``evaluate_alerts`` counts hits in 10-minute windows that start
every 5 minutes; batch replay and the stream in ``auditlens.streaming`` share
these expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.terms import contains_ci, either_has, has_any, kw
from auditlens.functions.timecols import bucket_start, night
from auditlens.operators.findings import FAILED_LOGIN_ACTIONS, break_glass_named, escalation
from auditlens.policy import DEFAULT_POLICY, Policy

SEVERITY = {
    "alert_failed_logins": 2, "alert_high_risk": 1, "alert_sensitive_access": 1,
    "alert_privileged_night": 1, "alert_break_glass": 0, "alert_escalation": 1,
    "alert_volume_spike": 2,
}

_ROW_COLS = ["EventTime", "UserName", "DatabaseName", "ObjectName", "Action", "Statement"]


def _u():
    return F.lower(F.col("UserName"))


def failed_logins_cond():
    """Failed authentication actions."""
    return F.col("Action").isin(list(FAILED_LOGIN_ACTIONS))


def high_risk_cond(policy: Policy = DEFAULT_POLICY):
    """Destructive or privilege-changing keywords, or a delete naming a money table anywhere."""
    return kw("Statement", policy.kw_alert) | (kw("Statement", ["DELETE"])
                                                & contains_ci("Statement", policy.money))


def sensitive_access_cond(policy: Policy = DEFAULT_POLICY):
    """Standard accounts touching the five core sensitive tables."""
    return _u().isin(list(policy.standard)) & either_has("ObjectName", "Statement", policy.sens5)


def privileged_night_cond(policy: Policy = DEFAULT_POLICY):
    """Privileged accounts at night on sensitive customer data or identifier fields."""
    return (_u().isin(list(policy.priv3)) & night("EventTime", policy.night_end, policy.night_start)
            & (has_any("ObjectName", policy.scd)
               | has_any("Statement", [*policy.fields, policy.national_id])))


def _bucket_counts(native: DataFrame, cond, threshold: int, out: str) -> DataFrame:
    return (native.where(cond)
            .groupBy("UserName", bucket_start("EventTime", 300).alias("EventTime"))
            .agg(F.count(F.lit(1)).alias(out))
            .where(F.col(out) >= threshold))


def alert_failed_logins(native: DataFrame, threshold: int = 5) -> DataFrame:
    """Severity 2: failed authentications per principal and 5 minutes, across databases."""
    return _bucket_counts(native, failed_logins_cond(), threshold, "FailedLogins")


def alert_high_risk(native: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Severity 1: destructive or privilege-changing statements, or money-table deletes."""
    return native.where(high_risk_cond(policy)).select(*_ROW_COLS)


def alert_sensitive_access(native: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Severity 1: standard accounts touching the five core sensitive tables."""
    return native.where(sensitive_access_cond(policy)).select(*_ROW_COLS)


def alert_privileged_night(native: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Severity 1: privileged accounts on sensitive customer data or identifiers at night."""
    return native.where(privileged_night_cond(policy)).select(
        "EventTime", "UserName", "DatabaseName", "ObjectName", "Statement")


def alert_break_glass(native: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Severity 0: any use or mention of the break-glass account."""
    return native.where(break_glass_named(policy)).select(*_ROW_COLS)


def alert_escalation(native: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Severity 1: grants, role membership changes and permission-change actions."""
    return native.where(escalation(policy)).select(*_ROW_COLS)


def alert_volume_spike(native: DataFrame, threshold: int = 50) -> DataFrame:
    """Severity 2: completed batches per principal and 5 minutes."""
    return _bucket_counts(native, F.col("Action") == "BATCH COMPLETED", threshold,
                          "StatementCount")


ROW_RULES = {
    "alert_high_risk": high_risk_cond,
    "alert_sensitive_access": sensitive_access_cond,
    "alert_privileged_night": privileged_night_cond,
    "alert_break_glass": break_glass_named,
    "alert_escalation": escalation,
}


def row_rule_hits(native: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """(Rule, Severity, UserName, t) for the five row rules, in one pass over the rows.

    Each row yields one hit per rule it satisfies, so a row matching three
    rules is counted once by each.
    """
    tags = F.array(*[F.when(cond(policy), F.lit(name)) for name, cond in ROW_RULES.items()])
    sev = F.create_map(*[x for name, s in SEVERITY.items() for x in (F.lit(name), F.lit(s))])
    return (native.select("UserName", F.col("EventTime").alias("t"),
                          F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("Rule"))
            .withColumn("Severity", F.element_at(sev, F.col("Rule")).cast("int"))
            .select("Rule", "Severity", "UserName", "t"))


def bucket_rule_hits(native: DataFrame) -> DataFrame:
    """(Rule, Severity, UserName, t) for the two bucketed rules; t is bucket end - 1 µs."""
    def hits(df: DataFrame, rule: str) -> DataFrame:
        return df.select(F.lit(rule).alias("Rule"), F.lit(SEVERITY[rule]).alias("Severity"),
                         "UserName",
                         (F.col("EventTime") + F.expr("INTERVAL 299999999 MICROSECONDS")).alias("t"))
    return hits(alert_failed_logins(native), "alert_failed_logins").unionByName(
        hits(alert_volume_spike(native), "alert_volume_spike"))


def evaluate_alerts(hits: DataFrame, window: str = "10 minutes", every: str = "5 minutes") -> DataFrame:
    """Fire per (Rule, UserName, window) holding at least one hit.

    Windows are epoch-aligned, start every ``every`` and cover [start, end);
    overlapping windows each fire, as the scheduled rules do.
    """
    return (hits.groupBy("Rule", "Severity", "UserName", F.window("t", window, every).alias("w"))
            .agg(F.count(F.lit(1)).alias("ResultCount"))
            .select("Rule", F.col("Severity").cast("int").alias("Severity"), "UserName",
                    F.col("w.start").alias("WindowStart"), F.col("w.end").alias("WindowEnd"),
                    "ResultCount"))


def alert_replay(native: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Replay all seven rules over a table of native rows."""
    return evaluate_alerts(row_rule_hits(native, policy).unionByName(bucket_rule_hits(native)))


def alert_digest(fired: DataFrame) -> DataFrame:
    """Fired alerts rolled up per rule, user and UTC day, for the alert inbox.

    ``fired`` has the replay's columns.  Windows counts fired windows,
    Results the result rows inside them; FirstWindow and LastWindow bound
    the day's activity.  A window belongs to the day it starts in.
    """
    from auditlens.functions.timecols import utc_date
    return (fired.groupBy("Rule", "Severity", "UserName", utc_date("WindowStart").alias("Day"))
            .agg(F.count(F.lit(1)).alias("Windows"), F.sum("ResultCount").alias("Results"),
                 F.min("WindowStart").alias("FirstWindow"), F.max("WindowStart").alias("LastWindow")))
