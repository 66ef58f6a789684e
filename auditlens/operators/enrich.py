"""Flag, classify, name, score and explain audit events (the unified view).

The unified view is the audit frame with six flags, a risk category, a
detection name, an additive anomaly score and a plain-language explanation.
Everything except the first-time flag is a per-row expression; the
first-time flag compares each (user, object) pair with the sensitive rows of
a trailing baseline window through one join against that window's distinct
pairs.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.terms import either_has, has_any, kw
from auditlens.functions.timecols import night, ts_lit
from auditlens.operators.joins import broadcast_if_small
from auditlens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from auditlens.sources.schemas import UNIFIED_COLUMNS


def user_lower() -> Column:
    """The lower-cased account name used by user tests."""
    return F.lower(F.col("UserName"))


def _scope_outside(policy: Policy) -> Column:
    """True when a role-scoped user's event names neither object nor text scope.

    Null for accounts without a scope.  The per-user schema is a literal, so
    each schema needs one compiled pattern and no join.
    """
    u = user_lower()
    by_schema: dict[str, list[str]] = {}
    for user, schema in policy.scope5:
        by_schema.setdefault(schema, []).append(user)
    expr = None
    for schema, users in by_schema.items():
        miss = ~either_has("ObjectName", "Statement", schema)
        expr = (F.when(u.isin(users), miss) if expr is None
                else expr.when(u.isin(users), miss))
    return expr


def flag_events(audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Privileged, sensitive, after-hours and high-risk flags."""
    u = user_lower()
    return audit.withColumns({
        "IsPrivilegedUser": u.isin(list(policy.priv3)),
        "IsSensitiveObject": either_has("ObjectName", "Statement", policy.sens8),
        "IsAfterHours": F.coalesce(night("EventTime", policy.night_end, policy.night_start),
                                   F.lit(False)),
        "IsHighRiskStatement": kw("Statement", policy.kw_flag),
    })


def flag_out_of_role(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Role-scoped users touching sensitive data outside their expected schema."""
    return df.withColumn(
        "IsOutsideExpectedRole",
        F.col("IsSensitiveObject") & F.coalesce(_scope_outside(policy), F.lit(False)))


def baseline_pairs(df: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY,
                   lookback: timedelta = timedelta(days=7),
                   recent: timedelta = timedelta(days=1)) -> DataFrame:
    """Distinct (UserName, ObjectName) of sensitive rows inside the baseline window."""
    lo, hi = ts_lit(as_of - lookback), ts_lit(as_of - recent)
    return (df.where(F.col("EventTime").between(lo, hi) & F.col("IsSensitiveObject")
                     & (F.col("ObjectName") != ""))
            .select("UserName", "ObjectName").distinct())


def flag_first_time(df: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                    policy: Policy = DEFAULT_POLICY, baseline: DataFrame | None = None) -> DataFrame:
    """Sensitive events whose (user, object) pair is absent from the baseline.

    Rows of any age are flagged against the same window, so rows inside it
    see themselves and are never new.  ``baseline`` may be given (a fixed
    snapshot for streams); by default it is derived from ``df`` itself.
    """
    base = baseline if baseline is not None else baseline_pairs(df, as_of, policy)
    base = broadcast_if_small(base.withColumn("_seen", F.lit(True)), policy.broadcast_max_rows)
    joined = df.join(base, on=["UserName", "ObjectName"], how="left")
    return joined.withColumn(
        "IsNewObjectForUser",
        F.col("IsSensitiveObject") & (F.col("ObjectName") != "") & F.col("_seen").isNull()
    ).drop("_seen")


def classify_risk(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """RiskCategory: the first matching rung of the risk ladder."""
    u = user_lower()
    return df.withColumn("RiskCategory", (
        F.when(kw("Statement", policy.kw_permission)
               | has_any("Action", policy.act_permission), "PermissionChange")
        .when(u == policy.break_glass, "BreakGlass")
        .when(kw("Statement", policy.kw_schema) | has_any("Action", [policy.act_schema]),
              "SchemaChange")
        .when(F.col("IsSensitiveObject"), "SensitiveDataAccess")
        .when(kw("Statement", policy.kw_dml), "DataModification")
        .when(has_any("Action", ["LOGIN"]) | has_any("Statement", ["LOGIN"]), "Authentication")
        .otherwise("Normal")))


def name_detection(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """DetectionName: the first matching rung of the naming ladder, else 'None'."""
    u = user_lower()
    return df.withColumn("DetectionName", (
        F.when(u == policy.break_glass, "Break-glass account used")
        .when(F.col("IsPrivilegedUser") & F.col("IsSensitiveObject") & F.col("IsAfterHours"),
              "DBA after-hours sensitive access")
        .when((u == policy.normal_user) & F.col("IsSensitiveObject"),
              "Normal user accessing sensitive table")
        .when(has_any("Statement", ["DELETE"]) & has_any("ObjectName", policy.money),
              "Suspicious DELETE on financial object")
        .when(F.col("RiskCategory") == "PermissionChange", "Permission escalation")
        .when(F.col("IsOutsideExpectedRole"), "Out-of-role data access")
        .when(F.col("IsNewObjectForUser"), "First-time sensitive object access")
        .when(F.col("IsHighRiskStatement"), "High-risk statement")
        .otherwise("None")))


def score_events(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """AnomalyScore: weighted sum of the flags plus the break-glass weight, uncapped."""
    def w(flag: str | Column, weight: int) -> Column:
        c = F.col(flag) if isinstance(flag, str) else flag
        return F.when(c, F.lit(weight)).otherwise(F.lit(0))
    score = (w("IsPrivilegedUser", policy.w_privileged) + w("IsSensitiveObject", policy.w_sensitive)
             + w("IsAfterHours", policy.w_after_hours) + w("IsHighRiskStatement", policy.w_high_risk)
             + w("IsOutsideExpectedRole", policy.w_out_of_role)
             + w("IsNewObjectForUser", policy.w_first_time)
             + w(user_lower() == policy.break_glass, policy.w_break_glass))
    return df.withColumn("AnomalyScore", score.cast("int"))


# Explanation phrases, one per true flag, in this order.
EXPLANATION_PHRASES = (
    ("IsPrivilegedUser", "privileged user; "),
    ("IsSensitiveObject", "sensitive object; "),
    ("IsAfterHours", "after-hours; "),
    ("IsOutsideExpectedRole", "out-of-role for user; "),
    ("IsNewObjectForUser", "first-time access; "),
    ("IsHighRiskStatement", "high-risk statement; "),
)


def explain_events(df: DataFrame) -> DataFrame:
    """BehaviorExplanation: the phrases of the true flags, concatenated."""
    parts = [F.when(F.col(flag), F.lit(text)).otherwise(F.lit("")) for flag, text in EXPLANATION_PHRASES]
    return df.withColumn("BehaviorExplanation", F.concat(*parts))


def enrich(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY,
           baseline: DataFrame | None = None) -> DataFrame:
    """Audit rows to unified rows (22 columns), one output row per input row."""
    flagged = flag_out_of_role(flag_events(audit, policy), policy)
    return (flag_first_time(flagged, as_of, policy, baseline)
            .transform(lambda d: classify_risk(d, policy))
            .transform(lambda d: name_detection(d, policy))
            .transform(lambda d: score_events(d, policy))
            .transform(explain_events)
            .select(*UNIFIED_COLUMNS))


def classified(audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Audit rows with the flags and the risk category that need no baseline.

    For reports that read neither the first-time flag nor the name, score or
    explanation that follow from it: no baseline is computed or joined.
    """
    return classify_risk(flag_out_of_role(flag_events(audit, policy), policy), policy)


def baseline_snapshot(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The sensitive baseline pairs of an audit frame, for use by ``enrich``."""
    return baseline_pairs(flag_events(audit, policy), as_of, policy)
