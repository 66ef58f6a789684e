"""Rule and behavioural detections.  Every detection returns Finding rows.

A Finding has ten columns: EventTime, UserName, DatabaseName, ObjectName,
Statement, DetectionName, RiskCategory, AnomalyScore, Reason,
RecommendedAction.  Row detections copy the event's columns; bucketed
detections report the bucket start as EventTime and ``""`` for the fields
they do not group by.  All take the ``audit`` frame (see
``auditlens.sources.normalize``), so every source feeds every rule.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.lists import distinct_values, first_rows_json
from auditlens.functions.terms import either_has, has_any, kw, names
from auditlens.functions.timecols import bucket_start, ts_lit, utc_hour
from auditlens.operators.joins import broadcast_if_small
from auditlens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from auditlens.sources.schemas import FINDING_COLUMNS

FAILED_LOGIN_ACTIONS = ("DATABASE AUTHENTICATION FAILED", "LOGIN FAILED")
# A volume anomaly has more batches than this in its bucket.
MIN_BATCHES = 20

# Reason and recommended action per detection.  ``{Name}`` stands for the row's
# column of that name or for a value that the detection works out.
WORDING = {
    "high_risk_statement": (
        "{UserName} sent {DatabaseName} a keyword of the high-risk list, or DELETE with a money table",
        "Read the whole statement; if nobody planned it, compare row counts with the last backup"),
    "sensitive_by_standard_user": (
        "{UserName} is listed as a standard account, yet its object or statement names a core sensitive table",
        "Ask the owner of the table whether {UserName} should read it; if not, take the right away"),
    "failed_login_burst": (
        "{count} logins of {UserName} to {DatabaseName} failed in one five-minute bucket",
        "See whether a later login succeeded; if none did, look for an expired password in a service"),
    "break_glass_used": (
        "{UserName} is the emergency account or wrote its name in a statement",
        "Ask the duty manager who released the account; without an answer, disable it"),
    "permission_escalation": (
        "{UserName} changed rights in {DatabaseName}; logged action: {Action}",
        "List the rights before and after, and undo those that nobody asked for"),
    "schema_tampering": (
        "{UserName} altered a table, user, login or ownership in {DatabaseName}",
        "Compare the schema of {DatabaseName} with the one last released"),
    "sensitive_access_anomaly": (
        "{UserName} had not used '{ObjectName}' between seven days and one day ago",
        "Look at which rows came back and ask {UserName} what the task was"),
    "outside_working_hours": (
        "{hour}:00 UTC is not within {start}:00-{end}:00, the hours set for {UserName}",
        "If the shift has moved, update the hours; otherwise trace the client address"),
    "out_of_role_access": (
        "Schema open to {UserName}: '{allowed}'; object used: {ObjectName}",
        "Give {UserName} a role that covers the object, or close the access"),
    "privileged_unusual_object": (
        "{UserName} has administrator rights and opened {ObjectName}, absent from its previous six days",
        "Look for {ObjectName} in that day's maintenance plan"),
    "object_enumeration": (
        "{UserName} named {count} different objects in five minutes",
        "Find the client program: schema browsers do this on opening, people rarely do"),
    "risky_statement_anomaly": (
        "A word of the broad risk list stands in a statement of {UserName}",
        "Begin with statements on production data; comments and literals can match too"),
    "break_glass_activity": (
        "The emergency account logged {Action} in {DatabaseName}; it should be silent",
        "Collect all it did that day for whoever leads the incident"),
    "vip_access_spike": (
        "{count} statements on protected customer fields in ten minutes",
        "Find out which customers were shown and whether any of them had called"),
    "cross_domain_access": (
        "{label}: closed to the role of {UserName}",
        "If the role has changed, update the list of closed terms; otherwise ask the team lead"),
    "volume_anomaly": (
        "{UserName} ran more batches in this quarter of an hour than its trend explains",
        "Open the most frequent statements of that time and look for large results"),
}


def worded(text: str, **values: Column) -> Column:
    """A wording with its places filled from ``values`` or else from columns."""
    parts = re.split(r"\{(\w+)\}", text)
    return F.concat(*[F.coalesce(values.get(part, F.col(part)).cast("string"), F.lit("")) if i % 2 else F.lit(part)
                      for i, part in enumerate(parts)])


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def as_findings(df: DataFrame, name: str, category: str, score, wording: tuple[str, str],
                **values: Column) -> DataFrame:
    """Project event rows (or prepared group rows) onto the Finding columns.

    A column ``_source`` is kept where the rows have one.
    """
    reason, action = wording
    cols = {
        "EventTime": F.col("EventTime"),
        "UserName": F.col("UserName"),
        "DatabaseName": F.col("DatabaseName"),
        "ObjectName": F.col("ObjectName"),
        "Statement": F.col("Statement"),
        "DetectionName": F.lit(name),
        "RiskCategory": F.lit(category),
        "AnomalyScore": _lit(score).cast("int"),
        "Reason": worded(reason, **values),
        "RecommendedAction": worded(action, **values),
    }
    return df.select(*[cols[c].alias(c) for c in FINDING_COLUMNS], *_source(df))


def _source(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c == "_source"]


def user_lower() -> Column:
    """The lower-cased account name used by user tests."""
    return F.lower(F.col("UserName"))


def break_glass_named(policy: Policy = DEFAULT_POLICY) -> Column:
    """The break-glass account itself, or its name in the statement."""
    return (user_lower() == policy.break_glass) | names("Statement", policy.break_glass)


def escalation(policy: Policy = DEFAULT_POLICY) -> Column:
    """Grants and role changes in the statement, or permission-change actions."""
    return kw("Statement", policy.kw_esc) | has_any("Action", policy.act_escalation)


def high_risk_rule(policy: Policy = DEFAULT_POLICY) -> Column:
    """Rule keywords, or a delete naming a money table as a whole term."""
    return kw("Statement", policy.kw_rule) | (kw("Statement", ["DELETE"])
                                               & has_any("Statement", policy.money))


def standard_sensitive(policy: Policy = DEFAULT_POLICY) -> Column:
    """Standard accounts touching the core sensitive tables."""
    return user_lower().isin(list(policy.standard)) & either_has("ObjectName", "Statement",
                                                                policy.sens5)


# ----------------------------------------------------------------- row rules

@dataclass(frozen=True)
class RowRule:
    """A detection that looks at one event at a time."""

    key: str                # of its wording
    name: str
    category: str
    score: int
    matches: Column
    values: dict[str, Column] = field(default_factory=dict)


def row_rules(policy: Policy = DEFAULT_POLICY) -> list[RowRule]:
    """All row rules.  Each forbidden pair of the cross-domain rule is a rule of its own."""
    shift = F.try_element_at(F.create_map(*[x for u, s, e in policy.hours for x in (
        F.lit(u), F.struct(F.lit(s).alias("s"), F.lit(e).alias("e")))]), user_lower())
    hour = utc_hour("EventTime")
    return [
        RowRule("high_risk_statement", "High-risk statement", "HighRiskStatement", 80, high_risk_rule(policy)),
        RowRule("sensitive_by_standard_user", "Normal user accessing sensitive table", "SensitiveDataAccess", 75,
                standard_sensitive(policy)),
        RowRule("break_glass_used", "Break-glass account used", "BreakGlass", 100, break_glass_named(policy)),
        RowRule("permission_escalation", "Permission escalation", "PermissionChange", 85, escalation(policy)),
        RowRule("schema_tampering", "Schema tampering", "SchemaChange", 80,
                kw("Statement", policy.kw_ddl) | has_any("Action", [policy.act_schema])),
        RowRule("outside_working_hours", "After-hours behavioural anomaly", "BehaviorAnomaly", 55,
                (hour < shift["s"]) | (hour >= shift["e"]), {"hour": hour, "start": shift["s"], "end": shift["e"]}),
        RowRule("out_of_role_access", "Out-of-role data access", "SegregationOfDuties", 70,
                sensitive_object(policy) & _out_of_scope(policy), {"allowed": _scope_schema(policy.scope5)}),
        RowRule("risky_statement_anomaly", "High-risk statement anomaly", "HighRiskStatement", 80,
                kw("Statement", policy.kw_broad)),
        RowRule("break_glass_activity", "Break-glass account used", "BreakGlass", 100, user_lower() == policy.break_glass),
        *[RowRule("cross_domain_access", "Cross-domain access anomaly", "SegregationOfDuties", 72,
                  (user_lower() == user) & either_has("ObjectName", "Statement", term), {"label": F.lit(label)})
          for user, term, label in policy.forbidden]]


def apply_rules(audit: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """The findings of all given rules from one pass over the events.

    An event gives one finding per rule that it matches.
    """
    def finding(r: RowRule) -> Column:
        reason, action = (worded(text, **r.values) for text in WORDING[r.key])
        return F.when(r.matches, F.struct(
            F.lit(r.name).alias("DetectionName"), F.lit(r.category).alias("RiskCategory"), F.lit(r.score).alias("AnomalyScore"),
            reason.alias("Reason"), action.alias("RecommendedAction")))

    copied = [*(c for c in FINDING_COLUMNS if c in audit.columns), *_source(audit)]
    # As a column of its own the array is worked out by generated code, with tests that rules share done once.
    judged = audit.select(*copied, F.array(*map(finding, rules)).alias("_found"))
    return (judged.select(*copied, F.explode(F.filter("_found", lambda f: f.isNotNull())).alias("f"))
            .select(*(c for c in copied if c != "_source"), "f.*", *_source(audit)))


def _by_rule(audit: DataFrame, key: str, policy: Policy) -> DataFrame:
    rules = [r for r in row_rules(policy) if r.key == key]
    # Alone, a rule's test can filter the scan.
    return apply_rules(audit.where(reduce(Column.__or__, (r.matches for r in rules))), rules)


def high_risk_statement(audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Destructive or privilege-changing statements, or deletes on money tables."""
    return _by_rule(audit, "high_risk_statement", policy)


def sensitive_by_standard_user(audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Standard accounts touching the core sensitive tables."""
    return _by_rule(audit, "sensitive_by_standard_user", policy)


def failed_login_burst(audit: DataFrame, n: int = 5, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """At least ``n`` failed authentications per user, database and 5 minutes."""
    rows = (audit.where(F.col("Action").isin(list(FAILED_LOGIN_ACTIONS)))
            .withColumn("_b", bucket_start("EventTime", 300)))
    keys = ["UserName", "DatabaseName", "_b"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= n)
    sample = first_rows_json(rows.join(counts.select(*keys), keys, "left_semi"), keys,
                             "Statement", [F.col("EventTime"), F.col("Statement")], 3, "_stmts")
    grouped = counts.join(sample, keys, "inner").select(
        F.col("_b").alias("EventTime"), "UserName", "DatabaseName", F.lit("").alias("ObjectName"),
        F.col("_stmts").alias("Statement"), "_n")
    return as_findings(grouped, "Failed login burst", "Authentication", 60,
                       WORDING["failed_login_burst"], count=F.col("_n"))


def break_glass_used(audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Any activity by, or naming, the break-glass account."""
    return _by_rule(audit, "break_glass_used", policy)


def permission_escalation(audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Grants, role membership changes and permission-change actions."""
    return _by_rule(audit, "permission_escalation", policy)


def schema_tampering(audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Table, user, login and authorization changes."""
    return _by_rule(audit, "schema_tampering", policy)


# ---------------------------------------------------------- behaviour layer

def _window_bounds(as_of: datetime, lookback: timedelta, recent: timedelta):
    return ts_lit(as_of - lookback), ts_lit(as_of - recent), ts_lit(as_of)


@dataclass(frozen=True)
class FirstTouchRule:
    """A detection of accesses whose (user, object) the week before lacks."""

    key: str                # of its wording
    name: str
    score: int
    judged: Column          # events that may be findings
    known: Column           # events of the baseline


def first_touch_rules(policy: Policy = DEFAULT_POLICY) -> dict[str, FirstTouchRule]:
    """The detections that need a baseline, by key."""
    privileged = user_lower().isin(list(policy.priv2))
    rules = [FirstTouchRule("sensitive_access_anomaly", "Sensitive object access anomaly", 70,
                            either_has("ObjectName", "Statement", policy.scd), has_any("ObjectName", policy.scd)),
             FirstTouchRule("privileged_unusual_object", "Privileged unusual object access", 75,
                            privileged & has_any("ObjectName", policy.sens4p), privileged)]
    return {r.key: r for r in rules}


def first_touch_findings(fresh: DataFrame, rule: FirstTouchRule) -> DataFrame:
    """Findings from the events that a rule judged to be first ones."""
    return as_findings(fresh, rule.name, "SensitiveDataAccess", rule.score, WORDING[rule.key])


def _first_touches(audit: DataFrame, key: str, as_of: datetime, policy: Policy) -> DataFrame:
    rule = first_touch_rules(policy)[key]
    lo, hi, _ = _window_bounds(as_of, timedelta(days=7), timedelta(days=1))
    base = audit.where(F.col("EventTime").between(lo, hi) & rule.known).select("UserName", "ObjectName").distinct()
    recent = audit.where((F.col("EventTime") > hi) & rule.judged)
    return first_touch_findings(
        recent.join(broadcast_if_small(base, policy.broadcast_max_rows), ["UserName", "ObjectName"], "left_anti"), rule)


def sensitive_access_anomaly(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Recent touches of the sensitive customer table new for the (user, object)."""
    return _first_touches(audit, "sensitive_access_anomaly", as_of, policy)


def outside_working_hours(audit: DataFrame, policy: Policy = DEFAULT_POLICY,
                          lookups: DataFrame | None = None) -> DataFrame:
    """Listed accounts active outside their expected hours.

    Hours come from the policy, or from the ``hours`` rows of a
    ``policy_lookups`` frame when one is given (matched on the lower-cased
    account name; an account with two ranges is tested against each).
    """
    if lookups is None:
        return _by_rule(audit, "outside_working_hours", policy)
    hours = (lookups.where(F.col("lookup") == "hours")
             .select(F.lower("name").alias("_u"), F.col("start_hour").alias("_s"),
                     F.col("end_hour").alias("_e")).distinct())
    hours = broadcast_if_small(hours, policy.broadcast_max_rows)
    rows = audit.join(hours, user_lower() == F.col("_u"), "inner").drop("_u")
    rows = (rows.withColumn("_h", utc_hour("EventTime"))
            .where(F.col("_s").isNotNull() & ((F.col("_h") < F.col("_s")) | (F.col("_h") >= F.col("_e")))))
    return as_findings(rows, "After-hours behavioural anomaly", "BehaviorAnomaly", 55,
                       WORDING["outside_working_hours"], hour=F.col("_h"), start=F.col("_s"), end=F.col("_e"))


def _scope_schema(pairs) -> Column:
    expr = None
    for user, schema in pairs:
        expr = (F.when(user_lower() == user, F.lit(schema)) if expr is None
                else expr.when(user_lower() == user, F.lit(schema)))
    return expr


def sensitive_object(policy: Policy = DEFAULT_POLICY) -> Column:
    """An object of the broad sensitive list."""
    return (F.col("ObjectName") != "") & has_any("ObjectName", policy.sens7)


def _out_of_scope(policy: Policy) -> Column:
    """A role-scoped account that names its schema neither in the object nor in the statement."""
    by_schema: dict[str, list[str]] = {}
    for user, schema in policy.scope5:
        by_schema.setdefault(schema, []).append(user)
    outside = F.lit(False)
    for schema, users in by_schema.items():
        outside = outside | (user_lower().isin(users) & ~either_has("ObjectName", "Statement", schema))
    return outside


def out_of_role_access(audit: DataFrame, policy: Policy = DEFAULT_POLICY,
                       lookups: DataFrame | None = None) -> DataFrame:
    """Role-scoped users touching sensitive objects outside their allowed schema.

    Scopes come from the policy, or from the ``scope`` rows of a
    ``policy_lookups`` frame (an ``ALL`` scope allows everything; an account
    with several schemas is outside only when it names none of them).
    """
    if lookups is None:
        return _by_rule(audit, "out_of_role_access", policy)
    scopes = (lookups.where(F.col("lookup") == "scope")
              .select(F.lower("name").alias("_u"), F.col("value").alias("_a")).distinct())
    scopes = broadcast_if_small(scopes, policy.broadcast_max_rows)
    term = F.concat(F.lit("(?i)(?<![A-Za-z0-9])"),
                    F.regexp_replace(F.col("_a"), r"([\\^$.|?*+()\[\]{}-])", r"\\$1"),
                    F.lit("(?![A-Za-z0-9])"))
    hit = ((F.upper(F.col("_a")) == "ALL")
           | F.coalesce(F.regexp_like(F.col("ObjectName"), term), F.lit(False))
           | F.coalesce(F.regexp_like(F.col("Statement"), term), F.lit(False)))
    keys = ["EventTime", "UserName", "DatabaseName", "ObjectName", "Statement"]
    tagged = audit.where(sensitive_object(policy)).withColumn("_row", F.monotonically_increasing_id())
    joined = tagged.join(scopes, user_lower() == F.col("_u"), "inner")
    rows = (joined.groupBy("_row", *keys)
            .agg(F.max(hit.cast("int")).alias("_in"),
                 F.concat_ws(",", F.array_sort(F.collect_set("_a"))).alias("_allowed"))
            .where(F.col("_in") == 0))
    return as_findings(rows, "Out-of-role data access", "SegregationOfDuties", 70,
                       WORDING["out_of_role_access"], allowed=F.col("_allowed"))


def privileged_unusual_object(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                              policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Privileged accounts touching a business-sensitive object new to them."""
    return _first_touches(audit, "privileged_unusual_object", as_of, policy)


def object_enumeration(audit: DataFrame, n: int = 8, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """At least ``n`` distinct objects per user within a 5-minute bucket."""
    rows = audit.where(F.col("ObjectName") != "").withColumn("_b", bucket_start("EventTime", 300))
    grouped = distinct_values(rows, ["UserName", "_b"], "ObjectName", 15, "_d", "_objs", at_least=n).select(
        F.col("_b").alias("EventTime"), "UserName", F.lit("").alias("DatabaseName"),
        F.col("_objs").alias("ObjectName"), F.lit("").alias("Statement"), "_d")
    return as_findings(grouped, "High velocity object enumeration", "BehaviorAnomaly",
                       F.lit(50) + F.col("_d"),
                       WORDING["object_enumeration"], count=F.col("_d"))


def risky_statement_anomaly(audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Statements with broad risky keywords."""
    return _by_rule(audit, "risky_statement_anomaly", policy)


def break_glass_activity(audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every action of the break-glass account itself."""
    return _by_rule(audit, "break_glass_activity", policy)


def vip_access_spike(audit: DataFrame, n: int = 1, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Accesses to protected fields of the sensitive customer table per 10 minutes."""
    rows = audit.where(has_any("ObjectName", policy.scd)
                       & has_any("Statement", [*policy.fields, policy.vip_flag]))
    grouped = (rows.groupBy("UserName", "DatabaseName", "ObjectName",
                            bucket_start("EventTime", 600).alias("EventTime"))
               .agg(F.count(F.lit(1)).alias("_hits"), F.min("Statement").alias("Statement"))
               .where(F.col("_hits") >= n))
    return as_findings(grouped, "VIP record access spike", "SensitiveDataAccess",
                       F.lit(60) + F.col("_hits"),
                       WORDING["vip_access_spike"], count=F.col("_hits"))


def cross_domain_access(audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Users touching terms forbidden for their role; one row per matched pair."""
    return _by_rule(audit, "cross_domain_access", policy)


def volume_hits(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, step_seconds: int = 900,
                threshold: float = 1.5, by: Sequence[str] = ("UserName",)) -> DataFrame:
    """Batch counts of the last day above the trend of their series: keys, EventTime, count, baseline, score."""
    from auditlens.operators.series import decompose_anomalies, make_series_range
    from auditlens.functions.timecols import floor_to
    start = floor_to(as_of - timedelta(days=1), step_seconds)
    end = floor_to(as_of, step_seconds)
    batches = audit.where(F.col("Action") == "BATCH COMPLETED")
    series = make_series_range(batches, "EventTime", start, end, step_seconds, by, include_end=True, above=MIN_BATCHES)
    scored = decompose_anomalies(series, by, threshold=threshold, seasonality=-1, trend="linefit")
    return (scored.where((F.col("flag") == 1) & (F.col("count") > MIN_BATCHES))
            .select(*by, F.col("bucket").alias("EventTime"), "count", "baseline", "score"))


def volume_findings(hits: DataFrame) -> DataFrame:
    """Findings from the rows of ``volume_hits``."""
    stmt = F.concat(F.lit("~"), F.col("count").cast("string"), F.lit(" queries in window (baseline "),
                    F.round(F.col("baseline"), 1).cast("decimal(38,1)").cast("string"), F.lit(")"))
    prepared = hits.select("EventTime", "UserName", F.lit("").alias("DatabaseName"), F.lit("").alias("ObjectName"),
                           stmt.alias("Statement"), "score")
    return as_findings(prepared, "Query volume anomaly", "BehaviorAnomaly",
                       (F.lit(50) + F.lit(10) * F.round(F.col("score"), 6)).cast("int"),
                       WORDING["volume_anomaly"])


def volume_anomaly(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, step_seconds: int = 900,
                   threshold: float = 1.5, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Users whose 15-minute batch counts over the last day rise above their trend."""
    return volume_findings(volume_hits(audit, as_of, step_seconds, threshold))


def event_findings(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Findings that each come from one event: all row rules in one pass, and the two that need a baseline."""
    return (apply_rules(audit, row_rules(policy)).unionByName(sensitive_access_anomaly(audit, as_of, policy))
            .unionByName(privileged_unusual_object(audit, as_of, policy)))


def grouped_findings(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Findings that each come from a group of events."""
    return (failed_login_burst(audit, policy=policy).unionByName(volume_anomaly(audit, as_of, policy=policy))
            .unionByName(object_enumeration(audit, policy=policy)).unionByName(vip_access_spike(audit, policy=policy)))


def all_findings(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Bag union of every rule and behavioural detection with default parameters."""
    return event_findings(audit, as_of, policy).unionByName(grouped_findings(audit, as_of, policy))


def detection_trend(found: DataFrame) -> DataFrame:
    """Findings per detection and UTC day, with the exact number of distinct users."""
    from auditlens.functions.timecols import utc_date
    return (found.groupBy("DetectionName", "RiskCategory", utc_date("EventTime").alias("Day"))
            .agg(F.count(F.lit(1)).alias("Findings"), F.count_distinct("UserName").alias("Users"),
                 F.max("AnomalyScore").alias("MaxScore")))
