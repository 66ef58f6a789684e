"""Jobs over a folder of source tables, one per published dataset.

Every job reads the tables it needs from ``tables_dir`` (``<name>.parquet``),
evaluates at the default instant ``DEFAULT_AS_OF`` and returns a DataFrame.
Jobs that persist a table write it under the session's shared folder.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions.tsql import masked
from auditlens.operators import (accuracy, alerts, backfill, breaches, briefs, coverage, dashboard, enrich, evidence,
                                 findings, gaps, grant_use, identity, incidents, peers, permissions, profiles,
                                 query_shapes, reports, targeted)
from auditlens.plans.inputs import audit, native_audit, stored
from auditlens.plans.tables import write_partitioned
from auditlens.policy import DEFAULT_AS_OF
from auditlens.session import run_dir
from auditlens.sources import lookups, uploads
from auditlens.sources.normalize import normalize_history
from auditlens.sources.readers import read_table
from auditlens.sources.schemas import AUDIT_COLUMNS, FINDING_COLUMNS, UNIFIED_COLUMNS

AS_OF = DEFAULT_AS_OF
# What compares the last day with the week before it reads no older events.
WEEK_BEFORE = AS_OF - timedelta(days=7)


def unified(spark: SparkSession, d: str) -> DataFrame:
    """The unified view of all three sources at the default instant."""
    return enrich.enrich(audit(spark, d), AS_OF)


# ----------------------------------------------------------- sources and views

def normalized_audit_job(spark: SparkSession, d: str) -> DataFrame:
    """All three sources in the common audit shape, written partitioned by event date."""
    return write_partitioned(audit(spark, d), run_dir(spark, "audit"), AUDIT_COLUMNS)


def unified_audit_job(spark: SparkSession, d: str) -> DataFrame:
    """The unified view, written partitioned by event date."""
    return write_partitioned(unified(spark, d), run_dir(spark, "unified"), UNIFIED_COLUMNS)


def stored_audit_view_job(spark: SparkSession, d: str) -> DataFrame:
    """Stored history with its labels, registered as the view ``stored_audit_view``."""
    view = stored(spark, d)
    view.createOrReplaceTempView("stored_audit_view")
    return spark.table("stored_audit_view")


def policy_lookups_job(spark: SparkSession, d: str) -> DataFrame:
    """Working-hours, role-scope and sensitive-object lookups from the profile and catalogue tables."""
    return lookups.policy_lookups(read_table(spark, d, "access_profiles"),
                                  read_table(spark, d, "sensitive_catalog"))


def history_fields_job(spark: SparkSession, d: str) -> DataFrame:
    """Schema, sensitivity and after-hours fields of every valid posted history record."""
    return uploads.history_fields(read_table(spark, d, "history_uploads"))


def history_ingest_job(spark: SparkSession, d: str) -> DataFrame:
    """Ingest every posted batch into a fresh history table; return the rows appended."""
    from auditlens.plans.ingest import ingest_history
    return ingest_history(read_table(spark, d, "history_uploads"), run_dir(spark, "history"))


def history_merge_job(spark: SparkSession, d: str, table: str | None = None) -> DataFrame:
    """Merge stored history and all posted batches into a lasting history table; return the table.

    ``table`` is the path of the table that later runs extend; without it a
    new one is made.
    """
    from auditlens.plans.history import merge_history, read_history
    table = table or run_dir(spark, "lasting_history")
    merge_history(read_table(spark, d, "history_audit"), table)
    merge_history(history_ingest_job(spark, d), table)
    return read_history(spark, table)


def masked_audit_job(spark: SparkSession, d: str) -> DataFrame:
    """The audit table without data values in its statements, written partitioned by event date."""
    columns = [c for c in AUDIT_COLUMNS if c != "RawRecord"]
    rows = audit(spark, d).select(*columns).withColumn("Statement", masked("Statement"))
    return write_partitioned(rows, run_dir(spark, "masked_audit"), columns)


def history_load_once_job(spark: SparkSession, d: str) -> DataFrame:
    """Seed history unless the target already holds rows of the last 80 days."""
    from auditlens.plans.ingest import load_once
    return load_once(read_table(spark, d, "history_uploads"), read_table(spark, d, "history_audit"),
                     run_dir(spark, "history_seed"), AS_OF, force=False)


def source_coverage_job(spark: SparkSession, d: str) -> DataFrame:
    """Rows and distinct event days per audit source table."""
    native = read_table(spark, d, "sql_audit_log")
    host = read_table(spark, d, "host_event_log")
    hist = read_table(spark, d, "history_audit")
    return dashboard.source_coverage(spark, {
        "sql_audit_log": (native, F.col("TimeGenerated")),
        "host_event_log": (host, F.col("TimeGenerated")),
        "history_audit": (hist, F.coalesce(F.col("EventTime_t"), F.col("TimeGenerated"))),
    })


# --------------------------------------------------------------- detections

def _findings(fn):
    def job(spark: SparkSession, d: str) -> DataFrame:
        return fn(audit(spark, d))
    job.__doc__ = fn.__doc__
    job.__name__ = f"{fn.__name__}_job"
    return job


high_risk_statement_job = _findings(findings.high_risk_statement)
sensitive_by_standard_user_job = _findings(findings.sensitive_by_standard_user)
failed_login_burst_job = _findings(findings.failed_login_burst)
break_glass_used_job = _findings(findings.break_glass_used)
permission_escalation_job = _findings(findings.permission_escalation)
schema_tampering_job = _findings(findings.schema_tampering)
outside_working_hours_job = _findings(findings.outside_working_hours)
out_of_role_access_job = _findings(findings.out_of_role_access)
object_enumeration_job = _findings(findings.object_enumeration)
risky_statement_anomaly_job = _findings(findings.risky_statement_anomaly)
break_glass_activity_job = _findings(findings.break_glass_activity)
vip_access_spike_job = _findings(findings.vip_access_spike)
cross_domain_access_job = _findings(findings.cross_domain_access)
dba_night_vip_job = _findings(targeted.dba_night_vip)
normal_user_sensitive_job = _findings(targeted.normal_user_sensitive)
financial_delete_job = _findings(targeted.financial_delete)
fraud_analyst_hr_job = _findings(targeted.fraud_analyst_hr)
payments_analyst_risk_job = _findings(targeted.payments_analyst_risk)
bulk_read_burst_job = _findings(targeted.bulk_read_burst)
multi_client_session_job = _findings(targeted.multi_client_session)
vip_flag_lookups_job = _findings(targeted.vip_flag_lookups)


def volume_anomaly_job(spark: SparkSession, d: str) -> DataFrame:
    """Users whose 15-minute batch counts over the last day rise above their trend."""
    return findings.volume_anomaly(audit(spark, d, WEEK_BEFORE), AS_OF)


def sensitive_access_anomaly_job(spark: SparkSession, d: str) -> DataFrame:
    """Recent sensitive-customer-table touches new for the (user, object) pair."""
    return findings.sensitive_access_anomaly(audit(spark, d, WEEK_BEFORE), AS_OF)


def privileged_unusual_object_job(spark: SparkSession, d: str) -> DataFrame:
    """Privileged accounts touching business-sensitive objects new to them."""
    return findings.privileged_unusual_object(audit(spark, d, WEEK_BEFORE), AS_OF)


def first_sensitive_access_job(spark: SparkSession, d: str) -> DataFrame:
    """Recent reads of the sensitive customer table by pairs unseen in the lookback."""
    return targeted.first_sensitive_access(audit(spark, d, WEEK_BEFORE), AS_OF)


def findings_table(spark: SparkSession, d: str) -> DataFrame:
    """The findings of all detections, written as one table."""
    return write_partitioned(findings.all_findings(audit(spark, d), AS_OF),
                             run_dir(spark, "findings"), FINDING_COLUMNS)


def detection_findings_job(spark: SparkSession, d: str) -> DataFrame:
    """Every detection's findings, written to one table partitioned by event date."""
    return findings_table(spark, d)


def profile_findings_job(spark: SparkSession, d: str) -> DataFrame:
    """Work outside rostered hours and out-of-role access, by the profile and catalogue tables."""
    return profiles.profile_findings(audit(spark, d), read_table(spark, d, "access_profiles"),
                                     read_table(spark, d, "sensitive_catalog"))


def permission_ledger_job(spark: SparkSession, d: str) -> DataFrame:
    """Who granted which permission or role to whom, when, and when it was taken back."""
    return permissions.permission_ledger(audit(spark, d))


def incident_briefs_job(spark: SparkSession, d: str) -> DataFrame:
    """One size-bounded evidence pack without data values and one prompt per incident."""
    return briefs.incident_briefs(incidents_job(spark, d), unified(spark, d))


def detection_coverage_job(spark: SparkSession, d: str) -> DataFrame:
    """Findings of the last 30 days per detection and source type, zeros included."""
    return coverage.detection_coverage(audit(spark, d), AS_OF)


def volume_tuning_job(spark: SparkSession, d: str) -> DataFrame:
    """Batches per account and 5 minutes in each role, with the volume alerts they fire."""
    return peers.volume_tuning(native_audit(spark, d), read_table(spark, d, "access_profiles"))


def peer_comparison_job(spark: SparkSession, d: str) -> DataFrame:
    """Each account's activity beside the median of its peers in the same role."""
    return peers.peer_comparison(enrich.classified(audit(spark, d)), read_table(spark, d, "access_profiles"))


def incidents_job(spark: SparkSession, d: str) -> DataFrame:
    """All findings as incidents, one per account and stretch of suspicious activity."""
    return incidents.incidents(findings_table(spark, d))


def findings_backfill_job(spark: SparkSession, d: str, days: int = 30, table: str | None = None) -> DataFrame:
    """The findings of each of the last ``days`` days, judged against the baseline of its own time.

    ``table`` is the path of the table to extend; without it a new one is made.
    """
    from auditlens.plans.runs import read_runs, write_runs
    table = table or run_dir(spark, "findings_by_run")
    since = AS_OF - timedelta(days=days) - backfill.LOOKBACK
    write_runs(backfill.findings_of_runs(audit(spark, d, since), AS_OF, days), backfill.run_times(AS_OF, days), table)
    return read_runs(spark, table)


def detection_accuracy_job(spark: SparkSession, d: str) -> DataFrame:
    """The detections of the unified view measured against the labels stored with history."""
    labelled = normalize_history(read_table(spark, d, "history_audit"), label="Label")
    return accuracy.detection_accuracy(labelled, enrich.baseline_snapshot(audit(spark, d, WEEK_BEFORE), AS_OF), AS_OF)


def audit_gaps_job(spark: SparkSession, d: str) -> DataFrame:
    """Stretches in which a server sent no audit events, and how many it sent a week earlier."""
    return gaps.audit_gaps(audit(spark, d), AS_OF)


def breached_logins_job(spark: SparkSession, d: str) -> DataFrame:
    """Successful logins that end a series of failed ones."""
    return breaches.breached_logins(audit(spark, d))


def grant_use_job(spark: SparkSession, d: str) -> DataFrame:
    """What every granted permission or role was used for while it lasted."""
    return grant_use.grant_use(permission_ledger_job(spark, d), audit(spark, d))


def new_query_shapes_job(spark: SparkSession, d: str) -> DataFrame:
    """Statements of the last day whose shape their account never ran before."""
    return query_shapes.new_query_shapes(audit(spark, d), AS_OF)


def daily_user_anomalies_job(spark: SparkSession, d: str) -> DataFrame:
    """Each user's daily batch counts over 90 days of stored history, scored."""
    from auditlens.operators.series import daily_user_anomalies
    return daily_user_anomalies(stored(spark, d), AS_OF)


# ------------------------------------------------------------------- alerts

def _alert(fn):
    def job(spark: SparkSession, d: str) -> DataFrame:
        return fn(native_audit(spark, d))
    job.__doc__ = fn.__doc__
    job.__name__ = f"{fn.__name__}_job"
    return job


alert_failed_logins_job = _alert(alerts.alert_failed_logins)
alert_high_risk_job = _alert(alerts.alert_high_risk)
alert_sensitive_access_job = _alert(alerts.alert_sensitive_access)
alert_privileged_night_job = _alert(alerts.alert_privileged_night)
alert_break_glass_job = _alert(alerts.alert_break_glass)
alert_escalation_job = _alert(alerts.alert_escalation)
alert_volume_spike_job = _alert(alerts.alert_volume_spike)
alert_replay_job = _alert(alerts.alert_replay)


# ---------------------------------------------------------- reports, hunts

def _report(fn, since=None, **kw):
    def job(spark: SparkSession, d: str) -> DataFrame:
        return fn(enrich.classified(audit(spark, d, since)), **kw)
    job.__doc__ = fn.__doc__
    job.__name__ = f"{fn.__name__}_job"
    return job


events_over_time_job = _report(reports.events_over_time)
events_by_source_job = _report(reports.events_by_source)
top_users_job = _report(reports.top_users)
top_privileged_users_job = _report(reports.top_privileged_users)
top_objects_job = _report(reports.top_objects)
sensitive_access_counts_job = _report(reports.sensitive_access_counts)
failed_logins_job = _report(reports.failed_logins)
high_risk_log_job = _report(reports.high_risk_log)
after_hours_by_user_job = _report(reports.after_hours_by_user)
new_client_ips_job = _report(reports.new_client_ips, since=WEEK_BEFORE, as_of=AS_OF)
activity_heatmap_job = _report(reports.activity_heatmap)
privileged_timeline_job = _report(reports.privileged_timeline)
investigation_table_job = _report(reports.investigation_table)
user_profile_job = _report(reports.user_profile)
user_profile_approx_job = _report(reports.user_profile_approx)
rare_objects_job = _report(reports.rare_objects)
first_time_sensitive_job = _report(reports.first_time_sensitive, since=WEEK_BEFORE, as_of=AS_OF)
off_hours_privileged_job = _report(reports.off_hours_privileged)
duty_breaches_job = _report(reports.duty_breaches)
minute_bursts_job = _report(reports.minute_bursts)
ip_fanout_job = _report(reports.ip_fanout)
change_trail_job = _report(reports.change_trail)


# -------------------------------------------------------------- dashboards

def _hist(spark, d):
    return read_table(spark, d, "history_audit")


def _live(spark, d):
    return read_table(spark, d, "sql_audit_log")


def filter_options_job(spark: SparkSession, d: str) -> DataFrame:
    """The dashboard's filter choices from stored history."""
    return dashboard.filter_options(_hist(spark, d))


def executive_kpis_job(spark: SparkSession, d: str) -> DataFrame:
    """The six headline counts over stored and live rows."""
    return dashboard.executive_kpis(_hist(spark, d), _live(spark, d), as_of=AS_OF)


def daily_volume_job(spark: SparkSession, d: str) -> DataFrame:
    """Stored events per day and source."""
    return dashboard.daily_volume(_hist(spark, d), as_of=AS_OF)


def daily_volume_baseline_job(spark: SparkSession, d: str) -> DataFrame:
    """The global daily count of stored batches scored against its baseline."""
    return dashboard.daily_volume_baseline(_hist(spark, d), as_of=AS_OF)


def user_activity_job(spark: SparkSession, d: str) -> DataFrame:
    """The twenty busiest users across stored and live rows."""
    return dashboard.user_activity(_hist(spark, d), _live(spark, d), as_of=AS_OF)


def privilege_split_job(spark: SparkSession, d: str) -> DataFrame:
    """Stored and live events of named users per privilege class."""
    return dashboard.privilege_split(_hist(spark, d), _live(spark, d), as_of=AS_OF)


def sensitive_feed_job(spark: SparkSession, d: str) -> DataFrame:
    """The hundred newest stored events touching sensitive customer data."""
    return dashboard.sensitive_feed(_hist(spark, d), as_of=AS_OF)


def top_scored_job(spark: SparkSession, d: str) -> DataFrame:
    """The twenty-five highest-scored labelled stored events."""
    return dashboard.top_scored(_hist(spark, d), as_of=AS_OF)


def detection_tiles_job(spark: SparkSession, d: str) -> DataFrame:
    """Counts of six headline detections, zero counts kept."""
    return dashboard.detection_tiles(_hist(spark, d), _live(spark, d), as_of=AS_OF)


def investigate_job(spark: SparkSession, d: str) -> DataFrame:
    """Stored events for investigation, highest scores first."""
    return dashboard.investigate(_hist(spark, d), as_of=AS_OF)


def identity_priority_job(spark: SparkSession, d: str) -> DataFrame:
    """Identities ranked by highest investigation priority over seven days."""
    return dashboard.identity_priority(read_table(spark, d, "behavior_analytics"), AS_OF)


# ---------------------------------------------------------------- identity

def risky_entities_job(spark: SparkSession, d: str) -> DataFrame:
    """Users behind recent high-risk SQL activity."""
    return identity.risky_entities(audit(spark, d, WEEK_BEFORE), AS_OF)


def correlate_identity_job(spark: SparkSession, d: str) -> DataFrame:
    """Risky SQL users enriched with identity-analytics context."""
    return identity.correlate_identity(audit(spark, d, WEEK_BEFORE), read_table(spark, d, "behavior_analytics"),
                                       AS_OF)


def recent_security_alerts_job(spark: SparkSession, d: str) -> DataFrame:
    """Named external security alerts of the last seven days."""
    return identity.recent_security_alerts(read_table(spark, d, "security_alerts"), AS_OF)


def alert_correlation_job(spark: SparkSession, d: str) -> DataFrame:
    """Recent alerts from other products with the findings of the accounts they name."""
    return identity.alert_correlation(recent_security_alerts_job(spark, d), findings_table(spark, d))


# ---------------------------------------------------------------- evidence

def top_anomalies_job(spark: SparkSession, d: str) -> DataFrame:
    """The last day's twenty-five riskiest events under the evidence policy."""
    return evidence.top_anomalies(audit(spark, d, WEEK_BEFORE), AS_OF)


def privileged_summary_job(spark: SparkSession, d: str) -> DataFrame:
    """Privileged accounts' activity in the last day."""
    return evidence.privileged_summary(audit(spark, d, WEEK_BEFORE), AS_OF)


def sensitive_evidence_job(spark: SparkSession, d: str) -> DataFrame:
    """The fifty newest accesses in the last day to sensitive customer data."""
    return evidence.sensitive_evidence(audit(spark, d, WEEK_BEFORE), AS_OF)


def user_evidence_job(spark: SparkSession, d: str) -> DataFrame:
    """One account's twenty newest events of the last day."""
    return evidence.user_evidence(audit(spark, d, WEEK_BEFORE), "dba_user", AS_OF)


def risk_summary_job(spark: SparkSession, d: str) -> DataFrame:
    """The riskiest users and objects over all findings."""
    return evidence.risk_summary(findings_table(spark, d))


def investigation_notes_job(spark: SparkSession, d: str) -> DataFrame:
    """One investigation note per detection and user."""
    return evidence.investigation_notes(findings_table(spark, d))


def evidence_prompts_job(spark: SparkSession, d: str) -> DataFrame:
    """Latest anomalies packed as bounded JSON with the anomaly-explanation prompt."""
    rows = evidence.latest_evidence(stored(spark, d), native_audit(spark, d), AS_OF)
    order = [F.col("AnomalyScore").desc(), F.col("EventTime").desc(),
             *[F.col(c).asc() for c in evidence.EVIDENCE_COLUMNS if c not in ("AnomalyScore", "EventTime")]]
    return evidence.build_prompts(evidence.pack_evidence(rows, order, evidence.EVIDENCE_COLUMNS),
                                  "anomaly")


def daily_summary_prompt_job(spark: SparkSession, d: str) -> DataFrame:
    """Top anomalies, privileged summary and sensitive accesses as one bounded pack."""
    a = audit(spark, d, WEEK_BEFORE)
    top = evidence.top_anomalies(a, AS_OF)
    priv = evidence.privileged_summary(a, AS_OF)
    sens = evidence.sensitive_evidence(a, AS_OF)
    e = evidence
    packs = e.pack_sections([
        ("top_anomalies", top, [F.col("AnomalyScore").desc(), F.col("EventTime").desc(),
                                *[F.col(c).asc() for c in e.EVIDENCE_COLUMNS
                                  if c not in ("AnomalyScore", "EventTime")]], e.EVIDENCE_COLUMNS),
        ("privileged", priv, [F.col("Events").desc(), F.col("UserName").asc()],
         ["UserName", "Events", "Objects", "FirstSeen", "LastSeen"]),
        ("sensitive", sens, [F.col("EventTime").desc(),
                             *[F.col(c).asc() for c in e.SENSITIVE_EVIDENCE_COLUMNS[1:]]],
         e.SENSITIVE_EVIDENCE_COLUMNS),
    ])
    return e.build_prompts(packs, "daily")


def executive_summary_prompt_job(spark: SparkSession, d: str) -> DataFrame:
    """The riskiest users and objects packed as bounded JSON with the executive prompt."""
    summary = evidence.risk_summary(findings_table(spark, d))
    top = summary.where(F.col("rank") <= 10)
    packs = evidence.pack_evidence(top, [F.col("entity_type").asc(), F.col("rank").asc()],
                                   evidence.RISK_SUMMARY_COLUMNS)
    return evidence.build_prompts(packs, "executive")


# ------------------------------------------------------- further datasets

def alert_digest_job(spark: SparkSession, d: str) -> DataFrame:
    """Fired alerts per rule, user and day."""
    return alerts.alert_digest(alerts.alert_replay(native_audit(spark, d)))


def detection_trend_job(spark: SparkSession, d: str) -> DataFrame:
    """Findings per detection and day."""
    return findings.detection_trend(findings_table(spark, d))


def quarantine_report_job(spark: SparkSession, d: str) -> DataFrame:
    """Malformed history batches and records per reason and day."""
    from auditlens.plans.ingest import quarantine_report
    return quarantine_report(read_table(spark, d, "history_uploads"), run_dir(spark, "quarantine"))


def case_summary_prompt_job(spark: SparkSession, d: str, user: str = "dba_user") -> DataFrame:
    """One account's newest events of the last day packed with the case-summary prompt."""
    rows = evidence.user_evidence(audit(spark, d, WEEK_BEFORE), user, AS_OF)
    order = [F.col("EventTime").desc(),
             *[F.col(c).asc() for c in evidence.SENSITIVE_EVIDENCE_COLUMNS[1:]]]
    return evidence.build_prompts(
        evidence.pack_evidence(rows, order, evidence.SENSITIVE_EVIDENCE_COLUMNS), "case")
