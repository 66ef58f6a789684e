"""Hand-worked scenarios: each input row and what the rules must say about it.

All rows are made up for the tests; the evaluation instant is 2026-12-01 00:00 UTC
and the baseline window holds no rows unless a test adds them.
"""

import pytest

from auditlens.operators import alerts, enrich, findings, reports, targeted
from tests.conftest import audit_rows

SCD = "auditdemo.SensitiveCustomerData"


def unified_one(spark, **row):
    u = enrich.enrich(audit_rows(spark, [row]))
    return u.first()


@pytest.mark.parametrize("row,name,score", [
    (dict(UserName="normal_user", ObjectName="core.Customers", Statement="SELECT * FROM core.Customers"),
     "None", 0),
    (dict(UserName="dba_user", ObjectName=SCD, EventTime="2026-11-30T22:00:00",
          Statement=f"SELECT SalaryBand, VIPFlag FROM {SCD}"),
     "DBA after-hours sensitive access", 95),
    (dict(UserName="normal_user", ObjectName=SCD, Statement=f"SELECT SalaryBand, VIPFlag FROM {SCD}"),
     "Normal user accessing sensitive table", 85),
    (dict(UserName="suspicious_user", ObjectName="payments.WireTransfers",
          Statement="DELETE FROM payments.WireTransfers WHERE Id = 1"),
     "Suspicious DELETE on financial object", 95),
    (dict(UserName="privileged_admin", ObjectName="risk.SanctionsScreening",
          Statement="GRANT SELECT ON risk.SanctionsScreening TO suspicious_user"),
     "Permission escalation", 115),
    (dict(UserName="privileged_admin", ObjectName="risk.SanctionsScreening",
          Statement="REVOKE SELECT ON risk.SanctionsScreening FROM suspicious_user"),
     "Permission escalation", 115),
    (dict(UserName="breakglass_admin", ObjectName="admin.AccessRequests",
          Statement="SELECT * FROM admin.AccessRequests"),
     "Break-glass account used", 125),
    (dict(UserName="fraud_analyst", ObjectName="hr.EmployeeAccessProfiles",
          Statement="SELECT * FROM hr.EmployeeAccessProfiles"),
     "Out-of-role data access", 85),
    (dict(UserName="reporting_user", ObjectName="risk.CustomerRiskScores",
          Statement="SELECT * FROM risk.CustomerRiskScores"),
     "Out-of-role data access", 85),
])
def test_unified_names_and_scores(spark, row, name, score):
    r = unified_one(spark, **row)
    assert (r.DetectionName, r.AnomalyScore) == (name, score)


def test_login_failures_are_authentication(spark):
    r = unified_one(spark, UserName="suspicious_user", Action="LOGIN FAILED",
                    Statement="Login failed for user suspicious_user")
    assert (r.RiskCategory, r.DetectionName, r.AnomalyScore) == ("Authentication", "None", 0)


def test_database_authentication_failed_without_login_term(spark):
    r = unified_one(spark, UserName="u1", Action="DATABASE AUTHENTICATION FAILED", Statement="")
    assert r.RiskCategory == "Normal"


def test_explanation_order(spark):
    r = unified_one(spark, UserName="dba_user", ObjectName=SCD, EventTime="2026-11-30T22:00:00",
                    Statement=f"DELETE FROM {SCD}")
    assert r.BehaviorExplanation == ("privileged user; sensitive object; after-hours; "
                                     "first-time access; high-risk statement; ")


def test_first_time_flag_uses_baseline(spark):
    rows = audit_rows(spark, [
        dict(UserName="dba_user", ObjectName=SCD, Statement="SELECT 1", EventTime="2026-11-24T00:00:00"),
        dict(UserName="dba_user", ObjectName=SCD, Statement="SELECT 2", EventTime="2026-11-30T12:00:00"),
        dict(UserName="app_user", ObjectName=SCD, Statement="SELECT 3", EventTime="2026-11-30T12:00:00"),
    ])
    flags = {r.Statement: r.IsNewObjectForUser for r in enrich.enrich(rows).collect()}
    assert flags == {"SELECT 1": False, "SELECT 2": False, "SELECT 3": True}


def test_unified_keeps_every_row(spark):
    rows = [dict(UserName="app_user", ObjectName="core.Customers", Statement="SELECT 1")] * 3
    assert enrich.enrich(audit_rows(spark, rows)).count() == 3


def _names(df):
    return sorted(r.DetectionName for r in df.collect())


def test_grant_fires_rules_revoke_does_not_escalate(spark):
    grant = audit_rows(spark, [dict(UserName="privileged_admin", ObjectName="risk.SanctionsScreening",
                                    Statement="GRANT SELECT ON risk.SanctionsScreening TO x")])
    revoke = audit_rows(spark, [dict(UserName="privileged_admin", ObjectName="risk.SanctionsScreening",
                                     Statement="REVOKE SELECT ON risk.SanctionsScreening FROM x")])
    assert findings.high_risk_statement(grant).count() == 1
    assert findings.permission_escalation(grant).count() == 1
    assert findings.high_risk_statement(revoke).count() == 1
    assert findings.permission_escalation(revoke).count() == 0
    assert alerts.alert_escalation(revoke).count() == 0
    assert findings.privileged_unusual_object(grant).count() == 1


def test_payments_analyst_two_forbidden_terms_give_two_rows(spark):
    a = audit_rows(spark, [dict(UserName="payments_analyst", ObjectName="risk.SanctionsScreening",
                                Statement="SELECT * FROM risk.SanctionsScreening s JOIN risk.FraudSignals f ON 1=1")])
    labels = sorted(r.Reason for r in findings.cross_domain_access(a).collect())
    assert len(labels) == 2 and all(lbl.endswith(": closed to the role of payments_analyst") for lbl in labels)
    assert targeted.payments_analyst_risk(a).count() == 1
    assert findings.out_of_role_access(a).count() == 1


def test_reporting_user_out_of_role_not_first_access(spark):
    a = audit_rows(spark, [dict(UserName="reporting_user", ObjectName="risk.CustomerRiskScores",
                                Statement="SELECT * FROM risk.CustomerRiskScores")])
    assert findings.sensitive_by_standard_user(a).count() == 1
    assert findings.out_of_role_access(a).count() == 1
    assert findings.sensitive_access_anomaly(a).count() == 0
    assert targeted.first_sensitive_access(a).count() == 0
    assert reports.first_time_sensitive(enrich.enrich(a)).count() == 1


def test_break_glass_named_in_statement(spark):
    a = audit_rows(spark, [dict(UserName="dba_user", Statement="ALTER LOGIN breakglass_admin ENABLE"),
                           dict(UserName="dba_user", Statement="SELECT * FROM breakglass_admins")])
    assert findings.break_glass_used(a).count() == 1
    assert findings.break_glass_activity(a).count() == 0


def test_scenario_dba_night_read(spark):
    a = audit_rows(spark, [dict(UserName="dba_user", ObjectName=SCD, EventTime="2026-11-30T22:00:00",
                                Statement=f"SELECT SalaryBand, VIPFlag FROM {SCD}")])
    assert targeted.dba_night_vip(a).count() == 1
    assert targeted.first_sensitive_access(a).count() == 1
    assert targeted.vip_flag_lookups(a).count() == 1
    assert alerts.alert_privileged_night(a).count() == 1
    assert findings.sensitive_access_anomaly(a).count() == 1
    assert findings.outside_working_hours(a).count() == 1
    spike = findings.vip_access_spike(a).first()
    assert spike.AnomalyScore == 61


def test_failed_login_storm(spark):
    rows = [dict(UserName="suspicious_user", ObjectName="core.Customers", Action="LOGIN FAILED",
                 Statement=f"Login failed {i}", EventTime=f"2026-11-30T12:0{i % 5}:00")
            for i in range(8)]
    a = audit_rows(spark, rows)
    burst = findings.failed_login_burst(a).collect()
    assert len(burst) == 1 and burst[0].Statement == '["Login failed 0","Login failed 5","Login failed 1"]'
    assert alerts.alert_failed_logins(a).first().FailedLogins == 8
    assert reports.failed_logins(enrich.enrich(a)).first().Failures == 8


def test_sixty_statement_burst(spark):
    objs = [f"core.T{i}" for i in range(10)]
    rows = [dict(UserName="suspicious_user", ObjectName=objs[i % 10], Statement=f"SELECT * FROM {objs[i % 10]}",
                 EventTime=f"2026-11-30T12:00:{i:02d}") for i in range(60)]
    a = audit_rows(spark, rows)
    assert targeted.bulk_read_burst(a).first().QueryCount == 60
    assert alerts.alert_volume_spike(a).first().StatementCount == 60
    assert reports.minute_bursts(enrich.enrich(a)).first().StatementsPerMin == 60
    enum = findings.object_enumeration(a).first()
    assert enum.AnomalyScore == 60 and enum.ObjectName.startswith('["core.T0","core.T1"')


def test_host_messages_are_read_pair_by_pair(spark):
    from auditlens.sources.normalize import parse_event_log
    # Made-up messages: bracketed and non-ASCII names, a missing key, a statement over two lines.
    rows = [("Audit event: action_id:SL target_server_principal_name:other server_principal_name:josé "
             "client_ip:10.0.0.1 application_name:Query Tool 2 database_name:bank-1 schema_name:[pay] "
             "object_name:[payments].[WireTransfers] statement:SELECT 1\nFROM t  additional_information:x",),
            ("Audit event: action_id:LGIF server_principal_name:CORP\\ann statement:",)]
    raw = spark.createDataFrame([(t, "MSSQLSERVER") for t, in rows], "RenderedDescription string, Source string")
    raw = raw.selectExpr("*", "current_timestamp() as TimeGenerated", "'h' as Computer")
    got = [tuple(r) for r in parse_event_log(raw).select(
        "UserName", "ClientIp", "ApplicationName", "DatabaseName", "SchemaName", "ObjectName", "Action", "Statement").collect()]
    assert got == [("josé", "10.0.0.1", "Query Tool 2", "bank-1", "[pay]", "[payments].[WireTransfers]", "SL",
                    "SELECT 1\nFROM t"), ("CORP\\ann", "", "", "", "", "", "LGIF", "")]
