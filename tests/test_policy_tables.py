"""Rules driven by policy lookups built from profile and catalogue tables (made-up rows)."""

from auditlens.operators import findings
from auditlens.sources.lookups import policy_lookups
from auditlens.sources.schemas import ACCESS_PROFILES, SENSITIVE_CATALOG
from tests.conftest import audit_rows


def _lookups(spark):
    profiles = spark.createDataFrame([
        (1, "night_owl", "ops", 20, 24, " core , ", False),
        (2, "Night_Owl", "ops", 20, 24, None, False),
        (3, "analyst2", "risk", 8, 18, "risk,payments", False),
        (4, "auditor", "audit", 0, 24, "ALL", False),
    ], ACCESS_PROFILES)
    catalog = spark.createDataFrame([(1, "FraudSignals ", "risk", " High")], SENSITIVE_CATALOG)
    return policy_lookups(profiles, catalog)


def test_lookup_rows(spark):
    rows = {(r.lookup, r.name, r.value, r.start_hour, r.end_hour) for r in _lookups(spark).collect()}
    assert ("scope", "night_owl", "core", None, None) in rows
    assert ("hours", "Night_Owl", None, 20, 24) in rows
    assert ("sensitive", "fraudsignals", "high", None, None) in rows
    assert not any(r[0] == "scope" and r[2] == "" for r in rows)


def test_hours_from_lookups(spark):
    a = audit_rows(spark, [dict(UserName="night_owl", EventTime="2026-11-30T12:00:00"),
                           dict(UserName="night_owl", EventTime="2026-11-30T21:00:00"),
                           dict(UserName="nobody", EventTime="2026-11-30T03:00:00")])
    out = findings.outside_working_hours(a, lookups=_lookups(spark)).collect()
    assert [r.EventTime.hour for r in out] == [12]


def test_scopes_from_lookups(spark):
    a = audit_rows(spark, [
        dict(UserName="analyst2", ObjectName="risk.FraudSignals", Statement="SELECT 1"),
        dict(UserName="analyst2", ObjectName="payments.WireTransfers", Statement="SELECT 2"),
        dict(UserName="analyst2", ObjectName="hr.EmployeeAccessProfiles", Statement="SELECT 3"),
        dict(UserName="auditor", ObjectName="hr.EmployeeAccessProfiles", Statement="SELECT 4"),
    ])
    out = findings.out_of_role_access(a, lookups=_lookups(spark)).collect()
    assert [(r.Statement, r.Reason.split("'")[1]) for r in out] == [("SELECT 3", "payments,risk")]
