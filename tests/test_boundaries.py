"""Thresholds, hour edges and baseline window edges (made-up rows)."""

import pytest

from auditlens.operators import alerts, enrich, findings, reports, targeted
from tests.conftest import audit_rows


def _failed(n, start_minute=0):
    return [dict(UserName="u1", Action="LOGIN FAILED", Statement=f"f{i}",
                 EventTime=f"2026-11-30T12:{start_minute:02d}:{i:02d}") for i in range(n)]


@pytest.mark.parametrize("n,fires", [(4, False), (5, True)])
def test_failed_login_threshold(spark, n, fires):
    a = audit_rows(spark, _failed(n))
    assert (findings.failed_login_burst(a).count() == 1) is fires
    assert (alerts.alert_failed_logins(a).count() == 1) is fires


def test_failed_logins_split_across_bucket_edge(spark):
    rows = _failed(3, 3) + [dict(UserName="u1", Action="LOGIN FAILED", Statement="g",
                                 EventTime=f"2026-11-30T12:05:0{i}") for i in range(3)]
    assert findings.failed_login_burst(audit_rows(spark, rows)).count() == 0


@pytest.mark.parametrize("n,fires", [(49, False), (50, True)])
def test_batch_threshold(spark, n, fires):
    rows = [dict(UserName="u2", Statement="SELECT 1", EventTime=f"2026-11-30T12:01:{i % 60:02d}")
            for i in range(n)]
    a = audit_rows(spark, rows)
    assert (targeted.bulk_read_burst(a).count() == 1) is fires
    assert (alerts.alert_volume_spike(a).count() == 1) is fires


@pytest.mark.parametrize("n,fires", [(7, False), (8, True)])
def test_object_threshold(spark, n, fires):
    rows = [dict(UserName="u3", ObjectName=f"core.T{i}", EventTime=f"2026-11-30T12:01:{i:02d}")
            for i in range(n)]
    assert (findings.object_enumeration(audit_rows(spark, rows)).count() == 1) is fires


@pytest.mark.parametrize("n,fires", [(19, False), (20, True)])
def test_minute_threshold(spark, n, fires):
    rows = [dict(UserName="u4", EventTime=f"2026-11-30T12:01:{i:02d}") for i in range(n)]
    u = enrich.enrich(audit_rows(spark, rows))
    assert (reports.minute_bursts(u).count() == 1) is fires


@pytest.mark.parametrize("time,night", [("05:59:59", True), ("06:00:00", False),
                                        ("17:59:59", False), ("18:00:00", True)])
def test_after_hours_edges(spark, time, night):
    u = enrich.enrich(audit_rows(spark, [dict(UserName="x", EventTime=f"2026-11-30T{time}")]))
    assert u.first().IsAfterHours is night


def test_hour_23_is_outside_0_to_23(spark):
    a = audit_rows(spark, [dict(UserName="app_user", EventTime="2026-11-30T23:10:00"),
                           dict(UserName="APP_USER", EventTime="2026-11-30T22:10:00"),
                           dict(UserName="unlisted", EventTime="2026-11-30T03:00:00")])
    rows = findings.outside_working_hours(a).collect()
    assert len(rows) == 1 and "23:00" in rows[0].Reason


def test_baseline_edges(spark):
    scd = "auditdemo.SensitiveCustomerData"
    a = audit_rows(spark, [
        dict(UserName="a", ObjectName=scd, EventTime="2026-11-24T00:00:00"),
        dict(UserName="a", ObjectName=scd, EventTime="2026-11-30T12:00:00"),
        dict(UserName="b", ObjectName=scd, EventTime="2026-11-30T00:00:00"),
        dict(UserName="b", ObjectName=scd, EventTime="2026-11-30T12:00:00"),
        dict(UserName="c", ObjectName=scd, EventTime="2026-11-23T23:59:59"),
        dict(UserName="c", ObjectName=scd, EventTime="2026-11-30T12:00:00"),
    ])
    fresh = sorted(r.UserName for r in findings.sensitive_access_anomaly(a).collect())
    assert fresh == ["c"]


def test_case_sensitive_duty_scope(spark):
    rows = [dict(UserName=u, ObjectName="hr.EmployeeAccessProfiles", Statement="SELECT 1")
            for u in ("fraud_analyst", "FRAUD_ANALYST")]
    a = audit_rows(spark, rows)
    assert findings.out_of_role_access(a).count() == 2
    assert reports.duty_breaches(enrich.enrich(a)).count() == 1


def test_empty_input(spark):
    a = audit_rows(spark, [])
    assert enrich.enrich(a).count() == 0
    assert findings.all_findings(a).count() == 0
