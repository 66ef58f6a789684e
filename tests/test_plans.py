"""Plan checks: no row-at-a-time Python, no Cartesian products, pruned scans."""

import os

import pytest

from auditlens.plans import jobs
from tests.conftest import audit_rows

PLAN_JOBS = ["unified_audit", "high_risk_statement", "failed_login_burst", "cross_domain_access",
             "outside_working_hours", "out_of_role_access", "object_enumeration", "alert_replay",
             "user_profile", "rare_objects", "ip_fanout", "new_client_ips", "risky_entities",
             "correlate_identity", "top_anomalies", "executive_kpis", "detection_tiles",
             "risk_summary", "investigation_notes", "volume_anomaly"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_rows_or_cartesian(spark, data_root, name):
    df = getattr(jobs, f"{name}_job")(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.alert_break_glass_job(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "RenderedDescription" not in plan and "AffectedRows" not in plan


@pytest.mark.parametrize("name", ["sensitive_access_anomaly", "privileged_unusual_object", "first_sensitive_access", "new_client_ips",
                                  "first_time_sensitive", "risky_entities", "top_anomalies", "user_evidence", "privileged_summary"])
def test_recent_questions_skip_old_history(spark, data_root, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, os.path.join(data_root, "sf0.001")))
    assert "Or(GreaterThanOrEqual(EventTime_t," in plan


def test_row_rules_are_judged_by_generated_code(spark):
    from auditlens.operators.findings import apply_rules, row_rules
    rows = audit_rows(spark, [{"UserName": "ann", "Statement": "DROP TABLE a"}])
    plan = apply_rules(rows, row_rules())._jdf.queryExecution().executedPlan().toString()
    # What stands inside the generator is interpreted for each row.
    assert "RLIKE" in plan and not [line for line in plan.splitlines() if "Generate explode" in line and "RLIKE" in line]
