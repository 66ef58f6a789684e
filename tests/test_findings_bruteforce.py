"""Findings-based queries against brute-force pandas versions on the shared tables."""

import json
import os

import pandas as pd
import pytest

from auditlens.operators import evidence, findings
from auditlens.plans import jobs
from auditlens.plans.inputs import audit


@pytest.fixture(scope="module")
def found(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    return jobs.findings_table(spark, tables)


def test_findings_table_is_the_bag_union(spark, data_root, found):
    a = audit(spark, os.path.join(data_root, "sf0.01"))
    parts = [findings.high_risk_statement, findings.sensitive_by_standard_user,
             findings.failed_login_burst, findings.break_glass_used, findings.permission_escalation,
             findings.schema_tampering, findings.volume_anomaly, findings.sensitive_access_anomaly,
             findings.outside_working_hours, findings.out_of_role_access,
             findings.privileged_unusual_object, findings.object_enumeration,
             findings.risky_statement_anomaly, findings.break_glass_activity,
             findings.vip_access_spike, findings.cross_domain_access]
    per_detection = sum(p(a).count() for p in parts)
    assert found.count() == per_detection
    assert found.select("DetectionName").distinct().count() >= 14


def test_risk_summary_against_pandas(found):
    f = found.toPandas()
    rows = []
    for etype, col in (("user", "UserName"), ("object", "ObjectName")):
        sub = f[f[col].notna() & (f[col] != "")]
        g = sub.groupby(col).agg(findings=("AnomalyScore", "size"), max_score=("AnomalyScore", "max"),
                                 detections=("DetectionName", lambda s: json.dumps(
                                     sorted(set(s)), separators=(",", ":"))))
        g = g.reset_index().rename(columns={col: "entity"})
        g = g.sort_values(["max_score", "findings", "entity"], ascending=[False, False, True])
        g["rank"] = range(1, len(g) + 1)
        g["entity_type"] = etype
        rows.append(g)
    want = pd.concat(rows)
    want = sorted(tuple(r) for r in want[evidence.RISK_SUMMARY_COLUMNS].itertuples(index=False))
    got = sorted(tuple(r) for r in evidence.risk_summary(found).collect())
    assert got == want


def test_investigation_notes_against_pandas(found):
    f = found.toPandas()
    f = f.sort_values(["AnomalyScore", "EventTime", "DatabaseName", "ObjectName", "Statement",
                       "RiskCategory", "Reason", "RecommendedAction"],
                      ascending=[False, False, True, True, True, True, True, True])
    top = f.groupby(["DetectionName", "UserName"], sort=False).head(1)
    want = sorted((r.DetectionName, r.UserName, r.Reason,
                   f"UserName={r.UserName}; ObjectName={r.ObjectName}; DatabaseName={r.DatabaseName}; "
                   f"RiskCategory={r.RiskCategory}; AnomalyScore={r.AnomalyScore}", r.RecommendedAction)
                  for r in top.itertuples())
    got = sorted((r.Detection, r.UserName, r.Finding, r.Evidence, r.Recommendation)
                 for r in evidence.investigation_notes(found).collect())
    assert got == want
