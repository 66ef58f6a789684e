"""Every query with reference SQL equals it on the shared tables (sf0.01 and the odd copy)."""

import os

import pytest

from auditlens.operators import (activity_sql, dashboard_sql, enrich_sql, findings_sql, identity_sql, peers_sql, profiles_sql,
                                 reports_sql, targeted_sql)
from auditlens.plans import jobs
from auditlens.sources import normalize_sql, uploads_sql
from tests import oracle_compare as oc

CASES = {
    "normalized_audit": (jobs.normalized_audit_job, normalize_sql.NORMALIZED_AUDIT_SQL),
    "stored_audit_view": (jobs.stored_audit_view_job, normalize_sql.STORED_AUDIT_VIEW_SQL),
    "unified_audit": (jobs.unified_audit_job, enrich_sql.UNIFIED_AUDIT_SQL),
}
for _mod in (activity_sql, findings_sql, targeted_sql, reports_sql, dashboard_sql, identity_sql, peers_sql, profiles_sql, uploads_sql):
    for _const in dir(_mod):
        if _const.endswith("_SQL") and not _const.startswith("_"):
            _name = _const[:-4].lower()
            _job = getattr(jobs, f"{_name}_job", None)
            if _job is not None:
                CASES[_name] = (_job, getattr(_mod, _const))

# Queries whose result is empty on a given scale of the shared data.
MAY_BE_EMPTY = {"rare_objects"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    job, sql = CASES[name]
    con = oc.duck(tables)
    got, want = oc.compare(job(spark, tables), con, sql)
    assert got == want, oc.diff(got, want)
    if folder == "sf0.01" and name not in MAY_BE_EMPTY:
        assert got, "an empty result would match trivially"


ORDERED = ["bulk_read_burst", "vip_flag_lookups", "top_users", "top_privileged_users", "top_objects",
           "sensitive_access_counts", "failed_logins", "high_risk_log", "after_hours_by_user",
           "new_client_ips", "investigation_table", "user_profile", "rare_objects",
           "first_time_sensitive", "off_hours_privileged", "duty_breaches", "change_trail",
           "filter_options", "user_activity", "sensitive_feed", "top_scored", "investigate",
           "identity_priority", "top_anomalies", "privileged_summary", "sensitive_evidence",
           "user_evidence"]


@pytest.mark.parametrize("name", ORDERED)
def test_presented_order_matches(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    job, sql = CASES[name]
    got = [tuple(oc._norm(x) for x in r) for r in job(spark, tables).collect()]
    want = [tuple(oc._norm(x) for x in r) for r in oc.duck(tables).sql(sql).fetchall()]
    assert got == want
