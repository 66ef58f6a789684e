"""Properties that hold on the shared tables whatever the layout."""

import json
import os

import duckdb
import pytest

from auditlens.plans import jobs
from tests import oracle_compare as oc


def _rows(df):
    return oc.rows_of([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("name", ["unified_audit", "user_profile", "object_enumeration",
                                  "risk_summary", "alert_replay", "daily_user_anomalies"])
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    tables = os.path.join(data_root, "sf0.001")
    job = getattr(jobs, f"{name}_job")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = _rows(job(spark, tables))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == _rows(job(spark, tables))


def test_daily_counts_sum_to_rows_in_range(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {r.UserName: r.n for r in jobs.daily_user_anomalies_job(spark, tables)
           .groupBy("UserName").sum("count").withColumnRenamed("sum(count)", "n").collect()}
    want = dict(duckdb.sql(f"""
        SELECT UserName_s, count(*) FROM read_parquet('{tables}/history_audit.parquet')
        WHERE EventTime_t IS NOT NULL AND Action_s = 'BATCH COMPLETED'
          AND EventTime_t >= TIMESTAMPTZ '2026-09-02 00:00:00+00'
          AND EventTime_t < TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY 1""").fetchall())
    assert got == want and got
    points = jobs.daily_user_anomalies_job(spark, tables).groupBy("UserName").count()
    assert {r["count"] for r in points.collect()} == {90}


def test_volume_anomaly_findings_are_upward_and_busy(spark, data_root):
    rows = jobs.volume_anomaly_job(spark, os.path.join(data_root, "sf0.01")).collect()
    for r in rows:
        assert r.AnomalyScore >= 65 and int(r.Statement[1:].split()[0]) > 20


def test_detection_trend_counts_every_finding(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    total = jobs.detection_findings_job(spark, tables).count()
    trend = jobs.detection_trend_job(spark, tables).groupBy().sum("Findings").first()[0]
    assert trend == total


def test_prompt_evidence_is_valid_json(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    for job in (jobs.evidence_prompts_job, jobs.daily_summary_prompt_job,
                jobs.executive_summary_prompt_job, jobs.case_summary_prompt_job):
        r = job(spark, tables).first()
        doc = json.loads(r.evidence)
        assert len(r.evidence) <= 24000 and r.evidence in r.user_prompt
        assert doc and r.rows_packed > 0


def test_approximate_profile_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    exact = {(r.UserName, r.IsPrivilegedUser): r for r in jobs.user_profile_job(spark, tables).collect()}
    approx = jobs.user_profile_approx_job(spark, tables).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.UserName, r.IsPrivilegedUser)]
        assert (r.events, r.sensitive_hits, r.after_hours_hits) == (e.Events, e.SensitiveHits, e.AfterHours)
        for est, true in ((r.objects, e.DistinctObjects), (r.client_ips, e.DistinctClientIps)):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)
