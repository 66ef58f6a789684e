"""Streams equal their batch counterparts, also across a restart (made-up rows)."""

import tempfile
from datetime import datetime, timedelta, timezone


from auditlens.operators.alerts import alert_replay
from auditlens.operators.enrich import baseline_snapshot, enrich
from auditlens.plans.jobs import unified_audit_job
from auditlens.plans.streams import native_stream, unified_audit_stream_job
from auditlens.sources.normalize import normalize_native
from auditlens.sources.schemas import NATIVE, UNIFIED_COLUMNS
from auditlens.streaming.alerts import (ALERT_COLUMNS, dropped_rows, late_alerts, settled_alerts,
                                        start_alert_stream)
from auditlens.streaming.unified import snapshot_baseline, start_unified_stream

T0 = datetime(2026, 11, 30, 12, 0, tzinfo=timezone.utc)


def _native(t, user, action="BATCH COMPLETED", obj="", stmt=""):
    return (t, "srv0", None, "bank0", user, user, "10.0.0.1", "app", action, obj,
            obj.split(".")[0] if "." in obj else "", stmt, True, 1)


def _chunks():
    burst = [_native(T0 + timedelta(seconds=i), "suspicious_user", obj=f"core.T{i % 10}",
                     stmt=f"SELECT * FROM core.T{i % 10}") for i in range(55)]
    failed = [_native(T0 + timedelta(minutes=7, seconds=i), "u9", action="LOGIN FAILED",
                      stmt="Login failed") for i in range(6)]
    risky = [_native(T0 + timedelta(minutes=20), "breakglass_admin", stmt="SELECT 1"),
             _native(T0 + timedelta(minutes=21), "dba_user", stmt="GRANT SELECT ON x TO y")]
    late = [_native(T0 + timedelta(minutes=2), "privileged_admin", stmt="DROP TABLE core.T1")]
    later = [_native(T0 + timedelta(hours=3), "normal_user", obj="risk.FraudSignals",
                     stmt="SELECT * FROM risk.FraudSignals")]
    return [burst[:30], burst[30:] + failed, risky + late, later]


def _write(spark, rows, folder):
    spark.createDataFrame(rows, NATIVE).coalesce(1).write.mode("append").parquet(folder)


def _heartbeat(spark, folder, t):
    row = tuple([t] + [None] * (len(NATIVE.fields) - 1))
    _write(spark, [row], folder)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_alert_stream_equals_replay_across_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ckpt = f"{root}/src", f"{root}/alerts", f"{root}/ckpt"
    chunks = _chunks()
    for c in chunks[:2]:
        _write(spark, c, src)
    start_alert_stream(native_stream(spark, src), out, ckpt).awaitTermination()
    for c in chunks[2:]:
        _write(spark, c, src)
    _heartbeat(spark, src, T0 + timedelta(days=2))
    start_alert_stream(native_stream(spark, src), out, ckpt).awaitTermination()
    streamed = spark.read.parquet(out)
    batch = alert_replay(normalize_native(spark.createDataFrame(
        [r for c in chunks for r in c], NATIVE)))
    assert _rows(streamed, ALERT_COLUMNS) == _rows(batch, ALERT_COLUMNS)
    assert streamed.groupBy("Rule", "UserName", "WindowStart").count().where("count > 1").count() == 0
    rules = {r.Rule for r in batch.select("Rule").distinct().collect()}
    assert {"alert_volume_spike", "alert_failed_logins", "alert_break_glass",
            "alert_escalation", "alert_high_risk", "alert_sensitive_access"} <= rules


def test_rows_later_than_the_watermark_are_counted_and_put_right(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ckpt = f"{root}/src", f"{root}/alerts", f"{root}/ckpt"
    on_time = [_native(T0, "breakglass_admin", stmt="SELECT 1")]
    late = [_native(T0 + timedelta(minutes=1), "breakglass_admin", stmt="SELECT 2"), _native(T0, "dba_user", stmt="DROP TABLE x")]
    for rows in (on_time, [_native(T0 + timedelta(hours=20), "u1")], late):
        _write(spark, rows, src)
        query = start_alert_stream(native_stream(spark, src), out, ckpt)
        query.awaitTermination()
    assert dropped_rows(query) >= 2
    _heartbeat(spark, src, T0 + timedelta(days=3))
    start_alert_stream(native_stream(spark, src), out, ckpt).awaitTermination()
    fired = spark.read.parquet(out)
    native = normalize_native(spark.read.schema(NATIVE).parquet(src))
    found = late_alerts(native, fired)
    assert {(r.Rule, r.UserName, r.ResultCount, r.StreamedCount) for r in found.collect()} == {
        ("alert_break_glass", "breakglass_admin", 2, 1), ("alert_high_risk", "dba_user", 1, 0)}
    assert _rows(settled_alerts(fired, found), ALERT_COLUMNS) == _rows(alert_replay(native), ALERT_COLUMNS)


def test_unified_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{root}/src"
    chunks = _chunks()
    rows = [r for c in chunks for r in c]
    audit = normalize_native(spark.createDataFrame(rows, NATIVE))
    base = snapshot_baseline(audit, T0 + timedelta(hours=12), f"{root}/baseline")
    for c in chunks[:2]:
        _write(spark, c, src)
    start_unified_stream(native_stream(spark, src), base, T0 + timedelta(hours=12),
                         f"{root}/unified", f"{root}/ckpt").awaitTermination()
    for c in chunks[2:]:
        _write(spark, c, src)
    start_unified_stream(native_stream(spark, src), base, T0 + timedelta(hours=12),
                         f"{root}/unified", f"{root}/ckpt").awaitTermination()
    streamed = spark.read.parquet(f"{root}/unified")
    batch = enrich(audit, T0 + timedelta(hours=12))
    assert _rows(streamed, UNIFIED_COLUMNS) == _rows(batch, UNIFIED_COLUMNS)
    assert base.count() == baseline_snapshot(audit, T0 + timedelta(hours=12)).count()


def test_unified_stream_reads_a_table_of_several_files_and_an_absent_one(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert unified_audit_stream_job(spark, folder).count() == 0
    for rows in _chunks():
        _write(spark, rows, f"{folder}/sql_audit_log.parquet")
    streamed = _rows(unified_audit_stream_job(spark, folder), UNIFIED_COLUMNS)
    assert len(streamed) == sum(map(len, _chunks()))
    assert streamed == _rows(unified_audit_job(spark, folder), UNIFIED_COLUMNS)
