"""Alert correlation, detection coverage and exact order statistics against plain recomputations."""

import json
import os
import random
from collections import Counter
from datetime import timedelta, timezone

import numpy as np
from pyspark.sql import functions as F

from auditlens.functions.quantiles import percentiles
from auditlens.operators import identity
from auditlens.operators.coverage import detection_coverage
from auditlens.operators.findings import all_findings
from auditlens.plans import jobs
from tests.conftest import audit_rows, ts
from tests.test_cases_and_ledger import START, findings_frame

ALERT = "SystemAlertId string, AlertTime timestamp, AlertName string, AlertSeverity string, Entities string"


def plain_identity(name):
    return name.strip().lower().split("@")[0].strip()


def plain_correlation(alerts, found):
    out = set()
    for alert, time, entities in alerts:
        try:
            names = {plain_identity(e["Name"]) for e in json.loads(entities) if e.get("Type", "").lower() == "account"} - {""}
        except ValueError:
            names = set()
        for name in names or {""}:
            near = [f for f in found if name and plain_identity(f[1]) == name and abs(f[0] - time) <= timedelta(days=1)]
            out.add((alert, name, len(near), max((s for *_, s in near), default=None),
                     json.dumps(sorted({d for _, _, d, _ in near}), separators=(",", ":"))))
    return out


def correlated(df):
    return {(r.SystemAlertId, r.UserName, r.Findings, r.MaxScore, r.Detections) for r in df.collect()}


def test_alerts_meet_the_findings_around_them(spark):
    rnd = random.Random(5)
    day = 86_400
    found = [(rnd.randrange(6 * day), rnd.choice(["Ann", " ann", "bob@corp.example", "eve"]), rnd.choice("ABC"), rnd.randrange(99)) for _ in range(900)]
    found += [(0, "ann", "first", 1), (2 * day, "ann", "last", 1), (2 * day + 1, "ann", "late", 1)]
    entity = lambda *names: json.dumps([{"Type": "ACCOUNT", "Name": n} for n in names] + [{"Type": "ip", "Name": "eve"}])
    alerts = [(f"r{i}", START + timedelta(seconds=rnd.randrange(6 * day)), entity(rnd.choice(["ANN@x", "bob", "eve "]), "nobody")) for i in range(40)]
    alerts += [("edge", START + timedelta(days=1), entity("ann", "Ann@corp", "")), ("none", START, "[]"), ("cut", START, '[{"Type": "acc'),
               ("blank", START, entity(" @x"))]
    frame = spark.createDataFrame([(i, t, "name", "High", e) for i, t, e in alerts], ALERT)
    got = identity.alert_correlation(frame, findings_frame(spark, found))
    want = plain_correlation(alerts, [(START + timedelta(seconds=s), *f) for s, *f in found])
    assert correlated(got) == want and got.count() == len(want)
    edge = [r for r in want if r[0] == "edge"][0]
    assert '"first"' in edge[4] and '"last"' in edge[4] and '"late"' not in edge[4]


def test_correlation_over_the_shared_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    found = [(r.EventTime.replace(tzinfo=timezone.utc), r.UserName, r.DetectionName, r.AnomalyScore)
             for r in jobs.findings_table(spark, tables).collect()]
    alerts = [(r.SystemAlertId, r.AlertTime.replace(tzinfo=timezone.utc), r.Entities) for r in jobs.recent_security_alerts_job(spark, tables).collect()]
    assert correlated(jobs.alert_correlation_job(spark, tables)) == plain_correlation(alerts, found)


def test_coverage_counts_a_shared_group_for_each_source(spark):
    fail = {"UserName": "ann", "Action": "LOGIN FAILED", "EventTime": "2026-11-20T10:01:00"}
    audit = audit_rows(spark, [*[{**fail, "SourceType": s} for s in ("AzureSQL",) * 4 + ("SqlServerVM",)],
                               {"UserName": "u", "Statement": "DROP TABLE x", "SourceType": "Other"},
                               {"UserName": "u", "Statement": "DROP TABLE x", "SourceType": "Other"},
                               {"UserName": "u", "Statement": "DROP TABLE x", "EventTime": "2026-10-01T00:00:00"}])
    got = {(r.DetectionName, r.SourceType): r.Findings for r in detection_coverage(audit).collect()}
    assert len(got) == 15 * 3
    assert {k: n for k, n in got.items() if n} == {
        ("Failed login burst", "AzureSQL"): 1, ("Failed login burst", "SqlServerVM"): 1,
        **{(name, "Other"): 2 for name in ("High-risk statement", "High-risk statement anomaly", "Schema tampering")}}


def test_coverage_adds_up_to_the_findings(spark, data_root):
    audit = jobs.audit(spark, os.path.join(data_root, "sf0.001")).checkpoint()
    total = Counter(r.DetectionName for r in all_findings(audit).where(
        F.col("EventTime").between(F.lit(ts("2026-11-01T00:00:00")), F.lit(ts("2026-12-01T00:00:00")))).collect())
    got = Counter()
    for r in detection_coverage(audit).collect():
        got[r.DetectionName] += r.Findings
    grouped = {"Failed login burst", "Query volume anomaly", "High velocity object enumeration", "VIP record access spike"}
    assert len(got) == 15 and set(total) <= set(got)
    assert all(got[n] >= total[n] if n in grouped else got[n] == total[n] for n in got)


def test_percentiles_equal_interpolation(spark):
    rnd = np.random.default_rng(1)
    groups = {"one": [7], "two": [1, 2], "many": rnd.integers(0, 40, 3001).tolist(), "even": rnd.integers(0, 9, 100).tolist()}
    rows = spark.createDataFrame([(k, int(v)) for k, vs in groups.items() for v in vs] + [("one", None)], "k string, v int")
    for r in percentiles(rows, ["k"], "v", {"a": 0.0, "b": 0.5, "c": 0.99, "d": 1.0}).collect():
        assert r.n == len(groups[r.k])
        assert np.allclose([r.a, r.b, r.c, r.d], np.percentile(groups[r.k], [0, 50, 99, 100]))


def test_briefs_hold_the_masked_events_around_an_incident(spark):
    from auditlens.operators.briefs import incident_briefs
    from auditlens.operators.enrich import enrich
    event = lambda time, user, statement: {"EventTime": f"2026-11-{time}", "UserName": user, "Statement": statement}
    unified = enrich(audit_rows(spark, [
        event("20T23:59:59", "Ann", "SELECT 1"), event("20T23:59:59", "Ann", "SELECT 22"), event("21T00:14:58", "ann ", "DROP TABLE \"é\" --x"),
        event("21T00:14:59", "ann", "too late"), event("20T23:59:58", "ann", "too early"), event("20T23:59:59", "bob", "no"),
        *[event(f"25T10:{i // 60:02d}:{i % 60:02d}", "eve", f"SELECT a{i}") for i in range(900)]]))
    cases = spark.createDataFrame([("ann", ts("2026-11-20T23:59:59"), ts("2026-11-20T23:59:59")), ("eve", ts("2026-11-25T10:00:00"), ts("2026-11-25T11:00:00")),
                                   ("nobody", ts("2026-11-25T10:00:00"), ts("2026-11-25T11:00:00"))],
                                  "UserName string, StartTime timestamp, EndTime timestamp")
    got = {r.UserName: r for r in incident_briefs(cases, unified).collect()}
    entries = json.loads(got["ann"].Evidence)
    # The two look-ups differ in a value only, so they stand once.
    assert [(e["EventTime"], e["Statement"]) for e in entries] == [("2026-11-21T00:14:58.000000Z", 'DROP TABLE "?"  '), ("2026-11-20T23:59:59.000000Z", "SELECT ?")]
    assert (got["ann"].RowsPacked, got["ann"].RowsDropped, got["nobody"].Evidence, got["nobody"].RowsPacked) == (2, 0, "[]", 0)
    eve = got["eve"]
    packed = json.loads(eve.Evidence)
    assert eve.RowsPacked == len(packed) and eve.RowsPacked + eve.RowsDropped == 900 and eve.Evidence in eve.Prompt
    assert len(eve.Evidence) <= 24_000 < len(eve.Evidence) + 1 + len(json.dumps(packed[-1], separators=(",", ":")))
    assert [e["Statement"] for e in packed] == [f"SELECT a{i}" for i in range(899, 899 - len(packed), -1)]
