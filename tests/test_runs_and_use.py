"""Backfilled findings, use of grants, new query shapes, silent servers and breached logins.

All rows are made up for the tests.
"""

import random
import tempfile
from collections import Counter
from datetime import timedelta, timezone
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.tsql import executed_text, statement_shape
from auditlens.operators import backfill, breaches, findings, gaps, grant_use, permissions, query_shapes
from auditlens.plans import runs
from auditlens.plans.inputs import audit
from auditlens.sources.schemas import FINDING_COLUMNS
from tests.conftest import audit_rows, ts

AS_OF = ts("2026-12-01T00:00:00")
FIXED = [c for c in FINDING_COLUMNS if c not in ("Reason", "RecommendedAction")]


def utc(time):
    return time and time.replace(tzinfo=timezone.utc)


def one_by_one(rows, as_of, days):
    """The runs of a period, each made alone over all rows."""
    def run(n):
        t = as_of - timedelta(days=n)
        own = (F.col("EventTime") > F.lit(t - timedelta(days=1))) & (F.col("EventTime") <= F.lit(t))
        return findings.all_findings(rows, t).where(own).select(F.lit(t).alias("RunTime"), *FIXED)
    return Counter(map(tuple, reduce(DataFrame.unionByName, map(run, range(days))).collect()))


@pytest.mark.parametrize("as_of", [AS_OF, ts("2026-11-29T10:07:31")])
def test_backfill_equals_single_runs(spark, data_root, as_of):
    rows = audit(spark, f"{data_root}/sf0.001").checkpoint()
    got = Counter(map(tuple, backfill.findings_of_runs(rows, as_of, 3).select("RunTime", *FIXED).collect()))
    assert got == one_by_one(rows, as_of, 3) and got


def test_backfill_at_the_edges_of_days(spark):
    touch = {"UserName": "dba_user", "ObjectName": "core.SensitiveCustomerData", "Statement": "SELECT 1"}
    times = ["2026-11-22T00:00:00", "2026-11-23T00:00:00", "2026-11-29T00:00:00", "2026-11-30T00:00:00", "2026-11-30T00:00:01"]
    batches = [{"UserName": "busy", "EventTime": AS_OF - timedelta(days=d, minutes=m)} for d in (0, 1) for m in (-1, 0, 3) for _ in range(60)]
    for kept in (times, times[:1] + times[3:], times[1:2] + times[3:4]):
        rows = audit_rows(spark, [{**touch, "EventTime": t} for t in kept] + batches).checkpoint()
        got = Counter(map(tuple, backfill.findings_of_runs(rows, AS_OF, 4).select("RunTime", *FIXED).collect()))
        assert got == one_by_one(rows, AS_OF, 4)


def test_a_repeated_run_replaces_its_own_rows(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    times = backfill.run_times(AS_OF, 2)
    found = lambda names: spark.createDataFrame(
        [(t, t, "u", "d", "o", "s", n, "c", 1, "r", "a") for t, n in names],
        "RunTime timestamp, EventTime timestamp, UserName string, DatabaseName string, ObjectName string, Statement string, "
        "DetectionName string, RiskCategory string, AnomalyScore int, Reason string, RecommendedAction string")
    held = lambda: sorted((utc(r.RunTime), r.DetectionName) for r in runs.read_runs(spark, path).collect())
    runs.write_runs(found([(times[0], "A"), (times[0], "A"), (times[1], "B")]), times, path)
    assert held() == [(times[1], "B"), (times[0], "A"), (times[0], "A")]
    runs.write_runs(found([(times[0], "C")]), times[:1], path)
    assert held() == [(times[1], "B"), (times[0], "C")]
    runs.write_runs(found([]), times[1:], path)  # finds nothing any more
    assert held() == [(times[0], "C")]


def test_grant_use_equals_a_pairwise_count(spark):
    rnd = random.Random(4)
    at = lambda: AS_OF - timedelta(minutes=rnd.randrange(0, 9000, 15))
    objects = ["core.Accounts", "core.Cards", "[hr].[Staff]", "Accounts", ""]
    uses = [{"UserName": rnd.choice([" Ann", "bob", "eve"]), "ObjectName": o, "SchemaName": rnd.choice(["core", "", "hr"]), "EventTime": at(),
             "Succeeded": rnd.choice([True, True, None, False])} for o in rnd.choices(objects, k=500)]
    changes = [{"UserName": "dba", "EventTime": at(), "Statement": f"{verb} {what} {way} {who}"}
               for who in ("ann", "bob", "nobody") for what in ("SELECT ON core.Accounts", "SELECT ON SCHEMA::core", "CONTROL", "DELETE ON hr.Staff")
               for verb, way in (("GRANT", "TO"), ("GRANT", "TO"), ("REVOKE", "FROM"))]
    rows = audit_rows(spark, uses + changes).checkpoint()
    ledger = permissions.permission_ledger(rows).checkpoint()
    plain = lambda s: s.replace("[", "").replace("]", "").strip().lower()
    want = {}
    for g in ledger.collect():
        found = [utc(r.EventTime) for r in rows.collect() if plain(r.UserName) == g.Grantee and r.Succeeded is not False
                 and r.EventTime >= g.GrantedAt and (g.EndedAt is None or r.EventTime < g.EndedAt)
                 and (not g.Securable or g.Securable in (plain(r.ObjectName), plain(r.SchemaName), f"{plain(r.SchemaName)}.{plain(r.ObjectName)}"))]
        want[tuple(g)] = (len(found), min(found, default=None), max(found, default=None))
    got = {tuple(r)[:-3]: (r.Uses, utc(r.FirstUse), utc(r.LastUse)) for r in grant_use.grant_use(ledger, rows).collect()}
    assert got == want and any(n for n, *_ in want.values()) and len(want) == 24
    assert grant_use.grant_use(ledger.limit(0), rows).count() == 0


def test_shapes_ignore_values():
    same = ["SELECT a FROM t WHERE x IN (1, 2,3) AND n = N'it''s'", "select a  from t\n where x in (7) and n = n'' -- note"]
    assert len({statement_shape(s) for s in same}) == 1
    assert statement_shape("SELECT 'a', 'b' , \"c\" FROM t1") == "select '?' from t1"
    assert executed_text("EXEC sys.[sp_executesql] @stmt = N'SELECT ''x''', N'@p int', @p = 3") == "SELECT 'x'"
    assert executed_text("EXEC sp_executesql @sql") == "EXEC sp_executesql @sql"
    assert statement_shape("") == statement_shape("/* nothing */ ") == ""


def test_new_shapes(spark):
    old, new = "2026-11-30T00:00:00", "2026-11-30T00:00:01"
    rows = [("ann", old, "SELECT 1"), ("Ann ", new, "select 22"), ("ann", new, "SELECT x FROM t WHERE y = 'a'"),
            ("ann", "2026-12-01T00:00:00", "SELECT x FROM t WHERE y = 'b'"), ("bob", old, "select x from t where y = ''"),
            ("eve", new, "SELECT 5"), ("", new, "SELECT 7, 8"), ("ann", new, " "), ("ann", "2026-12-01T00:00:01", "DROP TABLE t")]
    frame = audit_rows(spark, [{"UserName": u, "EventTime": t, "Statement": s} for u, t, s in rows])
    got = sorted((r.Account, r.Shape, r.Events, r.OtherAccounts) for r in query_shapes.new_query_shapes(frame, AS_OF).collect())
    assert got == [("ann", "select x from t where y = '?'", 2, 1), ("eve", "select ?", 1, 1)]


def test_gaps_open_after_more_than_an_hour(spark):
    at = ["2026-11-30T20:00:00", "2026-11-30T21:00:00", "2026-11-30T22:00:01", "2026-11-23T21:00:00", "2026-11-23T21:30:00"]
    rows = audit_rows(spark, [{"ServerName": " Srv", "EventTime": t} for t in at] + [{"ServerName": "", "EventTime": at[0]}])
    got = [(utc(r.GapStart), utc(r.GapEnd), r.IsOpen, r.WeekBefore) for r in gaps.audit_gaps(rows, AS_OF).orderBy("GapStart").collect()]
    assert got == [(ts(at[4]), ts(at[0]), False, 0), (ts(at[1]), ts(at[2]), False, 1), (ts(at[2]), AS_OF, True, 0)]
    with pytest.raises(ValueError):
        gaps.audit_gaps(rows, AS_OF, timedelta(milliseconds=5))


def test_a_login_ends_the_failures_before_it(spark):
    def row(minute, action, **other):
        return {"UserName": "Ann", "EventTime": ts("2026-11-30T08:00:00") + timedelta(minutes=minute), "Action": action, **other}
    failed = [row(m, "LOGIN FAILED") for m in (0, 50, 70, 200)] + [row(300, "LGIF", UserName="ann ")]
    rows = failed + failed[:1] + [row(300, "LOGIN SUCCEEDED", ClientIp="2"), row(300, "LGIS", ClientIp="10"), row(400, "LOGIN FAILED")]
    got = breaches.breached_logins(audit_rows(spark, rows)).collect()
    assert [(r.Account, r.ClientIp, r.Failures, utc(r.FirstFailure), utc(r.LastFailure)) for r in got] == [
        ("ann", "10", 5, ts("2026-11-30T08:00:00"), ts("2026-11-30T13:00:00"))]
    assert breaches.breached_logins(audit_rows(spark, rows), n=6).count() == 0
