"""Incidents, permission ledger, lasting history and profile findings.

Hand-made rows (all made up) and plain recomputations over the shared tables.
"""

import json
import os
import random
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from auditlens.operators import incidents, permissions, profiles
from auditlens.plans import history, jobs
from auditlens.sources.schemas import ACCESS_PROFILES, FINDING, HISTORY, SENSITIVE_CATALOG
from tests.conftest import audit_rows, ts

START = ts("2026-11-28T22:00:00")


def findings_frame(spark, rows):
    """Finding rows from (seconds after START, account, detection, score)."""
    return spark.createDataFrame(
        [(None if s is None else START + timedelta(seconds=s), u, "db", "", "", d, "c", n, "r", "a") for s, u, d, n in rows], FINDING)


def plain_incidents(rows, gap):
    """The same incidents by walking over each account's findings in time order."""
    by_account = defaultdict(list)
    for time, user, detection, score in rows:
        if user.strip():
            by_account[user.strip().lower()].append((time, detection, score))
    out = []
    for account, found in by_account.items():
        found.sort(key=lambda f: f[0])
        case = [found[0]]
        for f in found[1:] + [None]:
            if f and f[0] - case[-1][0] <= gap:
                case.append(f)
                continue
            names = json.dumps(sorted({d for _, d, _ in case}), separators=(",", ":"))
            out.append((account, case[0][0], case[-1][0], len(case), max(s for *_, s in case), names))
            case = [f]
    return sorted(out)


def collected(df):
    return sorted((r.UserName, r.StartTime.replace(tzinfo=timezone.utc), r.EndTime.replace(tzinfo=timezone.utc),
                   r.Findings, r.MaxScore, r.Detections) for r in df.collect())


def test_incidents_open_after_more_than_the_gap(spark):
    rows = [(0, "Ann", "B", 50), (3600, " ann ", "A", 70), (7200, "ANN", "A", 60),  # exactly one hour apart, over midnight
            (10801, "ann", "C", 10), (0, "bob", "A", 5), (0, "bob", "A", 5), (5, "", "A", 5), (5, "  ", "A", 5)]
    got = collected(incidents.incidents(findings_frame(spark, rows)))
    at = lambda s: START + timedelta(seconds=s)
    assert got == [("ann", at(0), at(7200), 3, 70, '["A","B"]'), ("ann", at(10801), at(10801), 1, 10, '["C"]'),
                   ("bob", at(0), at(0), 2, 5, '["A"]')]
    assert incidents.incidents(findings_frame(spark, [])).count() == 0


def test_incidents_equal_a_walk_in_time_order(spark):
    rnd = random.Random(8)
    rows = [(rnd.randrange(400_000), rnd.choice(["hot", "hot", "hot", "Cold", "x"]), rnd.choice("ABCD"), rnd.randrange(99))
            for _ in range(1500)]
    for seconds in (60, 600, 3600):
        got = collected(incidents.incidents(findings_frame(spark, rows).repartition(7), timedelta(seconds=seconds)))
        assert got == plain_incidents([(START + timedelta(seconds=s), u, d, n) for s, u, d, n in rows], timedelta(seconds=seconds))


def test_all_findings_lie_in_incidents(spark, data_root):
    found = jobs.findings_table(spark, os.path.join(data_root, "sf0.001")).checkpoint()
    rows = [(r.EventTime.replace(tzinfo=timezone.utc), r.UserName, r.DetectionName, r.AnomalyScore) for r in found.collect()]
    assert collected(incidents.incidents(found)) == plain_incidents(rows, timedelta(hours=1))


# ------------------------------------------------------------------- permissions

def plain_ledger(changes):
    """Every distinct grant with its earliest later end, by comparing all changes of a subject."""
    grants, ends = set(), defaultdict(set)
    for *subject, is_end, at, by in changes:
        if is_end:
            ends[tuple(subject)].add((at, by))
        else:
            grants.add((*subject, at, by))
    later = lambda g: min((e for e in ends[g[:5]] if e[0] > g[5]), default=(None, None))
    return sorted(((*g, *later(g)) for g in grants), key=repr)


def test_ledger_ends_grants_by_the_next_change(spark):
    def row(day, user, statement, **more):
        return {"EventTime": f"2026-11-{day}", "UserName": user, "Statement": statement, **more}

    audit = audit_rows(spark, [
        row("01T10:00:00", "Dba ", "GRANT SELECT ON [core].[T] TO bob"),
        row("01T10:00:00", "Dba ", "grant select on core.t to BOB"),                    # redelivered
        row("01T10:00:00", "dba", "REVOKE SELECT ON core.T FROM bob"),                  # same time: no end
        row("05T10:00:00", "zoe", "deny select on core.T to bob"),
        row("05T10:00:00", "amy", "REVOKE SELECT ON core.T FROM bob", Succeeded=None),
        row("05T11:00:00", "dba", "GRANT SELECT ON core.T TO bob"),
        row("03T10:00:00", "eve", "REVOKE SELECT ON core.T FROM bob", Succeeded=False),
        row("03T10:00:00", "eve", "REVOKE SELECT ON core.T FROM bob", DatabaseName="other"),
        row("02T10:00:00", "dba", "EXEC sp_addrolemember 'db_owner', 'al'")])
    got = [tuple(r)[2:] for r in permissions.permission_ledger(audit).orderBy("GrantedAt").collect()]
    day = lambda text: datetime.fromisoformat(f"2026-11-{text}")
    assert got == [("select", "core.t", "bob", day("01T10:00:00"), "dba", day("05T10:00:00"), "amy"),
                   ("member", "db_owner", "al", day("02T10:00:00"), "dba", None, None),
                   ("select", "core.t", "bob", day("05T11:00:00"), "dba", None, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_equals_comparing_all_changes(spark, data_root, folder):
    changes = permissions.changes(jobs.audit(spark, os.path.join(data_root, folder)))
    got = jobs.permission_ledger_job(spark, os.path.join(data_root, folder)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == plain_ledger(map(tuple, changes.collect())) and got


# ----------------------------------------------------------------------- history

def history_frame(spark, rows):
    """History rows from (ingest hour, event time or None, statement, score)."""
    out = []
    for hour, time, statement, score in rows:
        full = dict.fromkeys(HISTORY.names) | {"TimeGenerated": ts(f"2026-12-01T{hour:02d}:00:00"), "Statement_s": statement,
                                               "EventTime_t": time and ts(time), "AnomalyScore_d": score}
        out.append(tuple(full[n] for n in HISTORY.names))
    return spark.createDataFrame(out, HISTORY)


def test_merges_keep_each_event_once_in_any_order(spark):
    parts = [[(5, "2026-11-20T23:59:59", "a", 1.0), (3, "2026-11-20T23:59:59", "a", 1.0), (4, None, None, None)],
             [(1, "2026-11-20T23:59:59", "a", 1.0), (9, "2026-11-20T23:59:59", "A", 1.0), (2, None, None, None)],
             [(7, "2026-11-21T00:00:00", "a ", None), (8, "2026-11-20T23:59:59", "a", None)]]
    want = {("a", 1.0, 1), ("A", 1.0, 9), ("a ", None, 7), ("a", None, 8), (None, None, 2)}
    for order in ((0, 1, 2), (2, 1, 0), (1, 0, 2, 1, 0)):
        table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/history"
        for part in order:
            history.merge_history(history_frame(spark, parts[part]), table)
        got = history.read_history(spark, table).collect()
        assert len(got) == 5 and {(r.Statement_s, r.AnomalyScore_d, r.TimeGenerated.hour) for r in got} == want
        before = spark.read.parquet(table).count()
        history.merge_history(history_frame(spark, sum(parts, [])), table)
        assert spark.read.parquet(table).count() == before
        assert {str(r.event_date) for r in got} == {"2026-11-20", "2026-11-21", "None"}


# ---------------------------------------------------------------------- profiles

def test_profile_rules(spark):
    kept = spark.createDataFrame([
        (1, "Ann ", "r", 8, 12, " core , hr.", False), (2, "ann", "s", 13, 17, None, False), (3, "root", "r", 0, 24, "x, All", True),
        (4, "new", "r", 0, 24, " , ", False)], ACCESS_PROFILES)
    catalog = spark.createDataFrame([(1, "Wires ", "pay", "High"), (2, "", "pay", "Low"), (3, "Card Data", "x", "Low"),
                                     (4, "wires", "pay", "Low")], SENSITIVE_CATALOG)
    row = lambda user, hour, obj, statement="": {"UserName": user, "EventTime": f"2026-11-20T{hour:02d}:30:00",
                                                 "ObjectName": obj, "Statement": statement}
    audit = audit_rows(spark, [
        row("ANN", 12, "pay.T"), row(" ann", 13, "pay.Wires_old"), row("ann", 13, "pay.WiresOld"), row("ann", 9, "core.wires"),
        row("ann", 9, "pay.wires", "select * from HR.x"), row("ann", 9, "pay.card-data"), row("ann", 9, "pay.card"),
        row("ann", 17, "pay.wires"), row("ann", 17, "pay.wires"), row("root", 3, "pay.wires"), row("new", 3, "pay.wires"),
        row("nobody", 3, "pay.wires")])
    got = Counter((r.UserName, r.ObjectName, r.AnomalyScore) for r in profiles.profile_findings(audit, kept, catalog).collect())
    assert got == {("ANN", "pay.T", 55): 1, (" ann", "pay.Wires_old", 70): 1, ("ann", "pay.card-data", 70): 1,
                   ("ann", "pay.wires", 55): 2, ("ann", "pay.wires", 70): 2}
