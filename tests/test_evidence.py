"""Evidence packs are valid JSON, in rank order, and within their budget (made-up rows)."""

import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from auditlens.functions.ranking import global_rank, top_one
from auditlens.operators import evidence
from auditlens.operators.findings import all_findings
from tests.conftest import audit_rows


def _rows(spark, n, width):
    return spark.createDataFrame([(i, "x" * width) for i in range(n)], "k int, s string")


def test_pack_keeps_longest_prefix(spark):
    df = _rows(spark, 30, 90)
    one = len(json.dumps({"k": 0, "s": "x" * 90}, separators=(",", ":")))
    budget = 1 + 10 * (one + 1)
    p = evidence.pack_evidence(df, [F.col("k").asc()], ["k", "s"], budget).first()
    items = json.loads(p.evidence)
    assert [i["k"] for i in items] == list(range(10))
    assert (p.rows_packed, p.rows_dropped) == (10, 20) and len(p.evidence) <= budget


def test_pack_of_nothing(spark):
    p = evidence.pack_evidence(_rows(spark, 0, 1), [F.col("k").asc()], ["k", "s"]).first()
    assert (p.evidence, p.rows_packed, p.rows_dropped) == ("[]", 0, 0)


def test_sections_drop_from_the_end_first(spark):
    a, b = _rows(spark, 3, 10), _rows(spark, 50, 500)
    p = evidence.pack_sections([("a", a, [F.col("k")], ["k", "s"]),
                                ("b", b, [F.col("k")], ["k", "s"])], 6000).first()
    doc = json.loads(p.evidence)
    assert len(doc["a"]) == 3 and 0 < len(doc["b"]) < 50 and len(p.evidence) <= 6000
    assert p.rows_packed + p.rows_dropped == 53


def test_prompt_contains_evidence(spark):
    packs = evidence.pack_evidence(_rows(spark, 2, 5), [F.col("k")], ["k", "s"])
    r = evidence.build_prompts(packs, "anomaly").first()
    assert r.kind == "anomaly" and r.evidence in r.user_prompt


def test_global_rank_matches_sorted_order(spark):
    df = spark.createDataFrame([("u" if i % 3 else "o", i % 17, f"e{i:03d}") for i in range(200)],
                               "t string, score int, e string")
    ranked = global_rank(df, "t", [F.col("score").desc(), F.col("e").asc()], partitions=7).collect()
    for t in ("u", "o"):
        mine = sorted((r for r in ranked if r.t == t), key=lambda r: r["rank"])
        want = sorted((r for r in ranked if r.t == t), key=lambda r: (-r.score, r.e))
        assert [r.e for r in mine] == [r.e for r in want]
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))


def test_top_one_picks_highest_then_latest(spark):
    df = spark.createDataFrame([("k", 5, 1, "b"), ("k", 9, 1, "z"), ("k", 9, 2, "y")],
                               "key string, score int, t int, x string")
    best = top_one(df, ["key"], [-F.col("score"), -F.col("t"), F.col("x")], ["score", "t", "x"]).first()
    assert (best.score, best.t, best.x) == (9, 2, "y")


def test_notes_and_summary_from_findings(spark):
    scd = "auditdemo.SensitiveCustomerData"
    a = audit_rows(spark, [dict(UserName="normal_user", ObjectName=scd, Statement=f"SELECT * FROM {scd}"),
                           dict(UserName="breakglass_admin", ObjectName="admin.AccessRequests",
                                Statement="SELECT 1")])
    f = all_findings(a)
    notes = evidence.investigation_notes(f).collect()
    assert {(n.Detection, n.UserName) for n in notes} == {
        (r.DetectionName, r.UserName) for r in f.select("DetectionName", "UserName").distinct().collect()}
    summary = {(r.entity_type, r.entity): r for r in evidence.risk_summary(f).collect()}
    assert summary[("user", "breakglass_admin")]["rank"] == 1
    assert json.loads(summary[("object", scd)].detections) == sorted(
        {r.DetectionName for r in f.where(F.col("ObjectName") == scd).collect()})


def test_global_rank_of_many_entities_equals_row_number(spark):
    df = spark.range(400_000).select((F.col("id") % 2).alias("t"), F.xxhash64("id").alias("score"),
                                     F.col("id").alias("e"), F.repeat(F.lit("x"), 50).alias("payload"))
    ranked = global_rank(df, "t", [F.col("score").desc(), F.col("e").asc()], partitions=9)
    order = Window.partitionBy("t").orderBy(F.desc("score"), "e")
    expected = df.select("e", F.row_number().over(order).alias("want"))
    both = ranked.join(expected, "e").agg(F.count("*"), F.count_if(F.col("rank") != F.col("want"))).first()
    assert tuple(both) == (400_000, 0)
