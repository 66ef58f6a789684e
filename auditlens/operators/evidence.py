"""Evidence for investigators: retrieval, size-bounded JSON packs and prompt rows.

The packs are what an explanation model would be shown; no model is called
here.  Each pack is valid JSON: whole lowest-ranked rows are left out until
the text fits the character budget, and the number left out is reported.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.lists import first_distinct_json
from auditlens.functions.ranking import global_rank, top_one
from auditlens.functions.terms import either_has, has_any, kw
from auditlens.functions.timecols import night, ts_lit
from auditlens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy

MAX_CHARS = 24_000
# Rows become JSON objects with every column (nulls included) and ISO 8601 UTC times.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
                "ignoreNullFields": "false"}
EVIDENCE_COLUMNS = ["EventTime", "UserName", "DatabaseName", "ObjectName", "ClientIp",
                    "Statement", "RiskCategory", "DetectionName", "AnomalyScore"]


def _u() -> Column:
    return F.lower(F.col("UserName"))


def _recent(audit: DataFrame, as_of: datetime, days: int = 1) -> DataFrame:
    return audit.where(F.col("EventTime") > ts_lit(as_of - timedelta(days=days)))


def _ranked_order(score_first: bool, columns: Sequence[str]) -> list[Column]:
    head = [F.col("AnomalyScore").desc(), F.col("EventTime").desc()] if score_first else \
        [F.col("EventTime").desc()]
    skip = {"AnomalyScore", "EventTime"} if score_first else {"EventTime"}
    return head + [F.col(c).asc() for c in columns if c not in skip]


def top_anomalies(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, n: int = 25,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The last day's riskiest events, scored with the evidence variant of the policy."""
    rows = _recent(audit, as_of)
    priv = _u().isin(list(policy.priv3))
    sens = either_has("ObjectName", "Statement", policy.sens7)
    after = F.coalesce(night("EventTime", policy.night_end, policy.night_start), F.lit(False))
    risky = kw("Statement", policy.kw_evid)
    bg = _u() == policy.break_glass
    grants = kw("Statement", ["GRANT", "ALTER ROLE", "ADD MEMBER"])
    name = (F.when(bg, "Break-glass account used")
            .when(priv & sens & after, "DBA after-hours sensitive access")
            .when((_u() == policy.normal_user) & sens, "Normal user accessing sensitive table")
            .when(has_any("Statement", ["DELETE"]) & has_any("ObjectName", policy.money),
                  "Suspicious DELETE on financial object")
            .when(risky & grants, "Permission escalation")
            .when(risky, "High-risk statement")
            .when(sens, "Sensitive object access")
            .otherwise("None"))
    category = (F.when(kw("Statement", ["GRANT", "REVOKE", "ALTER ROLE", "ADD MEMBER"]),
                       "PermissionChange")
                .when(bg, "BreakGlass").when(sens, "SensitiveDataAccess")
                .when(kw("Statement", policy.kw_dml), "DataModification").otherwise("Normal"))
    def w(c, v):
        return F.when(c, F.lit(v)).otherwise(F.lit(0))
    score = (w(priv, policy.w_privileged) + w(sens, policy.w_sensitive)
             + w(after, policy.w_after_hours) + w(risky, policy.w_high_risk)
             + w(bg, policy.w_break_glass)).cast("int")
    out = (rows.select("EventTime", "UserName", "DatabaseName", "ObjectName", "ClientIp",
                       F.substring("Statement", 1, 400).alias("Statement"),
                       category.alias("RiskCategory"), name.alias("DetectionName"),
                       score.alias("AnomalyScore"))
           .where(F.col("DetectionName") != "None"))
    return out.orderBy(*_ranked_order(True, EVIDENCE_COLUMNS)).limit(n)


def latest_evidence(stored: DataFrame, native: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                    n: int = 20, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stored labelled rows of two days plus live risky rows of one day, top ``n``."""
    hist = (stored.where((F.col("EventTime") > ts_lit(as_of - timedelta(days=2)))
                         & (F.col("EventTime") <= ts_lit(as_of))
                         & ~F.col("DetectionName").eqNullSafe("None"))
            .select("EventTime", "UserName", "DatabaseName", "ObjectName", "ClientIp",
                    "Statement", "RiskCategory", "DetectionName", "AnomalyScore"))
    bg = _u() == policy.break_glass
    scd = has_any("ObjectName", policy.scd)
    live = (_recent(native, as_of)
            .where(bg | scd | kw("Statement", policy.kw_triage))
            .select("EventTime", "UserName", "DatabaseName", "ObjectName", "ClientIp", "Statement",
                    F.when(bg, "BreakGlass").when(scd, "SensitiveDataAccess")
                    .otherwise("HighRiskStatement").alias("RiskCategory"),
                    F.when(bg, "Break-glass account used").when(scd, "Sensitive object access")
                    .otherwise("High-risk statement").alias("DetectionName"),
                    F.lit(80).alias("AnomalyScore")))
    rows = hist.unionByName(live).withColumn("Statement", F.substring("Statement", 1, 300))
    return rows.orderBy(*_ranked_order(True, EVIDENCE_COLUMNS)).limit(n)


def privileged_summary(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each privileged account's activity in the last day: count, objects, first and last."""
    rows = _recent(audit, as_of).where(_u().isin(list(policy.priv3)))
    stats = rows.groupBy("UserName").agg(F.count(F.lit(1)).alias("Events"),
                                         F.min("EventTime").alias("FirstSeen"),
                                         F.max("EventTime").alias("LastSeen"))
    objs = first_distinct_json(rows, ["UserName"], "ObjectName", 15, "Objects")
    return (stats.join(objs, "UserName", "inner")
            .select("UserName", "Events", "Objects", "FirstSeen", "LastSeen")
            .orderBy(F.col("Events").desc(), "UserName"))


SENSITIVE_EVIDENCE_COLUMNS = ["EventTime", "UserName", "DatabaseName", "ObjectName", "ClientIp",
                              "Statement"]


def sensitive_evidence(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, n: int = 50,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The newest accesses of the last day to sensitive customer data or its fields."""
    rows = _recent(audit, as_of).where(has_any("ObjectName", policy.scd)
                                       | has_any("Statement", [*policy.fields, policy.vip_flag]))
    out = rows.select(*SENSITIVE_EVIDENCE_COLUMNS[:-1],
                      F.substring("Statement", 1, 400).alias("Statement"))
    return out.orderBy(*_ranked_order(False, SENSITIVE_EVIDENCE_COLUMNS)).limit(n)


def user_evidence(audit: DataFrame, user: str = "dba_user", as_of: datetime = DEFAULT_AS_OF,
                  n: int = 20) -> DataFrame:
    """One account's newest events of the last day (exact name match)."""
    rows = _recent(audit, as_of).where(F.col("UserName") == user)
    out = rows.select(*SENSITIVE_EVIDENCE_COLUMNS[:-1],
                      F.substring("Statement", 1, 400).alias("Statement"))
    return out.orderBy(*_ranked_order(False, SENSITIVE_EVIDENCE_COLUMNS)).limit(n)


def row_json(columns: Sequence[str]) -> Column:
    """One row as a compact JSON object, columns in order, times in ISO 8601 UTC."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def pack_evidence(rows: DataFrame, order: Sequence[Column], columns: Sequence[str],
                  max_chars: int = MAX_CHARS) -> DataFrame:
    """One JSON array of ``rows`` in ``order``: the longest prefix within ``max_chars``.

    Meant for ranked evidence sets (top n), which are small by construction.
    Returns one row: evidence, rows_packed, rows_dropped.
    """
    w = Window.orderBy(*order)
    run = Window.orderBy("_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (rows.withColumn("_json", row_json(columns))
              .withColumn("_rank", F.row_number().over(w))
              .withColumn("_total", F.lit(1) + F.sum(F.length("_json") + 1).over(run)))
    keep = F.col("_total") <= max_chars
    agg = ranked.agg(
        F.sort_array(F.collect_list(F.when(keep, F.struct("_rank", "_json")))).alias("_kept"),
        F.count_if(keep).alias("rows_packed"), F.count_if(~keep).alias("rows_dropped"))
    return agg.select(
        F.concat(F.lit("["), F.array_join(F.transform("_kept", lambda s: s["_json"]), ","),
                 F.lit("]")).alias("evidence"),
        F.col("rows_packed").cast("int"), F.col("rows_dropped").cast("int"))


def pack_evidence_by(rows: DataFrame, by: Sequence[str], order: Sequence[Column], columns: Sequence[str],
                     max_chars: int = MAX_CHARS) -> DataFrame:
    """``pack_evidence`` for every group of ``by``: its keys, evidence, rows_packed, rows_dropped.

    No row is shorter than its field names, which bounds how many of a group
    can fit.  Only those are ranked in one place, however large the group is.
    """
    fitting = max_chars // (sum(len(c) + 4 for c in columns) + 2) + 1
    first = Window.partitionBy(*by).orderBy(*order)
    run = Window.partitionBy(*by).orderBy("_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (rows.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= fitting)
              .withColumn("_json", row_json(columns)).withColumn("_total", F.lit(1) + F.sum(F.length("_json") + 1).over(run)))
    kept = F.sort_array(F.collect_list(F.when(F.col("_total") <= max_chars, F.struct("_rank", "_json"))))
    packs = ranked.groupBy(*by).agg(kept.alias("_kept"))
    totals = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    return packs.join(totals, list(by)).select(
        *by, F.concat(F.lit("["), F.array_join(F.transform("_kept", lambda s: s["_json"]), ","), F.lit("]")).alias("evidence"),
        F.size("_kept").cast("long").alias("rows_packed"), (F.col("_rows") - F.size("_kept")).alias("rows_dropped"))


def pack_sections(sections: Sequence[tuple[str, DataFrame, Sequence[Column], Sequence[str]]],
                  max_chars: int = MAX_CHARS) -> DataFrame:
    """A JSON object of named arrays, dropping rows from the end of the last section first."""
    parts = []
    for i, (name, df, order, columns) in enumerate(sections):
        w = Window.orderBy(*order)
        parts.append(df.select(F.lit(i).alias("_sec"), row_json(columns).alias("_json"),
                               F.row_number().over(w).alias("_rank")))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    empty = "{" + ",".join(f'"{name}":[]' for name, *_ in sections) + "}"
    run = Window.orderBy("_sec", "_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cost = F.length("_json") + F.when(F.col("_rank") > 1, 1).otherwise(0)
    ranked = allrows.withColumn("_total", F.lit(len(empty)) + F.sum(cost).over(run))
    keep = F.col("_total") <= max_chars
    aggs = [F.sort_array(F.collect_list(F.when(keep & (F.col("_sec") == i),
                                               F.struct("_rank", "_json")))).alias(f"_s{i}")
            for i in range(len(sections))]
    agg = ranked.agg(*aggs, F.count_if(keep).alias("rows_packed"),
                     F.count_if(~keep).alias("rows_dropped"))
    pieces = []
    for i, (name, *_rest) in enumerate(sections):
        pieces += [F.lit(("{" if i == 0 else ",") + f'"{name}":['),
                   F.array_join(F.transform(f"_s{i}", lambda s: s["_json"]), ","), F.lit("]")]
    pieces.append(F.lit("}"))
    return agg.select(F.concat(*pieces).alias("evidence"), F.col("rows_packed").cast("int"),
                      F.col("rows_dropped").cast("int"))


# Prompt templates per kind: (system prompt, user prompt lead-in).
PROMPTS = {
    "anomaly": (
        "You are a database security analyst. Explain the anomalies in the evidence using only "
        "the rows given. Cite user, time, object and statement for every claim; do not invent "
        "events.",
        "Explain why these audit events were flagged and what an investigator should check "
        "next. Evidence (JSON):\n"),
    "daily": (
        "You are a database security analyst writing a daily risk summary for a bank's SQL "
        "estate. Use only the evidence provided and say when evidence is missing.",
        "Summarise the last day's SQL risk: top anomalies, privileged activity and sensitive "
        "data access. Evidence (JSON):\n"),
    "executive": (
        "You are briefing executives on database access risk. Be concise, non-technical and "
        "ground every statement in the evidence rows.",
        "Write a short narrative of the riskiest users and objects and the detections behind "
        "them. Evidence (JSON):\n"),
    "case": (
        "You are preparing an investigation case summary from database audit evidence. Use only "
        "the rows given.",
        "Summarise the case: who did what, when, against which objects, and recommended next "
        "steps. Evidence (JSON):\n"),
}


def build_prompts(packs: DataFrame, kind: str) -> DataFrame:
    """Prompt rows for a pack: kind, evidence, counts, system and user prompts."""
    system, lead = PROMPTS[kind]
    return packs.select(F.lit(kind).alias("kind"), "evidence", "rows_packed", "rows_dropped",
                        F.lit(system).alias("system_prompt"),
                        F.concat(F.lit(lead), F.col("evidence")).alias("user_prompt"))


RISK_SUMMARY_COLUMNS = ["entity_type", "entity", "findings", "max_score", "detections", "rank"]


def risk_summary(findings: DataFrame) -> DataFrame:
    """Riskiest users and objects: finding count, top score, detections and rank per type."""
    ent = findings.select(
        F.explode(F.array(F.struct(F.lit("user").alias("entity_type"), F.col("UserName").alias("entity")),
                          F.struct(F.lit("object").alias("entity_type"),
                                   F.col("ObjectName").alias("entity")))).alias("e"),
        "AnomalyScore", "DetectionName").select("e.entity_type", "e.entity", "AnomalyScore",
                                                "DetectionName")
    ent = ent.where(F.col("entity").isNotNull() & (F.col("entity") != ""))
    # The set of detection names per entity is bounded by the detection catalogue.
    stats = ent.groupBy("entity_type", "entity").agg(
        F.count(F.lit(1)).alias("findings"), F.max("AnomalyScore").cast("int").alias("max_score"),
        F.to_json(F.array_sort(F.collect_set("DetectionName"))).alias("detections"))
    ranked = global_rank(stats, "entity_type",
                         [F.col("max_score").desc(), F.col("findings").desc(), F.col("entity").asc()])
    return ranked.select(*RISK_SUMMARY_COLUMNS)


def investigation_notes(findings: DataFrame) -> DataFrame:
    """One note per (detection, user) from its highest-scored, latest finding."""
    payload = ["EventTime", "AnomalyScore", "DatabaseName", "ObjectName", "Statement",
               "RiskCategory", "Reason", "RecommendedAction"]
    best = top_one(findings, ["DetectionName", "UserName"],
                   [-F.col("AnomalyScore"), -F.unix_micros("EventTime"), F.col("DatabaseName"),
                    F.col("ObjectName"), F.col("Statement"), F.col("RiskCategory"),
                    F.col("Reason"), F.col("RecommendedAction")], payload)
    evidence = F.concat(F.lit("UserName="), F.coalesce(F.col("UserName"), F.lit("")),
                        F.lit("; ObjectName="), F.coalesce(F.col("ObjectName"), F.lit("")),
                        F.lit("; DatabaseName="), F.coalesce(F.col("DatabaseName"), F.lit("")),
                        F.lit("; RiskCategory="), F.coalesce(F.col("RiskCategory"), F.lit("")),
                        F.lit("; AnomalyScore="), F.coalesce(F.col("AnomalyScore").cast("string"),
                                                             F.lit("")))
    return best.select("EventTime", F.col("DetectionName").alias("Detection"), "UserName",
                       F.col("Reason").alias("Finding"), evidence.alias("Evidence"),
                       F.col("RecommendedAction").alias("Recommendation"))
