"""Detection coverage: which sources still feed which detections.

A detection that no longer finds anything in one source often means that the
source changed its format or went silent, so pairs without findings are
listed with 0.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.terms import has_any
from auditlens.functions.timecols import bucket_start, ts_lit
from auditlens.operators.findings import FAILED_LOGIN_ACTIONS, event_findings, grouped_findings, row_rules
from auditlens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy

BASELINE_DETECTIONS = ("Sensitive object access anomaly", "Privileged unusual object access")


def _groups(policy: Policy) -> dict[str, tuple[Column, int, list[str]]]:
    """Per grouped detection: the events it counts, its bucket in seconds and its other keys."""
    return {
        "Failed login burst": (F.col("Action").isin(list(FAILED_LOGIN_ACTIONS)), 300, ["UserName", "DatabaseName"]),
        "Query volume anomaly": (F.col("Action") == "BATCH COMPLETED", 900, ["UserName"]),
        "High velocity object enumeration": (F.col("ObjectName") != "", 300, ["UserName"]),
        "VIP record access spike": (has_any("ObjectName", policy.scd) & has_any("Statement", [*policy.fields, policy.vip_flag]),
                                    600, ["UserName", "DatabaseName", "ObjectName"])}


def detection_coverage(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, since: datetime | None = None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """DetectionName, SourceType, Findings with a time in ``[since, as_of]``; by default 30 days.

    A finding made from a group of events counts once for each source that
    holds one of them.  Every detection is paired with every source that the
    audit table has at any time.
    """
    in_period = F.col("EventTime").between(ts_lit(since or as_of - timedelta(days=30)), ts_lit(as_of))
    events = event_findings(audit.withColumn("_source", F.col("SourceType")), as_of, policy).where(in_period)
    counted = events.groupBy("DetectionName", F.col("_source").alias("SourceType")).agg(F.count(F.lit(1)).alias("n"))

    grouped = grouped_findings(audit, as_of, policy).where(in_period).select("DetectionName", "EventTime", "UserName", "DatabaseName", "ObjectName").checkpoint()
    groups = _groups(policy)
    for name, (counts, seconds, keys) in groups.items():
        fed = (audit.where(counts).select(bucket_start("EventTime", seconds).alias("EventTime"), *keys, "SourceType").distinct())
        found = grouped.where(F.col("DetectionName") == name).groupBy("DetectionName", "EventTime", *keys).agg(F.count(F.lit(1)).alias("n"))
        counted = counted.unionByName(found.join(fed, ["EventTime", *keys]).groupBy("DetectionName", "SourceType").agg(F.sum("n").alias("n")))

    names = sorted({r.name for r in row_rules(policy)} | set(BASELINE_DETECTIONS) | set(groups))
    pairs = audit.select("SourceType").distinct().select(
        F.explode(F.array(*map(F.lit, names))).alias("DetectionName"), "SourceType", F.lit(0).cast("long").alias("n"))
    return pairs.unionByName(counted).groupBy("DetectionName", "SourceType").agg(F.sum("n").alias("Findings"))
