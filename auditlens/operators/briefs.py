"""Incident briefs: what an analyst, or a language model, needs to explain a case.

A brief holds the account's own events around an incident, most telling first,
without data values and within a size that a prompt can carry.  No model is
called here.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.timecols import MICROS_PER_SECOND
from auditlens.functions.tsql import masked
from auditlens.operators.evidence import EVIDENCE_COLUMNS, MAX_CHARS, PROMPTS, pack_evidence_by
from auditlens.operators.incidents import account_name
from auditlens.operators.joins import broadcast_if_small
from auditlens.policy import DEFAULT_POLICY

STATEMENT_CHARS = 300


def incident_briefs(cases: DataFrame, unified: DataFrame, after: timedelta = timedelta(minutes=15),
                    max_chars: int = MAX_CHARS) -> DataFrame:
    """One row per incident: its keys, Evidence, RowsPacked, RowsDropped and Prompt.

    ``after`` covers findings that bear the start of their time bucket.
    Events that look alike once their values are masked stand once.
    """
    day, key = 86_400 * MICROS_PER_SECOND, ["UserName", "StartTime"]
    until = F.unix_micros("EndTime") + int(after / timedelta(microseconds=1))
    # Incidents meet events on the days that they cover.
    spans = (cases.select(F.col("UserName").alias("account"), F.unix_micros("StartTime").alias("low"), until.alias("high"), "StartTime")
             .withColumn("day", F.explode(F.sequence(F.floor(F.col("low") / day), F.floor(F.col("high") / day)))))
    # Incidents are few beside the events, whose statements then stay where they are read.
    spans = broadcast_if_small(spans, DEFAULT_POLICY.broadcast_max_rows)
    at = F.unix_micros("EventTime")
    near = (unified.withColumn("account", account_name()).withColumn("day", F.floor(at / day)).join(spans, ["account", "day"])
            .where((at >= F.col("low")) & (at < F.col("high"))))
    entries = (near.withColumn("Statement", F.substring(masked("Statement"), 1, STATEMENT_CHARS))
               .select(F.struct("account", "StartTime").alias("case"), *EVIDENCE_COLUMNS).distinct().checkpoint())
    order = [F.desc("AnomalyScore"), F.desc("EventTime"), *[F.asc(c) for c in EVIDENCE_COLUMNS if c not in ("AnomalyScore", "EventTime")]]
    packs = pack_evidence_by(entries, ["case"], order, EVIDENCE_COLUMNS, max_chars).select(
        F.col("case.account").alias("UserName"), F.col("case.StartTime").alias("StartTime"), "evidence", "rows_packed", "rows_dropped")
    system, lead = PROMPTS["case"]
    none = F.lit(0).cast("long")
    return (cases.select(*key, "EndTime").join(packs, key, "left")
            .select(*key, "EndTime", F.coalesce("evidence", F.lit("[]")).alias("Evidence"), F.coalesce("rows_packed", none).alias("RowsPacked"),
                    F.coalesce("rows_dropped", none).alias("RowsDropped"))
            .withColumn("Prompt", F.concat(F.lit(f"{system}\n\n{lead}"), F.col("Evidence"))))
