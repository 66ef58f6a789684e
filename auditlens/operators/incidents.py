"""Incidents: the findings of one account, joined while they follow closely.

Analysts open cases, not single findings.  An incident is a stretch of
findings of one account in which no two neighbours lie more than ``gap``
apart.

An account that causes a third of all findings must not bring them all into
one task.  Findings of one account in the same epoch-aligned stretch of
length ``gap`` are always less than ``gap`` apart, so they are summarised per
stretch first.  What is left per account depends on the period covered, not on
the number of findings.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.timecols import MICROS_PER_SECOND, bucket_start


def account_name(col: Column | str = "UserName") -> Column:
    """The account behind a spelling: lower-cased, without surrounding white space."""
    return F.lower(F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", ""))


def detection_names(sets: Column) -> Column:
    """A compact JSON array of the distinct names in a column of sets, ascending."""
    return F.to_json(F.array_sort(F.array_distinct(F.flatten(sets))))


def incidents(found: DataFrame, gap: timedelta = timedelta(hours=1)) -> DataFrame:
    """One row per incident: UserName, StartTime, EndTime, Findings, MaxScore, Detections.

    Findings exactly ``gap`` apart still belong together.  Those without an
    account are left out; those without a time form an incident of their own.
    """
    seconds = int(gap.total_seconds())
    if seconds < 1 or gap != timedelta(seconds=seconds):
        raise ValueError("gap must be a whole number of seconds")
    stretches = (found.withColumn("UserName", account_name()).where(F.col("UserName") != "")
                 .groupBy("UserName", bucket_start("EventTime", seconds).alias("_stretch"))
                 .agg(F.min("EventTime").alias("_first"), F.max("EventTime").alias("_last"),
                      F.count(F.lit(1)).alias("_n"), F.max("AnomalyScore").alias("_score"),
                      F.collect_set("DetectionName").alias("_names")))
    in_time = Window.partitionBy("UserName").orderBy("_first")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_time))
    opens = F.coalesce(pause > seconds * MICROS_PER_SECOND, F.lit(True))
    numbered = stretches.withColumn("_opens", opens.cast("long")).withColumn("_incident", F.sum("_opens").over(in_time))
    return (numbered.groupBy("UserName", "_incident")
            .agg(F.min("_first").alias("StartTime"), F.max("_last").alias("EndTime"), F.sum("_n").alias("Findings"),
                 F.max("_score").alias("MaxScore"), detection_names(F.collect_list("_names")).alias("Detections"))
            .drop("_incident"))
