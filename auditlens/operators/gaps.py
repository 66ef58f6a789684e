"""Silent servers: stretches without audit events.

An audit that was switched off hides everything else, so silence is itself a
finding.  How many events the server sent in the same hours a week earlier
tells an outage from a quiet night.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.timecols import MICROS_PER_SECOND, ts_lit
from auditlens.operators.incidents import account_name
from auditlens.operators.joins import broadcast_if_small
from auditlens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy

_DAY = 86_400 * MICROS_PER_SECOND
LIVE_SOURCES = ("AzureSQL", "SqlServerVM")


def audit_gaps(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, min_gap: timedelta = timedelta(hours=1),
               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Server, GapStart, GapEnd, IsOpen, WeekBefore: one row per silence longer than ``min_gap``.

    A gap that lasts until ``as_of`` is open.  Only live sources count; rows
    without a server or a time are left out.

    Events in one stretch of length ``min_gap`` leave no gap between them, so
    only the first and last of each stretch are put in order.  What is sorted
    per server then depends on the period, not on the number of events.
    """
    width = int(min_gap / timedelta(microseconds=1))
    if width < MICROS_PER_SECOND:
        raise ValueError("min_gap must be at least one second")
    now = F.unix_micros(ts_lit(as_of))
    events = (audit.where(F.col("SourceType").isin(*LIVE_SOURCES) & (F.col("EventTime") <= ts_lit(as_of)))
              .select(account_name("ServerName").alias("Server"), F.unix_micros("EventTime").alias("at")).where(F.col("Server") != ""))
    stretches = (events.groupBy("Server", (F.col("at") - F.pmod("at", F.lit(width))).alias("stretch"))
                 .agg(F.min("at").alias("first"), F.max("at").alias("start")))
    following = F.lead("first").over(Window.partitionBy("Server").orderBy("stretch"))
    gaps = (stretches.select("Server", "start", F.coalesce(following, now).alias("end"), following.isNull().alias("IsOpen"))
            .where(F.col("end") - F.col("start") > width).checkpoint())

    # A gap meets the events of the days that it covers, a week earlier.
    week = 7 * _DAY
    day = lambda at: F.floor(at / F.lit(_DAY))
    spans = gaps.select("Server", "start", (F.col("start") - week).alias("low"), (F.col("end") - week).alias("high")).withColumn(
        "day", F.explode(F.sequence(day(F.col("low")), day(F.col("high")))))
    before = (events.withColumn("day", day(F.col("at"))).join(broadcast_if_small(spans, policy.broadcast_max_rows), ["Server", "day"])
              .where((F.col("at") > F.col("low")) & (F.col("at") < F.col("high")))
              .groupBy("Server", "start").agg(F.count(F.lit(1)).alias("n")))
    return gaps.join(before, ["Server", "start"], "left").select(
        "Server", F.timestamp_micros("start").alias("GapStart"), F.timestamp_micros("end").alias("GapEnd"), "IsOpen",
        F.coalesce("n", F.lit(0)).cast("long").alias("WeekBefore"))
