"""Findings for a past period, each day judged against the baseline of its own time.

A run looks at one day: the 24 hours up to its run time.  All runs of a period
are worked out together, so the events are read once per kind of detection
and not once per day.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.timecols import MICROS_PER_SECOND, as_utc, bucket_start, floor_to, ts_lit
from auditlens.operators import findings
from auditlens.operators.joins import broadcast_if_small
from auditlens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from auditlens.sources.schemas import FINDING_COLUMNS

LOOKBACK = timedelta(days=7)
_DAY = 86_400 * MICROS_PER_SECOND
_STEP_SECONDS = 900


def run_times(as_of: datetime, days: int) -> list[datetime]:
    """The run times of a period, latest first."""
    return [as_utc(as_of) - timedelta(days=n) for n in range(days)]


def _age(time: Column, as_of: datetime) -> Column:
    """Microseconds from the time to ``as_of``."""
    return F.unix_micros(ts_lit(as_of)) - F.unix_micros(time)


def _run(time: Column, as_of: datetime) -> Column:
    """Number of the run whose day holds the time: 0 for the latest, negative after ``as_of``."""
    age = _age(time, as_of)
    return ((age - F.pmod(age, F.lit(_DAY))) / F.lit(_DAY)).cast("int")


def _moved(time: Column, days: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + days.cast("long") * F.lit(_DAY))


def _first_touches(audit: DataFrame, rule: findings.FirstTouchRule, as_of: datetime, days: int, policy: Policy) -> DataFrame:
    """Accesses whose (user, object) the baseline of their own run lacks."""
    time, week = F.col("EventTime"), LOOKBACK.days
    numbered = audit.withColumn("_run", _run(time, as_of))
    judged = numbered.where(rule.judged & F.col("_run").between(0, days - 1))
    # An event belongs to the baselines of the six days after its own, and at
    # the very end of its day also to that of the seventh.
    at_end = (F.pmod(_age(time, as_of), F.lit(_DAY)) == 0).cast("int")
    later_runs = F.sequence(F.col("_run") - (week - 1) - F.col("_end"), F.col("_run") - 1)
    known = (numbered.where(rule.known & F.col("_run").between(1, days - 1 + week))
             .select("UserName", "ObjectName", "_run", at_end.alias("_end")).distinct()
             .select("UserName", "ObjectName", F.explode(later_runs).alias("_run"))
             .distinct())
    known = broadcast_if_small(known, policy.broadcast_max_rows)
    return findings.first_touch_findings(judged.join(known, ["UserName", "ObjectName", "_run"], "left_anti"), rule)


def _volume(audit: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Volume anomalies of every run: all days are laid over the last one, as series of their own."""
    bucket, end = bucket_start("EventTime", _STEP_SECONDS), floor_to(as_of, _STEP_SECONDS)
    # A bucket between two days ends one series and begins the next.
    first = _run(bucket, end) - (F.pmod(_age(bucket, end), F.lit(_DAY)) == 0).cast("int")
    laid = (audit.withColumn("_run", F.explode(F.sequence(first, _run(bucket, end)))).where(F.col("_run").between(0, days - 1))
            .withColumn("EventTime", _moved(F.col("EventTime"), F.col("_run"))))
    hits = findings.volume_hits(laid, as_of, _STEP_SECONDS, by=["UserName", "_run"])
    own_day = (F.col("EventTime") > ts_lit(as_of - timedelta(days=1))) & (F.col("EventTime") <= ts_lit(as_of))
    return findings.volume_findings(hits.where(own_day).withColumn("EventTime", _moved(F.col("EventTime"), -F.col("_run"))))


def findings_of_runs(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """RunTime and the finding columns: what each run finds in its own day.

    ``audit`` must reach back ``days`` and ``LOOKBACK`` before ``as_of``.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    begin = ts_lit(as_of - timedelta(days=days))
    in_period = (F.col("EventTime") > begin) & (F.col("EventTime") <= ts_lit(as_of))
    # The last bucket of the period may end after it.
    buckets = audit.where((F.col("EventTime") > begin) & (F.col("EventTime") < ts_lit(as_of + timedelta(seconds=_STEP_SECONDS))))
    found = findings.apply_rules(audit.where(in_period), findings.row_rules(policy)).unionByName(_volume(audit, as_of, days))
    for detect in (findings.failed_login_burst, findings.object_enumeration, findings.vip_access_spike):
        found = found.unionByName(detect(buckets, policy=policy).where(in_period))
    for rule in findings.first_touch_rules(policy).values():
        found = found.unionByName(_first_touches(audit, rule, as_of, days, policy))
    run_time = _moved(ts_lit(as_of), -_run(F.col("EventTime"), as_of))
    return found.select(run_time.alias("RunTime"), *FINDING_COLUMNS)
