"""Dashboard datasets over stored history (with its ingested labels) and live rows.

``stored_rows`` and ``live_rows`` give the two inputs one shape: EventTime,
U (user), O (object), D (detection name) and P (privileged).  Stored rows
keep their values as stored (null stays null); live rows come straight from
the cloud audit log and carry no detection name.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.terms import has_any
from auditlens.functions.timecols import bucket_start, ts_lit
from auditlens.operators.series import decompose_anomalies, make_series_range
from auditlens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy

HIGH_RISK_NAMES = ("DBA after-hours sensitive access", "Break-glass account used",
                   "Suspicious DELETE on financial object", "Permission escalation")
TILE_NAMES = (*HIGH_RISK_NAMES, "Query volume anomaly", "Out-of-role data access")


def default_since(as_of: datetime = DEFAULT_AS_OF) -> datetime:
    """The dashboards' default start: 30 days before ``as_of``."""
    return as_of - timedelta(days=30)


def stored_rows(history: DataFrame, since: datetime | None) -> DataFrame:
    """history_audit rows with an event time at or after ``since``."""
    rows = history.where(F.col("EventTime_t").isNotNull())
    if since is not None:
        rows = rows.where(F.col("EventTime_t") >= ts_lit(since))
    return rows


def _stored_shape(history: DataFrame, since: datetime | None) -> DataFrame:
    return stored_rows(history, since).select(
        F.col("EventTime_t").alias("EventTime"), F.col("UserName_s").alias("U"),
        F.col("ObjectName_s").alias("O"), F.col("DetectionName_s").alias("D"),
        F.coalesce(F.col("IsPrivilegedUser_b"), F.lit(False)).alias("P"))


def _live_shape(native_raw: DataFrame, since: datetime | None, policy: Policy) -> DataFrame:
    rows = native_raw if since is None else native_raw.where(F.col("TimeGenerated") >= ts_lit(since))
    return rows.select(
        F.col("TimeGenerated").alias("EventTime"), F.col("ServerPrincipalName").alias("U"),
        F.col("ObjectName").alias("O"), F.lit("").alias("D"),
        F.coalesce(F.lower(F.col("ServerPrincipalName")).isin(list(policy.priv3)),
                   F.lit(False)).alias("P"))


def combined_rows(history: DataFrame, native_raw: DataFrame | None, since: datetime | None,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stored and live rows in the common (EventTime, U, O, D, P) shape."""
    out = _stored_shape(history, since)
    if native_raw is not None:
        out = out.unionByName(_live_shape(native_raw, since, policy))
    return out


def labelled(d: Column) -> Column:
    """A detection name that is neither null, empty nor 'None'."""
    return d.isNotNull() & (d != "") & (d != "None")


def filter_options(history: DataFrame) -> DataFrame:
    """Distinct non-empty users, labelled detections and databases as (field, value)."""
    pairs = history.select(F.explode(F.array(
        F.struct(F.lit("UserName").alias("field"), F.col("UserName_s").alias("value")),
        F.struct(F.lit("DetectionName").alias("field"),
                 F.when(F.col("DetectionName_s") != "None", F.col("DetectionName_s")).alias("value")),
        F.struct(F.lit("DatabaseName").alias("field"), F.col("DatabaseName_s").alias("value")),
    )).alias("p")).select("p.field", "p.value")
    return (pairs.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
            .orderBy("field", "value"))


def executive_kpis(history: DataFrame, native_raw: DataFrame | None,
                   since: datetime | None = None, as_of: datetime = DEFAULT_AS_OF,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Six headline counts in one aggregate, unpivoted to (metric, value)."""
    since = default_since(as_of) if since is None else since
    rows = combined_rows(history, native_raw, since, policy)
    lab = labelled(F.col("D"))
    agg = rows.agg(
        F.count(F.lit(1)).alias("1 Audit events"),
        F.count_if(lab).alias("2 Behaviour anomalies"),
        F.count_if(F.col("D").isin(list(HIGH_RISK_NAMES))).alias("3 High-risk anomalies"),
        F.count_if(F.col("P") & lab).alias("4 Privileged-user anomalies"),
        F.count_if(has_any("O", policy.scd)).alias("5 Sensitive-data accesses"),
        F.count_if(F.lower(F.col("U")) == policy.break_glass).alias("6 Break-glass uses"))
    return agg.unpivot([], agg.columns, "metric", "value").select(
        "metric", F.col("value").cast("long").alias("value"))


def daily_volume(history: DataFrame, since: datetime | None = None, by_source: bool = True,
                 as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stored events per UTC day, per source by default."""
    since = default_since(as_of) if since is None else since
    rows = stored_rows(history, since)
    source = F.col("SourceType_s") if by_source else F.lit(None).cast("string")
    return (rows.groupBy(bucket_start("EventTime_t", 86400).alias("Day"), source.alias("SourceType"))
            .agg(F.count(F.lit(1)).alias("Events")))


def daily_volume_baseline(history: DataFrame, since: datetime | None = None,
                          as_of: datetime = DEFAULT_AS_OF, threshold: float = 1.5) -> DataFrame:
    """One global daily series of stored batches, scored against its baseline."""
    from auditlens.functions.timecols import floor_to
    since = default_since(as_of) if since is None else since
    end_of_day = floor_to(as_of, 86400) + timedelta(days=1)
    rows = history.where(F.col("EventTime_t").isNotNull() & (F.col("Action_s") == "BATCH COMPLETED"))
    series = make_series_range(rows, "EventTime_t", since, end_of_day, 86400, [],
                               include_end=False, anchor_start=True)
    scored = decompose_anomalies(series, [], threshold=threshold, seasonality=-1, trend="avg")
    return scored.select(F.col("bucket").alias("Day"), F.col("count").alias("Queries"),
                         "baseline", "score", "flag")


def _class(policy: Policy) -> Column:
    return F.when(F.lower(F.col("U")).isin(list(policy.priv3)), "Privileged").otherwise("Standard")


def user_activity(history: DataFrame, native_raw: DataFrame | None, since: datetime | None = None,
                  n: int = 20, as_of: datetime = DEFAULT_AS_OF,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The busiest named users across stored and live rows with distinct objects and class."""
    since = default_since(as_of) if since is None else since
    rows = combined_rows(history, native_raw, since, policy)
    rows = rows.where(F.col("U").isNotNull() & (F.col("U") != ""))
    return (rows.groupBy("U").agg(F.count(F.lit(1)).alias("Events"),
                                  F.count_distinct("O").alias("DistinctObjects"))
            .withColumn("Class", _class(policy))
            .orderBy(F.col("Events").desc(), F.col("U").asc()).limit(n))


def privilege_split(history: DataFrame, native_raw: DataFrame | None,
                    since: datetime | None = None, as_of: datetime = DEFAULT_AS_OF,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Events of named users split between privileged and standard accounts."""
    since = default_since(as_of) if since is None else since
    rows = combined_rows(history, native_raw, since, policy)
    rows = rows.where(F.col("U").isNotNull() & (F.col("U") != ""))
    return rows.groupBy(_class(policy).alias("Class")).agg(F.count(F.lit(1)).alias("Events"))


def sensitive_feed(history: DataFrame, since: datetime | None = None, n: int = 100,
                   as_of: datetime = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The newest stored events touching sensitive customer data or its protected fields."""
    since = default_since(as_of) if since is None else since
    rows = stored_rows(history, since).where(
        has_any("ObjectName_s", policy.scd)
        | has_any("Statement_s", [policy.scd, *policy.fields, policy.vip_flag]))
    out = rows.select(F.col("EventTime_t").alias("EventTime"), F.col("UserName_s").alias("User"),
                      F.col("DatabaseName_s").alias("DatabaseName"),
                      F.col("ObjectName_s").alias("ObjectName"), F.col("Statement_s").alias("Statement"))
    return out.orderBy(F.col("EventTime").desc(), "User", "DatabaseName", "ObjectName",
                       "Statement").limit(n)


def top_scored(history: DataFrame, since: datetime | None = None, n: int = 25,
               labelled_only: bool = True, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The highest-scored (by default labelled) stored events with their explanations."""
    since = default_since(as_of) if since is None else since
    rows = stored_rows(history, since)
    if labelled_only:
        rows = rows.where(labelled(F.col("DetectionName_s")))
    out = rows.select(F.col("EventTime_t").alias("EventTime"), F.col("UserName_s").alias("UserName"),
                      F.col("ObjectName_s").alias("ObjectName"),
                      F.col("DetectionName_s").alias("DetectionName"),
                      F.col("RiskCategory_s").alias("RiskCategory"),
                      F.col("AnomalyScore_d").try_cast("int").alias("AnomalyScore"),
                      F.col("BehaviorExplanation_s").alias("AISignals"))
    return out.orderBy(F.col("AnomalyScore").desc_nulls_last(), "EventTime", "UserName",
                       "ObjectName", "DetectionName", "RiskCategory", "AISignals").limit(n)


def detection_tiles(history: DataFrame, native_raw: DataFrame | None,
                    since: datetime | None = None, as_of: datetime = DEFAULT_AS_OF,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Counts for the six headline detections; names with no rows count 0."""
    since = default_since(as_of) if since is None else since
    rows = combined_rows(history, native_raw, since, policy).where(F.col("D").isin(list(TILE_NAMES)))
    counts = rows.groupBy(F.col("D").alias("Detection")).agg(F.count(F.lit(1)).alias("C"))
    names = history.sparkSession.createDataFrame([(t,) for t in TILE_NAMES], "Detection string")
    return (names.join(counts, "Detection", "left")
            .select("Detection", F.coalesce(F.col("C"), F.lit(0)).cast("long").alias("C")))


INVESTIGATE_COLUMNS = ["EventTime", "SourceType", "UserName", "DatabaseName", "ObjectName",
                       "Action", "DetectionName", "RiskCategory", "AnomalyScore",
                       "BehaviorExplanation", "Statement"]


def investigate(history: DataFrame, since: datetime | None = None,
                users: Sequence[str] | None = None, sources: Sequence[str] | None = None,
                risks: Sequence[str] | None = None, databases: Sequence[str] | None = None,
                detections: Sequence[str] | None = None, only_anomalies: bool = False,
                n: int = 500, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Multi-select filter over stored events; unset filters keep every row."""
    since = default_since(as_of) if since is None else since
    rows = stored_rows(history, since).select(
        F.col("EventTime_t").alias("EventTime"),
        *[F.col(f"{c}_s").alias(c) for c in ["SourceType", "UserName", "DatabaseName",
                                             "ObjectName", "Action", "DetectionName",
                                             "RiskCategory"]],
        F.col("AnomalyScore_d").try_cast("int").alias("AnomalyScore"),
        F.col("BehaviorExplanation_s").alias("BehaviorExplanation"),
        F.col("Statement_s").alias("Statement"))
    for col, values in (("UserName", users), ("SourceType", sources), ("RiskCategory", risks),
                        ("DatabaseName", databases), ("DetectionName", detections)):
        if values is not None:
            rows = rows.where(F.col(col).isin(list(values)))
    if only_anomalies:
        rows = rows.where(labelled(F.col("DetectionName")))
    rest = [c for c in INVESTIGATE_COLUMNS if c not in ("AnomalyScore", "EventTime")]
    return rows.orderBy(F.col("AnomalyScore").desc_nulls_last(), F.col("EventTime").desc(),
                        *[F.col(c).asc() for c in rest]).limit(n)


def identity_priority(ueba: DataFrame, as_of: datetime = DEFAULT_AS_OF, n: int = 50) -> DataFrame:
    """Identities ranked by their highest investigation priority over seven days."""
    rows = ueba.where(F.col("TimeGenerated") > ts_lit(as_of - timedelta(days=7)))
    return (rows.groupBy(F.col("UserPrincipalName").alias("User"))
            .agg(F.max("InvestigationPriority").cast("int").alias("InvestigationPriority"),
                 F.count(F.lit(1)).alias("Activities"))
            .orderBy(F.col("InvestigationPriority").desc_nulls_last(), F.col("User").asc())
            .limit(n))


def source_coverage(spark, frames: dict[str, tuple[DataFrame | None, Column]]) -> DataFrame:
    """Rows and distinct UTC event days per source table; absent tables report 0."""
    from auditlens.functions.timecols import utc_date
    parts = []
    for name, (df, time_col) in frames.items():
        if df is None:
            continue
        parts.append(df.select(F.lit(name).alias("source"), utc_date(time_col).alias("_d")))
    names = spark.createDataFrame([(k,) for k in frames], "source string")
    if not parts:
        return names.select("source", F.lit(0).cast("long").alias("rows"),
                            F.lit(0).cast("long").alias("days"))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    stats = allrows.groupBy("source").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_distinct("_d").alias("days"))
    return (names.join(stats, "source", "left")
            .select("source", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("days", F.lit(0)).cast("long").alias("days")))
