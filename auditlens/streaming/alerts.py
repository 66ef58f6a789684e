"""The seven alert rules evaluated continuously on the cloud audit log stream.

The stream uses the same rule expressions as the batch replay
(``auditlens.operators.alerts``).  Row rules feed hits straight into the
sliding 10-minute / 5-minute window count.  The two bucketed rules first
count rows in 5-minute tumbling windows and pass each bucket that reaches
its threshold on at the bucket's ``window_time`` (end minus one
microsecond), which Spark chains into the sliding count as a second
stateful step.  Append mode writes a window only once the event-time
watermark has passed its end, so every (rule, user, window) is written
exactly once; the checkpoint makes a restart resume without loss or repeats.

The watermark delay is the lateness the feed is allowed: rows later than
it are dropped by Spark, so it must cover the feed's worst delivery delay
relative to the newest time already seen.
``dropped_rows`` counts what a query has dropped, and ``late_alerts`` replays
the table to find the windows that such rows would have changed.  The audit feed delivers up to
6 hours late and some sources stamp rows up to 2 hours ahead (clock skew),
which moves the newest time forward, so the default is 9 hours.  State is
kept per (rule, user, window) for that long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlens.operators.alerts import SEVERITY, alert_replay, failed_logins_cond, row_rule_hits
from auditlens.policy import DEFAULT_POLICY, Policy

ALERT_KEY = ["Rule", "UserName", "WindowStart"]
ALERT_COLUMNS = ["Rule", "Severity", "UserName", "WindowStart", "WindowEnd", "ResultCount"]


def _sliding(hits: DataFrame, window: str, every: str) -> DataFrame:
    return (hits.groupBy("Rule", "Severity", "UserName", F.window("t", window, every).alias("w"))
            .agg(F.count(F.lit(1)).alias("ResultCount"))
            .select("Rule", F.col("Severity").cast("int").alias("Severity"), "UserName",
                    F.col("w.start").alias("WindowStart"), F.col("w.end").alias("WindowEnd"),
                    "ResultCount"))


def _bucket_hits(native: DataFrame, failed_threshold: int, volume_threshold: int) -> DataFrame:
    """Hits of the two bucketed rules from one 5-minute aggregation."""
    tags = F.array(
        F.when(failed_logins_cond(), F.lit("alert_failed_logins")),
        F.when(F.col("Action") == "BATCH COMPLETED", F.lit("alert_volume_spike")))
    limits = F.create_map(F.lit("alert_failed_logins"), F.lit(failed_threshold),
                          F.lit("alert_volume_spike"), F.lit(volume_threshold))
    sev = F.create_map(*[x for name, s in SEVERITY.items() for x in (F.lit(name), F.lit(s))])
    buckets = (native.select("UserName", "EventTime",
                             F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("Rule"))
               .groupBy("Rule", "UserName", F.window("EventTime", "5 minutes").alias("b"))
               .agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") >= F.element_at(limits, F.col("Rule"))))
    return buckets.select("Rule", F.element_at(sev, F.col("Rule")).cast("int").alias("Severity"),
                          "UserName", F.window_time("b").alias("t"))


def alert_stream_frame(native_stream: DataFrame, watermark: str = "9 hours",
                       window: str = "10 minutes", every: str = "5 minutes",
                       failed_threshold: int = 5, volume_threshold: int = 50,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Streaming alerts frame (append mode) over normalised native audit rows.

    Two stateful steps: the 5-minute bucket count of the bucketed rules, and
    one sliding-window count over the hits of all seven rules.
    """
    native = native_stream.withWatermark("EventTime", watermark)
    hits = row_rule_hits(native, policy).unionByName(
        _bucket_hits(native, failed_threshold, volume_threshold))
    return _sliding(hits, window, every)


def start_alert_stream(native_stream: DataFrame, alerts_path: str, checkpoint: str,
                       watermark: str = "9 hours", trigger: dict | None = None,
                       policy: Policy = DEFAULT_POLICY) -> StreamingQuery:
    """Append fired alerts to the Parquet table at ``alerts_path``."""
    frame = alert_stream_frame(native_stream, watermark, policy=policy)
    writer = (frame.writeStream.outputMode("append").format("parquet")
              .option("path", alerts_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def dropped_rows(query: StreamingQuery) -> int:
    """Rows later than the watermark that the query's recent micro-batches dropped.

    A row counts once for each window that it would have changed.
    """
    return sum(int(state["numRowsDroppedByWatermark"]) for batch in query.recentProgress for state in batch["stateOperators"])


def late_alerts(native: DataFrame, fired: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The windows of closed history that rows beyond the watermark changed, with their right counts.

    ``native`` holds all rows of a period that the stream has closed, and
    ``fired`` the alerts it wrote for it.  ``StreamedCount`` is what the stream
    counted, 0 where it fired no alert.
    """
    streamed = fired.select(*ALERT_KEY, F.col("ResultCount").alias("StreamedCount"))
    return (alert_replay(native, policy).join(streamed, ALERT_KEY, "left")
            .withColumn("StreamedCount", F.coalesce("StreamedCount", F.lit(0).cast("long")))
            .where(F.col("StreamedCount") != F.col("ResultCount")).select(*ALERT_COLUMNS, "StreamedCount"))


def settled_alerts(fired: DataFrame, late: DataFrame) -> DataFrame:
    """The alerts of a stream with the windows of ``late_alerts`` put right, each window once."""
    return fired.select(*ALERT_COLUMNS).join(late, ALERT_KEY, "left_anti").unionByName(late.select(*ALERT_COLUMNS))
