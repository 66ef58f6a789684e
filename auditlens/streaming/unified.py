"""Score cloud audit events as they arrive into the unified table.

The first-time flag compares against a baseline of sensitive (user, object)
pairs.  A stream cannot recompute that from its own future rows, so the
baseline is a static snapshot taken once at start from all sources and
written under the checkpoint folder; every micro-batch joins against the
same snapshot.  There is no aggregation, so no watermark is needed; the
file sink and checkpoint give exactly-once output across restarts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from auditlens.operators.enrich import baseline_snapshot, enrich
from auditlens.policy import DEFAULT_POLICY, Policy


def snapshot_baseline(audit: DataFrame, as_of: datetime, path: str,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write the baseline pairs once and return them as read back (a fixed snapshot)."""
    spark = audit.sparkSession
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        baseline_snapshot(audit, as_of, policy).write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)


def start_unified_stream(native_stream: DataFrame, baseline: DataFrame, as_of: datetime,
                         unified_path: str, checkpoint: str, trigger: dict | None = None,
                         policy: Policy = DEFAULT_POLICY) -> StreamingQuery:
    """Append unified rows for each arriving native row to the Parquet table."""
    frame = enrich(native_stream, as_of, policy, baseline=baseline)
    writer = (frame.writeStream.outputMode("append").format("parquet")
              .option("path", unified_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
