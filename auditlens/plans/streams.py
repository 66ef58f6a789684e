"""Streaming jobs over a folder of source tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from auditlens.plans.inputs import audit
from auditlens.policy import DEFAULT_AS_OF
from auditlens.session import run_dir
from auditlens.sources.normalize import normalize_native
from auditlens.sources.schemas import NATIVE, UNIFIED, UNIFIED_COLUMNS
from auditlens.streaming.alerts import start_alert_stream
from auditlens.streaming.unified import snapshot_baseline, start_unified_stream


def native_stream(spark: SparkSession, source: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The cloud audit log files of ``source`` read as a stream, normalised.

    ``source`` is a folder, or a pattern of files and folders.  With ``None``
    files per trigger, a micro-batch takes all files that have arrived.
    """
    reader = spark.readStream.schema(NATIVE)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return normalize_native(reader.parquet(source))


def unified_audit_stream_job(spark: SparkSession, d: str) -> DataFrame:
    """Stream the cloud audit log through the unified scoring; return the table written."""
    root = run_dir(spark, "unified_stream")
    baseline = snapshot_baseline(audit(spark, d, DEFAULT_AS_OF - timedelta(days=7)), DEFAULT_AS_OF, f"{root}/baseline")
    # A stream takes no single file by its name, but a pattern finds the table as a file and as a folder.
    stream = native_stream(spark, f"{d.rstrip('/')}/sql_audit_log.parque[t]", files_per_trigger=None)
    query = start_unified_stream(stream, baseline, DEFAULT_AS_OF, f"{root}/unified",
                                 f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(UNIFIED).parquet(f"{root}/unified").select(*UNIFIED_COLUMNS)


def stream_alerts_job(spark: SparkSession, source_folder: str, root: str,
                      watermark: str = "9 hours", trigger: dict | None = None,
                      files_per_trigger: int | None = 1):
    """Evaluate the alert rules on the native log files arriving in ``source_folder``.

    Fired alerts are appended to ``<root>/alerts`` with the checkpoint in
    ``<root>/checkpoint``; run it again with the same ``root`` to resume.
    Returns the started query (``availableNow`` by default; pass
    ``{"processingTime": "5 minutes"}`` to run continuously on the alert cadence).
    """
    return start_alert_stream(native_stream(spark, source_folder, files_per_trigger), f"{root}/alerts",
                              f"{root}/checkpoint", watermark=watermark, trigger=trigger)
