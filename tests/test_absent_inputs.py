"""Absent source tables and optional columns read as empty or null, never as errors."""

import os
import shutil
import tempfile

from auditlens.plans import jobs
from auditlens.plans.inputs import audit


def test_absent_source_and_optional_columns(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(src, "history_audit.parquet"), folder)
    (spark.read.parquet(os.path.join(src, "sql_audit_log.parquet"))
     .drop("ServerName", "AffectedRows", "Succeeded")
     .write.parquet(os.path.join(folder, "sql_audit_log.parquet")))
    a = audit(spark, folder)
    native = spark.read.parquet(os.path.join(src, "sql_audit_log.parquet")).count()
    history = spark.read.parquet(os.path.join(src, "history_audit.parquet")).count()
    assert a.count() == native + history
    assert a.where("SourceType = 'SqlServerVM'").count() == 0
    assert a.where("AffectedRows IS NOT NULL OR Succeeded IS NOT NULL").count() == 0
    assert a.where("SourceType = 'AzureSQL' AND ServerName = ''").count() <= native
    assert jobs.bulk_read_burst_job(spark, folder).where("AffectedRows <> 0").count() == 0
    coverage = {r.source: (r.rows, r.days) for r in jobs.source_coverage_job(spark, folder).collect()}
    assert coverage["host_event_log"] == (0, 0) and coverage["sql_audit_log"][0] == native
    assert jobs.unified_audit_job(spark, folder).count() == native + history
