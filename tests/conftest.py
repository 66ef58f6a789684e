import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from auditlens.sources.schemas import AUDIT


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]").appName("auditlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def audit_rows(spark, rows):
    """Audit frame from dicts; unspecified strings are '' (made-up rows for tests)."""
    out = []
    for r in rows:
        full = {"SourceType": "AzureSQL", "EventTime": ts("2026-11-30T12:00:00"), "ServerName": "srv0",
                "DatabaseName": "bank0", "UserName": "", "ClientIp": "10.42.1.20",
                "ApplicationName": "SqlClient", "Action": "BATCH COMPLETED", "ObjectName": "",
                "SchemaName": "", "Statement": "", "RawRecord": "", "Succeeded": True,
                "AffectedRows": 1}
        full.update(r)
        if isinstance(full["EventTime"], str):
            full["EventTime"] = ts(full["EventTime"])
        if not full["SchemaName"] and "." in full["ObjectName"]:
            full["SchemaName"] = full["ObjectName"].split(".")[0]
        full["RawRecord"] = full["RawRecord"] or full["Statement"]
        out.append(tuple(full[f.name] for f in AUDIT.fields))
    return spark.createDataFrame(out, AUDIT)
