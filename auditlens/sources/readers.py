"""Reading source tables with fixed schemas; absent tables read as empty."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from auditlens.sources import schemas

TABLE_SCHEMAS = {
    "sql_audit_log": schemas.NATIVE,
    "host_event_log": schemas.EVENT_LOG,
    "history_audit": schemas.HISTORY,
    "history_uploads": schemas.UPLOADS,
    "behavior_analytics": schemas.BEHAVIOR,
    "security_alerts": schemas.SECURITY_ALERTS,
    "access_profiles": schemas.ACCESS_PROFILES,
    "sensitive_catalog": schemas.SENSITIVE_CATALOG,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema.

    Columns missing from the files read as null; a missing path reads as an
    empty frame of the same schema, so an absent source never fails a job.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's fixed schema."""
    return read_parquet(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", TABLE_SCHEMAS[name])
