"""A findings table kept run by run, in which a repeated run replaces its own rows.

The table is only ever appended to.  Each write has an id of its own, and a
small list beside the rows, written last, says which runs it holds.  Readers
take the newest write of each run.  So a write that failed half-way is never
seen, and a run that finds nothing any more replaces what it found before.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from auditlens.sources.schemas import FINDING, FINDING_COLUMNS

_LIST = StructType([StructField("RunTime", TimestampType()), StructField("written", LongType()), StructField("write_id", StringType())])
_ROWS = StructType([*FINDING.fields, StructField("run", LongType()), StructField("write_id", StringType())])


def write_runs(found: DataFrame, runs: Sequence[datetime], path: str) -> None:
    """Adds the findings of the given runs (``RunTime`` and the finding columns) to the table at ``path``."""
    write_id = uuid.uuid4().hex
    (found.select(*FINDING_COLUMNS, F.unix_micros("RunTime").alias("run"), F.lit(write_id).alias("write_id"))
     .hint("rebalance", "run").write.mode("append").partitionBy("run", "write_id").parquet(f"{path}/rows"))
    listed = found.sparkSession.createDataFrame([(t, time.time_ns(), write_id) for t in runs], _LIST)
    listed.coalesce(1).write.mode("append").parquet(f"{path}/writes")


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """RunTime and the finding columns: the newest write of every run."""
    newest = (spark.read.schema(_LIST).parquet(f"{path}/writes").groupBy(F.unix_micros("RunTime").alias("run"))
              .agg(F.max_by("write_id", F.struct("written", "write_id")).alias("write_id")))
    return (spark.read.schema(_ROWS).parquet(f"{path}/rows").join(newest, ["run", "write_id"], "left_semi")
            .select(F.timestamp_micros("run").alias("RunTime"), *FINDING_COLUMNS))
