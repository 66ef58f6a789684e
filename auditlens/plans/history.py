"""The lasting history table: every event once, however often it was loaded or posted.

The table is partitioned by event date and only ever appended to.  A merge
compares its rows with the dates they fall on and appends those that the table
lacks, or knows only with a later ingest time.  Readers keep the earliest
ingest time of an event.  So a merge that is repeated, or runs again after a
failure, appends nothing twice, and the order of merges doesn't matter.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from auditlens.functions.timecols import utc_date
from auditlens.sources.schemas import HISTORY
from auditlens.sources.uploads import HISTORY_OUTPUT_COLUMNS

_SCHEMA = StructType([*HISTORY.fields, StructField("event_date", DateType())])
# Two rows that agree in these are the same event.
EVENT_COLUMNS = [c for c in HISTORY_OUTPUT_COLUMNS if c != "TimeGenerated"]


def _table(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_SCHEMA).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _SCHEMA)


def merge_history(rows: DataFrame, path: str) -> None:
    """Adds history rows to the lasting table at ``path``, which is created when it is absent.

    Repeats are found among the rows, in the table, or both.  Text is compared
    byte for byte, and null equals null.
    """
    rows = rows.withColumn("event_date", utc_date("EventTime_t")).select(*HISTORY_OUTPUT_COLUMNS)
    dates = [r.event_date for r in rows.select("event_date").distinct().collect()]  # one row per day
    on_dates = F.coalesce(F.col("event_date").isin([d for d in dates if d]), F.lit(None in dates))
    touched = _table(rows.sparkSession, path).where(on_dates)
    both = rows.withColumn("new", F.lit(True)).unionByName(touched.withColumn("new", F.lit(False)))
    missing = (both.groupBy(*EVENT_COLUMNS)
               .agg(F.min("TimeGenerated").alias("TimeGenerated"), F.bool_or(~F.col("new")).alias("known"),
                    F.min(F.when(~F.col("new"), F.col("TimeGenerated"))).alias("stored"))
               .where("not known or TimeGenerated < stored or (stored is null and TimeGenerated is not null)")
               .drop("known", "stored"))
    missing.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The lasting table at ``path``: each event once, with its earliest ingest time."""
    return (_table(spark, path).groupBy(*EVENT_COLUMNS).agg(F.min("TimeGenerated").alias("TimeGenerated"))
            .select(*HISTORY_OUTPUT_COLUMNS))
