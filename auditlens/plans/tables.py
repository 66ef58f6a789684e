"""Writing result tables under the shared folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.timecols import utc_date


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str],
                      time_col: str = "EventTime", mode: str = "append") -> DataFrame:
    """Write ``df`` partitioned by the UTC date of ``time_col``; return the table as read back.

    Reading the written table back makes the returned frame the persisted
    result and cuts the lineage of the job that produced it.  The rows are
    rebalanced on the date first, so each date is written by few tasks
    (no swarm of small files) while adaptive execution still splits a date
    that holds a large share of the rows.
    """
    (df.withColumn("event_date", utc_date(F.col(time_col)))
       .hint("rebalance", "event_date")
       .write.mode(mode).partitionBy("event_date").parquet(path))
    return df.sparkSession.read.parquet(path).select(*columns)


def write_table(df: DataFrame, path: str, columns: Sequence[str]) -> DataFrame:
    """Write ``df`` as a plain Parquet table (no shuffle) and return it as read back.

    Used for intermediate tables that later steps scan many times: each task
    writes its own file, and the columnar files keep column pruning for the
    readers.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).select(*columns)
