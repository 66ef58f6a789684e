"""Bounded, deterministic list aggregates.

``make_set(x, n)`` and ``make_list(x, n)`` in the dashboards return "any" n
values.  Here they are the first n distinct values in ascending order, or the
first n rows in a stated order, so results are reproducible.  The work is
bounded per key: the values are de-duplicated in a shuffle on (key, value),
then a ranked window with ``rank <= n`` lets Spark keep only the top n rows
per key inside each map task (window group limit) before the final shuffle.
A key that holds a third of all rows therefore never brings more than
n values per partition into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_distinct_json(df: DataFrame, keys: Sequence[str], value: str, n: int,
                        out: str) -> DataFrame:
    """Per key: a compact JSON array of the first ``n`` distinct values, ascending."""
    keys = list(keys)
    distinct = df.select(*keys, value).where(F.col(value).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(value).asc())
    top = distinct.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return (top.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct("_rn", value))).alias("_v"))
            .select(*keys, F.to_json(F.transform("_v", lambda s: s[value])).alias(out)))


def first_rows_json(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[Column],
                    n: int, out: str) -> DataFrame:
    """Per key: a compact JSON array of ``value`` from the first ``n`` rows by ``order``."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    top = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return (top.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct("_rn", value))).alias("_v"))
            .select(*keys, F.to_json(F.transform("_v", lambda s: s[value])).alias(out)))


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition equating keys with null equal to null."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def distinct_values(df: DataFrame, keys: Sequence[str], value: str, n: int, count_out: str,
                    list_out: str, at_least: int = 1, at_most: int | None = None) -> DataFrame:
    """Per key: the exact number of distinct non-null values and the first ``n`` as JSON.

    Only keys with ``at_least`` to ``at_most`` values are returned, and only
    theirs are listed.  Count and list come from one de-duplicated (key, value)
    set.  The two uses prune it differently, so Spark would compute it twice;
    it is checkpointed once (far smaller than the rows it comes from) when the
    session names a checkpoint folder, and both the count and the list read that.
    """
    keys = list(keys)
    distinct = df.select(*keys, value).where(F.col(value).isNotNull()).distinct()
    if _checkpoint_dir_set(df):
        distinct = distinct.checkpoint(eager=True)
    counts = (distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_out))
              .where(F.col(count_out) >= at_least))
    if at_most is not None:
        counts = counts.where(F.col(count_out) <= at_most)
    w = Window.partitionBy(*keys).orderBy(F.col(value).asc())
    top = (distinct.join(counts, keys, "inner")
           .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n))
    return (top.groupBy(*keys, count_out)
            .agg(F.sort_array(F.collect_list(F.struct("_rn", value))).alias("_v"))
            .select(*keys, count_out, F.to_json(F.transform("_v", lambda s: s[value])).alias(list_out)))


def _checkpoint_dir_set(df: DataFrame) -> bool:
    spark = df.sparkSession
    return bool(spark.conf.get("spark.checkpoint.dir", None)
                or spark.sparkContext.getCheckpointDir())
