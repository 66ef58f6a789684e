"""Ranks and top-1 selection that stay distributed.

``global_rank`` numbers rows 1, 2, ... within a (small) set of groups in a
total order without sending a group to one task: the rows are range
partitioned on (group, order) and stored once, each partition numbers its own
rows, and the per-partition row counts (one small row per partition and group) give each
partition its offset.

``top_one`` picks one row per key by an ordering using ``min`` of a struct,
which Spark aggregates partially on the map side, so a hot key costs one
row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, group: str, order: Sequence[Column], out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the 1-based position of each row within its group by ``order``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (df.repartitionByRange(n, F.col(group), *order)
              .withColumn("_pid", F.spark_partition_id())
              # Range bounds are sampled anew by each run of the shuffle, so rows and
              # counts must come from one stored copy.
              .checkpoint())
    local_w = Window.partitionBy("_pid", group).orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    counts = ranged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(prior), F.lit(0))).drop("_n")
    return (local.join(F.broadcast(offsets), ["_pid", group], "inner")
            .withColumn(out, (F.col("_off") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_off"))


def top_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
            columns: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` (a list of ascending sort expressions).

    To take a largest value first, pass its negation.  ``columns`` are the
    payload columns returned with the keys.
    """
    names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[o.alias(nm) for o, nm in zip(order, names)],
                      *[F.col(c).alias(c) for c in columns])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])
