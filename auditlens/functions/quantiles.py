"""Exact order statistics of large groups.

A group's values are counted first, and places are looked up in the running
count.  What one task sees of a group is its distinct values, not its rows, so
exact medians and percentiles don't need a group in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_statistics(rows: DataFrame, keys: Sequence[str], value: str,
                     places: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Per key: ``n`` rows and the values at the given places in ascending order.

    A place is a function of ``n`` that gives a position from 0; a position
    outside the group gives null.  Rows without a value don't count.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (counts.withColumn("_upto", F.sum("_count").over(running))
              .withColumn("n", F.sum("_count").over(Window.partitionBy(*keys))))
    at = lambda place: (F.col("_upto") > place) & (F.col("_upto") - F.col("_count") <= place)
    return placed.groupBy(*keys, "n").agg(*[F.max(F.when(at(place(F.col("n"))), F.col(value))).alias(name)
                                            for name, place in places.items()])


def percentiles(rows: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, float]) -> DataFrame:
    """Per key: ``n`` rows and exact percentiles, linearly interpolated between neighbours."""
    places = {}
    for name, share in shares.items():
        places[f"_{name}_low"] = lambda n, s=share: F.floor((n - 1) * F.lit(s))
        places[f"_{name}_high"] = lambda n, s=share: F.ceil((n - 1) * F.lit(s))
    found = order_statistics(rows, keys, value, places)

    def between(name: str, share: float) -> Column:
        low, high = F.col(f"_{name}_low").cast("double"), F.col(f"_{name}_high").cast("double")
        exact = (F.col("n") - 1) * F.lit(share)
        return (low + (high - low) * (exact - F.floor(exact))).alias(name)

    return found.select(*keys, "n", *[between(name, share) for name, share in shares.items()])
