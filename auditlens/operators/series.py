"""Time series: zero-filled counts per key and anomaly decomposition.

``make_series_range`` counts rows per key and epoch-aligned bucket and fills
the missing buckets with 0.  Only keys with a row in range get a series.

``decompose_anomalies`` scores each point against a baseline made of a
seasonal part and a trend (classical additive decomposition) and flags
residuals beyond Tukey-style fences:

1. Period: given, 0 for none, or -1 to detect.  Detection removes a
   least-squares line and takes the autocorrelation at lags 4 to n/2; the
   highest local peak of at least 0.6 wins, the shorter lag on a tie.
2. Seasonal: the median of the values at the same phase, or 0.
3. Trend: the mean (``avg``) or the least-squares line (``linefit``) of
   value minus seasonal.
4. baseline = seasonal + trend; residual r = value - baseline.
5. lo, hi: the 10th and 90th percentiles of r (linear interpolation);
   w = max(hi - lo, 1).
6. score = (r - hi) / w above hi, (r - lo) / w below lo, else 0, rounded to
   6 decimals; flag is the sign of the score when |score| > threshold.

Counting, zero-filling and the shuffle to one group per key run in Spark;
each group is one short series (its length is fixed by the range and step,
not by the data volume), so the per-key arithmetic runs in pandas inside the
tasks via ``applyInPandas``.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from auditlens.functions.timecols import MICROS_PER_SECOND, as_utc

try:
    # Ship the per-key arithmetic with the task so that executors need not
    # have this package installed.
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass


def _epoch_micros(t: datetime) -> int:
    t = as_utc(t)
    return int(t.timestamp()) * MICROS_PER_SECOND + t.microsecond


def make_series_range(df: DataFrame, time_col: str, start: datetime, end: datetime,
                      step_seconds: int, by: Sequence[str] = (), include_end: bool = False,
                      anchor_start: bool = False, above: int = 0) -> DataFrame:
    """Counts per key and bucket from ``start`` (aligned as stated) to ``end``.

    Buckets are epoch-aligned unless ``anchor_start``; with ``include_end``
    the bucket starting at ``end`` is part of the series.  Rows outside the
    buckets are ignored.  Only keys with a bucket of more than ``above`` rows
    get a series.  Output: keys, ``idx`` (0-based), ``bucket``, ``count``.
    """
    by = list(by)
    step = step_seconds * MICROS_PER_SECOND
    s0 = _epoch_micros(start)
    if not anchor_start:
        s0 -= s0 % step
    e = _epoch_micros(end)
    n_points = (e - s0) // step + (1 if include_end else 0)
    if not include_end and (e - s0) % step:
        n_points += 1
    micros = F.unix_micros(F.col(time_col))
    at = lambda us: F.timestamp_micros(F.lit(us))
    idx = ((micros - F.lit(s0)) - F.pmod(micros - F.lit(s0), F.lit(step))) / F.lit(step)
    rows = (df.where((F.col(time_col) >= at(s0)) & (F.col(time_col) < at(s0 + n_points * step)))
            .withColumn("idx", idx.cast("int")))
    counts = rows.groupBy(*by, "idx").agg(F.count(F.lit(1)).alias("count"))
    # Without keys there is one series, whether or not any row falls into it.
    keys = counts.where(F.col("count") > above).select(*by).distinct() if by else df.sparkSession.range(1).select()
    grid = keys.withColumn("idx", F.explode(F.sequence(F.lit(0), F.lit(int(n_points) - 1))))
    counted = counts.select(*[F.col(k).alias(f"_{k}") for k in by], F.col("idx").alias("_idx"), "count")
    same = F.col("idx") == F.col("_idx")
    for k in by:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    filled = (grid.join(counted, same, "left").select(*by, "idx", "count")
              .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long")))
    return filled.withColumn(
        "bucket", F.timestamp_micros(F.lit(s0) + F.col("idx").cast("long") * F.lit(step)))


def detect_period(values: np.ndarray, min_lag: int = 4, min_acf: float = 0.6) -> int:
    """Seasonal period by autocorrelation of the detrended series, or 0."""
    n = len(values)
    if n < 2 * min_lag:
        return 0
    x = np.arange(n, dtype=float)
    y = values.astype(float)
    slope, intercept = np.polyfit(x, y, 1)
    d = y - (slope * x + intercept)
    d = d - d.mean()
    denom = float(np.dot(d, d))
    if denom <= 1e-12:
        return 0
    max_lag = n // 2
    acf = np.full(max_lag + 2, np.nan)
    for k in range(1, min(max_lag + 1, n - 1) + 1):
        acf[k] = float(np.dot(d[:-k], d[k:])) / denom
    best_lag, best_val = 0, -np.inf
    for k in range(min_lag, max_lag + 1):
        v = acf[k]
        if np.isnan(v) or v < min_acf:
            continue
        left = acf[k - 1]
        right = acf[k + 1] if k + 1 < len(acf) else np.nan
        if (np.isnan(left) or v > left) and (np.isnan(right) or v >= right):
            if v > best_val + 1e-12:
                best_lag, best_val = k, v
    return best_lag


def decompose_values(values: np.ndarray, threshold: float = 1.5, seasonality: int = -1,
                     trend: str = "avg") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baseline, score and flag for one series (see the module docstring)."""
    y = np.asarray(values, dtype=float)
    n = len(y)
    if n == 0:
        return y, y, y.astype(int)
    period = detect_period(y) if seasonality < 0 else int(seasonality)
    seasonal = np.zeros(n)
    if period and period > 1:
        for phase in range(period):
            seasonal[phase::period] = float(np.median(y[phase::period]))
    rest = y - seasonal
    if trend == "linefit" and n > 1:
        x = np.arange(n, dtype=float)
        slope, intercept = np.polyfit(x, rest, 1)
        trend_part = slope * x + intercept
    else:
        trend_part = np.full(n, rest.mean())
    baseline = seasonal + trend_part
    r = y - baseline
    lo, hi = np.percentile(r, 10), np.percentile(r, 90)
    w = max(hi - lo, 1.0)
    score = np.where(r > hi, (r - hi) / w, np.where(r < lo, (r - lo) / w, 0.0))
    score = np.round(score, 6)
    flag = np.where(np.abs(score) > threshold, np.sign(score), 0).astype(int)
    return baseline, score, flag


def decompose_anomalies(series: DataFrame, by: Sequence[str], threshold: float = 1.5,
                        seasonality: int = -1, trend: str = "avg") -> DataFrame:
    """Adds ``baseline``, ``score`` and ``flag`` to every point of every series.

    ``series`` has the keys, ``idx``, ``bucket`` and ``count`` (as returned by
    ``make_series_range``).  One group per key; group size is the series length.
    """
    by = list(by)
    in_fields = [series.schema[c] for c in [*by, "idx", "bucket", "count"]]
    out_schema = StructType([*in_fields, StructField("baseline", DoubleType()),
                             StructField("score", DoubleType()), StructField("flag", IntegerType())])

    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        b, s, f = decompose_values(pdf["count"].to_numpy(), threshold, seasonality, trend)
        return pdf.assign(baseline=np.round(b, 6), score=s, flag=f.astype("int32"))

    cols = series.select(*by, "idx", "bucket", "count")
    if by:
        return cols.groupBy(*by).applyInPandas(per_key, out_schema)
    return (cols.withColumn("_one", F.lit(1)).groupBy("_one")
            .applyInPandas(lambda p: per_key(p.drop(columns=["_one"])), out_schema))



def daily_user_anomalies(stored: DataFrame, as_of: datetime, days: int = 90,
                         threshold: float = 1.5) -> DataFrame:
    """Each user's daily batch counts over ``days`` of stored history, scored.

    Days are UTC days from ``as_of - days``; the defaults of the decomposition
    apply (automatic period, mean trend).
    """
    from datetime import timedelta
    rows = stored.where(F.col("Action") == "BATCH COMPLETED")
    series = make_series_range(rows, "EventTime", as_of - timedelta(days=days), as_of, 86400,
                               ["UserName"])
    scored = decompose_anomalies(series, ["UserName"], threshold=threshold, seasonality=-1,
                                 trend="avg")
    from auditlens.functions.timecols import utc_date
    return scored.select("UserName", utc_date("bucket").alias("day"), "count", "baseline",
                         "score", "flag")
