"""Series counting and anomaly decomposition."""

from datetime import datetime, timedelta, timezone

import numpy as np
from pyspark.sql import functions as F

from auditlens.operators.series import (decompose_anomalies, decompose_values, detect_period,
                                        make_series_range)
from tests.conftest import audit_rows, ts


def test_flat_series_has_no_anomalies():
    _, score, flag = decompose_values(np.full(90, 10.0))
    assert not flag.any() and not score.any()


def test_single_spike_is_the_only_flag():
    y = np.zeros(97)
    y[50] = 40
    _, _, flag = decompose_values(y, trend="linefit")
    assert list(np.nonzero(flag)[0]) == [50] and flag[50] == 1


def test_trend_alone_is_not_anomalous():
    _, _, flag = decompose_values(np.arange(90, dtype=float) * 3, trend="linefit")
    assert not flag.any()


def test_weekly_pattern_found_and_weekends_not_flagged():
    y = np.array([140 if d % 7 < 5 else 56 for d in range(90)], dtype=float)
    assert detect_period(y) == 7
    _, _, flag = decompose_values(y)
    assert not flag.any()


def test_single_point_and_empty():
    b, s, f = decompose_values(np.array([5.0]))
    assert f.tolist() == [0]
    assert decompose_values(np.array([]))[2].size == 0


def test_make_series_zero_fills_and_sums(spark):
    rows = [dict(UserName="a", EventTime="2026-11-30T00:05:00"),
            dict(UserName="a", EventTime="2026-11-30T00:05:00"),
            dict(UserName="a", EventTime="2026-11-30T03:00:00"),
            dict(UserName="b", EventTime="2026-11-29T00:00:00")]
    df = audit_rows(spark, rows)
    start = datetime(2026, 11, 30, tzinfo=timezone.utc)
    s = make_series_range(df, "EventTime", start, start + timedelta(days=1), 900, ["UserName"],
                          include_end=True)
    got = s.groupBy("UserName").agg(F.count("*").alias("n"), F.sum("count").alias("c")).collect()
    assert [(r.UserName, r.n, r.c) for r in got] == [("a", 97, 3)]


def test_decompose_in_spark_matches_numpy(spark):
    y = [float(v) for v in [3, 3, 3, 30, 3, 3, 3, 3]]
    df = spark.createDataFrame([("k", i, datetime(2026, 1, 1, tzinfo=timezone.utc), int(v))
                                for i, v in enumerate(y)], "k string, idx int, bucket timestamp, count long")
    out = sorted(decompose_anomalies(df, ["k"]).collect(), key=lambda r: r.idx)
    _, score, flag = decompose_values(np.array(y))
    assert [r.flag for r in out] == flag.tolist()
    assert [r.score for r in out] == score.tolist()


def test_accounts_that_never_exceed_the_least_count_get_no_series(spark):
    rows = audit_rows(spark, [{"UserName": u, "EventTime": "2026-11-30T12:00:00"} for u in ["busy"] * 3 + ["calm"] * 2])
    start = ts("2026-11-30T11:45:00")
    series = make_series_range(rows, "EventTime", start, ts("2026-11-30T12:30:00"), 900, ["UserName"], above=2)
    assert sorted((r.UserName, r["count"]) for r in series.collect()) == [("busy", 0), ("busy", 0), ("busy", 3)]
