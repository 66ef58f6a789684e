"""Series queries against a plain pandas computation over DuckDB counts."""

import os

import duckdb
import numpy as np
import pandas as pd

from auditlens.operators.enrich_sql import AS_OF_SQL
from auditlens.operators.series import decompose_values
from auditlens.plans import jobs
from auditlens.sources.normalize_sql import AUDIT_CTE
from tests import oracle_compare as oc


def test_daily_user_anomalies_against_pandas(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    counts = duckdb.sql(f"""
        SELECT UserName_s AS u, CAST((epoch_us(EventTime_t) - epoch_us({AS_OF_SQL} - INTERVAL 90 DAY))
               // 86400000000 AS INTEGER) AS i, count(*) AS c
        FROM read_parquet('{tables}/history_audit.parquet')
        WHERE EventTime_t IS NOT NULL AND Action_s = 'BATCH COMPLETED'
          AND EventTime_t >= {AS_OF_SQL} - INTERVAL 90 DAY AND EventTime_t < {AS_OF_SQL}
        GROUP BY ALL""").df()
    want = {}
    for user, g in counts.groupby("u"):
        y = np.zeros(90)
        y[g["i"].to_numpy()] = g["c"].to_numpy()
        _, score, flag = decompose_values(y)
        want[user] = (y.astype(int).tolist(), score.tolist(), flag.tolist())
    got = {}
    out = jobs.daily_user_anomalies_job(spark, tables).toPandas().sort_values(["UserName", "day"])
    for user, g in out.groupby("UserName"):
        got[user] = (g["count"].tolist(), g["score"].tolist(), g["flag"].tolist())
    assert got == want


def test_volume_anomaly_against_pandas(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    con = oc.duck(tables)
    counts = con.sql(f"""
        WITH {AUDIT_CTE}
        SELECT UserName AS u, CAST((epoch_us(EventTime) - epoch_us({AS_OF_SQL} - INTERVAL 1 DAY))
               // 900000000 AS INTEGER) AS i, count(*) AS c
        FROM audit WHERE Action = 'BATCH COMPLETED'
          AND EventTime >= {AS_OF_SQL} - INTERVAL 1 DAY
          AND EventTime < {AS_OF_SQL} + INTERVAL 15 MINUTE
        GROUP BY ALL""").df()
    start = pd.Timestamp("2026-11-30 00:00:00")
    want = []
    for user, g in counts.groupby("u"):
        y = np.zeros(97)
        y[g["i"].to_numpy()] = g["c"].to_numpy()
        base, score, flag = decompose_values(y, trend="linefit")
        for i in np.nonzero((flag == 1) & (y > 20))[0]:
            want.append((user, (start + pd.Timedelta(minutes=15 * int(i))).isoformat(),
                         int(50 + 10 * round(score[i], 6))))
    got = [(r.UserName, pd.Timestamp(r.EventTime).isoformat(), r.AnomalyScore)
           for r in jobs.volume_anomaly_job(spark, tables).collect()]
    assert sorted(got) == sorted(want) and want


def test_daily_volume_baseline_against_pandas(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    counts = duckdb.sql(f"""
        SELECT CAST((epoch_us(EventTime_t) - epoch_us({AS_OF_SQL} - INTERVAL 30 DAY))
               // 86400000000 AS INTEGER) AS i, count(*) AS c
        FROM read_parquet('{tables}/history_audit.parquet')
        WHERE EventTime_t IS NOT NULL AND Action_s = 'BATCH COMPLETED'
          AND EventTime_t >= {AS_OF_SQL} - INTERVAL 30 DAY AND EventTime_t < {AS_OF_SQL} + INTERVAL 1 DAY
        GROUP BY ALL""").df()
    y = np.zeros(31)
    y[counts["i"].to_numpy()] = counts["c"].to_numpy()
    _, score, flag = decompose_values(y)
    out = jobs.daily_volume_baseline_job(spark, tables).toPandas().sort_values("Day")
    assert out["Queries"].tolist() == y.astype(int).tolist()
    assert out["score"].tolist() == score.tolist() and out["flag"].tolist() == flag.tolist()
