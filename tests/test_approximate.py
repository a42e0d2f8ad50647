"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import duckdb

from cairn.plans import appointments, retail


def duck(folder, sql):
    con = duckdb.connect()
    for t in ["store_sales", "shoppers", "date_dim", "products", "appointment_raw", "appointment_feed"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_daily_distinct_customers_within_5_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r["date"]: r["distinct_customers"] for r in retail.approx_daily_distinct_customers_job(spark, folder).collect()}
    exact = dict(duck(folder, f"SELECT date, COUNT(DISTINCT customer_id) FROM ({retail.MART_SQL}) GROUP BY date"))
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_distinct_patients_within_5_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r["neighborhood"]: r["distinct_patients"]
           for r in appointments.approx_distinct_patients_by_neighborhood_job(spark, folder).collect()}
    exact = dict(duck(folder, f"SELECT neighborhood, COUNT(DISTINCT patient_id) FROM ({appointments.FINAL_SQL}) GROUP BY ALL"))
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_waiting_days_quantile_ranks(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r["age_group"]: (r["p50"], r["p90"])
           for r in appointments.approx_waiting_days_quantiles_job(spark, folder).collect()}
    values = {}
    for group, w in duck(folder, f"SELECT age_group, waiting_days FROM ({appointments.FINAL_SQL})"):
        values.setdefault(group, [])
        if w is not None:
            values[group].append(w)
    assert set(got) == set(values)
    for group, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in zip((0.5, 0.9), got[group]):
            target = math.ceil(q * n)
            # some value equal to v has a rank within 1% of n of the exact rank
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (group, q, v)
