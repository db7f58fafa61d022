"""Approximate jobs stay within their stated error against exact answers."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from datataller.plans import readings, sales


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_kwh_quantiles_rank_error(spark, folder):
    pdf = pd.read_parquet(os.path.join(folder, "meter_readings.parquet"))
    got = readings.approx_kwh_quantiles_by_town_job(spark, folder).collect()
    towns = pdf[pdf.town.notna() & pdf.kwh.notna()].groupby("town")["kwh"]
    assert len(got) == towns.ngroups
    for r in got:
        vals = np.sort(towns.get_group(r.town).to_numpy())
        n = len(vals)
        assert r.readings == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in set(vals.tolist())
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right") - 1
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_customers_error(spark, folder):
    pdf = pd.read_parquet(os.path.join(folder, "meter_readings.parquet"))
    pdf = pdf[pdf.town.notna()]
    pdf["month"] = pdf.read_at.dt.to_period("M").dt.start_time.dt.date
    exact = pdf.groupby(["town", "month"]).customer_id.nunique()
    got = readings.approx_distinct_customers_by_town_job(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.town, r.month)]
        assert abs(r.approx_customers - e) <= (3 if e < 60 else 0.05 * e)


def test_distinct_sales_customers_error(spark, folder):
    pdf = pd.read_parquet(os.path.join(folder, "retail_sales.parquet"))
    got = {r.city: r.approx_customers for r in sales.distinct_customers_approx_job(spark, folder).collect()}
    exact = pdf[pdf.city.notna()].groupby("city").customer_name.nunique().to_dict()
    exact[None] = pdf.customer_name.nunique()
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert abs(got[k] - e) <= (5 if e < 100 else 0.05 * e)


def test_approx_profile_quartile_ranks(spark, folder):
    pdf = pd.read_parquet(os.path.join(folder, "meter_readings.parquet"))
    for r in readings.approx_numeric_profile_job(spark, folder).collect():
        vals = np.sort(pdf[r.field].dropna().to_numpy())
        n = len(vals)
        assert r["count"] == n and r["min"] == vals[0] and r["max"] == vals[-1]
        assert math.isclose(r.mean, vals.mean(), rel_tol=1e-9)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right") - 1
            assert lo - 0.01 * n - 1 <= p * (n - 1) <= hi + 0.01 * n + 1
