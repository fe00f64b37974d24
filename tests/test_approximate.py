"""Approximate and statistical reports against exact brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np

from tessera.plans import epidemic, sales
from tessera.sources.epidemic import country_series
from tessera.sources.orders import current_orders, priced_orders
from tessera.sources.tables import EPI_DAILY


def _rank_ok(values, q, p, tolerance_share=0.01):
    vals = sorted(values)
    n = len(vals)
    target = max(1, math.ceil(p * n))
    slack = math.ceil(tolerance_share * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == q]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


def test_fatality_quantiles_are_values_near_their_rank(spark, odd_dir):
    got = epidemic.fatality_quantiles(spark, odd_dir).collect()
    latest = (
        country_series(spark, odd_dir, "total_deaths", "total_cases").toPandas()
        .sort_values("date")
        .groupby("location")
        .tail(1)
    )
    latest = latest[latest.total_cases.fillna(0) != 0].dropna(subset=["total_deaths"])
    latest["pct"] = latest.total_deaths / latest.total_cases * 100
    for row in got:
        vals = latest[latest.continent == row["continent"]]["pct"].tolist()
        assert row["countries"] == len(vals)
        assert _rank_ok(vals, row["p50"], 0.5)
        assert _rank_ok(vals, row["p90"], 0.9)


def test_units_quantiles_are_values_near_their_rank(spark, odd_dir):
    got = sales.units_quantiles(spark, odd_dir).collect()
    pdf = priced_orders(spark, odd_dir).select("product_type", "units").toPandas()
    pdf = pdf.dropna(subset=["units"])
    for row in got:
        vals = pdf[pdf.product_type == row["product_type"]]["units"].tolist()
        assert row["orders"] == len(vals)
        for col, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            assert _rank_ok(vals, row[col], p)


def test_distinct_customers_within_five_percent(spark, odd_dir):
    got = sales.distinct_customers_approx(spark, odd_dir).collect()
    pdf = current_orders(spark, odd_dir).toPandas().dropna(subset=["order_date"])
    exact = pdf.groupby([pdf.order_date.dt.year, pdf.order_date.dt.month]).customer_id.nunique()
    assert len(got) == len(exact)
    for row in got:
        n = exact[(row["year"], row["month"])]
        assert abs(row["customers_approx"] - n) <= 0.05 * n


def test_heavy_customers_are_exactly_those_over_one_percent(spark, odd_dir):
    got = {r["customer_id"]: r["share_approx"] for r in sales.heavy_customers(spark, odd_dir).collect()}
    pdf = current_orders(spark, odd_dir).toPandas()
    share = pdf.customer_id.value_counts() / len(pdf)
    expected = share[share >= 0.01]
    assert set(got) == set(expected.index)
    for cid, s in got.items():
        assert abs(s - expected[cid]) < 1e-12
    assert 10001 in got


def test_correlation_and_fit_match_numpy(spark, odd_dir):
    corr = {r["location"]: r for r in epidemic.case_death_correlation(spark, odd_dir).collect()}
    pdf = country_series(spark, odd_dir, "new_cases", "new_deaths").toPandas()
    pdf = pdf.dropna(subset=["new_cases", "new_deaths"])
    for loc, g in pdf.groupby("location"):
        x, y = g.new_cases.to_numpy(float), g.new_deaths.to_numpy(float)
        assert corr[loc]["days"] == len(g)
        if len(g) >= 2 and x.std() > 0 and y.std() > 0:
            assert math.isclose(corr[loc]["correlation"], np.corrcoef(x, y)[0, 1], rel_tol=1e-7)
        else:
            assert corr[loc]["correlation"] is None


def test_forecast_extends_a_least_squares_line(spark, small_dir):
    out = sales.net_forecast(spark, small_dir, horizon=3, history_months=12).toPandas()
    pdf = priced_orders(spark, small_dir).toPandas().dropna(subset=["order_date"])
    pdf["m"] = pdf.order_date.dt.year * 12 + pdf.order_date.dt.month - 1
    last = int(pdf.m.max())
    months = np.arange(last - 11, last + 1)
    for product, g in pdf.groupby("product_type"):
        per_month = defaultdict(float)
        for m, net in zip(g.m, g.net.astype(float)):
            if not math.isnan(net):
                per_month[m] += net
        y = np.array([per_month.get(m, 0.0) for m in months])
        slope, intercept = np.polyfit(months, y, 1)
        resid = y - (intercept + slope * months)
        rows = out[out.product_type == product].sort_values("months_ahead")
        assert list(rows.months_ahead) == [1, 2, 3]
        for _, r in rows.iterrows():
            m = last + r.months_ahead
            trend = intercept + slope * m
            seasonal = resid[(months % 12) == (m % 12)].mean() if ((months % 12) == (m % 12)).any() else 0.0
            assert math.isclose(r.trend_net, trend, rel_tol=1e-6, abs_tol=1e-6)
            assert math.isclose(r.forecast_net, trend + seasonal, rel_tol=1e-6, abs_tol=1e-6)
            assert r.year * 12 + r.month - 1 == m


def test_corrections_come_off_the_days_before(spark, tmp_path, small_dir):
    # Made-up series: each correction is undone one case at a time, from the nearest day back.
    series = {"A": [5, 3, None, -4, 2, -1], "B": [-2, 4, -6, 3], "C": [0, 1.5, 2], "D": [None, -1]}
    start = dt.datetime(2021, 3, 1)
    rows = [(p, start + dt.timedelta(days=n), c) for p, cases in series.items() for n, c in enumerate(cases)]
    days = spark.createDataFrame([("x", None, p, d, None, None, None if c is None else float(c), None, None) for p, d, c in rows + rows[:3]], EPI_DAILY)
    days.write.parquet(f"{tmp_path}/epi_daily.parquet")
    found = {}
    for r in sorted(epidemic.cases_corrected(spark, str(tmp_path)).toPandas().itertuples(index=False), key=lambda r: (r[0], r[1])):
        found.setdefault(r[0], []).append(None if r[3] != r[3] else r[3])
    assert found == {"A": [4, 0, None, 0, 1, 0], "B": [-2, 0, -2, 3], "C": [0, 1.5, 2], "D": [None, -1]}
    whole = epidemic.cases_corrected(spark, small_dir).groupBy("location").sum("reported_cases", "corrected_cases")
    assert all(r[1] is None or abs(r[1] - r[2]) < 1e-6 for r in whole.collect())
