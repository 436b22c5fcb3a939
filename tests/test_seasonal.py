"""Trend-and-annual-cycle least squares as Spark aggregations."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sentinela.operators.seasonal import (
    fit_seasonal_trend,
    forecast_series,
    monthly_counts,
    seasonal_features,
    with_series_fit,
)
from sentinela.plans import series


def months(start_year, start_month, n):
    out, y, m = [], start_year, start_month
    for _ in range(n):
        out.append(datetime.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def series_df(spark, values, start=(2020, 1), key=None):
    rows = [(key, d, int(v)) for d, v in zip(months(*start, len(values)), values)]
    return spark.createDataFrame(rows, "k string, Mes date, y bigint")


def exact_values(n):
    out = []
    for t, d in enumerate(months(2020, 1, n)):
        m = d.month
        out.append(100 + 2 * t + 30 * math.sin(2 * math.pi * m / 12) - 10 * math.cos(2 * math.pi * m / 12))
    return out


def test_recovers_exact_coefficients(spark):
    rows = [(d, float(v)) for d, v in zip(months(2020, 1, 36), exact_values(36))]
    df = spark.createDataFrame(rows, "Mes date, y double")
    fit = fit_seasonal_trend(seasonal_features(df)).first()
    assert (fit.intercept, fit.b_t, fit.b_sin, fit.b_cos) == pytest.approx((100, 2, 30, -10), abs=1e-9)
    assert fit.r2 == pytest.approx(1.0)


def test_matches_numpy_least_squares(spark, small):
    feats = series.national_features(spark, small).orderBy("t").collect()
    x = np.array([[1.0, r.t, r.seno_mes, r.cosseno_mes] for r in feats])
    y = np.array([float(r.y) for r in feats])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    fit = series.seasonal_fit_coefficients(spark, small).first()
    assert (fit.intercept, fit.b_t, fit.b_sin, fit.b_cos) == pytest.approx(tuple(coef), rel=1e-9, abs=1e-9)
    resid = y - x @ coef
    assert fit.r2 == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), abs=1e-9)
    fitted = series.fitted_values(spark, small).agg(F.sum(F.col("y") - F.col("fitted"))).first()[0]
    assert fitted == pytest.approx(0.0, abs=1e-6)


@pytest.mark.parametrize("values,start", [([5, 6, 7], (2020, 1)), ([1, 2, 3, 4, 5], None)])
def test_singular_designs_give_null(spark, values, start):
    if start is None:
        rows = [(datetime.date(2020 + i, 1, 1), v) for i, v in enumerate(values)]
        df = spark.createDataFrame(rows, "Mes date, y bigint")
    else:
        df = series_df(spark, values, start).drop("k")
    fit = fit_seasonal_trend(seasonal_features(df)).first()
    assert fit.intercept is None and fit.b_t is None and fit.r2 is None
    fc = forecast_series(df).collect()
    assert len(fc) == 24 and all(r.casos_previstos is None for r in fc)


def test_forecast_months_and_values(spark):
    values = [120 - 10 * t for t in range(12)]
    fc = forecast_series(series_df(spark, values, (2021, 1)).drop("k")).orderBy("t").collect()
    assert fc[0].Mes == datetime.date(2022, 1, 1) and fc[0].t == 12
    assert fc[-1].Mes == datetime.date(2023, 12, 1) and fc[-1].t == 35
    assert fc[-1].casos_previstos == pytest.approx(120 - 10 * 35, abs=1e-6)


def test_grouped_fits_are_independent(spark):
    a = series_df(spark, exact_values(30), key="a")
    b = series_df(spark, [3, 1, 4], key=None)
    fit = {r.k: r for r in fit_seasonal_trend(seasonal_features(a.unionByName(b), ["k"]), ["k"]).collect()}
    assert fit["a"].b_t == pytest.approx(2.0, abs=0.05)
    assert fit[None].b_t is None and fit[None].months == 3


def test_gaps_compress_time(spark):
    rows = [("2020-01-05",), ("2020-02-10",), ("2020-04-01",), (None,)]
    cases = spark.createDataFrame(rows, "d string").select(F.to_date("d").alias("data_notificacao"))
    feats = seasonal_features(monthly_counts(cases)).orderBy("t").collect()
    assert [(r.Mes.month, r.t) for r in feats] == [(1, 0), (2, 1), (4, 2)]


def test_backtest_matches_refits(spark, small):
    feats = series.national_features(spark, small)
    got = {(r.origin_t, r.t): r.predicted for r in series.rolling_origin_backtest(spark, small).collect()}
    rows = sorted(feats.collect(), key=lambda r: r.t)
    for k in (4, 10, len(rows) - 1):
        train = rows[:k]
        x = np.array([[1.0, r.t, r.seno_mes, r.cosseno_mes] for r in train])
        coef, *_ = np.linalg.lstsq(x, np.array([float(r.y) for r in train]), rcond=None)
        for r in rows[k:k + 3]:
            want = coef @ np.array([1.0, r.t, r.seno_mes, r.cosseno_mes])
            assert got[(k, r.t)] == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_window_fit_equals_grouped_fit(spark, small):
    feats = series.national_features(spark, small)
    grouped = fit_seasonal_trend(feats).first()
    per_row = with_series_fit(feats, window=Window.partitionBy()).first()
    assert per_row.b_sin == pytest.approx(grouped.b_sin)


def test_forecast_summary(spark, small):
    from sentinela.plans.series import forecast_summary, forecast_timeline

    rows = {row.Mes: row.casos_previstos for row in forecast_summary(spark, small).collect()}
    ahead = forecast_timeline(spark, small).where("serie = 'forecast'").collect()
    assert len(rows) == 24 and all(abs(rows[row.Mes] - row.value) < 1e-6 for row in ahead)
