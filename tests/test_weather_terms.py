"""The national model with and without weather, on made-up months."""

from __future__ import annotations

import math
from datetime import date

from sentinela.plans.weather_terms import compare_weather_models

SCHEMA = "Mes date, y long, temperature double, rain double"


def months(temperature):
    return [(date(2020 + k // 12, k % 12 + 1, 1), 100 + 2 * k + 10 * (k * 7 % 11) + 3 * (k * k % 13),
             temperature(k), float(k * k % 13)) for k in range(40)]


def test_weather_that_explains_the_cases(spark):
    rows = months(lambda k: float(k * 7 % 11))
    rows[5] = (*rows[5][:2], None, 1.0)  # left out, but the trend counts it
    found = {r.model: r for r in compare_weather_models(spark.createDataFrame(rows, SCHEMA)).collect()}
    best, plain = found["seasonal_weather"], found["seasonal"]
    assert (best.train_months, best.test_months) == (plain.train_months, plain.test_months) == (27, 12)
    assert math.isclose(best.b_temperature, 10, rel_tol=1e-9) and math.isclose(best.b_rain, 3, rel_tol=1e-9)
    assert best.rmse < 1e-6 < plain.rmse and math.isclose(best.r2, 1) and plain.b_rain is None


def test_constant_temperature_has_no_model(spark):
    rows = months(lambda k: 25.1 + 1e-14 * (k % 3))
    found = {r.model: r for r in compare_weather_models(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found["seasonal_weather"].mae is None and found["seasonal"].mae is not None


def test_no_months(spark):
    found = compare_weather_models(spark.createDataFrame([], SCHEMA)).collect()
    assert [(r.train_months, r.test_months, r.mae) for r in found] == [(0, 0, None)] * 2
