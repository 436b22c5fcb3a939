"""Lagged weather effects: a planted lag and a direct calculation."""

from __future__ import annotations

import datetime
from collections import defaultdict

import numpy as np
import pytest

from sentinela.plans.weather_lags import lag_correlations

MONDAY = datetime.date(2020, 1, 6)
WEEK = datetime.timedelta(7)


@pytest.fixture(scope="module")
def planted():
    """Made up: cases follow the rain of five weeks before, at six stations."""
    draw = np.random.default_rng(9)
    weather, cases = {}, []
    for station in (f"S{n}" for n in range(6)):
        rain = draw.gamma(2, 3, 215)
        for week, value in enumerate(rain):
            if draw.random() < 0.95:
                weather[station, MONDAY + week * WEEK] = (None if week % 50 == 7 else 20.0, float(value))
            if week >= 5:
                expected = np.exp(0.2 * rain[week - 5]) * 0.6
                cases += [(station, MONDAY + week * WEEK + datetime.timedelta(int(draw.integers(7))))
                          for _ in range(draw.poisson(expected))]
    return weather, cases


def test_finds_the_planted_lag(spark, planted):
    weather, cases = planted
    days = [(station, monday + datetime.timedelta(day), temperature, rain + day - 3)
            for (station, monday), (temperature, rain) in weather.items() for day in range(7)]
    found = lag_correlations(
        spark.createDataFrame(cases, "station_id string, data_notificacao date"),
        spark.createDataFrame(days, "station_id string, obs_date date, tavg double, prcp double")).collect()
    assert sorted(row.lag_weeks for row in found) == list(range(17))
    assert max(found, key=lambda row: row.corr_rain).lag_weeks == 5
    assert all(row.corr_temperature is None for row in found)  # constant

    counts = defaultdict(int)
    for station, day in cases:
        counts[station, day - datetime.timedelta(day.weekday())] += 1
    weeks = sorted({week for _, week in counts})
    for row in found:
        groups = defaultdict(list)
        for station in {station for station, _ in counts}:
            for n in range((weeks[-1] - weeks[0]).days // 7 + 1):
                week = weeks[0] + n * WEEK
                if (station, week - row.lag_weeks * WEEK) in weather:
                    groups[station, week.isocalendar().week].append(
                        (weather[station, week - row.lag_weeks * WEEK][1], np.log1p(counts.get((station, week), 0))))
        apart = np.concatenate([np.array(pairs) - np.mean(pairs, axis=0) for pairs in groups.values()])
        assert row.rain_pairs == len(apart)
        assert abs(row.corr_rain - np.corrcoef(apart.T)[0, 1]) < 1e-9


def test_without_cases(spark, planted):
    none = spark.createDataFrame([], "station_id string, data_notificacao date")
    days = spark.createDataFrame([("S0", MONDAY, 1.0, 2.0)], "station_id string, obs_date date, tavg double, prcp double")
    rows = lag_correlations(none, days).collect()
    assert len(rows) == 17 and all(row.rain_pairs == 0 and row.corr_rain is None for row in rows)
