"""Edge rules of stage 2 and the weather reports on small made-up inputs."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from sentinela.functions.codebooks import CONFIRMED
from sentinela.plans.reports import monthly_weather, weather_correlations
from sentinela.plans.weather import place_days, station_date_bounds, station_map, weather_in_range

CASES = "lat_municipio double, lon_municipio double, data_notificacao date"
STATIONS = "station_id string, latitude double, longitude double"


def test_position_needs_a_dated_case(spark):
    stations = spark.createDataFrame([("S1", 0.0, 0.0)], STATIONS)
    undated = spark.createDataFrame([(1.0, 1.0, None)], CASES)
    assert station_map(undated, stations).count() == 0
    both = undated.unionByName(spark.createDataFrame([(1.0, 1.0, datetime.date(2024, 1, 5))], CASES))
    assert [r.station_id for r in station_map(both, stations).collect()] == ["S1"]


def test_weather_bounds_are_inclusive(spark):
    days = [datetime.date(2024, 1, d) for d in (10, 20)]
    cases = spark.createDataFrame([(1.0, 1.0, d) for d in days], CASES)
    assigned = spark.createDataFrame([(1.0, 1.0, "S1")], "lat_municipio double, lon_municipio double, station_id string")
    bounds = station_date_bounds(cases, assigned)
    b = bounds.first()
    assert (b.first_day, b.last_day, b.case_days, b.places) == (days[0], days[1], 2, 1)
    obs = spark.createDataFrame(
        [("S1", datetime.date(2024, 1, d), 20.0 + d, 1.0) for d in (9, 10, 15, 20, 21)],
        "station_id string, obs_date date, tavg double, prcp double")
    kept = sorted(r.obs_date.day for r in weather_in_range(obs, bounds).collect())
    assert kept == [10, 15, 20]
    assert place_days(cases).count() == 2


def test_constant_temperature_gives_null_correlation(spark):
    rows = [(f"2024-{m:02d}-01", 25.0, float(m)) for m in range(1, 7) for _ in range(m)]
    enriched = (spark.createDataFrame(rows, "d string, temperatura_media double, precipitacao double")
                .select(F.to_date("d").alias("data_notificacao"), "temperatura_media", "precipitacao",
                        F.lit(CONFIRMED).alias("classificacao_final")))
    out = weather_correlations(monthly_weather(enriched)).first()
    assert out.months == 6
    assert out.corr_cases_temperature is None and out.corr_temperature_rain is None
    assert abs(out.corr_cases_rain - 1.0) < 1e-12


def test_correlation_with_a_constant_measure_is_null(spark):
    from sentinela.plans.reports import weather_correlations

    days = [(f"2024-{month:02d}-01", 25.1, float(month)) for month in range(1, 10) for _ in range(month * 3)]
    monthly = spark.createDataFrame(days, "m string, t double, rain double").groupBy("m").agg(
        {"t": "avg", "rain": "avg", "m": "count"}).select(
        "m", F.col("avg(t)").alias("temperature"), F.col("avg(rain)").alias("rain"), F.col("count(m)").alias("y"))
    row = weather_correlations(monthly.select("y", "temperature", "rain")).first()
    assert row.corr_cases_temperature is None and row.corr_temperature_rain is None
