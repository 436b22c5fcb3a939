"""Interpolated weather against all stations ranked in memory."""

from __future__ import annotations

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from sentinela.functions.columns import EARTH_RADIUS_KM
from sentinela.operators.nearest import nearest_stations
from sentinela.plans import interpolation
from sentinela.plans.interpolation import interpolated_weather

DAY = datetime.date(2024, 1, 1)


def distance(a, b) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(h))


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(6)
    spot = lambda: (round(draw.uniform(-30, 5), 3), round(draw.uniform(-70, -35), 3))
    stations = {f"S{n:03}": spot() for n in range(90)}
    stations["S001"] = stations["S000"]  # two stations at one position
    values = {(station, DAY + datetime.timedelta(day)): (draw.choice([None, draw.uniform(10, 35)]),
                                                         draw.choice([None, None, draw.uniform(0, 50)]))
              for station in stations for day in range(6) if draw.random() < (0.04 if day == 3 else 0.4)}
    places = [*(spot() for _ in range(40)), stations["S000"], stations["S005"]]
    return stations, values, [(*place, DAY + datetime.timedelta(day), 2) for place in places for day in range(8)]


def expected(place, day, stations, values, measure):
    near = sorted((round(distance(place, stations[station]), 6), station) for station, when in values
                  if when == day and values[station, when][measure] is not None)[:3]
    if not near:
        return None, None
    taken = [(distance(place, stations[station]), values[station, day][measure]) for _, station in near]
    if taken[0][0] < 0.001:
        return taken[0][1], taken[0][0]
    weights = [1 / km ** 2 for km, _ in taken]
    return sum(w * value for w, (_, value) in zip(weights, taken)) / sum(weights), taken[0][0]


def test_equals_all_stations_ranked(spark, made_up, monkeypatch):
    monkeypatch.setattr(interpolation, "_FIRST_LOOK", 4)
    stations, values, places = made_up
    found = interpolated_weather(
        spark.createDataFrame(places, "lat_municipio double, lon_municipio double, data_notificacao date, cases long"),
        spark.createDataFrame([*((s, *at) for s, at in stations.items()), ("none", None, 1.0)],
                              "station_id string, latitude double, longitude double"),
        spark.createDataFrame([(*key, *value) for key, value in values.items()],
                              "station_id string, obs_date date, tavg double, prcp double")).collect()
    assert len(found) == len(places)
    for row in found:
        place = (row.lat_municipio, row.lon_municipio)
        want = [*expected(place, row.data_notificacao, stations, values, 0),
                *expected(place, row.data_notificacao, stations, values, 1)]
        got = [row.temperatura_media, row.temperature_km, row.precipitacao, row.rain_km]
        assert [value is None for value in got] == [value is None for value in want]
        assert all(a is None or abs(a - b) < 1e-6 for a, b in zip(got, want))


def test_values_meet_places_in_one_shuffle(spark, capsys):
    places = spark.createDataFrame([(1.0, 2.0, DAY, 3), (5.0, 6.0, DAY, 1)],
                                   "lat_municipio double, lon_municipio double, data_notificacao date, cases long")
    near = spark.createDataFrame([(1.0, 2.0, "A", 7.0, 1), (1.0, 2.0, "B", 9.0, 2)],
                                 "lat_municipio double, lon_municipio double, station_id string, distance_km double, rank int")
    days = spark.createDataFrame([("B", DAY, 20.0, None), ("C", DAY, 30.0, 1.0)],
                                 "station_id string, data_notificacao date, tavg double, prcp double")
    found = interpolation._values_near(places, F.broadcast(near), days, 3)
    assert {row.cases: [tuple(s) for s in row.seen] for row in found.collect()} == {3: [(2, 9.0, 20.0, None)], 1: []}
    found.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert plan.count(" Exchange ") == plan.count("Exchange hashpartitioning(data_notificacao") == 1


def test_missing_keys_and_silent_days_leave_values_empty(spark):
    """Observations without a station or day reach no place, and no place is lost."""
    place = "lat_municipio double, lon_municipio double, data_notificacao date, cases long"
    table = "station_id string, latitude double, longitude double"
    seen = "station_id string, obs_date date, tavg double, prcp double"
    places = spark.createDataFrame([(1.0, 2.0, DAY, 3), (1.0, 2.0, DAY + datetime.timedelta(1), 1)], place)
    stations = spark.createDataFrame([("A", 1.0, 3.0), ("B", None, 3.0)], table)
    rows = [(None, DAY, 9.0, 9.0), ("A", None, 8.0, 8.0), ("B", DAY, 7.0, 7.0)]
    for known, want in ((rows, {3: None, 1: None}), ([*rows, ("A", DAY, 20.0, None)], {3: 20.0, 1: None})):
        found = interpolated_weather(places, stations, spark.createDataFrame(known, seen)).collect()
        assert {row.cases: row.temperatura_media for row in found} == want
        assert all(row.precipitacao is None and row.rain_km is None for row in found)
    assert interpolated_weather(places.limit(0), stations, spark.createDataFrame(rows, seen)).count() == 0


@pytest.mark.parametrize("k", [1, 7, 500])
def test_nearest_stations(spark, made_up, k):
    stations, _, places = made_up
    points = spark.createDataFrame([place[:2] for place in places], "lat_municipio double, lon_municipio double")
    table = spark.createDataFrame([(s, *at) for s, at in stations.items()],
                                  "station_id string, latitude double, longitude double")
    found = {(row.lat_municipio, row.lon_municipio, row["rank"]): row.station_id
             for row in nearest_stations(points, table, k).collect()}
    want = {(*place, rank): station for place in {place[:2] for place in places} for rank, (_, station) in enumerate(
        sorted((round(distance(place, at), 6), station) for station, at in stations.items())[:k], 1)}
    assert found == want
