"""Nearest-station search against brute force."""

from __future__ import annotations

import math
import random

import pytest

from sentinela.functions.columns import EARTH_RADIUS_KM
from sentinela.operators.nearest import TIE_KM, nearest_station, positions_without_station

POINTS = "lat_municipio double, lon_municipio double"
STATIONS = "station_id string, latitude double, longitude double"


def haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, max(0.0, h))))


def brute(points, stations):
    usable = [s for s in stations if s[1] is not None and s[2] is not None
              and not math.isnan(s[1]) and not math.isnan(s[2])]
    out = {}
    for lat, lon in set(points):
        if not usable:
            continue
        dist = [(haversine(lat, lon, s[1], s[2]), s[0]) for s in usable]
        best = min(d for d, _ in dist)
        out[(lat, lon)] = min(sid for d, sid in dist if d <= best + TIE_KM)
    return out


def run(spark, points, stations, **kw):
    p = spark.createDataFrame(points, POINTS)
    s = spark.createDataFrame(stations, STATIONS)
    return {(r.lat_municipio, r.lon_municipio): r for r in nearest_station(p, s, **kw).collect()}


@pytest.mark.parametrize("seed,n_stations,spread", [(1, 7, 180), (2, 300, 10), (3, 2000, 60)])
def test_matches_brute_force(spark, seed, n_stations, spread):
    rnd = random.Random(seed)
    stations = [(f"S{i:05d}", rnd.uniform(-spread / 2, spread / 2), rnd.uniform(-spread, spread))
                for i in range(n_stations)]
    stations += [("Z0000", stations[0][1], stations[0][2]), ("NULL1", None, 3.0)]
    points = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(150)]
    points += [(stations[1][1], stations[1][2]), (90.0, 0.0), (-90.0, 45.0)]
    got = run(spark, points, stations)
    want = brute(points, stations)
    assert {k: v.station_id for k, v in got.items()} == want
    for (lat, lon), r in got.items():
        s = next(s for s in stations if s[0] == r.station_id)
        assert r.distance_km == pytest.approx(haversine(lat, lon, s[1], s[2]), abs=1e-6)


def test_date_line_and_shared_position(spark):
    stations = [("B", 0.0, -179.9), ("A", 0.0, 178.0), ("S2", 10.0, 10.0), ("S1", 10.0, 10.0)]
    got = run(spark, [(0.0, 179.9), (10.0, 10.1)], stations)
    assert got[(0.0, 179.9)].station_id == "B"
    assert got[(10.0, 10.1)].station_id == "S1"


def test_no_usable_station(spark):
    stations = [("X", None, 1.0), ("Y", float("nan"), 2.0)]
    assert run(spark, [(1.0, 1.0)], stations) == {}
    p = spark.createDataFrame([(1.0, 1.0), (None, 2.0)], POINTS)
    gaps = positions_without_station(p, spark.createDataFrame(stations, STATIONS)).collect()
    assert [(r.lat_municipio, r.lon_municipio) for r in gaps] == [(1.0, 1.0)]


def test_approximate_within_bound(spark):
    rnd = random.Random(7)
    stations = [(f"S{i:05d}", rnd.uniform(-30, 5), rnd.uniform(-75, -35)) for i in range(3000)]
    points = [(rnd.uniform(-30, 5), rnd.uniform(-75, -35)) for _ in range(200)]
    exact = run(spark, points, stations)
    approx = run(spark, points, stations, eps=0.01, delta_km=1.0)
    assert set(approx) == set(exact)
    for k, r in approx.items():
        assert r.distance_km <= 1.01 * exact[k].distance_km + 1.0 + 1e-9
