"""The space-time scan: a planted cluster, all cylinders one by one, and chance."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest

from sentinela.plans import clusters
from sentinela.plans.clusters import find_clusters

SCHEMA = "id_municipio string, latitude double, longitude double, Mes date, y long"


def made_up(planted: bool):
    draw = np.random.default_rng(12)
    where = {f"{n:03}": (float(draw.uniform(-10, -7)), float(draw.uniform(-50, -47))) for n in range(40)}
    where["001"] = where["000"]  # two at one position
    rows = []
    for place, (lat, lon) in where.items():
        near = math.hypot(lat - where["005"][0], lon - where["005"][1]) < 0.5
        for month in range(14):
            rate = 4 * (3 if planted and near and month in (6, 7, 8) else 1)
            y = int(draw.poisson(rate))
            if y:
                rows.append((place, lat, lon, datetime.date(2023 + month // 12, month % 12 + 1, 1), y))
    return where, rows


def by_hand(where, rows):
    """Every cylinder, then the best one again and again."""
    km = lambda a, b: round(2 * clusters.EARTH_RADIUS_KM * math.asin(math.sqrt(
        math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
        * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)), 9)
    counts = {(place, month.year * 12 + month.month): y for place, _, _, month, y in rows}
    months = range(min(m for _, m in counts), max(m for _, m in counts) + 1)
    total = sum(counts.values())
    found = []
    for centre in where:
        for radius in sorted({km(where[centre], at) for at in where.values() if km(where[centre], at) <= 100}):
            members = [place for place in where if km(where[centre], where[place]) <= radius]
            own = {m: sum(counts.get((place, m), 0) for place in members) for m in months}
            for length in range(1, 7):
                for first in months[:len(months) - length + 1]:
                    window = range(first, first + length)
                    c = sum(own[m] for m in window)
                    e = sum(own.values()) * sum(y for (_, m), y in counts.items() if m in window) / total
                    if c > e:
                        score = c * math.log(c / e) + (total - c) * math.log((total - c) / (total - e))
                        found.append((-round(score, 9), len(members), length, first, centre, frozenset(members), c, radius))
    taken, best = set(), []
    for cylinder in sorted(found, key=lambda one: one[:5]):
        if not cylinder[5] & taken:
            taken |= cylinder[5]
            best.append(cylinder)
    return best


def test_equals_all_cylinders(spark, monkeypatch):
    monkeypatch.setattr(clusters, "DEALS", 80)
    where, rows = made_up(planted=True)
    found = find_clusters(spark.createDataFrame(rows, SCHEMA)).collect()
    want = by_hand(where, rows)
    assert [(row.centre, row.municipalities, row.first_month.year * 12 + row.first_month.month, row.cases)
            for row in found] == [(one[4], one[1], one[3], one[6]) for one in want]
    assert all(abs(row.score + one[0]) < 1e-6 and row.radius_km == one[7] for row, one in zip(found, want))
    assert found[0].p_value < 0.05 and found[0].first_month == datetime.date(2023, 7, 1)
    assert sorted(row.p_value for row in found) == [row.p_value for row in found]


def test_no_cluster_without_cause(spark, monkeypatch):
    monkeypatch.setattr(clusters, "DEALS", 80)
    _, rows = made_up(planted=False)
    assert find_clusters(spark.createDataFrame(rows, SCHEMA)).collect()[0].p_value > 0.05
    assert find_clusters(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("y", [1, 5])
def test_a_single_count(spark, monkeypatch, y):
    monkeypatch.setattr(clusters, "DEALS", 8)
    one = spark.createDataFrame([("000001", 1.0, 1.0, datetime.date(2023, 1, 1), y)], SCHEMA)
    assert find_clusters(one).count() == 0  # all cases lie in its only month
