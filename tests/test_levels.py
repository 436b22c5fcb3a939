"""Forecasts at all levels on made-up counts with a known season."""

from __future__ import annotations

import datetime
from collections import defaultdict

import numpy as np
import pytest

from sentinela.plans.levels import forecast_levels, seasonal_counts

SCHEMA = "id_municipio string, uf string, regiao string, Mes date, y long"
MONTHS = [datetime.date(2020 + n // 12, n % 12 + 1, 1) for n in range(60)]
PLACES = {f"{n:06}": (f"U{n % 7}" if n % 7 else None, f"R{n % 3}" if n % 3 else None) for n in range(90)}


@pytest.fixture(scope="module")
def made_up():
    draw = np.random.default_rng(11)
    size = draw.lognormal(1.5, 1.2, len(PLACES))
    year = draw.normal(1, 0.2, 5)
    return {(place, month): int(draw.poisson(size[n] * year[month.year - 2020] * (1.2 + np.sin(month.month / 2 + n % 3))))
            for n, place in enumerate(PLACES) for month in MONTHS[:48]}


def table(spark, counts):
    return spark.createDataFrame([(place, *PLACES[place], month, y) for (place, month), y in counts.items() if y], SCHEMA)


def test_equals_shares_of_the_regions_season(spark, made_up):
    known, wanted = MONTHS[:30], MONTHS[30:42]
    found = {(row.id_municipio, row.Mes): row.predicted for row in
             seasonal_counts(table(spark, made_up), known, wanted).collect()}
    total = lambda keep: sum(y for (place, month), y in made_up.items() if month in known and keep(place, month))
    for place in list(PLACES)[:12]:
        region = lambda other: PLACES[other][1] == PLACES[place][1]
        for month in wanted:
            same = total(lambda other, when: region(other) and when.month == month.month)
            times = sum(when.month == month.month for when in known)
            share = total(lambda other, _: other == place) / total(lambda other, _: region(other))
            assert abs(found.get((place, month), 0) - share * same / times) < 1e-9


def test_levels_add_up_and_ranges_hold(spark, made_up):
    rows = forecast_levels(table(spark, made_up)).collect()
    assert len(rows) == len({(row.level, row.area, row.Mes) for row in rows})
    sums = defaultdict(float)
    for row in rows:
        sums[row.level, row.Mes] += row.predicted
        assert 0 <= row.lower <= row.predicted <= row.upper
        assert (row.y is None) == (row.Mes > MONTHS[47])
    for (level, month), value in sums.items():
        assert abs(value - sums["pais", month]) < 1e-6 * value
    assert len({month for _, month in sums}) == 36
    held = [row for row in rows if row.y is not None]
    assert all(row.y == made_up[row.area, row.Mes] for row in held if row.level == "municipio")
    assert 0.75 <= np.mean([row.lower <= row.y <= row.upper for row in held]) <= 0.99


def test_short_and_empty_series(spark):
    one = spark.createDataFrame([("000001", None, None, MONTHS[3], 4)], SCHEMA)
    rows = forecast_levels(one).collect()
    assert sum(row.y or 0 for row in rows if row.level == "pais") == 4
    assert {row.predicted for row in rows if row.level == "pais" and row.y is None} == {4.0}
    assert forecast_levels(one.limit(0)).count() == 0
