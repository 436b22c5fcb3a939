"""Hospitalisation risk factors and outbreak risk on small made-up rows."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date

from sentinela.plans.risk import FACTORS, outbreak_months, outbreak_risk, risk_factors

CASES = "faixa_etaria string, sexo string, gestante int, regiao string, hospitalised boolean"
COUNTS = "id_municipio string, Mes date, y long"
WEATHER = "id_municipio string, Mes date, tavg_mean double, prcp_total double"


def month(k: int) -> date:
    return date(2020 + k // 12, k % 12 + 1, 1)


def test_effects_solve_the_penalised_model(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["0-9", "80+"]), draw.choice("MF"), draw.choice([None, 5, 6]), draw.choice([None, "Sul"]))
            for _ in range(400)]
    rows = [(*row, draw.random() < (0.6 if row[0] == "80+" else 0.2)) for row in rows]
    found = {(r.factor, r.level): r for r in risk_factors(spark.createDataFrame(rows, CASES)).collect()}
    assert len(found) == 9 and sum(r.cases for r in found.values()) == 4 * len(rows)
    levels = [[(name, None if value is None else str(value)) for name, value in zip(FACTORS, row)] for row in rows]
    effects = [sum(math.log(found[key].odds_ratio) for key in keys) for keys in levels]
    low, high = -20.0, 20.0
    for _ in range(80):  # the intercept makes expected and seen totals equal
        middle = (low + high) / 2
        expected = [1 / (1 + math.exp(-middle - effect)) for effect in effects]
        low, high = (middle, high) if sum(expected) < sum(row[-1] for row in rows) else (low, middle)
    for key, row in found.items():
        here = sum(p for p, keys in zip(expected, levels) if key in keys)
        assert math.isclose(row.hospitalised - here, math.log(row.odds_ratio), abs_tol=1e-5)


def test_no_odds_ratio_without_both_outcomes(spark):
    rows = spark.createDataFrame([("0-9", "M", 6, None, True)] * 3, CASES)
    assert {(r.cases, r.hospitalised, r.odds_ratio) for r in risk_factors(rows).collect()} == {(3, 3, None)}
    assert risk_factors(rows.limit(0)).count() == 0


def test_outbreak_months_match_brute_force(spark):
    draw = random.Random(8)
    series = {"a": [0, 2] * 6 + [3, 0, 9], "b": [draw.choice([0, 0, 1, 4, 30]) for _ in range(15)], "c": [0] * 14 + [1]}
    counts = spark.createDataFrame([(m, month(k), y) for m, ys in series.items() for k, y in enumerate(ys) if y], COUNTS)
    first = min(k for ys in series.values() for k, y in enumerate(ys) if y)
    rows = {(r.id_municipio, r.Mes): r for r in outbreak_months(counts).collect()}
    assert len(rows) == 3 * (16 - first)
    for m, ys in series.items():
        for k in range(first, 16):
            row, before = rows[m, month(k)], ys[max(first, k - 12):k]
            want = statistics.mean(before) + 2 * statistics.pstdev(before) if len(before) == 12 else None
            assert row.threshold is None if want is None else math.isclose(row.threshold, want, abs_tol=1e-9)
            if k == 15:
                assert row.y is None and row.outbreak is None
            else:
                assert row.outbreak == (want is not None and ys[k] > want + 1e-9)


def test_a_tie_with_the_threshold_is_no_outbreak(spark):
    # Mean 1 and deviation 1 over twelve months, so the threshold is exactly 3.
    ys = [2, 0] * 6 + [3]
    counts = spark.createDataFrame([("a", month(k), y) for k, y in enumerate(ys) if y], COUNTS)
    row = outbreak_months(counts).where(f"Mes = DATE'{month(12)}'").first()
    assert (row.threshold, row.outbreak) == (3.0, False)


def test_risk_learns_the_season(spark):
    draw = random.Random(1)
    rows = [(f"m{n}", month(k), 40 if k % 12 == 3 and draw.random() < 0.7 else draw.choice([1, 2, 3]))
            for n in range(30) for k in range(48)]
    counts, weather = spark.createDataFrame(rows, COUNTS), spark.createDataFrame([], WEATHER)
    found = outbreak_risk(counts, weather).collect()
    assert len(found) == 30 * 13 and all(0 <= r.risk <= 1 for r in found)
    average = lambda rows: statistics.mean(r.risk for r in rows)
    assert average([r for r in found if r.outbreak]) > 3 * average([r for r in found if r.outbreak is False])


def test_risk_without_outbreaks_or_counts(spark):
    weather = spark.createDataFrame([], WEATHER)
    steady = spark.createDataFrame([("a", month(k), 5) for k in range(30)], COUNTS)
    assert {r.risk for r in outbreak_risk(steady, weather).collect()} == {None}
    assert outbreak_risk(steady.limit(0), weather).count() == 0
