"""Approximate answers stay within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sentinela.plans import reports, weather
from sentinela.plans.inputs import confirmed_cases, municipal_cases, source


def test_active_municipalities_close_to_exact(spark, odd):
    approx = {(r.regiao, r.Mes): r.municipalities
              for r in reports.approx_active_municipalities(spark, odd).collect()}
    cases = municipal_cases(source(spark, odd), confirmed_only=True).where(
        F.col("data_notificacao").isNotNull())
    exact = {(r.regiao, r.Mes): r.n for r in cases.groupBy(
        "regiao", F.trunc("data_notificacao", "month").alias("Mes")).agg(
        F.count_distinct("id_municipio").alias("n")).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_age_quantiles_within_rank_bound(spark, odd):
    got = {r.regiao: r for r in reports.age_quantiles_by_region(spark, odd).collect()}
    ages = (confirmed_cases(source(spark, odd)).where(F.col("idade").between(0, 120))
            .groupBy("regiao").agg(F.sort_array(F.collect_list("idade")).alias("a")).collect())
    for row in ages:
        values, n = row.a, len(row.a)
        r = got[row.regiao]
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_approximate_station_bound(spark, odd):
    exact = {(r.lat_municipio, r.lon_municipio): r.distance_km
             for r in weather.nearest_station(spark, odd).collect()}
    approx = weather.approx_nearest_station(spark, odd).collect()
    assert {(r.lat_municipio, r.lon_municipio) for r in approx} == set(exact)
    for r in approx:
        assert r.distance_km <= 1.01 * exact[(r.lat_municipio, r.lon_municipio)] + 1.0 + 1e-9
