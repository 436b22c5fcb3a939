"""Flattening weather fetches and attaching weather to cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from sentinela.operators.weather import (
    ConflictingObservationError,
    NoWeatherError,
    daily_observations,
    validate_observations,
)
from sentinela.plans.weather import attach_weather

FETCH_SCHEMA = ("fetch_id bigint, station_id string, fetched_at timestamp_ntz, period_start date, "
                "period_end date, days array<struct<time: timestamp_ntz, tavg: double, tmin: double, "
                "tmax: double, prcp: double>>")


def day(d, tavg, prcp=0.0, tmin=10.0, tmax=20.0):
    return (datetime.datetime(2024, 1, d), tavg, tmin, tmax, prcp)


def fetches(spark, rows):
    """Made-up fetch rows for the tests: (station, days) pairs."""
    t0 = datetime.datetime(2024, 2, 1)
    data = [(i, sid, t0, datetime.date(2024, 1, 1), datetime.date(2024, 1, 31), days)
            for i, (sid, days) in enumerate(rows)]
    return spark.createDataFrame(data, FETCH_SCHEMA)


def test_flatten_dedupe_and_nan(spark):
    f = fetches(spark, [("S1", [day(1, 25.0), day(2, float("nan"), prcp=float("nan"))]),
                        ("S1", [day(2, float("nan"), prcp=None), day(3, 24.0)]),
                        ("S2", []),
                        ("S3", None)])
    rows = {(r.station_id, r.obs_date.day): r for r in daily_observations(f).collect()}
    assert set(rows) == {("S1", 1), ("S1", 2), ("S1", 3)}
    assert rows[("S1", 2)].tavg is None and rows[("S1", 2)].prcp is None
    assert rows[("S1", 2)].fetches == 2
    assert rows[("S1", 1)].fetches == 1


def test_conflicting_observations_fail(spark):
    f = fetches(spark, [("S1", [day(1, 25.0)]), ("S1", [day(1, 26.0)])])
    with pytest.raises(Exception, match="conflicting"):
        daily_observations(f).collect()
    with pytest.raises(ConflictingObservationError):
        validate_observations(f)


def test_no_weather_fails(spark):
    with pytest.raises(NoWeatherError):
        validate_observations(fetches(spark, [("S1", [])]))


def test_same_day_only_and_row_count(spark):
    f = fetches(spark, [("S1", [day(1, 25.0), day(3, float("nan"))])])
    obs = daily_observations(f)
    cases = spark.createDataFrame(
        [(1.0, 1.0, datetime.date(2024, 1, 1))] * 2 + [(1.0, 1.0, datetime.date(2024, 1, 2)),
                                                        (1.0, 1.0, datetime.date(2024, 1, 3)),
                                                        (None, 1.0, datetime.date(2024, 1, 1))],
        "lat_municipio double, lon_municipio double, data_notificacao date")
    for c in ("ano_notificacao", "nome_municipio", "uf", "nome_estado", "regiao", "sexo",
              "classificacao_final", "criterio_confirmacao", "foi_hospitalizado", "evolucao_caso",
              "resultado_sorologia", "resultado_chik_1", "resultado_chik_2"):
        cases = cases.withColumn(c, F.lit(None).cast("string"))
    for c in ("idade", "gestante", "e_doenca_trabalho", "suspeita_clinica_chik", "id_uf_infeccao"):
        cases = cases.withColumn(c, F.lit(None).cast("int"))
    for c in ("data_investigacao", "data_sorologia", "data_chik_s1", "data_chik_s2"):
        cases = cases.withColumn(c, F.lit(None).cast("date"))
    assigned = spark.createDataFrame([(1.0, 1.0, "S1")], "lat_municipio double, lon_municipio double, station_id string")
    out = attach_weather(cases, assigned, obs).collect()
    assert len(out) == 5
    temps = sorted((r.data_notificacao.day, r.station_id, r.temperatura_media) for r in out
                   if r.lat_municipio is not None)
    assert temps == [(1, "S1", 25.0), (1, "S1", 25.0), (2, "S1", None), (3, "S1", None)]
    assert [r.station_id for r in out if r.lat_municipio is None] == [None]
