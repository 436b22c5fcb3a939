"""Stage jobs that write tables: replace, merge schema, stop on failure."""

from __future__ import annotations

import os
import uuid

import pytest

from sentinela.operators.weather import NoWeatherError
from sentinela.plans import stages
from sentinela.plans.inputs import source

TABLES = ("notif_2022", "notif_2023", "notif_2024", "notif_2025", "municipalities", "states",
          "stations", "weather_fetches")


def names() -> stages.StageTables:
    tag = uuid.uuid4().hex[:8]
    return stages.StageTables(f"prep_{tag}", f"enr_{tag}", f"fc_{tag}")


def rows(spark, table):
    return sorted(map(repr, spark.table(table).collect()))


def test_refresh_is_idempotent(spark, small):
    t = names()
    first = stages.refresh_all(source(spark, small), t)
    before = {n: rows(spark, n) for n in (t.prepared, t.enriched, t.forecast)}
    assert first.count() == 24
    assert spark.table(t.prepared).count() == spark.table(t.enriched).count()
    stages.refresh_all(source(spark, small), t)
    assert {n: rows(spark, n) for n in (t.prepared, t.enriched, t.forecast)} == before


def test_failing_stage_leaves_tables(spark, small, scratch):
    t = names()
    stages.refresh_all(source(spark, small), t)
    before = {n: rows(spark, n) for n in (t.enriched, t.forecast)}
    bad = f"{scratch}/no_weather_{uuid.uuid4().hex[:6]}"
    os.makedirs(bad)
    for name in TABLES[:-1]:
        os.symlink(f"{small}/{name}.parquet", f"{bad}/{name}.parquet")
    fetches = spark.read.parquet(f"{small}/weather_fetches.parquet")
    fetches.limit(0).write.parquet(f"{bad}/weather_fetches.parquet")
    with pytest.raises(NoWeatherError):
        stages.refresh_all(source(spark, bad), t)
    assert {n: rows(spark, n) for n in (t.enriched, t.forecast)} == before


def test_rows_written_are_reported(spark, small, capsys):
    t = names()
    stages.prepare(source(spark, small), t.prepared)
    written = stages.enrich(source(spark, small), t.prepared, t.enriched)
    assert f"{t.enriched}: {written.count()} rows written" in capsys.readouterr().out
