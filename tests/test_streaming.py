"""Streaming jobs: any batch split, restart from checkpoint, late rows."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sentinela.plans import series
from sentinela.plans.inputs import PREPARE_CASES_SQL, geography, prepared_cases, source
from sentinela.plans.weather import daily_weather_observations
from sentinela.sources.tables import EXTRACT_YEARS, extract_name
from sentinela.streaming.cases import read_latest_counts, start_prepare, start_regional_counts
from sentinela.streaming.weather import read_observations, start_observations

from compare import assert_same, duck


def split_extracts(spark, data_dir, target, parts=3, late_share=0.3):
    """Writes each extract as several files: an early part now, a late part
    (the rows entered last) returned for writing later."""
    late = {}
    for year in EXTRACT_YEARS:
        df = spark.read.parquet(f"{data_dir}/{extract_name(year)}.parquet")
        df = df.withColumn("_late", F.rand(seed=year) < late_share)
        path = f"{target}/{extract_name(year)}"
        df.where(~F.col("_late")).drop("_late").repartition(parts).write.parquet(f"{path}/early")
        late[year] = (df.where(F.col("_late")).drop("_late"), f"{path}/late")
    return {y: f"{target}/{extract_name(y)}" for y in EXTRACT_YEARS}, late


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_prepare_and_counts_survive_restart(spark, small, scratch):
    base = f"{scratch}/stream_{uuid.uuid4().hex[:6]}"
    paths, late = split_extracts(spark, small, f"{base}/in")
    glob = {y: f"{p}/*/*.parquet" for y, p in paths.items()}
    geo = geography(source(spark, small))
    run(start_prepare(spark, glob, geo, f"{base}/prepared", f"{base}/ck1", max_files_per_trigger=2))
    run(start_regional_counts(spark, glob, geo, f"{base}/counts", f"{base}/ck2", max_files_per_trigger=2))
    for df, path in late.values():
        df.repartition(2).write.parquet(path)
    run(start_prepare(spark, glob, geo, f"{base}/prepared", f"{base}/ck1", max_files_per_trigger=3))
    run(start_regional_counts(spark, glob, geo, f"{base}/counts", f"{base}/ck2", max_files_per_trigger=3))
    run(start_prepare(spark, glob, geo, f"{base}/prepared", f"{base}/ck1"))
    con = duck(small)
    assert_same(spark.read.parquet(f"{base}/prepared"), con, PREPARE_CASES_SQL)
    counts = read_latest_counts(spark, f"{base}/counts")
    assert_same(counts, con, series.REGIONAL_MONTHLY_COUNTS_SQL)


def test_weather_stream_dedupes_and_stops_on_conflict(spark, small, scratch):
    base = f"{scratch}/wstream_{uuid.uuid4().hex[:6]}"
    fetches = spark.read.parquet(f"{small}/weather_fetches.parquet")
    fetches.repartition(4).write.parquet(f"{base}/in/a")
    run(start_observations(spark, f"{base}/in/*/*.parquet", f"{base}/obs", f"{base}/ck", max_files_per_trigger=1))
    # The same fetches again, as a late re-fetch: nothing new is written.
    fetches.coalesce(1).write.parquet(f"{base}/in/b")
    run(start_observations(spark, f"{base}/in/*/*.parquet", f"{base}/obs", f"{base}/ck"))
    got = read_observations(spark, f"{base}/obs")
    want = daily_weather_observations(spark, small).drop("fetches")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # A made-up re-fetch reporting a different temperature for a stored day.
    changed = fetches.limit(1).withColumn(
        "days", F.transform("days", lambda d: d.withField("tavg", F.lit(99.5))))
    changed.write.parquet(f"{base}/in/c")
    query = start_observations(spark, f"{base}/in/*/*.parquet", f"{base}/obs", f"{base}/ck")
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()


def test_enrichment_stream_survives_restart(spark, small, scratch):
    from sentinela.operators.nearest import nearest_station
    from sentinela.operators.weather import daily_observations
    from sentinela.plans.weather import POSITION, attach_weather
    from sentinela.streaming.weather import read_enriched, start_enrichment

    base = f"{scratch}/estream_{uuid.uuid4().hex[:6]}"
    src = source(spark, small)
    prepared = prepared_cases(src).withColumn("_late", F.rand(seed=3) < 0.4)
    # One position with undated cases alone: they get its station all the same.
    prepared = prepared.unionByName(prepared.where("lat_municipio IS NOT NULL").limit(1).withColumns(
        {"data_notificacao": F.lit(None).cast("date"), "lat_municipio": F.lit(-1.25), "_late": F.lit(False)}))
    early = prepared.where(~F.col("_late") | F.col("data_notificacao").isNull()).drop("_late")
    late = prepared.where(F.col("_late") & F.col("data_notificacao").isNotNull()).drop("_late")
    early.repartition(3).write.parquet(f"{base}/in/early")
    obs = daily_observations(src.weather_fetches())
    glob = f"{base}/in/*/*.parquet"
    run(start_enrichment(spark, glob, src.stations(), obs, f"{base}/out", f"{base}/ck", max_files_per_trigger=1))
    late.repartition(2).write.parquet(f"{base}/in/late")
    run(start_enrichment(spark, glob, src.stations(), obs, f"{base}/out", f"{base}/ck", max_files_per_trigger=1))
    run(start_enrichment(spark, glob, src.stations(), obs, f"{base}/out", f"{base}/ck"))
    cases = prepared.drop("_late")
    want = attach_weather(cases, nearest_station(cases, src.stations()), obs)
    got = read_enriched(spark, f"{base}/out")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert got.where("lat_municipio = -1.25 AND station_id IS NOT NULL").count() == 1


def test_enrichment_stream_keeps_no_copy_of_a_batch(spark, small, scratch, monkeypatch):
    from sentinela.operators.weather import daily_observations
    from sentinela.streaming import weather

    base, kept, enrich = f"{scratch}/kept_{uuid.uuid4().hex[:6]}", [], weather.enrich_batch

    def watched(cases, *tables):
        kept.append(cases.storageLevel.useMemory or cases.storageLevel.useDisk)
        return enrich(cases, *tables)

    monkeypatch.setattr(weather, "enrich_batch", watched)
    src = source(spark, small)
    prepared_cases(src).limit(20).write.parquet(f"{base}/in")
    run(weather.start_enrichment(spark, f"{base}/in", src.stations(), daily_observations(src.weather_fetches()),
                                 f"{base}/out", f"{base}/ck"))
    assert kept == [False] and weather.read_enriched(spark, f"{base}/out").count() == 20
