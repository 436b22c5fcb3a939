"""What is still to be requested from the weather service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.plans.inputs import prepared_cases, source
from sentinela.plans.weather import attach_station, station_map


def unfetched_periods(needed: DataFrame, fetches: DataFrame) -> DataFrame:
    """The longest runs of days that no fetch covers, inside each station's span.

    ``needed`` has one row per station with first_day and last_day; ``fetches``
    has station_id, period_start and period_end, in any number and overlap.  A day
    before and one after the span stand in as fetched, so that every gap lies
    between a fetch and the furthest end of those that start before it."""
    spans = needed.select("station_id", "first_day", "last_day")
    inside = fetches.select("station_id", "period_start", "period_end").distinct().where(
        "period_start <= period_end").join(spans, "station_id").where(
        "period_start <= last_day AND period_end >= first_day").select(
        "station_id", F.greatest("period_start", "first_day").alias("start"), F.least("period_end", "last_day").alias("end"))
    edges = [spans.select("station_id", day.alias("start"), day.alias("end"))
             for day in (F.date_sub("first_day", 1), F.date_add("last_day", 1))]
    earlier = Window.partitionBy("station_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = inside.union(edges[0]).union(edges[1]).withColumn("reached", F.max("end").over(earlier))
    return covered.where(F.datediff("start", "reached") > 1).select(
        "station_id", F.date_add("reached", 1).alias("period_start"), F.date_sub("start", 1).alias("period_end"),
        (F.datediff("start", "reached") - 1).cast("long").alias("days"))


def plan_weather_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station periods that cases need and nobody has fetched, with their cases.

    A station needs every day from its first to its last case.  Once each row is
    fetched, the list is empty."""
    src = source(spark, data_dir)
    cases = prepared_cases(src)
    assigned = station_map(cases, src.stations())
    needed = assigned.groupBy("station_id").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    fetches = src.weather_fetches().withColumns({name: F.to_date(name) for name in ("period_start", "period_end")})
    gaps = unfetched_periods(needed, fetches)
    daily = attach_station(cases.where("data_notificacao IS NOT NULL"), assigned).where("station_id IS NOT NULL").groupBy(
        "station_id", F.col("data_notificacao").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    waiting = gaps.join(daily, "station_id").where("day BETWEEN period_start AND period_end").groupBy(
        "station_id", "period_start").agg(F.sum("n").alias("cases"))
    return gaps.join(waiting, ["station_id", "period_start"], "left").select(
        "station_id", "period_start", "period_end", "days", F.coalesce("cases", F.lit(0)).alias("cases"))
