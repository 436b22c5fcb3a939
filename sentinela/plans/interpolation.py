"""Weather of a case from several stations around it.

The nearest station may be silent on the day, or lack one of the measures.  Here
each measure comes from the three nearest stations that have a value on that
very day, weighted by the inverse square of their distance.

The search runs on distinct places and days, not on cases.  It looks at the
nearest few stations first; only places and days that still lack values, though
some station has them, look at more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.functions.columns import is_finite_position
from sentinela.operators.joins import bounded_broadcast
from sentinela.operators.lineage import stored
from sentinela.operators.nearest import nearest_stations
from sentinela.operators.weather import validate_observations
from sentinela.plans.inputs import prepared_cases, source
from sentinela.plans.weather import POSITION, place_days
from sentinela.sources.sinks import write_table

#: Stations that a measure is taken from.
STATIONS = 3
_FIRST_LOOK = 8
#: Pairs of place and station, and observations, that one task sorts and groups.
_ROWS_IN_A_TASK = 500_000
#: A station this near speaks for the place alone.
_SAME_PLACE_KM = 0.001
PLACE_DAY = [*POSITION, "data_notificacao"]
_MEASURES = {"tavg": ("temperatura_media", "temperature_km"), "prcp": ("precipitacao", "rain_km")}


def _nearest_values(measure: str) -> Column:
    return F.slice(F.filter("seen", lambda s: s[measure].isNotNull()), 1, STATIONS)


def _weighted(near: Column) -> Column:
    weight = lambda s: 1 / (s["distance_km"] * s["distance_km"])
    add = lambda value: F.aggregate(F.transform(near, value), F.lit(0.0), lambda total, x: total + x)
    first = F.get(near, F.lit(0))
    return F.when(first["distance_km"] < _SAME_PLACE_KM, first["value"]).otherwise(
        F.try_divide(add(lambda s: s["value"] * weight(s)), add(weight)))


def _values_near(places: DataFrame, near: DataFrame, days: DataFrame, tasks: int) -> DataFrame:
    """``places`` with ``seen``, that day's values of the stations in ``near``, nearest first.

    A station's values reach the places through a window over station and day.  A
    join would shuffle every pair of place and station by station, and the grouping
    again by place; here all rows lie together by day, which serves both.  A day
    has at most a few rows for each place, whatever the number of cases."""
    pairs = places.join(near, POSITION, "left")
    values = days.select("station_id", "data_notificacao", F.struct("tavg", "prcp").alias("value"))
    rows = pairs.unionByName(values, allowMissingColumns=True).repartition(tasks, "data_notificacao")
    here = F.max("value").over(Window.partitionBy("data_notificacao", "station_id"))
    found = rows.withColumn("here", here).where(F.col("value").isNull())
    return found.groupBy(*places.columns).agg(F.sort_array(F.collect_list(F.when(F.col("here").isNotNull(), F.struct(
        "rank", "distance_km", "here.tavg", "here.prcp")))).alias("seen"))


def interpolated_weather(places: DataFrame, stations: DataFrame, observations: DataFrame) -> DataFrame:
    """``places`` (position and day, once each) with both measures and the
    distance to the nearest station taken; NULL if no station has a value that day."""
    days = stored(observations.select("station_id", F.col("obs_date").alias("data_notificacao"), "tavg", "prcp")
                  .where("tavg IS NOT NULL OR prcp IS NOT NULL").dropna(subset=["station_id", "data_notificacao"]))
    usable = stations.where(is_finite_position("latitude", "longitude"))
    reporting = stored(usable.join(days.select("station_id").distinct(), "station_id", "left_semi"))
    known = stored(days.join(reporting, "station_id", "left_semi").groupBy("data_notificacao").agg(
        *[F.least(F.count(m), F.lit(STATIONS)).alias(f"most_{m}") for m in _MEASURES]))
    left = stored(places.sortWithinPartitions(*POSITION))  # equal stations in a row make small shuffle files
    number, look, done = reporting.count(), _FIRST_LOOK, []
    observed, wanted = days.count(), left.count()
    while True:
        near = nearest_stations(left, reporting, look)
        if look == _FIRST_LOOK:
            near = bounded_broadcast(near)
        tasks = 1 + (observed + wanted * min(look, number)) // _ROWS_IN_A_TASK
        seen = _values_near(left, near, days, tasks).join(known, "data_notificacao", "left")
        found = stored(seen.select(*left.columns, *[_nearest_values(m).alias(m) for m in _MEASURES],
                                   *[F.coalesce(f"most_{m}", F.lit(0)).alias(f"most_{m}") for m in _MEASURES]))
        lacking = reduce(Column.__or__, [F.size(m) < F.col(f"most_{m}") for m in _MEASURES])
        last = look >= number
        done.append(found if last else found.where(~lacking))
        left = found.where(lacking).select(*left.columns)
        wanted = 0 if last else left.count()
        if not wanted:
            break
        look *= 4
    columns = []
    for measure, (value, distance) in _MEASURES.items():
        near = F.transform(measure, lambda s: F.struct(s["distance_km"].alias("distance_km"), s[measure].alias("value")))
        columns += [_weighted(near).alias(value), F.get(measure, F.lit(0))["distance_km"].alias(distance)]
    return reduce(DataFrame.unionByName, done).select(*places.columns, *columns)


def interpolate_case_weather(spark: SparkSession, data_dir: str, table: str = "casos_com_clima_interpolado") -> DataFrame:
    """Weather of every place and day with cases, from up to three stations.

    Also writes all prepared cases with these two measures to ``table``.  Fails
    before that if a station has two different observations for one day."""
    src = source(spark, data_dir)
    observations = validate_observations(src.weather_fetches())
    cases = prepared_cases(src)
    places = place_days(cases).where(is_finite_position(*POSITION))
    weather = stored(interpolated_weather(places, src.stations(), observations))
    write_table(cases.join(weather.select(*PLACE_DAY, "temperatura_media", "precipitacao"), PLACE_DAY, "left")
                .select(*cases.columns, "temperatura_media", "precipitacao"), table)
    return weather.select(*PLACE_DAY, "cases", "temperatura_media", "temperature_km", "precipitacao", "rain_km")
