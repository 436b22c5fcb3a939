"""How many weeks after warm or wet weather cases rise.

Case counts and weather both follow place and season, which alone would
correlate them.  So both are compared with their mean at the same station in
the same week of other years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.operators.cases import is_confirmed
from sentinela.operators.lineage import stored
from sentinela.operators.weather import daily_observations
from sentinela.plans.inputs import prepared_cases, source
from sentinela.plans.weather import attach_station, station_map

MOST_WEEKS = 16
#: Squared deviations below this share of the squares are rounding.
_ROUNDING = 1e-20


def _week(day: str) -> Column:
    return F.to_date(F.date_trunc("week", F.col(day)))


def lag_correlations(cases: DataFrame, observations: DataFrame, most_weeks: int = MOST_WEEKS) -> DataFrame:
    """Correlation of weekly cases with the weather 0 to ``most_weeks`` weeks before.

    ``cases`` has a row per case with station_id and data_notificacao.  Stations
    count in every week from the first to the last with any case, whether or not
    they had one.  One row per lag, its correlations NULL where a side is constant."""
    counts = stored(cases.groupBy("station_id", _week("data_notificacao").alias("week")).agg(F.count(F.lit(1)).alias("n")))
    # One row: the first and last week of all.
    span = counts.agg(F.min("week").alias("first"), F.max("week").alias("last")).where("first IS NOT NULL")
    weeks = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    grid = counts.select("station_id").distinct().crossJoin(F.broadcast(weeks)).join(
        counts, ["station_id", "week"], "left")
    weekly = observations.groupBy("station_id", _week("obs_date").alias("weather_week")).agg(
        F.avg("tavg").alias("temperature"), F.avg("prcp").alias("rain"))
    lags = F.sequence(F.lit(0), F.lit(most_weeks))
    pairs = grid.select("station_id", "week", F.log1p(F.coalesce("n", F.lit(0))).alias("y"),
                        F.explode(lags).alias("lag_weeks")).withColumn(
        "weather_week", F.date_sub("week", F.col("lag_weeks") * 7)).join(weekly, ["station_id", "weather_week"])
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("x")) for name in ("temperature", "rain")])
    each = pairs.select("station_id", "week", "lag_weeks", "y", F.inline(measures)).where("x IS NOT NULL")
    usual = Window.partitionBy("lag_weeks", "measure", "station_id", F.weekofyear("week"))
    apart = each.select("lag_weeks", "measure", "x", "y", (F.col("x") - F.avg("x").over(usual)).alias("dx"),
                        (F.col("y") - F.avg("y").over(usual)).alias("dy"))
    square = lambda name: F.sum(F.col(name) * F.col(name))
    sums = apart.groupBy("lag_weeks", "measure").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.col("dx") * F.col("dy")).alias("xy"), square("dx").alias("xx"),
        square("dy").alias("yy"), (square("x") * _ROUNDING).alias("x0"), (square("y") * _ROUNDING).alias("y0"))
    r = F.when((F.col("xx") > F.col("x0")) & (F.col("yy") > F.col("y0")), F.col("xy") / F.sqrt(F.col("xx") * F.col("yy")))
    of = lambda measure, value: F.max(F.when(F.col("measure") == measure, value))
    result = sums.groupBy("lag_weeks").agg(
        of("temperature", F.col("pairs")).alias("temperature_pairs"), of("temperature", r).alias("corr_temperature"),
        of("rain", F.col("pairs")).alias("rain_pairs"), of("rain", r).alias("corr_rain"))
    every = cases.sparkSession.range(most_weeks + 1).select(F.col("id").cast("int").alias("lag_weeks"))
    return every.join(result, "lag_weeks", "left").fillna(0, ["temperature_pairs", "rain_pairs"])


def weather_lag_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of confirmed cases with earlier weather at their station, by lag."""
    src = source(spark, data_dir)
    cases = prepared_cases(src)
    confirmed = attach_station(cases.where(is_confirmed()), station_map(cases, src.stations()))
    return lag_correlations(confirmed.where("station_id IS NOT NULL AND data_notificacao IS NOT NULL"),
                            daily_observations(src.weather_fetches()))
