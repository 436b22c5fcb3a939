"""Forecasts for municipalities, states, regions and the nation that add up.

Counts follow a seasonal model fitted to all municipalities at once: a place's
share of its region's cases times the region's usual count in that calendar
month.  This is the maximum-likelihood fit of a Poisson regression on place and
region's month, whose sums have a closed form, so it takes two aggregations and
never goes below zero.  Larger areas are the sums of their municipalities.

Ranges allow for chance, for how far the areas of a level were off in the year
before, and for strong and weak years of the disease.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.columns import month_of_year
from sentinela.operators.lineage import stored
from sentinela.operators.seasonal import monthly_counts
from sentinela.plans.inputs import municipal_cases, source
from sentinela.sources.sinks import write_table

HELD_OUT, AHEAD = 12, 24
#: Standard deviation between years, as a share: a few years can't show it.
YEAR_SPREAD = 0.3
#: Between minus and plus this many standard deviations lie 80% of a normal distribution.
_EIGHTY = 1.2816
_PLACE = ["id_municipio", "uf", "regiao"]


def _months(first: datetime.date, number: int) -> list[datetime.date]:
    start = first.year * 12 + first.month - 1
    return [datetime.date(month // 12, month % 12 + 1, 1) for month in range(start, start + number)]


def seasonal_counts(counts: DataFrame, known: list[datetime.date], wanted: list[datetime.date]) -> DataFrame:
    """Predicted cases of every municipality in the months ``wanted`` from its
    counts in the consecutive months ``known``; months without a row count as 0."""
    spark = counts.sparkSession
    past = counts.where(F.col("Mes").between(known[0], known[-1])) if known else counts.limit(0)
    times = spark.createDataFrame([(float(m), float(sum(month.month == m for month in known)), float(len(known) or 1))
                                   for m in range(1, 13)], "m double, times double, months double")
    by_month = past.groupBy("regiao", month_of_year("Mes").alias("m")).agg(F.sum("y").alias("y"))
    regions = past.groupBy("regiao").agg(F.sum("y").alias("total"))
    # A calendar month that was never observed gets the region's average month.
    usual = regions.crossJoin(F.broadcast(times)).join(
        by_month.withColumnRenamed("regiao", "r"), F.col("r").eqNullSafe(F.col("regiao")) & (times.m == by_month.m), "left").select(
        F.col("regiao").alias("r"), times.m.alias("m"), (F.when(F.col("times") > 0, F.coalesce("y", F.lit(0)) / F.col("times"))
                                .otherwise(F.col("total") / F.col("months")) / F.col("total")).alias("per_case"))
    places = counts.groupBy(*_PLACE).agg(F.sum(F.when(F.col("Mes").isin(known), F.col("y")).otherwise(0)).alias("cases"))
    months = spark.createDataFrame([(month, float(month.month)) for month in wanted], "Mes date, month double")
    return places.crossJoin(F.broadcast(months)).join(
        F.broadcast(usual), F.col("r").eqNullSafe(F.col("regiao")) & (F.col("month") == F.col("m")), "left").select(
        *_PLACE, "Mes", (F.col("cases") * F.coalesce("per_case", F.lit(0.0))).alias("predicted"))


def forecast_levels(counts: DataFrame) -> DataFrame:
    """The last 12 months predicted from earlier ones, and 24 more from all, for
    every area: level, area, Mes, y (NULL ahead), predicted, lower and upper.

    ``counts`` has id_municipio, uf, regiao, Mes and y.  NULL states and regions
    are areas of their own."""
    counts = stored(counts.select(*_PLACE, "Mes", "y"))
    first, last = counts.agg(F.min("Mes"), F.max("Mes")).head()
    if first is None:
        first = last = datetime.date(2000, 1, 1)
    number = (last.year - first.year) * 12 + last.month - first.month + 1
    months = _months(first, number + AHEAD)
    runs = []
    # Each run's errors tell how wide the next one's ranges have to be.
    bounds = [max(number - 2 * HELD_OUT, 0), max(number - HELD_OUT, 0), number, number + AHEAD]
    for run, (until, end) in enumerate(zip(bounds, bounds[1:])):
        runs.append(seasonal_counts(counts, months[:until], months[until:end]).withColumn("run", F.lit(run)))
    rows = runs[0].union(runs[1]).union(runs[2]).join(
        counts.select("id_municipio", "Mes", "y"), ["id_municipio", "Mes"], "left")
    none = F.lit(None).cast("string")
    areas = F.array(*[F.struct(F.lit(level).alias("level"), area.alias("area")) for level, area in (
        ("municipio", F.col("id_municipio")), ("uf", F.col("uf")), ("regiao", F.col("regiao")), ("pais", none))])
    sums = stored(rows.select("run", "Mes", "y", "predicted", F.inline(areas)).groupBy("run", "level", "area", "Mes").agg(
        F.coalesce(F.sum("y"), F.lit(0)).alias("y"), F.sum("predicted").alias("predicted")))
    p, error = F.col("predicted"), F.col("y") - F.col("predicted")
    spread = sums.where(F.col("run") < 2).groupBy((F.col("run") + 1).alias("run"), "level").agg(
        F.greatest(F.try_divide(F.sum(error * error - p), F.sum(p * p)), F.lit(0.0)).alias("beyond_chance"))
    deviation = _EIGHTY * F.sqrt(p + (F.coalesce("beyond_chance", F.lit(0.0)) + YEAR_SPREAD**2) * p * p)
    return sums.where("run > 0").join(F.broadcast(spread), ["run", "level"], "left").select(
        "level", "area", "Mes", F.when(F.col("run") == 1, F.col("y")).alias("y"), "predicted",
        F.least(p, F.greatest(F.round(p - deviation), F.lit(0.0))).alias("lower"),
        F.greatest(p, F.round(p + deviation)).alias("upper"))


def forecast_all_levels(spark: SparkSession, data_dir: str, table: str = "previsoes_por_nivel") -> DataFrame:
    """Forecast confirmed cases at all levels; writes and returns the table."""
    cases = municipal_cases(source(spark, data_dir), confirmed_only=True)
    return write_table(forecast_levels(monthly_counts(cases, by=_PLACE)), table)
