"""Daily weather: flatten raw fetches, attach stations and same-day weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.functions.columns import calendar_day, nan_to_null
from sentinela.operators.lineage import stored

MEASURES = ("tavg", "tmin", "tmax", "prcp")


class ConflictingObservationError(RuntimeError):
    """One station and day holds two different observations."""


class NoWeatherError(RuntimeError):
    """There is no weather observation at all."""


def fetched_days(fetches: DataFrame) -> DataFrame:
    """One row per element of ``days``: fetch_id, station_id, obs_date and the
    four measures with NaN read as NULL.  Empty fetches give nothing."""
    time_type = fetches.schema["days"].dataType.elementType["time"].dataType
    days = fetches.select("fetch_id", "station_id", F.explode("days").alias("d"))
    days = days.where(F.col("d").isNotNull() & F.col("d.time").isNotNull())
    return days.select(
        "fetch_id", "station_id",
        calendar_day(F.col("d.time"), time_type).alias("obs_date"),
        *[nan_to_null(F.col(f"d.{m}")).alias(m) for m in MEASURES],
    )


def _conflict(n: Column) -> Column:
    """Some measure differs between the elements of one station-day: values
    differ, or the measure is NULL in some elements and not in others."""
    bad = F.lit(False)
    for m in MEASURES:
        filled = F.col(f"_n_{m}")
        bad = bad | ((filled > 0) & (filled < n)) | (F.col(f"_lo_{m}") != F.col(f"_hi_{m}"))
    return bad


def _combined_days(fetches: DataFrame) -> DataFrame:
    """Per station and day, the measures and whether its elements disagree.

    A single aggregation (partial first, so re-fetched days are combined before
    the shuffle)."""
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_distinct("fetch_id").alias("fetches")]
    for m in MEASURES:
        aggs += [F.count(m).alias(f"_n_{m}"), F.min(m).alias(f"_lo_{m}"), F.max(m).alias(f"_hi_{m}")]
    days = fetched_days(fetches).groupBy("station_id", "obs_date").agg(*aggs)
    return days.select("station_id", "obs_date", *[F.col(f"_lo_{m}").alias(m) for m in MEASURES], "fetches",
                       F.coalesce(_conflict(F.col("_n")), F.lit(False)).alias("conflict"))


def daily_observations(fetches: DataFrame) -> DataFrame:
    """One clean observation per (station_id, obs_date), with ``fetches`` = the
    number of fetch rows that returned it.

    Elements equal in all four measures, NULL equal to NULL, are one
    observation; if a station-day still has two different observations,
    evaluating the result raises."""
    message = F.concat(F.lit("conflicting weather observations for station "), F.col("station_id"),
                       F.lit(" on "), F.col("obs_date").cast("string"))
    checked = _combined_days(fetches).where(F.when(F.col("conflict"), F.raise_error(message)).otherwise(F.lit(True)))
    return checked.drop("conflict")


def validate_observations(fetches: DataFrame) -> DataFrame:
    """``daily_observations`` computed once and checked before anything else is
    written: raises if there is no observation at all, or a conflict."""
    days = stored(_combined_days(fetches))
    if days.isEmpty():
        raise NoWeatherError("no weather observation at all; nothing is written")
    bad = days.where("conflict").select("station_id", "obs_date").limit(5).collect()
    if bad:
        where = ", ".join(f"{r.station_id} on {r.obs_date}" for r in bad)
        raise ConflictingObservationError(f"conflicting weather observations: {where}")
    return days.drop("conflict")
