"""Weather for cases, joined month by month.

The case table and the weather lie in one partition a month.  A month of weather
is small however many years there are: one row for each station that serves a
place and each day.  So every month's cases meet their weather without being
shuffled, months can run side by side, and after a refresh only the months that
changed run again.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.columns import month_start
from sentinela.operators.lineage import stored
from sentinela.operators.weather import validate_observations
from sentinela.plans.inputs import geography, source
from sentinela.plans.refresh import PART, ROW, RefreshTables, start_tables
from sentinela.plans.weather import ENRICHED_COLUMNS, attach_station, station_map
from sentinela.sources.partitions import create_from_folders, partitions_replaced, write_partitions

#: Months that run at the same time.
MONTHS_AT_ONCE = 4


def enrich_by_month(cases: DataFrame, stations: DataFrame, fetches: DataFrame, table: str,
                    changed: Iterable[str] | None = None) -> DataFrame:
    """Write ``cases``, a table with one partition a month, to ``table`` with the
    station and same-day weather of each case, in the same partitions.

    With ``changed`` only these partitions of an existing ``table`` are replaced,
    and those without a date, whose stations depend on all other cases.  Nothing
    changes if any month fails."""
    spark = cases.sparkSession
    observations = validate_observations(fetches)
    assigned = station_map(cases, stations)
    serving = assigned.select("station_id").distinct()
    weather = stored(observations.join(serving, "station_id", "left_semi").select(
        "station_id", F.col("obs_date").alias("data_notificacao"), F.col("tavg").alias("temperatura_media"),
        F.col("prcp").alias("precipitacao"), month_start("obs_date").alias("month")), "month")
    parts = {row[0] for row in cases.select(PART).distinct().collect()}
    wanted = parts if changed is None else set(changed) | {part for part in parts if part.endswith("_undated")}
    months: dict[str, list[str]] = {}
    for part in sorted(wanted & parts):
        months.setdefault(part.split("_", 1)[1], []).append(part)

    def enriched(month: str) -> DataFrame:
        first = F.try_to_date(F.lit(month), "yyyy-MM")
        rows = attach_station(cases.where(F.col(PART).isin(months.get(month, []))), assigned)
        slice_ = weather.where(F.col("month") == first).drop("month")
        return rows.join(slice_, ["station_id", "data_notificacao"], "left").select(*ENRICHED_COLUMNS, *ROW, PART)

    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        written = list(pool.map(lambda month: write_partitions(enriched(month), table, PART), months))
    folders = {part: folder for month in written for part, folder in month.items()}
    if changed is None:
        return create_from_folders(enriched("undated"), table, PART, folders)
    with partitions_replaced(spark, table, PART, dict.fromkeys(wanted) | folders):
        return spark.table(table)


def enrich_cases_by_month(spark: SparkSession, data_dir: str, tables: RefreshTables = RefreshTables(),
                          table: str = "casos_com_clima_por_mes") -> DataFrame:
    """Stages 1 and 2 over the raw tables, with both case tables kept by month."""
    src = source(spark, data_dir)
    cases = start_tables(src.extracts(), geography(src), tables)
    return enrich_by_month(cases, src.stations(), src.weather_fetches(), table).select(*ENRICHED_COLUMNS)
