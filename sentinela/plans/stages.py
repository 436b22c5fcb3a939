"""The three pipeline stages as jobs that write tables.

1. ``prepare``: stack the yearly extracts, clean, decode and attach
   geography; write the prepared case table.
2. ``enrich``: read the prepared table, assign every case position its
   nearest station and every case that station's same-day weather; write the
   enriched table (older columns kept as NULL).
3. ``forecast``: read the enriched table, fit the national
   trend-and-annual-cycle model and write a 24-month forecast.

Each stage checks its inputs before it writes, so a failing stage leaves its
own table and every later table untouched.  Writes replace whole tables, so
rerunning after any stop, or twice in a row, leaves the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sentinela.operators.cases import is_confirmed
from sentinela.operators.seasonal import forecast_series, monthly_counts
from sentinela.operators.weather import validate_observations
from sentinela.plans.inputs import prepared_cases, source
from sentinela.plans.reports import dashboard_totals
from sentinela.plans.weather import attach_weather, station_map
from sentinela.sources.sinks import write_table
from sentinela.sources.tables import TableSource


@dataclass(frozen=True)
class StageTables:
    """Catalog names of the stage outputs and the dashboard table."""

    prepared: str = "casos_unificados_br"
    enriched: str = "casos_completos_com_clima"
    forecast: str = "previsoes_casos"
    dashboard: str = "painel_casos"


def prepare(src: TableSource, table: str) -> DataFrame:
    """Stage 1: write the prepared case table; returns it as written.

    A missing required field fails while the plan is built, before writing."""
    return write_table(prepared_cases(src), table)


def enrich(src: TableSource, prepared_table: str, table: str) -> DataFrame:
    """Stage 2: write the weather-enriched case table; returns it as written.

    Prints the number of rows written.  Fails before writing when there is no
    weather observation at all or one station-day holds two different observations."""
    spark = src.spark
    observations = validate_observations(src.weather_fetches())
    cases = spark.table(prepared_table)
    enriched = attach_weather(cases, station_map(cases, src.stations()), observations)
    written = write_table(enriched, table, merge_schema=True)
    print(f"{table}: {written.count()} rows written")
    return written


def forecast(spark: SparkSession, enriched_table: str, table: str) -> DataFrame:
    """Stage 3: write the 24-month national forecast; returns it as written."""
    cases = spark.table(enriched_table).where(is_confirmed())
    return write_table(forecast_series(monthly_counts(cases)), table)


def refresh_all(src: TableSource, tables: StageTables = StageTables()) -> DataFrame:
    """Run stages 1, 2 and 3 in order; the first failure stops the run."""
    prepare(src, tables.prepared)
    enrich(src, tables.prepared, tables.enriched)
    return forecast(src.spark, tables.enriched, tables.forecast)


# ---------------------------------------------------------------------------
# Jobs (spark, data_dir) over the default table names


def prepare_cases(spark: SparkSession, data_dir: str, tables: StageTables = StageTables()) -> DataFrame:
    """Stage 1 over the raw tables in ``data_dir``; writes and returns the prepared table."""
    return prepare(source(spark, data_dir), tables.prepared)


def enrich_cases_with_weather(spark: SparkSession, data_dir: str,
                              tables: StageTables = StageTables()) -> DataFrame:
    """Stages 1 and 2 over the raw tables; writes both tables and returns the
    weather-enriched one."""
    src = source(spark, data_dir)
    prepare(src, tables.prepared)
    return enrich(src, tables.prepared, tables.enriched)


def forecast_national_cases(spark: SparkSession, data_dir: str,
                            tables: StageTables = StageTables()) -> DataFrame:
    """Stages 1 to 3 over the raw tables (stage 3 reads the table stage 2
    wrote); returns the written forecast."""
    return refresh_all(source(spark, data_dir), tables)


def refresh_all_stages(spark: SparkSession, data_dir: str,
                       tables: StageTables = StageTables()) -> DataFrame:
    """Runs the three stages in order and returns the written forecast."""
    return refresh_all(source(spark, data_dir), tables)


def dashboard_facts(spark: SparkSession, data_dir: str, tables: StageTables = StageTables()) -> DataFrame:
    """Stages 1 and 2, then the dashboard's table from the enriched cases they wrote."""
    enrich_cases_with_weather(spark, data_dir, tables)
    return write_table(dashboard_totals(spark.table(tables.enriched)), tables.dashboard)
