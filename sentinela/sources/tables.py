"""Where input tables come from.

A job asks for tables by logical name (``notif_2024``, ``municipalities`` ...).
``TableSource`` resolves the name either to ``<dir>/<name>.parquet`` or to a
catalog table, so the same jobs run on exported files and on a metastore.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

EXTRACT_YEARS = (2022, 2023, 2024, 2025)


def extract_name(year: int) -> str:
    """Table name of one yearly extract."""
    return f"notif_{year}"


@dataclass(frozen=True)
class TableSource:
    """Resolves logical table names to DataFrames.

    ``root`` is a directory of ``<name>.parquet`` files, or, when ``catalog`` is
    true, a database name (possibly empty) in the session catalog.
    """

    spark: SparkSession
    root: str
    catalog: bool = False

    def table(self, name: str) -> DataFrame:
        if self.catalog:
            return self.spark.table(f"{self.root}.{name}" if self.root else name)
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def extracts(self, years=EXTRACT_YEARS) -> dict[int, DataFrame]:
        return {year: self.table(extract_name(year)) for year in years}

    def municipalities(self) -> DataFrame:
        return self.table("municipalities")

    def states(self) -> DataFrame:
        return self.table("states")

    def stations(self) -> DataFrame:
        return self.table("stations")

    def weather_fetches(self) -> DataFrame:
        return self.table("weather_fetches")


def parquet_dir(spark: SparkSession, path: str) -> TableSource:
    """Tables stored as ``<path>/<name>.parquet``."""
    return TableSource(spark, path)


def catalog_db(spark: SparkSession, database: str = "") -> TableSource:
    """Tables of a catalog database (the current one when empty)."""
    return TableSource(spark, database, catalog=True)
