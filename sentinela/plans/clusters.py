"""Groups of neighbouring municipalities with more cases in some months than
chance explains (Kulldorff's space-time scan statistic).

A zone is all municipalities within some distance of a centre.  Each zone is
compared with its usual share of the months' cases over every window of up to
half a year.  How high the best score gets by chance is found by dealing the
months out anew among all cases, many times.

The counts of all municipalities and months go to every task: six-digit keys and
calendar months bound them, whatever the number of cases.  Tasks share out the
centres, and then the random deals.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.columns import EARTH_RADIUS_KM, is_finite_position
from sentinela.operators.seasonal import monthly_counts
from sentinela.plans.inputs import geography, municipal_cases, source

FARTHEST_KM, LONGEST_MONTHS = 100.0, 6
#: The standard error of a p-value is at most 0.5 / sqrt(DEALS) = 0.023.
DEALS = 480
_DEALS_AT_ONCE = 8
RESULT = ("centre string, first_month date, last_month date, radius_km double, municipalities long, cases long, "
          "expected double, score double, p_value double")


@dataclass(frozen=True)
class Places:
    """Positions of the municipalities, sorted by latitude (radians)."""

    latitude: np.ndarray
    longitude: np.ndarray

    def zones(self, centre: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places near a centre by distance, their distances, and which of them
        end a zone: places at one distance enter together."""
        reach = FARTHEST_KM / EARTH_RADIUS_KM + 1e-9
        low, high = np.searchsorted(self.latitude, self.latitude[centre] + np.array([-reach, reach]))
        near = np.arange(low, high)
        half = np.sin((self.latitude[near] - self.latitude[centre]) / 2) ** 2 + np.cos(self.latitude[near]) * np.cos(
            self.latitude[centre]) * np.sin((self.longitude[near] - self.longitude[centre]) / 2) ** 2
        km = np.round(2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1))), 9)
        order = np.argsort(km, kind="stable")
        order = order[km[order] <= FARTHEST_KM]
        return near[order], km[order], np.append(np.diff(km[order]) > 0, True)


def window_scores(zones: np.ndarray, months: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score, cases and expected cases of zones (..., zone, month) in each window
    of ``length`` months; ``months`` has all cases of every month."""
    def windows(counts: np.ndarray) -> np.ndarray:
        sums = np.concatenate([np.zeros((*counts.shape[:-1], 1), np.int64), np.cumsum(counts, axis=-1)], axis=-1)
        return sums[..., length:] - sums[..., :-length]

    total = months.sum()
    cases = windows(zones)
    expected = zones.sum(axis=-1, keepdims=True) * windows(months) / total
    # Where all cases lie inside, the part outside is 0 * ln(0) = 0.
    outside = np.divide(total - cases, total - expected, out=np.ones(expected.shape), where=total - cases > 0)
    inside = np.divide(cases, expected, out=np.ones(expected.shape), where=expected > 0)
    score = cases * np.log(np.maximum(inside, 1)) + (total - cases) * np.log(outside)
    return np.where(cases > expected, score, 0.0), cases, expected


def best_zones(places: Places, counts: np.ndarray, centre: int) -> Iterator[tuple]:
    """For each zone of a centre its best window: score, number of places and
    months, first month, cases, expected cases and radius."""
    near, km, ends = places.zones(centre)
    zones = np.cumsum(counts[near], axis=0)[ends]
    found = [window_scores(zones, counts.sum(axis=0), length)
             for length in range(1, min(LONGEST_MONTHS, counts.shape[1]) + 1)]
    for zone, last in enumerate(np.flatnonzero(ends)):
        # max keeps the first of equals: the shortest window, then the earliest.
        length, first = max(((n, int(np.argmax(scores[zone]))) for n, (scores, _, _) in enumerate(found)),
                            key=lambda at: found[at[0]][0][zone, at[1]])
        score, cases, expected = (float(part[zone, first]) for part in found[length])
        if score > 0:
            yield score, int(last) + 1, length + 1, first, int(cases), expected, float(km[last])


def chance_scores(places: Places, counts: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The highest score anywhere after dealing out the months at random, per seed."""
    deals = np.zeros((len(seeds), *counts.shape), np.int64)
    for deal, seed in zip(deals, seeds):
        draw, left = np.random.default_rng(int(seed)), counts.sum(axis=0)
        for place, cases in enumerate(counts.sum(axis=1)):
            deal[place] = draw.multivariate_hypergeometric(left, cases, method="marginals")
            left = left - deal[place]
    best = np.zeros(len(seeds))
    for centre in range(len(counts)):
        near, _, ends = places.zones(centre)
        zones = np.cumsum(deals[:, near], axis=1)[:, ends]
        for length in range(1, min(LONGEST_MONTHS, counts.shape[1]) + 1):
            best = np.maximum(best, window_scores(zones, counts.sum(axis=0), length)[0].max(axis=(1, 2)))
    return best


def find_clusters(counts: DataFrame) -> DataFrame:
    """The strongest zone and window, then the strongest that shares no place
    with those before, and so on, with the chance of such a score anywhere.

    ``counts`` has id_municipio, latitude, longitude, Mes and y."""
    spark = counts.sparkSession
    table = counts.toPandas()  # at most one row per municipality and month
    if table.empty:
        return spark.createDataFrame([], RESULT)
    at = table.drop_duplicates("id_municipio").sort_values(["latitude", "id_municipio"])
    names = at["id_municipio"].tolist()
    places = Places(np.radians(at["latitude"].to_numpy()), np.radians(at["longitude"].to_numpy()))
    month = np.array([day.year * 12 + day.month - 1 for day in table["Mes"]])
    matrix = np.zeros((len(names), month.max() - month.min() + 1), np.int64)
    np.add.at(matrix, (table["id_municipio"].map({name: n for n, name in enumerate(names)}), month - month.min()), table["y"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*zone, centre) for centre in batch.column("id").to_pylist()
                    for zone in best_zones(places, matrix, centre)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], columns)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch.column("id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(chance_scores(places, matrix, seeds))], ["best"])

    columns = ["score", "places", "months", "first", "cases", "expected", "km", "centre"]
    schema = "score double, places long, months long, first long, cases long, expected double, km double, centre long"
    tasks = min(len(names), 4 * spark.sparkContext.defaultParallelism)
    # Bounded as the counts are: the zones of every municipality.
    zones = spark.range(0, len(names), 1, tasks).mapInArrow(scan, schema).collect()
    chance = np.sort([row.best for row in spark.range(0, DEALS, 1, DEALS // _DEALS_AT_ONCE)
                      .mapInArrow(deal, "best double").collect()])
    zones.sort(key=lambda zone: (-zone.score, zone.places, zone.months, zone.first, names[zone.centre]))
    free, clusters = np.ones(len(names), bool), []
    for zone in zones:
        members = places.zones(zone.centre)[0][:zone.places] if free[zone.centre] else None
        if members is None or not free[members].all():
            continue
        free[members] = False
        start = month.min() + zone.first
        days = [datetime.date(int(m) // 12, int(m) % 12 + 1, 1) for m in (start, start + zone.months - 1)]
        reached = len(chance) - np.searchsorted(chance, zone.score * (1 - 1e-12))
        clusters.append((names[zone.centre], *days, zone.km, zone.places, zone.cases, zone.expected, zone.score,
                         float((reached + 1) / (len(chance) + 1))))
    return spark.createDataFrame(clusters, RESULT)


def space_time_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of confirmed cases, strongest first found."""
    src = source(spark, data_dir)
    counts = monthly_counts(municipal_cases(src, confirmed_only=True), by=["id_municipio"])
    positions = geography(src).where(is_finite_position("lat_municipio", "lon_municipio")).select(
        F.col("id_municipio_6_digitos").alias("id_municipio"), F.col("lat_municipio").alias("latitude"),
        F.col("lon_municipio").alias("longitude"))
    return find_clusters(counts.join(F.broadcast(positions), "id_municipio"))
