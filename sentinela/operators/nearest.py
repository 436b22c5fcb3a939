"""Nearest weather station for a set of positions, without comparing every
position with every station.

Positions and stations are mapped to unit vectors and bucketed in a hierarchy
of cubic grids: level L has cells of edge ``s_L = s0 · 2^L`` (chord units on the
unit sphere), up to a level whose edge is at least 2, where one 3×3×3 block of
cells covers the whole sphere.

A 3×3×3 block of cells around a position's own cell contains every point
within chord ``s_L`` of it.  For each position we find ``L*``, the finest level
whose block holds any station; the nearest station is then at chord at most
``2·sqrt(3)·s_L*`` (the block's diagonal), which the block at level ``L* + 2``
(edge ``4·s_L*``) is sure to contain, together with every station tied with it.
So the exact search compares a position only with the stations of that one
block: two equi-joins on cell keys, no cross join, and the number of pairs per
position stays near the local station density.

The approximate search stops one level earlier and accepts its best station
when that is provably within ``(1 + eps) · d + delta_km`` of the true nearest
distance ``d``; the rest fall through to the exact block.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.columns import EARTH_RADIUS_KM, haversine_km, is_finite_position, unit_vector
from sentinela.operators.lineage import stored

# Distances equal within this many km are ties, won by the lowest station_id.
TIE_KM = 1e-6

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def candidate_stations(stations: DataFrame) -> DataFrame:
    """Stations with both coordinates present and not NaN, one per position.

    Stations sharing a position are tied at every distance, so only the lowest
    ``station_id`` of each position can ever win; the others are dropped here,
    which also removes any pile-up of stations at one spot."""
    return (stations.where(is_finite_position("latitude", "longitude"))
            .groupBy("latitude", "longitude")
            .agg(F.min("station_id").alias("station_id")))


def grid_levels(n_stations: int) -> tuple[float, int]:
    """Finest cell edge and top level for ``n_stations`` candidates.

    The finest edge is far below the spacing of that many stations spread over
    the globe, as real ones crowd into a country; further levels cost little."""
    spacing = math.sqrt(4.0 * math.pi / max(n_stations, 1))
    s0 = min(max(spacing / 64.0, 1e-5), 2.0)
    top = max(0, math.ceil(math.log2(2.0 / s0)))
    return s0, top


def _cells(df: DataFrame, lat: str, lon: str, s0: float, levels) -> DataFrame:
    """Adds level ``L`` and cell indexes ``cx, cy, cz`` for each level."""
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    out = df.withColumns({"_x": x, "_y": y, "_z": z})
    out = out.withColumn("L", F.explode(F.array(*[F.lit(L) for L in levels])))
    edge = F.lit(s0) * F.pow(F.lit(2.0), F.col("L"))
    return out.withColumns({
        "cx": F.floor(F.col("_x") / edge),
        "cy": F.floor(F.col("_y") / edge),
        "cz": F.floor(F.col("_z") / edge),
    }).drop("_x", "_y", "_z")


def _neighbours(df: DataFrame) -> DataFrame:
    """Replaces each cell by the 27 cells of its 3×3×3 block."""
    offs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
                     for a, b, c in _OFFSETS])
    out = df.withColumn("_o", F.explode(offs))
    return out.withColumns({
        "cx": F.col("cx") + F.col("_o.a"),
        "cy": F.col("cy") + F.col("_o.b"),
        "cz": F.col("cz") + F.col("_o.c"),
    }).drop("_o")


def _cover_km(s0: float, level_col) -> F.Column:
    """Great-circle radius surely covered by a block at ``level_col``."""
    edge = F.lit(s0) * F.pow(F.lit(2.0), level_col)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.least(edge / F.lit(2.0), F.lit(1.0)))


def _pairs_at(points: DataFrame, level_col: str, station_cells: DataFrame, s0: float) -> DataFrame:
    """Candidate (position, station, distance) rows from the block at the
    level named by ``level_col`` of each position."""
    keyed = points.withColumn("L", F.col(level_col))
    edge = F.lit(s0) * F.pow(F.lit(2.0), F.col("L"))
    x, y, z = unit_vector(F.col("lat_municipio"), F.col("lon_municipio"))
    keyed = keyed.withColumns({
        "cx": F.floor(x / edge), "cy": F.floor(y / edge), "cz": F.floor(z / edge)})
    block = _neighbours(keyed)
    pairs = block.join(station_cells, ["L", "cx", "cy", "cz"], "inner")
    return pairs.withColumn(
        "distance_km",
        haversine_km(F.col("lat_municipio"), F.col("lon_municipio"), F.col("s_lat"), F.col("s_lon")))


def _closest(pairs: DataFrame, keys=("lat_municipio", "lon_municipio")) -> DataFrame:
    """Per position: the lowest station_id among stations within ``TIE_KM`` of
    the least distance, with its distance."""
    w = Window.partitionBy(*keys)
    near = pairs.withColumn("_dmin", F.min("distance_km").over(w)).where(
        F.col("distance_km") <= F.col("_dmin") + F.lit(TIE_KM))
    return near.groupBy(*keys).agg(
        F.min("station_id").alias("station_id"),
        F.min_by("distance_km", "station_id").alias("distance_km"))


def _first_occupied_level(points: DataFrame, station_cells: DataFrame, s0: float, top: int) -> DataFrame:
    """Per position, ``L*``: the finest level whose 3×3×3 block holds a station.

    Positions with no candidate station at all are absent."""
    occupied = station_cells.select("L", "cx", "cy", "cz").distinct()
    cells = _neighbours(_cells(points, "lat_municipio", "lon_municipio", s0, range(top + 1)))
    hit = cells.join(occupied, ["L", "cx", "cy", "cz"], "left_semi")
    return hit.groupBy("lat_municipio", "lon_municipio").agg(F.min("L").alias("L_first"))


def nearest_station(points: DataFrame, stations: DataFrame, eps: float = 0.0,
                    delta_km: float = 0.0) -> DataFrame:
    """For each distinct finite (lat_municipio, lon_municipio) of ``points``:
    the nearest candidate station by great-circle distance.

    With ``eps = delta_km = 0`` the answer is exact, ties within ``TIE_KM``
    going to the lowest ``station_id``.  With a positive slack the chosen
    station's distance is at most ``(1 + eps) · d + delta_km`` for the true
    nearest distance ``d``.  Positions without any candidate are absent.

    Returns (lat_municipio, lon_municipio, station_id, distance_km).
    """
    pts = (points.where(is_finite_position("lat_municipio", "lon_municipio"))
           .select("lat_municipio", "lon_municipio").distinct())
    cands = stored(candidate_stations(stations))
    s0, top = grid_levels(cands.count())
    station_cells = (_cells(cands, "latitude", "longitude", s0, range(top + 1))
                     .select("L", "cx", "cy", "cz", "station_id",
                             F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon")))
    first = _first_occupied_level(pts, station_cells, s0, top)
    exact_level = F.least(F.col("L_first") + F.lit(2), F.lit(top))
    if eps <= 0 and delta_km <= 0:
        return _closest(_pairs_at(first.withColumn("L_search", exact_level), "L_search",
                                  station_cells, s0))
    # Approximate: try one level finer than the exact block first.
    trial_level = F.least(F.col("L_first") + F.lit(1), F.lit(top))
    trial = first.withColumn("L_search", trial_level)
    pairs = _pairs_at(trial, "L_search", station_cells, s0)
    best = pairs.groupBy("lat_municipio", "lon_municipio", "L_search", "L_first").agg(
        F.min_by(F.struct("station_id", "distance_km"), "distance_km").alias("b"))
    accept = F.col("b.distance_km") <= (F.lit(1.0 + eps) * _cover_km(s0, F.col("L_search"))
                                        + F.lit(delta_km))
    accept = accept | (F.col("L_search") >= F.lit(top))
    done = best.where(accept).select(
        "lat_municipio", "lon_municipio", "b.station_id", "b.distance_km")
    rest = best.where(~accept).select(
        "lat_municipio", "lon_municipio", exact_level.alias("L_search"))
    exact = _closest(_pairs_at(rest, "L_search", station_cells, s0))
    return done.unionByName(exact)


def nearest_stations(points: DataFrame, stations: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of ``stations`` (all, if fewer) for each distinct finite
    position: columns as ``nearest_station``, plus ``rank`` from 1.

    Stations at one position all count.  Distances are compared to ``TIE_KM``;
    ties go by ``station_id``.  The finest block of cells that holds k stations
    bounds the kth distance, as it does for the nearest one."""
    pts = (points.where(is_finite_position("lat_municipio", "lon_municipio"))
           .select("lat_municipio", "lon_municipio").distinct())
    usable = stored(stations.where(is_finite_position("latitude", "longitude"))
                    .select("station_id", "latitude", "longitude").distinct())
    number = usable.count()
    s0, top = grid_levels(number)
    cells = _cells(usable, "latitude", "longitude", s0, range(top + 1)).select(
        "L", "cx", "cy", "cz", "station_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"))
    filled = cells.groupBy("L", "cx", "cy", "cz").agg(F.count(F.lit(1)).alias("n"))
    around = _neighbours(_cells(pts, "lat_municipio", "lon_municipio", s0, range(top + 1)))
    enough = (around.join(filled, ["L", "cx", "cy", "cz"]).groupBy("lat_municipio", "lon_municipio", "L")
              .agg(F.sum("n").alias("n")).where(F.col("n") >= min(k, number))
              .groupBy("lat_municipio", "lon_municipio").agg(F.min("L").alias("L_first")))
    level = F.least(F.col("L_first") + F.lit(2), F.lit(top))
    pairs = _pairs_at(enough.withColumn("L_search", level), "L_search", cells, s0)
    order = Window.partitionBy("lat_municipio", "lon_municipio").orderBy(F.round("distance_km", 6), "station_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "lat_municipio", "lon_municipio", "station_id", "distance_km", "rank")


def positions_without_station(points: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct finite positions for which no candidate station exists at all
    (so, empty as soon as any station has a usable position)."""
    pts = (points.where(is_finite_position("lat_municipio", "lon_municipio"))
           .select("lat_municipio", "lon_municipio").distinct())
    none = candidate_stations(stations).isEmpty()
    return pts.where(F.lit(none))
