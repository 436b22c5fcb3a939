"""Station assignment and daily weather: the jobs behind stage 2.

Positions come from the prepared cases (municipal seats), so their number is
bounded by the geography dimension, whatever the number of cases; every
station lookup runs on distinct positions, never on cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.columns import is_finite_position, month_start
from sentinela.operators.joins import bounded_broadcast
from sentinela.operators.lineage import materialize, stored
from sentinela.operators.nearest import nearest_station as nearest_station_op
from sentinela.operators.nearest import positions_without_station
from sentinela.operators.weather import daily_observations
from sentinela.plans.inputs import CASES_CTES_SQL, geography, prepared_cases, source
from sentinela.sources.tables import TableSource

POSITION = ["lat_municipio", "lon_municipio"]

ENRICHED_COLUMNS = (
    "station_id", "data_notificacao", "lat_municipio", "lon_municipio", "ano_notificacao",
    "nome_municipio", "uf", "nome_estado", "regiao", "idade", "sexo", "gestante",
    "classificacao_final", "criterio_confirmacao", "foi_hospitalizado", "evolucao_caso",
    "e_doenca_trabalho", "suspeita_clinica_chik", "data_investigacao", "data_sorologia",
    "resultado_sorologia", "data_chik_s1", "resultado_chik_1", "data_chik_s2",
    "resultado_chik_2", "id_uf_infeccao", "temperatura_media", "precipitacao",
)


# ---------------------------------------------------------------------------
# Operators on a prepared-case DataFrame


def place_days(cases: DataFrame) -> DataFrame:
    """Distinct (position, notification day) with the number of cases there;
    coordinates compared exactly as stored."""
    return (cases.where(F.col("lat_municipio").isNotNull() & F.col("lon_municipio").isNotNull()
                        & F.col("data_notificacao").isNotNull())
            .groupBy(*POSITION, "data_notificacao").agg(F.count(F.lit(1)).alias("cases")))


def case_positions(cases: DataFrame) -> DataFrame:
    """Distinct positions of cases having both coordinates and a date, with
    the first and last such case day at each position."""
    return (cases.where(F.col("data_notificacao").isNotNull()
                        & is_finite_position("lat_municipio", "lon_municipio"))
            .groupBy(*POSITION).agg(F.min("data_notificacao").alias("first_day"),
                                    F.max("data_notificacao").alias("last_day")))


def station_map(cases: DataFrame, stations: DataFrame, eps: float = 0.0, delta_km: float = 0.0) -> DataFrame:
    """Nearest station of every case position (dated cases only), with the
    position's first and last case day.

    Materialised once (one row per position, bounded by the geography
    dimension): it feeds several joins."""
    spans = case_positions(cases)
    nearest = nearest_station_op(spans, stations, eps, delta_km)
    return materialize(nearest.join(spans, POSITION, "inner"))


def station_date_bounds(cases: DataFrame, assigned: DataFrame) -> DataFrame:
    """First and last case day per assigned station, distinct days and places."""
    pairs = place_days(cases).join(bounded_broadcast(assigned.select(*POSITION, "station_id")),
                                   POSITION, "inner")
    return pairs.groupBy("station_id").agg(
        F.min("data_notificacao").alias("first_day"),
        F.max("data_notificacao").alias("last_day"),
        F.count_distinct("data_notificacao").alias("case_days"),
        F.count_distinct(*POSITION).alias("places"))


def weather_in_range(observations: DataFrame, bounds: DataFrame) -> DataFrame:
    """Observations of each bounded station from its first to its last case
    day, both included (a range join on a broadcast, bounded side: one row per
    assigned station)."""
    b = bounded_broadcast(bounds.select("station_id", "first_day", "last_day"))
    cond = ((observations["station_id"] == b["station_id"])
            & observations["obs_date"].between(b["first_day"], b["last_day"]))
    return observations.join(b, cond, "left_semi").select(
        "station_id", "obs_date", F.col("tavg").alias("temperatura_media"),
        F.col("prcp").alias("precipitacao"))


def attach_station(cases: DataFrame, assigned: DataFrame) -> DataFrame:
    """Cases with the station of their exact position (NULL when none).

    The station map has one row per case position, bounded by the geography
    dimension and so broadcast."""
    return cases.join(bounded_broadcast(assigned.select(*POSITION, "station_id")), POSITION, "left")


def attach_weather(cases: DataFrame, assigned: DataFrame, observations: DataFrame,
                   keep=()) -> DataFrame:
    """Every case with its station and that station's same-day measures.

    Weather is first cut to the assigned stations and, for each, to the days
    from its first to its last case (a semi-join on a bounded, broadcast list
    of spans, which only drops days no case can match).  What remains is stored,
    so that Spark joins it by its size in bytes: cases are not shuffled while it
    is below ``spark.sql.autoBroadcastJoinThreshold``; above, adaptive execution
    splits skewed keys.  Row count is preserved: observations are unique per
    station-day and positions unique in the map."""
    with_station = attach_station(cases, assigned)
    if {"first_day", "last_day"} <= set(assigned.columns):
        spans = bounded_broadcast(assigned.groupBy("station_id").agg(
            F.min("first_day").alias("_lo"), F.max("last_day").alias("_hi")))
        cond = ((observations["station_id"] == spans["station_id"])
                & observations["obs_date"].between(spans["_lo"], spans["_hi"]))
        needed = observations.join(spans, cond, "left_semi")
    else:
        ids = bounded_broadcast(assigned.select("station_id").distinct())
        needed = observations.join(ids, "station_id", "left_semi")
    obs = stored(needed.select("station_id", F.col("obs_date").alias("data_notificacao"),
                               F.col("tavg").alias("temperatura_media"), F.col("prcp").alias("precipitacao")))
    enriched = with_station.join(obs, ["station_id", "data_notificacao"], "left")
    return enriched.select(*ENRICHED_COLUMNS, *keep)


# ---------------------------------------------------------------------------
# Jobs (spark, data_dir)


def _enriched(src: TableSource, keep=()) -> DataFrame:
    cases = prepared_cases(src, keep)
    assigned = station_map(cases, src.stations())
    return attach_weather(cases, assigned, daily_observations(src.weather_fetches()), keep)


def enriched_cases(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """Stage 2 as a lazy plan over the raw tables (no table written).

    ``keep`` names extra geography columns (e.g. ``codigo_ibge``) to carry."""
    return _enriched(source(spark, data_dir), keep)


def daily_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean observation per station and day from the raw fetches."""
    return daily_observations(source(spark, data_dir).weather_fetches())


def distinct_place_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (position, notification day) of prepared cases with case counts."""
    return place_days(prepared_cases(source(spark, data_dir)))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest station of every dated case position."""
    src = source(spark, data_dir)
    assigned = station_map(prepared_cases(src), src.stations())
    return assigned.select(*POSITION, "station_id", "distance_km")


def approx_nearest_station(spark: SparkSession, data_dir: str,
                           eps: float = 0.01, delta_km: float = 1.0) -> DataFrame:
    """A station within (1 + eps)·d + delta_km of the nearest, for every dated
    case position; cheaper than the exact search when stations are dense."""
    src = source(spark, data_dir)
    assigned = station_map(prepared_cases(src), src.stations(), eps, delta_km)
    return assigned.select(*POSITION, "station_id", "distance_km")


def places_without_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case positions with no usable station at all, with their case counts."""
    src = source(spark, data_dir)
    cases = prepared_cases(src)
    gaps = positions_without_station(case_positions(cases), src.stations())
    counts = cases.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("cases"))
    return gaps.join(counts, POSITION, "inner")


def municipality_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest station and distance for every positioned municipality."""
    src = source(spark, data_dir)
    geo = geography(src).where(is_finite_position("lat_municipio", "lon_municipio"))
    assigned = nearest_station_op(geo.select(*POSITION), src.stations())
    return geo.join(assigned, POSITION, "inner").select(
        "id_municipio_6_digitos", "station_id", "distance_km")


def station_case_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last case day, distinct days and places per assigned station."""
    src = source(spark, data_dir)
    cases = prepared_cases(src)
    return station_date_bounds(cases, station_map(cases, src.stations()))


def weather_in_case_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily observations each assigned station needs: from its first to its
    last case day, both included."""
    src = source(spark, data_dir)
    cases = prepared_cases(src)
    bounds = station_date_bounds(cases, station_map(cases, src.stations()))
    return weather_in_range(daily_observations(src.weather_fetches()), bounds)


def stations_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned stations with no observation inside their case period, and how
    many observations they have on any day."""
    src = source(spark, data_dir)
    cases = prepared_cases(src)
    bounds = station_date_bounds(cases, station_map(cases, src.stations()))
    obs = daily_observations(src.weather_fetches())
    in_range = weather_in_range(obs, bounds).select("station_id").distinct()
    any_obs = obs.groupBy("station_id").agg(F.count(F.lit(1)).alias("observations_any"))
    missing = bounds.join(in_range, "station_id", "left_anti")
    return missing.join(any_obs, "station_id", "left").select(
        "station_id", "first_day", "last_day",
        F.coalesce(F.col("observations_any"), F.lit(0)).cast("long").alias("observations_any"))


def cases_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases with a station and a date but no observation that day (a row with
    NULL measures counts as an observation), per station and month."""
    src = source(spark, data_dir)
    cases = prepared_cases(src)
    with_station = attach_station(cases, station_map(cases, src.stations()))
    obs = daily_observations(src.weather_fetches()).select(
        "station_id", F.col("obs_date").alias("data_notificacao"))
    gaps = (with_station.where(F.col("station_id").isNotNull() & F.col("data_notificacao").isNotNull())
            .join(obs, ["station_id", "data_notificacao"], "left_anti"))
    return gaps.groupBy("station_id", month_start("data_notificacao").alias("Mes")).agg(
        F.count(F.lit(1)).alias("cases"))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, for tests.  The nearest station is found by brute force over
# every (position, station) pair, which is fine for test-sized tables and
# independent of the grid search above.

_NAN_NULL = "CASE WHEN isnan(d.{m}) THEN NULL ELSE d.{m} END AS {m}"
_HAVERSINE = ("2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0, "
              "pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
              "* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))))")


def _nearest_sql(points: str) -> str:
    dist = _HAVERSINE.format(lat1="p.lat_municipio", lon1="p.lon_municipio",
                             lat2="c.latitude", lon2="c.longitude")
    return (f"SELECT lat_municipio, lon_municipio, min(station_id) AS station_id, "
            f"arg_min(distance_km, station_id) AS distance_km FROM ("
            f"SELECT *, min(distance_km) OVER (PARTITION BY lat_municipio, lon_municipio) AS dmin FROM ("
            f"SELECT p.lat_municipio, p.lon_municipio, c.station_id, {dist} AS distance_km "
            f"FROM ({points}) p CROSS JOIN cand c)) WHERE distance_km <= dmin + 1e-6 GROUP BY ALL")


OBSERVATIONS_CTES_SQL = f"""days AS (
  SELECT fetch_id, station_id, CAST(d.time AS DATE) AS obs_date,
         {', '.join(_NAN_NULL.format(m=m) for m in ('tavg', 'tmin', 'tmax', 'prcp'))}
  FROM (SELECT fetch_id, station_id, unnest(days) AS d FROM weather_fetches)
  WHERE d IS NOT NULL AND d.time IS NOT NULL),
obs AS (
  SELECT station_id, obs_date, tavg, tmin, tmax, prcp, count(DISTINCT fetch_id) AS fetches
  FROM days GROUP BY ALL)"""

STATION_CTES_SQL = f"""cand AS (
  SELECT station_id, latitude, longitude FROM stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
pts AS (
  SELECT DISTINCT lat_municipio, lon_municipio FROM prepared
  WHERE data_notificacao IS NOT NULL AND lat_municipio IS NOT NULL AND lon_municipio IS NOT NULL
    AND NOT isnan(lat_municipio) AND NOT isnan(lon_municipio)),
nearest AS ({_nearest_sql('SELECT * FROM pts')}),
placedays AS (
  SELECT lat_municipio, lon_municipio, data_notificacao, count(*) AS cases FROM prepared
  WHERE lat_municipio IS NOT NULL AND lon_municipio IS NOT NULL AND data_notificacao IS NOT NULL
  GROUP BY ALL),
bounds AS (
  SELECT n.station_id, min(pd.data_notificacao) AS first_day, max(pd.data_notificacao) AS last_day,
         count(DISTINCT pd.data_notificacao) AS case_days,
         count(DISTINCT (pd.lat_municipio, pd.lon_municipio)) AS places
  FROM placedays pd JOIN nearest n
    ON pd.lat_municipio = n.lat_municipio AND pd.lon_municipio = n.lon_municipio
  GROUP BY n.station_id),
inrange AS (
  SELECT o.station_id, o.obs_date, o.tavg AS temperatura_media, o.prcp AS precipitacao
  FROM obs o JOIN bounds b ON o.station_id = b.station_id AND o.obs_date BETWEEN b.first_day AND b.last_day),
enriched AS (
  SELECT n.station_id, p.data_notificacao, p.lat_municipio, p.lon_municipio, p.ano_notificacao,
         p.nome_municipio, p.uf, p.nome_estado, p.regiao, p.idade, p.sexo, p.gestante,
         p.classificacao_final, p.criterio_confirmacao, p.foi_hospitalizado, p.evolucao_caso,
         p.e_doenca_trabalho, p.suspeita_clinica_chik, p.data_investigacao, p.data_sorologia,
         p.resultado_sorologia, p.data_chik_s1, p.resultado_chik_1, p.data_chik_s2,
         p.resultado_chik_2, p.id_uf_infeccao, o.tavg AS temperatura_media, o.prcp AS precipitacao,
         p.codigo_ibge
  FROM prepared p
  LEFT JOIN nearest n ON p.lat_municipio = n.lat_municipio AND p.lon_municipio = n.lon_municipio
  LEFT JOIN obs o ON o.station_id = n.station_id AND o.obs_date = p.data_notificacao)"""

CASES_AND_WEATHER_CTES_SQL = f"{CASES_CTES_SQL},\n{OBSERVATIONS_CTES_SQL},\n{STATION_CTES_SQL}"

_ENRICHED_COLUMNS_SQL = ", ".join(ENRICHED_COLUMNS)

DAILY_WEATHER_OBSERVATIONS_SQL = f"WITH {OBSERVATIONS_CTES_SQL}\nSELECT * FROM obs"
STREAMING_WEATHER_OBSERVATIONS_SQL = (
    f"WITH {OBSERVATIONS_CTES_SQL}\nSELECT station_id, obs_date, tavg, tmin, tmax, prcp FROM obs")
DISTINCT_PLACE_DAYS_SQL = f"{CASES_AND_WEATHER_CTES_SQL}\nSELECT * FROM placedays"
NEAREST_STATION_SQL = f"{CASES_AND_WEATHER_CTES_SQL}\nSELECT * FROM nearest"
PLACES_WITHOUT_STATION_SQL = (
    f"{CASES_AND_WEATHER_CTES_SQL}\nSELECT p.lat_municipio, p.lon_municipio, count(*) AS cases "
    f"FROM prepared p JOIN pts ON p.lat_municipio = pts.lat_municipio AND p.lon_municipio = pts.lon_municipio "
    f"WHERE NOT EXISTS (SELECT 1 FROM cand) GROUP BY ALL")
MUNICIPALITY_STATION_MAP_SQL = (
    f"{CASES_AND_WEATHER_CTES_SQL},\n"
    f"gp AS (SELECT * FROM geo WHERE lat_municipio IS NOT NULL AND lon_municipio IS NOT NULL "
    f"AND NOT isnan(lat_municipio) AND NOT isnan(lon_municipio)),\n"
    f"gn AS ({_nearest_sql('SELECT DISTINCT lat_municipio, lon_municipio FROM gp')})\n"
    f"SELECT gp.id_municipio_6_digitos, gn.station_id, gn.distance_km FROM gp JOIN gn "
    f"ON gp.lat_municipio = gn.lat_municipio AND gp.lon_municipio = gn.lon_municipio")
STATION_CASE_DATE_BOUNDS_SQL = f"{CASES_AND_WEATHER_CTES_SQL}\nSELECT * FROM bounds"
WEATHER_IN_CASE_RANGE_SQL = f"{CASES_AND_WEATHER_CTES_SQL}\nSELECT * FROM inrange"
STATIONS_WITHOUT_WEATHER_SQL = (
    f"{CASES_AND_WEATHER_CTES_SQL}\nSELECT b.station_id, b.first_day, b.last_day, "
    f"(SELECT count(*) FROM obs o WHERE o.station_id = b.station_id) AS observations_any FROM bounds b "
    f"WHERE NOT EXISTS (SELECT 1 FROM inrange r WHERE r.station_id = b.station_id)")
ENRICH_CASES_WITH_WEATHER_SQL = f"{CASES_AND_WEATHER_CTES_SQL}\nSELECT {_ENRICHED_COLUMNS_SQL} FROM enriched"
CASES_WITHOUT_WEATHER_SQL = (
    f"{CASES_AND_WEATHER_CTES_SQL}\nSELECT e.station_id, CAST(date_trunc('month', e.data_notificacao) AS DATE) "
    f"AS Mes, count(*) AS cases FROM enriched e WHERE e.station_id IS NOT NULL AND e.data_notificacao IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM obs o WHERE o.station_id = e.station_id AND o.obs_date = e.data_notificacao) "
    f"GROUP BY ALL")
