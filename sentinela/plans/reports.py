"""Dashboard and quality tables over prepared and weather-enriched cases.

Each report is one or two hash aggregations (partial aggregation before the
shuffle, so a hot municipality or region costs one partial row per task); the
shares divide by a window total over the already-aggregated rows.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.functions import codebooks as cb
from sentinela.functions.columns import month_start
from sentinela.operators.cases import is_confirmed
from sentinela.operators.duplicates import repeated_rows
from sentinela.operators.geography import geography_dimension
from sentinela.operators.joins import bounded_broadcast
from sentinela.operators.seasonal import monthly_counts
from sentinela.plans.inputs import (
    CODE_FIELDS_SQL,
    CASES_CTES_SQL,
    confirmed_cases,
    geography,
    municipal_cases,
    prepared_cases,
    source,
    typed_cases,
)
from sentinela.plans.weather import (
    CASES_AND_WEATHER_CTES_SQL,
    OBSERVATIONS_CTES_SQL,
    daily_weather_observations,
    enriched_cases,
)
from sentinela.sources.extracts import extract_schema_check as schema_check_op
from sentinela.sources.tables import extract_name

AGE_BANDS = [(lo, lo + 9) for lo in range(0, 80, 10)]
UNKNOWN_AGE = "Desconhecida"
APPROX_DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true."""
    return F.count(F.when(cond, F.lit(1)))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0."""
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def share_of(total_by=()) -> Column:
    """cases / sum(cases) over the aggregated rows (optionally per group)."""
    return ratio(F.col("cases"), F.sum("cases").over(Window.partitionBy(*total_by)))


def age_band(age: str = "idade") -> Column:
    """'0-9' ... '70-79', '80+' (80 to 120); 'Desconhecida' when NULL,
    negative or above 120."""
    a = F.col(age)
    expr = F.when(a.isNull() | (a < 0) | (a > 120), F.lit(UNKNOWN_AGE))
    for lo, hi in AGE_BANDS:
        expr = expr.when(a <= hi, F.lit(f"{lo}-{hi}"))
    return expr.otherwise(F.lit("80+"))


# ---------------------------------------------------------------------------
# Indicators


def kpis(df: DataFrame, by=()) -> DataFrame:
    """Notified, confirmed, hospitalised and disease-death counts of any
    prepared-case frame, with rates among confirmed cases, per ``by`` group."""
    conf = is_confirmed()
    out = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("notified"),
        count_if(conf).alias("confirmed"),
        count_if(conf & (F.col("foi_hospitalizado") == cb.HOSPITALISED_YES)).alias("hospitalised"),
        count_if(conf & (F.col("evolucao_caso") == cb.DEATH_BY_DISEASE)).alias("deaths"))
    return out.select(
        *by, "notified", "confirmed", "hospitalised", "deaths",
        ratio(F.col("hospitalised"), F.col("confirmed")).alias("hospitalisation_rate"),
        ratio(F.col("deaths"), F.col("confirmed")).alias("case_fatality_rate"))


def case_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notified, confirmed, hospitalised and disease deaths nationwide, with
    hospitalisation and fatality rates among confirmed cases."""
    return kpis(prepared_cases(source(spark, data_dir)))


def case_kpis_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case_kpis indicators per state abbreviation; 'Desconhecido' (unknown
    municipality or state) is its own group."""
    return kpis(prepared_cases(source(spark, data_dir)), by=["uf"])


def region_distribution(confirmed: DataFrame) -> DataFrame:
    """Cases per region (NULL its own row) and each region's share."""
    counts = confirmed.groupBy("regiao").agg(F.count(F.lit(1)).alias("cases"))
    return counts.select("regiao", "cases", share_of().alias("share"))


def age_band_distribution(confirmed: DataFrame) -> DataFrame:
    """Cases per ten-year age band and each band's share."""
    counts = confirmed.groupBy(age_band().alias("faixa_etaria")).agg(F.count(F.lit(1)).alias("cases"))
    return counts.select("faixa_etaria", "cases", share_of().alias("share"))


def age_sex_pyramid(confirmed: DataFrame) -> DataFrame:
    """Cases per age band and decoded sex."""
    return confirmed.groupBy(age_band().alias("faixa_etaria"), "sexo").agg(
        F.count(F.lit(1)).alias("cases"))


def hospitalisation_by_band(confirmed: DataFrame) -> DataFrame:
    """Per age band: cases, hospitalised, known status and the rate among the known."""
    h = F.col("foi_hospitalizado")
    out = confirmed.groupBy(age_band().alias("faixa_etaria")).agg(
        F.count(F.lit(1)).alias("confirmed"),
        count_if(h == cb.HOSPITALISED_YES).alias("hospitalised"),
        count_if(h.isin(cb.HOSPITALISED_YES, cb.HOSPITALISED_NO)).alias("known"))
    return out.select("faixa_etaria", "confirmed", "hospitalised", "known",
                      ratio(F.col("hospitalised"), F.col("known")).alias("rate"))


def shares_within(cases: DataFrame, group: str, category: str) -> DataFrame:
    """Cases per (group, category) with each category's share of its group."""
    counts = cases.groupBy(group, category).agg(F.count(F.lit(1)).alias("cases"))
    return counts.select(group, category, "cases", share_of([group]).alias("share"))


def lab_results(cases: DataFrame) -> DataFrame:
    """Results of the three laboratory tests, with dated and confirmed counts.

    The three tests are stacked with ``stack`` (one pass over the cases, three
    rows out per case) and aggregated once."""
    stacked = cases.select(
        is_confirmed().alias("_conf"),
        F.expr("stack(3, 'sorologia', resultado_sorologia, data_sorologia, "
               "'chik_1', resultado_chik_1, data_chik_s1, "
               "'chik_2', resultado_chik_2, data_chik_s2) AS (test, resultado, test_date)"))
    return stacked.groupBy("test", "resultado").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count("test_date").alias("with_date"),
        count_if(F.col("_conf")).alias("confirmed"))


def cases_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases per region (NULL region its own row) and their share of
    all confirmed cases."""
    return region_distribution(confirmed_cases(source(spark, data_dir)))


def cases_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases per ten-year age band and their share of all confirmed cases."""
    return age_band_distribution(confirmed_cases(source(spark, data_dir)))


def age_sex_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases per age band and decoded sex: the outbreak's population pyramid."""
    return age_sex_pyramid(confirmed_cases(source(spark, data_dir)))


def hospitalisation_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age band: confirmed cases, hospitalised, known hospitalisation status,
    and the hospitalisation rate among the known."""
    return hospitalisation_by_band(confirmed_cases(source(spark, data_dir)))


def outcome_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes of confirmed cases per age band, with each outcome's share of its band."""
    banded = confirmed_cases(source(spark, data_dir)).withColumn("faixa_etaria", age_band())
    return shares_within(banded, "faixa_etaria", "evolucao_caso")


def outcome_by_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes within each final classification, with each outcome's share of it."""
    return shares_within(prepared_cases(source(spark, data_dir)), "classificacao_final", "evolucao_caso")


def classification_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications per raw notification year and final classification."""
    return prepared_cases(source(spark, data_dir)).groupBy(
        "ano_notificacao", "classificacao_final").agg(F.count(F.lit(1)).alias("cases"))


def confirmation_criterion_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """How confirmed cases were confirmed in each state, with shares per state."""
    return shares_within(confirmed_cases(source(spark, data_dir)), "uf", "criterio_confirmacao")


def lab_results_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the three laboratory tests came out across all notifications."""
    return lab_results(prepared_cases(source(spark, data_dir)))


# ---------------------------------------------------------------------------
# Municipalities and states


def imported_cases_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases per notifying state, and how many were probably
    infected in another state."""
    src = source(spark, data_dir)
    cases = municipal_cases(src, confirmed_only=True)
    infection = F.col("id_uf_infeccao")
    counts = cases.groupBy("codigo_uf").agg(
        F.count(F.lit(1)).alias("confirmed"),
        F.count(infection).alias("infection_known"),
        count_if(infection.isNotNull() & (infection != F.col("codigo_uf"))).alias("imported"))
    states = bounded_broadcast(src.states().select("codigo_uf", "uf"))
    return counts.join(states, "codigo_uf", "left").select(
        "codigo_uf", "uf", "confirmed", "infection_known", "imported",
        ratio(F.col("imported"), F.col("infection_known")).alias("imported_share"))


def top_municipalities_by_year(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` municipalities by confirmed cases in each notification year.

    Counted per (year, municipality) first; the rank window then sorts at most
    one row per municipality within each year."""
    cases = municipal_cases(source(spark, data_dir), confirmed_only=True).where(
        F.col("data_notificacao").isNotNull())
    counts = cases.groupBy(F.year("data_notificacao").alias("ano"), "id_municipio",
                           "nome_municipio", "uf").agg(F.count(F.lit(1)).alias("cases"))
    w = Window.partitionBy("ano").orderBy(F.col("cases").desc(), F.col("id_municipio").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(F.col("ano").cast("int"), F.col("rank").cast("int"), "id_municipio",
                         "nome_municipio", "uf", "cases")


def approx_active_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct municipalities with confirmed cases per
    region and month (HyperLogLog++, 1% relative standard deviation)."""
    cases = municipal_cases(source(spark, data_dir), confirmed_only=True)
    return (cases.where(F.col("data_notificacao").isNotNull())
            .groupBy("regiao", month_start("data_notificacao").alias("Mes"))
            .agg(F.approx_count_distinct("id_municipio", APPROX_DISTINCT_RSD).alias("municipalities")))


def age_quartiles(confirmed: DataFrame, by=("regiao",)) -> DataFrame:
    """Exact count and approximate quartiles of age (0 to 120) per group; the
    sketches merge across tasks, so no group is gathered in one place, and the
    rank error is at most n / 10 000."""
    cases = confirmed.where(F.col("idade").between(0, 120))
    q = F.percentile_approx("idade", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    out = cases.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(*by, "n", F.col("q")[0].cast("int").alias("q1"),
                      F.col("q")[1].cast("int").alias("median"),
                      F.col("q")[2].cast("int").alias("q3"))


def age_quantiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate quartiles of age among confirmed cases per region."""
    return age_quartiles(confirmed_cases(source(spark, data_dir)))


def unmatched_municipality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw municipality codes matching no geography key, NULL included, with
    their notifications and confirmed cases."""
    src = source(spark, data_dir)
    typed = typed_cases(src)
    keys = bounded_broadcast(geography(src).select(F.col("id_municipio_6_digitos").alias("ID_MUNICIP")))
    unmatched = typed.join(keys, "ID_MUNICIP", "left_anti")
    return unmatched.groupBy(F.col("ID_MUNICIP").alias("id_municipio")).agg(
        F.count(F.lit(1)).alias("notifications"),
        count_if(F.col("CLASSI_FIN") == cb.CONFIRMED_CODE).alias("confirmed"))


def geography_dimension_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The municipal geography dimension, one row per 6-digit key."""
    src = source(spark, data_dir)
    geo = geography_dimension(src.municipalities(), src.states())
    return geo.select("id_municipio_6_digitos", "codigo_ibge", "nome_municipio", "lat_municipio",
                      "lon_municipio", "uf", "nome_estado", "regiao")


# ---------------------------------------------------------------------------
# Extract checks


def extract_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, type and usability of the 20 case fields in each yearly extract."""
    return schema_check_op(spark, source(spark, data_dir).extracts())


def repeated_notification_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once within one yearly extract (equal in every
    column, NULL equal to NULL), with the number of copies."""
    parts = []
    for year, df in sorted(source(spark, data_dir).extracts().items()):
        groups = repeated_rows(df)
        parts.append(groups.select(
            F.lit(extract_name(year)).alias("table_name"),
            F.col("NU_NOTIFIC").cast("string").alias("NU_NOTIFIC"),
            F.col("DT_NOTIFIC").cast("string").alias("DT_NOTIFIC"),
            F.col("ID_MUNICIP").cast("string").alias("ID_MUNICIP"),
            "copies"))
    return functools.reduce(DataFrame.unionByName, parts)


def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four extracts stacked by name into the 20 typed fields plus year."""
    return typed_cases(source(spark, data_dir))


# ---------------------------------------------------------------------------
# Weather reports over the enriched cases


def monthly_weather(enriched: DataFrame, by=()) -> DataFrame:
    """Confirmed, dated cases per month (and ``by`` group) with case-weighted
    mean temperature and precipitation."""
    cases = enriched.where(is_confirmed() & F.col("data_notificacao").isNotNull())
    return cases.groupBy(*by, month_start("data_notificacao").alias("Mes")).agg(
        F.count(F.lit(1)).alias("y"),
        F.avg("temperatura_media").alias("temperature"),
        F.avg("precipitacao").alias("rain"))


def monthly_weather_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases per region and month with their case-weighted mean
    temperature and precipitation."""
    return monthly_weather(enriched_cases(spark, data_dir), ["regiao"])


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL when fewer
    than 2 such rows or either is constant there.  Means carry rounding noise,
    so a range within it counts as constant."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv = F.when(both, F.col(x).cast("double"))
    yv = F.when(both, F.col(y).cast("double"))
    varies = lambda v: F.max(v) - F.min(v) > 1e-9 * F.greatest(F.max(F.abs(v)), F.lit(1e-3))
    corr = F.try_divide(F.covar_pop(xv, yv), F.sqrt(F.var_pop(xv) * F.var_pop(yv)))
    return F.when((F.count(xv) >= 2) & varies(xv) & varies(yv), corr)


def weather_correlations(monthly: DataFrame, by=()) -> DataFrame:
    """Pearson correlations between monthly cases, temperature and rain."""
    return monthly.groupBy(*by).agg(
        F.count(F.lit(1)).alias("months"),
        pearson("y", "temperature").alias("corr_cases_temperature"),
        pearson("y", "rain").alias("corr_cases_rain"),
        pearson("temperature", "rain").alias("corr_temperature_rain"))


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of monthly confirmed cases with case-weighted
    monthly temperature and rain, nationwide."""
    return weather_correlations(monthly_weather(enriched_cases(spark, data_dir)))


def weather_correlation_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather_correlation statistics computed within each region."""
    return weather_correlations(monthly_weather(enriched_cases(spark, data_dir), ["regiao"]), ["regiao"])


def dashboard_totals(enriched: DataFrame) -> DataFrame:
    """Counts and weather sums per month, state, age band and classification.

    Every figure can be added up, so a dashboard gets any selection's
    indicators, shares and mean weather from these rows alone."""
    status = F.col("foi_hospitalizado")
    return enriched.groupBy(
        month_start("data_notificacao").alias("Mes"), "regiao", "uf", age_band().alias("faixa_etaria"),
        "classificacao_final").agg(
        F.count(F.lit(1)).alias("cases"),
        count_if(status == cb.HOSPITALISED_YES).alias("hospitalised"),
        count_if(status.isin(cb.HOSPITALISED_YES, cb.HOSPITALISED_NO)).alias("hospitalisation_known"),
        count_if(F.col("evolucao_caso") == cb.DEATH_BY_DISEASE).alias("deaths"),
        F.count("temperatura_media").alias("temperature_cases"),
        F.sum("temperatura_media").alias("temperature_sum"),
        F.count("precipitacao").alias("rain_cases"),
        F.sum("precipitacao").alias("rain_sum"))


def weather_coverage(enriched: DataFrame, by=("regiao",)) -> DataFrame:
    """Per group: cases, and how many received a station and each weather measure."""
    out = enriched.groupBy(*by).agg(
        F.count(F.lit(1)).alias("cases"),
        F.count("station_id").alias("with_station"),
        F.count("temperatura_media").alias("with_temperature"),
        F.count("precipitacao").alias("with_rain"))
    return out.select(*by, "cases", "with_station", "with_temperature", "with_rain",
                      ratio(F.col("with_temperature"), F.col("cases")).alias("temperature_share"),
                      ratio(F.col("with_rain"), F.col("cases")).alias("rain_share"))


def weather_coverage_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: cases, and how many received a station and each weather measure."""
    return weather_coverage(enriched_cases(spark, data_dir))


def station_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly climate of every station from its daily observations."""
    obs = daily_weather_observations(spark, data_dir)
    return obs.groupBy("station_id", month_start("obs_date").alias("Mes")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("tavg").alias("tavg_mean"),
        F.min("tmin").alias("tmin_min"),
        F.max("tmax").alias("tmax_max"),
        F.sum("prcp").alias("prcp_total"),
        count_if(F.col("prcp") > 0).alias("rain_days"))


def station_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: confirmed cases served, their case-weighted
    weather, and the station's own monthly weather."""
    cases = enriched_cases(spark, data_dir).where(
        is_confirmed() & F.col("data_notificacao").isNotNull() & F.col("station_id").isNotNull())
    served = cases.groupBy("station_id", month_start("data_notificacao").alias("Mes")).agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg("temperatura_media").alias("case_tavg"),
        F.avg("precipitacao").alias("case_prcp"))
    own = daily_weather_observations(spark, data_dir).groupBy(
        "station_id", month_start("obs_date").alias("Mes")).agg(
        F.avg("tavg").alias("obs_tavg"), F.sum("prcp").alias("obs_prcp"))
    return served.join(own, ["station_id", "Mes"], "left").select(
        "station_id", "Mes", "cases", "case_tavg", "case_prcp", "obs_tavg", "obs_prcp")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of raw rows with a valid date and a known municipality (goal: at
    least 85%), and how many enriched cases received each weather measure.

    Enrichment keeps one row per raw row, so all figures come from a single
    aggregation over the enriched plan, carrying the matched official code as
    the "known municipality" flag."""
    enriched = enriched_cases(spark, data_dir, keep=("codigo_ibge",))
    stats = enriched.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        count_if(F.col("data_notificacao").isNotNull() & F.col("codigo_ibge").isNotNull())
        .alias("valid_rows"),
        F.count("station_id").alias("with_station"),
        F.count("temperatura_media").alias("_temp"),
        F.count("precipitacao").alias("_rain"))
    share = ratio(F.col("valid_rows"), F.col("raw_rows"))
    return stats.select(
        "raw_rows", "valid_rows", share.alias("valid_share"),
        F.coalesce(share >= F.lit(0.85), F.lit(False)).alias("retention_goal_met"),
        F.col("raw_rows").alias("enriched_rows"), "with_station",
        ratio(F.col("_temp"), F.col("raw_rows")).alias("temperature_share"),
        ratio(F.col("_rain"), F.col("raw_rows")).alias("rain_share"))


def regional_counts_for(df: DataFrame) -> DataFrame:
    """Confirmed, dated cases of any prepared-case frame per region and month."""
    return monthly_counts(df.where(is_confirmed()), by=["regiao"])


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, for tests, over the prepared and enriched CTEs.

_CONF = f"classificacao_final = '{cb.CONFIRMED}'"
_BAND_SQL = ("CASE WHEN idade IS NULL OR idade < 0 OR idade > 120 THEN 'Desconhecida' "
             + " ".join(f"WHEN idade <= {hi} THEN '{lo}-{hi}'" for lo, hi in AGE_BANDS)
             + " ELSE '80+' END")


def _kpis_sql(by: str = "") -> str:
    keys = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return (f"SELECT {keys}notified, confirmed, hospitalised, deaths, "
            f"CASE WHEN confirmed = 0 THEN NULL ELSE hospitalised / confirmed END AS hospitalisation_rate, "
            f"CASE WHEN confirmed = 0 THEN NULL ELSE deaths / confirmed END AS case_fatality_rate FROM ("
            f"SELECT {keys}count(*) AS notified, count(*) FILTER (WHERE {_CONF}) AS confirmed, "
            f"count(*) FILTER (WHERE {_CONF} AND foi_hospitalizado = 'Sim') AS hospitalised, "
            f"count(*) FILTER (WHERE {_CONF} AND evolucao_caso = 'Óbito pela doença') AS deaths "
            f"FROM prepared {group})")


def _share_sql(keys: str, where: str, total_by: str = "") -> str:
    part = f"PARTITION BY {total_by}" if total_by else ""
    return (f"SELECT {keys}, cases, cases / sum(cases) OVER ({part}) AS share FROM ("
            f"SELECT {keys}, count(*) AS cases FROM (SELECT *, {_BAND_SQL} AS faixa_etaria FROM prepared) "
            f"WHERE {where} GROUP BY ALL)")


def _monthly_weather_sql(by: str = "") -> str:
    keys = f"{by}, " if by else ""
    return (f"SELECT {keys}CAST(date_trunc('month', data_notificacao) AS DATE) AS Mes, count(*) AS y, "
            f"avg(temperatura_media) AS temperature, avg(precipitacao) AS rain FROM enriched "
            f"WHERE {_CONF} AND data_notificacao IS NOT NULL GROUP BY ALL")


def _pearson_sql(x: str, y: str) -> str:
    both = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    return (f"CASE WHEN count(*) {both} >= 2 AND var_pop({x}) {both} > 0 AND var_pop({y}) {both} > 0 "
            f"THEN covar_pop({x}, {y}) {both} / sqrt(var_pop({x}) {both} * var_pop({y}) {both}) END")


def _correlation_sql(by: str = "") -> str:
    keys = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return (f"SELECT {keys}count(*) AS months, {_pearson_sql('y', 'temperature')} AS corr_cases_temperature, "
            f"{_pearson_sql('y', 'rain')} AS corr_cases_rain, "
            f"{_pearson_sql('temperature', 'rain')} AS corr_temperature_rain "
            f"FROM ({_monthly_weather_sql(by)}) {group}")


CASE_KPIS_SQL = f"{CASES_CTES_SQL}\n{_kpis_sql()}"
CASE_KPIS_BY_STATE_SQL = f"{CASES_CTES_SQL}\n{_kpis_sql('uf')}"
CASES_BY_REGION_SQL = f"{CASES_CTES_SQL}\n{_share_sql('regiao', _CONF)}"
CASES_BY_AGE_BAND_SQL = f"{CASES_CTES_SQL}\n{_share_sql('faixa_etaria', _CONF)}"
AGE_SEX_DISTRIBUTION_SQL = (
    f"{CASES_CTES_SQL}\nSELECT {_BAND_SQL} AS faixa_etaria, sexo, count(*) AS cases FROM prepared "
    f"WHERE {_CONF} GROUP BY ALL")
HOSPITALISATION_BY_AGE_BAND_SQL = (
    f"{CASES_CTES_SQL}\nSELECT faixa_etaria, confirmed, hospitalised, known, "
    f"CASE WHEN known = 0 THEN NULL ELSE hospitalised / known END AS rate FROM ("
    f"SELECT {_BAND_SQL} AS faixa_etaria, count(*) AS confirmed, "
    f"count(*) FILTER (WHERE foi_hospitalizado = 'Sim') AS hospitalised, "
    f"count(*) FILTER (WHERE foi_hospitalizado IN ('Sim', 'Não')) AS known "
    f"FROM prepared WHERE {_CONF} GROUP BY ALL)")
OUTCOME_BY_AGE_BAND_SQL = f"{CASES_CTES_SQL}\n{_share_sql('faixa_etaria, evolucao_caso', _CONF, 'faixa_etaria')}"
OUTCOME_BY_CLASSIFICATION_SQL = (
    f"{CASES_CTES_SQL}\n{_share_sql('classificacao_final, evolucao_caso', 'TRUE', 'classificacao_final')}")
CLASSIFICATION_BY_YEAR_SQL = (
    f"{CASES_CTES_SQL}\nSELECT ano_notificacao, classificacao_final, count(*) AS cases FROM prepared GROUP BY ALL")
CONFIRMATION_CRITERION_BY_STATE_SQL = f"{CASES_CTES_SQL}\n{_share_sql('uf, criterio_confirmacao', _CONF, 'uf')}"
LAB_RESULTS_SUMMARY_SQL = (
    f"{CASES_CTES_SQL}\nSELECT test, resultado, count(*) AS cases, count(test_date) AS with_date, "
    f"count(*) FILTER (WHERE conf) AS confirmed FROM ("
    f"SELECT 'sorologia' AS test, resultado_sorologia AS resultado, data_sorologia AS test_date, "
    f"{_CONF} AS conf FROM prepared UNION ALL "
    f"SELECT 'chik_1', resultado_chik_1, data_chik_s1, {_CONF} FROM prepared UNION ALL "
    f"SELECT 'chik_2', resultado_chik_2, data_chik_s2, {_CONF} FROM prepared) GROUP BY ALL")
IMPORTED_CASES_BY_STATE_SQL = (
    f"{CASES_CTES_SQL}\nSELECT c.codigo_uf, s.uf, confirmed, infection_known, imported, "
    f"CASE WHEN infection_known = 0 THEN NULL ELSE imported / infection_known END AS imported_share FROM ("
    f"SELECT codigo_uf, count(*) AS confirmed, count(id_uf_infeccao) AS infection_known, "
    f"count(*) FILTER (WHERE id_uf_infeccao IS NOT NULL AND id_uf_infeccao <> codigo_uf) AS imported "
    f"FROM prepared WHERE {_CONF} AND id_municipio IS NOT NULL GROUP BY codigo_uf) c "
    f"LEFT JOIN states s ON c.codigo_uf = s.codigo_uf")
TOP_MUNICIPALITIES_BY_YEAR_SQL = (
    f"{CASES_CTES_SQL}\nSELECT CAST(ano AS INTEGER) AS ano, CAST(rank AS INTEGER) AS rank, id_municipio, "
    f"nome_municipio, uf, cases FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY ano ORDER BY cases DESC, id_municipio) AS rank FROM ("
    f"SELECT year(data_notificacao) AS ano, id_municipio, nome_municipio, geo_uf AS uf, count(*) AS cases "
    f"FROM prepared WHERE {_CONF} AND data_notificacao IS NOT NULL AND id_municipio IS NOT NULL "
    f"GROUP BY ALL)) WHERE rank <= 10")
UNMATCHED_MUNICIPALITY_CODES_SQL = (
    f"{CASES_CTES_SQL}\nSELECT ID_MUNICIP AS id_municipio, count(*) AS notifications, "
    f"count(*) FILTER (WHERE CLASSI_FIN = 13) AS confirmed FROM typed t "
    f"WHERE NOT EXISTS (SELECT 1 FROM geo g WHERE g.id_municipio_6_digitos = t.ID_MUNICIP) GROUP BY ALL")
GEOGRAPHY_DIMENSION_SQL = (
    f"{CASES_CTES_SQL}\nSELECT id_municipio_6_digitos, codigo_ibge, nome_municipio, lat_municipio, "
    f"lon_municipio, uf, nome_estado, regiao FROM geo")
UNION_EXTRACTS_SQL = (
    f"{CASES_CTES_SQL}\nSELECT DT_NOTIFIC, NU_ANO, ID_MUNICIP, ANO_NASC, CS_SEXO, CS_GESTANT, DT_INVEST, "
    f"DT_CHIK_S1, DT_CHIK_S2, RES_CHIKS1, RES_CHIKS2, DT_SORO, RESUL_SORO, HOSPITALIZ, COUFINF, CLASSI_FIN, "
    f"CRITERIO, DOENCA_TRA, CLINC_CHIK, EVOLUCAO, source_year FROM typed")
_FIELD_KINDS_SQL = ", ".join(
    f"('{name}', '{'code' if name in CODE_FIELDS_SQL else 'text'}')"
    for name in ("DT_NOTIFIC", "NU_ANO", "ID_MUNICIP", "ANO_NASC", "CS_SEXO", "CS_GESTANT", "DT_INVEST",
                 "DT_CHIK_S1", "DT_CHIK_S2", "RES_CHIKS1", "RES_CHIKS2", "DT_SORO", "RESUL_SORO",
                 "HOSPITALIZ", "COUFINF", "CLASSI_FIN", "CRITERIO", "DOENCA_TRA", "CLINC_CHIK", "EVOLUCAO"))
EXTRACT_SCHEMA_CHECK_SQL = (
    f"WITH f(field, kind) AS (VALUES {_FIELD_KINDS_SQL}),\n"
    f"t(table_name) AS (VALUES ('notif_2022'), ('notif_2023'), ('notif_2024'), ('notif_2025')),\n"
    f"c AS (SELECT table_name, column_name, data_type FROM information_schema.columns)\n"
    f"SELECT t.table_name, f.field, c.column_name IS NOT NULL AS present, "
    f"CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' "
    f"WHEN 'SMALLINT' THEN 'smallint' WHEN 'TINYINT' THEN 'tinyint' WHEN 'DOUBLE' THEN 'double' "
    f"WHEN 'DATE' THEN 'date' ELSE lower(c.data_type) END AS source_type, "
    f"CASE WHEN c.column_name IS NULL THEN false WHEN f.kind = 'code' "
    f"THEN c.data_type IN ('VARCHAR', 'INTEGER', 'BIGINT', 'SMALLINT', 'TINYINT') "
    f"ELSE c.data_type = 'VARCHAR' END AS usable "
    f"FROM t CROSS JOIN f LEFT JOIN c ON c.table_name = t.table_name AND c.column_name = f.field")
REPEATED_NOTIFICATION_ROWS_SQL = " UNION ALL ".join(
    f"SELECT 'notif_{y}' AS table_name, NU_NOTIFIC, DT_NOTIFIC, ID_MUNICIP, copies FROM "
    f"(SELECT *, count(*) AS copies FROM notif_{y} GROUP BY ALL) WHERE copies > 1"
    for y in (2022, 2023, 2024, 2025))

MONTHLY_WEATHER_BY_REGION_SQL = f"{CASES_AND_WEATHER_CTES_SQL}\n{_monthly_weather_sql('regiao')}"
WEATHER_CORRELATION_SQL = f"{CASES_AND_WEATHER_CTES_SQL}\n{_correlation_sql()}"
WEATHER_CORRELATION_BY_REGION_SQL = f"{CASES_AND_WEATHER_CTES_SQL}\n{_correlation_sql('regiao')}"
WEATHER_COVERAGE_BY_REGION_SQL = (
    f"{CASES_AND_WEATHER_CTES_SQL}\nSELECT regiao, cases, with_station, with_temperature, with_rain, "
    f"with_temperature / cases AS temperature_share, with_rain / cases AS rain_share FROM ("
    f"SELECT regiao, count(*) AS cases, count(station_id) AS with_station, "
    f"count(temperatura_media) AS with_temperature, count(precipitacao) AS with_rain "
    f"FROM enriched GROUP BY regiao)")
STATION_MONTHLY_CLIMATE_SQL = (
    f"WITH {OBSERVATIONS_CTES_SQL}\nSELECT station_id, CAST(date_trunc('month', obs_date) AS DATE) AS Mes, "
    f"count(*) AS days, avg(tavg) AS tavg_mean, min(tmin) AS tmin_min, max(tmax) AS tmax_max, "
    f"sum(prcp) AS prcp_total, count(*) FILTER (WHERE prcp > 0) AS rain_days FROM obs GROUP BY ALL")
STATION_MONTHLY_PANEL_SQL = (
    f"{CASES_AND_WEATHER_CTES_SQL},\n"
    f"served AS (SELECT station_id, CAST(date_trunc('month', data_notificacao) AS DATE) AS Mes, "
    f"count(*) AS cases, avg(temperatura_media) AS case_tavg, avg(precipitacao) AS case_prcp FROM enriched "
    f"WHERE {_CONF} AND data_notificacao IS NOT NULL AND station_id IS NOT NULL GROUP BY ALL),\n"
    f"own AS (SELECT station_id, CAST(date_trunc('month', obs_date) AS DATE) AS Mes, avg(tavg) AS obs_tavg, "
    f"sum(prcp) AS obs_prcp FROM obs GROUP BY ALL)\n"
    f"SELECT s.station_id, s.Mes, cases, case_tavg, case_prcp, obs_tavg, obs_prcp FROM served s "
    f"LEFT JOIN own o ON s.station_id = o.station_id AND s.Mes = o.Mes")
QUALITY_REPORT_SQL = (
    f"{CASES_AND_WEATHER_CTES_SQL}\nSELECT raw_rows, valid_rows, valid_rows / raw_rows AS valid_share, "
    f"coalesce(valid_rows / raw_rows >= 0.85, false) AS retention_goal_met, raw_rows AS enriched_rows, "
    f"with_station, temp / raw_rows AS temperature_share, rain / raw_rows AS rain_share FROM ("
    f"SELECT count(*) AS raw_rows, count(*) FILTER (WHERE data_notificacao IS NOT NULL "
    f"AND codigo_ibge IS NOT NULL) AS valid_rows, count(station_id) AS with_station, "
    f"count(temperatura_media) AS temp, count(precipitacao) AS rain FROM enriched)")
DASHBOARD_FACTS_SQL = (
    f"{CASES_AND_WEATHER_CTES_SQL}\nSELECT CAST(date_trunc('month', data_notificacao) AS DATE) AS Mes, regiao, uf, "
    f"{_BAND_SQL} AS faixa_etaria, classificacao_final, count(*) AS cases, "
    f"count(*) FILTER (WHERE foi_hospitalizado = 'Sim') AS hospitalised, "
    f"count(*) FILTER (WHERE foi_hospitalizado IN ('Sim', 'Não')) AS hospitalisation_known, "
    f"count(*) FILTER (WHERE evolucao_caso = 'Óbito pela doença') AS deaths, "
    f"count(temperatura_media) AS temperature_cases, sum(temperatura_media) AS temperature_sum, "
    f"count(precipitacao) AS rain_cases, sum(precipitacao) AS rain_sum FROM enriched GROUP BY ALL")
