"""Monthly confirmed-case series and their trend-and-annual-cycle models.

Every job takes ``(spark, data_dir)``, reads the raw tables under ``data_dir``
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.functions.codebooks import CONFIRMED
from sentinela.operators.seasonal import (
    COEFFICIENTS,
    fit_seasonal_trend,
    forecast_from_fit,
    forecast_series,
    monthly_counts,
    prediction,
    seasonal_features,
    with_series_fit,
)
from sentinela.plans.inputs import CASES_CTES_SQL, confirmed_cases, municipal_cases, prepared_cases, source

# ---------------------------------------------------------------------------
# Counts


def monthly_confirmed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases with a date per calendar month, nationwide."""
    return monthly_counts(confirmed_cases(source(spark, data_dir)))


def regional_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases per region (NULL region its own group) and month."""
    return monthly_counts(confirmed_cases(source(spark, data_dir)), by=["regiao"])


def state_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases per state abbreviation ('Desconhecido' included) and month."""
    return monthly_counts(confirmed_cases(source(spark, data_dir)), by=["uf"])


def _municipal_confirmed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = municipal_cases(source(spark, data_dir), confirmed_only=True)
    return monthly_counts(cases, by=["id_municipio"])


def municipality_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed, dated cases per matched municipality and month.

    Counted first (partial aggregation before the shuffle, so the very large
    municipality costs one row per month), then named from the geography."""
    src = source(spark, data_dir)
    cases = municipal_cases(src, confirmed_only=True)
    counts = monthly_counts(cases, by=["id_municipio", "nome_municipio", "uf"])
    return counts.select("id_municipio", "Mes", "nome_municipio", "uf", "y")


def monthly_counts_by_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated notifications per final classification and month."""
    return monthly_counts(prepared_cases(source(spark, data_dir)), by=["classificacao_final"])


def monthly_change_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change per region: the previous calendar month's count
    (0 when absent), the change and the growth rate.

    ``lag`` over each region's months in order; the lagged row counts only when
    it is exactly the previous calendar month."""
    counts = regional_monthly_counts(spark, data_dir)
    w = Window.partitionBy("regiao").orderBy("Mes")
    prev_mes = F.lag("Mes").over(w)
    prev_y = F.lag("y").over(w)
    out = counts.withColumn(
        "prev_y",
        F.when(prev_mes == F.add_months("Mes", -1), prev_y).otherwise(F.lit(0)).cast("long"))
    return out.select(
        "regiao", "Mes", "y", "prev_y",
        (F.col("y") - F.col("prev_y")).alias("change"),
        F.try_divide((F.col("y") - F.col("prev_y")).cast("double"),
                     F.nullif(F.col("prev_y"), F.lit(0)).cast("double")).alias("growth"),
    )


# ---------------------------------------------------------------------------
# National model


def national_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly confirmed series with trend index and annual terms."""
    return seasonal_features(monthly_confirmed_series(spark, data_dir))


def seasonal_fit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """National least-squares coefficients with months and in-sample R²."""
    fit = fit_seasonal_trend(national_features(spark, data_dir))
    return fit.select("months", *COEFFICIENTS, "r2")


def fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample model value for every observed month."""
    fitted = with_series_fit(national_features(spark, data_dir))
    return fitted.select("Mes", "y", "t", "fitted")


def national_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-month national forecast, computed lazily from the raw tables."""
    return forecast_series(monthly_confirmed_series(spark, data_dir))


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, fitted and forecast values as one long (serie, Mes, value) table.

    Fitted values and the forecast come from the same feature frame."""
    features = national_features(spark, data_dir)
    history = with_series_fit(features).select(
        "Mes", F.col("y").cast("double").alias("actual"), F.col("fitted"))
    long_history = history.unpivot("Mes", ["actual", "fitted"], "serie", "value")
    forecast = forecast_from_fit(fit_seasonal_trend(features)).select(
        F.lit("forecast").alias("serie"), "Mes", F.col("casos_previstos").alias("value"))
    return long_history.select("serie", "Mes", "value").unionByName(forecast)


def excess_case_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose count exceeds the fitted value by more than two residual
    standard errors, s = sqrt(RSS / (months - 4))."""
    fitted = with_series_fit(national_features(spark, data_dir))
    whole = Window.partitionBy()
    resid = F.col("y") - F.col("fitted")
    scored = fitted.withColumns({
        "_rss": F.sum(resid * resid).over(whole),
        "_months": F.count(F.lit(1)).over(whole),
    }).withColumn(
        "_s", F.when(F.col("_months") > 4, F.sqrt(F.col("_rss") / (F.col("_months") - F.lit(4)))))
    flagged = scored.where(F.col("fitted").isNotNull() & F.col("_s").isNotNull()
                           & (F.col("y") > F.col("fitted") + F.lit(2.0) * F.col("_s")))
    return flagged.select(
        "Mes", "y", "fitted", resid.alias("excess"),
        F.try_divide(resid, F.col("_s")).alias("z"))


def forecast_evaluation(spark: SparkSession, data_dir: str, holdout: int = 12) -> DataFrame:
    """Fit on all but the last ``holdout`` observed months and score the
    predictions on those months: MAE, RMSE, MAPE and R²."""
    features = national_features(spark, data_dir)
    whole = Window.partitionBy()
    marked = features.withColumn(
        "_test", F.col("t") > F.max("t").over(whole) - F.lit(holdout))
    fitted = with_series_fit(marked, mask=~F.col("_test"))
    test = F.col("_test")
    err = F.when(test, F.col("y") - F.col("fitted"))
    y = F.when(test, F.col("y").cast("double"))
    out = fitted.agg(
        F.count(F.lit(1)).alias("_all"),
        F.count(y).alias("test_months"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err) / y).alias("mape"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(y).alias("_var"),
    )
    return out.select(
        (F.col("_all") - F.col("test_months")).cast("long").alias("train_months"),
        F.col("test_months").cast("long").alias("test_months"),
        "mae", "rmse", "mape",
        F.when(F.col("_var") > 0,
               F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("test_months"))).alias("r2"),
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Refit from every origin k = 4 .. last t on months t < k, then predict
    months k .. k + horizon - 1 that exist.

    The refits are running-frame window aggregates (rows before the current
    one), so all origins cost one ordered pass over the series; the months to
    predict come from ``lead``.  No pair of origin and month is enumerated
    beyond the ``horizon`` predictions themselves."""
    features = national_features(spark, data_dir)
    order = Window.partitionBy().orderBy("t")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    fitted = with_series_fit(features, window=before)
    origins = fitted.where(F.col("t") >= 4).select(
        F.col("t").alias("origin_t"), *COEFFICIENTS,
        *[F.lead(F.struct("t", "Mes", "y", "seno_mes", "cosseno_mes"), h).over(order).alias(f"_h{h}")
          for h in range(horizon)])
    rows = origins.select(
        "origin_t", *COEFFICIENTS,
        F.explode(F.array(*[F.struct(F.lit(h + 1).alias("horizon"), F.col(f"_h{h}").alias("m"))
                            for h in range(horizon)])).alias("p"))
    rows = rows.where(F.col("p.m").isNotNull()).select(
        "origin_t", "p.m.t", "p.m.Mes", F.col("p.horizon").cast("int").alias("horizon"),
        "p.m.y", "p.m.seno_mes", "p.m.cosseno_mes", *COEFFICIENTS)
    return rows.select("origin_t", "t", "Mes", "horizon", "y", prediction().alias("predicted"))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national forecast as month and predicted cases alone."""
    return forecast_series(monthly_confirmed_series(spark, data_dir)).select("Mes", "casos_previstos")


# ---------------------------------------------------------------------------
# Per-group models


def regional_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per region (NULL region its own series), 24 months each."""
    return forecast_series(regional_monthly_counts(spark, data_dir), by=["regiao"])


def regional_fit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and R² of each region's model."""
    series = regional_monthly_counts(spark, data_dir)
    fit = fit_seasonal_trend(seasonal_features(series, ["regiao"]), ["regiao"])
    return fit.select("regiao", "months", *COEFFICIENTS, "r2")


def state_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per state, 24 months each."""
    return forecast_series(state_monthly_counts(spark, data_dir), by=["uf"])


def municipality_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per municipality's monthly series, 24 months each.

    Thousands of series fit in one grouped aggregation; the features window is
    partitioned by municipality, so no series is ever gathered in one task
    beyond its own months."""
    return forecast_series(_municipal_confirmed_series(spark, data_dir), by=["id_municipio"])


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, for tests.  The least-squares fit is restated with DuckDB's
# covariance aggregates and Cramer's rule; fit quality and residual figures
# are computed from explicit residuals.


def _series_sql(by: str = "", where: str = "TRUE", source: str = "prepared") -> str:
    keys = f"{by}, " if by else ""
    return (f"SELECT {keys}CAST(date_trunc('month', data_notificacao) AS DATE) AS Mes, count(*) AS y "
            f"FROM {source} WHERE classificacao_final = '{CONFIRMED}' AND data_notificacao IS NOT NULL "
            f"AND {where} GROUP BY ALL")


def _features_sql(series: str, by: str = "") -> str:
    keys = f"{by}, " if by else ""
    part = f"PARTITION BY {by} " if by else ""
    return (f"SELECT {keys}Mes, y, row_number() OVER ({part}ORDER BY Mes) - 1 AS t, "
            f"CAST(month(Mes) AS DOUBLE) AS mes_do_ano, "
            f"sin(2 * pi() * month(Mes) / 12) AS seno_mes, cos(2 * pi() * month(Mes) / 12) AS cosseno_mes "
            f"FROM {series}")


def _fit_sql(features: str, by: str = "", where: str = "TRUE") -> str:
    """Coefficients per series from rows satisfying ``where``."""
    keys = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    f = f"FILTER (WHERE {where})"
    moments = (
        f"SELECT {keys}count(*) AS months, max(Mes) AS last_mes, max(t) AS last_t, "
        f"count(*) {f} AS n, avg(t) {f} AS m1, avg(seno_mes) {f} AS m2, avg(cosseno_mes) {f} AS m3, "
        f"avg(y) {f} AS my, var_pop(t) {f} AS c11, var_pop(seno_mes) {f} AS c22, "
        f"var_pop(cosseno_mes) {f} AS c33, covar_pop(t, seno_mes) {f} AS c12, "
        f"covar_pop(t, cosseno_mes) {f} AS c13, covar_pop(seno_mes, cosseno_mes) {f} AS c23, "
        f"covar_pop(t, y) {f} AS v1, covar_pop(seno_mes, y) {f} AS v2, covar_pop(cosseno_mes, y) {f} AS v3 "
        f"FROM {features} {group}")
    det = "(c11*(c22*c33 - c23*c23) - c12*(c12*c33 - c23*c13) + c13*(c12*c23 - c22*c13))"
    b1 = "(v1*(c22*c33 - c23*c23) - c12*(v2*c33 - c23*v3) + c13*(v2*c23 - c22*v3))"
    b2 = "(c11*(v2*c33 - c23*v3) - v1*(c12*c33 - c23*c13) + c13*(c12*v3 - v2*c13))"
    b3 = "(c11*(c22*v3 - v2*c23) - c12*(c12*v3 - v2*c13) + v1*(c12*c23 - c22*c13))"
    ok = (f"(n >= 4 AND c11 >= 1e-12 AND c22 >= 1e-12 AND c33 >= 1e-12 "
          f"AND abs({det}) / (c11*c22*c33) >= 1e-10)")
    return (f"SELECT {keys}months, last_mes, last_t, "
            f"CASE WHEN {ok} THEN my - ({b1}/{det})*m1 - ({b2}/{det})*m2 - ({b3}/{det})*m3 END AS intercept, "
            f"CASE WHEN {ok} THEN {b1}/{det} END AS b_t, CASE WHEN {ok} THEN {b2}/{det} END AS b_sin, "
            f"CASE WHEN {ok} THEN {b3}/{det} END AS b_cos FROM ({moments})")


def _on(by: str, left: str, right: str) -> str:
    return " AND ".join(f"{left}.{k.strip()} IS NOT DISTINCT FROM {right}.{k.strip()}"
                        for k in by.split(",")) if by else "TRUE"


def _forecast_sql(fit: str, by: str = "") -> str:
    keys = f"{by}, " if by else ""
    return (f"SELECT {keys}CAST(last_mes + to_months(i) AS DATE) AS Mes, CAST(last_t + i AS BIGINT) AS t, "
            f"CAST(month(last_mes + to_months(i)) AS DOUBLE) AS mes_do_ano, "
            f"sin(2 * pi() * month(last_mes + to_months(i)) / 12) AS seno_mes, "
            f"cos(2 * pi() * month(last_mes + to_months(i)) / 12) AS cosseno_mes, "
            f"intercept + b_t * (last_t + i) + b_sin * sin(2 * pi() * month(last_mes + to_months(i)) / 12) "
            f"+ b_cos * cos(2 * pi() * month(last_mes + to_months(i)) / 12) AS casos_previstos "
            f"FROM ({fit}) CROSS JOIN range(1, 25) AS r(i)")


_FITTED_SQL = (
    f"SELECT f.Mes, f.y, f.t, c.intercept + c.b_t * f.t + c.b_sin * f.seno_mes + c.b_cos * f.cosseno_mes "
    f"AS fitted FROM feat f CROSS JOIN ({_fit_sql('feat')}) c")

_NATIONAL = f"{CASES_CTES_SQL},\nfeat AS ({_features_sql('(' + _series_sql() + ')')})"

REGIONAL_MONTHLY_COUNTS_SQL = f"{CASES_CTES_SQL}\n{_series_sql('regiao')}"
MONTHLY_CONFIRMED_SERIES_SQL = f"{CASES_CTES_SQL}\n{_series_sql()}"
STATE_MONTHLY_COUNTS_SQL = f"{CASES_CTES_SQL}\n{_series_sql('uf')}"
MUNICIPALITY_MONTHLY_COUNTS_SQL = (
    f"{CASES_CTES_SQL}\nSELECT id_municipio, CAST(date_trunc('month', data_notificacao) AS DATE) AS Mes, "
    f"nome_municipio, geo_uf AS uf, count(*) AS y FROM prepared WHERE classificacao_final = '{CONFIRMED}' "
    f"AND data_notificacao IS NOT NULL AND id_municipio IS NOT NULL GROUP BY ALL")
MONTHLY_COUNTS_BY_CLASSIFICATION_SQL = (
    f"{CASES_CTES_SQL}\nSELECT classificacao_final, CAST(date_trunc('month', data_notificacao) AS DATE) "
    f"AS Mes, count(*) AS y FROM prepared WHERE data_notificacao IS NOT NULL GROUP BY ALL")
MONTHLY_CHANGE_BY_REGION_SQL = (
    f"{CASES_CTES_SQL},\nc AS ({_series_sql('regiao')})\n"
    f"SELECT a.regiao, a.Mes, a.y, coalesce(b.y, 0) AS prev_y, a.y - coalesce(b.y, 0) AS change, "
    f"CASE WHEN coalesce(b.y, 0) = 0 THEN NULL ELSE (a.y - b.y) / b.y END AS growth "
    f"FROM c a LEFT JOIN c b ON a.regiao IS NOT DISTINCT FROM b.regiao "
    f"AND b.Mes = CAST(a.Mes - INTERVAL 1 MONTH AS DATE)")
SEASONAL_FEATURES_SQL = f"{_NATIONAL}\nSELECT * FROM feat"
SEASONAL_FIT_COEFFICIENTS_SQL = (
    f"{_NATIONAL},\nfit AS ({_fit_sql('feat')}),\nres AS ({_FITTED_SQL})\n"
    f"SELECT months, intercept, b_t, b_sin, b_cos, "
    f"CASE WHEN intercept IS NOT NULL AND (SELECT var_pop(y) FROM res) > 0 THEN "
    f"1 - (SELECT sum((y - fitted) * (y - fitted)) FROM res) / "
    f"(SELECT sum((y - a) * (y - a)) FROM res, (SELECT avg(y) AS a FROM res)) END AS r2 FROM fit")
FITTED_VALUES_SQL = f"{_NATIONAL}\n{_FITTED_SQL}"
FORECAST_NATIONAL_SQL = f"{_NATIONAL}\n{_forecast_sql(_fit_sql('feat'))}"
FORECAST_TIMELINE_SQL = (
    f"{_NATIONAL}\nSELECT 'actual' AS serie, Mes, CAST(y AS DOUBLE) AS value FROM feat "
    f"UNION ALL SELECT 'fitted', Mes, fitted FROM ({_FITTED_SQL}) "
    f"UNION ALL SELECT 'forecast', Mes, casos_previstos FROM ({_forecast_sql(_fit_sql('feat'))})")
EXCESS_CASE_MONTHS_SQL = (
    f"{_NATIONAL},\nres AS ({_FITTED_SQL}),\n"
    f"s AS (SELECT CASE WHEN count(*) > 4 THEN sqrt(sum((y - fitted) * (y - fitted)) / (count(*) - 4)) END "
    f"AS s FROM res)\n"
    f"SELECT Mes, y, fitted, y - fitted AS excess, (y - fitted) / s AS z FROM res, s "
    f"WHERE fitted IS NOT NULL AND s IS NOT NULL AND y > fitted + 2 * s")
FORECAST_EVALUATION_SQL = (
    f"{_NATIONAL},\nmarked AS (SELECT *, t > (SELECT max(t) FROM feat) - 12 AS test FROM feat),\n"
    f"fit AS ({_fit_sql('marked', where='NOT test')}),\n"
    f"p AS (SELECT m.y, fit.intercept + fit.b_t * m.t + fit.b_sin * m.seno_mes + fit.b_cos * m.cosseno_mes "
    f"AS p FROM marked m, fit WHERE m.test)\n"
    f"SELECT (SELECT count(*) FROM feat) - count(*) AS train_months, count(*) AS test_months, "
    f"avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p) / y) AS mape, "
    f"CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2 FROM p")
ROLLING_ORIGIN_BACKTEST_SQL = (
    f"{_NATIONAL},\norigins AS (SELECT t AS k FROM feat WHERE t >= 4),\n"
    f"train AS (SELECT o.k, f.* FROM origins o JOIN feat f ON f.t < o.k),\n"
    f"fits AS ({_fit_sql('train', by='k')})\n"
    f"SELECT fits.k AS origin_t, f.t, f.Mes, CAST(f.t - fits.k + 1 AS INTEGER) AS horizon, f.y, "
    f"fits.intercept + fits.b_t * f.t + fits.b_sin * f.seno_mes + fits.b_cos * f.cosseno_mes AS predicted "
    f"FROM fits JOIN feat f ON f.t BETWEEN fits.k AND fits.k + 2")


def _grouped_forecast_sql(by: str, series: str) -> str:
    return (f"{CASES_CTES_SQL},\nfeat AS ({_features_sql('(' + series + ')', by)})\n"
            f"{_forecast_sql(_fit_sql('feat', by), by)}")


REGIONAL_FORECAST_SQL = _grouped_forecast_sql("regiao", _series_sql("regiao"))
STATE_FORECAST_SQL = _grouped_forecast_sql("uf", _series_sql("uf"))
MUNICIPALITY_FORECAST_SQL = _grouped_forecast_sql(
    "id_municipio", _series_sql("id_municipio", where="id_municipio IS NOT NULL"))
REGIONAL_FIT_COEFFICIENTS_SQL = (
    f"{CASES_CTES_SQL},\nfeat AS ({_features_sql('(' + _series_sql('regiao') + ')', 'regiao')}),\n"
    f"fit AS ({_fit_sql('feat', 'regiao')}),\n"
    f"res AS (SELECT f.regiao, f.y, c.intercept + c.b_t * f.t + c.b_sin * f.seno_mes "
    f"+ c.b_cos * f.cosseno_mes AS fitted FROM feat f JOIN fit c ON {_on('regiao', 'f', 'c')}),\n"
    f"q AS (SELECT regiao, sum((y - fitted) * (y - fitted)) AS rss, var_pop(y) * count(*) AS tss "
    f"FROM res GROUP BY regiao)\n"
    f"SELECT fit.regiao, months, intercept, b_t, b_sin, b_cos, "
    f"CASE WHEN intercept IS NOT NULL AND q.tss > 0 THEN 1 - q.rss / q.tss END AS r2 "
    f"FROM fit JOIN q ON {_on('regiao', 'fit', 'q')}")
