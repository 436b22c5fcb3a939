"""Who is likelier to be hospitalised, and where the next outbreak may be."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.functions import codebooks as cb
from sentinela.functions.columns import annual_cosine, annual_sine, month_of_year
from sentinela.operators.joins import bounded_broadcast
from sentinela.operators.lineage import materialize
from sentinela.plans.inputs import confirmed_cases, source
from sentinela.plans.reports import age_band, count_if, station_monthly_climate
from sentinela.plans.series import municipality_monthly_counts
from sentinela.plans.weather import municipality_station_map
from sentinela.sources.sinks import write_table

FACTORS = ("faixa_etaria", "sexo", "gestante", "regiao")
RISK_TABLE = "risco_de_surtos"
WINDOW_MONTHS = 12

# ---------------------------------------------------------------------------
# Hospitalisation


def adjusted_effects(design: np.ndarray, cases: np.ndarray, events: np.ndarray) -> np.ndarray:
    """Log-odds effect of each column of a 0/1 ``design``, by Newton's method.

    Maximises the log-likelihood less half the sum of the squared effects; the
    intercept (not returned) is free."""
    x = np.column_stack([np.ones(len(design)), design])
    penalty = np.r_[0.0, np.ones(design.shape[1])]

    def loss(b: np.ndarray) -> float:
        return float(cases @ np.logaddexp(0, x @ b) - events @ (x @ b) + penalty @ b**2 / 2)

    share = events.sum() / cases.sum()
    effects = np.r_[np.log(share / (1 - share)), np.zeros(design.shape[1])]
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ effects)))
        slope = x.T @ (events - cases * p) - penalty * effects
        step = np.linalg.solve((x.T * (cases * p * (1 - p))) @ x + np.diag(penalty), slope)
        size = 1.0
        while size > 1e-6 and loss(effects + size * step) > loss(effects):
            size /= 2
        effects = effects + size * step
        if np.abs(step).max() < 1e-9:
            break
    return effects[1:]


def risk_factors(cases: DataFrame) -> DataFrame:
    """Cases, hospitalised and adjusted odds ratio of every level of the FACTORS.

    ``cases`` has these columns and ``hospitalised`` (boolean).  Spark counts
    the cases of each combination of levels; only these counts, as many as the
    codes allow whatever the number of cases, are fitted on the driver.  NULL
    is a level like others.  Ratios are NULL if all or no cases are hospitalised."""
    levels = [F.col(name).cast("string").alias(name) for name in FACTORS]
    counts = cases.groupBy(*levels).agg(
        F.count(F.lit(1)).alias("cases"), count_if(F.col("hospitalised")).alias("hospitalised")).toPandas()
    n, events = counts["cases"].to_numpy(float), counts["hospitalised"].to_numpy(float)
    columns, rows = [], []
    for name in FACTORS:
        place, values = pd.factorize(counts[name], use_na_sentinel=False)
        for k, level in enumerate(values):
            held = place == k
            columns.append(held)
            rows.append([name, None if pd.isna(level) else level, int(n[held].sum()), int(events[held].sum()), None])
    if 0 < events.sum() < n.sum():
        for row, effect in zip(rows, adjusted_effects(np.column_stack(columns).astype(float), n, events)):
            row[-1] = float(np.exp(effect))
    return cases.sparkSession.createDataFrame(
        rows, "factor string, level string, cases long, hospitalised long, odds_ratio double")


def hospitalisation_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios of hospitalisation among confirmed cases whose status is known."""
    status = F.col("foi_hospitalizado")
    known = confirmed_cases(source(spark, data_dir)).where(status.isin(cb.HOSPITALISED_YES, cb.HOSPITALISED_NO))
    return risk_factors(known.select(
        age_band().alias("faixa_etaria"), "sexo", "gestante", "regiao",
        (status == cb.HOSPITALISED_YES).alias("hospitalised")))


# ---------------------------------------------------------------------------
# Outbreaks


def outbreak_months(counts: DataFrame) -> DataFrame:
    """Every municipality's months from the first of all counts to one after the
    last, with ``threshold`` and ``outbreak``.

    ``counts`` has id_municipio, Mes and y; absent months count 0.  A month is an
    outbreak if it exceeds the mean of the 12 months before by more than two
    standard deviations; that is decided in whole numbers, so a tie is none."""
    first, last = counts.agg(F.min("Mes"), F.max("Mes")).first()
    months = F.sequence(F.lit(first).cast("date"), F.add_months(F.lit(last).cast("date"), 1), F.expr("INTERVAL 1 MONTH"))
    panel = (counts.select("id_municipio").distinct().withColumn("Mes", F.explode(months))
             .join(counts.select("id_municipio", "Mes", "y"), ["id_municipio", "Mes"], "left")
             .withColumn("y", F.when(F.col("Mes") <= F.lit(last), F.coalesce("y", F.lit(0)))))
    before = Window.partitionBy("id_municipio").orderBy("Mes").rowsBetween(-WINDOW_MONTHS, -1)
    n, total = F.lit(WINDOW_MONTHS), F.col("_sum")
    spread = n * F.col("_squares") - total * total  # n² times the variance
    above = n * F.col("y") - total
    full = F.col("_months") == n
    return panel.withColumns({
        "_months": F.count("y").over(before), "_sum": F.sum("y").over(before),
        "_squares": F.sum(F.col("y") * F.col("y")).over(before),
    }).withColumns({
        "threshold": F.when(full, (total + 2 * F.sqrt(spread)) / n),
        "outbreak": F.when(F.col("y").isNotNull(), full & (above > 0) & (above * above > 4 * spread)),
    }).drop("_months", "_sum", "_squares")


def _known_before(weather: DataFrame, panel: DataFrame) -> tuple[DataFrame, list[str]]:
    """The panel with predictors from earlier months only, and their names."""
    months = Window.partitionBy("id_municipio").orderBy("Mes")
    log = lambda value: F.log1p(F.coalesce(value, F.lit(0)).cast("double"))
    recent = {f"cases_{k}": log(F.lag("y", k).over(months)) for k in (1, 2, 3, 12)}
    year = log(F.sum("y").over(months.rowsBetween(-WINDOW_MONTHS, -1)))
    still = F.coalesce(F.lag("outbreak").over(months), F.lit(False)).cast("double")
    month = month_of_year("Mes")
    rows = panel.withColumns(recent | {
        "cases_year": year, "after_outbreak": still, "bar": log(F.col("threshold")),
        "season_sin": annual_sine(month), "season_cos": annual_cosine(month)})
    earlier = weather.select("id_municipio", F.add_months("Mes", 1).alias("Mes"), "tavg_mean", "prcp_total")
    rows = rows.join(earlier, ["id_municipio", "Mes"], "left").withColumns({
        "no_weather": (F.col("tavg_mean").isNull() | F.col("prcp_total").isNull()).cast("double"),
        "warmth": F.coalesce("tavg_mean", F.lit(0.0)), "wetness": log(F.greatest("prcp_total", F.lit(0.0)))})
    return rows, [*recent, "cases_year", "after_outbreak", "bar", "season_sin", "season_cos",
                  "no_weather", "warmth", "wetness"]


def outbreak_risk(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Outbreak probability of each municipality for the last 12 months and the next.

    ``weather`` has id_municipio, Mes, tavg_mean and prcp_total.  A logistic
    regression learns from the months before these 13; one predictor is how
    common outbreaks were in the same calendar month.  ``risk`` is NULL if
    there was no outbreak to learn from, and no counts give no rows."""
    last = counts.agg(F.max("Mes")).first()[0]
    rows, predictors = _known_before(weather, outbreak_months(counts))
    rows = materialize(rows)
    tested = F.col("Mes") > F.add_months(F.lit(last).cast("date"), -WINDOW_MONTHS)
    training = rows.where(~tested & F.col("threshold").isNotNull()).withColumn("label", F.col("outbreak").cast("double"))
    usual = training.groupBy(F.month("Mes").alias("_month")).agg(
        F.sum("label").alias("_outbreaks"), F.count("label").alias("_rows"))
    usual = {row["_month"]: (row["_outbreaks"], row["_rows"]) for row in usual.collect()}  # 12 rows at most
    found, seen = (sum(pair[k] for pair in usual.values()) for k in (0, 1))
    wanted = rows.where(tested)
    columns = ["id_municipio", "Mes", "y", "threshold", "outbreak"]
    if not found:
        return wanted.select(*columns, F.lit(None).cast("double").alias("risk"))

    def habit(month: Column) -> Column:
        share = lambda k: (usual.get(k, (0, 0))[0] + found / seen) / (usual.get(k, (0, 0))[1] + 1)
        odds = [float(np.log(share(k) / (1 - share(k) + 1e-9))) for k in range(1, 13)]
        return F.array(*[F.lit(value) for value in odds])[month - 1]

    model = Pipeline(stages=[
        VectorAssembler(inputCols=[*predictors, "habit"], outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=200),
    ]).fit(training.withColumn("habit", habit(F.month("Mes"))))
    scored = model.transform(wanted.withColumn("habit", habit(F.month("Mes"))))
    return scored.select(*columns, vector_to_array("probability")[1].alias("risk"))


def predict_outbreaks(spark: SparkSession, data_dir: str, table: str = RISK_TABLE) -> DataFrame:
    """Write and return the risk table: every municipality's outbreak
    probability for the last 12 months, with what happened, and the next."""
    counts = materialize(municipality_monthly_counts(spark, data_dir).select("id_municipio", "Mes", "y"))
    stations = municipality_station_map(spark, data_dir).select(
        F.col("id_municipio_6_digitos").alias("id_municipio"), "station_id")
    weather = station_monthly_climate(spark, data_dir).join(bounded_broadcast(stations), "station_id")
    return write_table(outbreak_risk(counts, weather), table)
