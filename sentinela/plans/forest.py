"""Random-forest forecast of group-by-month confirmed counts (MLlib).

Features: each group's trend index ``t``, the annual sine and cosine terms
and the group itself (a categorical feature).  Trees are trained in Spark on
the aggregated panel (one row per group and observed month), so the training
set is small whatever the number of cases.  Trees cannot extrapolate the
trend: beyond the last observed ``t`` a forecast follows the latest regime.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions import codebooks as cb
from sentinela.operators.lineage import stored
from sentinela.operators.seasonal import HORIZON_MONTHS, seasonal_features, with_calendar_features
from sentinela.plans.series import regional_monthly_counts


def forest_panel_forecast(series: DataFrame, group: str, horizon: int = HORIZON_MONTHS,
                          seed: int = 42, num_trees: int = 50, max_depth: int = 6) -> DataFrame:
    """Train one forest on every group's monthly series and forecast
    ``horizon`` months after each group's last observed month."""
    # The fit reads the panel many times: keep it instead of counting cases again.
    panel = stored(seasonal_features(series, [group])).withColumn(
        "_group", F.coalesce(F.col(group).cast("string"), F.lit(cb.UNKNOWN_PLACE)))
    ends = panel.groupBy(group, "_group").agg(F.max("Mes").alias("_last"), F.max("t").alias("_t"))
    future = ends.select(group, "_group", "_last", "_t",
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_i"))
    future = future.select(group, "_group", F.add_months("_last", F.col("_i")).alias("Mes"),
                           (F.col("_t") + F.col("_i")).cast("long").alias("t"))
    future = with_calendar_features(future)
    model = Pipeline(stages=[
        StringIndexer(inputCol="_group", outputCol="_group_ix", handleInvalid="keep"),
        VectorAssembler(inputCols=["t", "seno_mes", "cosseno_mes", "_group_ix"], outputCol="_features"),
        RandomForestRegressor(featuresCol="_features", labelCol="y", predictionCol="casos_previstos",
                              numTrees=num_trees, maxDepth=max_depth, seed=seed),
    ]).fit(panel.withColumn("y", F.col("y").cast("double")))
    return model.transform(future).select(
        group, "Mes", "t", "mes_do_ano", "seno_mes", "cosseno_mes", "casos_previstos")


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest forecast of confirmed cases per region, 24 months."""
    return forest_panel_forecast(regional_monthly_counts(spark, data_dir), "regiao")
