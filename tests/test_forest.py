"""Random-forest forecast: shape, determinism and held-out accuracy."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from sentinela.plans.forest import forest_panel_forecast
from sentinela.plans.series import regional_monthly_counts


def test_holdout_beats_the_mean(spark, data_root):
    series = regional_monthly_counts(spark, f"{data_root}/sf0.01")
    w = Window.partitionBy("regiao").orderBy(F.col("Mes").desc())
    ranked = series.withColumn("_back", F.row_number().over(w))
    train = ranked.where(F.col("_back") > 6).drop("_back")
    test = ranked.where(F.col("_back") <= 6).drop("_back")
    fc = forest_panel_forecast(train, "regiao", horizon=6, seed=7)
    assert fc.count() == 6 * train.select("regiao").distinct().count()
    scored = test.join(fc, [test.regiao.eqNullSafe(fc.regiao), test.Mes == fc.Mes], "inner")
    assert scored.count() > 0
    means = train.groupBy("regiao").agg(F.avg("y").alias("m"))
    base = test.join(means, test.regiao.eqNullSafe(means.regiao), "inner")
    mae = scored.agg(F.avg(F.abs(F.col("y") - F.col("casos_previstos")))).first()[0]
    mae_mean = base.agg(F.avg(F.abs(F.col("y") - F.col("m")))).first()[0]
    assert mae < mae_mean
    again = forest_panel_forecast(train, "regiao", horizon=6, seed=7)
    assert sorted(map(tuple, fc.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
