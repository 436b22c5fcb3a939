"""Does weather improve the national forecast?

The trend-and-annual-cycle model is fitted with and without monthly
temperature and rain, and both are scored on the same held-out months.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.operators.seasonal import FEATURES, MIN_CORRELATION_DET, with_calendar_features
from sentinela.plans.reports import monthly_weather
from sentinela.plans.weather import enriched_cases

WEATHER = ("temperature", "rain")
MODELS = {"seasonal": FEATURES, "seasonal_weather": (*FEATURES, *WEATHER)}
_RESULT = ("model string, train_months long, test_months long, b_temperature double, b_rain double, "
           "mae double, rmse double, mape double, r2 double")


def least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray | None:
    """Intercept and coefficients; None for too few rows or a singular design
    (a predictor that is constant but for rounding, or collinear ones)."""
    if len(x) < x.shape[1] + 1:
        return None
    if (np.ptp(x, axis=0) <= 1e-9 * np.maximum(np.abs(x).max(axis=0), 1e-3)).any():
        return None
    centre, scale = x.mean(axis=0), x.std(axis=0)
    z = (x - centre) / scale
    if np.linalg.det(z.T @ z / len(z)) < MIN_CORRELATION_DET:
        return None
    slopes = np.linalg.lstsq(z, y - y.mean(), rcond=None)[0] / scale
    return np.concatenate([[y.mean() - centre @ slopes], slopes])


def score_model(model: str, months: list[dict], holdout: int) -> dict:
    """Fit one model on all but the last ``holdout`` months and score it on those."""
    months = sorted(months, key=lambda month: month["t"])
    x = np.array([[month[name] for name in MODELS[model]] for month in months], float).reshape(-1, len(MODELS[model]))
    y = np.array([month["y"] for month in months], float)
    cut = max(0, len(y) - holdout)
    out = {"model": model, "train_months": cut, "test_months": len(y) - cut}
    fit = least_squares(x[:cut], y[:cut])
    if fit is None:
        return out
    out |= {f"b_{name}": b for name, b in zip(MODELS[model], fit[1:]) if name in WEATHER}
    seen = y[cut:]
    error = seen - fit[0] - x[cut:] @ fit[1:]
    out |= {"mae": np.abs(error).mean(), "rmse": np.sqrt((error**2).mean()), "mape": (np.abs(error) / seen).mean()}
    if np.ptp(seen) > 0:
        out["r2"] = 1 - (error**2).sum() / ((seen - seen.mean()) ** 2).sum()
    return out


def compare_weather_models(monthly: DataFrame, holdout: int = 12) -> DataFrame:
    """One row per model, from monthly ``y``, ``temperature`` and ``rain``.

    Months without either measure are left out of both models but keep their
    place in the trend.  One row holds the whole series, as it has one entry
    per calendar month whatever the number of cases."""
    features = with_calendar_features(
        monthly.withColumn("t", F.row_number().over(Window.orderBy("Mes")) - 1)).dropna(subset=list(WEATHER))
    series = features.agg(F.collect_list(F.struct("y", *FEATURES, *WEATHER)).alias("months"))
    series = series.select(F.explode(F.array(*[F.lit(name) for name in MODELS])).alias("model"), "months")

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in _RESULT.split(", ")]
        for batch in batches:
            rows = [score_model(row["model"], row["months"], holdout) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row.get(name) for row in rows],
                          pa.string() if name == "model" else pa.int64() if name.endswith("_months") else pa.float64())
                 for name in names], names)

    return series.mapInArrow(scored, _RESULT)


def forecast_with_weather_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the national model with and without weather."""
    return compare_weather_models(monthly_weather(enriched_cases(spark, data_dir)))
