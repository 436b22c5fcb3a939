"""Monthly series and the trend-and-annual-cycle regression, as Spark plans.

Model: y = b0 + b_t·t + b_sin·sin(2πm/12) + b_cos·cos(2πm/12), fitted by
ordinary least squares for every series (group) at once.

The fit is an aggregation: per group we take the population covariances of the
three predictors, their covariances with y and the means, then solve the 3×3
normal equations by Cramer's rule in column expressions.  The same expressions
work in ``groupBy().agg`` (one row per series), over a window partition (the fit
attached to every month of its series, no join), over a running frame (refits
from every origin), or with a mask (fit on a training subset).  Nothing is
collected to the driver and no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.columns import annual_cosine, annual_sine, month_of_year, month_start

HORIZON_MONTHS = 24
MIN_MONTHS = 4
# A predictor with variance below this is constant; the design is singular.
MIN_VARIANCE = 1e-12
# Determinant of the predictors' correlation matrix below this: collinear.
MIN_CORRELATION_DET = 1e-10

FEATURES = ("t", "seno_mes", "cosseno_mes")
COEFFICIENTS = ("intercept", "b_t", "b_sin", "b_cos")


def monthly_counts(cases: DataFrame, by=(), date_col: str = "data_notificacao") -> DataFrame:
    """Rows per calendar month (``Mes`` = first day) as ``y``; rows without a
    date are dropped, and months without rows are absent."""
    return (cases.where(F.col(date_col).isNotNull())
            .groupBy(*by, month_start(date_col).alias("Mes"))
            .agg(F.count(F.lit(1)).alias("y")))


def with_calendar_features(df: DataFrame, month_col: str = "Mes") -> DataFrame:
    """Adds month of year, annual sine and annual cosine of ``month_col``."""
    m = month_of_year(month_col)
    return df.withColumns({
        "mes_do_ano": m,
        "seno_mes": annual_sine(m),
        "cosseno_mes": annual_cosine(m),
    })


def seasonal_features(series: DataFrame, by=()) -> DataFrame:
    """Adds ``t`` = 0, 1, 2, ... over each series' observed months in order,
    and the month-of-year, sine and cosine terms.

    The window partitions by the series keys; with no keys it is a single
    partition, which is safe because it runs after the monthly aggregation
    (one row per observed month)."""
    w = Window.partitionBy(*by).orderBy("Mes")
    out = series.withColumn("t", (F.row_number().over(w) - F.lit(1)).cast("long"))
    out = with_calendar_features(out)
    return out.select(*by, "Mes", "y", "t", "mes_do_ano", "seno_mes", "cosseno_mes")


# ---------------------------------------------------------------------------
# Least squares from moments


@dataclass(frozen=True)
class _Moments:
    n: Column
    means: tuple[Column, Column, Column]
    mean_y: Column
    cov: dict  # (i, j) -> covariance of predictors i and j, i <= j
    cov_y: tuple[Column, Column, Column]
    var_y: Column


def _moments(window=None, mask: Column | None = None) -> _Moments:
    def m(col):
        c = F.col(col).cast("double")
        return c if mask is None else F.when(mask, c)

    def over(expr):
        return expr if window is None else expr.over(window)

    xs = [m(f) for f in FEATURES]
    y = m("y")
    cov = {}
    for i in range(3):
        for j in range(i, 3):
            cov[(i, j)] = over(F.var_pop(xs[i]) if i == j else F.covar_pop(xs[i], xs[j]))
    return _Moments(
        n=over(F.count(y)),
        means=tuple(over(F.avg(x)) for x in xs),
        mean_y=over(F.avg(y)),
        cov=cov,
        cov_y=tuple(over(F.covar_pop(x, y)) for x in xs),
        var_y=over(F.var_pop(y)),
    )


def _moment_columns(window=None, mask=None, prefix="_m_") -> dict[str, Column]:
    """Named moment columns, to be materialised by a select / agg."""
    mo = _moments(window, mask)
    cols = {f"{prefix}n": mo.n, f"{prefix}my": mo.mean_y, f"{prefix}vy": mo.var_y}
    for i in range(3):
        cols[f"{prefix}mx{i}"] = mo.means[i]
        cols[f"{prefix}cy{i}"] = mo.cov_y[i]
        for j in range(i, 3):
            cols[f"{prefix}c{i}{j}"] = mo.cov[(i, j)]
    return cols


def _det3(a) -> Column:
    return (a[0][0] * (a[1][1] * a[2][2] - a[1][2] * a[2][1])
            - a[0][1] * (a[1][0] * a[2][2] - a[1][2] * a[2][0])
            + a[0][2] * (a[1][0] * a[2][1] - a[1][1] * a[2][0]))


def _solution_columns(prefix="_m_") -> dict[str, Column]:
    """Coefficients and R² from moment columns; NULL for under ``MIN_MONTHS``
    rows or a singular design (constant or collinear predictors)."""
    def p(name):
        return F.col(prefix + name)

    def c(i, j):
        return p(f"c{min(i, j)}{max(i, j)}")

    a = [[c(i, j) for j in range(3)] for i in range(3)]
    v = [p(f"cy{i}") for i in range(3)]
    det = _det3(a)
    variances = [c(i, i) for i in range(3)]
    ok = (p("n") >= MIN_MONTHS)
    for var in variances:
        ok = ok & (var >= MIN_VARIANCE)
    ok = ok & (F.abs(det) / (variances[0] * variances[1] * variances[2]) >= MIN_CORRELATION_DET)
    b = []
    for k in range(3):
        ak = [[v[i] if j == k else a[i][j] for j in range(3)] for i in range(3)]
        b.append(F.when(ok, _det3(ak) / det))
    intercept = p("my") - b[0] * p("mx0") - b[1] * p("mx1") - b[2] * p("mx2")
    explained = b[0] * v[0] + b[1] * v[1] + b[2] * v[2]
    r2 = F.when(ok & (p("vy") > 0), explained / p("vy"))
    return {"intercept": F.when(ok, intercept), "b_t": b[0], "b_sin": b[1], "b_cos": b[2], "r2": r2}


def prediction(prefix: str = "") -> Column:
    """Model value from coefficient columns and the feature columns."""
    return (F.col(prefix + "intercept") + F.col(prefix + "b_t") * F.col("t")
            + F.col(prefix + "b_sin") * F.col("seno_mes")
            + F.col(prefix + "b_cos") * F.col("cosseno_mes"))


def fit_seasonal_trend(features: DataFrame, by=(), mask: Column | None = None) -> DataFrame:
    """One row per series: ``months``, the four coefficients, ``r2``, and the
    series end (``last_mes``, ``last_t``) for forecasting.

    A single hash aggregation (partial then final), grouped by the series keys.
    With ``mask`` only rows where it is true are fitted; ``months`` still counts
    all rows."""
    moments = _moment_columns(mask=mask)
    agg = features.groupBy(*by).agg(
        F.count(F.lit(1)).alias("months"),
        F.max("Mes").alias("last_mes"),
        F.max("t").alias("last_t"),
        *[col.alias(name) for name, col in moments.items()],
    )
    sol = _solution_columns()
    return agg.select(*by, "months", *[sol[k].alias(k) for k in (*COEFFICIENTS, "r2")],
                      "last_mes", "last_t")


def with_series_fit(features: DataFrame, by=(), mask: Column | None = None,
                    window=None) -> DataFrame:
    """Attach each series' coefficients to every row of it (a window over the
    series, so no join), with ``fitted`` = the in-sample model value."""
    w = window if window is not None else Window.partitionBy(*by)
    moments = _moment_columns(window=w, mask=mask)
    out = features.withColumns(moments)
    sol = _solution_columns()
    out = out.withColumns({k: sol[k] for k in (*COEFFICIENTS, "r2")})
    out = out.drop(*moments.keys())
    return out.withColumn("fitted", prediction())


def forecast_from_fit(fit: DataFrame, by=(), horizon: int = HORIZON_MONTHS) -> DataFrame:
    """``horizon`` future months after each series' last observed month.

    Expands each fitted series by ``sequence(1, horizon)``; no join is needed
    because the fit row already carries the series end.  Predictions are
    neither rounded nor clipped at zero, and NULL where the fit is NULL."""
    out = (fit.select(*by, "last_mes", "last_t", *COEFFICIENTS,
                      F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_i"))
           .select(*by, F.add_months("last_mes", F.col("_i")).alias("Mes"),
                   (F.col("last_t") + F.col("_i")).cast("long").alias("t"), *COEFFICIENTS))
    out = with_calendar_features(out)
    return out.select(*by, "Mes", "t", "mes_do_ano", "seno_mes", "cosseno_mes",
                      prediction().alias("casos_previstos"))


def forecast_series(series: DataFrame, by=(), horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Monthly series -> features -> fit -> ``horizon``-month forecast per series."""
    return forecast_from_fit(fit_seasonal_trend(seasonal_features(series, by), by), by, horizon)
