"""Physical plans: no Python in batch jobs, bounded sides broadcast, no
cross product, column pruning and filters reaching the Parquet scan."""

from __future__ import annotations

from sentinela.plans import reports, series, weather


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_counts_prune_columns_and_broadcast_geography(spark, small):
    text = plan(series.regional_monthly_counts(spark, small))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    text = formatted(series.regional_monthly_counts(spark, small))
    assert "ReadSchema: struct<DT_NOTIFIC:string,ID_MUNICIP:string,CLASSI_FIN:int>" in text


def test_confirmed_filter_pushed_to_parquet(spark, small):
    text = formatted(series.regional_monthly_counts(spark, small))
    assert "PushedFilters: [IsNotNull(CLASSI_FIN), EqualTo(CLASSI_FIN,13)]" in text


def test_enrichment_has_no_cross_product_or_python(spark, small):
    text = plan(weather.enriched_cases(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_reports_run_in_the_jvm(spark, small):
    for job in (reports.case_kpis_by_state, reports.weather_correlation, series.municipality_forecast,
                series.rolling_origin_backtest, weather.nearest_station):
        text = plan(job(spark, small))
        assert "Python" not in text and "CartesianProduct" not in text


def test_enrichment_never_shuffles_cases_for_joins(spark, small):
    text = plan(weather.enriched_cases(spark, small))
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
    assert text.count("BroadcastHashJoin") >= 3
