"""Query name -> the same result stated in DuckDB SQL over the raw tables
(registered as views under their names).

Each statement lives beside the job it restates; this module only indexes
them for tests.  Jobs whose result is not fixed by rule (random forest,
approximate answers) have none."""

from __future__ import annotations

from sentinela.plans import inputs, reports, series, surveillance, weather


def check_sql() -> dict[str, str]:
    """Name -> DuckDB statement for every job that has one."""
    return {
        "prepare_cases": inputs.PREPARE_CASES_SQL,
        "regional_monthly_counts": series.REGIONAL_MONTHLY_COUNTS_SQL,
        "monthly_confirmed_series": series.MONTHLY_CONFIRMED_SERIES_SQL,
        "state_monthly_counts": series.STATE_MONTHLY_COUNTS_SQL,
        "municipality_monthly_counts": series.MUNICIPALITY_MONTHLY_COUNTS_SQL,
        "monthly_counts_by_classification": series.MONTHLY_COUNTS_BY_CLASSIFICATION_SQL,
        "monthly_change_by_region": series.MONTHLY_CHANGE_BY_REGION_SQL,
        "seasonal_features": series.SEASONAL_FEATURES_SQL,
        "seasonal_fit_coefficients": series.SEASONAL_FIT_COEFFICIENTS_SQL,
        "fitted_values": series.FITTED_VALUES_SQL,
        "forecast_national_cases": series.FORECAST_NATIONAL_SQL,
        "refresh_all_stages": series.FORECAST_NATIONAL_SQL,
        "forecast_timeline": series.FORECAST_TIMELINE_SQL,
        "excess_case_months": series.EXCESS_CASE_MONTHS_SQL,
        "forecast_evaluation": series.FORECAST_EVALUATION_SQL,
        "rolling_origin_backtest": series.ROLLING_ORIGIN_BACKTEST_SQL,
        "regional_forecast": series.REGIONAL_FORECAST_SQL,
        "state_forecast": series.STATE_FORECAST_SQL,
        "municipality_forecast": series.MUNICIPALITY_FORECAST_SQL,
        "regional_fit_coefficients": series.REGIONAL_FIT_COEFFICIENTS_SQL,
        "streaming_prepare_cases": inputs.PREPARE_CASES_SQL,
        "streaming_regional_monthly_counts": series.REGIONAL_MONTHLY_COUNTS_SQL,
        "case_kpis": reports.CASE_KPIS_SQL,
        "case_kpis_by_state": reports.CASE_KPIS_BY_STATE_SQL,
        "cases_by_region": reports.CASES_BY_REGION_SQL,
        "cases_by_age_band": reports.CASES_BY_AGE_BAND_SQL,
        "age_sex_distribution": reports.AGE_SEX_DISTRIBUTION_SQL,
        "hospitalisation_by_age_band": reports.HOSPITALISATION_BY_AGE_BAND_SQL,
        "outcome_by_age_band": reports.OUTCOME_BY_AGE_BAND_SQL,
        "outcome_by_classification": reports.OUTCOME_BY_CLASSIFICATION_SQL,
        "classification_by_year": reports.CLASSIFICATION_BY_YEAR_SQL,
        "confirmation_criterion_by_state": reports.CONFIRMATION_CRITERION_BY_STATE_SQL,
        "lab_results_summary": reports.LAB_RESULTS_SUMMARY_SQL,
        "imported_cases_by_state": reports.IMPORTED_CASES_BY_STATE_SQL,
        "top_municipalities_by_year": reports.TOP_MUNICIPALITIES_BY_YEAR_SQL,
        "unmatched_municipality_codes": reports.UNMATCHED_MUNICIPALITY_CODES_SQL,
        "geography_dimension": reports.GEOGRAPHY_DIMENSION_SQL,
        "union_extracts": reports.UNION_EXTRACTS_SQL,
        "extract_schema_check": reports.EXTRACT_SCHEMA_CHECK_SQL,
        "repeated_notification_rows": reports.REPEATED_NOTIFICATION_ROWS_SQL,
        "monthly_weather_by_region": reports.MONTHLY_WEATHER_BY_REGION_SQL,
        "weather_correlation": reports.WEATHER_CORRELATION_SQL,
        "weather_correlation_by_region": reports.WEATHER_CORRELATION_BY_REGION_SQL,
        "weather_coverage_by_region": reports.WEATHER_COVERAGE_BY_REGION_SQL,
        "station_monthly_climate": reports.STATION_MONTHLY_CLIMATE_SQL,
        "station_monthly_panel": reports.STATION_MONTHLY_PANEL_SQL,
        "dashboard_facts": reports.DASHBOARD_FACTS_SQL,
        "quality_report": reports.QUALITY_REPORT_SQL,
        "daily_weather_observations": weather.DAILY_WEATHER_OBSERVATIONS_SQL,
        "streaming_weather_observations": weather.STREAMING_WEATHER_OBSERVATIONS_SQL,
        "distinct_place_days": weather.DISTINCT_PLACE_DAYS_SQL,
        "nearest_station": weather.NEAREST_STATION_SQL,
        "places_without_station": weather.PLACES_WITHOUT_STATION_SQL,
        "municipality_station_map": weather.MUNICIPALITY_STATION_MAP_SQL,
        "station_case_date_bounds": weather.STATION_CASE_DATE_BOUNDS_SQL,
        "weather_in_case_range": weather.WEATHER_IN_CASE_RANGE_SQL,
        "stations_without_weather": weather.STATIONS_WITHOUT_WEATHER_SQL,
        "enrich_cases_with_weather": weather.ENRICH_CASES_WITH_WEATHER_SQL,
        "streaming_cases_with_weather": weather.ENRICH_CASES_WITH_WEATHER_SQL,
        "cases_without_weather": weather.CASES_WITHOUT_WEATHER_SQL,
        "weekly_regional_counts": surveillance.WEEKLY_REGIONAL_COUNTS_SQL,
    }
