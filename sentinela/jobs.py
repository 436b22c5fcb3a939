"""Every job by name, for the command line and for callers that pick jobs
by configuration."""

from __future__ import annotations

from sentinela.plans import (clusters, fetch_plan, forest, interpolation, levels, monthly_weather, refresh, reports,
                             risk, series, stages, surveillance, waves, weather, weather_lags, weather_terms)
from sentinela.streaming import cases as streaming_cases
from sentinela.streaming import weather as streaming_weather

JOBS = {
    "prepare_cases": stages.prepare_cases,
    "enrich_cases_with_weather": stages.enrich_cases_with_weather,
    "forecast_national_cases": stages.forecast_national_cases,
    "refresh_all_stages": stages.refresh_all_stages,
    "take_in_extracts": refresh.take_in_extracts,
    "enrich_cases_by_month": monthly_weather.enrich_cases_by_month,
    "interpolate_case_weather": interpolation.interpolate_case_weather,
    "plan_weather_fetches": fetch_plan.plan_weather_fetches,
    "weather_lag_effects": weather_lags.weather_lag_effects,
    "forecast_all_levels": levels.forecast_all_levels,
    "forecast_summary": series.forecast_summary,
    "space_time_clusters": clusters.space_time_clusters,
    "union_extracts": reports.union_extracts,
    "extract_schema_check": reports.extract_schema_check,
    "repeated_notification_rows": reports.repeated_notification_rows,
    "geography_dimension": reports.geography_dimension_table,
    "unmatched_municipality_codes": reports.unmatched_municipality_codes,
    "regional_monthly_counts": series.regional_monthly_counts,
    "monthly_confirmed_series": series.monthly_confirmed_series,
    "state_monthly_counts": series.state_monthly_counts,
    "municipality_monthly_counts": series.municipality_monthly_counts,
    "monthly_counts_by_classification": series.monthly_counts_by_classification,
    "monthly_change_by_region": series.monthly_change_by_region,
    "seasonal_features": series.national_features,
    "seasonal_fit_coefficients": series.seasonal_fit_coefficients,
    "fitted_values": series.fitted_values,
    "forecast_timeline": series.forecast_timeline,
    "excess_case_months": series.excess_case_months,
    "forecast_evaluation": series.forecast_evaluation,
    "rolling_origin_backtest": series.rolling_origin_backtest,
    "regional_forecast": series.regional_forecast,
    "regional_fit_coefficients": series.regional_fit_coefficients,
    "state_forecast": series.state_forecast,
    "municipality_forecast": series.municipality_forecast,
    "forest_forecast": forest.forest_forecast,
    "case_kpis": reports.case_kpis,
    "case_kpis_by_state": reports.case_kpis_by_state,
    "cases_by_region": reports.cases_by_region,
    "cases_by_age_band": reports.cases_by_age_band,
    "age_sex_distribution": reports.age_sex_distribution,
    "hospitalisation_by_age_band": reports.hospitalisation_by_age_band,
    "outcome_by_age_band": reports.outcome_by_age_band,
    "outcome_by_classification": reports.outcome_by_classification,
    "classification_by_year": reports.classification_by_year,
    "confirmation_criterion_by_state": reports.confirmation_criterion_by_state,
    "lab_results_summary": reports.lab_results_summary,
    "imported_cases_by_state": reports.imported_cases_by_state,
    "top_municipalities_by_year": reports.top_municipalities_by_year,
    "approx_active_municipalities": reports.approx_active_municipalities,
    "age_quantiles_by_region": reports.age_quantiles_by_region,
    "monthly_weather_by_region": reports.monthly_weather_by_region,
    "weather_correlation": reports.weather_correlation,
    "weather_correlation_by_region": reports.weather_correlation_by_region,
    "weather_coverage_by_region": reports.weather_coverage_by_region,
    "station_monthly_climate": reports.station_monthly_climate,
    "station_monthly_panel": reports.station_monthly_panel,
    "quality_report": reports.quality_report,
    "daily_weather_observations": weather.daily_weather_observations,
    "distinct_place_days": weather.distinct_place_days,
    "nearest_station": weather.nearest_station,
    "approx_nearest_station": weather.approx_nearest_station,
    "places_without_station": weather.places_without_station,
    "municipality_station_map": weather.municipality_station_map,
    "station_case_date_bounds": weather.station_case_date_bounds,
    "weather_in_case_range": weather.weather_in_case_range,
    "stations_without_weather": weather.stations_without_weather,
    "cases_without_weather": weather.cases_without_weather,
    "reporting_delay_by_month": surveillance.reporting_delay_by_month,
    "weekly_regional_counts": surveillance.weekly_regional_counts,
    "nowcast_late_notifications": surveillance.nowcast_late_notifications,
    "dashboard_facts": stages.dashboard_facts,
    "forecast_with_weather_terms": weather_terms.forecast_with_weather_terms,
    "hospitalisation_risk_factors": risk.hospitalisation_risk_factors,
    "predict_outbreaks": risk.predict_outbreaks,
    "outbreak_waves": waves.outbreak_waves,
    "streaming_prepare_cases": streaming_cases.streaming_prepare_cases,
    "streaming_regional_monthly_counts": streaming_cases.streaming_regional_monthly_counts,
    "streaming_weather_observations": streaming_weather.streaming_weather_observations,
    "streaming_cases_with_weather": streaming_weather.streaming_cases_with_weather,
}
