"""Reference queries for the jobs whose results can be expressed in SQL."""

from cindergrid.plans import (
    chains,
    chains_sql,
    counties,
    counties_sql,
    enrichment,
    enrichment_sql,
    fire_activity,
    fire_activity_sql,
    fire_events,
    fire_events_sql,
    fire_intake,
    fire_intake_sql,
    maintenance,
    maintenance_sql,
    quality,
    quality_sql,
    risk,
    risk_evaluation,
    risk_evaluation_sql,
    risk_reports,
    risk_reports_sql,
    risk_sql,
    verdicts,
    verdicts_sql,
    weather,
    weather_intake,
    weather_intake_sql,
    weather_sql,
)
from cindergrid.streaming import (
    county_days,
    county_days_sql,
    loads,
    loads_sql,
    monitoring,
    monitoring_sql,
)

REFERENCE_QUERIES = {
    counties.county_list_build: counties_sql.COUNTY_LIST,
    counties.county_shape_catalog: counties_sql.SHAPE_CATALOG,
    counties.county_adjacency: counties_sql.ADJACENCY,
    fire_intake.fire_ingest: fire_intake_sql.LATEST_FILES,
    fire_intake.fire_ingest_outcomes: fire_intake_sql.FIRE_RUN_OUTCOMES,
    fire_intake.fire_day_scan: fire_intake_sql.SCANNED_FIRES,
    fire_intake.fire_schema_report: fire_intake_sql.SCHEMA_REPORT,
    fire_intake.fire_refetch_changes: fire_intake_sql.REFETCH_CHANGES,
    fire_intake.fire_area_filter: fire_intake_sql.AREA_COUNTS,
    weather_intake.forecast_request_batches: weather_intake_sql.REQUEST_BATCHES,
    weather_intake.weather_ingest: weather_intake_sql.INGESTED_WEATHER,
    weather_intake.weather_ingest_outcomes: weather_intake_sql.WEATHER_RUN_OUTCOMES,
    weather_intake.forecast_position_check: weather_intake_sql.MISPLACED_FORECASTS,
    weather_intake.forecast_realign: weather_intake_sql.REALIGNED_FORECASTS,
    weather_intake.weather_load_audit: weather_intake_sql.LOAD_AUDIT,
    weather_intake.ingest_backfill_plan: weather_intake_sql.BACKFILL_PLAN,
    enrichment.fire_enrich: enrichment_sql.ENRICHED_FIRES,
    enrichment.fire_fallback_audit: enrichment_sql.FALLBACK_POSITIONS,
    enrichment.fire_county_restate: enrichment_sql.COUNTY_REASSIGNMENTS,
    maintenance.fire_table_load: maintenance_sql.LOADED_FIRE_COUNTS,
    maintenance.weather_merge: maintenance_sql.MERGED_WEATHER,
    maintenance.fire_county_day_merge: maintenance_sql.MERGED_FIRE_DAYS,
    quality.fire_filter_funnel: quality_sql.FILTER_FUNNEL,
    quality.fire_arrival_lag: quality_sql.ARRIVAL_LAGS,
    quality.weather_validation: quality_sql.INVALID_WEATHER,
    quality.weather_coverage_gaps: quality_sql.COVERAGE_GAPS,
    quality.weather_forecast_conflicts: quality_sql.FORECAST_CONFLICTS,
    quality.county_reconciliation: quality_sql.COUNTY_RECONCILIATION,
    risk.risk_refresh: risk_sql.RISK_TABLE,
    risk.risk_components: risk_sql.RISK_COMPONENTS,
    risk.risk_point_in_time: risk_sql.POINT_IN_TIME_SCORES,
    risk.risk_refresh_changes: risk_sql.SCORE_CHANGES,
    chains.risk_end_to_end: chains_sql.RISK_FROM_RAW_DATA,
    chains.daily_catch_up: chains_sql.RISK_AFTER_CATCH_UP,
    risk_reports.risk_top_counties: risk_reports_sql.TOP_COUNTIES,
    risk_reports.risk_state_rollup: risk_reports_sql.STATE_ROLLUP,
    risk_reports.risk_high_spells: risk_reports_sql.HIGH_RISK_STREAKS,
    risk_reports.risk_regions: risk_reports_sql.HIGH_RISK_REGIONS,
    risk_evaluation.risk_backtest: risk_evaluation_sql.BACKTEST,
    risk_evaluation.risk_weight_sensitivity: risk_evaluation_sql.WEIGHT_SENSITIVITY,
    risk_evaluation.risk_without_static_sources: risk_evaluation_sql.OPEN_FIRE_SCORES,
    risk_evaluation.weather_fire_correlation: risk_evaluation_sql.LAGGED_CORRELATIONS,
    fire_activity.fire_heat_tiles: fire_activity_sql.HEAT_TILES,
    fire_activity.fire_static_sources: fire_activity_sql.STATIC_SOURCES,
    fire_activity.fire_satellite_confirmation: fire_activity_sql.CONFIRMATIONS,
    fire_activity.fire_local_day: fire_activity_sql.LOCAL_DAY_COUNTS,
    fire_activity.fire_neighbor_exposure: fire_activity_sql.NEIGHBOR_EXPOSURE,
    fire_activity.fire_hot_spots: fire_activity_sql.HOT_SPOTS,
    fire_activity.county_hops_to_fire: fire_activity_sql.HOPS_TO_FIRE,
    fire_activity.fire_season_calendar: fire_activity_sql.SEASON_CALENDAR,
    verdicts.ingest_day_verdict: verdicts_sql.DAILY_INGEST_STATUS,
    fire_events.fire_events: fire_events_sql.EVENTS,
    weather.weather_dryness: weather_sql.DRYNESS,
    weather.weather_anomalies: weather_sql.ANOMALIES,
    weather.weather_gap_fill: weather_sql.FILLED_WEATHER,
    weather.fire_weather_asof: weather_sql.LATEST_WEATHER,
    weather.fire_site_weather: weather_sql.SITE_WEATHER,
    loads.weather_load: loads_sql.LOADED_WEATHER,
    loads.stream_fire_enrich: loads_sql.ENRICHED_FILE_COUNTS,
    loads.stream_forecast_upsert: loads_sql.CURRENT_FORECASTS,
    county_days.stream_fire_county_day: county_days_sql.LIVE_FIRE_DAYS,
    county_days.stream_fire_weather_alerts: county_days_sql.ALERTS,
    county_days.stream_risk_refresh: county_days_sql.LIVE_RISK,
    monitoring.stream_fire_activity: monitoring_sql.SATELLITE_ACTIVITY,
    monitoring.stream_fire_episodes: monitoring_sql.EPISODES,
    monitoring.stream_source_outages: monitoring_sql.OUTAGES,
}
