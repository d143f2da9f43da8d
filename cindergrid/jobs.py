"""Registry of the jobs exposed by the CLI."""

from cindergrid.plans import (
    chains,
    counties,
    enrichment,
    fire_activity,
    fire_events,
    fire_intake,
    imports,
    learning,
    maintenance,
    quality,
    risk,
    risk_evaluation,
    risk_reports,
    verdicts,
    weather,
    weather_folder,
    weather_intake,
)
from cindergrid.streaming import county_days, loads, monitoring

IMPORT_JOBS = (imports.import_gazetteer, imports.import_borders)

JOBS = (
    counties.county_list_build,
    counties.county_shape_catalog,
    counties.county_adjacency,
    fire_intake.fire_ingest,
    fire_intake.fire_ingest_outcomes,
    fire_intake.fire_day_scan,
    fire_intake.fire_schema_report,
    fire_intake.fire_refetch_changes,
    fire_intake.fire_area_filter,
    weather_intake.forecast_request_batches,
    weather_intake.weather_ingest,
    weather_intake.weather_ingest_outcomes,
    weather_intake.forecast_position_check,
    weather_intake.forecast_realign,
    weather_intake.weather_load_audit,
    weather_intake.ingest_backfill_plan,
    weather_folder.weather_folder_load,
    verdicts.ingest_day_verdict,
    enrichment.fire_enrich,
    enrichment.fire_fallback_audit,
    enrichment.fire_county_restate,
    enrichment.approx_county_lookup,
    enrichment.county_overlap_audit,
    maintenance.fire_table_load,
    maintenance.weather_merge,
    maintenance.fire_county_day_merge,
    quality.fire_filter_funnel,
    quality.fire_arrival_lag,
    quality.weather_validation,
    quality.weather_coverage_gaps,
    quality.weather_forecast_conflicts,
    quality.county_reconciliation,
    risk.risk_refresh,
    risk.risk_components,
    risk.risk_point_in_time,
    risk.risk_refresh_changes,
    chains.risk_end_to_end,
    chains.daily_catch_up,
    risk_reports.risk_top_counties,
    risk_reports.risk_state_rollup,
    risk_reports.risk_high_spells,
    risk_reports.risk_regions,
    risk_reports.risk_map_export,
    risk_reports.approx_risk_classes,
    risk_evaluation.risk_backtest,
    risk_evaluation.risk_weight_sensitivity,
    risk_evaluation.risk_without_static_sources,
    risk_evaluation.weather_fire_correlation,
    fire_activity.fire_heat_tiles,
    fire_activity.fire_static_sources,
    fire_activity.fire_satellite_confirmation,
    fire_activity.fire_local_day,
    fire_activity.fire_neighbor_exposure,
    fire_activity.fire_hot_spots,
    fire_activity.county_hops_to_fire,
    fire_activity.approx_fire_power_quantiles,
    fire_activity.approx_burning_cells,
    fire_activity.fire_season_calendar,
    fire_events.fire_events,
    fire_events.fire_ignitions,
    fire_events.fire_event_growth,
    fire_events.fire_event_perimeters,
    weather.weather_dryness,
    weather.weather_drought_index,
    weather.weather_anomalies,
    weather.weather_gap_fill,
    weather.fire_weather_asof,
    weather.fire_site_weather,
    learning.learn_next_day_fire,
    learning.learn_fire_power,
    learning.learn_low_confidence,
    learning.learn_risk_weights,
    learning.learn_weather_regimes,
    loads.weather_load,
    loads.stream_fire_enrich,
    loads.stream_forecast_upsert,
    county_days.stream_fire_county_day,
    county_days.stream_fire_weather_alerts,
    county_days.stream_risk_refresh,
    monitoring.stream_fire_activity,
    monitoring.stream_fire_episodes,
    monitoring.stream_source_outages,
)
