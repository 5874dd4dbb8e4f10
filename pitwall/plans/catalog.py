"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.marts import sort_constructor_standings, sort_driver_standings, sort_pit_report
from pitwall.plans import (
    as_written, benchmarks, comparisons, core, dashboard, external, feed, fetching, forecasts, lake, marts, prediction, quality, refresh, reports, streaming,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # staging and core tables
    "stage_race_results": lake.stage_race_results_job,
    "stage_pit_stops": core.stage_pit_stops_job,
    "stage_drivers": core.stage_drivers_job,
    "stage_constructors": core.stage_constructors_job,
    "stage_circuits": feed.stage_circuits_job,
    "stage_driver_standings": feed.stage_driver_standings_job,
    "stage_constructor_standings": feed.stage_constructor_standings_job,
    "dim_driver": core.dim_driver_job,
    "dim_constructors": core.dim_constructors_job,
    "dim_pitstop": core.dim_pitstop_job,
    "dim_race_result": core.dim_race_result_job,
    "fct_race_data": core.fct_race_data_job,
    "result_surrogate_keys": core.result_surrogate_keys_job,
    "current_race_results": core.current_race_results_job,
    # lake
    "lake_race_results": lake.lake_race_results_job,
    "lake_race_schedule": lake.lake_race_schedule_job,
    "partition_manifest": lake.partition_manifest_job,
    "season_refresh": lake.season_refresh_job,
    # feed
    "ingest_feed_results": feed.ingest_feed_results_job,
    "ingest_feed_pitstops": feed.ingest_feed_pitstops_job,
    "ingest_feed_drivers": feed.ingest_feed_drivers_job,
    "ingest_feed_constructors": feed.ingest_feed_constructors_job,
    "ingest_feed_driver_standings": feed.ingest_feed_driver_standings_job,
    "ingest_feed_constructor_standings": feed.ingest_feed_constructor_standings_job,
    "ingest_feed_circuits": feed.ingest_feed_circuits_job,
    "ingest_feed_schedule": feed.ingest_feed_schedule_job,
    "feed_fetch_plan": fetching.feed_fetch_plan_job,
    "fetch_documents": fetching.fetch_documents_job,
    "feed_fetch_health": feed.feed_fetch_health_job,
    "feed_round_coverage": feed.feed_round_coverage_job,
    "quarantine_documents": feed.quarantine_documents_job,
    "reconcile_published_standings": feed.reconcile_published_standings_job,
    "upsert_feed_results": feed.upsert_feed_results_job,
    "feed_results_lake": feed.feed_results_lake_job,
    "feed_driver_standings": feed.feed_driver_standings_job,
    "stream_flatten_results": streaming.stream_flatten_results_job,
    "stream_flatten_pitstops": streaming.stream_flatten_pitstops_job,
    "live_race_report": streaming.live_race_report_job,
    # stored warehouse and published tables
    "warehouse_refresh": refresh.warehouse_refresh_job,
    "external_season_tables": external.external_season_tables_job,
    "dashboard_pages": dashboard.dashboard_pages_job,
    # reports
    "result_corrections": comparisons.result_corrections_job,
    "teammate_head_to_head": comparisons.teammate_head_to_head_job,
    "qualifying_gap": comparisons.qualifying_gap_job,
    "pit_strategy_outcomes": comparisons.pit_strategy_outcomes_job,
    "driver_strength_ratings": benchmarks.driver_strength_ratings_job,
    "car_driver_split": benchmarks.car_driver_split_job,
    "dashboard_cube": benchmarks.dashboard_cube_job,
    "driver_age_benchmarks": benchmarks.driver_age_benchmarks_job,
    "race_prediction_features": forecasts.race_prediction_features_job,
    "title_chances": forecasts.title_chances_job,
    "driver_standings": marts.driver_standings_job,
    "constructor_standings": marts.constructor_standings_job,
    "pitstop_performance": marts.pitstop_performance_job,
    "fct_race_data_as_written": as_written.fct_race_data_as_written_job,
    "driver_standings_as_written": as_written.driver_standings_as_written_job,
    "constructor_standings_as_written": as_written.constructor_standings_as_written_job,
    "pitstop_performance_as_written": as_written.pitstop_performance_as_written_job,
    "season_summary": reports.season_summary_job,
    "points_progression": reports.points_progression_job,
    "standings_after_round": reports.standings_after_round_job,
    "stint_lengths": reports.stint_lengths_job,
    "positions_gained": reports.positions_gained_job,
    "driver_career_summary": reports.driver_career_summary_job,
    "constructor_name_history": reports.constructor_name_history_job,
    "driver_team_history": reports.driver_team_history_job,
    "circuit_activity": reports.circuit_activity_job,
    "fastest_laps": reports.fastest_laps_job,
    "constructor_reliability": reports.constructor_reliability_job,
    "schedule_without_results": reports.schedule_without_results_job,
    "late_arrivals": reports.late_arrivals_job,
    "pit_duration_seconds": reports.pit_duration_seconds_job,
    "race_outcome_prediction": prediction.race_outcome_prediction_job,
    # checks
    "check_not_null": quality.check_not_null_job,
    "check_unique_keys": quality.check_unique_keys_job,
    "check_relationships": quality.check_relationships_job,
    "quality_suite": quality.quality_suite_job,
    "quarantine_results": quality.quarantine_results_job,
    "declared_checks": quality.declared_checks_job,
}

#: The order in which a report is presented, for those that have one.
ORDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "driver_standings": sort_driver_standings,
    "constructor_standings": sort_constructor_standings,
    "pitstop_performance": sort_pit_report,
}
