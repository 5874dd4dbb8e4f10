"""Core tables and reports against their check SQL on the landed tables."""

from __future__ import annotations

import pytest

from pitwall.plans import core, lake, marts
from tests.compare import assert_same_rows

CASES = [
    ("stage_drivers", core.stage_drivers_job, core.STAGE_DRIVERS_SQL),
    ("stage_constructors", core.stage_constructors_job, core.STAGE_CONSTRUCTORS_SQL),
    ("stage_pit_stops", core.stage_pit_stops_job, core.STAGE_PIT_STOPS_SQL),
    ("stage_race_results", lake.stage_race_results_job, core.STAGE_RACE_RESULTS_SQL),
    ("dim_driver", core.dim_driver_job, core.DIM_DRIVER_SQL),
    ("dim_constructors", core.dim_constructors_job, core.DIM_CONSTRUCTORS_SQL),
    ("dim_pitstop", core.dim_pitstop_job, core.DIM_PITSTOP_SQL),
    ("dim_race_result", core.dim_race_result_job, core.DIM_RACE_RESULT_SQL),
    ("fct_race_data", core.fct_race_data_job, core.FCT_RACE_DATA_SQL),
    ("result_surrogate_keys", core.result_surrogate_keys_job, core.RESULT_SURROGATE_KEYS_SQL),
    ("current_race_results", core.current_race_results_job, core.CURRENT_RACE_RESULTS_SQL),
    ("lake_race_results", lake.lake_race_results_job, lake.LAKE_RACE_RESULTS_SQL),
    ("lake_race_schedule", lake.lake_race_schedule_job, lake.LAKE_RACE_SCHEDULE_SQL),
    ("partition_manifest", lake.partition_manifest_job, lake.PARTITION_MANIFEST_SQL),
    ("season_refresh", lake.season_refresh_job, lake.SEASON_REFRESH_SQL),
    ("driver_standings", marts.driver_standings_job, marts.DRIVER_STANDINGS_SQL),
    ("constructor_standings", marts.constructor_standings_job, marts.CONSTRUCTOR_STANDINGS_SQL),
    ("pitstop_performance", marts.pitstop_performance_job, marts.PITSTOP_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_check_sql(spark, mid_root, name, job, sql):
    n = assert_same_rows(job(spark, mid_root), sql, mid_root)
    assert n > 0
