"""Feed flattening and feed reports against their check SQL."""

from __future__ import annotations

import pytest

from pitwall.plans import feed
from tests.compare import assert_same_rows

CASES = [
    ("ingest_feed_results", feed.ingest_feed_results_job, feed.INGEST_FEED_RESULTS_SQL),
    ("ingest_feed_pitstops", feed.ingest_feed_pitstops_job, feed.INGEST_FEED_PITSTOPS_SQL),
    ("ingest_feed_drivers", feed.ingest_feed_drivers_job, feed.INGEST_FEED_DRIVERS_SQL),
    ("ingest_feed_constructors", feed.ingest_feed_constructors_job, feed.INGEST_FEED_CONSTRUCTORS_SQL),
    ("ingest_feed_driver_standings", feed.ingest_feed_driver_standings_job, feed.INGEST_FEED_DRIVER_STANDINGS_SQL),
    (
        "ingest_feed_constructor_standings",
        feed.ingest_feed_constructor_standings_job,
        feed.INGEST_FEED_CONSTRUCTOR_STANDINGS_SQL,
    ),
    ("ingest_feed_circuits", feed.ingest_feed_circuits_job, feed.INGEST_FEED_CIRCUITS_SQL),
    ("ingest_feed_schedule", feed.ingest_feed_schedule_job, feed.INGEST_FEED_SCHEDULE_SQL),
    ("stage_circuits", feed.stage_circuits_job, feed.STAGE_CIRCUITS_SQL),
    ("stage_driver_standings", feed.stage_driver_standings_job, feed.STAGE_DRIVER_STANDINGS_SQL),
    ("stage_constructor_standings", feed.stage_constructor_standings_job, feed.STAGE_CONSTRUCTOR_STANDINGS_SQL),
    ("feed_fetch_health", feed.feed_fetch_health_job, feed.FEED_FETCH_HEALTH_SQL),
    ("feed_round_coverage", feed.feed_round_coverage_job, feed.FEED_ROUND_COVERAGE_SQL),
    ("quarantine_documents", feed.quarantine_documents_job, feed.QUARANTINE_DOCUMENTS_SQL),
    ("reconcile_published_standings", feed.reconcile_published_standings_job, feed.RECONCILE_PUBLISHED_STANDINGS_SQL),
    ("upsert_feed_results", feed.upsert_feed_results_job, feed.UPSERT_FEED_RESULTS_SQL),
    ("feed_results_lake", feed.feed_results_lake_job, feed.FEED_RESULTS_LAKE_SQL),
    ("feed_driver_standings", feed.feed_driver_standings_job, feed.FEED_DRIVER_STANDINGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_feed_job_matches_check_sql(spark, mid_root, name, job, sql):
    n = assert_same_rows(job(spark, mid_root), sql, mid_root)
    assert n > 0
