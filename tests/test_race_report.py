"""The race report that follows the stream of documents."""

from __future__ import annotations

import os
import tempfile

from pitwall.plans.streaming import LIVE_RACE_REPORT_SQL, live_race_report_job
from pitwall.streaming.race_report import read_race_report, start_race_report
from tests.compare import assert_same_rows
from tests.conftest import data_root
from tests.test_streaming import _split_feed


def test_report_matches_check_sql(spark, mid_root):
    assert assert_same_rows(live_race_report_job(spark, mid_root), LIVE_RACE_REPORT_SQL, mid_root) > 0


def test_report_can_be_read_early_and_after_a_restart(spark):
    """The newest fetches arrive first; the oldest only after the streams were started again."""
    root = os.path.join(data_root(), "odd")
    source, write_part = _split_feed(root, 2, range(1, 2))
    base = tempfile.mkdtemp(prefix="pitwall-stream-")
    empty = tempfile.mkdtemp(prefix="pitwall-feed-")
    for query in start_race_report(spark, empty, f"{base}/early", f"{base}/early-checkpoint"):
        query.awaitTermination()
    assert read_race_report(spark, f"{base}/early").count() == 0
    for part in (None, 2):
        if part:
            write_part(part)
        for query in start_race_report(spark, source, f"{base}/landed", f"{base}/checkpoint"):
            query.awaitTermination()
    assert assert_same_rows(read_race_report(spark, f"{base}/landed"), LIVE_RACE_REPORT_SQL, root) > 0
