"""The stored warehouse, its refresh, and the dashboard pages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.operators import warehouse
from pitwall.operators.numbering import number_lines
from pitwall.plans import dashboard
from tests.compare import assert_same_rows


def test_dashboard_pages_match_check_sql_and_keep_their_order(spark, small_root, tmp_path):
    got = dashboard.dashboard_pages_job(spark, small_root, str(tmp_path / "pages"))
    assert assert_same_rows(got, dashboard.DASHBOARD_PAGES_SQL, small_root) > 0
    for page in dashboard.PAGES:
        lines = []
        for file in sorted((tmp_path / "pages" / page / "page").glob("part-*.parquet")):
            lines += [(r.series, r.line) for r in spark.read.parquet(str(file)).select("series", "line").collect()]
        assert lines == sorted(lines) and len(lines) == got.where(F.col("page") == page).count()


def test_lines_run_on_over_partitions(spark, tmp_path):
    df = spark.range(1000).select(F.when(F.col("id") % 5 > 1, "a").when(F.col("id") % 5 == 1, "b").alias("g"), (F.col("id") * 7 % 1000).alias("v"))
    got = number_lines(df, "g", [F.desc("v")], "line", str(tmp_path / "lines")).collect()
    for g in ("a", "b", None):
        rows = sorted((r.line, -r.v) for r in got if r.g == g)
        assert [line for line, _ in rows] == list(range(1, len(rows) + 1)) and [v for _, v in rows] == sorted(v for _, v in rows)
