"""A key holding a third of all rows: results stay whole and exact.

The repeated rows are made up for the test: copies of one race entry landed
again and again, each later than the last, so the latest must win.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from pitwall.operators.current import current_results
from pitwall.plans import marts
from pitwall.plans.sqltext import CURRENT_RESULTS
from pitwall.sources.sinks import sink_parquet_partitioned
from tests.compare import assert_same_rows


def _hot_root(mid_root: str) -> str:
    out = tempfile.mkdtemp(prefix="pitwall-hot-")
    con = duckdb.connect()
    src = os.path.join(mid_root, "race_result.parquet")
    n = con.execute(f"SELECT count(*) FROM read_parquet('{src}')").fetchone()[0]
    copies = n // 2
    con.execute(
        f"""COPY (
          SELECT * FROM read_parquet('{src}')
          UNION ALL
          SELECT r.* REPLACE (r.load_ts + to_seconds(g.i) AS load_ts, CAST(g.i % 26 AS VARCHAR) AS points)
          FROM (SELECT * FROM read_parquet('{src}') ORDER BY series, season, round, driverId LIMIT 1) r,
               range(1, {copies + 1}) g(i)
        ) TO '{out}/race_result.parquet' (FORMAT parquet)"""
    )
    for t in ["driver_roster", "constructor_roster", "pit_stop"]:
        con.execute(f"COPY (SELECT * FROM read_parquet('{mid_root}/{t}.parquet')) TO '{out}/{t}.parquet' (FORMAT parquet)")
    return out


def test_hot_race_entry_keeps_latest_row(spark, mid_root):
    root = _hot_root(mid_root)
    rr = spark.read.parquet(f"{root}/race_result.parquet")
    hot = rr.groupBy("series", "season", "round", "driverId").count().orderBy(F.desc("count")).first()
    assert hot["count"] * 3 >= rr.count()
    assert_same_rows(current_results(rr), CURRENT_RESULTS, root)
    assert_same_rows(marts.driver_standings_job(spark, root), marts.DRIVER_STANDINGS_SQL, root)


def test_hot_partition_is_written_whole(spark, mid_root):
    root = _hot_root(mid_root)
    rr = spark.read.parquet(f"{root}/race_result.parquet")
    path = tempfile.mkdtemp(prefix="pitwall-hotlake-") + "/lake"
    sink_parquet_partitioned(rr, path, ["series", "season"])
    back = spark.read.parquet(path)
    assert back.count() == rr.count()
    assert back.groupBy("series", "season").count().collect() and back.select("load_ts").agg(
        F.max("load_ts")
    ).first()[0] > dt.datetime(2000, 1, 1)
