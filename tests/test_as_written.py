"""Weighted as-written reports against the literal multiplied joins.

The literal SQL builds every multiplied row, so it runs here on a subset of
the landed tables: a few drivers (one of them absent from every roster), all
their results and stops, and the rosters of their teams.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from pitwall.plans import as_written
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def subset_root(mid_root):
    out = tempfile.mkdtemp(prefix="pitwall-subset-")
    con = duckdb.connect()
    t = {n: f"read_parquet('{os.path.join(mid_root, n + '.parquet')}')" for n in
         ["race_result", "driver_roster", "constructor_roster", "pit_stop"]}
    rostered = con.execute(
        f"SELECT driverId FROM {t['driver_roster']} GROUP BY 1 HAVING count(DISTINCT season) > 2 ORDER BY 1 LIMIT 3"
    ).fetchall()
    orphan = con.execute(
        f"SELECT driverId FROM {t['race_result']} WHERE driverId NOT IN (SELECT driverId FROM {t['driver_roster']}) "
        "ORDER BY 1 LIMIT 1"
    ).fetchall()
    ids = ", ".join(f"'{r[0]}'" for r in rostered + orphan)
    con.execute(f"CREATE TABLE rr AS SELECT * FROM {t['race_result']} WHERE driverId IN ({ids})")
    con.execute(f"COPY rr TO '{out}/race_result.parquet' (FORMAT parquet)")
    con.execute(
        f"COPY (SELECT * FROM {t['driver_roster']} WHERE driverId IN ({ids})) TO '{out}/driver_roster.parquet' "
        "(FORMAT parquet)"
    )
    con.execute(
        f"COPY (SELECT * FROM {t['constructor_roster']} WHERE constructorId IN (SELECT constructorId FROM rr)) "
        f"TO '{out}/constructor_roster.parquet' (FORMAT parquet)"
    )
    con.execute(
        f"COPY (SELECT * FROM {t['pit_stop']} WHERE driverId IN ({ids})) TO '{out}/pit_stop.parquet' (FORMAT parquet)"
    )
    return out


CASES = [
    ("driver_standings_as_written", as_written.driver_standings_as_written_job,
     as_written.DRIVER_STANDINGS_AS_WRITTEN_SQL),
    ("constructor_standings_as_written", as_written.constructor_standings_as_written_job,
     as_written.CONSTRUCTOR_STANDINGS_AS_WRITTEN_SQL),
    ("pitstop_performance_as_written", as_written.pitstop_performance_as_written_job,
     as_written.PITSTOP_PERFORMANCE_AS_WRITTEN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_weighted_equals_literal_joins(spark, subset_root, name, job, sql):
    assert assert_same_rows(job(spark, subset_root), sql, subset_root) > 0


def test_fact_fan_out_equals_literal_row_count(spark, subset_root):
    got = as_written.fct_race_data_as_written_job(spark, subset_root)
    cols = ["series", "season", "round", "race_resultid", "race_name", "driver_id", "constructor_id",
            "position", "points", "status", "fact_rows"]
    assert_same_rows(got.select(*cols), as_written.FCT_RACE_DATA_AS_WRITTEN_SQL, subset_root)
    literal = duckdb.connect()
    for n in ["race_result", "driver_roster", "constructor_roster", "pit_stop"]:
        literal.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{subset_root}/{n}.parquet')")
    total = literal.execute(f"SELECT count(*) FROM ({as_written.LITERAL_FACT_SQL})").fetchone()[0]
    assert got.agg({"fact_rows": "sum"}).first()[0] == total
