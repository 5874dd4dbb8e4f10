"""Current-row selection: tie-breaks, repeats, and NULLs that must never win.

The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd

from pitwall.operators.current import current_results
from pitwall.plans.sqltext import CURRENT_RESULTS
from tests.compare import assert_same_rows

T0, T1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def test_latest_then_smallest_id_then_status_and_nulls_lose(spark):
    rows = [
        # key a: same load_ts, NULL id loses to id 5
        ("a", None, "Finished", T1), ("a", 5, "Finished", T1), ("a", 7, "Finished", T0),
        # key b: NULL load_ts loses to an older real one
        ("b", 1, "Finished", None), ("b", 9, "Engine", T0),
        # key c: equal load_ts and id, smallest status wins; exact repeat collapses
        ("c", 3, "Retired", T1), ("c", 3, "Disqualified", T1), ("c", 3, "Disqualified", T1),
        # key d: correction landed later wins
        ("d", 4, "Finished", T0), ("d", 4, "Disqualified", T1),
    ]
    pdf = pd.DataFrame(rows, columns=["driverId", "raceResultId", "status", "load_ts"])
    pdf["raceResultId"] = pdf["raceResultId"].astype("Int32")
    pdf = pdf.assign(series="s", season=2024, round=1)
    pdf["season"] = pdf["season"].astype("int32")
    pdf["round"] = pdf["round"].astype("int32")
    root = tempfile.mkdtemp(prefix="pitwall-current-")
    pdf.to_parquet(os.path.join(root, "race_result.parquet"), index=False, coerce_timestamps="us")
    rr = spark.read.parquet(os.path.join(root, "race_result.parquet"))
    got = {r.driverId: (r.raceResultId, r.status) for r in current_results(rr).collect()}
    assert got == {"a": (5, "Finished"), "b": (9, "Engine"), "c": (3, "Disqualified"), "d": (4, "Disqualified")}
    assert_same_rows(current_results(rr), CURRENT_RESULTS, root)
