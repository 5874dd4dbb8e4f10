"""Reports and data checks against their check SQL."""

from __future__ import annotations

import pytest

from pitwall.plans import quality

MAY_BE_EMPTY = {"check_unique_keys"}


def test_columns_that_no_check_reads_are_left_out(spark, small_root):
    tables = quality.core_tables(spark, small_root)
    for table, column in [("dim_pitstop", "duration"), ("dim_driver", "driver_name"), ("dim_race_result", "points")]:
        assert tables[table].where(f"{column} is not null").isEmpty() and not tables[table].isEmpty()
