"""Landed tables: flat feed records as they were written to the lake.

Each table is a Parquet data set named `<root>/<name>.parquet`. Readers select
only the columns a job uses, so the scan reads just those column chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RACE_RESULT = "race_result"
PIT_STOP = "pit_stop"
DRIVER_ROSTER = "driver_roster"
CONSTRUCTOR_ROSTER = "constructor_roster"
RACE_SCHEDULE = "race_schedule"
CIRCUIT = "circuit"
QUALIFYING_RESULT = "qualifying_result"
FEED_DOCUMENT = "feed_document"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_pattern(root: str, name: str) -> str:
    """The table's path as a pattern, which file streams need to read one file as well as a folder of them."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_landed(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one landed table, optionally only some columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
