"""Season files, external tables and the views over them."""

from __future__ import annotations

import datetime as dt

import pytest

from pitwall.plans import external
from pitwall.sources.landed import read_landed
from tests.compare import assert_same_rows


@pytest.fixture(autouse=True)
def drop_external_tables(spark):
    """External tables belong to the whole session; other tests publish theirs elsewhere. Dropping one keeps its files."""
    yield
    for table in spark.catalog.listTables():
        if table.name.endswith("_ext") and not table.isTemporary:
            spark.sql(f"DROP TABLE {table.name}")


def test_tables_match_check_sql_and_views_hold_the_landed_rows(spark, small_root, tmp_path):
    got = external.external_season_tables_job(spark, small_root, str(tmp_path))
    assert assert_same_rows(got, external.EXTERNAL_SEASON_TABLES_SQL, small_root) > 0
    for entity, (table, _) in external.ENTITIES.items():
        landed, view = read_landed(spark, small_root, table), spark.table(f"{entity}_all_seasons")
        assert view.schema.simpleString() == landed.schema.simpleString()
        assert view.exceptAll(landed).isEmpty() and landed.exceptAll(view).isEmpty()


def test_odd_text_survives_csv(spark, tmp_path):
    # Values made up to break CSV readers.
    odd = ["", None, "\\N", "\\\\N", "\\", " a ", '"', '"x",y', "a\nb", "a\r\nb", "a\rb", "\\\"", "\n", "#c", "\t", "'", "ü ", "null"]
    rows = [(2000 + i % 2, v, dt.datetime(2020, 1, 1, 2, 3, 4, 567891)) for i, v in enumerate(odd)] + [(2000, "twice", None)] * 2
    df = spark.createDataFrame(rows, "season int, text string, load_ts timestamp")
    external.publish_entity(spark, df, "odd_text", "CSV", str(tmp_path))
    assert sorted(map(str, spark.table("odd_text_all_seasons").collect())) == sorted(map(str, df.collect()))
    later = spark.createDataFrame([(2001, "new", None)], df.schema)
    external.publish_entity(spark, later, "odd_text", "CSV", str(tmp_path))
    assert spark.table("odd_text_2001_ext").count() == 1 and spark.table("odd_text_2000_ext").count() == len(odd) // 2 + 2
