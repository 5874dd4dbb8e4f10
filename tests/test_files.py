"""File sources and small building blocks: round trips and edge cases."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pitwall.operators.staging import union_all_seasons, union_literal_rows
from pitwall.sources import files
from pitwall.sources.sinks import distinct_partitions, partition_manifest, sink_parquet_partitioned

SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])


def test_whole_file_json_array(spark):
    folder = tempfile.mkdtemp(prefix="pitwall-json-")
    # Made-up records: accents, commas, quotes and a missing leaf.
    rows = [{"id": 1, "name": "Pérez, \"Checo\""}, {"id": 2}]
    with open(os.path.join(folder, "doc.json"), "w", encoding="utf-8") as f:
        json.dump(rows, f)
    got = files.scan_json(spark, folder, SCHEMA).orderBy("id").collect()
    assert [(r.id, r.name) for r in got] == [(1, 'Pérez, "Checo"'), (2, None)]


def test_csv_round_trip_keeps_empty_null_and_spaces(spark):
    folder = tempfile.mkdtemp(prefix="pitwall-csv-")
    df = spark.createDataFrame([(1, ""), (2, None), (3, " padded "), (4, "a,b")], SCHEMA)
    files.sink_csv(df, f"{folder}/csv")
    back = files.scan_csv_typed(spark, f"{folder}/csv", SCHEMA).orderBy("id").collect()
    assert [(r.id, r.name) for r in back] == [(1, ""), (2, None), (3, " padded "), (4, "a,b")]


def test_csv_header_mismatch_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="pitwall-csv-")
    files.sink_csv(spark.createDataFrame([(1, "x")], "name int, id string"), f"{folder}/csv")
    with pytest.raises(Exception):
        files.scan_csv_typed(spark, f"{folder}/csv", SCHEMA).collect()


def test_json_to_csv_with_sequence_id(spark):
    folder = tempfile.mkdtemp(prefix="pitwall-conv-")
    spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "name string, rnd int").write.json(f"{folder}/json")
    files.convert_json_to_csv(
        spark, f"{folder}/json", f"{folder}/csv", T.StructType.fromDDL("name string, rnd int"),
        id_name="seq", order_keys=["rnd"],
    )
    back = files.scan_csv_external(spark, "converted", f"{folder}/csv").orderBy("seq").collect()
    assert [(r.seq, r.name) for r in back] == [(1, "a"), (2, "b"), (3, "c")]


def test_parquet_glob_with_partitions_and_manifest(spark):
    folder = tempfile.mkdtemp(prefix="pitwall-glob-") + "/t"
    df = spark.createDataFrame([(2020, 1, "x"), (2020, 2, "y"), (2021, 1, "z"), (None, None, "n")],
                               "year int, month int, v string")
    sink_parquet_partitioned(df, folder, ["year", "month"])
    table = files.scan_parquet_glob(spark, "glob_table", f"{folder}/year=2020/*", base_path=folder)
    assert sorted(r.v for r in table.collect()) == ["x", "y"]
    man = {(r.year, r.month): (r.rows, r.files) for r in partition_manifest(spark, folder, ["year", "month"]).collect()}
    assert man[(None, None)][0] == 1 and sum(v[0] for v in man.values()) == 4
    assert distinct_partitions(spark.read.parquet(folder), ["year"]).count() == 3


def test_union_of_seasons_and_literal_rows(spark):
    a = spark.createDataFrame([(1,)], "id int")
    b = spark.createDataFrame([(1,), (2,)], "id int")
    stacked = union_all_seasons({2020: a, 2021: b}, tag="race_year")
    assert sorted((r.race_year, r.id) for r in stacked.collect()) == [("2020", 1), ("2021", 1), ("2021", 2)]
    lit = union_literal_rows(spark, [(1,), (None,)], "id int")
    assert lit.schema["id"].dataType == T.IntegerType() and lit.filter(F.col("id").isNull()).count() == 1
