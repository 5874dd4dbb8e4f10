"""Properties: partition independence, idempotent reruns, plan shape, ids."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from pitwall.operators import flatten, warehouse
from pitwall.operators.lake import lake_race_results
from pitwall.plans import feed, lake
from pitwall.sources import sinks
from pitwall.sources.landed import read_landed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lake_month_filter_prunes_partitions(spark, mid_root):
    stored = lake.lake_race_results_job(spark, mid_root)
    plan = _plan(stored.filter((F.col("year") == 2019) & (F.col("month") == 5)))
    assert "PartitionFilters: [isnotnull(year" in plan
    assert stored.filter(F.col("year").isNull()).count() == read_landed(spark, mid_root, "race_result").filter(
        ~F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    ).count()


def test_lake_rewrite_of_a_month_keeps_other_months(spark, mid_root):
    path = tempfile.mkdtemp(prefix="pitwall-lake-") + "/lake"
    typed = lake_race_results(read_landed(spark, mid_root, "race_result"))
    def counts(df):
        return sorted((r["year"] or 0, r["month"] or 0, r["count"]) for r in df.groupBy("year", "month").count().collect())

    before = counts(lake.write_lake(typed, path, lake.MONTH_PARTITIONS))
    one = typed.filter((F.col("year") == 2019) & (F.col("month") == 5))
    after = counts(lake.write_lake(one, path, lake.MONTH_PARTITIONS))
    assert before == after


def test_season_refresh_is_idempotent(spark, mid_root):
    rr = read_landed(spark, mid_root, "race_result")
    out = lake.season_refresh_job(spark, mid_root)
    assert out.count() == rr.count()
    assert sorted(out.collect()) == sorted(rr.collect())


def test_upsert_twice_changes_nothing(spark, mid_root):
    landed = read_landed(spark, mid_root, "race_result")
    incoming = flatten.flatten_race_results(read_landed(spark, mid_root, "feed_document"))
    once = feed.upsert_results(landed, incoming)
    twice = feed.upsert_results(once, incoming)
    key = ["series", "season", "round", "driverId"]
    assert once.count() == once.select(*key).distinct().count()
    assert sorted(once.collect()) == sorted(twice.collect())


def test_sequence_ids_are_gap_free_per_season(spark, mid_root):
    docs = read_landed(spark, mid_root, "feed_document")
    for df, col in [(flatten.flatten_race_results(docs), "raceResultId"), (flatten.flatten_pit_stops(docs), "pitstopId")]:
        stats = df.groupBy("series", "season").agg(
            F.count(F.lit(1)).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi"),
            F.count_distinct(col).alias("d"),
        ).collect()
        assert stats
        for r in stats:
            assert (r["lo"], r["hi"], r["d"]) == (1, r["n"], r["n"])


def test_rerun_of_an_ingest_replaces_only_its_seasons(spark, mid_root):
    path = tempfile.mkdtemp(prefix="pitwall-landed-") + "/race_result"
    docs = read_landed(spark, mid_root, "feed_document")
    rows = flatten.flatten_race_results(docs).select(*flatten.RESULT_COLUMNS)
    feed.land(rows, "race_result", path)
    one = rows.select("series").orderBy("series").first()[0]
    changed = rows.filter(F.col("series") == one).withColumn("status", F.lit("rerun"))
    back = feed.land(changed, "race_result", path)
    assert back.count() == rows.count()
    assert back.filter((F.col("series") == one) & (F.col("status") != "rerun")).count() == 0
    others = sorted(back.filter(F.col("series") != one).collect())
    assert others == sorted(rows.filter(F.col("series") != one).collect())


def test_flattened_ids_do_not_depend_on_input_partitioning(spark, mid_root):
    docs = read_landed(spark, mid_root, "feed_document")
    a = flatten.flatten_pit_stops(docs).drop("load_ts").collect()
    b = flatten.flatten_pit_stops(docs.repartition(5).sortWithinPartitions(F.rand(7))).drop("load_ts").collect()
    assert sorted(a) == sorted(b)


def test_weighted_fact_does_not_depend_on_input_partitioning(spark, mid_root):
    from pitwall.operators import as_written

    t = {n: read_landed(spark, mid_root, n) for n in ["race_result", "driver_roster", "constructor_roster", "pit_stop"]}
    a = as_written.weighted_fact(t["race_result"], t["driver_roster"], t["constructor_roster"], t["pit_stop"])
    shuffled = {n: df.repartition(6) for n, df in t.items()}
    b = as_written.weighted_fact(
        shuffled["race_result"], shuffled["driver_roster"], shuffled["constructor_roster"], shuffled["pit_stop"]
    )
    cols = ["series", "season", "round", "race_resultid", "driver_id", "status", "fact_rows", "stop_micros"]
    assert sorted(a.select(*cols).collect()) == sorted(b.select(*cols).collect())


def test_results_are_shuffled_once_for_both_rosters(spark, small_root):
    results = read_landed(spark, small_root, "race_result")
    drivers = warehouse.dim_driver(read_landed(spark, small_root, "driver_roster"), current=True)
    teams = warehouse.dim_constructors(read_landed(spark, small_root, "constructor_roster"), current=True)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = _plan(warehouse.dim_race_result(warehouse.typed_current_results(results, current=True), drivers, teams))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found.count("Exchange hashpartitioning") == 3  # results and the two rosters


def test_first_publication_writes_each_series_in_one_task(spark, small_root, tmp_path):
    """A series' folder then moves to the new table as a whole, however many seasons it holds."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.create_parquet_partitioned(read_landed(spark, small_root, "race_result"), str(tmp_path / "t"), lake.SEASON_PARTITIONS)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for series in (tmp_path / "t").glob("series=*"):
        assert len({file.name.split("-")[1] for file in series.rglob("part-*.parquet")}) == 1
