"""The three dashboard pages: each report with all its columns, in presentation order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.marts import result_facts
from pitwall.operators.numbering import number_lines
from pitwall.plans import marts
from pitwall.session import run_folder, warehouse_dir
from pitwall.sources.landed import RACE_RESULT, read_landed

#: Page: its report's job, its subject, its value, and its order before ties are settled.
PAGES = {
    "driver": (marts.driver_standings_job, "driver_id", "total_points", ["-season", "-wins", "-podium_finishes", "-total_points"]),
    "constructor": (marts.constructor_standings_job, "constructor_id", "total_points", ["-season", "-wins", "-total_points"]),
    "pitstop": (marts.pitstop_performance_job, "constructor_name", "avg_pit_time", ["-season", "round", "avg_pit_time"]),
}


def _order(names: list[str]) -> list[Column]:
    """Ascending, or descending after a minus sign; NULL comes last."""
    return [F.desc_nulls_last(n[1:]) if n.startswith("-") else F.asc_nulls_last(n) for n in names]


def publish_page(report: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Write a report with line numbers from 1 in each series, its files in line order, and read it back."""
    lines = number_lines(report, "series", _order(order), "line", f"{folder}/ordered")
    parts = int(report.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines.repartitionByRange(parts, "series", "line").sortWithinPartitions("series", "line").write.parquet(f"{folder}/page")
    return report.sparkSession.read.parquet(f"{folder}/page")


def dashboard_pages_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Publish all pages below `folder` and list their lines. Current results are picked once for all pages."""
    folder = folder or run_folder(f"{warehouse_dir(spark)}/dashboard", "pages")
    result_facts(read_landed(spark, root, RACE_RESULT)).write.parquet(f"{folder}/facts")
    facts = spark.read.parquet(f"{folder}/facts")
    listed = []
    for page, (job, subject, value, order) in PAGES.items():
        ties = [subject, "race_name"] if page == "pitstop" else [subject]
        lines = publish_page(job(spark, root, facts), [*order, *ties], f"{folder}/{page}")
        listed.append(lines.select(
            F.lit(page).alias("page"), "series", "line", "season", (F.col("round") if page == "pitstop" else F.lit(None)).cast("int").alias("round"),
            F.col(subject).alias("subject"), F.col(value).cast("double").alias("value"),
        ))
    return reduce(DataFrame.union, listed)


def _page_sql(page: str, sql: str, subject: str, value: str, order: list[str]) -> str:
    by = ", ".join(f"{n.lstrip('-')} {'DESC' if n.startswith('-') else 'ASC'} NULLS LAST" for n in order)
    number = "round" if page == "pitstop" else "NULL"
    return (
        f"SELECT '{page}' AS page, series, CAST(row_number() OVER (PARTITION BY series ORDER BY {by}) AS INTEGER) AS line, season, "
        f"CAST({number} AS INTEGER) AS round, {subject} AS subject, {value} AS value FROM ({sql})"
    )


DASHBOARD_PAGES_SQL = " UNION ALL ".join([
    _page_sql("driver", marts.DRIVER_STANDINGS_SQL, "driver_id", "total_points", [*PAGES["driver"][3], "driver_id"]),
    _page_sql("constructor", marts.CONSTRUCTOR_STANDINGS_SQL, "constructor_id", "total_points", [*PAGES["constructor"][3], "constructor_id"]),
    _page_sql("pitstop", marts.PITSTOP_PERFORMANCE_SQL, "constructor_name", "avg_pit_time", [*PAGES["pitstop"][3], "constructor_name", "race_name"]),
])
