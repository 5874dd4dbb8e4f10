"""Writing results: tables, views, partitioned lake folders and manifests.

Materialized tables are written once per run to a new folder under the
warehouse and exposed as a view; nothing is deleted. Partitioned writes use
dynamic partition overwrite, so a rerun replaces exactly the partitions it
writes and leaves every other partition as it was.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import run_folder, warehouse_dir


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query as a (lazy) temporary view."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(df: DataFrame, name: str, namespace: str = "pitwall", path: str | None = None) -> DataFrame:
    """Write `df` as Parquet and publish the stored table as view `name`.

    The table goes to a new run folder under `<warehouse>/<namespace>/<name>`
    unless `path` is given. Reading it back cuts the lineage, so later jobs
    reuse the stored rows instead of recomputing them.
    """
    spark = df.sparkSession
    target = path or run_folder(f"{warehouse_dir(spark)}/{namespace}", name)
    df.write.mode("errorifexists").parquet(target)
    stored = spark.read.parquet(target)
    stored.createOrReplaceTempView(name)
    return stored


def sink_parquet_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write Parquet partitioned by `partition_cols`, replacing only those written.

    Rows are rebalanced on the partition columns first, so each partition
    folder is written by few tasks and gets few, large files; AQE splits a
    partition value that holds a large share of the rows across several
    tasks instead of leaving it to one. A NULL partition value lands in
    Spark's default partition folder and is kept.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def create_parquet_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """First write of a partitioned table, where `path` holds no rows yet.

    All rows of a value of the first partition column are written together, so
    its whole folder is published by one rename instead of one per partition.
    """
    df.hint("rebalance", partition_cols[0]).write.mode("append").partitionBy(*partition_cols).parquet(path)


def has_rows(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table with rows is stored at `path`; only a missing or empty folder counts as none."""
    try:
        return not spark.read.parquet(path).isEmpty()
    except AnalysisException as problem:
        if problem.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


def sink_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines (one object per line, any number of files)."""
    df.write.mode("errorifexists").json(path)


def partition_manifest(spark: SparkSession, path: str, partition_cols: list[str]) -> DataFrame:
    """Rows and data files per partition of a partitioned Parquet folder."""
    stored = spark.read.parquet(path)
    return stored.groupBy(*partition_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
    )


def distinct_partitions(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """The partition values present, as a DataFrame (never collected)."""
    return df.select(*partition_cols).distinct()
