"""Line numbers over whole ordered tables.

Rows are range-partitioned into order and stored. Counts per partition give each
partition its first number, so rows are numbered within partitions only, however
many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_lines(df: DataFrame, group: str, order: list[Column], name: str, path: str) -> DataFrame:
    """`df` with `name`, its line from 1 in each `group` by `order`; the ordered rows are stored at `path`.

    Rows that tie in `order` must be interchangeable. A null group is a group.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(parts, F.col(group), *order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("_group")
    # One row per partition and group.
    counts = stored.groupBy("_part", key).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_part", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    here = Window.partitionBy("_part", "_group").orderBy(*order)
    lines = stored.select("*", key).withColumn("_here", F.row_number().over(here)).join(counts, ["_part", "_group"])
    return lines.select(*df.columns, (F.col("_before") + F.col("_here")).cast("int").alias(name))
