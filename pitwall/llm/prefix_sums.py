"""Running totals over a whole ordered table, without sorting it in one task.

Rows are range-partitioned into order once and stored. Each partition's totals
are a small table; their running sum gives every partition its start, and rows
are summed within their partition only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pitwall.llm.storage import shuffle_partitions, stored


def running_totals(df: DataFrame, order: list[str], sums: dict[str, Column], within: list[str] | None = None) -> DataFrame:
    """`df` with, for each name in `sums`, the sum of its long column over all earlier rows in `order`.

    With `within`, totals start anew for each value of those columns, which must
    lead `order`. Rows that tie in `order` must be interchangeable. A value or key
    that holds many rows is spread over partitions as long as `order` tells its
    rows apart.
    """
    within = within or []
    df = df.repartitionByRange(shuffle_partitions(df), *[F.col(c).asc_nulls_first() for c in order])
    df = stored(df.withColumn("_part", F.spark_partition_id()), "ordered")
    # Null-safe keys for the joins and windows below.
    keys = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(f"_key{i}") for i, c in enumerate(within)]
    names = [f"_key{i}" for i in range(len(within))]
    df = df.select("*", *keys)
    parts = df.groupBy("_part", *names).agg(*[F.sum(e).alias(f"_sum_{n}") for n, e in sums.items()])
    before = W.partitionBy(*names).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select(
        "_part", *names, *[F.coalesce(F.sum(f"_sum_{n}").over(before), F.lit(0)).alias(f"_from_{n}") for n in sums]
    )
    here = W.partitionBy("_part", *names).orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(W.unboundedPreceding, -1)
    df = df.select("*", *[F.coalesce(F.sum(e).over(here), F.lit(0)).alias(f"_here_{n}") for n, e in sums.items()])
    df = df.join(parts, ["_part", *names])
    return df.select(
        *[c for c in df.columns if not c.startswith("_")],
        *[(F.col(f"_from_{n}") + F.col(f"_here_{n}")).alias(n) for n in sums],
    )
