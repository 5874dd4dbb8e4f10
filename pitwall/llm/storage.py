"""Intermediate tables in the cluster's shared folder.

Writing a table and reading it back cuts its lineage: an executor that is lost
later costs a reread of stored files, never the work that made them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import checkpoint_dir, run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to a new folder under `spark.checkpoint.dir` and read it back."""
    path = run_folder(f"{checkpoint_dir(df.sparkSession)}/pitwall-llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of a membership filter: 2 MB, whatever the tables hold.
FILTER_BITS = 1 << 24


def _marked(rows: DataFrame, wanted: DataFrame, column: str, how: str) -> DataFrame:
    """`rows` with `_likely`: whether `column` may be in `wanted`. Ids are hashed into a bit table of fixed size, which is broadcast."""
    place = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(FILTER_BITS))
    word, bit = (place / 64).cast("long"), (place % 64).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bits = wanted.select(word.alias("_word"), one.alias("_one")).groupBy("_word").agg(F.bit_or("_one").alias("_bits"))
    joined = rows.join(F.broadcast(bits), word == F.col("_word"), how)
    return joined.select(*rows.columns, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False)).alias("_likely"))


def likely_members(rows: DataFrame, wanted: DataFrame, column: str = "id") -> DataFrame:
    """The rows whose `column` may be in `wanted`, before a join that would otherwise move them all.

    No wanted row is lost; some others pass, more of them as the table fills up.
    """
    return _marked(rows, wanted, column, "inner").where("_likely").drop("_likely")


def split_by_members(rows: DataFrame, wanted: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose `column` may be in `wanted`, and the others, which surely aren't and need no join."""
    marked = _marked(rows, wanted, column, "left")
    return marked.where("_likely").drop("_likely"), marked.where("not _likely").drop("_likely")


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which deployments size with their data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
