"""File sources: whole-file JSON, JSON Lines, CSV and Parquet globs.

All readers take an explicit schema where the data has one, so no job infers
types from a sample. CSV keeps a NULL marker distinct from the empty string,
so a round trip through CSV preserves both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Written for NULL in CSV files, so '' survives a round trip as ''.
CSV_NULL = "\\N"
# Text is kept exactly, surrounding spaces included.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def scan_json(spark: SparkSession, path: str, schema: T.StructType | str, whole_file: bool = True) -> DataFrame:
    """Read JSON: one value per file (`whole_file`) or JSON Lines."""
    return spark.read.schema(schema).option("multiLine", whole_file).json(path)


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read CSV with a header, binding columns by header name to `schema`.

    A header that does not match the schema is an error rather than a silent
    shift of columns; a cell that does not parse as its type becomes NULL.
    Values may hold line breaks, so one task reads a whole file.
    """
    return (
        spark.read.schema(schema)
        .options(header=True, enforceSchema=False, mode="PERMISSIVE", nullValue=CSV_NULL, multiLine=True)
        .options(**KEEP_SPACES)
        .csv(path)
    )


def scan_csv_external(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Expose CSV files as view `name`, with types inferred from the data."""
    df = spark.read.options(header=True, inferSchema=True, nullValue=CSV_NULL, multiLine=True, **KEEP_SPACES).csv(path)
    df.createOrReplaceTempView(name)
    return df


def scan_parquet_glob(spark: SparkSession, name: str, pattern: str, base_path: str | None = None) -> DataFrame:
    """Expose the Parquet files matching a wildcard as view `name`.

    With `base_path`, `key=value` folders below it become partition columns,
    so filters on them prune folders.
    """
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    df = reader.parquet(pattern)
    df.createOrReplaceTempView(name)
    return df


def sink_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header and the NULL marker."""
    df.write.mode("errorifexists").options(header=True, nullValue=CSV_NULL, **KEEP_SPACES).csv(path)


def convert_json_to_csv(
    spark: SparkSession,
    json_path: str,
    csv_path: str,
    schema: T.StructType,
    id_name: str | None = None,
    partition_keys: list[str] | None = None,
    order_keys: list[str] | None = None,
) -> None:
    """JSON Lines records to CSV with a header, optionally adding a leading id.

    The id numbers rows 1.. per `partition_keys` in `order_keys` order.
    """
    df = scan_json(spark, json_path, schema, whole_file=False)
    if id_name:
        w = Window.partitionBy(*(partition_keys or [])).orderBy(*(order_keys or []))
        df = df.select(F.row_number().over(w).cast("int").alias(id_name), *df.columns)
    sink_csv(df, csv_path)
