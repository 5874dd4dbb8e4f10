"""Landed tables published season by season as files and external tables.

Results are stored as Parquet; rosters and stops as CSV with a header, for tools
that read nothing else. In a CSV file `\\N` stands for NULL, and text that itself
begins with a backslash gets another one. The view over all seasons of an entity
undoes this, so it holds exactly the landed rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.staging import union_all_seasons
from pitwall.session import warehouse_dir
from pitwall.sources.landed import CONSTRUCTOR_ROSTER, DRIVER_ROSTER, PIT_STOP, RACE_RESULT, read_landed

#: Entity, also the start of its tables' names: its landed table and file format.
ENTITIES = {
    "race_result": (RACE_RESULT, "PARQUET"), "driver": (DRIVER_ROSTER, "CSV"), "constructors": (CONSTRUCTOR_ROSTER, "CSV"), "pitstop": (PIT_STOP, "CSV"),
}
#: Quotes are doubled and all values quoted, so line breaks, backslashes and spaces stay as they are.
DIALECT = {
    "header": "true", "quoteAll": "true", "escape": '"', "nullValue": "\\N", "emptyValue": "", "multiLine": "true", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
FOLDER = "published_season"


def _text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """`df` with `change` applied to its text columns."""
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema])


def _escaped(c: Column) -> Column:
    return F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)


def _unescaped(c: Column) -> Column:
    return F.when(c.startswith("\\"), F.substring(c, F.lit(2), F.length(c))).otherwise(c)


def write_seasons(df: DataFrame, path: str, file_format: str) -> list[int]:
    """Write each season's rows to a folder of its own below `path`, replacing only these; returns the seasons."""
    seasons = [r.season for r in df.select("season").distinct().orderBy("season").collect()]  # one row per year
    rows = (_text(df, _escaped) if file_format == "CSV" else df).withColumn(FOLDER, F.col("season"))
    writer = rows.hint("rebalance", FOLDER).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FOLDER)
    (writer.options(**DIALECT) if file_format == "CSV" else writer).format(file_format.lower()).save(path)
    return seasons


def expose(spark: SparkSession, name: str, path: str, file_format: str, schema: T.StructType) -> DataFrame:
    """External table `name` over the files in `path`. An existing one that lies elsewhere is an error."""
    if not spark.catalog.tableExists(name):
        options = DIALECT if file_format == "CSV" else {}
        spark.catalog.createTable(name, path=path, source=file_format.lower(), schema=schema, **options)
    spark.catalog.refreshTable(name)
    where = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'").first().data_type
    if where.removeprefix("file:").rstrip("/") != path.removeprefix("file:").rstrip("/"):
        raise ValueError(f"table {name} already reads {where}")
    return spark.table(name)


def publish_entity(spark: SparkSession, landed: DataFrame, entity: str, file_format: str, folder: str) -> DataFrame:
    """Files and external tables for each season of an entity, and the view `<entity>_all_seasons` over them."""
    path = f"{folder}/{entity}"
    tables = {}
    for season in write_seasons(landed, path, file_format):
        name = f"{entity}_{season}_ext"
        tables[name] = expose(spark, name, f"{path}/{FOLDER}={season}", file_format, landed.schema)
    stacked = union_all_seasons(tables, "table_name")
    rows = _text(stacked, _unescaped) if file_format == "CSV" else stacked
    rows.drop("table_name").createOrReplaceTempView(f"{entity}_all_seasons")
    return stacked


def external_season_tables_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Publish every season of every entity below `folder` and list the external tables, read back from them."""
    folder = folder or f"{warehouse_dir(spark)}/external"
    listed = []
    for entity, (table, file_format) in ENTITIES.items():
        stacked = publish_entity(spark, read_landed(spark, root, table), entity, file_format, folder)
        listed.append(stacked.groupBy("table_name", "season").agg(F.count(F.lit(1)).alias("rows"), F.max("load_ts").alias("last_load")).select(
            "table_name", F.lit(entity).alias("entity"), "season", F.lit(file_format).alias("file_format"), "rows", "last_load"
        ))
    return reduce(DataFrame.union, listed)


EXTERNAL_SEASON_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{entity}_' || season || '_ext' AS table_name, '{entity}' AS entity, season, '{file_format}' AS file_format, count(*) AS rows, "
    f"max(load_ts) AS last_load FROM {table} GROUP BY season"
    for entity, (table, file_format) in ENTITIES.items()
)
