"""Flattening race results and pit stops continuously, as fetches land.

The document table is read as a file stream. Each micro-batch keeps the latest
valid fetch of every document it holds, takes out the entries, and adds them to
a landed folder as `batch=<n>`, partitioned by (series, season). Readers pick
the latest fetch of each document over all batches and number its entries, with
the same functions as the batch flatteners. So:

* a fetch without entries is stored too, and replaces an earlier one that had some;
* an older fetch that arrives late changes nothing;
* batches never read or rewrite what others landed. A batch that is replayed
  after a failure writes its own folder again, so nothing is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators import flatten
from pitwall.sources import feed as fd

FEED_SCHEMA = (
    "doc_id bigint, series string, season int, round int, endpoint string, page_offset int, "
    "request_url string, fetched_at timestamp_ntz, http_status int, body string"
)


class Endpoint(NamedTuple):
    """How the documents of one endpoint are told apart, read and flattened."""

    name: str
    keys: list[str]
    documents: Callable[[DataFrame], DataFrame]
    rows: Callable[[DataFrame], DataFrame]


RESULTS = Endpoint("results", fd.ROUND_KEYS, flatten.result_documents, flatten.result_rows)
PIT_STOPS = Endpoint("pitstops", fd.PAGE_KEYS, flatten.pit_stop_documents, flatten.pit_stop_rows)


def batch_writer(landed_path: str, endpoint: Endpoint) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that lands each batch's documents in a folder of its own."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        documents = endpoint.documents(batch)
        (
            documents.hint("rebalance", "series", "season")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("series", "season")
            .parquet(f"{landed_path}/batch={epoch_id}")
        )

    return write


def start_stream(
    spark: SparkSession,
    source_dir: str,
    landed_path: str,
    checkpoint_path: str,
    endpoint: Endpoint = RESULTS,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from Parquet files of feed documents in `source_dir`, a folder or a pattern.

    `landed_path` and `checkpoint_path` belong together: keep both or start both anew.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    docs = reader.parquet(source_dir).filter(F.col("endpoint") == endpoint.name)
    writer = docs.writeStream.foreachBatch(batch_writer(landed_path, endpoint)).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_landed(spark: SparkSession, landed_path: str, endpoint: Endpoint = RESULTS) -> DataFrame:
    """The landed rows of the latest fetch of each document. Filters on series and season prune folders."""
    schema = endpoint.documents(spark.createDataFrame([], FEED_SCHEMA)).schema
    stored = spark.read.schema(schema).option("basePath", landed_path).parquet(landed_path)
    picked = stored.groupBy(*endpoint.keys).agg(
        F.max_by(F.struct("fetched_at", "doc_id", "elems"), F.struct("fetched_at", "doc_id")).alias("_d")
    )
    return endpoint.rows(picked.select(*endpoint.keys, "_d.*"))
