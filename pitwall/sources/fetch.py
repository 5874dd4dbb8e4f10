"""Fetching feed documents from the results service.

Requests are rows of a DataFrame, so Spark spreads them over tasks; each task
fetches its rows in order through a transport, throttled to a minimum
interval between calls and retrying throttled or failed calls. Every attempt
becomes one row of the document table, as the service answered it.

What to request is planned from the documents already stored (`fetch_plan`), so a
run sends only what is missing or failed before. Schedules name rounds, and first
pages say how many follow, so each pass is planned from the output of the last.

How requests are answered is a function from requests to document rows: `fetch`
with an `HttpTransport`, or `replay`, which looks them up in a document table.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.joins import join_null_safe
from pitwall.session import ensure_checkpoint_dir
from pitwall.sources import feed as fd

SEASON_ENDPOINTS = ["schedule", "circuits", "drivers", "constructors", "driverStandings", "constructorStandings"]
ROUND_ENDPOINTS = ["results", "pitstops"]
#: Status recorded for a call that got no answer.
NO_ANSWER = 599
RETRY_STATUSES = {429, 500, 502, 503, 504, NO_ANSWER}
#: Tasks that fetch at the same time unless a job says otherwise.
CONCURRENCY = 8

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("request_url", T.StringType()),
    ]
)
DOCUMENT_SCHEMA = T.StructType(
    REQUEST_SCHEMA.fields
    + [
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

REQUEST = ["series", "season", "round", "endpoint", "page_offset"]

Transport = Callable[[str], tuple[int, str | None]]
#: Requests to document rows without doc_id.
Send = Callable[[DataFrame], DataFrame]


def request_url(base_url: str, series, season, endpoint, round_=None, offset=0) -> Column:
    """Column of service URLs: <base>/<series>/<season>[/<round>]/<endpoint>.json?offset=N."""
    parts = [F.lit(base_url.rstrip("/") + "/"), F.col(series), F.lit("/"), F.col(season).cast("string")]
    if round_ is not None:
        parts += [F.lit("/"), F.col(round_).cast("string")]
    parts += [F.lit("/"), F.col(endpoint), F.lit(".json?offset="), F.col(offset).cast("string")]
    return F.concat(*parts)


def fetch_plan(documents: DataFrame, seasons: DataFrame | None = None) -> DataFrame:
    """Requests still to be sent: every wanted document that `documents` has no valid fetch of.

    Wanted are all requests ever tried; the season documents of each (series, season)
    in `documents` or `seasons`; results and pit stops of each round in a season's
    latest schedule; and all pages up to a document's latest total. `attempts` and
    `last_status` tell how often a request was tried, and its latest answer.
    """
    parsed = fd.with_parsed(documents, fd.ENVELOPE)
    newest = F.struct("fetched_at", "doc_id")
    tried = parsed.groupBy(*REQUEST).agg(
        F.count(F.lit(1)).alias("attempts"), F.max_by("http_status", newest).alias("last_status"), F.max("is_valid").alias("stored")
    )
    known = documents.select("series", "season")
    known = (known if seasons is None else known.union(seasons.select("series", "season"))).distinct()
    nothing, first = F.lit(None).cast("int"), F.lit(0)

    def each(endpoints: list[str]) -> Column:
        return F.explode(F.array(*map(F.lit, endpoints))).alias("endpoint")

    season = known.select("series", "season", nothing.alias("round"), each(SEASON_ENDPOINTS), first.alias("page_offset"))
    schedule = fd.latest_valid(documents, "schedule", fd.SEASON_KEYS)
    rounds = schedule.select("series", "season", F.explode("doc.MRData.RaceTable.Races.round").alias("round"))
    rounds = rounds.select("series", "season", _positive("round").alias("round")).where("round is not null")
    of_round = rounds.select("series", "season", "round", each(ROUND_ENDPOINTS), first.alias("page_offset"))
    sizes = parsed.where("is_valid").groupBy("series", "season", "round", "endpoint").agg(
        F.max_by(F.struct(_positive("doc.MRData.limit").alias("limit"), _positive("doc.MRData.total").alias("total")), newest).alias("page")
    )
    pages = sizes.where("page.total > page.limit").select(
        "series", "season", "round", "endpoint", F.explode(F.sequence("page.limit", F.col("page.total") - 1, "page.limit")).alias("page_offset")
    )
    wanted = season.union(of_round).union(pages).union(tried.select(*REQUEST)).distinct()
    plan = join_null_safe(wanted, tried, REQUEST, "left").where("stored is null or not stored")
    return plan.select(*REQUEST, F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_status")


def _positive(number) -> Column:
    """Text to a positive int; anything else gives NULL."""
    found = F.when(F.col(number).rlike("^[0-9]+$"), F.col(number).try_cast("int"))
    return F.when(found > 0, found)


class HttpTransport:
    """Calls the service over HTTP; `opener` stands in for urllib's in tests.

    A status other than 200 comes back without a body. No answer within
    `timeout` seconds, or no connection, raises OSError, which is retried.
    """

    def __init__(self, timeout: float = 30.0, opener: Callable = urllib.request.urlopen):
        self.timeout, self.opener = timeout, opener

    def __call__(self, url: str) -> tuple[int, str | None]:
        try:
            with self.opener(url, timeout=self.timeout) as answer:
                return answer.status, answer.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            return error.code, None


def fetch_partition(
    transport: Transport, min_interval: float = 0.0, attempts: int = 3, backoff: float = 0.0
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A mapInPandas function that fetches each request row through `transport`.

    Calls within a task are spaced by at least `min_interval` seconds. A call
    answered with a throttling or server status, or not at all, is retried up to `attempts`
    times in all, waiting `backoff * 2**k`. Each attempt yields one row.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                for k in range(attempts):
                    wait = last + min_interval - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    try:
                        status, body = transport(rec.request_url)
                    except OSError:
                        status, body = NO_ANSWER, None
                    last = time.monotonic()
                    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    out.append((*rec, now, int(status), body if status == 200 else None))
                    if status not in RETRY_STATUSES:
                        break
                    if backoff:
                        time.sleep(backoff * 2**k)
            yield pd.DataFrame(out, columns=[f.name for f in DOCUMENT_SCHEMA.fields])

    return run


def fetch(requests: DataFrame, transport: Transport, concurrency: int = CONCURRENCY, **kwargs) -> DataFrame:
    """Fetch every request row; returns document rows (no doc_id yet).

    Requests are spread over exactly `concurrency` tasks, so
    at most that many calls are in flight and the service sees at most
    `concurrency / min_interval` calls per second.
    """
    req = requests.select(*REQUEST_SCHEMA.fieldNames()).repartition(concurrency)
    return req.mapInPandas(fetch_partition(transport, **kwargs), DOCUMENT_SCHEMA)


def with_doc_id(documents: DataFrame) -> DataFrame:
    """Add a stable 64-bit id hashed from the request and its fetch time."""
    return documents.select(
        F.xxhash64("request_url", "fetched_at", "http_status").alias("doc_id"), *DOCUMENT_SCHEMA.fieldNames()
    )


def replay(documents: DataFrame) -> Send:
    """Answers requests from a document table: each URL's latest valid body, or status 404."""
    valid = fd.with_parsed(documents, fd.ENVELOPE).where("is_valid")
    bodies = valid.groupBy("request_url").agg(F.max_by(F.struct("fetched_at", "http_status", "body"), F.struct("fetched_at", "doc_id")).alias("answer"))

    def send(requests: DataFrame) -> DataFrame:
        return requests.join(bodies, "request_url", "left").select(
            *REQUEST_SCHEMA.fieldNames(), F.coalesce("answer.fetched_at", F.current_timestamp().cast("timestamp_ntz")).alias("fetched_at"),
            F.coalesce("answer.http_status", F.lit(404)).alias("http_status"), "answer.body",
        )

    return send


def fetch_missing(documents: DataFrame, base_url: str, send: Send, seasons: DataFrame | None = None) -> DataFrame:
    """Fetch what `fetch_plan` lists, and what the fetched documents then ask for; returns the new document rows.

    A request is sent in one pass of a run only; if it fails, the next run lists it
    again. Each pass is stored with a reliable checkpoint before the next is planned,
    so recomputing a step never fetches a document twice.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    columns = ["doc_id", *DOCUMENT_SCHEMA.fieldNames()]
    documents = documents.select(*columns)
    fetched = documents.limit(0)
    while True:
        plan = join_null_safe(fetch_plan(documents.union(fetched), seasons), fetched.select(*REQUEST).distinct(), REQUEST, "left_anti")
        season, round_ = [request_url(base_url, "series", "season", "endpoint", r, "page_offset") for r in (None, "round")]
        plan = plan.withColumn("request_url", F.when(F.col("round").isNull(), season).otherwise(round_))
        new = with_doc_id(send(plan.select(*REQUEST_SCHEMA.fieldNames()))).checkpoint()
        if new.isEmpty():
            return fetched
        fetched = fetched.union(new)


def service_address(documents: DataFrame) -> str | None:
    """The service's address, as the stored requests have it."""
    address = F.expr("substring_index(request_url, concat('/', series, '/', season, '/'), 1)")
    return documents.agg(F.max(address)).first()[0]


def store_documents(documents: DataFrame, path: str) -> DataFrame:
    """Append fetched documents to the document table at `path` and read it back.

    The table is partitioned by (series, season); appending keeps every
    earlier attempt, as the document table records each fetch.
    """
    documents.hint("rebalance", "series", "season").write.mode("append").partitionBy("series", "season").parquet(path)
    return documents.sparkSession.read.schema(documents.schema).option("basePath", path).parquet(path)


# Task functions and transports defined here travel to executors by value, so
# a fetch runs even where the package is not on the executors' Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
