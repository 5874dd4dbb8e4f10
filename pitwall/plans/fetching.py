"""Jobs that plan and run the next fetch from the results service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.feed import VALID, _js, _latest, _unnest, read_feed
from pitwall.session import run_folder, warehouse_dir
from pitwall.sources.fetch import HttpTransport, Send, fetch, fetch_missing, fetch_plan, service_address, store_documents
from pitwall.sources.sinks import has_rows

#: Seconds between two calls of a task, and before the first retry.
INTERVAL = 1.0


def feed_fetch_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests that the next fetch must send: wanted documents without a valid fetch."""
    return fetch_plan(read_feed(spark, root))


def _positive(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') AND TRY_CAST({expr} AS INTEGER) > 0 THEN TRY_CAST({expr} AS INTEGER) END)"


FEED_FETCH_PLAN_SQL = f"""
WITH t AS (SELECT series, season, round, endpoint, page_offset, count(*) AS attempts, first(http_status ORDER BY fetched_at DESC, doc_id DESC) AS last_status,
             coalesce(bool_or({VALID}), false) AS stored
           FROM feed_document GROUP BY ALL),
races AS (SELECT series, season, {_unnest('body', '$.MRData.RaceTable.Races', 'race', 'pos')} FROM ({_latest('schedule', 'series, season')})),
sizes AS (SELECT series, season, round, endpoint, {_positive(_js('body', '$.MRData.limit'))} AS lim, {_positive(_js('body', '$.MRData.total'))} AS total
          FROM (SELECT *, row_number() OVER (PARTITION BY series, season, round, endpoint ORDER BY fetched_at DESC, doc_id DESC) AS rn
                FROM feed_document WHERE {VALID}) WHERE rn = 1),
w AS (
  SELECT series, season, NULL::INTEGER AS round, unnest(['schedule', 'circuits', 'drivers', 'constructors', 'driverStandings', 'constructorStandings']) AS endpoint,
    0 AS page_offset FROM (SELECT DISTINCT series, season FROM feed_document)
  UNION SELECT series, season, {_positive(_js('race', '$.round'))} AS round, unnest(['results', 'pitstops']), 0 FROM races
    WHERE {_positive(_js('race', '$.round'))} IS NOT NULL
  UNION SELECT series, season, round, endpoint, unnest(range(lim, total, lim)) FROM sizes WHERE total > lim
  UNION SELECT series, season, round, endpoint, page_offset FROM t
)
SELECT w.*, coalesce(attempts, 0) AS attempts, last_status
FROM w LEFT JOIN t ON w.series = t.series AND w.season = t.season AND w.round IS NOT DISTINCT FROM t.round AND w.endpoint = t.endpoint
  AND w.page_offset = t.page_offset
WHERE stored IS NOT TRUE
"""


def fetch_documents_job(spark: SparkSession, root: str, landed_path: str | None = None, send: Send | None = None) -> DataFrame:
    """Fetch the documents that the feed lacks and add them to the document table at `landed_path`.

    The table may hold documents of earlier runs, which aren't fetched again; without
    a path, a new one is made in the warehouse. `send` answers the requests, over
    HTTP unless told otherwise.
    """
    feed = read_feed(spark, root)
    known = feed
    if landed_path and has_rows(spark, landed_path):
        known = feed.unionByName(spark.read.schema(feed.schema).option("basePath", landed_path).parquet(landed_path))
    send = send or (lambda requests: fetch(requests, HttpTransport(), min_interval=INTERVAL, backoff=INTERVAL))
    new = fetch_missing(known, service_address(feed), send)
    return store_documents(new, landed_path or run_folder(f"{warehouse_dir(spark)}/documents", "feed_document"))
