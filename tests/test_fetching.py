"""Planning and running fetches: only missing documents are requested, in bounded tasks."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from pitwall.plans import fetching
from pitwall.sources.fetch import fetch, fetch_missing, fetch_partition, fetch_plan, replay, service_address
from pitwall.sources.landed import FEED_DOCUMENT, read_landed
from tests.compare import assert_same_rows

URL = "http://x"


def test_plan_matches_check_sql(spark, mid_root):
    root = tempfile.mkdtemp(prefix="pitwall-feed-")
    # Without a third of its documents, the feed lacks schedules, rounds and further pages.
    read_landed(spark, mid_root, FEED_DOCUMENT).where("xxhash64(doc_id) % 3 <> 0").coalesce(1).write.parquet(f"{root}/parts")
    os.symlink(next(e.path for e in os.scandir(f"{root}/parts") if e.name.endswith(".parquet")), f"{root}/feed_document.parquet")
    assert assert_same_rows(fetching.feed_fetch_plan_job(spark, root), fetching.FEED_FETCH_PLAN_SQL, root) > 0


def test_fetching_anew_finds_every_stored_document(spark, small_root):
    feed = read_landed(spark, small_root, FEED_DOCUMENT)
    docs = fetch_missing(feed.limit(0), service_address(feed), replay(feed), feed.select("series", "season"))
    ok = {r[0] for r in docs.where("http_status = 200").select("request_url").collect()}
    assert ok == {r[0] for r in feed.where("http_status = 200 and try_parse_json(body) is not null").select("request_url").collect()}
    assert docs.select("doc_id").distinct().count() == docs.count()


def made_up_service(down):
    """Answers like the service, with two rounds and two pages of stops; `down` lists paths that fail."""

    def body(url):
        rows = '"RaceTable":{"Races":[{"round":"1"},{"round":"2"},{"round":"x"}]}' if "schedule" in url else '"x":"1"'
        return '{"MRData":{"limit":"30","total":"%s",%s}}' % ("31" if "pitstops" in url else "3", rows)

    def send(requests):
        rows = [(*r, None, 503 if any(d in r.request_url for d in down) else 200, body(r.request_url)) for r in requests.collect()]
        schema = requests.schema.add("fetched_at", "timestamp_ntz").add("http_status", "integer").add("body", "string")
        sent.append([r[5].removeprefix(URL) for r in rows])
        return requests.sparkSession.createDataFrame(rows, schema).withColumn("fetched_at", F.current_timestamp().cast("timestamp_ntz"))

    sent = []
    return send, sent


def test_a_second_run_sends_only_what_failed(spark, small_root):
    root = tempfile.mkdtemp(prefix="pitwall-feed-")
    schedule = read_landed(spark, small_root, FEED_DOCUMENT).where("endpoint = 'circuits'").limit(1)
    schedule.withColumns({"series": F.lit("s"), "season": F.lit(2024), "request_url": F.lit(URL + "/s/2024/circuits.json?offset=0")}).write.parquet(f"{root}/feed_document.parquet")
    table = os.path.join(root, "fetched")
    send, sent = made_up_service(down=["/2/results"])
    fetching.fetch_documents_job(spark, root, table, send)
    assert [len(s) for s in sent] == [5, 4, 2, 0]
    assert sorted(sent[2]) == ["/s/2024/1/pitstops.json?offset=30", "/s/2024/2/pitstops.json?offset=30"]
    send, sent = made_up_service(down=[])
    stored = fetching.fetch_documents_job(spark, root, table, send)
    assert sent == [["/s/2024/2/results.json?offset=0"], []]
    assert stored.count() == 12 and fetch_plan(stored).where("endpoint <> 'circuits'").count() == 0


def test_retries_throttled_calls(spark):
    calls = {}

    class Flaky:
        """Answers 429 on the first call of each URL, then 200 (made up for the test)."""

        def __call__(self, url):
            n = calls.get(url, 0)
            calls[url] = n + 1
            return (429, None) if n == 0 else (200, '{"MRData": {}}')

    req = pd.DataFrame({"series": ["s"], "season": [2024], "round": [None], "endpoint": ["drivers"],
                        "page_offset": [0], "request_url": ["http://x/s/2024/drivers.json?offset=0"]})
    out = pd.concat(list(fetch_partition(Flaky(), attempts=3)(iter([req]))))
    assert list(out["http_status"]) == [429, 200]


def test_concurrency_bounds_fetch_tasks(spark):
    class Empty:
        """Answers 404 for every URL (made up for the test)."""

        def __call__(self, url):
            return 404, None

    wanted = spark.range(20).selectExpr("'s' series", "2024 season", "int(id) round", "'results' endpoint", "0 page_offset", "'http://x' request_url")
    docs = fetch(wanted, Empty(), concurrency=3)
    assert docs.rdd.getNumPartitions() == 3 and docs.count() == 20
