"""The continuous flatteners against the batch flatteners."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from pitwall.operators.flatten import flatten_race_results
from pitwall.plans.streaming import STREAM_FLATTEN_PITSTOPS_SQL, live_race_report_job, stream_flatten_pitstops_job, stream_flatten_results_job
from pitwall.sources.landed import read_landed
from pitwall.streaming.results_stream import FEED_SCHEMA, RESULTS, batch_writer, read_stream_landed, start_stream
from tests.compare import assert_same_rows
from tests.test_landing import BODY, document

COLS = ["series", "season", "round", "driverId", "position", "points", "status", "raceResultId"]


def _split_feed(root: str, parts: int, write: range | None = None) -> tuple[str, object]:
    """Split the document table into `parts` files, newest fetches first.

    Writes the parts in `write` (all by default) and returns the folder and a
    function that writes any other part later.
    """
    out = tempfile.mkdtemp(prefix="pitwall-feed-")
    con = duckdb.connect()
    src = os.path.join(root, "feed_document.parquet")
    con.execute(f"CREATE TABLE d AS SELECT *, ntile({parts}) OVER (ORDER BY fetched_at DESC, doc_id) AS part_ "
                f"FROM read_parquet('{src}')")

    def write_part(i: int) -> None:
        con.execute(f"COPY (SELECT * EXCLUDE (part_) FROM d WHERE part_ = {i}) TO '{out}/part-{i:03d}.parquet' "
                    "(FORMAT parquet)")

    for i in write or range(1, parts + 1):
        write_part(i)
    return out, write_part


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_stream_in_batches_with_restart_equals_batch_ingest(spark, mid_root):
    src, _ = _split_feed(mid_root, 6)
    base = tempfile.mkdtemp(prefix="pitwall-stream-")
    landed, ckpt = f"{base}/landed", f"{base}/checkpoint"
    first = start_stream(spark, src, landed, ckpt, max_files_per_trigger=1)
    first.awaitTermination()
    again = start_stream(spark, src, landed, ckpt, max_files_per_trigger=1)
    again.awaitTermination()
    got = _rows(read_stream_landed(spark, landed))
    want = _rows(flatten_race_results(read_landed(spark, mid_root, "feed_document")))
    assert got == want
    assert len(got) > 0


def test_stream_stop_midway_and_resume(spark, mid_root):
    src, write_part = _split_feed(mid_root, 4, range(1, 4))
    base = tempfile.mkdtemp(prefix="pitwall-stream-")
    landed, ckpt = f"{base}/landed", f"{base}/checkpoint"
    q1 = start_stream(spark, src, landed, ckpt, file_glob="part-*.parquet", max_files_per_trigger=1)
    q1.awaitTermination()
    write_part(4)
    q2 = start_stream(spark, src, landed, ckpt, file_glob="part-*.parquet", max_files_per_trigger=1)
    q2.awaitTermination()
    got = _rows(read_stream_landed(spark, landed))
    want = _rows(flatten_race_results(read_landed(spark, mid_root, "feed_document")))
    assert got == want


def test_stream_on_odd_rows_equals_batch_ingest(spark):
    from tests.conftest import data_root

    root = os.path.join(data_root(), "odd")
    src, _ = _split_feed(root, 3)
    base = tempfile.mkdtemp(prefix="pitwall-stream-")
    q = start_stream(spark, src, f"{base}/landed", f"{base}/checkpoint", max_files_per_trigger=1)
    q.awaitTermination()
    got = _rows(read_stream_landed(spark, f"{base}/landed"))
    want = _rows(flatten_race_results(read_landed(spark, root, "feed_document")))
    assert got == want


# A made-up answer for a round that was not raced.
NO_RACE = '{"MRData": {"RaceTable": {"Races": []}}}'


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_a_newest_fetch_without_entries_empties_its_round(spark, order):
    """In either order of arrival, and after a batch is replayed; the other round stays."""
    other = (9, "s", 2024, 2, *document(1, BODY)[4:])
    batches = [[document(1, BODY), other], [document(2, NO_RACE)]]
    landed = tempfile.mkdtemp(prefix="pitwall-stream-")
    for epoch, i in [*enumerate(order), (1, order[1])]:
        batch_writer(landed, RESULTS)(spark.createDataFrame(batches[i], FEED_SCHEMA), epoch)
    got = read_stream_landed(spark, landed).select("round", "driverId", "raceResultId").collect()
    assert [tuple(r) for r in got] == [(2, "d1", 1)]


def test_streamed_stops_match_check_sql(spark, mid_root):
    assert assert_same_rows(stream_flatten_pitstops_job(spark, mid_root), STREAM_FLATTEN_PITSTOPS_SQL, mid_root) > 0


@pytest.mark.parametrize("job", [stream_flatten_results_job, stream_flatten_pitstops_job, live_race_report_job])
def test_documents_stored_as_a_folder_of_files_are_streamed(spark, small_root, job):
    root = tempfile.mkdtemp(prefix="pitwall-feed-")
    read_landed(spark, small_root, "feed_document").repartition(3).write.parquet(f"{root}/feed_document.parquet")
    got, want = [sorted(map(str, job(spark, r).collect())) for r in (root, small_root)]
    assert got == want and got
