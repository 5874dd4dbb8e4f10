"""Distinct words of a slice of texts, and the hashed byte n-grams inside them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.textbytes import IS_SPACE, LOWER, mix, row_bounds, span_hashes, spans, text_slices

BLANK = np.uint8(32)


class Words(NamedTuple):
    """Words of some rows: `grams` are buckets, `of` the distinct word of each gram, `which` the distinct
    word at each place, and `bounds` the first place of each row and the end."""

    grams: np.ndarray
    of: np.ndarray
    distinct: int
    which: np.ndarray
    bounds: np.ndarray


def _grams(low: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: range, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each span, a blank before and after it included."""
    length = ends - starts + 1
    to = np.cumsum(length)
    place = np.repeat(starts - (to - length), length) + np.arange(to[-1] if len(to) else 0)
    text = np.concatenate([[BLANK], low[np.minimum(place, len(low) - 1)]])
    text[to] = BLANK
    blank = text == BLANK
    word = np.cumsum(blank) - 1
    code = text.astype(np.uint64)
    inner = np.ones(len(text), dtype=bool)
    grams, of = [], []
    for size in range(2, sizes.stop):
        code = code[:-1] * np.uint64(257) + text[size - 1 :]
        if size > 2:
            inner = inner[: len(code)] & ~blank[size - 2 : size - 2 + len(code)]
        else:
            inner = inner[: len(code)]
        if size in sizes:
            ok = np.flatnonzero(inner)
            grams.append((mix(code[ok] + np.uint64(size)) % np.uint64(buckets)).astype(np.int32))
            of.append(word[ok].astype(np.int32))
    return np.concatenate(grams), np.concatenate(of)


def text_words(texts: pa.Array, sizes: range, buckets: int, limit: int = 1 << 20) -> Iterator[Words]:
    """The words of consecutive rows, a slice of about `limit` bytes at a time."""
    for _, _, data, offsets in text_slices(texts, limit):
        low = LOWER[data]
        starts, ends = spans(~IS_SPACE[data], offsets)
        _, first, which = np.unique(span_hashes(low, starts, ends), return_index=True, return_inverse=True)
        grams, of = _grams(low, starts[first], ends[first], sizes, buckets)
        yield Words(grams, of, len(first), which, row_bounds(starts, offsets))


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(rows: DataFrame, label: str, per_label: int, seed: int = 5) -> DataFrame:
    """About `per_label` rows of `rows` (doc_id, label) for each label, or all if there are fewer.

    A row is taken if a hash of its doc_id is below its label's share.
    """
    share = rows.groupBy(F.col(label).alias("_label")).agg((F.lit(per_label * 1e6) / F.count(F.lit(1))).alias("_share"))
    rows = rows.join(F.broadcast(share), F.col(label) == F.col("_label"))  # one row per label
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < F.col("_share")).drop("_label", "_share")


def fit_on_sample(sample: DataFrame, train: Callable[[pa.Table], tuple]) -> tuple | None:
    """What `train` makes of all rows of a bounded sample, in one task; nothing for an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            model = pickle.dumps(tuple(train(pa.Table.from_batches(batches).combine_chunks())))
            yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], names=["model"])

    found = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0][0]) if found else None
