"""Exact deduplication by recipes of content-defined chunks.

A text is cut where a hash of its last bytes has a fixed pattern, so equal texts
are cut alike. Each chunk gets an identifier from its bytes, and a text's recipe
is its ordered list of identifiers. Every distinct chunk travels once, to prove
that no identifier stands for two contents; after that, only recipes are grouped
and joined, however long the texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import split_by_members, stored
from pitwall.llm.textbytes import byte_window_hashes, text_slices

WINDOW = 32
#: About one place in 4,096 ends a chunk.
CUT_BITS = 12
SHORTEST, LONGEST = 1 << 10, 1 << 15
ID_BYTES = 16


def _cuts(places: list[int], start: int, end: int) -> list[int]:
    """Chunk ends of the bytes from start to end, given the places that the hash picks."""
    out = []
    for place in [*places, end]:
        while place - start > LONGEST:
            start += LONGEST
            out.append(start)
        if place - start >= SHORTEST or place == end > start:
            out.append(place)
            start = place
    return out


def text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The chunks of each text, in order; none for a null or empty text."""
    for first, end, data, offsets in text_slices(texts):
        picked = np.flatnonzero(byte_window_hashes(data, WINDOW) >> np.uint64(64 - CUT_BITS) == 0) + WINDOW
        raw = data.tobytes()
        for row in range(end - first):
            a, b = int(offsets[row]), int(offsets[row + 1])
            lo, hi = np.searchsorted(picked, [a + WINDOW, b])
            ends = _cuts(picked[lo:hi].tolist(), a, b)
            yield [raw[s:e] for s, e in zip([a, *ends], ends)]


def _recipes(id_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            recipe, digest = [], []
            for chunks in text_chunks(batch.column("text")):
                recipe.append(b"".join(hashlib.blake2b(c, digest_size=id_bytes).digest() for c in chunks))
                whole = hashlib.sha256()
                for c in chunks:
                    whole.update(c)
                digest.append(whole.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digest, pa.string()), pa.array(recipe, pa.binary())],
                names=["doc_id", "text_sha256", "recipe"],
            )

    return run


def _contents(id_bytes: int):
    """Each distinct chunk of a slice of texts with its identifier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for at in range(0, len(texts), 1000):
                found = list({c for chunks in text_chunks(texts.slice(at, 1000)) for c in chunks})
                ids = [hashlib.blake2b(c, digest_size=id_bytes).digest() for c in found]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(found, pa.binary())], names=["id", "chunk"])

    return run


def _has_clash(texts: DataFrame, id_bytes: int) -> bool:
    """Whether two different chunks share an identifier."""
    distinct = texts.mapInArrow(_contents(id_bytes), "id binary, chunk binary").distinct()
    return bool(distinct.groupBy("id").count().where("count > 1").limit(1).count())


def exact_copies(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for each row of `docs` (doc_id, text).

    Texts are equal when all their bytes are; a null text is an empty one. Of equal
    texts the row with the largest doc_id is kept. Rows that repeat that doc_id are
    all marked kept; a row without doc_id is kept only if no equal text has one.
    Should an identifier ever stand for two chunks, all are made anew at twice the
    length. Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    while _has_clash(docs.select("text"), id_bytes):
        id_bytes *= 2
    recipes = stored(docs.mapInArrow(_recipes(id_bytes), "doc_id long, text_sha256 string, recipe binary"), "recipes")
    groups = stored(
        recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "recipe-groups"
    )
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose text no row of larger doc_id repeats.

    A row goes by its doc_id and text together, so other texts of the same doc_id,
    or without one, stay.
    """
    dropped = exact_copies(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped"), F.col("text_sha256").alias("_digest")).distinct()
    dropped = stored(dropped, "exact-copies")
    # Only texts that may have to go are hashed and moved.
    suspects, others = split_by_members(docs, dropped.select(F.col("_dropped").alias("doc_id")), "doc_id")
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    same = F.col("doc_id").eqNullSafe(F.col("_dropped")) & (digest == F.col("_digest"))
    return suspects.join(dropped, same, "left_anti").union(others)
