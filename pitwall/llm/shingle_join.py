"""Similarity self-join of documents on word shingles, exact for any Jaccard threshold.

1. Each text becomes a sorted array of distinct hashed five-word shingles.
   Texts with equal arrays are one class from here on.
2. Two sets this similar must share one of their first shingles in any common
   order. The order puts shingles that are frequent in the corpus last, so a
   passage that many documents quote hardly ever brings them together.
3. Documents that share such a shingle form a tile, ordered by set size. Hashed
   bitmaps bound the overlap of two sets from above, and only size bands that
   can reach the threshold are compared. What passes groups documents into
   neighbourhoods. A tile too large for one task is a neighbourhood as it is.
4. A neighbourhood is cut into size-banded tiles of bounded volume, and pairs
   that pass the bitmaps are decided by intersecting the sorted arrays.

Tiles search breadth first: a document that is linked leaves the search, so a
tile returns at most one link per document, however many copies it holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.storage import likely_members, shuffle_partitions, split_by_members, stored
from pitwall.llm.textbytes import IS_SPACE, LOWER, mix, row_bounds, span_hashes, spans, text_slices

WORDS = 5
PERCENT = 80
#: Shingles in at least this many texts of one batch may be put last; at most COMMON of them.
FREQUENT = 12
COMMON = 1 << 16
#: Shingles in one block of a neighbourhood.
BLOCK = 1 << 20
SMALL_TILE = 8
#: Documents in a tile that one task compares. Larger tiles become one neighbourhood unseen.
LARGEST_TILE = 1 << 13


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingles of each text; shorter texts give their whole word sequence as one."""
    for first, end, data, offsets in text_slices(texts):
        low = LOWER[data]
        starts, ends = spans(~IS_SPACE[data], offsets)
        word = span_hashes(low, starts, ends)
        of = row_bounds(starts, offsets)
        joined = np.zeros(max(0, len(word) - words + 1), dtype=np.uint64)
        for k in range(words):
            joined = mix(joined + word[k : k + len(joined)] + np.uint64(k + 1))
        for row in range(end - first):
            a, b = of[row], of[row + 1]
            if b - a >= words:
                yield np.unique(joined[a : b - words + 1])
            elif b > a:
                short = np.full(1, b - a, dtype=np.uint64)
                for k in range(a, b):
                    short = mix(short + word[k : k + 1])
                yield short
            else:
                yield np.zeros(0, dtype=np.uint64)


def _enough(size_a, size_b, percent: int):
    """The least overlap that makes two sets of these sizes similar."""
    return -(-percent * (size_a + size_b) // (100 + percent))


def _bits(n: int) -> int:
    """Bitmap width for a set of n shingles: one to two bits for each, so that unlike sets differ in many bits."""
    return min(1 << 15, max(256, 1 << int(n).bit_length()))


def bitmap(shingles: np.ndarray, bits: int) -> np.ndarray:
    out = np.zeros(bits, dtype=bool)
    out[(shingles >> np.uint64(20)).astype(np.int64) & (bits - 1)] = True
    return np.packbits(out).view(np.uint64)


def _fold(one: np.ndarray, words: int) -> np.ndarray:
    """The bitmap the same set has at a smaller width (bits wrap around)."""
    return np.bitwise_or.reduce(one.reshape(-1, words), axis=0)


def _bound(size_a, bits_a: np.ndarray, size_b, bits_b: np.ndarray):
    """An upper bound of the overlap: each bit that only one set has is an element the other lacks."""
    only_a = np.bitwise_count(bits_a & ~bits_b).sum(axis=-1, dtype=np.int64)
    only_b = np.bitwise_count(bits_b & ~bits_a).sum(axis=-1, dtype=np.int64)
    return np.minimum(size_a - only_a, size_b - only_b)


def spanning_links(
    sizes: np.ndarray, marks: np.ndarray, percent: int,
    side: np.ndarray | None = None, verify: Callable[[int, np.ndarray], np.ndarray] | None = None,
) -> Iterator[tuple[int, int]]:
    """Links that join a tile's documents into the groups that its similar pairs form.

    `sizes` ascend. With `side`, only documents of different sides are compared.
    """
    left = np.arange(len(sizes))
    queue: list[int] = []
    while len(left):
        if queue:
            u = queue.pop()
        else:
            u, left = int(left[0]), left[1:]
        lo, hi = np.searchsorted(sizes[left], [-(-percent * sizes[u] // 100), 100 * sizes[u] // percent + 1])
        near = left[lo:hi]
        if side is not None:
            near = near[side[near] != side[u]]
        ok = _bound(sizes[u], marks[u], sizes[near], marks[near]) >= _enough(sizes[u], sizes[near], percent)
        near = near[ok]
        if verify is not None and len(near):
            near = near[verify(u, near)]
        if len(near):
            left = np.setdiff1d(left, near, assume_unique=True)
            queue.extend(near.tolist())
            for v in near:
                yield u, int(v)


def _edge_batch(a: Iterable[int], b: Iterable[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that many texts of a batch share, with their counts."""
    for batch in batches:
        found = [s for s in shingle_sets(batch.column("text")) if len(s)]
        if found:
            value, count = np.unique(np.concatenate(found), return_counts=True)
            often = count >= FREQUENT
            yield pa.RecordBatch.from_arrays(
                [pa.array(value[often].view(np.int64)), pa.array(count[often])], names=["shingle", "n"]
            )


def _describe(common: np.ndarray, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, key, marks, heads = [], [], [], []
            for s in shingle_sets(batch.column("text")):
                n = len(s)
                size.append(n)
                key.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                marks.append(bitmap(s, _bits(n)).tobytes())
                late = common[np.minimum(np.searchsorted(common, s), len(common) - 1)] == s if len(common) else None
                s = np.concatenate([s[~late], s[late]]) if late is not None and late.any() else s
                heads.append(s[: n - -(-percent * n // 100) + 1 if n else 0].view(np.int64))
            places = np.concatenate([[0], np.cumsum([len(h) for h in heads])]).astype(np.int32)
            flat = np.concatenate(heads) if heads else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(key, pa.binary()),
                 pa.array(marks, pa.binary()), pa.ListArray.from_arrays(pa.array(places), pa.array(flat))],
                names=["doc_id", "n_shingles", "set_key", "marks", "heads"],
            )

    return run


def _runs(keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal neighbours, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, int)


def _size_bands(sizes: np.ndarray, maps: list[np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bitmap width, the documents that have it or can match one that has, with bitmaps of that width."""
    words = np.array([len(m) for m in maps])
    for width in np.unique(words):
        near = np.flatnonzero((words == width) | ((words == 2 * width) & (percent * sizes <= 100 * 64 * width)))
        if len(near) > 1:
            yield near, np.stack([maps[i] if words[i] == width else _fold(maps[i], width) for i in near])


def _tile_candidates(percent: int):
    """From rows (shingle, id, size, marks, hub) of whole tiles to links that pass the bitmaps.

    Rows with a `hub` come from tiles that are too large, in any order, and are linked with it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = []
        for batch in batches:
            large = batch.column("hub").is_valid()
            yield _edge_batch(batch.column("id").filter(large), batch.column("hub").filter(large))
            whole.append(batch.filter(pc.invert(large)))
        table = pa.Table.from_batches(whole) if whole else None
        if table is None or not table.num_rows:
            return
        marks = table.column("marks").combine_chunks().dictionary_encode()
        ids, sizes, shingle = (table.column(c).to_numpy() for c in ("id", "n_shingles", "shingle"))
        kind, maps = marks.indices.to_numpy(), [np.frombuffer(m, np.uint64) for m in marks.dictionary.to_pylist()]
        order = np.lexsort((ids, sizes, shingle))
        ids, sizes, shingle, kind = ids[order], sizes[order], shingle[order], kind[order]
        edge = _runs(shingle)
        count = np.repeat(np.diff(edge), np.diff(edge))
        pairs = []
        for lag in range(1, SMALL_TILE):
            i = np.flatnonzero((shingle[lag:] == shingle[:-lag]) & (count[lag:] <= SMALL_TILE))
            i = i[100 * sizes[i] >= percent * sizes[i + lag]]
            pairs.append(np.stack([ids[i], ids[i + lag], kind[i], kind[i + lag], sizes[i], sizes[i + lag]], axis=1))
        a, b = [], []
        for x, y, kx, ky, nx, ny in np.unique(np.concatenate(pairs), axis=0).tolist():
            mx, my = maps[kx], maps[ky]
            if len(mx) != len(my):
                w = min(len(mx), len(my))
                mx, my = _fold(mx, w), _fold(my, w)
            if _bound(nx, mx, ny, my) >= _enough(nx, ny, percent):
                a.append(x)
                b.append(y)
        yield _edge_batch(a, b)
        seen = set()
        for s, e in zip(edge[:-1], edge[1:]):
            if e - s > SMALL_TILE and (who := ids[s:e].tobytes()) not in seen:
                seen.add(who)
                for near, marks in _size_bands(sizes[s:e], [maps[k] for k in kind[s:e]], percent):
                    own = ids[s:e][near]
                    found = list(spanning_links(sizes[s:e][near], marks, percent))
                    yield _edge_batch([int(own[u]) for u, _ in found], [int(own[v]) for _, v in found])

    return run


def _block_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted shingle array of each text, beside its id."""
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])


def _tile_links(percent: int):
    """From rows (tile, id, side, shingles), sorted by tile, to verified links."""

    def search(ids: list[int], side: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        order = sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i]))
        sets = [sets[i] for i in order]
        sizes = np.array([len(s) for s in sets])
        sides = np.array([side[i] for i in order])
        width = _bits(int(sizes[-1]))

        def verify(u: int, near: np.ndarray) -> np.ndarray:
            whole = np.concatenate([sets[v] for v in near])
            at = np.minimum(np.searchsorted(sets[u], whole), len(sets[u]) - 1)
            same = np.add.reduceat(sets[u][at] == whole, np.concatenate([[0], np.cumsum(sizes[near])[:-1]]), dtype=np.int64)
            return 100 * same >= percent * (sizes[u] + sizes[near] - same)

        marks = np.stack([bitmap(s, width) for s in sets])
        found = list(spanning_links(sizes, marks, percent, sides if sides.min() != sides.max() else None, verify))
        return _edge_batch([ids[order[u]] for u, _ in found], [ids[order[v]] for _, v in found])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, side, sets = None, [], [], []
        for batch in batches:
            for t, i, s, raw in zip(*(batch.column(c).to_pylist() for c in ("tile", "id", "side", "shingles"))):
                if t != tile and ids:
                    yield search(ids, side, sets)
                    ids, side, sets = [], [], []
                tile = t
                ids.append(i)
                side.append(s)
                sets.append(np.frombuffer(raw, np.uint64))
        if ids:
            yield search(ids, side, sets)

    return run


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """(id, tile, side): blocks of each neighbourhood by set size, and the pairs of blocks whose sizes can match."""
    w = W.partitionBy("component").orderBy("n_shingles", "id")
    rows = members.withColumn("block", F.floor((F.sum("n_shingles").over(w) - 1) / BLOCK))
    blocks = rows.groupBy("component", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    other = blocks.select("component", F.col("block").alias("next"), F.col("least").alias("next_least"))
    pairs = blocks.join(other, "component").where("next >= block").where(F.col("next_least") * percent <= F.col("most") * 100)
    pairs = pairs.select("component", "block", "next", F.concat_ws("-", "component", "block", "next").alias("tile"))
    ends = pairs.select("component", "tile", "block", F.lit(0).alias("side")).union(
        pairs.where("next > block").select("component", "tile", F.col("next").alias("block"), F.lit(1).alias("side"))
    )
    return rows.join(ends, ["component", "block"]).select("id", "tile", "side")


def similar_documents(docs: DataFrame, percent: int = PERCENT, largest_tile: int = LARGEST_TILE) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of `docs` (doc_id, text).

    Two documents are linked when they share at least `percent` percent of their
    joint five-word shingles; component_id is the least doc_id reachable by
    links. ASCII letters are compared in lower case. Null and blank texts have
    no shingles and stay alone, as do rows without doc_id. Rows that repeat a
    doc_id and text stand together. Other columns are ignored; an empty table
    gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    common = (
        docs.select("text").mapInArrow(_frequent, "shingle long, n long")
        .groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON).select("shingle")
    )
    common = np.sort(np.array([r[0] for r in common.collect()], dtype=np.int64).view(np.uint64))
    described = stored(
        docs.mapInArrow(
            _describe(common, percent),
            "doc_id long, n_shingles long, set_key binary, marks binary, heads array<long>",
        ), "shingles")
    classes = stored(
        described.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("id")),
        "shingle-classes",
    )
    # Each class is stood for by one document. Sizes and bitmaps are kept apart from the long lists of shingles.
    first = (described.doc_id == classes.id) & (described.set_key == classes.set_key)
    heads = described.join(classes, first, "left_semi").select(F.col("doc_id").alias("id"), F.explode("heads").alias("shingle"))
    sizes = described.select("doc_id", "set_key", "n_shingles", "marks").join(classes, first, "left_semi")
    sizes = stored(sizes.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "n_shingles", "marks"), "bitmaps")

    tile = W.partitionBy("shingle")
    shared = heads.select("*", F.count(F.lit(1)).over(tile).alias("n"), F.min("id").over(tile).alias("least")).where("n > 1")
    shared = shared.select("id", "shingle", F.when(F.col("n") > largest_tile, F.col("least")).alias("hub"))
    alone = F.col("hub").isNull()
    near = (
        shared.join(sizes, "id").withColumn("marks", F.when(alone, F.col("marks")))
        .repartition(shuffle_partitions(docs), F.when(alone, F.col("shingle")).otherwise(F.col("id")))
        .mapInArrow(_tile_candidates(percent), "a long, b long")
    )
    members = connected_components(near).join(sizes.select("id", "n_shingles"), "id")
    tiles = stored(_tiles(stored(members, "neighbourhoods"), percent), "tiles")

    texts = likely_members(docs.withColumnRenamed("doc_id", "id"), tiles)
    sets = texts.join(tiles.select("id").distinct(), "id").dropDuplicates(["id"])
    sets = stored(sets.mapInArrow(_block_sets, "id long, shingles binary"), "shingle-sets")
    links = (
        sets.join(tiles, "id").repartition(shuffle_partitions(docs), "tile").sortWithinPartitions("tile")
        .mapInArrow(_tile_links(percent), "a long, b long")
    )
    groups = connected_components(links)
    named = classes.join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    named = stored(named, "shingle-components")
    return described.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of `docs` (text, ...) without near-copies: each group keeps its first row.

    Rows are told apart by their place, so a doc_id that is null or stands on several
    texts does no harm. Null and blank texts stay. An empty table gives no rows.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"), percent)
    copies = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_row"))
    copies = stored(copies, "near-copies")
    suspects, others = split_by_members(rows, copies, "_row")
    return suspects.join(copies, "_row", "left_anti").select(*docs.columns).union(others.select(*docs.columns))
