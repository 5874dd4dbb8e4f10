"""The prefix trie of conversations, from longest common prefixes of the sorted conversations.

1. Each turn becomes a short record: a digest of role and text, and its number of
   words. A conversation is the string of its records, and equal ones are one class.
2. Classes are sorted over the whole cluster. Those that share a prefix then lie side
   by side, and the longest common prefixes of neighbours tell where each run ends.
3. In each block of the sorted classes, a sparse table answers the least common prefix
   of any range at once. Every prefix finds the left and right end of its members by
   binary search in it, on its own. All counts follow from running sums over these ranges.
4. Prefixes that reach over the edge of a block are summed over the blocks they touch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pitwall.llm.mixing import word_count
from pitwall.llm.storage import shuffle_partitions, stored

#: Bytes of a turn's record: an MD5 digest and the number of words.
DIGEST, RECORD = 16, 20
#: Turns in one block of sorted conversations.
BLOCK_TURNS = 1 << 19
#: Conversation ids that are joined at a time.
IDS = 4096
NONE = hashlib.sha256(b"").hexdigest()


def _record(role: Column, text: Column) -> Column:
    """Hexadecimal record of a turn; the role's length keeps role and text apart."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")), F.lpad(F.hex(word_count(text)), 8, "0"))


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, key, seq): a conversation's records in order, and a digest of them."""
    rows = turns.where("conv_id is not null").select("conv_id", F.struct(F.col("turn"), _record(F.col("role"), F.col("text")).alias("record")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["record"])
    keys = rows.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("key"))
    return keys.select(F.col("conv_id").cast("long").alias("conv_id"), "key", F.md5("key").alias("seq"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted (seq, conv_id) to rows of up to IDS comma-joined ids of one seq."""
    for batch in batches:
        seq, ids = batch.column("seq").to_pylist(), batch.column("conv_id").to_pylist()
        cuts = [i for i in range(len(seq)) if i == 0 or seq[i] != seq[i - 1]] + [len(seq)]
        cuts = [(i, min(i + IDS, end)) for start, end in zip(cuts, cuts[1:]) for i in range(start, end, IDS)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([seq[a] for a, _ in cuts], pa.string()), pa.array([ids[a] for a, _ in cuts], pa.int64()),
             pa.array([",".join(map(str, ids[a:b])) for a, b in cuts], pa.string()), pa.array([b - a for a, b in cuts], pa.int64())],
            names=["seq", "conv_id", "ids", "n"],
        )


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted (seq, conv_id, ids, n) to one row per seq: its least id, number of ids and the hash of all joined."""
    now, least, total, digest = None, None, 0, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"seq": now, "conv_id": least, "members": total, "ends_sha256": digest.hexdigest()}])

    for batch in batches:
        for seq, first, ids, n in zip(*(batch.column(c).to_pylist() for c in ("seq", "conv_id", "ids", "n"))):
            if seq != now:
                if now is not None:
                    yield row()
                now, least, total, digest = seq, first, 0, hashlib.sha256()
            digest.update(("," if total else "").encode() + ids.encode())
            total += n
    if now is not None:
        yield row()


def _ends(keys: DataFrame) -> DataFrame:
    """(seq, conv_id, members, ends_sha256) of each class; a class of any size passes as a stream of joined ids."""
    parts = shuffle_partitions(keys)
    ids = keys.select("seq", "conv_id").repartitionByRange(parts, "seq", "conv_id").sortWithinPartitions("seq", "conv_id")
    joined = ids.mapInArrow(_join_ids, "seq string, conv_id long, ids string, n long")
    return joined.repartition(parts, "seq").sortWithinPartitions("seq", "conv_id").mapInArrow(
        _hash_ids, "seq string, conv_id long, members long, ends_sha256 string"
    )


def _common(a: bytes, b: bytes) -> int:
    """Records that two keys begin with alike."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // RECORD
    return int(np.argmax(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))) // RECORD


class SparseTable:
    """The least value of any range of an array, by the least values of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels, step = [values], 1
        while 2 * step <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), dtype=self.levels[0].dtype)
        for k in np.unique(level):
            of = level == k
            out[of] = np.minimum(self.levels[k][first[of]], self.levels[k][last[of] - (1 << k) + 1])
        return out

    def extents(self, at: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row `at`, the first and last row that it reaches over neighbours whose common prefix is long enough.

        Value i lies between rows i - 1 and i.
        """
        first, last, n = at.copy(), at.copy(), len(self.levels[0])
        for k in reversed(range(len(self.levels))):
            level, step = self.levels[k], 1 << k
            start = last + 1
            last = np.where((last + step < n) & (level[np.minimum(start, len(level) - 1)] >= least), last + step, last)
            start = first - step + 1
            first = np.where((start > 0) & (level[np.maximum(start, 0)] >= least), first - step, first)
        return first, last


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


NODE = {
    "node": pa.string(), "parent": pa.string(), "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
}
NODE_SCHEMA = "node string, parent string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _block_nodes(block: pa.Table) -> pa.Table:
    """The nodes of one block of classes (key, conv_id, members, ends_sha256, edge).

    Rows with `edge` are the last class of the block before and the first of the next.
    A node that may go on beyond the block is named by `node`, and one whose parent may, by `parent`.
    """
    raw = block.column("key").to_pylist()
    order = sorted(range(len(raw)), key=raw.__getitem__)
    edge = block.column("edge").to_numpy(zero_copy_only=False)
    before = raw[order[0]] if edge[order[0]] else None
    after = raw[order[-1]] if edge[order[-1]] else None
    order = [i for i in order if not edge[i]]
    keys, n = [raw[i] for i in order], len(order)
    block = block.take(pa.array(order, pa.int64()))
    ids, members = (block.column(c).to_numpy() for c in ("conv_id", "members"))
    ends = block.column("ends_sha256").to_pylist()

    size = np.array([len(k) // RECORD for k in keys])
    lcp = np.array([-1 if before is None else _common(before, keys[0]), *map(_common, keys, keys[1:]), -1 if after is None else _common(keys[-1], after)])
    records = np.frombuffer(b"".join(keys), np.uint8).reshape(-1, RECORD)
    words = _sums(np.ascontiguousarray(records[:, DIGEST:]).view(">u4").ravel().astype(np.int64))
    start = _sums(size)[:-1]
    total = words[start + size] - words[start]

    # Of every class, the prefixes that no class before it in this block has.
    fresh = np.concatenate([[0], lcp[1:n] + 1])
    count = size - fresh + 1
    at = np.repeat(np.arange(n), count)
    depth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + fresh[at]

    shared, least = SparseTable(lcp[:n]), SparseTable(ids)
    first, last = shared.extents(at, depth)
    left, right = (first == 0) & (depth <= lcp[0]), (last == n - 1) & (depth <= lcp[n])
    above = np.maximum(depth - 1, 0)
    up_first, up_last = shared.extents(at, above)
    up_open = (depth > 0) & (((up_first == 0) & (above <= lcp[0])) | ((up_last == n - 1) & (above <= lcp[n])))

    # A class that begins in this node adds its own turns; the others add those beyond what they share with the class before.
    own = total - (words[start + np.maximum(lcp[:n], 0)] - words[start])
    in_prefix = words[start[at] + above] - words[start[at]]
    rest = np.where(left, first, first + 1)
    of_members, of_leaves, of_words, of_own = map(_sums, (members, lcp[1:] < size, members * total, own))
    n_convs = of_members[last + 1] - of_members[first]
    nodes_words = of_own[last + 1] - of_own[rest] + np.where(left, 0, total[first] - in_prefix)
    saved = of_words[last + 1] - of_words[first] - n_convs * in_prefix - nodes_words
    branches = np.sort((lcp[:n] + 1) * (n + 1) + np.arange(n))
    in_rows = [np.searchsorted(branches, (depth + 1) * (n + 1) + place) for place in (rest, last + 1)]
    children = in_rows[1] - in_rows[0] + (~left & (size[first] > depth))

    names: dict[tuple[int, int], str] = {}

    def name(row: int, length: int) -> str:
        if (row, length) not in names:
            names[row, length] = f"{length}-{hashlib.md5(keys[row][: length * RECORD]).hexdigest()}"
        return names[row, length]

    def named(which: np.ndarray, rows: np.ndarray, lengths: np.ndarray) -> pa.Array:
        out = np.full(len(at), None, dtype=object)
        out[which] = [name(*x) for x in zip(rows[which].tolist(), lengths[which].tolist())]
        return pa.array(out, pa.string())

    closed_above = (depth > 0) & ~up_open
    ending = np.full(len(at), NONE, dtype=object)
    whole = np.flatnonzero(size[first] == depth)
    ending[whole] = [ends[i] for i in first[whole].tolist()]
    return pa.table([
        named(left | right, first, depth), named(up_open, up_first, above), pa.array(least.least(first, last)), pa.array(depth),
        pa.array(least.least(up_first, up_last), mask=~closed_above), *map(pa.array, (n_convs, children, of_leaves[last + 1] - of_leaves[first], saved)),
        pa.array(ending, pa.string()),
    ], names=list(NODE)).cast(pa.schema(NODE))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per node of the trie of all conversations in `turns` (conv_id, turn, role, text).

    A node stands for the conversations that begin with the same `depth` turns; the
    root has depth 0. `conv_id` is the least of them and `parent_conv_id` its parent's;
    `n_convs` counts them, `n_children` the different next turns and `n_leaves` the
    ends below. `saved_tokens` are the words that sharing this node and those below it
    saves. `ends_sha256` is the hash of the ids, joined by commas in ascending order, of
    the conversations that end here.

    Turns go by their number, null first; turns of the same number go by a digest of
    role and text. A null role or text is an empty one, and repeated turns count. Rows
    without conv_id are left out. `conversations` (conv_id) may name some without turns.
    Other columns are ignored, and an empty table has no nodes. A conversation's records,
    20 bytes a turn, pass through one task.
    """
    keys = stored(conversation_keys(turns, conversations), "conversation-keys")
    classes = keys.join(_ends(keys), ["seq", "conv_id"]).select("key", "conv_id", "members", "ends_sha256")
    classes = stored(classes, "conversation-classes")
    volume = classes.agg(F.sum(F.length("key") / RECORD + 1)).first()[0] or 0
    blocks = max(int(volume // block_turns) + 1, min(shuffle_partitions(keys), int(volume // 1000) + 1))
    classes = stored(
        classes.repartitionByRange(blocks, "key").withColumn("block", F.spark_partition_id()).withColumn("edge", F.lit(False)), "sorted-conversations"
    )
    return _whole_nodes(classes.unionByName(_edges(classes)).groupBy("block").applyInArrow(_block_nodes, NODE_SCHEMA))


def _edges(classes: DataFrame) -> DataFrame:
    """The last class of each block as a row of the next one, and the first as a row of the one before."""
    ends = classes.groupBy("block").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    near = W.orderBy("block")  # one row per block
    ends = ends.select("block", F.lag("high").over(near).alias("before"), F.lead("low").over(near).alias("after"))
    return ends.select("block", F.explode(F.array("before", "after")).alias("key")).where("key is not null").select(
        "key", F.lit(None).cast("long").alias("conv_id"), F.lit(None).cast("long").alias("members"), F.lit(None).cast("string").alias("ends_sha256"),
        "block", F.lit(True).alias("edge"),
    )


def _whole_nodes(parts: DataFrame) -> DataFrame:
    """Nodes with the parts of those that lie in several blocks added up, and every parent's conv_id."""
    parts = stored(parts, "trie-parts")
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != NONE, F.col("ends_sha256"))), F.lit(NONE))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    across = stored(
        parts.where("node is not null").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, ends.alias("ends_sha256")),
        "trie-across",
    )
    nodes = parts.where("node is null").unionByName(across, allowMissingColumns=True).drop("node")
    above = across.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    inner = nodes.where("parent is null")
    outer = nodes.where("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return inner.select(columns).union(outer.select(columns))
