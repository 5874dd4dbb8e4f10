"""Near-duplicate vectors by search in a pruned neighbour graph.

1. Equal vectors of a label become one node that knows its copies.
2. Nodes are dealt to the two nearest of their label's cluster centres, so shards
   overlap. In each shard every node is tied to near and to random members, and
   robust pruning keeps ties that lead in different directions.
3. The adjacency lists of all shards are united. Each shard is searched for its own
   nodes, with the neighbours that other shards added: a greedy walk from the
   shard's medoid, then an expansion through everything within range.
4. A shard too large for one task is cut into blocks. All pairs of blocks are
   compared, each in a task of its own, and a node's links are summed over them.
5. Every link is verified with the cosine in double precision, and the links found
   for a sample are audited against a scan of all vectors. If too many are missing,
   the graph is built again with more ties; if that doesn't help, labels are compared
   whole, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.storage import stored

THRESHOLD = 0.98
#: Nodes of a label for each cluster centre.
SHARD = 1500
#: Nodes of a shard that one task searches. A label with a larger shard is compared in blocks of about BLOCK nodes.
LARGEST = 8 * SHARD
BLOCK = 1 << 12
#: Vectors that centres are fitted on, over all labels.
FITTED = 20_000
TIES = 24
BEAM = 12
#: How far below the threshold the expansion still passes through a node.
SLACK = 0.04
AUDITED = 1000
RECALL = 0.95
SPREAD = 1.2


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _nodes(vectors: DataFrame) -> DataFrame:
    """One row per distinct usable vector of a label: its least vec_id, and how many rows have it."""
    usable = F.expr(
        "label is not null and embedding is not null and size(embedding) > 0 and vec_id is not null "
        "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    )
    return vectors.where(usable).groupBy(F.col("label").cast("string").alias("label"), "embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")
    )


def _centres(nodes: DataFrame) -> dict[str, np.ndarray]:
    """Cluster centres of each label with more than one shard's nodes, fitted on a bounded sample."""
    counts = {r.label: r["count"] for r in nodes.groupBy("label").count().where(F.col("count") > SHARD).collect()}
    if not counts:
        return {}
    share = FITTED / sum(counts.values())
    sample = nodes.where(F.col("label").isin(list(counts)) & (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)))
    sample = sample.select("label", "embedding").limit(2 * FITTED).toPandas()
    centres = {}
    for (label, width), rows in sample.groupby(["label", sample.embedding.map(len)]):
        x = _units(rows.embedding)
        picked = [0]
        for i in range(1, len(x)):
            if len(picked) >= -(-counts[label] // SHARD):
                break
            if (x[picked] @ x[i]).max() < 0.9:
                picked.append(i)
        c = x[picked]
        for _ in range(5):
            near = (x @ c.T).argmax(axis=1)
            c = np.stack([x[near == k].sum(axis=0) if (near == k).any() else c[k] for k in range(len(c))])
            c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12)
        centres[f"{label}/{width}"] = c
    return centres


def _deal(centres: dict[str, np.ndarray]):
    """Each node with its nearest shard, and again with its second nearest; `other` is the one that a row is not in."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            for key, part in rows.groupby(rows.label + "/" + rows.embedding.map(len).astype(str)):
                if key not in centres or len(centres[key]) < 2:
                    yield part.assign(shard=key, home=True, other=None)
                    continue
                order = np.argsort(-(_units(part.embedding) @ centres[key].T), axis=1)
                names = [[f"{key}/{c}" for c in order[:, rank]] for rank in (0, 1)]
                for rank in (0, 1):
                    yield part.assign(shard=names[rank], home=rank == 0, other=names[1 - rank])

    return run


def _prune(point: int, near: np.ndarray, x: np.ndarray, ties: int) -> np.ndarray:
    """Neighbours in order of distance, without those that lie nearer to one already kept."""
    near = near[near != point]
    far = 1 - x[near] @ x[point]
    order = np.argsort(far, kind="stable")
    near, far = near[order], far[order]
    between = 1 - x[near] @ x[near].T
    kept, alive = [], np.ones(len(near), bool)
    for i in range(len(near)):
        if alive[i]:
            kept.append(i)
            if len(kept) == ties:
                break
            alive &= SPREAD * between[i] > far
    return near[kept]


def _build(ties: int):
    """Adjacency lists of one shard."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        x, ids = _units(rows.embedding), rows.id.to_numpy()
        rng = np.random.default_rng(len(ids))
        lists: list[np.ndarray] = []
        most = min(len(ids) - 1, 2 * ties)
        for at in range(0, len(ids), 256):
            same = x[at : at + 256] @ x.T
            best = np.argpartition(-same, most, axis=1)[:, : most + 1]
            for i, near in enumerate(best, at):
                lists.append(_prune(i, np.union1d(near, rng.integers(0, len(ids), 2 * ties)), x, ties))
        a = np.repeat(np.arange(len(ids)), [len(n) for n in lists])
        b = np.concatenate(lists) if lists else a
        return pd.DataFrame({"id": ids[np.concatenate([a, b])], "next": ids[np.concatenate([b, a])]})

    return run


def _search(threshold: float):
    """Links of a shard's own nodes: their number, and edges that join what they link."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        x, ids, copies = _units(rows.embedding), rows.id.to_numpy(), rows.copies.to_numpy()
        lists = []
        for near in rows.neighbours:
            place = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
            lists.append(place[ids[place] == near])
        own = np.flatnonzero(rows.home)
        medoid = int(own[np.argmax(x[own] @ x[own].mean(axis=0))]) if len(own) else 0
        root = np.arange(len(ids))
        out = []
        for q in own:
            same = np.full(len(ids), np.nan)
            beam = np.array([medoid, q])
            same[beam] = x[beam] @ x[q]
            opened: set[int] = set()
            while len(todo := [b for b in beam.tolist() if b not in opened]):
                opened.update(todo)
                new = np.unique(np.concatenate([lists[b] for b in todo]))
                new = new[np.isnan(same[new])]
                same[new] = x[new] @ x[q]
                beam = np.concatenate([beam, new])
                beam = beam[np.argsort(-same[beam], kind="stable")][:BEAM]
            front = np.flatnonzero(same >= threshold - SLACK)
            while len(front):
                new = np.unique(np.concatenate([lists[f] for f in front]))
                new = new[np.isnan(same[new])]
                same[new] = x[new] @ x[q]
                front = new[same[new] >= threshold - SLACK]
            linked = np.flatnonzero(same >= threshold)
            linked = linked[linked != q]
            # A forest over what is linked says as much about groups as all pairs do.
            apart = linked[root[linked] != root[q]]
            first = apart[np.unique(root[apart], return_index=True)[1]]
            for v in first:
                root[root == root[v]] = root[q]
            out.append((ids[q], int(copies[linked].sum() + copies[q] - 1), ids[first]))
        return pd.DataFrame(out, columns=["id", "n_links", "joined"])

    return run


def _compare(threshold: float):
    """Links between two blocks of a shard, or within one: each node's number, and edges that join what they link.

    Two nodes may meet in both of their shards. A link counts for a node where the
    node is at home, and elsewhere only if the other node is not in that home.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        x, ids, copies, home = _units(rows.embedding), rows.id.to_numpy(), rows.copies.to_numpy(), rows.home.to_numpy(dtype=bool)
        other = pd.factorize(rows.other)[0]
        a, b = np.flatnonzero(rows.block == rows.low), np.flatnonzero(rows.block == rows.high)
        within = rows.low[0] == rows.high[0]
        n_links = np.where(home & within, copies - 1, 0)
        root, joined = np.arange(len(ids)), [ids[:0]] * len(ids)
        for at in range(0, len(a), 256):
            some = a[at : at + 256]
            linked = (x[some] @ x[b].T >= threshold) & (some[:, None] != b)
            apart = other[some][:, None] != other[b]
            n_links[some] += (linked & (home[some][:, None] | apart)) @ copies[b]
            if not within:
                n_links[b] += copies[some] @ (linked & (home[b] | apart))
            for q, hits in zip(some, linked):
                near = b[hits]
                near = near[root[near] != root[q]]
                if len(near):
                    near = near[np.unique(root[near], return_index=True)[1]]
                    root[np.isin(root, root[near])] = root[q]
                    joined[q] = ids[near]
        return pd.DataFrame({"id": ids, "n_links": n_links, "joined": joined})

    return run


def _in_blocks(dealt: DataFrame, threshold: float, block: int) -> DataFrame:
    """Links of all nodes in `dealt`, in several rows for a node that met several blocks."""
    sizes = dealt.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    rows = dealt.join(sizes, "shard").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = rows.select(
        "shard", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"), "block", "id", "embedding", "copies", "home", "other"
    )
    return pairs.groupBy("shard", "low", "high").applyInPandas(_compare(threshold), "id long, n_links long, joined array<long>")


def _audit(nodes: DataFrame, found: DataFrame, threshold: float) -> float:
    """The share of a sample's links that were found, against a scan of all nodes."""
    sample = found.join(nodes, "id").orderBy(F.xxhash64("id")).limit(AUDITED).select("id", "label", "embedding", "copies", "n_links").toPandas()
    parts = {k: (g, _units(g.embedding)) for k, g in sample.groupby(sample.label + "/" + sample.embedding.map(len).astype(str))}

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            for key, part in rows.groupby(rows.label + "/" + rows.embedding.map(len).astype(str)):
                if key in parts:
                    group, x = parts[key]
                    hits = (x @ _units(part.embedding).T >= threshold) * part.copies.to_numpy()
                    hits[group.id.to_numpy()[:, None] == part.id.to_numpy()] = 0
                    yield pd.DataFrame({"id": group.id.to_numpy(), "n": hits.sum(axis=1)})

    true = nodes.mapInPandas(scan, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    both = sample.merge(true, on="id")
    wanted = both.n + both.copies - 1
    return float(np.minimum(both.n_links, wanted).sum() / wanted.sum()) if wanted.sum() else 1.0


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, largest: int = LARGEST, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept, recall) for each row of `vectors` (vec_id, embedding, label).

    Vectors of one label are linked if their cosine is at least `threshold`; n_links
    counts a row's direct links, component_id is the least vec_id reachable by
    links, and `kept` marks the row that has it. A null label, and a null, empty or
    zero vector or one with a null or non-finite component, is linked with nothing;
    so are vectors of different lengths. `recall` is the audited share of links
    found. Other columns are ignored; an empty table gives no rows.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    nodes = stored(_nodes(vectors), "vectors")
    dealt = stored(
        nodes.mapInPandas(_deal(_centres(nodes)), "label string, embedding array<double>, id long, copies long, shard string, home boolean, other string"),
        "vector-shards",
    )
    large = dealt.groupBy("label", "shard").count().where(F.col("count") > largest).select("label").distinct()
    large = stored(large, "large-labels")
    compared = None
    if large.limit(1).count():
        compared = stored(_in_blocks(dealt.join(large, "label", "left_semi"), threshold, block), "block-links")
        dealt = dealt.join(large, "label", "left_anti")
    ties = TIES
    while True:
        ends = dealt.groupBy("shard").applyInPandas(_build(ties), "id long, next long")
        graph = stored(ends.groupBy("id").agg(F.collect_set("next").alias("neighbours")), "vector-graph")
        own = dealt.select("shard", "id", "home").join(graph, "id")
        # Neighbours that lie in other shards join the search, but are not searched for.
        members = own.select("shard", "id", "home").union(
            own.select("shard", F.explode("neighbours").alias("id"), F.lit(False).alias("home"))
        ).groupBy("shard", "id").agg(F.max("home").alias("home"))
        regions = members.join(graph, "id").join(nodes.select("id", "embedding", "copies"), "id")
        links = stored(regions.groupBy("shard").applyInPandas(_search(threshold), "id long, n_links long, joined array<long>"), "vector-links")
        found = links.select("id", "n_links")
        if compared is not None:
            links = links.union(compared)
            found = found.union(compared.groupBy("id").agg(F.sum("n_links").alias("n_links")))
        recall = _audit(nodes, found, threshold)
        if recall >= RECALL or ties >= 8 * TIES:
            break
        ties *= 2
    if recall < RECALL:
        whole = nodes.select(F.concat_ws("/", "label", F.size("embedding")).alias("shard"), "id", "embedding", "copies", F.lit(True).alias("home"), F.lit(None).cast("string").alias("other"))
        links = stored(_in_blocks(whole, threshold, block), "all-links")
        found = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        recall = 1.0
    groups = connected_components(links.select(F.col("id").alias("a"), F.explode("joined").alias("b")))
    named = found.join(groups, "id", "left").join(nodes, "id").select(
        F.col("label").alias("node_label"), F.col("embedding").alias("node"), "n_links", F.coalesce("component", "id").alias("component_id")
    )
    named = stored(named, "vector-components")
    same = (vectors.label.cast("string") == named.node_label) & (vectors.embedding == named.node) & vectors.vec_id.isNotNull()
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(named, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"), F.lit(recall).alias("recall"),
    )
