"""Exact and near-duplicate operators against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from pitwall.llm import shingle_join, vector_graph
from pitwall.llm.chunk_recipes import exact_copies, text_chunks, without_exact_copies
from pitwall.llm.components import connected_components
from pitwall.llm.shingle_join import keep_one_of_each, similar_documents
from pitwall.llm.vector_graph import near_vectors

SCHEMA = "doc_id long, text string, n long, size string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    quote = words(rng, 60)
    out = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "One  TWO"), (6, "one two three four five"), (7, "x" * 200_000), (7, "x" * 200_000)]
    for _ in range(12):
        base = words(rng, rng.choice([20, 150, 700]))
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, len(copy) // 25)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            out.append((len(out) + 10, " ".join(copy + (quote if rng.random() < 0.5 else []))))
    many = words(rng, 120)
    for i in range(40):
        out.append((500 + i, " ".join(many[: 118] + [f"end{i}", "x"])))
    return [(i, t, 3, "clash") for i, t in out]


def brute_components(links: list[tuple[int, int]], ids: set[int]) -> dict[int, int]:
    to = {i: i for i in ids}

    def root(i):
        while to[i] != i:
            i = to[i]
        return i

    for a, b in links:
        x, y = root(a), root(b)
        to[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}


def shingles(text: str | None) -> set:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_similar_documents_match_all_pairs(spark, rows):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    sets = {i: shingles(t) for i, t, *_ in rows}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]
    ]
    groups = brute_components(links, set(sets))
    assert got == {i: (len(sets[i]), groups[i]) for i in sets}
    large = similar_documents(spark.createDataFrame(rows, SCHEMA), largest_tile=3).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in large} == got
    kept = keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "n", "size"]
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if groups[i] == i}


def test_blocks_of_unlike_sizes_meet_at_a_low_threshold(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 60)
    text = [f"word{i}" for i in range(100)]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text[:70]))], "doc_id long, text string")
    assert {r.component_id for r in similar_documents(docs, 60).collect()} == {1}
    assert {r.component_id for r in similar_documents(docs, 80).collect()} == {1, 2}


def test_exact_copies_match_grouping(spark, rows):
    rows = [*rows, *[(900 + i, rows[20][1], 0, "") for i in range(5)]]
    got = exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    text = {i: t or "" for i, t, *_ in rows}
    for r in got:
        same = [i for i, t, *_ in rows if (t or "") == text[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(text[r.doc_id].encode()).hexdigest()
    left = without_exact_copies(spark.createDataFrame(rows, SCHEMA)).dropDuplicates(["doc_id"])
    assert left.count() == len(set(text.values()))


def test_only_the_copy_of_a_reused_or_missing_id_goes(spark):
    rows = [(None, "copied"), (None, "only here"), (None, None), (9, "copied"), (5, "copied é"), (5, "also only here"), (7, "copied é")]
    left = without_exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, left)) == sorted(map(str, spark.createDataFrame([r for i, r in enumerate(rows) if i not in (0, 4)], "doc_id long, text string").collect()))


def test_clashing_identifiers_are_made_anew(spark, rows):
    short = exact_copies(spark.createDataFrame(rows, SCHEMA), id_bytes=1).select("doc_id", "keep_id").distinct().collect()
    long = exact_copies(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "keep_id").distinct().collect()
    assert sorted(short) == sorted(long)


def test_chunks_join_to_the_text_and_survive_an_edit():
    import pyarrow as pa

    rng = random.Random(1)
    text = " ".join(words(rng, 30_000))
    whole, edited, none = text_chunks(pa.array([text, "new " + text, None]))
    assert b"".join(whole).decode() == text and none == []
    assert len(set(whole) & set(edited)) > 0.8 * len(whole)


def test_empty_tables(spark):
    docs, vectors = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert similar_documents(docs).count() == exact_copies(docs).count() == near_vectors(vectors).count() == 0


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 260)]}


@pytest.mark.parametrize("recall", [vector_graph.RECALL, 2.0], ids=["graph", "graph that misses its recall"])
def test_near_vectors_match_all_pairs(spark, monkeypatch, recall):
    monkeypatch.setattr(vector_graph, "RECALL", recall)
    rng = np.random.default_rng(2)
    rows = [(1, None, 1), (2, [], 1), (3, [0.0] * 8, 1), (4, [1.0] * 8, None), (5, [float("nan")] + [1.0] * 7, 1), (6, [None] + [1.0] * 7, 1)]
    for _ in range(30):
        centre = rng.normal(size=8)
        for _ in range(rng.integers(1, 9)):
            rows.append((len(rows) + 10, [float(v) for v in centre + rng.normal(size=8) * 0.06], int(rng.integers(0, 2))))
    rows += [(500 + i, rows[10][1], rows[10][2]) for i in range(20)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    usable = {i: (np.float32(v).astype(float), lab) for i, v, lab in rows[6:]}
    links = [
        (a, b) for a, (x, la) in usable.items() for b, (y, lb) in usable.items()
        if a < b and la == lb and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98
    ]
    groups = brute_components(links, {i for i, *_ in rows})
    assert {i: r.component_id for i, r in got.items()} == groups
    for i, r in got.items():
        assert r.n_links == sum(i in pair for pair in links) and r.kept == (groups[i] == i)


@pytest.mark.parametrize("nodes_of_a_centre", [1500, 60])
def test_large_groups_of_vectors_are_compared_in_blocks(spark, monkeypatch, nodes_of_a_centre):
    monkeypatch.setattr(vector_graph, "SHARD", nodes_of_a_centre)
    tasks = []
    monkeypatch.setattr(vector_graph, "_in_blocks", lambda *a, run=vector_graph._in_blocks: tasks.append(a) or run(*a))
    rng = np.random.default_rng(5)
    hot, cold = rng.normal(size=8), rng.normal(size=(60, 8))
    x = np.concatenate([hot + rng.normal(size=(150, 8)) * 0.12, cold, cold[:20] * 1.5, cold[:5]]).astype(np.float32)
    labels = [1] * 210 + [1] * 20 + [1] * 5
    rows = [(i, [float(c) for c in v], lab) for i, (v, lab) in enumerate(zip(x, labels))] + [(1000 + i, [1.0, float(i)], 2) for i in range(9)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), largest=50, block=20).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    np.fill_diagonal(linked, False)
    groups = brute_components([(int(a), int(b)) for a, b in np.argwhere(linked)], set(range(len(x))))
    assert len(tasks) == 1 and len(got) == len(rows)
    assert [got[i].n_links for i in range(len(x))] == linked.sum(axis=1).tolist()
    assert {i: got[i].component_id for i in groups} == groups


def test_reused_ids_lose_no_other_text(spark):
    rng = random.Random(9)
    text, other = (" ".join(words(rng, 80)) for _ in range(2))
    rows = [(1, text), (2, text + " end"), (2, other), (None, text), (None, None), (3, "")]
    got = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, text), (2, other), (None, None), (3, "")]))
