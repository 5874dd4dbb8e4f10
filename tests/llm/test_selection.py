"""Importance resampling, line cleaning and the prefix trie against plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from pitwall.llm.importance import importance_sample
from pitwall.llm.line_cleaning import broken_rule, clean_lines
from pitwall.llm.prefix_trie import prefix_trie

WORDS = "the cat sat on a mat and Été ÀB naïve x1 42 über".split()
DOCS = "doc_id long, text string, score string, rank string, kept string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(4)
    common = [sentence(rng, 9) for _ in range(5)]
    out = [(1, None), (2, ""), (3, " \n\t\v\n"), (4, "one-word"), (5, "word " * 30_000), (None, sentence(rng, 40)), (None, "again"), (6, "x" * 300_000)]
    out += [(i, "\n".join(rng.choice(common) if rng.random() < 0.5 else sentence(rng, rng.randint(1, 30)) for _ in range(rng.randint(1, 9)))) for i in range(10, 250)]
    out += [(i, common[0] * 3) for i in range(250, 300)] + [(299, common[0] * 3), (299, sentence(rng, 25))]
    return [(*r, "clash", "clash", "clash") for r in out]


def runs(text: str | None, longest: int) -> list[str]:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_follows_the_formula(spark, texts, longest):
    target, buckets = ["the cat sat", "über\nÜBER naïve", None, ""], 97
    got = importance_sample(
        spark.createDataFrame(texts, DOCS), spark.createDataFrame([(t,) for t in target], "text string"), longest, buckets, seed=7
    ).collect()

    def bucket(run: str) -> int:
        return zlib.crc32(run.encode()) % buckets

    corpus = Counter(bucket(r) for _, t, *_ in texts for r in runs(t, longest))
    wanted = Counter(bucket(r) for t in target for r in runs(t, longest))
    s, t = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in range(buckets)]
    rows = []
    for i, text, *_ in texts:
        found = runs(text, longest)
        weight = sum(gain[bucket(r)] for r in found)
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), len(runs(text, 1)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, rows))
    best = sorted((r for r in rows if r[2] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0]))
    drawn = sorted((r for r in got if r.rank), key=lambda r: r.rank)
    assert [r.rank for r in drawn] == list(range(1, len(best) // 10 + 1))
    assert [(r.doc_id, r.score) for r in drawn] == [(r[0], r[4]) for r in best[: len(drawn)]]


def test_importance_of_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert importance_sample(none, docs).count() == 0
    assert {(r.doc_id, r.n_features, r.rank) for r in importance_sample(docs, none).collect()} == {(1, 2, None), (2, 0, None)}


def test_line_counts_match_plain_counting(spark, texts):
    more = [(1000, "a\na\n\n\nA\na \n#|x\n*", "", "", ""), (1001, "a b c a b c a b c d", "", "", ""), (1002, "no break\x85here or here", "", "", "")]
    got = sorted(clean_lines(spark.createDataFrame(texts + more, DOCS)).collect(), key=str)
    wanted = []
    for i, text, *_ in texts + more:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = list(zip(words, words[1:], words[2:]))
        often = Counter(triples)
        repeated = {j + k for j, t in enumerate(triples) if often[t] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        base = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        wanted.append((i, len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), base))
    assert sorted(map(str, (tuple(r)[:7] for r in got))) == sorted(map(str, wanted))
    assert not any(r.kept and r.base_failed for r in got) and any(r.kept for r in got)
    assert clean_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_lines_go_before_documents(spark):
    rng = random.Random(6)

    def fresh(n: int) -> list[str]:
        return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]

    prose = "\n".join(" ".join(fresh(12)) + "." for _ in range(8))
    menu = "Home | News | Sport | Weather | Contact"
    rows = [(1, f"{menu}\n{prose}\nAll rights reserved."), (2, "\n".join(" | ".join(fresh(6)) for _ in range(20)) + "\nA line that stays."), (3, prose)]
    got = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and got[1].clean_text == prose and got[1].failed_lines == {"navigation": 1, "boilerplate": 1}
    assert not got[2].kept and not got[2].base_failed and got[2].clean_text == "A line that stays."
    assert got[3].kept and got[3].lost_chars == 0
    assert [broken_rule(x) for x in ("12 34 56 78 9.", "BUY NOW! YES! IT! IS!", "alpha$$$ beta### gamma%%% delta&&&.", "A heading", "Он пришёл домой.", "")] == [
        "letters", "shouting", "symbols", "punctuation", None, None]


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for i, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))

    def below(node: tuple) -> tuple[int, int]:
        saved = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        found = [below(c) for c in children[node]]
        return sum(f[0] for f in found) or 1, saved + sum(f[1] for f in found)

    out = []
    for node in list(members):
        ends = ",".join(str(i) for i in sorted(members[node]) if len(talks[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block_turns", [1 << 19, 40])
def test_trie_matches_plain_counting(spark, block_turns):
    rng = random.Random(block_turns)
    talks, rows = {}, []
    for i in range(400):
        turns = [(rng.choice(["user", "bot"]), rng.choice(["hi", "hi there", "", "bye now then"])) for _ in range(rng.choice([0, 1, 2, 3, 5]))]
        if i % 3 == 0:
            turns = [("user", "the same words"), ("bot", "each time")]
        if i == 7:
            turns = [("user", f"turn {k % 2}") for k in range(300)]
        talks[i * 7] = turns
        for k, (role, text) in enumerate(turns):
            rows.append((i * 7, None if k == 0 else k, role, text or None, 1))
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", 1)], "conv_id long, turn int, role string, text string, depth int")
    everyone = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    assert sorted(map(str, map(tuple, prefix_trie(turns, everyone, block_turns).collect()))) == sorted(map(str, plain_trie(talks)))


def test_trie_of_few(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    got = prefix_trie(spark.createDataFrame([(5, 1, None, "a b"), (5, 1, None, "a b")], schema)).collect()
    assert sorted((r.depth, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in got) == [(0, 1, 1, 1, 0), (1, 1, 1, 1, 0), (2, 1, 0, 1, 0)]
    alone = prefix_trie(spark.createDataFrame([], schema), spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(3, 0, None, 1, 0, 1, 0)]
