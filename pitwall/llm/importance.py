"""Drawing documents whose words resemble a target text collection.

Word runs are hashed into buckets. A bucket's gain says how much more frequent it is
in the target than in the corpus; a document's weight is the sum of its gains. With a
random term added, the highest scores are a sample in which each document's chance
follows its weight.

Corpora repeat many lines, so texts are cut at line breaks. Each distinct line's runs
are hashed once and counted as often as the line occurs; runs that cross a line break
are added from the whole texts. Only DataFrame expressions are used.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.prefix_sums import running_totals
from pitwall.llm.storage import stored

#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Lines that make up more than one in this many of all lines are broadcast; there can't be more of them than this.
COMMON = 10_000


class Lines(NamedTuple):
    """`texts` (row, doc_id, lines, crossing) and `distinct` (k1, k2, n, n_words, buckets) lines, both stored."""

    texts: DataFrame
    distinct: DataFrame


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(WORD), F.lit(0))


def _bucket(run: Column, buckets: int) -> Column:
    return (F.crc32(run.cast("binary")) % buckets).cast("int")


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, though lambdas in it use it for every element."""
    return F.transform(F.array(value), body)[0]


def _starts(size: Column, n: int) -> Column:
    """Where runs of n words may start, from 0."""
    return F.when(size >= n, F.sequence(F.lit(0), size - n)).otherwise(F.array().cast("array<int>"))


def _runs(words: Column, longest: int, buckets: int) -> Column:
    """The buckets of all runs of 1 to `longest` words."""

    def longer(w: Column, n: int) -> Column:
        return F.transform(_starts(F.size(w), n), lambda i: _bucket(F.array_join(F.slice(w, i + 1, n), " "), buckets))

    if longest == 1:
        return F.transform(words, lambda w: _bucket(w, buckets))
    return _once(words, lambda w: F.concat(*[longer(w, n) for n in range(1, longest + 1)]))


def _crossing(lines: Column, longest: int, buckets: int) -> Column:
    """The buckets of runs whose first and last word stand in different lines."""
    if longest == 1:
        return F.array().cast("array<int>")
    words = F.flatten(F.transform(lines, lambda line, i: F.transform(_words(line), lambda w: F.struct(w.alias("w"), i.alias("line")))))

    def across(w: Column, n: int) -> Column:
        starts = F.filter(_starts(F.size(w), n), lambda i: F.get(w, i)["line"] != F.get(w, i + (n - 1))["line"])
        return F.transform(starts, lambda i: _bucket(F.array_join(F.transform(F.slice(w, i + 1, n), lambda x: x["w"]), " "), buckets))

    return _once(words, lambda w: F.concat(*[across(w, n) for n in range(2, longest + 1)]))


def _keys(line: Column) -> list[Column]:
    """Two independent hashes, which together tell all lines apart."""
    return [F.xxhash64(line).alias("k1"), F.xxhash64(F.lit(SEED), line).alias("k2")]


def _lines(docs: DataFrame, longest: int, buckets: int) -> Lines:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.coalesce(F.transform(lines, lambda line: F.struct(*_keys(line))), F.array()).alias("lines"),
        F.coalesce(_crossing(lines, longest, buckets), F.array()).alias("crossing"),
    )
    distinct = docs.select(F.explode(F.split("text", "\n")).alias("line")).where(F.col("line").rlike(WORD)).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    words = _words(F.col("line"))
    distinct = distinct.select(*_keys(F.col("line")), "n", F.size(words).alias("n_words"), _runs(words, longest, buckets).alias("buckets"))
    return Lines(stored(texts, "line-keys"), stored(distinct, "line-features"))


def _bucket_counts(lines: Lines) -> dict[int, int]:
    """How often each bucket occurs in all texts: at most as many rows as there are buckets."""
    found = lines.distinct.select("n", F.explode("buckets").alias("bucket")).union(
        lines.texts.select(F.lit(1).cast("long").alias("n"), F.explode("crossing").alias("bucket"))
    )
    return {r.bucket: r.n for r in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(corpus: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """A thousand times the logarithm of each bucket's share in the target over that in the corpus, one added to each count."""
    all_corpus, all_target = (float(sum(c.values()) + buckets) for c in (corpus, target))
    return [
        math.floor(1000 * math.log((target.get(b, 0) + 1.0) * all_corpus / ((corpus.get(b, 0) + 1.0) * all_target))) for b in range(buckets)
    ]


def _weights(lines: Lines, gains: list[int]) -> DataFrame:
    """(row, doc_id, n_features, n_words, weight) of each text."""
    table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<long>")  # a constant, evaluated once

    def gain(buckets: str) -> Column:
        return F.aggregate(buckets, F.lit(0).cast("long"), lambda total, b: total + F.get(table, b))

    weighed = stored(
        lines.distinct.select("k1", "k2", "n", F.size("buckets").alias("n_features"), "n_words", gain("buckets").alias("weight")), "line-weights"
    )
    # A line that a large part of all texts repeats would send its rows to one task; such lines are few and go everywhere.
    total = weighed.agg(F.sum("n")).first()[0] or 0
    often = F.broadcast(weighed.where(F.col("n") * COMMON > total))
    each = lines.texts.select("row", F.explode("lines").alias("line")).select("row", "line.*")
    found = [
        each.join(often, ["k1", "k2"]),
        each.join(often, ["k1", "k2"], "left_anti").join(weighed.where(F.col("n") * COMMON <= total), ["k1", "k2"]),
        lines.texts.select("row", F.size("crossing").alias("n_features"), F.lit(0).alias("n_words"), gain("crossing").alias("weight")),
    ]
    sums = ["n_features", "n_words", "weight"]
    parts = found[0].select("row", *sums).union(found[1].select("row", *sums)).union(found[2])
    summed = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in sums])
    return lines.texts.select("row", "doc_id").join(summed, "row")


def importance_sample(
    docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS,
    percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED,
) -> DataFrame:
    """(doc_id, n_features, n_words, weight, score, rank) for each row of `docs` (doc_id, text).

    Features are all runs of 1 to `longest` words, ASCII letters in lower case. Of the
    texts with at least `least_words` words, `percent` percent are drawn, rounded down:
    those with the highest scores, ties going to the smaller doc_id. `rank` counts them
    from 1 and is null for the rest. The random term depends on `seed` and doc_id alone.

    `target` (text) holds the texts to resemble. Null and wordless texts have no features
    and weight 0. Rows may repeat or lack doc_id; each is scored. Other columns are
    ignored; an empty table gives no rows, and an empty target has equal counts.
    """
    lines = _lines(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), longest, buckets)
    wanted = _lines(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(_bucket_counts(lines), _bucket_counts(wanted), buckets)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    able = F.col("n_words") >= least_words
    scored = _weights(lines, gains).withColumn("score", F.col("weight") + F.floor(-1000.0 * F.log(-F.log(chance))))
    scored = stored(scored.withColumn("later", F.when(able, -F.col("score"))).withColumn("unable", ~able), "scores")
    drawn = percent * scored.where(~F.col("unable")).count() // 100
    order = ["unable", "later", "doc_id", "n_features", "n_words", "weight", "row"]
    ranked = running_totals(scored, order, {"before": F.lit(1).cast("long")})
    return ranked.select("doc_id", "n_features", "n_words", "weight", "score", F.when(F.col("before") < drawn, F.col("before") + 1).alias("rank"))
