"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected equally often in the mix. Expected
copies are summed along the source in order of size, from one random offset,
and a document is emitted once for each whole number that the sum passes. The
order by size makes the draw take long and short documents in proportion.
Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pitwall.llm.prefix_sums import running_totals
from pitwall.llm.storage import stored

WEIGHTS = (5, 2, 1)
#: A source is repeated at most this often.
MOST_COPIES = 3
#: Expected copies are whole numbers of this share of a copy, so sums are exact in any order.
UNIT = 1_000_000


def word_count(text: Column) -> Column:
    """Words of a text: runs other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target): words to take from each source of `sized` (source, size).

    Sources in order of code points, null last, get the weights in turn and share
    as many words as there are. No target exceeds `most` times its source's size;
    the excess goes to the others by weight. That is one level L with targets
    min(most * size, L * weight): sources are taken in the order in which they
    reach their bound, and the highest level that the next one can take is right. The windows run over one row per source.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    )
    sources = sources.withColumn("bound", (most * F.col("source_size")).cast("double"))
    rising = W.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    full, rest = rising.rowsBetween(W.unboundedPreceding, -1), rising.rowsBetween(0, W.unboundedFollowing)
    everywhere = W.partitionBy()
    level = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("bound").over(full), F.lit(0.0))) / F.sum("weight").over(rest)
    sources = sources.withColumn("level", F.when(level <= F.col("bound") / F.col("weight"), level))
    sources = sources.withColumn("level", F.coalesce(F.max("level").over(everywhere), F.lit(float("inf"))))
    return sources.select("source", "source_size", F.least("bound", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(
    sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17,
) -> DataFrame:
    """`sized` (doc_id, source, size) with source_size, target and copies, the times each row is in the mix.

    A row's copies are its source's target over the source's size, rounded down or
    up. The draw depends on the rows and the seed alone. A null source is a source;
    a null size counts as 0. Rows of a source without words are never taken.
    Repeated rows are drawn one by one. Other columns are ignored; an empty table
    gives no rows.
    """
    sized = stored(
        sized.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")), "sized"
    )
    targets = stored(source_targets(sized, weights, most).withColumnRenamed("source", "target_source"), "targets")
    expected = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * UNIT)).otherwise(0)
    rows = sized.join(targets, sized.source.eqNullSafe(targets.target_source)).select(
        "doc_id", "source", "size", "source_size", "target",
        expected.cast("long").alias("expected"), F.xxhash64("doc_id", F.lit(seed)).alias("shuffled"),
    )
    rows = running_totals(rows, ["source", "size", "shuffled", "doc_id"], {"before": F.col("expected")}, within=["source"])
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(UNIT))
    copies = F.floor(((F.col("before") + offset) % UNIT + F.col("expected")) / UNIT).cast("long")
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """The rows of `docs` (doc_id, text, source, ...) as often as the mix takes them.

    Rows that share doc_id and source are drawn as one document.
    """
    sized = docs.groupBy("doc_id", "source").agg(F.sum(word_count(F.col("text"))).alias("size"))
    drawn = mix_sources(sized, weights, most, seed).where("copies > 0").select(
        F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), F.col("copies").alias("_copies")
    )
    same = docs.doc_id.eqNullSafe(F.col("_doc")) & docs.source.eqNullSafe(F.col("_source"))
    return docs.join(drawn, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)
