"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored


def _contract(edges: DataFrame) -> DataFrame:
    """Hang each vertex's larger neighbours, then its smaller ones, on the least vertex near it.

    `edges` has rows (hi, lo) with hi > lo. The least neighbour of a vertex is
    a grouped minimum, so a hub with millions of edges is reduced before the
    shuffle, and the joins are plain equi-joins that AQE can split.
    """
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    up = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
    least = up.groupBy("hi").agg(F.min("lo").alias("m"))
    down = up.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return down.union(least.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex of the undirected edges (a, b); component is its least id.

    Rounds grow with the logarithm of the longest path. Each round is stored,
    and only its row count and checksum reach the driver. Null ends and
    self-loops are ignored; an empty edge table gives no rows.
    """
    now = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "edges",
    )
    mark = None
    while True:
        found = now.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if tuple(found) == mark or not found[0]:
            break
        mark = tuple(found)
        now = stored(_contract(now), "edges")
    return now.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(
        now.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    )
