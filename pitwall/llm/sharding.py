"""Contiguous shards of near-equal byte size, cut from one global running sum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.prefix_sums import running_totals
from pitwall.llm.storage import stored

#: Bytes counted for a row besides its text.
ROW_BYTES = 16
#: A run of equal texts stays whole if that moves a cut by at most this share of a shard.
KEEP_WHOLE = 0.01


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for each row of `docs` (doc_id, text).

    Documents are ordered by a hash of their text, then doc_id, so equal texts lie
    side by side. A document belongs to the shard in which its middle byte falls
    when the whole order is cut at equal targets, so shards differ by about one
    document. A cut that would part a small run of equal texts moves to its nearer
    end. `slot` numbers a shard's documents from 0 without gaps.

    Size is the text's UTF-8 bytes plus 16; a null text has none and the CRC-32 of
    nothing. Repeated rows each get a slot. Other columns are ignored. An empty
    table gives no rows; with fewer documents than shards, some shards are empty.
    """
    digests = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
    )
    placed = running_totals(
        stored(digests, "sizes"), ["text_hash", "doc_id"], {"before": F.col("size"), "row": F.lit(1).cast("long")}
    )
    placed = stored(placed, "placed")
    total = placed.agg(F.sum("size")).first()[0] or 0
    cuts = [total * k // shards for k in range(1, shards)]

    # At most one run of equal texts lies across each cut.
    on_cut = F.exists(F.array(*map(F.lit, cuts)), lambda c: (F.col("before") < c) & (c <= F.col("before") + F.col("size")))
    across = [r.text_hash for r in placed.where(on_cut).select("text_hash").distinct().collect()] if cuts else []
    runs = placed.where(F.col("text_hash").isin(across)).groupBy("text_hash").agg(
        F.min("before").alias("start"), F.max(F.col("before") + F.col("size")).alias("end")
    ).collect()
    room = KEEP_WHOLE * total / shards
    for i, cut in enumerate(cuts):
        for run in runs:
            near = min((run.start, run.end), key=lambda end: abs(end - cut))
            if run.start < cut < run.end and abs(near - cut) <= room:
                cuts[i] = near
    middle = F.col("before") + F.col("size") / 2
    shard = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= middle)) if cuts else F.lit(0)
    placed = placed.withColumn("shard", shard.cast("int"))
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )
