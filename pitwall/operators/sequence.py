"""Gap-free sequence ids over flattened documents.

Feed ids number rows 1.. per series-season in document order. Spark has no
arrival order, so the order is made explicit: documents are ordered by their
key columns (round, page), and elements by their position in the document.

Rather than a `row_number` over every row of a season (one task sorting a
season's rows, however many), each document's element count is summed over
the earlier documents of its season. That window runs over one row per
document (a season holds a calendar's worth of documents); each element then
gets `offset + position + 1` as it is exploded, with no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_elements(
    docs: DataFrame,
    elements: str,
    partition_keys: list[str],
    order_keys: list[str],
    id_name: str,
) -> DataFrame:
    """Explode `elements` (an array column, in document order) and number them.

    `docs` has one row per document. The id restarts at 1 for each
    `partition_keys` value and runs through documents in `order_keys` order.
    Returns the document columns (without `elements`), `id_name` and `_el`.
    """
    n = F.coalesce(F.size(F.col(elements)), F.lit(0))
    sized = docs.withColumn("_n", F.greatest(n, F.lit(0)).cast("bigint"))
    if order_keys:
        # A document without a round (NULL key) sorts after the others.
        earlier = (
            Window.partitionBy(*partition_keys)
            .orderBy(*[F.asc_nulls_last(k) for k in order_keys])
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sized = sized.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    else:
        sized = sized.withColumn("_offset", F.lit(0).cast("bigint"))
    keep = [c for c in sized.columns if c not in (elements, "_n", "_offset")]
    exploded = sized.select(*keep, "_offset", F.posexplode(F.col(elements)).alias("_pos", "_el"))
    return exploded.withColumn(id_name, (F.col("_offset") + F.col("_pos") + 1).cast("int")).drop(
        "_offset", "_pos"
    )
