"""Surrogate keys for the warehouse tables.

A key is the lower-case hex MD5 of its fields written as text and joined by
"-", where a NULL field is written as a fixed marker. This is the common
warehouse convention for hashed keys, so keys computed here match keys
computed by SQL tools over the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.columns import as_col

# Text that stands for a NULL field inside the hashed string.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*fields) -> Column:
    """MD5 over the fields cast to string, joined by "-", NULL as a marker.

    Dates hash as `YYYY-MM-DD` and integers in plain decimal, which is what a
    cast to string gives.
    """
    parts = [F.coalesce(as_col(f).cast("string"), F.lit(NULL_MARKER)) for f in fields]
    return F.md5(F.concat_ws("-", *parts))
