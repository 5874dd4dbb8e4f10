"""Equi-joins that treat NULL keys as equal."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on `keys` with NULL matching NULL, keeping one copy of each key.

    Spark plans `<=>` keys as an ordinary equi-join (hash or sort-merge),
    so this costs no more than a plain join on the same keys.
    """
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_rk{i}")
    cond = [left[k].eqNullSafe(renamed[f"_rk{i}"]) for i, k in enumerate(keys)]
    return left.join(renamed, cond, how).drop(*[f"_rk{i}" for i in range(len(keys))])
