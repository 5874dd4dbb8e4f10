"""Reading leaves of parsed feed documents.

Feed documents are parsed once with an explicit schema (see
`pitwall.sources.feed`), so a leaf that is absent and a leaf that is JSON null
both arrive as NULL. These helpers express the three ways the jobs treat a
leaf: take it with a default, require it, or read it only when its parent
object is present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.columns import as_col
from pitwall.functions.text import NOT_SENT


def with_default(c, default: str = NOT_SENT) -> Column:
    """The leaf, or `default` when it is missing."""
    return F.coalesce(as_col(c), F.lit(default))


def required(c, message: str) -> Column:
    """The leaf, failing the job with `message` when it is missing.

    Jobs that must not fail instead reject the whole document before
    flattening (see `pitwall.operators.flatten`); this is for strict use.
    """
    c = as_col(c)
    return F.when(c.isNull(), F.raise_error(F.lit(message))).otherwise(c)


def first_element(arr) -> Column:
    """First element of an array, NULL when the array is empty or NULL."""
    return F.get(as_col(arr), 0)


def when_present(parent, leaf: str, absent_leaf: str | None = None) -> Column:
    """A leaf of an optional object.

    NULL when the object itself is absent; when present, the leaf, or
    `absent_leaf` (if given) when only the leaf is missing.
    """
    p = as_col(parent)
    value = p[leaf]
    if absent_leaf is not None:
        value = F.coalesce(value, F.lit(absent_leaf))
    return F.when(p.isNotNull(), value)
