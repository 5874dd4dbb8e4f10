"""Column functions: typing edge cases, exact rounding, keys, time parsing."""

from __future__ import annotations

import hashlib
from fractions import Fraction
from pyspark.sql import functions as F

from pitwall.functions import (
    parse_date,
    parse_decimal,
    parse_double,
    parse_int,
    plain_micros,
    surrogate_key,
    time_to_seconds,
)
from pitwall.functions.keys import NULL_MARKER


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_number_typing(spark):
    cases = {" 12 ": (12, 12.0), "12.5": (None, 12.5), "N/A": (None, None), "": (None, None),
             "NaN": (None, None), "1e3": (None, None), "-3": (-3, -3.0), "+7": (7, 7.0), ".5": (None, 0.5)}
    for text, (i, d) in cases.items():
        assert _one(spark, parse_int, text) == i, text
        assert _one(spark, parse_double, text) == d, text
    assert str(_one(spark, parse_decimal, "0.1")) == "0.100000"


def test_dates(spark):
    assert str(_one(spark, parse_date, "2021-02-28")) == "2021-02-28"
    assert _one(spark, parse_date, "2021-02-30") is None
    assert _one(spark, parse_date, "N/A") is None
    assert _one(spark, parse_date, "28/02/2021") is None


def test_times(spark):
    assert _one(spark, time_to_seconds, "1:06.611") == _one(spark, time_to_seconds, "66.611") == 66.611
    assert _one(spark, time_to_seconds, " 22.5 ") == 22.5
    assert _one(spark, time_to_seconds, "16:44.718") == 1004.718
    assert _one(spark, time_to_seconds, "") is None
    assert _one(spark, time_to_seconds, "1:2:3") is None
    assert _one(spark, plain_micros, "16:44.718") is None
    assert _one(spark, plain_micros, "21.704") == 21_704_000


def test_surrogate_key_matches_md5_of_joined_text(spark):
    df = spark.createDataFrame([("s1", 2020, None)], "a string, b int, c int")
    got = df.select(surrogate_key("a", "b", "c").alias("k")).first()["k"]
    assert got == hashlib.md5(f"s1-2020-{NULL_MARKER}".encode()).hexdigest()


def _exact(a: int, b: int, places: int, scale: int) -> float:
    q = Fraction(a * scale, b) * 10**places
    n = abs(q)
    r = int(n) + (1 if n - int(n) >= Fraction(1, 2) else 0)
    return (r if q >= 0 else -r) / 10**places
