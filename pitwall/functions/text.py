"""Typing rules for feed text.

Landed tables keep every value as the feed wrote it: numbers are text, "N/A"
marks a leaf the feed did not send, and stray spaces are common. These helpers
turn such text into typed columns without ever raising, so a single bad cell
becomes NULL instead of failing a job under ANSI mode.

Every function returns a Column expression evaluated inside Spark's generated
code; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.columns import as_col

# Accepted spellings, applied after trimming spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Lap and stop times: "s.fff" or "m:ss.fff".
SECONDS_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
MINUTES_PATTERN = r"^([0-9]+):([0-9]{1,2}(\.[0-9]+)?)$"
# A classified, lapped finisher: "+1 Lap", "+3 Laps".
LAPPED_PATTERN = r"^\+[0-9]+ Laps?$"

NOT_SENT = "N/A"


def parse_int(c) -> Column:
    """Trimmed text to int; anything that is not a plain integer gives NULL."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_long(c) -> Column:
    t = F.trim(as_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_double(c) -> Column:
    """Trimmed decimal text to double; "N/A", "", "NaN" or "1e3" give NULL."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_decimal(c, precision: int = 20, scale: int = 6) -> Column:
    """Trimmed decimal text to an exact decimal, for sums that must not drift."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def parse_date(c) -> Column:
    """`YYYY-MM-DD` text to a date; other text or an impossible date gives NULL."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def _exact_seconds(minutes: Column | None, seconds: Column) -> Column:
    # Sum in exact decimal and convert once, so "1:06.611" and "66.611" give
    # the same double.
    s = seconds.try_cast("decimal(18,6)")
    if minutes is not None:
        s = minutes.try_cast("decimal(18,6)") * F.lit(60) + s
    return s.cast("double")


def time_to_seconds(c) -> Column:
    """Lap or stop time in seconds from "s.fff" or "m:ss.fff"; else NULL."""
    t = F.trim(as_col(c))
    mins = F.regexp_extract(t, MINUTES_PATTERN, 1)
    secs = F.regexp_extract(t, MINUTES_PATTERN, 2)
    return (
        F.when(t.rlike(SECONDS_PATTERN), _exact_seconds(None, t))
        .when(t.rlike(MINUTES_PATTERN), _exact_seconds(mins, secs))
    )


def plain_seconds(c) -> Column:
    """Seconds only when written as plain decimal seconds ("s.fff").

    The pit-stop report counts only such durations: a stop of a minute or
    more ("m:ss.fff") is not a plain number and stays out of its statistics.
    """
    t = F.trim(as_col(c))
    return F.when(t.rlike(SECONDS_PATTERN), _exact_seconds(None, t))


def plain_micros(c) -> Column:
    """Plain decimal seconds as whole microseconds (exact integer), else NULL."""
    t = F.trim(as_col(c))
    return F.when(
        t.rlike(SECONDS_PATTERN),
        (t.try_cast("decimal(18,6)") * F.lit(1000000)).cast("bigint"),
    )


def full_name(given, family, default: str = NOT_SENT) -> Column:
    """Given name, a space, family name; each missing half defaults on its own."""
    return F.concat_ws(
        " ",
        F.coalesce(as_col(given), F.lit(default)),
        F.coalesce(as_col(family), F.lit(default)),
    )


def normal_status(c) -> Column:
    """Status trimmed and lower-cased, for case-insensitive comparisons."""
    return F.lower(F.trim(as_col(c)))


def is_finished_as_published(status) -> Column:
    """Completed flag of the pit-stop report.

    Case-sensitive: the status contains "Finished", or is exactly "+k Lap(s)".
    A NULL status gives false.
    """
    s = as_col(status)
    return F.coalesce(s.contains("Finished") | s.rlike(LAPPED_PATTERN), F.lit(False))


def is_finished_any_case(status) -> Column:
    """Finished or classified lapped, ignoring case and surrounding spaces."""
    s = normal_status(status)
    return F.coalesce((s == "finished") | s.rlike(r"^\+[0-9]+ laps?$"), F.lit(False))
