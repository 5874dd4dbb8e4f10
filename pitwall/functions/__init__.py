"""Column functions: typing feed text, hashed keys, exact ratios, JSON leaves."""
from pitwall.functions.json import first_element, required, when_present, with_default
from pitwall.functions.keys import NULL_MARKER, surrogate_key
from pitwall.functions.text import (
    NOT_SENT,
    full_name,
    is_finished_any_case,
    is_finished_as_published,
    normal_status,
    parse_date,
    parse_decimal,
    parse_double,
    parse_int,
    parse_long,
    plain_micros,
    plain_seconds,
    time_to_seconds,
)

__all__ = [
    "NOT_SENT",
    "NULL_MARKER",
    "first_element",
    "full_name",
    "is_finished_any_case",
    "is_finished_as_published",
    "normal_status",
    "parse_date",
    "parse_decimal",
    "parse_double",
    "parse_int",
    "parse_long",
    "plain_micros",
    "plain_seconds",
    "required",
    "surrogate_key",
    "time_to_seconds",
    "when_present",
    "with_default",
]
