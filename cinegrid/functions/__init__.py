"""Column-level building blocks shared by the operators."""

from cinegrid.functions.text import (
    parse_finite_double,
    parse_int,
    parse_mdy_date,
    parse_unsigned_long,
    split_fields,
    strip_space,
    strip_trailing_space,
    trimmed_field,
)

__all__ = [
    "parse_finite_double",
    "parse_int",
    "parse_mdy_date",
    "parse_unsigned_long",
    "split_fields",
    "strip_space",
    "strip_trailing_space",
    "trimmed_field",
]
