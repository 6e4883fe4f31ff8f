"""Column expressions for cleaning and parsing raw text lines.

All of them are built from Spark SQL built-ins, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Syntax of a whole number with an optional sign.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# Syntax of a whole number without a sign.
UNSIGNED_WHOLE_NUMBER = r"^[0-9]+$"
# Syntax of a decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Syntax of a calendar date M/D/YYYY; zero padding is allowed, not required.
MDY_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space (space, tab, CR, LF, VT, FF)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+\z", "")


def strip_trailing_space(c: str | Column) -> Column:
    return F.regexp_replace(col_of(c), r"\s+\z", "")


def parse_int(c: str | Column) -> Column:
    """INT value of a whole-number text, null when it is no whole number or out of range."""
    c = col_of(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("int"))


def parse_unsigned_long(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(c.rlike(UNSIGNED_WHOLE_NUMBER), c.try_cast("bigint"))


def parse_finite_double(c: str | Column) -> Column:
    """DOUBLE value of a decimal text, null unless it is finite."""
    c = col_of(c)
    d = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_NUMBER) & (F.abs(d) < F.lit(float("inf"))), d)


def parse_mdy_date(c: str | Column) -> Column:
    """DATE of an M/D/YYYY text, null unless it names a real calendar day."""
    c = col_of(c)
    m = F.regexp_extract(c, MDY_DATE, 1).try_cast("int")
    d = F.regexp_extract(c, MDY_DATE, 2).try_cast("int")
    y = F.regexp_extract(c, MDY_DATE, 3).try_cast("int")
    month_ok = c.rlike(MDY_DATE) & m.between(1, 12) & (y >= 1)
    first = F.when(month_ok, F.make_date(y, m, F.lit(1)))
    return F.when(month_ok & d.between(1, F.dayofmonth(F.last_day(first))), F.make_date(y, m, d))


def split_fields(c: str | Column, sep: str = ",") -> Column:
    """Split on a literal separator, keeping empty fields."""
    return F.split(col_of(c), sep, -1)


def trimmed_field(fields: Column, index: int) -> Column:
    """Field ``index`` (zero-based) of a split array, trimmed; null when absent."""
    return strip_space(F.get(fields, index))


def parsed_once(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with its columns computed exactly once per row.

    Catalyst moves a filter on a derived column below the projection that
    derives it by copying the column's expression into the filter, so a
    filter on a parse result (``reason IS NULL``, or the ``IS NOT NULL``
    checks a join or aggregate infers) would run the whole parse again.
    A one-element ``inline`` is a generator, and filters on a generator's
    output stay above it: later filters read the parsed values.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
