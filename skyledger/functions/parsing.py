"""Parsing of the feed's text fields into typed columns.

The feed delivers every field as JSON text.  Numbers may be quoted, padded
with white space, zero-padded (``09``) or written as decimals (``9.0``);
hours come in several layouts.  These expressions read each form the same
way for every consumer and give NULL for anything else, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around numeric text: space, tab, newline, carriage return, form feed, vertical tab.
NUMBER_PADDING = " \t\n\r\f\u000b"

# Decimal type used to validate numeric text before it is converted.
_DECIMAL = "decimal(38,12)"

# Local-hour layouts accepted for ``hloc``, as regular expressions over the whole text:
# yyyyMMdd'T'HH, yyyy-MM-dd HH:mm:ss, yyyy-MM-dd'T'HH:mm:ss and a bare yyyy-MM-dd (midnight).
HOUR_COMPACT = r"^(\d{4})(\d{2})(\d{2})T(\d{2})\z"
HOUR_SECONDS = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):([0-5]\d)\z"
HOUR_DATE = r"^(\d{4})-(\d{2})-(\d{2})\z"


def _trimmed(c: Column) -> Column:
    return F.trim(c, F.lit(NUMBER_PADDING))


def parse_decimal(c: Column) -> Column:
    """Trimmed text read as a decimal; empty or non-numeric text gives NULL."""
    return _trimmed(c).try_cast(_DECIMAL)


def parse_double(c: Column) -> Column:
    """Numeric text as a double.  Text that is not a decimal number (including
    ``NaN``, ``Infinity`` and Java suffixes such as ``1d``) gives NULL."""
    return F.when(parse_decimal(c).isNotNull(), _trimmed(c).try_cast("double"))


def parse_int(c: Column) -> Column:
    """Numeric text rounded half away from zero to an integer (``'09'`` and
    ``'9.0'`` both give 9); out-of-range or non-numeric text gives NULL.  The
    first decimal place alone decides, so a long fraction is cut there before
    the decimal type could round it up."""
    text = _trimmed(c)
    cut = F.when(F.length(text) > 13, F.regexp_replace(text, r"^([+-]?\d*\.\d)\d+\z", "$1")).otherwise(text)
    return F.round(cut.try_cast(_DECIMAL), 0).try_cast("int")


def _digits(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).try_cast("int")


def parse_local_hour(c: Column) -> Column:
    """A local hour without zone, as ``timestamp_ntz``.

    Accepts the layouts listed in ``HOUR_COMPACT``, ``HOUR_SECONDS`` and
    ``HOUR_DATE``; impossible dates and any other text give NULL.  One
    pattern match picks the layout and fixed-position substrings give the
    fields, so a row costs at most three matches and no extraction pass.
    The result does not depend on the session time zone.
    """
    zero = F.lit(0)
    year = _digits(c, 1, 4)
    compact = F.try_make_timestamp_ntz(year, _digits(c, 5, 2), _digits(c, 7, 2), _digits(c, 10, 2), zero, zero)
    month, day = _digits(c, 6, 2), _digits(c, 9, 2)
    seconds = F.try_make_timestamp_ntz(year, month, day, _digits(c, 12, 2), _digits(c, 15, 2), _digits(c, 18, 2))
    date = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return (
        F.when(c.rlike(HOUR_COMPACT), compact)
        .when(c.rlike(HOUR_SECONDS), seconds)
        .when(c.rlike(HOUR_DATE), date)
    )
