"""Lenient parsing of raw trip text into typed values.

Every raw value is text. A missing value (SQL NULL) and a malformed one are
different things: the first drops a trip, the second keeps it with a NULL or a
sentinel. All parsers here return NULL for malformed text instead of failing,
so they are safe under ANSI mode, and all of them are native expressions that
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.schemas import COORD_COLUMNS, INT_COLUMNS, TIME_COLUMNS

# White space that may stand at both ends of a raw value. Casts ignore it too, so
# values are parsed as they are: a trimmed copy costs more than the parsing.
WHITESPACE = " \t\r\n"

INT_PATTERN = r"^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$"
# Under 1e9 whatever the digits.
SHORT_INT_PATTERN = r"^[ \t\r\n]*[+-]?[0-9]{1,9}[ \t\r\n]*$"
# Every text of a number has a digit or one of these names; others aren't cast, as a failed cast is slow.
NUMBER_PATTERN = r"[0-9]|[nN][aA][nN]|[iI][nN][fF]"
TYPE_LETTER_PATTERN = r"[0-9.][dDfF][ \t\r\n]*$"
TIMESTAMP_PATTERN = r"^[ \t\r\n]*[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?[ \t\r\n]*$"
MONTH_PREFIX_PATTERN = r"^[0-9]{6}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text with leading and trailing white space removed."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_int(c: Column | str) -> Column:
    """An integer literal as int; anything else (n/a, B-12, 1.5, overflow) is NULL."""
    t = _col(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """A decimal number as double; NaN stays NaN, unparseable text is NULL.

    A number with a type letter (``42.3d``, ``1985f``) is not a number here.
    """
    t = _col(c)
    return F.when(t.rlike(NUMBER_PATTERN) & ~t.rlike(TYPE_LETTER_PATTERN), t.try_cast("double"))


def parse_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional fraction as a wall-clock timestamp.

    The result has no time zone, so the hour is the hour written in the file.
    Any other text (``0000-00-00 00:00:00``, a bare date) is NULL.
    """
    t = _col(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_year(c: Column | str) -> Column:
    """A number truncated to int, so ``1985.0`` and `` 1985`` are 1985; else NULL."""
    t, d = _col(c), parse_double(c)
    return F.when(t.rlike(SHORT_INT_PATTERN), t.try_cast("int")).when(~F.isnan(d) & (F.abs(d) < F.lit(1e9)), d.try_cast("int"))


def is_nan_text(c: Column | str) -> Column:
    """True when the trimmed text is ``NaN``, which the export uses for a missing number."""
    return _col(c).contains("NaN") & (trimmed(c) == F.lit("NaN"))


def lenient_casts(columns: list[str]) -> dict[str, Column]:
    """Typed expressions for the canonical trip columns present in ``columns``."""
    out: dict[str, Column] = {}
    for name in columns:
        if name in INT_COLUMNS:
            out[name] = parse_int(name)
        elif name in COORD_COLUMNS:
            out[name] = parse_double(name)
        elif name in TIME_COLUMNS:
            out[name] = parse_timestamp(name)
        elif name == "birth_year":
            out[name] = parse_year(name)
    return out


def month_key(file_name: Column | str) -> Column:
    """The ``yyyymm`` key of a trip export: the first six characters of its file name.

    NULL when they are not all digits. The key is never checked against the
    calendar and never taken from the trip timestamps.
    """
    f = _col(file_name)
    return F.when(f.rlike(MONTH_PREFIX_PATTERN), F.substring(f, 1, 6))


def file_name_of_path(path: Column | str) -> Column:
    """The last path segment of a file path or URI, URL-decoded."""
    return F.url_decode(F.regexp_extract(_col(path), r"([^/]+)$", 1))
