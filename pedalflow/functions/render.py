"""Indicator lists as Python-literal text and back.

Stored indicator rows keep each list as the text a Python ``str()`` of a list
of tuples produces, for example ``[('m', 40.0), ('w', 40.0), ('d', 20.0)]``.
Rendering is built from native expressions. Parsing reads Python's own
literal syntax, so it is an Arrow-batched pandas UDF around
``ast.literal_eval``: the lists hold at most a few dozen items and there is
one row per month, so the Python work is a small per-row helper while Spark
distributes the rows. The UDF is defined inside :func:`parse_pairs`, so it is
shipped to the executors whole.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.schemas import KPI_LIST_ELEMENTS, KPI_LIST_TYPES


def py_str(c: Column) -> Column:
    """Python ``repr`` of a text: single quotes, or double quotes when the text
    holds an apostrophe and no double quote; backslash, newline, carriage
    return and tab escaped. Other non-printable characters, which station
    names do not hold, are kept as they are."""
    body = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for raw, escaped in (("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        body = F.replace(body, F.lit(raw), F.lit(escaped))
    double = c.contains("'") & ~c.contains('"')
    return F.when(double, F.concat(F.lit('"'), body, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(body, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )


def py_float(c: Column) -> Column:
    """Python ``repr`` of a double, built from Spark's double-to-text cast.

    The cast gives the shortest digits that read back to the same double in
    Java's layout: plain from 1e-3 to 1e7, else ``d.dddE±n``. (JVMs before 19
    may give one digit more than Python for some values of magnitude 1e16 and
    above; percentages and counts never get there.)
    Python writes plain from 1e-4 to 1e16 and ``d.ddde±nn`` outside, so only
    the layout is rewritten here.
    """
    text = c.cast("string")
    negative = text.startswith("-")
    unsigned = F.when(negative, F.substring(text, 2, 1 << 20)).otherwise(text)
    plain = ~unsigned.contains("E")
    mantissa = F.regexp_extract(unsigned, r"^([0-9.]+)E", 1)
    exp = F.regexp_extract(unsigned, r"E(-?[0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(F.replace(mantissa, F.lit("."), F.lit("")), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n = F.length(digits)
    small_plain = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    large_plain = F.when(
        n <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))
    ).otherwise(F.concat(digits.substr(F.lit(1), exp + 1), F.lit("."), digits.substr(exp + 2, F.lit(1 << 20))))
    scientific = F.concat(
        F.substring(digits, 1, 1),
        F.when(n > 1, F.concat(F.lit("."), F.substring(digits, 2, 1 << 20))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    rewritten = (
        F.when(plain, unsigned)
        .when((exp >= -4) & (exp < 0), small_plain)
        .when((exp >= 0) & (exp < 16), large_plain)
        .otherwise(scientific)
    )
    signed = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), rewritten)
    return (
        F.when(F.isnan(c), F.lit("nan"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        .otherwise(signed)
    )


def py_value(c: Column, data_type: T.DataType) -> Column:
    """Python ``repr`` of one list item field; NULL is ``None``."""
    if isinstance(data_type, T.StringType):
        text = py_str(c)
    elif isinstance(data_type, T.DoubleType):
        text = py_float(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("None"))


def render_pairs(c: Column | str, list_name: str) -> Column:
    """Python-literal text of one indicator list, as ``str()`` of a list of tuples renders it.

    For example ``[('m', 40.0), ('w', 40.0), ('d', 20.0)]``; an empty array is
    ``[]`` and a NULL array stays NULL. Built from native expressions, so the
    rendering runs inside whole-stage code generation.
    """
    first, first_type, second, second_type = KPI_LIST_ELEMENTS[list_name]
    arr = F.col(c) if isinstance(c, str) else c

    def item(x: Column) -> Column:
        return F.concat(
            F.lit("("), py_value(x[first], first_type), F.lit(", "), py_value(x[second], second_type), F.lit(")")
        )

    return F.concat(F.lit("["), F.array_join(F.transform(arr, item), ", "), F.lit("]"))


def _parser(first_type: T.DataType, second_type: T.DataType):
    def convert(value, data_type):
        if value is None:
            return None
        if isinstance(data_type, (T.IntegerType, T.LongType)):
            return int(value)
        if isinstance(data_type, T.DoubleType):
            return float(value)
        return str(value)

    def parse(text):
        if text is None:
            return None
        items = ast.literal_eval(text)
        return [(convert(a, first_type), convert(b, second_type)) for a, b in items]

    return parse


def parse_pairs(c: Column | str, list_name: str) -> Column:
    """Typed array of one stored indicator list, parsed from its Python-literal text.

    ``list_name`` picks the element layout (for example ``gender_share`` gives
    ``array<struct<gender:string,pct:double>>``). Item order is kept and ``[]``
    gives an empty array.
    """
    _, first_type, _, second_type = KPI_LIST_ELEMENTS[list_name]
    parse = _parser(first_type, second_type)

    @F.pandas_udf(KPI_LIST_TYPES[list_name])
    def _parse(texts: pd.Series) -> pd.Series:
        return texts.map(parse)

    return _parse(F.col(c) if isinstance(c, str) else c)
