"""The JVM compiles no method over 8,000 bytes; generated code beyond that runs many times slower."""

from __future__ import annotations

import re

import pytest

from pedalflow.functions.parsing import parse_double, parse_int, parse_timestamp, parse_year
from pedalflow.operators import cleaning as C
from pedalflow.operators import kpis
from pedalflow.plans import cleaning, indicators

LARGEST = 8000


@pytest.mark.parametrize("strict", [False, True])
def test_cleaning_is_compiled(spark, small, capsys, strict):
    C.clean_trips(cleaning.trip_rows(spark, small), as_of_year=2022, strict=strict).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < LARGEST


def test_validity_filter_is_compiled(spark, small, capsys):
    cleaning.filter_valid(spark, small).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < LARGEST


def test_values_are_parsed_without_trimmed_copies(spark, capsys):
    # Values made up for the test, some of them malformed.
    texts = spark.createDataFrame([(" 1985.0\t", "NaN "), ("\\N", " 1985\n")], "a string, b string")
    parsed = [f(c) for c in ("a", "b") for f in (parse_int, parse_double, parse_year, parse_timestamp)]
    rows = texts.select(*[value.alias(f"c{i}") for i, value in enumerate(parsed)])
    rows.explain()
    assert "trim(" not in capsys.readouterr().out
    first, second = rows.select("c0", "c1", "c2", "c4", "c6").collect()
    assert tuple(first) == (None, 1985.0, 1985, None, None) and tuple(second) == (None, None, None, 1985, 1985)


def test_trips_are_counted_without_sorting_them(spark, small, capsys):
    kpis.partial_counts(indicators.final_trips(spark, small)).explain()
    first = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(" in line][-1]
    assert "HashAggregate(" in first
