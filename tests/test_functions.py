"""Scalar trip functions checked on small rows built here, odd values included.

Expected values are written out by hand (the day-slot table) or computed by a
plain Python version of the same rule, row by row.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import strategies as st
from pedalflow.functions.parsing import parse_double, parse_int, parse_year

# Flags of slots 0..3 for a trip from a start slot (row) to an end slot (column).
SLOT_TABLE = {
    0: ["1000", "1100", "1110", "1111"],
    1: ["1100", "0100", "0110", "0111"],
    2: ["1010", "1110", "0010", "0011"],
    3: ["1001", "1101", "1111", "0001"],
}


def test_lenient_parsing_turns_malformed_text_into_null(spark):
    texts = [" 42 ", "+7", "-3", "1.5", "n/a", "B-12", "99999999999", "", None, "NaN", "1985.0", "\t1990\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_int("t"), parse_double("t"), parse_year("t")).collect()
    assert [r[0] for r in rows] == [42, 7, -3, None, None, None, None, None, None, None, None, 1990]
    doubles = [r[1] for r in rows]
    assert doubles[:4] == [42.0, 7.0, -3.0, 1.5] and math.isnan(doubles[9]) and doubles[10] == 1985.0
    assert [r[2] for r in rows] == [42, 7, -3, 1, None, None, None, None, None, None, 1985, 1990]


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dlat, dlon = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dlat / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlon / 2) ** 2
    return 6373.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def _round2(x: float) -> float:
    """Two places, half away from zero on the shortest decimal form, as Spark rounds doubles."""
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


coordinate = st.tuples(st.floats(-89, 89), st.floats(-179, 179))
