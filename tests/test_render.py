"""Native list rendering equals Python's own ``repr`` / ``str`` of the same values."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pedalflow.functions.render import py_float, py_str, render_pairs


def test_floats_render_as_python_repr(spark):
    rng = random.Random(7)
    values = [a / b * 100 for b in range(1, 60) for a in range(b + 1)]
    values += [rng.random() * 10 ** rng.randint(-9, 15) * rng.choice([1, -1]) for _ in range(2000)]
    values += [0.0, -0.0, 1e-4, 1e-3, 2.5e-4, 1.5e-5, 1e7, 12345678.0, 1e15, float("nan"), float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    bad = [(r.v, r.s) for r in df.select("v", py_float(F.col("v")).alias("s")).collect() if r.s != repr(r.v)]
    assert bad == []


def test_texts_render_as_python_repr(spark):
    texts = ["Foo's Bar", 'He said "hi"', "both ' and \"", "back\\slash", "new\nline\ttab", "plain", "", "é ü"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.s for r in df.select("t", py_str(F.col("t")).alias("s")).collect()}
    assert got == {t: repr(t) for t in texts}


def test_lists_render_as_python_str(spark):
    rows = [
        ([("m", 40.0), ("w", 40.0), ("d", 20.0)], [("O'Hare Gate", 3), (None, 1)]),
        ([], []),
    ]
    df = spark.createDataFrame(
        rows,
        "g array<struct<gender:string,pct:double>>, s array<struct<name:string,trips:bigint>>",
    )
    got = df.select(
        render_pairs("g", "gender_share").alias("g"), render_pairs("s", "top_start_stations").alias("s")
    ).collect()
    assert [(r.g, r.s) for r in got] == [(str(g), str(s)) for g, s in rows]
