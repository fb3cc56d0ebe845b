"""User types are told by held-out accuracy."""

from __future__ import annotations

import os

from oracle import duckdb_over
from pedalflow.plans import models


def test_user_types_of_later_trips_are_told_better_than_by_the_usual_type(spark, root):
    tables_dir = os.path.join(root, "sf0.01")
    found = models.user_type_classifier(spark, tables_dir).collect()
    shares = duckdb_over(tables_dir).execute("SELECT count(DISTINCT substr(source_file, 1, 6)) FROM trip_rows WHERE source_file LIKE '2018%'").fetchone()
    assert len(found) == shares[0]
    assert all(r.accuracy >= r.baseline + 0.05 for r in found), found
