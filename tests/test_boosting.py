"""Boosted trees and the encodings they learn from, against known answers and plain loops."""

import hashlib

import numpy as np
import pytest

from furrow import presets
from furrow.operators import encoders


def _columns(sample):
    return dict(enumerate(sample.features))


LABELS = presets.LABELS


def _by_loop(rows, seed=42, smoothing=10.0):
    """The definition, row by row: (id, level, label) -> smoothed shares among rows of earlier ids."""
    place = {i: hashlib.md5(f"{seed}:{i}".encode()).hexdigest() for i, _, _ in rows}
    out = []
    for i, level, label in rows:
        earlier = [y for j, other, y in rows if other == level and place[j] < place[i]]
        out.append((i, str(level), label, *[round((earlier.count(c) + smoothing / 3) / (len(earlier) + smoothing), 9)
                                            for c in LABELS]))
    return sorted(out)


def test_looked_up_encodings_equal_joined_ones(spark):
    fit = spark.createDataFrame([("a", "x", "Low"), ("a", None, "High"), (None, "x", "Low"), ("b", "y", "Medium")],
                                "soil string, crop string, Irrigation_Need string")
    rows = fit.unionByName(spark.createDataFrame([("a", "y", None), ("new", "x", None)], fit.schema))
    keys = [("soil",), ("soil", "crop")]
    tables = encoders.fit_target_encodings(fit, [(encoders.key_set_name(k), k, 10.0) for k in keys])
    joined = encoders.apply_target_encodings(rows, tables, keys)
    looked_up = encoders.look_up_encodings(rows, tables, keys)
    assert looked_up.columns == joined.columns
    assert sorted(map(str, looked_up.collect())) == sorted(map(str, joined.collect()))
