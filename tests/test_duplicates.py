"""Exact repeated rows through fingerprints."""

from __future__ import annotations

from sentinela.operators.duplicates import repeated_rows


def test_repeats_and_fingerprint_collisions(spark):
    # (None, "a") and ("a", None) hash alike, since NULL leaves the hash
    # unchanged: they reach the exact grouping and stay apart.
    rows = [(None, "a"), ("a", None), ("x", "y"), ("x", "y"), ("x", "y"), (None, None), (None, None),
            ("z", "w")]
    df = spark.createDataFrame(rows, "p string, q string")
    got = sorted(((r.p or "", r.q or "", r.copies) for r in repeated_rows(df).collect()))
    assert got == [("", "", 2), ("x", "y", 3)]
