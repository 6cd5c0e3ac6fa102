"""Segment hash: published FNV-1 vectors, a plain-Python hash, composite and null keys."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadsmith.functions.segment_hash import fnv1_32, segment_of
from tests.brute import fnv1_utf16_low, segment

# Key text, its FNV-1 32 hash, and its segment among 6 and among 8.
VECTORS = [
    ("", 0x811C9DC5, 3, 5),
    ("a", 0x050C5D7E, 2, 6),
    ("foobar", 0x31F0B262, 4, 2),
    ("1", 0x050C5D2E, 0, 6),
    ("42", 0x1D76AA83, 1, 3),
    ("Привет", 0x979A0443, 3, 3),
    ("😀", 0x14769C86, 2, 6),
]


def test_published_vectors(spark):
    df = spark.createDataFrame([(k,) for k, *_ in VECTORS], "k string")
    rows = df.select("k", fnv1_32("k").alias("h"), segment_of("k", 6).alias("s6"), segment_of("k", 8).alias("s8"))
    got = {r["k"]: (r["h"], r["s6"], r["s8"]) for r in rows.collect()}
    for key, h, s6, s8 in VECTORS:
        assert got[key] == (h, s6, s8), key
        assert fnv1_utf16_low(key) == h


def test_null_hashes_as_empty_and_integers_as_decimal_text(spark):
    df = spark.createDataFrame([(None, 42), (None, None)], "k string, n bigint")
    rows = df.select(segment_of("k", 6).alias("a"), segment_of("n", 6).alias("b")).collect()
    assert rows[0]["a"] == 3 and rows[0]["b"] == 1
    assert rows[1]["b"] == 3


def test_composite_key_equals_concatenation(spark):
    df = spark.createDataFrame([("ST-01", 5000000000123), (None, 7), ("x", None)], "site string, dev bigint")
    rows = df.select(
        segment_of(["site", "dev"], 8).alias("c"),
        segment_of(F.concat(F.coalesce("site", F.lit("")), F.coalesce(F.col("dev").cast("string"), F.lit(""))), 8).alias("j"),
    ).collect()
    for r in rows:
        assert r["c"] == r["j"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_matches_plain_python(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r["s"] for r in df.select(segment_of("k", 7).alias("s")).collect()]
    assert got == [segment(k, 7) for k in keys]
