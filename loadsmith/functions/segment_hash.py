"""Warehouse segment hash as Spark column expressions.

A distributed warehouse stores each row on the segment its distribution key
hashes to.  The hash is 32-bit FNV-1 over the key's text, taken one UTF-16
code unit at a time:

* the key is rendered as text (integers as decimal digits, a null as ``''``);
  a composite key continues the hash over each field's text in order, which
  equals hashing the concatenated texts;
* start from the FNV offset basis 2166136261;
* for every UTF-16 code unit multiply by the FNV prime 16777619 modulo 2**32,
  then XOR the unit's low byte (FNV-1 order: multiply first);
* read the 32-bit result as a signed integer and take its non-negative
  remainder modulo the segment count.

Everything stays inside the JVM: the UTF-16 bytes come from ``encode``, the
low byte of each unit from a regular expression over their hex form, and the
fold is an ``aggregate`` over 64-bit integers, which cannot overflow because
the state stays below 2**32 before each multiplication.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# FNV-1 32-bit parameters: offset basis, prime and the 32-bit mask.
FNV_OFFSET_BASIS = 2166136261
FNV_PRIME = 16777619
MASK_32 = 4294967295


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(*cols: Column | str) -> Column:
    """The text the hash reads: each field as text, nulls as ``''``, concatenated."""
    parts = [F.coalesce(_as_col(c).cast("string"), F.lit("")) for c in cols]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def fnv1_32(*cols: Column | str) -> Column:
    """Unsigned 32-bit FNV-1 hash (as bigint) of the key's UTF-16 code units."""
    text = key_text(*cols)
    low_bytes = F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit("..(..)"), 1)
    return F.aggregate(
        low_bytes,
        F.lit(FNV_OFFSET_BASIS).cast("bigint"),
        lambda h, b: ((h * F.lit(FNV_PRIME)).bitwiseAND(F.lit(MASK_32))).bitwiseXOR(
            F.conv(b, 16, 10).cast("bigint")
        ),
    )


def signed_32(h: Column) -> Column:
    """Reinterpret an unsigned 32-bit value held in a bigint as signed."""
    return (h.bitwiseXOR(F.lit(2147483648))) - F.lit(2147483648)


def segment_of(cols: list[Column | str] | Column | str, n_segments: int | Column) -> Column:
    """Segment id in ``0..n_segments-1`` for a (possibly composite) key."""
    if not isinstance(cols, (list, tuple)):
        cols = [cols]
    n = n_segments if isinstance(n_segments, Column) else F.lit(int(n_segments))
    return F.pmod(signed_32(fnv1_32(*cols)), n.cast("bigint")).cast("int")
