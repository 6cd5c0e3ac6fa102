"""DuckDB SQL fragments used by the jobs' reference SQL.

The segment hash in plain SQL: FNV-1 32 over the low byte of every UTF-16
code unit of the key's text (a code point above U+FFFF counts as its two
surrogate units), read as signed, non-negative remainder modulo n.
"""

from __future__ import annotations


def duck_segment(text_sql: str, n_sql: str) -> str:
    """SQL expression: segment in 0..n-1 of the text ``text_sql`` (null as '')."""
    t = f"coalesce(CAST({text_sql} AS VARCHAR), '')"
    units = (
        f"flatten(list_transform(range(1, length({t}) + 1), lambda i: CASE "
        f"WHEN unicode(substring({t}, i, 1)) > 65535 THEN "
        f"[(55296 + ((unicode(substring({t}, i, 1)) - 65536) >> 10)) & 255, "
        f"(56320 + ((unicode(substring({t}, i, 1)) - 65536) & 1023)) & 255] "
        f"ELSE [unicode(substring({t}, i, 1)) & 255] END))"
    )
    h = (
        f"list_reduce(list_prepend(CAST(2166136261 AS BIGINT), list_transform({units}, lambda x: CAST(x AS BIGINT))), "
        f"lambda acc, b: xor((acc * 16777619) & 4294967295, b))"
    )
    signed = f"(CASE WHEN {h} >= 2147483648 THEN {h} - 4294967296 ELSE {h} END)"
    return f"CAST((({signed} % ({n_sql})) + ({n_sql})) % ({n_sql}) AS INTEGER)"
