"""Plain-Python versions of the library's rules, used to check the Spark jobs."""

from __future__ import annotations

import math
import struct

import numpy as np


def fnv1_utf16_low(text: str) -> int:
    """FNV-1 32 over the low byte of each UTF-16 code unit of ``text``."""
    h = 2166136261
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 16777619) % (1 << 32)
        h ^= data[i + 1]
    return h


def segment(text: str | None, n: int) -> int:
    h = fnv1_utf16_low(text or "")
    signed = h - (1 << 32) if h >= (1 << 31) else h
    return signed % n


def _java_style(digits_repr: str) -> str:
    """Java's Double.toString layout for a shortest-repr decimal string."""
    if digits_repr in ("nan",):
        return "NaN"
    if digits_repr in ("inf", "-inf"):
        return "Infinity" if digits_repr == "inf" else "-Infinity"
    x = float(digits_repr)
    neg = digits_repr.startswith("-")
    body = digits_repr.lstrip("-")
    if x == 0:
        return "-0.0" if neg else "0.0"
    # Decompose into digits and exponent.
    if "e" in body:
        mant, exp = body.split("e")
        exp = int(exp)
    else:
        mant, exp = body, 0
    if "." in mant:
        ip, fp = mant.split(".")
    else:
        ip, fp = mant, ""
    digits = (ip + fp).lstrip("0")
    lead_zeros = len(ip + fp) - len((ip + fp).lstrip("0"))
    point = len(ip) + exp - lead_zeros  # position of decimal point relative to digits
    digits = digits.rstrip("0") or "0"
    sci_exp = point - 1
    a = abs(x)
    if 1e-3 <= a < 1e7:
        if point <= 0:
            s = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            s = digits + "0" * (point - len(digits)) + ".0"
        else:
            s = digits[:point] + "." + digits[point:]
    else:
        frac = digits[1:] or "0"
        s = f"{digits[0]}.{frac}E{sci_exp}"
    return ("-" if neg else "") + s


def double_text(x: float) -> str:
    if math.isnan(x):
        return "NaN"
    return _java_style(repr(float(x)))


def float_text(x: float) -> str:
    f = np.float32(x)
    if np.isnan(f):
        return "NaN"
    if np.isinf(f):
        return "Infinity" if f > 0 else "-Infinity"
    return _java_style(np.format_float_scientific(f, unique=True))


def copy_escape(v: str | None) -> str:
    if v is None:
        return "NULL"
    if v == "NULL":
        return "\\NULL"
    return v.replace("\\", "\\\\").replace(";", "\\;").replace("\n", "\\n").replace("\r", "\\r")


def copy_fields(line: str) -> list[str] | None:
    """Split a line at unescaped ';' and undo escapes; None when the line is malformed."""
    fields, cur, i, raw = [], [], 0, []
    while i < len(line):
        c = line[i]
        if c == "\\":
            if i + 1 >= len(line):
                return None
            nxt = line[i + 1]
            cur.append({"n": "\n", "r": "\r", "t": "\t"}.get(nxt, nxt))
            raw.append(c + nxt)
            i += 2
            continue
        if c == ";":
            fields.append(("".join(cur), "".join(raw)))
            cur, raw = [], []
        else:
            cur.append(c)
            raw.append(c)
        i += 1
    fields.append(("".join(cur), "".join(raw)))
    return [None if r == "NULL" else v for v, r in fields]


def float32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]
