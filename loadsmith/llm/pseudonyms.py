"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A keyed Feistel network permutes each value within the valid values of its
format: a card number becomes another that passes its check digit, a date
another date.  The same value gets the same pseudonym everywhere, so documents
stay linked, and different values never collide.
"""

from __future__ import annotations

import datetime
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.session import read_table

ROUNDS = 8
KINDS = ("card", "phone", "ip", "date", "email")
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # 1900 to 2099


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Map ``value`` to another number below ``size``, one to one for each key and kind.

    Halves of the number's bits take turns in masking each other; a result
    outside the range goes through again until it falls inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for round_ in range(ROUNDS):
            block = right.to_bytes(half // 8 + 1, "big")
            digest = blake2b(block, key=key, person=kind.encode(), salt=bytes([round_]), digest_size=max(8, half // 8 + 1)).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _check_digit(digits: str) -> int:
    """The digit that completes a card number (Luhn)."""
    doubled = (int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits)))
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _refill(layout: str, digits: str) -> str:
    """Put digits in the places of the layout's digits."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in layout)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if _check_digit(digits[:-1]) != int(digits[-1]):
        return None
    n = len(digits) - 2  # the first digit names the kind of issuer and stays
    body = digits[0] + str(permute(int(digits[1:-1]), 10**n, key, f"card{n}")).zfill(n)
    return _refill(text, f"{body}{_check_digit(body)}")


def _phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    country, area, exchange, line = digits[:-10], int(digits[-10:-7]), int(digits[-7:-4]), int(digits[-4:])
    if area < 200 or exchange < 200:
        return None
    rest, line = divmod(permute(((area - 200) * 800 + exchange - 200) * 10_000 + line, 6_400_000_000, key, "phone"), 10_000)
    return _refill(text, f"{country}{rest // 800 + 200}{rest % 800 + 200}{line:04}")


def _ip(text: str, key: bytes) -> str | None:
    octets = [int(x) for x in text.split(".")]
    if max(octets) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(octets), "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    """Permute a date; the month comes first only where the day can't.

    Days up to the 12th and later ones are permuted among themselves, so a
    pseudonym reads in the order of its original, and a date has the same one
    in every layout.
    """
    for layout in ("%Y-%m-%d",) if text[4] == "-" else (f"%d{text[2]}%m{text[2]}%Y", f"%m{text[2]}%d{text[2]}%Y"):
        try:
            old = datetime.datetime.strptime(text, layout)
        except ValueError:
            continue
        day = old.toordinal() - _FIRST_DAY
        while 0 <= day < _DAYS:
            day = permute(day, _DAYS, key, "date")
            new = datetime.date.fromordinal(day + _FIRST_DAY)
            if (new.day > 12) == (old.day > 12):
                return new.strftime(layout)
    return None


def _email(text: str, key: bytes) -> str:
    """Permute the name before the @; letters stay letters and digits stay digits."""
    name, at, host = text.partition("@")
    sets = ["0123456789" if c.isdigit() else "abcdefghijklmnopqrstuvwxyz" if c.isalpha() else "" for c in name.lower()]
    value = size = 0
    for c, s in zip(name.lower(), sets):
        if s:
            value, size = value * len(s) + s.index(c), (size or 1) * len(s)
    if size:
        shape = blake2b("".join(c if not s else s[0] for c, s in zip(name, sets)).encode(), digest_size=6).hexdigest()
        value = permute(value, size, key, f"mail{shape}")
    out = []
    for c, s in zip(reversed(name), reversed(sets)):
        if s:
            value, k = divmod(value, len(s))
            c = s[k]
        out.append(c)
    return "".join(reversed(out)) + at + host


_RUN = re.compile(r"(?:\+|\(?[0-9])[0-9 ().:/-]{5,}[0-9]")
_NUMBER = re.compile(
    r"(?P<phone>(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9]))"
    r"|(?P<date>(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./])[0-9]{2}\3[0-9]{4})(?![0-9]))"
    r"|(?P<ip>(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9]))"
    r"|(?P<card>(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9]))"
)
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A mailbox name has at most 64 characters.
_NAME = re.compile(r"[A-Za-z0-9._%+-]{1,64}$")
_PERMUTE: dict[str, Callable[[str, bytes], str | None]] = {"card": _card, "phone": _phone, "ip": _ip, "date": _date, "email": _email}


def replace_values(text: str, pseudonym: Callable[[str, str], str | None]) -> tuple[str, dict[str, int]]:
    """Replace every valid value of a text; returns the text and the counts by kind."""
    found = []
    for host in _HOST.finditer(text):
        if name := _NAME.search(text[max(0, host.start() - 64) : host.start()]):
            found.append((host.start() - len(name[0]), host.end(), "email"))
    for run in _RUN.finditer(text):
        found += [(m.start(), m.end(), m.lastgroup) for m in _NUMBER.finditer(text, run.start(), run.end())]
    out, last, counts = [], 0, dict.fromkeys(KINDS, 0)
    for start, end, kind in sorted(found):
        if start >= last and (new := pseudonym(kind, text[start:end])) is not None:
            out += (text[last:start], new)
            last = end
            counts[kind] += 1
    return "".join((*out, text[last:])) if out else text, counts


def pseudonymise(docs: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Replace personal values in every text by pseudonyms.

    Covers payment cards with a valid check digit, North American phone
    numbers with or without their country code, IPv4 addresses, dates from 1900 to 2099, and the names of e-mail
    addresses.  Anything that isn't valid in its format stays as it is.
    Returns one row per input row: ``doc_id``, ``text`` and ``n_card``,
    ``n_phone``, ``n_ip``, ``n_date``, ``n_email``.

    A null text stays null.  ``key`` has 1 to 64 bytes; who knows it can undo
    the pseudonyms.  Extra columns are ignored.
    """
    names = ["doc_id", "text", *(f"n_{k}" for k in KINDS)]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pseudonym = lru_cache(maxsize=100_000)(lambda kind, value: _PERMUTE[kind](value, key))
        for batch in batches:
            texts, counts = [], []
            for text in batch.column(1):
                text, found = replace_values(text.as_py() or "", pseudonym) if text.is_valid else (None, dict.fromkeys(KINDS, 0))
                texts.append(text)
                counts.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), *(pa.array([c[k] for c in counts], pa.int64()) for k in KINDS)], names)

    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return rows.mapInArrow(replace, "doc_id long, text string, " + ", ".join(f"n_{k} long" for k in KINDS))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal values replaced.

    The key comes from ``spark.loadsmith.pseudonym.key``.  Without it each run
    draws its own: values are linked within the result, but not across runs.
    """
    key = spark.conf.get("spark.loadsmith.pseudonym.key", None)
    return pseudonymise(read_table(spark, data_dir, "documents"), key.encode() if key else secrets.token_bytes(32))
