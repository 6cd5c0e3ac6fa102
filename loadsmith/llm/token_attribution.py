"""Token counts of the parts of a record, from one encoding of the whole.

A training record is encoded once, as it will be trained on.  The tokens of a
byte-level vocabulary tile the record, so their lengths give their spans, and
the parts' spans are joined to them by binary search.  Encoding the parts one
by one would give other tokens at every seam.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.session import read_table

#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the splitter would search for too long.  It is one piece but for its last character before a word.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")
#: Who gets a token that crosses a boundary: the part with its first character,
#: the part with its middle, or each part by its share of the token's characters.
RULES = ("first", "middle", "share")


@lru_cache(maxsize=1)
def _encoder(name: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    with open(SparkFiles.get(name), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    splitting, whole = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for pattern in (SPLIT, r"[\s\S]+"))
    return splitting, whole, sizes


def encode(text: str, splitting: tiktoken.Encoding, whole: tiktoken.Encoding) -> np.ndarray:
    """Tokens of a text; long white space is encoded apart, as the one piece that it is."""
    parts, done = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        parts += [splitting.encode_to_numpy(text[done : space.start()], disallowed_special=()), whole.encode_to_numpy(text[space.start() : end], disallowed_special=())]
        done = end
    return np.concatenate([*parts, splitting.encode_to_numpy(text[done:], disallowed_special=())])


def token_bounds(text: str, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Character positions between tokens, from 0 to the length of the text.

    A boundary inside a character is given as a fraction of it.
    """
    ends = np.concatenate(([0], np.cumsum(sizes[tokens])))
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    if len(data) == len(text):
        return ends.astype(float)
    starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    return np.interp(ends, starts, np.arange(len(starts)))


def attribute(bounds: np.ndarray, start: np.ndarray, end: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each part [start, end), and how many of its tokens cross one of its ends."""
    if rule == "share":
        places = np.arange(len(bounds))
        tokens = np.interp(end, bounds, places) - np.interp(start, bounds, places)
    else:
        marks = np.floor(bounds[:-1]) if rule == "first" else (bounds[:-1] + bounds[1:]) / 2
        tokens = (np.searchsorted(marks, end) - np.searchsorted(marks, start)).astype(float)
    inside = lambda at: (bounds[np.minimum(np.searchsorted(bounds, at), len(bounds) - 1)] != at) & (at < bounds[-1])
    return np.where(end > start, tokens, 0.0), np.where(end > start, inside(start).astype(int) + inside(end), 0)


def tokens_by_part(records: DataFrame, vocabulary: str, rule: str = "first", id_column: str = "doc_id", text_column: str = "text", parts_column: str = "parts") -> DataFrame:
    """Count the tokens of each part of each record: (id, part, chars, tokens, crossing).

    ``parts_column`` is an array of (part, start, end), in characters; parts
    may leave gaps, overlap or be empty.  ``vocabulary`` is the path of a
    byte-level rank file, which every executor gets a copy of.  ``tokens`` is
    whole under "first" and "middle", and may be a fraction under "share";
    under each rule, parts that tile a record add up to its tokens.

    A null text counts as empty: its parts have no tokens.  Ends beyond the
    text are cut.  A record with null or no parts gives no rows.  Repeated
    rows each give theirs; extra columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {RULES}, not {rule!r}")
    records.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitting, whole, sizes = _encoder(name)
        for batch in batches:
            held, rows = [], []
            for row, (text, parts) in enumerate(zip(batch.column(1), batch.column(2))):
                parts = [p for p in parts.as_py() or () if p]
                if parts:
                    text = text.as_py() or ""
                    start, end = (np.clip([p[k] or 0 for p in parts], 0, len(text)) for k in ("start", "end"))
                    tokens, crossing = attribute(token_bounds(text, encode(text, splitting, whole), sizes), start, end, rule)
                    held.append(([p["part"] for p in parts], np.maximum(end - start, 0), tokens, crossing))
                    rows += [row] * len(parts)
            if rows:
                part, chars, tokens, crossing = zip(*held)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array([p for ps in part for p in ps], pa.string()), *(pa.array(np.concatenate(x)) for x in (chars, tokens, crossing))],
                    ["doc_id", "part", "chars", "tokens", "crossing"],
                )

    rows = records.select(F.col(id_column).cast("long"), F.col(text_column), F.col(parts_column))
    return rows.mapInArrow(count, "doc_id long, part string, chars long, tokens double, crossing long")


def join_fields(fields: list[str], between: str = " ") -> tuple[Column, Column]:
    """One text of several columns, and the part each takes; null columns are empty parts."""
    values = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields]
    parts, start = [], F.lit(0)
    for name, value in zip(fields, values):
        end = start + F.length(value)
        parts.append(F.struct(F.lit(name).alias("part"), start.alias("start"), end.alias("end")))
        start = end + len(between)
    return F.concat_ws(between, *values), F.array(*parts)


def document_tokens_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the tokens that its source, language and text take up in a training record."""
    record, parts = join_fields(["source", "lang", "text"])
    docs = read_table(spark, data_dir, "documents").select("doc_id", record.alias("text"), parts.alias("parts"))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return tokens_by_part(docs, vocabulary, "middle")  # a space before a word is part of its token
