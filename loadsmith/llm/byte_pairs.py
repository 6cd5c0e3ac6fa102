"""Byte-pair encoding of whole texts, and decoding.

A word starts as one symbol per byte, and the pair that the vocabulary ranks
lowest is merged, the leftmost first, until no pair of neighbours can be.  A
segment tree over the pairs keeps the next merge at its root: a merge changes
three leaves and the nodes above them, so a word of n bytes takes n log n steps,
and a text without any white space is no special case.  The trees of short words
are arrays, which are worked on side by side.

For vocabularies that drop white space and mark the ends of words, in the JSON
format of the tokenizers library.  Stretches of text between white space are
then independent of each other, and each one is encoded once per task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadsmith.session import read_table

#: Characters of the words and stretches of text whose tokens a task remembers.
REMEMBERED = 1 << 22
#: Texts are encoded in runs of about this many characters; a longer text is a run of its own.
RUN = 1 << 19
#: Texts are decoded in runs of about this many tokens.
RUN_TOKENS = 1 << 18
#: Words of up to this many symbols are merged side by side.
SHORT = 32
#: Larger than any rank and place in a segment tree: the pair can't be merged.
_NEVER = 1 << 62
_PLACE = (1 << 32) - 1
_SYMBOLS = 1 << 31


class Merges:
    """The pairs of symbols that can be merged, by rank."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]):
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.merged = np.array([*merged, -1])
        keys = np.array([a * _SYMBOLS + b for a, b in self.ranks] or [-1])
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._rank = np.array([*self.ranks.values()] or [-1])[self._order]

    def leaf(self, left: int, a: int, b: int) -> int:
        """What a segment tree holds for the pair (a, b) whose first symbol is at ``left``."""
        rank = self.ranks.get((a, b))
        return _NEVER if rank is None else rank << 32 | left

    def leaves(self, left: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """:meth:`leaf` for many pairs; there is none where a symbol is negative."""
        wanted = np.where((a < 0) | (b < 0), -2, a * _SYMBOLS + b)
        at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        return np.where(self._keys[at] == wanted, self._rank[at] << 32 | left, _NEVER)


def merge_pairs(symbols: list[int], merges: Merges) -> list[int]:
    """Merge the leftmost pair of the lowest rank, again and again, until no pair has a rank."""
    pairs = len(symbols) - 1
    if pairs < 1:
        return symbols
    symbols = list(symbols)
    # Leaf ``pairs + k`` is the pair that starts at symbol k; every other node is the least of its two.
    tree = [_NEVER] * pairs + [merges.leaf(k, symbols[k], symbols[k + 1]) for k in range(pairs)]
    for node in range(pairs - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(place: int, value: int) -> None:
        node = place + pairs
        tree[node] = value
        while node > 1:
            node >>= 1
            value = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == value:
                break
            tree[node] = value

    after, before = list(range(1, pairs + 2)), list(range(-1, pairs))
    while (least := tree[1]) != _NEVER:
        left = least & _PLACE
        gone = after[left]
        symbols[left], symbols[gone] = int(merges.merged[least >> 32]), -1
        right = after[left] = after[gone]
        if gone < pairs:
            update(gone, _NEVER)
        if right <= pairs:
            before[right] = left
            update(left, merges.leaf(left, symbols[left], symbols[right]))
        else:
            update(left, _NEVER)
        if before[left] >= 0:
            update(before[left], merges.leaf(before[left], symbols[before[left]], symbols[left]))
    return [s for s in symbols if s >= 0]


def merge_side_by_side(words: list[list[int]], merges: Merges) -> list[np.ndarray]:
    """:func:`merge_pairs` for many short words at once: one merge in each of them per step."""
    sizes = np.array([len(w) for w in words])
    pairs = 1 << max(int(sizes.max()) - 2, 0).bit_length()  # leaves of every tree
    symbols = np.full((len(words), pairs + 2), -1)
    symbols[np.arange(pairs + 2) < sizes[:, None]] = np.concatenate(words)
    places = np.arange(pairs)
    tree = np.full((len(words), 2 * pairs), _NEVER)
    tree[:, pairs:] = merges.leaves(places, symbols[:, :pairs], symbols[:, 1 : pairs + 1])
    for first in (1 << level for level in reversed(range(pairs.bit_length() - 1))):
        tree[:, first : 2 * first] = np.minimum(tree[:, 2 * first : 4 * first : 2], tree[:, 2 * first + 1 : 4 * first : 2])
    # The last column stands for what is beyond either end of a word.
    beyond = pairs + 1
    after = np.minimum(np.arange(1, pairs + 3), beyond) * np.ones((len(words), 1), dtype=int)
    before = np.where(np.arange(pairs + 2) > 0, np.arange(-1, pairs + 1), beyond) * np.ones((len(words), 1), dtype=int)
    open_ = np.flatnonzero(tree[:, 1] != _NEVER)
    while len(open_):
        least = tree[open_, 1]
        left = least & _PLACE
        gone = after[open_, left]
        right, last = after[open_, gone], before[open_, left]
        symbols[open_, left], symbols[open_, gone] = merges.merged[least >> 32], -1
        after[open_, left], before[open_, right] = right, left
        here = symbols[open_, left]
        # A leaf that doesn't exist is left as it is by writing the merged pair's leaf twice.
        follows, leads = merges.leaves(left, here, symbols[open_, right]), merges.leaves(last, symbols[open_, last], here)
        node = np.stack((np.where(gone < pairs, gone, left), np.where(last < pairs, last, left), left), axis=1) + pairs
        value = np.stack((np.where(gone < pairs, _NEVER, follows), np.where(last < pairs, leads, follows), follows), axis=1)
        rows = open_[:, None]
        tree[rows, node] = value
        for _ in range(pairs.bit_length() - 1):
            node >>= 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        open_ = open_[tree[open_, 1] != _NEVER]
    kept = symbols >= 0
    return np.split(symbols[kept], np.cumsum(kept.sum(axis=1))[:-1])


class Encoder:
    """A vocabulary file's rules: how text is split into words, which pairs merge, and its special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        tokenizer, model = Tokenizer.from_file(path), spec["model"]
        self.normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.end = model["end_of_word_suffix"]
        if not self.end or [word for word, _ in self.split(self.normalise(" A \n b "))] != ["a", "b"]:
            raise ValueError(f"{path} doesn't mark the ends of words, keeps capitals or doesn't drop white space")
        self.vocabulary: dict[str, int] = model["vocab"]
        pairs = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        self.merges = Merges([(self.vocabulary[a], self.vocabulary[b]) for a, b in pairs], [self.vocabulary[a + b] for a, b in pairs])
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.specials = re.compile("|".join(f"({re.escape(name)})" for name in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.words: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}
        self.remembered = 0

    def _learn_words(self, words: set[str]) -> None:
        """Encode words, which have one character for each of their bytes."""
        by_size: dict[int, list[str]] = {}
        for word in words:
            by_size.setdefault(min(len(word) - 1, SHORT).bit_length(), []).append(word)
        symbols = lambda word: [self.vocabulary[c] for c in word[:-1]] + [self.vocabulary[word[-1] + self.end]]
        for group in by_size.values():
            if len(group[0]) > SHORT:
                tokens = [np.array(merge_pairs(symbols(word), self.merges)) for word in group]
            else:
                tokens = merge_side_by_side([symbols(word) for word in group], self.merges)
            self.words |= {word: ids.astype("<i4").tobytes() for word, ids in zip(group, tokens)}

    def _learn(self, stretches: list[str]) -> None:
        """Encode stretches of text without white space.  A special token's name in one is that token."""
        parts = [(k, part) for k, text in enumerate(stretches) for part in self.specials.split(text) if part]
        plain = [part for _, part in parts if part not in self.special]
        normal = [part.lower() if part.isascii() else self.normalise(part) for part in plain]
        starts = np.cumsum([0, *(len(part) + 1 for part in normal)])
        words = self.split(" ".join(normal))
        self._learn_words({word for word, _ in words}.difference(self.words))
        of = np.searchsorted(starts, [start for _, (start, _) in words], "right") - 1
        ends = np.searchsorted(of, np.arange(len(plain)), "right").tolist()
        tokens = [b"".join([self.words[word] for word, _ in words[a:b]]) for a, b in zip([0, *ends], ends)]
        found, next_ = [b""] * len(stretches), iter(tokens)
        for k, part in parts:
            found[k] += np.int32(self.special[part]).tobytes() if part in self.special else next(next_)
        self.stretches |= zip(stretches, found)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The tokens of each text, 32 bits each."""
        if self.remembered > REMEMBERED:
            self.words, self.stretches, self.remembered = {}, {}, 0
        parts = [re.findall(r"[^ \t-\r]+", text) for text in texts]
        if unknown := list(set().union(*parts).difference(self.stretches)):
            self._learn(unknown)
            self.remembered += sum(map(len, unknown))
        return [b"".join(map(self.stretches.__getitem__, p)) for p in parts]


@lru_cache(maxsize=1)
def _encoder(name: str) -> Encoder:
    return Encoder(SparkFiles.get(name))


@lru_cache(maxsize=1)
def _token_names(name: str) -> pa.Array:
    """The name of every token, by its id."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        spec = json.load(file)
    known = spec["model"]["vocab"] | {token["content"]: token["id"] for token in spec["added_tokens"]}
    return pa.array(sorted(known, key=known.__getitem__), pa.string())


def _shared(records: DataFrame, vocabulary: str) -> str:
    records.sparkSession.sparkContext.addFile(vocabulary)
    return os.path.basename(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The tokens of every text: (doc_id, ids), one row per input row.

    ``vocabulary`` is the path of a file that every executor gets a copy of.
    A null or empty text, or one of white space alone, has no tokens.
    Repeated rows each give theirs, extra columns are ignored, and an empty
    table gives an empty result.
    """
    name = _shared(docs, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            ends = np.cumsum(pc.utf8_length(batch.column(1)).fill_null(0).to_numpy())
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + RUN, "right")))
                tokens = encoder.encode([text or "" for text in batch.column(1).slice(first, last - first).to_pylist()])
                offsets = np.cumsum([0, *(len(t) // 4 for t in tokens)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(tokens), dtype=np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), ids], ["doc_id", "ids"])
                first = last

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add the text (``decoded``) of each row's ``ids``: the tokens' names, with a space between.

    That is how a vocabulary file without a decoder of its own is read: word
    ends stay marked, and special tokens are kept.  Null or no ids give an
    empty text; an id that the vocabulary lacks is an error.
    """
    name = _shared(encoded, vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _token_names(name)
        for batch in batches:
            ids = batch.column(1)
            ends = np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())))
            tokens, first = ids.flatten(), 0
            while first < len(ids):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + RUN_TOKENS, "right")) - 1)
                named = names.take(tokens.slice(ends[first], ends[last] - ends[first]))
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array((ends[first : last + 1] - ends[first]).astype(np.int32)), named), " ")
                yield pa.RecordBatch.from_arrays([*(c.slice(first, last - first) for c in batch.columns), texts], ["doc_id", "ids", "decoded"])
                first = last

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def token_digests(decoded: DataFrame) -> DataFrame:
    """Of each row: n_tokens, and SHA-256 of its ids (little-endian, 32 bits each) and of its decoded text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(1), batch.column(2)
            tokens = ids.flatten().to_numpy().astype("<u4", copy=False)
            ends = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(ends).astype(np.int64)),
                    pa.array([sha256(tokens[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])], pa.string()),
                    pa.array([sha256(t.as_buffer()).hexdigest() for t in texts], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return decoded.select("doc_id", "ids", "decoded").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its number of tokens, and digests of them and of the text they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    return token_digests(decode_tokens(encoded, vocabulary))
