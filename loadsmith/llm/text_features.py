"""Numbers that describe the shape of a text, computed for many rows at once."""

from __future__ import annotations

import numpy as np

from loadsmith.llm.word_hashes import BETWEEN_SPACES, Words, hash_shingles, hash_words

#: In the order of the columns of ``shape_features``.
NAMES = (
    "log_words", "upper", "digits", "sentence_marks", "other_marks", "non_ascii", "word_length", "words_per_line",
    "distinct_words", "top_word", "repeated_next", "distinct_pairs", "distinct_lines", "top_line", "bare_words", "marked_words",
)

_IS = np.zeros((5, 256), dtype=bool)
_IS[0, 65:91] = True
_IS[1, 48:58] = True
_IS[2, [ord(c) for c in ".,;:?'"]] = True
_IS[3, 33:127] = True
_IS[3, [*range(65, 91), *range(97, 123), *range(48, 58), *(ord(c) for c in ".,;:?'")]] = False
_IS[4, 128:] = True

_LINES = np.ones(256, dtype=bool)
_LINES[0x0A] = False


def _per_row(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum a flag per word or byte over each row's range."""
    sums = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
    return sums[first[1:]] - sums[first[:-1]]


def _distinct_and_top(items: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the number of different items and the count of the commonest."""
    n = len(items.first) - 1
    row = np.repeat(np.arange(n, dtype=np.uint64), np.diff(items.first))
    ordered = np.sort((row << np.uint64(44)) | (items.hashes >> np.uint64(20)))
    if not len(ordered):
        return np.zeros(n), np.zeros(n)
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    owner = (ordered[starts] >> np.uint64(44)).astype(np.int64)
    top = np.zeros(n)
    np.maximum.at(top, owner, np.diff(np.append(starts, len(ordered))))
    return np.bincount(owner, minlength=n), top


def shape_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Features of a run of texts, one row each; an empty text has only zeros."""
    size = np.diff(offsets)
    letters = np.maximum(size, 1)
    upper, digits, sentence, other, wide = (_per_row(kind[data], offsets) for kind in _IS)
    words = hash_words(data, offsets, BETWEEN_SPACES)
    lines = hash_words(data, offsets, _LINES)
    pairs = hash_shingles(words, 2)
    counts, n_lines, n_pairs = np.diff(words.first), np.diff(lines.first), np.diff(pairs.first)
    some = np.maximum(counts, 1)
    distinct, top = _distinct_and_top(words)
    distinct_lines, top_line = _distinct_and_top(lines)
    distinct_pairs, _ = _distinct_and_top(pairs)
    same = np.zeros(len(words.hashes), dtype=bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    inside = BETWEEN_SPACES[data]
    last = np.zeros(len(data), dtype=bool)  # last byte of a word
    last[:-1] = inside[:-1] & ~inside[1:]
    marks = _IS[3][data]
    bare = marks & last
    bare[1:] &= ~inside[:-1]  # a word that is a single mark
    return np.column_stack(
        (
            np.log1p(counts), upper / letters, digits / letters, sentence / some, other / some, wide / letters,
            size / some, counts / np.maximum(n_lines, 1), distinct / some, top / some, _per_row(same, words.first) / some,
            distinct_pairs / np.maximum(n_pairs, 1), distinct_lines / np.maximum(n_lines, 1), top_line / np.maximum(n_lines, 1),
            _per_row(bare, offsets) / some, _per_row(marks & last, offsets) / some,
        )
    ).astype(np.float32)
