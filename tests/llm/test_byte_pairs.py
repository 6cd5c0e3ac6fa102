"""Byte-pair encoding against the tokenizers library, and decoding."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from loadsmith.llm.byte_pairs import Encoder, Merges, decode_tokens, encode_texts, merge_pairs, merge_side_by_side, token_digests


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _merge_plainly(symbols: list[int], ranks: dict, merged: list[int]) -> list[int]:
    """Look through all pairs for each merge."""
    while found := [(ranks[pair], k) for k, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]:
        rank, k = min(found)
        symbols = [*symbols[:k], merged[rank], *symbols[k + 2 :]]
    return symbols


def test_merges_equal_a_plain_search():
    dice = random.Random(5)
    pairs = [(a, b) for a in range(9) for b in range(9)]
    dice.shuffle(pairs)
    pairs, merged = pairs[:30], [dice.randrange(9) for _ in range(30)]
    merges, ranks = Merges(pairs, merged), {pair: rank for rank, pair in enumerate(pairs)}
    for size in (1, 2, 3, 9, 32):
        words = [[dice.randrange(9) for _ in range(dice.randint(max(1, size // 2), size))] for _ in range(200)]
        want = [_merge_plainly(w, ranks, merged) for w in words]
        assert [merge_pairs(w, merges) for w in words] == want
        assert [w.tolist() for w in merge_side_by_side(words, merges)] == want


def test_tokens_and_decoded_texts_equal_the_library(spark, vocabulary):
    dice = random.Random(6)
    mixed = ["".join(chr(dice.choice((dice.randrange(1, 0x250), dice.randrange(0x300, 0x370), dice.randrange(0x20, 0x7F), dice.randrange(0x400, 0xD7FF)))) for _ in range(300)) for _ in range(50)]
    texts = [
        None, "", " \n\t ", "Hello world, it's we'LL 'S", "<|endoftext|>x<|startoftext|>< |<|EndOfText|>", "a" * 50_000, " " * 1_000_000 + "x", "é ́e 한",
        "\U0001f600\U0001f469‍\U0001f467\xa0　y\x85q\x1cw\x00", "ΑΣ ΑΣ. Σ İ \xdf Ǆ \xbd １", "same", "same", *mixed,
    ]
    docs = spark.createDataFrame([(k, t, "other", 1) for k, t in enumerate(texts)], "doc_id long, text string, ids string, n_tokens int")
    decoded = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    found = {r.doc_id: r for r in decoded.collect()}
    digests = {r.doc_id: r for r in token_digests(decoded).collect()}
    library = Tokenizer.from_file(vocabulary)
    assert len(found) == len(digests) == len(texts)
    for k, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert found[k].ids == want and found[k].decoded == library.decode(want, skip_special_tokens=False)
        packed = b"".join(i.to_bytes(4, "little") for i in want)
        assert tuple(digests[k])[1:] == (len(want), sha256(packed).hexdigest(), sha256(found[k].decoded.encode()).hexdigest())
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


def test_other_vocabularies_are_refused(vocabulary):
    with pytest.raises(ValueError, match="ends of words"):
        Encoder(os.path.join(os.path.dirname(vocabulary), "byte_bpe_50k.json"))
