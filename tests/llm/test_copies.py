"""Exact and near copies against brute force on small, odd tables."""

from __future__ import annotations

import random
import re
import string
import tracemalloc

import pytest

from loadsmith.llm import near_copies as near_copies_module
from loadsmith.llm.exact_copies import TextTrie, exact_copies
from loadsmith.llm.near_copies import near_copies

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _documents(spark, rows):
    # ``kept``, ``node`` and ``component`` clash with names used inside the operators.
    schema = "doc_id long, text string, kept string, node int, component int"
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], schema)


def _edited(words: list[str], edits: int, dice: random.Random) -> list[str]:
    words = list(words)
    for k in dice.sample(range(len(words)), edits):
        words[k] = f"new{dice.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Made-up texts: empty, null, repeated, upper case, very long, and many near copies of one."""
    dice = random.Random(5)
    word = lambda: "".join(dice.choices("aeioulnrst", k=5))
    base = [word() for _ in range(120)]
    out = [None, "", "", "One", "ONE", "onE two", "é É", "É é", " \t\n", "a b c d", "a  b\nc d", "x" * 300_000]
    out += [" ".join(_edited(base, k % 9, dice)) for k in range(150)]
    out += [" ".join(base).upper()] * 3 + [" ".join(word() for _ in range(40_000))] * 2
    out += [" ".join(word() for _ in range(60)) for _ in range(60)]
    dice.shuffle(out)
    return list(enumerate(out, 100))


def test_trie_knows_its_memory_and_leaves_it_by_subtrees():
    dice, given = random.Random(3), {}
    tracemalloc.start()
    trie = TextTrie()
    for k in range(100_000):
        text = b"{" + dice.randbytes(19)
        trie.terminal(text).owner = [k + 10**6, (k + 10**7, k + 10**8), 1]
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert taken < trie.held < 3 * taken
    half = trie.held // 2
    given = dict(trie.spill(half))
    assert 0.9 * half < trie.held <= half and 40_000 < len(given) < 60_000
    rest = dict(trie.spill())
    assert len(given) + len(rest) == 100_000 and given.keys().isdisjoint(rest)
    assert all(len(text) == 20 for text in rest) and not list(trie.spill())


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("trie_bytes", [1, 20_000, 64 << 20])
def test_exact_copies_match_grouping_by_text(spark, texts, keep, trie_bytes):
    groups: dict[str, list[int]] = {}
    for i, t in texts:
        groups.setdefault((t or "").translate(_LOWER), []).append(i)
    pick = min if keep == "smallest" else max
    want = {i: (pick(g), len(g), i == pick(g)) for g in groups.values() for i in g}
    found = exact_copies(_documents(spark, texts).repartition(5), keep=keep, trie_bytes=trie_bytes).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == want


def test_one_of_repeated_rows_and_rows_without_id_stays(spark):
    found = exact_copies(_documents(spark, [(1, "a"), (1, "A"), (None, "a"), (None, "b"), (None, "b")])).collect()
    assert len(found) == 5 and sum(r.kept for r in found) == 2
    assert all(r.doc_id == 1 for r in found if r.kept and r.keep_id)


def test_empty_table(spark):
    assert exact_copies(_documents(spark, [])).count() == 0
    assert near_copies(_documents(spark, [])).count() == 0


@pytest.mark.parametrize("block", [near_copies_module.BLOCK, 3])
def test_near_copies_match_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(near_copies_module, "BLOCK", block)
    sets = {}
    for i, t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(_LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    label = {i: i for i in sets}

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j]:
                common = len(sets[i] & sets[j])
                if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                    a, b = sorted((root(i), root(j)))
                    label[b] = a
    found = near_copies(_documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_near_copies_without_ids(spark):
    text = " ".join(string.ascii_lowercase)
    found = near_copies(_documents(spark, [(None, text), (7, text + " z"), (9, text), (None, "alone")])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found if r.component_id) == [(0, 7, False), (7, 7, True), (9, 7, False)]
    assert [r.kept for r in found if r.component_id is None] == [True]


def test_near_copies_that_share_an_id(spark):
    one, other = " ".join(string.ascii_lowercase), " ".join(string.digits * 3)
    rows = [(7, one), (7, other), (9, other), (9, one), (8, other + " z"), (3, one + " z"), (5, "alone")]
    found = near_copies(_documents(spark, rows).repartition(3)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (5, 5), (7, 3), (7, 7), (8, 7), (9, 3), (9, 7)]
