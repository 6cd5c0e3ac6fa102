"""Comparison of sources by their words, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from loadsmith.llm.source_divergence import source_divergence

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def _compared(rows: list[tuple], min_docs: int, top: int) -> list[tuple]:
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in [[x or "" for x in r] for r in rows]:
        words = re.findall(TERM, text.translate(LOWER))
        held[lang].update(set(words))
        counts[lang, source].update(words)
        counts[lang, None].update(words)
    out = []
    for lang in held:
        kept = [w for w, n in held[lang].items() if n >= min_docs]
        rates = {}
        for of, source in counts:
            if of == lang:
                count = counts[of, source]
                total = sum(count[w] for w in kept)
                rates[source] = {w: 1 + 10**9 * (count[w] + 2) // (total + 2 * len(kept)) for w in kept}
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        sources = [s for s in rates if s is not None]
        for s in sources:
            pairs = [(o, sum(gap(rates[s][w], rates[o][w]) for w in kept)) for o in sources if o != s]
            terms = [(w, gap(rates[s][w], rates[None][w])) for w in kept if counts[lang, s][w] and rates[s][w] > rates[None][w]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                out += [(lang, s, part, *item, k) for k, item in enumerate(items, 1) if part == "pair" or k <= top]
    return sorted(out)


def test_sources_compared_exactly(spark):
    dice = random.Random(11)
    words = ["The", "the", "caf\xe9", "CAF\xc9", "\U0001f600", "x1y", "don't", "　", "a\xa0b", *"bcdefghij"]
    rows = []
    for _ in range(600):
        source = dice.choice(["", None, "A", "a", "hot", "hot", "hot", "\xe9"])
        text = " ".join(dice.choices(words, weights=range(1, len(words) + 1) if source == "hot" else None, k=dice.randrange(12)))
        rows.append((dice.choice([None, text, text, text]), dice.choice(["en", "en", "en", None, "", "d e"]), source))
    rows += [("only once", "rare", "A"), (None, "rare", "b"), ("word " * 50_000, "en", "A"), *[("same text", "en", "tie")] * 20]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, part string, rank int")
    for min_docs, top in ((10, 10), (1, 3)):
        found = sorted(tuple(r) for r in source_divergence(docs, min_docs, top).collect())
        assert found == _compared(rows, min_docs, top)
    assert source_divergence(docs.limit(0)).count() == 0
