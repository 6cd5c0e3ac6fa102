"""Cheapest repair of conversations, against a search through all edits."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from loadsmith.llm.conversation_repair import FRAGMENT, repair_report
from loadsmith.llm.repair_grammar import compress


def _cheapest(symbols: str) -> tuple[int, str]:
    """Cost and audit, from the best way to every state after every turn."""

    def inserted(ways: dict) -> dict:
        for _ in range(2):
            for state, (cost, audit) in list(ways.items()):
                new = "a" if state == "u" else "u"
                ways[new] = min(ways.get(new, (1e9, "")), (cost + 2, audit + "I"))
        return ways

    ways = {"": (0, "")}
    for symbol in symbols:
        after: dict = {}
        for state, (cost, audit) in inserted(ways).items():
            due, extra = "a" if state == "u" else "u", symbol.isupper()
            edits = [(state, cost + 3, "D")]
            if symbol != "x":
                edits.append((due, cost + 2 + extra, "R"))
                if symbol.lower() == due or (symbol.lower() == "s" and state == ""):
                    edits.append((symbol.lower(), cost + extra, "K"))
            for new, total, edit in edits:
                after[new] = min(after.get(new, (1e9, "")), (total, audit + edit))
        ways = after
    return min(way for state, way in inserted(ways).items() if state in ("", "a"))


def _report(turns: list[tuple]) -> tuple:
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns), key=lambda t: (*t[:2], t[2].encode(), t[3].encode()))
    symbols, seen = "", set()
    for _, _, role, text in turns:
        words, initial = text.strip(" \t\n\x0b\f\r"), role[0] if role[:1] in set("sua") else "o"
        symbols += "b" if not words else "d" if (role, text) in seen else initial if words[-1] in ".!?" else initial.upper()
        seen.add((role, text))
    cost, audit = _cheapest(re.sub("[bd]", "x", symbols))
    lines, rest = [], iter(turns)
    for edit in audit:
        due = "assistant" if lines and lines[-1][0] == "u" else "user"
        if edit == "I":
            lines.append(due + ":")
        else:
            _, _, role, text = next(rest)
            lines += [] if edit == "D" else [f"{role if edit == 'K' else due}:{text}"]
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    numbers = {t[1] for t in turns if t[0]}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, symbols.count("b"), symbols.count("d"), sum(map(str.isupper, symbols)), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest()


def test_repairs_are_the_cheapest(spark):
    # Made-up turns, many of them damaged on purpose.
    dice = random.Random(12)
    roles, texts = ["user", "assistant", "system", "User", "", None, "tool"], ["Yes.", "No", "Why? ", " \n", "", None, "ok!\t", "\xa0"]
    talk = lambda n, numbers: [(dice.choice(numbers), dice.choices(roles, (9, 9, 2, 1, 1, 1, 1))[0], dice.choice(texts) if dice.random() < 0.3 else f"Text {dice.random()}{dice.choice('.?!,')}") for _ in range(n)]
    talks = {k: talk(dice.randrange(1, 9), [None, *range(9)]) for k in range(400)}
    talks[1000] = talk(3 * FRAGMENT, range(4 * FRAGMENT))
    talks[1001] = [(3, "user", "Same.")] * (2 * FRAGMENT + 5)
    talks[None] = [(1, "user", "Hi."), (2, "assistant", "x" * 200_000 + ".")]
    rows = [(k, *turn, "x", 1) for k, turns in talks.items() for turn in turns]
    dice.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, place int")
    found = {r[0]: tuple(r)[1:] for r in repair_report(table).collect()}
    assert found.keys() == talks.keys()
    for k, turns in talks.items():
        assert found[k] == _report(turns), k
    assert repair_report(table.limit(0)).count() == 0


def test_grammar_gives_back_its_sequences():
    dice = random.Random(13)
    sequences = ["ua" * 50, "aaaaaaa", "u", *("".join(dice.choices("suaUx", k=dice.randrange(1, 30))) for _ in range(200))]
    rules, rest = compress(sequences)
    text = lambda symbol: symbol if isinstance(symbol, str) else "".join(map(text, rules[symbol]))
    assert ["".join(map(text, parts)) for parts in rest] == sequences
    assert sum(map(len, rest)) + 2 * len(rules) < sum(map(len, sequences)) / 2
