"""Cheapest repair of sequences of turns, shared between sequences by a grammar.

A turn is one symbol: its role's initial and its fault.  Repairing a run of
turns is a table of costs from each state of the wanted order of roles to each
other one, and runs in a row add up as tables do (min-plus).  Re-Pair finds runs
that many sequences have in common; each becomes a rule whose table is worked
out once, from the tables of its two halves.

Every cost comes with its audit: one letter per edit, for Keep, Rerole, Delete
and Insert.  Audits are ropes (a text, or a pair of ropes), so a rule refers to
its halves' audits instead of copying them.  Of equally cheap repairs, the one
whose audit comes first in ASCII order is taken.  A cheaper audit never starts
with a dearer one, so the halves can be chosen one by one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

Rope = str | tuple["Rope", "Rope"]
#: The cheapest way from one state to another.
Table = dict[tuple[int, int], tuple[int, Rope]]

#: States of the wanted order of roles, s?(ua)+ or nothing at all: what came last.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
COMPLETE = (START, AFTER_ASSISTANT)
STATES = range(4)
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Longest text in a rope that is copied when ropes are joined.
LEAF = 1024
#: Symbols are the roles' initials (o: any other role), in capitals if the turn is truncated, or this one for a turn that has to go.
UNUSABLE = "x"


def _next(state: int) -> int:
    """The state after a turn of the user or the assistant, whichever is due."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def letters(rope: Rope) -> Iterator[str]:
    """The texts that a rope is made of, in order."""
    open_ = [rope]
    while open_:
        part = open_.pop()
        if isinstance(part, str):
            yield part
        else:
            open_ += (part[1], part[0])


def _earlier(a: Rope, b: Rope) -> bool:
    return "".join(letters(a)) < "".join(letters(b))


def _joined(a: Rope, b: Rope) -> Rope:
    if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= LEAF:
        return a + b
    return (a, b) if a and b else a or b


def _offer(table: Table, way: tuple[int, int], cost: int, audit: Rope) -> None:
    known = table.get(way)
    if known is None or cost < known[0] or (cost == known[0] and known[1] is not audit and _earlier(audit, known[1])):
        table[way] = (cost, audit)


def in_a_row(first: Table, second: Table) -> Table:
    """The cheapest ways through two runs, one after the other."""
    table: Table = {}
    for (start, middle), (cost, audit) in first.items():
        for end in STATES:
            if more := second.get((middle, end)):
                _offer(table, (start, end), cost + more[0], _joined(audit, more[1]))
    return table


def _insertions() -> Table:
    table: Table = {(state, state): (0, "") for state in STATES}
    for state in STATES:
        after = _next(state)
        _offer(table, (state, after), INSERT, "I")
        _offer(table, (state, _next(after)), 2 * INSERT, "II")
    return table


INSERTIONS = _insertions()


def _turn(symbol: str) -> Table:
    table: Table = {(state, state): (DELETE, "D") for state in STATES}
    if symbol != UNUSABLE:
        role, extra = symbol.lower(), TRUNCATED if symbol.isupper() else 0
        for state in STATES:
            after = _next(state)
            _offer(table, (state, after), REROLE + extra, "R")
            if role == ("a" if after == AFTER_ASSISTANT else "u"):
                _offer(table, (state, after), extra, "K")
        if role == "s":
            _offer(table, (START, AFTER_SYSTEM), extra, "K")
    return in_a_row(INSERTIONS, table)


#: Each turn's table includes what may be inserted before it.
TURNS = {symbol: _turn(symbol) for symbol in "suaoSUAO" + UNUSABLE}


def compress(sequences: list[str]) -> tuple[dict[int, tuple], list[list]]:
    """Replace the most frequent pair of neighbours by a new symbol, until no pair occurs twice.

    Returns the rules (a number for each new symbol, in the order in which
    they were made, with its two halves) and what is left of each sequence.
    """
    symbols: list = [s for sequence in sequences for s in (*sequence, None)]
    ids = {s: n for n, s in enumerate(sorted({s for s in symbols if s}))}
    names: dict[int, str | int] = {n: s for s, n in ids.items()}
    symbols = [ids.get(s) for s in symbols]
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)

    def note(left: int, right: int, add: bool) -> None:
        if left >= 0 and symbols[left] is not None and symbols[right] is not None:
            held = places[symbols[left], symbols[right]]
            held.add(left) if add else held.discard(left)

    for k in range(len(symbols) - 1):
        note(k, k + 1, True)
    queue = [(-len(held), pair) for pair, held in places.items() if len(held) > 1]
    heapify(queue)
    rules: dict[int, tuple] = {}
    while queue:
        times, pair = heappop(queue)
        held = places[pair]
        if len(held) != -times:  # the count was out of date
            if len(held) > 1:
                heappush(queue, (-len(held), pair))
            continue
        number = len(names)
        names[number] = number
        rules[number] = tuple(names[half] for half in pair)
        fresh = set()
        for left in sorted(held):
            right = after[left]
            if left not in held or (symbols[left], symbols[right]) != pair:
                continue
            last, first = before[left], after[right]
            note(last, left, False)
            note(right, first, False)
            held.discard(left)
            symbols[left], symbols[right] = number, None
            after[left], before[first] = first, left
            note(last, left, True)
            note(left, first, True)
            fresh |= {(symbols[last] if last >= 0 else None, number), (number, symbols[first])}
        for new in fresh:
            if None not in new and len(places[new]) > 1:
                heappush(queue, (-len(places[new]), new))
    rest, at = [], 0
    for sequence in sequences:
        rest.append([])
        end = at + len(sequence)
        while at < end:
            rest[-1].append(names[symbols[at]])
            at = after[at]
        at = end + 1
    return rules, rest


def repair_tables(sequences: list[str]) -> dict[str, Table]:
    """The table of each sequence, by way of a grammar for all of them."""
    distinct = sorted(set(sequences))
    rules, rest = compress(distinct)
    tables: dict[str | int, Table] = dict(TURNS)
    for number, (first, second) in rules.items():
        tables[number] = in_a_row(tables[first], tables[second])
    found = {}
    for sequence, parts in zip(distinct, rest):
        table = tables[parts[0]]
        for part in parts[1:]:
            table = in_a_row(table, tables[part])
        found[sequence] = table
    return found
