"""Ordered targets: rows stay in one order over many loads, and untouched files stay."""

from __future__ import annotations

import random

from loadsmith.operators.ordered_target import OrderedTarget, place_between
from loadsmith.session import new_scratch

SCHEMA = "k int, s string, load int"


def _key(row):
    return (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or "")


def test_places_always_have_room_between():
    rng, places = random.Random(1), [""]
    for _ in range(2000):
        at = rng.choice([0, len(places) - 1, rng.randrange(len(places))])
        new = place_between(places[at], places[at + 1] if at + 1 < len(places) else None) + f"{rng.randrange(10**6):06}"
        places.insert(at + 1, new)
    assert places == sorted(set(places))


def test_loads_merge_into_one_order(spark):
    rng, stored = random.Random(2), []
    target = OrderedTarget(spark, new_scratch(spark, "ordered-test"), spark.createDataFrame([], SCHEMA).schema, ["k", "s"])
    assert target.read().count() == 0
    spans = [(20, 60), (0, 10), (70, 90), (25, 30), (60, 70), (0, 90), (5, 5)]
    for load, (low, high) in enumerate(spans):
        rows = [(rng.choice([None, *range(low, high + 1)]) if load != 2 else rng.randint(low, high), rng.choice([None, "", "a", "b"]), load) for _ in range(60)]
        before = {(f["place"], f["first"], f["last"]) for f in target.files().collect()} if load else set()
        version = target.append(spark.createDataFrame(rows, SCHEMA))
        stored += rows
        found = sorted(tuple(r) for r in target.read().collect())
        assert [r[0] for r in found] == list(range(1, len(stored) + 1))
        assert [_key(r[1:]) for r in found] == sorted(map(_key, stored))
        assert sorted(map(repr, (r[1:] for r in found))) == sorted(map(repr, stored))
        after = {f["place"] for f in target.files().collect()}
        for place, first, last in before:
            inside = any(_key(first) < _key(r) < _key(last) for r in rows)
            assert (place in after) != inside
        assert version == load + 1
    assert target.read(1).count() == 60
    target.append(spark.createDataFrame([], SCHEMA))
    assert target.read().count() == len(stored)
