"""Repair of conversations whose turns are missing, repeated, cut off or mislabelled.

A sound conversation may start with a system turn; then user and assistant
alternate, and the assistant has the last word.  Turns can be kept, given the
role that is due, deleted or inserted without text; the cheapest way is found
with :mod:`loadsmith.llm.repair_grammar`.

1. Turns are described without their texts, and sorted over all tasks.  Runs
   of one conversation become sequences of roles and faults, at most
   ``FRAGMENT`` long, so a huge conversation is spread over many tasks.
2. Each task turns its sequences into tables of costs by one grammar.
3. A conversation's tables are added up, which gives its edits.
4. The edits meet the texts, which pass through each task as a stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsmith.llm.repair_grammar import COMPLETE, INSERTIONS, START, STATES, Table, in_a_row, letters, repair_tables
from loadsmith.llm.storage import written

#: Turns of a conversation that become one sequence.
FRAGMENT = 2048
#: Turns that leave a task in one batch, unless their texts have ``BATCH_BYTES`` before.
BATCH_TURNS, BATCH_BYTES = 10_000, 4 << 20
SPACES = " \t\n\x0b\f\r"
#: Order of turns: by number, those without one first; then by role, text and the text's digest.
ORDER = ["turn", "role", "start", "digest"]
_NO_ID = -(1 << 63)
_INITIALS = np.frombuffer(b"suao", dtype=np.uint8)
_FRAGMENT_SCHEMA = (
    "conv_id long, place long, first_turn long, last_turn long, turns long, first_role int, last_role int, "
    "blank long, duplicate long, truncated long, illegal long, ways array<int>, costs array<long>, audits array<string>"
)
_PLAN_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with the columns that they are sorted by, and which the descriptions share."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    rows = turns.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.select("conv_id", *ORDER[:2], F.substring("text", 1, 32).alias("start"), F.unhex(F.md5("text")).alias("digest"), "text")


def _described(turns: DataFrame) -> DataFrame:
    """Each turn without its text: its initial (a place in "suao"), whether it is blank or truncated."""
    words = F.rtrim("text", F.lit(SPACES))
    initial = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.substring("role", 1, 1)), F.lit(0)), F.lit(4)) - 1
    initial = F.when(F.col("role") == "", 3).otherwise(initial)
    return _ordered(turns).select("conv_id", *ORDER, initial.cast("int").alias("initial"), (words == "").alias("blank"), (~F.substring(words, -1, 1).isin(".", "!", "?")).alias("cut"), F.lit(False).alias("mark"))


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences of one conversation each, from sorted turns, with their tables and what they count."""

    def tell(rows: pa.RecordBatch) -> pa.RecordBatch:
        mark = rows["mark"].to_numpy(zero_copy_only=False)
        turn = ~mark
        marked = np.concatenate(([False], mark[:-1]))[turn]
        column = lambda name: rows[name].to_numpy(zero_copy_only=False)[turn]
        conv, place, initial, blank = column("conv_id"), column("place"), column("initial"), column("blank")
        number, numbered = rows["turn"].fill_null(0).to_numpy()[turn], rows["turn"].is_valid().to_numpy(zero_copy_only=False)[turn]
        repeated = ~blank & ~marked
        cut = column("cut") & ~blank & ~repeated
        new = np.concatenate(([True], conv[1:] != conv[:-1]))
        since = np.arange(len(conv)) - np.maximum.accumulate(np.where(new, np.arange(len(conv)), 0))
        first = np.flatnonzero(since % FRAGMENT == 0)
        last = np.append(first[1:], len(conv)) - 1
        inside = np.ones(len(conv), dtype=bool)
        inside[first] = False
        before = lambda values: np.concatenate((values[:1], values[:-1]))
        count = lambda values: np.add.reduceat(values.astype(np.int64), first)
        distinct = numbered & ~(inside & before(numbered) & (number == before(number)))
        low = np.minimum.reduceat(np.where(numbered, number, np.iinfo(np.int64).max), first)
        none = ~numbered[last]

        symbols = _INITIALS[initial] - np.where(cut, 32, 0).astype(np.uint8)
        symbols = np.where(blank | repeated, ord("x"), symbols).astype(np.uint8).tobytes().decode("ascii")
        sequences = [symbols[a : b + 1] for a, b in zip(first, last)]
        tables = repair_tables(sequences)
        lists = {s: (*zip(*((4 * a + b, cost, "".join(letters(audit))) for (a, b), (cost, audit) in table.items())),) for s, table in tables.items()}
        ways, costs, audits = ([lists[s][k] for s in sequences] for k in range(3))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(conv[first]),
                pa.array(place[first]),
                pa.array(low, mask=none),
                pa.array(number[last], mask=none),
                pa.array(count(distinct)),
                pa.array(initial[first]),
                pa.array(initial[last]),
                *(pa.array(count(x)) for x in (blank, repeated, cut, inside & ~_lawful(before(initial), initial))),
                pa.array(ways, pa.list_(pa.int32())),
                pa.array(costs, pa.list_(pa.int64())),
                pa.array(audits, pa.list_(pa.string())),
            ],
            [name.split(" ")[0] for name in _FRAGMENT_SCHEMA.split(", ")],
        )

    kept: pa.RecordBatch | None = None
    for batch in batches:
        rows = pa.concat_batches([kept, batch]) if kept is not None else batch
        if not rows.num_rows:
            continue
        conv = rows["conv_id"].to_numpy()
        # The last conversation may go on in the next batch.  If it has many turns, they are taken as they come.
        end = int(np.searchsorted(conv, conv[-1]))
        if rows.num_rows - end > FRAGMENT:
            end = rows.num_rows - rows["mark"][-1].as_py()
        if end:
            yield tell(rows.slice(0, end))
        kept = rows.slice(end)
    if kept is not None and kept.num_rows:
        yield tell(kept)


def _lawful(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Whether two initials may follow each other: su, ua or au."""
    return ((before == 0) | (before == 2)) & (after == 1) | (before == 1) & (after == 2)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One plan for each conversation, from its fragments in order."""
    conv, known, ways = None, {}, {}

    def plan() -> pa.RecordBatch:
        cost, audit = min((cost, "".join(letters(audit))) for (_, end), (cost, audit) in in_a_row(ways, INSERTIONS).items() if end in COMPLETE)
        gaps = known["last_turn"] - known["first_turn"] + 1 - known["turns"] if known["turns"] else 0
        values = [conv, gaps, *(known[k] for k in ("blank", "duplicate", "truncated", "illegal")), cost, audit]
        return dict(zip((name.split(" ")[0] for name in _PLAN_SCHEMA.split(", ")), values))

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            table: Table = {divmod(way, 4): (cost, audit) for way, cost, audit in zip(row["ways"], row["costs"], row["audits"])}
            if row["conv_id"] == conv:
                ways = in_a_row(ways, table)
                same = row["turns"] and known["turns"] and row["first_turn"] == known["last_turn"]
                known["illegal"] += not _lawful(np.array(known["last_role"]), np.array(row["first_role"]))
                for name in ("turns", "blank", "duplicate", "truncated", "illegal"):
                    known[name] += row[name]
                known["turns"] -= bool(same)
                known["last_role"] = row["last_role"]
                if row["turns"]:
                    known["last_turn"] = row["last_turn"]
                    known["first_turn"] = row["first_turn"] if known["first_turn"] is None else known["first_turn"]
            else:
                if conv is not None:
                    done.append(plan())
                conv, known, ways = row["conv_id"], row, {way: table[way] for way in ((START, end) for end in STATES) if way in table}
        if done:
            yield pa.RecordBatch.from_pylist(done, _plan_types())
    if conv is not None:
        yield pa.RecordBatch.from_pylist([plan()], _plan_types())


def _plan_types() -> pa.Schema:
    return pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split(" ") for c in _PLAN_SCHEMA.split(", "))])


def _known_id(name: str = "conv_id") -> Column:
    return F.when(F.col(name) != _NO_ID, F.col(name)).alias(name)


def repair_plans(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has conv_id, turn, role and text.  Returns one row per
    conversation: conv_id; gaps, the numbers missing between its first and last
    turn; turns that are blank, duplicate (an earlier one has the same role and
    text) or truncated (they don't end in ``.``, ``!`` or ``?``), by the first
    of these that applies; illegal, how often two roles follow each other that
    shouldn't; cost, and audit, the edits' initials in order.

    Keeping a turn costs 0, another role 2, deletion 3 and insertion 2.  Blank
    and duplicate turns have to go; a truncated one that stays costs 1 more.

    Null roles and texts count as empty, and an empty role is never right.
    Turns without a number come first and don't count for gaps; ties go by role
    and text.  Rows without a conv_id are one conversation.  Extra columns are
    ignored, and an empty table gives an empty result.
    """
    described = written(_described(turns), "turn-descriptions")
    # The first turn with a text is marked, by a row that is sorted right before it.
    earliest = F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")).alias("first")
    marks = described.where("not blank").groupBy("conv_id", "role", "start", "digest").agg(earliest)
    marks = marks.select("conv_id", F.col("first.turn").alias("turn"), "role", "start", "digest", F.lit(0).alias("initial"), F.lit(False).alias("blank"), F.lit(False).alias("cut"), F.lit(True).alias("mark"))
    rows = described.union(marks).repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER, F.desc("mark"))
    rows = rows.select("conv_id", F.monotonically_increasing_id().alias("place"), "turn", "initial", "blank", "cut", "mark")
    fragments = rows.mapInArrow(_fragments, _FRAGMENT_SCHEMA)
    plans = fragments.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_plans, _PLAN_SCHEMA)
    return written(plans.select(_known_id(), *(c.split(" ")[0] for c in _PLAN_SCHEMA.split(", ")[1:])), "repair-plans")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each plan to the turns that follow it."""
    conv, edits, place, last, size = None, iter(""), 0, "", 0
    out: list[tuple] = []

    def add(edit: str, role: str | None, text: str) -> None:
        nonlocal place, last, size
        role = role if role is not None else "assistant" if last == "u" else "user"
        place, last, size = place + 1, role[:1], size + len(text)
        out.append((conv, place, edit, role, text))

    def full() -> pa.RecordBatch:
        nonlocal out, size
        columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))]
        out, size = [], 0
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "edit", "role", "text"])

    for batch in batches:
        for id_, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                for edit in edits:  # what is inserted after the last turn
                    add(edit, None, "")
                conv, edits, place, last = id_, iter(audit), 0, ""
            else:
                while (edit := next(edits)) == "I":
                    add(edit, None, "")
                if edit != "D":
                    add(edit, role if edit == "K" else None, text)
            if len(out) >= BATCH_TURNS or size >= BATCH_BYTES:
                yield full()
    for edit in edits:
        add(edit, None, "")
    if out:
        yield full()


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after their ``plans``: (conv_id, place, edit, role, text).

    ``place`` counts from 1.  A conversation's turns follow each other in one
    partition, in order; they pass through as a stream, however many there are.
    """
    rows = _ordered(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), *ORDER, "text")
    heads = plans.select(F.coalesce("conv_id", F.lit(_NO_ID)).alias("conv_id"), "audit")
    both = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER).select("conv_id", "audit", "role", "text")
    edited = both.mapInArrow(_edited, "conv_id long, place long, edit string, role string, text string")
    return edited.select(_known_id(), "place", "edit", "role", "text")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines: (conv_id, sha256), for turns as :func:`repaired_turns` leaves them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        out = lambda done: pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([s for _, s in done], pa.string())], ["conv_id", "sha256"])
        for batch in batches:
            done = []
            for id_, place, line in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 1:
                    if state:
                        done.append((conv, state.hexdigest()))
                    conv, state = id_, sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode())
            if done:
                yield out(done)
        if state:
            yield out([(conv, state.hexdigest())])

    return repaired.select("conv_id", "place", F.concat("role", F.lit(":"), "text")).mapInArrow(digest, "conv_id long, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """:func:`repair_plans`, with a digest of each repaired conversation (``repaired_sha256``; that of an empty text if nothing is left)."""
    plans = repair_plans(turns)
    digests = conversation_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "of")
    nothing = F.lit(sha256().hexdigest())
    return plans.join(digests, plans["conv_id"].eqNullSafe(F.col("of")), "left").drop("of").withColumn("repaired_sha256", F.coalesce("sha256", nothing)).drop("sha256")
