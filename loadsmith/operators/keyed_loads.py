"""Loads into targets with a key, of which no value may be stored twice.

A load is refused whole if it holds a key twice, or one that the target or an
earlier load of the same call holds.  Only stored rows within the range of the
new keys are compared, which Parquet's statistics find without reading the rest.

The check and the commit count as one: the commit takes the number after the
last one that the check has seen.  If another loader was faster, the check is
made again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.operators.loads import PendingLoad, commit_log, discard_all, of_runs, publish, visible_rows
from loadsmith.operators.tables import RUN_COL, Warehouse
from loadsmith.session import written


def _stored_keys(new: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Stored keys that lie within the range of the new ones, column by column."""
    ends = new.agg(*(f(c).alias(f"{name}_{k}") for k, c in enumerate(key) for name, f in (("low", F.min), ("high", F.max)))).first()
    for k, c in enumerate(key):
        if ends[f"low_{k}"] is not None:
            stored = stored.where(F.col(c).between(ends[f"low_{k}"], ends[f"high_{k}"]) | F.col(c).isNull())
    return stored.select(*key)


def refused_runs(wh: Warehouse, table: str, pendings: list[PendingLoad], as_of: int) -> set[str]:
    """The runs that would store a key twice, if all others were committed in the given order.

    Null key values are equal to each other.
    """
    key = wh.spec_of(table).key
    order = {p.run_id: k for k, p in enumerate(pendings)}
    rows = of_runs(wh, wh.spark.table(table), order).select(F.col(RUN_COL).alias("run"), *key)
    # The stored files are many and small, so they are opened once.
    counts = written(rows.groupBy("run", *key).agg(F.count(F.lit(1)).alias("n")), "keys-sent")
    refused = {r[0] for r in counts.where("n > 1").select("run").distinct().collect()}
    known = _stored_keys(counts, visible_rows(wh, table, as_of), key).withColumnsRenamed({c: f"_{k}" for k, c in enumerate(key)})
    same = [F.col(c).eqNullSafe(F.col(f"_{k}")) for k, c in enumerate(key)]
    refused |= {r[0] for r in counts.join(known, same, "left_semi").select("run").distinct().collect()}
    # Of the rest, each load gives way to those before it.  One row per pair of loads that share a key.
    left = of_runs(wh, counts, refused, "run", others=True) if refused else counts
    shared = left.groupBy(*key).agg(F.collect_set("run").alias("runs")).where("size(runs) > 1").select("runs").distinct()
    for runs in sorted(sorted(order[run] for run in r["runs"]) for r in shared.collect()):
        kept = [k for k in runs if pendings[k].run_id not in refused]
        refused |= {pendings[k].run_id for k in kept[1:]}
    return refused


def commit_keyed(wh: Warehouse, table: str, pendings: list[PendingLoad]) -> list[bool]:
    """Commit those staged loads that leave every key of ``table`` unique, and drop the others; say which is which."""
    if not wh.spec_of(table).key:
        raise ValueError(f"{table} has no key")
    while True:
        seen = commit_log(wh).latest()
        refused = refused_runs(wh, table, pendings, seen) | {p.run_id for p in pendings if not p.sound}
        accepted = [p for p in pendings if p.run_id not in refused]
        if not accepted or publish(wh, accepted, after=seen):
            break
    discard_all(wh, [p for p in pendings if p.run_id in refused])
    return [p.run_id not in refused for p in pendings]
