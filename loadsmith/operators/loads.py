"""Staged loads, atomic commits and load reports.

Protocol
--------
* **Stage**: a load writes its rows into the target under a fresh
  ``_run`` partition (and its ``_load_id``).  Spark's file commit protocol
  publishes a task's output only when the whole write job commits, so a
  failed or retried task never leaves partial rows, and the run is invisible
  to readers until committed.
* **Check**: rows sent are counted while writing (``DataFrame.observe``), rows
  staged are counted back from the run's partition, and both must equal the
  declared count when one is given; otherwise the commit is refused and the
  staged partition is dropped.
* **Commit**: one numbered file names every run that becomes visible.  It
  appears in one step, so a chain of loads into several targets becomes visible
  all at once or not at all, and commits of other loads can happen at the same
  time (see :mod:`loadsmith.operators.commit_log`).
* **Read**: a reader sees, per load id, the latest committed run only, so a
  rerun under the same load id replaces exactly its own rows and leaves other
  loads untouched.

Committing moves no data: the staged files *are* the committed files.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loadsmith.functions.segment_hash import segment_of
from loadsmith.operators.commit_log import CommitLog, latest_runs
from loadsmith.operators.tables import (
    LOAD_COL,
    RANGE_COL,
    RUN_COL,
    SEG_COL,
    Warehouse,
    data_schema,
    partition_columns,
    range_label,
)

#: Most run ids that a reader lists in a filter.
LISTED_RUNS = 10_000
#: Most runs that one statement drops.
DROPPED_AT_ONCE = 500
#: Parts of a load that are under way at once: while one is written, others are planned or counted.
PARTS_AT_ONCE = 4
#: Column that notes the start of each task; it isn't written.
_BEGUN = "_begun"
#: Errors of a load that can't be planned, so that trying again is no use.
UNPLANNABLE = (AnalysisException, ValueError)
#: Writes into one table take turns within a driver: they share its work folder.
_TURNS: dict[str, threading.Lock] = defaultdict(threading.Lock)


class LoadRefused(RuntimeError):
    """A commit was refused because counts did not reconcile."""


@dataclass
class TaskReport:
    """What one task of a load wrote: its number, rows found in its files, and seconds from its first row to its last file."""

    task: int
    rows_loaded: int
    seconds: float


@dataclass
class LoadReport:
    """Rows sent by the source, rows loaded into the target and the seconds of all its tasks together."""

    rows_sent: int
    rows_loaded: int
    seconds: float
    tasks: list[TaskReport] = field(default_factory=list)

    def as_row(self) -> tuple[int, int, float]:
        return (self.rows_sent, self.rows_loaded, self.seconds)


@dataclass
class PendingLoad:
    """A staged, not yet committed load."""

    table: str
    load_id: str
    run_id: str
    report: LoadReport
    declared_rows: int | None = None
    records: int | None = None
    commit_no: int | None = None

    @property
    def sound(self) -> bool:
        rep = self.report
        if rep.rows_sent != rep.rows_loaded:
            return False
        return self.declared_rows is None or self.declared_rows == rep.rows_loaded


def commit_log(wh: Warehouse) -> CommitLog:
    """The log of all commits into the warehouse's tables, those of other sessions included."""
    if wh.commits is None:
        database = wh.ensure_database(Warehouse.META_SCHEMA)
        wh.commits = CommitLog(wh.spark, f"{wh.spark.catalog.getDatabase(database).locationUri}/commit_log")
    return wh.commits


def _append(wh: Warehouse, df: DataFrame, table: str) -> None:
    with _TURNS[table]:
        df.write.mode("append").insertInto(table)


def _with_layout(wh: Warehouse, df: DataFrame, table: str, load_id, run_id) -> DataFrame:
    """Project ``df`` onto the target's column order, adding the hidden columns.

    ``load_id`` and ``run_id`` are literals or columns (one load per row group).
    """
    spec = wh.spec_of(table)
    schema = data_schema(wh, table)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for {table}: {missing}")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    load_col = load_id if not isinstance(load_id, str) else F.lit(load_id)
    run_col = run_id if not isinstance(run_id, str) else F.lit(run_id)
    cols += [load_col.alias(LOAD_COL), run_col.alias(RUN_COL)]
    if spec.distributed_by and not spec.bucketed:
        cols.append(segment_of(spec.distributed_by, spec.n_segments).alias(SEG_COL))
    if spec.partition_by:
        dtype = schema[spec.partition_by].dataType
        cols.append(range_label(F.col(spec.partition_by), spec.range_bounds or [], dtype).alias(RANGE_COL))
    return df.select(*cols)


def staged_rows(wh: Warehouse, table: str, run_id: str) -> DataFrame:
    """Rows of one staged run (partition-pruned)."""
    return wh.spark.table(table).where(F.col(RUN_COL) == F.lit(run_id))


def _by_bucket(wh: Warehouse, df: DataFrame, table: str) -> DataFrame:
    """Rows of a bucketed table's bucket in one task each, so that a load adds one file to a bucket."""
    spec = wh.spec_of(table)
    return df.repartition(spec.n_segments, *spec.distributed_by) if spec.bucketed else df


def _by_place(wh: Warehouse, laid: DataFrame, table: str) -> DataFrame:
    """Rows of a segment or range in as few tasks as their size asks for: each task adds a file to every one that it has rows of."""
    places = [F.col(name) for name, _ in partition_columns(wh.spec_of(table)) if name in (SEG_COL, RANGE_COL)]
    return laid.hint("rebalance", *places) if places else laid


def _by_run(wh: Warehouse, df: DataFrame, table: str) -> DataFrame:
    """Rows of a run in as few tasks as their size asks for: each task adds a file to every run that it has rows of."""
    return _by_bucket(wh, df, table) if wh.spec_of(table).bucketed else df.hint("rebalance", F.col(RUN_COL))


def _counted(df: DataFrame, obs: Observation) -> DataFrame:
    """Count the rows that pass, and note when each task sees its first one."""
    # The ids count from 0 within each task's share of 2^33.
    first = F.monotonically_increasing_id() % (1 << 33) == 0
    begun = F.struct(F.spark_partition_id().alias("task"), F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("long").alias("ms"))
    noted = df.withColumn(_BEGUN, F.when(first, begun))
    return noted.observe(obs, F.count(F.lit(1)).alias("rows"), F.to_json(F.collect_list(_BEGUN)).alias("begun"))


def _report(staged: DataFrame, obs: Observation) -> LoadReport:
    """Compare what was sent with the files of ``staged`` rows, task by task."""
    metrics = obs.get
    begun = {b["task"]: b["ms"] for b in json.loads(metrics.get("begun") or "[]")}
    # Spark numbers a task's files after the task.
    task = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int").alias("task")
    ended = F.max(F.unix_millis("_metadata.file_modification_time"))
    files = staged.groupBy(task).agg(F.count(F.lit(1)).alias("rows"), ended.alias("ms")).collect()
    tasks = [TaskReport(f["task"], f["rows"], max(f["ms"] - begun.get(f["task"], f["ms"]), 1) / 1000) for f in files]
    tasks.sort(key=lambda t: t.task)
    return LoadReport(int(metrics.get("rows", 0)), sum(t.rows_loaded for t in tasks), sum(t.seconds for t in tasks), tasks)


def stage_load(
    wh: Warehouse,
    df: DataFrame,
    table: str,
    load_id: str | None = None,
    declared_rows: int | None = None,
    records: int | None = None,
    as_dealt: bool = False,
) -> PendingLoad:
    """Write ``df`` into ``table`` as an invisible run and return its handle.

    All partitions are written in parallel; empty partitions write no file.
    Rows for a table with segments or ranges are dealt to tasks by these first,
    unless ``as_dealt`` says that each partition of ``df`` is to be written by one task.
    """
    load_id = load_id or f"load-{uuid.uuid4().hex}"
    run_id = uuid.uuid4().hex
    obs = Observation(f"sent_{run_id}")
    pending = PendingLoad(table, load_id, run_id, LoadReport(0, 0, 0.0), declared_rows, records)
    try:
        laid = _with_layout(wh, _by_bucket(wh, df, table), table, load_id, run_id)
        _append(wh, _counted(laid if as_dealt else _by_place(wh, laid, table), obs).drop(_BEGUN), table)
        pending.report = _report(staged_rows(wh, table, run_id), obs)
    except Exception:
        discard(wh, pending)
        raise
    return pending


def stage_many(wh: Warehouse, df: DataFrame, table: str, load_col: str, run_col: str | None = None, tag: str | None = None) -> dict[str, PendingLoad]:
    """Stage many loads into ``table`` with one Spark job.

    Each row names its load in ``load_col``; every load gets its own run
    (``<load id>:<tag>``, with a tag that no other call has used), so each can
    be committed or refused on its own.
    A load staged several times names its runs in ``run_col``.  Returns a
    handle per run that staged at least one row, by load id or name of the run,
    with the staged row count read back from the written partitions.  Raises
    if these don't add up to the rows sent.
    """
    tag = tag or uuid.uuid4().hex
    run = F.concat(F.col(run_col or load_col), F.lit(":" + tag))
    obs = Observation(f"sent_{tag}")
    started = time.perf_counter()
    dealt = _by_run(wh, _with_layout(wh, df, table, F.col(load_col), run), table)
    _append(wh, dealt.observe(obs, F.count(F.lit(1)).alias("rows")), table)
    seconds = time.perf_counter() - started
    counts = (
        wh.spark.table(table)
        .where(F.col(RUN_COL).endswith(":" + tag))
        .groupBy(LOAD_COL, RUN_COL)
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    sent, staged = int(obs.get.get("rows", 0)), sum(r["n"] for r in counts)
    if sent != staged:
        raise LoadRefused(f"loads into {table}: {sent} rows sent, {staged} staged")
    return {
        r[RUN_COL].removesuffix(":" + tag): PendingLoad(table, r[LOAD_COL], r[RUN_COL], LoadReport(r["n"], r["n"], seconds))
        for r in counts
    }


def empty_pending(table: str, load_id: str) -> PendingLoad:
    """Handle for a load that staged no rows (nothing to drop, nothing to show)."""
    return PendingLoad(table, load_id, f"{load_id}:empty", LoadReport(0, 0, 0.0))


def stage_all(wh: Warehouse, loads: list[tuple[DataFrame, str, str | None, int | None]]) -> list[PendingLoad]:
    """Stage several independent loads ``(df, table, load_id, records)`` at once.

    Each load is its own Spark job; submitting them from parallel threads
    lets the scheduler run them side by side instead of one after another.
    Loads into the same table take turns.
    """
    if len(loads) <= 1:
        return [stage_load(wh, df, t, lid, records=rec) for df, t, lid, rec in loads]
    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        futures = [pool.submit(stage_load, wh, df, t, lid, None, rec) for df, t, lid, rec in loads]
        return [f.result() for f in futures]


def discard(wh: Warehouse, pending: PendingLoad) -> None:
    """Drop a refused run's staged partitions; the target is unchanged.

    A partial partition spec drops every segment and range partition of the run.
    """
    wh.spark.sql(
        f"ALTER TABLE {pending.table} DROP IF EXISTS PARTITION ({LOAD_COL} = :load, {RUN_COL} = :run)",
        args={"load": pending.load_id, "run": pending.run_id},
    )


def discard_all(wh: Warehouse, pendings: list[PendingLoad]) -> None:
    """Drop the staged partitions of many runs, up to ``DROPPED_AT_ONCE`` in a statement."""
    tables: dict[str, list[PendingLoad]] = defaultdict(list)
    for p in pendings:
        tables[p.table].append(p)
    for table, runs in tables.items():
        for at in range(0, len(runs), DROPPED_AT_ONCE):
            some = dict(enumerate(runs[at : at + DROPPED_AT_ONCE]))
            parts = ", ".join(f"PARTITION ({LOAD_COL} = :load{k}, {RUN_COL} = :run{k})" for k in some)
            ids = {f"load{k}": p.load_id for k, p in some.items()} | {f"run{k}": p.run_id for k, p in some.items()}
            wh.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {parts}", args=ids)


def commit_chain(wh: Warehouse, pendings: list[PendingLoad]) -> bool:
    """Commit several staged loads, into one or more targets, all or nothing.

    Every member must be sound (rows sent = rows staged = declared rows).
    If any is not, no member becomes visible and all staging is dropped.
    Returns whether the chain committed.
    """
    if not pendings:
        return True
    if not all(p.sound for p in pendings):
        discard_all(wh, pendings)
        return False
    return publish(wh, pendings)


def publish(wh: Warehouse, pendings: list[PendingLoad], after: int | None = None) -> bool:
    """Make checked loads visible in one commit; with ``after``, only if that is still the last one."""
    commit_id = uuid.uuid4().hex
    now = time.time_ns()
    rows = [
        {"commit_id": commit_id, "table_name": p.table, "load_id": p.load_id, "run_id": p.run_id, "rows": p.report.rows_loaded, "records": p.records, "committed_ns": now}
        for p in pendings
    ]
    number = commit_log(wh).append(rows, after)
    for p in pendings:
        p.commit_no = number or None
    return number > 0


def commit_load(wh: Warehouse, pending: PendingLoad) -> LoadReport:
    """Commit one staged load after checking its counts; raise if refused."""
    if not commit_chain(wh, [pending]):
        raise LoadRefused(
            f"load {pending.load_id}: sent {pending.report.rows_sent}, staged {pending.report.rows_loaded}, "
            f"declared {pending.declared_rows}"
        )
    return pending.report


def bulk_load(wh: Warehouse, df: DataFrame, table: str, load_id: str | None = None, as_dealt: bool = False) -> LoadReport:
    """Append every row of ``df`` in parallel; all rows become visible or none."""
    return commit_load(wh, stage_load(wh, df, table, load_id, as_dealt=as_dealt))


def committed_commits(wh: Warehouse, table: str | None = None, as_of: int | None = None) -> DataFrame:
    """The latest committed run per (table, load id), up to commit number ``as_of`` if given."""
    log = commit_log(wh).read()
    if table is not None:
        log = log.where(F.col("table_name") == table)
    if as_of is not None:
        log = log.where(F.col("commit_no") <= as_of)
    return latest_runs(log)


def of_runs(wh: Warehouse, df: DataFrame, run_ids: Collection[str], column: str = RUN_COL, others: bool = False) -> DataFrame:
    """The rows whose ``column`` names one of the runs, or all other rows.

    Up to ``LISTED_RUNS`` ids become a filter, more are matched by a join.
    """
    if len(run_ids) <= LISTED_RUNS:
        listed = F.col(column).isin(list(run_ids))
        return df.where(~listed if others else listed)
    runs = wh.spark.createDataFrame([(run,) for run in run_ids], "_listed string")
    return df.join(runs, F.col(column) == F.col("_listed"), "left_anti" if others else "left_semi")


def visible_rows(wh: Warehouse, table: str, as_of: int | None = None) -> DataFrame:
    """Rows of the latest committed run of each load, hidden columns included.

    Up to ``LISTED_RUNS`` run ids become a partition filter, so other runs
    are pruned without being read; more are matched by a join with the commit log.
    """
    runs = committed_commits(wh, table, as_of).select("run_id")
    listed = [r["run_id"] for r in runs.limit(LISTED_RUNS + 1).collect()]
    wh.spark.catalog.refreshTable(table)
    stored = wh.spark.table(table)
    if len(listed) <= LISTED_RUNS:
        return stored.where(F.col(RUN_COL).isin(listed))
    return stored.join(runs, F.col(RUN_COL) == F.col("run_id"), "left_semi")


def read_committed(wh: Warehouse, table: str, with_load_id: bool = False, as_of: int | None = None) -> DataFrame:
    """The rows readers may see: only the latest committed run of each load.

    With ``as_of``, the table as it stood right after that commit.  Rows of runs
    that were removed since (replaced or discarded ones) are missing there.
    """
    keep = [f.name for f in data_schema(wh, table).fields]
    if with_load_id:
        keep.append(LOAD_COL)
    return visible_rows(wh, table, as_of).select(*keep)


@dataclass
class PartOutcome:
    """Result of loading one part of a partitioned load."""

    part: int
    attempts: int
    rows: int
    pending: PendingLoad | None


def _try_parts(wh: Warehouse, parts: dict[int, DataFrame], wanted: list[int], table: str, load_id: str) -> dict[int, PendingLoad | Exception]:
    """Stage each wanted part once: its handle, or the error it failed with.

    No more parts are begun after one that can't be planned.
    """
    out: dict[int, PendingLoad | Exception] = {}

    def attempt(p: int) -> None:
        if any(isinstance(result, UNPLANNABLE) for result in list(out.values())):
            return
        try:
            out[p] = stage_load(wh, parts[p], table, f"{load_id}#part{p}")
        except Exception as error:
            out[p] = error

    with ThreadPoolExecutor(max_workers=PARTS_AT_ONCE) as pool:
        list(pool.map(attempt, wanted))
    return out


def load_parts_until_complete(
    wh: Warehouse,
    parts: dict[int, DataFrame],
    table: str,
    load_id: str,
    patience: int = 5,
) -> list[PartOutcome]:
    """Load each part as its own run; rerun only failed parts, round after round.

    A part succeeds when its write job finishes and its staged count equals
    the rows it sent; a failed write leaves nothing behind (Spark discards
    uncommitted task output).  When every part has one successful run, all
    of them are committed together, so the load becomes visible whole.  They
    replace all parts of an earlier run of the load, even if it had more.

    Rounds go on as long as they complete parts.  After ``patience`` rounds in
    a row without any, or at once if a part can't be planned (a missing
    column, say), the staged parts are dropped and the error is raised.
    """
    done: dict[int, PendingLoad] = {}
    attempts = {p: 0 for p in parts}
    idle, cause = 0, None
    try:
        while len(done) < len(parts):
            before = len(done)
            tried = _try_parts(wh, parts, sorted(set(parts) - set(done)), table, load_id)
            done |= {p: staged for p, staged in tried.items() if isinstance(staged, PendingLoad) and staged.sound}
            for p, result in tried.items():
                attempts[p] += 1
                if isinstance(result, Exception):
                    cause = result
                elif p not in done:
                    discard(wh, result)
            for result in tried.values():
                if isinstance(result, UNPLANNABLE):
                    raise result
            idle = idle + 1 if len(done) == before else 0
            if idle >= patience:
                missing = sorted(set(parts) - set(done))
                raise LoadRefused(f"load {load_id}: parts {missing} failed in {patience} rounds in a row") from cause
    except Exception:
        for staged in done.values():
            discard(wh, staged)
        raise
    new = {p.load_id for p in done.values()}
    old = committed_commits(wh, table).where(F.col("load_id").startswith(f"{load_id}#part")).select("load_id").collect()
    replaced = [empty_pending(table, r["load_id"]) for r in old if r["load_id"] not in new]
    if not commit_chain(wh, [*done.values(), *replaced]):
        raise LoadRefused(f"load {load_id}: commit refused")
    return [PartOutcome(p, attempts[p], done[p].report.rows_loaded, done[p]) for p in sorted(parts)]
