"""Upkeep of staged runs: what became of each, replacing loads, clean-up and deadlines.

Rows are removed only through the handles of runs that this process staged.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.operators.loads import LoadRefused, LoadReport, PendingLoad, commit_chain, commit_load, discard, discard_all, stage_load, stage_many
from loadsmith.operators.tables import Warehouse

#: Seconds after which an attempt, or a run without a verdict, is given up.
LOAD_TIMEOUT = 3600.0
#: States of runs whose rows nobody will read.
LEFT_BEHIND = ("superseded", "refused", "abandoned")


class DeadlineExceeded(RuntimeError):
    """A load was still running at its deadline."""


def run_states(log: DataFrame, timeout: float = LOAD_TIMEOUT) -> DataFrame:
    """What became of every staged run: (load_id, run_id, state).

    ``log`` has (load_id, run_id, event, logged_at).  The run that was committed
    first is the load's ``committed`` one and makes all others ``superseded``.
    Without it a run is ``refused`` if the log says so, ``abandoned`` if its last
    entry is more than ``timeout`` seconds older than the log's, else ``open``.
    """
    event, at = F.lower(F.trim("event")), F.unix_micros("logged_at")
    runs = log.groupBy("load_id", "run_id").agg(
        F.max(event == "staged").alias("staged"),
        F.max(event == "refused").alias("refused"),
        F.min(F.when(event == "committed", at)).alias("committed_at"),
        F.max(at).alias("last_at"),
    )
    committed = runs.where(F.col("committed_at").isNotNull())
    winners = committed.groupBy("load_id").agg(F.min(F.struct("committed_at", "run_id")).alias("winner"))
    now = log.agg(F.max(at)).first()[0] or 0
    state = (
        F.when(F.col("winner.run_id") == F.col("run_id"), "committed")
        .when(F.col("winner").isNotNull(), "superseded")
        .when(F.col("refused"), "refused")
        .when(F.col("last_at") < now - int(timeout * 1e6), "abandoned")
        .otherwise("open")
    )
    return runs.where("staged").join(winners, "load_id", "left").select("load_id", "run_id", state.alias("state"))


def clean_up(wh: Warehouse, staged: Iterable[tuple[PendingLoad, str]]) -> int:
    """Remove the rows of runs whose state says that they were left behind.

    Committed and open runs aren't touched.  Returns how many runs still had rows.
    """
    left = [pending for pending, state in staged if state in LEFT_BEHIND and pending.report.rows_loaded]
    discard_all(wh, left)
    for pending in left:
        pending.report = LoadReport(pending.report.rows_sent, 0, pending.report.seconds)
    return len(left)


def replace_loads(wh: Warehouse, df: DataFrame, table: str, load_col: str, earlier: dict[str, PendingLoad]) -> dict[str, PendingLoad]:
    """Load anew every load that ``df`` names in ``load_col``; leave the others alone.

    All replacements become visible in one commit, after which the rows that
    they replace, known by the handles in ``earlier``, are removed.  If staging
    or the commit fails, the old rows stay.  Returns the handles of all loads.
    """
    staged = stage_many(wh, df, table, load_col)
    if not commit_chain(wh, list(staged.values())):
        raise LoadRefused(f"{len(staged)} loads of {table} were not replaced")
    discard_all(wh, [earlier[load_id] for load_id in staged.keys() & earlier.keys()])
    return earlier | staged


def stage_within(wh: Warehouse, df: DataFrame, table: str, load_id: str | None = None, seconds: float = LOAD_TIMEOUT) -> PendingLoad:
    """Stage a load, but end its running tasks and drop its rows at the deadline."""
    context, tag = wh.spark.sparkContext, f"deadline-{uuid.uuid4().hex}"
    over, late = threading.Event(), threading.Event()

    def watch() -> None:
        if not over.wait(seconds):
            late.set()
            # Again and again, as the next job of the load may start after a call.
            while not over.is_set():
                context.cancelJobsWithTag(tag)
                over.wait(0.5)

    watcher = threading.Thread(target=watch, daemon=True)
    context.addJobTag(tag)
    context.setInterruptOnCancel(True)
    watcher.start()
    try:
        pending = stage_load(wh, df, table, load_id)
    except Exception as error:
        if late.is_set():
            raise DeadlineExceeded(f"load into {table} was ended after {seconds} s") from error
        raise
    finally:
        over.set()
        watcher.join()
        context.setInterruptOnCancel(False)
        context.removeJobTag(tag)
    if late.is_set():
        discard(wh, pending)
        raise DeadlineExceeded(f"load into {table} was ended after {seconds} s")
    return pending


def load_within(
    wh: Warehouse,
    source: Callable[[], DataFrame],
    table: str,
    load_id: str | None = None,
    seconds: float = LOAD_TIMEOUT,
    attempts: int = 2,
    after_attempt: Callable[[str], None] = lambda outcome: None,
) -> LoadReport:
    """Load ``source()``, giving each attempt a deadline.

    An attempt still running then is ended, leaves no rows, and the next one
    reads the source from the start.  After the last one the error is raised.
    ``after_attempt`` is told how each attempt went: "ok" or "timeout".
    """
    for left in reversed(range(attempts)):
        try:
            report = commit_load(wh, stage_within(wh, source(), table, load_id, seconds))
        except DeadlineExceeded:
            after_attempt("timeout")
            if not left:
                raise
        else:
            after_attempt("ok")
            return report
