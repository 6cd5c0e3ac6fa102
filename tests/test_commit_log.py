"""Numbered commits, snapshots of the log, and earlier states of a table."""

from __future__ import annotations

import pytest
from loadsmith.operators.loads import commit_load, read_committed, stage_load
from loadsmith.operators.tables import TargetSpec, create_table
from loadsmith.plans.common import job_warehouse


def _row(k: int) -> dict:
    return {"commit_id": str(k), "table_name": "t", "load_id": f"load {k}", "run_id": f"run {k}", "rows": k, "records": None, "committed_ns": 0}


def test_a_table_as_it_stood(spark):
    wh = job_warehouse(spark, "as-of")
    target = create_table(wh, spark.range(1).schema, TargetSpec("t", column_types={"id": "it's \\ a type"}))
    assert wh.spec_of(target).column_types == {"id": "it's \\ a type"}
    for load_id, rows in (("a", 3), ("b", 4), ("a", 5)):
        commit_load(wh, stage_load(wh, spark.range(rows), target, load_id))
    assert [read_committed(wh, target, as_of=k).count() for k in range(4)] == [0, 3, 7, 9]
    assert read_committed(wh, target).count() == 9
