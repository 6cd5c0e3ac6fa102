"""Targets with a key, and joins of targets that are stored by one."""

from __future__ import annotations

import pytest

from loadsmith.operators import keyed_loads, loads
from loadsmith.operators.keyed_loads import commit_keyed
from loadsmith.operators.loads import bulk_load, read_committed, stage_load, stage_many
from loadsmith.operators.tables import TargetSpec, create_table, create_table_like
from loadsmith.plans.common import job_warehouse
from loadsmith.plans import tpch_loads
from loadsmith.plans.tpch_loads import orders_lines_stored_join


def test_loads_that_share_keys(spark, monkeypatch):
    wh = job_warehouse(spark, "keys")
    rows = lambda *keys: spark.createDataFrame([(k, s, 1) for k, s in keys], "k long, s string, v int")
    original = create_table(wh, rows((1, "a")).schema, TargetSpec("original", key=["k", "s"]))
    target = create_table_like(wh, "clone", original)
    assert wh.spec_of(target).key == ["k", "s"]
    stage = lambda *loads: [stage_load(wh, rows(*keys), target) for keys in loads]
    assert commit_keyed(wh, target, stage([(1, "a"), (1, "b")], [(2, "a"), (2, "a")], [(1, "b"), (3, "c")], [(3, "c")], [(None, "x")])) == [True, False, False, True, True]
    later = stage([(None, "x")], [(None, None)], [(1, "a"), (9, "z")], [(9, "z")])
    # Another loader commits between the check and the commit.
    check, other = keyed_loads.refused_runs, [stage_load(wh, rows((9, "z")), target)]

    def meanwhile(*args):
        found = check(*args)
        if other:
            keyed_loads.publish(wh, [other.pop()])
        return found

    monkeypatch.setattr(keyed_loads, "refused_runs", meanwhile)
    assert commit_keyed(wh, target, later) == [False, True, False, False]
    stored = [(r.k, r.s) for r in read_committed(wh, target).collect()]
    assert len(stored) == len(set(stored)) == 6 and spark.table(target).count() == 6


@pytest.mark.parametrize("listed", [3, 10_000])
def test_many_refused_loads_are_dropped_at_once(spark, monkeypatch, listed):
    monkeypatch.setattr(loads, "LISTED_RUNS", listed)
    wh = job_warehouse(spark, "refused")
    target = create_table(wh, spark.range(1).schema, TargetSpec("t", key=["id"]))
    rows = spark.range(20).selectExpr("id", "string(id) as load")
    staged = stage_many(wh, rows.union(rows.where("id < 12")), target, "load")
    statements, run = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, query, *a, **k: statements.append(query) or run(self, query, *a, **k))
    accepted = dict(zip(staged, commit_keyed(wh, target, list(staged.values()))))
    assert accepted == {str(k): k >= 12 for k in range(20)}
    assert sum("DROP" in query for query in statements) == 1
    assert sorted(r.id for r in spark.table(target).collect()) == list(range(12, 20))


def test_segments_grow_in_number_not_in_size(spark, data_root, monkeypatch):
    monkeypatch.setattr(tpch_loads, "SEGMENT_LINES", 300)
    lines = spark.read.parquet(f"{data_root}/sf0.001/lineitem.parquet").count()
    plan = orders_lines_stored_join(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    wanted = -(-lines // 300)
    assert wanted > 8 and f"{wanted} out of {wanted}" in plan and "Exchange" not in plan


def test_stored_join_moves_no_rows(spark, data_root):
    plan = orders_lines_stored_join(spark, f"{data_root}/sf0.001", 5)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    wh = job_warehouse(spark, "buckets")
    target = create_table(wh, spark.range(1).schema, TargetSpec("t", distributed_by=["id"], n_segments=3, bucketed=True))
    report = bulk_load(wh, spark.range(100), target)
    assert len(report.tasks) == 3 and read_committed(wh, target).count() == 100
