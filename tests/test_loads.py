"""Stage, commit, chain and rerun semantics of loads into Spark tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadsmith.operators.loads import (
    LoadRefused,
    bulk_load,
    commit_chain,
    commit_load,
    read_committed,
    stage_load,
)
from loadsmith.operators.tables import TargetSpec, Warehouse, create_table, create_table_like, drop_table
from loadsmith.session import new_scratch
from tests.brute import segment


@pytest.fixture()
def wh(spark):
    import uuid

    return Warehouse(spark, namespace=f"t{uuid.uuid4().hex[:8]}", location=new_scratch(spark, "test-wh"))


def _rows(spark, n, start=0):
    return spark.range(start, start + n).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))


def test_staged_rows_are_invisible_until_commit(spark, wh):
    t = create_table(wh, _rows(spark, 1).schema, TargetSpec("t"))
    pending = stage_load(wh, _rows(spark, 50), t)
    assert read_committed(wh, t).count() == 0
    commit_load(wh, pending)
    assert read_committed(wh, t).count() == 50


def test_two_staged_loads_both_survive_and_commit_once(spark, wh):
    t = create_table(wh, _rows(spark, 1).schema, TargetSpec("t"))
    a = stage_load(wh, _rows(spark, 10), t)
    b = stage_load(wh, _rows(spark, 20, 100), t)
    commit_load(wh, b)
    commit_load(wh, a)
    assert read_committed(wh, t).count() == 30


def test_chain_commits_all_or_nothing(spark, wh):
    t1 = create_table(wh, _rows(spark, 1).schema, TargetSpec("a"))
    t2 = create_table(wh, _rows(spark, 1).schema, TargetSpec("b", "other"))
    p1, p2 = stage_load(wh, _rows(spark, 5), t1), stage_load(wh, _rows(spark, 7), t2)
    p2.declared_rows = 8
    assert not commit_chain(wh, [p1, p2])
    assert read_committed(wh, t1).count() == 0 and read_committed(wh, t2).count() == 0
    q1, q2 = stage_load(wh, _rows(spark, 5), t1), stage_load(wh, _rows(spark, 7), t2)
    assert commit_chain(wh, [q1, q2])
    assert read_committed(wh, t1).count() == 5 and read_committed(wh, t2).count() == 7


def test_declared_count_mismatch_is_refused(spark, wh):
    t = create_table(wh, _rows(spark, 1).schema, TargetSpec("t"))
    p = stage_load(wh, _rows(spark, 5), t, declared_rows=6)
    with pytest.raises(LoadRefused):
        commit_load(wh, p)
    assert read_committed(wh, t).count() == 0
    assert spark.table(t).count() == 0


def test_rerun_replaces_only_its_own_load(spark, wh):
    t = create_table(wh, _rows(spark, 1).schema, TargetSpec("t"))
    bulk_load(wh, _rows(spark, 3, 1000), t, load_id="other")
    bulk_load(wh, _rows(spark, 10), t, load_id="mine")
    bulk_load(wh, _rows(spark, 10), t, load_id="mine")
    seen = read_committed(wh, t, with_load_id=True)
    assert seen.where(F.col("_load_id") == "mine").count() == 10
    assert seen.where(F.col("_load_id") == "other").count() == 3


def test_failed_write_leaves_nothing(spark, wh):
    t = create_table(wh, _rows(spark, 1).schema, TargetSpec("t"))
    boom = _rows(spark, 100).where(
        F.coalesce(F.when(F.col("k") == 50, F.raise_error(F.lit("made-up failure for the test"))).cast("boolean"), F.lit(True))
    )
    with pytest.raises(Exception):
        stage_load(wh, boom, t, load_id="x")
    assert spark.table(t).count() == 0
    bulk_load(wh, _rows(spark, 100), t, load_id="x")
    assert read_committed(wh, t).count() == 100


def test_distributed_and_ranged_layout(spark, wh):
    df = spark.createDataFrame(
        [(1, "2026-01-05"), (2, "2026-02-05"), (3, None), (42, "2030-01-01")], "dev bigint, d string"
    ).select("dev", F.col("d").cast("date").alias("d"))
    spec = TargetSpec("h", distributed_by=["dev"], n_segments=6, partition_by="d", range_bounds=["2026-01-01", "2026-02-01", "2026-03-01"])
    t = create_table(wh, df.schema, spec)
    bulk_load(wh, df, t)
    stored = {(r["dev"], r["_seg"], r["_range"]) for r in spark.table(t).collect()}
    want_range = {1: "2026-01-01", 2: "2026-02-01", 3: "default", 42: "default"}
    assert stored == {(k, segment(str(k), 6), want_range[k]) for k in want_range}


def test_a_load_adds_one_file_to_each_segment(spark, wh):
    target = create_table(wh, _rows(spark, 1).schema, TargetSpec("few_files", distributed_by=["k"], n_segments=4))
    bulk_load(wh, _rows(spark, 400).repartition(8), target)
    files = spark.table(target).select("_seg", "_metadata.file_path").distinct().groupBy("_seg").count().collect()
    assert {r["_seg"]: r["count"] for r in files} == {seg: 1 for seg in range(4)}
    # Rows that the caller has dealt to tasks stay with them.
    report = bulk_load(wh, _rows(spark, 400).repartition(8), target, as_dealt=True)
    assert len(report.tasks) == 8


def test_clone_and_drop(spark, wh):
    t = create_table(wh, _rows(spark, 1).schema, TargetSpec("t", distributed_by=["k"]))
    bulk_load(wh, _rows(spark, 5), t)
    clone = create_table_like(wh, "t_clone", t)
    assert read_committed(wh, clone).count() == 0
    assert spark.table(clone).schema == spark.table(t).schema
    drop_table(wh, "t_clone")
    drop_table(wh, "never_created")
    assert not wh.exists("t_clone") and wh.exists("t")
