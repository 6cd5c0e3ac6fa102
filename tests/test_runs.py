"""Runs of loads: their states, replacing and removing them, deadlines, and records that a stream skipped."""

from __future__ import annotations

import datetime as dt
import time
import uuid

import pytest
from pyspark.sql import functions as F

from loadsmith.operators.loads import commit_chain, commit_load, read_committed, stage_load, stage_many
from loadsmith.operators.runs import DeadlineExceeded, clean_up, load_within, replace_loads, run_states, stage_within
from loadsmith.operators.tables import TargetSpec, Warehouse, create_table
from loadsmith.plans import load_upkeep
from loadsmith.session import new_scratch, read_table
from loadsmith.streaming.device_state import devices_seen
from loadsmith.streaming.feed_stream import run_every, skipped_deliveries


@pytest.fixture
def wh(spark) -> Warehouse:
    return Warehouse(spark, namespace=f"runs_{uuid.uuid4().hex[:8]}", location=new_scratch(spark, "test-runs"))


def test_states_of_runs(spark):
    at = lambda minutes: dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minutes)
    log = [
        ("a", "1", "staged", 0), ("a", "2", "Staged ", 1), ("a", "2", "committed", 2), ("a", "1", "committed", 2), ("a", "2", "committed", 9),
        ("b", "1", "staged", 0), ("b", "1", "refused", 1),
        ("c", "1", "staged", 30), ("d", "1", "staged", 29), ("e", "1", "committed", 90),
    ]
    rows = spark.createDataFrame([(*r[:3], at(r[3])) for r in log], "load_id string, run_id string, event string, logged_at timestamp")
    found = {(r.load_id, r.run_id): r.state for r in run_states(rows.union(rows)).collect()}
    assert found == {("a", "1"): "committed", ("a", "2"): "superseded", ("b", "1"): "refused", ("c", "1"): "open", ("d", "1"): "abandoned"}
    assert run_states(rows.limit(0)).count() == 0


def test_clean_up_leaves_committed_and_open_runs(spark, wh):
    rows = spark.range(10)
    target = create_table(wh, rows.schema, TargetSpec("t"))
    runs = {state: stage_load(wh, rows, target, state) for state in ("committed", "open", "refused", "abandoned")}
    commit_load(wh, runs["committed"])
    staged = [(pending, state) for state, pending in runs.items()]
    assert clean_up(wh, staged) == 2
    assert clean_up(wh, staged) == 0
    assert spark.table(target).count() == 20
    commit_load(wh, runs["open"])
    assert read_committed(wh, target).count() == 20


def test_a_load_adds_no_file_per_task(spark, wh):
    rows = spark.range(400).select("id", (F.col("id") % 5).cast("string").alias("part")).repartition(8)
    target = create_table(wh, spark.range(1).schema, TargetSpec("t"))
    loads = stage_many(wh, rows, target, "part")
    assert {name: p.report.rows_loaded for name, p in loads.items()} == {str(k): 80 for k in range(5)}
    assert len(spark.table(target).inputFiles()) == 5


def test_replaced_loads_leave_others_alone(spark, wh):
    rows = spark.range(30).select("id", (F.col("id") % 3).cast("string").alias("part"))
    target = create_table(wh, rows.schema, TargetSpec("t"))
    loads = stage_many(wh, rows, target, "part")
    commit_chain(wh, list(loads.values()))
    broken = rows.where("part = '1'").withColumn("id", F.when(F.col("id") < 20, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")).cast("long")))
    with pytest.raises(Exception, match="made to fail"):
        replace_loads(wh, broken, target, "part", loads)
    assert read_committed(wh, target).count() == 30
    for _ in range(2):
        loads = replace_loads(wh, rows.where("part = '1' and id < 5"), target, "part", loads)
        assert sorted(r.id for r in read_committed(wh, target).collect() if r.part == "1") == [1, 4]
        assert spark.table(target).count() == 22


def test_a_stalled_attempt_ends_at_its_deadline(spark, wh):
    def hang(batches):
        for batch in batches:
            yield batch
            time.sleep(600)

    rows = spark.range(100)
    target = create_table(wh, rows.schema, TargetSpec("t"))
    started = time.monotonic()
    with pytest.raises(DeadlineExceeded):
        stage_within(wh, rows.mapInArrow(hang, rows.schema), target, seconds=2)
    assert time.monotonic() - started < 60
    assert spark.table(target).count() == 0
    sources, outcomes = iter([rows.mapInArrow(hang, rows.schema), rows]), []
    assert load_within(wh, lambda: next(sources), target, seconds=15, after_attempt=outcomes.append).rows_loaded == 100
    assert outcomes == ["timeout", "ok"]


def test_skipped_deliveries_against_every_pair(spark, data_root):
    for folder in ("sf0.001", "odd"):
        records = read_table(spark, f"{data_root}/{folder}", "feed_records")
        commits = read_table(spark, f"{data_root}/{folder}", "offset_commits")
        ranges = {}
        for r in commits.collect():
            ranges.setdefault((r.topic, r.kpartition), set()).add((r.from_offset, r.until_offset))
        want = set()
        for r in records.collect():
            mine = ranges.get((r.topic, r.kpartition), ())
            if any(until > r.koffset for _, until in mine) and not any(first <= r.koffset < until for first, until in mine):
                want.add((r.topic, r.kpartition, r.koffset))
        found = [(r.topic, r.kpartition, r.koffset) for r in skipped_deliveries(records, commits).collect()]
        assert len(found) == len(want) and set(found) == want


def test_backfill_loads_every_skipped_record(spark, sf_mid):
    filled = load_upkeep.feed_gap_backfill(spark, sf_mid).collect()
    assert filled and all(r.loaded_rows for r in filled if r.payload and r.payload.startswith('{"ts":"'))
    assert not any(r.loaded_rows for r in filled if not r.payload)


def test_latest_reading_of_each_device(spark):
    # Made-up readings for the test.
    rows = [
        (1, "2026-01-01T10:00:00Z", 0, 5, 0), (1, "2026-01-01T12:30:00+02:00", 0, 1, 0), (1, "2026-01-01T10:30:00.0Z", 1, 0, 0),
        (1, "2026-01-02", 9, 9, 9), (None, "2026-01-01T10:00:00Z", 0, 0, 0), (2, None, 0, 0, 0), (3, "2026-01-01T10:00:00Z\n", 0, 0, 0),
    ]
    readings = spark.createDataFrame(rows, "device long, ts string, kpartition int, koffset long, elem int")
    readings = readings.selectExpr("*", "cast(null as string) site", "1D kwh", "1 volt")
    found = devices_seen(readings).select("device", "readings", "latest.kpartition", "latest.koffset").collect()
    assert [tuple(r) for r in found] == [(1, 3, 1, 0)]


def test_a_timed_stream_takes_in_what_arrives_while_it_runs(spark):
    folder, seen = new_scratch(spark, "timed"), []
    spark.range(3).write.parquet(f"{folder}/a")
    stream = spark.readStream.schema("id long").parquet(f"{folder}/*/*.parquet")
    query = run_every(stream, lambda batch, _: seen.append(batch.count()), new_scratch(spark, "timed-checkpoint"), seconds=0.5)
    try:
        query.processAllAvailable()
        spark.range(4).write.parquet(f"{folder}/b")
        query.processAllAvailable()
        assert query.isActive and sum(seen) == 7
    finally:
        query.stop()
