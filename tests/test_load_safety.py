"""Loads stay whole when they run side by side, are cut down, or read a shuffled input."""

from __future__ import annotations

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from loadsmith.operators.loads import bulk_load, load_parts_until_complete, read_committed
from loadsmith.operators.segments import salted_split
from loadsmith.operators.tables import TargetSpec, Warehouse, create_table
from loadsmith.session import new_scratch
from loadsmith.streaming.feed_stream import run_available
from loadsmith.streaming.json_stream import JsonLinesLoader, text_stream


@pytest.fixture
def wh(spark) -> Warehouse:
    return Warehouse(spark, namespace=f"safe_{uuid.uuid4().hex[:8]}")


def test_concurrent_loads_all_commit_and_other_sessions_see_them(spark, wh):
    rows = spark.range(10)
    targets = [create_table(wh, rows.schema, TargetSpec(f"t{k}")) for k in range(3)]
    with ThreadPoolExecutor(8) as pool:
        reports = list(pool.map(lambda k: bulk_load(wh, rows, targets[k % 3], f"load-{k}"), range(12)))
    assert [r.rows_loaded for r in reports] == [10] * 12
    other = Warehouse(spark.newSession(), namespace=wh.namespace)
    assert [read_committed(other, t).count() for t in targets] == [40] * 3
    bulk_load(wh, rows, targets[0], "it's late")
    assert read_committed(other, targets[0]).count() == 50


def test_rerun_with_fewer_parts_replaces_all_parts(spark, wh):
    rows = spark.range(40)
    target = create_table(wh, rows.schema, TargetSpec("parts"))
    for n in (4, 2):
        load_parts_until_complete(wh, {k: rows.where(F.col("id") % n == k) for k in range(n)}, target, "all")
        assert sorted(r.id for r in read_committed(wh, target).collect()) == list(range(40))


def test_a_part_that_cannot_be_planned_is_not_retried(spark, wh):
    target = create_table(wh, spark.range(1).schema, TargetSpec("broken"))
    with pytest.raises((AnalysisException, ValueError)):
        load_parts_until_complete(wh, {0: spark.range(3), 1: spark.range(3).select(F.col("id").alias("other"))}, target, "all")
    assert spark.table(target).count() == 0


def test_parts_are_under_way_side_by_side(spark, wh):
    both = threading.Barrier(2, timeout=20)

    class Parts(dict):
        def __getitem__(self, part):
            both.wait()
            return spark.range(part + 1)

    target = create_table(wh, spark.range(1).schema, TargetSpec("side_by_side"))
    outcomes = load_parts_until_complete(wh, Parts({0: None, 1: None}), target, "all", patience=1)
    assert [(o.part, o.attempts, o.rows) for o in outcomes] == [(0, 1, 1), (1, 1, 2)]


def test_columns_may_start_with_an_underscore(spark, wh):
    rows = spark.range(3).select(F.col("id").alias("_id"))
    target = create_table(wh, rows.schema, TargetSpec("underscore"))
    bulk_load(wh, rows, target)
    assert sorted(r["_id"] for r in read_committed(wh, target).collect()) == [0, 1, 2]


def test_salted_split_keeps_every_row_of_a_shuffled_input(spark):
    rows = spark.range(20_000).select((F.col("id") % 7).alias("key"), "id").repartition(40, "key").join(spark.range(20_000), "id")
    split = salted_split(rows, ["key"], 4, 8)
    assert split.select("id").distinct().count() == split.count() == 20_000


def test_json_lines_are_checked_and_a_new_checkpoint_repeats_no_file(spark):
    # Made-up records for the test.
    wh = Warehouse(spark, namespace=f"json_{uuid.uuid4().hex[:8]}")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    folder = new_scratch(spark, "lines")

    def load(name: str, lines: list[str]) -> None:
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{folder}/{name}")
        loader = JsonLinesLoader(wh, schema, "records")
        run_available(text_stream(spark, f"{folder}/*/*.txt"), loader.process_batch, new_scratch(spark, "checkpoint"))

    load("one", ['{"a":1,"b":"x"}', '{"A":3}', '{"a":2} junk', '{"a":4,"c":0}', '{"a":5,"b":6}', '{"b":null}'])
    load("two", ['{"a":7}'])
    loader = JsonLinesLoader(wh, schema, "records")
    assert sorted((r.a or 0, r.b) for r in read_committed(wh, loader.target).collect()) == [(0, None), (1, "x"), (7, None)]
    assert read_committed(wh, loader.quarantine).count() == 4
