"""Segment operators on small hand-made tables."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadsmith.operators import segments as seg
from loadsmith.plans import readings_segments
from loadsmith.session import new_scratch
from tests.brute import segment


def test_one_file_per_segment_with_its_id(spark):
    df = spark.createDataFrame([(i % 17, f"note {i}") for i in range(400)], "dev bigint, note string")
    path = new_scratch(spark, "test-segfiles")
    seg.write_segment_files(df, ["dev"], 6, path, ["dev", "note"])
    local = path.replace("file:", "")
    folders = sorted(glob.glob(f"{local}/seg_id=*"))
    expected = {segment(str(k), 6) for k in range(17)}
    assert {int(f.rsplit("=", 1)[1]) for f in folders} == expected
    for f in folders:
        files = [x for x in os.listdir(f) if x.startswith("part-")]
        assert len(files) == 1
        data = open(os.path.join(f, files[0]), "rb").read()
        assert data.endswith(b"\n") and b"\r" not in data
    stats = {r["seg_id"]: r["rows"] for r in seg.segment_file_stats(spark, path).collect()}
    assert sum(stats.values()) == 400


def test_balancing_more_tasks_than_segments(spark):
    out = {r["seg_id"]: r["task_id"] for r in seg.balance_segments(spark, {0: 5, 1: 9}, 3, 5).collect()}
    assert out == {1: 0, 0: 1, 2: 2}


def test_hot_keys_threshold_is_inclusive(spark):
    rows = [(1,)] * 10 + [(2,)] * 9 + [(None,)] * 981
    got = {r["dev"]: r["rows"] for r in seg.hot_keys(spark.createDataFrame(rows, "dev bigint"), "dev", 6, 0.01).collect()}
    assert got == {1: 10}


def test_salted_split_slices_stay_within_a_segment(spark):
    df = spark.createDataFrame([(i % 3 if i % 10 else 7,) for i in range(2000)], "dev bigint").repartition(5)
    split = seg.salted_split(df, ["dev"], 6, 12)
    per = split.groupBy("slice", "seg_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("dev").alias("d")).collect()
    sizes: dict[int, list[int]] = {}
    for r in per:
        sizes.setdefault(r["seg_id"], []).append(r["n"])
    for s, ns in sizes.items():
        assert max(ns) - min(ns) <= 1
    assert split.count() == 2000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_task_loads_one_slice(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/readings.parquet").select("device_id").collect()
    sizes = Counter(segment("" if r[0] is None else str(r[0]), 6) for r in rows)
    most, want = -(-len(rows) // 24), {}
    for seg_id, n in sizes.items():
        slices = -(-n // most)
        want |= {(seg_id, k): n // slices + (k < n % slices) for k in range(slices)}
    found = readings_segments.segment_sliced_load(spark, f"{data_root}/{folder}").collect()
    assert {(r.seg_id, r.slice): r.rows_sent for r in found} == want and len(found) == len(want)
    assert all(r.rows_loaded == r.rows_sent and r.seconds > 0 for r in found)


def test_segment_id_is_in_the_file_name(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/readings.parquet").select("device_id").collect()
    found = readings_segments.readings_segment_files(spark, f"{data_root}/sf0.01").collect()
    assert {r.seg_id: r.rows for r in found} == Counter(segment("" if r[0] is None else str(r[0]), 6) for r in rows)
