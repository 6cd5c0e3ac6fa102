"""Loads through files keep every row, restart from complete files, and dumps can be judged again."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.operators import loads
from loadsmith.operators.file_loads import complete_attempt, external_table_load, file_staged_load, read_in_file_order
from loadsmith.operators.loads import LoadRefused, bulk_load, read_committed
from loadsmith.operators.tables import TargetSpec, Warehouse, create_table
from loadsmith.plans import copy_files
from loadsmith.plans.common import job_warehouse
from loadsmith.session import new_scratch, read_table

# Made-up texts that a line format can easily lose.
HARD_TEXTS = ["", "﻿marked", "NULL", "\\", "a;b", "x\r", "\n", " ", None]


@pytest.fixture
def wh(spark) -> Warehouse:
    return Warehouse(spark, namespace=f"files_{uuid.uuid4().hex[:8]}")


def _texts(df) -> list:
    return sorted((r["t"] for r in df.collect()), key=repr)


def test_one_text_column_survives_files_and_a_restart(spark, wh):
    rows = spark.createDataFrame([(t,) for t in HARD_TEXTS], "t string").repartition(9)
    staged, published = (create_table(wh, rows.schema, TargetSpec(n)) for n in ("staged", "published"))
    folder = new_scratch(spark, "attempts")
    assert file_staged_load(wh, rows, staged, folder).rows_loaded == len(HARD_TEXTS)
    external_table_load(wh, rows, published, new_scratch(spark, "published"))
    assert _texts(read_committed(wh, staged)) == _texts(read_committed(wh, published)) == sorted(HARD_TEXTS, key=repr)
    # The restart reads the files: a source that has changed meanwhile isn't asked again.
    file_staged_load(wh, rows.limit(1), staged, folder)
    assert _texts(read_committed(wh, staged)) == sorted(HARD_TEXTS, key=repr)


def test_files_with_another_row_count_are_refused(spark, wh):
    rows = spark.range(5).select("id")
    target = create_table(wh, rows.schema, TargetSpec("short"))
    folder = new_scratch(spark, "attempts")
    file_staged_load(wh, rows, target, folder)
    files, _ = complete_attempt(spark, folder)
    spark.createDataFrame([("6",)], "value string").write.mode("append").text(files)
    with pytest.raises(LoadRefused):
        file_staged_load(wh, rows, target, folder)
    assert read_committed(wh, target).count() == 5


def test_many_commits_are_read_through_the_log(spark, wh, monkeypatch):
    target = create_table(wh, spark.range(1).schema, TargetSpec("many"))
    for load_id in ("a", "b", "a"):
        bulk_load(wh, spark.range(3), target, load_id)
    monkeypatch.setattr(loads, "LISTED_RUNS", 1)
    assert read_committed(wh, target).count() == 6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reparsed_dump_lines(spark, data_root, folder):
    lines = {(r.file_name, r.line_no): r.line for r in read_table(spark, f"{data_root}/{folder}", "copy_lines").collect()}
    counts = {}
    for key, line in lines.items():
        text = re.sub("\r\\Z", "", line.removeprefix("﻿"))
        counts[key] = len(re.split(r"(?<!\\)(?:\\\\)*;", text))
    got = copy_files.dump_file_reparse(spark, f"{data_root}/{folder}").collect()
    assert got and len({(r.file_name, r.line_no) for r in got}) == len(got)
    # With ten fields the new layout changes nothing, so only lines of nine or eleven can be recovered.
    assert {counts[r.file_name, r.line_no] for r in got} <= {9, 11}
    for r in got:
        assert r.extra is None or counts[r.file_name, r.line_no] == 11
        assert str(r.reading_id) == lines[r.file_name, r.line_no].removeprefix("﻿").split(";")[0].lstrip("+") or r.reading_id is None


def test_reimport_moves_each_line_once(spark, wh):
    # Made-up dump lines: no note, an extra field, a dangling backslash, too few fields.
    good = "{};A;t;1;2;1.5;2.5;2024-01-01;2024-01-01 00:00:00"
    texts = [good.format(1) + ";note", good.format(2), good.format(3) + ";note;more", good.format(4) + ";x\\", "5;A", good.format("six")]
    lines = spark.createDataFrame([("f", n, t) for n, t in enumerate(texts, 1)], "file_name string, line_no long, line string")
    target, quarantine, _ = copy_files.import_dump_lines(spark, wh, lines, TargetSpec("dump"))
    layout = T.StructType([*copy_files.DUMP_LAYOUT.fields, T.StructField("extra", T.StringType())])
    for _ in range(2):
        copy_files.reimport_quarantined(wh, target, quarantine, layout, optional=2)
        moved = read_committed(wh, target).orderBy("line_no").select("reading_id", "note", "extra").collect()
        assert [tuple(r) for r in moved] == [(1, "note", None), (2, None, None), (3, "note", "more")]
        left = read_committed(wh, quarantine).orderBy("line_no")
        assert [r.line for r in left.select("line").collect()] == texts[3:]
        assert left.where(F.col("reason").isNull()).count() == 0


def test_lines_that_a_dump_file_gains_are_loaded(spark):
    # Made-up dump lines.
    wh = job_warehouse(spark, "growing-dump")
    lines = [("a", k, f"{k};x;t;1;2;1.5;1.0;2026-01-01;2026-01-01 00:00:00+00;n" if k % 5 else "bad") for k in range(1, 13)]
    table = lambda keep: spark.createDataFrame([line for line in lines if keep(line[1])], "file_name string, line_no long, line string")
    # Lines 4 and 5 come last, after those around them.
    for keep in (lambda k: k < 4, lambda k: k < 4, lambda k: k < 9 and k not in (4, 5), lambda k: True, lambda k: True):
        target, quarantine, _ = copy_files.import_dump_lines(spark, wh, table(keep), TargetSpec("dump"))
    assert sorted(r.line_no for r in read_committed(wh, target).collect()) == [k for k in range(1, 13) if k % 5]
    assert sorted(r.line_no for r in read_committed(wh, quarantine).collect()) == [5, 10]


def test_rows_get_their_places_where_they_are_read(spark):
    folder = new_scratch(spark, "placed")
    spark.range(0, 100, 1, 4).write.parquet(folder)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send
    try:
        placed = read_in_file_order(spark, folder)
        assert sorted((r.position, r.id) for r in placed.collect()) == [(k + 1, k) for k in range(100)]
        assert "SortMergeJoin" not in placed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
