"""Reading text files: line numbers stay in file order across input splits."""

from __future__ import annotations

from loadsmith.session import new_scratch
from loadsmith.sources.copy_text import read_text_lines


def test_line_numbers_across_many_splits(spark):
    path = new_scratch(spark, "test-lines")
    rows = [(f"line {i:05d} " + "x" * (i % 50),) for i in range(1, 3001)]
    spark.createDataFrame(rows, "value string").coalesce(1).write.option("lineSep", "\n").text(path)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        # Small splits: the single file is read by dozens of tasks.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        assert spark.read.text(path).rdd.getNumPartitions() > 10
        lines = read_text_lines(spark, path, numbered=True)
        got = {r["line_no"]: r["line"] for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(got) == 3000
    assert all(got[n].startswith(f"line {n:05d} ") for n in range(1, 3001))
