"""Reading folders of COPY text files into typed tables.

Files are read as text split on LF only (a CR before the LF is then dropped
by the line rules), so a CR inside a field can never end a line early.
Each line keeps its file and its 1-based line number, counted in file order
across the file's input splits (see :func:`number_lines`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.functions.copytext import parse_lines


def number_lines(lines: DataFrame, file_col: str) -> DataFrame:
    """Add ``line_no``, the 1-based line number within each file.

    ``lines`` must carry ``_block`` (the byte offset of the input split,
    ``_metadata.file_block_start``) and ``_mid`` (a monotonically increasing id
    taken right after the scan).  Each split numbers its own lines (a group
    no larger than one split), and the line counts of the splits before it in
    the same file (a small table: one row per split) give its offset, so a
    large file is never gathered into one task.
    """
    local = F.row_number().over(Window.partitionBy(file_col, "_block").orderBy("_mid"))
    counted = lines.groupBy(file_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counted.select(
        file_col,
        "_block",
        (F.sum("_n").over(Window.partitionBy(file_col).orderBy("_block")) - F.col("_n")).alias("_offset"),
    )
    return (
        lines.withColumn("_local", local)
        .join(offsets, [file_col, "_block"])
        .withColumn("line_no", (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_local", "_offset", "_block", "_mid")
    )


def read_text_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Lines of every text file under ``path``: ``file_path``, ``line`` (and ``line_no``)."""
    raw = spark.read.option("lineSep", "\n").text(path)
    if not numbered:
        return raw.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))
    lines = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    return number_lines(lines, "file_path").select("file_path", "line_no", "line")


@dataclass
class CopyRead:
    """Result of reading COPY text: typed good rows, bad lines, and the status of every line."""

    good: DataFrame
    bad: DataFrame
    lines: DataFrame


def parse_copy_lines(
    lines: DataFrame, line_col: str, schema: T.StructType, keep: list[str], as_written: bool = False
) -> CopyRead:
    """Split parsed lines into good typed rows and bad lines with a reason."""
    parsed = parse_lines(lines, line_col, schema, keep, as_written)
    good = parsed.where(F.col("_status") == "good").select(*keep, *schema.fieldNames())
    bad = parsed.where(F.col("_status") == "bad").select(
        *keep, F.col("_raw_line").alias(line_col), F.col("_reason").alias("reason")
    )
    return CopyRead(good, bad, parsed)


def read_copy_text(
    spark: SparkSession, path: str, schema: T.StructType, with_position: bool = False, as_written: bool = False
) -> CopyRead:
    """Read a folder of COPY text files with ``schema``.

    With ``with_position`` the rows keep ``file_path`` and ``line_no``.  Set
    ``as_written`` for files that this library wrote, whose lines need no clean-up.
    """
    lines = read_text_lines(spark, path, numbered=with_position)
    keep = ["file_path", "line_no"] if with_position else []
    return parse_copy_lines(lines, "line", schema, keep, as_written)
