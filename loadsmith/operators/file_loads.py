"""Loads that go through files: file-staged, external-table and ordered loads.

* **File-staged**: rows are first written as COPY text files, which double
  as a restart point; the load then reads the files, never the source.  A
  restart that finds the files complete loads them again under the same load id, so every row is loaded exactly once.
* **External table**: rows are published as delimited files; a text table is
  defined over the folder, a view parses its lines into the typed columns,
  and ``INSERT … SELECT`` from the view loads the target.  Row order is not
  kept.
* **Ordered**: rows are range-partitioned and sorted within partitions before
  writing, so reading the files in name order and each file in order yields
  the rows in the requested order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.functions.copytext import encode_line
from loadsmith.operators.loads import LoadReport, commit_load, stage_load
from loadsmith.operators.tables import Warehouse
from loadsmith.sources.copy_text import parse_copy_lines, read_copy_text


def complete_attempt(spark: SparkSession, stage_dir: str) -> tuple[str, int] | None:
    """The first attempt under ``stage_dir`` whose files are complete, and how many rows they hold.

    An attempt is complete once its row count was written after its files.
    Asks the Hadoop file system the folder lives on, so it works for any
    shared store the cluster uses.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{stage_dir.rstrip('/')}/rows-*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    counts = sorted(str(st.getPath().getParent().toString()) for st in fs.globStatus(pattern) or [])
    if not counts:
        return None
    folder, _, name = counts[0].rpartition("/rows-")
    return f"{folder}/attempt-{name}", spark.read.schema("rows long").json(counts[0]).first()["rows"]


def write_copy_files(df: DataFrame, path: str, columns: list[str] | None = None) -> int:
    """Write rows as COPY text files into a new folder and return their number.

    The files are UTF-8 with LF line ends and no header.  Readers drop a
    byte-order mark at the start of a file, so a text that begins with one is
    escaped there.
    """
    written = Observation(f"written_{uuid.uuid4().hex}")
    lines = df.observe(written, F.count(F.lit(1)).alias("rows")).select(encode_line(df, columns).alias("value"))
    marked = F.regexp_replace("value", F.lit("\\A\ufeff"), F.lit("\\\\\ufeff"))
    lines.select(marked.alias("value")).write.option("lineSep", "\n").text(path)
    return int(written.get.get("rows", 0))


def file_staged_load(
    wh: Warehouse, df: DataFrame, table: str, stage_dir: str, load_id: str | None = None
) -> LoadReport:
    """Write ``df`` as COPY text files under ``stage_dir``, then load the files.

    Each write goes to a new ``attempt-*`` folder; a restart that finds a
    complete attempt reuses its files instead of rewriting them, and an
    unfinished attempt is simply ignored.  The load id defaults to one derived
    from ``stage_dir``, so a restart replaces its own rows.  The commit is
    refused unless as many rows are loaded as the source sent to the files.
    """
    spark = wh.spark
    attempt = complete_attempt(spark, stage_dir)
    if attempt is None:
        name = uuid.uuid4().hex
        files = f"{stage_dir.rstrip('/')}/attempt-{name}"
        rows = write_copy_files(df, files)
        spark.createDataFrame([(rows,)], "rows long").coalesce(1).write.json(f"{stage_dir.rstrip('/')}/rows-{name}")
    else:
        files, rows = attempt
    read = read_copy_text(spark, files, df.schema, as_written=True)
    return commit_load(wh, stage_load(wh, read.good, table, load_id or f"files:{stage_dir}", declared_rows=rows))


def external_text_table(wh: Warehouse, folder: str, name: str, schema_name: str = "public") -> str:
    """Define a text table over a published folder of delimited files."""
    wh.ensure_database(schema_name)
    qualified = wh.qualified(name, schema_name)
    wh.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} (value STRING) USING text "
        f"OPTIONS (lineSep '\\n') LOCATION '{folder}'"
    )
    return qualified


def external_table_view(wh: Warehouse, text_table: str, schema: T.StructType, view: str) -> str:
    """A view over the text table with the columns and types of ``schema``.

    Lines that do not parse are left out of the view; :func:`external_table_load`
    refuses the load when there are any.
    """
    read = parse_copy_lines(wh.spark.table(text_table), "value", schema, [], as_written=True)
    read.good.createOrReplaceTempView(view)
    return view


def external_table_load(
    wh: Warehouse, df: DataFrame, table: str, folder: str, columns: list[str] | None = None
) -> LoadReport:
    """Publish ``df`` as delimited files, define an external table over them, insert-select it.

    The commit is refused unless the table yields as many rows as were published.
    """
    data = df.select(*(columns or df.columns))
    rows = write_copy_files(data, folder)
    tag = uuid.uuid4().hex[:8]
    text_table = external_text_table(wh, folder, f"ext_{tag}")
    view = external_table_view(wh, text_table, data.schema, f"ext_view_{tag}")
    return commit_load(wh, stage_load(wh, wh.spark.table(view), table, declared_rows=rows))


def ordered_write(df: DataFrame, order: list, path: str, n_files: int | None = None) -> None:
    """Write ``df`` so that files in name order, rows in file order, follow ``order``.

    Range partitioning sends each key range to one task, whose file name
    carries the task index; sorting within the partition orders each file.
    Without ``n_files`` there are up to ``spark.sql.shuffle.partitions`` ranges,
    and adaptive execution joins neighbouring small ones.
    """
    ranges = df.repartitionByRange(n_files, *order) if n_files else df.repartitionByRange(*order)
    ranges.sortWithinPartitions(*order).write.parquet(path)


def read_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """Rows of an ordered write with ``position``: 1-based place taking files by name, rows in order.

    Positions come from per-file row counts (one small row per file) turned
    into offsets, plus each row's index inside its file.  The offsets go to
    every task and rows stay where they are read, so no task ever has to see
    all rows, or all of a file.
    """
    df = spark.read.parquet(path)
    cols = df.columns
    tagged = df.select(
        *cols, F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    counts = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_file", (F.sum("_n").over(Window.orderBy("_file")) - F.col("_n")).alias("_offset")
    )
    return tagged.join(F.broadcast(offsets), "_file").select(
        (F.col("_offset") + F.col("_row") + F.lit(1)).cast("bigint").alias("position"), *cols
    )
