"""Jobs that move tables through COPY text files and read dumps back."""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.functions.copytext import DELIMITER, NULL_MARKER, clean_line, split_fields, split_is_exact
from loadsmith.operators.file_loads import (
    external_table_load,
    file_staged_load,
    ordered_write,
    read_in_file_order,
    write_copy_files,
)
from loadsmith.operators.loads import LoadRefused, commit_chain, committed_commits, empty_pending, read_committed, stage_all
from loadsmith.operators.ordered_target import OrderedTarget
from loadsmith.operators.tables import LOAD_COL, TargetSpec, Warehouse, create_table, data_schema, read_specs
from loadsmith.plans.common import job_warehouse
from loadsmith.plans.readings_text import SCALAR_COLUMNS
from loadsmith.session import new_scratch, read_table
from loadsmith.sources.copy_text import parse_copy_lines, read_copy_text

LOG = logging.getLogger("loadsmith")

# Field layout of the readings COPY dumps, in file order.
DUMP_LAYOUT = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("channel", T.ShortType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("amount", T.DecimalType(20, 10)),
        T.StructField("read_date", T.DateType()),
        T.StructField("read_ts", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
# Runs of imported lines: a file may be read while it still grows.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("block", T.LongType()),
        T.StructField("first_line", T.LongType()),
        T.StructField("last_line", T.LongType()),
    ]
)
# Lines of a file that share a block of the ledger, so that a huge file is looked up in parts.
LEDGER_BLOCK = 1 << 20


# Round trips return their source unchanged (DuckDB SQL).
DOCUMENTS_COPY_ROUNDTRIP_SQL = "SELECT * FROM documents"
PAGES_EXTERNAL_ROUNDTRIP_SQL = "SELECT * FROM pages"
READINGS_EXTERNAL_TABLE_LOAD_SQL = f"SELECT {', '.join(SCALAR_COLUMNS)} FROM readings"
READINGS_FILE_STAGED_LOAD_SQL = "SELECT * FROM readings"

# Position of each reading in (read_ts nulls first, reading_id) order (DuckDB SQL).
READINGS_ORDERED_LOAD_SQL = """
SELECT row_number() OVER (ORDER BY read_ts ASC NULLS FIRST, reading_id ASC NULLS FIRST) AS position, reading_id, read_ts
FROM readings
"""

# The same, with the load that brought each reading: batches up to the middle came first (DuckDB SQL).
READINGS_ORDERED_APPEND_SQL = """
SELECT row_number() OVER (ORDER BY read_ts ASC NULLS FIRST, reading_id) AS position, reading_id, read_ts,
       CASE WHEN batch_id <= (SELECT (min(batch_id) + max(batch_id)) / 2 FROM readings) THEN 1 ELSE 2 END AS load_no
FROM readings
"""

# Position of each turn in (conv_id, turn, role, text) order, nulls first (DuckDB SQL).
CONVERSATIONS_ORDERED_LOAD_SQL = """
SELECT row_number() OVER (ORDER BY conv_id ASC NULLS FIRST, turn ASC NULLS FIRST, role ASC NULLS FIRST,
                                   text ASC NULLS FIRST) AS position, conv_id, turn, role, text
FROM conversations
"""

def roundtrip(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as COPY text files and read them back with ``df``'s schema."""
    path = new_scratch(spark, purpose)
    write_copy_files(df, path)
    read = read_copy_text(spark, path, df.schema, as_written=True)
    return read.good


def documents_copy_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as COPY text files and load them back unchanged."""
    return roundtrip(spark, read_table(spark, data_dir, "documents"), "documents-copy")


def pages_external_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pages as delimited files, insert-select them through an external table."""
    pages = read_table(spark, data_dir, "pages")
    wh = job_warehouse(spark, "pages-ext")
    target = create_table(wh, pages.schema, TargetSpec("pages_main"))
    external_table_load(wh, pages, target, new_scratch(spark, "pages-published"))
    return read_committed(wh, target)


def readings_external_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish readings' scalar columns as delimited files and load them through an external table."""
    readings = read_table(spark, data_dir, "readings").select(*SCALAR_COLUMNS)
    wh = job_warehouse(spark, "readings-ext")
    target = create_table(wh, readings.schema, TargetSpec("readings_main"))
    external_table_load(wh, readings, target, new_scratch(spark, "readings-published"))
    return read_committed(wh, target)


def readings_file_staged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all readings columns as COPY text files, then load the target from the files."""
    readings = read_table(spark, data_dir, "readings")
    wh = job_warehouse(spark, "readings-files")
    target = create_table(wh, readings.schema, TargetSpec("readings_main"))
    file_staged_load(wh, readings, target, new_scratch(spark, "readings-staged-files"))
    return read_committed(wh, target)


def readings_ordered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store readings in files ordered by reading time (nulls first), then reading id."""
    readings = read_table(spark, data_dir, "readings").select("reading_id", "read_ts")
    path = new_scratch(spark, "readings-ordered")
    ordered_write(readings, [F.col("read_ts").asc_nulls_first(), F.col("reading_id").asc_nulls_first()], path)
    return read_in_file_order(spark, path)


def readings_ordered_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier half of the batches into an ordered target, then the later half with its late rows."""
    readings = read_table(spark, data_dir, "readings")
    middle = readings.agg((F.min("batch_id") + F.max("batch_id")) / 2).first()[0]
    rows = readings.withColumn("load_no", F.when(F.col("batch_id") <= middle, 1).otherwise(2))
    target = OrderedTarget(spark, new_scratch(spark, "readings-ordered-target"), rows.schema, ["read_ts", "reading_id"])
    for load_no in (1, 2):
        target.append(rows.where(F.col("load_no") == load_no))
    return target.read().select("position", "reading_id", "read_ts", "load_no")


def conversations_ordered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store conversation turns in conversation, turn, role, text order."""
    conv = read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
    path = new_scratch(spark, "conversations-ordered")
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    ordered_write(conv, order, path)
    return read_in_file_order(spark, path)


def dump_lines(copy_lines: DataFrame) -> DataFrame:
    """Dump lines with delivered-twice rows counted once."""
    return copy_lines.dropDuplicates(["file_name", "line_no"])


def parse_dump(copy_lines: DataFrame):
    """Parse deduplicated dump lines with the dump layout."""
    return parse_copy_lines(dump_lines(copy_lines), "line", DUMP_LAYOUT, keep=["file_name", "line_no"])


def line_runs(lines: DataFrame) -> DataFrame:
    """Runs of line numbers without gaps, within blocks of each file: the rows of the ledger."""
    numbers = lines.select("file_name", _block().alias("block"), "line_no").distinct()
    place = F.row_number().over(Window.partitionBy("file_name", "block").orderBy("line_no"))
    runs = numbers.withColumn("run", F.col("line_no") - place).groupBy("file_name", "block", "run")
    return runs.agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")).drop("run")


def _block():
    return F.floor(F.col("line_no") / LEDGER_BLOCK)


def unseen_lines(copy_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """The lines that no run of the ledger covers."""
    runs = ledger.withColumnRenamed("file_name", "_file")
    known = (F.col("_file") == F.col("file_name")) & (F.col("block") == _block()) & F.col("line_no").between(F.col("first_line"), F.col("last_line"))
    return copy_lines.join(runs, known, "left_anti")


def import_dump_lines(spark: SparkSession, wh, copy_lines: DataFrame, dump_spec: TargetSpec):
    """Load good dump lines into the dump target once each; quarantine bad lines.

    A ledger table remembers which lines of which files were imported.  The
    target rows, the quarantined lines and the ledger entries of one import
    commit together, so a rerun over the same lines adds nothing, and lines
    that a file has gained since are loaded.
    Returns the qualified (target, quarantine, ledger) names.
    """
    target_schema = T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())] + DUMP_LAYOUT.fields
    )
    target = create_table(wh, target_schema, dump_spec)
    quarantine = create_table(wh, QUARANTINE_SCHEMA, TargetSpec("dump_quarantine", dump_spec.schema_name))
    ledger = create_table(wh, LEDGER_SCHEMA, TargetSpec("dump_lines_loaded", dump_spec.schema_name))
    fresh = unseen_lines(copy_lines, read_committed(wh, ledger))
    read = parse_dump(fresh)
    read.lines.persist(StorageLevel.MEMORY_AND_DISK)
    read.lines.count()
    try:
        pendings = stage_all(
            wh,
            [
                (read.good, target, None, None),
                (read.bad, quarantine, None, None),
                (line_runs(read.lines), ledger, None, None),
            ],
        )
        if not commit_chain(wh, pendings):
            raise LoadRefused(f"dump lines for {target}: rows sent and rows staged differ")
    finally:
        read.lines.unpersist()
    return target, quarantine, ledger


def _dump_import(spark: SparkSession, data_dir: str):
    copy_lines = read_table(spark, data_dir, "copy_lines")
    spec = read_specs(read_table(spark, data_dir, "target_specs"))["dump_readings"]
    wh = job_warehouse(spark, "dump-import")
    return wh, import_dump_lines(spark, wh, copy_lines, spec)


def copy_dump_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse COPY dump lines into the typed dump target, loading each good line once."""
    wh, (target, _, _) = _dump_import(spark, data_dir)
    return read_committed(wh, target)


def copy_dump_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump lines that do not parse, as stored, with the reason."""
    wh, (_, quarantine, _) = _dump_import(spark, data_dir)
    return read_committed(wh, quarantine)


def reimport_quarantined(wh: Warehouse, target: str, quarantine: str, layout: T.StructType, optional: int) -> str:
    """Judge quarantined dump lines again under a new ``layout`` whose last ``optional`` fields may be missing.

    Good lines move to the target, which gains the layout's new columns; the
    others stay in the quarantine.  Both change in one commit, so a line is
    never in two places, and a second call finds nothing to move.  Returns
    the load id of the moved lines.
    """
    spark = wh.spark
    have = set(data_schema(wh, target).fieldNames())
    if new := [f for f in layout.fields if f.name not in have]:
        spark.sql(f"ALTER TABLE {target} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in new)})")
    held = read_committed(wh, quarantine)
    line = clean_line(F.col("line"))
    fields = split_fields(line)
    missing = F.lit(len(layout.fields)) - F.size(fields)
    # A line that ends in a dangling backslash would swallow what is added to it.
    short = split_is_exact(line, fields) & missing.between(1, optional)
    filled = F.when(short, F.concat(line, F.repeat(F.lit(DELIMITER + NULL_MARKER), missing))).otherwise(line)
    read = parse_copy_lines(held.withColumn("filled", filled), "filled", layout, ["file_name", "line_no", "line", "reason"], as_written=True)
    moved = f"reimport-{uuid.uuid4().hex}"
    old = committed_commits(wh, quarantine).where("rows > 0").select("load_id").collect()
    good = read.good.select("file_name", "line_no", *layout.fieldNames())
    still_bad = read.lines.where("_status = 'bad'").select("file_name", "line_no", "line", F.col("_reason").alias("reason"))
    staged = stage_all(wh, [(good, target, moved, None), (still_bad, quarantine, None, None)])
    if not commit_chain(wh, [*staged, *(empty_pending(quarantine, r["load_id"]) for r in old)]):
        raise LoadRefused(f"load {moved}: quarantined lines were not moved")
    return moved


def dump_file_reparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the dumps, then recover quarantined lines whose note is missing or followed by an extra text."""
    wh, (target, quarantine, _) = _dump_import(spark, data_dir)
    layout = T.StructType([*DUMP_LAYOUT.fields, T.StructField("extra", T.StringType())])
    moved = reimport_quarantined(wh, target, quarantine, layout, optional=2)
    return read_committed(wh, target, with_load_id=True).where(F.col(LOAD_COL) == moved).drop(LOAD_COL)


def copy_dump_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: lines, good, bad and empty lines, and rows delivered twice."""
    copy_lines = read_table(spark, data_dir, "copy_lines")
    raw = copy_lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_rows"))
    status = parse_dump(copy_lines).lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_status") == "good", 1)).alias("good_lines"),
        F.count(F.when(F.col("_status") == "bad", 1)).alias("bad_lines"),
        F.count(F.when(F.col("_status") == "empty", 1)).alias("empty_lines"),
    )
    return status.join(raw, "file_name").select(
        "file_name", "lines", "good_lines", "bad_lines", "empty_lines", (F.col("_rows") - F.col("lines")).alias("repeated_rows")
    )


def copy_text_read_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a folder of readings dump files with the dump layout: (good rows, bad lines).

    The number of bad lines is reported through the ``loadsmith`` logger.
    """
    read = read_copy_text(spark, path, DUMP_LAYOUT)
    bad = read.bad.count()
    if bad:
        LOG.warning("%d bad lines in COPY files under %s", bad, path)
    else:
        LOG.info("no bad lines in COPY files under %s", path)
    return read.good, read.bad
