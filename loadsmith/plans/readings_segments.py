"""Segment jobs over meter readings and warehouse placements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.operators import segments as seg
from loadsmith.operators.loads import bulk_load, visible_rows
from loadsmith.operators.tables import SEG_COL, create_table, read_specs
from loadsmith.plans.common import job_warehouse
from loadsmith.plans.duck_sql import duck_segment
from loadsmith.session import new_scratch, read_table, written

_DEVICE_SEG6 = duck_segment("device_id", "6")

# Segment of every distinct reading by device over six segments (DuckDB SQL).
READINGS_SEGMENT_ASSIGN_SQL = f"""
SELECT DISTINCT reading_id, device_id, {_DEVICE_SEG6} AS seg_id FROM readings
"""

# Segment of every distinct reading by (site_code, device_id) over eight segments (DuckDB SQL).
READINGS_COMPOSITE_SEGMENT_ASSIGN_SQL = f"""
SELECT DISTINCT reading_id,
       {duck_segment("coalesce(site_code, '') || coalesce(CAST(device_id AS VARCHAR), '')", "8")} AS seg_id
FROM readings
"""

# Devices holding at least 1% of readings (DuckDB SQL).
HOT_DEVICE_REPORT_SQL = f"""
WITH k AS (SELECT device_id, count(*) AS rows FROM readings WHERE device_id IS NOT NULL GROUP BY device_id),
t AS (SELECT count(*) AS total FROM readings)
SELECT device_id, rows, rows / total AS share, {_DEVICE_SEG6} AS seg_id
FROM k, t WHERE rows >= 0.01 * total
"""

# Rows, share, skew and top device per segment 0..5 (DuckDB SQL).
SEGMENT_SKEW_REPORT_SQL = f"""
WITH k AS (SELECT device_id, count(*) AS n, {_DEVICE_SEG6} AS seg_id FROM readings GROUP BY device_id),
s AS (SELECT seg_id, sum(n) AS rows FROM k GROUP BY seg_id),
top AS (
  SELECT seg_id, device_id AS top_device FROM (
    SELECT seg_id, device_id, row_number() OVER (PARTITION BY seg_id ORDER BY n DESC, device_id) AS rk
    FROM k WHERE device_id IS NOT NULL) WHERE rk = 1
),
t AS (SELECT count(*) AS total FROM readings)
SELECT r.seg_id, CAST(coalesce(s.rows, 0) AS BIGINT) AS rows,
       coalesce(s.rows, 0) / t.total AS share, coalesce(s.rows, 0) / (t.total / 6.0) AS skew, top.top_device
FROM (SELECT CAST(range AS INTEGER) AS seg_id FROM range(6)) r
LEFT JOIN s USING (seg_id) LEFT JOIN top USING (seg_id), t
"""

# Rows per segment and stored device count under device_id distribution (DuckDB SQL).
READINGS_DISTRIBUTED_LOAD_SQL = f"""
SELECT {_DEVICE_SEG6} AS seg_id, count(*) AS rows, count(DISTINCT device_id) AS devices
FROM readings GROUP BY ALL
"""

# Stored rows and misplacement per target and stored segment (DuckDB SQL).
PLACEMENT_AUDIT_SQL = f"""
WITH p AS (SELECT *, stored_seg <> {duck_segment("dist_key", "n_segments")} AS mis FROM placements)
SELECT target, stored_seg, count(*) AS rows,
       CAST(count(*) FILTER (WHERE mis) AS BIGINT) AS misplaced,
       CAST(count(DISTINCT dist_key) FILTER (WHERE mis)
            + max(CASE WHEN mis AND dist_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS misplaced_keys
FROM p GROUP BY target, stored_seg
"""

# Keys with rows off their hashed segment (DuckDB SQL).
PLACEMENT_MISMATCH_KEYS_SQL = f"""
WITH p AS (SELECT *, {duck_segment("dist_key", "n_segments")} AS expected FROM placements)
SELECT target, dist_key, any_value(expected) AS expected_seg, count(*) AS rows,
       CAST(count(*) FILTER (WHERE stored_seg <> expected) AS BIGINT) AS misplaced,
       list_sort(list_distinct(list(stored_seg))) AS stored_segs
FROM p GROUP BY target, dist_key
HAVING count(*) FILTER (WHERE stored_seg <> expected) > 0
"""

# Segment sizes by reading_id over sixteen segments (DuckDB SQL; tasks are assigned greedily).
_READING_SEG16 = duck_segment("reading_id", "16")



# Rows, slice count and largest slice per segment when 12 tasks share six segments (DuckDB SQL).
SEGMENT_SALTED_SPLIT_SQL = f"""
WITH s AS (SELECT {_DEVICE_SEG6} AS seg_id, count(*) AS rows FROM readings GROUP BY ALL),
t AS (SELECT count(*) AS total FROM readings),
a AS (
  SELECT r.seg_id, coalesce(s.rows, 0) AS rows,
         greatest(CAST(ceil(coalesce(s.rows, 0) / ceil(t.total / 12.0)) AS INTEGER), 1) AS slices
  FROM (SELECT CAST(range AS INTEGER) AS seg_id FROM range(6)) r LEFT JOIN s USING (seg_id), t
)
SELECT seg_id, CAST(rows AS BIGINT) AS rows, slices, CAST(ceil(rows / slices) AS BIGINT) AS max_slice_rows FROM a
"""

# One task partition per segment of six: rows and the segment it holds (DuckDB SQL).
SEGMENT_REPARTITION_SQL = f"""
WITH s AS (SELECT {_DEVICE_SEG6} AS seg_id, count(*) AS rows FROM readings GROUP BY ALL)
SELECT r.partition_id, CAST(coalesce(s.rows, 0) AS BIGINT) AS rows,
       CASE WHEN s.rows IS NULL THEN 0 ELSE 1 END AS segments, s.seg_id
FROM (SELECT CAST(range AS INTEGER) AS partition_id FROM range(6)) r LEFT JOIN s ON s.seg_id = r.partition_id
"""

def readings_segment_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment (of six, by device_id) of every distinct reading."""
    readings = read_table(spark, data_dir, "readings").select("reading_id", "device_id")
    return seg.assign_segments(readings.dropDuplicates(["reading_id"]), ["device_id"], 6)


def readings_composite_segment_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment (of eight) by the composite key (site_code, device_id)."""
    readings = read_table(spark, data_dir, "readings").select("reading_id", "site_code", "device_id")
    return seg.assign_segments(readings.dropDuplicates(["reading_id"]), ["site_code", "device_id"], 8).select(
        "reading_id", "seg_id"
    )


def segment_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition readings so task partition i holds exactly segment i; report each partition."""
    readings = read_table(spark, data_dir, "readings").select("reading_id", "device_id")
    routed = seg.repartition_by_segment(readings, ["device_id"], 6)
    return seg.partition_contents(spark, routed, 6)


def segment_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly readings spread over six segments by device."""
    readings = read_table(spark, data_dir, "readings").select("device_id")
    return seg.skew_report(spark, readings, "device_id", 6)


def hot_device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices holding at least 1% of readings, with their segment."""
    readings = read_table(spark, data_dir, "readings").select("device_id")
    return seg.hot_keys(readings, "device_id", 6, 0.01)


def segment_task_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sixteen reading_id segments into three balanced load tasks."""
    readings = read_table(spark, data_dir, "readings").select("reading_id")
    sizes = {r["seg_id"]: r["rows"] for r in seg.segment_row_counts(readings, ["reading_id"], 16).collect()}
    return seg.balance_segments(spark, sizes, 16, 3)


def segment_salted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread six device segments over twelve tasks, each task within one segment."""
    readings = read_table(spark, data_dir, "readings").select("reading_id", "device_id")
    split = seg.salted_split(readings, ["device_id"], 6, 12)
    return seg.split_report(spark, split, 6)


def approx_devices_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct devices per segment of six."""
    readings = read_table(spark, data_dir, "readings").select("device_id")
    return seg.approx_distinct_per_segment(readings, "device_id", 6)


def placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and stored segment: rows, misplaced rows and misplaced keys."""
    return seg.placement_audit(read_table(spark, data_dir, "placements"))


def placement_mismatch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution keys with rows stored on the wrong segment."""
    return seg.placement_mismatch_keys(read_table(spark, data_dir, "placements"))


def readings_distributed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings into readings_main distributed by device_id; rows and devices per stored segment.

    The counts are taken from the stored segment partitions of the committed
    load, so they show where the rows actually landed.
    """
    readings = read_table(spark, data_dir, "readings")
    spec = read_specs(read_table(spark, data_dir, "target_specs"))["readings_main"]
    wh = job_warehouse(spark, "distributed")
    target = create_table(wh, readings.schema, spec)
    bulk_load(wh, readings, target)
    stored = visible_rows(wh, target)
    return stored.groupBy(F.col(SEG_COL).alias("seg_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("device_id").alias("devices")
    )


def segment_sliced_load(spark: SparkSession, data_dir: str, n_tasks: int = 24) -> DataFrame:
    """Load readings by about ``n_tasks`` tasks that each write one slice of one segment; report every task.

    A hot device's segment is cut into more slices, so it can't hold up the load.
    """
    readings = read_table(spark, data_dir, "readings")
    spec = read_specs(read_table(spark, data_dir, "target_specs"))["readings_main"]
    wh = job_warehouse(spark, "sliced")
    target = create_table(wh, readings.schema, spec)
    split = written(seg.salted_split(readings, ["device_id"], 6, n_tasks), "readings-slices")
    dealt, slices = seg.one_task_per_slice(split)
    report = bulk_load(wh, dealt, target, as_dealt=True)
    sent = split.groupBy("seg_id", "slice").agg(F.count(F.lit(1)).alias("rows_sent"))
    tasks = [(*slices[t.task], t.rows_loaded, t.seconds) for t in report.tasks]
    loaded = spark.createDataFrame(tasks, "seg_id int, slice int, rows_loaded bigint, seconds double")
    found = sent.join(loaded, ["seg_id", "slice"], "left").withColumn("rows_loaded", F.coalesce("rows_loaded", F.lit(0)))
    differ = F.raise_error(F.format_string("slice %s of segment %s: rows sent and rows loaded differ", "slice", "seg_id"))
    rows = F.when(F.col("rows_loaded") == F.col("rows_sent"), F.col("rows_loaded")).otherwise(differ.cast("bigint"))
    return found.select("seg_id", "slice", "rows_sent", rows.alias("rows_loaded"), "seconds")


def readings_segment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one COPY text file per device segment (of six) and report each file."""
    from loadsmith.plans.readings_text import SCALAR_COLUMNS

    readings = read_table(spark, data_dir, "readings")
    spec = read_specs(read_table(spark, data_dir, "target_specs"))["readings_main"]
    path = new_scratch(spark, "segment-files")
    seg.write_segment_files(readings, spec.distributed_by, spec.n_segments, path, SCALAR_COLUMNS)
    return seg.segment_file_stats(spark, path)

