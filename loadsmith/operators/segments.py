"""Hash distribution of rows over warehouse segments.

Rows can be sent straight to the segment that stores them when the loader
computes the warehouse's own placement: see
:mod:`loadsmith.functions.segment_hash` for the hash.

Scale notes
-----------
* Counting jobs aggregate per distinct key *before* hashing, so a key that
  holds a third of all rows costs one partial-aggregate slot per task and a
  single hash evaluation, never a hot task.
* ``repartition_by_segment`` makes task partition ``i`` hold exactly the
  rows of segment ``i`` (``repartitionById``; a hash repartition on the
  segment id would hash it again).  One task per segment is what a
  segment-local load needs, but a hot segment makes a hot task, so
  :func:`salted_split` spreads a segment over several tasks while keeping
  every task within one segment.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsmith.functions.copytext import encode_line
from loadsmith.functions.segment_hash import segment_of
from loadsmith.session import written


def assign_segments(df: DataFrame, key: list[str], n_segments: int, name: str = "seg_id") -> DataFrame:
    """Add the segment id of each row's (possibly composite) key."""
    return df.withColumn(name, segment_of(key, n_segments))


def key_counts(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows per distinct key (map-side partial aggregate, then one shuffle)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))


def segment_range(spark: SparkSession, n_segments: int) -> DataFrame:
    """All segment ids ``0..n-1`` (so empty segments get a row too)."""
    return spark.range(n_segments).select(F.col("id").cast("int").alias("seg_id"))


def segment_row_counts(df: DataFrame, key: list[str], n_segments: int) -> DataFrame:
    """Rows per non-empty segment, hashing each distinct key once."""
    return (
        key_counts(df, key)
        .select(segment_of(key, n_segments).alias("seg_id"), "n")
        .groupBy("seg_id")
        .agg(F.sum("n").cast("bigint").alias("rows"))
    )


def repartition_by_segment(df: DataFrame, key: list[str], n_segments: int) -> DataFrame:
    """Exactly ``n_segments`` partitions; partition ``i`` holds every row of segment ``i``."""
    return assign_segments(df, key, n_segments).repartitionById(n_segments, F.col("seg_id"))


def partition_contents(spark: SparkSession, df: DataFrame, n_partitions: int) -> DataFrame:
    """Rows, distinct segments and the segment held, per task partition (empty ones too)."""
    stats = df.select(F.spark_partition_id().alias("partition_id"), "seg_id").groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("seg_id").cast("int").alias("segments"),
        F.min("seg_id").alias("seg_id"),
    )
    zeros = spark.range(n_partitions).select(
        F.col("id").cast("int").alias("partition_id"),
        F.lit(0).cast("bigint").alias("rows"),
        F.lit(0).alias("segments"),
        F.lit(None).cast("int").alias("seg_id"),
    )
    return (
        stats.unionByName(zeros)
        .groupBy("partition_id")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.max("segments").cast("int").alias("segments"),
            F.min("seg_id").alias("seg_id"),
        )
    )


def skew_report(spark: SparkSession, df: DataFrame, key: str, n_segments: int) -> DataFrame:
    """Rows, share, skew and top key per segment (empty segments included).

    Ties for the top key go to the smallest key value.  Empty segments are
    added by a union with zero rows rather than a join, so no inferred
    filter on the segment id is pushed below the per-key aggregate (which
    would hash every row instead of every key).
    """
    per_key = key_counts(df, [key]).withColumn("seg_id", segment_of([key], n_segments))
    top = F.when(F.col(key).isNotNull(), F.struct(F.col("n"), -F.col(key)))
    zeros = segment_range(spark, n_segments).select(
        "seg_id", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("bigint").alias(key)
    )
    per_seg = (
        per_key.select("seg_id", "n", key)
        .unionByName(zeros)
        .groupBy("seg_id")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.max_by(F.col(key), top).alias("top_device"))
    )
    # One row per segment: a window over a table of n_segments rows is tiny.
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return per_seg.select(
        "seg_id",
        "rows",
        (F.col("rows") / total).alias("share"),
        (F.col("rows") / (total / F.lit(n_segments))).alias("skew"),
        F.col("top_device").cast("bigint").alias("top_device"),
    )


def hot_keys(df: DataFrame, key: str, n_segments: int, min_share: float = 0.01) -> DataFrame:
    """Key values holding at least ``min_share`` of all rows, with their segment."""
    total = df.count()
    threshold = math.ceil(min_share * total) if total else 1
    return (
        key_counts(df, [key])
        .where(F.col(key).isNotNull() & (F.col("n") >= F.lit(threshold)))
        .select(
            F.col(key),
            F.col("n").alias("rows"),
            (F.col("n") / F.lit(float(total))).alias("share"),
            segment_of([key], n_segments).alias("seg_id"),
        )
    )


def balance_segments(spark: SparkSession, seg_rows: dict[int, int], n_segments: int, n_tasks: int) -> DataFrame:
    """Group whole segments into fewer tasks, largest first onto the lightest task.

    Works on the segment sizes only (one number per segment), so it runs on
    the driver.  Segments are taken in descending rows (ties: smaller id) and
    each goes to the task with the fewest rows so far (ties: smaller task id).
    """
    load = [0] * n_tasks
    out = []
    order = sorted(range(n_segments), key=lambda s: (-seg_rows.get(s, 0), s))
    for s in order:
        task = min(range(n_tasks), key=lambda t: (load[t], t))
        rows = seg_rows.get(s, 0)
        load[task] += rows
        out.append((s, rows, task))
    return spark.createDataFrame(out, "seg_id int, rows bigint, task_id int")


def salted_split(df: DataFrame, key: list[str], n_segments: int, n_tasks: int) -> DataFrame:
    """Label rows with one of ``n_tasks`` slices, never mixing segments in a slice.

    ``cap = ceil(rows / n_tasks)``; a segment of ``r`` rows gets
    ``ceil(r / cap)`` slices whose sizes differ by at most one.  A row's slice
    is its running number within its segment modulo the slice count.  The
    running number is built without gathering a segment in one task: each
    input partition numbers its own rows per segment (a group bounded by the
    input split size) and adds the offset of the partitions before it, taken
    from a small table of per-partition segment counts.

    Adds ``seg_id``, ``slice`` (0-based within the segment) and ``slices``.
    """
    tagged = assign_segments(df, key, n_segments).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    )
    # Written once: two evaluations of a shuffled input may be partitioned differently.
    tagged = written(tagged, "segment-rows")
    counts = tagged.groupBy("seg_id", "_pid").agg(F.count(F.lit(1)).alias("_n"))
    by_seg = Window.partitionBy("seg_id")
    offsets = counts.select(
        "seg_id",
        "_pid",
        (F.sum("_n").over(by_seg.orderBy("_pid")) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(by_seg).alias("_seg_rows"),
    )
    # The per-partition count table has (partitions x segments) rows: small.
    sizes = counts.groupBy("seg_id").agg(F.sum("_n").alias("_seg_rows")).select(
        "seg_id", "_seg_rows", F.sum("_seg_rows").over(Window.partitionBy(F.lit(1))).alias("_total")
    )
    cap = F.ceil(F.col("_total") / F.lit(n_tasks))
    slices = F.greatest(F.ceil(F.col("_seg_rows") / cap), F.lit(1)).cast("int")
    plan = offsets.join(sizes.select("seg_id", slices.alias("slices")), "seg_id")
    local = F.row_number().over(Window.partitionBy("_pid", "seg_id").orderBy("_mid")) - 1
    numbered = tagged.withColumn("_local", local).join(plan, ["seg_id", "_pid"])
    return numbered.withColumn("slice", ((F.col("_offset") + F.col("_local")) % F.col("slices")).cast("int")).drop(
        "_pid", "_mid", "_local", "_offset"
    )


def one_task_per_slice(split: DataFrame) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Deal a :func:`salted_split` out so that task ``i`` holds exactly the i-th slice.

    Returns the rows and the (seg_id, slice) of every task.
    """
    slices = split.groupBy("seg_id").agg(F.max("slices")).collect()  # one row per segment
    tasks = [(seg, k) for seg, n in sorted(tuple(r) for r in slices) for k in range(n)]
    first = {seg: i for i, (seg, k) in reversed(list(enumerate(tasks))) if k == 0}
    if not tasks:
        return split, tasks
    number = F.create_map(*(F.lit(x) for pair in first.items() for x in pair))[F.col("seg_id")] + F.col("slice")
    return split.repartitionById(len(tasks), number.cast("int")), tasks


def split_report(spark: SparkSession, split: DataFrame, n_segments: int) -> DataFrame:
    """Rows, slices and largest slice per segment 0..n-1 of a salted split."""
    per_slice = split.groupBy("seg_id", "slice").agg(F.count(F.lit(1)).alias("n"), F.first("slices").alias("k"))
    zeros = segment_range(spark, n_segments).select(
        "seg_id", F.lit(None).cast("int").alias("slice"), F.lit(0).cast("bigint").alias("n"), F.lit(1).alias("k")
    )
    return (
        per_slice.unionByName(zeros)
        .groupBy("seg_id")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.max("k").cast("int").alias("slices"),
            F.max("n").cast("bigint").alias("max_slice_rows"),
        )
    )


def placement_by_key(placements: DataFrame) -> DataFrame:
    """Stored rows grouped per (target, key, segment count, stored segment), with the expected segment.

    Grouping first means each distinct key is hashed once per stored segment.
    """
    grouped = placements.groupBy("target", "dist_key", "n_segments", "stored_seg").agg(F.count(F.lit(1)).alias("n"))
    return grouped.withColumn("expected_seg", segment_of([F.col("dist_key")], F.col("n_segments"))).withColumn(
        "misplaced", F.col("stored_seg") != F.col("expected_seg")
    )


def placement_audit(placements: DataFrame) -> DataFrame:
    """Per target and stored segment: rows, misplaced rows and distinct misplaced keys."""
    g = placement_by_key(placements)
    mis = F.col("misplaced")
    return g.groupBy("target", "stored_seg").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(mis, F.col("n"))), F.lit(0)).cast("bigint").alias("misplaced"),
        (
            F.countDistinct(F.when(mis, F.col("dist_key")))
            + F.max(F.when(mis & F.col("dist_key").isNull(), F.lit(1)).otherwise(F.lit(0)))
        )
        .cast("bigint")
        .alias("misplaced_keys"),
    )


def placement_mismatch_keys(placements: DataFrame) -> DataFrame:
    """Keys with at least one row stored off the segment the key hashes to."""
    g = placement_by_key(placements)
    per_key = g.groupBy("target", "dist_key").agg(
        F.first("expected_seg").alias("expected_seg"),
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("misplaced"), F.col("n"))), F.lit(0)).cast("bigint").alias("misplaced"),
        F.sort_array(F.collect_set("stored_seg")).alias("stored_segs"),
    )
    return per_key.where(F.col("misplaced") > 0)


def approx_distinct_per_segment(df: DataFrame, key: str, n_segments: int, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct non-null keys per segment."""
    return (
        assign_segments(df.select(key), [key], n_segments)
        .groupBy("seg_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_devices"),
        )
    )


def write_segment_files(df: DataFrame, key: list[str], n_segments: int, path: str, columns: list[str]) -> None:
    """Write one COPY text file per non-empty segment under ``seg_id=<i>/``.

    The rows are routed so that task ``i`` holds segment ``i``, hence one
    file per segment, whose name starts with ``part-`` and the segment id in
    five digits or more.  Lines are UTF-8 and end in LF.
    """
    lines = df.select(encode_line(df, columns).alias("value"), *key)
    routed = repartition_by_segment(lines, key, n_segments).select("value", "seg_id")
    routed.write.partitionBy("seg_id").option("lineSep", "\n").text(path)


def segment_file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Per written segment file: the segment id from its name, lines and bytes."""
    files = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_size").alias("size"))
    segment = F.regexp_extract("file", r"^part-(\d+)", 1).cast("int").alias("seg_id")
    return files.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.max("size").cast("bigint").alias("wire_bytes")).select(segment, "rows", "wire_bytes")
