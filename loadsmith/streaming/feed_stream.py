"""Stream ingestion of keyed records (Kafka topics or files of records).

Source
------
:func:`feed_stream` subscribes to several topics at once from the earliest
offset.  With Kafka options it uses Spark's Kafka source; otherwise it reads
record files (Parquet, one row per record with the Kafka coordinates) from a
folder, a stand-in for the broker that needs no server.  Either way rows
carry ``topic, kpartition, koffset, rkey, payload, broker_ts``.

Loader
------
:class:`FeedLoader` is a ``foreachBatch`` handler.  For every non-empty
micro-batch it:

1. drops records already loaded: duplicates within the batch, and
   deliveries whose (topic, partition, offset) a committed batch already
   loaded.  Records above the highest committed offset of their topic
   partition cannot have been seen and skip the lookup; the others are
   checked against a ledger of loaded deliveries, read only from the lowest
   offset in question upwards (Parquet statistics skip older ledger files);
2. validates payloads against each topic's pinned schema (binding fields by
   name) and splits good objects per target from bad deliveries;
3. stages the good rows of every target, the bad deliveries into the
   quarantine, the batch's deliveries into the ledger and its new offset
   high-water marks, then commits all of them in one atomic step together
   with the batch's record count.

The commit is keyed by (stream name, batch id).  If the process stops after
the commit but before Spark records progress, Spark replays the same batch
id over the same records; the loader sees the batch already committed and
does nothing, so nothing is lost or repeated.  Empty batches create no load.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loadsmith.functions.json_records import (
    DELIVERY_KEY,
    PinnedSchema,
    bad_deliveries,
    good_rows,
    validate_deliveries,
)
from loadsmith.operators.loads import commit_chain, committed_commits, read_committed, stage_all, staged_rows
from loadsmith.operators.tables import TargetSpec, Warehouse, create_table

#: Records are matched with gaps by blocks of two to this power offsets.
BLOCK_BITS = 16

FEED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("koffset", T.LongType()),
        T.StructField("rkey", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("koffset", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("koffset", T.LongType()),
    ]
)

OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("max_offset", T.LongType()),
    ]
)


def feed_stream(
    spark: SparkSession,
    topics: list[str],
    folder: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """A streaming DataFrame of records of ``topics``, from the earliest offset."""
    if kafka_options:
        raw = (
            spark.readStream.format("kafka")
            .options(**kafka_options)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest")
            .load()
        )
        return raw.select(
            "topic",
            F.col("partition").alias("kpartition"),
            F.col("offset").alias("koffset"),
            F.col("key").cast("string").alias("rkey"),
            F.col("value").cast("string").alias("payload"),
            F.col("timestamp").alias("broker_ts"),
        )
    if folder is None:
        raise ValueError("give either a record folder or Kafka options")
    stream = (
        spark.readStream.schema(FEED_RECORD_SCHEMA)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(folder)
    )
    return stream.where(F.col("topic").isin(topics))


def batch_key(spark: SparkSession, batch_id: int) -> str:
    """Name of a micro-batch that another checkpoint's batches, also numbered from 0, don't share."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{batch_id}@{query}" if query else str(batch_id)


@dataclass
class FeedLoader:
    """``foreachBatch`` handler loading validated records into per-topic targets."""

    wh: Warehouse
    schemas: dict[str, PinnedSchema]
    name: str = "feed"
    schema_name: str = "public"
    quarantine_name: str = "feed_quarantine"
    after_commit: Callable[[int], None] | None = None
    #: Per topic, what to keep of each batch's good rows besides the rows, in a table ``<target>_summary``.
    summaries: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)
    targets: dict[str, str] = field(default_factory=dict)
    summary_tables: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for topic, ps in self.schemas.items():
            cols = [
                T.StructField("kpartition", T.IntegerType()),
                T.StructField("koffset", T.LongType()),
                T.StructField("elem", T.IntegerType()),
            ] + list(ps.struct.fields)
            self.targets[topic] = create_table(self.wh, T.StructType(cols), TargetSpec(ps.target, self.schema_name))
            if topic in self.summaries:
                summary = self.summaries[topic](read_committed(self.wh, self.targets[topic]))
                self.summary_tables[topic] = create_table(self.wh, summary.schema, TargetSpec(f"{ps.target}_summary", self.schema_name))
        self.quarantine = create_table(self.wh, QUARANTINE_SCHEMA, TargetSpec(self.quarantine_name, self.schema_name))
        self.offsets = create_table(self.wh, OFFSETS_SCHEMA, TargetSpec(f"{self.name}_offsets", self.schema_name))
        self.deliveries = create_table(
            self.wh, DELIVERIES_SCHEMA, TargetSpec(f"{self.name}_deliveries", self.schema_name)
        )
        self._state: tuple[set[str], dict[tuple[str, int], int]] | None = None

    def _load_id(self, batch_id: int, part: str) -> str:
        return f"{self.name}:{batch_key(self.wh.spark, batch_id)}:{part}"

    def _committed_state(self) -> tuple[set[str], dict[tuple[str, int], int]]:
        """Committed batch ids and offset high-water marks, read once per loader.

        Both are small: one id per batch and one offset per topic partition.
        Later batches keep them up to date after each commit.
        """
        if self._state is None:
            prefix = self.name + ":"
            ids = {
                r["load_id"].split(":")[1]
                for r in committed_commits(self.wh, self.offsets).select("load_id").collect()
                if r["load_id"].startswith(prefix)
            }
            marks = {
                (r["topic"], r["kpartition"]): r["m"]
                for r in read_committed(self.wh, self.offsets)
                .groupBy("topic", "kpartition")
                .agg(F.max("max_offset").alias("m"))
                .collect()
            }
            self._state = (ids, marks)
        return self._state

    def already_committed(self, batch_id: int) -> bool:
        return batch_key(self.wh.spark, batch_id) in self._committed_state()[0]

    def committed_offsets(self) -> DataFrame:
        """Highest committed offset per (topic, kpartition): one row per topic partition."""
        marks = self._committed_state()[1]
        rows = [(t, p, m) for (t, p), m in marks.items()]
        return self.wh.spark.createDataFrame(rows, "topic string, kpartition int, _hwm bigint")

    def fresh_deliveries(self, batch: DataFrame) -> DataFrame:
        """One row per delivery of the batch that no committed batch has loaded."""
        candidates = batch.dropDuplicates(DELIVERY_KEY)
        marks = self._committed_state()[1]
        if not marks:
            return candidates
        # Offset marks: one row per topic partition, a small bounded table.
        hwm = F.broadcast(self.committed_offsets())
        tagged = candidates.join(hwm, ["topic", "kpartition"], "left")
        above = tagged.where(F.col("_hwm").isNull() | (F.col("koffset") > F.col("_hwm"))).drop("_hwm")
        below = tagged.where(F.col("koffset") <= F.col("_hwm")).drop("_hwm")
        lowest = below.agg(F.min("koffset")).first()[0]
        if lowest is None:
            return above
        ledger = read_committed(self.wh, self.deliveries).where(F.col("koffset") >= F.lit(lowest))
        return above.unionByName(below.join(ledger, DELIVERY_KEY, "left_anti"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.already_committed(batch_id):
            return
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            records = batch.count()
            if records == 0:
                return
            fresh = self.fresh_deliveries(batch).persist(StorageLevel.MEMORY_AND_DISK)
            validated = validate_deliveries(fresh, self.schemas).persist(StorageLevel.MEMORY_AND_DISK)
            # Materialise once, so the parallel writes below share the cached rows.
            validated.count()
            try:
                bad = bad_deliveries(validated, DELIVERY_KEY)
                marks = fresh.groupBy("topic", "kpartition").agg(F.max("koffset").alias("max_offset"))
                loads = [
                    (good_rows(validated, ps, ["kpartition", "koffset"]), self.targets[topic], self._load_id(batch_id, topic), records)
                    for topic, ps in self.schemas.items()
                ]
                for topic, summarise in self.summaries.items():
                    good = good_rows(validated, self.schemas[topic], ["kpartition", "koffset"])
                    loads.append((summarise(good), self.summary_tables[topic], self._load_id(batch_id, f"{topic}-summary"), records))
                loads.append((bad, self.quarantine, self._load_id(batch_id, "quarantine"), records))
                seen = fresh.select(*DELIVERY_KEY).sortWithinPartitions(*DELIVERY_KEY)
                loads.append((seen, self.deliveries, self._load_id(batch_id, "deliveries"), records))
                loads.append((marks, self.offsets, self._load_id(batch_id, "offsets"), records))
                pendings = stage_all(self.wh, loads)
                if not commit_chain(self.wh, pendings):
                    raise RuntimeError(f"micro-batch {batch_id} did not reconcile; nothing was committed")
                ids, hwm = self._committed_state()
                ids.add(batch_key(self.wh.spark, batch_id))
                for r in staged_rows(self.wh, self.offsets, pendings[-1].run_id).collect():
                    key = (r["topic"], r["kpartition"])
                    hwm[key] = max(hwm.get(key, r["max_offset"]), r["max_offset"])
            finally:
                validated.unpersist()
                fresh.unpersist()
        finally:
            batch.unpersist()
        if self.after_commit is not None:
            self.after_commit(batch_id)

    def backfill(self, records: DataFrame) -> None:
        """Load records outside the stream, by the same rules, unless they were loaded before.

        Such a load is numbered below 0, so no micro-batch has its name.
        """
        if self.fresh_deliveries(records).limit(1).count():
            self.process_batch(records, -time.time_ns())

    def batch_counts(self) -> DataFrame:
        """Record count of every committed micro-batch (redeliveries included)."""
        marks = committed_commits(self.wh, self.offsets).where(F.col("load_id").startswith(self.name + ":"))
        return marks.select(
            F.substring_index(F.split(F.col("load_id"), ":").getItem(1), "@", 1).cast("bigint").alias("batch_id"),
            F.col("records").cast("bigint").alias("records"),
        ).where("batch_id >= 0")


def skipped_deliveries(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Deliveries that committed offsets passed without any committed range holding them.

    ``commits`` has the committed offset ranges (topic, kpartition,
    from_offset, until_offset), in any order and possibly overlapping.  One
    task orders the ranges of a topic partition; the records between them are
    found by a join on blocks of offsets.
    """
    key = ["topic", "kpartition"]
    lowest = records.groupBy(*key).agg(F.min("koffset").alias("lowest"))
    before = Window.partitionBy(*key).orderBy("from_offset", "until_offset").rowsBetween(Window.unboundedPreceding, -1)
    ranges = commits.select(*key, "from_offset", "until_offset").distinct().withColumn("reached", F.max("until_offset").over(before))
    gaps = ranges.join(lowest, key).select(*key, F.greatest("reached", "lowest").alias("first"), F.col("from_offset").alias("end"))
    block = lambda offset: F.shiftright(offset, BLOCK_BITS)
    gaps = gaps.where(F.col("first") < F.col("end"))
    gaps = gaps.withColumn("block", F.explode(F.sequence(block(F.col("first")), block(F.col("end") - 1))))
    lost = records.withColumn("block", block(F.col("koffset"))).join(gaps, [*key, "block"])
    lost = lost.where((F.col("koffset") >= F.col("first")) & (F.col("koffset") < F.col("end")))
    return lost.select(*records.columns).dropDuplicates(DELIVERY_KEY)


def run_every(stream: DataFrame, handler, checkpoint: str, seconds: float = 60) -> StreamingQuery:
    """Start taking in what has arrived every ``seconds``, until the returned query is stopped."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=f"{round(seconds * 1000)} milliseconds").start()


def run_available(stream: DataFrame, handler, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress lives in ``checkpoint``; a later run with the same checkpoint
    resumes after the last batch Spark recorded.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
