"""Stream loading of JSON lines with a pinned schema, and of COPY dump files.

:class:`JsonLinesLoader` parses each micro-batch of JSON lines with the
table's own schema (bound by name; a missing key is null), loads good rows
and quarantines every other line with its raw text: malformed JSON, text after
the record, unknown keys and values of another type.  Each batch commits once,
keyed by (stream name, query, batch id), so a replayed batch is recognised and
skipped.  The files of a batch are noted with it: a stream that starts over
with a new checkpoint loads only files that are new.

:class:`DumpFileLoader` loads COPY dump files arriving in a watched folder:
each micro-batch's files are parsed and imported once per file (a ledger of
loaded files commits with the rows), so restarts neither lose nor repeat.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.functions.json_records import fits, field_value, kind_of, object_keys, parse_strict
from loadsmith.operators.loads import commit_chain, committed_commits, read_committed, stage_all
from loadsmith.operators.tables import TargetSpec, Warehouse, create_table
from loadsmith.sources.copy_text import number_lines
from loadsmith.streaming.feed_stream import batch_key

CORRUPT = "_corrupt_record"
JSON_QUARANTINE_SCHEMA = T.StructType([T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1, schema: str = "value string") -> DataFrame:
    """Lines of text files arriving under ``path``, a few files per micro-batch.

    Each line carries ``_block``, its input split's byte offset, so a batch
    handler can number the lines of each file.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("lineSep", "\n")
        .text(path)
    )
    return stream.select("*", F.col("_metadata.file_block_start").alias("_block"), F.col("_metadata.file_path").alias("_file"))


@dataclass
class JsonLinesLoader:
    """``foreachBatch`` handler: JSON lines to a typed target plus a quarantine."""

    wh: Warehouse
    schema: T.StructType
    target_name: str
    name: str = "json"
    schema_name: str = "public"
    timestamp_ntz_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS"

    def __post_init__(self) -> None:
        self.target = create_table(self.wh, self.schema, TargetSpec(self.target_name, self.schema_name))
        self.quarantine = create_table(
            self.wh, JSON_QUARANTINE_SCHEMA, TargetSpec(f"{self.target_name}_quarantine", self.schema_name)
        )
        files = T.StructType([T.StructField("file", T.StringType())])
        self.files = create_table(self.wh, files, TargetSpec(f"{self.target_name}_files", self.schema_name))
        self._committed: set[str] | None = None

    def _already_committed(self, marker: str) -> bool:
        """Whether a batch's commit exists (the log is read once per loader, then kept up to date)."""
        if self._committed is None:
            self._committed = {r["load_id"] for r in committed_commits(self.wh, self.target).select("load_id").collect()}
        return marker in self._committed

    def _load_id(self, batch_id: int, part: str) -> str:
        return f"{self.name}:{batch_key(self.wh.spark, batch_id)}:{part}"

    def parse(self, lines: DataFrame) -> DataFrame:
        with_corrupt = T.StructType(list(self.schema.fields) + [T.StructField(CORRUPT, T.StringType())])
        options = {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": CORRUPT,
            "timestampNTZFormat": self.timestamp_ntz_format,
        }
        parsed = lines.select("value", F.from_json("value", with_corrupt, options).alias("r"), parse_strict(F.col("value")).alias("v"))
        names = F.array(*[F.lit(f.name) for f in self.schema.fields])
        good = (kind_of(F.col("v")) == "object") & F.col(f"r.{CORRUPT}").isNull()
        good &= F.forall(object_keys(F.col("v")), lambda key: F.array_contains(names, key))
        for f in self.schema.fields:
            value = field_value(F.col("v"), f.name)
            if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
                right = (kind_of(value) == "string") & F.col(f"r.{f.name}").isNotNull()
            else:
                right = fits(value, f.dataType)
            good &= value.isNull() | (kind_of(value) == "null") | right
        return parsed.select("value", "r", F.coalesce(good, F.lit(False)).alias("good"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        marker = self._load_id(batch_id, "rows")
        if self._already_committed(marker):
            return
        files = None
        if "_file" in batch.columns:
            loaded = read_committed(self.wh, self.files).withColumnRenamed("file", "_file")
            batch = batch.join(loaded, "_file", "left_anti")
            files = batch.select(F.col("_file").alias("file")).distinct()
        parsed = self.parse(batch).persist(StorageLevel.MEMORY_AND_DISK)
        parsed.count()
        try:
            good = parsed.where("good").select(*[F.col(f"r.{f.name}").alias(f.name) for f in self.schema.fields])
            bad = parsed.where("not good").select(F.col("value").alias("line"), F.lit("line is not a JSON record of the schema").alias("reason"))
            loads = [(good, self.target, marker, None), (bad, self.quarantine, self._load_id(batch_id, "quarantine"), None)]
            if files is not None:
                loads.append((files, self.files, self._load_id(batch_id, "files"), None))
            pendings = stage_all(self.wh, loads)
            if not commit_chain(self.wh, pendings):
                raise RuntimeError(f"micro-batch {batch_id} did not reconcile")
            self._committed.add(marker)
        finally:
            parsed.unpersist()


@dataclass
class DumpFileLoader:
    """``foreachBatch`` handler importing COPY dump files once each."""

    wh: Warehouse
    dump_spec: TargetSpec
    importer: object

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # Within a micro-batch the rows come straight from the file scan, so
        # the id follows each split's line order.
        lines = batch.withColumn("_mid", F.monotonically_increasing_id())
        numbered = number_lines(lines, "file_name").select("file_name", "line_no", F.col("value").alias("line"))
        self.importer(self.wh.spark, self.wh, numbered, self.dump_spec)
