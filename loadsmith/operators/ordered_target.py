"""Targets whose files, taken by name, yield all rows in one order, also after later loads.

A load rewrites only the stored files between whose rows new ones fall.  Rows
that fall between two files, or beyond the last, go into files of their own,
whose names sort there.  Names are digits, read like the decimals of a
fraction, so that there is always room for another one.

Every load ends with a list of the files that now make up the target, each with
its first and last key.  The list gets the next number of a log in one step;
readers take the latest one and so see the target before or after a load.
Replaced files stay where they are, for readers of earlier lists.
"""

from __future__ import annotations

import threading
import uuid
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.operators.commit_log import CommitLog
from loadsmith.operators.file_loads import ordered_write
from loadsmith.session import new_scratch

#: Folders named by this column hold one file each.
PLACE_COL = "_place"
#: Digits of a place to begin with, and how far apart places are where there is room.
DIGITS, STEP = 12, 10**6
#: What a sorted row is: the last row of a stored file, a new row, or the first row of a stored file.
_LAST, _NEW, _FIRST = 0, 1, 2
#: Loads of one process into a target take turns, as they share its work folder.
_TURNS: dict[str, threading.Lock] = defaultdict(threading.Lock)


def place_between(before: str, after: str | None) -> str:
    """Digits that sort between two places, whatever digits follow them."""
    width = DIGITS
    while True:
        low = int(before.ljust(width, "0")[:width])
        high = int(after.ljust(width, "0")[:width]) if after else 10**width
        if high - low > 1:
            return str(low + min((high - low) // 2, STEP)).zfill(width)
        width += 6


@dataclass
class OrderedTarget:
    """An ordered target in ``folder``; ``order`` names the columns to sort by, ascending, nulls first."""

    spark: SparkSession
    folder: str
    schema: T.StructType
    order: list[str]

    def __post_init__(self):
        if PLACE_COL in self.schema.fieldNames():
            raise ValueError(f"column {PLACE_COL} is reserved for the names of files")
        self.folder = self.folder.rstrip("/")
        self.log = CommitLog(self.spark, f"{self.folder}/versions")

    def files(self, version: int | None = None) -> DataFrame | None:
        """The target's files: (place, file, rows, first, last); None before the first load."""
        log = self.log.read()
        kept = log.where(F.col("commit_no") <= version) if version is not None else log
        latest = kept.agg(F.max_by("run_id", "commit_no")).first()[0]
        return self.spark.read.parquet(f"{self.folder}/lists/{latest}") if latest else None

    def _stored(self, places: list[tuple[str, str]]) -> DataFrame:
        """Rows of some files, each with its place and its number within the file."""
        paths = [f"{self.folder}/files/{PLACE_COL}={place}/{file}" for place, file in places]
        rows = self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
        if not paths:
            return rows.select("*", F.lit("").alias(PLACE_COL), F.lit(0).cast("long").alias("_row"))
        place = F.regexp_extract("_metadata.file_path", PLACE_COL + "=([0-9a-f-]+)/", 1)
        return rows.select("*", place.alias(PLACE_COL), F.col("_metadata.row_index").alias("_row"))

    def read(self, version: int | None = None) -> DataFrame:
        """All rows with their ``position`` from 1, after the latest load or an earlier one."""
        files = self.files(version)
        if files is None:
            return self._stored([]).select(F.lit(0).cast("long").alias("position"), *self.schema.fieldNames())
        before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
        starts = files.select("place", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start"))
        rows = self._stored([(f["place"], f["file"]) for f in files.select("place", "file").collect()])
        position = (F.col("_start") + F.col("_row") + 1).alias("position")
        return rows.join(starts, F.col(PLACE_COL) == F.col("place")).select(position, *self.schema.fieldNames())

    def _located(self, new: DataFrame, files: DataFrame) -> DataFrame:
        """New rows with the last stored file that begins before them, and whether they fall ``inside`` it.

        New rows and the ends of stored files are sorted together, so that each
        row finds its file in the rows above it.  Rows equal to an end stay outside.
        """
        numbered = files.withColumn("no", F.row_number().over(Window.orderBy("place")) - 1)
        ends = numbered.select("no", F.explode(F.array(
            F.struct(F.col("last").alias("key"), F.lit(_LAST).alias("kind")),
            F.struct(F.col("first").alias("key"), F.lit(_FIRST).alias("kind")),
        )).alias("end"), (F.col("first") == F.col("last")).alias("single"))
        ends = ends.where((F.col("end.kind") == _LAST) | ~F.col("single")).select("end.*", "no")
        path = new_scratch(self.spark, "ordered-append")
        rows = new.select("key", F.lit(_NEW).alias("kind"), F.lit(-1).alias("no"), "row")
        ordered_write(rows.unionByName(ends, allowMissingColumns=True), [F.col("key"), F.col("kind"), F.col("no")], path)

        part, at = F.col("_metadata.file_name").alias("part"), F.col("_metadata.row_index").alias("at")
        end = F.when(F.col("kind") != _NEW, F.struct("no", (F.col("kind") == _FIRST).alias("inside"))).alias("end")
        staged = self.spark.read.parquet(path).select("key", "kind", "row", end, part, at)
        above = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = staged.groupBy("part").agg(F.max_by("end", F.when(F.col("end").isNotNull(), F.col("at"))).alias("end"))
        carried = parts.select("part", F.last("end", True).over(above).alias("carried"))
        nearest = F.last("end", True).over(Window.partitionBy("part").orderBy("at"))
        found = F.coalesce(nearest, "carried", F.struct(F.lit(-1).alias("no"), F.lit(False).alias("inside")))
        return staged.join(carried, "part").select("key", "kind", "row", found.alias("found")).where(F.col("kind") == _NEW).select("key", "row", "found.*")

    def append(self, df: DataFrame) -> int:
        """Add rows where they belong and return the number of the version that has them.

        If another loader adds rows in the meantime, the load starts again from what is stored then.
        """
        with _TURNS[self.folder]:
            while True:
                seen = self.log.latest()
                name = self._write(df, self.files(seen) if seen else None)
                if version := self.log.append([{"table_name": self.folder, "run_id": name}], after=seen):
                    return version

    def _exists(self, pattern: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
        return bool(path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path))

    def _keyed(self, df: DataFrame, *more) -> DataFrame:
        return df.select(F.struct(*self.order).alias("key"), F.struct(*self.schema.fieldNames()).alias("row"), *more)

    def _write(self, df: DataFrame, files: DataFrame | None) -> str:
        """Write the files that a load adds or replaces, and the list of all files after it; return the list's name."""
        tag, kept = uuid.uuid4().hex, None
        if files is None:
            rows = self._keyed(df, F.lit(place_between("", None)).alias("region"))
        else:
            stored = files.select("place", "file").orderBy("place").collect()
            located = self._located(self._keyed(df), files)
            hits = located.select("no", "inside").distinct().collect()
            replaced = sorted({h["no"] for h in hits if h["inside"]})
            gone = set(replaced)
            left = [k for k in range(len(stored)) if k not in gone]
            regions = {}
            for no in {h["no"] for h in hits}:
                # The region between the nearest files that stay.
                at = bisect_right(left, no)
                before = stored[left[at - 1]]["place"].split("-")[0] if at else ""
                regions[no] = place_between(before, stored[left[at]]["place"].split("-")[0] if at < len(left) else None)
            names = self.spark.createDataFrame(list(regions.items()), "no int, region string")
            old = self.spark.createDataFrame([(stored[k]["place"], regions[k]) for k in replaced], "place string, region string")
            rewritten = self._stored([(stored[k]["place"], stored[k]["file"]) for k in replaced])
            rewritten = rewritten.join(old, F.col(PLACE_COL) == F.col("place"))
            rows = located.join(names, "no").select("key", "row", "region").unionByName(self._keyed(rewritten, "region"))
            kept = files.join(old, "place", "left_anti")

        # Tasks hold ranges of keys in order, so a task's number continues the place of its region.
        place = F.concat("region", F.lpad(F.spark_partition_id().cast("string"), 6, "0"), F.lit(f"-{tag}"))
        ranges = rows.repartitionByRange("key")
        placed = ranges.withColumn(PLACE_COL, F.coalesce(place, F.lit(""))).sortWithinPartitions(PLACE_COL, "key")
        target = f"{self.folder}/files"
        placed.select("row.*", PLACE_COL).write.option("maxRecordsPerFile", 0).partitionBy(PLACE_COL).mode("append").parquet(target)

        key = T.StructType([self.schema[c] for c in self.order])
        listed = self.spark.createDataFrame([], T.StructType().add("place", "string").add("file", "string").add("rows", "long").add("first", key).add("last", key))
        new_files = f"{target}/{PLACE_COL}=*-{tag}"
        if self._exists(new_files):
            added = self.spark.read.schema(self.schema).parquet(new_files)
            added = added.select(F.regexp_extract("_metadata.file_path", PLACE_COL + "=([0-9a-f-]+)/", 1).alias("place"), F.col("_metadata.file_name").alias("file"), F.struct(*self.order).alias("key"))
            listed = added.groupBy("place", "file").agg(F.count(F.lit(1)).alias("rows"), F.min("key").alias("first"), F.max("key").alias("last"))
        listed = listed if kept is None else kept.select(*listed.columns).unionByName(listed)
        listed.coalesce(1).write.parquet(f"{self.folder}/lists/{tag}")
        return tag
