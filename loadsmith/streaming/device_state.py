"""The latest reading of every device, kept up to date by a feed stream.

Each micro-batch stores one row per device that it saw, committed together with
the batch's records.  Such rows merge in any order to the same state, so late
records, batch boundaries and restarts don't change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.functions.json_records import instant_of
from loadsmith.operators.loads import read_committed
from loadsmith.streaming.feed_stream import FeedLoader

READINGS_TOPIC = "meter.readings"
_LATEST = ("event_ts", "kpartition", "koffset", "elem", "site", "kwh", "volt")


def devices_seen(readings: DataFrame) -> DataFrame:
    """Per device: how many readings have a valid time, and the latest of them.

    Of readings of the same instant the one from the highest topic partition,
    then offset, then place in its record counts.
    """
    timed = readings.withColumn("event_ts", instant_of(F.col("ts"))).where("event_ts is not null and device is not null")
    return timed.groupBy("device").agg(F.count("*").alias("readings"), F.max(F.struct(*_LATEST)).alias("latest"))


def device_state(loader: FeedLoader) -> DataFrame:
    """The current state of all devices, from a loader with ``devices_seen`` as its summary of readings."""
    seen = read_committed(loader.wh, loader.summary_tables[READINGS_TOPIC])
    merged = seen.groupBy("device").agg(F.sum("readings").alias("readings"), F.max("latest").alias("latest"))
    return merged.select("device", "readings", "latest.*")
