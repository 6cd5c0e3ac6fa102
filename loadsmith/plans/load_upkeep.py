"""Jobs that tidy up after loads: replaced batches, runs left behind, skipped records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.functions.json_records import DELIVERY_KEY, read_pinned_schemas
from loadsmith.operators.loads import commit_chain, read_committed, stage_many
from loadsmith.operators.runs import clean_up, replace_loads, run_states
from loadsmith.operators.tables import RUN_COL, TargetSpec, create_table
from loadsmith.plans.common import job_warehouse
from loadsmith.session import read_table, written
from loadsmith.streaming.feed_stream import FeedLoader, skipped_deliveries

# Every reading once, as batches with repeated rows are sent again without them (DuckDB SQL).
READINGS_BATCH_REPLACE_SQL = "SELECT DISTINCT ON (reading_id) * FROM readings"

# State, staged rows and rows left after the clean-up, per staged run (DuckDB SQL).
STAGING_CLEANUP_SQL = """
WITH e AS (SELECT DISTINCT entry_id, load_id, run_id, lower(trim(event)) AS event, logged_at FROM commit_log),
w AS (SELECT load_id, run_id FROM e WHERE event = 'committed'
      QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY logged_at, run_id) = 1),
r AS (SELECT load_id, run_id, bool_or(event = 'refused') AS refused, max(logged_at) AS last_at
      FROM e GROUP BY ALL HAVING bool_or(event = 'staged')),
q AS (SELECT DISTINCT load_id, batch_id FROM load_requests),
b AS (SELECT batch_id, count(*) AS n FROM readings GROUP BY ALL),
s AS (SELECT r.load_id, r.run_id, coalesce(b.n, 0) AS n,
             CASE WHEN w.run_id = r.run_id THEN 'committed' WHEN w.run_id IS NOT NULL THEN 'superseded'
                  WHEN refused THEN 'refused'
                  WHEN last_at < (SELECT max(logged_at) FROM e) - INTERVAL 1 HOUR THEN 'abandoned' ELSE 'open' END AS state
      FROM r LEFT JOIN w USING (load_id) LEFT JOIN q USING (load_id) LEFT JOIN b USING (batch_id))
SELECT load_id, run_id, state, n AS staged_rows,
       CASE WHEN state IN ('committed', 'open') THEN n ELSE 0 END AS rows_left
FROM s
"""


def readings_batch_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings, then replace the batches that held repeated rows by clean ones."""
    readings = read_table(spark, data_dir, "readings").withColumn("load", F.col("batch_id").cast("string"))
    wh = job_warehouse(spark, "replace")
    target = create_table(wh, readings.drop("load").schema, TargetSpec("readings_main"))
    loads = stage_many(wh, readings, target, "load")
    commit_chain(wh, list(loads.values()))
    repeated = readings.groupBy("reading_id").agg(F.count("*").alias("n"), F.first("load").alias("load")).where("n > 1")
    corrected = readings.join(repeated.select("load").distinct(), "load", "left_semi").dropDuplicates(["reading_id"])
    replace_loads(wh, corrected, target, "load", loads)
    return read_committed(wh, target)


def staging_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and commit the runs of the commit log, then remove what they left behind."""
    readings = read_table(spark, data_dir, "readings")
    requests = read_table(spark, data_dir, "load_requests").select("load_id", "batch_id").distinct()
    states = written(run_states(read_table(spark, data_dir, "commit_log")), "run-states")
    wh = job_warehouse(spark, "cleanup")
    target = create_table(wh, readings.schema, TargetSpec("readings_main"))
    run = F.concat_ws("/", "load_id", "run_id")
    runs = states.withColumn("run", run).join(requests, "load_id")
    staged = stage_many(wh, readings.join(runs, "batch_id"), target, "load_id", "run")
    known = [(staged[r["run"]], r["state"]) for r in runs.select("run", "state").collect() if r["run"] in staged]
    commit_chain(wh, [pending for pending, state in known if state == "committed"])
    sent = [(name, pending.report.rows_sent) for name, pending in staged.items()]
    clean_up(wh, known)

    spark.catalog.refreshTable(target)
    left = spark.table(target).groupBy(F.substring_index(RUN_COL, ":", 1).alias("run")).agg(F.count("*").alias("rows_left"))
    sent = spark.createDataFrame(sent, "run string, staged_rows bigint")
    counted = states.withColumn("run", run).join(sent, "run", "left").join(left, "run", "left")
    return counted.select("load_id", "run_id", "state", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("staged_rows", "rows_left")))


def feed_gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records that the stream skipped, and tell how many rows each one added."""
    schemas = read_pinned_schemas(read_table(spark, data_dir, "topic_schemas"))
    records = read_table(spark, data_dir, "feed_records")
    lost = written(skipped_deliveries(records, read_table(spark, data_dir, "offset_commits")), "skipped-deliveries")
    loader = FeedLoader(job_warehouse(spark, "backfill"), schemas)
    loader.backfill(lost)
    rows = None
    for topic, table in loader.targets.items():
        added = read_committed(loader.wh, table).select(F.lit(topic).alias("topic"), "kpartition", "koffset")
        rows = added if rows is None else rows.union(added)
    added = rows.groupBy(*DELIVERY_KEY).agg(F.count("*").alias("loaded_rows"))
    return lost.join(added, DELIVERY_KEY, "left").select(
        *DELIVERY_KEY, "broker_ts", "payload", F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows")
    )
