"""Jobs over the loader's logs: load reports, retries, reconciliation, throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsmith.operators import reports
from loadsmith.session import read_table

# Shared DuckDB prelude: one row per logged report, outcome normalised.
_REPORTS = """
WITH r AS (
  SELECT DISTINCT load_id, part_id, attempt, rows_sent, rows_loaded, seconds,
         lower(trim(outcome)) AS outcome
  FROM task_reports
)
"""

# Per load: sums over its distinct reports (DuckDB SQL).
LOAD_REPORT_TOTALS_SQL = _REPORTS + """
SELECT load_id,
       CAST(sum(rows_sent) AS BIGINT) AS rows_sent,
       CAST(coalesce(sum(rows_loaded), 0) AS BIGINT) AS rows_loaded,
       coalesce(sum(seconds), 0.0) AS seconds,
       count(DISTINCT part_id) AS tasks,
       count(*) AS attempts
FROM r GROUP BY load_id
"""

# Per partition: the highest ok attempt and its loaded rows (DuckDB SQL).
LOAD_ATTEMPT_WINNERS_SQL = _REPORTS + """
, w AS (
  SELECT load_id, part_id,
         max(attempt) FILTER (WHERE outcome = 'ok') AS winning_attempt,
         count(DISTINCT attempt) AS attempts,
         CAST(sum(rows_sent) AS BIGINT) AS sent_all_attempts
  FROM r GROUP BY load_id, part_id
)
SELECT w.load_id, w.part_id, w.winning_attempt, r.rows_loaded, w.attempts, w.sent_all_attempts,
       w.winning_attempt IS NOT NULL AS complete
FROM w LEFT JOIN r ON r.load_id = w.load_id AND r.part_id = w.part_id AND r.attempt = w.winning_attempt
"""

# Declared rows against real batch rows and reported loaded rows (DuckDB SQL).
LOAD_COUNT_RECONCILE_SQL = _REPORTS + """
, req AS (SELECT DISTINCT load_id, batch_id, declared_rows FROM load_requests),
b AS (SELECT batch_id, count(*) AS batch_rows FROM readings GROUP BY batch_id),
l AS (SELECT load_id, sum(coalesce(rows_loaded, 0)) AS reported_loaded FROM r WHERE outcome = 'ok' GROUP BY load_id)
SELECT req.load_id, req.declared_rows,
       CAST(coalesce(b.batch_rows, 0) AS BIGINT) AS batch_rows,
       CAST(coalesce(l.reported_loaded, 0) AS BIGINT) AS reported_loaded,
       CASE WHEN req.declared_rows <> coalesce(b.batch_rows, 0) THEN 'declared_mismatch'
            WHEN coalesce(l.reported_loaded, 0) <> coalesce(b.batch_rows, 0) THEN 'load_shortfall'
            ELSE 'match' END AS status
FROM req LEFT JOIN b USING (batch_id) LEFT JOIN l USING (load_id)
"""

# Rows loaded per task-second per target over ok reports (DuckDB SQL).
LOAD_THROUGHPUT_BY_TARGET_SQL = _REPORTS + """
, req AS (SELECT DISTINCT load_id, target FROM load_requests),
a AS (
  SELECT req.target, count(DISTINCT r.load_id) AS loads,
         CAST(sum(coalesce(r.rows_loaded, 0)) AS BIGINT) AS rows_loaded,
         coalesce(sum(r.seconds), 0.0) AS task_seconds
  FROM r JOIN req USING (load_id) WHERE r.outcome = 'ok' GROUP BY req.target
)
SELECT target, loads, rows_loaded, task_seconds,
       CASE WHEN task_seconds = 0 THEN NULL ELSE rows_loaded / task_seconds END AS rows_per_second
FROM a
"""

# Attempts slower than three times their load's median (DuckDB SQL).
SLOW_TASK_OUTLIERS_SQL = _REPORTS + """
, m AS (SELECT load_id, median(seconds) AS load_median FROM r WHERE seconds IS NOT NULL GROUP BY load_id)
SELECT r.load_id, r.part_id, r.attempt, r.seconds, m.load_median, r.seconds / m.load_median AS ratio
FROM r JOIN m USING (load_id)
WHERE r.seconds IS NOT NULL AND m.load_median > 0 AND r.seconds > 3 * m.load_median
"""

# Timed-out first attempts followed by a retry, and the rows they lost (DuckDB SQL).
RETRY_SHORTFALL_REPORT_SQL = _REPORTS + """
SELECT a1.load_id, a1.part_id, a1.rows_sent AS first_sent, a2.rows_sent AS second_sent,
       CAST(coalesce(a2.rows_loaded, 0) AS BIGINT) AS second_loaded,
       CAST(a1.rows_sent - coalesce(a1.rows_loaded, 0) AS BIGINT) AS lost_rows
FROM r a1 JOIN r a2 ON a1.load_id = a2.load_id AND a1.part_id = a2.part_id AND a2.attempt = 2
WHERE a1.attempt = 1 AND a1.outcome = 'timeout'
"""

# Request checks before staging (DuckDB SQL).
LOAD_REQUEST_VALIDATION_SQL = """
WITH per AS (
  SELECT load_id, count(*) AS submissions, any_value(target) AS target, any_value(batch_id) AS batch_id,
         any_value(declared_rows) AS declared_rows, bool_or(chain_id IS NOT NULL) AS chained
  FROM load_requests GROUP BY load_id
),
b AS (SELECT batch_id, count(*) AS batch_rows FROM readings GROUP BY batch_id)
SELECT per.load_id, per.submissions,
       per.target IN (SELECT target_name FROM target_specs) AS target_known,
       CAST(coalesce(b.batch_rows, 0) AS BIGINT) AS batch_rows,
       per.chained,
       (per.target IN (SELECT target_name FROM target_specs)) AND coalesce(b.batch_rows, 0) > 0
         AND per.declared_rows = coalesce(b.batch_rows, 0) AS valid
FROM per LEFT JOIN b USING (batch_id)
"""

# Staged runs and time to commit of each committed load (DuckDB SQL).
LOAD_COMMIT_LATENCY_SQL = """
WITH e AS (SELECT load_id, run_id, lower(trim(event)) AS event, logged_at FROM commit_log)
SELECT load_id, count(DISTINCT run_id) FILTER (event = 'staged') AS runs,
       min(logged_at) FILTER (event = 'staged') AS first_staged_at,
       min(logged_at) FILTER (event = 'committed') AS committed_at,
       (epoch_us(min(logged_at) FILTER (event = 'committed')) - epoch_us(min(logged_at) FILTER (event = 'staged'))) / 1e6
         AS latency_seconds
FROM e GROUP BY load_id HAVING count(*) FILTER (event = 'committed') > 0
"""

# Committed and latest offsets at every commit of the stream (DuckDB SQL).
STREAM_LAG_WATERMARK_SQL = """
WITH c AS (SELECT DISTINCT * FROM offset_commits),
marks AS (
  SELECT topic, kpartition, batch_id,
         (SELECT max(o.until_offset) FROM c o
          WHERE o.topic = c.topic AND o.kpartition = c.kpartition AND o.committed_at <= c.committed_at) AS committed_offset,
         (SELECT max(r.koffset) FROM feed_records r
          WHERE r.topic = c.topic AND r.kpartition = c.kpartition AND r.broker_ts <= c.committed_at) AS latest_offset
  FROM c
)
SELECT *, latest_offset + 1 - committed_offset AS lag FROM marks
"""


def load_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each load's partition reports into rows sent, rows loaded and task seconds."""
    return reports.load_report_totals(read_table(spark, data_dir, "task_reports"))


def load_attempt_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick, per partition of each load, the attempt whose rows count."""
    return reports.load_attempt_winners(read_table(spark, data_dir, "task_reports"))


def load_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile declared rows with the batch's real rows and the rows reported loaded."""
    return reports.load_count_reconcile(
        read_table(spark, data_dir, "load_requests"),
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "task_reports"),
    )


def load_throughput_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rows per task-second for each target table."""
    return reports.load_throughput_by_target(
        read_table(spark, data_dir, "load_requests"), read_table(spark, data_dir, "task_reports")
    )


def slow_task_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag attempts that took more than three times their load's median."""
    return reports.slow_task_outliers(read_table(spark, data_dir, "task_reports"))


def retry_shortfall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions whose retry never re-sent what the timed-out attempt consumed."""
    return reports.retry_shortfall_report(read_table(spark, data_dir, "task_reports"))


def load_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check load requests before staging."""
    return reports.load_request_validation(
        read_table(spark, data_dir, "load_requests"),
        read_table(spark, data_dir, "target_specs"),
        read_table(spark, data_dir, "readings"),
    )


def task_seconds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn expected task seconds from partition size."""
    return reports.task_seconds_model(read_table(spark, data_dir, "task_reports"))


def load_commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time each committed load from its first staged run to its commit."""
    return reports.load_commit_latency(read_table(spark, data_dir, "commit_log"))


def stream_lag_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the committed offset with the latest one on the broker at every commit of the stream."""
    return reports.stream_lag(read_table(spark, data_dir, "offset_commits"), read_table(spark, data_dir, "feed_records"))
