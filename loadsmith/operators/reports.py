"""Load accounting over the loader's own logs.

The loader writes one report per task partition attempt
(``load_id, part_id, attempt, rows_sent, rows_loaded, seconds, started_at,
outcome``) and one request per load (``load_id, target, batch_id, chain_id,
declared_rows, requested_at``).  These functions reconcile and summarise
them.  Logged rows can be repeated verbatim; a report is identified by
``(load_id, part_id, attempt)`` and a request by ``load_id``.  Outcomes are
compared after trimming spaces and ignoring case.

Everything is a grouped aggregate or a join of aggregates, so the work is a
map-side partial aggregation followed by one shuffle on the group key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OK = "ok"
TIMEOUT = "timeout"


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per (load_id, part_id, attempt), outcome normalised."""
    return reports.dropDuplicates(["load_id", "part_id", "attempt"]).withColumn(
        "outcome", F.lower(F.trim(F.col("outcome")))
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per load_id."""
    return requests.dropDuplicates(["load_id"])


def batch_row_counts(readings: DataFrame) -> DataFrame:
    """Rows per load batch, repeats included (partial aggregate before the shuffle)."""
    return readings.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_rows"))


def load_report_totals(reports: DataFrame) -> DataFrame:
    """Per load: rows sent, rows loaded, summed task seconds, tasks and attempts."""
    r = distinct_reports(reports)
    return r.groupBy("load_id").agg(
        F.sum("rows_sent").cast("bigint").alias("rows_sent"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("seconds"),
        F.countDistinct("part_id").alias("tasks"),
        F.count(F.lit(1)).alias("attempts"),
    )


def load_attempt_winners(reports: DataFrame) -> DataFrame:
    """Per partition of each load, the highest successful attempt, whose rows count."""
    r = distinct_reports(reports)
    ok = F.col("outcome") == F.lit(OK)
    winner = F.max(F.when(ok, F.col("attempt")))
    return (
        r.groupBy("load_id", "part_id")
        .agg(
            winner.alias("winning_attempt"),
            F.max_by(F.when(ok, F.col("rows_loaded")), F.when(ok, F.col("attempt"))).alias("rows_loaded"),
            F.countDistinct("attempt").alias("attempts"),
            F.sum("rows_sent").cast("bigint").alias("sent_all_attempts"),
        )
        .withColumn("complete", F.col("winning_attempt").isNotNull())
    )


def load_count_reconcile(requests: DataFrame, readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Declared rows against the batch's real rows and the rows tasks reported loaded."""
    req = distinct_requests(requests).select("load_id", "batch_id", "declared_rows")
    batches = batch_row_counts(readings)
    loaded = (
        distinct_reports(reports)
        .where(F.col("outcome") == OK)
        .groupBy("load_id")
        .agg(F.sum(F.coalesce(F.col("rows_loaded"), F.lit(0))).alias("reported_loaded"))
    )
    joined = req.join(batches, "batch_id", "left").join(loaded, "load_id", "left")
    batch_rows = F.coalesce(F.col("batch_rows"), F.lit(0)).cast("bigint")
    reported = F.coalesce(F.col("reported_loaded"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_rows") != batch_rows, F.lit("declared_mismatch"))
        .when(reported != batch_rows, F.lit("load_shortfall"))
        .otherwise(F.lit("match"))
    )
    return joined.select(
        "load_id", "declared_rows", batch_rows.alias("batch_rows"), reported.alias("reported_loaded"), status.alias("status")
    )


def load_throughput_by_target(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Loaded rows per task-second for each target, over successful attempts."""
    req = distinct_requests(requests).select("load_id", "target")
    ok = distinct_reports(reports).where(F.col("outcome") == OK)
    agg = (
        ok.join(req, "load_id")
        .groupBy("target")
        .agg(
            F.countDistinct("load_id").alias("loads"),
            F.sum(F.coalesce(F.col("rows_loaded"), F.lit(0))).cast("bigint").alias("rows_loaded"),
            F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("task_seconds"),
        )
    )
    rate = F.when(F.col("task_seconds") == 0, F.lit(None).cast("double")).otherwise(
        F.col("rows_loaded") / F.col("task_seconds")
    )
    return agg.withColumn("rows_per_second", rate)


def slow_task_outliers(reports: DataFrame, factor: float = 3.0) -> DataFrame:
    """Attempts taking more than ``factor`` times their load's median task seconds.

    The exact median needs each load's seconds in one task; a load has one
    report per partition attempt, a few thousand at most, so this is small.
    """
    r = distinct_reports(reports).where(F.col("seconds").isNotNull())
    medians = r.groupBy("load_id").agg(F.median("seconds").alias("load_median"))
    return (
        r.join(medians, "load_id")
        .where((F.col("load_median") > 0) & (F.col("seconds") > F.lit(factor) * F.col("load_median")))
        .select(
            "load_id",
            "part_id",
            "attempt",
            "seconds",
            "load_median",
            (F.col("seconds") / F.col("load_median")).alias("ratio"),
        )
    )


def retry_shortfall_report(reports: DataFrame) -> DataFrame:
    """Partitions whose timed-out first attempt consumed rows the retry never sent."""
    r = distinct_reports(reports)
    a1 = F.col("attempt") == 1
    a2 = F.col("attempt") == 2
    per_part = r.groupBy("load_id", "part_id").agg(
        F.max(F.when(a1 & (F.col("outcome") == TIMEOUT), F.lit(1))).alias("timed_out"),
        F.max(F.when(a2, F.lit(1))).alias("retried"),
        F.max(F.when(a1, F.col("rows_sent"))).alias("first_sent"),
        F.max(F.when(a1, F.coalesce(F.col("rows_loaded"), F.lit(0)))).alias("first_loaded"),
        F.max(F.when(a2, F.col("rows_sent"))).alias("second_sent"),
        F.max(F.when(a2, F.coalesce(F.col("rows_loaded"), F.lit(0)))).alias("second_loaded"),
    )
    return per_part.where((F.col("timed_out") == 1) & (F.col("retried") == 1)).select(
        "load_id",
        "part_id",
        F.col("first_sent").cast("bigint").alias("first_sent"),
        F.col("second_sent").cast("bigint").alias("second_sent"),
        F.col("second_loaded").cast("bigint").alias("second_loaded"),
        (F.col("first_sent") - F.col("first_loaded")).cast("bigint").alias("lost_rows"),
    )


def load_request_validation(requests: DataFrame, specs: DataFrame, readings: DataFrame) -> DataFrame:
    """Check requests before staging: known target, existing batch, duplicates, declared counts.

    The specs table is a fixed handful of configuration rows, so it is
    broadcast; batch counts are aggregated before they meet the requests.
    """
    per_load = requests.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.first("target").alias("target"),
        F.first("batch_id").alias("batch_id"),
        F.first("declared_rows").alias("declared_rows"),
        F.max(F.col("chain_id").isNotNull()).alias("chained"),
    )
    known = F.broadcast(specs.select(F.col("target_name").alias("target")).distinct().withColumn("known", F.lit(True)))
    batches = batch_row_counts(readings)
    j = per_load.join(known, "target", "left").join(batches, "batch_id", "left")
    batch_rows = F.coalesce(F.col("batch_rows"), F.lit(0)).cast("bigint")
    target_known = F.coalesce(F.col("known"), F.lit(False))
    valid = target_known & (batch_rows > 0) & (F.col("declared_rows") == batch_rows)
    return j.select(
        "load_id",
        "submissions",
        target_known.alias("target_known"),
        batch_rows.alias("batch_rows"),
        "chained",
        valid.alias("valid"),
    )


def task_seconds_training(reports: DataFrame) -> DataFrame:
    """Successful attempts with a time and rows: the model's training rows."""
    r = distinct_reports(reports)
    return r.where((F.col("outcome") == OK) & F.col("seconds").isNotNull() & (F.col("rows_sent") > 0))


def task_seconds_model(reports: DataFrame) -> DataFrame:
    """Expected task seconds from partition size, chosen by least absolute error.

    Candidate models are fitted with distributed aggregates:

    * ``median``: the median task time, whatever the size;
    * ``rate``: the median seconds-per-row times the partition's rows;
    * ``linear``: ordinary least squares on rows sent, clipped at zero;
    * ``load_share``: the linear model's load-level time split by the
      partition's share of its load's rows.

    Each candidate's mean absolute error on the training rows is computed in
    one more aggregate and the best is kept; the median model is among the
    candidates, so the result is never worse than predicting the median.
    """
    train = task_seconds_training(reports).withColumn("rows", F.col("rows_sent").cast("double"))
    load_rows = train.groupBy("load_id").agg(F.sum("rows").alias("load_rows"), F.sum("seconds").alias("load_seconds"))
    train = train.join(load_rows, "load_id")
    stats = train.agg(
        F.median("seconds").alias("med"),
        F.median(F.col("seconds") / F.col("rows")).alias("rate"),
        F.covar_pop("rows", "seconds").alias("cov"),
        F.var_pop("rows").alias("var"),
        F.avg("rows").alias("mr"),
        F.avg("seconds").alias("ms"),
        F.median(F.col("load_seconds") / F.col("load_rows")).alias("load_rate"),
    ).first()
    slope = (stats["cov"] / stats["var"]) if stats["var"] else 0.0
    intercept = stats["ms"] - slope * stats["mr"]
    candidates = {
        "median": F.lit(float(stats["med"])),
        "rate": F.lit(float(stats["rate"])) * F.col("rows"),
        "linear": F.greatest(F.lit(float(intercept)) + F.lit(float(slope)) * F.col("rows"), F.lit(0.0)),
        "load_share": F.lit(float(stats["load_rate"] or 0.0)) * F.col("rows"),
    }
    errors = train.agg(*[F.avg(F.abs(expr - F.col("seconds"))).alias(name) for name, expr in candidates.items()]).first()
    best = min(candidates, key=lambda name: (errors[name], name != "median"))
    return train.select(
        "load_id",
        "part_id",
        "attempt",
        "seconds",
        F.greatest(candidates[best], F.lit(0.0)).cast("double").alias("predicted_seconds"),
    )


def load_commit_latency(log: DataFrame) -> DataFrame:
    """Per committed load: its staged runs and the time from the first staging to the first commit.

    ``log`` has (load_id, run_id, event, logged_at); repeated entries change
    nothing, and later commits of a load are replays.
    """
    event = F.lower(F.trim("event"))
    staged, committed = event == "staged", event == "committed"
    loads = log.groupBy("load_id").agg(
        F.count_distinct(F.when(staged, F.col("run_id"))).alias("runs"),
        F.min(F.when(staged, F.col("logged_at"))).alias("first_staged_at"),
        F.min(F.when(committed, F.col("logged_at"))).alias("committed_at"),
    )
    micros = F.unix_micros("committed_at") - F.unix_micros("first_staged_at")
    return loads.where(F.col("committed_at").isNotNull()).withColumn("latency_seconds", micros / 1e6)


def stream_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """How far each topic partition's committed offset trails the broker when a micro-batch commits.

    ``commits`` has (topic, kpartition, batch_id, until_offset, committed_at),
    ``records`` (topic, kpartition, koffset, broker_ts).  Both marks are running
    maxima over time.  Time is cut into hours: a task orders one hour of one
    topic partition, and the hours before it add one row each.
    """
    key = ["topic", "kpartition"]
    no_long = F.lit(None).cast("bigint")
    seen = records.select(*key, F.col("broker_ts").alias("at"), no_long.alias("batch_id"), no_long.alias("until"), "koffset")
    done = commits.distinct().select(*key, F.col("committed_at").alias("at"), "batch_id", F.col("until_offset").alias("until"), no_long.alias("koffset"))
    events = seen.union(done).withColumn("hour", F.date_trunc("hour", "at"))
    earlier = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*key, "hour").agg(F.max("until").alias("until"), F.max("koffset").alias("koffset"))
    hours = hours.select(*key, "hour", F.max("until").over(earlier).alias("until_before"), F.max("koffset").over(earlier).alias("koffset_before"))
    so_far = Window.partitionBy(*key, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = events.withColumns({"until": F.max("until").over(so_far), "koffset": F.max("koffset").over(so_far)})
    marked = marked.where(F.col("batch_id").isNotNull()).join(hours, [*key, "hour"])
    committed, latest = F.greatest("until", "until_before"), F.greatest("koffset", "koffset_before")
    return marked.select(
        *key, "batch_id", committed.alias("committed_offset"), latest.alias("latest_offset"), (latest + 1 - committed).alias("lag")
    )
