"""Secret scanning with an incremental ledger of content-addressed blobs.

Every version of every file is addressed by the SHA-256 of its text.  The
ledger remembers which (blob, rule version) pairs were scanned and what was
found, so a scan reads only blobs that are new or whose rules changed, each
once, and findings are joined back to all paths that hold the blob.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsmith.llm.storage import written
from loadsmith.session import read_table


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


#: Matches never overlap within a rule.  A too short assignment still uses up its
#: text; for the other two, a length in the pattern finds the same matches faster.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"(AKIA[A-Z0-9]{14,})", 1, 18),
    Rule("hex", r"([0-9a-f]{16,})", 1, 16),
)
RULE_VERSION = "1"


def _blob(text) -> F.Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, text_column: str = "text", rules: tuple[Rule, ...] = RULES, rule_version: str = RULE_VERSION) -> DataFrame:
    """Scan the blobs of ``versions`` that ``ledger`` lacks for this rule version.

    Returns the rows to append to the ledger: ``blob``, ``rule_version`` and
    ``spans``, an array of (start, rule, end, kind) sorted by start and order
    of the rules.  Positions count code points, the end is exclusive.  Blobs
    without findings have an empty array, so that they aren't read again.  A
    null text is the empty blob.
    """
    texts = versions.select(_blob(F.col(text_column)).alias("blob"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    if ledger is not None:
        seen = ledger.where(F.col("rule_version") == rule_version).select("blob")
        texts = texts.join(seen, "blob", "left_anti")
    text = F.col("text")
    scans = []
    for order, rule in enumerate(rules):
        # The text between matches and the matches themselves give the positions.
        gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
        whole = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
        value = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)
        steps = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value"))
        scans.append(F.when(text.rlike(rule.pattern), F.struct(F.lit(order).alias("rule"), steps.alias("steps"))))
    blobs = texts.dropDuplicates(["blob"]).select("blob", F.array_compact(F.array(*scans)).alias("scans"))
    blobs = written(blobs, "scanned-blobs")

    steps = blobs.select("blob", F.inline("scans")).select("blob", "rule", F.posexplode("steps").alias("at", "step"))
    reached = Window.partitionBy("blob", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("step.gap") + F.coalesce("step.whole", F.lit(0))).over(reached)
    least = F.element_at(F.array(*(F.lit(r.least) for r in rules)), F.col("rule") + 1)
    kind = F.element_at(F.array(*(F.lit(r.kind) for r in rules)), F.col("rule") + 1)
    spans = steps.select("blob", "rule", "step", end.alias("end")).where(F.col("step.value") >= least)
    span = F.struct((F.col("end") - F.col("step.whole")).alias("start"), "rule", "end", kind.alias("kind"))
    found = spans.groupBy("blob").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,rule:int,end:bigint,kind:string>>")
    return blobs.select("blob").join(found, "blob", "left").select("blob", F.lit(rule_version).alias("rule_version"), F.coalesce("spans", none).alias("spans"))


def findings(versions: DataFrame, ledger: DataFrame, id_column: str = "doc_id", text_column: str = "text", rule_version: str = RULE_VERSION) -> DataFrame:
    """Join the ledger's findings to every version that holds their blob: (id, blob, spans).

    One row per input row, also for repeated rows and null ids; ``spans`` is
    null where nothing was found.  Extra columns are ignored.
    """
    hits = ledger.where((F.col("rule_version") == rule_version) & (F.size("spans") > 0)).select("blob", "spans")
    return versions.select(F.col(id_column), _blob(F.col(text_column)).alias("blob")).join(hits, "blob", "left").select(id_column, "blob", "spans")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the secrets in its text, by kind and position."""
    docs = read_table(spark, data_dir, "documents")
    ledger = written(scan_unseen(docs), "blob-ledger")
    found = findings(docs, ledger)
    count = lambda kind: F.coalesce(F.size(F.filter("spans", lambda s: s["kind"] == kind)), F.lit(0)).cast("long")
    spans = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    joined = F.coalesce(F.array_join(spans, ","), F.lit(""))
    return found.select(
        "doc_id", *(F.when(F.col("spans").isNull(), F.lit(0)).otherwise(count(r.kind)).cast("long").alias(f"n_{r.kind}") for r in RULES), F.sha2(joined, 256).alias("base_sha256"), joined.alias("spans")
    )
