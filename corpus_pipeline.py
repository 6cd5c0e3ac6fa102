"""From raw documents to a training mix, in five stages.

Each stage takes what the one before it kept.  ``run`` writes every stage's
result to the shared folder, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.llm.exact_copies import exact_copies
from loadsmith.llm.near_copies import near_copies
from loadsmith.llm.phrase_index import contamination
from loadsmith.llm.quality_model import quality_scores
from loadsmith.llm.source_mix import mix_sources
from loadsmith.llm.storage import small_side, written
from loadsmith.session import read_table

#: Row keys sent to every task (8 bytes each) before documents are joined by a shuffle instead.
BROADCAST_IDS = 1_000_000
#: Column that tells rows apart from the first stage to the last, also where ids repeat or are null.
ROW = "pipeline_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """Give each row a key, in a written table so that every later read sees the same ones."""
    return docs if ROW in docs.columns else written(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed-documents")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key isn't in ``dropped`` (row_key)."""
    keys = written(dropped.select(F.col("row_key").alias("dropped_row")), "dropped-rows")
    return docs.join(small_side(keys, BROADCAST_IDS), docs[ROW] == F.col("dropped_row"), "left_anti")


def _all_but_first(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Of each group in ``groups`` (row_key, label), all rows but the one with the smallest doc_id."""
    ids = docs.select(F.col(ROW).alias("row_key"), F.col("doc_id").alias("id"))
    members = written(groups.join(ids, "row_key"), "group-members")
    first = members.groupBy("label").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row_key")).alias("first"))
    return members.join(first.select("first.row_key"), "row_key", "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, rejects."""
    docs = _keyed(docs)
    return _without(docs, quality_scores(docs, read_table(spark, sf_dir, "labels"), key_column=ROW).where("predicted = 0"))


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    docs = _keyed(docs)
    copies = exact_copies(docs, id_column=ROW).where("group_size > 1")
    return _without(docs, _all_but_first(docs, copies.select(F.col("doc_id").alias("row_key"), F.col("keep_id").alias("label"))))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    docs = _keyed(docs)
    groups = near_copies(docs, id_column=ROW)
    return _without(docs, _all_but_first(docs, groups.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("label"))))


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    docs = _keyed(docs)
    found = contamination(docs, read_table(spark, sf_dir, "benchmark"), id_column=ROW)
    return _without(docs, found.where("contaminated").select(F.col("doc_id").alias("row_key")))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add to each document how many copies the mix takes (``copies``) and at what rate.

    Documents with 0 copies stay in the table.
    """
    docs = _keyed(docs)
    mix = mix_sources(docs, key_column=ROW).select(F.col("row_key").alias(ROW), "copies", "rate")
    return docs.drop("copies", "rate").join(mix, ROW).drop(ROW)


STAGES = [
    ("quality", good_quality),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_each_group),
    ("benchmark", unseen_by_benchmark),
    ("mix", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
