"""Benchmark decontamination with a distributed positional inverted index.

The corpus is read once.  Its index holds a posting (document, position) for
every word that can take part in a match: words that no benchmark item uses,
or that stand outside any long enough run of such words, never can.  A phrase
is found by shifting each term's postings by the term's offset in the phrase
and intersecting them, starting from the phrase's rarest term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsmith.llm.storage import written
from loadsmith.llm.word_hashes import ALPHANUMERIC, hash_words, text_runs
from loadsmith.session import read_table

#: Words in a window of a benchmark item.
WINDOW = 10
#: Most benchmark terms sent to every task at once (8 bytes each); more take several passes.
TERMS_AT_ONCE = 2_000_000


def item_windows(items: DataFrame, id_column: str, text_column: str, size: int = WINDOW) -> DataFrame:
    """Every run of ``size`` words of each item: (item, phrase, terms).

    An item with fewer words is one window; one without words has none.
    ``phrase`` identifies a word sequence, ``terms`` holds its words as hashes.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_runs(batch.column(1)):
                words = hash_words(data, offsets, ALPHANUMERIC)
                for k in range(b - a):
                    terms = words.hashes[words.first[k] : words.first[k + 1]].view(np.int64)
                    if len(terms):
                        runs = np.lib.stride_tricks.sliding_window_view(terms, min(size, len(terms)))
                        item = pa.array([batch.column(0)[a + k].as_py()] * len(runs), pa.string())
                        yield pa.RecordBatch.from_arrays([item, pa.array(list(runs), pa.list_(pa.int64()))], ["item", "terms"])

    rows = items.select(F.col(id_column).cast("string"), F.col(text_column))
    found = rows.mapInArrow(windows, "item string, terms array<long>")
    return found.select("item", F.xxhash64("terms").alias("phrase"), "terms").distinct()


class _Terms:
    """Fast membership test for 64-bit terms: a bitmap first, then binary search."""

    def __init__(self, terms: list[int]):
        self.sorted = np.sort(np.array(terms, dtype=np.int64).view(np.uint64))
        self.bitmap = np.zeros(1 << 22, dtype=bool)
        self.bitmap[self.sorted & np.uint64((1 << 22) - 1)] = True

    def hold(self, hashes: np.ndarray) -> np.ndarray:
        found = self.bitmap[hashes & np.uint64((1 << 22) - 1)]
        maybe = np.flatnonzero(found)
        at = np.searchsorted(self.sorted, hashes[maybe])
        found[maybe] = self.sorted[np.minimum(at, len(self.sorted) - 1)] == hashes[maybe]
        return found


def _in_runs(member: np.ndarray, first: np.ndarray, least: int) -> np.ndarray:
    """Mark members that stand in a run of at least ``least`` members of one document."""
    edge = np.zeros(len(member) + 1, dtype=bool)
    edge[0] = edge[-1] = True
    edge[first] = True
    edge[1:-1] |= member[1:] != member[:-1]
    cuts = np.flatnonzero(edge)
    return np.repeat(np.diff(cuts) >= least, np.diff(cuts)) & member


_INDEX = "row long, id long, n_words long, term long, position int"


def positional_index(docs: DataFrame, phrases: DataFrame, id_column: str, text_column: str, slop: int = 0) -> DataFrame:
    """Write the postings of ``docs`` for the terms of ``phrases`` and return them.

    One row per posting (row, term, position), and one per document (row, id,
    n_words) whose term is null.  ``row`` numbers the input rows, so repeated
    or null ids stay apart.
    """
    size = F.size("terms")
    terms = phrases.select(size.alias("size"), F.explode("terms").alias("term")).groupBy("term").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    terms = written(terms, "benchmark-terms")
    n, full = terms.agg(F.count("*"), F.max("most")).first()
    passes = max(1, -(-n // TERMS_AT_ONCE))
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    if passes > 1:
        docs = written(docs, "numbered-texts")  # every pass has to see the same numbers
    out = None
    for k in range(passes):
        # With several passes a run of terms is cut up, so only single terms can be told apart.
        own = terms.where(F.pmod("term", F.lit(passes)) == k).collect()
        groups = []
        for chosen, least in (([r.term for r in own if r.most == full], full), ([r.term for r in own if r.least < (full or 0)], min([r.least for r in own], default=1))):
            if chosen:
                groups.append((chosen, least if passes == 1 and not slop else 1))
        part = docs.mapInArrow(_postings(groups, k == 0), _INDEX)
        out = part if out is None else out.union(part)
    return written(out, "positional-index")


def _postings(groups: list[tuple[list[int], int]], with_documents: bool):
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(_Terms(terms), least) for terms, least in groups]
        names = ["row", "id", "n_words", "term", "position"]
        for batch in batches:
            for a, b, data, offsets in text_runs(batch.column(2)):
                words = hash_words(data, offsets, ALPHANUMERIC)
                counts = np.diff(words.first)
                rows = batch.column(0)[a:b].to_numpy()
                if with_documents:
                    none = pa.nulls(b - a, pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(rows), batch.column(1)[a:b], pa.array(counts), none, none.cast(pa.int32())], names)
                keep = np.zeros(len(words.hashes), dtype=bool)
                for terms, least in held:
                    keep |= _in_runs(terms.hold(words.hashes), words.first, least)
                at = np.flatnonzero(keep)
                if len(at):
                    doc = np.searchsorted(words.first, at, side="right") - 1
                    none = pa.nulls(len(at), pa.int64())
                    position = (at - words.first[doc]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(rows[doc]), none, none, pa.array(words.hashes[at].view(np.int64)), pa.array(position)], names)

    return postings


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Where the phrases occur: (row, phrase, start, size).

    With ``slop`` 0 these are exact matches.  Otherwise a phrase matches near
    ``start`` if every term stands within ``slop`` words of its place; the
    index must have been built with the same ``slop``.
    """
    postings = index.where(F.col("term").isNotNull()).select("row", "term", "position")
    frequency = postings.groupBy("term").agg(F.count("*").alias("frequency"))
    distinct = phrases.select("phrase", "terms").dropDuplicates(["phrase"])
    terms = distinct.select("phrase", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
    terms = terms.join(frequency, "term", "left")
    rarest = terms.groupBy("phrase", "size").agg(
        F.min(F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "offset", "term")).alias("rarest")
    )
    rarest = rarest.where("rarest.frequency > 0").select("phrase", "size", "rarest.offset", "rarest.term")
    starts = postings.join(rarest, "term").select("row", "phrase", "size", (F.col("position") - F.col("offset")).alias("start"))
    starts = starts.where(F.col("start") >= -slop)
    wanted = starts.join(distinct, "phrase").select("row", "phrase", "size", "start", F.posexplode("terms").alias("offset", "term"))
    if slop:
        shift = F.explode(F.sequence(F.lit(-slop), F.lit(slop)))
        wanted = wanted.withColumn("shift", shift).withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
    else:
        wanted = wanted.withColumn("position", F.col("start") + F.col("offset"))
    found = wanted.join(postings, ["row", "term", "position"]).groupBy("row", "phrase", "start", "size")
    return found.agg(F.count_distinct("offset").alias("found") if slop else F.count("*").alias("found")).where("found = size").drop("found")


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", size: int = WINDOW) -> DataFrame:
    """Mark the words of each document that stand in a window of a benchmark item.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``n_items`` (items with an occurring
    window), ``items`` (their ids as text, sorted) and ``contaminated``.

    Words are runs of digits, letters and non-ASCII characters; A-Z count as
    a-z.  Null or empty texts have no words and are clean.  Repeated items
    count once, repeated documents each get their row.  Extra columns are
    ignored; empty tables give an empty result or clean documents.
    """
    windows = written(item_windows(items, item_column, item_text_column, size), "benchmark-windows")
    index = positional_index(docs, windows, id_column, text_column)
    hits = written(find_phrases(index, windows), "phrase-hits")
    named = hits.select("row", "phrase").distinct().join(windows.select("phrase", "item"), "phrase")
    items_of = named.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    # Overlapping occurrences count each word once: a start adds what lies beyond the furthest end so far.
    spans = hits.groupBy("row", "start").agg(F.max(F.col("start") + F.col("size")).alias("end"))
    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = spans.select("row", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    documents = index.where(F.col("term").isNull()).select("row", "id", "n_words")
    return documents.join(covered.join(items_of, "row"), "row", "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how many of its words repeat a ten-word window of the benchmark, and of which items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
