"""Near-duplicate detection with fast similarity sketches.

A sketch places the hashed shingles of a text into bins, round after round,
until every bin has a value: in each of the first rounds a shingle falls into
a random bin, in the last ones all shingles go to one bin each, so every
coordinate fills.  A bin keeps its smallest value of the earliest round, and
two sketches agree in a share of bins that concentrates around the Jaccard
similarity of the texts.

Texts whose sketches agree on a whole band of bins are candidates.  Links are
confirmed on the full shingle sets:

1. Every text is compared with the most connected text of its buckets.  For
   most groups of copies this already joins the whole group.
2. Where a bucket still holds several groups, the texts outside its largest
   group look for their closest text in every other group of the bucket, in
   blocks of bounded size that compare sketches before sets.

So a group of copies costs about one comparison for each copy, and still no
candidate pair between two groups is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.llm.components import connected_components
from loadsmith.llm.storage import small_side, written
from loadsmith.llm.word_hashes import BETWEEN_SPACES, Words, hash_shingles, hash_words, mix, text_runs
from loadsmith.session import read_table

SHINGLE = 5
SIMILARITY = 0.75
#: Sketch coordinates, and how many of them make a band.  At a similarity of
#: 0.75 a pair shares none of the 32 bands with a probability of 5 in a million.
BINS, BAND = 128, 4
#: Standard deviations, of a binomial count, by which two sketches may fall short of
#: the similarity and still have their sets compared.
SHORTFALL = 4
#: Rows of a bucket that meet in one comparison.
BLOCK = 4096
#: Ids sent to every task (8 bytes each) before texts are joined by a shuffle instead.
BROADCAST_IDS = 1_000_000
#: Stand-in ids of rows without an id are this large, so that real ids are smaller.
_NO_ID = 1 << 62


def sketch(shingles: Words, bins: int = BINS) -> np.ndarray:
    """Fast similarity sketches of a run of texts, one row of ``bins`` values each.

    The high byte of a value is its round.  Texts without shingles keep the
    largest value in all bins.
    """
    n = len(shingles.first) - 1
    text = np.repeat(np.arange(n), np.diff(shingles.first))
    hashes = shingles.hashes
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(n * bins, empty)
    for round_ in range(2 * bins):
        value = mix(hashes + np.uint64(round_ * 0xD1342543DE82EF95 & 0xFFFFFFFFFFFFFFFF))
        place = (value >> np.uint64(32)) % np.uint64(bins) if round_ < bins else np.uint64(round_ - bins)
        value = (value & np.uint64(0xFFFFFFFF)) | np.uint64(round_ << 56)
        np.minimum.at(out, text * bins + place.astype(np.int64), value)
        open_ = (out.reshape(n, bins) == empty).any(axis=1)[text]
        text, hashes = text[open_], hashes[open_]
        if not len(text):
            break
    return out.reshape(n, bins)


def _sets(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, list[np.ndarray]]:
    shingles = hash_shingles(hash_words(data, offsets, BETWEEN_SPACES), SHINGLE)
    return shingles, [np.unique(shingles.hashes[a:b]) for a, b in zip(shingles.first[:-1], shingles.first[1:])]


def _sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in text_runs(batch.column(2)):
            shingles, sets = _sets(data, offsets)
            values = sketch(shingles)
            bands = np.zeros((b - a, BINS // BAND), dtype=np.uint64)
            bands += np.arange(BINS // BAND, dtype=np.uint64)
            for k in range(BAND):
                bands = mix(bands + values[:, k::BAND])
            keys = [np.array([s.sum(), mix(s).sum()], dtype=np.uint64).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[a:b],
                    batch.column(1)[a:b],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                    pa.array([v.tobytes() for v in values.astype(np.uint8)], pa.binary()),
                ],
                ["id", "node", "n_shingles", "same", "bands", "bytes"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in text_runs(batch.column(1)):
            sets = _sets(data, offsets)[1]
            short = pa.array([np.unique(s.astype(np.uint32)).tobytes() for s in sets], pa.binary())
            full = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], full, short], ["node", "shingles", "short"])


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets are similar enough."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(first, "a").join(second, "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    both = both.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
    return both.where(100 * F.col("common") >= round(100 * similarity) * (F.col("sizes") - F.col("common"))).select("a", "b")


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets."""
    common = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
    return common / (len(a) + len(b) - common)


def _compare_blocks(least: int, similarity: float):
    """The closest link of each seeker of a block to each other group, judged by 32-bit shingles.

    Sketches that agree in fewer than ``least`` bins are passed over, and a
    pair is compared only in the first bucket that it shares.
    """

    def pairs_of(rows: pa.Table) -> list[tuple[int, int]]:
        node, group, bucket = rows["node"].to_numpy(), rows["grp"].to_numpy(), rows["bucket"][0].as_py()
        seeks = np.flatnonzero(rows["seeks"].to_numpy())
        mates = np.flatnonzero(rows["mate"].to_numpy())
        values = np.frombuffer(b"".join(rows["bytes"].to_pylist()), dtype=np.uint8).reshape(len(node), BINS)
        bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(len(node), BINS // BAND)
        sets = [np.frombuffer(s, dtype=np.uint32) for s in rows["short"].to_pylist()]
        found = []
        for k in seeks:
            near = mates[group[mates] != group[k]]
            near = near[(values[near] == values[k]).sum(axis=1) >= least]
            near = near[(bands[near] == bands[k]).argmax(axis=1) == (bands[k] == bucket).argmax()]
            best: dict[int, tuple[float, int]] = {}
            for m in near:
                link = _similarity(sets[k], sets[m]), int(node[m])
                if link[0] > similarity - 0.001:
                    best[group[m]] = max(link, best.get(group[m], link))
            found += [(int(node[k]), m) for _, m in best.values()]
        return found

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            if pairs := pairs_of(rows):
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*pairs)], ["a", "b"])

        for batch in batches:
            bucket, block = batch.column("bucket").to_numpy(), batch.column("block").to_numpy()
            cuts = np.flatnonzero((bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1])) + 1
            if held and len(bucket) and (held[-1].column("bucket")[-1].as_py(), held[-1].column("block")[-1].as_py()) != (bucket[0], block[0]):
                yield from done(pa.Table.from_batches(held))
                held = []
            edges = [0, *cuts, len(bucket)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a and held:
                    yield from done(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(a, b - a))
        if held:
            yield from done(pa.Table.from_batches(held))

    return compare


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Group texts whose sets of five-word shingles are similar.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id that links lead to, its own included)
    and ``kept`` (whether that is its own id).

    Words stand between white space, and A-Z count as a-z.  A text of fewer
    than five words is one shingle; a null or empty text has none and is
    linked with nothing.  Equal sets are compared once, however many texts
    share them.  Of rows that share an id, each is in the group of its own
    text.  A row without an id can be linked, but is kept only in a group without any id, where all
    stay and ``component_id`` is null.  Extra columns are ignored, and an empty
    table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    own = F.coalesce(F.col(id_column).cast("long"), F.shiftrightunsigned(F.xxhash64(text), 2).bitwiseOR(F.lit(_NO_ID)))
    # Links are between texts, not ids: rows may share an id and differ in text.
    rows = docs.select(own.alias("id"), F.xxhash64(own, text).alias("node"), text.alias("text"))
    sketched = written(rows.mapInArrow(_sketch_texts, "id long, node long, n_shingles long, same binary, bands array<long>, bytes binary"), "sketches")

    distinct = sketched.where("n_shingles > 0").groupBy("same").agg(F.min(F.struct("id", "node")).alias("first"))
    nodes = distinct.select("same", F.col("first.node").alias("node")).join(sketched, ["same", "node"]).dropDuplicates(["node"])
    nodes = written(nodes.select("node", "id", "same", "bands", "bytes"), "distinct-sets")

    placed = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = written(placed.join(shared, "bucket"), "buckets")
    degree = members.groupBy("node").agg(F.sum("size").alias("degree"))
    ranked = members.join(degree, "node")
    hubs = ranked.groupBy("bucket").agg(F.max(F.struct("degree", "node")).alias("hub"))
    met = members.join(hubs, "bucket").groupBy("node", "hub").agg(F.count("*").alias("times"))
    # A hub may be met as an ordinary member of a bucket with a better hub.
    met = met.where(F.col("hub.node") != F.col("node"))
    best = met.groupBy("node").agg(F.max(F.struct("times", "hub")).alias("best"))
    pairs = best.select(F.col("node").alias("a"), F.col("best.hub.node").alias("b"))

    wanted = written(degree.select("node"), "candidate-ids")
    sets = written(rows.select("node", "text").join(small_side(wanted, BROADCAST_IDS), "node", "left_semi").mapInArrow(_shingle_sets, "node long, shingles array<long>, short binary"), "shingle-sets")
    links = written(_linked(pairs, sets, similarity), "links")
    groups = connected_components(links)

    grouped = members.join(groups, "node", "left").select("bucket", "node", "size", F.coalesce("component", "node").alias("grp"))
    sizes = grouped.groupBy("bucket", "grp").agg(F.count("*").alias("n"))
    split = sizes.groupBy("bucket").agg(F.count("*").alias("groups"), F.max(F.struct("n", "grp")).alias("largest")).where("groups > 1")
    left = grouped.join(split, "bucket").withColumn("seeks", F.col("grp") != F.col("largest.grp"))
    # Block (i, j) holds the i-th part of the seekers and the j-th part of all members: only many seekers need copies of the members.
    key, mates = F.xxhash64("node"), F.ceil(F.col("size") / BLOCK).cast("int")
    seekers = F.ceil((F.col("size") - F.col("largest.n")) / BLOCK).cast("int")
    row, column = F.pmod(key, seekers).cast("int"), F.pmod(key, mates).cast("int")
    as_mate = F.transform(F.sequence(F.lit(0), seekers - 1), lambda i: F.struct((i * mates + column).alias("block"), (F.col("seeks") & (i == row)).alias("seeking"), F.lit(True).alias("mate")))
    others = F.filter(F.sequence(F.lit(0), mates - 1), lambda j: F.col("seeks") & (j != column))
    as_seeker = F.transform(others, lambda j: F.struct((row * mates + j).alias("block"), F.lit(True).alias("seeking"), F.lit(False).alias("mate")))
    dealt = left.select("bucket", "node", "grp", F.inline(F.concat(as_mate, as_seeker))).withColumnRenamed("seeking", "seeks")
    described = sets.select("node", "short").join(nodes.select("node", "bytes", "bands"), "node")
    dealt = dealt.join(described, "node").repartition("bucket", "block").sortWithinPartitions("bucket", "block")
    deviation = (BINS * similarity * (1 - similarity)) ** 0.5
    rest = dealt.mapInArrow(_compare_blocks(int(BINS * similarity - SHORTFALL * deviation), similarity), "a long, b long").distinct()
    more = written(_linked(written(rest, "candidate-pairs"), sets, similarity), "links")
    groups = connected_components(links.union(more))

    placed = nodes.select("node", "id", "same").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("smallest"))
    labels = placed.join(smallest, "component").select("same", F.col("smallest").alias("component"))
    label = F.coalesce("component", "id")
    return sketched.select("id", "n_shingles", "same").join(labels, "same", "left").select(
        F.when(F.col("id") < _NO_ID, F.col("id")).alias("doc_id"),
        "n_shingles",
        F.when(label < _NO_ID, label).alias("component_id"),
        ((F.col("id") == label) | (label >= _NO_ID)).alias("kept"),
    )


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its group of near copies, named by the smallest id, and whether it stays."""
    return near_copies(read_table(spark, data_dir, "documents"))
