"""Cross-entropy difference: how much more a text resembles a target domain than the corpus.

Two bigram models, one of the target documents and one of the whole corpus,
share a vocabulary and a smoothing, so that their losses can be subtracted
token by token.  A document's score is its mean difference; the lower, the
closer to the target.

Every word and every bigram of the corpus has its count in the models.  Only
frequent ones are sent to all tasks.  The other tokens are dealt out, packed in
blocks, so that all tokens of a rare word, or of a rare bigram that ends in a
frequent word, meet in one task, which counts them and returns their share of
each document's loss.  A token's loss is log(context + PRIOR) - log(bigram +
PRIOR * unigram), and a word's count as context is known wherever its own
tokens are.  What counts as frequent decides where a loss is computed, never
its value.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.llm.storage import small_side, written
from loadsmith.llm.word_hashes import BETWEEN_SPACES, Words, hash_words, mix, text_runs
from loadsmith.session import read_table

#: Share of all tokens from which a word, and a bigram of such words, is sent to every task.
WORD_SHARE, PAIR_SHARE = 1e-4, 1e-6
#: Weight of the unigram model in each bigram context, in tokens.
PRIOR = 50.0
#: Distinct items a task counts before it passes them on.
COUNTED_AT_ONCE = 2_000_000
#: Tokens that meet in one bucket, on average, and the fewest buckets.
BUCKET_TOKENS, LEAST_BUCKETS = 2_000_000, 64
#: Target ids sent to every task before documents are joined by a shuffle instead.
BROADCAST_IDS = 1_000_000


def _find(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value among the sorted keys, -1 if it isn't there."""
    if not len(keys):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at, -1)


def _bigrams(words: Words) -> np.ndarray:
    """Hash every token together with the one before it; a text's first follows 0."""
    before = np.zeros_like(words.hashes)
    before[1:] = words.hashes[:-1]
    before[words.first[:-1][np.diff(words.first) > 0]] = 0
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words.hashes)


def _followed(words: Words) -> np.ndarray:
    """Whether a token has another after it in its text."""
    out = np.ones(len(words.hashes), dtype=bool)
    out[words.first[1:][np.diff(words.first) > 0] - 1] = False
    return out


def _sums(place: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Add up the rows of ``values`` by place."""
    return np.column_stack([np.bincount(place, column, n) for column in values.T])


class Frequent(NamedTuple):
    """Counts of frequent words and bigrams, in the target and in the corpus, and of all tokens."""

    words: np.ndarray  # sorted hashes
    counts: np.ndarray  # of each word: tokens, then tokens that another follows
    pairs: np.ndarray  # sorted hashes
    pair_counts: np.ndarray
    total: np.ndarray  # as counts, over all words
    distinct: int  # words in the corpus

    def prior(self, counts: np.ndarray) -> np.ndarray:
        """What the unigram model adds to the count of a bigram whose last word has these counts."""
        return PRIOR * (counts[:, :2] + 1) / (self.total[:2] + self.distinct)


def _word_items(words: Words, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    followed = _followed(words)
    return words.hashes, np.column_stack((target, np.ones_like(target), target & followed, followed))


def _pair_items(frequent: np.ndarray):
    """Bigrams whose words are both frequent, or that start a text with a frequent word."""

    def items(words: Words, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = _find(frequent, words.hashes) >= 0
        both = known.copy()
        both[1:] &= known[:-1]
        starts = words.first[:-1][np.diff(words.first) > 0]
        both[starts] = known[starts]
        target = target[both]
        return _bigrams(words)[both], np.column_stack((target, np.ones_like(target)))

    return items


def _count(items_of, names: list[str]):
    """Count the items of each task, merging before anything is shuffled."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            keys, place = np.unique(keys, return_inverse=True)
            return keys, _sums(place, counts, len(keys)).astype(np.int64)

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return merge(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]))

        def batch_of(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, counts.T.copy())], ["item", *names])

        size = 0
        for batch in batches:
            wanted = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for a, b, data, offsets in text_runs(batch.column(1)):
                words = hash_words(data, offsets, BETWEEN_SPACES)
                keys, counts = items_of(words, np.repeat(wanted[a:b], np.diff(words.first)))
                if not len(keys):
                    continue
                held.append(merge(keys, counts))
                size += len(held[-1][0])
                if size > COUNTED_AT_ONCE:
                    held = [merged()]
                    size = len(held[0][0])
                    if size > COUNTED_AT_ONCE // 2:
                        yield batch_of(*held[0])
                        held, size = [], 0
        if held:
            yield batch_of(*merged())

    return counted


def _counts(texts: DataFrame, items_of, names: list[str], purpose: str) -> DataFrame:
    counts = texts.mapInArrow(_count(items_of, names), ", ".join(f"{c} long" for c in ["item", *names]))
    return written(counts.groupBy("item").agg(*(F.sum(c).alias(c) for c in names)), purpose)


def _from_share(counts: DataFrame, names: list[str], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted items with at least ``least`` tokens, and their counts."""
    rows = counts.where(F.col("corpus") >= max(least, 1)).toArrow()
    keys = rows["item"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.column_stack([rows[c].to_numpy() for c in names])[order].astype(float)


def count_frequent(texts: DataFrame, word_share: float = WORD_SHARE, pair_share: float = PAIR_SHARE) -> Frequent:
    """Count the words of ``texts`` (doc_id, text, is_target), then the bigrams of frequent words."""
    names = ["target", "corpus", "target_followed", "corpus_followed"]
    counts = _counts(texts, _word_items, names, "word-counts")
    *total, distinct = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in names), F.count("*")).first()
    words, word_counts = _from_share(counts, names, word_share * total[1])
    pairs = _counts(texts, _pair_items(words), names[:2], "bigram-counts")
    return Frequent(words, word_counts, *_from_share(pairs, names[:2], pair_share * total[1]), np.array(total, dtype=float), distinct)


_PARTS = "row long, doc_id long, n_tokens long, target_loss double, corpus_loss double"
_DEALT = f"{_PARTS}, bucket int, size int, rare int, block binary"


def _deal(shared, buckets: int):
    """One row per document with the losses known here, and blocks of the tokens that are left.

    A block holds, for each token, the key that it is dealt by (its bigram if
    the word is frequent, else the word), the bigrams of the rare words, the
    number of a frequent word, and the token's row with two marks.
    """
    schema = pa.schema([
        ("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("target_loss", pa.float64()), ("corpus_loss", pa.float64()),
        ("bucket", pa.int32()), ("size", pa.int32()), ("rare", pa.int32()), ("block", pa.binary()),
    ])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Frequent = shared.value
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            wanted = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for a, b, data, offsets in text_runs(batch.column(1)):
                words, n = hash_words(data, offsets, BETWEEN_SPACES), b - a
                count = np.diff(words.first)
                row, pairs, followed = np.repeat(np.arange(n), count), _bigrams(words), _followed(words)
                number = _find(model.words, words.hashes)
                frequent = number >= 0
                losses = np.zeros((len(row), 2))
                context = frequent & followed
                losses[context] = np.log(model.counts[:, 2:] + PRIOR)[number[context]]
                pair = np.full(len(row), -1)
                pair[frequent] = _find(model.pairs, pairs[frequent])
                done = pair >= 0
                losses[done] -= np.log(model.pair_counts[pair[done]] + model.prior(model.counts)[number[done]])
                # The start of a text is the context of its first token.
                known = _sums(row, losses, n) + (count > 0)[:, None] * np.log(model.total[:2] - model.total[2:] + PRIOR)
                rows = np.arange(first, first + n)
                none = [pa.nulls(n, kind) for kind in schema.types[6:]]
                yield pa.RecordBatch.from_arrays([pa.array(rows), batch.column(0)[a:b], pa.array(count), *map(pa.array, known.T.copy()), pa.array((rows % buckets).astype(np.int32)), *none], schema=schema)

                key = np.where(frequent, pairs, words.hashes)
                left = np.flatnonzero(~done)
                left = left[np.argsort(key[left])]
                key, pairs, number = key[left], pairs[left], (number[left] + 1).astype(np.uint32)
                about = (row[left] << 2 | wanted[a:b][row[left]] << 1 | followed[left]).astype(np.uint32)
                bucket = (key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1), len(left)] if len(left) else [0]
                blocks = []
                for i, j in zip(cuts[:-1], cuts[1:]):
                    rare = pairs[i:j][number[i:j] == 0]
                    block = b"".join(x.tobytes() for x in (key[i:j], rare, number[i:j], about[i:j]))
                    blocks.append((first, None, None, None, None, int(bucket[i]), j - i, len(rare), pa.compress(block, "zstd", asbytes=True)))
                if blocks:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*blocks), schema.types)], schema=schema)
                first += n

    return deal


def _unpack(first: int, size: int, rare: int, block: bytes) -> tuple[np.ndarray, ...]:
    """Keys, bigrams, numbers (0 for rare words), rows and marks of a block's tokens."""
    data = pa.decompress(block, 16 * size + 8 * rare, "zstd", asbytes=True)
    key = np.frombuffer(data, np.uint64, size)
    number, about = np.frombuffer(data, np.uint32, 2 * size, 8 * (size + rare)).reshape(2, size)
    pairs = key.copy()
    pairs[number == 0] = np.frombuffer(data, np.uint64, rare, 8 * size)
    return key, pairs, number, first + (about >> 2).astype(np.int64), about & 3


def _bucket_losses(model: Frequent, blocks: list[tuple]) -> pa.RecordBatch:
    """Count the tokens of a bucket and add up their losses by row."""
    key, pairs, number, row, marks = map(np.concatenate, zip(*(_unpack(*block) for block in blocks)))
    target, followed = (marks >> 1).astype(bool), (marks & 1).astype(bool)
    marks = np.column_stack((target, np.ones_like(target), target & followed, followed))
    distinct, place = np.unique(pairs, return_inverse=True)
    counts = _sums(place, marks[:, :2], len(distinct))[place]
    prior = np.empty_like(counts)
    rare = number == 0
    prior[~rare] = model.prior(model.counts)[number[~rare].astype(np.int64) - 1]
    distinct, place = np.unique(key[rare], return_inverse=True)
    words = _sums(place, marks[rare], len(distinct))
    prior[rare] = model.prior(words)[place]
    losses = -np.log(counts + prior)
    losses[rare] += followed[rare, None] * np.log(words[:, 2:] + PRIOR)[place]
    rows, place = np.unique(row, return_inverse=True)
    none = pa.nulls(len(rows), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(rows), none, none, *map(pa.array, _sums(place, losses, len(rows)).T.copy())], ["row", "doc_id", "n_tokens", "target_loss", "corpus_loss"])


def _score_buckets(shared):
    """Pass documents on and turn blocks, which arrive by bucket, into losses by row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            dealt = pc.is_valid(batch.column("block"))
            yield batch.filter(pc.invert(dealt)).select(["row", "doc_id", "n_tokens", "target_loss", "corpus_loss"])
            blocks = batch.filter(dealt)
            for bucket, *block in zip(*(blocks.column(c).to_pylist() for c in ("bucket", "row", "size", "rare", "block"))):
                if bucket != last and held:
                    yield _bucket_losses(shared.value, held)
                    held = []
                last = bucket
                held.append(block)
        if held:
            yield _bucket_losses(shared.value, held)

    return score


def domain_scores(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", word_share: float = WORD_SHARE, pair_share: float = PAIR_SHARE) -> DataFrame:
    """Score every document by its cross-entropy difference to the documents in ``target``.

    ``target`` has the ids of the target documents.  Returns one row per input
    row: ``doc_id``, ``n_tokens``, ``target_loss``, ``corpus_loss`` (mean nats
    per token) and ``difference``, their difference.

    Tokens stand between white space; A-Z count as a-z.  Texts without tokens,
    also null ones, have null losses.  With no target both models are flat and
    close to each other.  Extra columns are ignored; an empty table gives an
    empty result.  The shares only decide which counts are sent to every task.
    """
    wanted = written(target.select(F.col(id_column).cast("long").alias("wanted")).where("wanted is not null").distinct(), "target-ids")
    texts = docs.join(small_side(wanted, BROADCAST_IDS), F.col(id_column) == F.col("wanted"), "left")
    texts = texts.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), F.col("wanted").isNotNull().alias("is_target"))
    frequent = count_frequent(texts, word_share, pair_share)
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    buckets = max(LEAST_BUCKETS, int(frequent.total[1] // BUCKET_TOKENS))
    dealt = texts.mapInArrow(_deal(shared, buckets), _DEALT).repartition("bucket").sortWithinPartitions("bucket")
    parts = dealt.mapInArrow(_score_buckets(shared), _PARTS).groupBy("row")
    sums = parts.agg(*(F.max(c).alias(c) for c in ("doc_id", "n_tokens")), *(F.sum(c).alias(c) for c in ("target_loss", "corpus_loss")))
    means = [F.when(F.col("n_tokens") > 0, F.col(c) / F.col("n_tokens")).alias(c) for c in ("target_loss", "corpus_loss")]
    return sums.select("doc_id", "n_tokens", *means).withColumn("difference", F.col("target_loss") - F.col("corpus_loss"))


def documents_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how close its language is to that of the documents labelled good."""
    good = read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return domain_scores(read_table(spark, data_dir, "documents"), good)
