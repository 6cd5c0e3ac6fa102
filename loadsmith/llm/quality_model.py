"""A quality classifier that stays readable: an additive model with pairwise terms.

The log-odds of a good text are a sum of lookup tables, one per feature and a
few for pairs of features.  Boosting visits the features in turn and adds a
shallow tree to each table, at a low rate, so that correlated features share
what they explain; then pairs are fitted to what is left.  Scoring looks up
one bin per table and adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.llm.storage import written
from loadsmith.llm.text_features import NAMES, shape_features
from loadsmith.llm.word_hashes import text_runs
from loadsmith.session import read_table

#: Most labelled rows that a model is fitted on; more are sampled by a hash of their id.
TRAINING_ROWS = 20_000
#: From this score on, a text counts as good.
GOOD = 0.7

BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.1


class AdditiveModel(NamedTuple):
    """Bin edges per feature, a table per feature, and tables for pairs of features."""

    intercept: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that each row is good."""
        bins = _bins(features, self.edges)
        total = self.intercept + self.tables[np.arange(len(self.edges)), bins].sum(axis=1)
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[_coarse(bins[:, i]), _coarse(bins[:, j])]
        return 1 / (1 + np.exp(-total))


def _bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(edges)])


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + 1)


def _step(gradient: np.ndarray, hessian: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value per bin of a tree of the given depth on one feature's histogram."""
    left_g, left_h = np.cumsum(gradient)[:-1], np.cumsum(hessian)[:-1]
    g, h = gradient.sum(), hessian.sum()
    if depth and len(gradient) > 1:
        gains = _gain(left_g, left_h) + _gain(g - left_g, h - left_h)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(g, h) + 1e-9:
            return np.concatenate((_step(gradient[:cut], hessian[:cut], depth - 1), _step(gradient[cut:], hessian[cut:], depth - 1)))
    return np.full(len(gradient), g / (h + 1))


def _quadrants(gradient: np.ndarray, hessian: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a pair's histogram into four leaves: its gain and the leaf values."""
    g, h = (np.pad(x.cumsum(axis=0).cumsum(axis=1), ((1, 0), (1, 0))) for x in (gradient, hessian))
    corner = lambda x: (x[1:-1, 1:-1], x[1:-1, -1:] - x[1:-1, 1:-1], x[-1:, 1:-1] - x[1:-1, 1:-1], x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[1:-1, 1:-1])
    leaves = list(zip(corner(g), corner(h)))
    gains = sum(_gain(a, b) for a, b in leaves)
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    value = [a[i, j] / (b[i, j] + 1) for a, b in leaves]
    out = np.empty_like(gradient)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = value
    return float(gains[i, j] - _gain(g[-1, -1], h[-1, -1])), out


def fit(features: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Fit the model by cyclic boosting.  Without labels every text scores 0.75."""
    n, width = features.shape
    edges = [np.unique(np.quantile(features[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) if n else np.empty(0) for k in range(width)]
    bins = _bins(features, edges)
    intercept = float(np.log((good.sum() + 3) / (n - good.sum() + 1)))
    total = np.full(n, intercept)
    tables = np.zeros((width, BINS))

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS if n else 0):
        for k in range(width):
            g, h = (np.bincount(bins[:, k], x, BINS) for x in slopes())
            step = RATE * _step(g, h)
            tables[k] += step
            total += step[bins[:, k]]

    cells = {(i, j): _coarse(bins[:, i]) * PAIR_BINS + _coarse(bins[:, j]) for i, j in combinations(range(width), 2)}

    def best(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        return _quadrants(*(np.bincount(cells[pair], x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in slopes()))

    pairs = sorted(cells, key=lambda pair: -best(pair)[0])[:PAIRS] if n else []
    pair_tables = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(pairs):
            step = RATE * best(pair)[1]
            pair_tables[k] += step
            total += step.ravel()[cells[pair]]
    return AdditiveModel(intercept, edges, tables, pairs, pair_tables)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in text_runs(batch.column(1)):
            features = pa.FixedSizeListArray.from_arrays(pa.array(shape_features(data, offsets).ravel()), len(NAMES))
            yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], features.cast(pa.list_(pa.float32())), batch.column(2)[a:b]], ["doc_id", "features", "row_key"])


def held_out(id_) -> F.Column:
    """Rows whose labels are never learned from: a quarter of all ids."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", training_rows: int = TRAINING_ROWS, key_column: str | None = None) -> DataFrame:
    """Score every text by a model fitted on the labelled ones.

    ``labels`` has doc_id and quality (1 good, 0 bad).  Returns one row per
    input row: ``doc_id``, ``held_out`` (its label took no part), ``score`` (0
    to 1) and ``predicted`` (1 from a score of 0.7 on), and with a
    ``key_column``, a whole number that tells rows apart, also ``row_key``.

    Only the text decides a score.  A null text counts as empty and is scored
    like any other; labels that are null or have no document are ignored.
    Extra columns are ignored; an empty table gives an empty result.
    """
    key = (F.col(key_column) if key_column else F.lit(None)).cast("long")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), key.alias("row_key"))
    described = rows.mapInArrow(_describe, "doc_id long, features array<float>, row_key long")
    described = written(described, "text-features")
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    rows = described.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).select("features", "quality").toArrow()
    features = np.array(rows["features"].to_pylist(), dtype=np.float32).reshape(len(rows), len(NAMES))
    model = fit(features, rows["quality"].to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(len(batch), len(NAMES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values)), batch.column(2)], ["doc_id", "score", "row_key"])

    scored = described.mapInArrow(score, "doc_id long, score double, row_key long")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"), *(["row_key"] if key_column else []))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how likely its text is good, learned from the labelled ones."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
