"""Judge the quality of texts with a factorisation machine.

A text is a sparse vector of hashed words, statistics of its structure and its
length.  The model weighs every feature and, through low-rank factors, every
pair of features.  The sum over all pairs takes linear time::

    sum_{i<j} <v_i, v_j> x_i x_j = 1/2 sum_f ((sum_i v_if x_i)^2 - sum_i (v_if x_i)^2)

It is fitted on a bounded sample of labelled texts and scores all texts whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.words import SPACED, text_buffer, words_of

WORD_BITS = 12
LEVELS = 16
STATISTICS = 12
FEATURES = (1 << WORD_BITS) + STATISTICS * (LEVELS + 1)

# Classes of bytes whose shares describe a text's structure.
_CLASS = np.zeros(256, np.int64)
for _number, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                    b" \t\r\n", b".,;:'\"-()", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~"), start=1):
    _CLASS[list(_members)] = _number


@dataclass
class Model:
    """Bias, weights and factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        """The probability that the text with these features is good."""
        parts = self.factors[index] * value[:, None]
        pairs = (parts.sum(axis=0) ** 2 - (parts ** 2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[index] @ value + pairs, -30, 30))))


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and values of each text."""
    if not len(texts):
        return
    data, offsets = text_buffer(texts)
    for words in words_of(texts, SPACED):
        for k in range(len(words.bounds) - 1):
            row = words.first + k
            yield _features(data[offsets[row]:offsets[row + 1]], words.hashes[words.bounds[k]:words.bounds[k + 1]])


def _features(raw: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n, size = max(len(words), 1), max(len(raw), 1)
    order = np.sort(words)
    buckets = (order >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    firsts = np.flatnonzero(np.diff(buckets, prepend=-1))
    counts = np.diff(firsts, append=len(buckets))
    shares = np.bincount(_CLASS[raw], minlength=8) / size
    statistics = np.array([
        *np.sqrt(shares),
        np.count_nonzero(np.diff(order)) / n,  # different words
        np.count_nonzero(words[1:] == words[:-1]) / n,  # words that repeat the one before
        min(len(raw) / n / 16, 1),  # bytes for each word
        min(np.log2(size) / 20, 1),  # length
    ]) * LEVELS
    # A statistic is shared between the two levels around it.
    level = np.minimum(statistics.astype(np.int64), LEVELS - 1)
    at = (1 << WORD_BITS) + np.arange(STATISTICS) * (LEVELS + 1) + level
    return (np.concatenate([buckets[firsts], at, at + 1]),
            np.concatenate([np.sqrt(counts / n) / 2, 1 - (statistics - level), statistics - level]).astype(np.float32))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 6000, rank: int = 8, epochs: int = 12) -> Model:
    """Fit on the texts of at most ``sample`` rows of ``labels`` (``doc_id``,
    ``quality`` 0 or 1), chosen by a hash of ``doc_id``.

    Rows without ``doc_id`` or ``quality``, and labels without a document, are
    left out.  Without any labelled text every score is 0.5.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, value = zip(*features(batch.column(1)), strict=True) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_pydict({
                "quality": batch.column(0), "features": pa.array(index, pa.list_(pa.int32())),
                "amounts": pa.array(value, pa.list_(pa.float32()))})

    chosen = (labels.where("doc_id is not null and quality is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
             .select("quality", "text").mapInArrow(rows, "quality int, features array<int>, amounts array<float>")
             .toArrow())
    return train(found["quality"].to_numpy(), [np.asarray(x.values) for x in found["features"]],
                 [np.asarray(x.values) for x in found["amounts"]], rank, epochs)


def train(quality: np.ndarray, index: list[np.ndarray], value: list[np.ndarray], rank: int, epochs: int,
          batch: int = 128, rate: float = 0.05) -> Model:
    """Minimise the logistic loss with Adagrad over shuffled batches."""
    random = np.random.default_rng(7)
    model = Model(0.0, np.zeros(FEATURES, np.float32), random.normal(0, 0.02, (FEATURES, rank)).astype(np.float32))
    if not len(quality):
        return Model(0.0, model.weights, np.zeros_like(model.factors))
    # A fixed order of rows: Spark returns them in any.
    order = np.array(sorted(range(len(quality)), key=lambda k: (quality[k], value[k].tobytes(), index[k].tobytes())))
    seen_bias, seen_weights, seen_factors = 1e-6, np.full(FEATURES, 1e-6), np.full((FEATURES, rank), 1e-6)
    for _ in range(epochs):
        random.shuffle(order)
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            x = np.zeros((len(rows), FEATURES), np.float32)
            for k, row in enumerate(rows):
                x[k, index[row]] = value[row]
            sums = x @ model.factors
            logit = model.bias + x @ model.weights + (sums ** 2 - (x ** 2) @ (model.factors ** 2)).sum(axis=1) / 2
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - quality[rows]).astype(np.float32) / len(rows)
            to_weights = x.T @ error + 1e-5 * model.weights
            to_factors = x.T @ (error[:, None] * sums) - ((x ** 2).T @ error)[:, None] * model.factors + 1e-5 * model.factors
            seen_bias += error.sum() ** 2
            seen_weights += to_weights ** 2
            seen_factors += to_factors ** 2
            model.bias -= rate * error.sum() / np.sqrt(seen_bias)
            model.weights -= (rate * to_weights / np.sqrt(seen_weights)).astype(np.float32)
            model.factors -= (rate * to_factors / np.sqrt(seen_factors)).astype(np.float32)
    return model


def score(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """Score all ``docs`` (``doc_id`` long, ``text``).

    Returns one row per input row: ``doc_id``, ``score`` from 0 to 1 and
    ``predicted``, 1 where the score reaches ``threshold``.  A null text is
    empty, and empty texts are scored like any other.  Rows without ``doc_id``
    and repeated rows keep their rows.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(*x) for x in features(batch.column(1))]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "score": pa.array(scores, pa.float64())})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [shared.value.score(*x) >= threshold for x in features(batch.column("text"))]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(rows, docs.schema)
