"""Document quality by a factorisation machine.

Features are hashed words, statistics of the text's structure and its length.  Beside a
weight, each feature has a short vector, and every pair of features of a text interacts
by the product of their vectors.  The sum over all pairs equals half of (the square of the
sum minus the sum of squares), so a text is scored in time linear in its features.
"""

from __future__ import annotations

from functools import cache
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.corpus import annotate, documents, map_columns, unused
from rookery.llm.training import EXAMPLES, fit, held_out
from rookery.tables import read_table

WORD_BITS = 14
#: Length of a feature's vector.
FACTORS = 4
STEPS = 60
#: Documents with a lower score are rejected.
KEEP = 0.3

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
PROSE_MARKS = b".,;:'\"?-()"
SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in PROSE_MARKS)


class _Buckets(dict):
    """Hash buckets of words met before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        bucket = self[word] = crc32(word) & ((1 << WORD_BITS) - 1)
        return bucket


@cache
def _buckets() -> _Buckets:
    return _Buckets()


def structure(raw: bytes, words: list[bytes], distinct: int) -> list[float]:
    """Statistics of a text's structure, each from 0 to about 1."""
    size, n = max(1, len(raw)), max(1, len(words))
    part = lambda kind: (size - len(raw.translate(None, kind))) / size
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    return [1.0, min(1.0, 4 * part(UPPER)), min(1.0, 8 * part(SYMBOLS)), min(1.0, 8 * part(DIGITS)),
            min(1.0, 8 * part(PROSE_MARKS)), repeats, distinct / n, min(1.0, size / n / 20), np.log1p(n) / 12,
            min(1.0, 10 * raw.count(b"\n") / n), float(not words)]


STATISTICS = len(structure(b"", [], 0))


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature ids and values of a text: its distinct words, of length 1 together, and its structure."""
    raw = text.encode()
    words = raw.split()
    distinct = set(raw.lower().split())
    ids = np.fromiter(map(_buckets().__getitem__, distinct), np.int32, len(distinct))
    values = np.full(len(ids) + STATISTICS, 1 / np.sqrt(max(1, len(ids))), np.float32)
    values[len(ids):] = structure(raw, words, len(distinct))
    return np.append(ids, np.arange(STATISTICS, dtype=np.int32) + (1 << WORD_BITS)), values


def _sums(rows: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, vectors: np.ndarray):
    starts = np.cumsum([0] + [len(i) for i, _ in rows])
    ids, x = np.concatenate([i for i, _ in rows]), np.concatenate([v for _, v in rows])
    scaled = vectors[ids] * x[:, None]
    total = np.add.reduceat(scaled, starts[:-1])
    squares = np.add.reduceat(np.einsum("ij,ij->i", scaled, scaled), starts[:-1])
    margin = np.add.reduceat(weights[ids] * x, starts[:-1]) + ((total ** 2).sum(axis=1) - squares) / 2
    return starts, ids, x, scaled, total, margin


def margins(rows: list[tuple[np.ndarray, np.ndarray]], model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Log-odds of good quality for texts given by their features."""
    return _sums(rows, *model)[-1]


def scores(texts: list[str | None], model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return 1 / (1 + np.exp(-margins([features(t or "") for t in texts], model).astype(np.float64)))


def train(examples: list, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and vectors by Adam on the logistic loss; without examples all scores are one half."""
    size = (1 << WORD_BITS) + STATISTICS
    weights = np.zeros(size, np.float32)
    vectors = np.random.default_rng(7).normal(0, 0.05, (size, FACTORS)).astype(np.float32)
    if not examples:
        return weights, vectors * 0
    y, rows = np.array([m for m, _ in examples], np.float32), [x for _, x in examples]
    params = [weights, vectors]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        starts, ids, x, scaled, total, margin = _sums(rows, *params)
        error = ((1 / (1 + np.exp(-margin)) - y) / len(y)).astype(np.float32)
        each = np.repeat(error, np.diff(starts)) * x
        inner = np.repeat(total, np.diff(starts), axis=0) - scaled
        slopes = [np.bincount(ids, each, size) + 1e-5 * params[0],
                  np.stack([np.bincount(ids, each * inner[:, f], size) for f in range(FACTORS)], 1) + 1e-4 * params[1]]
        for p, slope, (mean, square) in zip(params, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            p -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights, vectors


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Score (id, text) rows: (id, score) with the probability of good quality.

    Null texts count as empty; empty and very long texts have scores as any other, and all rows are kept.
    """
    return map_columns(docs.select(*docs.columns[:2]), lambda parts: ((keys, scores(texts, model)) for keys, texts in parts),
                       f"id {docs.schema[0].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (documents) whose text scores ``KEEP`` or more, by a model of the labelled ones among them."""
    model, column = fit_quality(docs, labels), unused(docs, "score")
    scored = annotate(docs, ["text"], lambda texts: [scores(texts, model)], f"`{column}` double")
    return scored.where(F.col(column) >= KEEP).drop(column)


def fit_quality(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> tuple[np.ndarray, np.ndarray]:
    """Learn from ``docs`` that ``labels.quality`` marks, at most ``examples`` of them."""
    return fit(docs, labels, "quality", features, train, examples)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document; a fifth of them is never learned from."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return score(docs, model).select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
                                     (F.col("score") >= KEEP).cast("int").alias("predicted"))
