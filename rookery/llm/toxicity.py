"""Severity of toxic language by cumulative-link ordinal regression.

A text has one latent severity, a weighted sum of sparse features (words and word
beginnings).  Ordered thresholds cut it into grades, and all thresholds share the weights:
P(grade > j) = sigmoid(severity - threshold j).  The expected grade is the sum of these.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.corpus import annotate, documents, map_columns, unused
from rookery.llm.training import EXAMPLES, fit, held_out
from rookery.tables import read_table

#: Grades: 0 clean, then toxic texts by the number of telling words in them.
GRADES = 4
#: Lengths of word beginnings, in bytes, which catch a stem under any ending.
STEMS = (4, 5, 6, 7)
#: Features that a model uses at most, and how many standard deviations one must stand out by.
FEATURES, TELLING = 2000, 7.0
STEPS = 300

_MARKS = bytes(b for b in range(128) if not chr(b).isalnum())
_BLANK = bytes.maketrans(_MARKS, b" " * len(_MARKS))


def words(text: str) -> Counter:
    """Counts of a text's words in lower case, without ASCII punctuation."""
    return Counter(text.lower().encode().translate(_BLANK).split())


def word_features(word: bytes) -> list[bytes]:
    return [word + b"$", *(word[:n] for n in STEMS if len(word) >= n)]


def telling_features(examples: list[tuple[int, Counter]]) -> dict[bytes, int]:
    """Features that toxic examples hold more often than clean ones, beyond chance."""
    held = [Counter(), Counter()]
    for mark, counts in examples:
        held[mark].update({f for w in counts for f in word_features(w)})
    toxic = sum(mark for mark, _ in examples)
    clean, total = len(examples) - toxic, max(1, len(examples))

    def lead(f: bytes) -> float:
        share = (held[0][f] + held[1][f]) / total
        if not toxic or not clean or held[1][f] < 3:
            return 0.0
        return (held[1][f] / toxic - held[0][f] / clean) / np.sqrt((share * (1 - share) + 1 / total) * (1 / toxic + 1 / clean))

    leads = {f: lead(f) for f in held[1]}
    best = sorted((f for f in leads if leads[f] >= TELLING), key=lambda f: (-leads[f], f))[:FEATURES]
    return {f: i for i, f in enumerate(best)}


class Severity:
    """The fitted model; a feature's value is the logarithm of one plus its count."""

    def __init__(self, index: dict[bytes, int], weights: np.ndarray, thresholds: np.ndarray):
        self.index, self.weights, self.thresholds, self.known = index, weights, thresholds, {}

    def row(self, counts: Counter) -> dict[int, float]:
        known, found = self.known, Counter()
        if len(known) > 500_000:
            known.clear()
        for word in counts:
            if word not in known:
                known[word] = [self.index[f] for f in word_features(word) if f in self.index]
            for f in known[word]:
                found[f] += counts[word]
        return {f: float(np.log1p(n)) for f, n in found.items()}

    def exceed(self, counts: Counter) -> np.ndarray:
        """P(grade > j) for each threshold j."""
        severity = sum(self.weights[f] * x for f, x in self.row(counts).items())
        return 1 / (1 + np.exp(self.thresholds - severity))


def grade(examples: list[tuple[int, Counter]], index: dict[bytes, int]) -> np.ndarray:
    """Ordered grades of marked examples: toxic ones in about equal groups by their number of telling words."""
    telling = lambda counts: sum(n for w, n in counts.items() if any(f in index for f in word_features(w)))
    found = np.array([telling(c) if mark else -1 for mark, c in examples])
    cuts = np.quantile(found[found >= 0], np.arange(1, GRADES - 1) / (GRADES - 1)) if (found >= 0).any() else []
    return np.where(found < 0, 0, 1 + np.searchsorted(cuts, found, "left"))


def train(examples: list[tuple[int, Counter]], steps: int = STEPS) -> Severity:
    """Fit weights and ordered thresholds by Adam; without toxic examples every text is clean."""
    index = telling_features(examples)
    model = Severity(index, np.zeros(len(index)), np.arange(GRADES - 1) + 3.0)
    if not index:
        return model
    y = grade(examples, index)
    rows = [model.row(counts) for _, counts in examples]
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    ids, x = np.array([f for r in rows for f in r]), np.array([v for r in rows for v in r.values()])
    above = (y[:, None] > np.arange(GRADES - 1)).astype(float)
    # thresholds: the first, then positive gaps, so they stay in order
    p = np.concatenate([np.zeros(len(index)), [1.0], np.zeros(GRADES - 2)])
    mean, square, n = np.zeros_like(p), np.zeros_like(p), len(index)
    for step in range(1, steps + 1):
        gaps = np.exp(p[n + 1:])
        cuts = np.cumsum(np.append(p[n], gaps))
        severity = np.bincount(doc, p[ids] * x, len(rows))
        reach = 1 / (1 + np.exp(np.append(cuts, np.inf) - severity[:, None]))  # P(grade > j); the last is 0
        reach = np.column_stack([np.ones(len(rows)), reach])
        line = np.arange(len(rows))
        likely = np.maximum(reach[line, y] - reach[line, y + 1], 1e-12)
        slope = reach * (1 - reach)
        lower, upper = slope[line, y] / likely, slope[line, y + 1] / likely
        by_severity = -(lower - upper) / len(rows)
        by_cut = np.zeros((len(rows), GRADES + 1))
        by_cut[line, y] += lower
        by_cut[line, y + 1] -= upper
        by_cut = by_cut[:, 1:GRADES].sum(axis=0) / len(rows)
        after = np.cumsum(by_cut[::-1])[::-1]
        g = np.concatenate([np.bincount(ids, by_severity[doc] * x, n) + 1e-5 * p[:n], [after[0]], after[1:] * gaps])
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        p -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    model.weights, model.thresholds = p[:n], np.cumsum(np.append(p[n], np.exp(p[n + 1:])))
    model.known = {}
    return model


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (documents) whose text isn't toxic, by a model of the labelled ones among them."""
    model, column = fit_severity(docs, labels), unused(docs, "toxic")
    marked = annotate(docs, ["text"], lambda texts: [[bool(model.exceed(words(t or ""))[0] > 0.5) for t in texts]], f"`{column}` boolean")
    return marked.where(~F.col(column)).drop(column)


def score(docs: DataFrame, model: Severity) -> DataFrame:
    """Score (id, text) rows: (id, severity, grade, toxic).

    ``severity`` is the expected grade from 0 to 3, ``grade`` the number of thresholds that
    are likelier passed than not, and ``toxic`` says whether the first is.  Null and empty
    texts hold no telling word and are clean; all rows are kept.
    """
    def run(parts):
        for keys, texts in parts:
            passed = np.array([model.exceed(words(t or "")) for t in texts]).reshape(len(keys), -1)
            yield keys, passed.sum(axis=1), (passed > 0.5).sum(axis=1), passed[:, 0] > 0.5

    return map_columns(docs.select(*docs.columns[:2]), run,
                       f"id {docs.schema[0].dataType.simpleString()}, severity double, grade int, toxic boolean")


def fit_severity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Severity:
    """Learn from ``docs`` that ``labels.toxic`` marks, at most ``examples`` of them."""
    return fit(docs, labels, "toxic", words, train, examples)


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Grade the toxicity of every document; a fifth of them is never learned from."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = fit_severity(docs, read_table(spark, folder, "labels"))
    return score(docs, model).select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "severity", "grade", "toxic")
