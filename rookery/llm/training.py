"""Fitting a small text model on a bounded sample of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from itertools import chain
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.llm.corpus import map_columns

#: Labelled documents that a model learns from at most.
EXAMPLES = 8000
#: Rows whose key's checksum is divisible by this are never learned from.
FOLDS = 5


def held_out(key: str = "doc_id") -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == 0


def fit(docs: DataFrame, labels: DataFrame, label: str, features: Callable, train: Callable, examples: int = EXAMPLES):
    """Fit ``train(list of (label, features(text)))`` in one task and return its model.

    Learns from ``docs`` (doc_id, text) that ``labels`` (doc_id and a 0/1 column) marks,
    outside the held-out fold; of more than ``examples`` such labels, those with the
    smallest hash of their id.  The model itself must be small.
    """
    chosen = (labels.where(F.col(label).isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")

    def describe(parts):
        for keys, marks, texts in parts:
            yield keys, marks, [pickle.dumps(features(t or "")) for t in texts]

    def learn(parts):
        known = sorted(chain.from_iterable(zip(*p) for p in parts))
        yield [pickle.dumps(train([(mark, pickle.loads(x)) for _, mark, x in known]))],

    seen = map_columns(rows, describe, "doc_id bigint, label int, x binary").repartition(1)
    model = map_columns(seen, learn, "model binary").first()
    return pickle.loads(model[0]) if model else train([])
