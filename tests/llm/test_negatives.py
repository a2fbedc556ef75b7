"""Hard negatives against brute force, and the bounds that they rest on."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookery.llm import negatives
from rookery.llm.negatives import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>"


def clustered(rng, n, length):
    centres = rng.normal(size=(6, length))
    v = centres[rng.integers(0, 6, n)] + 0.5 * rng.normal(size=(n, length))
    v[20:60] = v[20]  # equal vectors with different labels
    return v


def mine(v, labels, anchors, percent):
    """(anchor, positive, rank, negative, scores) by comparing every pair."""
    whole = np.floor(256 * v).astype(np.int64)
    for a in anchors:
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((np.arange(len(v)), -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            yield from ((a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits[:5], 1))


@pytest.mark.parametrize("length", [16, 100])
def test_equals_brute_force(spark, monkeypatch, length):
    monkeypatch.setattr(negatives, "ANCHORS", 10)  # several passes
    rng = np.random.default_rng(length)
    v, labels = clustered(rng, 700, length), rng.integers(0, 3, 700).tolist()
    labels[30] = 77  # an anchor without positives
    odd = [(9000, 1, None), (9010, 1, []), (9020, 1, [None] * length), (9030, 1, [float("nan")] * length), (9040, 1, [float("inf")] * length),
           (9050, None, [1.0] * length), (None, 1, [1.0] * length)]
    rows = spark.createDataFrame([(i, labels[i], x.tolist()) for i, x in enumerate(v)] + odd, SCHEMA).repartition(5)
    got = hard_negatives(rows, F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(mine(v, labels, range(0, 700, 10), 80))


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.9, 0.0]), (2, 2, [0.9, 0.0])], SCHEMA)
    got = hard_negatives(rows, F.col("id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, rank, 2, 65536, 58880) for rank in (1, 2)]
    assert hard_negatives(rows.limit(0), F.col("id") == 0).count() == 0
    assert hard_negatives(rows, F.col("id") == 5).count() == 0


def test_intervals_hold_the_products():
    rng = np.random.default_rng(1)
    for length in (3, 64, 130):
        v = np.vstack([np.floor(256 * rng.normal(size=(200, length))), np.zeros((1, length)), np.full((1, length), 7.0)])
        turn = negatives.rotation(length)
        middle, reach = negatives.Anchors(v, turn).bounds(slice(0, 50), *negatives.encode(v, turn))
        assert (np.abs(v[:50] @ v.T - middle) <= reach + 1e-6).all()
        assert np.median(reach) < 0.25 * 256 ** 2 * length


def test_vectors_must_be_alike(spark):
    for bad in ([1.0], [1e9, 0.0]):
        rows = spark.createDataFrame([(0, 1, [1.0, 0.0]), (1, 1, bad)], SCHEMA)
        with pytest.raises(ValueError):
            hard_negatives(rows, F.col("id") == 0)
