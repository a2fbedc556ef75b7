"""Both vector searches against brute force."""

import numpy as np
import pytest

from rookery.llm.neighbours import nearest_neighbours
from rookery.llm.pivots import quantize, top_products


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    v = centres[rng.integers(0, 20, 1500)] + 0.3 * rng.normal(size=(1500, 16))
    v[100:400] = v[100]  # many equal vectors
    odd = [(9001, None), (9002, []), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [float("inf")] * 16), (9006, [0.0] * 16)]
    return v, spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)] + odd, "vec_id bigint, embedding array<double>")


def brute(v, queries, top):
    scores = v[queries] @ v.T
    scores[np.arange(len(queries)), queries] = -np.inf
    return {q: np.lexsort((np.arange(len(v)), -s))[:top].tolist() for q, s in zip(queries, scores)}


def ranked(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_exact_search(vectors):
    v, df = vectors
    whole = quantize(df, 64)
    got = ranked(top_products(whole, whole.where("id % 50 = 0 and id < 9000"), 10).collect())
    zero = np.vstack([np.floor(64 * v), np.zeros(16)])  # the zero vector takes part here
    want = brute(zero, list(range(0, 1500, 50)), 10)
    assert got == {q: [9006 if i == 1500 else i for i in ids] for q, ids in want.items()}
    assert top_products(whole.limit(0), whole.limit(0), 10).count() == 0


def test_approximate_search(vectors):
    v, df = vectors
    got = ranked(nearest_neighbours(df, df.where("vec_id % 50 = 0"), 10).collect())
    want = brute(v, list(range(0, 1500, 50)), 10)
    assert set(got) == set(want)
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.9
    assert nearest_neighbours(df.limit(0), df.limit(0), 10).count() == 0


def test_small_far_groups_get_all_their_matches(spark):
    rng = np.random.default_rng(5)
    v = np.repeat(10 * rng.normal(size=(18, 16)), 100, axis=0) + 0.001 * rng.normal(size=(1800, 16))
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id bigint, embedding array<double>")
    got = ranked(nearest_neighbours(df, df.where("vec_id % 100 = 0"), 150).collect())
    assert len(got) == 18 and all(len(ids) == 150 for ids in got.values())
