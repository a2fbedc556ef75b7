"""Vector codes against plain Python integers."""

import numpy as np
import pytest

from rookery.llm.integers import exact_product
from rookery.llm.quantizer import compress

SCHEMA = "vec_id bigint, label string, embedding array<double>"


def plain(vectors, parts, entries, rounds):
    """Codes and errors by comparing each part with each entry."""
    width = len(vectors[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in vectors]
    books = [[list(row[p]) for row in cut[:entries]] for p in range(parts)]
    far = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    choose = lambda p: [min(range(len(books[p])), key=lambda k: far(row[p], books[p][k])) for row in cut]
    for _ in range(rounds):
        for p in range(parts):
            chosen = choose(p)
            for k in range(len(books[p])):
                own = [row[p] for row, c in zip(cut, chosen) if c == k]
                if own:
                    books[p][k] = [sum(column) // len(own) for column in zip(*own)]
    codes = list(zip(*(choose(p) for p in range(parts))))
    errors = [sum(far(row[p], books[p][c]) for p, c in enumerate(code)) for row, code in zip(cut, codes)]
    return ["".join(f"{c:02x}" for c in code) for code in codes], errors, books


@pytest.mark.parametrize("scale", [64, 2 ** 26])
def test_equals_plain_integers(spark, scale):
    rng = np.random.default_rng(2)
    v = rng.normal(size=(300, 12))
    v[5:40] = v[5]  # ties between entries, and entries that no part is nearest to
    odd = [(900, "a", None), (901, "a", []), (902, "a", [None] * 12), (903, None, [float("nan")] * 12), (904, "a", [float("-inf")] * 12)]
    rows = spark.createDataFrame([(i, "a" if i % 3 else None, x.tolist()) for i, x in enumerate(v)] + odd, SCHEMA).repartition(4)
    coded, books = compress(rows, parts=4, entries=16, rounds=3, scale=scale)
    codes, errors, want = plain([[int(np.floor(scale * x)) for x in row] for row in v], 4, 16, 3)
    got = {r.id: (r.code, r.error, r.label) for r in coded.collect()}
    assert got == {i: (codes[i], errors[i], "a" if i % 3 else None) for i in range(300)}
    assert books.tolist() == want


def test_few_repeated_and_no_rows(spark):
    rows = spark.createDataFrame([(2, "a", [1.0, 2.0]), (2, "a", [1.0, 2.0]), (7, "b", [5.0, -1.0])], SCHEMA)
    coded, books = compress(rows, parts=2, scale=1)
    assert sorted((r.id, r.code, r.error) for r in coded.collect()) == [(2, "0000", 0), (2, "0000", 0), (7, "0101", 0)]
    assert books.shape == (2, 2, 1)
    assert compress(rows.limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        compress(rows, parts=3)


def test_products_of_large_numbers_are_exact():
    rng = np.random.default_rng(3)
    for top in (3, 2 ** 20, 2 ** 28):
        a, b = rng.integers(-top, top, (2, 5, 9)), rng.integers(-top, top, (2, 9, 4))
        assert (exact_product(a, b) == np.matmul(a.astype(object), b.astype(object))).all()
