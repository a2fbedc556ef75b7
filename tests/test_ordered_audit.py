"""Exact ordered cuts, stored-order checks and the approximate audits."""

import math

import pytest
from pyspark.sql import functions as F

from rookery.operators import audit, ordered


@pytest.mark.parametrize("frac", [0.0, 0.3, 0.85, 1.0])
def test_ordered_cut_counts_and_order(spark, frac):
    rows = [(i % 37 * 1000 + (i % 5), f"x{i % 3}") for i in range(500)] + [(5, "dup")] * 4
    df = spark.createDataFrame(rows, "k long, t string")
    out = ordered.ordered_cut(df, "k", ["t"], frac, "a", "b").collect()
    n = len(rows)
    a = [(r.k, r.t) for r in out if r.split == "a"]
    b = [(r.k, r.t) for r in out if r.split == "b"]
    assert len(a) == math.floor(frac * n) and len(a) + len(b) == n
    if a and b:
        assert max(a) <= min(b)


def test_stored_order(spark, tmp_path):
    df = spark.createDataFrame([(3,), (1,), (2,), (2,), (5,)], "game_id long").coalesce(1)
    df.write.parquet(str(tmp_path / "t"))
    row = ordered.stored_order_decreases(spark.read.parquet(str(tmp_path / "t")), "game_id").first()
    assert (row.rows, row.decreases, row.ordered) == (5, 1, False)


def test_quantile_positions(spark, sf001):
    games = spark.read.parquet(f"{sf001}/staged_games.parquet")
    vals = sorted(r[0] for r in games.select(F.explode(F.array("white_elo", "black_elo"))).collect() if r[0] is not None)
    n = len(vals)
    rows = audit.elo_quantiles_approx(games).orderBy("q").collect()
    assert [r.rating for r in rows] == sorted(r.rating for r in rows)
    for r in rows:
        target = math.ceil(r.q * n)
        positions = [i + 1 for i, v in enumerate(vals) if v == r.rating]
        assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_preview_transposed_and_duplicate_keys(spark):
    df = spark.createDataFrame([(2, "b"), (1, "a"), (1, "c"), (3, None)], "k long, v string")
    wide = audit.preview(df, ["k", "v"], 2).collect()
    assert [(r.rank, r.k, r.v) for r in wide] == [(1, 1, "a"), (2, 1, "c")]
    long = audit.preview(df, ["k", "v"], 2, transpose=True).collect()
    assert sorted((r.rank, r.column, r.value) for r in long) == [(1, "k", "1"), (1, "v", "a"), (2, "k", "1"),
                                                                 (2, "v", "c")]
    dups, first = audit.duplicate_keys(df, ["k"])
    assert sorted((r.k, r.v, r.copies) for r in dups.collect()) == [(1, "a", 2), (1, "c", 2)]
    assert first.count() == 2


def test_ordered_cut_with_one_huge_key(spark):
    # A third of the rows share one key; the cut inside them must still be exact.
    rows = [(7, f"t{i % 11}") for i in range(300)] + [(i, "x") for i in range(600)]
    df = spark.createDataFrame(rows, "k long, t string").repartition(5)
    out = ordered.ordered_cut(df, "k", ["t"], 0.3, "a", "b").collect()
    a = sorted((r.k, r.t) for r in out if r.split == "a")
    b = sorted((r.k, r.t) for r in out if r.split == "b")
    assert len(a) == 270 and len(a) + len(b) == 900
    assert max(a) <= min(b)
    assert sorted(a + b) == sorted(rows)


def test_every_cut_among_copies_nulls_and_far_keys(spark):
    # Made-up rows with nulls in the ordering columns, equal rows, and keys at both ends of their range.
    rows = [(7, None, 1)] * 5 + [(7, None, None)] * 3 + [(7, "é", 2), (7, "z", None), (7, "a", 2), (7, "Z", 2)] + [(-2 ** 63, "a", 1), (2 ** 63 - 1, None, None)]
    df = spark.createDataFrame(rows, "k long, t string, v int").repartition(4)
    rank = lambda r: (r[0], r[1] is not None, (r[1] or "").encode(), r[2] is not None, r[2] or 0)
    for k in range(1, len(rows), 2):
        out = ordered.ordered_cut(df, "k", ["t", "v"], (k + 0.5) / len(rows), "a", "b").collect()
        assert sorted((r[:3] for r in out if r.split == "a"), key=rank) == sorted(rows, key=rank)[:k]
        assert sorted((r[:3] for r in out if r.split == "b"), key=rank) == sorted(rows, key=rank)[k:]


def test_cut_needs_all_columns(spark):
    with pytest.raises(ValueError):
        ordered.ordered_cut(spark.range(3).withColumn("other", F.lit(1)), "id", [], 0.5, "a", "b")
