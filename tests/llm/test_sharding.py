"""Exact shard sizes and the law of the drawn matrix."""

from math import comb

from pyspark.sql import functions as F

from rookery.llm import sharding


def test_draws_follow_the_hypergeometric_law(spark):
    n = 20000
    draw = sharding.hypergeometric(F.lit(30).cast("long"), F.lit(100).cast("long"), F.lit(20).cast("long"), (F.col("id") + 0.5) / n)
    shares = {r.k: r["count"] / n for r in spark.range(n).groupBy(draw.alias("k")).count().collect()}
    for k in range(21):
        assert abs(shares.get(k, 0) - comb(30, k) * comb(70, 20 - k) / comb(100, 20)) < 1e-3


def test_matrix_sums(spark):
    sizes = [0, 7, 1000, 3, 50]
    blocks = spark.createDataFrame(list(enumerate(sizes)), "block long, rows long")
    rows = sharding.communication_matrix(blocks, [265, 265, 265, 265]).collect()
    assert {r.block: sum(r.sends) for r in rows} == dict(enumerate(sizes))
    assert [sum(c) for c in zip(*(r.sends for r in rows))] == [265] * 4


def test_shards_hold_every_row_once(spark):
    rows = [(i % 7 if i % 3 else None, "same") for i in range(1000)]
    df = spark.createDataFrame(rows, "slot int, text string").repartition(5)
    out = sharding.shard_rows(df, 6).collect()
    places = sorted((r.shard, r.slot) for r in out)
    assert places == [(s, i) for s in range(6) for i in range(167 if s < 4 else 166)]
    assert sharding.shard_rows(spark.range(0), 4).count() == 0
