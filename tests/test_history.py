"""History features: a hand-traced series, pandas on whole tables, and independence from chunking."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from rookery.operators import history as hist
from rookery.plans import dataset

ORDER_COLS = ["game_id", "white", "black", "target"]


def test_hand_traced_series(spark):
    # One made-up player as White over five games; the Black games must not count.
    rows = [(1, "p", "a", 0), (2, "p", "b", 1), (3, "p", "c", 2), (4, "p", "d", 0), (5, "p", "e", 0),
            (6, "q", "p", 1), (7, "r", "p", 0)]
    df = spark.createDataFrame(rows, "game_id long, white string, black string, target int")
    out = hist.history(df, ORDER_COLS, chunks=3).filter(F.col("white") == "p").orderBy("game_id").collect()
    assert [r.white_games_prior for r in out] == [0, 1, 2, 3, 4]
    assert [r.white_cum_points for r in out] == [0, 1, 1, 1.5, 2.5]
    np.testing.assert_allclose([r.white_smoothed_winrate for r in out], [10 / 20, 11 / 21, 11 / 22, 11.5 / 23, 12.5 / 24])
    np.testing.assert_allclose([r.white_recent_form for r in out], [0.5, 1.0, 0.45, 0.470100, 0.644678], atol=1e-6)
    assert [r.white_is_first_game for r in out] == [1, 0, 0, 0, 0]


def pandas_history(split_pdf):
    s = split_pdf.sort_values([c for c in split_pdf.columns if c != "split"], na_position="first", kind="mergesort")
    wp = s.target.map({0: 1.0, 1: 0.0, 2: 0.5})
    s = s.assign(white_points=wp, black_points=1 - wp)
    for side in ("white", "black"):
        g = s.groupby(side, sort=False)[f"{side}_points"]
        s[f"{side}_games_prior"] = g.cumcount()
        s[f"{side}_cum_points"] = g.cumsum() - s[f"{side}_points"]
        s[f"{side}_recent_form"] = g.transform(lambda x: x.shift(1).ewm(span=10, adjust=True).mean()).fillna(0.5)
    return s


def test_whole_table_matches_pandas(spark, sf001):
    got = dataset.history(spark, sf001).toPandas()
    exp = pandas_history(dataset.split(spark, sf001).toPandas())
    cols = ["game_id", "white", "black", "target", "white_games_prior", "black_games_prior", "white_cum_points",
            "black_cum_points", "white_recent_form", "black_recent_form"]
    a = exp[cols].round(9).astype(str).sort_values(cols).reset_index(drop=True)
    b = got[cols].round(9).astype(str).sort_values(cols).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_chunking_does_not_change_results(spark, sf001):
    rows = dataset.split(spark, sf001)
    order = [c for c in rows.columns if c != "split"]
    one = hist.history(rows, order, chunks=1)
    many = hist.history(rows, order, chunks=97)
    cols = ["game_id", "white", "black", "white_games_prior", "black_games_prior", "white_prev_points",
            "black_prev_points"]
    assert one.select(*cols).exceptAll(many.select(*cols)).count() == 0
    diff = (one.select(*cols, F.round("white_recent_form", 12).alias("f"), F.round("black_cum_points", 9).alias("c"))
            .exceptAll(many.select(*cols, F.round("white_recent_form", 12).alias("f"),
                                   F.round("black_cum_points", 9).alias("c"))))
    assert diff.count() == 0


def test_result_change_does_not_leak(spark):
    rows = [(i, f"w{i % 3}", f"b{i % 4}", i % 3) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "game_id long, white string, black string, target int")
    changed = df.withColumn("target", F.when(F.col("game_id") == 20, 2).otherwise(F.col("target")))
    feats = ["white_games_prior", "white_smoothed_winrate", "white_recent_form", "black_smoothed_winrate",
             "black_recent_form"]
    a = hist.history(df, ORDER_COLS, chunks=4).filter("game_id <= 20").select("game_id", *feats)
    b = hist.history(changed, ORDER_COLS, chunks=4).filter("game_id <= 20").select("game_id", *feats)
    assert a.exceptAll(b).count() == 0


def test_many_copies_of_one_game(spark):
    # A made-up series where one game row is repeated 300 times among other games.
    rows = [(5, "p", "q", 0)] * 300 + [(i, "p" if i % 2 else "q", "p" if i % 3 else "r", i % 3) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "game_id long, white string, black string, target int")
    got = hist.history(df, ORDER_COLS, chunks=5).toPandas()
    exp = pandas_history(df.toPandas().assign(split="train")).drop(columns=["split"])
    cols = ["game_id", "white", "black", "target", "white_games_prior", "black_games_prior", "white_cum_points",
            "black_cum_points", "white_recent_form", "black_recent_form"]
    a = exp[cols].round(9).astype(str).sort_values(cols).reset_index(drop=True)
    b = got[cols].round(9).astype(str).sort_values(cols).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_long_and_hot_series_match_pandas(spark, monkeypatch):
    # Made-up: one player in most games, long losing streaks, one game far later than all others and one with many copies.
    monkeypatch.setattr(hist, "COPIES", 100)
    rng = np.random.default_rng(8)
    target = np.where(np.arange(3000) % 1000 < 600, 1, rng.integers(0, 3, 3000))
    rows = [(i, "p" if i % 10 else f"w{i % 70}", f"b{i % 7}", int(t)) for i, t in enumerate(target)]
    rows += [(2 ** 60, "p", "b1", 0)] + [(1500, "p", "q", 2)] * 950
    df = spark.createDataFrame(rows, "game_id long, white string, black string, target int")
    chunked = hist.with_chunk(df, "game_id", 16).groupBy("_chunk").count().collect()
    assert len(chunked) >= 10 and max(r["count"] for r in chunked) < 1300
    exp = pandas_history(df.toPandas().assign(split="train"))
    cols = ["game_id", "white", "black", "target", "white_games_prior", "black_games_prior", "white_cum_points",
            "black_cum_points", "white_recent_form", "black_recent_form"]
    exp = exp[cols].sort_values(cols[:6]).reset_index(drop=True)
    for chunks in (1, 16):
        got = hist.history(df, ORDER_COLS, chunks=chunks).toPandas()[cols].sort_values(cols[:6]).reset_index(drop=True)
        pd.testing.assert_frame_equal(got, exp, check_dtype=False, rtol=1e-9, atol=1e-12)


def test_rating_trend_with_copies(spark):
    rows = [(1, "p", "q", 1500, 1400)] * 3 + [(2, "q", "p", 1410, None), (3, "p", "q", 1510, 1420)]
    df = spark.createDataFrame(rows, "game_id long, white string, black string, white_elo long, black_elo long")
    got = sorted((r.game_id, r.rating, r.previous_rating) for r in hist.rating_trend(df, 3).collect() if r.player == "p" and r.previous_rating)
    assert got == [(1, 1500, 1500), (1, 1500, 1500), (3, 1510, 1500)]
