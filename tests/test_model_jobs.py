"""Model inputs, samples and reports against plain Python versions of what they promise."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookery.operators import encode, metrics, prepare
from rookery.operators import boosting as bst
from rookery.plans import dataset, modeling
from rookery.schemas import CATEGORY_FLAGS, FEATURES, LABELLED_COLUMNS


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def few_rounds(monkeypatch):
    """Recorded settings with fewer rounds, so several models fit in a test."""
    monkeypatch.setattr(modeling, "BEST", modeling.BEST.with_(n_estimators=15, learning_rate=0.2, reg_alpha=0.1))
    monkeypatch.setattr(modeling, "QUICK", modeling.QUICK.with_(n_estimators=15))
    monkeypatch.setattr(modeling, "_MODELS", {})


def share_loss(split):
    """Log loss of giving every test row the class shares of the train rows."""
    rows = split.select("split", "target").collect()
    train = [r.target for r in rows if r.split == "train"]
    losses = [-math.log(max(train.count(r.target) / len(train), 1e-15)) for r in rows if r.split == "test"]
    return sum(losses) / len(losses)


def test_flags_follow_the_train_vocabulary(spark):
    # Made-up rows: Untimed occurs in test rows only, Rapid in no row.
    rows = spark.createDataFrame([(1, "train", "Blitz"), (2, "train", "Bullet"), (3, "train", "Classical"), (4, "test", "Untimed"),
                                  (5, "test", "Bullet"), (6, "test", None)], "game_id long, split string, game_category string")
    vocabulary = encode.category_vocabulary(rows.filter("split = 'train'"))
    assert vocabulary == ["Blitz", "Bullet", "Classical"]
    got = {r.game_id: tuple(r[c] for c in CATEGORY_FLAGS) for r in encode.one_hot(rows, vocabulary).collect()}
    none = (0, 0, 0, 0)
    assert got == {1: none, 2: (1, 0, 0, 0), 3: (0, 1, 0, 0), 4: none, 5: (1, 0, 0, 0), 6: none}


def test_feature_vectors_hold_the_named_values(spark, small):
    rows = dataset.features(spark, small)
    assert rows.count() == dataset.split(spark, small).count()
    for r in rows.limit(300).collect():
        base, inc = r.base_time, r.increment
        assert len(r.features) == 22
        for name, value in zip(FEATURES, r.features):
            want = r[name]
            assert (math.isnan(value) if want is None else value == want), name
        known = dict(zip(FEATURES, r.features))
        assert known["elo_diff"] == r.white_elo - r.black_elo and known["abs_elo_diff"] == abs(r.white_elo - r.black_elo)
        assert known["elo_exp_white"] == pytest.approx(1 / (1 + 10 ** ((r.black_elo - r.white_elo) / 400)))
        assert base is None or inc is None or known["has_increment"] == (inc > 0)


def test_validation_rows_are_the_newest_train_rows(spark):
    rows = [(i // 2, "e", f"w{i % 3}", "b", 1500, 1500, "1-0", "60+0", 0, 60, 0, "Bullet", 0) for i in range(40)]
    kinds = "long, event string, white string, black string, white_elo long, black_elo long, result string, time_control string, elo_diff long, base_time int, increment int, game_category string, target int"
    labelled = spark.createDataFrame(rows, f"game_id {kinds}")
    assert labelled.columns == LABELLED_COLUMNS
    out = prepare.validation_split(prepare.time_split(labelled)).select("split", "game_id", "white").collect()
    order = [r.split for r in sorted(out, key=lambda r: (r.game_id, r.white))]
    assert order == ["fit"] * 28 + ["valid"] * 6 + ["test"] * 6


def test_samples_are_exact_fair_and_repeatable(spark):
    rows = spark.range(4000).select(F.col("id").alias("game_id"), (F.col("id") % 3).alias("target")).union(
        spark.createDataFrame([(7, 1)] * 10, "game_id long, target long"))
    draw = lambda df, n, seed: sorted(map(tuple, metrics.hash_sample(df, n, seed, ["game_id", "target"]).collect()))
    one = draw(rows, 1000, 42)
    assert len(one) == 1000 and one == draw(rows.repartition(7), 1000, 42) != draw(rows, 1000, 43)
    assert all(one.count(r) == 1 for r in set(one) if r != (7, 1)) and one.count((7, 1)) <= 11
    low = sum(r[0] < 2000 for r in one)
    assert abs(low - 500) < 80  # five standard deviations
    assert len(draw(rows, 9999, 42)) == 4010


def test_saved_settings_are_listed_as_text():
    listed = dict(modeling.model_params_of(bst.BoostedModel(modeling.BEST, FEATURES)))
    assert listed == {"max_depth": "6", "learning_rate": "0.035596", "n_estimators": "384", "subsample": "0.79088", "colsample_bytree": "0.788029",
                      "min_child_weight": "1", "gamma": "0.844552", "reg_alpha": "5.599859", "reg_lambda": "0.064961", "tree_method": "hist"}


def test_balanced_models_predict_more_draws(spark, small, few_rounds):
    plain, balanced = modeling.draw_tradeoff(spark, small).collect()
    assert (plain.model, balanced.model) == ("unweighted", "balanced")
    assert balanced.draws_predicted >= plain.draws_predicted
    assert all(0 <= r.accuracy <= 1 and 0 <= r.draw_recall <= 1 for r in (plain, balanced))


def test_feature_sets_beat_class_shares(spark, sf001, few_rounds):
    rows = modeling.compare_feature_sets(spark, sf001).collect()
    assert [(r.feature_set, r.features) for r in rows] == [("minimal", 9), ("engineered", 16), ("full", 22)]
    assert max(r.log_loss for r in rows) < share_loss(dataset.split(spark, sf001))
    best = modeling.refit_best(spark, sf001).first()
    assert best.log_loss == pytest.approx(rows[1].log_loss) and best.test_rows == dataset.split(spark, sf001).filter("split = 'test'").count()


def test_importance_adds_up_over_classes(spark):
    rng = np.random.default_rng(4)
    rows = [(g, f"f{f:02d}", c, float(x)) for g in range(5) for f in range(20) for c, x in enumerate(rng.normal(size=3) * (f // 2))]
    shap = spark.createDataFrame(rows, "game_id long, feature string, class int, shap double")
    mean = {(f, c): np.mean([abs(r[3]) for r in rows if r[1:3] == (f, c)]) for _, f, c, _ in rows}
    by_class = {r.feature: (r.white_win, r.black_win, r.draw) for r in modeling.shap_by_class_of(shap).collect()}
    assert by_class == {f: pytest.approx(tuple(mean[f, c] for c in range(3))) for f in {r[1] for r in rows}}
    want = sorted(((-sum(v), f) for f, v in by_class.items()))[:16]
    got = modeling.shap_importance_of(shap).orderBy("rank").collect()
    assert [(r.rank, r.feature) for r in got] == [(i, f) for i, (_, f) in enumerate(want, 1)]
    assert [r.importance for r in got] == pytest.approx([-x for x, _ in want])
