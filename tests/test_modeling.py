"""Laws of the fitted models and of the parameter search."""

import math
import os

import pytest
from pyspark.sql import functions as F

from rookery.operators import boosting as bst
from rookery.plans import dataset, modeling


def test_quick_model_beats_class_shares(spark, sf001):
    rows = modeling.train_classifier(spark, sf001).collect()
    p = [(r.p_white, r.p_black, r.p_draw) for r in rows]
    assert all(abs(sum(x) - 1) < 1e-9 and min(x) >= 0 for x in p)
    assert all(r.prediction == x.index(max(x)) for r, x in zip(rows, p))
    counts = {r.target: r["count"] for r in dataset.split(spark, sf001).where("split = 'train'").groupBy("target").count().collect()}
    share = {k: n / sum(counts.values()) for k, n in counts.items()}
    loss = lambda values: -sum(math.log(max(v, 1e-15)) for v in values) / len(rows)
    assert loss(x[r.target] for r, x in zip(rows, p)) < loss(share[r.target] for r in rows)


def test_search_reports_every_trial(spark, data_root):
    rows = modeling.tune_classifier(spark, os.path.join(data_root, "sf0.001")).collect()
    assert [r.trial for r in rows] == list(range(40)) and sum(r.best for r in rows) == 1
    assert min(r.valid_log_loss for r in rows) == next(r.valid_log_loss for r in rows if r.best)


def test_search_trials_learn_from_all_rows(spark, data_root, monkeypatch):
    small = os.path.join(data_root, "sf0.001")
    draws = modeling.search_space(2)
    monkeypatch.setattr(modeling, "search_space", lambda: [d | {"n_estimators": 2, "subsample": 1.0} for d in draws])
    monkeypatch.setattr(modeling, "_MODELS", {})
    monkeypatch.setattr(bst, "MAX_ROWS", 20)
    monkeypatch.setattr(bst.fit_each, "__defaults__", (*bst.fit_each.__defaults__[:-1], 20))
    assert len(modeling.tune_classifier(spark, small).collect()) == 2
    n = modeling.validation_rows(spark, small).filter("split = 'fit'").count()
    assert n > 20
    for model in modeling._MODELS.values():
        # Every row starts with a hessian of 2 * 1/3 * 2/3.
        assert model.trees[0][0].cover[0] == pytest.approx(n * 4 / 9)


@pytest.mark.parametrize("parts", [1, 10])
def test_models_ignore_partitioning(spark, parts):
    rows = spark.range(400).select(
        F.col("id").alias("game_id"), (F.col("id") % 3).cast("int").alias("target"),
        F.array(F.rand(1), (F.col("id") % 3 + F.rand(2)), F.lit(float("nan"))).alias("features")).orderBy("game_id").toPandas()
    df = spark.createDataFrame(rows, "game_id long, target int, features array<double>")
    spec = [bst.TrainSpec(bst.BoostParams(n_estimators=5, max_depth=3))]
    fit = lambda d: bst.fit_each(d, spec, ["a", "b", "c"], id_cols=["game_id"])[0]
    one, other = fit(df.coalesce(1)), fit(df.repartition(parts))
    import numpy as np
    x = np.array(rows["features"].tolist())
    assert (one.margins(x) == other.margins(x)).all()


def test_copies_before_the_cut_come_first(spark):
    # Made-up games: equal rows on both sides of the cut; a train copy must not see a test copy.
    from rookery.operators import history as hist
    rows = [(1, "a", "b", 0, late) for late in (1, 0, 0, 1, 0)]
    df = spark.createDataFrame(rows, "game_id long, white string, black string, target int, _late int")
    out = hist.history(df, ["game_id", "white", "black", "target", "_late"]).orderBy("_late", "white_games_prior").collect()
    assert [(r._late, r.white_games_prior) for r in out] == [(0, 0), (0, 1), (0, 2), (1, 3), (1, 4)]
