"""Boosted trees: probability laws, determinism across partitionings, save/load and SHAP additivity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookery.operators import boosting as bst
from rookery.operators import metrics, treeshap

NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    n = 900
    x = rng.normal(size=(n, 3))
    x[rng.random(n) < 0.1, 1] = np.nan  # some missing values
    logits = np.stack([2 * x[:, 0], -2 * x[:, 0], np.where(np.abs(x[:, 2]) < 0.3, 1.5, -1.0)], axis=1)
    p = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    y = np.array([rng.choice(3, p=pi) for pi in p])
    data = [(i, int(y[i]), [float(v) for v in x[i]], "train" if i < 700 else "test") for i in range(n)]
    return spark.createDataFrame(data, "game_id long, target int, features array<double>, split string")


PARAMS = bst.BoostParams(n_estimators=12, max_depth=3, learning_rate=0.3, subsample=0.8, colsample_bytree=0.67)


def prior_log_loss(train, test):
    shares = np.bincount(train, minlength=3) / len(train)
    return float(np.mean(-np.log(np.maximum(shares[test], 1e-15))))


def test_fit_laws(spark, rows):
    train = rows.filter("split = 'train'")
    model = bst.fit(train, PARAMS, NAMES, id_cols=["game_id"])
    scored = bst.predict(model, rows.filter("split = 'test'")).toPandas()
    probs = scored[["p_white", "p_black", "p_draw"]].to_numpy()
    assert np.all(probs >= 0) and np.all(probs <= 1)
    np.testing.assert_allclose(probs.sum(axis=1), 1.0, atol=1e-9)
    assert (scored.prediction.to_numpy() == probs.argmax(axis=1)).all()
    ll = metrics.log_loss(spark.createDataFrame(scored)).first()["log_loss"]
    y_train = np.array([r.target for r in train.collect()])
    assert ll < prior_log_loss(y_train, scored.target.to_numpy())


@pytest.fixture
def many_partitions(monkeypatch):
    """Rows spread over several partitions, so that every level is a Spark job."""
    monkeypatch.setattr(bst, "PARTITION_ROWS", 90)
    monkeypatch.setattr(bst, "BLOCK_ROWS", 40)


def same(a, b):
    trees = lambda m: [(t.feature.tolist(), t.threshold.tolist(), t.value.tolist(), t.cover.tolist()) for r in m.trees for t in r]
    return trees(a) == trees(b)


def test_model_is_the_same_however_rows_are_spread(spark, rows, monkeypatch):
    # All rows count: one partition grows trees in its task, others level by level, and sums are exact in both.
    train = rows.filter("split = 'train'").withColumn("weight", 0.3 + F.col("target") / 7)
    fit = lambda parts: bst.fit_many(train.repartition(parts), [bst.TrainSpec(PARAMS, weighted=True)], NAMES, id_cols=["game_id"], weight_col="weight")[0]
    alone = fit(1)
    assert abs(alone.trees[0][0].cover[0] / PARAMS.subsample - train.agg(F.sum(2 * F.col("weight") * 2 / 9)).first()[0]) < 0.1 * alone.trees[0][0].cover[0]
    monkeypatch.setattr(bst, "REFRESH_ROUNDS", 5)
    for size in (350, 70):
        monkeypatch.setattr(bst, "PARTITION_ROWS", size)
        assert same(alone, fit(10))


def test_tasks_grow_all_levels_without_a_job_for_each(spark, rows, many_partitions):
    train = rows.filter("split = 'train'")

    def jobs(rounds):
        group = f"fit-{rounds}"
        spark.sparkContext.setJobGroup(group, group)
        model = bst.fit(train, PARAMS.with_(n_estimators=rounds), NAMES, id_cols=["game_id"])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(model.trees) == rounds
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(12) == jobs(2)


def test_models_that_do_not_fit_in_memory_together_take_turns(spark, rows, monkeypatch, many_partitions):
    train = rows.filter("split = 'train'")
    specs = [bst.TrainSpec(PARAMS.with_(n_estimators=3, max_depth=d)) for d in (2, 3, 4)]
    together = bst.fit_many(train, specs, NAMES, id_cols=["game_id"])
    monkeypatch.setattr(bst, "HELD_ROWS", -(-700 // min(8, bst.tasks_at_once(spark))))
    turns = bst.fit_many(train, specs, NAMES, id_cols=["game_id"])
    assert [m.params.max_depth for m in turns] == [2, 3, 4] and all(map(same, together, turns))


@pytest.mark.parametrize("limit", ["HELD_ROWS", "local_path", "tasks_at_once"])
def test_model_is_the_same_when_each_level_is_a_job(spark, rows, monkeypatch, many_partitions, limit):
    # Tasks that can't hold their rows, open shared files or run at the same time leave adding up to Spark jobs.
    train = rows.filter("split = 'train'")
    specs = [bst.TrainSpec(PARAMS), bst.TrainSpec(PARAMS.with_(n_estimators=4, max_depth=2), [0, 2])]
    together = bst.fit_many(train, specs, NAMES, id_cols=["game_id"])
    monkeypatch.setattr(bst, "REFRESH_ROUNDS", 5)
    monkeypatch.setattr(bst, "sum_over_tasks", None)
    monkeypatch.setattr(bst, limit, 0 if limit == "HELD_ROWS" else lambda *_: 0)
    for one, other in zip(together, bst.fit_many(train, specs, NAMES, id_cols=["game_id"])):
        assert same(one, other)


def test_partitions_keep_all_cores_equally_busy():
    assert [bst.partition_count(n, 12) for n in (0, 250_000, 250_001, 515_000, 3_000_000)] == [1, 1, 6, 11, 12]
    # 13 partitions would leave 11 of 12 cores idle while the last one is counted.
    assert bst.partition_count(3_090_000, 12) == 24
    assert bst.partition_count(900_000, 2) == 4


def test_cuts_are_quantiles_of_all_rows(spark):
    values = np.concatenate([np.arange(-500, 500) * 3.0, np.zeros(500), [np.nan] * 50, [1e300]])
    df = spark.createDataFrame([([float(v), 7.0],) for v in values], "features array<double>")
    cuts, other = bst.quantile_cuts(df.repartition(3), "features", 2, 10)
    want = np.quantile(values[~np.isnan(values)], np.arange(1, 10) / 10)
    assert set(cuts) <= set(values) and len(other) == 0
    assert all(np.abs(cuts - w).min() <= max(3.0, 0.01 * abs(w)) for w in want)
    assert [len(c) for c in bst.quantile_cuts(df.limit(0), "features", 2, 10)] == [0, 0]


def test_models_trained_together_equal_alone(spark, rows, many_partitions):
    train = rows.filter("split = 'train'")
    other = PARAMS.with_(max_depth=2, n_estimators=5)
    together = bst.fit_many(train, [bst.TrainSpec(PARAMS), bst.TrainSpec(other, [0, 2])], NAMES, id_cols=["game_id"])
    alone = bst.fit_many(train, [bst.TrainSpec(other, [0, 2])], NAMES, id_cols=["game_id"])[0]
    x = np.array([r.features for r in rows.collect()], dtype=float)
    np.testing.assert_allclose(together[1].margins(x), alone.margins(x), atol=1e-9)
    used = {int(f) for rt in together[1].trees for t in rt for f in t.feature[t.feature >= 0]}
    assert used <= {0, 2}


def test_save_load_is_exact(spark, rows, tmp_path):
    model = bst.fit(rows.filter("split = 'train'"), PARAMS, NAMES, id_cols=["game_id"])
    path = str(tmp_path / "m")
    model.save(spark, path)
    loaded = bst.BoostedModel.load(spark, path)
    x = np.array([r.features for r in rows.collect()], dtype=float)
    assert np.array_equal(model.predict_proba(x), loaded.predict_proba(x))
    with pytest.raises(FileNotFoundError):
        bst.BoostedModel.load(spark, str(tmp_path / "missing"))


def test_shap_sums_to_margin(spark, rows):
    model = bst.fit(rows.filter("split = 'train'"), PARAMS, NAMES, id_cols=["game_id"])
    shap = treeshap.shap_values(model, rows.filter("split = 'test'"))
    per = shap.groupBy("game_id", "class").agg(F.sum("shap").alias("s"), F.first("base_value").alias("b"),
                                               F.first("margin").alias("m"))
    worst = per.select(F.max(F.abs(F.col("s") + F.col("b") - F.col("m")))).first()[0]
    assert worst < 1e-6


def test_weighted_model_predicts_more_of_rare_class(spark, rows):
    train = rows.filter("split = 'train'")
    counts = train.groupBy("target").count()
    n = train.count()
    w = train.join(counts, "target").withColumn("weight", F.lit(n) / (F.lit(3) * F.col("count")))
    plain, balanced = bst.fit_many(w, [bst.TrainSpec(PARAMS), bst.TrainSpec(PARAMS, weighted=True)], NAMES,
                                   weight_col="weight", id_cols=["game_id"])
    x = np.array([r.features for r in rows.collect()], dtype=float)
    rare = np.argmin(np.bincount([r.target for r in train.collect()], minlength=3))
    assert (balanced.predict_proba(x).argmax(1) == rare).sum() >= (plain.predict_proba(x).argmax(1) == rare).sum()


def test_refresh_keeps_every_model_exact(spark, rows, monkeypatch, many_partitions):
    # Models of different lengths across several margin refreshes equal each model trained alone.
    monkeypatch.setattr(bst, "REFRESH_ROUNDS", 3)
    train = rows.filter("split = 'train'")
    short, long_ = PARAMS.with_(n_estimators=4), PARAMS.with_(n_estimators=11, max_depth=2)
    together = bst.fit_many(train, [bst.TrainSpec(short), bst.TrainSpec(long_)], NAMES, id_cols=["game_id"])
    alone = bst.fit_many(train, [bst.TrainSpec(long_)], NAMES, id_cols=["game_id"])[0]
    x = np.array([r.features for r in rows.collect()], dtype=float)
    np.testing.assert_allclose(together[1].margins(x), alone.margins(x), atol=1e-9)


def test_rows_are_counted_once_for_two_siblings():
    # Below the root only the lighter child of each split is counted, and its sibling follows from their parent.
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 3))
    y = (x[:, 0] + x[:, 1] > 0).astype(np.int64)
    cuts = [np.quantile(c, np.arange(1, 16) / 16) for c in x.T]
    bins = bst.bin_values(x, cuts, 17).T.astype(np.uint8)
    trainer = bst.Trainer([bst.TrainSpec(bst.BoostParams(n_estimators=1, max_depth=4))], cuts, 18, 2.0 ** -40, NAMES, [])
    (job,) = trainer.begin_round(0)
    rows = bst.gradients(job, 2.0 ** -40, bins, np.full((3, 2000), 0.5), y, np.ones(2000), np.arange(2000))
    while (request := trainer.request()) is not None:
        sums = bst.node_histograms(request[0], 18, *rows)
        counted = sums[0][1, :, 0].sum()
        assert counted <= rows[2][0].sum() / (2 if trainer.level else 1)
        trainer.apply([sums])
    tree, (steps, *_) = trainer.trees[0][0], trainer.end_round()[0]
    leaf = bst.walk(steps[0], 4, bins)
    for node in np.unique(leaf):
        assert tree.cover[node] == rows[2][0][leaf == node].sum()
