"""Model jobs: fit, score, compare, tune, explain, save and reload the outcome model.

Every model reads the 22-value feature vector of ``feature_matrix`` and may be
restricted to a subset of it (the minimal, engineered or full set).  Models
that can be trained together (the balanced and unweighted pair, the feature
sets, the 40 search trials) share one sequence of data passes.  A fitted model
is kept for the life of the Python process, keyed by the input tables and
settings, so jobs that score with the same model do not train it again.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.operators import boosting as bst
from rookery.operators import encode, metrics, prepare, treeshap
from rookery.operators.ordered import ordered_cut
from rookery.plans import dataset
from rookery.schemas import FEATURE_SETS, FEATURES, LABELLED_COLUMNS
from rookery.session import path_stamp, work_folder
from rookery.sources import snapshot

log = logging.getLogger(__name__)

# Settings of the quick model: 100 rounds, depth 6, learning rate 0.1, seed 42.
QUICK = bst.BoostParams()
# The best settings recorded by the parameter search (hist trees, seed 42).
BEST = bst.BoostParams(n_estimators=384, max_depth=6, learning_rate=0.035596, subsample=0.790880,
                       colsample_bytree=0.788029, min_child_weight=1, gamma=0.844552, reg_alpha=5.599859,
                       reg_lambda=0.064961)
# (min_child_weight, gamma, L2) that the quick model may take, from weak to strong.
REGULARISATION = [(1, 0.0, 1.0), (5, 1.0, 5.0), (10, 2.0, 20.0), (10, 4.0, 100.0), (20, 8.0, 500.0)]
SEARCH_TRIALS = 40
SEARCH_SEED = 42
TUNED_PARAMS = ["max_depth", "learning_rate", "n_estimators", "subsample", "colsample_bytree",
                "min_child_weight", "gamma", "reg_alpha", "reg_lambda"]
SCORED_COLUMNS = ["game_id", "target", "prediction", "p_white", "p_black", "p_draw"]

_MODELS: dict = {}


def feature_indices(name: str) -> list[int]:
    return [FEATURES.index(f) for f in FEATURE_SETS[name]]


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with split, history, dummies, the feature vector and a balanced class weight."""
    return weighted(dataset.features(spark, data_dir))


def weighted(rows: DataFrame) -> DataFrame:
    """Feature rows with the weight that balances their class among the train rows."""
    train = rows.filter(F.col("split") == "train")
    counts = train.groupBy("target").agg(F.count(F.lit(1)).alias("n_t"))
    whole = Window.partitionBy()
    counts = counts.select("target", (F.sum("n_t").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("n_t")))
                           .alias("weight"))
    # At most three classes: the weight table is broadcast.
    out = rows.join(F.broadcast(counts), "target", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    return out.persist(StorageLevel.MEMORY_AND_DISK)


def fit(rows: DataFrame, specs: list[bst.TrainSpec], scope: str = "train", search: bool = False) -> list[bst.BoostedModel]:
    """Fit one model per spec on all ``scope`` rows of ``rows``.

    For a ``search`` that only compares settings, each trial learns in a task of its own from at most
    ``boosting.MAX_ROWS`` rows.
    """
    vocab = encode.category_vocabulary(rows.filter(F.col("split").isin("train", "fit", "valid")))
    return (bst.fit_each if search else bst.fit_many)(rows.filter(F.col("split") == scope), specs, FEATURES, weight_col="weight",
                                                      id_cols=["game_id", "features", "target"], vocabulary=vocab)


def train(spark: SparkSession, data_dir: str, specs: list[bst.TrainSpec], rows: DataFrame | None = None,
          scope: str = "train", search: bool = False) -> list[bst.BoostedModel]:
    """Fit one model per spec on the ``scope`` rows of ``model_rows``, or reuse it while the staged tables are unchanged."""
    stamps = tuple(path_stamp(spark, f"{data_dir.rstrip('/')}/{name}.parquet") for name in ("staged_games", "staged_moves"))
    keys = [(data_dir, stamps, scope, search, s.params, tuple(s.features or range(len(FEATURES))), s.weighted) for s in specs]
    missing = [i for i, k in enumerate(keys) if k not in _MODELS]
    if missing:
        rows = rows if rows is not None else model_rows(spark, data_dir)
        for i, model in zip(missing, fit(rows, [specs[i] for i in missing], scope, search)):
            _MODELS[keys[i]] = model
    return [_MODELS[k] for k in keys]


def validation_losses(models: list[bst.BoostedModel], valid: DataFrame) -> list[float]:
    """Mean log loss of each model over ``valid``, scoring all models in one pass; infinite without rows."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = np.array(batch.column("features").to_pylist(), float)
                y = np.array(batch.column("target").to_pylist())
                sums = [float(-np.log(np.clip(m.predict_proba(x)[np.arange(len(y)), y], metrics.EPS, None)).sum()) for m in models]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(models)), pa.int32()), pa.array(sums),
                                                  pa.array([len(y)] * len(models))], names=["model", "loss", "n"])

    parts = valid.select("features", "target").mapInArrow(run, "model int, loss double, n bigint")
    found = {r.model: r.loss / r.n for r in parts.groupBy("model").agg(F.sum("loss").alias("loss"), F.sum("n").alias("n")).collect()}
    return [found.get(i, float("inf")) for i in range(len(models))]


def quick_settings(spark: SparkSession, data_dir: str) -> bst.BoostParams:
    """The quick model's settings with the regularisation that does best on the validation split of the train rows."""
    rows = validation_rows(spark, data_dir)
    choices = [QUICK.with_(min_child_weight=w, gamma=g, reg_lambda=l) for w, g, l in REGULARISATION]
    models = train(spark, data_dir, [bst.TrainSpec(p, feature_indices("engineered")) for p in choices], rows, scope="fit", search=True)
    return choices[int(np.argmin(validation_losses(models, rows.filter(F.col("split") == "valid"))))]


def score(model: bst.BoostedModel, rows: DataFrame) -> DataFrame:
    return bst.predict(model, rows.select("game_id", "target", "features")).select(*SCORED_COLUMNS)


def _test(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "test")


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick model on the engineered features; test rows with class probabilities."""
    rows = model_rows(spark, data_dir)
    (model,) = train(spark, data_dir, [bst.TrainSpec(quick_settings(spark, data_dir), feature_indices("engineered"))], rows)
    return score(model, _test(rows))


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quick model applied to every row, train and test."""
    rows = model_rows(spark, data_dir)
    (model,) = train(spark, data_dir, [bst.TrainSpec(quick_settings(spark, data_dir), feature_indices("engineered"))], rows)
    return score(model, rows)


def draw_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted against class-balanced quick models: accuracy, draw recall, draws predicted."""
    rows = model_rows(spark, data_dir)
    eng = feature_indices("engineered")
    quick = quick_settings(spark, data_dir)
    plain, balanced = train(spark, data_dir, [bst.TrainSpec(quick, eng), bst.TrainSpec(quick, eng, weighted=True)], rows)
    parts = []
    for name, model in (("unweighted", plain), ("balanced", balanced)):
        scored = score(model, _test(rows))
        t, p = F.col("target"), F.col("prediction")
        parts.append(scored.agg(
            F.avg((t == p).cast("double")).alias("accuracy"),
            F.coalesce(F.try_divide(F.count_if((t == 2) & (p == 2)).cast("double"), F.count_if(t == 2)),
                       F.lit(0.0)).alias("draw_recall"),
            F.count_if(p == 2).cast("long").alias("draws_predicted")).select(F.lit(name).alias("model"), "*"))
    return parts[0].unionByName(parts[1])


def search_space(trials: int = SEARCH_TRIALS, seed: int = SEARCH_SEED) -> list[dict]:
    """Seeded random draws over the boosted-tree search space."""
    rng = np.random.default_rng(seed)

    def log_uniform(lo, hi):
        return float(np.exp(rng.uniform(np.log(lo), np.log(hi))))

    out = []
    for _ in range(trials):
        out.append({
            "max_depth": int(rng.integers(4, 9)),
            "learning_rate": log_uniform(0.01, 0.1),
            "n_estimators": int(rng.integers(100, 501)),
            "subsample": float(rng.uniform(0.6, 1.0)),
            "colsample_bytree": float(rng.uniform(0.6, 1.0)),
            "min_child_weight": int(rng.integers(1, 11)),
            "gamma": float(rng.uniform(0.0, 5.0)),
            "reg_alpha": log_uniform(0.001, 10.0),
            "reg_lambda": log_uniform(0.001, 10.0),
        })
    return out


def validation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows whose train rows are cut again by time into 'fit' and 'valid'."""
    rows = model_rows(spark, data_dir)
    train_rows = rows.filter(F.col("split") == "train").drop("split")
    ties = [c for c in LABELLED_COLUMNS if c != "game_id"]
    ties += [c for c in train_rows.columns if c not in LABELLED_COLUMNS]
    cut = ordered_cut(train_rows, "game_id", ties, prepare.TRAIN_FRACTION, "fit", "valid")
    return cut.unionByName(rows.filter(F.col("split") == "test")).persist(StorageLevel.MEMORY_AND_DISK)


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """40 seeded trials, fitted on all 'fit' rows and scored by log loss on 'valid' rows."""
    rows = validation_rows(spark, data_dir)
    draws = search_space()
    eng = feature_indices("engineered")
    specs = [bst.TrainSpec(QUICK.with_(**d), eng) for d in draws]
    # Each trial has a task of its own while that can take all rows.
    small = rows.filter(F.col("split") == "fit").count() <= bst.MAX_ROWS
    models = train(spark, data_dir, specs, rows, scope="fit", search=small)
    losses = validation_losses(models, rows.filter(F.col("split") == "valid"))
    best = int(np.argmin(losses))
    out = [(t, d["max_depth"], d["learning_rate"], d["n_estimators"], d["subsample"], d["colsample_bytree"],
            d["min_child_weight"], d["gamma"], d["reg_alpha"], d["reg_lambda"], losses[t], t == best)
           for t, d in enumerate(draws)]
    schema = ("trial int, max_depth int, learning_rate double, n_estimators int, subsample double, "
              "colsample_bytree double, min_child_weight int, gamma double, reg_alpha double, reg_lambda double, "
              "valid_log_loss double, best boolean")
    return spark.createDataFrame(out, schema)


def _holdout_row(scored: DataFrame) -> DataFrame:
    """Rows, accuracy and log loss of scored test rows, in one aggregate."""
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("test_rows"),
        F.avg((F.col("target") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.least(F.greatest(metrics.prob_of_target(), F.lit(metrics.EPS)), F.lit(1 - metrics.EPS))))
        .alias("log_loss"))


def refit_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded best settings refitted on all train rows (engineered set); holdout accuracy and log loss."""
    rows = model_rows(spark, data_dir)
    (model,) = train(spark, data_dir, [bst.TrainSpec(BEST, feature_indices("engineered"))], rows)
    return _holdout_row(score(model, _test(rows)))


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimal, engineered and full feature sets with the recorded settings, fitted together."""
    rows = model_rows(spark, data_dir)
    names = ["minimal", "engineered", "full"]
    models = train(spark, data_dir, [bst.TrainSpec(BEST, feature_indices(n)) for n in names], rows)
    parts = []
    for name, model in zip(names, models):
        parts.append(_holdout_row(score(model, _test(rows)))
                     .select(F.lit(name).alias("feature_set"), F.lit(len(FEATURE_SETS[name])).alias("features"),
                             "accuracy", "log_loss"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def final_model(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> bst.BoostedModel:
    """The 22-feature model with the recorded best settings, fitted on train rows."""
    (model,) = train(spark, data_dir, [bst.TrainSpec(BEST, feature_indices("full"))], rows)
    return model


def outcome_model_report(spark: SparkSession, snapshots: str, out: str) -> dict:
    """The whole training job, writing its artefacts under the new folder ``out``.

    Loads the newest feature snapshot under ``snapshots`` (``FileNotFoundError`` without one), cleans
    and splits its games, reports cleaning counts, class shares and both baselines, fits the final
    model on the train rows, reports test metrics, saves the model and writes SHAP importance for a
    sample of test rows.  Returns the ``report``, the ``scored`` test rows and the model ``rows``.
    """
    enriched = snapshot.latest_snapshot(spark, snapshots)
    labelled = prepare.labelled_games(enriched).persist(StorageLevel.MEMORY_AND_DISK)
    split = prepare.time_split(labelled).persist(StorageLevel.MEMORY_AND_DISK)
    rows = weighted(dataset.features_of(split))
    (model,) = fit(rows, [bst.TrainSpec(BEST, feature_indices("full"))])
    scored = score(model, _test(rows)).persist(StorageLevel.MEMORY_AND_DISK)
    report = {
        "model_path": f"{out}/model",
        "cleaning": prepare.cleaning_report(enriched, labelled).first().asDict(),
        "classes": [r.asDict() for r in prepare.class_distribution(labelled).collect()],
        "train_rows": rows.filter(F.col("split") == "train").count(),
        "baseline_majority": prepare.baseline_majority(split).first().asDict(),
        "baseline_higher_elo": prepare.baseline_higher_elo(split).first().asDict(),
        "test": {"accuracy": metrics.accuracy(scored).first().asDict(),
                 "macro_f1": metrics.macro_f1(scored).first().asDict(),
                 "log_loss": metrics.log_loss(scored).first().asDict(),
                 "confusion": [r.asDict() for r in metrics.confusion_matrix(scored).collect()]},
    }
    model.save(spark, f"{out}/model")
    shap_importance_of(treeshap.shap_values(model, explanation_sample(rows))).write.parquet(f"{out}/shap_importance")
    split.unpersist()
    labelled.unpersist()
    log.info("outcome model report: %s", report)
    return {"report": report, "scored": scored, "rows": rows}


CALIBRATION_BINS = 10


def calibration(scored: DataFrame, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Mean predicted probability and observed share of each outcome per equal-width bin of its probability.

    All bins are listed; an empty one has no mean and no share.
    """
    p = F.col("o.p")
    cut = sum((F.when(p >= i / bins, 1).otherwise(0) for i in range(1, bins)), F.lit(0))
    each = scored.select("target", F.explode(F.array(*[
        F.struct(F.lit(k).alias("outcome"), F.col(c).alias("p")) for k, c in enumerate(("p_white", "p_black", "p_draw"))])).alias("o"))
    found = each.groupBy(F.col("o.outcome").alias("outcome"), cut.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(p).alias("mean_predicted"),
        F.avg((F.col("target") == F.col("o.outcome")).cast("double")).alias("observed_share"))
    every = scored.sparkSession.range(3 * bins).select(F.floor(F.col("id") / bins).cast("int").alias("outcome"),
                                                       (F.col("id") % bins).cast("int").alias("bin"))
    return every.join(found, ["outcome", "bin"], "left").select(
        "outcome", "bin", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "mean_predicted", "observed_share")


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the final model on the test rows."""
    rows = model_rows(spark, data_dir)
    return calibration(score(final_model(spark, data_dir, rows), _test(rows)))


PARAM_DECIMALS = 6


def model_params_of(model: bst.BoostedModel) -> list[tuple[str, str]]:
    p = model.params
    out = []
    for name in TUNED_PARAMS + ["tree_method"]:
        v = getattr(p, name)
        if isinstance(v, float):
            text = f"{round(v, PARAM_DECIMALS):.{PARAM_DECIMALS}f}".rstrip("0").rstrip(".")
        else:
            text = str(v)
        out.append((name, text))
    return out


def model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settings the saved final model uses, as text, read back from its saved metadata."""
    model = final_model(spark, data_dir)
    path = f"{work_folder(spark, 'model')}/model"
    model.save(spark, path)
    loaded = bst.BoostedModel.load(spark, path)
    return spark.createDataFrame(model_params_of(loaded), "param string, value string")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the final model, load it back and score the test rows with the loaded copy."""
    rows = model_rows(spark, data_dir)
    model = final_model(spark, data_dir, rows)
    path = f"{work_folder(spark, 'model')}/model"
    model.save(spark, path)
    loaded = bst.BoostedModel.load(spark, path)
    return score(loaded, _test(rows))


def explanation_sample(rows: DataFrame) -> DataFrame:
    test = _test(rows).select("game_id", "target", "features")
    return metrics.hash_sample(test, dataset.EXPLAIN_ROWS, dataset.EXPLAIN_SEED, ["game_id", "target", "features"])


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_rows(spark, data_dir)
    return treeshap.shap_values(final_model(spark, data_dir, rows), explanation_sample(rows))


# Features kept in the importance ranking.
TOP_FEATURES = 16


def shap_by_class_of(shap: DataFrame) -> DataFrame:
    per = shap.groupBy("feature").pivot("class", [0, 1, 2]).agg(F.avg(F.abs("shap")))
    return per.select("feature", F.col("0").alias("white_win"), F.col("1").alias("black_win"),
                      F.col("2").alias("draw"))


def shap_importance_of(shap: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    by_class = shap_by_class_of(shap)
    imp = by_class.select("feature", (F.col("white_win") + F.col("black_win") + F.col("draw")).alias("importance"))
    top = imp.orderBy(F.col("importance").desc(), "feature").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")).cast("int")
                      .alias("rank"), "feature", "importance")


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return shap_importance_of(shap_values(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK))


def shap_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return shap_by_class_of(shap_values(spark, data_dir))
