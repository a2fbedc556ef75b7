"""Retraining: a candidate replaces the served model only if it does better on the newest games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators import boosting as bst
from rookery.operators import metrics
from rookery.plans import modeling
from rookery.session import list_dirs, publish

COMPARED = "model string, train_rows bigint, test_rows bigint, accuracy double, log_loss double, promoted boolean"


def serve(spark: SparkSession, registry: str, model_path: str, train_rows: int) -> None:
    """Make a saved model the served one by a new record under ``registry``; earlier records and models stay."""
    number = len(list_dirs(spark, f"{registry}/served"))
    publish(spark.createDataFrame([(model_path, train_rows)], "model_path string, train_rows bigint"),
            registry, f"served/{number:09d}")


def served(spark: SparkSession, registry: str) -> tuple[str, int]:
    """Path and number of train rows of the served model; raises without one."""
    records = sorted(list_dirs(spark, f"{registry}/served"))
    if not records:
        raise FileNotFoundError(f"no served model under {registry}")
    return tuple(spark.read.parquet(f"{registry}/served/{records[-1]}").first())


def retrain(spark: SparkSession, snapshots: str, registry: str, out: str) -> DataFrame:
    """Fit a candidate on the newest snapshot, compare it with the served model on that snapshot's test rows, promote the better.

    The served model changes only in the last step, so it stays usable if the run fails before.
    """
    served_path, served_rows = served(spark, registry)
    new = modeling.outcome_model_report(spark, snapshots, out)
    test = new["rows"].filter(F.col("split") == "test")
    old = modeling.score(bst.BoostedModel.load(spark, served_path), test)
    results = []
    for name, scored, rows in (("served", old, served_rows), ("candidate", new["scored"], new["report"]["train_rows"])):
        found = metrics.accuracy(scored).first()
        results.append((name, rows, scored.count(), found.accuracy, metrics.log_loss(scored).first().log_loss))
    better = results[0][4] is not None and results[1][4] < results[0][4]
    if better:
        serve(spark, registry, new["report"]["model_path"], new["report"]["train_rows"])
    return spark.createDataFrame([(*r, better and r[0] == "candidate") for r in results], COMPARED)
