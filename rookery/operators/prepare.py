"""Dataset preparation for the outcome model: cleaning, labels, time split, baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.operators.ordered import ordered_cut
from rookery.schemas import LABELLED_COLUMNS

# Results of finished games and their class labels: white win, black win, draw.
RESULT_LABELS = {"1-0": 0, "0-1": 1, "1/2-1/2": 2}
# Columns known only after the game or not used by the model.
LEAKAGE_COLUMNS = ["total_moves", "opening", "eco"]
TRAIN_FRACTION = 0.85


def encode_target(result):
    expr = None
    for text, label in RESULT_LABELS.items():
        expr = (F.when(result == text, label) if expr is None else expr.when(result == text, label))
    return expr


def labelled_games(enriched: DataFrame) -> DataFrame:
    """Finished games with both ratings, leakage columns dropped, outcome labelled."""
    kept = enriched.filter(F.col("white_elo").isNotNull() & F.col("black_elo").isNotNull()
                           & F.col("result").isin(list(RESULT_LABELS)))
    kept = kept.drop(*[c for c in LEAKAGE_COLUMNS if c in enriched.columns])
    return kept.withColumn("target", encode_target(F.col("result")).cast("int")).select(*LABELLED_COLUMNS)


def cleaning_report(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows before and after cleaning, from one aggregate over both inputs."""
    both = (raw.select(F.lit(1).alias("r"), F.lit(0).alias("c"))
            .unionByName(clean.select(F.lit(0).alias("r"), F.lit(1).alias("c"))))
    out = both.agg(F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("initial_rows"),
                   F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("kept_rows"))
    return out.select(
        "initial_rows", "kept_rows",
        (F.col("initial_rows") - F.col("kept_rows")).alias("dropped_rows"),
        F.try_divide(F.lit(100.0) * (F.col("initial_rows") - F.col("kept_rows")), F.col("initial_rows"))
        .alias("dropped_pct"))


def time_split(labelled: DataFrame, frac: float = TRAIN_FRACTION) -> DataFrame:
    """Oldest ``floor(frac * n)`` rows by game_id (ties by the other columns) train, the rest test."""
    ties = [c for c in labelled.columns if c != "game_id"]
    return ordered_cut(labelled, "game_id", ties, frac, "train", "test")


def validation_split(split: DataFrame, frac: float = TRAIN_FRACTION) -> DataFrame:
    """Cut the train rows again by time into 'fit' and 'valid'; test rows stay 'test'."""
    train = split.filter(F.col("split") == "train").drop("split")
    ties = [c for c in train.columns if c != "game_id"]
    cut = ordered_cut(train, "game_id", ties, frac, "fit", "valid")
    return cut.unionByName(split.filter(F.col("split") == "test"))


def class_distribution(labelled: DataFrame) -> DataFrame:
    counts = labelled.groupBy("target").agg(F.count(F.lit(1)).alias("games"), F.min("result").alias("result"))
    # At most three rows remain, so the total is a window over the aggregate.
    total = F.sum("games").over(Window.partitionBy())
    return counts.select(F.col("target").cast("int"), "result", "games",
                         (F.col("games") / total).alias("share"))


def majority_class(split: DataFrame) -> DataFrame:
    """Most frequent training label, the smallest on a tie; null without train rows."""
    train = split.filter(F.col("split") == "train")
    counts = train.groupBy("target").agg(F.count(F.lit(1)).alias("c"))
    return counts.agg(F.sum("c").alias("train_rows"),
                      F.min_by("target", F.struct(-F.col("c"), F.col("target"))).alias("majority_class")) \
        .select(F.coalesce(F.col("train_rows"), F.lit(0)).cast("long").alias("train_rows"),
                F.col("majority_class").cast("int"))


def _accuracy_row(scored: DataFrame, prediction) -> DataFrame:
    return scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.count_if(prediction == F.col("target")).alias("correct")) \
        .select(F.col("test_rows").cast("long"), F.col("correct").cast("long"),
                F.try_divide(F.col("correct").cast("double"), F.col("test_rows")).alias("accuracy"))


def majority_label(split: DataFrame) -> int | None:
    """The majority training label as a Python value (one aggregate row)."""
    return majority_class(split).first()["majority_class"]


def baseline_majority(split: DataFrame, majority: int | None = None) -> DataFrame:
    """Test accuracy of always predicting the training majority class."""
    c = majority_label(split) if majority is None else majority
    test = split.filter(F.col("split") == "test")
    return _accuracy_row(test, F.lit(c).cast("int"))


def baseline_higher_elo(split: DataFrame, majority: int | None = None) -> DataFrame:
    """Test accuracy of 'the higher rating wins'; equal ratings predict the majority class."""
    c = majority_label(split) if majority is None else majority
    test = split.filter(F.col("split") == "test")
    pred = (F.when(F.col("white_elo") > F.col("black_elo"), 0)
            .when(F.col("white_elo") < F.col("black_elo"), 1)
            .otherwise(F.lit(c).cast("int")))
    return _accuracy_row(test, pred)
