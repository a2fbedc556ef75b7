"""Model inputs: row features, category dummies and the ordered feature vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions import features as feat
from rookery.schemas import CATEGORY_FLAGS, FEATURES

FLAG_CATEGORIES = [c.split("_", 2)[2] for c in CATEGORY_FLAGS]


def row_feature_columns() -> dict[str, Column]:
    w, b = F.col("white_elo"), F.col("black_elo")
    base, inc = F.col("base_time"), F.col("increment")
    return {
        "abs_elo_diff": feat.abs_elo_diff(F.col("elo_diff")).cast("long"),
        "avg_elo": feat.avg_elo(w, b),
        "white_is_higher": feat.white_is_higher(w, b),
        "elo_exp_white": feat.elo_expectation(w, b),
        "has_increment": feat.has_increment(inc),
        "est_total_time": feat.est_total_time(base.cast("long"), inc.cast("long")),
        "increment_reliance": feat.increment_reliance(base, inc),
    }


def with_row_features(df: DataFrame) -> DataFrame:
    return df.withColumns(row_feature_columns())


def category_vocabulary(train: DataFrame, col: str = "game_category") -> list[str]:
    """Sorted distinct categories of the training rows (a handful of values)."""
    return sorted(r[0] for r in train.select(col).filter(F.col(col).isNotNull()).distinct().collect())


def one_hot(df: DataFrame, vocabulary: list[str], col: str = "game_category") -> DataFrame:
    """Flags for the model's categories from a training vocabulary.

    The vocabulary's first value gets no flag (it is the baseline level); a
    category missing from the vocabulary sets no flag, so train and test rows
    share one layout whatever the test rows contain.
    """
    flagged = set(vocabulary[1:])
    return df.withColumns({
        f"game_category_{c}": (F.when(F.col(col) == c, 1).otherwise(0) if c in flagged else F.lit(0))
        for c in FLAG_CATEGORIES})


def feature_vector(names: list[str] = FEATURES) -> Column:
    """The named columns as ``array<double>``, null as NaN."""
    return F.array(*[F.coalesce(F.col(n).cast("double"), F.lit(float("nan"))) for n in names])


def feature_matrix(history_rows: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """Rows of the history features with row features, dummies and the 22-value vector."""
    if vocabulary is None:
        vocabulary = category_vocabulary(history_rows.filter(F.col("split") == "train"))
    rows = one_hot(with_row_features(history_rows), vocabulary)
    return rows.withColumn("features", feature_vector())
