"""Metrics over scored rows ``(target, prediction, p_white, p_black, p_draw)``.

Each metric is one aggregate over the rows (or over the at most nine cells of
the confusion table), so it runs as a partial aggregate on every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROB_COLUMNS = ["p_white", "p_black", "p_draw"]
CLASSES = [0, 1, 2]
EPS = 1e-15


def prob_of_target():
    t = F.col("target")
    return F.when(t == 0, F.col("p_white")).when(t == 1, F.col("p_black")).when(t == 2, F.col("p_draw"))


def accuracy(scored: DataFrame) -> DataFrame:
    return (scored.agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(F.col("prediction") == F.col("target")).alias("correct"))
            .select(F.col("rows").cast("long"), F.col("correct").cast("long"),
                    F.try_divide(F.col("correct").cast("double"), F.col("rows")).alias("accuracy")))


def log_loss(scored: DataFrame) -> DataFrame:
    p = F.least(F.greatest(prob_of_target(), F.lit(EPS)), F.lit(1.0 - EPS))
    return scored.agg(F.count(F.lit(1)).cast("long").alias("rows"), F.avg(-F.log(p)).alias("log_loss"))


def confusion_cells(scored: DataFrame) -> DataFrame:
    return scored.groupBy("target", "prediction").agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Rows actual 0..2, columns pred_0..pred_2, zero-filled."""
    cells = confusion_cells(scored)
    wide = cells.groupBy("target").pivot("prediction", CLASSES).agg(F.sum("n"))
    actual = scored.sparkSession.range(3).select(F.col("id").cast("int").alias("target"))
    out = actual.join(wide, "target", "left")
    return out.select(F.col("target").cast("int").alias("actual"),
                      *[F.coalesce(F.col(str(c)), F.lit(0)).cast("long").alias(f"pred_{c}") for c in CLASSES]) \
        .orderBy("actual")


def macro_f1(scored: DataFrame) -> DataFrame:
    """Unweighted mean F1 over every class seen as a target or a prediction (0 when undefined)."""
    cells = confusion_cells(scored)
    per_class = cells.select(F.explode(F.array(
        F.struct(F.col("target").alias("c"), F.col("n").alias("act"), F.lit(0).cast("long").alias("pred"),
                 F.when(F.col("target") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp")),
        F.struct(F.col("prediction").alias("c"), F.lit(0).cast("long").alias("act"), F.col("n").alias("pred"),
                 F.lit(0).cast("long").alias("tp")))).alias("x")).select("x.*")
    sums = per_class.groupBy("c").agg(F.sum("act").alias("act"), F.sum("pred").alias("pred"), F.sum("tp").alias("tp"))
    f1 = F.when(F.col("act") + F.col("pred") > 0, 2.0 * F.col("tp") / (F.col("act") + F.col("pred"))).otherwise(0.0)
    return (sums.agg(F.count(F.lit(1)).cast("int").alias("classes"), F.avg(f1).alias("macro_f1"))
            .select("classes", F.coalesce(F.col("macro_f1"), F.lit(0.0)).alias("macro_f1")))


def draw_recall(scored: DataFrame) -> DataFrame:
    t, p = F.col("target"), F.col("prediction")
    out = scored.agg(F.count_if(t == 2).alias("draws"), F.count_if((t == 2) & (p == 2)).alias("draws_found"),
                     F.count_if(p == 2).alias("draws_predicted"))
    return out.select(F.col("draws").cast("long"), F.col("draws_found").cast("long"),
                      F.coalesce(F.try_divide(F.col("draws_found").cast("double"), F.col("draws")), F.lit(0.0))
                      .alias("draw_recall"),
                      F.col("draws_predicted").cast("long"))


def brier_scores(scored: DataFrame) -> DataFrame:
    t = F.col("target")
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg(F.pow(F.col("p_white") - F.when(t == 0, 1.0).otherwise(0.0), 2)).alias("brier_white"),
        F.avg(F.pow(F.col("p_black") - F.when(t == 1, 1.0).otherwise(0.0), 2)).alias("brier_black"))


def argmax3(a, b, c):
    """Index of the largest of three columns, the smaller index on a tie."""
    return F.when((a >= b) & (a >= c), 0).when(b >= c, 1).otherwise(2)


def rating_scorer(split: DataFrame) -> DataFrame:
    """Score test rows with the rating formula: draw share d from train, the rest split by Elo expectation."""
    train = split.filter(F.col("split") == "train")
    d = train.agg(F.coalesce(F.avg(F.when(F.col("target") == 2, 1.0).otherwise(0.0)), F.lit(0.0))).first()[0]
    e = F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (F.col("black_elo") - F.col("white_elo")) / F.lit(400.0)))
    scored = split.filter(F.col("split") == "test").select(
        "game_id", "target", (F.lit(1.0 - d) * e).alias("p_white"), (F.lit(1.0 - d) * (F.lit(1.0) - e)).alias("p_black"),
        F.lit(float(d)).alias("p_draw"))
    return scored.select("game_id", "target",
                         argmax3(F.col("p_white"), F.col("p_black"), F.col("p_draw")).alias("prediction"),
                         *PROB_COLUMNS)


def balanced_weights(split: DataFrame) -> DataFrame:
    """Row weight n / (k * n_t) for train rows, so every present class weighs n / k in total."""
    train = split.filter(F.col("split") == "train").select("game_id", "target")
    counts = train.groupBy("target").agg(F.count(F.lit(1)).alias("n_t"))
    # At most three classes: the class table is joined back as a broadcast.
    whole = Window.partitionBy()
    counts = counts.select("target", "n_t", F.sum("n_t").over(whole).alias("n"), F.count(F.lit(1)).over(whole).alias("k"))
    return (train.join(F.broadcast(counts), "target")
            .select("game_id", F.col("target").cast("int"),
                    (F.col("n") / (F.col("k") * F.col("n_t"))).alias("weight")))


def hash_sample(df: DataFrame, n: int, seed: int, cols: list[str]) -> DataFrame:
    """A repeatable sample of exactly min(n, rows) rows without replacement.

    Rows are ranked by a seeded hash of their content and the first ``n`` kept:
    a top-k, so each task keeps only ``n`` candidates, and the result does not
    depend on partitioning.  Identical rows are interchangeable.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return df.withColumn("_h", key).orderBy("_h", *cols).limit(n).drop("_h")
