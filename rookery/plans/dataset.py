"""Jobs that prepare the labelled, time-split training data and its baselines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import tables
from rookery.operators import enrich, prepare
from rookery.schemas import LABELLED_COLUMNS


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged games with rating gap, parsed time control, category and ply count."""
    return enrich.enrich_games(tables.staged_games(spark, data_dir), tables.staged_moves(spark, data_dir))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished, rated games with the outcome label and no leakage columns."""
    return prepare.labelled_games(enriched(spark, data_dir))


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled games with ``split`` = train (oldest 85%) or test (newest 15%)."""
    rows = labelled(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return prepare.time_split(rows)


def validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time split with its train rows cut again into fit and valid."""
    return prepare.validation_split(split(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.cleaning_report(tables.staged_games(spark, data_dir), labelled(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.class_distribution(labelled(spark, data_dir))


def majority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.majority_class(split(spark, data_dir))


def baseline_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.baseline_majority(split(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK))


def baseline_higher_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the higher-rated player wins among the newest 15% of games."""
    return prepare.baseline_higher_elo(split(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-split rows with both sides' history columns (all intermediates kept)."""
    return history_of(split(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK))


def history_of(rows: DataFrame) -> DataFrame:
    """Both sides' history columns for given time-split rows."""
    from rookery.operators import history as hist
    # Where the cut falls among equal rows, those before it come first.
    rows = rows.withColumn("_late", (F.col("split") == "test").cast("int"))
    order = [c for c in rows.columns if c != "split"]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return hist.history(rows, order, chunks=max(8, 4 * parts)).drop("_late")


_ID_COLS = ["game_id", "white", "black", "target"]


def points_earned(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(spark, data_dir).select(*_ID_COLS, "white_points", "black_points")


def games_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(spark, data_dir).select(*_ID_COLS, "white_games_prior", "black_games_prior")


def previous_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(spark, data_dir).select(*_ID_COLS, "white_prev_points", "black_prev_points")


def cumulative_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(spark, data_dir).select(*_ID_COLS, "white_cum_points", "black_cum_points")


def smoothed_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(spark, data_dir).select(*_ID_COLS, "white_smoothed_winrate", "black_smoothed_winrate")


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(spark, data_dir).select(*_ID_COLS, "white_recent_form", "black_recent_form")


def first_game_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(spark, data_dir).select(*_ID_COLS, "white_is_first_game", "black_is_first_game")


HISTORY_COLUMNS = ["white_games_prior", "black_games_prior", "white_smoothed_winrate", "black_smoothed_winrate",
                   "white_recent_form", "black_recent_form", "white_is_first_game", "black_is_first_game"]


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, time-split rows with both sides' leakage-free history features."""
    return history(spark, data_dir).select(*LABELLED_COLUMNS, "split", *HISTORY_COLUMNS)


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from rookery.operators import encode
    rows = encode.with_row_features(labelled(spark, data_dir))
    return rows.select("game_id", "abs_elo_diff", "avg_elo", "white_is_higher", "elo_exp_white", "has_increment",
                       "est_total_time", "increment_reliance")


def one_hot_align(spark: SparkSession, data_dir: str) -> DataFrame:
    from rookery.operators import encode
    from rookery.schemas import CATEGORY_FLAGS
    rows = split(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    vocab = encode.category_vocabulary(rows.filter(F.col("split") == "train"))
    return encode.one_hot(rows, vocab).select("game_id", "split", *CATEGORY_FLAGS)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full model rows: history features, row features, dummies and the feature vector."""
    return features_of(split(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK))


def features_of(rows: DataFrame) -> DataFrame:
    """Model rows of given time-split rows."""
    from rookery.operators import encode
    past = history_of(rows).select(*LABELLED_COLUMNS, "split", *HISTORY_COLUMNS)
    return encode.feature_matrix(past.persist(StorageLevel.MEMORY_AND_DISK))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir).select("game_id", "split", "target", "features")


def rating_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the rating formula, in the shape every metric job takes."""
    from rookery.operators import metrics
    return metrics.rating_scorer(split(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK))


def _metric(name):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        from rookery.operators import metrics
        return getattr(metrics, name)(rating_scorer(spark, data_dir))
    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} metric over test games scored by the rating formula."
    return job


accuracy = _metric("accuracy")
macro_f1 = _metric("macro_f1")
log_loss = _metric("log_loss")
confusion_matrix = _metric("confusion_matrix")
draw_recall = _metric("draw_recall")
brier_scores = _metric("brier_scores")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    from rookery.operators import metrics
    return metrics.balanced_weights(split(spark, data_dir))


# Rows drawn for model explanation and the seed of the draw.
EXPLAIN_ROWS = 10_000
EXPLAIN_SEED = 42


def explain_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of test rows with their feature vectors."""
    from rookery.operators import metrics
    test = feature_matrix(spark, data_dir).filter(F.col("split") == "test").select("game_id", "target", "features")
    return metrics.hash_sample(test, EXPLAIN_ROWS, EXPLAIN_SEED, ["game_id", "target", "features"])


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views staged_games and staged_moves, used by the
# tests to check these jobs row for row.
# ---------------------------------------------------------------------------------------

ENRICHED_SQL = """
WITH c AS (SELECT game_id, count(*) AS total_moves FROM staged_moves GROUP BY game_id),
p AS (SELECT *, string_split(time_control, '+') AS parts FROM staged_games),
t AS (
  SELECT p.*,
         CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS INTEGER) END AS base_time,
         CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+')
              THEN TRY_CAST(parts[2] AS INTEGER) END AS increment
  FROM p)
SELECT t.game_id, event, white, black, white_elo, black_elo, result, time_control, opening, eco,
       white_elo - black_elo AS elo_diff, base_time, increment,
       CASE WHEN base_time IS NULL THEN 'Untimed' WHEN base_time < 180 THEN 'Bullet'
            WHEN base_time < 600 THEN 'Blitz' WHEN base_time < 1800 THEN 'Rapid' ELSE 'Classical' END
         AS game_category,
       c.total_moves
FROM t LEFT JOIN c ON t.game_id = c.game_id
"""

LABELLED_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT game_id, event, white, black, white_elo, black_elo, result, time_control, elo_diff, base_time,
       increment, game_category,
       CASE result WHEN '1-0' THEN 0 WHEN '0-1' THEN 1 ELSE 2 END AS target
FROM e
WHERE white_elo IS NOT NULL AND black_elo IS NOT NULL AND result IN ('1-0', '0-1', '1/2-1/2')
"""

SPLIT_SQL = f"""
WITH l AS ({LABELLED_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY game_id, event NULLS FIRST, white NULLS FIRST, black NULLS FIRST,
        white_elo NULLS FIRST, black_elo NULLS FIRST, result NULLS FIRST, time_control NULLS FIRST,
        elo_diff NULLS FIRST, base_time NULLS FIRST, increment NULLS FIRST, game_category NULLS FIRST,
        target NULLS FIRST) AS pos, count(*) OVER () AS n FROM l)
SELECT game_id, event, white, black, white_elo, black_elo, result, time_control, elo_diff, base_time, increment,
       game_category, target, CASE WHEN pos <= floor(0.85 * n) THEN 'train' ELSE 'test' END AS split
FROM r
"""

CLEANING_REPORT_SQL = f"""
WITH l AS ({LABELLED_SQL})
SELECT (SELECT count(*) FROM staged_games) AS initial_rows, (SELECT count(*) FROM l) AS kept_rows,
       (SELECT count(*) FROM staged_games) - (SELECT count(*) FROM l) AS dropped_rows,
       100.0 * ((SELECT count(*) FROM staged_games) - (SELECT count(*) FROM l))
         / nullif((SELECT count(*) FROM staged_games), 0) AS dropped_pct
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH l AS ({LABELLED_SQL})
SELECT target, min(result) AS result, count(*) AS games, count(*) / sum(count(*)) OVER () AS share
FROM l GROUP BY target
"""

MAJORITY_CLASS_SQL = f"""
WITH s AS ({SPLIT_SQL}), c AS (SELECT target, count(*) AS n FROM s WHERE split = 'train' GROUP BY target)
SELECT (SELECT count(*) FROM s WHERE split = 'train') AS train_rows,
       (SELECT target FROM c ORDER BY n DESC, target LIMIT 1) AS majority_class
"""

BASELINE_MAJORITY_SQL = f"""
WITH s AS ({SPLIT_SQL}), c AS (SELECT target, count(*) AS n FROM s WHERE split = 'train' GROUP BY target),
m AS (SELECT target AS c FROM c ORDER BY n DESC, target LIMIT 1)
SELECT count(*) AS test_rows, count(*) FILTER (WHERE target = (SELECT c FROM m)) AS correct,
       count(*) FILTER (WHERE target = (SELECT c FROM m)) / nullif(count(*), 0) AS accuracy
FROM s WHERE split = 'test'
"""

BASELINE_HIGHER_ELO_SQL = f"""
WITH s AS ({SPLIT_SQL}), c AS (SELECT target, count(*) AS n FROM s WHERE split = 'train' GROUP BY target),
m AS (SELECT target AS c FROM c ORDER BY n DESC, target LIMIT 1),
p AS (SELECT target, CASE WHEN white_elo > black_elo THEN 0 WHEN white_elo < black_elo THEN 1
                          ELSE (SELECT c FROM m) END AS pred FROM s WHERE split = 'test')
SELECT count(*) AS test_rows, count(*) FILTER (WHERE pred = target) AS correct,
       count(*) FILTER (WHERE pred = target) / nullif(count(*), 0) AS accuracy
FROM p
"""

ROW_FEATURES_SQL = f"""
WITH l AS ({LABELLED_SQL})
SELECT game_id, abs(elo_diff) AS abs_elo_diff, (white_elo + black_elo) / 2.0 AS avg_elo,
       CASE WHEN white_elo > black_elo THEN 1 ELSE 0 END AS white_is_higher,
       1.0 / (1.0 + pow(10.0, (black_elo - white_elo) / 400.0)) AS elo_exp_white,
       CASE WHEN increment > 0 THEN 1 ELSE 0 END AS has_increment,
       CAST(base_time AS BIGINT) + 40 * CAST(increment AS BIGINT) AS est_total_time,
       40.0 * increment / nullif(base_time + 1, 0) AS increment_reliance
FROM l
"""

_SIDE_SQL = f"""
WITH s AS ({SPLIT_SQL}),
p AS (SELECT *, CASE target WHEN 0 THEN 1.0 WHEN 1 THEN 0.0 ELSE 0.5 END AS white_points,
             1.0 - CASE target WHEN 0 THEN 1.0 WHEN 1 THEN 0.0 ELSE 0.5 END AS black_points FROM s),
o AS (SELECT *, row_number() OVER (ORDER BY game_id, event NULLS FIRST, white NULLS FIRST, black NULLS FIRST,
        white_elo NULLS FIRST, black_elo NULLS FIRST, result NULLS FIRST, time_control NULLS FIRST,
        elo_diff NULLS FIRST, base_time NULLS FIRST, increment NULLS FIRST, game_category NULLS FIRST,
        target NULLS FIRST) AS t FROM p),
h AS (SELECT *,
        row_number() OVER (PARTITION BY white ORDER BY t) - 1 AS white_games_prior,
        row_number() OVER (PARTITION BY black ORDER BY t) - 1 AS black_games_prior,
        coalesce(sum(white_points) OVER (PARTITION BY white ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING
                 AND 1 PRECEDING), 0) AS white_cum_points,
        coalesce(sum(black_points) OVER (PARTITION BY black ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING
                 AND 1 PRECEDING), 0) AS black_cum_points,
        lag(white_points) OVER (PARTITION BY white ORDER BY t) AS white_prev_points,
        lag(black_points) OVER (PARTITION BY black ORDER BY t) AS black_prev_points
      FROM o)
"""

POINTS_EARNED_SQL = _SIDE_SQL + "SELECT game_id, white, black, target, white_points, black_points FROM h"
GAMES_PRIOR_SQL = _SIDE_SQL + "SELECT game_id, white, black, target, white_games_prior, black_games_prior FROM h"
CUMULATIVE_POINTS_SQL = _SIDE_SQL + "SELECT game_id, white, black, target, white_cum_points, black_cum_points FROM h"
PREVIOUS_POINTS_SQL = _SIDE_SQL + "SELECT game_id, white, black, target, white_prev_points, black_prev_points FROM h"
SMOOTHED_WINRATE_SQL = _SIDE_SQL + """SELECT game_id, white, black, target,
  (white_cum_points + 10.0) / (white_games_prior + 20) AS white_smoothed_winrate,
  (black_cum_points + 10.0) / (black_games_prior + 20) AS black_smoothed_winrate FROM h"""
FIRST_GAME_FLAG_SQL = _SIDE_SQL + """SELECT game_id, white, black, target,
  CASE WHEN white_games_prior = 0 THEN 1 ELSE 0 END AS white_is_first_game,
  CASE WHEN black_games_prior = 0 THEN 1 ELSE 0 END AS black_is_first_game FROM h"""

RATING_SCORER_SQL = f"""
WITH s AS ({SPLIT_SQL}),
d AS (SELECT coalesce(avg(CASE WHEN target = 2 THEN 1.0 ELSE 0.0 END), 0.0) AS d FROM s WHERE split = 'train'),
e AS (SELECT game_id, target, 1.0 / (1.0 + pow(10.0, (black_elo - white_elo) / 400.0)) AS e FROM s
      WHERE split = 'test'),
p AS (SELECT game_id, target, (1 - d) * e AS p_white, (1 - d) * (1 - e) AS p_black, d AS p_draw FROM e, d)
SELECT game_id, target,
       CASE WHEN p_white >= p_black AND p_white >= p_draw THEN 0 WHEN p_black >= p_draw THEN 1 ELSE 2 END
         AS prediction, p_white, p_black, p_draw
FROM p
"""

ACCURACY_SQL = f"""
WITH r AS ({RATING_SCORER_SQL})
SELECT count(*) AS rows, count(*) FILTER (WHERE prediction = target) AS correct,
       count(*) FILTER (WHERE prediction = target) / nullif(count(*), 0) AS accuracy FROM r
"""

LOG_LOSS_SQL = f"""
WITH r AS ({RATING_SCORER_SQL})
SELECT count(*) AS rows,
       avg(-ln(least(greatest(CASE target WHEN 0 THEN p_white WHEN 1 THEN p_black ELSE p_draw END, 1e-15),
                     1 - 1e-15))) AS log_loss FROM r
"""

CONFUSION_MATRIX_SQL = f"""
WITH r AS ({RATING_SCORER_SQL}), a AS (SELECT * FROM (VALUES (0), (1), (2)) v(actual))
SELECT a.actual,
       count(*) FILTER (WHERE r.prediction = 0) AS pred_0,
       count(*) FILTER (WHERE r.prediction = 1) AS pred_1,
       count(*) FILTER (WHERE r.prediction = 2) AS pred_2
FROM a LEFT JOIN r ON r.target = a.actual GROUP BY a.actual
"""

DRAW_RECALL_SQL = f"""
WITH r AS ({RATING_SCORER_SQL})
SELECT count(*) FILTER (WHERE target = 2) AS draws,
       count(*) FILTER (WHERE target = 2 AND prediction = 2) AS draws_found,
       coalesce(count(*) FILTER (WHERE target = 2 AND prediction = 2)
                / nullif(count(*) FILTER (WHERE target = 2), 0), 0.0) AS draw_recall,
       count(*) FILTER (WHERE prediction = 2) AS draws_predicted
FROM r
"""

BRIER_SCORES_SQL = f"""
WITH r AS ({RATING_SCORER_SQL})
SELECT count(*) AS rows,
       avg(pow(p_white - CASE WHEN target = 0 THEN 1.0 ELSE 0.0 END, 2)) AS brier_white,
       avg(pow(p_black - CASE WHEN target = 1 THEN 1.0 ELSE 0.0 END, 2)) AS brier_black
FROM r
"""

MACRO_F1_SQL = f"""
WITH r AS ({RATING_SCORER_SQL}),
c AS (SELECT target AS k FROM r UNION SELECT prediction FROM r),
f AS (SELECT k, count(*) FILTER (WHERE r.target = k AND r.prediction = k) AS tp,
             count(*) FILTER (WHERE r.target = k) AS act, count(*) FILTER (WHERE r.prediction = k) AS pred
      FROM c, r GROUP BY k)
SELECT CAST(count(*) AS INTEGER) AS classes,
       avg(CASE WHEN act + pred > 0 THEN 2.0 * tp / (act + pred) ELSE 0.0 END) AS macro_f1
FROM f
"""

BALANCED_WEIGHTS_SQL = f"""
WITH s AS ({SPLIT_SQL}), t AS (SELECT * FROM s WHERE split = 'train'),
c AS (SELECT target, count(*) AS n_t FROM t GROUP BY target)
SELECT t.game_id, t.target,
       (SELECT count(*) FROM t) / ((SELECT count(*) FROM c) * c.n_t) AS weight
FROM t JOIN c ON t.target = c.target
"""
