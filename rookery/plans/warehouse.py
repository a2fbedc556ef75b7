"""Star-schema jobs over the staged tables: build, publish, check, query and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import tables
from rookery.operators import audit, enrich, star, warehouse
from rookery.schemas import ENRICHED_COLUMNS
from rookery.session import work_folder
from rookery.sources import snapshot


def star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Enriched games and the star tables; those that need no ply counts don't read the moves."""
    games = tables.staged_games(spark, data_dir)
    moves = tables.staged_moves(spark, data_dir)
    enriched = enrich.enrich_games(games, moves)
    return {
        "enriched": enriched,
        "dim_player": star.dim_player(enriched),
        "dim_opening": star.dim_opening(enriched),
        "fact_game": star.fact_game(enriched),
        "fact_moves": moves,
    }


def publish_star(spark: SparkSession, data_dir: str, out: str, snapshot_root: str, ts=None) -> dict[str, str]:
    """Write dim_player, dim_opening, fact_game and fact_moves as new folders of ``out``, and a new snapshot."""
    t = star_tables(spark, data_dir)
    paths = {}
    for name in ("dim_player", "dim_opening", "fact_game", "fact_moves"):
        paths[name] = f"{out.rstrip('/')}/{name}"
        t[name].write.parquet(paths[name])
    paths["snapshot"] = snapshot.write_snapshot(t["enriched"], snapshot_root, ts)
    return paths


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the star schema and a feature snapshot; return the game fact as written."""
    root = work_folder(spark, "warehouse")
    paths = publish_star(spark, data_dir, f"{root}/processed", f"{root}/analytics")
    return spark.read.parquet(paths["fact_game"])


def dim_player(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_player(tables.staged_games(spark, data_dir))


def dim_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_opening(tables.staged_games(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = star_tables(spark, data_dir)
    return star.star_join(t["fact_game"], t["dim_player"], t["dim_opening"])


def opening_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.opening_outcomes(star_join(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.category_counts(star_tables(spark, data_dir)["fact_game"])


def elo_diff_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.equal_width_histogram(star_tables(spark, data_dir)["enriched"], "elo_diff", 50)


def duplicate_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.duplicate_openings(star.dim_opening(tables.staged_games(spark, data_dir)))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.check_constraints(star_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = star_tables(spark, data_dir)
    return warehouse.check_foreign_keys(t["fact_game"], t["dim_player"], t["dim_opening"])


def audit_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the written star tables and check the newest snapshot has the enriched columns."""
    root = work_folder(spark, "warehouse")
    paths = publish_star(spark, data_dir, f"{root}/processed", f"{root}/analytics")
    snap = snapshot.latest_snapshot(spark, f"{root}/analytics")
    missing = [c for c in ENRICHED_COLUMNS if c not in snap.columns]
    if missing:
        raise ValueError(f"snapshot lacks columns {missing}")
    read = {n: spark.read.parquet(paths[n]) for n in ("fact_game", "dim_player", "dim_opening")}
    return audit.audit_star(read["fact_game"], read["dim_player"], read["dim_opening"])


# Reference SQL (DuckDB dialect) over views staged_games and staged_moves, used by the tests.

def _enriched_sql() -> str:
    from rookery.plans.dataset import ENRICHED_SQL
    return ENRICHED_SQL


STAR_JOIN_SQL = f"""
WITH e AS ({_enriched_sql()})
SELECT game_id, white, black, eco, opening, white_elo, black_elo, elo_diff, result, game_category, total_moves
FROM e
"""

OPENING_OUTCOMES_SQL = """
SELECT eco, opening, count(*) AS games,
       count(*) FILTER (WHERE result = '1-0') AS white_wins, count(*) FILTER (WHERE result = '0-1') AS black_wins,
       count(*) FILTER (WHERE result = '1/2-1/2') AS draws,
       count(*) FILTER (WHERE result NOT IN ('1-0', '0-1', '1/2-1/2')) AS unfinished,
       (count(*) FILTER (WHERE result = '1-0') + 0.5 * count(*) FILTER (WHERE result = '1/2-1/2'))
         / nullif(count(*) FILTER (WHERE result IN ('1-0', '0-1', '1/2-1/2')), 0) AS white_score
FROM staged_games GROUP BY eco, opening
"""

CATEGORY_COUNTS_SQL = f"""
WITH e AS ({_enriched_sql()})
SELECT game_category, count(*) AS games FROM e GROUP BY game_category ORDER BY games DESC, game_category NULLS FIRST
"""

ELO_DIFF_HISTOGRAM_SQL = f"""
WITH e AS ({_enriched_sql()}), v AS (SELECT CAST(elo_diff AS DOUBLE) AS v FROM e WHERE elo_diff IS NOT NULL),
s AS (SELECT min(v) AS m, max(v) AS mx FROM v),
b AS (SELECT CAST(i AS INTEGER) AS bin,
             CASE WHEN mx = m THEN m - 0.5 + i / 50.0 ELSE m + i * (mx - m) / 50.0 END AS lower,
             CASE WHEN mx = m THEN m - 0.5 + (i + 1) / 50.0 ELSE m + (i + 1) * (mx - m) / 50.0 END AS upper
      FROM s, range(50) r(i) WHERE m IS NOT NULL)
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE v.v >= b.lower AND (v.v < b.upper OR (b.bin = 49 AND v.v <= b.upper)))
         AS games
FROM b
"""


def game_length_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plies per game by speed category and result, to spot truncated or padded imports.

    One row per (game_category, result) over the enriched games: games, games
    with moves, and the mean, least and greatest ply count of games with moves.
    """
    enriched = star_tables(spark, data_dir)["enriched"]
    return (enriched.groupBy("game_category", "result")
            .agg(F.count(F.lit(1)).alias("games"), F.count("total_moves").alias("games_with_moves"),
                 F.avg("total_moves").alias("mean_plies"), F.min("total_moves").alias("min_plies"),
                 F.max("total_moves").alias("max_plies")))


GAME_LENGTH_BY_CATEGORY_SQL = f"""
WITH e AS ({_enriched_sql()})
SELECT game_category, result, count(*) AS games, count(total_moves) AS games_with_moves,
       avg(total_moves) AS mean_plies, min(total_moves) AS min_plies, max(total_moves) AS max_plies
FROM e GROUP BY game_category, result
"""
