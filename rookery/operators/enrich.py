"""Enrichment of staged games: rating gap, parsed time control, category, ply count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions import features as feat
from rookery.functions import timecontrol as tc
from rookery.schemas import ENRICHED_COLUMNS, GAME_COLUMNS


def move_counts(moves: DataFrame) -> DataFrame:
    """Plies per game (every row counts, repeated rows too)."""
    return moves.groupBy("game_id").agg(F.count(F.lit(1)).alias("total_moves"))


def with_game_columns(games: DataFrame) -> DataFrame:
    """Add elo_diff, base_time, increment and game_category to a games table."""
    base = tc.base_time(F.col("time_control"))
    return (games
            .withColumn("elo_diff", feat.elo_diff(F.col("white_elo"), F.col("black_elo")))
            .withColumn("base_time", base)
            .withColumn("increment", tc.increment(F.col("time_control")))
            .withColumn("game_category", tc.game_category(F.col("base_time"))))


def enrich_games(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Every staged game row with its derived columns and ply count.

    The count is aggregated before the join (partial aggregation on the map
    side, then one shuffle on game_id), so the join sees one row per game.  A
    game without moves gets a null count; moves of unknown games are ignored.
    """
    counts = move_counts(moves.select("game_id"))
    out = with_game_columns(games.select(*GAME_COLUMNS)).join(counts, "game_id", "left")
    return out.select(*ENRICHED_COLUMNS)
