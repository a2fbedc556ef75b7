"""Repair of dirty staged tables into star tables that a warehouse accepts."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import tables
from rookery.operators import enrich, star, warehouse
from rookery.schemas import GAME_COLUMNS
from rookery.session import work_folder

log = logging.getLogger(__name__)


def _too_long(limit: int, *names: str) -> Column:
    """Whether one of the texts is missing or has over ``limit`` characters."""
    found = F.lit(False)
    for name in names:
        found = found | F.col(name).isNull() | (F.char_length(name) > limit)
    return found


def review_games(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Distinct games, enriched from distinct moves, with the first ``reason`` for which a warehouse refuses them.

    Reasons: ``game_id`` (missing, or shared by different games), ``player``, ``opening`` and ``result``
    (missing or too long) and ``range`` (a measure beyond 32 bits); null for games that can be loaded.
    """
    distinct = games.select(*GAME_COLUMNS).distinct()
    sharing = distinct.groupBy("game_id").agg(F.count(F.lit(1)).alias("sharing"))
    rows = enrich.enrich_games(distinct, moves.distinct()).join(sharing, "game_id", "left")
    beyond = F.lit(False)
    for name in ("white_elo", "black_elo", "elo_diff", "total_moves"):
        beyond = beyond | F.coalesce(~F.col(name).between(warehouse.INT_MIN, warehouse.INT_MAX), F.lit(False))
    reason = (F.when(F.col("game_id").isNull() | (F.col("sharing") > 1), "game_id")
              .when(_too_long(255, "white", "black"), "player")
              .when(_too_long(10, "eco") | _too_long(255, "opening"), "opening")
              .when(F.char_length("result") > 20, "result")
              .when(beyond, "range"))
    return rows.withColumn("reason", reason).drop("sharing")


def write_ready_star(games: DataFrame, moves: DataFrame, out: str) -> DataFrame:
    """Write ``dim_player``, ``dim_opening``, ``fact_game`` and ``quarantine`` under the new folder ``out``.

    The written star tables are read back and checked against the warehouse's rules; a broken rule
    raises.  Returns every distinct game as in the fact, with its reason.
    """
    spark = games.sparkSession
    review_games(games, moves).write.parquet(f"{out}/reviewed")
    reviewed = spark.read.parquet(f"{out}/reviewed")
    good = reviewed.filter(F.col("reason").isNull())
    parts = {"dim_player": star.dim_player(good), "dim_opening": star.dim_opening(good), "fact_game": star.fact_game(good)}
    for name, rows in parts.items():
        rows.write.parquet(f"{out}/{name}")
    reviewed.filter(F.col("reason").isNotNull()).select(*GAME_COLUMNS, "reason").write.parquet(f"{out}/quarantine")
    written = {name: spark.read.parquet(f"{out}/{name}") for name in parts}
    broken = [r.asDict() for r in warehouse.check_constraints(written).collect()
              + warehouse.check_foreign_keys(written["fact_game"], written["dim_player"], written["dim_opening"]).collect()
              if not r.passed]
    if broken:
        raise ValueError(f"the star tables under {out} break warehouse rules: {broken}")
    log.info("star tables ready to load under %s", out)
    return star.fact_game(reviewed, "reason")


def load_ready_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the staged tables into a star that can be loaded; returns all games with the reasons of those set aside."""
    return write_ready_star(tables.staged_games(spark, data_dir), tables.staged_moves(spark, data_dir),
                            work_folder(spark, "ready-star"))
