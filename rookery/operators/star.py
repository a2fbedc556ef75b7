"""Star schema: player and opening dimensions, the game fact and queries over them.

Keys are hashes of the names (see ``rookery.functions.keys``), so the fact
table computes its foreign keys in place instead of joining the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.keys import opening_key, player_key

FACT_COLUMNS = ["game_id", "white_player_id", "black_player_id", "opening_id", "white_elo", "black_elo",
                "elo_diff", "result", "game_category", "total_moves"]


def dim_player(games: DataFrame) -> DataFrame:
    """Every distinct white or black name (exact comparison) with its key.

    Both sides come from one scan (an explode of the pair); the distinct is a
    partial aggregate per task followed by one shuffle on the name.
    """
    names = games.select(F.explode(F.array("white", "black")).alias("username")).distinct()
    return names.select("username", player_key(F.col("username")).alias("player_id"))


def dim_opening(games: DataFrame) -> DataFrame:
    """Every distinct (eco, opening) pair with its key."""
    pairs = games.select("eco", "opening").distinct()
    return pairs.select("eco", "opening", opening_key(F.col("eco"), F.col("opening")).alias("opening_id"))


def fact_game(enriched: DataFrame, *more: str) -> DataFrame:
    """One row per enriched game with hashed player and opening keys, and the columns named in ``more``."""
    return enriched.select(
        "game_id",
        player_key(F.col("white")).alias("white_player_id"),
        player_key(F.col("black")).alias("black_player_id"),
        opening_key(F.col("eco"), F.col("opening")).alias("opening_id"),
        "white_elo", "black_elo", "elo_diff", "result", "game_category", "total_moves", *more)


def star_join(fact: DataFrame, players: DataFrame, openings: DataFrame) -> DataFrame:
    """Resolve the fact's keys back to names and opening (null when a key has no row).

    The dimensions are joined on their keys; AQE turns a join into a broadcast
    only after measuring the dimension, so a large player table stays a
    sort-merge join.
    """
    white = players.select(F.col("player_id").alias("white_player_id"), F.col("username").alias("white"))
    black = players.select(F.col("player_id").alias("black_player_id"), F.col("username").alias("black"))
    op = openings.select("opening_id", "eco", "opening")
    out = (fact.join(white, "white_player_id", "left")
           .join(black, "black_player_id", "left")
           .join(op, "opening_id", "left"))
    return out.select("game_id", "white", "black", "eco", "opening", "white_elo", "black_elo", "elo_diff",
                      "result", "game_category", "total_moves")


def opening_outcomes(rows: DataFrame) -> DataFrame:
    """Games, wins for each side, draws, unfinished and White's score per (eco, opening)."""
    res = F.col("result")
    out = rows.groupBy("eco", "opening").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(res == "1-0").alias("white_wins"),
        F.count_if(res == "0-1").alias("black_wins"),
        F.count_if(res == "1/2-1/2").alias("draws"))
    decided = F.col("white_wins") + F.col("black_wins") + F.col("draws")
    return out.select("eco", "opening", "games", "white_wins", "black_wins", "draws",
                      (F.col("games") - decided).alias("unfinished"),
                      F.when(decided > 0, (F.col("white_wins") + F.lit(0.5) * F.col("draws")) / decided)
                      .alias("white_score"))


def category_counts(fact: DataFrame) -> DataFrame:
    """Games per speed category (null is a category), most frequent first."""
    return (fact.groupBy("game_category").agg(F.count(F.lit(1)).alias("games"))
            .orderBy(F.col("games").desc(), F.col("game_category").asc_nulls_first()))


def duplicate_openings(openings: DataFrame) -> DataFrame:
    """Opening names filed under more than one ECO code, with the number of codes."""
    codes = F.count(F.lit(1)).over(Window.partitionBy("opening"))
    return (openings.select("opening", "eco", "opening_id", codes.alias("codes"))
            .filter(F.col("codes") > 1))


def equal_width_histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of a numeric column from its min to its max.

    Bin i holds e_i <= v < e_(i+1); the last bin also holds the maximum.  When
    all values are equal the edges are centred on that value.  Every bin is
    listed, empty ones with 0.  Min and max come from one aggregate; the bin of
    each value is computed in place and counted with a partial aggregate.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = vals.agg(F.min("v").alias("m"), F.max("v").alias("M"), F.count(F.lit(1)).alias("n")).first()
    if stats["n"] == 0:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, games bigint")
    m, mx = stats["m"], stats["M"]
    if mx == m:
        start, width = m - 0.5, 1.0 / bins
    else:
        start, width = m, (mx - m) / bins

    def edge(i):
        return F.lit(start) + i.cast("double") * F.lit(width) if mx == m else \
            F.lit(m) + i.cast("double") * F.lit(mx - m) / F.lit(float(bins))

    guess = F.least(F.greatest(F.floor((F.col("v") - F.lit(start)) / F.lit(width)), F.lit(0)), F.lit(bins - 1))
    b = F.col("b0")
    fixed = (F.when((b > 0) & (F.col("v") < edge(b)), b - 1)
             .when((b < bins - 1) & (F.col("v") >= edge(b + 1)), b + 1)
             .otherwise(b))
    counts = (vals.withColumn("b0", guess.cast("int")).withColumn("bin", fixed.cast("int"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("games")))
    all_bins = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
                    F.coalesce(F.col("games"), F.lit(0)).cast("long").alias("games"))
            .orderBy("bin"))
