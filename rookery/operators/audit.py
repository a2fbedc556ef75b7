"""Audits of staged and star tables: sizes, coverage, balance, order and previews.

Every audit covers the whole table and returns a small DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.operators.ordered import stored_order_decreases


def _metric_rows(agg: DataFrame, names: list[str]) -> DataFrame:
    stack = ", ".join(f"'{n}', cast(`{n}` as double)" for n in names)
    return agg.selectExpr(f"stack({len(names)}, {stack}) as (metric, value)")


def schema_report(named: dict[str, DataFrame]) -> DataFrame:
    """Column names and simple SQL types of each table, in stored order."""
    spark = next(iter(named.values())).sparkSession
    rows = [(t, i + 1, f.name, f.dataType.simpleString())
            for t, df in named.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def preview(df: DataFrame, order: list[str], n: int = 5, transpose: bool = False) -> DataFrame:
    """The first ``n`` rows in a total order (nulls first) with their rank.

    A top-k: each task keeps its best ``n`` rows, so only ``n`` rows per task
    reach the final sort.  ``transpose`` gives one row per (rank, column) with
    the value as text, for wide tables.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    top = df.orderBy(*keys).limit(n)
    w = Window.orderBy(*keys)
    ranked = top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)
    if not transpose:
        return ranked
    as_text = ranked.select("rank", *[F.col(c).cast("string").alias(c) for c in df.columns])
    return as_text.unpivot("rank", list(df.columns), "column", "value")


def duplicate_keys(df: DataFrame, keys: list[str], n: int = 10) -> tuple[DataFrame, DataFrame]:
    """Every row whose key occurs in more than one row, with the count; and the first ``n`` by key.

    Keys are counted with a partial aggregate (a key held by a large share of
    the rows is one row per task before the shuffle), and only keys seen more
    than once are joined back; AQE splits a skewed key in that join.
    """
    left = df.alias("rows")
    counts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
              .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "copies").alias("dup"))
    cond = [F.col(f"rows.{k}").eqNullSafe(F.col(f"dup._k{i}")) for i, k in enumerate(keys)]
    dups = left.join(counts, cond).select(*[F.col(f"rows.{c}") for c in df.columns], F.col("dup.copies"))
    return dups, dups.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def game_lookup(games: DataFrame, moves: DataFrame, game_id: int, n: int = 10) -> DataFrame:
    """One game's players, ply count and first ``n`` moves (filters pushed to both scans)."""
    g = games.filter(F.col("game_id") == game_id).select("game_id", "white", "black")
    mv = moves.filter(F.col("game_id") == game_id)
    total = mv.agg(F.count(F.lit(1)).alias("total_plies")).select(F.lit(game_id).cast("long").alias("game_id"),
                                                                  "total_plies")
    first = mv.filter(F.col("ply") <= n).select("game_id", "ply", "move_number", "color", "san")
    return (g.join(total, "game_id").join(first, "game_id")
            .select("game_id", "white", "black", "total_plies", "ply", "move_number", "color", "san"))


def first_game_with_plies(moves: DataFrame, n: int = 10):
    """Smallest game_id with at least ``n`` move rows (None when there is none)."""
    row = (moves.groupBy("game_id").agg(F.count(F.lit(1)).alias("c"))
           .filter(F.col("c") >= n).agg(F.min("game_id").alias("g")).first())
    return row["g"]


def color_balance(moves: DataFrame) -> DataFrame:
    """Plies and share per colour label; a skewed split exposes colour-labelling bugs."""
    counts = moves.groupBy("color").agg(F.count(F.lit(1)).alias("plies"))
    return counts.select("color", "plies", (F.col("plies") / F.sum("plies").over(Window.partitionBy())).alias("share"))


def audit_staged(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Sizes, parent-child coverage, colour balance, missing ratings, duplicate ids and order."""
    g_ids = games.groupBy("game_id").agg(F.count(F.lit(1)).alias("gc"))
    m_ids = moves.groupBy("game_id").agg(F.count(F.lit(1)).alias("mc"),
                                        F.count_if(F.col("color") == "White").alias("w"),
                                        F.count_if(F.col("color") == "Black").alias("b"))
    both = g_ids.join(m_ids, "game_id", "full_outer")
    cov = both.agg(
        F.coalesce(F.sum("gc"), F.lit(0)).alias("games_rows"),
        F.coalesce(F.sum("mc"), F.lit(0)).alias("moves_rows"),
        F.coalesce(F.sum(F.when(F.col("mc").isNull(), F.col("gc"))), F.lit(0)).alias("games_without_moves"),
        F.coalesce(F.sum(F.when(F.col("gc").isNull(), F.col("mc"))), F.lit(0)).alias("moves_without_game"),
        F.try_divide(F.sum("w").cast("double"), F.sum("mc")).alias("white_share"),
        F.try_divide(F.sum("b").cast("double"), F.sum("mc")).alias("black_share"),
        F.coalesce(F.sum(F.when(F.col("gc") > 1, F.col("gc"))), F.lit(0)).alias("duplicate_game_ids"))
    nulls = games.agg(F.count_if(F.col("white_elo").isNull()).alias("null_white_elo"),
                      F.count_if(F.col("black_elo").isNull()).alias("null_black_elo"))
    order = stored_order_decreases(games, "game_id").select(F.col("decreases").alias("games_out_of_order"))
    return reduce(DataFrame.unionByName, [
        _metric_rows(cov, ["games_rows", "moves_rows", "games_without_moves", "moves_without_game",
                           "white_share", "black_share"]),
        _metric_rows(nulls, ["null_white_elo", "null_black_elo"]),
        _metric_rows(cov, ["duplicate_game_ids"]),
        _metric_rows(order, ["games_out_of_order"]),
    ])


def audit_star(fact: DataFrame, players: DataFrame, openings: DataFrame) -> DataFrame:
    """Table sizes, key duplicates, openings under several codes and missing measures."""
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.count_if(F.col("elo_diff").isNull()).alias("null_elo_diff"),
                 F.count_if(F.col("total_moves").isNull()).alias("null_total_moves"),
                 F.count_if(F.col("game_category") == "Untimed").alias("untimed_games"))
    ids = fact.groupBy("game_id").agg(F.count(F.lit(1)).alias("c")).agg(F.count(F.lit(1)).alias("distinct_game_ids"))
    p = players.agg(F.count(F.lit(1)).alias("players"))
    o_dup = (openings.groupBy("opening_id").agg(F.count(F.lit(1)).alias("c"))
             .agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias("duplicate_opening_id_rows"),
                  F.coalesce(F.sum("c"), F.lit(0)).alias("openings")))
    shared = (openings.groupBy("opening").agg(F.count_distinct("eco").alias("codes"))
              .agg(F.count_if(F.col("codes") > 1).alias("shared_opening_names")))
    return reduce(DataFrame.unionByName, [
        _metric_rows(f, ["fact_rows"]), _metric_rows(ids, ["distinct_game_ids"]), _metric_rows(p, ["players"]),
        _metric_rows(o_dup, ["openings", "duplicate_opening_id_rows"]), _metric_rows(shared, ["shared_opening_names"]),
        _metric_rows(f, ["null_elo_diff", "null_total_moves", "untimed_games"]),
    ])


def distinct_players_approx(games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct names over both sides (relative std. error ``rsd``)."""
    names = games.select(F.explode(F.array("white", "black")).alias("name"))
    return names.agg(F.approx_count_distinct("name", rsd).cast("double").alias("players_estimate"))


# Rating percentiles reported by the quantile audit.
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def elo_quantiles_approx(games: DataFrame, qs: list[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate rating percentiles over both sides (rank error at most n / accuracy)."""
    vals = games.select(F.explode(F.array("white_elo", "black_elo")).alias("r")).filter(F.col("r").isNotNull())
    est = vals.agg(F.percentile_approx("r", qs, accuracy).alias("p"), F.count(F.lit(1)).alias("n"))
    return (est.filter(F.col("n") > 0)
            .select(F.posexplode("p").alias("i", "rating"))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
                    F.col("rating").cast("long").alias("rating")))
