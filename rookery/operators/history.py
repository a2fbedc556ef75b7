"""Leakage-free per-player history features, computed per side.

For side s (white or black) a row's series is every row whose s column holds
the same name, in time order; only earlier rows count.  Features: games prior,
previous points, cumulative points, a win rate shrunk toward one half, an
exponentially weighted recent form and a first-game flag.

A plain ``Window.partitionBy(player)`` sends a player's whole series to one
task, and one player may own a large share of all games.  So each series is
cut into chunks of the time axis that hold similar numbers of rows.  Running
sums go over the rows of a (player, chunk), then over one row a chunk, and a
row's state is that of all earlier chunks plus its own chunk's.  The form is a
running sum too, of points scaled up by their age in short segments of the
series, so every row costs the same however long its series is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Imaginary games at a 50% score added to every player's record.
PRIOR_GAMES = 20
PRIOR_RATE = 0.5
# Span of the exponentially weighted form: decay r = 1 - 2 / (span + 1).
FORM_SPAN = 10
FORM_DEFAULT = 0.5
# Copies of a row that are held in memory at a time.
COPIES = 10_000
SIDES = ("white", "black")


def points(target: Column, side: str) -> Column:
    """Points of a side: white gets 1, 0, 0.5 for target 0, 1, 2; black gets the rest."""
    white = F.when(target == 0, 1.0).when(target == 1, 0.0).when(target == 2, 0.5)
    return white if side == "white" else F.lit(1.0) - white


def form_decay(span: int = FORM_SPAN) -> float:
    return 1.0 - 2.0 / (span + 1)


def segment_length(r: float) -> int:
    """Games over which a decay of ``r`` a game shrinks a value below double precision."""
    return math.ceil(40 / -math.log(r))


def with_chunk(df: DataFrame, time_col: str, chunks: int) -> DataFrame:
    """Add ``_chunk``: the row's slice of the time axis, where slices have similar numbers of rows.

    Their bounds are approximate quantiles, so a few far values don't leave most rows in one slice.
    """
    found = df.approxQuantile(time_col, [i / chunks for i in range(1, chunks)], 0.25 / chunks) if chunks > 1 else []
    bounds = sorted({int(x) for x in found})
    if not bounds:
        return df.withColumn("_chunk", F.lit(0))
    held, n = F.array(*[F.lit(b).cast("long") for b in bounds]), len(bounds)
    # Binary search for the number of bounds below the value.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(n.bit_length()))])
    return df.withColumn("_chunk", F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= n) & (F.get(held, at + step - 1) < F.col(time_col)), at + step).otherwise(at)))


def with_copies(df: DataFrame, count: str, place: str) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 0 in ``place``, without holding all copies at once."""
    blocks = df.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1, F.lit(COPIES).cast("long"))))
    return blocks.withColumn(place, F.explode(F.sequence("_from", F.least(F.col("_from") + COPIES, F.col(count)) - 1))).drop("_from")


def running_state(df: DataFrame, keys: list[str], order: list[Column], r: float) -> DataFrame:
    """What each row of a series finds before it: ``_n`` games, ``_sum`` points, ``_prev`` points and decayed points ``_dec``.

    A row stands for several games in a row: ``_games``, with ``_points`` in all, ``_last`` in the last one, and
    ``_now``, all of them decayed by ``r`` a game to the last one.
    """
    series = Window.partitionBy(*keys).orderBy(*order)
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    df = (df.withColumn("_n", F.coalesce(F.sum("_games").over(before), F.lit(0)))
          .withColumn("_sum", F.coalesce(F.sum("_points").over(before), F.lit(0.0)))
          .withColumn("_prev", F.lag("_last").over(series))
          .withColumn("_in", F.coalesce(F.lag("_now").over(series), F.lit(0.0))))
    # Within a segment, decayed sums are plain sums of points scaled up to the segment's start.  Of earlier segments
    # only the one just before still counts, and its last row has its sum.
    size = segment_length(r)
    df = df.withColumn("_seg", F.floor(F.col("_n") / size)).withColumn("_off", F.pow(F.lit(r), F.col("_n") - F.col("_seg") * size))
    segment = Window.partitionBy(*keys, "_seg").orderBy("_n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys).orderBy("_seg", "_n")
    df = df.withColumn("_run", F.sum(F.col("_in") / F.col("_off")).over(segment))
    carried = F.lag("_run").over(whole) * F.pow(F.lit(r), (F.col("_seg") - F.lag("_seg").over(whole)) * size)
    df = df.withColumn("_carry", F.coalesce(carried, F.lit(0.0)))
    df = df.withColumn("_dec", F.col("_off") * (F.col("_run") + F.first("_carry").over(segment)))
    return df.drop("_in", "_seg", "_off", "_run", "_carry")


def _side_state(df: DataFrame, side: str, order: list[str], span: int) -> DataFrame:
    """Per distinct row (with ``_c`` copies): the side's games, points, last points and
    decayed points before its group of copies, as ``_{side}_P, _S, _prev, _N``."""
    r, c, x = form_decay(span), F.col("_c"), F.col(f"{side}_points")
    games = (df.withColumn("_games", c).withColumn("_points", c * x).withColumn("_last", x)
             .withColumn("_now", x * (F.lit(1.0) - F.pow(F.lit(r), c)) / F.lit(1.0 - r)))
    local = running_state(games, [side, "_chunk"], [F.col(col).asc_nulls_first() for col in order], r)
    chunks = local.groupBy(side, "_chunk").agg(
        F.sum("_games").alias("_games"), F.sum("_points").alias("_points"), F.max_by("_last", "_n").alias("_last"),
        F.max_by(F.col("_dec") * F.pow(F.lit(r), "_games") + F.col("_now"), "_n").alias("_now"))
    earlier = running_state(chunks, [side], [F.col("_chunk")], r).select(
        side, "_chunk", F.col("_n").alias("_pn"), F.col("_sum").alias("_psum"), F.col("_prev").alias("_pprev"), F.col("_dec").alias("_pdec"))
    return local.join(earlier, [side, "_chunk"]).select(
        *df.columns,
        (F.col("_pn") + F.col("_n")).alias(f"_{side}_P"),
        (F.col("_psum") + F.col("_sum")).alias(f"_{side}_S"),
        F.when(F.col("_n") > 0, F.col("_prev")).otherwise(F.col("_pprev")).alias(f"_{side}_prev"),
        (F.col("_dec") + F.pow(F.lit(r), "_n") * F.col("_pdec")).alias(f"_{side}_N"))


def _side_features(side: str, span: int) -> list[Column]:
    """Features of copy ``_j`` of a group from the group's state before it."""
    r = form_decay(span)
    x, j = F.col(f"{side}_points"), F.col("_j")
    n = F.col(f"_{side}_P") + j
    cum = F.col(f"_{side}_S") + j * x
    num = F.pow(F.lit(r), j) * F.col(f"_{side}_N") + x * (F.lit(1.0) - F.pow(F.lit(r), j)) / F.lit(1.0 - r)
    den = (F.lit(1.0) - F.pow(F.lit(r), n)) / F.lit(1.0 - r)
    return [
        n.cast("long").alias(f"{side}_games_prior"),
        F.when(j > 0, x).otherwise(F.col(f"_{side}_prev")).alias(f"{side}_prev_points"),
        cum.alias(f"{side}_cum_points"),
        ((cum + F.lit(PRIOR_GAMES * PRIOR_RATE)) / (n + F.lit(PRIOR_GAMES))).alias(f"{side}_smoothed_winrate"),
        F.when(n == 0, F.lit(FORM_DEFAULT)).otherwise(num / den).alias(f"{side}_recent_form"),
        F.when(n == 0, 1).otherwise(0).alias(f"{side}_is_first_game"),
    ]


def history(df: DataFrame, order: list[str], chunks: int = 64, span: int = FORM_SPAN) -> DataFrame:
    """Both sides' history columns (and points) for every row of ``df``.

    ``order`` is the full time order, its first column the integer time key.
    Identical rows are collapsed into one row with a copy count first (a group
    of copies, however large, is then one row in the windows) and expanded
    again at the end, each copy taking its place in the series.  Each side
    costs one shuffle of the distinct rows plus a small per-chunk table.
    """
    cols = df.columns
    # As an aggregate the chunk is a value of its own, which the optimizer doesn't derive from the time again.
    base = with_chunk(df, order[0], chunks).groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"), F.max("_chunk").alias("_chunk"))
    for side in SIDES:
        base = base.withColumn(f"{side}_points", points(F.col("target"), side))
    for side in SIDES:
        base = _side_state(base, side, order, span)
    copies = with_copies(base, "_c", "_j")
    feats = [f for side in SIDES for f in _side_features(side, span)]
    return copies.select(*cols, "white_points", "black_points", *feats)


def rating_trend(games: DataFrame, chunks: int = 64) -> DataFrame:
    """Each rated appearance of a player with the rating of their previous appearance and the change.

    Appearances are (game, side) pairs with a known rating, ordered by game_id,
    then side, then rating.  The lag runs per (player, time chunk); the first
    appearance of a chunk takes the last rating of the player's previous chunk
    from a small per-chunk table, so a player in a large share of all games is
    spread over many tasks.  Equal appearances are one row until the end.
    """
    sides = F.explode(F.array(
        F.struct(F.lit("white").alias("side"), F.col("white").alias("player"), F.col("white_elo").alias("rating")),
        F.struct(F.lit("black").alias("side"), F.col("black").alias("player"), F.col("black_elo").alias("rating"))))
    apps = games.select("game_id", sides.alias("a")).select("game_id", "a.*").filter(F.col("rating").isNotNull())
    apps = with_chunk(apps, "game_id", chunks).groupBy("game_id", "player", "side", "rating").agg(
        F.count(F.lit(1)).alias("_c"), F.max("_chunk").alias("_chunk"))
    w = Window.partitionBy("player", "_chunk").orderBy("game_id", "side", "rating")
    local = apps.withColumn("_prev", F.lag("rating").over(w)).withColumn("_pos", F.row_number().over(w))
    last = local.groupBy("player", "_chunk").agg(F.max_by("rating", "_pos").alias("_last"))
    before = last.select("player", "_chunk",
                         F.lag("_last").over(Window.partitionBy("player").orderBy("_chunk")).alias("_before"))
    prev = F.when(F.col("_j") > 0, F.col("rating")).when(F.col("_pos") > 1, F.col("_prev")).otherwise(F.col("_before"))
    return (with_copies(local.join(before, ["player", "_chunk"]), "_c", "_j")
            .select("game_id", "player", "side", "rating", prev.alias("previous_rating"),
                    (F.col("rating") - prev).alias("rating_change")))
