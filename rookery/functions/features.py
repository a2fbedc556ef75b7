"""Row features derived from ratings and the time control of one game.

The same formulas serve training (nulls stay null) and scoring (inputs are
already sanitised, so nothing is null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rounds assumed per game when estimating total clock time.
MOVES_PER_GAME = 40


def elo_diff(white: Column, black: Column) -> Column:
    return white - black


def abs_elo_diff(diff: Column) -> Column:
    return F.abs(diff)


def avg_elo(white: Column, black: Column) -> Column:
    return (white + black) / F.lit(2.0)


def white_is_higher(white: Column, black: Column) -> Column:
    return F.when(white > black, 1).otherwise(0)


def elo_expectation(white: Column, black: Column) -> Column:
    """Expected score of White from the rating gap (logistic, 400-point scale)."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (black - white) / F.lit(400.0)))


def has_increment(inc: Column) -> Column:
    return F.when(inc > 0, 1).otherwise(0)


def est_total_time(base: Column, inc: Column) -> Column:
    return base + F.lit(MOVES_PER_GAME) * inc


def increment_reliance(base: Column, inc: Column) -> Column:
    return F.try_divide(F.lit(float(MOVES_PER_GAME)) * inc, base + F.lit(1))
