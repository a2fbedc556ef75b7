"""Time-control parsing and speed categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_LITERAL = "^[+-]?[0-9]+$"

# Speed categories by base time in seconds: below 180 Bullet, below 600 Blitz,
# below 1800 Rapid, otherwise Classical; no base time means Untimed.
CATEGORY_BOUNDS = [(180, "Bullet"), (600, "Blitz"), (1800, "Rapid")]


def _int_piece(col: Column, index: int) -> Column:
    piece = F.get(F.split(col, r"\+"), index)
    return F.when(piece.rlike(INT_LITERAL), piece.try_cast("int"))


def base_time(time_control: Column) -> Column:
    """First piece of ``base+increment`` as an int; null when absent or not an integer."""
    return _int_piece(time_control, 0)


def increment(time_control: Column) -> Column:
    """Second piece of ``base+increment`` as an int; null when absent or not an integer."""
    return _int_piece(time_control, 1)


def game_category(base: Column) -> Column:
    expr = F.when(base.isNull(), F.lit("Untimed"))
    for bound, name in CATEGORY_BOUNDS:
        expr = expr.when(base < bound, F.lit(name))
    return expr.otherwise(F.lit("Classical"))
