"""Coordination-free surrogate keys for the star schema.

A key is the absolute value of the 64-bit xxHash (seed 42) of the UTF-8 name,
so every executor computes it locally with no sequence or lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_MIN = -(2 ** 63)


def _abs_hash(h: Column) -> Column:
    # abs() of the smallest long overflows under ANSI; that one value keeps its sign.
    return F.when(h == F.lit(_LONG_MIN), h).otherwise(F.abs(h))


def player_key(name: Column) -> Column:
    """Player key of a name; null for a null name (a left join would not match it)."""
    return F.when(name.isNotNull(), _abs_hash(F.xxhash64(name)))


def opening_key(eco: Column, opening: Column) -> Column:
    """Opening key of the pair, hashed as ``eco|opening``; null when either is null."""
    return F.when(eco.isNotNull() & opening.isNotNull(),
                  _abs_hash(F.xxhash64(F.concat_ws("|", eco, opening))))
