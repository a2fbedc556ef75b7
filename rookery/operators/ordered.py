"""Exact order-based operations without a single-partition window.

Ranking all rows of a table with one global window sends every row to one
task.  An ordered split only needs the one row where it cuts.  Histogram passes
over an integer ordering key find that row's key, and the distinct rows of that
key, with their numbers of copies, are sorted over many tasks to find the row.
All others are labelled by comparing them with it, where they lie.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

# Buckets per narrowing pass.
BUCKETS = 1024


def key_at(df: DataFrame, key: str, place: int) -> tuple[int, int]:
    """The integer ``key`` of the row at ``place`` (from 0) in the order of keys, and how many rows have smaller ones."""
    lo, hi = map(int, df.agg(F.min(key), F.max(key)).first())
    below = 0
    while lo < hi:
        width = -(-(hi - lo + 1) // BUCKETS)
        bucket = F.expr(f"cast((cast(`{key}` as decimal(38,0)) - {lo}) div {width} as int)")
        counts = df.filter(F.col(key).between(lo, hi)).groupBy(bucket.alias("b")).count().orderBy("b").collect()
        for b, count in counts:
            if below + count > place:
                lo, hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)
                break
            below += count
    return lo, below


def row_at(counted: DataFrame, order: list[str], count: str, place: int) -> tuple[Row, int]:
    """The row at ``place`` (from 0) in ``order``, nulls first, and how many rows come before its copies.

    ``counted`` has distinct rows with their numbers of copies in ``count``.  They are sorted over many
    tasks and written, so their placement is fixed.  One sum for each task tells which of them
    has the row, and only that one's rows are summed up in order.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    placed = counted.orderBy(*keys).withColumn("_task", F.spark_partition_id()).checkpoint()
    before = 0
    for task, rows in placed.groupBy("_task").agg(F.sum(count)).orderBy("_task").collect():
        if before + rows > place:
            break
        before += rows
    reached = F.sum(count).over(Window.partitionBy("_task").orderBy(*keys))
    found = placed.filter(F.col("_task") == task).withColumn("_reached", reached + before).filter(F.col("_reached") > place)
    row = found.orderBy("_reached").drop("_task").first()
    return row, row["_reached"] - row[count]


def ordered_cut(df: DataFrame, key: str, tie_cols: list[str], frac: float,
                first_label: str, rest_label: str, label_col: str = "split") -> DataFrame:
    """Label the first ``floor(frac * n)`` rows in (key, *tie_cols) order, nulls first.

    ``key`` must be an integer column without nulls, and the ordering columns
    are all that ``df`` has, so equal rows are interchangeable.  The returned frame
    has every input row once plus ``label_col``.
    """
    order = [key, *tie_cols]
    if set(order) != set(df.columns):
        raise ValueError("the order must cover all columns")
    n = df.count()
    k = math.floor(frac * n)
    if k <= 0 or k >= n:
        return df.withColumn(label_col, F.lit(first_label if k >= n else rest_label))
    value, below = key_at(df, key, k)
    counted = df.filter(F.col(key) == value).groupBy(*order).agg(F.count(F.lit(1)).alias("_copies"))
    found, before = row_at(counted, order, "_copies", k - below)
    literal = lambda c: F.lit(found[c]).cast(df.schema[c].dataType).alias(c)
    own, cut = F.struct(*[F.col(c) for c in order]), F.struct(*[literal(c) for c in order])
    rest = df.filter(own != cut).withColumn(label_col, F.when(own < cut, first_label).otherwise(rest_label))
    # The copies of the row at the cut are made anew, so they needn't be told apart.
    first = k - below - before
    copies = df.sparkSession.range(found["_copies"]).select(
        *[literal(c) for c in df.columns], F.when(F.col("id") < first, first_label).otherwise(rest_label).alias(label_col))
    return rest.union(copies)


def stored_order_decreases(df: DataFrame, key: str) -> DataFrame:
    """Count rows whose key is smaller than that of the row stored just before.

    Stored order is file path, then position in the file.  Each input split is
    read in order, so a row's predecessor is found inside its split; only the
    first row of each split needs the last row of the previous split, which
    comes from a small per-split summary.
    """
    tagged = (df.select(F.col(key).alias("k"),
                        F.col("_metadata.file_path").alias("f"),
                        F.col("_metadata.file_block_start").alias("s"),
                        F.monotonically_increasing_id().alias("m")))
    w = Window.partitionBy("f", "s").orderBy("m")
    per_split = (tagged.withColumn("prev", F.lag("k").over(w))
                 .groupBy("f", "s")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("prev").isNotNull() & (F.col("k") < F.col("prev"))).alias("d"),
                      F.min_by("k", "m").alias("first_k"), F.max_by("k", "m").alias("last_k")))
    # One row per split: compare each split's first key with the previous split's last key.
    sw = Window.orderBy("f", "s")
    edges = per_split.withColumn("prev_last", F.lag("last_k").over(sw))
    return (edges.agg(F.sum("rows").alias("rows"),
                      (F.sum("d") + F.count_if(F.col("prev_last").isNotNull()
                                               & (F.col("first_k") < F.col("prev_last")))).alias("decreases"))
            .select(F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                    F.coalesce(F.col("decreases"), F.lit(0)).cast("long").alias("decreases"))
            .withColumn("ordered", F.col("decreases") == 0))
