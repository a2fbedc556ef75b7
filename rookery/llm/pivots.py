"""Exact top-k search by inner product with a pivot-distance index.

Vectors get one more component that makes them equally long, which turns the largest inner
product into the smallest distance.  Each vector is keyed by its nearest pivot and its distance
from it, and the distances around a pivot are cut into annuli.  By the triangle inequality no
vector of an annulus is nearer to a query than the gap between the annulus and the query's own
distance from the pivot.  A query first searches the annuli around itself; its k-th best match
then rules out all annuli whose gap is wider, and the others are searched.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.corpus import map_columns, settle
from rookery.llm.vectors import best, search, usable
from rookery.tables import read_table

PIVOTS, ANNULI = 16, 8
#: Covers rounding in distances, so that ties at the border are searched.
SLACK = 1e-6


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable (id, vector) rows as whole numbers floor(scale * x): (id, v, square), ``v`` as 64-bit integer bytes."""
    def run(parts):
        for keys, rows in parts:
            v = [np.floor(scale * np.array(r, float)).astype(np.int64) for r in rows]
            yield keys, [x.tobytes() for x in v], [int(x @ x) for x in v]

    return map_columns(usable(vectors), run, "id bigint, v binary, square bigint")


def top_products(vectors: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """Each query's ``top`` largest inner products with the other vectors, exactly: (query_id, rank, vec_id, score).

    Both tables have (id, v, square) as from ``quantize``; a query's own id isn't a match.
    Repeated vectors all take part, ties go to the smaller id, and an empty table gives no rows.
    """
    longest = vectors.agg(F.max("square")).first()[0] or 0
    pivots = np.array([np.frombuffer(r.v, np.int64) for r in vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()], float)
    lift = np.sqrt(longest - (pivots ** 2).sum(axis=-1))

    def keyed(parts):
        for keys, rows in parts:
            v = np.frombuffer(b"".join(rows), np.int64).reshape(len(rows), -1).astype(float)
            own = np.sqrt(np.maximum(longest - (v ** 2).sum(axis=1), 0))
            far = np.sqrt(np.maximum(((v ** 2).sum(axis=1) + own ** 2)[:, None] + longest - 2 * (v @ pivots.T + own[:, None] * lift), 0))
            yield keys, rows, far.argmin(axis=1), far.min(axis=1)

    index = settle(map_columns(vectors.select("id", "v"), keyed, "id bigint, v binary, pivot int, far double"), "pivots")
    width = (index.agg(F.max("far")).first()[0] or 0) / ANNULI + SLACK
    index = index.withColumn("list", F.col("pivot") * ANNULI + F.floor(F.col("far") / width))
    # One row an annulus: at most PIVOTS * ANNULI.
    annuli = index.groupBy("list", "pivot").agg(F.min("far"), F.max("far"), F.count(F.lit(1))).orderBy("list").collect()
    lists, pivot = np.array([a[0] for a in annuli]), np.array([a[1] for a in annuli], int)
    near, end, rows_in = (np.array([a[i] for a in annuli]) for i in (2, 3, 4))

    def gaps(v: np.ndarray) -> np.ndarray:
        """Least distance between queries and the vectors of each annulus."""
        far = np.sqrt(np.maximum((v ** 2).sum(axis=1)[:, None] + longest - 2 * v @ pivots.T, 0))[:, pivot]
        return np.maximum(np.maximum(near - far, far - end), 0)

    def nearest(gap: np.ndarray) -> np.ndarray:
        """The annuli around a query that together hold enough other vectors."""
        order = np.argsort(gap, kind="stable")
        return order[:np.searchsorted(np.cumsum(rows_in[order]), top + 1) + 1]

    def probes(parts):
        for keys, rows, least in parts:
            v = np.frombuffer(b"".join(rows), np.int64).reshape(len(rows), -1).astype(float)
            for i, gap in enumerate(gaps(v)):
                chosen = nearest(gap)
                if least[i] is not None:  # the second search: all others within reach
                    reach = np.sqrt(max((v[i] ** 2).sum() + longest - 2 * least[i], 0)) + SLACK
                    chosen = np.setdiff1d(np.flatnonzero(gap <= reach), chosen)
                if len(chosen):
                    n = len(chosen)
                    yield lists[chosen], [keys[i]] * n, [rows[i]] * n, [-np.inf if least[i] is None else least[i]] * n

    ask = lambda rows: map_columns(rows, probes, "list bigint, id bigint, v binary, least double")
    asked = queries.select("id", "v")
    first = settle(search(index, ask(asked.withColumn("least", F.lit(None).cast("double"))), top, "i8"), "first")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    last = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == top).select(F.col("query").alias("id"), F.col("score").alias("least"))
    bounded = asked.join(last, "id", "left").select("id", "v", F.coalesce("least", F.lit(-1e300)).alias("least"))
    return best(first.union(search(index, ask(bounded), top, "i8")), top)


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest integer inner products of every twentieth embedding with all others."""
    vectors = settle(quantize(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), 64), "whole")
    found = top_products(vectors, vectors.where(F.col("id") % 20 == 0), 20)
    return found.withColumn("score", F.col("score").cast("long"))
