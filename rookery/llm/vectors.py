"""Searching lists of vectors for the largest inner products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.corpus import map_columns

#: Rows of one part of a list; larger lists are split, so no task holds a whole hot list.
PART = 2000


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of (id, vector) whose vector is neither null nor empty and holds finite numbers only."""
    vectors = vectors.toDF("id", "vector")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)


def _packs(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows of each list gathered in parts of about ``PART`` rows."""
    parts = rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
    return (rows.join(parts, "list").groupBy("list", F.pmod(F.xxhash64("id"), "parts").alias("part"))
            .agg(F.collect_list(F.struct("id", *columns)).alias("rows")))


def search(postings: DataFrame, probes: DataFrame, top: int, kind: str) -> DataFrame:
    """The best ``top`` matches of each probe in each part of its list: (query, id, score).

    ``postings`` has (list, id, v) and ``probes`` (list, id, v, least), with vectors as bytes of
    NumPy type ``kind``.  Matches below ``least`` and the query's own row are left out.  Inner
    products are exact for integers and in double precision for others.
    """
    both = (_packs(probes, "v", "least").select("list", F.col("rows").alias("asked"))
            .join(_packs(postings, "v").select("list", F.col("rows").alias("held")), "list").select("asked", "held"))

    def match(parts):
        matrix = lambda rows: np.frombuffer(b"".join(r["v"] for r in rows), kind).reshape(len(rows), -1).astype(float)
        for asked, held in parts:
            for a, h in zip(asked, held):
                ids, queries = np.array([r["id"] for r in h]), np.array([r["id"] for r in a])
                scores = matrix(a) @ matrix(h).T
                scores[(queries[:, None] == ids) | (scores < np.array([r["least"] for r in a])[:, None])] = -np.inf
                if len(ids) > top:  # all that reach the last place, so ties can be broken by id
                    scores[scores < np.partition(scores, -top, axis=1)[:, -top, None]] = -np.inf
                q, i = np.nonzero(scores > -np.inf)
                order = np.lexsort((ids[i], -scores[q, i], q))
                q, i = q[order], i[order]
                keep = np.arange(len(q)) - np.searchsorted(q, q) < top
                yield queries[q[keep]], ids[i[keep]], scores[q[keep], i[keep]]

    return map_columns(both, match, "query bigint, id bigint, score double")


def best(matches: DataFrame, top: int) -> DataFrame:
    """Rank each query's matches: (query_id, rank, vec_id, score), ties to the smaller id."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score"))
