"""Approximate nearest neighbours with balanced posting lists.

Centroids are fitted on a bounded sample, and large clusters are split so that lists have
similar lengths.  A graph of near centroids is searched in memory to place vectors and queries.
A vector near a border is stored in all lists whose centroids are nearly as close as its nearest
one.  A query searches the nearest lists until they hold several times the vectors it asks for, beyond
them only lists whose centroids are within a ratio of its nearest one's distance, and compares the
original vectors there.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.corpus import map_columns, settle
from rookery.llm.vectors import best, search, usable
from rookery.tables import read_table

#: Vectors that centroids are fitted on, at most, and how many of them share a centroid.
SAMPLE, CLUSTER = 20_000, 100
#: Links of a centroid in the graph, and centroids that a search keeps at hand.
LINKS, BEAM = 24, 64
#: Lists that hold a vector at most, and how much further than the nearest their centroids may be.
COPIES, BORDER = 4, 1.1
#: Lists that a query searches at most, and how much further than the nearest their centroids may be.
LISTS, RATIO = 48, 1.6
#: Distinct vectors that a query is compared with at least, for each match asked for, whatever lists that takes.
ENOUGH = 10


class Centroids:
    """Cluster centres and a graph that links each to its nearest ones."""

    def __init__(self, points: np.ndarray):
        self.points, n = points, len(points)
        far = self.distances(points)
        np.fill_diagonal(far, -1)
        links = np.argsort(far, axis=1)[:, :LINKS + 1]
        # A ring through all centroids keeps the graph in one piece.
        self.links = np.column_stack([links, (np.arange(n) + 1) % n, (np.arange(n) - 1) % n])

    def distances(self, v: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((v ** 2).sum(axis=1)[:, None] + (self.points ** 2).sum(axis=1) - 2 * v @ self.points.T, 0))

    def nearest(self, v: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Centroids near each row of ``v`` and their distances, nearest first.

        All rows walk the graph at once: each opens its nearest centroid not yet opened until
        the ``beam`` nearest found are all open.  Places that aren't filled have infinite distance.
        """
        rows, n = np.arange(len(v)), len(self.points)
        beam = min(beam, n)
        far = np.full((len(v), n), np.inf)  # distances computed so far
        opened = np.zeros((len(v), n), bool)
        starts = np.unique(np.linspace(0, n - 1, 8).astype(int))
        far[:, starts] = np.linalg.norm(v[:, None] - self.points[starts], axis=2)
        active = rows
        while len(active):
            known = np.where(opened[active], np.inf, far[active])
            at = known.argmin(axis=1)
            last = np.partition(far[active], beam - 1, axis=1)[:, beam - 1]
            go = known[np.arange(len(active)), at] <= last
            go &= np.isfinite(known[np.arange(len(active)), at])
            active, at = active[go], at[go]
            opened[active, at] = True
            near = self.links[at]
            far[active[:, None], near] = np.linalg.norm(v[active][:, None] - self.points[near], axis=2)
        order = np.argsort(far, axis=1)[:, :beam]
        return order, np.take_along_axis(far, order, axis=1)


def fit_centroids(v: np.ndarray, count: int, steps: int = 10) -> np.ndarray:
    """k-means whose clusters of more than twice the mean size hand half of their members to the emptiest one."""
    rng = np.random.default_rng(5)
    points = v[rng.choice(len(v), min(count, len(v)), replace=False)].copy()
    for _ in range(steps):
        owner = ((points ** 2).sum(axis=1) - 2 * v @ points.T).argmin(axis=1)
        sizes = np.bincount(owner, minlength=len(points))
        for i in np.flatnonzero(sizes):
            points[i] = v[owner == i].mean(axis=0)
        for big in np.flatnonzero(sizes > 2 * len(v) / len(points)):
            members, empty = v[owner == big], sizes.argmin()
            if empty != big and sizes[empty] < sizes[big] / 4:
                far = members[((members - points[big]) ** 2).sum(axis=1).argmax()]
                points[empty], sizes[empty] = (far + points[big]) / 2, sizes[big] // 2
    return points


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """Each query's largest inner products among (id, vector) rows: (query_id, rank, vec_id, score).

    Vectors that are null, empty, zero or not finite take no part; a query's own id isn't a match.
    Repeated vectors all take part, with ties to the smaller id; an empty table gives no rows.
    """
    def pack(parts):
        for keys, rows in parts:
            v = [np.array(r, float) for r in rows]
            yield keys, [x.tobytes() for x in v], [float(x @ x) for x in v]

    read = lambda df: map_columns(usable(df), pack, "id bigint, v binary, square double").where("square > 0")
    base = settle(read(vectors), "vectors")
    longest = base.agg(F.max("square")).first()[0] or 0.0

    def lifted(rows: list[bytes], query: bool = False) -> np.ndarray:
        """Vectors with a component that makes all equally long, so the nearest has the largest product."""
        v = np.frombuffer(b"".join(rows), float).reshape(len(rows), -1)
        return np.column_stack([v, np.zeros(len(v)) if query else np.sqrt(np.maximum(longest - (v ** 2).sum(axis=1), 0))])

    def learn(parts):
        keys_rows = sorted(chain.from_iterable(zip(*p) for p in parts))
        if keys_rows:
            yield [p.tobytes() for p in fit_centroids(lifted([r for _, r in keys_rows]), -(-len(keys_rows) // CLUSTER))],

    sample = base.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).repartition(1)
    points = [np.frombuffer(r[0]) for r in map_columns(sample, learn, "point binary").collect()]
    if not points:
        return best(base.select(F.col("id").alias("query"), "id", F.col("square").alias("score")), top)
    graph = Centroids(np.array(points))

    def store(parts):
        for keys, rows in parts:
            lists, far = graph.nearest(lifted(rows))
            row, at = np.nonzero(far[:, :COPIES] <= BORDER * far[:, :1] + 1e-9)
            yield lists[row, at], [keys[i] for i in row], [rows[i] for i in row], at == 0

    stored = settle(map_columns(base.select("id", "v"), store, "list bigint, id bigint, v binary, home boolean"), "postings")
    # Each vector counts in its nearest list only, and equal ones count once.
    sizes = np.zeros(len(points), int)
    for r in stored.where("home").groupBy("list").agg(F.countDistinct("v").alias("n")).collect():
        sizes[r["list"]] = r["n"]
    enough = min(ENOUGH * top, int(sizes.sum()))
    # So many lists hold enough even if they are the smallest ones.
    beam = max(BEAM, int(np.searchsorted(np.sort(sizes).cumsum(), enough)) + 1)

    def ask(parts):
        for keys, rows in parts:
            lists, far = graph.nearest(lifted(rows, True), beam)
            near = far <= RATIO * far[:, :1] + 1e-9
            near[:, LISTS:] = False
            before = sizes[lists].cumsum(axis=1) - sizes[lists]
            row, at = np.nonzero(near | (before < enough))
            yield lists[row, at], [keys[i] for i in row], [rows[i] for i in row]

    asked = map_columns(read(queries).select("id", "v"), ask, "list bigint, id bigint, v binary")
    found = search(stored.drop("home"), asked.withColumn("least", F.lit(float("-inf"))), top, "f8")
    return best(found.groupBy("query", "id").agg(F.max("score").alias("score")), top)


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all other embeddings to every twentieth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)
