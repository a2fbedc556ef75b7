"""Mining hard negatives: rows of other labels that are nearly as close to an anchor as its positives.

Vectors are rotated and described by one-bit codes, the signs of their components.  With each
code goes its alignment, the length of the vector's projection on it.  What the projection
leaves is coded in the same way, several times, which leaves a short residual.  The inner
product of an anchor and the codes is a matter of counting bits; the rest of the anchor's
product with the vector is at most the residual's length times its own, by Cauchy and Schwarz.
So each pair has an interval that holds its product for certain, and only pairs whose interval
reaches among the best found so far are multiplied, in whole numbers.  Results are exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.corpus import annotate, map_columns, settle
from rookery.llm.integers import EXACT, matrix, whole_vectors

#: One-bit codes of a vector, each of what the ones before leave, and bits that an anchor's components are rounded to.
CODES, PLANES = 6, 7
#: Anchors that one pass over all rows serves, and those compared with a batch of rows at a time.
ANCHORS, BLOCK = 20_000, 128
#: Covers rounding in double precision, as a share of the two vectors' lengths.
SLACK = 1e-9


def rotation(length: int) -> np.ndarray:
    """A random orthogonal matrix, always the same for one length."""
    return np.linalg.qr(np.random.default_rng(17).normal(size=(length, length)))[0]


def _words(signs: np.ndarray) -> np.ndarray:
    """Bits as rows of 64-bit words."""
    packed = np.packbits(signs, axis=-1)
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)])).view(np.uint64)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (rows, CODES, words) of whole-number vectors, and their alignments with the residual's length last."""
    rest, codes, facts = vectors @ turn, [], []
    for _ in range(CODES):
        signs = rest >= 0
        along = np.abs(rest).mean(axis=1)
        codes.append(_words(signs))
        facts.append(along)
        rest = rest - np.where(signs, along[:, None], -along[:, None])
    return np.stack(codes, axis=1), np.column_stack([*facts, np.linalg.norm(rest, axis=1)])


class Anchors:
    """A block of anchors, rotated and rounded to bit planes, that tells bounds of their products with coded vectors."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        v = vectors @ turn
        self.low = v.min(axis=1)
        self.step = np.maximum(v.max(axis=1) - self.low, 1e-300) / ((1 << PLANES) - 1)
        levels = np.rint((v - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.total = levels.sum(axis=1)
        self.planes = [_words(levels >> i & 1 == 1) for i in range(PLANES)]
        self.error = np.linalg.norm(v - self.low[:, None] - self.step[:, None] * levels, axis=1)
        self.norm, self.size = np.linalg.norm(v, axis=1), v.shape[1]

    def bounds(self, part: slice, codes: np.ndarray, facts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The middle and the reach of each pair's interval, (anchors, rows)."""
        middle = np.zeros((len(self.low[part]), len(codes)))
        for i in range(CODES):
            ones = np.bitwise_count(codes[:, i]).sum(axis=1, dtype=np.int64)
            shared = np.zeros(middle.shape, np.int32)
            for plane in reversed(self.planes):
                shared *= 2
                for w in range(codes.shape[2]):
                    shared += np.bitwise_count(plane[part, w, None] & codes[:, i, w])
            product = self.step[part, None] * (2 * shared - self.total[part, None]) + self.low[part, None] * (2 * ones - self.size)
            middle += product * facts[:, i]
        # The coded part of a vector is at most as long as the sum of its pieces.
        coded = facts[:, :-1].sum(axis=1) * np.sqrt(self.size)
        reach = self.norm[part, None] * (facts[:, -1] + SLACK * (coded + facts[:, -1])) + self.error[part, None] * coded
        return middle, reach


class Best:
    """The largest scores of each of several searches, ties to the smaller id."""

    def __init__(self, searches: int, top: int):
        self.ids, self.scores = np.zeros((searches, top), np.int64), np.full((searches, top), np.iinfo(np.int64).min)
        self.filled = np.zeros((searches, top), bool)

    @property
    def least(self) -> np.ndarray:
        """The score that a row must reach to be among a search's best."""
        return np.where(self.filled[:, -1], self.scores[:, -1], -np.inf)

    def add(self, search: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(search):
            return
        touched, at = np.unique(search, return_inverse=True)
        old = self.filled[touched]
        row = np.concatenate([np.nonzero(old)[0], at])
        ids, scores = np.concatenate([self.ids[touched][old], ids]), np.concatenate([self.scores[touched][old], scores])
        order = np.lexsort((ids, -scores, row))
        row, ids, scores = row[order], ids[order], scores[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        keep = place < self.ids.shape[1]
        at = touched[row[keep]], place[keep]
        self.ids[at], self.scores[at], self.filled[at] = ids[keep], scores[keep], True

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        search, place = np.nonzero(self.filled)
        return search, self.ids[search, place], self.scores[search, place]


def _scan(table: DataFrame, ids: np.ndarray, labels: np.ndarray, rows: list[bytes], same: bool, low: np.ndarray, high: np.ndarray,
          top: int) -> DataFrame:
    """One pass over the coded ``table`` for a block of anchors: (anchor, search, id, score).

    Each anchor has one or more searches, with the scores allowed in ``low`` and ``high`` (anchors, searches): the
    ``top`` best rows of its own label, or of the others.  Every task returns its own best ones.
    """
    searches = low.shape[1]

    def run(batches):
        whole, best = matrix(rows), Best(len(ids) * searches, top)
        turn = rotation(whole.shape[1])
        anchors = Anchors(whole.astype(float), turn)
        for keys, kinds, vectors, codes, facts in batches:
            keys, kinds, vectors = np.array(keys), np.array(kinds), matrix(vectors)
            codes = np.frombuffer(b"".join(codes), np.uint64).reshape(len(keys), CODES, -1)
            facts = np.frombuffer(b"".join(facts)).reshape(len(keys), -1)
            for start in range(0, len(ids), BLOCK):
                part = slice(start, start + BLOCK)
                middle, reach = anchors.bounds(part, codes, facts)
                least = np.maximum(best.least.reshape(-1, searches)[part], low[part])
                wanted = ((labels[part, None] == kinds) == same) & (ids[part, None] != keys)
                hopeful = np.zeros_like(wanted)
                for s in range(searches):
                    hopeful |= (middle + reach >= least[:, s, None]) & (middle - reach <= high[part, s, None])
                a, r = np.nonzero(wanted & hopeful)
                a += start
                scores = np.einsum("ij,ij->i", whole[a], vectors[r])
                for s in range(searches):
                    fits = (scores >= low[a, s]) & (scores <= high[a, s])
                    best.add(a[fits] * searches + s, keys[r[fits]], scores[fits])
        search, found, scores = best.rows()
        yield ids[search // searches], search % searches, found, scores

    return map_columns(table.select("id", "label", "v", "code", "facts"), run, "anchor bigint, search int, id bigint, score bigint")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("anchor", "search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """Mine (id, label, vector) rows: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of the whole numbers floor(scale * x).  Anchors are the rows whose ``id`` meets the
    condition ``anchors``.  Their positives are the ``positives`` best other rows of its label.  For each of them the ``negatives`` best rows of other
    labels are returned whose score is at most the positive's and at least ``percent`` percent of it.  Ties go to the
    smaller id.  Rows with a null id or label or a vector that is null, empty or not finite take no part, repeated rows all
    do, and a repeated anchor counts once.  Anchors without positives, or positives without negatives, have no rows.
    """
    whole, length = whole_vectors(vectors.toDF("id", "label", "vector").where("id is not null and label is not null"), scale, EXACT)

    def describe(rows):
        codes, facts = encode(matrix(rows).astype(float), rotation(length))
        return [c.tobytes() for c in codes], [f.tobytes() for f in facts]

    table = settle(annotate(whole, ["v"], describe, "code binary, facts binary"), "codes")
    chosen = table.where(anchors).groupBy("id").agg(F.min(F.struct("label", "v")).alias("row"))
    chosen = settle(chosen.select("id", "row.*"), "anchors")
    blocks = -(-chosen.count() // ANCHORS)
    results = []
    for block in range(blocks):
        # About ANCHORS rows, whatever the table's size.
        own = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").collect()
        ids, labels, rows = np.array([r.id for r in own], np.int64), np.array([r.label for r in own]), [bytes(r.v) for r in own]
        if not own:
            continue
        anywhere = np.full((len(own), 1), np.inf)
        nearest = settle(_ranked(_scan(table, ids, labels, rows, True, -anywhere, anywhere, positives), positives), "positives")
        # A search without a positive allows no score.
        low, high = np.full((len(own), positives), np.inf), np.full((len(own), positives), -np.inf)
        for r in nearest.select("anchor", "rank", "score").collect():
            at = np.searchsorted(ids, r.anchor), r.rank - 1
            low[at], high[at] = -(-r.score * percent // 100), r.score
        hard = _ranked(_scan(table, ids, labels, rows, False, low, high, negatives), negatives)
        results.append(settle(nearest.select("anchor", (F.col("rank") - 1).alias("search"), F.col("id").alias("positive_id"),
                                             F.col("score").alias("positive_score")).join(hard, ["anchor", "search"]), "negatives"))
    if not results:
        return vectors.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint,"
                                                        " positive_score bigint, negative_score bigint")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found.select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
