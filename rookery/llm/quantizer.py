"""Product quantisation of vectors in exact integer arithmetic.

A vector is cut into parts of equal length, and each part is replaced by the number of the nearest
entry of its codebook.  All arithmetic is on whole numbers, so the codes don't depend on how rows
are spread over tasks or in which order sums are taken.  Inner products come from BLAS in double
precision, on limbs short enough to be exact, and are put together as 64-bit integers.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.corpus import map_columns, settle
from rookery.llm.integers import exact_product, matrix, whole_vectors
from rookery.tables import read_table


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of each part and its squared distance, both (parts, rows).

    ``vectors`` is (parts, rows, width) and ``codebooks`` (parts, entries, width).
    """
    own = (codebooks ** 2).sum(axis=2)[:, None]
    distances = own - 2 * exact_product(vectors, codebooks.transpose(0, 2, 1))
    best = distances.argmin(axis=2)
    return best, np.take_along_axis(distances, best[:, :, None], axis=2)[:, :, 0] + (vectors ** 2).sum(axis=2)


def _parts(rows: list[bytes], parts: int) -> np.ndarray:
    return np.ascontiguousarray(matrix(rows).reshape(len(rows), parts, -1).transpose(1, 0, 2))


def first_vectors(table: DataFrame, count: int) -> list[bytes]:
    """The vectors with the ``count`` smallest ids of (id, v) rows; a repeated id counts once, with its smallest vector."""
    def smallest(parts):
        known: dict = {}
        for ids, vectors in parts:
            for key, v in zip(ids, vectors):
                if key is not None:
                    known[key] = min(v, known.get(key, v))
            known = {key: known[key] for key in sorted(known)[:count]}
        yield list(known), list(known.values())

    found = map_columns(table, smallest, f"id {table.schema['id'].dataType.simpleString()}, v binary")
    return [r.v for r in found.groupBy("id").agg(F.min("v").alias("v")).orderBy("id").limit(count).collect()]


def refine(table: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace each codebook entry by the floor of the mean of the parts nearest to it; entries without any stay.

    Each task adds up its own rows, so what is shuffled and collected follows the size of the codebooks.
    """
    parts, entries, width = codebooks.shape

    def add(batches):
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for rows, in batches:
            vectors = _parts(rows, parts)
            chosen = nearest_entries(vectors, codebooks)[0][:, None] == np.arange(entries)[:, None]
            sums += exact_product(chosen.astype(np.int64), vectors)
            counts += chosen.sum(axis=2)
        yield np.arange(sums.size), sums.ravel(), np.repeat(counts.ravel(), width)

    new = codebooks.copy()
    total = F.sum(F.col("total").cast("decimal(38,0)"))
    for place, total, count in map_columns(table.select("v"), add, "place int, total bigint, count bigint").groupBy("place").agg(
            total, F.sum("count")).collect():
        if count:
            new.flat[place] = int(total) // count
    return new


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Encode (id, label, vector) rows: (id, label, code, error), and the codebooks (parts, entries, width).

    Components become whole numbers floor(scale * x).  The codebooks start as the vectors with the smallest ids
    and are refined ``rounds`` times.  ``code`` has two hex digits for each part, and ``error`` is the squared
    distance between the vector and what its code stands for.  Ties go to the first entry.  Vectors that are null,
    empty or not finite are left out, repeated rows are all encoded, and an empty table gives no rows.  The
    vectors' length must be a multiple of ``parts``.
    """
    table, length = whole_vectors(vectors, scale, 61)  # squared distances are up to four times as large
    if length % parts:
        raise ValueError(f"{length} components can't be cut into {parts} equal parts")
    first = first_vectors(table.select("id", "v"), entries)
    codebooks = _parts(first, parts) if first else np.zeros((parts, 1, 1), np.int64)
    for _ in range(rounds if first else 0):
        codebooks = refine(table, codebooks)

    def encode(batches):
        for keys, rows in batches:
            codes, errors = nearest_entries(_parts(rows, parts), codebooks)
            yield keys, [c.tobytes().hex() for c in codes.T.astype(np.uint8)], errors.sum(axis=0)

    key = f"struct<id:{table.schema['id'].dataType.simpleString()},label:{table.schema['label'].dataType.simpleString()}>"
    coded = map_columns(table.select(F.struct("id", "label").alias("key"), "v"), encode, f"key {key}, code string, error bigint")
    return coded.select("key.id", "key.label", "code", "error"), codebooks


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of all that share its label."""
    coded, codebooks = compress(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    coded = settle(coded, "codes")
    errors = coded.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("group"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
