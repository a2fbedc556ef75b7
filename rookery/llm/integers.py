"""Vectors of whole numbers and their exact products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.corpus import annotate, settle

#: Whole numbers up to this are exact in double precision.
EXACT = 53


def matrix(rows: list[bytes]) -> np.ndarray:
    """One row for each vector of 64-bit integers."""
    return np.frombuffer(b"".join(rows), np.int64).reshape(len(rows), -1)


def whole_vectors(rows: DataFrame, scale: int, bits: int) -> tuple[DataFrame, int]:
    """Turn (id, label, vector) rows into whole numbers floor(scale * x), written to shared storage: (id, label, v).

    Vectors that are null or empty, or hold a null or a number that isn't finite, are left out.  Also returns the
    vectors' length, 0 for an empty table.  Vectors of different lengths, or so large that an inner product
    could take more than ``bits`` bits, raise a ``ValueError``.
    """
    rows = rows.toDF("id", "label", "vector")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def run(vectors):
        floors = [np.floor(scale * np.array(v, float)) for v in vectors]
        return [x.clip(-2.0 ** 62, 2.0 ** 62).astype(np.int64).tobytes() for x in floors], [float(np.abs(x).max()) for x in floors]

    table = settle(annotate(rows.where((F.size("vector") > 0) & finite), ["vector"], run, "v binary, top double").drop("vector"), "whole")
    size = F.octet_length("v")
    shortest, longest, top = table.agg(F.min(size), F.max(size), F.max("top")).first()
    if shortest != longest:
        raise ValueError(f"vectors have {shortest // 8} to {longest // 8} components")
    length, top = (longest or 0) // 8, int(top or 0)
    if length * top ** 2 >= 1 << bits:
        raise ValueError(f"components reach {top} after scaling, too much for exact products of {bits} bits")
    return table.drop("top"), length


def limbs(a: np.ndarray, bits: int, top: int) -> list[np.ndarray]:
    """Split whole numbers of up to ``top`` into digits of ``bits`` bits, lowest first; the last one has the sign."""
    parts = []
    while top >> bits:
        parts.append((a & ((1 << bits) - 1)).astype(float))
        a, top = a >> bits, top >> bits
    return [*parts, a.astype(float)]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of 64-bit integers, multiplied in double precision by BLAS.

    Both sides are split into limbs so short that no sum of their products reaches 2^53.  The partial
    products are shifted and added as 64-bit integers.  Leading dimensions are stacks of matrices.
    """
    if not a.size or not b.size:
        return np.zeros((*a.shape[:-1], b.shape[-1]), np.int64)
    inner, tops = a.shape[-1], [int(np.abs(x).max()) + 1 for x in (a, b)]
    if inner * tops[0] * tops[1] < 1 << EXACT:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    bits = (EXACT - inner.bit_length()) // 2
    out = np.zeros((*a.shape[:-1], b.shape[-1]), np.int64)
    for i, x in enumerate(limbs(a, bits, tops[0])):
        for j, y in enumerate(limbs(b, bits, tops[1])):
            out += (x @ y).astype(np.int64) << (bits * (i + j))
    return out
