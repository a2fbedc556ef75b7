"""Byte-level BPE over whole batches of words at once.

Words are sorted into buckets by length and padded to a matrix of token ids.  In each
round every row merges its leftmost pair of the lowest rank, found through a hashed
table of pairs; the merged column is squeezed out, and finished rows leave the matrix.
"""

from __future__ import annotations

import heapq
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.corpus import ROWS, documents, map_columns
from rookery.llm.vocabulary import SPLIT, ChunkEncoder, read_ranks, tokenizer_path
from rookery.session import ship_package

NEVER = np.int32(2**31 - 1)
#: A merge in a matrix moves the rest of its row; longer words are merged by a heap, with the same result.
MATRIX_BYTES = 1024
#: Cells of one matrix.
CELLS = 1 << 20


class PairTable:
    """Ranks of mergeable id pairs in an open-addressed hash table that NumPy reads for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pairs = pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.bits = max(8, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NEVER, np.int32)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            self.ranks[slot[free]] = values[free]
            left = self.keys[slot] != keys  # taken by another pair: go to the next slot
            # A pair that lost its slot in this step may have written its rank there; the owner writes again.
            self.ranks[slot[~left]] = values[~left]
            keys, values, slot = keys[left], values[left], (slot[left] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, ``NEVER`` where a pair doesn't merge or holds padding (-1)."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        keys[(left < 0) | (right < 0)] = -1
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.ranks[slot], NEVER)
        out[keys == -1] = NEVER
        open_ = np.flatnonzero((found != keys) & (found != -1) & (keys != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slot[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


class WordEncoder:
    """Encodes byte strings by a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pairs = PairTable(ranks)
        self.first = np.array([ranks[bytes([b])] for b in range(256)], "<i4")

    def __call__(self, words: list[bytes]) -> list[np.ndarray]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        out: list = [None] * len(words)
        for i in np.flatnonzero(sizes > MATRIX_BYTES):
            out[i] = self.long_word(words[i])
        order = np.argsort(sizes, kind="stable")
        order = order[sizes[order] <= MATRIX_BYTES]
        at, ordered = 0, sizes[order]
        while at < len(order):
            width = 1 << int(max(1, ordered[at]) - 1).bit_length()
            end = min(np.searchsorted(ordered, width, "right"), at + max(1, CELLS // width))
            rows = order[at:end]
            self._matrix([words[i] for i in rows], rows, width, out)
            at = end
        return out

    def _matrix(self, words: list[bytes], rows: np.ndarray, width: int, out: list) -> None:
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        ids = self.first[raw]
        ids[np.arange(width) >= np.array([len(w) for w in words])[:, None]] = -1
        ranks = self.pairs(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), width - 1)
        while len(ids):
            if ranks.shape[1]:
                at = ranks.argmin(axis=1)  # the leftmost of the lowest
                lowest = ranks[np.arange(len(ids)), at]
            else:
                lowest = np.full(len(ids), NEVER)
            done = lowest == NEVER
            if done.any():
                found = ids[done]
                used = found >= 0
                found, end = found[used], 0
                for row, size in zip(rows[done].tolist(), used.sum(axis=1).tolist()):
                    out[row] = found[end:end + size]
                    end += size
                ids, ranks, rows = ids[~done], ranks[~done], rows[~done]
                if not len(ids):
                    return
                at, lowest = at[~done], lowest[~done]
            n, line = ids.shape[1], np.arange(len(ids))
            ids[line, at] = lowest  # a merged token's id is the pair's rank
            keep = np.ones(ids.shape, bool)
            keep[line, at + 1] = False
            ids = ids[keep].reshape(len(line), n - 1)
            keep = np.ones(ranks.shape, bool)
            keep[line, at] = False
            ranks = ranks[keep].reshape(len(line), n - 2)
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < n - 2)
            ranks[left, at[left] - 1] = self.pairs(ids[left, at[left] - 1], ids[left, at[left]])
            ranks[right, at[right]] = self.pairs(ids[right, at[right]], ids[right, at[right] + 1])

    def long_word(self, word: bytes) -> np.ndarray:
        """The same merges in the same order for one long word: a heap of pairs over a linked list."""
        ids, n = self.first[np.frombuffer(word, np.uint8)].tolist(), len(word)
        rank = lambda a, b: self.pairs.pairs.get(ids[a] << 32 | ids[b])
        after, before, now = [*range(1, n), -1], [-1, *range(n - 1)], [rank(i, i + 1) for i in range(n - 1)] + [None]
        heap = [(r, i) for i, r in enumerate(now) if r is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if now[i] != r:
                continue
            j = after[i]
            ids[i], ids[j], now[j] = r, -1, None
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0:
                    now[a] = rank(a, after[a]) if after[a] >= 0 else None
                    if now[a] is not None:
                        heapq.heappush(heap, (now[a], a))
        return np.array([i for i in ids if i >= 0], "<i4")


@cache
def _encoder(path: str) -> ChunkEncoder:
    import regex
    split, words = regex.compile(SPLIT), WordEncoder(read_ranks(path))

    def encode(chunks: list[str]) -> list[bytes]:
        parts = [split.findall(c) for c in chunks]
        distinct = list(set().union(*parts))
        ids = {w: i.tobytes() for w, i in zip(distinct, words([w.encode() for w in distinct]))}
        return [ids[p[0]] if len(p) == 1 else b"".join(map(ids.__getitem__, p)) for p in parts]

    return ChunkEncoder(encode)


@cache
def _tokens(path: str) -> pa.Array:
    """The bytes of every token, by rank."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def join_tokens(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The joined bytes of each list of ids; empty for null."""
    found = tokens.take(ids.flatten())
    ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_numpy()])
    # The tokens' bytes lie one after the other, so a list's text reaches from its first token to its last.
    starts = np.frombuffer(found.buffers()[1], np.int64)[found.offset:][ends] if len(found) else ends
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(starts.tobytes()), found.buffers()[2] or pa.py_buffer(b"")])


def encode_texts(df: DataFrame, ranks: str) -> DataFrame:
    """Encode (id, text) rows: (id, ids array<int>).  Null and empty texts have no ids; all rows are kept."""
    def run(parts):
        for keys, texts in parts:
            ids = _encoder(ranks)(texts)
            ends = np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32)
            yield keys, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    key = df.schema[0].dataType.simpleString()
    return map_columns(df.select(*df.columns[:2]), run, f"id {key}, ids array<int>")


def decode_ids(df: DataFrame, ranks: str) -> DataFrame:
    """Decode (id, ids) rows to their bytes, keeping the ids: (id, ids, decoded binary)."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    ship_package(df.sparkSession)
    schema = f"id {df.schema[0].dataType.simpleString()}, ids array<int>, decoded binary"
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        tokens = _tokens(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                keys, ids = batch.slice(at, ROWS).columns
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip((keys, ids, join_tokens(ids, tokens)), types)], schema=types)

    return df.select(*df.columns[:2]).mapInArrow(run, schema)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by the multilingual ranks, decode it again, and report digests of both."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    coded = decode_ids(encode_texts(documents(spark, folder).select("doc_id", "text"), ranks), ranks)
    return coded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
