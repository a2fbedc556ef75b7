"""Packing tokenized documents into sequences of fixed length by concatenating and cutting.

The documents' tokens form one long stream.  A first pass tokenizes every document and
notes how many tokens of its partition precede it; partition totals, summed in order,
then give every document its place in the stream.  A second pass cuts each document
where a sequence ends, without moving any other document.  All sequences but the last
are full.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.corpus import documents, map_columns, settle
from rookery.llm.vocabulary import SPLIT, ChunkEncoder, read_ranks, tokenizer_path

SEQUENCE = 2048


@cache
def _encoder(path: str) -> ChunkEncoder:
    import tiktoken
    model = tiktoken.Encoding("stream", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    return ChunkEncoder(lambda chunks: [np.array(ids, "<u4").tobytes()
                                        for ids in map(model.encode_ordinary, chunks)])


def token_stream(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Tokenize (id, text) rows: (id, ids, n_tokens, stream_start), ``ids`` as unsigned 16-bit little-endian.

    ``end_id`` closes every document, so a null or empty text has one token.  Vocabularies
    of more than 65,536 ids are refused.
    """
    if max(read_ranks(tokenizer).values()) >= 1 << 16 or end_id >= 1 << 16:
        raise ValueError("token ids must fit in 16 bits")

    def tokenize(parts):
        encode, part, before = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for keys, texts in parts:
            ids = [np.append(np.frombuffer(b, "<u4"), end_id).astype("<u2") for b in encode(texts)]
            sizes = np.array([len(i) for i in ids])
            yield keys, [i.tobytes() for i in ids], sizes, np.full(len(ids), part), before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())

    key = docs.schema[0].dataType.simpleString()
    told = settle(map_columns(docs, tokenize, f"id {key}, ids binary, n_tokens bigint, part bigint, before bigint"), "tokens")
    totals = told.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row a partition of the first pass.
    starts = totals.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("base"))
    return told.join(starts, "part").select("id", "ids", "n_tokens", (F.col("base") + F.col("before")).alias("stream_start"))


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE) -> DataFrame:
    """Pack (id, text) rows into sequences of ``length`` tokens; one row per piece of a document.

    Returns id, start (tokens of the document before the piece), length, ids (unsigned
    32-bit little-endian), doc_tokens, sequence_id and offset (the piece's place in its sequence).
    Every row is packed, repeated ids and null texts too; an empty table gives no piece.
    """
    stream = token_stream(docs.select(*docs.columns[:2]), tokenizer, end_id)

    def cut(parts):
        for keys, ids, sizes, starts in parts:
            sizes, starts = np.array(sizes), np.array(starts)
            first = starts // length
            count = (starts + sizes - 1) // length - first + 1
            doc = np.repeat(np.arange(len(keys)), count)
            sequence = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            begin = np.maximum(sequence * length, starts[doc])
            end = np.minimum((sequence + 1) * length, (starts + sizes)[doc])
            a, b = begin - starts[doc], end - starts[doc]
            wide = [np.frombuffer(i, "<u2").astype("<u4") for i in ids]
            yield ([keys[d] for d in doc], a, b - a, [wide[d][x:y].tobytes() for d, x, y in zip(doc, a, b)],
                   sizes[doc], sequence, begin - sequence * length)

    key = docs.schema[0].dataType.simpleString()
    return map_columns(stream, cut, f"id {key}, start bigint, length bigint, ids binary, doc_tokens bigint,"
                                    " sequence_id bigint, offset bigint")


def sequences(pieces: DataFrame) -> DataFrame:
    """Join the pieces of each sequence in order: (sequence_id, doc_ids, ids).  A group has one sequence's tokens."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "id", F.hex("ids").alias("ids"))))
    return pieces.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.col("p.id").alias("doc_ids"), F.unhex(F.array_join("p.ids", "")).alias("ids"))


def pack_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack documents (doc_id, text) into training sequences and report each piece with its ids' checksum."""
    pieces = pack(docs.select("doc_id", "text"), tokenizer or tokenizer_path("byte_bpe_50k.json"), end_id=1)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, each document closed by id 1."""
    return pack_pieces(documents(spark, folder))
