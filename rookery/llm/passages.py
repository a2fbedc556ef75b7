"""Passages that repeat, exactly or nearly, across documents.

A text is a sequence of word shingles.  For one hash function, the shingle of the lowest
hash in a range is the signature of every subsequence that holds it.  Splitting the text at
its lowest hash, then both sides at theirs, is a walk down a Cartesian tree; each node is a
compact window that stands for all subsequences with one signature, and those shorter than
a passage are never visited.  Documents with windows of one signature may share a passage
around it.  The windows of each hash function are joined on signatures, their intervals are
aligned and merged per pair of documents, and what they cover is confirmed on the words.

All windows of a signature are compared with its first holder only, which may share no more
than a common line with them.  Where a signature has other holders too, every stretch of the
shortest length around it is therefore linked once more, by all its words and by half of them.
A stretch's first holder has the whole stretch, so no exact passage depends on who else has a line of it.
A passage with edits on one side of such a line is found by the half on the other side.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.corpus import WorkTables, annotate, documents, map_columns, settle, unused, work_tables
from rookery.llm.shingles import mix, shingle_hashes, word_hashes

SHINGLE = 5
#: Shortest passage, in words.
PASSAGE = 50
#: Hash functions.  A passage of similarity 0.8 shares no signature with a probability of 0.8 percent, an exact one never.
HASHES = 3
#: Least share of a passage's shingles that the other text has.  With as many that only the other has,
#: this is a similarity of 0.8.
SHARED = 8 / 9

#: Shingles of a block; what is compared of a source are whole blocks.
BLOCK = 64
#: Shingles whose windows are found at a time.
TOGETHER = 200_000

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> np.ndarray:
    """Shingle hashes in order; none for a text shorter than one shingle."""
    words = word_hashes(text)
    return shingle_hashes(words, SHINGLE) if len(words) >= SHINGLE else words[:0]


def compact_windows(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """(lowest, start, end) of all Cartesian tree nodes that span ``shortest`` hashes or more, a tree for each range.

    The ranges come in order and don't overlap; all trees grow by one level at a time.  Of equal
    lowest hashes the middle one splits a range, so repetitive texts have flat trees too.
    """
    hashes = np.append(hashes, np.uint64(0))  # ranges may end at the last hash
    found = [(starts[:0],) * 3]
    while True:
        wide = ends - starts >= shortest
        starts, ends = starts[wide], ends[wide]
        if not len(starts):
            return tuple(np.concatenate(column) for column in zip(*found))
        edges = np.stack([starts, ends], axis=1).ravel()  # ranges and the gaps behind them
        lowest = np.minimum.reduceat(hashes, edges)
        hits = np.flatnonzero(hashes[edges[0]:] == np.repeat(lowest, np.diff(edges, append=len(hashes)))) + edges[0]
        at = hits[(np.searchsorted(hits, starts) + np.searchsorted(hits, ends)) // 2]
        found.append((at, starts, ends))
        starts, ends = np.stack([starts, at + 1], axis=1).ravel(), np.stack([at, ends], axis=1).ravel()


def windows(docs: DataFrame) -> DataFrame:
    """Windows of (id, text) rows: (signature, id, at, start, end) in shingle positions."""
    def several(parts):
        """Texts whose shingles together are not many more than ``TOGETHER``."""
        for keys, texts in parts:
            ids, rows, size = [], [], 0
            for key, text in zip(keys, texts):
                plain = shingles(text)
                if len(plain) > PASSAGE - SHINGLE:
                    ids.append(key)
                    rows.append(plain)
                    size += len(plain)
                if size > TOGETHER:
                    yield ids, rows
                    ids, rows, size = [], [], 0
            if rows:
                yield ids, rows

    def run(parts):
        for ids, rows in several(parts):
            plain, ids = np.concatenate(rows), pa.array(ids)
            ends = np.cumsum([len(row) for row in rows])
            starts = np.append(0, ends[:-1])
            for h in range(HASHES):
                hashes = mix(plain + np.uint64(h + 1))
                at, start, end = compact_windows(hashes, starts, ends, PASSAGE - SHINGLE + 1)
                text = np.searchsorted(ends, at, side="right")
                yield (hashes[at].view(np.int64), ids.take(pa.array(text)),
                       *((place - starts[text]).astype(np.int32) for place in (at, start, end)))

    return map_columns(docs, run, f"signature bigint, id {docs.schema[0].dataType.simpleString()}, at int, start int, end int")


def stretches(texts: DataFrame, crowded: DataFrame) -> DataFrame:
    """Stretches of text around (id, at, start, end) windows: (half, whole, id, at).

    ``whole`` tells the shingles of ``PASSAGE`` words and ``half`` those of their first half, which a word
    put in or left out further on doesn't change.  Halves go on to where half a passage ends beyond the
    window's lowest shingle, some without a whole.  A text that repeats a stretch has it once.
    """
    span = PASSAGE - SHINGLE + 1
    short = span // 2

    def run(parts):
        for ids, texts, found in parts:
            halves, wholes, owners, places = [], [], [], []
            for key, text, each in zip(ids, texts, found):
                plain = shingles(text)
                if len(plain) < span:  # another text with the same id
                    continue
                n = len(plain) - short + 1
                at, start, end = np.array([(w["at"], w["start"], w["end"]) for w in each]).T
                edges = np.zeros(n + 1, np.int64)
                np.add.at(edges, np.clip(np.maximum(start, at - span + 1), 0, n), 1)
                np.add.at(edges, np.clip(np.minimum(at + short, end - short) + 1, 0, n), -1)
                chosen = np.flatnonzero(edges.cumsum()[:n])
                half = runs(plain, short)
                # Two halves and what is left between them tell a stretch.
                whole = half.copy()
                whole[:n - span + short] = mix(half[:n - span + short] + mix(half[span - short:]))
                half, whole = half[chosen], whole[chosen]
                _, once = np.unique(whole, return_index=True)
                halves.append(half[once])
                wholes.append(whole[once])
                owners += [key] * len(once)
                places.append(chosen[once])
            if halves:
                yield (np.concatenate(halves).view(np.int64), np.concatenate(wholes).view(np.int64), owners,
                       np.concatenate(places).astype(np.int32))

    grouped = crowded.groupBy("id").agg(F.collect_list(F.struct("at", "start", "end")).alias("found"))
    return map_columns(texts.join(grouped, "id").select("id", "text", "found"), run,
                       f"half bigint, whole bigint, id {texts.schema['id'].dataType.simpleString()}, at int")


def runs(plain: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` shingles, each put together from two that overlap."""
    width = 1
    while width < size:
        step = min(width, size - width)
        plain, width = mix(plain[:-step] + mix(plain[step:])), width + step
    return plain


def shared_runs(known: np.ndarray, places: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges of at least ``PASSAGE`` words in a text whose shingles ``other`` mostly has.

    The text's shingles are ``known[places]``, with ``known`` sorted and distinct.
    """
    at = np.searchsorted(known, other)
    at[at == len(known)] = 0
    held = np.zeros(len(known), bool)
    held[at[known[at] == other]] = True
    same = np.concatenate([[False], held[places], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    runs: list[list[int]] = []  # start, end, shingles shared
    for start, end in edges.reshape(-1, 2).tolist():
        run = [start, end, end - start]
        while runs and runs[-1][2] + run[2] >= SHARED * (run[1] - runs[-1][0]):
            before = runs.pop()
            run = [before[0], run[1], before[2] + run[2]]
        runs.append(run)
    return [(a, b + SHINGLE - 1) for a, b, _ in runs if b - a + SHINGLE - 1 >= PASSAGE]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of (id, text) rows that a document with a smaller id has too: (id, start, end, source).

    ``start`` and ``end`` count words; overlapping passages of one document are one, and ``source``
    is the smallest document that has a part of it.  The first document of a passage isn't listed
    for it.  Null, empty and short texts have no passages; rows with a null id take no part, and
    those that share an id are one document.
    """
    docs = docs.toDF("id", "text").where("id is not null")
    with work_tables(docs.sparkSession) as work:
        return settle(_find(docs, work), "passages")


def _find(docs: DataFrame, work: WorkTables) -> DataFrame:
    # One exchange serves both the first holders and the windows that are compared with them.
    found = windows(docs).repartition("signature")
    first = found.groupBy("signature").agg(F.min(F.struct("id", "at", "start", "end")).alias("f"), F.max("id").alias("last"),
                                           F.count(F.lit(1)).alias("holders")).where("f.id < last")
    shared = work.write(found.join(first, "signature").select("id", "at", "start", "end", "f", "holders"), "windows")
    left = F.least(F.col("at") - F.col("start"), F.col("f.at") - F.col("f.start"))
    right = F.least(F.col("end") - F.col("at"), F.col("f.end") - F.col("f.at"))
    span = PASSAGE - SHINGLE + 1
    aligned = shared.where(F.col("id") != F.col("f.id")).select(
        "id", F.col("f.id").alias("source"), (F.col("f.at") - left).alias("start"), (F.col("f.at") + right).alias("end")).where(
        F.col("end") - F.col("start") >= span)
    # The steps below all join on the id, so texts move once.
    texts = work.write_by(docs, "id", "texts")
    # A text has a stretch once among its many, so even one that all texts have is a small share of the rows.
    first_with = lambda *same: F.min(F.struct("id", "at")).over(Window.partitionBy(*same))
    again = stretches(texts, shared.where("holders > 2")).repartition("half").withColumn("exact", first_with("half", "whole")).withColumn("near", first_with("half"))
    linked = again.select("id", F.explode(F.array_distinct(F.array("exact", "near"))).alias("f")).where(F.col("id") != F.col("f.id")).select(
        "id", F.col("f.id").alias("source"), (F.col("f.at") - span).alias("start"), (F.col("f.at") + 2 * span).alias("end"))
    # Intervals end at whole blocks, so few of them differ.
    blocks = F.struct(F.greatest(F.floor(F.col("start") / BLOCK), F.lit(0)).cast("int").alias("start"), F.ceil(F.col("end") / BLOCK).cast("int").alias("end"))
    asked = work.write(aligned.union(linked).groupBy("id", "source").agg(F.collect_set(blocks).alias("blocks")), "intervals")

    def cut(parts):
        for ids, sources, intervals, texts in parts:
            regions, plain, last = [], shingles(None), None
            for text, each in zip(texts, intervals):
                if text != last:  # a source's rows come one after another
                    plain, last = shingles(text), text
                wanted = np.zeros(len(plain), bool)
                for i in each:
                    wanted[i["start"] * BLOCK:i["end"] * BLOCK] = True
                regions.append(plain[wanted].astype(np.uint32).tobytes())
            yield ids, sources, regions

    key = docs.schema["id"].dataType.simpleString()
    regions = map_columns(asked.join(texts.select(F.col("id").alias("source"), "text"), "source").select("id", "source", "blocks", "text"),
                          cut, f"id {key}, source {key}, region binary")
    # Every region surrounds something that the document has too, so a group follows the length of its own text.
    whole = regions.groupBy("id").agg(F.collect_list(F.struct("source", "region")).alias("regions")).join(texts, "id").select("id", "text", "regions")

    def compare(parts):
        for ids, texts, regions in parts:
            rows = []
            for key, text, others in zip(ids, texts, regions):
                (known, places), merged = np.unique(shingles(text).astype(np.uint32), return_inverse=True), []
                for start, end, source in sorted((a, b, o["source"]) for o in others if len(known)
                                                 for a, b in shared_runs(known, places, np.frombuffer(o["region"], np.uint32))):
                    if merged and start < merged[-1][2]:
                        merged[-1][2:] = max(end, merged[-1][2]), min(source, merged[-1][3])
                    else:
                        merged.append([key, start, end, source])
                rows += merged
            if rows:
                yield tuple(zip(*rows))

    return map_columns(whole, compare, f"id {key}, start int, end int, source {key}")


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given ranges of words, which are in order and don't overlap."""
    raw = text.encode()
    starts = [m.start() for m in _WORD.finditer(raw)] + [len(raw)]
    kept, at = [], 0
    for a, b in spans:
        kept.append(raw[at:starts[a]])
        at = starts[min(b, len(starts) - 1)]
    return b"".join([*kept, raw[at:]]).decode()


def remove_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (documents) without passages that an earlier document has too.

    All rows and columns stay; ``n_chars`` follows the text where there is such a column.
    A text that only repeats others becomes empty.
    """
    passages = repeated_passages(docs.select("doc_id", "text"))
    column = unused(docs, "spans")
    spans = passages.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(column))
    joined = docs.join(spans, docs["doc_id"] == spans["id"], "left").select(*[docs[c] for c in docs.columns], spans[column])
    left = unused(joined, "left")

    def run(texts, found):
        return [[cut_words(t, [(s["start"], s["end"]) for s in each]) if each else t for t, each in zip(texts, found)]]

    cut = annotate(joined, ["text", column], run, f"`{left}` string")
    new = {"text": F.col(left), "n_chars": F.coalesce(F.when(F.col(column).isNotNull(), F.char_length(left)), "n_chars")
           if "n_chars" in docs.columns else None}
    return cut.select(*[new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns])


def list_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of 50 words or more that an earlier document has too."""
    found = repeated_passages(documents(spark, folder).select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), F.col("start").alias("first_word"), (F.col("end") - F.col("start")).alias("n_words"),
                        F.col("source").alias("source_doc_id"))
