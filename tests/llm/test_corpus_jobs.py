"""The jobs on whole tables: every column against plain Python, on tables with nulls, repeated rows and odd texts."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rookery.llm import bpe, extraction, neardup, neighbours, packing, passages, pivots, quality, sharding
from rookery.llm.passages import PASSAGE
from rookery.llm.vocabulary import SPLIT, read_ranks, tokenizer_path
from rookery.tables import read_table


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    """(doc_id, text) of all rows, repeated ones too."""
    return [(r.doc_id, r.text or "") for r in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect()]


@pytest.fixture(scope="module")
def vectors(spark, odd_dir):
    """Ids and vectors of the rows that can be searched."""
    rows = read_table(spark, odd_dir, "embeddings").collect()
    kept = [r for r in rows if r.vec_id is not None and r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    return np.array([r.vec_id for r in kept]), np.array([r.embedding for r in kept], np.float64)


def test_packed_pieces_hold_each_token_once(spark, odd_dir, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = Counter((i, tuple(tokenizer.encode(t, add_special_tokens=False).ids + [1])) for i, t in texts)
    rows = packing.pack_documents(spark, odd_dir).collect()
    assert sum(r.length for r in rows) == sum(len(ids) * n for (_, ids), n in wanted.items())
    known = defaultdict(list)
    for doc, ids in wanted:
        known[doc].append(ids)
    for r in rows:
        assert any(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
                   for ids in known[r.doc_id])
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048


def test_encoded_documents_equal_the_library(spark, odd_dir, texts):
    import tiktoken
    ranks = read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    model = tiktoken.Encoding("check", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = Counter()
    for i, t in texts:
        ids = model.encode_ordinary(t)
        wanted[i, len(ids), digest(",".join(map(str, ids))), digest(t)] += 1
    rows = bpe.encode_documents(spark, odd_dir).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in rows) == wanted


def test_quality_is_scored_for_every_row(spark, odd_dir, texts):
    rows = quality.score_documents(spark, odd_dir).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    for r in rows:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
        if r.doc_id is not None:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)


def test_held_out_quality_is_told_apart(spark, sf001):
    labels = read_table(spark, sf001, "labels").select("doc_id", "quality")
    rows = quality.score_documents(spark, sf001).where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    good, poor = ([r.score for r in rows if r.quality == k] for k in (1, 0))
    assert np.mean([g > p for g in good for p in poor]) > 0.95


def test_shards_keep_their_law(spark, odd_dir, texts):
    rows = sharding.shard_documents(spark, odd_dir).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts)
    slots = defaultdict(list)
    for r in rows:
        assert 0 <= r.shard < 40 and r.law == "rows" and r.grown_shard is None
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[i]) for i in range(40)]
    assert max(sizes) - min(sizes) <= 1


def test_pages_have_one_row_each(spark, odd_dir):
    pages = read_table(spark, odd_dir, "pages").collect()
    rows = extraction.extract_pages(spark, odd_dir).collect()
    assert Counter((r.page_id, r.url) for r in rows) == Counter((p.page_id, p.url) for p in pages)
    assert all(r.n_chars == len(r.text) and "<p>" not in r.text for r in rows)


def test_grouped_documents(spark, odd_dir):
    for r in neardup.group_documents(spark, odd_dir).collect():
        assert r.doc_id is None or r.component_id <= r.doc_id and r.kept == (r.doc_id == r.component_id)


def ranked(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    return found


def test_top_products_equal_brute_force(spark, odd_dir, vectors):
    ids, values = vectors
    whole = np.floor(values * 64).astype(np.int64)
    found = ranked(pivots.search_embeddings(spark, odd_dir).collect())
    assert set(found) == {i for i in ids.tolist() if i % 20 == 0}
    for query, rows in found.items():
        if (ids == query).sum() > 1:
            continue  # a repeated query has several rows of each rank
        scores = whole @ whole[ids == query][0]
        best = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != query)[:20]
        assert rows == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]


def test_neighbours_have_exact_scores_in_order(spark, sf001):
    rows = read_table(spark, sf001, "embeddings").where("embedding is not null").collect()
    known = {r.vec_id: np.array(r.embedding, np.float64) for r in rows}
    ids, values = np.array(list(known)), np.array(list(known.values()))
    hits = total = 0
    for query, found in ranked(neighbours.search_embeddings(spark, sf001).collect()).items():
        assert query % 20 == 0 and [k for k, _, _ in found] == list(range(1, 21))
        assert [(-s, i) for _, i, s in found] == sorted((-s, i) for _, i, s in found)
        assert all(i != query and abs(s - known[query] @ known[i]) < 1e-9 for _, i, s in found)
        scores = np.where(ids == query, -np.inf, values @ known[query])
        hits += sum(s >= np.sort(scores)[-20] - 1e-12 for _, _, s in found)
        total += 20
    assert hits >= 0.9 * total


def test_listed_passages_are_long_and_known_to_their_source(spark, sf001):
    words = {r.doc_id: (r.text or "").encode().lower().split() for r in read_table(spark, sf001, "documents").select("doc_id", "text").collect()}
    rows = passages.list_passages(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.n_words >= PASSAGE and r.source_doc_id < r.doc_id and r.first_word + r.n_words <= len(words[r.doc_id])
        assert set(words[r.doc_id][r.first_word:r.first_word + r.n_words]) & set(words[r.source_doc_id])


def test_pipeline_stages_pass_on_documents(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd_dir)
        assert left.columns == docs.columns, name
        assert left.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty(), name
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.select(F.sum("length")).first()[0] > 0
