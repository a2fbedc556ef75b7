"""BPE and packing against the public tokenizer libraries, and exact round trips."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rookery.llm import bpe, packing
from rookery.llm.vocabulary import SPLIT, read_ranks, tokenizer_path

ODD = ["", " ", "a", "it's  two\n\n lines ", "x" * 1500, "!" * 5000, "ß½Ⅻ٣ 漢字 😀\x1c\x85\xa0end", "<|endoftext|>"]


def texts(seed=3):
    pick = random.Random(seed)
    return ODD + ["".join(pick.choice(" \n'sdltreAB12.,é漢​") for _ in range(pick.randrange(60))) for _ in range(500)]


def test_ids_equal_tiktoken():
    import tiktoken
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    model = tiktoken.Encoding("check", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    got = [np.frombuffer(b, "<u4").tolist() for b in bpe._encoder(path)(texts())]
    assert got == [model.encode_ordinary(t) for t in texts()]


def test_round_trip(spark, make_docs):
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    rows = [*enumerate(ODD), (90, None), (91, "same"), (91, "same")]
    coded = bpe.encode_texts(make_docs(rows).select("doc_id", "text"), path)
    back = sorted((r.id, bytes(r.decoded).decode()) for r in bpe.decode_ids(coded, path).collect())
    assert back == sorted((i, t or "") for i, t in rows)


@pytest.mark.parametrize("partitions", [1, 5])
def test_packing_loses_no_token(make_docs, partitions):
    from tokenizers import Tokenizer
    path = tokenizer_path("byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    docs = {i: t for i, t in enumerate(texts())} | {1000: None}
    pieces = packing.pack(make_docs(docs).select("doc_id", "text").repartition(partitions), path, 1, length=64)
    rows = pieces.collect()
    whole = {}
    for r in sorted(rows, key=lambda r: (r.id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(whole.get(r.id, []))
        whole.setdefault(r.id, []).extend(ids)
    assert whole == {i: model.encode(t or "", add_special_tokens=False).ids + [1] for i, t in docs.items()}
    full = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == full.get(r.sequence_id, 0)
        full[r.sequence_id] = r.offset + r.length
    assert sorted(full) == list(range(len(full)))
    assert all(full[s] == 64 for s in sorted(full)[:-1])
    joined = {r.sequence_id: len(r.ids) // 4 for r in packing.sequences(pieces).collect()}
    assert joined == full
    crc = packing.pack_pieces(make_docs({1: "a b"})).first()
    assert crc.ids_crc32 == zlib.crc32(np.array(model.encode("a b").ids + [1], "<u4").tobytes())


def test_packing_an_empty_table(make_docs):
    assert packing.pack_pieces(make_docs({})).count() == 0


def test_tokens_are_joined_by_list():
    ids = pa.array([[9], [2, 0, 1], None, [], [1, 1]], pa.list_(pa.int32())).slice(1)
    tokens = pa.array([b"a", b"\xff", b"cd"], pa.large_binary())
    assert bpe.join_tokens(ids, tokens).to_pylist() == [b"cda\xff", b"", b"", b"\xff\xff"]
    assert bpe.join_tokens(ids.slice(1, 2), tokens).to_pylist() == [b"", b""]
