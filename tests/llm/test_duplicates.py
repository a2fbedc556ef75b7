"""Near-duplicate groups and repeated passages against brute force on made-up texts."""

import random

import numpy as np

from rookery.llm.neardup import keep_one, near_duplicates, parity_sketch, shingle_set
from rookery.llm.passages import compact_windows, remove_passages, repeated_passages, shingles
from rookery.llm.shingles import word_hashes


def prose(pick, n):
    return ["".join(pick.choice("abdeimnorst") for _ in range(pick.randrange(2, 9))) for _ in range(n)]


def family_corpus():
    pick = random.Random(4)
    docs = {}
    for family in range(12):
        base = prose(pick, pick.choice([4, 30, 150]))
        for _ in range(pick.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(pick.randrange(0, 5)):
                copy[pick.randrange(len(copy))] = "changed"
            docs[len(docs)] = " ".join(copy)
    return docs | {500: None, 501: "", 502: " \n ", 503: "one", 504: "One", 505: "word " * 20000}


def test_groups_equal_brute_force(make_docs):
    docs = family_corpus()
    sets = {i: set(shingle_set(t, 3).tolist()) for i, t in docs.items()}
    group = {i: i for i in docs}
    moved = True
    while moved:
        moved = False
        for a in docs:
            for b in docs:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    moved = True
    rows = near_duplicates(make_docs(docs).select("doc_id", "text"), size=3, percent=85).collect()
    assert {r.id: r.component_id for r in rows} == group
    assert {r.id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}


def test_one_of_each_group_stays(make_docs):
    docs = make_docs([(3, "a b c d e f g"), (1, "A b c d e f g"), (2, None), (None, "x"), (None, "x"), (None, None),
                      (4, "other words"), (4, "other words"), (4, "another text")])
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    rows = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert rows == [(0, ""), (0, "x"), (1, "A b c d e f g"), (2, ""), (4, "another text"), (4, "other words")]
    assert keep_one(docs.limit(0)).count() == 0


def test_sketch_never_overstates_a_difference():
    pick = random.Random(2)
    for _ in range(50):
        words = prose(pick, 60)
        a, b = shingle_set(" ".join(words), 3), shingle_set(" ".join(words[pick.randrange(20):] + prose(pick, 5)), 3)
        bits = sum(bin(int(x) & (1 << 64) - 1).count("1") for x in parity_sketch(a) ^ parity_sketch(b))
        assert bits <= len(set(a.tolist()) ^ set(b.tolist()))


def test_windows_cover_all_long_subsequences():
    hashes = shingles(" ".join(prose(random.Random(9), 120) + ["again"] * 40))
    ranges = np.array([[0, 90], [90, 100], [100, len(hashes)]])
    found = list(zip(*compact_windows(hashes, *ranges.T, 10)))
    for first, last in ranges:
        for start in range(first, last - 9, 3):
            for end in range(start + 10, last + 1, 7):
                low = hashes[start:end].min()
                assert any(first <= a <= start and end <= b <= last and start <= at < end and hashes[at] == low for at, a, b in found)


def test_equal_words_have_equal_hashes():
    pick = random.Random(12)
    edge = "x" * 65_530  # words across the borders of blocks
    texts = ["", " ", "A b\ta \n B\x0bc\x1cd  ", "\u00c4 \u00e4 a\u00a0b", edge + " abcdefghij " + edge * 3 + " tail", "".join(pick.choice("aAbB \n") for _ in range(200_000))]
    word_of, hash_of = {}, {}
    for text in texts:
        words = text.encode().lower().split()
        hashes = word_hashes(text).tolist()
        assert len(words) == len(hashes)
        for word, value in zip(words, hashes):
            assert hash_of.setdefault(word, value) == value and word_of.setdefault(value, word) == word


def test_repeated_passages_are_cut(make_docs):
    pick = random.Random(6)
    own = [prose(pick, 80) for _ in range(6)]
    passage, line = prose(pick, 60), prose(pick, 9)
    near = list(passage)
    near[30] = "edited"
    texts = {0: own[0] + passage, 1: own[1][:40] + passage + own[1][40:], 2: near + own[2], 3: line + own[3], 4: own[4] + line}
    docs = make_docs({i: " ".join(t) for i, t in texts.items()} | {7: None, 8: "", 9: "word " * 5000})
    found = {(r.id, r.start, r.end, r.source) for r in repeated_passages(docs.select("doc_id", "text")).collect()}
    assert found == {(1, 40, 100, 0), (2, 0, 60, 0)}
    cut = remove_passages(docs)
    assert cut.columns == docs.columns
    rows = {r.doc_id: r for r in cut.collect()}
    assert rows[1].text == " ".join(own[1]) and rows[1].n_chars == len(rows[1].text)
    assert rows[2].text == " ".join(own[2]) and rows[0].text == " ".join(texts[0]) and rows[7].text is None
    assert remove_passages(docs.limit(0)).count() == 0


def test_passages_around_a_common_line_are_found(make_docs):
    pick = random.Random(8)
    texts, want = {}, set()
    for i in range(0, 60, 3):
        line, before, after = prose(pick, 45), prose(pick, 6), prose(pick, 7)
        passage = before + line + after
        near = before + line[:20] + ["edited"] + line[21:] + after
        texts[i] = prose(pick, 30) + line + prose(pick, 30)  # the first holder has the line only
        texts[i + 1] = prose(pick, 40) + passage + prose(pick, 20)
        texts[i + 2] = prose(pick, 10) + (near if i % 2 else passage) + prose(pick, 50)
        want.add((i + 2, 10, 68, i + 1))
    docs = make_docs({i: " ".join(t) for i, t in texts.items()}).select("doc_id", "text")
    assert {(r.id, r.start, r.end, r.source) for r in repeated_passages(docs).collect()} == want


def test_passages_with_a_word_put_in_beside_a_common_line(make_docs):
    pick = random.Random(3)
    texts = {}
    for i in range(0, 300, 3):
        line, before, after = prose(pick, 40), prose(pick, 12), prose(pick, 12)
        near = before[:5] + ["more"] + before[5:] + line + after if i % 2 else before + line + after[:6] + ["more"] + after[6:]
        texts[i] = prose(pick, 30) + line + prose(pick, 30)  # the first holder has the line only
        texts[i + 1] = prose(pick, 40) + before + line + after + prose(pick, 20)
        texts[i + 2] = prose(pick, 10) + near + prose(pick, 50)
    docs = make_docs({i: " ".join(t) for i, t in texts.items()}).select("doc_id", "text")
    found = {r.id: r for r in repeated_passages(docs).collect()}
    assert set(found) == {i + 2 for i in range(0, 300, 3)}
    assert all(r.source == r.id - 1 and r.start <= 17 and r.end >= 68 for r in found.values())
