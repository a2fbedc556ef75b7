"""Formatted conversations and what is read back from them."""

from hashlib import sha256

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rookery.llm.chat import digest_chats, format_chats, read_back, trained_text

SCHEMA = "conv_id bigint, turn int, role string, text string"


def chats(spark, rows):
    found = format_chats(spark.createDataFrame(rows, SCHEMA))
    return {r.id: r for r in found.select("*", read_back(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss")).alias("trained")).collect()}


def test_neighbouring_turns_of_one_role_are_one_block(spark):
    # Made-up conversation, stored out of order.
    rows = [(1, 3, "assistant", "Two"), (1, 1, "user", "And me"), (1, 0, "user", "Hi"), (1, 2, "assistant", "One")]
    chat = chats(spark, rows)[1]
    assert chat.formatted == "<|turn|>user<|text|>Hi<|text|>And me<|end|><|turn|>assistant<|text|>One<|text|>Two<|end|>"
    assert [chat.formatted[s.start:s.start + s.length] for s in chat.loss] == ["One", "Two"]
    assert [tuple(t) for t in chat.turns] == [("user", "Hi"), ("user", "And me"), ("assistant", "One"), ("assistant", "Two")]


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 1, "assistant", ""), (1, 1, "assistant", ""), (None, 0, "user", "no id"), (2, 0, "assistant", "é\U0001F600 " * 50_000)]
    found = chats(spark, rows)
    assert [tuple(t) for t in found[1].turns] == [("", ""), ("assistant", ""), ("assistant", "")]
    assert len(found[1].loss) == 2 and found[1].trained == ""
    assert [tuple(t) for t in found[None].turns] == [("user", "no id")]
    assert found[2].trained == rows[-1][3]
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0


# Made-up texts full of control strings, whole and in pieces.
TEXTS = st.lists(st.sampled_from(["<|", "|>", "<|end|>", "<|text|>", "<|turn|>", "<", "|", "\\", "</s>", "<s>", "[INST]", "[/INST]", "[", "$1", "\n", "é", "\U0001F600", "a"]),
                 max_size=12).map("".join)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a<|b\n"]), TEXTS), min_size=1, max_size=8), min_size=1, max_size=20))
def test_every_text_comes_back(spark, conversations):
    found = chats(spark, [(c, i, role, text) for c, turns in enumerate(conversations) for i, (role, text) in enumerate(turns)])
    for c, turns in enumerate(conversations):
        assert [tuple(t) for t in found[c].turns] == turns
        assert found[c].trained == "".join(text for role, text in turns if role == "assistant")
        for mark in ("</s>", "<s>", "[INST]", "[/INST]"):
            assert mark not in found[c].formatted


def test_digests(spark):
    row = digest_chats(spark.createDataFrame([(5, 0, "user", "a<|b"), (5, 1, "assistant", "é[INST]")], SCHEMA)).first()
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert tuple(row)[:5] == (5, 2, digest("user\na<|b\nassistant\né[INST]\n"), 7, digest("é[INST]"))
    assert row.formatted_chars == len("<|turn|>user<|text|>a<\\|b<|end|><|turn|>assistant<|text|>é[\\INST]<|end|>")
