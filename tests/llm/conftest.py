import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, id string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with columns whose names operators might use themselves."""
    def make(texts):
        rows = [(i, t, "en", None, len(t or ""), 0.5, "x") for i, t in (texts.items() if isinstance(texts, dict) else texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return make
