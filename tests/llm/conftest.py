import pytest

SCHEMA = "doc_id long, text string, lang string, source string, name string, count long, row long, fingerprint string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with columns whose names operators might use themselves."""
    def make(rows, lang="en", source="a"):
        return spark.createDataFrame([(i, t, lang, source, "x", 1, 2, "f") for i, t in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """NULL and empty texts, a very long one, ties, and a row that occurs twice."""
    long_text = " ".join(f"word{i % 997}" for i in range(60_000))
    return [(1, None), (2, ""), (3, " \n\t "), (4, long_text), (5, long_text), (6, "one"), (7, "same text"), (7, "same text"),
            (8, "Größe ñ 💩 \u0000 end")]
