import pytest
from prose import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, copy string, words int, anchor string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with ids from 1 and columns whose names operators also use inside."""

    def make(texts, first=1):
        rows = [(first + k, t, "en" if k % 3 else None, f"s{k % 4}", len(t or ""), 7, "x", 1, None) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Nulls, empty, blank and very long texts, one endless word, repeated rows and a null id."""
    texts = [None, "", " \n\t ", "a", prose(1, 40), prose(1, 40), "x" * 300_000, prose(2, 30_000), "the " * 500, "no break \x1c é 👩"]
    docs = make_docs(texts)
    return docs.union(docs.where("doc_id = 5")).union(docs.where("doc_id = 8").selectExpr("cast(null as long)", *docs.columns[1:]))
