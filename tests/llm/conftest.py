import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, blanks, copies, a very long text and columns with clashing names."""
    words = "the quick brown fox jumps over the lazy dog while seven cats watch from a warm roof".split()
    long = " ".join(f"{w}{i % 97}" for i in range(9000) for w in words[:3])
    texts = [None, "", "   ", "Same text here twice", "same TEXT here twice", "Same text here twice", "Été", "été",
             long, "12345 67", "<|endoftext|> ends", " ".join(words), " ".join(words)]
    rows = [(i, t, "en" if i % 3 else None, "x", "y", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string, run string, print int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
