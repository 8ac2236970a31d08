import pytest

# Made-up texts: copies, near copies, nulls, odd white space, markup-free junk.
BASE = " ".join(f"word{i % 97} and{i % 13} Then{i % 7}" for i in range(300))
TEXTS = [
    BASE,
    BASE,
    BASE.upper(),
    BASE + " tail",
    None,
    "",
    "  \t\n ",
    "one",
    "One two",
    "é É ß — 漢字かな 👍 tail|end ,. ...,",
    "the quick brown fox jumps over the lazy dog near a river bank today",
    "x" * 5000,
    "line\nline\nline " * 400,
]


@pytest.fixture()
def texts():
    return list(TEXTS)


@pytest.fixture()
def docs(spark, texts):
    """Documents with an extra column and one without a source."""
    rows = [(i * 3, t, None if i == 4 else f"s{i % 3}", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, component string")


@pytest.fixture()
def data_dir(docs, scratch):
    """A data folder with the documents table."""
    docs.write.parquet(f"{scratch}/documents.parquet")
    return scratch
