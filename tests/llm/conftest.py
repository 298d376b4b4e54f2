import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fp string, t1 int, quality string, kept int"


@pytest.fixture(scope="session")
def docs(spark):
    """Texts made up for the tests: nulls, empty, blank and long ones, copies, repeated ids and extra columns."""
    long = " ".join(f"Word{i % 977} tail{i}" for i in range(30_000))
    texts = [
        (1, "The cat sat on the mat.\nAll rights reserved.\nIt slept there for the whole long afternoon, as cats do.", "a"),
        (2, "The cat sat on the mat.\nAll rights reserved.\nIt slept there for the whole long afternoon, as cats do.", "b"),
        (2, "Another text with a repeated id\nAll rights reserved.", "c"),
        (3, None, "d"),
        (4, "", "e"),
        (5, " \n\t ", None),
        (None, "A text without an id\nAll rights reserved.", "d"),
        (None, None, None),
        (6, long, "e"),
        (7, "Café naïve 你好 <|endoftext|> don't  stop\x1cnow", "f"),
        (8, "one two", "a"),
        (9, "All rights reserved.\n\nAll rights reserved.\nlast", "f"),
    ]
    rows = [(i, t, "en", s, len(t or ""), "x", 1, "y", 0) for i, t, s in texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder

