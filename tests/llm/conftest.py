"""Small documents that the corpus tests share."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Made up for the tests: nulls, empty and long texts, repeated rows and ids, odd white space.
ODD_ROWS = [
    (1, "The quick brown fox\njumps over the lazy dog\nshared line", "en", "a", 1),
    (1, "The quick brown fox\njumps over the lazy dog\nshared line", "en", "a", 1),
    (2, None, "en", "a", None),
    (3, "", None, None, 0),
    (4, " \t\x0b ", "de", "b", 4),
    (None, "Ein Text ohne Nummer\n  SHARED line\t", "de", None, 9),
    (5, "word " * 30_000, "en", "b", 150_000),
    (6, "x", "en", "c", 1),
    (6, "It's é ΑΣ <|endoftext|> 12!! </s>\nShared Line\n\n", "fr", "c", 3),
    (-7, "The quick brown fox\njumps over the lazy dog\nshared  line", "en", "a", 1),
]


@pytest.fixture(scope="session")
def odd_rows():
    return ODD_ROWS


@pytest.fixture
def odd(spark):
    return spark.createDataFrame(ODD_ROWS, DOCUMENTS)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    import os
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
