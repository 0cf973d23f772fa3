"""BPE encoding and token files against the tokenizers library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gamelens.llm import bpe, token_files
from gamelens.llm.words import encode_texts


def _library_ids(path, texts):
    library = Tokenizer.from_file(path)
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(alphabet="abcsté'’!<|>İΣß \n\t漢😀̧12ﬁ", max_size=40), max_size=5))
def test_segment_tree_equals_library(tokenizer_path, texts):
    model = bpe.load(tokenizer_path)
    found = encode_texts(pa.array(texts, pa.string()), model.special, model.encode_words)
    assert found.to_pylist() == _library_ids(tokenizer_path, texts)


def test_very_long_words_equal_library(tokenizer_path):
    random = np.random.default_rng(5)
    texts = ["a" * 5000, "".join(random.choice(list("etaoinsé"), 20_000)) + " ab", "x"]
    model = bpe.load(tokenizer_path)
    found = encode_texts(pa.array(texts), model.special, model.encode_words)
    assert found.to_pylist() == _library_ids(tokenizer_path, texts)


def test_encode_and_decode_columns(odd, odd_rows, tokenizer_path):
    ids = bpe.encode(F.col("text"), tokenizer_path)
    rows = odd.select("text", ids.alias("ids")).withColumn(
        "back", bpe.decode(F.col("ids"), tokenizer_path)).collect()
    library = Tokenizer.from_file(tokenizer_path)
    assert len(rows) == len(odd_rows)
    for row, expected in zip(rows, _library_ids(tokenizer_path, [r.text for r in rows])):
        assert row.ids == expected
        assert row.back == library.decode(expected, skip_special_tokens=False)


def test_elias_fano_returns_every_boundary():
    random = np.random.default_rng(3)
    for high in (1, 5, 1000, 10 ** 6):
        values = np.concatenate([[0], np.cumsum(random.integers(0, high, 700))])
        coded = token_files.EliasFano.encode(values)
        assert (coded.select(np.arange(len(values))) == values).all()
        assert 8 * (len(coded.low) + len(coded.high)) <= len(values) * (
            np.log2(max(values[-1] / len(values), 1)) + 3) + 16


def test_token_files_hold_all_documents_in_order(spark, odd, odd_rows, empty, tokenizer_path,
                                                 tmp_path):
    path = f"{tmp_path}/tokens"
    token_files.write_token_files(odd, path, tokenizer_path, end_id=2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in rows]
    expected = [i + [2] for i in _library_ids(tokenizer_path, [r[1] for r in odd_rows])]
    assert sorted(ids) == sorted(expected)
    assert [r.start for r in rows] == [0, *np.cumsum([len(i) for i in ids])[:-1]]
    assert [r.doc_id for r in rows] == [None, *sorted(r[0] for r in odd_rows if r[0] is not None)]

    token_files.write_token_files(empty, f"{path}-empty", tokenizer_path, end_id=2)
    assert token_files.read_token_files(spark, f"{path}-empty").count() == 0
