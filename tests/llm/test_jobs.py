"""The corpus jobs and the pipeline over small tables, against plain versions of their results."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gamelens.llm import jobs, simhash

SPACE = "\t\n\x0b\x0c\r "


def words(text):
    return [w for w in re.split(f"[{SPACE}]+", text or "") if w]


@pytest.fixture(scope="module")
def folder(spark, odd_rows, tmp_path_factory):
    """The odd rows, with unique ids, near copies, pages with a shared line and a clashing column."""
    pages = [f"Made up page {i} about {'birds' if i % 2 else 'rivers'} " + "and so on " * 20
             + f"\nShared Line \nlast {i} # words" for i in range(14)]
    texts = [row[1] for row in odd_rows] + pages + [pages[0], pages[0] + " "]
    sources = [row[3] for row in odd_rows] + ["a", "b", None, "d"] * 4
    langs = [row[2] for row in odd_rows] + ["en"] * 16
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, *row, "kept") for i, row in enumerate(zip(texts, langs, sources))]
    schema = "doc_id long, text string, lang string, source string, fingerprint string"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i >= len(odd_rows)), 0) for i in range(len(rows))] + [(3, None, None), (3, 0, 1)]
    (spark.createDataFrame(labels, "doc_id long, quality int, toxic int").dropna()
     .write.parquet(f"{root}/labels.parquet"))
    return root


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())


def test_near_duplicates(spark, folder, texts):
    prints = {i: simhash.fingerprint_of(text, simhash.SHINGLE_WORDS) for i, text in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
                 for i in prints}
    found = jobs.group_near_duplicates(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{prints[i] % 2 ** 64:016x}", group[i]) for i in prints}


def test_line_dedup(spark, folder, texts):
    def keys(text):
        return [line.strip(SPACE).lower() for line in (text or "").split("\n")]

    seen = Counter(key for text in texts.values() for key in set(keys(text)))
    found = jobs.dedup_lines(spark, folder).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        kept = [line for line, key in zip(text.split("\n"), keys(text)) if not (key and seen[key] >= 10)]
        assert (row.n_lines, row.n_dropped) == (len(keys(text)), len(keys(text)) - len(kept))
        assert row.kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_text_counts(spark, folder, texts):
    for row in jobs.judge_documents(spark, folder).collect():
        text = texts[row.doc_id] or ""
        own = words(text)
        windows = Counter(tuple(own[i:i + 3]) for i in range(len(own) - 2))
        repeated = {i + j for i in range(len(own) - 2) if windows[tuple(own[i:i + 3])] > 1
                    for j in range(3)}
        lines = Counter(line for line in text.split("\n") if words(line))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(own), len("".join(own)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(lines.values()) - len(lines), len(repeated))
        assert row.base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))
        assert not (row.base_failed and row.kept)


def test_source_mixing(spark, folder, texts):
    source = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source").collect())
    sizes, taken = defaultdict(int), defaultdict(int)
    found = jobs.mix_sources(spark, folder).collect()
    for row in found:
        assert row.size == len(words(texts[row.doc_id])) and row.taken <= 3 * row.size
        assert row.taken == row.size * len(row.positions) and row.positions == sorted(row.positions)
        sizes[source[row.doc_id]] += row.size
        taken[source[row.doc_id]] += row.taken
    for row in found:
        assert row.source_size == sizes[source[row.doc_id]]
        assert taken[source[row.doc_id]] <= row.target + 1e-6 <= 3 * row.source_size + 1e-3
    assert sum({source[r.doc_id]: r.target for r in found}.values()) == pytest.approx(sum(sizes.values()))


def test_words_taken_are_those_of_the_training_stream(spark, folder, monkeypatch):
    stream = jobs.mixing.stream
    monkeypatch.setattr(jobs.mixing, "stream", lambda mixed: stream(mixed).where("__time < 0.5"))
    positions = [p for row in jobs.mix_sources(spark, folder).collect() for p in row.positions]
    assert positions and max(positions) < 0.5


def test_every_document_is_scored(spark, folder, texts):
    for job in (jobs.score_quality, jobs.identify_languages, jobs.score_texts):
        rows = job(spark, folder).collect()
        assert sorted(r.doc_id for r in rows) == sorted(texts)
        assert all(r.score is not None for r in rows)


def test_pipeline_stages_keep_columns_and_clean_rows(spark, folder, tmp_path):
    docs = jobs.read(spark, folder, "documents")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        assert stage(spark, docs.limit(0), folder).collect() == [], name
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        after = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert after.columns == docs.columns, name
            assert {r[0] for r in after.select("fingerprint").collect()} == {"kept"}, name
            docs = after
    # All pages are near copies of the first one.
    assert after.where(F.col("decoded").contains("rivers")).count() > 0
