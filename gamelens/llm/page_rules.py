"""Quality rules for documents: counts within a text, and lines repeated across a host.

Lines that many documents of one host share are page furniture. Their hashes are counted
by host, the lines above the limit are taken out, and a document with too little left is
rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.llm.line_dedup import line_keys, without_lines
from gamelens.llm.mixing import words
from gamelens.session import scratch_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is furniture if more documents of its host hold it.
MAX_DOCUMENTS = 20
# A document is depleted if fewer of its words than this share are left.
MIN_KEPT_SHARE = 0.3
_SYMBOLS = "#*$%&|<>"

_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(tokens: list[str], window: int = 3) -> int:
    """Words inside word windows that occur twice or more in the text, the first included."""
    if len(tokens) <= window:
        return 0
    number: dict[str, int] = {}
    codes = np.array([number.setdefault(t, len(number)) for t in tokens], np.int64)
    # Windows are numbered one word at a time, so that a number fits whatever the text's length.
    ids = codes
    for i in range(1, window):
        _, ids = np.unique(ids[:-1] * len(number) + codes[i:], return_inverse=True)
    again = np.bincount(ids)[ids] > 1
    inside = np.zeros(len(tokens), bool)
    for i in range(window):
        inside[i:len(tokens) - window + 1 + i] |= again
    return int(inside.sum())


def _measure(text: str) -> tuple[int, ...]:
    tokens = _WORDS(text)
    seen: set[str] = set()
    repeated = 0
    for line in text.split("\n"):
        if line in seen:
            repeated += bool(_WORDS(line))
        else:
            seen.add(line)
    return (len(tokens), sum(map(len, tokens)), sum(map(text.count, _SYMBOLS)), repeated,
            repeated_words(tokens))


_WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall


def metrics(text: Column) -> Column:
    """A struct of counts over each whole text (null: all 0).

    n_words and word_chars count words and their characters, n_symbols the characters
    ``#*$%&|<>``, n_dup_lines the lines with a word that equal an earlier line, n_repeat_words
    the words in three-word windows that occur more than once.
    """
    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in _METRICS)}>")
    def measure(texts: pa.Array) -> pa.Array:
        found = np.array([_measure(t.as_py() or "") for t in texts], np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(c) for c in found.reshape(-1, len(_METRICS)).T], list(_METRICS))

    return measure(text)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Whether a text is too short or repeats itself too much."""
    return ((n_words < MIN_WORDS)
            | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words))


def _host() -> Column:
    """The host as a key in which null is a host of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col("host").cast("string")), F.lit(""))


def common_lines(documents: DataFrame) -> DataFrame:
    """(host, line): hashes of the lines that more than MAX_DOCUMENTS documents of a host hold.

    `documents` has doc_id, host and text. Copies of a text under other ids count as documents of
    their own; an id counts once however often it is repeated, and each row without an id counts.
    """
    keys = F.filter(F.array_distinct(line_keys(F.col("text"))), lambda key: key != "")
    lines = (documents.select("doc_id", _host().alias("host"), F.explode(keys).alias("key"))
             .select("doc_id", "host", F.xxhash64("key").alias("line")))
    count = F.count_distinct("doc_id") + F.count_if(F.col("doc_id").isNull())
    return (lines.groupBy("host", "line").agg(count.alias("documents"))
            .where(F.col("documents") > MAX_DOCUMENTS).select("host", "line"))


def _found_lines(documents: DataFrame) -> DataFrame:
    """(host, t1, t2, found): place and words of each line of a text that its host repeats.

    t1 and t2 are the hashes of `text_hashes`; copies of a text within a host are one row.
    """
    # Saved, so that its size is known and a small table is sent to the texts, not they to it.
    path = scratch_path(documents.sparkSession, "common-lines")
    common_lines(documents).write.parquet(path)
    key = F.col("key")
    lines = (documents.select(_host().alias("host"), *text_hashes(F.col("text")),
                              F.posexplode(line_keys(F.col("text"))).alias("at", "key"))
             .where("key <> ''")
             .select("host", "t1", "t2", "at", F.xxhash64(key).alias("line"),
                     words(key).alias("words")))
    return (lines.join(documents.sparkSession.read.parquet(path), ["host", "line"])
            .groupBy("host", "t1", "t2")
            .agg(F.collect_set(F.struct("at", "words")).alias("found")))


def text_hashes(text: Column) -> list[Column]:
    """Two independent 64-bit hashes that tell texts apart."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2")]


def judge(documents: DataFrame) -> DataFrame:
    """Counts and verdict of each document (doc_id, host, text), and its text without furniture.

    The counts are of the whole text: see `metrics`. `text` comes back without the lines that its
    host repeats. base_failed tells whether the counts alone reject the document; kept is false
    then, and if too few of its words are left in `text`. Each row is judged, repeated ids
    included. A null text stays null.
    """
    counted = (documents.select("doc_id", _host().alias("host"), *text_hashes(F.col("text")),
                                "text", metrics(F.col("text")).alias("m"))
               .join(_found_lines(documents), ["host", "t1", "t2"], "left"))
    # The words left are counted by line, so that a caller who needs no text moves none.
    gone = F.coalesce(F.aggregate("found", F.lit(0).cast("long"), lambda n, x: n + x["words"]),
                      F.lit(0))
    return (counted.select("doc_id", "m.*", gone.alias("gone"),
                           without_lines(F.col("text"), F.col("found.at")).alias("text"))
            .withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))
            .withColumn("kept", ~F.col("base_failed") & (
                F.col("n_words") - F.col("gone") >= MIN_KEPT_SHARE * F.col("n_words")))
            .select("doc_id", *_METRICS, "base_failed", "kept", "text"))
