"""Phrases whose words keep together: counted by pairs of frequency ranks, a word longer each pass.

Phrases of one length are counted from those one word shorter. The frequent shorter phrases are
ranked by frequency, and a phrase is the pair of the ranks of its first and its last words but
one. Tasks count such pairs of numbers and Spark adds them up; only the frequent ones get their
words back.

Every task holds the ranks of at most LOOKUP phrases. Where more are frequent, a hash stands for a
phrase outside the ranks, so it is counted all the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.llm.ranks import Ranks, rank_by_frequency
from gamelens.llm.word_runs import slices, split_words
from gamelens.session import scratch_path

BREAKS = b".,;:!?\n\x0b\x0c\r"
MAX_WORDS = 4
LOOKUP = 1 << 20
# A task puts counts of slices together until they take so many bytes.
HELD_BYTES = 32 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _then(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of phrases that are each followed by one more word."""
    mixed = (keys ^ words >> np.uint64(7)) * _MIX
    return (mixed ^ mixed >> np.uint64(31)) * _MIX + words


def _mixed(values: np.ndarray) -> np.ndarray:
    """Numbers that look random, a different one for each value."""
    values = (values + _MIX) * _MIX
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _word_keys(langs: pa.Array, words: pa.Array) -> np.ndarray:
    """Hashes of words that each belong to a language."""
    langs = langs.dictionary_encode()
    seeds = np.array([xxhash.xxh3_64_intdigest(lang) for lang in langs.dictionary.to_pylist()], np.uint64)
    bounds = np.frombuffer(words.buffers()[1] or bytes(4), np.int32)
    bounds = bounds[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds -= bounds[0]
    # Every byte has a number of its own at each place in a word; a word adds up those of its bytes.
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_mixed((place << 8 | data).view(np.uint64)), out=sums[1:])
    return _mixed(sums[bounds[1:]] - sums[bounds[:-1]] + seeds[langs.indices.to_numpy()])


def _with_keys(phrases: DataFrame, size: int) -> DataFrame:
    """Phrases of `size` words with their `key`."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch["phrase"].cast(pa.string()), " ")
            langs = batch["lang"].take(pc.list_parent_indices(words))
            keys = _word_keys(langs, words.flatten()).reshape(-1, size)
            key = keys[:, 0]
            for i in range(1, size):
                key = _then(key, keys[:, i])
            yield pa.record_batch({**{name: batch[name] for name in ("lang", "phrase", "f")},
                                   "key": pa.array(key.view(np.int64))})

    return phrases.mapInArrow(add, "lang string, phrase string, f long, key long")


def _words(part: pa.RecordBatch) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """Languages and texts of distinct words, each of one language; then each word's code and run."""
    found = split_words(part["text"], BREAKS)
    langs = part["lang"].dictionary_encode()
    lang_of = langs.indices.to_numpy().astype(np.int64)[found.text()]
    many = max(len(found.distinct), 1)
    words = pa.array(lang_of * many + found.codes).dictionary_encode()
    lang, word = np.divmod(words.dictionary.to_numpy(), many)
    return (langs.dictionary.take(pa.array(lang)), found.distinct.take(pa.array(word)),
            words.indices.to_numpy(), found.run)


def _count_words(part: pa.RecordBatch) -> pa.Table:
    """Counts of words, and each language's total under the empty phrase."""
    langs, words, codes, _ = _words(part)
    counts = np.bincount(codes, minlength=len(words))
    names = langs.dictionary_encode()
    totals = np.zeros(len(names.dictionary), np.int64)
    np.add.at(totals, names.indices.to_numpy(), counts)
    return pa.table({"lang": pa.concat_arrays([langs, names.dictionary]),
                     "phrase": pa.concat_arrays([words, pa.array([""] * len(totals), pa.string())]),
                     "n": np.append(counts, totals)})


def _add_words(parts: list[pa.Table]) -> pa.Table:
    added = pa.concat_tables(parts).group_by(["lang", "phrase"], use_threads=False)
    return added.aggregate([("n", "sum")]).select(["lang", "phrase", "n_sum"]).rename_columns(
        ["lang", "phrase", "n"])


def _number(ranks: Ranks, keys: np.ndarray) -> np.ndarray:
    """The rank of each phrase. Others get -1, or a negative hash if some have no rank."""
    numbers = ranks.find(keys)
    return numbers if ranks.whole else np.where(numbers < 0, ~(keys >> np.uint64(1)).view(np.int64),
                                                numbers)


def _pairs(part: pa.RecordBatch, size: int, shorter: Ranks) -> np.ndarray:
    """The numbers of the first and of the last words but one, for each phrase of `size` words."""
    langs, words, codes, run = _words(part)
    if len(codes) < size:
        return np.empty((2, 0), np.int64)
    keys = _word_keys(langs, words)
    if size == 2:
        numbers = _number(shorter, keys)[codes]
    else:
        keys = keys[codes]
        grams = keys
        for i in range(1, size - 1):
            grams = _then(grams[:-1], keys[i:])
        numbers = _number(shorter, grams)
    taken = run[:len(codes) - size + 1] == run[size - 1:]
    if shorter.whole:
        taken &= (numbers[:-1] >= 0) & (numbers[1:] >= 0)
    return np.stack([numbers[:-1][taken], numbers[1:][taken]])


def _add_pairs(parts: list[np.ndarray]) -> pa.Table:
    """Counts of pairs of ranks; pairs with other numbers are left as they are, each counted once."""
    first, last = np.concatenate(parts, axis=1)
    ranked = (first >= 0) & (last >= 0)
    pairs = first[ranked] << 32 | last[ranked]
    pairs.sort()
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    counts = np.diff(starts, append=len(pairs))
    pairs = pairs[starts]
    return pa.table({"first": np.append(pairs >> 32, first[~ranked]),
                     "last": np.append(pairs & 0xFFFFFFFF, last[~ranked]),
                     "n": np.append(counts, np.ones((~ranked).sum(), np.int64))})


def _count(texts: DataFrame, schema: str, count: Callable, add: Callable) -> DataFrame:
    """What `count` finds in each slice of the texts; `add` puts together that of many slices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch):
                held.append(count(part))
                size += held[-1].nbytes
                if size >= HELD_BYTES:
                    yield from add(held).to_batches(1 << 16)
                    held, size = [], 0
            pa.default_memory_pool().release_unused()
        if held:
            yield from add(held).to_batches(1 << 16)

    return texts.mapInArrow(run, schema)


def _frequent_words(texts: DataFrame, least: int) -> DataFrame:
    counted = _count(texts, "lang string, phrase string, n long", _count_words, _add_words)
    return (counted.groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
            .where((F.col("f") >= least) | (F.col("phrase") == "")))


def _frequent_phrases(texts: DataFrame, size: int, shorter: DataFrame, ranks: Ranks,
                      least: int) -> DataFrame:
    """Phrases of `size` words, from the frequent ones that are a word `shorter` and their ranks."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            yield pa.record_batch({"number": pa.array(_number(ranks, keys)),
                                   "lang": batch["lang"], "phrase": batch["phrase"]})

    counted = _count(texts, "first long, last long, n long",
                     lambda part: _pairs(part, size, ranks), _add_pairs)
    frequent = counted.groupBy("first", "last").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    named = shorter.mapInArrow(number, "number long, lang string, phrase string")
    firsts = named.select(F.col("number").alias("first"), "lang", "phrase")
    lasts = named.select(F.col("number").alias("last"),
                         F.substring_index("phrase", " ", -1).alias("word"))
    return (frequent.join(firsts, "first").join(lasts, "last")
            .select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "f"))


def count_phrases(documents: DataFrame, least: int, most_ranks: int = LOOKUP) -> DataFrame:
    """Phrases of one to MAX_WORDS words with at least `least` occurrences: (lang, phrase, f).

    The empty phrase stands for all words of a language. Phrases don't reach over punctuation or
    line breaks; repeated rows count each time. A null lang is `und`; a null text has no words.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    levels = []
    for size in range(1, MAX_WORDS + 1):
        if size == 1:
            found = _frequent_words(texts, least)
        else:
            shorter = levels[-1].where("phrase <> ''")
            ranks = rank_by_frequency(shorter, most_ranks)
            found = _frequent_phrases(texts, size, shorter, ranks, least)
        path = scratch_path(spark, f"phrases-{size}")
        _with_keys(found, size).write.parquet(path)
        levels.append(spark.read.parquet(path))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found.select("lang", "phrase", "f")


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Phrases of two words and more with the cut that holds them together least.

    Cut after k words, a phrase with a occurrences scores floor(2000000 a / (l + r)), where l and
    r count the occurrences of its parts. Of cuts with equal scores the first is taken.
    """
    words = F.split("phrase", " ")
    cuts = (phrases.where(F.size(words) > 1)
            .select("lang", "phrase", F.col("f").alias("a"), words.alias("words"),
                    F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
            .withColumn("left", F.array_join(F.slice("words", 1, F.col("k")), " "))
            .withColumn("right", F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")))
    part = phrases.select("lang", "phrase", "f")
    lefts = part.toDF("lang", "left", "l")
    rights = part.toDF("lang", "right", "r")
    # Decimals: the product may exceed 64 bits.
    score = F.expr("2000000 * cast(a as decimal(20)) div (cast(l as decimal(20)) + r)")
    return (cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"])
            .groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def drop_fragments(scored: DataFrame, share: int = 80) -> DataFrame:
    """Without phrases that mostly occur, by `share` percent or more, inside one longer phrase."""
    words = F.split("phrase", " ")
    within = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> transform("
                    "sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    longer = (scored.where(F.size(words) > 2).select("lang", "a", words.alias("words"))
              .select("lang", F.explode(within).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longest")))
    mostly = F.expr(f"100 * cast(longest as decimal(20)) >= {share} * cast(a as decimal(20))")
    return (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(~mostly, F.lit(True))).drop("longest"))


def top_phrases(scored: DataFrame, most: int) -> DataFrame:
    """Each language's first `most` phrases by score, then occurrences, then text; with `rank`."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each share of a language is cut to `most` phrases before they meet in one task.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (["lang", share], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        scored = scored.withColumn("rank", rank.cast("long")).where(F.col("rank") <= most)
    return scored


def mine(documents: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """The phrases of each language that keep together most, from (lang, text).

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its parts at the weakest
    cut), n (all words of the language) and score. No rows for a language without such phrases.
    """
    phrases = count_phrases(documents, least)
    found = top_phrases(drop_fragments(weakest_cuts(phrases)), most)
    totals = phrases.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
