"""Language identification by rank-order profiles of character n-grams.

A language is described by its most frequent n-grams in rank order. A text gets the same kind of
profile from its own n-grams, and goes to the language whose ranks differ least in total: an
n-gram counts by how many places it is off, and fully if the language's profile lacks it.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.llm.ngrams import STRETCH, code_points

PROFILE = 400
UNKNOWN = "und"
# A task hands on its counts when it holds this many, so its memory is bounded.
_HELD = 1 << 20
# Stands for everything between words. It is not 0, so n-grams of different sizes differ.
_GAP = 1


@functools.cache
def _letters() -> np.ndarray:
    """Lower-case code point of each letter; _GAP for every other character."""
    table = np.full(sys.maxunicode + 1, _GAP, np.int64)
    for point in range(sys.maxunicode + 1):
        if chr(point).isalpha():
            low = chr(point).lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def grams_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of 1 to 3 characters of a text's words, and how often each occurs.

    Each word has a gap on both sides. An n-gram is a number of 21 bits a character. A long text is
    read in stretches; the last characters of one begin the next, so no word is cut.
    """
    found, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.array([_GAP])
    for at in range(0, len(text), STRETCH):
        seen = letters[-2:]
        end = np.full(int(at + STRETCH >= len(text)), _GAP)
        letters = np.concatenate([seen, _letters()[code_points(text[at:at + STRETCH])], end])
        letters = letters[np.concatenate([[True], (letters[1:] > _GAP) | (letters[:-1] > _GAP)])]
        pairs = (letters[:-1] << 21) | letters[1:]
        # A gap in the middle would join two words.
        triples = ((pairs[:-1] << 21) | letters[2:])[letters[1:-1] > _GAP]
        new = letters[len(seen):]
        parts = [new[new > _GAP], pairs[len(seen) - 1:], triples]
        own, n = np.unique(np.concatenate(parts), return_counts=True)
        if len(found):
            found, index = np.unique(np.concatenate([found, own]), return_inverse=True)
            counts = np.bincount(index, np.concatenate([counts, n])).astype(np.int64)
        else:
            found, counts = own, n
    return found, counts


def top(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The PROFILE most frequent n-grams, most frequent first, ties by number."""
    return grams[np.lexsort((grams, -counts))[:PROFILE]]


def profiles(texts: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each language in texts (text, lang); null languages are ignored.

    Every text counts. Tasks add up their n-grams first, so Spark shuffles a row for each
    language and n-gram of a task. A profile has a fixed length, so the result is small.
    """
    def count(batches):
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def flush():
            for lang, (grams, counts) in held.items():
                yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()),
                                       "gram": pa.array(grams), "n": pa.array(counts)})
            held.clear()

        for batch in batches:
            by_lang: dict[str, list] = {}
            for text, lang in zip(batch["text"], batch["lang"]):
                by_lang.setdefault(lang.as_py(), []).append(grams_of(text.as_py()))
            for lang, found in by_lang.items():
                found += [held[lang]] if lang in held else []
                grams, index = np.unique(np.concatenate([g for g, _ in found]),
                                         return_inverse=True)
                counts = np.bincount(index, np.concatenate([n for _, n in found]),
                                     minlength=len(grams))
                held[lang] = grams, counts.astype(np.int64)
            if sum(len(g) for g, _ in held.values()) > _HELD:
                yield from flush()
        yield from flush()

    total = (texts.where("lang is not null and text is not null").select("text", "lang")
             .mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = total.withColumn("rank", rank).where(F.col("rank") <= PROFILE).toArrow()
    best = best.sort_by([("lang", "ascending"), ("rank", "ascending")]).to_pandas()
    return {lang: own["gram"].to_numpy() for lang, own in best.groupby("lang")}


def out_of_place(text: np.ndarray, grams: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Distance of a text's profile to each language, from 0 to 1.

    `grams` are the sorted n-grams of all languages; `ranks` their places by language (PROFILE:
    absent).
    """
    at = np.minimum(np.searchsorted(grams, text), len(grams) - 1)
    places = np.where((grams[at] == text)[:, None], ranks[at], PROFILE)
    off = np.where(places < PROFILE, np.abs(places - np.arange(len(text))[:, None]), PROFILE)
    return off.sum(axis=0) / (PROFILE * len(text))


def identify(text: Column, known: dict[str, np.ndarray]) -> Column:
    """A struct of `lang` and `score` for each whole text.

    The score is 1 less the distance to the nearest profile. Ties go to the first language by
    name. A text that is null or has no letter is `und` with score 0, as is every text if no
    language is known.
    """
    names = sorted(known)
    grams = np.unique(np.concatenate([np.empty(0, np.int64), *known.values()]))
    ranks = np.full((len(grams), len(names)), PROFILE, np.int32)
    for i, name in enumerate(names):
        ranks[np.searchsorted(grams, known[name]), i] = np.arange(len(known[name]))

    @F.arrow_udf("struct<lang: string, score: double>")
    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in texts:
            found = top(*grams_of(text.as_py() or ""))
            if names and len(found):
                away = out_of_place(found, grams, ranks)
                langs.append(names[int(away.argmin())])
                scores.append(float(1 - away.min()))
            else:
                langs.append(UNKNOWN)
                scores.append(0.0)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return nearest(text)
