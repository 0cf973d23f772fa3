"""Phrase mining against a version that counts every phrase of every piece."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from gamelens.llm import collocations, ranks

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute_force(rows, least, most):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, 5)
                          for i in range(len(words) - n + 1))
    scored = {}
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= least:
            scored[lang, *words] = (a, *min(
                (2000000 * a // (l + r), k, l, r) for k in range(1, len(words))
                for l, r in [(counts[lang, *words[:k]], counts[lang, *words[k:]])]))
    fragments = {(lang, *words[i:i + n]) for (lang, *words), (a, *_) in scored.items()
                 for n in range(2, len(words)) for i in range(len(words) - n + 1)
                 if 100 * a >= 80 * counts[lang, *words[i:i + n]]}
    rows = []
    for name in {lang for lang, *_ in scored}:
        own = sorted((-score, -a, " ".join(words).encode(), l, r)
                     for (lang, *words), (a, score, _, l, r) in scored.items()
                     if lang == name and (lang, *words) not in fragments)
        rows += [(name, i + 1, phrase.decode(), -a, l, r, totals[name], -score)
                 for i, (score, a, phrase, l, r) in enumerate(own[:most])]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    # Made up for the test: few words, so that many phrases repeat and tie.
    draw = random.Random(5)
    words = ["a", "B", "é", "of the", "new york city", "x\ty", "ﬁ", "Σ"]
    rows = [(draw.choice(["en", "fr", None, "und"]),
             "".join(draw.choice(words) + draw.choice("    ,.\n") for _ in range(draw.randrange(40))))
            for _ in range(300)]
    return rows + [("en", None), ("en", ""), (None, " . "), ("de", "one two three")] + rows[:20]


@pytest.mark.parametrize("most_ranks", [collocations.LOOKUP, 5, 0])
def test_mining_equals_brute_force(spark, texts, most_ranks, monkeypatch):
    # With few ranks, most phrases are counted without one.
    count = collocations.count_phrases
    monkeypatch.setattr(collocations, "count_phrases", lambda d, n: count(d, n, most_ranks))
    table = spark.createDataFrame([(*row, 1) for row in texts], "lang string, text string, f long")
    found = collocations.mine(table, least=10, most=25)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == brute_force(texts, 10, 25)


def test_no_rows_without_texts(empty):
    assert collocations.mine(empty).collect() == []


def test_pairs_are_counted_in_dense_and_sparse_tiles():
    draw = np.random.default_rng(2)
    left = np.minimum(draw.geometric(0.01, 200_000), 100_000) * draw.choice([1, 97], 200_000)
    right = draw.geometric(0.01, 200_000)
    places, counts = ranks.count_pairs(left, right)
    found = dict(zip(zip(left[places].tolist(), right[places].tolist()), counts.tolist()))
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3 * 10 ** 17, 4 * 10 ** 17 + 1, 9 * 10 ** 17
    phrases = spark.createDataFrame([("en", "p q", a), ("en", "p", l), ("en", "q", r)],
                                    "lang string, phrase string, f long")
    [row] = collocations.weakest_cuts(phrases).collect()
    assert row.score == 2000000 * a // (l + r)
    whole = spark.createDataFrame([("en", "p q", 10 ** 18, 1), ("en", "p q r", 8 * 10 ** 17 - 1, 1)],
                                  "lang string, phrase string, a long, score long")
    assert collocations.drop_fragments(whole).count() == 2


def test_pairs_of_many_slices_are_put_together():
    # A negative number stands for a phrase without a rank.
    parts = [np.array([[3, 0, 3, -7], [1, 2, 1, 1]]), np.array([[0, 3], [2, 1]])]
    found = collocations._add_pairs(parts).to_pylist()
    assert sorted(tuple(row.values()) for row in found) == [(-7, 1, 1), (0, 2, 2), (3, 1, 3)]


def test_ranks_are_found_among_keys_with_equal_first_bits(spark):
    keys = [0, 5, 6, 9, 1 << 40, (1 << 62) + 1, (1 << 62) + 2, -3, -2]
    counted = spark.createDataFrame([(key, 100 - i) for i, key in enumerate(keys)], "key long, f long")
    found = ranks.rank_by_frequency(counted, 100)
    asked = np.array(keys + [1, 7, 10, 1 << 41, 1 << 62, (1 << 62) + 3, -4, -1]).view(np.uint64)
    assert found.find(asked).tolist() == [*range(len(keys)), *[-1] * 8]
