"""Learned and pairwise outputs: co-occurrence counts, sentiment quality, recommendations."""

from __future__ import annotations

import collections
import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from gamelens.jobs import model
from gamelens.operators.cooccurrence import block_pair_counter, co_recommended_pairs
from gamelens.operators.sentiment import train_sentiment


def test_block_pair_counter_matches_brute_force():
    rng = np.random.default_rng(3)
    s = np.r_[rng.integers(0, 40, 500), [7] * 30]      # one reviewer with many games
    a = np.r_[rng.integers(0, 30, 500), np.arange(30)] * 1000 + 11
    pdf = pd.DataFrame({"steamid": s, "part": 0, "appid": a, "paired": True})
    got = block_pair_counter(chunk_pairs=5)(pdf)
    want = collections.Counter()
    for _, grp in pdf.drop_duplicates().groupby("steamid"):
        for x, y in itertools.combinations(sorted(grp["appid"]), 2):
            want[(x, y)] += 1
    assert dict(((r.appid_a, r.appid_b), r.reviewers) for r in got.itertuples()) == dict(want)


def test_pairs_of_a_heavy_reviewer_are_split(spark):
    rows = [(1, g) for g in range(60)] + [(2, g) for g in range(0, 60, 2)] + [(3, 4), (None, 4)]
    edges = spark.createDataFrame(rows, "steamid long, appid long")
    found = {(r.appid_a, r.appid_b): r.reviewers
             for r in co_recommended_pairs(edges, 1, block_pairs=100).collect()}
    assert found == {(a, b): 2 if a % 2 == b % 2 == 0 else 1
                     for a, b in itertools.combinations(range(60), 2)}


def test_training_splits_each_text_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(text):
        seen.add(1)
        return text

    rows = spark.createDataFrame([(f"{'good' if i % 2 else 'bad'} game {i % 7}", i % 2 == 1)
                                  for i in range(60)], "text string, label boolean")
    train_sentiment(rows.withColumn("text", F.udf(count, "string")("text")))
    assert seen.value == 60
