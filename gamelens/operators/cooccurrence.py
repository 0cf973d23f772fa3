"""Games recommended by the same reviewers: the co-occurrence counts of the reviewer x game
matrix (its transpose times itself), computed block by block.

Reviewers are hashed into blocks. One task takes one block and counts its pairs with numpy, so the
only rows it hands to Spark are distinct (game, game, count) triples of that block. Spark then
sums the block counts per pair. Nothing is self-joined, and no pair list of a reviewer is
shuffled. A reviewer with very many games is split: each part pairs some of the games with all
later ones. There are as many blocks as the number of pairs asks for, which bounds a task's memory.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.session import scratch_path

PAIR_SCHEMA = "appid_a long, appid_b long, reviewers long"
# Upper bound of pair slots materialized at once inside a task, and pairs aimed at for a block.
_CHUNK_PAIRS = 4_000_000


def block_pair_counter(chunk_pairs: int = _CHUNK_PAIRS):
    """A function counting, for one reviewer block, the reviewers recommending each game pair.

    A block has steamid, part, appid and paired; only games marked as paired meet the later ones.
    Built as a closure so the task ships it by value and needs nothing but numpy and pandas.
    """

    def merge(acc_codes, acc_counts, codes, counts):
        all_codes = np.concatenate([acc_codes, codes])
        all_counts = np.concatenate([acc_counts, counts])
        uniq, inverse = np.unique(all_codes, return_inverse=True)
        return uniq, np.bincount(inverse, weights=all_counts).astype(np.int64)

    def count_pairs(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = (pdf.drop_duplicates(["steamid", "part", "appid"])
               .sort_values(["steamid", "part", "appid"]))
        s, part = pdf["steamid"].to_numpy(np.int64), pdf["part"].to_numpy(np.int64)
        games, g = np.unique(pdf["appid"].to_numpy(np.int64), return_inverse=True)
        n_games = np.int64(len(games))
        starts = np.flatnonzero(np.r_[True, (s[1:] != s[:-1]) | (part[1:] != part[:-1])])
        ends = np.r_[starts[1:], len(s)]
        # A paired position meets the later positions of its reviewer's sorted game list.
        partners = np.repeat(ends, ends - starts) - np.arange(len(s)) - 1
        partners = np.where(pdf["paired"].to_numpy(bool), partners, 0)
        acc_codes = np.empty(0, np.int64)
        acc_counts = np.empty(0, np.int64)
        cum = np.cumsum(partners)
        lo = 0
        while lo < len(s):
            base = cum[lo - 1] if lo else 0
            hi = max(int(np.searchsorted(cum, base + chunk_pairs, side="right")), lo + 1)
            reps = partners[lo:hi]
            total = int(reps.sum())
            if total:
                left = np.repeat(np.arange(lo, hi), reps)
                first = np.repeat(np.cumsum(reps) - reps, reps)
                right = left + (np.arange(total) - first) + 1
                codes, counts = np.unique(g[left] * n_games + g[right], return_counts=True)
                acc_codes, acc_counts = merge(acc_codes, acc_counts, codes, counts)
            lo = hi
        return pd.DataFrame({"appid_a": games[acc_codes // n_games],
                             "appid_b": games[acc_codes % n_games],
                             "reviewers": acc_counts})

    return count_pairs


def co_recommended_pairs(edges: DataFrame, min_reviewers: int = 2,
                         block_pairs: int = _CHUNK_PAIRS) -> DataFrame:
    """(appid_a < appid_b, reviewers) for game pairs recommended by >= `min_reviewers`.

    `edges` holds one (steamid, appid) row per recommendation; it is read once and saved. A block
    gets about `block_pairs` pairs, and a reviewer with more of them is split into parts.
    """
    spark = edges.sparkSession
    path = scratch_path(spark, "recommendations")
    (edges.select("steamid", "appid").where("steamid IS NOT NULL AND appid IS NOT NULL")
     .write.parquet(path))
    saved = spark.read.parquet(path)
    pairs = F.col("games").cast("double") * F.col("games") / 2
    reviewers = saved.groupBy("steamid").agg(F.count("*").alias("games")).withColumn("pairs", pairs)
    total = reviewers.agg(F.sum("pairs")).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                 math.ceil(total / block_pairs))
    heavy = (reviewers.where(F.col("pairs") > block_pairs)
             .select("steamid", F.ceil(F.col("pairs") / block_pairs).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (saved.join(heavy, "steamid", "left").withColumn("parts", parts)
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("steamid", "part", "appid",
                     (F.pmod(F.xxhash64("appid"), "parts") == F.col("part")).alias("paired"),
                     F.pmod(F.xxhash64("steamid", "part"), F.lit(blocks)).alias("_block")))
    partial = dealt.groupBy("_block").applyInPandas(block_pair_counter(), PAIR_SCHEMA)
    return (partial.groupBy("appid_a", "appid_b")
            .agg(F.sum("reviewers").cast("bigint").alias("reviewers"))
            .where(F.col("reviewers") >= min_reviewers))
