"""The monthly per-game mart and its approximate variant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens import schemas
from gamelens.functions import month_start

FREE_GENRE = "Free to Play"
EARLY_ACCESS_GENRE = "Early Access"
MART_KEYS = ("game_name", "game_genre", "created_at")


def _flags() -> dict[str, Column]:
    good = F.col("recommended").eqNullSafe(True)
    bad = F.col("recommended").eqNullSafe(False)
    genre = F.col("game_genre")
    return {
        "tot_good_recommendations": good,
        "tot_bad_recommendations": bad,
        "tot_free_games_recommended": good & genre.isin(FREE_GENRE),
        "tot_early_access_games_recommended": good & genre.isin(EARLY_ACCESS_GENRE),
    }


def _finish(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        *MART_KEYS, "tot_reviews", "tot_good_recommendations", "tot_bad_recommendations",
        F.try_divide("tot_good_recommendations", "tot_reviews").cast("double")
        .alias("good_reviews_ratio"),
        F.try_divide("tot_bad_recommendations", "tot_reviews").cast("double")
        .alias("bad_reviews_ratio"),
        "tot_free_games_recommended", "tot_early_access_games_recommended",
    ).select(*schemas.MART_COLUMNS)


def monthly_game_metrics(fact: DataFrame, keys_unique: bool = True) -> DataFrame:
    """Counts, ratios and genre-specific good counts per (game_name, game_genre, month).

    Counts are distinct counts of `unique_key`. When the fact is known to hold each key
    once (`keys_unique`, true for facts built by this library), they are plain conditional
    counts: one partial-aggregated shuffle instead of an expand per distinct count. Genre
    matching is whole-string and case-sensitive; NULL recommendations count only in the total.
    """
    base = fact.withColumn("created_at", month_start("timestamp_created"))
    flags = _flags()
    if keys_unique:
        aggs = [F.count(F.lit(1)).alias("tot_reviews")] + [
            F.count_if(cond).alias(name) for name, cond in flags.items()]
    else:
        key = F.col("unique_key")
        aggs = [F.count_distinct(key).alias("tot_reviews")] + [
            F.count_distinct(F.when(cond, key)).alias(name) for name, cond in flags.items()]
    return _finish(base.groupBy(*MART_KEYS).agg(*aggs))


def approx_monthly_metrics(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """The mart with its five distinct counts estimated by HyperLogLog sketches.

    Needs no exactly-once key and never materializes distinct sets. `lg_config_k=14` gives
    a relative standard error of about 0.8%; a group with few keys keeps a compact exact list
    instead of a full register array, so many small groups stay cheap.
    """
    base = fact.withColumn("created_at", month_start("timestamp_created"))
    key = F.col("unique_key")

    def estimate(col):
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))

    aggs = [estimate(key).alias("tot_reviews")] + [
        estimate(F.when(cond, key)).alias(name) for name, cond in _flags().items()]
    return _finish(base.groupBy(*MART_KEYS).agg(*aggs))
