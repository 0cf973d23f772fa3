"""Jobs that estimate counts with sketches, for fact tables too large for exact distincts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.functions import month_start
from gamelens.jobs import model
from gamelens.operators.mart import approx_monthly_metrics as approx_mart
from gamelens.operators.reports import ranked


def approx_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly mart with HyperLogLog sketch estimates of its distinct counts."""
    return approx_mart(model.review_fact(spark, data_dir, model.MART_INPUT))


def active_reviewers_by_month(staged: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL reviewers per non-NULL creation month (HLL sketches,
    about 0.8% relative standard error)."""
    sketch = F.hll_sketch_agg("steamid", lg_config_k)
    return (staged.where(F.col("timestamp_created").isNotNull())
            .groupBy(month_start("timestamp_created").alias("created_at"))
            .agg(F.hll_sketch_estimate(sketch).alias("active_reviewers")))


def approx_active_reviewers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct reviewers who created a review in each month."""
    return active_reviewers_by_month(
        model.staged_reviews(spark, data_dir, keep=("timestamp_created",)))


def most_reviewed_games(staged: DataFrame, k: int = 10) -> DataFrame:
    """The k appids with the most staged reviews, with their counts.

    Counting per appid aggregates partially on every map task, so each task ships at most
    one row per game it saw; the shuffled volume is bounded by the catalogue size, whatever
    the number of reviews or the share of a hot game. The counts are therefore exact, which
    is within any error bound a heavy-hitter sketch would allow.
    """
    counts = (staged.where(F.col("appid").isNotNull()).groupBy("appid")
              .agg(F.count(F.lit(1)).alias("reviews")))
    return ranked(counts, [F.desc("reviews"), F.asc("appid")], k).select(
        "rank", "appid", "reviews")


def approx_top_games(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most reviewed appids by staged reviews."""
    return most_reviewed_games(model.staged_reviews(spark, data_dir, keep=()), k)
