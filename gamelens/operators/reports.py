"""Questions answered from the mart and the fact.

Totals are always recomputed from summed counts; monthly ratios are never averaged. Top-k
reports order by a total order and use `orderBy(...).limit(k)`, which Spark runs as a
per-partition top-k followed by a merge of k rows per partition, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions import genre_tokens, month_start


def _ratio(num: str, den: str) -> Column:
    return F.try_divide(F.col(num), F.col(den)).cast("double")


def ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows under a total order, numbered from 1 (the window sees k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def per_game_totals(mart: DataFrame) -> DataFrame:
    """Summed counts per non-NULL game name over all months and genres."""
    return (mart.where(F.col("game_name").isNotNull()).groupBy("game_name").agg(
        F.sum("tot_reviews").cast("bigint").alias("reviews"),
        F.sum("tot_good_recommendations").cast("bigint").alias("good"),
        F.sum("tot_bad_recommendations").cast("bigint").alias("bad"),
        F.sum("tot_free_games_recommended").cast("bigint").alias("free_good"),
        F.sum("tot_early_access_games_recommended").cast("bigint").alias("early_good"),
    ))


def overall_sentiment(mart: DataFrame) -> DataFrame:
    """One row: total, good and bad reviews; named games and those mostly recommended."""
    per_name = (mart.groupBy("game_name").agg(
        F.sum("tot_reviews").alias("r"), F.sum("tot_good_recommendations").alias("g"),
        F.sum("tot_bad_recommendations").alias("b")))
    named = F.col("game_name").isNotNull()
    return per_name.agg(
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce(F.sum("g"), F.lit(0)).cast("bigint").alias("good"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bad"),
        F.count_if(named).cast("bigint").alias("games"),
        F.count_if(named & (F.col("g") > F.col("b"))).cast("bigint")
        .alias("games_recommended"),
    )


def monthly_review_trend(mart: DataFrame) -> DataFrame:
    """Reviews, good, bad and good ratio per non-NULL month over all games."""
    return (mart.where(F.col("created_at").isNotNull()).groupBy("created_at").agg(
        F.sum("tot_reviews").cast("bigint").alias("reviews"),
        F.sum("tot_good_recommendations").cast("bigint").alias("good"),
        F.sum("tot_bad_recommendations").cast("bigint").alias("bad"),
    ).withColumn("good_ratio", _ratio("good", "reviews")))


def most_active_month(mart: DataFrame) -> DataFrame:
    """The month with the most created reviews; the earliest wins ties."""
    trend = monthly_review_trend(mart)
    return (trend.orderBy(F.desc("reviews"), F.asc("created_at")).limit(1)
            .select("created_at", "reviews"))


def most_active_month_of_year(mart: DataFrame) -> DataFrame:
    """Calendar months 1-12 ranked by reviews over all years; ties to the smaller month."""
    by_month = (mart.where(F.col("created_at").isNotNull())
                .groupBy(F.month("created_at").cast("int").alias("month_of_year"))
                .agg(F.sum("tot_reviews").cast("bigint").alias("reviews")))
    order = [F.desc("reviews"), F.asc("month_of_year")]
    return ranked(by_month, order, 12).select("month_of_year", "reviews", "rank")


def top_games_good_reviews(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k names with the most good reviews, with their bad counts."""
    totals = per_game_totals(mart)
    return ranked(totals, [F.desc("good"), F.asc("game_name")], k).select(
        "rank", "game_name", "good", "bad")


def _top_by(mart: DataFrame, column: str, k: int) -> DataFrame:
    totals = per_game_totals(mart).where(F.col(column) > 0).withColumn("good", F.col(column))
    return ranked(totals.select("game_name", "good"),
                   [F.desc("good"), F.asc("game_name")], k).select("rank", "game_name", "good")


def top_free_games(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k names with the most good reviews under the exact genre 'Free to Play'."""
    return _top_by(mart, "free_good", k)


def top_early_access_games(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k names with the most good reviews under the exact genre 'Early Access'."""
    return _top_by(mart, "early_good", k)


def top_games_by_good_ratio(mart: DataFrame, k: int = 10, min_reviews: int = 50) -> DataFrame:
    """Highest good share among names with at least `min_reviews` reviews."""
    totals = (per_game_totals(mart).where(F.col("reviews") >= min_reviews)
              .withColumn("good_ratio", _ratio("good", "reviews")))
    order = [F.desc("good_ratio"), F.desc("reviews"), F.asc("game_name")]
    return ranked(totals, order, k).select("rank", "game_name", "reviews", "good", "bad",
                                            "good_ratio")


def _review_counts(good: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("reviews"),
            F.count_if(good.eqNullSafe(True)).alias("good"),
            F.count_if(good.eqNullSafe(False)).alias("bad")]


def game_lifetime_metrics(fact: DataFrame) -> DataFrame:
    """Lifetime totals and first/last review time per appid (NULL appid one row).

    Within an appid every fact row carries the same game_name, so `max` just picks it.
    """
    return (fact.groupBy("appid").agg(
        F.max("game_name").alias("game_name"), *_review_counts(F.col("recommended")),
        F.min("timestamp_created").alias("first_review_at"),
        F.max("timestamp_created").alias("last_review_at"),
    ).withColumn("good_ratio", _ratio("good", "reviews")).select(
        "appid", "game_name", "reviews", "good", "bad", "good_ratio", "first_review_at",
        "last_review_at"))


def monthly_metrics_by_appid(fact: DataFrame) -> DataFrame:
    """The monthly mart keyed by (appid, month), so same-named games stay apart."""
    return (fact.groupBy("appid", month_start("timestamp_created").alias("created_at")).agg(
        F.max("game_name").alias("game_name"), F.max("game_genre").alias("game_genre"),
        F.count(F.lit(1)).alias("tot_reviews"),
        F.count_if(F.col("recommended").eqNullSafe(True)).alias("tot_good_recommendations"),
        F.count_if(F.col("recommended").eqNullSafe(False)).alias("tot_bad_recommendations"),
    ).select("appid", "created_at", "game_name", "game_genre", "tot_reviews",
             "tot_good_recommendations", "tot_bad_recommendations",
             _ratio("tot_good_recommendations", "tot_reviews").alias("good_reviews_ratio"),
             _ratio("tot_bad_recommendations", "tot_reviews").alias("bad_reviews_ratio")))


def free_games_by_genre_token(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top names by good reviews where any comma-separated genre token is 'Free to Play'."""
    free = F.array_contains(genre_tokens("game_genre"), F.lit("Free to Play"))
    totals = (fact.where(F.col("game_name").isNotNull()).groupBy("game_name").agg(
        F.count_if(free & F.col("recommended").eqNullSafe(True)).cast("bigint").alias("good"))
        .where(F.col("good") > 0))
    return ranked(totals, [F.desc("good"), F.asc("game_name")], k).select(
        "rank", "game_name", "good")


def genre_token_sentiment(fact: DataFrame) -> DataFrame:
    """Review totals per single genre token; a row counts once per distinct token."""
    exploded = fact.select(F.explode(genre_tokens("game_genre")).alias("genre"),
                           "recommended")
    return (exploded.groupBy("genre").agg(*_review_counts(F.col("recommended")))
            .withColumn("good_ratio", _ratio("good", "reviews")))


def reviewer_summary(staged_reviews: DataFrame) -> DataFrame:
    """Per reviewer (NULL one row): games reviewed, votes, active span, playtime."""
    return staged_reviews.groupBy("steamid").agg(
        *_review_counts(F.col("voted_up")),
        F.min("timestamp_created").alias("first_review_at"),
        F.max("timestamp_created").alias("last_review_at"),
        F.coalesce(F.sum("playtime_at_review"), F.lit(0)).cast("bigint")
        .alias("playtime_at_review_total"),
    )
