"""How games are received: by length, words and helpfulness of reviews, by playtime and over time.

Ratios always come from summed counts. Each report adds up its rows before any window sees them,
so a game that holds a large share of all reviews sends its window one row for each value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _votes(good: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("reviews"),
            F.count_if(good).alias("good"),
            F.count_if(~good).alias("bad")]


def _summed() -> list[Column]:
    return [F.sum(c).cast("bigint").alias(c) for c in ("reviews", "good", "bad")]


def _with_good_ratio(counts: DataFrame) -> DataFrame:
    return counts.withColumn("good_ratio", F.col("good") / F.col("reviews"))


def review_length_sentiment(staged_reviews: DataFrame) -> DataFrame:
    """Votes by length of the cleaned text, in buckets that double in width.

    `min_length` is the greatest power of two not above the number of characters; reviews
    without text share a NULL bucket.
    """
    digits = F.length(F.bin(F.length("review")))
    bucket = F.pow(F.lit(2.0), digits - 1).cast("bigint")
    return _with_good_ratio(staged_reviews.groupBy(bucket.alias("min_length"))
                            .agg(*_votes(F.col("voted_up"))))


def reviewer_playtime_bias(staged_reviews: DataFrame) -> DataFrame:
    """Votes by decile of playtime at review within each game, the least played tenth first.

    Equal playtimes share a decile, so a game with many ties skips some. Reviews without a game
    or a playtime are left out.
    """
    by_playtime = (staged_reviews.where("appid IS NOT NULL AND playtime_at_review IS NOT NULL")
                   .groupBy("appid", "playtime_at_review").agg(*_votes(F.col("voted_up"))))
    game = Window.partitionBy("appid")
    shorter = (game.orderBy("playtime_at_review")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = (by_playtime.withColumn("below", F.coalesce(F.sum("reviews").over(shorter), F.lit(0)))
              .withColumn("all", F.sum("reviews").over(game))
              .withColumn("decile", F.expr("CAST(1 + 10 * below DIV all AS INT)")))
    return _with_good_ratio(placed.groupBy("appid", "decile").agg(*_summed()))


def word_sentiment(staged_reviews: DataFrame) -> DataFrame:
    """For each lower-cased word of the cleaned texts, the votes of the reviews that contain it."""
    words = F.array_distinct(F.split(F.lower("review"), " +"))
    return _with_good_ratio(staged_reviews.select(F.explode(words).alias("word"), "voted_up")
                            .where("word <> ''").groupBy("word").agg(*_votes(F.col("voted_up"))))


def most_helpful_reviews(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k most helpful good and bad reviews of each game, ranked from 1.

    Only reviews that a reader found helpful take part. They are ordered by weighted score
    (missing last), then helpful votes, then key. Spark keeps k rows a group in each task before
    it shuffles them.
    """
    score = F.when(~F.isnan("weighted_vote_score"), F.col("weighted_vote_score"))
    order = (Window.partitionBy("appid", "recommended")
             .orderBy(score.desc_nulls_last(), F.desc("votes_up"), "unique_key"))
    helpful = fact.where("appid IS NOT NULL AND recommended IS NOT NULL AND votes_up > 0")
    return (helpful.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("appid", "recommended", "rank", "game_name", "unique_key",
                    "weighted_vote_score", "votes_up", "review"))


def sentiment_shift_by_game(monthly: DataFrame, months: int = 12) -> DataFrame:
    """Each game's share of bad reviews in a month against its previous `months` months.

    `monthly` has one row for each appid and month. Months without reviews add nothing and do
    not stretch the span. `shift` is above 0 where reviews got worse, NULL without earlier ones.
    """
    number = F.year("created_at") * 12 + F.month("created_at")
    span = Window.partitionBy("appid").orderBy("number").rangeBetween(-months, -1)

    def before(column: str) -> Column:
        return F.coalesce(F.sum(column).over(span), F.lit(0)).alias(f"prior_{column}")

    counts = (monthly.where("appid IS NOT NULL AND created_at IS NOT NULL")
              .select("appid", "created_at", "game_name", F.col("tot_reviews").alias("reviews"),
                      F.col("tot_bad_recommendations").alias("bad"), number.alias("number")))
    return (counts.select("*", before("reviews"), before("bad"))
            .withColumn("bad_ratio", F.col("bad") / F.col("reviews"))
            .withColumn("prior_bad_ratio", F.try_divide("prior_bad", "prior_reviews"))
            .withColumn("shift", F.col("bad_ratio") - F.col("prior_bad_ratio"))
            .select("appid", "created_at", "game_name", "reviews", "bad", "bad_ratio",
                    "prior_reviews", "prior_bad", "prior_bad_ratio", "shift"))


def sentiment_since_release(fact: DataFrame) -> DataFrame:
    """Votes by calendar months from a game's release to the review; negative before release."""
    def number(time: str) -> Column:
        return F.year(time) * 12 + F.month(time)

    age = number("timestamp_created") - number("game_release_date")
    by_game = (fact.where("game_release_date IS NOT NULL AND timestamp_created IS NOT NULL")
               .groupBy(age.alias("months_since_release"), "appid")
               .agg(*_votes(F.col("recommended"))))
    return _with_good_ratio(by_game.groupBy("months_since_release")
                            .agg(F.count("appid").alias("games"), *_summed()))
