"""Jobs answering the analytical questions from the mart, the fact and staged reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.jobs import model
from gamelens.jobs.warehouse_sql import with_parts
from gamelens.operators import reports


def overall_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, good and bad reviews; named games and how many are mostly recommended."""
    return reports.overall_sentiment(model.mart(spark, data_dir))


def most_active_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month in which the most reviews were created."""
    return reports.most_active_month(model.mart(spark, data_dir))


def top_games_good_reviews(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k games with the most good reviews, with their bad counts."""
    return reports.top_games_good_reviews(model.mart(spark, data_dir), k)


def top_free_games(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k free-to-play games with the most good reviews."""
    return reports.top_free_games(model.mart(spark, data_dir), k)


def top_early_access_games(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k early-access games with the most good reviews."""
    return reports.top_early_access_games(model.mart(spark, data_dir), k)


def top_games_by_good_ratio(spark: SparkSession, data_dir: str, k: int = 10,
                            min_reviews: int = 50) -> DataFrame:
    """The k games with the highest good share among those with enough reviews."""
    return reports.top_games_by_good_ratio(model.mart(spark, data_dir), k, min_reviews)


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review volume and sentiment per month over all games."""
    return reports.monthly_review_trend(model.mart(spark, data_dir))


def most_active_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months ranked by reviews created in them over all years."""
    return reports.most_active_month_of_year(model.mart(spark, data_dir))


def game_lifetime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime review totals per reviewed appid."""
    return reports.game_lifetime_metrics(model.review_fact(
        spark, data_dir, ("appid", "game_name", "recommended", "timestamp_created")))


def monthly_metrics_by_appid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly mart keyed by appid and month."""
    return reports.monthly_metrics_by_appid(model.review_fact(
        spark, data_dir, ("appid", "game_name", "game_genre", "recommended", "timestamp_created")))


def free_games_by_genre_token(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top games by good reviews where any genre token is Free to Play."""
    return reports.free_games_by_genre_token(model.review_fact(
        spark, data_dir, ("game_name", "game_genre", "recommended")), k)


def genre_token_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review totals and sentiment per single genre token."""
    return reports.genre_token_sentiment(model.review_fact(
        spark, data_dir, ("game_genre", "recommended")))


def reviewer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: games reviewed, votes, active span and playtime."""
    return reports.reviewer_summary(model.staged_reviews(
        spark, data_dir, keep=("voted_up", "timestamp_created", "playtime_at_review")))


def _top(select: str, order: str, k: int, where: str = "") -> str:
    return with_parts("game_totals", select=(
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {select} "
        f"FROM game_totals {where} ORDER BY rank LIMIT {k}"))


OVERALL_SENTIMENT_SQL = with_parts("mart", select="""
SELECT CAST(coalesce(sum(r), 0) AS BIGINT) AS reviews, CAST(coalesce(sum(g), 0) AS BIGINT) AS good,
       CAST(coalesce(sum(b), 0) AS BIGINT) AS bad,
       CAST(count(game_name) AS BIGINT) AS games,
       CAST(count(CASE WHEN game_name IS NOT NULL AND g > b THEN 1 END) AS BIGINT)
         AS games_recommended
FROM (SELECT game_name, sum(tot_reviews) r, sum(tot_good_recommendations) g,
             sum(tot_bad_recommendations) b FROM mart GROUP BY game_name) t""")

MONTHLY_REVIEW_TREND_SQL = with_parts("mart", select="""
SELECT created_at, reviews, good, bad, CAST(good AS DOUBLE) / nullif(reviews, 0) AS good_ratio
FROM (SELECT created_at, CAST(sum(tot_reviews) AS BIGINT) reviews,
             CAST(sum(tot_good_recommendations) AS BIGINT) good,
             CAST(sum(tot_bad_recommendations) AS BIGINT) bad
      FROM mart WHERE created_at IS NOT NULL GROUP BY created_at) t""")

MOST_ACTIVE_MONTH_SQL = with_parts("mart", select="""
SELECT created_at, CAST(sum(tot_reviews) AS BIGINT) AS reviews FROM mart
WHERE created_at IS NOT NULL GROUP BY created_at ORDER BY reviews DESC, created_at LIMIT 1""")

MOST_ACTIVE_MONTH_OF_YEAR_SQL = with_parts("mart", select="""
SELECT month_of_year, reviews,
       CAST(row_number() OVER (ORDER BY reviews DESC, month_of_year) AS INTEGER) AS rank
FROM (SELECT CAST(month(created_at) AS INTEGER) AS month_of_year,
             CAST(sum(tot_reviews) AS BIGINT) AS reviews
      FROM mart WHERE created_at IS NOT NULL GROUP BY 1) t""")

TOP_GAMES_GOOD_REVIEWS_SQL = _top("game_name, good, bad", "good DESC, game_name", 10)
TOP_FREE_GAMES_SQL = _top("game_name, free_good AS good", "free_good DESC, game_name", 10,
                          "WHERE free_good > 0")
TOP_EARLY_ACCESS_GAMES_SQL = _top("game_name, early_good AS good",
                                  "early_good DESC, game_name", 10, "WHERE early_good > 0")
TOP_GAMES_BY_GOOD_RATIO_SQL = _top(
    "game_name, reviews, good, bad, CAST(good AS DOUBLE) / reviews AS good_ratio",
    "CAST(good AS DOUBLE) / reviews DESC, reviews DESC, game_name", 10, "WHERE reviews >= 50")

GAME_LIFETIME_METRICS_SQL = with_parts("review_fact", select="""
SELECT appid, max(game_name) AS game_name, count(*) AS reviews,
       count(CASE WHEN recommended IS TRUE THEN 1 END) AS good,
       count(CASE WHEN recommended IS FALSE THEN 1 END) AS bad,
       CAST(count(CASE WHEN recommended IS TRUE THEN 1 END) AS DOUBLE) / count(*) AS good_ratio,
       min(timestamp_created) AS first_review_at, max(timestamp_created) AS last_review_at
FROM review_fact GROUP BY appid""")

MONTHLY_METRICS_BY_APPID_SQL = with_parts("review_fact", select="""
SELECT appid, created_at, game_name, game_genre, tot_reviews, tot_good_recommendations,
       tot_bad_recommendations,
       CAST(tot_good_recommendations AS DOUBLE) / nullif(tot_reviews, 0) AS good_reviews_ratio,
       CAST(tot_bad_recommendations AS DOUBLE) / nullif(tot_reviews, 0) AS bad_reviews_ratio
FROM (SELECT appid, date_trunc('month', timestamp_created) AS created_at,
             max(game_name) AS game_name, max(game_genre) AS game_genre,
             count(*) AS tot_reviews,
             count(CASE WHEN recommended IS TRUE THEN 1 END) AS tot_good_recommendations,
             count(CASE WHEN recommended IS FALSE THEN 1 END) AS tot_bad_recommendations
      FROM review_fact GROUP BY 1, 2) t""")

FREE_GAMES_BY_GENRE_TOKEN_SQL = with_parts("review_fact", select="""
SELECT CAST(row_number() OVER (ORDER BY good DESC, game_name) AS INTEGER) AS rank, game_name, good
FROM (SELECT game_name,
             CAST(count(CASE WHEN recommended IS TRUE AND list_contains(
                 list_transform(string_split(game_genre, ','), lambda t: trim(t, ' ')),
                 'Free to Play') THEN 1 END) AS BIGINT) AS good
      FROM review_fact WHERE game_name IS NOT NULL GROUP BY game_name) t
WHERE good > 0 ORDER BY rank LIMIT 10""")

GENRE_TOKEN_SENTIMENT_SQL = with_parts("review_fact", select="""
SELECT genre, count(*) AS reviews, count(CASE WHEN recommended IS TRUE THEN 1 END) AS good,
       count(CASE WHEN recommended IS FALSE THEN 1 END) AS bad,
       CAST(count(CASE WHEN recommended IS TRUE THEN 1 END) AS DOUBLE) / count(*) AS good_ratio
FROM (SELECT unnest(list_distinct(list_filter(
               list_transform(string_split(game_genre, ','), lambda t: trim(t, ' ')),
               lambda t: t <> ''))) AS genre, recommended
      FROM review_fact WHERE game_genre IS NOT NULL) t
GROUP BY genre""")

REVIEWER_SUMMARY_SQL = with_parts("staged_reviews", select="""
SELECT steamid, count(*) AS reviews, count(CASE WHEN voted_up IS TRUE THEN 1 END) AS good,
       count(CASE WHEN voted_up IS FALSE THEN 1 END) AS bad,
       min(timestamp_created) AS first_review_at, max(timestamp_created) AS last_review_at,
       CAST(coalesce(sum(playtime_at_review), 0) AS BIGINT) AS playtime_at_review_total
FROM staged_reviews GROUP BY steamid""")
