"""Jobs on how games are received, each with a SQL statement of the same result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.jobs import model
from gamelens.jobs.questions import monthly_metrics_by_appid
from gamelens.jobs.warehouse_sql import with_parts
from gamelens.operators import reception


def review_length_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether long reviews lean negative: votes by length of the cleaned text."""
    return reception.review_length_sentiment(
        model.staged_reviews(spark, data_dir, keep=("voted_up", "review")))


def reviewer_playtime_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether reviewers who played longer recommend more: votes by playtime decile and game."""
    return reception.reviewer_playtime_bias(
        model.staged_reviews(spark, data_dir, keep=("voted_up", "playtime_at_review")))


def word_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many good and bad reviews contain each word."""
    return reception.word_sentiment(
        model.staged_reviews(spark, data_dir, keep=("voted_up", "review")))


def most_helpful_reviews(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The good and the bad reviews of each game that readers found most helpful."""
    return reception.most_helpful_reviews(model.review_fact(spark, data_dir, (
        "appid", "recommended", "game_name", "unique_key", "weighted_vote_score", "votes_up",
        "review")), k)


def sentiment_shift_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a game's reviews turned worse or better than in the year before."""
    return reception.sentiment_shift_by_game(monthly_metrics_by_appid(spark, data_dir))


def sentiment_since_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reception changes as games age."""
    return reception.sentiment_since_release(model.review_fact(spark, data_dir, (
        "appid", "recommended", "game_release_date", "timestamp_created")))


def _counts(vote: str) -> str:
    return (f"count(*) AS reviews, count(*) FILTER ({vote}) AS good, "
            f"count(*) FILTER (NOT {vote}) AS bad, "
            f"count(*) FILTER ({vote}) / count(*) AS good_ratio")


REVIEW_LENGTH_SENTIMENT_SQL = with_parts("staged_reviews", select=f"""
SELECT CAST(2 ** floor(log2(length(review))) AS BIGINT) AS min_length, {_counts('voted_up')}
FROM staged_reviews GROUP BY 1""")

REVIEWER_PLAYTIME_BIAS_SQL = with_parts("staged_reviews", select=f"""
SELECT appid, decile, {_counts('voted_up')}
FROM (SELECT appid, voted_up,
             CAST(1 + (10 * (rank() OVER (PARTITION BY appid ORDER BY playtime_at_review) - 1))
                  // count(*) OVER (PARTITION BY appid) AS INTEGER) AS decile
      FROM staged_reviews WHERE appid IS NOT NULL AND playtime_at_review IS NOT NULL) t
GROUP BY ALL""")

WORD_SENTIMENT_SQL = with_parts("staged_reviews", select=f"""
SELECT word, {_counts('voted_up')}
FROM (SELECT unnest(list_distinct(string_split(lower(review), ' '))) AS word, voted_up
      FROM staged_reviews WHERE review IS NOT NULL) t
WHERE word <> '' GROUP BY word""")

MOST_HELPFUL_REVIEWS_SQL = with_parts("review_fact", select="""
SELECT appid, recommended, CAST(row_number() OVER (
         PARTITION BY appid, recommended
         ORDER BY CASE WHEN isnan(weighted_vote_score) THEN NULL ELSE weighted_vote_score END
                    DESC NULLS LAST, votes_up DESC, unique_key) AS INTEGER) AS rank,
       game_name, unique_key, weighted_vote_score, votes_up, review
FROM review_fact WHERE appid IS NOT NULL AND recommended IS NOT NULL AND votes_up > 0
QUALIFY rank <= 10""")

SENTIMENT_SHIFT_BY_GAME_SQL = with_parts("review_fact", select="""
, months AS (
  SELECT appid, date_trunc('month', timestamp_created) AS created_at,
         max(game_name) AS game_name, count(*) AS reviews,
         count(*) FILTER (NOT recommended) AS bad
  FROM review_fact WHERE appid IS NOT NULL AND timestamp_created IS NOT NULL GROUP BY 1, 2)
SELECT *, bad_ratio - prior_bad_ratio AS shift
FROM (SELECT m.appid, m.created_at, any_value(m.game_name) AS game_name, m.reviews, m.bad,
             m.bad / m.reviews AS bad_ratio,
             CAST(coalesce(sum(p.reviews), 0) AS BIGINT) AS prior_reviews,
             CAST(coalesce(sum(p.bad), 0) AS BIGINT) AS prior_bad,
             sum(p.bad) / sum(p.reviews) AS prior_bad_ratio
      FROM months m LEFT JOIN months p ON p.appid = m.appid AND p.created_at < m.created_at
           AND p.created_at >= m.created_at - INTERVAL 12 MONTH
      GROUP BY m.appid, m.created_at, m.reviews, m.bad) t""")

SENTIMENT_SINCE_RELEASE_SQL = with_parts("review_fact", select=f"""
SELECT CAST(date_diff('month', game_release_date, timestamp_created) AS INTEGER)
         AS months_since_release,
       count(DISTINCT appid) AS games, {_counts('recommended')}
FROM review_fact WHERE game_release_date IS NOT NULL AND timestamp_created IS NOT NULL
GROUP BY 1""")
