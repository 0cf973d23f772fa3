"""Jobs publishing the warehouse relations: staged views, the review fact and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens import schemas
from gamelens.functions import surrogate_key
from gamelens.jobs import model
from gamelens.jobs.warehouse_sql import GAME_COLUMNS, with_parts
from gamelens.operators.staging import publish_staged_views
from gamelens.plans.pipeline import FACT_SORT
from gamelens.session import scratch_path, use_utc
from gamelens.sinks.tables import MonthTable
from gamelens.sources import tables


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reviews (one per reviewer and game, latest version), published as a view."""
    staged = model.staged_reviews(spark, data_dir, with_rn=True)
    staged_games = model.staged_games(spark, data_dir, with_rn=True)
    publish_staged_views(staged, staged_games)
    return staged


def dedup_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged games (one per appid over all crawls, named entry preferred), as a view."""
    staged_games = model.staged_games(spark, data_dir, with_rn=True)
    publish_staged_views(model.staged_reviews(spark, data_dir, with_rn=True), staged_games)
    return staged_games


def named_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged games that have a name: the game side of the fact."""
    return model.named(spark, data_dir)


def review_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged review left-joined to its named game, with its surrogate key; written as
    the fact table partitioned by month of creation, and read back."""
    table = MonthTable(scratch_path(spark, "fact"), schemas.FACT, "timestamp_created")
    table.replace_all(spark, model.review_fact(spark, data_dir), sort_by=FACT_SORT)
    return table.read(spark)


def monthly_game_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly per-game mart, written partitioned by month of created_at, read back."""
    table = MonthTable(scratch_path(spark, "mart"), schemas.MART, "created_at")
    table.replace_all(spark, model.mart(spark, data_dir))
    return table.read(spark)


def surrogate_review_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review key of every distinct (steamid, appid) of the raw rows."""
    use_utc(spark)
    pairs = tables.review_rows(spark, data_dir).select("steamid", "appid").distinct()
    return pairs.withColumn("unique_key", surrogate_key("steamid", "appid"))


DEDUP_REVIEWS_SQL = with_parts("staged_reviews", select="SELECT * FROM staged_reviews")
DEDUP_GAMES_SQL = with_parts("staged_games", select="SELECT * FROM staged_games")
NAMED_GAMES_SQL = with_parts("named_games", select=f"SELECT {GAME_COLUMNS} FROM named_games")
REVIEW_FACT_SQL = with_parts("review_fact", select="SELECT * FROM review_fact")
MONTHLY_GAME_METRICS_SQL = with_parts("mart", select="SELECT * FROM mart")
SURROGATE_REVIEW_KEY_SQL = """
SELECT steamid, appid,
       md5(coalesce(CAST(steamid AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(CAST(appid AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS unique_key
FROM (SELECT DISTINCT steamid, appid FROM review_rows)"""
