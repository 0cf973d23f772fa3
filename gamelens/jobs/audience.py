"""Jobs on reviewers and on history, each with a SQL statement where the result is exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.jobs import model
from gamelens.jobs.warehouse_sql import GAME_ORDER_SQL, MART, with_parts
from gamelens.operators import audience
from gamelens.operators.catalog import game_periods
from gamelens.operators.fact import build_review_fact
from gamelens.plans.pipeline import FACT_SORT, Warehouse, refresh_mart
from gamelens.session import scratch_path, use_utc
from gamelens.sources import tables


def _stored(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def reviewer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that an account wrote close together, to spot those that review many in one go."""
    return audience.reviewer_bursts(
        model.staged_reviews(spark, data_dir, keep=("voted_up", "timestamp_created")))


def totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of a dashboard for every combination of genre, game and month."""
    return audience.totals_by_level(model.review_fact(spark, data_dir, (
        "steamid", "game_name", "game_genre", "recommended", "timestamp_created")))


def playtime_percentiles_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long players try a game before they judge it, over each trailing year."""
    staged = model.staged_reviews(spark, data_dir, keep=("timestamp_created", "playtime_at_review"))
    return audience.trailing_playtimes(
        _stored(spark, audience.playtime_summaries(staged), "playtimes"))


def genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reviewers each two genres share in a year."""
    fact = model.review_fact(spark, data_dir, ("steamid", "game_genre", "timestamp_created"))
    return audience.audience_overlap(_stored(spark, audience.genre_audiences(fact), "audiences"))


def period_correct_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly mart with each game's name and genre as they were when it was reviewed."""
    use_utc(spark)
    games = game_periods(tables.game_records(spark, data_dir), tables.landing_files(spark, data_dir))
    wh = Warehouse(scratch_path(spark, "period-correct"))
    wh.fact.replace_all(spark, build_review_fact(model.staged_reviews(spark, data_dir), games,
                                                 periods=True), sort_by=FACT_SORT)
    refresh_mart(spark, wh)
    return wh.mart.read(spark)


REVIEWER_BURSTS_SQL = with_parts("staged_reviews", select="""
SELECT steamid, min(timestamp_created) AS started_at, max(timestamp_created) AS ended_at,
       count(*) AS reviews, count(*) FILTER (voted_up) AS good, count(*) FILTER (NOT voted_up) AS bad
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY steamid ORDER BY timestamp_created) AS burst
      FROM (SELECT *, coalesce(timestamp_created - lag(timestamp_created) OVER (
                     PARTITION BY steamid ORDER BY timestamp_created) > INTERVAL 24 HOUR, TRUE) AS starts
            FROM staged_reviews WHERE steamid IS NOT NULL AND timestamp_created IS NOT NULL) a) b
GROUP BY steamid, burst""")

TOTALS_BY_LEVEL_SQL = with_parts("review_fact", select="""
SELECT CASE WHEN level = '' THEN 'all' ELSE level END AS level, * EXCLUDE (level)
FROM (SELECT concat_ws('+', CASE WHEN grouping(game_genre) = 0 THEN 'game_genre' END,
                       CASE WHEN grouping(game_name) = 0 THEN 'game_name' END,
                       CASE WHEN grouping(created_at) = 0 THEN 'created_at' END) AS level,
             game_genre, game_name, created_at, count(*) AS reviews,
             count(*) FILTER (recommended) AS good, count(*) FILTER (NOT recommended) AS bad,
             count(*) FILTER (recommended) / count(*) AS good_ratio,
             count(DISTINCT steamid) AS reviewers
      FROM (SELECT *, date_trunc('month', timestamp_created) AS created_at FROM review_fact) f
      GROUP BY CUBE (game_genre, game_name, created_at)) t""")

# A review looks for the last crawl that had landed, else for the first of its game.
PERIOD_CORRECT_MARTS_SQL = with_parts("staged_reviews", "typed_games_by_crawl", select=f"""
, crawls AS (
  SELECT g.*, row_number() OVER (PARTITION BY appid ORDER BY landed_at NULLS LAST, catalog_file) AS seq
  FROM (SELECT t.*, c.landed_at FROM typed_games_by_crawl t
        LEFT JOIN (SELECT file_name AS catalog_file, min(landed_at) AS landed_at FROM landing_files
                   WHERE kind = 'games' GROUP BY file_name) c USING (catalog_file)
        WHERE appid IS NOT NULL AND name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY appid, catalog_file ORDER BY {GAME_ORDER_SQL}) = 1) g),
chosen AS (
  SELECT r.steamid, r.appid,
         coalesce(max(g.seq) FILTER (g.landed_at <= r.timestamp_created), 1) AS seq
  FROM staged_reviews r JOIN crawls g ON r.appid = g.appid GROUP BY r.steamid, r.appid),
review_fact AS (
  SELECT g.name AS game_name, g.genre AS game_genre, r.voted_up AS recommended, r.timestamp_created
  FROM staged_reviews r
  LEFT JOIN chosen c ON r.appid = c.appid AND r.steamid IS NOT DISTINCT FROM c.steamid
  LEFT JOIN crawls g ON g.appid = c.appid AND g.seq = c.seq),
{MART}
SELECT * FROM mart""")
