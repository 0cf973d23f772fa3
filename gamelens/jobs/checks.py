"""Data-quality and load-bookkeeping jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamelens.jobs import model
from gamelens.jobs.warehouse_sql import GAME_COLUMNS, epoch_sql, with_parts
from gamelens.operators import quality, revisions
from gamelens.operators.mart import monthly_game_metrics
from gamelens.operators.staging import named_games
from gamelens.session import use_utc
from gamelens.sources import tables

DEFAULT_CHECKPOINT = dt.datetime(2023, 2, 2, tzinfo=dt.timezone.utc)


def duplicate_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer and game pairs on more than one raw row, and how their versions differ."""
    use_utc(spark)
    return quality.duplicate_review_report(tables.review_rows(spark, data_dir))


def vote_flips_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: reviewers who changed their vote between versions, by final direction."""
    return quality.vote_flips_by_game(tables.review_rows(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed appids without a named game, and whether the catalogue knows them."""
    games = model.staged_games(spark, data_dir)
    return quality.orphan_reviews(model.staged_reviews(spark, data_dir, keep=()), games,
                                  named_games(games))


def unreviewed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named games that no staged review refers to."""
    return quality.unreviewed_games(model.named(spark, data_dir),
                                    model.staged_reviews(spark, data_dir, keep=()))


def months_touched_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation months per review file, to see which months a new file forces to rebuild."""
    use_utc(spark)
    return quality.months_touched_by_file(tables.review_rows(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review file, the rows created before the file's main month."""
    use_utc(spark)
    return quality.late_arrival_report(tables.review_rows(spark, data_dir))


def catalogue_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's staged reviews whose game is a named catalogue game."""
    return quality.catalogue_coverage_by_month(
        model.review_fact(spark, data_dir, ("game_name", "timestamp_created")))


def mart_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact and mart laws, one row per check."""
    fact = model.review_fact(spark, data_dir, model.MART_INPUT)
    return quality.mart_invariants(spark, tables.review_rows(spark, data_dir), fact,
                                   monthly_game_metrics(fact))


def pending_review_files(landing: DataFrame, checkpoint: dt.datetime) -> DataFrame:
    """Review files first landed after `checkpoint`, each once, numbered in load order.

    The numbering window runs over the file listing (one row per file), not over data.
    """
    firsts = (landing.where(F.col("kind") == "reviews").groupBy("file_name").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).alias("landings")))
    pending = firsts.where(F.col("first_landed_at") > F.lit(checkpoint))
    order = Window.orderBy("first_landed_at", "file_name")
    return pending.withColumn("load_order", F.row_number().over(order).cast("int"))


def pending_files(spark: SparkSession, data_dir: str,
                  checkpoint: dt.datetime = DEFAULT_CHECKPOINT) -> DataFrame:
    """Review files still to load after a checkpoint time, in load order."""
    use_utc(spark)
    return pending_review_files(tables.landing_files(spark, data_dir), checkpoint)


def published_figure_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose figures moved with each load of a review file, to trace changed numbers."""
    use_utc(spark)
    rows = tables.review_rows(spark, data_dir)
    return revisions.figure_changes(
        rows, revisions.load_order(rows, tables.landing_files(spark, data_dir)))


DUPLICATE_REVIEW_REPORT_SQL = f"""
SELECT steamid, appid, count(*) AS rows,
       count(DISTINCT (voted_up, votes_up, votes_funny, weighted_vote_score, playtime_forever,
                       playtime_at_review, num_games_owned, num_reviews, review,
                       unix_timestamp_created, unix_timestamp_updated)) AS versions,
       count(DISTINCT source_file) AS files,
       (bool_or(voted_up IS TRUE) AND bool_or(voted_up IS FALSE)) AS vote_changed,
       {epoch_sql('max(unix_timestamp_updated)')} AS latest_updated
FROM review_rows GROUP BY steamid, appid HAVING count(*) >= 2"""

VOTE_FLIPS_BY_GAME_SQL = with_parts("staged_reviews", select="""
SELECT f.appid, count(*) AS flips, count(CASE WHEN s.voted_up IS TRUE THEN 1 END) AS to_good,
       count(CASE WHEN s.voted_up IS FALSE THEN 1 END) AS to_bad
FROM (SELECT steamid, appid FROM review_rows GROUP BY steamid, appid
      HAVING bool_or(voted_up IS TRUE) AND bool_or(voted_up IS FALSE)) f
JOIN staged_reviews s ON s.steamid IS NOT DISTINCT FROM f.steamid
                     AND s.appid IS NOT DISTINCT FROM f.appid
GROUP BY f.appid""")

ORPHAN_REVIEWS_SQL = with_parts("staged_reviews", "named_games", select="""
SELECT r.appid, count(*) AS reviews,
       coalesce(bool_or(r.appid IN (SELECT appid FROM staged_games WHERE appid IS NOT NULL)),
                false) AS in_catalogue
FROM staged_reviews r
WHERE r.appid IS NULL OR r.appid NOT IN (SELECT appid FROM named_games WHERE appid IS NOT NULL)
GROUP BY r.appid""")

UNREVIEWED_GAMES_SQL = with_parts("staged_reviews", "named_games", select=f"""
SELECT {GAME_COLUMNS} FROM named_games g
WHERE NOT EXISTS (SELECT 1 FROM staged_reviews r WHERE r.appid = g.appid)""")

MONTHS_TOUCHED_BY_FILE_SQL = f"""
SELECT source_file, date_trunc('month', {epoch_sql('unix_timestamp_created')}) AS created_month,
       count(*) AS rows
FROM review_rows GROUP BY 1, 2"""

PENDING_FILES_SQL = """
SELECT file_name, first_landed_at, landings,
       CAST(row_number() OVER (ORDER BY first_landed_at, file_name) AS INTEGER) AS load_order
FROM (SELECT file_name, min(landed_at) AS first_landed_at, count(*) AS landings
      FROM landing_files WHERE kind = 'reviews' GROUP BY file_name) t
WHERE first_landed_at > TIMESTAMPTZ '2023-02-02 00:00:00+00'"""

_FILE_MONTHS = f"""file_months AS (
  SELECT source_file, date_trunc('month', {epoch_sql('unix_timestamp_created')}) AS m,
         count(*) AS n
  FROM review_rows GROUP BY 1, 2)"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {_FILE_MONTHS},
main AS (SELECT source_file, m AS main_month FROM file_months WHERE m IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY n DESC, m DESC) = 1)
SELECT f.source_file, max(main_month) AS main_month, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(CASE WHEN m < main_month THEN n END), 0) AS BIGINT) AS late_rows,
       min(CASE WHEN m < main_month THEN m END) AS earliest_late_month,
       CAST(coalesce(sum(CASE WHEN m < main_month THEN n END), 0) AS DOUBLE) / sum(n)
         AS late_share
FROM file_months f LEFT JOIN main USING (source_file)
GROUP BY f.source_file"""

CATALOGUE_COVERAGE_BY_MONTH_SQL = with_parts("review_fact", select="""
SELECT date_trunc('month', timestamp_created) AS created_at, count(*) AS reviews,
       count(game_name) AS named_reviews,
       CAST(count(game_name) AS DOUBLE) / count(*) AS coverage
FROM review_fact WHERE timestamp_created IS NOT NULL GROUP BY 1""")

# Every load is worked out anew from all files up to it.
PUBLISHED_FIGURE_CHANGES_SQL = f"""WITH loads AS (
  SELECT source_file,
         CAST(row_number() OVER (ORDER BY landed_at NULLS LAST, source_file) AS INTEGER) AS load_no
  FROM (SELECT DISTINCT source_file FROM review_rows) f
  LEFT JOIN (SELECT file_name AS source_file, min(landed_at) AS landed_at
             FROM landing_files GROUP BY file_name) l USING (source_file)),
current_reviews AS (
  SELECT l.load_no AS at_load, r.*
  FROM loads l JOIN loads e ON e.load_no <= l.load_no
  JOIN review_rows r ON r.source_file = e.source_file
  QUALIFY row_number() OVER (PARTITION BY l.load_no, steamid, appid
    ORDER BY unix_timestamp_updated DESC NULLS LAST, unix_timestamp_created DESC NULLS LAST,
             voted_up DESC NULLS LAST) = 1),
counted AS (
  SELECT at_load, date_trunc('month', {epoch_sql('unix_timestamp_created')}) AS created_at,
         count(*) AS reviews, count(*) FILTER (voted_up) AS good, count(*) FILTER (NOT voted_up) AS bad
  FROM current_reviews GROUP BY ALL),
months AS (
  SELECT l.source_file, l.load_no, m.created_at, coalesce(c.reviews, 0) AS reviews,
         coalesce(c.good, 0) AS good, coalesce(c.bad, 0) AS bad
  FROM loads l CROSS JOIN (SELECT DISTINCT created_at FROM counted) m
  LEFT JOIN counted c ON c.at_load = l.load_no AND c.created_at IS NOT DISTINCT FROM m.created_at)
SELECT source_file, created_at, load_no, reviews_before, good_before, bad_before, reviews, good, bad
FROM (SELECT *, lag(reviews, 1, 0) OVER w AS reviews_before, lag(good, 1, 0) OVER w AS good_before,
             lag(bad, 1, 0) OVER w AS bad_before
      FROM months WINDOW w AS (PARTITION BY created_at ORDER BY load_no)) t
WHERE (reviews, good, bad) <> (reviews_before, good_before, bad_before)"""
