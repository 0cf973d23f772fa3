"""Jobs exposing the row-level cleaning steps over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens import schemas
from gamelens.functions import (clean_text, null_if_token, parse_release_date,
                                release_date_readable)
from gamelens.jobs.warehouse_sql import (clean_text_sql, epoch_sql, null_if_token_sql,
                                         release_date_sql, release_readable_sql)
from gamelens.operators.typing import typed_games, with_timestamps
from gamelens.session import scratch_path, use_utc
from gamelens.sinks.tables import AppendTable
from gamelens.sources import tables

_TEXT_VIEW = ("steamid", "appid", "unix_timestamp_updated", "source_file")


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text standing for a missing value turned into NULL, every raw row kept."""
    rows = tables.review_rows(spark, data_dir)
    return rows.select(*_TEXT_VIEW, null_if_token("review").alias("review"))


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text with missing-value tokens as NULL and non-word code points as spaces."""
    rows = tables.review_rows(spark, data_dir)
    return rows.select(*_TEXT_VIEW, clean_text("review").alias("review"))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the epoch-second columns replaced by UTC timestamps."""
    use_utc(spark)
    return with_timestamps(tables.review_rows(spark, data_dir))


def parse_release_date_job(spark: SparkSession, data_dir: str,
                           on_error: str = "null") -> DataFrame:
    """Catalogue release-date text and its parsed value (NULL when unreadable)."""
    use_utc(spark)
    games = tables.game_records(spark, data_dir)
    return games.select("catalog_file", "entry_key",
                        F.col("release_date").alias("release_date_text"),
                        parse_release_date("release_date", on_error).alias("release_date"))


QUARANTINE = T.StructType([T.StructField("catalog_file", T.StringType()),
                           T.StructField("entry_key", T.StringType()),
                           T.StructField("appid", T.LongType()),
                           T.StructField("release_date", T.StringType())])


def split_release_dates(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable, quarantined): entries whose release date reads, and the others."""
    readable = release_date_readable("release_date")
    return entries.where(readable), entries.where(~readable).select(*QUARANTINE.fieldNames())


def quarantine_bad_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine catalogue entries whose release-date text cannot be read, load the rest.

    The quarantine table and the games table are written side by side; together they hold
    every entry once. Returns the quarantine table.
    """
    use_utc(spark)
    loadable, quarantined = split_release_dates(tables.game_records(spark, data_dir))
    root = scratch_path(spark, "catalogue-load")
    quarantine = AppendTable(f"{root}/quarantine", QUARANTINE)
    games = AppendTable(f"{root}/games", schemas.GAMES)
    quarantine.append(spark, quarantined, "load", "catalogue")
    games.append(spark, typed_games(loadable, on_error="fail"), "load", "catalogue")
    return quarantine.read(spark)


NULL_TOKENS_SQL = (f"SELECT steamid, appid, unix_timestamp_updated, source_file, "
                   f"{null_if_token_sql('review')} AS review FROM review_rows")
CLEAN_REVIEW_TEXT_SQL = (f"SELECT steamid, appid, unix_timestamp_updated, source_file, "
                         f"{clean_text_sql('review')} AS review FROM review_rows")
EPOCH_TO_TIMESTAMP_SQL = (
    "SELECT steamid, appid, voted_up, votes_up, votes_funny, weighted_vote_score, "
    "playtime_forever, playtime_at_review, num_games_owned, num_reviews, review, source_file, "
    f"{epoch_sql('unix_timestamp_created')} AS timestamp_created, "
    f"{epoch_sql('unix_timestamp_updated')} AS timestamp_updated FROM review_rows")
PARSE_RELEASE_DATE_SQL = (
    "SELECT catalog_file, entry_key, release_date AS release_date_text, "
    f"{release_date_sql('release_date')} AS release_date FROM game_records")
QUARANTINE_BAD_RELEASE_DATES_SQL = (
    "SELECT catalog_file, entry_key, appid, release_date FROM game_records "
    f"WHERE NOT {release_readable_sql('release_date')}")
