"""The warehouse chain built lazily from the landed tables: typed rows, staged views, the
review fact and the monthly mart. Every job derives its input from here, so each one reads
the whole landed tables and its work grows with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.operators.fact import build_review_fact, review_columns_for
from gamelens.operators.mart import monthly_game_metrics
from gamelens.operators.staging import named_games, stage_games, stage_reviews
from gamelens.operators.typing import typed_games, typed_reviews
from gamelens.session import use_utc
from gamelens.sources import tables


def typed_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return typed_reviews(tables.review_rows(spark, data_dir))


def typed_game_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return typed_games(tables.game_records(spark, data_dir), on_error="null")


def staged_reviews(spark: SparkSession, data_dir: str, with_rn: bool = False,
                   keep: tuple[str, ...] | None = None) -> DataFrame:
    """Staged reviews; `keep` restricts them to the keys and those columns, reading and
    shuffling only what the survivor's ordering prefix needs."""
    return stage_reviews(typed_review_rows(spark, data_dir), with_rn=with_rn, keep=keep)


def staged_games(spark: SparkSession, data_dir: str, with_rn: bool = False) -> DataFrame:
    return stage_games(typed_game_rows(spark, data_dir), with_rn=with_rn)


def named(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_games(staged_games(spark, data_dir))


def review_fact(spark: SparkSession, data_dir: str,
                columns: tuple[str, ...] | None = None) -> DataFrame:
    """The review fact, or only its `columns` (then without the review columns it omits)."""
    if columns is None:
        return build_review_fact(staged_reviews(spark, data_dir), named(spark, data_dir))
    staged = staged_reviews(spark, data_dir, keep=review_columns_for(columns))
    return build_review_fact(staged, named(spark, data_dir), columns)


MART_INPUT = ("unique_key", "game_name", "game_genre", "recommended", "timestamp_created")


def mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly mart, from the fact columns it needs: no review text is read."""
    return monthly_game_metrics(review_fact(spark, data_dir, MART_INPUT))
