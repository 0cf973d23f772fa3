"""Staged views: deduplicated reviews and games, and the named-game side of the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens import schemas
from gamelens.operators.dedup import (GAME_KEYS, GAME_ORDER, REVIEW_KEYS, REVIEW_ORDER,
                                      greatest_per_key, with_rank_one)

STAGED_REVIEWS_VIEW = "staged_reviews"
STAGED_GAMES_VIEW = "staged_games"


def stage_reviews(reviews: DataFrame, with_rn: bool = True,
                  keep: tuple[str, ...] | None = None) -> DataFrame:
    """One typed review per (steamid, appid); the latest version survives.

    `keep` limits the output to the keys and those columns (see `greatest_per_key`).
    """
    staged = greatest_per_key(reviews.select(*schemas.REVIEW_COLUMNS), REVIEW_KEYS,
                              REVIEW_ORDER, keep)
    return with_rank_one(staged) if with_rn else staged


def stage_games(games: DataFrame, with_rn: bool = True) -> DataFrame:
    """One typed game per appid over all crawls; a named entry beats a nameless one."""
    staged = greatest_per_key(games.select(*schemas.GAME_COLUMNS), GAME_KEYS, GAME_ORDER)
    return with_rank_one(staged) if with_rn else staged


def named_games(staged_games: DataFrame) -> DataFrame:
    """Staged games with a name; the filter runs after deduplication."""
    return staged_games.where(F.col("name").isNotNull()).select(*schemas.GAME_COLUMNS)


def publish_staged_views(staged_reviews: DataFrame, staged_games: DataFrame) -> None:
    """Publish the two staged relations as session views."""
    staged_reviews.createOrReplaceTempView(STAGED_REVIEWS_VIEW)
    staged_games.createOrReplaceTempView(STAGED_GAMES_VIEW)
