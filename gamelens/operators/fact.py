"""The review fact: each staged review left-joined to its named game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens import schemas
from gamelens.functions import surrogate_key


# Partitions over which reviews of a NULL appid are spread in a shuffled join.
NULL_KEY_SALTS = 64


def build_review_fact(staged_reviews: DataFrame, named: DataFrame,
                      columns: tuple[str, ...] = tuple(schemas.FACT_COLUMNS),
                      periods: bool = False) -> DataFrame:
    """One fact row per staged review, never dropped or repeated.

    `named` holds at most one row per appid, so the left join is many-to-one. The join
    strategy is left to adaptive execution: the catalogue side is broadcast only when its
    measured size is under the session's broadcast threshold, otherwise both sides are
    shuffled on appid and skewed appid partitions (a hot game) are split. Reviews with a NULL
    appid match nothing; a salt in a second join key spreads them over many partitions
    instead of hashing them all to one (games always carry salt 0).

    With `periods`, `named` holds a game once for each period from `valid_from` to before
    `valid_to`, and a review takes the one in which it was created; without a creation time, the
    first, whose `valid_from` is NULL.
    """
    # The games' salt (always 0) is computed from the row, so the optimizer keeps it as a
    # join key rather than folding it into a filter.
    games = named.select(F.col("appid").alias("_game_appid"),
                         F.pmod(F.col("appid"), F.lit(1)).cast("int").alias("_game_salt"),
                         F.col("name").alias("game_name"),
                         F.col("genre").alias("game_genre"),
                         F.col("release_date").alias("game_release_date"),
                         *([F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to")]
                           if periods else []))
    salt = F.when(F.col("appid").isNull(),
                  F.pmod(F.xxhash64("steamid"), F.lit(NULL_KEY_SALTS))).otherwise(F.lit(0))
    reviews = staged_reviews.withColumn("_salt", salt.cast("int"))
    match = (reviews["appid"] == games["_game_appid"]) & (reviews["_salt"] == games["_game_salt"])
    if periods:
        created = reviews["timestamp_created"]
        match &= games["_from"].isNull() | F.coalesce(created >= games["_from"], F.lit(False))
        match &= games["_to"].isNull() | F.coalesce(created < games["_to"], games["_from"].isNull())
    joined = reviews.join(games, match, "left")
    exprs = {"unique_key": surrogate_key("steamid", "appid"),
             "recommended": F.col("voted_up")}
    return joined.select(*[(exprs[c] if c in exprs else F.col(c)).alias(c) for c in columns])


# Fact columns that come from the staged review, under their review names.
FACT_TO_REVIEW = {"unique_key": None, "steamid": None, "appid": None, "game_name": None,
                  "game_genre": None, "game_release_date": None, "recommended": "voted_up"}


def review_columns_for(fact_columns) -> tuple[str, ...]:
    """The staged-review columns a fact restricted to `fact_columns` needs."""
    out = []
    for c in fact_columns:
        mapped = FACT_TO_REVIEW.get(c, c)
        if mapped:
            out.append(mapped)
    return tuple(out)
