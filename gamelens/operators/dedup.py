"""Keep the greatest row per key under a total order.

Implemented as a grouped `max` over a struct whose leading fields are the ordering
columns. Struct comparison is field by field with NULL lowest, true above false and text by
code point (UTF-8 byte order), which is exactly the required order. Unlike a ranking window
this aggregates partially before the shuffle, so a key that holds a large share of all rows
(NULL ids, a hot reviewer) collapses to one row per map task instead of landing whole in one
sort task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order of the review survivor: latest edit, then latest creation, then the remaining
# columns in table order.
REVIEW_KEYS = ("steamid", "appid")
REVIEW_ORDER = ("timestamp_updated", "timestamp_created", "voted_up", "votes_up",
                "votes_funny", "weighted_vote_score", "playtime_forever",
                "playtime_at_review", "num_games_owned", "num_reviews", "review")

# Order of the game survivor: the non-key columns in table order, so a named entry wins.
GAME_KEYS = ("appid",)
GAME_ORDER = ("name", "short_description", "developer", "publisher", "genre", "tags",
              "categories", "languages", "release_date")


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     keep: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct key (NULL equal to NULL): the greatest under `order`.

    Columns not in `keys` or `order` are carried along and only break exact ties. Output
    columns keep the input order.

    `keep` asks for only some columns of the survivor. Struct comparison is lexicographic, so
    the survivor's first n ordering fields are the greatest n-field prefix of its key; only
    the prefix up to the last kept ordering column is compared and shuffled. A query that
    needs the vote and the times of the latest review never reads the review text.
    """
    if keep is not None:
        wanted = [c for c in keep if c not in keys]
        outside = [c for c in wanted if c not in order]
        if not outside:
            last = max((list(order).index(c) for c in wanted), default=-1)
            prefix = list(order[: last + 1])
            slim = df.select(*keys, *prefix)
            if not prefix:
                return slim.distinct()
            return greatest_per_key(slim, keys, prefix)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)])
            .select(*df.columns))


def with_rank_one(df: DataFrame) -> DataFrame:
    """Append the `rn` column of a first-row-per-key view; always 1 after dedup."""
    return df.withColumn("rn", F.lit(1).cast("bigint"))
