"""Declared schemas of every relation. Types are declared here and never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_STR = T.StringType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Review columns shared by the raw rows and the typed table, in table order.
_REVIEW_BODY = (
    ("steamid", _LONG),
    ("appid", _LONG),
    ("voted_up", T.BooleanType()),
    ("votes_up", _LONG),
    ("votes_funny", _LONG),
    ("weighted_vote_score", T.DoubleType()),
    ("playtime_forever", _LONG),
    ("playtime_at_review", _LONG),
    ("num_games_owned", _LONG),
    ("num_reviews", _LONG),
    ("review", _STR),
)

# One line of a landed review CSV file, epoch-second times.
RAW_REVIEW = _struct(
    *_REVIEW_BODY,
    ("unix_timestamp_created", _LONG),
    ("unix_timestamp_updated", _LONG),
)

# The raw review table as landed, with the file each row came from.
REVIEW_ROWS = _struct(*[(f.name, f.dataType) for f in RAW_REVIEW.fields], ("source_file", _STR))

# The typed reviews table: cleaned text, UTC timestamps.
REVIEWS = _struct(*_REVIEW_BODY, ("timestamp_created", _TS), ("timestamp_updated", _TS))
REVIEW_COLUMNS = REVIEWS.fieldNames()

TAG = _struct(("tag", _STR), ("votes", _LONG))
PLATFORMS = _struct(("windows", T.BooleanType()), ("mac", T.BooleanType()),
                    ("linux", T.BooleanType()))

# One catalogue record, the value under a key of a catalogue JSON object.
GAME_RECORD = _struct(
    ("appid", _LONG),
    ("name", _STR),
    ("short_description", _STR),
    ("developer", _STR),
    ("publisher", _STR),
    ("genre", _STR),
    ("tags", T.ArrayType(TAG, True)),
    ("categories", T.ArrayType(_STR, True)),
    ("languages", _STR),
    ("platforms", PLATFORMS),
    ("type", _STR),
    ("price", T.DoubleType()),
    ("release_date", _STR),
)

# A catalogue entry with where it came from.
GAME_ENTRY = _struct(("catalog_file", _STR), ("entry_key", _STR),
                     *[(f.name, f.dataType) for f in GAME_RECORD.fields])

# A catalogue entry in the lake: nested values rendered as JSON text.
LAKE_GAME = _struct(
    ("catalog_file", _STR), ("entry_key", _STR), ("appid", _LONG), ("name", _STR),
    ("short_description", _STR), ("developer", _STR), ("publisher", _STR), ("genre", _STR),
    ("tags", _STR), ("categories", _STR), ("languages", _STR), ("platforms", _STR),
    ("type", _STR), ("price", T.DoubleType()), ("release_date", _STR),
)

# The typed ten-column games table.
GAMES = _struct(
    ("appid", _LONG), ("name", _STR), ("short_description", _STR), ("developer", _STR),
    ("publisher", _STR), ("genre", _STR), ("tags", _STR), ("categories", _STR),
    ("languages", _STR), ("release_date", _TS),
)
GAME_COLUMNS = GAMES.fieldNames()

# The review fact: one row per staged review, joined to its named game.
FACT = _struct(
    ("unique_key", _STR), ("steamid", _LONG), ("appid", _LONG), ("game_name", _STR),
    ("game_genre", _STR), ("game_release_date", _TS), ("recommended", T.BooleanType()),
    ("votes_up", _LONG), ("votes_funny", _LONG), ("weighted_vote_score", T.DoubleType()),
    ("playtime_forever", _LONG), ("playtime_at_review", _LONG), ("num_games_owned", _LONG),
    ("num_reviews", _LONG), ("review", _STR), ("timestamp_created", _TS),
    ("timestamp_updated", _TS),
)
FACT_COLUMNS = FACT.fieldNames()

# The monthly per-game mart.
MART = _struct(
    ("game_name", _STR), ("game_genre", _STR), ("created_at", _TS), ("tot_reviews", _LONG),
    ("tot_good_recommendations", _LONG), ("tot_bad_recommendations", _LONG),
    ("good_reviews_ratio", T.DoubleType()), ("bad_reviews_ratio", T.DoubleType()),
    ("tot_free_games_recommended", _LONG), ("tot_early_access_games_recommended", _LONG),
)
MART_COLUMNS = MART.fieldNames()

LANDING_FILES = _struct(("file_name", _STR), ("kind", _STR), ("landed_at", _TS))


def simple_string(schema: T.StructType) -> str:
    """`name:type` pairs joined by commas, the form load reports use."""
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.fields)
