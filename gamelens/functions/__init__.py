"""Column expressions built from Spark's built-in functions only."""

from gamelens.functions.keys import NULL_KEY_TEXT, json_text, surrogate_key
from gamelens.functions.text import NULL_TOKENS, clean_text, genre_tokens, null_if_token
from gamelens.functions.times import (epoch_to_timestamp, month_start, parse_lake_timestamp,
                                      parse_release_date, release_date_readable)

__all__ = [
    "NULL_KEY_TEXT", "NULL_TOKENS", "clean_text", "epoch_to_timestamp", "genre_tokens",
    "json_text", "month_start", "null_if_token", "parse_lake_timestamp",
    "parse_release_date", "release_date_readable", "surrogate_key",
]
