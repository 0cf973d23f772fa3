"""Surrogate keys and the JSON text form of nested catalogue values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL id inside the key, so (NULL, 1) and (1, NULL) differ.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the ids' decimal text joined by '-', NULL written as a marker."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"),
                        F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def json_text(col: Column | str) -> Column:
    """Compact JSON text of a nested value: no spaces, fields in schema order, nulls kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_json(c, {"ignoreNullFields": "false"})
