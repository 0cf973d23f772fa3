"""Catalogue crawls over time: their landing order, field changes and record history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens import schemas
from gamelens.operators.dedup import GAME_ORDER, greatest_per_key
from gamelens.operators.typing import typed_games
from gamelens.sinks.tables import BucketTable

RAW_FIELDS = ("appid", "name", "short_description", "developer", "publisher", "genre", "tags",
              "categories", "languages", "platforms", "type", "price", "release_date")


def crawl_landings(landing: DataFrame, kind: str = "games") -> DataFrame:
    """(file_name, landed_at) of each landed file of `kind`, at its first landing."""
    return (landing.where(F.col("kind") == kind).groupBy("file_name")
            .agg(F.min("landed_at").alias("landed_at")))


def crawl_order(spark_df_landing: DataFrame) -> list[tuple[str, object]]:
    """Catalogue files in the order they landed; a listing of files, not data."""
    rows = crawl_landings(spark_df_landing).orderBy("landed_at", "file_name").collect()
    return [(r["file_name"], r["landed_at"]) for r in rows]


def resolved_crawl(entries: DataFrame) -> DataFrame:
    """One typed game per non-NULL appid of one crawl: the greatest entry under the game order."""
    typed = typed_games(entries.where(F.col("appid").isNotNull()), on_error="null")
    return greatest_per_key(typed, ("appid",), GAME_ORDER)


def game_periods(entries: DataFrame, landings: DataFrame) -> DataFrame:
    """Named games as each crawl showed them, from its landing until that of the game's next one.

    The first period of a game is open at its start (NULL), the last at its end. Of crawls that
    landed together the one with the greater name counts; crawls that are not listed come last and
    begin after all reviews.
    """
    never = F.lit("9999-01-01").cast("timestamp")
    typed = typed_games(entries.where("appid is not null"), on_error="null", carry=("catalog_file",))
    games = greatest_per_key(typed.where("name is not null"), ("appid", "catalog_file"), GAME_ORDER)
    landed = crawl_landings(landings).withColumnRenamed("file_name", "catalog_file")
    order = Window.partitionBy("appid").orderBy("_landed", "catalog_file")
    return (games.join(landed, "catalog_file", "left")
            .withColumn("_landed", F.coalesce("landed_at", never))
            .withColumn("valid_from", F.when(F.row_number().over(order) > 1, F.col("_landed")))
            .withColumn("valid_to", F.lead("_landed").over(order))
            .select(*schemas.GAME_COLUMNS, "valid_from", "valid_to"))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


HISTORY = T.StructType(
    [T.StructField("appid", T.LongType()), T.StructField("valid_from", T.TimestampType()),
     T.StructField("valid_to", T.TimestampType()), T.StructField("is_current", T.BooleanType())]
    + [f for f in schemas.GAMES.fields if f.name != "appid"])
_VALUES = [c for c in schemas.GAME_COLUMNS if c != "appid"]


def merge_crawl_into_history(spark: SparkSession, history: BucketTable, crawl: DataFrame,
                             landed_at) -> None:
    """Apply one crawl (one resolved row per appid) to a version history keyed by appid.

    A row equal to its appid's current version in all ten columns changes nothing; a new or
    changed row closes the current version at `landed_at` and opens a new one. Only the
    buckets of the crawl's appids are read and rewritten; appids absent from the crawl keep
    their versions.
    """
    buckets = [r[0] for r in crawl.select(history.partition_value().alias("b")).distinct()
               .collect()]
    if not buckets:
        return
    stored = history.read(spark, buckets)
    current = stored.where("is_current").select(
        F.col("appid").alias("_cur_appid"), F.struct(*_VALUES).alias("_cur"))
    incoming = crawl.select("appid", F.struct(*_VALUES).alias("_new"))
    compared = incoming.join(current, incoming["appid"] == current["_cur_appid"], "left")
    opened = compared.where(F.col("_cur_appid").isNull()
                            | ~F.col("_cur").eqNullSafe(F.col("_new")))
    at = F.lit(landed_at).cast("timestamp")
    new_versions = opened.select(
        "appid", at.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"), *[F.col(f"_new.{c}").alias(c) for c in _VALUES])
    closing = opened.where(F.col("_cur_appid").isNotNull()).select(
        F.col("appid").alias("_closing"))
    marked = stored.join(closing, (stored["appid"] == closing["_closing"])
                         & stored["is_current"], "left")
    closed = marked.select(
        "appid", "valid_from",
        F.when(F.col("_closing").isNotNull(), at).otherwise(F.col("valid_to"))
        .alias("valid_to"),
        (F.col("is_current") & F.col("_closing").isNull()).alias("is_current"), *_VALUES)
    history.replace_months(spark, closed.unionByName(new_versions), buckets)


def catalog_changes(entries: DataFrame, landings: DataFrame) -> DataFrame:
    """Fields of an entry that differ from the previous crawl holding the same entry key.

    Raw values compare exactly: NULL differs from a value, two NULLs are equal, lists compare
    element by element.
    """
    landed = crawl_landings(landings).withColumnRenamed("file_name", "catalog_file")
    rows = entries.join(landed, "catalog_file", "inner")
    order = Window.partitionBy("entry_key").orderBy("landed_at", "catalog_file")
    prev = rows.select("entry_key", "catalog_file", "landed_at",
                       F.lag("catalog_file").over(order).alias("older_file"),
                       *[F.col(f) for f in RAW_FIELDS],
                       *[F.lag(f).over(order).alias(f"_prev_{f}") for f in RAW_FIELDS])
    diffs = F.array(*[F.when(~_same(F.col(f), F.col(f"_prev_{f}")), F.lit(f))
                      for f in RAW_FIELDS])
    return (prev.where(F.col("older_file").isNotNull())
            .select("entry_key", F.col("catalog_file").alias("newer_file"), "older_file",
                    F.explode(F.filter(diffs, lambda x: x.isNotNull())).alias("field"))
            .select("entry_key", "newer_file", "field", "older_file"))
