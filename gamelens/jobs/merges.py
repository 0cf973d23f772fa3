"""Jobs that apply landed files in landing order: keyed upserts, catalogue history and
changes, and the incremental month refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens import schemas
from gamelens.jobs import model
from gamelens.jobs.checks import pending_review_files
from gamelens.jobs.warehouse_sql import GAME_COLUMNS, with_parts
from gamelens.operators import catalog
from gamelens.operators.dedup import REVIEW_KEYS, REVIEW_ORDER
from gamelens.operators.merge import VersionTable, merge_replace
from gamelens.operators.staging import named_games, stage_games
from gamelens.operators.typing import clean_reviews, typed_games
from gamelens.plans.incremental import build_from, refresh_catalogue, refresh_months
from gamelens.plans.pipeline import Warehouse
from gamelens.session import scratch_path, use_utc
from gamelens.sinks.tables import BucketTable, month_key
from gamelens.sources import tables


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def review_files_in_landing_order(spark: SparkSession, data_dir: str) -> list[str]:
    """Review files by first landing (ties by name), each once; a file listing."""
    landing = tables.landing_files(spark, data_dir)
    order = pending_review_files(landing, checkpoint=_EPOCH)
    return [r["file_name"] for r in order.orderBy("load_order").collect()]


def typed_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    raw = tables.review_rows(spark, data_dir)
    return clean_reviews(raw).select(*schemas.REVIEW_COLUMNS, "source_file")


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge review files one at a time in landing order into a keyed review table."""
    rows = typed_file_rows(spark, data_dir)
    table = VersionTable(scratch_path(spark, "reviews-keyed"), schemas.REVIEWS, REVIEW_KEYS,
                         REVIEW_ORDER)
    merged = []
    for name in review_files_in_landing_order(spark, data_dir):
        merged.append(name)
        table.merge(spark, rows.where(F.col("source_file") == F.lit(name)),
                    meta={"files": list(merged)})
    return table.read(spark)


def upsert_game_catalog(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Apply catalogue crawls in landing order; a later crawl replaces an appid's row."""
    use_utc(spark)
    entries = tables.game_records(spark, data_dir)
    table = BucketTable(scratch_path(spark, "games-keyed"), schemas.GAMES, ("appid",), buckets)
    for name, _ in catalog.crawl_order(tables.landing_files(spark, data_dir)):
        crawl = catalog.resolved_crawl(entries.where(F.col("catalog_file") == F.lit(name)))
        merge_replace(spark, table, crawl, meta={"crawl": name})
    return table.read(spark)


def game_catalog_history(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Every version of each game's record with the span in which it was current, merged
    crawl by crawl in landing order."""
    use_utc(spark)
    entries = tables.game_records(spark, data_dir)
    history = BucketTable(scratch_path(spark, "games-history"), catalog.HISTORY, ("appid",),
                          buckets)
    for name, landed_at in catalog.crawl_order(tables.landing_files(spark, data_dir)):
        crawl = catalog.resolved_crawl(entries.where(F.col("catalog_file") == F.lit(name)))
        catalog.merge_crawl_into_history(spark, history, crawl, landed_at)
    return history.read(spark)


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of catalogue entries that changed from one crawl to the next."""
    use_utc(spark)
    return catalog.catalog_changes(tables.game_records(spark, data_dir),
                                   tables.landing_files(spark, data_dir))


def incremental_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the earlier half of the review files, then fold in the rest by month."""
    files = review_files_in_landing_order(spark, data_dir)
    first, rest = files[: len(files) // 2], files[len(files) // 2:]
    rows = typed_file_rows(spark, data_dir)
    named = model.named(spark, data_dir)
    wh = Warehouse(scratch_path(spark, "incremental"))
    build_from(spark, wh, rows.where(F.col("source_file").isin(first)).drop("source_file"),
               named, meta={"files": first})
    refresh_months(spark, wh, rows.where(F.col("source_file").isin(rest)).drop("source_file"),
                   named, meta={"files": files})
    return wh.mart.read(spark)


def catalogue_change_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build with the first catalogue crawl alone, then refresh the months that later ones change.

    Returns the mart; `rebuilt` marks the rows of the months that were rebuilt. Crawls without a
    landing time count as last.
    """
    use_utc(spark)
    entries = tables.game_records(spark, data_dir)
    landed = (tables.landing_files(spark, data_dir).groupBy(F.col("file_name").alias("catalog_file"))
              .agg(F.min("landed_at").alias("landed_at")))
    first = (entries.select("catalog_file").distinct().join(landed, "catalog_file", "left")
             .orderBy(F.asc_nulls_last("landed_at"), "catalog_file").limit(1)
             .select("catalog_file"))
    before = entries.join(F.broadcast(first), "catalog_file", "left_semi")
    wh = Warehouse(scratch_path(spark, "catalogue-change"))
    build_from(spark, wh, model.typed_review_rows(spark, data_dir),
               named_games(stage_games(typed_games(before, on_error="null"))))
    changed = refresh_catalogue(spark, wh, model.named(spark, data_dir))
    month = F.coalesce(month_key("created_at"), F.lit("none"))
    return wh.mart.read(spark).withColumn(
        "rebuilt", month.isin([m or "none" for m in changed]))


UPSERT_REVIEWS_SQL = with_parts("staged_reviews", select="""
SELECT steamid, appid, voted_up, votes_up, votes_funny, weighted_vote_score, playtime_forever,
       playtime_at_review, num_games_owned, num_reviews, review, timestamp_created,
       timestamp_updated
FROM staged_reviews""")

_GAME_FIELDS = ("name", "short_description", "developer", "publisher", "genre", "tags",
                "categories", "languages", "release_date")

UPSERT_GAME_CATALOG_SQL = with_parts("crawl_rows", select=f"""
SELECT {GAME_COLUMNS} FROM crawl_rows
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY landed_at DESC, catalog_file DESC) = 1""")

GAME_CATALOG_HISTORY_SQL = with_parts("crawl_rows", select=f"""
SELECT appid, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY appid ORDER BY landed_at, catalog_file) AS valid_to,
       lead(landed_at) OVER (PARTITION BY appid ORDER BY landed_at, catalog_file) IS NULL
         AS is_current,
       {", ".join(_GAME_FIELDS)}
FROM (SELECT *, {", ".join(f"lag({c}) OVER w AS p_{c}" for c in _GAME_FIELDS)},
             row_number() OVER w AS seq
      FROM crawl_rows WINDOW w AS (PARTITION BY appid ORDER BY landed_at, catalog_file)) t
WHERE seq = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in _GAME_FIELDS)}""")

_RAW_FIELDS = ("appid", "name", "short_description", "developer", "publisher", "genre", "tags",
               "categories", "languages", "platforms", "type", "price", "release_date")
CATALOG_CHANGES_SQL = f"""
SELECT entry_key, newer_file, field, older_file FROM (
  SELECT entry_key, catalog_file AS newer_file, older_file,
         unnest(list_filter([{", ".join(
             f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in _RAW_FIELDS)}],
             lambda x: x IS NOT NULL)) AS field
  FROM (SELECT g.*, lag(g.catalog_file) OVER w AS older_file,
               {", ".join(f"lag(g.{c}) OVER w AS p_{c}" for c in _RAW_FIELDS)}
        FROM game_records g
        JOIN (SELECT file_name AS catalog_file, min(landed_at) AS landed_at FROM landing_files
              WHERE kind = 'games' GROUP BY file_name) c USING (catalog_file)
        WINDOW w AS (PARTITION BY entry_key ORDER BY c.landed_at, g.catalog_file)) t
  WHERE older_file IS NOT NULL) d"""

INCREMENTAL_MONTH_REFRESH_SQL = with_parts("mart", select="SELECT * FROM mart")

CATALOGUE_CHANGE_REFRESH_SQL = with_parts("mart", "crawl_rows", select="""
, first_games AS (
  SELECT appid, name, genre, release_date FROM crawl_rows
  WHERE name IS NOT NULL AND catalog_file = (
    SELECT catalog_file FROM crawl_rows ORDER BY landed_at, catalog_file LIMIT 1)),
changed AS (
  SELECT DISTINCT date_trunc('month', f.timestamp_created) AS month
  FROM review_fact f LEFT JOIN first_games g ON f.appid = g.appid
  WHERE f.game_name IS DISTINCT FROM g.name OR f.game_genre IS DISTINCT FROM g.genre
     OR f.game_release_date IS DISTINCT FROM g.release_date)
SELECT mart.*, EXISTS (SELECT 1 FROM changed WHERE month IS NOT DISTINCT FROM created_at) AS rebuilt
FROM mart""")
