"""The three pipeline stages and their chaining.

    landing files --source_to_lake--> lake CSV --lake_to_tables--> typed tables
                  --tables_to_marts--> review fact + monthly mart

Every stage is a set of lazy Spark plans executed by Spark; the driver only lists folders,
loops over groups of files and writes small commit records.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens import schemas
from gamelens.functions import surrogate_key
from gamelens.operators.dedup import REVIEW_KEYS
from gamelens.operators.fact import build_review_fact
from gamelens.operators.mart import monthly_game_metrics
from gamelens.operators.quality import assert_invariants, mart_invariants
from gamelens.operators.staging import (named_games, publish_staged_views, stage_games,
                                        stage_reviews)
from gamelens.operators.typing import clean_reviews, typed_games
from gamelens.session import use_utc
from gamelens.sinks import fs
from gamelens.sinks.key_index import KeyIndex
from gamelens.sinks.lake import DEFAULT_MAX_ROWS, write_lake_games, write_lake_reviews
from gamelens.sinks.tables import NULL_MONTH, AppendTable, MonthTable
from gamelens.sources.csv_files import (CSV_SUFFIXES, read_lake_games, read_lake_reviews,
                                        read_landing_reviews)
from gamelens.sources.keyed_json import read_keyed_json

FACT_SORT = ("recommended", "game_genre", "game_name")


@dataclass(frozen=True)
class Warehouse:
    """Where every layer lives, all under one root folder."""

    root: str

    @property
    def review_lake(self) -> str:
        return f"{self.root}/lake/reviews"

    @property
    def game_lake(self) -> str:
        return f"{self.root}/lake/games"

    @property
    def reviews(self) -> AppendTable:
        return AppendTable(f"{self.root}/tables/reviews", schemas.REVIEWS,
                           month_of="timestamp_created")

    @property
    def games(self) -> AppendTable:
        return AppendTable(f"{self.root}/tables/games", schemas.GAMES)

    @property
    def fact(self) -> MonthTable:
        return MonthTable(f"{self.root}/marts/review_fact", schemas.FACT,
                          "timestamp_created")

    @property
    def fact_keys(self) -> KeyIndex:
        return KeyIndex(f"{self.root}/marts/review_fact_keys", REVIEW_KEYS)

    @property
    def mart(self) -> MonthTable:
        return MonthTable(f"{self.root}/marts/monthly_game_metrics", schemas.MART,
                          "created_at")


# ---- landing files to lake ---------------------------------------------------------------

def ingest_games_to_lake(spark: SparkSession, landing_dir: str, lake_dir: str) -> int:
    """Every keyed catalogue `*.json` file in `landing_dir` to lake CSV; returns the rows."""
    entries = read_keyed_json(spark, f"{landing_dir.rstrip('/')}/*.json")
    return write_lake_games(entries, lake_dir)


def ingest_reviews_to_lake(spark: SparkSession, landing_dir: str, lake_dir: str,
                           max_rows: int = DEFAULT_MAX_ROWS) -> int:
    """Every review `*.csv` file directly in `landing_dir`, cleaned, to lake CSV files of at
    most `max_rows` rows with timestamps instead of epoch seconds; returns the rows."""
    raw = read_landing_reviews(spark, landing_dir)
    return write_lake_reviews(clean_reviews(raw), lake_dir, max_rows)


LAKE_SUMMARY = T.StructType([T.StructField("kind", T.StringType()),
                             T.StructField("lake_rows", T.LongType()),
                             T.StructField("lake_files", T.LongType())])


def source_to_lake(spark: SparkSession, landing_dir: str, wh: Warehouse,
                   max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Land the catalogue, then the reviews, into the lake; one summary row per kind."""
    use_utc(spark)
    game_rows = ingest_games_to_lake(spark, landing_dir, wh.game_lake)
    review_rows = ingest_reviews_to_lake(spark, landing_dir, wh.review_lake, max_rows)
    rows = [("games", game_rows, len(fs.data_files(spark, wh.game_lake, CSV_SUFFIXES))),
            ("reviews", review_rows, len(fs.data_files(spark, wh.review_lake, CSV_SUFFIXES)))]
    return spark.createDataFrame(rows, LAKE_SUMMARY)


# ---- lake to typed tables ----------------------------------------------------------------

def lake_batches(spark: SparkSession, lake_dir: str) -> dict[str, str]:
    """Batch name -> folder: one batch per landed file (or catalogue file) in the lake."""
    out = {}
    for name in fs.list_names(spark, lake_dir, dirs=True):
        if "=" in name and not name.startswith(("_", ".")):
            out[name.split("=", 1)[1]] = f"{lake_dir.rstrip('/')}/{name}"
    return out


LOAD_REPORT = T.StructType([T.StructField("source_file", T.StringType()),
                            T.StructField("rows", T.LongType()),
                            T.StructField("schema", T.StringType())])


def load_report(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Row count and column types of each appended batch, as observed during its write."""
    return spark.createDataFrame([(batch, rows, r["schema"]) for r in records
                                  for batch, rows in r["batches"]], LOAD_REPORT)


def _load_lake(spark: SparkSession, table: AppendTable, load_id: str, lake_dir: str,
               read: Callable[[list[str]], DataFrame],
               only: Collection[str] | None = None) -> list[dict]:
    """Append the lake's batches not yet committed; `read` keeps the column lake_file."""
    folders = {batch: folder for batch, folder in lake_batches(spark, lake_dir).items()
               if only is None or batch in only}
    # File paths come percent-encoded, except for the plus sign.
    path = F.url_decode(F.replace("lake_file", F.lit("+"), F.lit("%2B")))
    inside = F.substring_index(F.regexp_replace(
        path, rf"^.*?\Q{fs.plain_path(spark, lake_dir)}/\E", ""), "/", 1)
    return table.load(spark, load_id, sorted(folders),
                      lambda group: read([folders[batch] for batch in group]),
                      F.regexp_replace(inside, "^[^=]*=", ""))


def load_reviews_table(spark: SparkSession, lake_dir: str, table: AppendTable, load_id: str,
                       mixed_layouts: bool = True,
                       only: Collection[str] | None = None) -> list[dict]:
    """Append every lake batch not yet committed under `load_id` to the reviews table.

    Batches are conformed to the declared schema by column name and appended in groups,
    partitioned by month of creation (NULL month kept). A restarted load with the same
    `load_id` skips committed batches; output of an interrupted attempt is never committed.
    `mixed_layouts` is as in `read_lake_reviews`; `only` names the batches to load, if not all.
    """
    use_utc(spark)
    return _load_lake(spark, table, load_id, lake_dir, lambda folders: read_lake_reviews(
        spark, folders, mixed_layouts=mixed_layouts, with_file=True), only)


def load_games_table(spark: SparkSession, lake_dir: str, table: AppendTable, load_id: str,
                     on_error: str = "fail") -> list[dict]:
    """Append every catalogue lake batch to the ten-column games table.

    Text equal to a missing-value token becomes NULL and release dates are parsed;
    unreadable release dates fail the load unless `on_error="null"`.
    """
    use_utc(spark)
    return _load_lake(spark, table, load_id, lake_dir, lambda folders: typed_games(
        read_lake_games(spark, folders, with_file=True), on_error=on_error,
        nested_as_json=False, carry=("lake_file",)))


TABLE_SUMMARY = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("rows_appended", T.LongType()),
                              T.StructField("rows_total", T.LongType())])


def lake_to_tables(spark: SparkSession, wh: Warehouse, load_id: str | None = None,
                   on_error: str = "fail") -> DataFrame:
    """Load the games table, then the reviews table; one summary row per table.

    `on_error="null"` turns unreadable release dates into NULL instead of failing.
    """
    load_id = load_id or uuid.uuid4().hex
    games = load_games_table(spark, wh.game_lake, wh.games, load_id, on_error)
    reviews = load_reviews_table(spark, wh.review_lake, wh.reviews, load_id)
    rows = [("games", sum(r["rows"] for r in games), wh.games.total_rows(spark)),
            ("reviews", sum(r["rows"] for r in reviews), wh.reviews.total_rows(spark))]
    return spark.createDataFrame(rows, TABLE_SUMMARY)


# ---- typed tables to fact and mart -------------------------------------------------------

def build_fact(reviews: DataFrame, games: DataFrame, publish_views: bool = True) -> DataFrame:
    """Staged views from the typed tables, then the review fact over them."""
    staged_r = stage_reviews(reviews)
    staged_g = stage_games(games)
    if publish_views:
        publish_staged_views(staged_r, staged_g)
    return build_review_fact(staged_r.drop("rn"), named_games(staged_g))


def assert_keys_unique(fact: DataFrame) -> None:
    """Fail if the fact holds a review key more than once."""
    repeated = fact.groupBy("unique_key").count().where("count > 1").limit(3).collect()
    if repeated:
        raise AssertionError(f"review keys stand on several rows: {[r.unique_key for r in repeated]}")


def refresh_mart(spark: SparkSession, wh: Warehouse, keys: DataFrame | None = None,
                 meta: dict | None = None, check: bool = True) -> list[str]:
    """Rebuild the mart months whose fact month has changed since; return them.

    The mart's manifest names the fact folder that each month was built from, so a refresh
    that stopped between fact and mart is made up for by the next one. With `check`, the laws
    of the mart are tested on the written rows, which stay hidden if one is broken; `keys`
    (steamid, appid) are the reviews the whole fact must hold.
    """
    fact = wh.fact.manifest(spark)["months"]
    built = wh.mart.manifest(spark)["meta"].get("built_from", {})
    stale = sorted(m for m in fact.keys() | built.keys() if fact.get(m) != built.get(m))
    if not stale:
        return []
    rows = wh.fact.read(spark, stale)

    def lawful(mart: DataFrame) -> None:
        whole = keys if keys is not None and set(stale) >= fact.keys() else rows
        assert_invariants(mart_invariants(spark, whole, rows, mart))

    wh.mart.replace_months(spark, monthly_game_metrics(rows),
                           [None if m == NULL_MONTH else m for m in stale],
                           meta=dict(meta or {}, built_from=fact), check=lawful if check else None)
    return stale


def tables_to_marts(spark: SparkSession, wh: Warehouse, check: bool = True) -> DataFrame:
    """Refresh the staged views, rebuild the fact, then rebuild the mart; return the mart.

    The fact is written once (partitioned by month, sorted within months by recommended,
    game_genre, game_name) and the mart is aggregated from the written fact, so staging and
    the join run once. With `check`, the refresh fails, and the old fact stays, if a review occurs
    twice in the new one; likewise the old mart, if a mart law is broken.
    """
    use_utc(spark)
    reviews = wh.reviews.read(spark)
    fact = build_fact(reviews, wh.games.read(spark))
    wh.fact.replace_all(spark, fact, sort_by=FACT_SORT, check=assert_keys_unique if check else None,
                        derived={"unique_key": surrogate_key("steamid", "appid")})
    refresh_mart(spark, wh, reviews.select("steamid", "appid"), check=check)
    return wh.mart.read(spark)


def end_to_end_refresh(spark: SparkSession, landing_dir: str, wh: Warehouse,
                       on_error: str = "fail") -> DataFrame:
    """Landing files to lake, lake to tables, tables to marts; each stage after the last.

    An exception in a stage propagates, so later stages never run on partial input.
    """
    source_to_lake(spark, landing_dir, wh)
    lake_to_tables(spark, wh, on_error=on_error)
    return tables_to_marts(spark, wh)


def fact_range(spark: SparkSession, fact: MonthTable, start, end) -> DataFrame:
    """Fact rows with start <= timestamp_created < end, reading only overlapping months."""
    months = [m for m in fact.months(spark) if m is not None and _overlaps(m, start, end)]
    rows = fact.read(spark, months)
    ts = F.col("timestamp_created")
    return rows.where((ts >= F.lit(start)) & (ts < F.lit(end)))


def _overlaps(month: str, start, end) -> bool:
    import datetime as dt
    first = dt.datetime.strptime(month, "%Y-%m").replace(tzinfo=dt.timezone.utc)
    nxt = (first.replace(year=first.year + 1, month=1) if first.month == 12
           else first.replace(month=first.month + 1))
    return first < _utc(end) and nxt > _utc(start)


def _utc(t):
    import datetime as dt
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
