"""Data-quality reports over raw and staged rows, and the laws the fact and mart keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens import schemas
from gamelens.functions import epoch_to_timestamp, month_start

_RAW_VALUE_COLUMNS = [f.name for f in schemas.RAW_REVIEW.fields]


def duplicate_review_report(review_rows: DataFrame) -> DataFrame:
    """(steamid, appid) pairs on two or more raw rows and how their versions differ."""
    others = [c for c in _RAW_VALUE_COLUMNS if c not in ("steamid", "appid")]
    return (review_rows.groupBy("steamid", "appid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*others)).alias("versions"),
        F.count_distinct("source_file").alias("files"),
        (F.bool_or(F.col("voted_up").eqNullSafe(True))
         & F.bool_or(F.col("voted_up").eqNullSafe(False))).alias("vote_changed"),
        epoch_to_timestamp(F.max("unix_timestamp_updated")).alias("latest_updated"),
    ).where(F.col("rows") >= 2))


def vote_flips_by_game(review_rows: DataFrame) -> DataFrame:
    """Per appid: reviewers whose versions hold both votes, by the surviving vote.

    The survivor's vote follows from (updated, created, vote), the leading fields of the
    staged-review order, so one aggregation per pair suffices and no join is needed.
    """
    vote = F.col("voted_up")
    per_pair = review_rows.groupBy("steamid", "appid").agg(
        (F.bool_or(vote.eqNullSafe(True)) & F.bool_or(vote.eqNullSafe(False))).alias("flip"),
        F.max(F.struct("unix_timestamp_updated", "unix_timestamp_created", "voted_up"))
        .getField("voted_up").alias("final_vote"),
    ).where("flip")
    return per_pair.groupBy("appid").agg(
        F.count(F.lit(1)).alias("flips"),
        F.count_if(F.col("final_vote").eqNullSafe(True)).alias("to_good"),
        F.count_if(F.col("final_vote").eqNullSafe(False)).alias("to_bad"),
    )


def orphan_reviews(staged_reviews: DataFrame, staged_games: DataFrame,
                   named: DataFrame) -> DataFrame:
    """Reviewed appids without a named game; `in_catalogue` tells nameless from unknown."""
    counts = staged_reviews.groupBy("appid").agg(F.count(F.lit(1)).alias("reviews"))
    named_ids = named.select(F.col("appid").alias("_named"))
    catalogue = staged_games.select(F.col("appid").alias("_known")).distinct()
    orphans = counts.join(named_ids, counts["appid"] == named_ids["_named"], "left_anti")
    return (orphans.join(catalogue, orphans["appid"] == catalogue["_known"], "left")
            .select("appid", "reviews", F.col("_known").isNotNull().alias("in_catalogue")))


def unreviewed_games(named: DataFrame, staged_reviews: DataFrame) -> DataFrame:
    """Named games whose appid no staged review carries (a NULL appid never matches)."""
    reviewed = staged_reviews.select(F.col("appid").alias("_reviewed")).distinct()
    return named.join(reviewed, named["appid"] == reviewed["_reviewed"], "left_anti")


def months_touched_by_file(review_rows: DataFrame) -> DataFrame:
    """Rows per (source_file, creation month); NULL creation times form a NULL month."""
    month = month_start(epoch_to_timestamp("unix_timestamp_created")).alias("created_month")
    return review_rows.groupBy("source_file", month).agg(F.count(F.lit(1)).alias("rows"))


def late_arrival_report(review_rows: DataFrame) -> DataFrame:
    """Per landed file: its main creation month and the rows created in earlier months.

    The main month is the creation month holding most of the file's rows (ties to the later
    month); NULL creation times are never late. Rows are counted per (file, month) first, so
    only one small row per file and month reaches the per-file window.
    """
    per_month = months_touched_by_file(review_rows)
    by_size = Window.partitionBy("source_file").orderBy(F.desc("rows"),
                                                        F.desc_nulls_last("created_month"))
    main = (per_month.where(F.col("created_month").isNotNull())
            .withColumn("_pos", F.row_number().over(by_size)).where("_pos = 1")
            .select("source_file", F.col("created_month").alias("main_month")))
    joined = per_month.join(main, "source_file", "left")
    late = F.col("created_month") < F.col("main_month")
    return (joined.groupBy("source_file").agg(
        F.max("main_month").alias("main_month"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).cast("bigint")
        .alias("late_rows"),
        F.min(F.when(late, F.col("created_month"))).alias("earliest_late_month"))
        .withColumn("late_share", (F.col("late_rows") / F.col("rows")).cast("double")))


def catalogue_coverage_by_month(fact: DataFrame) -> DataFrame:
    """Per non-NULL creation month: staged reviews, those resolving to a named game, share."""
    return (fact.where(F.col("timestamp_created").isNotNull())
            .groupBy(month_start("timestamp_created").alias("created_at")).agg(
                F.count(F.lit(1)).alias("reviews"),
                F.count_if(F.col("game_name").isNotNull()).alias("named_reviews"))
            .withColumn("coverage", (F.col("named_reviews") / F.col("reviews")).cast("double")))


INVARIANT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()), T.StructField("passed", T.BooleanType()),
    T.StructField("violations", T.LongType())])


def mart_invariants(spark: SparkSession, review_rows: DataFrame, fact: DataFrame,
                    mart: DataFrame) -> DataFrame:
    """Evaluate the fact and mart laws; one row per check with its violation count.

    Each law is one distributed aggregation; only its scalar result reaches the driver.
    """
    keys = fact.groupBy("unique_key").agg(F.count(F.lit(1)).alias("n"))
    key_stats = keys.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("fact_rows"),
        F.coalesce(F.sum(F.when(F.col("unique_key").isNull() | (F.col("n") > 1), F.col("n"))),
                   F.lit(0)).alias("bad_keys"),
    ).first()
    raw_keys = review_rows.select("steamid", "appid").distinct().count()
    mart_stats = mart.agg(
        F.coalesce(F.sum("tot_reviews"), F.lit(0)).alias("total"),
        F.count_if(F.col("tot_good_recommendations") + F.col("tot_bad_recommendations")
                   > F.col("tot_reviews")).alias("over"),
        F.count_if((F.col("tot_free_games_recommended") > F.col("tot_good_recommendations"))
                   | (F.col("tot_early_access_games_recommended")
                      > F.col("tot_good_recommendations"))).alias("genre_over"),
    ).first()
    fact_rows = int(key_stats["fact_rows"])
    count_ok = fact_rows == raw_keys == int(mart_stats["total"])
    results = [
        ("fact_rows", 0 if count_ok else 1),
        ("key_unique", int(key_stats["bad_keys"])),
        ("good_bad_total", int(mart_stats["over"])),
        ("free_early_good", int(mart_stats["genre_over"])),
    ]
    return spark.createDataFrame([(c, v == 0, v) for c, v in results], INVARIANT_SCHEMA)


def assert_invariants(checks: DataFrame) -> None:
    """Raise when any law fails; refreshes call this before they publish a mart."""
    failed = [r["check"] for r in checks.where(~F.col("passed")).collect()]
    if failed:
        raise AssertionError(f"mart invariants failed: {', '.join(sorted(failed))}")
