"""Who reviews what, and when: bursts of reviewing, totals at every level, and figures over any
span of months from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions import genre_tokens, month_start

# At these sizes the sketches' errors stay far below 2 % of ranks and 5 % of an audience.
KLL_K = 800
THETA_LG_ENTRIES = 14
_LEVEL = ("game_genre", "game_name", "created_at")


def reviewer_bursts(staged_reviews: DataFrame, gap_hours: float = 24) -> DataFrame:
    """Runs of one reviewer's reviews, each created at most `gap_hours` after the one before.

    Reviews without reviewer or creation time are left out. A reviewer has at most one staged
    review a game, which bounds what a task sorts.
    """
    order = Window.partitionBy("steamid").orderBy("timestamp_created")
    since = F.unix_micros("timestamp_created") - F.unix_micros(F.lag("timestamp_created").over(order))
    starts = F.coalesce(since > int(gap_hours * 3_600_000_000), F.lit(True)).cast("int")
    return (staged_reviews.where("steamid is not null and timestamp_created is not null")
            .select("steamid", "timestamp_created", "voted_up", starts.alias("starts"))
            .withColumn("burst", F.sum("starts").over(order))
            .groupBy("steamid", "burst")
            .agg(F.min("timestamp_created").alias("started_at"),
                 F.max("timestamp_created").alias("ended_at"), F.count(F.lit(1)).alias("reviews"),
                 F.count_if("voted_up").alias("good"), F.count_if(~F.col("voted_up")).alias("bad"))
            .drop("burst"))


def totals_by_level(fact: DataFrame) -> DataFrame:
    """Counts for each combination of genre, game and month, and for each of their subsets.

    `level` names the columns that a row is grouped by; the others are NULL. Reviewers are counted
    by grouping each level by reviewer first, so no task gathers a level's reviewers. The level
    `all` has its row even without reviews.
    """
    rows = fact.select("game_genre", "game_name", month_start("timestamp_created").alias("created_at"),
                       "recommended", "steamid")
    sets = [[name for i, name in enumerate(_LEVEL) if mask >> i & 1] + ["steamid"]
            for mask in range(8)]
    level = F.concat_ws("+", *[F.when(F.grouping(name) == 0, name) for name in _LEVEL])
    by_reviewer = (rows.groupingSets(sets, *_LEVEL, "steamid")
                   .agg(level.alias("level"), F.count(F.lit(1)).alias("reviews"),
                        F.count_if("recommended").alias("good"),
                        F.count_if(~F.col("recommended")).alias("bad")))
    nothing = fact.sparkSession.range(1).select(
        F.lit("").alias("level"), *[F.lit(0).cast("long").alias(c) for c in ("reviews", "good", "bad")])
    return (by_reviewer.unionByName(nothing, allowMissingColumns=True)
            .groupBy("level", *_LEVEL)
            .agg(*[F.sum(c).alias(c) for c in ("reviews", "good", "bad")],
                 F.count("steamid").alias("reviewers"))
            .select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"),
                    *_LEVEL, "reviews", "good", "bad",
                    F.try_divide("good", "reviews").alias("good_ratio"), "reviewers"))


def playtime_summaries(staged_reviews: DataFrame) -> DataFrame:
    """A quantile sketch of playtime at review for each game and month, to be stored."""
    known = "appid is not null and timestamp_created is not null and playtime_at_review is not null"
    return (staged_reviews.where(known)
            .groupBy("appid", month_start("timestamp_created").alias("created_at"))
            .agg(F.kll_sketch_agg_bigint("playtime_at_review", KLL_K).alias("playtimes"),
                 F.count(F.lit(1)).alias("reviews")))


def trailing_playtimes(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Approximate playtime percentiles of each game over the `months` up to each of its months."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    spread = (summaries.select("appid", "playtimes", "reviews", "created_at", ahead.alias("later"))
              .withColumn("created_at", F.expr("created_at + make_ym_interval(0, later)")))
    merged = (spread.groupBy("appid", "created_at")
              .agg(F.kll_merge_agg_bigint("playtimes", KLL_K).alias("playtimes"),
                   F.sum("reviews").alias("reviews"), F.min("later").alias("nearest"))
              .where("nearest = 0"))
    return merged.select("appid", "created_at", "reviews", *[
        F.kll_sketch_get_quantile_bigint("playtimes", F.lit(p / 100)).alias(f"p{p}")
        for p in (25, 50, 75, 90)])


def genre_audiences(fact: DataFrame) -> DataFrame:
    """A sketch of the reviewers of each single genre and month, to be stored."""
    return (fact.where("steamid is not null and timestamp_created is not null")
            .select("steamid", month_start("timestamp_created").alias("created_at"),
                    F.explode(genre_tokens("game_genre")).alias("genre"))
            .groupBy("genre", "created_at")
            .agg(F.theta_sketch_agg("steamid", THETA_LG_ENTRIES).alias("reviewers")))


def audience_overlap(audiences: DataFrame) -> DataFrame:
    """Estimated reviewers of each two genres in each year, and of both; from stored sketches.

    The pairs are of genres, of which a catalogue has few, not of reviewers.
    """
    years = (audiences.groupBy(F.year("created_at").alias("year"), "genre")
             .agg(F.theta_union_agg("reviewers", THETA_LG_ENTRIES).alias("sketch")))
    a, b = (years.select("year", F.col("genre").alias(f"genre_{x}"), F.col("sketch").alias(x))
            for x in "ab")
    return (a.join(b, "year").where("genre_a < genre_b")
            .select("year", "genre_a", "genre_b", F.theta_sketch_estimate("a").alias("reviewers_a"),
                    F.theta_sketch_estimate("b").alias("reviewers_b"),
                    F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared")))
