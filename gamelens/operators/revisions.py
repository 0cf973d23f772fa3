"""How published figures move as review files are loaded one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions import epoch_to_timestamp, month_start
from gamelens.operators.dedup import REVIEW_KEYS

_FIGURES = ("reviews", "good", "bad")


def load_order(review_rows: DataFrame, landing: DataFrame) -> DataFrame:
    """Number the files of `review_rows` by first landing, then name; unlisted files come last.

    The numbering window runs over the file listing (one row per file), not over data.
    """
    landed = landing.groupBy(F.col("file_name").alias("source_file")).agg(
        F.min("landed_at").alias("landed_at"))
    order = Window.orderBy(F.asc_nulls_last("landed_at"), "source_file")
    return (review_rows.select("source_file").distinct().join(landed, "source_file", "left")
            .select("source_file", F.row_number().over(order).cast("int").alias("load_no")))


def figure_changes(review_rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Each month whose counts of reviews, good and bad ones moved with a load, from what to what.

    `loads` numbers the files. Only a review's greatest version counts, so a load moves figures
    where it brings a new review or a greater version of an old one: that adds to the new
    version's month and takes from the old one's. Versions are reduced to one a file before they
    are put in order, so the rows of a key that many share (NULL ids) are at most as many as files.
    """
    version = F.struct("unix_timestamp_updated", "unix_timestamp_created", "voted_up")
    best = (review_rows.join(loads, "source_file").groupBy(*REVIEW_KEYS, "load_no")
            .agg(F.max(version).alias("version")))
    earlier = (Window.partitionBy(*REVIEW_KEYS).orderBy("load_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    moved = (best.withColumn("old", F.max("version").over(earlier))
             .where("old is null or version > old"))
    steps = moved.select("load_no", F.inline(F.array(
        F.struct(F.col("version").alias("of"), F.lit(1).alias("step")),
        F.struct(F.col("old").alias("of"), F.lit(-1).alias("step"))))).where("of is not null")
    vote = F.col("of.voted_up")
    changes = (steps.groupBy(
        month_start(epoch_to_timestamp("of.unix_timestamp_created")).alias("created_at"), "load_no")
        .agg(F.sum("step").alias("reviews"),
             F.sum(F.when(vote, F.col("step")).otherwise(0)).alias("good"),
             F.sum(F.when(~vote, F.col("step")).otherwise(0)).alias("bad"))
        .where("reviews != 0 or good != 0 or bad != 0"))
    so_far = Window.partitionBy("created_at").orderBy("load_no")
    after = {name: F.sum(name).over(so_far) for name in _FIGURES}
    return (changes.select("created_at", "load_no",
                           *[(after[n] - F.col(n)).alias(f"{n}_before") for n in _FIGURES],
                           *[after[n].alias(n) for n in _FIGURES])
            .join(loads, "load_no")
            .select("source_file", "created_at", "load_no", *[f"{n}_before" for n in _FIGURES],
                    *_FIGURES))
