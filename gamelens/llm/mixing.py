"""Mix sources to target weights along a curriculum whose weights change over training.

Each source gets a target number of words. Its documents stand in a fixed random order and are
read as often as the target needs. Each source also has a weight schedule over training time:
its integral says how many of the source's words are due by then, and inverting it gives every
reading of a document the time at which its words fall due. Ordered by that time, the readings
are the training stream.

Only sums over slices of each source's order are shuffled, so a source that holds most documents
costs no more than others.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
MAX_READINGS = 3
# Slices of a source's order for which cumulative word counts are kept.
_SLICES = 256
# Documents of a source that are tried one by one at a time, besides those of one slice.
_TRIED = 1000
# A slice with more documents than this is cut again before its documents are tried.
_MOST = 100_000
_WIDEST = 56
_FIRST = -(1 << 63)
_STEPS = "array<struct<start: long, limit: long>>"


def words(text: Column) -> Column:
    """Number of runs without ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _key(source: Column) -> Column:
    """The source as a join key in which null is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def targets(sources: DataFrame, weight: Column) -> DataFrame:
    """Add `target` to (source, source_size): shares of all words by weight.

    A target stops at MAX_READINGS times its source's size, and what is over is shared out again
    by weight until no target is above its limit. One row a source passes through one task.
    """
    limit = MAX_READINGS * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ahead = order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    # Sources fill up in the order of limit by weight; `level` is the words a unit of weight
    # gets if all earlier ones are full. The first source that it does not fill settles it.
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / F.sum("weight").over(ahead))
    levels = sources.withColumn("weight", weight).withColumn("level", level)
    open_level = F.when(limit / F.col("weight") >= F.col("level"), F.col("level"))
    settled = F.first(open_level, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (levels.withColumn("settled", settled)
            .withColumn("target", F.least(limit.cast("double"),
                                          F.coalesce(F.col("settled"), F.lit(0.0))
                                          * F.col("weight")))
            .drop("level", "settled"))


def cycling_weight(cycle: int = 3) -> Column:
    """Weights 1 to `cycle`, repeating over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return ((place - 1) % cycle + 1).cast("double")


def due_time(share: Column, start: Column, end: Column) -> Column:
    """When a share of a source's words is due, for a weight going from `start` to `end`.

    The weight at time t is start + (end - start) t; its integral up to t over the whole integral
    is the share due at t. This is the inverse of that quadratic.
    """
    root = F.sqrt(start * start + (end * end - start * start) * share)
    return share * (start + end) / (start + root)


def mix(documents: DataFrame, weight: Column | None = None) -> DataFrame:
    """Add __size, __source_size, __target and __times to documents (doc_id, text, source).

    __times lists the training time, from 0 to 1, of each reading of the document: none to
    MAX_READINGS. Rows with equal id and text are treated alike, reruns agree. A source's words
    read stay below its target by less than any document that could be read once more. `weight`
    is a column over (source, source_size); by default weights cycle from 1 to 3, and sources of
    a lower weight come earlier in training. A source without words is not read.
    """
    spark = documents.sparkSession
    order = F.xxhash64(F.lit("order"), F.col("doc_id"), F.col("text"))
    path = scratch_path(spark, "mix-sizes")
    # Rows alike are read alike, so they are one entry with the words of all.
    (documents.select("source", order.alias("order"), words(F.col("text")).alias("size"))
     .groupBy("source", "order").agg(F.max("size").alias("size"), F.sum("size").alias("total"))
     .write.parquet(path))
    sizes = (spark.read.parquet(path).withColumn("key", _key(F.col("source")))
             .withColumn("slice", _slice(F.col("order"))))

    plan_path = scratch_path(spark, "mix-plan")
    _plan(sizes, cycling_weight() if weight is None else weight).write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    plan = plan.select([F.col(c).alias(f"__{c}") for c in plan.columns])

    at = _slice(F.col("__order"))
    place = F.col("__order") / F.lit(2.0 ** 64) + 0.5
    # Documents without words are read once more in the share in which the source is.
    again = F.when(F.col("__size") > 0, _fits("__steps", "__order", "__size")).otherwise(
        place * F.col("__source_size") < F.col("__rest"))
    readings = F.when(F.col("__target") > 0, F.least(
        F.col("__whole") + again.cast("long"), F.lit(MAX_READINGS))).otherwise(0)
    passes = F.when(readings > 0, F.sequence(F.lit(0).cast("long"), readings.cast("long") - 1)).otherwise(
        F.array().cast("array<long>"))

    def words_before(starts: str) -> Column:
        first, last = F.get(starts, at), F.get(starts, at + 1)
        return first + (place * _SLICES - at) * (last - first)

    start, end = F.lit(2.0) - F.col("__weight") / 2, F.col("__weight") / 2
    start, end = F.greatest(start, F.lit(0.1)), F.greatest(end, F.lit(0.1))
    times = F.transform(passes, lambda n: due_time(
        F.least((n * F.col("__source_size") + F.when(n < F.col("__whole"), words_before("__starts"))
                 .otherwise(words_before("__last_starts")))
                / F.col("__target"), F.lit(1.0)), start, end))
    return (documents.withColumn("__order", order)
            .withColumn("__size", words(F.col("text")))
            .withColumn("__key", _key(F.col("source")))
            .join(plan, "__key").withColumn("__times", times)
            .drop("__key", "__order", "__whole", "__rest", "__steps", "__starts", "__last_starts",
                  "__weight"))


def _slice(order: Column) -> Column:
    return (F.shiftright(order, 56) + _SLICES // 2).cast("int")


def _fits(steps: str, order: str, size: str) -> Column:
    """Whether a document has at most the words that the steps allow at its place."""
    passed = F.filter(steps, lambda step: step["start"] <= F.col(order))
    return F.col(size) <= F.element_at(passed, -1)["limit"]


def _starts(by_slice: Column) -> Column:
    """Words before each slice, and in all, from a map of the words in each."""
    words_in = F.transform(F.sequence(F.lit(0), F.lit(_SLICES - 1)),
                           lambda i: F.coalesce(by_slice[i], F.lit(0).cast("long")))
    return F.aggregate(words_in, F.array(F.lit(0).cast("long")),
                       lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))


def _by_slice(sizes: DataFrame) -> DataFrame:
    """(key, source, source_size, starts) of the given documents."""
    slices = sizes.groupBy("key", "slice").agg(F.sum("total").alias("words"),
                                               F.first("source").alias("source"))
    return slices.groupBy("key").agg(
        F.first("source").alias("source"), F.sum("words").alias("source_size"),
        F.map_from_entries(F.collect_list(F.struct("slice", "words"))).alias("by_slice")
    ).withColumn("starts", _starts(F.col("by_slice"))).drop("by_slice")


def _plan(sizes: DataFrame, weight: Column) -> DataFrame:
    """One row a source: how often it is read as a whole, and which documents once more."""
    planned = targets(_by_slice(sizes), weight)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))
                   ).otherwise(0)
    planned = (planned.withColumn("whole", whole.cast("long"))
               .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    path = scratch_path(sizes.sparkSession, "mix-targets")
    planned.write.parquet(path)
    planned = sizes.sparkSession.read.parquet(path)

    steps = _steps(sizes, planned)
    last = _by_slice(sizes.join(steps, "key").where(_fits("steps", "order", "size")))
    nothing = F.array_repeat(F.lit(0).cast("long"), _SLICES + 1)
    return (planned.join(steps, "key")
            .join(last.select("key", F.col("starts").alias("last_starts")), "key", "left")
            .withColumn("last_starts", F.coalesce("last_starts", nothing))
            .select("key", "source_size", "target", "weight", "starts", "whole", "rest", "steps",
                    "last_starts"))


def _steps(sizes: DataFrame, planned: DataFrame) -> DataFrame:
    """(key, steps): the documents that are read once more to fill the rest of each target.

    Documents are taken in order, and those that no longer fit are passed over, until none that
    is left fits. From the start of a step to the next, documents of up to `limit` words are read.
    """
    spark = sizes.sparkSession
    state = planned.select("key", F.floor("rest").cast("long").alias("gap"),
                           F.lit(_FIRST).alias("start"), F.lit(_WIDEST).alias("width"))
    paths = []
    while not paths or not state.isEmpty():
        paths.append(scratch_path(spark, "mix-steps"))
        _next_steps(sizes, state).write.parquet(paths[-1])
        state = (spark.read.parquet(paths[-1]).where("next_start is not null")
                 .select("key", *[F.col(f"next_{c}").alias(c) for c in ("gap", "start", "width")]))
    return spark.read.parquet(*paths).groupBy("key").agg(
        F.sort_array(F.flatten(F.collect_list("steps"))).alias("steps"))


def _next_steps(sizes: DataFrame, state: DataFrame) -> DataFrame:
    """Fill the gap of each source from `start` on, past the first slices that do not fit whole.

    Slices take in 2 ** `width` places of the order. If the first one that does not fit whole has
    over _MOST documents, the next call starts there with that slice cut into 256.
    """
    cut = "width < 56 and shiftright(order, width + 8) <> shiftright(start, width + 8)"
    left = (sizes.join(state, "key")
            .where(f"order >= start and size > 0 and size <= gap and not ({cut})")
            .withColumn("slice", F.expr("shiftright(order, width)"))
            .withColumn("fits", F.col("total") <= F.col("gap")))
    to_here = Window.partitionBy("key").orderBy("slice")
    slices = (left.groupBy("key", "slice")
              .agg(F.first("gap").alias("gap"), F.count("*").alias("rows"),
                   F.sum(F.when(F.col("fits"), F.col("total")).otherwise(0)).alias("words"),
                   F.min("fits").alias("all_fit"))
              .withColumn("over", ~F.col("all_fit")
                          | (F.sum("words").over(to_here) > F.col("gap")))
              .withColumn("over", F.max("over").over(to_here))
              .withColumn("before", F.sum(F.when(F.col("over"), F.col("rows")).otherwise(0))
                          .over(to_here) - F.col("rows")))
    spans = slices.groupBy("key").agg(
        F.sum("words").alias("words"),
        F.sum(F.when(~F.col("over"), F.col("words")).otherwise(0)).alias("taken"),
        F.min(F.when(F.col("over"), F.col("slice"))).alias("first"),
        F.max(F.when(F.col("over") & (F.col("before") < _TRIED)
                     & ((F.col("before") == 0) | (F.col("before") + F.col("rows") <= _MOST)),
                     F.col("slice"))).alias("last"),
        F.max(F.when(F.col("over") & (F.col("before") == 0), F.col("rows"))).alias("rows"))
    path = scratch_path(sizes.sparkSession, "mix-spans")
    crowded = F.coalesce((F.col("rows") > _MOST) & (F.col("width") > 0), F.lit(False))
    (state.join(spans, "key", "left").withColumn("crowded", crowded)
     .withColumn("begin", F.greatest("start", F.expr("shiftleft(first, width)"))).write.parquet(path))
    spans = sizes.sparkSession.read.parquet(path)
    tried = (left.select("key", "slice", "order", "size", "total")
             .join(spans.where("words > 0 and not crowded")
                   .select("key", "gap", "taken", "first", "last"), "key")
             .where("slice between first and last").drop("slice", "first", "last")
             .groupBy("key").applyInPandas(_try_each, f"key string, tried {_STEPS}, left_over long"))
    # Where nothing fits, no document is read.
    limit = F.when(F.col("words") > 0, F.col("gap")).otherwise(-1)
    none = F.array().cast(_STEPS)
    own = F.when(F.col("crowded") & (F.col("begin") == F.col("start")), none).otherwise(
        F.array(F.struct("start", limit.alias("limit"))))
    # Behind the last slice of all, the shift returns to the first place.
    after = F.nullif(F.expr(
        "case when left_over is not null then shiftleft(last + 1, width)"
        " when width < 56 then shiftleft(shiftright(start, width + 8) + 1, width + 8) end"),
        F.lit(_FIRST))
    return spans.join(tried, "key", "left").select(
        "key", F.concat(own, F.coalesce("tried", none)).alias("steps"),
        F.coalesce("left_over", F.col("gap") - F.coalesce("taken", F.lit(0))).alias("next_gap"),
        F.when(F.col("crowded"), F.col("begin")).otherwise(after).alias("next_start"),
        F.when(F.col("crowded"), F.col("width") - 8).otherwise(_WIDEST).alias("next_width"))


def _try_each(documents: pd.DataFrame) -> pd.DataFrame:
    """Take a source's documents in order while they fit; a step stands where the limit changes."""
    documents = documents.sort_values("order")
    limit = int(documents["gap"].iloc[0])
    gap = limit - int(documents["taken"].iloc[0])
    steps = []
    for order, size, total in zip(*(documents[c].tolist() for c in ("order", "size", "total"))):
        fits = total <= gap
        if fits != (size <= limit):
            # Rows alike can be too many though one would fit: such an entry is left out by itself.
            limit = gap if fits or size > gap else -1
            steps.append({"start": order, "limit": limit})
        if fits:
            gap -= total
    return pd.DataFrame({"key": [documents["key"].iloc[0]], "tried": [steps], "left_over": [gap]})


def stream(mixed: DataFrame) -> DataFrame:
    """The training stream: a row for each reading, range-partitioned and sorted by its time."""
    return (mixed.withColumn("__time", F.explode("__times")).drop("__times")
            .repartitionByRange("__time", F.xxhash64("doc_id"))
            .sortWithinPartitions("__time", F.xxhash64("doc_id")))
