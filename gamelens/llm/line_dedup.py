"""Drop lines that many documents share, counted in levelled sorted runs of line hashes.

Documents are counted in batches. The counts of each batch are freed, by an anti-join with the
runs, of lines already known to be frequent; the rest is added as a new sorted run. When a
level holds `fanout` runs, they are merged into one run of the next level, so a line is
rewritten once a level and a reader meets few runs.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gamelens.session import scratch_path

MIN_DOCUMENTS = 10
_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(text: Column) -> Column:
    """The key of each line: stripped of ASCII white space at both ends, A-Z lower-cased."""
    lines = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), "\n")
    return F.transform(lines, lambda line: F.btrim(line, F.lit(_SPACE)))


def _hashes(key: Column) -> list[Column]:
    """Two independent 64-bit hashes; together they tell any two lines apart."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


class LineRuns:
    """Counts of documents by line hash, in sorted runs by level under the shared folder."""

    schema = "h1 long, h2 long, documents long"

    def __init__(self, spark: SparkSession, min_documents: int, fanout: int = 4):
        self.spark, self.min_documents, self.fanout = spark, min_documents, fanout
        self.levels: list[list[str]] = []

    def counts(self, paths: list[str] | None = None) -> DataFrame:
        """Documents by line over the given runs, or all of them."""
        paths = [p for level in self.levels for p in level] if paths is None else paths
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        runs = self.spark.read.schema(self.schema).parquet(*paths)
        return runs.groupBy("h1", "h2").agg(F.sum("documents").alias("documents"))

    def frequent(self) -> DataFrame:
        """Hashes of lines found in at least `min_documents` documents so far.

        They are saved first, so that a short list is sent to the lines it is joined with, and the
        most common line stays spread.
        """
        path = scratch_path(self.spark, "frequent-lines")
        (self.counts().where(F.col("documents") >= self.min_documents).select("h1", "h2")
         .write.parquet(path))
        return self.spark.read.parquet(path)

    def add(self, counts: DataFrame) -> None:
        """Add the line counts of a batch, but for lines that are known to be frequent."""
        if self.levels:
            counts = counts.join(self.frequent(), ["h1", "h2"], "left_anti")
        self._write(counts, 0)

    def _write(self, counts: DataFrame, level: int) -> None:
        path = scratch_path(self.spark, f"line-run-{level}")
        counts.sortWithinPartitions("h1", "h2").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            merged, self.levels[level] = self.levels[level], []
            self._write(self.counts(merged), level + 1)


def count_lines(documents: DataFrame, batches: int = 1) -> list[DataFrame]:
    """How many documents (column text) hold each line, for each of `batches` batches of them.

    Texts are read once: the counts of all batches are saved together, in a folder each. Empty
    lines are not counted. Documents are dealt to batches by a hash of their text.
    """
    keys = F.filter(F.array_distinct(line_keys(F.col("text"))), lambda key: key != "")
    path = scratch_path(documents.sparkSession, "line-counts")
    (documents.select(F.pmod(F.xxhash64("text"), F.lit(batches)).cast("int").alias("batch"),
                      F.explode(keys).alias("key"))
     .select("batch", *_hashes(F.col("key")))
     .groupBy("batch", "h1", "h2").agg(F.count("*").alias("documents"))
     .write.partitionBy("batch").parquet(path))
    saved = documents.sparkSession.read.schema(LineRuns.schema + ", batch int").parquet(path)
    return [saved.where(F.col("batch") == i).drop("batch") for i in range(batches)]


@F.arrow_udf(StringType())
def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines at the given positions."""
    kept = []
    for text, positions in zip(texts, dropped):
        text, gone = text.as_py(), positions.as_py()
        if gone:
            gone = set(gone)
            text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
        kept.append(text)
    return pa.array(kept, pa.string())


def drop_frequent_lines(documents: DataFrame, runs: LineRuns) -> DataFrame:
    """Remove the lines that `runs` holds as frequent from column text of `documents`.

    Adds __lines and __dropped, the line counts before and of the removal; other columns stay.
    The lines left are joined by a line break. A null or empty text is one empty line, and
    empty lines are never dropped; a null text stays null. Each row is a document of its own,
    whatever its id.
    """
    # Rows of the same text lose the same lines, so positions are found by hashes of the text.
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = [F.xxhash64(text).alias("__t1"), F.xxhash64(F.lit(1), text).alias("__t2")]
    lines = (documents.select(*texts, F.posexplode(line_keys(F.col("text"))).alias("at", "key"))
             .where("key <> ''").select("__t1", "__t2", "at", *_hashes(F.col("key"))))
    dropped = (lines.join(runs.frequent(), ["h1", "h2"])
               .groupBy("__t1", "__t2").agg(F.collect_set("at").alias("__at")))
    found = documents.select("*", *texts).join(dropped, ["__t1", "__t2"], "left")
    count = F.length(text) - F.length(F.translate(text, "\n", "")) + 1
    return (found.withColumn("__lines", count.cast("long"))
            .withColumn("__dropped", F.coalesce(F.size("__at"), F.lit(0)).cast("long"))
            .withColumn("text", without_lines(F.col("text"), F.col("__at")))
            .drop("__t1", "__t2", "__at"))
