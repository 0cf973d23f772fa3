"""Turn raw documents into a deduplicated, mixed and tokenised training stream.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is saved before the next
stage reads it. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import bpe, jobs, line_dedup, mixing, quality, simhash
from gamelens.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = jobs.read(spark, data_dir, "labels")
    model = quality.fit(jobs.training_labels(docs, labels))
    return docs.where(quality.quality_score(F.col("text"), model) >= jobs.GOOD_SCORE)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    kept = line_dedup.drop_frequent_lines(docs, jobs.count_shared_lines(docs))
    return kept.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    path = scratch_path(spark, "fingerprinted")
    (docs.withColumn("__row", F.monotonically_increasing_id())
     .withColumn("__fingerprint", simhash.fingerprint(F.col("text"))).write.parquet(path))
    rows = spark.read.parquet(path)
    first = simhash.keep_first(
        rows.select("doc_id", "__row", F.col("__fingerprint").alias("fingerprint")), "__row")
    return rows.join(first.select("__row"), "__row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Readings of the documents in training order, each source near its target share."""
    return mixing.stream(mixing.mix(docs)).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each reading of a document, and the text that they decode to."""
    ids = bpe.encode(F.col("text"), jobs.tokenizer_path())
    return (docs.select("doc_id", "source", ids.alias("ids"))
            .withColumn("n_tokens", F.size("ids").cast("long"))
            .withColumn("decoded", bpe.decode(F.col("ids"), jobs.tokenizer_path())))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing sources", mix_sources),
    ("BPE encoding", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under `data_dir`; each result is written and reread."""
    docs = jobs.read(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
