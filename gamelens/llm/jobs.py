"""Corpus jobs: each applies one operator to its whole table under `data_dir`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import (bpe, class_model, collocations, embeddings, labelled, language,
                          line_dedup, mixing, page_rules, quality, simhash, token_files)
from gamelens.session import scratch_path

# Scores from here on count as good; rejecting a good document costs more than keeping a bad one.
GOOD_SCORE = 0.3
LINE_BATCHES = 4
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def training_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with a quality label, without the held-out fifth of the ids.

    Repeated labels of a document that disagree count as bad.
    """
    known = (labels.where(labelled.fold(F.col("doc_id"), 5) != 0)
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    return documents.select("doc_id", "text").join(known, "doc_id")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a classifier fitted on the labelled ones."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit(training_labels(documents, read(spark, data_dir, "labels")))
    return (documents
            .select("doc_id", (labelled.fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                    quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the least id among its near-duplicates."""
    path = scratch_path(spark, "fingerprints")
    (read(spark, data_dir, "documents")
     .select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint"))
     .write.parquet(path))
    found = simhash.near_duplicates(spark.read.parquet(path))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                        .alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document to reach each source's target.

    The training stream is written in its order, and its readings are counted from there.
    `positions` has the place in training, from 0 to 1, of each reading of the document.
    """
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix(documents.withColumn("row", F.xxhash64("doc_id", "text", "source")))
    path = scratch_path(spark, "training-stream")
    mixing.stream(mixed).select("row", "doc_id", "text", "__time").write.parquet(path)
    # Rows alike are read at the same times.
    readings = (spark.read.parquet(path).groupBy("row")
                .agg(F.sort_array(F.collect_set("__time")).alias("positions")))
    positions = F.coalesce("positions", F.array().cast("array<double>"))
    return (mixed.join(readings, "row", "left")
            .select("doc_id", F.col("__size").alias("size"),
                    F.col("__source_size").alias("source_size"),
                    F.col("__target").alias("target"),
                    (F.col("__size") * F.size(positions)).alias("taken"),
                    positions.alias("positions")))


def count_shared_lines(documents: DataFrame) -> line_dedup.LineRuns:
    """Line counts over all documents, added in batches."""
    runs = line_dedup.LineRuns(documents.sparkSession, line_dedup.MIN_DOCUMENTS)
    for counts in line_dedup.count_lines(documents, LINE_BATCHES):
        runs.add(counts)
    return runs


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document before and after those that many documents share are dropped."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_frequent_lines(documents, count_shared_lines(documents))
    return kept.select("doc_id", F.col("__lines").alias("n_lines"),
                       F.col("__dropped").alias("n_dropped"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document encoded and decoded again."""
    ids = bpe.encode(F.col("text"), tokenizer_path())
    encoded = read(spark, data_dir, "documents").select("doc_id", ids.alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), tokenizer_path()), 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from profiles of the documents whose language is known."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = labelled.fold(F.col("doc_id"), 4) == 2
    known = language.profiles(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             language.identify(F.col("text"), known).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and verdict of the quality rules for every document; its source is its host."""
    return page_rules.judge(read(spark, data_dir, "documents")
                            .select("doc_id", F.col("source").alias("host"), "text")).drop("text")


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to token files and list what the files hold."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(read(spark, data_dir, "documents"), path, tokenizer_path(),
                                  END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links of every vector with the vectors of its label."""
    return embeddings.link_near_vectors(read(spark, data_dir, "embeddings"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations.mine(read(spark, data_dir, "documents").select("lang", "text"))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, by a class model of all but a held-out seventh."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    model = class_model.fit(documents.where(labelled.fold(F.col("doc_id"), 7) != 2))
    scored = class_model.score(documents, model)
    held_out = labelled.fold(F.col("doc_id"), 7) == 2
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
