"""Readers of the landed tables kept as Parquet: raw review rows, catalogue entries and
the landing log. Each reader selects the declared columns so scans read nothing else."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens import schemas

REVIEW_ROWS = "review_rows"
GAME_RECORDS = "game_records"
LANDING_FILES = "landing_files"

_COLUMNS = {
    REVIEW_ROWS: schemas.REVIEW_ROWS.fieldNames(),
    GAME_RECORDS: schemas.GAME_ENTRY.fieldNames(),
    LANDING_FILES: schemas.LANDING_FILES.fieldNames(),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` under `data_dir`, with its declared columns in order."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*_COLUMNS[name]) if name in _COLUMNS else df


def review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVIEW_ROWS)


def game_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GAME_RECORDS)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_FILES)
