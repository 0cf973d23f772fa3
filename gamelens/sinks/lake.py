"""Writers for the lake: headered CSV files that read back without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gamelens import schemas
from gamelens.functions import json_text

# Rows per lake file, the chunk size of the upstream ingest.
DEFAULT_MAX_ROWS = 400_000

# Quotes are escaped by doubling, spaces are kept exactly, timestamps carry their offset.
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx"}


def write_csv(df: DataFrame, path: str, max_rows: int = DEFAULT_MAX_ROWS,
              partition_by: tuple[str, ...] = (), compression: str = "none") -> int:
    """Write `df` as headered CSV files of at most `max_rows` data rows; return the row count.

    The count is observed while the files are written, so it costs no second pass.
    `compression="gzip"` writes `.csv.gz` files.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = (observed.write.options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", max_rows)
              .option("compression", compression))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.mode("errorifexists").csv(path)
    return int(obs.get["rows"])


def write_lake_reviews(cleaned: DataFrame, lake_dir: str,
                       max_rows: int = DEFAULT_MAX_ROWS) -> int:
    """Cleaned reviews to the lake, one folder per landed file, chunks of `max_rows` rows.

    No shuffle: each task writes the rows it read, split by landed file. Files are gzipped: text
    takes about a third, and multi-line CSV is read a whole file at a time anyway.
    """
    cols = schemas.REVIEWS.fieldNames()
    return write_csv(cleaned.select(*cols, "source_file"), lake_dir, max_rows,
                     partition_by=("source_file",), compression="gzip")


def lake_game_rows(entries: DataFrame) -> DataFrame:
    """Catalogue entries with nested values as compact JSON text, in lake column order."""
    return entries.withColumns({c: json_text(c) for c in ("tags", "categories", "platforms")}
                               ).select(*schemas.LAKE_GAME.fieldNames())


def write_lake_games(entries: DataFrame, lake_dir: str) -> int:
    """Catalogue entries to the lake: one folder of headered, gzipped CSV per catalogue file.

    The entry key stays the first column after the catalogue file name.
    """
    rows = lake_game_rows(entries)
    return write_csv(rows.withColumn("catalog", F.col("catalog_file")), lake_dir,
                     partition_by=("catalog",), compression="gzip")
