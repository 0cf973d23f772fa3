"""Readers for headered CSV files: landed review files and lake files.

CSV options that keep this data intact: quoted fields may span lines (`multiLine`), quotes are
escaped by doubling them, and leading or trailing spaces are kept. Multi-line CSV cannot be
split inside a file, so parallelism comes from the number of files.

Columns always bind by the header names of each file, never by position: a batch may have its
columns in any order, and lake files with and without a leading unnamed index column can sit
side by side. Values are read as text and then conformed to the declared schema by name.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens import schemas
from gamelens.functions import parse_lake_timestamp
from gamelens.sinks import fs

# An unquoted empty field reads as NULL and a quoted one ("") as the empty string: the
# reader's NULL marker is a character text never holds, so the two stay apart.
CSV_READ_OPTIONS = {"header": "false", "multiLine": "true", "escape": '"', "quote": '"',
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                    "nullValue": "\u0000", "emptyValue": "", "mode": "PERMISSIVE"}


# Lake files are gzipped; those of older lakes or from elsewhere may be plain.
CSV_SUFFIXES = (".csv", ".csv.gz")


def _csv_files(spark: SparkSession, paths: str | Sequence[str], recursive: bool) -> list[str]:
    """The CSV files a path, glob or folder names: at any depth, gzipped or not, when `recursive`."""
    out: list[str] = []
    for path in ([paths] if isinstance(paths, str) else list(paths)):
        out.extend(fs.data_files(spark, path, CSV_SUFFIXES) if recursive else fs.glob_files(spark, path))
    return out


def file_headers(spark: SparkSession, files: Sequence[str],
                 threads: int = 16) -> dict[str, list[str] | None]:
    """Column names in the header line of each file (None for an empty file).

    Only the first line of each file is read, straight from the file system and several
    files at a time, so finding the layouts costs one small read per file.
    """
    def names(path: str) -> list[str] | None:
        line = fs.first_line(spark, path)
        return None if line is None else next(csv.reader([line]))

    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(files) or 1))) as pool:
        return dict(zip(files, pool.map(names, files)))


def read_csv_by_header(spark: SparkSession, paths: str | Sequence[str],
                       names: Sequence[str], recursive: bool = False) -> DataFrame:
    """Text columns `names` from headered CSV files, bound per file by its own header.

    Files are grouped by their header line; each group is read in one pass with the header
    line skipped, and its columns are picked by name, so files with columns in another order
    or with extra columns (such as an unnamed index) read alike. A file whose header lacks
    one of `names` fails before any data is read.
    """
    files = _csv_files(spark, paths, recursive)
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in file_headers(spark, files).items():
        if header is not None:
            groups.setdefault(tuple(header), []).append(path)
    frames = []
    for header, group in sorted(groups.items()):
        missing = [n for n in names if n not in header]
        if missing:
            raise ValueError(f"CSV file lacks columns {','.join(missing)}: {group[0]}")
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType())
                               for i in range(len(header))])
        opts = dict(CSV_READ_OPTIONS, header="true", enforceSchema="true")
        df = spark.read.options(**opts).schema(schema).csv(group)
        frames.append(df.select(*[F.col(f"_c{header.index(n)}").alias(n) for n in names],
                                F.col("_metadata.file_path").alias("_file"),
                                F.col("_metadata.file_name").alias("_file_name")))
    if not frames:
        empty = T.StructType([T.StructField(n, T.StringType()) for n in (*names, "_file",
                                                                          "_file_name")])
        return spark.createDataFrame([], empty)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def read_csv_fixed_layout(spark: SparkSession, paths: str | Sequence[str],
                          names: Sequence[str], recursive: bool = False) -> DataFrame:
    """Text columns from headered CSV files that all share the header `names`, in one pass.

    For lake files this library wrote itself; use `read_csv_by_header` for foreign files.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    path_list = [paths] if isinstance(paths, str) else list(paths)
    opts = dict(CSV_READ_OPTIONS, header="true", enforceSchema="false")
    return (_reader(spark, opts, recursive).schema(schema).csv(path_list)
            .withColumns({"_file": F.col("_metadata.file_path"),
                          "_file_name": F.col("_metadata.file_name")}))


def _reader(spark: SparkSession, options: dict, recursive: bool):
    """A CSV reader; `recursive` lists `*.csv` and `*.csv.gz` at any depth (hidden `_`/`.` names
    skipped)."""
    reader = spark.read.options(**options)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{csv,csv.gz}")
    return reader


# Digits, then at most a point and zeros.
_INTEGER = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"


def _integer(text: Column) -> Column:
    """The integer that text stands for, or NULL if it stands for none.

    Text that the cast value gives back unchanged is an integer for certain, which spares nearly
    all rows the pattern and the decimal.
    """
    plain = text.try_cast("bigint")
    return F.when(plain.cast("string") == text, plain).when(
        text.rlike(_INTEGER), text.try_cast("decimal(38,6)").cast("bigint"))


def conform(text_frame: DataFrame, schema: T.StructType,
            empty_text_is_null: bool = True) -> DataFrame:
    """Bind text columns by name and cast them to `schema`; extra columns are dropped.

    A missing column fails immediately; an empty field is NULL (unless
    `empty_text_is_null` is false, when text keeps its exact characters, the empty string
    included); a value that does not fit
    its type fails the job when it is read. Integers written plainly are cast at once; other
    integer text goes through DECIMAL, so `3.0` reads as 3, every digit of a 17-digit id is kept,
    and any other fraction fails, however small. The steps are separate projections so each
    intermediate value is computed once per row.
    """
    missing = [f.name for f in schema.fields if f.name not in text_frame.columns]
    if missing:
        raise ValueError(f"batch lacks declared columns: {', '.join(missing)}")
    fields = schema.fields
    text = text_frame.select(*[
        (F.col(f.name) if isinstance(f.dataType, T.StringType) and not empty_text_is_null
         else F.nullif(F.col(f.name), F.lit(""))).alias(f.name) for f in fields])
    parsed = {}
    for f in fields:
        c, t = F.col(f.name), f.dataType
        if isinstance(t, T.LongType):
            parsed[f.name] = _integer(c)
        elif isinstance(t, T.TimestampType):
            parsed[f.name] = parse_lake_timestamp(c)
        elif isinstance(t, T.StringType):
            parsed[f.name] = c
        else:
            parsed[f.name] = c.try_cast(t)
    staged = text.select(*[F.col(f.name).alias(f"_t_{f.name}") for f in fields],
                         *[v.alias(k) for k, v in parsed.items()])
    bad = []
    out = []
    for f in fields:
        c, src = F.col(f.name), F.col(f"_t_{f.name}")
        if isinstance(f.dataType, T.LongType):
            bad.append(F.when(src.isNotNull() & c.isNull(),
                              F.concat(F.lit(f"not an integer in {f.name}: "), src)))
            out.append(c.alias(f.name))
        elif isinstance(f.dataType, (T.BooleanType, T.DoubleType)):
            bad.append(F.when(src.isNotNull() & c.isNull(),
                              F.concat(F.lit(f"bad {f.dataType.simpleString()} in {f.name}: "),
                                       src)))
            out.append(c.alias(f.name))
        else:
            out.append(c.alias(f.name))
    if not bad:
        return staged.select(*out)
    problem = F.coalesce(*bad) if len(bad) > 1 else bad[0]
    checked = staged.withColumn("_problem", problem)
    return checked.where(F.when(F.col("_problem").isNotNull(),
                                F.raise_error(F.col("_problem"))).isNull()).select(*out)


def read_landing_reviews(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw review rows from every `*.csv` file directly inside `landing_dir`.

    Other files and subfolders are ignored. `source_file` is the file name. As the upstream
    reader does, empty review text reads as NULL.
    """
    text = read_csv_by_header(spark, f"{landing_dir.rstrip('/')}/*.csv",
                              schemas.RAW_REVIEW.fieldNames())
    text = text.withColumns({"source_file": F.col("_file_name"),
                             "review": F.nullif(F.col("review"), F.lit(""))})
    return conform(text, schemas.REVIEW_ROWS)


def _lake_rows(text: DataFrame, schema: T.StructType, with_file: bool, **options) -> DataFrame:
    if with_file:
        text = text.withColumn("lake_file", F.col("_file"))
        schema = T.StructType(schema.fields + [T.StructField("lake_file", T.StringType())])
    return conform(text, schema, **options)


def read_lake_reviews(spark: SparkSession, lake_dir: str | Sequence[str],
                      mixed_layouts: bool = True, with_file: bool = False) -> DataFrame:
    """Typed reviews from all lake CSV files under one or more folders, at any depth.

    `mixed_layouts` binds every file by its own header (files with or without a leading
    index column); a lake written by this library alone can skip that pass. `with_file` adds
    `lake_file`, the path of the file each row came from.
    """
    read = read_csv_by_header if mixed_layouts else read_csv_fixed_layout
    text = read(spark, lake_dir, schemas.REVIEWS.fieldNames(), recursive=True)
    return _lake_rows(text, schemas.REVIEWS, with_file)


def read_lake_games(spark: SparkSession, lake_dir: str | Sequence[str],
                    with_file: bool = False) -> DataFrame:
    """Catalogue entries from the game lake: JSON-text nested values, typed scalars.

    `with_file` is as in `read_lake_reviews`.
    """
    text = read_csv_by_header(spark, lake_dir, schemas.LAKE_GAME.fieldNames(),
                              recursive=True)
    return _lake_rows(text, schemas.LAKE_GAME, with_file, empty_text_is_null=False)
