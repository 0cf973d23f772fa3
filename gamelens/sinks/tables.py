"""Table layouts for the typed tables, the fact and the mart.

Both layouts write data only through Spark and never delete or overwrite files in place:

* `AppendTable` (the reviews and games tables): groups of batches are written by one Spark job
  each into a fresh folder, then a small commit record names that folder and its batches.
  Readers see committed batches only, so a load stopped half-way leaves nothing visible, and a
  restarted load skips the batches it already committed. Appending the same batch under a new
  load id appends it again, as a careless rerun does. Now and then a snapshot gathers all commit
  records of a load, so a reader opens one file and the few commits after it.
* `MonthTable` (the fact and the mart): data is partitioned by UTC month and published by an
  immutable, numbered manifest listing one folder per month. A full rebuild writes every month
  afresh; an incremental refresh writes only touched months and carries the folders of all
  other months over unchanged. Readers choose months from the manifest, so a time-range read
  touches only the folders of the months that overlap it.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens.functions import month_start
from gamelens.sinks import fs

MONTH = "_month"
NULL_MONTH = "null"
_HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"
_BATCH = "_batch"
# Batches that one job of a load writes and commits together.
BATCHES_PER_JOB = 64
# A snapshot follows when so many commits, and a quarter of those before, have come since the last.
COMMITS_PER_SNAPSHOT = 16
_SNAPSHOT = ".snapshot"
# Review text takes about a quarter less than with Spark's default.
COMPRESSION = "zstd"


def month_key(ts: Column | str) -> Column:
    """The partition value of a timestamp: its UTC month as `yyyy-MM`, NULL for NULL."""
    return F.date_format(month_start(ts), "yyyy-MM")


def _safe(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9._-]", "_", name)


def in_ranges(rows: DataFrame, *columns: str) -> DataFrame:
    """Deal rows with a partition value to tasks by ranges of that value, then `columns`.

    A task holds few partition values, so there are about as many files as tasks and values
    together, and a busy value is split by the columns. Adaptive execution merges small ranges.
    """
    return rows.repartitionByRange(MONTH, *columns)


def _batches(log: list[dict]) -> set[str]:
    return {name for record in log for name, _ in record["batches"]}


def _snapshot_due(commits: int) -> bool:
    """Whether the log gets a snapshot after so many commits; the steps between them grow."""
    last = 0
    while last < commits:
        last += max(COMMITS_PER_SNAPSHOT, last // 4)
    return last == commits


class AppendTable:
    """An append-only table of committed batches, optionally partitioned by month."""

    def __init__(self, root: str, schema: T.StructType, month_of: str | None = None):
        self.root = root.rstrip("/")
        self.schema = schema
        self.month_of = month_of

    def _commit_dir(self, load_id: str) -> str:
        return f"{self.root}/_commits/{_safe(load_id)}"

    def committed(self, spark: SparkSession, load_id: str) -> set[str]:
        """Names of the batches committed under `load_id`."""
        return _batches(self.records(spark, load_id))

    def load(self, spark: SparkSession, load_id: str, batches: Sequence[str],
             read: Callable[[list[str]], DataFrame], batch_of: Column) -> list[dict]:
        """Append the batches not yet committed under `load_id`; returns the new commit records.

        `read` returns the rows of some batches, and `batch_of` the batch of each row. Every
        BATCHES_PER_JOB batches are one job and one commit.
        """
        log = self.records(spark, load_id)
        done = _batches(log)
        todo = [b for b in batches if b not in done]
        groups = [todo[at:at + BATCHES_PER_JOB] for at in range(0, len(todo), BATCHES_PER_JOB)]
        return [self._append(spark, read(group), load_id, log, group, batch_of)
                for group in groups]

    def append(self, spark: SparkSession, df: DataFrame, load_id: str, batch: str) -> dict:
        """Write one batch and commit it; returns its commit record."""
        return self._append(spark, df, load_id, self.records(spark, load_id), [batch], F.lit(batch))

    def _append(self, spark: SparkSession, df: DataFrame, load_id: str, log: list[dict],
                batches: list[str], batch_of: Column) -> dict:
        """Write the rows of `batches` and commit them together, as the next record of `log`.

        Rows are counted by batch during the write; no second pass. Commits of a load are
        numbered, so of two loaders that run at once under one id, the later commit fails.
        """
        again = _batches(log) & set(batches)
        if again:
            raise ValueError(f"already loaded under {load_id}: {', '.join(sorted(again))}")
        path = f"{self.root}/data/{_safe(load_id)}/{uuid.uuid4().hex}"
        rows = df.select(*self.schema.fieldNames(), batch_of.alias(_BATCH))
        metrics = [F.count(F.lit(1)).alias("rows")]
        metrics += [F.count_if(F.col(_BATCH) == F.lit(name)).alias(f"rows_{i}")
                    for i, name in enumerate(batches)]
        if self.month_of:
            rows = rows.withColumn(MONTH, month_key(self.month_of))
            metrics.append(F.collect_set(F.coalesce(F.col(MONTH), F.lit(NULL_MONTH)))
                           .alias("months"))
        obs = Observation()
        writer = (rows.observe(obs, *metrics).drop(_BATCH).write.mode("errorifexists")
                  .option("compression", COMPRESSION))
        (writer.partitionBy(MONTH) if self.month_of else writer).parquet(path)
        found = obs.get
        counts = [(name, int(found[f"rows_{i}"])) for i, name in enumerate(batches)]
        if sum(n for _, n in counts) != found["rows"]:
            raise ValueError(f"rows outside the batches {', '.join(batches)}")
        folders = ({m: MonthTable._folder(path, None if m == NULL_MONTH else m)
                    for m in sorted(found["months"])} if self.month_of else {"all": path})
        record = {"batches": counts, "rows": int(found["rows"]), "folders": folders,
                  "schema": ",".join(f"{f.name}:{f.dataType.simpleString()}"
                                     for f in self.schema.fields)}
        log.append(record)
        path = f"{self._commit_dir(load_id)}/{len(log):08d}"
        fs.write_new_text(spark, f"{path}.json", json.dumps(record))
        if _snapshot_due(len(log)):
            fs.write_new_text(spark, path + _SNAPSHOT, json.dumps(log))
        return record

    def records(self, spark: SparkSession, load_id: str | None = None) -> list[dict]:
        """The commit records of one load, or of all."""
        folders = ([self._commit_dir(load_id)] if load_id is not None else
                   [f"{self.root}/_commits/{name}"
                    for name in fs.list_names(spark, f"{self.root}/_commits", dirs=True)])
        return [record for folder in folders for record in self._log(spark, folder)]

    @staticmethod
    def _log(spark: SparkSession, folder: str) -> list[dict]:
        """The records of one load: those of its last snapshot, then the commits after it."""
        names = fs.list_names(spark, folder, dirs=False)
        snapshots = [name for name in names if name.endswith(_SNAPSHOT)]
        log = json.loads(fs.read_text(spark, f"{folder}/{snapshots[-1]}")) if snapshots else []
        later = [name for name in names if name.endswith(".json")][len(log):]
        return log + [json.loads(fs.read_text(spark, f"{folder}/{name}")) for name in later]

    def read(self, spark: SparkSession, months: Iterable[str | None] | None = None) -> DataFrame:
        """The committed rows; `months` restricts a month-partitioned table to those months,
        whose folders are the only ones opened."""
        keys = None if months is None else {m if m is not None else NULL_MONTH for m in months}
        paths = [p for r in self.records(spark) for m, p in sorted(r["folders"].items())
                 if keys is None or m in keys]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def total_rows(self, spark: SparkSession) -> int:
        return sum(r["rows"] for r in self.records(spark))


class PublishedTable:
    """A table whose content is what its newest numbered, immutable manifest lists."""

    def __init__(self, root: str, schema: T.StructType):
        self.root = root.rstrip("/")
        self.schema = schema

    def _manifests(self, spark: SparkSession) -> list[str]:
        return [n for n in fs.list_names(spark, f"{self.root}/_manifests", dirs=False)
                if n.endswith(".json")]

    def manifest(self, spark: SparkSession) -> dict:
        """The current manifest: {"version": n, "months": {value: folder}, "meta": {...}}."""
        names = self._manifests(spark)
        if not names:
            return {"version": 0, "months": {}, "meta": {}}
        return json.loads(fs.read_text(spark, f"{self.root}/_manifests/{names[-1]}"))

    def _publish(self, spark: SparkSession, months: dict, meta: dict, previous: int) -> dict:
        manifest = {"version": previous + 1, "months": months, "meta": meta}
        fs.write_new_text(spark, f"{self.root}/_manifests/v{previous + 1:010d}.json",
                          json.dumps(manifest, sort_keys=True))
        return manifest


class ManifestTable(PublishedTable):
    """A partitioned table of which a refresh replaces some partitions.

    The partition value of a row comes from `partition_value()`; subclasses choose it (the
    UTC month of a timestamp, or a hash bucket of a key).
    """

    def partition_value(self) -> Column:
        raise NotImplementedError

    def _write(self, spark: SparkSession, df: DataFrame, sort_by: Sequence[str],
               max_rows: int | None, check: Callable[[DataFrame], None] | None,
               derived: dict[str, Column] | None = None) -> tuple[str, list[str | None]]:
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        derived = derived or {}
        dealt = [c for c in self.schema.fieldNames() if c not in derived]
        rows = df.select(*dealt).withColumn(MONTH, self.partition_value())
        # The first column splits rows whose sort keys are equal, such as a hot game's.
        rows = in_ranges(rows, *sort_by, dealt[0])
        if sort_by:
            rows = rows.sortWithinPartitions(MONTH, *sort_by)
        if derived:
            rows = rows.select(*[derived.get(c, F.col(c)).alias(c) for c in self.schema.fieldNames()], MONTH)
        obs = Observation()
        rows = rows.observe(obs, F.collect_set(F.coalesce(F.col(MONTH), F.lit(NULL_MONTH)))
                            .alias("months"))
        writer = rows.write.partitionBy(MONTH).mode("errorifexists").option("compression", COMPRESSION)
        if max_rows:
            writer = writer.option("maxRecordsPerFile", max_rows)
        writer.parquet(path)
        months = [None if m == NULL_MONTH else m for m in obs.get["months"]]
        if check:
            check(spark.read.schema(self.schema).parquet(path))
        return path, months

    @staticmethod
    def _folder(path: str, month: str | None) -> str:
        return f"{path}/{MONTH}={month if month is not None else _HIVE_NULL}"

    def replace_all(self, spark: SparkSession, df: DataFrame, sort_by: Sequence[str] = (),
                    meta: dict | None = None, max_rows: int | None = None,
                    check: Callable[[DataFrame], None] | None = None,
                    derived: dict[str, Column] | None = None) -> dict:
        """Publish `df` as the whole table; partitions absent from `df` disappear.

        `check` gets the written rows before they are published, and raises to stop that.
        `derived` columns are computed from the others as rows are written, so they aren't shuffled.
        """
        current = self.manifest(spark)
        path, months = self._write(spark, df, sort_by, max_rows, check, derived)
        folders = {(m if m is not None else NULL_MONTH): self._folder(path, m) for m in months}
        return self._publish(spark, folders, meta or {}, current["version"])

    def replace_months(self, spark: SparkSession, df: DataFrame, months: Iterable[str | None],
                       sort_by: Sequence[str] = (), meta: dict | None = None,
                       max_rows: int | None = None,
                       check: Callable[[DataFrame], None] | None = None) -> dict:
        """Publish new contents for the listed partitions only; every other partition keeps
        its folder byte for byte. `df` must hold only rows of the listed partitions; a listed
        partition without rows disappears. `check` is as in `replace_all`."""
        current = self.manifest(spark)
        keys = {m if m is not None else NULL_MONTH for m in months}
        path, written = self._write(spark, df, sort_by, max_rows, check)
        stray = {m if m is not None else NULL_MONTH for m in written} - keys
        if stray:
            raise ValueError(f"rows outside the refreshed partitions: {sorted(stray)}")
        folders = {m: p for m, p in current["months"].items() if m not in keys}
        folders.update({(m if m is not None else NULL_MONTH): self._folder(path, m)
                        for m in written})
        return self._publish(spark, folders, meta if meta is not None else current.get("meta", {}),
                             current["version"])

    def months(self, spark: SparkSession) -> list[str | None]:
        """The partition values present in the current version."""
        return [None if m == NULL_MONTH else m for m in sorted(self.manifest(spark)["months"])]

    def read(self, spark: SparkSession, months: Iterable[str | None] | None = None) -> DataFrame:
        """Rows of the listed partitions (all by default), reading only their folders."""
        folders = self.manifest(spark)["months"]
        if months is not None:
            keys = {m if m is not None else NULL_MONTH for m in months}
            folders = {m: p for m, p in folders.items() if m in keys}
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[folders[m] for m in sorted(folders)])


class MonthTable(ManifestTable):
    """Partitioned by the UTC month (`yyyy-MM`) of a timestamp column."""

    def __init__(self, root: str, schema: T.StructType, month_of: str):
        super().__init__(root, schema)
        self.month_of = month_of

    def partition_value(self) -> Column:
        return month_key(self.month_of)


class BucketTable(ManifestTable):
    """Partitioned by a hash bucket of key columns, for keyed merges.

    All versions of a key share one bucket, so a merge reads and rewrites only the buckets
    its incoming keys hash to. NULL keys hash like any value.
    """

    def __init__(self, root: str, schema: T.StructType, keys: Sequence[str],
                 buckets: int = 64):
        super().__init__(root, schema)
        self.keys = tuple(keys)
        self.buckets = buckets

    def partition_value(self) -> Column:
        return F.format_string("%05d", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)))
