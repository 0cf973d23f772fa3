"""The commit log of append-only tables: each record and each input row is read once a load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens.sinks import fs, tables

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("at", T.TimestampType())])


@pytest.fixture
def opened(monkeypatch):
    """The paths of the log files that are read."""
    paths, read = [], fs.read_text
    monkeypatch.setattr(fs, "read_text", lambda spark, path: paths.append(path) or read(spark, path))
    return paths


def test_a_load_reads_each_record_and_each_row_once(spark, tmp_path, opened, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_JOB", 1)
    monkeypatch.setattr(tables, "COMMITS_PER_SNAPSHOT", 4)
    table = tables.AppendTable(f"{tmp_path}/t", SCHEMA, month_of="at")
    seen = spark.sparkContext.accumulator(0)

    def read(batches):
        def count(frames):
            for frame in frames:
                seen.add(len(frame))
                yield frame
        return (spark.range(2).crossJoin(spark.createDataFrame([(b,) for b in batches], "name string"))
                .select("name", F.timestamp_seconds(F.col("id") * 10 ** 7).alias("at"))
                .mapInPandas(count, SCHEMA))

    names = [f"batch-{i:02d}" for i in range(11)]
    table.load(spark, "one", names[:7], read, F.col("name"))
    assert opened == [] and seen.value == 14

    # A restarted load opens the snapshot of four commits and the three after it.
    records = table.load(spark, "one", names, read, F.col("name"))
    assert len(opened) == 4 and seen.value == 22
    assert [name for r in records for name, _ in r["batches"]] == names[7:]
    assert table.committed(spark, "one") == set(names)
    assert table.total_rows(spark) == table.read(spark).count() == 22
    assert table.read(spark, ["1970-01"]).count() == 11
    with pytest.raises(ValueError, match="already loaded"):
        table.append(spark, read(names[:1]), "one", names[0])


def test_steps_between_snapshots_grow():
    due = [n for n in range(1, 20_000) if tables._snapshot_due(n)]
    assert due[:3] == [16, 32, 48]
    assert sum(due) < 6 * 20_000 and all(b - a <= max(16, b // 4) for a, b in zip(due, due[1:]))
