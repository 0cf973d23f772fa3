"""Readers, writers and table layouts: round trips, failures, resumable loads, pruning."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens import schemas
from gamelens.functions import surrogate_key
from gamelens.jobs import model
from gamelens.plans.pipeline import FACT_SORT, fact_range, load_reviews_table
from gamelens.session import scratch_path, use_utc
from gamelens.sinks import fs
from gamelens.sinks.lake import write_csv, write_lake_reviews
from gamelens.sinks.tables import AppendTable, MonthTable
from gamelens.sources.csv_files import conform, read_lake_reviews
from gamelens.sources.keyed_json import read_keyed_json

_TEXT = T.StructType([T.StructField(f.name, T.StringType()) for f in schemas.REVIEWS.fields])


def _text_row(**over):
    row = {f.name: "" for f in schemas.REVIEWS.fields}
    row.update(steamid="76561198000000001", appid="10", voted_up="True",
               timestamp_created="2021-01-31 23:59:59+00:00")
    row.update(over)
    return tuple(row[f.name] for f in schemas.REVIEWS.fields)


def test_conform_integers(spark):
    use_utc(spark)
    df = spark.createDataFrame([_text_row(votes_up="3.0")], _TEXT)
    row = conform(df, schemas.REVIEWS).first()
    assert row.votes_up == 3 and row.steamid == 76561198000000001 and row.review is None
    assert row.timestamp_created == dt.datetime(2021, 1, 31, 23, 59, 59)


def test_conform_rejects_fractions_and_missing_columns(spark):
    bad = spark.createDataFrame([_text_row(votes_up="3.5")], _TEXT)
    with pytest.raises(Exception, match="not an integer"):
        conform(bad, schemas.REVIEWS).collect()
    with pytest.raises(ValueError, match="lacks declared columns"):
        conform(bad.drop("review"), schemas.REVIEWS)


def test_malformed_json_fails(spark, tmp_path):
    path = tmp_path / "games_broken.json"
    path.write_text('{"1": {"appid": 1, "name": "cut off', encoding="utf-8")
    with pytest.raises(Exception):
        read_keyed_json(spark, str(path)).collect()


def test_csv_round_trip(spark):
    use_utc(spark)
    # Made-up review texts covering quoting, line breaks, spaces and non-ASCII text.
    texts = ['say "hi", then\r\nleave', "   ", " padded ", "naïve 好玩 🎮", None, "a\\b"]
    rows = [(76561198000000000 + i, i, i % 2 == 0, i, 4294967295, 0.1 + 0.2, i, i, i, i, t,
             dt.datetime(2021, 1, 31, 23, 59, 59), None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.REVIEWS)
    path = scratch_path(spark, "round-trip")
    assert write_csv(df, path, max_rows=2) == len(rows)
    back = read_lake_reviews(spark, path, mixed_layouts=False)
    assert sorted(back.collect()) == sorted(df.collect())
    per_file = back.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in per_file) <= 2


def test_month_table_refresh_keeps_other_months(spark, small):
    use_utc(spark)
    fact = model.review_fact(spark, small)
    table = MonthTable(scratch_path(spark, "fact"), schemas.FACT, "timestamp_created")
    first = table.replace_all(spark, fact, sort_by=FACT_SORT)["months"]
    month = sorted(m for m in first if m != "null")[0]
    rows = fact.where(F.date_format("timestamp_created", "yyyy-MM") == month)
    second = table.replace_months(spark, rows, [month], sort_by=FACT_SORT)["months"]
    assert {m: p for m, p in second.items() if m != month} == {
        m: p for m, p in first.items() if m != month}
    assert second[month] != first[month]
    assert table.read(spark).count() == fact.count()


def test_time_range_reads_only_overlapping_months(spark, small):
    use_utc(spark)
    table = MonthTable(scratch_path(spark, "fact"), schemas.FACT, "timestamp_created")
    table.replace_all(spark, model.review_fact(spark, small), sort_by=FACT_SORT)
    start = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
    files = fact_range(spark, table, start, end).inputFiles()
    assert files and all("_month=2021-01" in f or "_month=2021-02" in f for f in files)


def test_append_table_resumes_without_duplicates(spark, small):
    use_utc(spark)
    rows = model.typed_review_rows(spark, small)
    a, b = rows.where("steamid % 2 = 0"), rows.where("steamid % 2 = 1 OR steamid IS NULL")
    table = AppendTable(scratch_path(spark, "reviews"), schemas.REVIEWS, "timestamp_created")
    table.append(spark, a, "run", "a")
    # An attempt stopped before its commit: data written, never committed.
    b.limit(5).write.parquet(f"{table.root}/data/run/b/stopped")
    assert table.committed(spark, "run") == {"a"}
    assert table.read(spark).count() == a.count()
    table.append(spark, b, "run", "b")
    assert table.read(spark).count() == rows.count()
    record = json.loads(json.dumps(table.records(spark)[0]))
    assert record["schema"].startswith("steamid:bigint,appid:bigint")


def test_many_files_load_in_few_jobs(spark, tmp_path):
    # Made-up lake: 100 files of one to three rows, names with characters that paths escape.
    header = ",".join(schemas.REVIEWS.fieldNames())
    sizes = {f"part {i}+%41.csv": 1 + i % 3 for i in range(100)}
    for name, size in sizes.items():
        folder = tmp_path / "lake" / f"source_file={name}"
        folder.mkdir(parents=True)
        lines = [",".join(_text_row(appid=str(i))) for i in range(size)]
        (folder / "rows.csv").write_text("\n".join([header, *lines]), encoding="utf-8")
    table = AppendTable(scratch_path(spark, "reviews"), schemas.REVIEWS, "timestamp_created")
    spark.sparkContext.setJobGroup("small-files", "load")
    try:
        records = load_reviews_table(spark, f"{tmp_path}/lake", table, "run")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("small-files")) <= 10
    assert dict(pair for r in records for pair in r["batches"]) == sizes
    assert table.read(spark).count() == table.total_rows(spark) == sum(sizes.values())
    assert load_reviews_table(spark, f"{tmp_path}/lake", table, "run") == []
    with pytest.raises(ValueError, match="already loaded"):
        table.append(spark, table.read(spark), "run", next(iter(sizes)))


def test_header_binding_by_name(spark, tmp_path):
    from gamelens.sources.csv_files import read_csv_by_header
    # Made-up files: the same two columns in two orders, one with an unnamed index column.
    (tmp_path / "a.csv").write_text('x,y\n1,"two\nlines"\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text(',y,x\n0,b,3\n', encoding="utf-8")
    (tmp_path / "empty.csv").write_text("", encoding="utf-8")
    rows = read_csv_by_header(spark, f"{tmp_path}/*.csv", ["x", "y"]).select("x", "y")
    assert sorted(rows.collect()) == [("1", "two\nlines"), ("3", "b")]
    (tmp_path / "c.csv").write_text("x,z\n5,6\n", encoding="utf-8")
    with pytest.raises(ValueError, match="lacks columns y"):
        read_csv_by_header(spark, f"{tmp_path}/*.csv", ["x", "y"])


def test_lake_files_are_gzipped_and_read_beside_plain_ones(spark, small):
    use_utc(spark)
    rows = model.typed_review_rows(spark, small)
    lake = scratch_path(spark, "lake")
    named = rows.withColumn("source_file", F.lit("landed.csv"))
    assert write_lake_reviews(named, f"{lake}/new") == rows.count()
    write_csv(rows.limit(3), f"{lake}/plain")
    assert fs.data_files(spark, f"{lake}/new", ".gz")
    assert not fs.data_files(spark, f"{lake}/new", ".csv")
    for mixed in (True, False):
        assert read_lake_reviews(spark, f"{lake}/new", mixed).exceptAll(rows).count() == 0
        assert read_lake_reviews(spark, lake, mixed).count() == rows.count() + 3


def test_a_load_moves_no_rows_between_tasks(spark, small):
    use_utc(spark)
    table = AppendTable(scratch_path(spark, "reviews"), schemas.REVIEWS, "timestamp_created")
    rows = model.typed_review_rows(spark, small)
    spark.sparkContext.setJobGroup("one-stage", "load")
    try:
        table.append(spark, rows, "run", "all")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(i) for i in tracker.getJobIdsForGroup("one-stage")]
    assert jobs and all(len(job.stageIds) == 1 for job in jobs)
    assert table.read(spark).exceptAll(rows).count() == 0


def test_derived_columns_are_computed_as_rows_are_written(spark, small):
    use_utc(spark)
    fact = model.review_fact(spark, small)
    table = MonthTable(scratch_path(spark, "fact"), schemas.FACT, "timestamp_created")
    table.replace_all(spark, fact.drop("unique_key"), sort_by=FACT_SORT,
                      derived={"unique_key": surrogate_key("steamid", "appid")})
    written = table.read(spark)
    assert written.columns == fact.columns and written.count() == fact.count()
    assert written.exceptAll(fact).count() == 0
