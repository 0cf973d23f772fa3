"""Restarts, late files and broken input: nothing is lost, doubled or half published."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamelens import schemas
from gamelens.jobs import model
from gamelens.operators.mart import monthly_game_metrics
from gamelens.operators.staging import named_games
from gamelens.plans import pipeline
from gamelens.sinks import fs
from gamelens.sinks.lake import write_lake_reviews
from gamelens.sources.csv_files import conform


def _reviews(spark, *rows):
    """Reviews with made-up values: (steamid, created month, updated day, vote)."""
    values = []
    for steamid, month, day, vote in rows:
        known = {"steamid": steamid, "appid": 1, "voted_up": vote, "review": "made up",
                 "timestamp_created": dt.datetime(2022, month, 1, tzinfo=dt.timezone.utc),
                 "timestamp_updated": dt.datetime(2022, 12, day, tzinfo=dt.timezone.utc)}
        values.append(tuple(known.get(c) for c in schemas.REVIEW_COLUMNS))
    return spark.createDataFrame(values, schemas.REVIEWS)


@pytest.fixture
def named(spark, small):
    return named_games(model.staged_games(spark, small)).limit(0)


def _total(spark, wh):
    return wh.mart.read(spark).agg(F.sum("tot_reviews")).first()[0]


def test_named_batches_are_loaded_together_and_the_rest_later(spark, tmp_path):
    wh = pipeline.Warehouse(str(tmp_path))
    rows = _reviews(spark, *[(steamid, 1, 1, True) for steamid in range(4)])
    write_lake_reviews(rows.withColumn("source_file", F.format_string("%d.csv", "steamid")), wh.review_lake)

    def load(**only):
        records = pipeline.load_reviews_table(spark, wh.review_lake, wh.reviews, "load", **only)
        return [[name for name, _ in record["batches"]] for record in records]

    assert load(only={"0.csv", "2.csv"}) == [["0.csv", "2.csv"]]
    assert load() == [["1.csv", "3.csv"]]
    assert wh.reviews.total_rows(spark) == 4


def test_month_table_writes_few_files(spark, small, tmp_path):
    wh = pipeline.Warehouse(str(tmp_path))
    wh.fact.replace_all(spark, model.review_fact(spark, small), sort_by=pipeline.FACT_SORT)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = fs.data_files(spark, wh.fact.root, ".parquet")
    assert len(files) <= tasks + len(wh.fact.months(spark))


def test_commit_files_appear_whole_and_once(spark, tmp_path):
    path = f"{tmp_path}/commits/v1.json"
    fs.write_new_text(spark, path, "{}")
    with pytest.raises(Exception, match="exist"):
        fs.write_new_text(spark, path, "[]")
    assert fs.read_text(spark, path) == "{}"


@pytest.mark.parametrize(("text", "value"), [("3.0", 3), ("-7", -7), ("3.0000001", None),
                                            ("+03", 3), (" 5 ", 5), ("3.", 3), ("3.5", None),
                                            ("9223372036854775807", 9223372036854775807)])
def test_integers_with_any_fraction_fail(spark, text, value):
    schema = schemas.REVIEWS["steamid"]
    frame = spark.createDataFrame([(text,)], "steamid string")
    typed = conform(frame, StructType([schema]))
    if value is None:
        with pytest.raises(Exception, match="not an integer"):
            typed.collect()
    else:
        assert typed.first()[0] == value
