"""Scalar rules: missing-value tokens, text cleaning, release dates, keys, lake timestamps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gamelens.functions import (clean_text, null_if_token, parse_lake_timestamp,
                                parse_release_date, release_date_readable, surrogate_key)
from gamelens.session import use_utc


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens(spark):
    tokens = ["", "#N/A", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null", "<NA>", "-nan"]
    kept = ["   ", "None", " N/A", "N/A!", "na"]
    assert _one(spark, tokens + [None], null_if_token) == [None] * (len(tokens) + 1)
    assert _one(spark, kept, null_if_token) == kept


def test_clean_text(spark):
    cases = {"Great game!!! 10/10": "Great game    10 10", "café 好玩 игра": "café 好玩 игра",
             "a_b ½": "a_b ½", "ok👍": "ok ", "a\r\nb": "a  b", "!!!": "   ", "N/A": None,
             "line1\nline2": "line1 line2"}
    got = _one(spark, list(cases), clean_text)
    assert got == list(cases.values())
    assert _one(spark, [v for v in cases.values() if v], clean_text) == [
        v for v in cases.values() if v]


def test_release_dates(spark):
    use_utc(spark)
    cases = {"2013/07/9": dt.datetime(2013, 7, 9), "May 5, 2010": dt.datetime(2010, 5, 5),
             "2019-06-30": dt.datetime(2019, 6, 30), "2019/6/3": dt.datetime(2019, 6, 3),
             "Coming soon": None, "TBA": None, "Q3 2023": None, "31/02/2021": None,
             "2021/02/31": None, "2019-6-3": None, "may 5, 2010": None, "": None}
    got = _one(spark, list(cases), lambda c: parse_release_date(c, on_error="null"))
    assert got == list(cases.values())
    readable = _one(spark, list(cases) + [None], release_date_readable)
    assert readable == [v is not None for v in cases.values()][:-1] + [True, True]


def test_release_date_fails_by_default(spark):
    df = spark.createDataFrame([("Coming soon",)], "v string")
    with pytest.raises(Exception, match="unreadable release date"):
        df.select(parse_release_date("v")).collect()


def test_surrogate_key(spark):
    df = spark.createDataFrame([(76561198000000001, 60), (None, 1), (1, None)],
                               "s long, a long")
    keys = [r[0] for r in df.select(surrogate_key("s", "a")).collect()]
    assert keys[0] == "f48c971a0af12d5a774f9928cdb7693b"
    assert keys[1] != keys[2]


def test_lake_timestamp(spark):
    use_utc(spark)
    got = _one(spark, ["2021-01-31 23:59:59+00:00", "", None], parse_lake_timestamp)
    assert got == [dt.datetime(2021, 1, 31, 23, 59, 59), None, None]
