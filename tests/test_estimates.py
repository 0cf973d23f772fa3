"""Sketch-based estimates stay within their error bounds; the mart laws hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gamelens.jobs import audience, checks, estimates, model
from gamelens.functions import genre_tokens
from gamelens.operators.quality import assert_invariants, mart_invariants
from gamelens.sources import tables

KEYS = ["game_name", "game_genre", "created_at"]
COUNTS = ["tot_reviews", "tot_good_recommendations", "tot_bad_recommendations",
          "tot_free_games_recommended", "tot_early_access_games_recommended"]


def _close(c, e):
    return (e == 0 and c == 0) or abs(c - e) <= max(2, 0.05 * e)


def test_approx_mart_within_bounds(spark, small):
    exact = {tuple(r[k] for k in KEYS): r for r in model.mart(spark, small).collect()}
    approx = {tuple(r[k] for k in KEYS): r
              for r in estimates.approx_monthly_metrics(spark, small).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        assert all(_close(approx[key][c], e[c]) for c in COUNTS), key


def test_approx_active_reviewers(spark, small):
    staged = model.staged_reviews(spark, small).where(F.col("timestamp_created").isNotNull())
    exact = {r[0]: r[1] for r in staged.groupBy(F.date_trunc("month", "timestamp_created"))
             .agg(F.count_distinct("steamid")).collect()}
    got = {r[0]: r[1] for r in estimates.approx_active_reviewers_by_month(spark, small)
           .collect()}
    assert got.keys() == exact.keys()
    assert all(_close(got[m], exact[m]) for m in exact)


def test_approx_top_games(spark, small):
    staged = model.staged_reviews(spark, small)
    n = staged.count()
    exact = sorted((r[1], r[0]) for r in staged.where("appid IS NOT NULL").groupBy("appid")
                   .count().collect())[::-1]
    kth = exact[min(10, len(exact)) - 1][0]
    got = estimates.approx_top_games(spark, small).collect()
    counts = dict((a, c) for c, a in exact)
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r["reviews"] - counts[r["appid"]]) <= 0.001 * n
        assert counts[r["appid"]] >= kth - 0.002 * n


def test_invariants_pass_and_detect_breaks(spark, small):
    rows = checks.mart_invariants(spark, small).collect()
    assert {r["check"] for r in rows} == {"fact_rows", "key_unique", "good_bad_total",
                                          "free_early_good"}
    assert all(r["passed"] for r in rows)
    fact = model.review_fact(spark, small)
    mart = model.mart(spark, small)
    broken = mart.withColumn("tot_good_recommendations", F.col("tot_reviews") + 1)
    with pytest.raises(AssertionError, match="good_bad_total"):
        assert_invariants(mart_invariants(spark, tables.review_rows(spark, small), fact, broken))


def test_distinct_count_path_equals_plain_counts(spark, small):
    from gamelens.operators.mart import monthly_game_metrics
    fact = model.review_fact(spark, small, model.MART_INPUT)
    fast = monthly_game_metrics(fact, keys_unique=True)
    exact = monthly_game_metrics(fact.unionByName(fact), keys_unique=False)
    assert fast.exceptAll(exact).count() == 0 and exact.exceptAll(fast).count() == 0


def test_playtime_percentiles_within_rank_error(spark, small):
    rows = (model.staged_reviews(spark, small).select("appid", "timestamp_created", "playtime_at_review")
            .dropna().collect())
    games = {}
    for appid, at, playtime in rows:
        games.setdefault(appid, []).append((12 * at.year + at.month, playtime))
    found = audience.playtime_percentiles_by_game(spark, small).collect()
    assert len(found) == len({(appid, month) for appid, own in games.items() for month, _ in own})
    for row in found:
        month = 12 * row.created_at.year + row.created_at.month
        values = [v for m, v in games[row.appid] if month - 12 < m <= month]
        assert row.reviews == len(values)
        for p, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)):
            assert v in values
            assert sum(x < v for x in values) <= (p + 0.02) * len(values)
            assert sum(x <= v for x in values) >= (p - 0.02) * len(values)


def test_genre_overlap_within_bounds(spark, small):
    fact = (model.review_fact(spark, small).select(
        F.year("timestamp_created").alias("year"), "steamid",
        F.explode(genre_tokens("game_genre")).alias("genre")).dropna())
    members = {}
    for year, steamid, genre in fact.collect():
        members.setdefault((year, genre), set()).add(steamid)
    found = audience.genre_audience_overlap(spark, small).collect()
    assert {(r.year, r.genre_a, r.genre_b) for r in found} == {
        (y, a, b) for y, a in members for z, b in members if y == z and a < b}
    for r in found:
        a, b = members[r.year, r.genre_a], members[r.year, r.genre_b]
        assert _close(r.reviewers_a, len(a)) and _close(r.reviewers_b, len(b))
        assert abs(r.shared - len(a & b)) <= max(2, 0.05 * len(a | b))
