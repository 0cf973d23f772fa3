"""The edge-case fixture end to end: landed CSV and keyed JSON files to the mart and answers.

The reviews and games below are made up for the test; each row pins one rule (see the
comments in the expected mart).
"""

from __future__ import annotations

import datetime as dt

import pytest

from gamelens.operators import reports
from gamelens.operators.fact import build_review_fact
from gamelens.operators.mart import monthly_game_metrics
from gamelens.operators.staging import named_games, stage_games, stage_reviews
from gamelens.operators.typing import typed_games, typed_reviews
from gamelens.session import use_utc
from gamelens.sources.csv_files import read_landing_reviews
from gamelens.sources.keyed_json import read_keyed_json

REVIEWS_CSV = '''steamid,appid,voted_up,votes_up,votes_funny,weighted_vote_score,playtime_forever,playtime_at_review,num_games_owned,num_reviews,review,unix_timestamp_created,unix_timestamp_updated
76561198000000001,10,True,3,0,0.5,120,60,12,6,Great game!!! 10/10,1610668800,1610668800
76561198000000001,10,False,4,0,0.5,130,60,12,6,"changed, my ""mind""",1610668800,1610755200
76561198000000002,10,True,0,0,0.0,5,5,1,3,café 好玩 игра,1612137599,1612137599
76561198000000002,10,True,0,0,0.0,5,5,1,3,café 好玩 игра,1612137599,1612137599
76561198000000003,10,True,1,4294967295,0.25,9,9,2,2,"line1
line2",1612137600,1612137600
76561198000000001,60,True,0,0,0.0,1,1,12,6,a_b ½,1610668800,1610668800
76561198000000001,20,True,0,0,0.0,1,1,12,6,ok👍,1610668800,1610668800
76561198000000002,20,False,0,0,0.0,1,1,1,3,!!!,1610668800,1610668800
76561198000000003,20,,0,0,0.0,1,,2,2,,1610668800,1610668800
76561198000000001,30,True,0,0,0.0,1,1,12,6,N/A,1612137600,1612137600
76561198000000002,30,True,0,0,0.0,1,1,1,3,a year later,1643673600,1643673600
76561198000000001,40,True,0,0,0.0,1,1,12,6,early,1612137600,1612137600
76561198000000001,50,True,0,0,0.0,1,1,12,6,nameless game,1610668800,1610668800
76561198000000001,99,False,0,0,0.0,1,1,12,6,orphan,1610668800,1610668800
,80,True,0,0,0.0,1,1,0,0,null user old,,1610668800
,80,False,0,0,0.0,1,1,0,0,null user new,,1610755200
'''

GAMES_JSON = '''{
  "10": {"appid": 10, "name": "Alpha", "short_description": "A shooter", "developer": "D",
         "publisher": "P", "genre": "Action", "tags": [{"tag": "FPS", "votes": 7}],
         "categories": ["Multi-player"], "languages": "English, French",
         "platforms": {"windows": false, "mac": false, "linux": true},
         "release_date": "2000/11/1"},
  "20": {"appid": 20, "name": "Beta", "genre": "Free to Play", "tags": [],
         "release_date": "2013/07/9"},
  "30": {"appid": 30, "name": "Gamma", "genre": "Action, Free to Play",
         "release_date": "2015-03-20"},
  "40": {"appid": 40, "name": "Delta", "genre": "Early Access", "release_date": ""},
  "50": {"appid": 50, "name": "", "genre": "Indie", "release_date": "2018/01/1"},
  "60": {"appid": 60, "name": "Alpha", "genre": "Action", "release_date": "May 5, 2010"},
  "70": {"appid": 70, "name": "Unreviewed", "genre": "Puzzle", "release_date": "2019/06/30"},
  "80": {"appid": 80, "name": "Epsilon", "genre": null, "release_date": null}
}'''


def _ts(*parts):
    return dt.datetime(*parts)


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    use_utc(spark)
    landing = tmp_path_factory.mktemp("landing")
    (landing / "reviews_00000.csv").write_text(REVIEWS_CSV, encoding="utf-8")
    (landing / "games_2022_11.json").write_text(GAMES_JSON, encoding="utf-8")
    (landing / "notes.txt").write_text("not a review file", encoding="utf-8")
    raw = read_landing_reviews(spark, str(landing))
    entries = read_keyed_json(spark, str(landing / "games_2022_11.json"))
    reviews = stage_reviews(typed_reviews(raw), with_rn=False)
    games = stage_games(typed_games(entries), with_rn=False)
    fact = build_review_fact(reviews, named_games(games))
    assert fact.count() == 13
    assert fact.select("unique_key").distinct().count() == 13
    assert games.count() == 8 and named_games(games).count() == 7
    return monthly_game_metrics(fact).cache()


def test_mart_rows(mart):
    got = {(r.game_name, r.game_genre, r.created_at): (
        r.tot_reviews, r.tot_good_recommendations, r.tot_bad_recommendations,
        r.tot_free_games_recommended, r.tot_early_access_games_recommended)
        for r in mart.collect()}
    assert got == {
        # latest duplicate wins; appids 10 and 60 merge; 23:59:59 stays in January
        ("Alpha", "Action", _ts(2021, 1, 1)): (3, 2, 1, 0, 0),
        # 00:00:00 starts February
        ("Alpha", "Action", _ts(2021, 2, 1)): (1, 1, 0, 0, 0),
        # a NULL vote counts in the total only
        ("Beta", "Free to Play", _ts(2021, 1, 1)): (3, 1, 1, 1, 0),
        # genre match is whole-string; a month includes its year
        ("Gamma", "Action, Free to Play", _ts(2021, 2, 1)): (1, 1, 0, 0, 0),
        ("Gamma", "Action, Free to Play", _ts(2022, 2, 1)): (1, 1, 0, 0, 0),
        ("Delta", "Early Access", _ts(2021, 2, 1)): (1, 1, 0, 0, 1),
        # NULL keys deduplicate together; a NULL month is a group
        ("Epsilon", None, None): (1, 0, 1, 0, 0),
        # orphan and nameless-game reviews pool
        (None, None, _ts(2021, 1, 1)): (2, 1, 1, 0, 0),
    }
    ratios = {(r.game_name, r.created_at): r.good_reviews_ratio for r in mart.collect()}
    assert ratios[("Alpha", _ts(2021, 1, 1))] == pytest.approx(2 / 3)


def test_answers(mart):
    q1 = reports.overall_sentiment(mart).first()
    assert tuple(q1) == (13, 8, 4, 5, 3)
    q2 = reports.most_active_month(mart).first()
    assert tuple(q2) == (_ts(2021, 1, 1), 8)
    q3 = [(r.game_name, r.good, r.bad) for r in reports.top_games_good_reviews(mart).collect()]
    assert q3 == [("Alpha", 3, 1), ("Gamma", 2, 0), ("Beta", 1, 1), ("Delta", 1, 0),
                  ("Epsilon", 0, 1)]
    q4 = [(r.game_name, r.good) for r in reports.top_free_games(mart).collect()]
    assert q4 == [("Beta", 1)]
