"""The warehouse models stated as plain SQL (DuckDB dialect) over the landed tables.

These are an independent statement of what the Spark jobs compute, written the way the
models read: ranking windows for deduplication, a left join for the fact and distinct
counts for the mart. Tests run them on DuckDB over the same Parquet tables and compare.
Each query's own SQL constant sits next to its job and is composed from these parts.
"""

from __future__ import annotations

# Missing-value tokens as a SQL list (the same values as gamelens.functions.NULL_TOKENS).
NULL_TOKEN_LIST = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
                   "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', "
                   "'null'")


def null_if_token_sql(col: str) -> str:
    return f"CASE WHEN {col} IN ({NULL_TOKEN_LIST}) THEN NULL ELSE {col} END"


def clean_text_sql(col: str) -> str:
    return f"regexp_replace({null_if_token_sql(col)}, '[^\\p{{L}}\\p{{N}}_]', ' ', 'g')"


def epoch_sql(col: str) -> str:
    return f"make_timestamp(CAST({col} AS BIGINT) * 1000000)"


def release_date_sql(col: str) -> str:
    """Midnight of the date in an accepted layout, else NULL."""
    iso = "'^([0-9]{4})-([0-9]{2})-([0-9]{2})$'"
    slash = "'^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$'"
    named = ("'^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
             "([0-9]{1,2}), ([0-9]{4})$'")
    months = ("['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']")

    def g(p: str, i: int) -> str:
        return f"CAST(regexp_extract({col}, {p}, {i}) AS INTEGER)"

    return (f"CAST(CASE "
            f"WHEN regexp_matches({col}, {iso}) THEN try(make_date({g(iso, 1)}, {g(iso, 2)}, "
            f"{g(iso, 3)})) "
            f"WHEN regexp_matches({col}, {slash}) THEN try(make_date({g(slash, 1)}, "
            f"{g(slash, 2)}, {g(slash, 3)})) "
            f"WHEN regexp_matches({col}, {named}) THEN try(make_date({g(named, 3)}, "
            f"list_position({months}, regexp_extract({col}, {named}, 1)), {g(named, 2)})) "
            f"END AS TIMESTAMP)")


def release_readable_sql(col: str) -> str:
    return f"({col} IS NULL OR {col} = '' OR {release_date_sql(col)} IS NOT NULL)"


REVIEW_BODY = ("steamid, appid, voted_up, votes_up, votes_funny, weighted_vote_score, "
               "playtime_forever, playtime_at_review, num_games_owned, num_reviews")
REVIEW_COLUMNS = REVIEW_BODY + ", review, timestamp_created, timestamp_updated"
GAME_COLUMNS = ("appid, name, short_description, developer, publisher, genre, tags, "
                "categories, languages, release_date")

_REVIEW_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "timestamp_updated", "timestamp_created", "voted_up", "votes_up", "votes_funny",
    "weighted_vote_score", "playtime_forever", "playtime_at_review", "num_games_owned",
    "num_reviews", "review"))
GAME_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "name", "short_description", "developer", "publisher", "genre", "tags", "categories",
    "languages", "release_date"))

TYPED_REVIEWS = f"""typed_reviews AS (
  SELECT {REVIEW_BODY}, {clean_text_sql('review')} AS review,
         {epoch_sql('unix_timestamp_created')} AS timestamp_created,
         {epoch_sql('unix_timestamp_updated')} AS timestamp_updated
  FROM review_rows)"""

STAGED_REVIEWS = f"""staged_reviews AS (
  SELECT {REVIEW_COLUMNS}, CAST(1 AS BIGINT) AS rn FROM typed_reviews
  QUALIFY row_number() OVER (PARTITION BY steamid, appid ORDER BY {_REVIEW_ORDER}) = 1)"""


def _typed_games(name: str, extra: str) -> str:
    return f"""{name} AS (
  SELECT {extra}appid,
         {null_if_token_sql('name')} AS name,
         {null_if_token_sql('short_description')} AS short_description,
         {null_if_token_sql('developer')} AS developer,
         {null_if_token_sql('publisher')} AS publisher,
         {null_if_token_sql('genre')} AS genre,
         {null_if_token_sql('CAST(to_json(tags) AS VARCHAR)')} AS tags,
         {null_if_token_sql('CAST(to_json(categories) AS VARCHAR)')} AS categories,
         {null_if_token_sql('languages')} AS languages,
         {release_date_sql('release_date')} AS release_date
  FROM game_records)"""


TYPED_GAMES = _typed_games("typed_games", "")
TYPED_GAMES_BY_CRAWL = _typed_games("typed_games_by_crawl", "catalog_file, ")

# Each crawl's resolved row per non-NULL appid, with the crawl's first landing time.
CRAWL_ROWS = f"""crawl_rows AS (
  SELECT t.*, c.landed_at
  FROM typed_games_by_crawl t
  JOIN (SELECT file_name AS catalog_file, min(landed_at) AS landed_at FROM landing_files
        WHERE kind = 'games' GROUP BY file_name) c USING (catalog_file)
  WHERE t.appid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY appid, catalog_file ORDER BY {GAME_ORDER_SQL}) = 1)"""

STAGED_GAMES = f"""staged_games AS (
  SELECT {GAME_COLUMNS}, CAST(1 AS BIGINT) AS rn FROM typed_games
  QUALIFY row_number() OVER (PARTITION BY appid ORDER BY {GAME_ORDER_SQL}) = 1)"""

NAMED_GAMES = f"""named_games AS (
  SELECT {GAME_COLUMNS} FROM staged_games WHERE name IS NOT NULL)"""

REVIEW_FACT = """review_fact AS (
  SELECT md5(coalesce(CAST(r.steamid AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(CAST(r.appid AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS unique_key,
         r.steamid, r.appid, g.name AS game_name, g.genre AS game_genre,
         g.release_date AS game_release_date, r.voted_up AS recommended, r.votes_up,
         r.votes_funny, r.weighted_vote_score, r.playtime_forever, r.playtime_at_review,
         r.num_games_owned, r.num_reviews, r.review, r.timestamp_created, r.timestamp_updated
  FROM staged_reviews r LEFT JOIN named_games g ON r.appid = g.appid)"""

# The fact holds each review once, so every row is one review and sums of flags count reviews.
MART = """votes AS (
  SELECT game_name, game_genre, date_trunc('month', timestamp_created) AS created_at,
         coalesce(recommended, FALSE)::INT AS good, coalesce(NOT recommended, FALSE)::INT AS bad,
         (game_genre = 'Free to Play')::INT AS free, (game_genre = 'Early Access')::INT AS early
  FROM review_fact),
mart AS (
  SELECT game_name, game_genre, created_at, count(*) AS tot_reviews,
         sum(good)::BIGINT AS tot_good_recommendations,
         sum(bad)::BIGINT AS tot_bad_recommendations,
         avg(good) AS good_reviews_ratio, avg(bad) AS bad_reviews_ratio,
         coalesce(sum(good * free), 0)::BIGINT AS tot_free_games_recommended,
         coalesce(sum(good * early), 0)::BIGINT AS tot_early_access_games_recommended
  FROM votes GROUP BY ALL)"""

GAME_TOTALS = """game_totals AS (
  SELECT game_name, CAST(sum(tot_reviews) AS BIGINT) AS reviews,
         CAST(sum(tot_good_recommendations) AS BIGINT) AS good,
         CAST(sum(tot_bad_recommendations) AS BIGINT) AS bad,
         CAST(sum(tot_free_games_recommended) AS BIGINT) AS free_good,
         CAST(sum(tot_early_access_games_recommended) AS BIGINT) AS early_good
  FROM mart WHERE game_name IS NOT NULL GROUP BY game_name)"""

# Each part with the parts it reads, in dependency order.
_PARTS = {
    "typed_reviews": (TYPED_REVIEWS, ()),
    "staged_reviews": (STAGED_REVIEWS, ("typed_reviews",)),
    "typed_games": (TYPED_GAMES, ()),
    "typed_games_by_crawl": (TYPED_GAMES_BY_CRAWL, ()),
    "crawl_rows": (CRAWL_ROWS, ("typed_games_by_crawl",)),
    "staged_games": (STAGED_GAMES, ("typed_games",)),
    "named_games": (NAMED_GAMES, ("staged_games",)),
    "review_fact": (REVIEW_FACT, ("staged_reviews", "named_games")),
    "mart": (MART, ("review_fact",)),
    "game_totals": (GAME_TOTALS, ("mart",)),
}


def with_parts(*needed: str, select: str) -> str:
    """`WITH <needed parts and their inputs> <select>` as one statement."""
    order: list[str] = []

    def visit(name: str) -> None:
        for dep in _PARTS[name][1]:
            visit(dep)
        if name not in order:
            order.append(name)

    for name in needed:
        visit(name)
    return "WITH " + ",\n".join(_PARTS[n][0] for n in order) + "\n" + select
