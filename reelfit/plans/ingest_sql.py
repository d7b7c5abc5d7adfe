"""DuckDB SQL reference queries for the ingest jobs."""

from reelfit.plans.common_sql import (
    IS_VALID_RATING,
    YEAR,
    build_parsed_movies_cte,
    parsed_ratings,
    build_query,
)

_PARSED_RATINGS_CTE = parsed_ratings("rating_lines")
_INCOMING_MOVIES_CTES = f"""{build_parsed_movies_cte("movie_lines")},
delivered AS (
    SELECT movie_id, title, genres FROM parsed_movies WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1)"""
_IS_LATEST = """row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1"""

PARSED_RATING_LINES = build_query(
    _PARSED_RATINGS_CTE,
    "SELECT line_id, status, user_id, movie_id, rating, ts FROM parsed_ratings",
)

PARSED_MOVIE_LINES = build_query(
    build_parsed_movies_cte("movie_lines"),
    "SELECT line_id, movie_id, title, genres FROM parsed_movies",
)

TEXT_DELIVERY = build_query(
    _PARSED_RATINGS_CTE,
    _INCOMING_MOVIES_CTES,
    f"""SELECT line_id, user_id, movie_id, rating, ts, title, genres, {YEAR} AS year
    FROM parsed_ratings LEFT JOIN delivered USING (movie_id) WHERE {IS_VALID_RATING}""",
)

ENRICHED_RATINGS = f"""SELECT user_id, movie_id, rating, ts, title, genres, {YEAR} AS year
    FROM ratings LEFT JOIN movies USING (movie_id)"""

RELEASE_YEARS = f"SELECT movie_id, title, {YEAR} AS year FROM movies"

MERGED_CATALOG = build_query(
    _INCOMING_MOVIES_CTES,
    """SELECT movie_id,
           if(d.movie_id IS NULL, m.title, d.title) AS title,
           if(d.movie_id IS NULL, m.genres, d.genres) AS genres,
           CASE WHEN m.movie_id IS NULL THEN 'inserted'
                WHEN d.movie_id IS NULL OR (d.title = m.title AND d.genres = m.genres)
                THEN 'unchanged' ELSE 'updated' END AS action
    FROM movies m FULL JOIN delivered d USING (movie_id)""",
)

MERGED_LATEST_RATINGS = build_query(
    _PARSED_RATINGS_CTE,
    f"logged AS (SELECT * FROM ratings WHERE {IS_VALID_RATING} QUALIFY {_IS_LATEST})",
    f"""merged AS (
        FROM (FROM ratings UNION ALL SELECT user_id, movie_id, rating, ts FROM parsed_ratings)
        WHERE {IS_VALID_RATING} QUALIFY {_IS_LATEST})""",
    """SELECT m.*, CASE WHEN l.rating IS NULL THEN 'inserted'
                     WHEN m.rating = l.rating AND m.ts IS NOT DISTINCT FROM l.ts THEN 'unchanged'
                     ELSE 'updated' END AS action
    FROM merged m LEFT JOIN logged l USING (user_id, movie_id)""",
)
