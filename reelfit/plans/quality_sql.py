"""DuckDB SQL reference queries for the data quality jobs."""

from reelfit.plans.common_sql import IS_VALID_RATING, YEAR, union_all

_QUALITY_CHECK_SOURCES = {
    "all": "ratings",
    "null_rating": "ratings WHERE rating IS NULL",
    "null_ts": "ratings WHERE ts IS NULL",
    "off_scale": f"ratings WHERE isnan(rating) OR NOT ({IS_VALID_RATING})",
    "off_step": f"ratings WHERE {IS_VALID_RATING} AND rating * 2 <> floor(rating * 2)",
    "repeated_row": "(FROM ratings EXCEPT ALL SELECT DISTINCT * FROM ratings)",
    "repeated_pair": """(
        FROM ratings QUALIFY row_number() OVER (PARTITION BY user_id, movie_id) > 1)""",
    "unlisted_movie": "ratings ANTI JOIN movies USING (movie_id)",
    "no_year": f"ratings JOIN movies USING (movie_id) WHERE {YEAR} IS NULL",
}

RATING_QUALITY_COUNTS = union_all(
    f"SELECT '{name}' AS check_name, count(*) AS n_rows FROM {source}"
    for name, source in _QUALITY_CHECK_SOURCES.items()
)

CATALOG_MISMATCHES = """
    SELECT movie_id, 'unlisted' AS problem, count(*) AS n_ratings, NULL::VARCHAR AS title
    FROM ratings ANTI JOIN movies USING (movie_id) GROUP BY movie_id
    UNION ALL
    SELECT movie_id, 'unrated', 0, title FROM movies ANTI JOIN ratings USING (movie_id)"""
