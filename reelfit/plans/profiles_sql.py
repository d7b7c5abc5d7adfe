"""DuckDB SQL reference queries for the profiling jobs."""

from reelfit.plans.common_sql import (
    GENRE_LABELS_CTE,
    VALID_RATINGS_CTE,
    RATING_DAY,
    SPLIT_CTES,
    build_model_ctes,
    build_query,
)

_UNREGULARIZED_MODEL_CTES = (
    f"{VALID_RATINGS_CTE}, {build_model_ctes('plain', 'rated', {'movie_id': 0})}"
)

_RANKED_GENRES_CTES = f"""{SPLIT_CTES},
ranked AS (
    SELECT genres,
           row_number() OVER (ORDER BY round(avg(rating), 9) DESC, genres NULLS LAST) AS rank,
           avg(rating) AS genre_mean, count(*) AS n_genre
    FROM dev GROUP BY genres)"""

MOVIE_EFFECT_HISTOGRAM = build_query(
    _UNREGULARIZED_MODEL_CTES,
    """SELECT bin, (bin - 0.5e0) / 10 AS lower_edge, (bin + 0.5e0) / 10 AS upper_edge,
           count(*) AS n_movies
    FROM plain_movie_id JOIN range(-50, 51) bins(bin)
      ON effect > (bin - 0.5e0) / 10 + 1e-9 AND effect <= (bin + 0.5e0) / 10 + 1e-9
    GROUP BY bin""",
)

MOVIE_EFFECT_SUMMARY = build_query(
    _UNREGULARIZED_MODEL_CTES,
    """SELECT count(*) AS n_movies, avg(effect) AS mean_effect, stddev_samp(effect) AS sd_effect
    FROM plain_movie_id""",
)

SHRINKAGE_RANKS = build_query(
    _UNREGULARIZED_MODEL_CTES,
    build_model_ctes("shrunk", "rated", {"movie_id": 4.9}),
    """SELECT movie_id, title, p.n, p.effect AS raw_effect, s.effect AS shrunk_effect,
           row_number() OVER (ORDER BY round(p.effect, 9) DESC, movie_id) AS raw_rank,
           row_number() OVER (ORDER BY round(s.effect, 9) DESC, movie_id) AS shrunk_rank
    FROM plain_movie_id p JOIN shrunk_movie_id s USING (movie_id)
    LEFT JOIN movies USING (movie_id)""",
)

YEAR_MEANS = build_query(
    SPLIT_CTES,
    """SELECT year, avg(rating) AS year_mean,
           avg(rating) - (SELECT avg(rating) FROM train) AS res_error
    FROM dev GROUP BY year""",
)

AGE_MEANS = build_query(
    VALID_RATINGS_CTE,
    f"""SELECT year({RATING_DAY}) - year::BIGINT AS age, count(*) AS n_ratings,
           count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
           avg(rating) - (SELECT avg(rating) FROM rated) AS deviation
    FROM rated GROUP BY 1""",
)

GENRE_RANKING = build_query(_RANKED_GENRES_CTES, "FROM ranked")

GENRE_EXTREMES = build_query(
    _RANKED_GENRES_CTES,
    """SELECT * FROM (
        SELECT 'top' AS side, rank, genres, genre_mean, n_genre FROM ranked
        UNION ALL
        SELECT 'bottom', count(*) OVER () + 1 - rank, genres, genre_mean, n_genre FROM ranked)
    WHERE rank <= 5""",
)

LABEL_PROFILE = build_query(
    VALID_RATINGS_CTE,
    GENRE_LABELS_CTE,
    """SELECT label, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
           count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
           stddev_samp(rating) AS sd_rating
    FROM rated JOIN film_labels USING (movie_id) GROUP BY label""",
)

ESTABLISHED_USERS = build_query(
    VALID_RATINGS_CTE,
    """SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
           avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM rated GROUP BY user_id HAVING count(*) >= 50""",
)
