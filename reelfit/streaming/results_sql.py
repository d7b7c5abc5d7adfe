"""DuckDB batch queries equivalent to each streaming job's output once all input is processed."""

from reelfit.plans.common_sql import (
    EVENTS_CTE,
    FULL_STAGES,
    IS_VALID_RATING,
    VALID_RATINGS_CTE,
    RATING_DAY,
    REGULARIZED_STAGES,
    RMSE,
    YEAR,
    build_model_ctes,
    parsed_ratings,
    build_prediction_subquery,
    build_query,
)
from reelfit.plans.recommendations_sql import (
    MOVIE_EFFECT_SCORES,
    build_ranked_unseen_subquery,
)

INGESTED_LINES = build_query(
    parsed_ratings("rating_lines"),
    f"""SELECT line_id, file_name, user_id, movie_id, rating, ts, title, genres, {YEAR} AS year
    FROM parsed_ratings LEFT JOIN movies USING (movie_id) WHERE {IS_VALID_RATING}""",
)

LATEST_RATINGS = build_query(
    EVENTS_CTE,
    """SELECT user_id, movie_id, event_id, rating, ts FROM used_events
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1""",
)

LIVE_MOVIE_EFFECTS = build_query(
    EVENTS_CTE,
    build_model_ctes("model", "used_events", {"movie_id": 4.9}),
    "SELECT movie_id, n, (SELECT mu FROM model) AS mu, effect FROM model_movie_id",
)

SCORED_EVENTS = build_query(
    VALID_RATINGS_CTE,
    EVENTS_CTE,
    build_model_ctes("model", "rated", FULL_STAGES),
    f"""SELECT event_id, user_id, movie_id, rating, prediction, rating - prediction AS error
    FROM {build_prediction_subquery("used_events", "model", FULL_STAGES)}""",
)

DAILY_ERRORS = build_query(
    VALID_RATINGS_CTE,
    EVENTS_CTE,
    build_model_ctes("model", "rated", REGULARIZED_STAGES),
    f"""SELECT {RATING_DAY} AS rating_day, count(*) AS n_events, count(prediction) AS n_scored,
           avg(rating - prediction) AS mean_error, {RMSE} AS rmse
    FROM {build_prediction_subquery("used_events", "model", REGULARIZED_STAGES)} GROUP BY rating_day""",
)

WEEKLY_GENRE_MEANS = build_query(
    EVENTS_CTE,
    """SELECT DATE '1970-01-01' + (floor(epoch(received_at) / 86400) - back)::INT AS window_start,
           genres, count(*) AS n_genre, avg(rating) AS genre_mean
    FROM used_events, range(7) days(back) GROUP BY ALL""",
)

REFRESHED_LISTS = build_query(
    VALID_RATINGS_CTE,
    EVENTS_CTE,
    build_model_ctes("model", "rated", {"movie_id": 4.9}),
    """history AS (
        SELECT user_id, movie_id, rating FROM rated SEMI JOIN used_events USING (user_id)
        UNION ALL SELECT user_id, movie_id, rating FROM used_events)""",
    """active AS (
        SELECT user_id, sum(rating - mu - coalesce(effect, 0)) / (count(*) + 4.9e0) AS effect
        FROM model, history LEFT JOIN model_movie_id USING (movie_id) GROUP BY user_id)""",
    f"SELECT * FROM {build_ranked_unseen_subquery(MOVIE_EFFECT_SCORES, 'history', 'active')} WHERE rank <= 5",
)
