"""DuckDB SQL reference query for the first trial: candidate vs. the historical ratings model."""

from reelfit.plans.common_sql import (
    EVENTS_CTE,
    FULL_STAGES,
    VALID_RATINGS_CTE,
    build_model_ctes,
    build_prediction_subquery,
    build_query,
    union_all,
)

_HELD_ERRORS = union_all(
    f"""SELECT '{name}' AS model, (SELECT n FROM {name}_fit) AS n_fit, event_id,
           rating - prediction AS error
    FROM {build_prediction_subquery("held", f"{name}_fit", FULL_STAGES)}"""
    for name in ("current", "candidate")
)

MODEL_COMPARISON = build_query(
    VALID_RATINGS_CTE,
    EVENTS_CTE,
    """held AS (
        FROM used_events
        QUALIFY row_number() OVER (ORDER BY received_at, event_id)
                > count(*) OVER () - (count(*) OVER () + 9) // 10)""",
    """grown AS (
        SELECT user_id, movie_id, rating, year, genres FROM rated
        UNION ALL
        SELECT user_id, movie_id, rating, year, genres
        FROM used_events ANTI JOIN held USING (event_id))""",
    build_model_ctes("current_fit", "rated", FULL_STAGES),
    build_model_ctes("candidate_fit", "grown", FULL_STAGES),
    f"""errors AS (
        SELECT *, count(error) OVER (PARTITION BY event_id) = 2 AS compared
        FROM ({_HELD_ERRORS}))""",
    """SELECT model, n_fit, count(*) AS n_held, count(error) AS n_covered,
           count(*) FILTER (compared) AS n_compared,
           sqrt(avg(error ** 2) FILTER (compared)) AS rmse,
           row_number() OVER (ORDER BY round(rmse, 9), model = 'candidate') = 1 AS serving
    FROM errors GROUP BY model, n_fit""",
)
