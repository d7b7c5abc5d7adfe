"""DuckDB reference queries for the tuning jobs. Each grid point is fitted from row-level data."""

from reelfit.plans.common_sql import (
    FULL_STAGES,
    REGULARIZED_STAGES,
    RMSE,
    SPLIT_CTES,
    YEAR_STAGES,
    Stages,
    build_model_ctes,
    build_prediction_subquery,
    build_query,
)

_SHARED_GRID_CTE = """grid AS (
    SELECT grid_id, grid_id / 10 AS movie_penalty, grid_id / 10 AS user_penalty
    FROM range(101) points(grid_id))"""

_TWO_STAGE_CURVE_CTES = f"""{build_model_ctes("flat", "train", {})},
films AS MATERIALIZED (
    SELECT grid_id, movie_id, sum(rating - mu) / (count(*) + movie_penalty) AS movie_effect
    FROM train, flat, grid GROUP BY grid_id, movie_penalty, movie_id),
users AS MATERIALIZED (
    SELECT grid_id, user_id,
           sum(rating - mu - movie_effect) / (count(*) + user_penalty) AS user_effect
    FROM flat, train JOIN films USING (movie_id) JOIN grid USING (grid_id)
    GROUP BY grid_id, user_penalty, user_id),
two_stage_curve AS (
    SELECT grid_id, movie_penalty, user_penalty,
           sqrt(avg((rating - mu - movie_effect - user_effect) ** 2)) AS rmse,
           row_number() OVER (ORDER BY round(rmse, 9), grid_id) = 1 AS is_best
    FROM flat, test JOIN films USING (movie_id) JOIN users USING (grid_id, user_id)
    JOIN grid USING (grid_id)
    GROUP BY grid_id, movie_penalty, user_penalty)"""

_BEST_SHARED_PENALTY = "(SELECT movie_penalty FROM two_stage_curve WHERE is_best)"
_BEST_GENRE_PENALTY = "(SELECT penalty FROM last_stage_curve WHERE is_best)"
_TUNED_STAGES = {
    "movie_id": _BEST_SHARED_PENALTY,
    "user_id": _BEST_SHARED_PENALTY,
    "year": 0,
}


def _build_last_stage_curve_ctes(
    prior_stages: Stages, key: str, n_points: int, penalty_expr: str
) -> str:
    return f"""{build_model_ctes("earlier", "train", prior_stages)},
last_grid AS (SELECT grid_id, {penalty_expr} AS penalty FROM range({n_points}) points(grid_id)),
last_effects AS (
    SELECT grid_id, penalty, {key} AS key, sum(rating - prediction) / (count(*) + penalty) AS effect
    FROM {build_prediction_subquery("train", "earlier", prior_stages)}, last_grid
    GROUP BY grid_id, penalty, {key}),
last_stage_curve AS MATERIALIZED (
    SELECT grid_id, penalty, sqrt(avg((rating - prediction - coalesce(effect, 0)) ** 2)) AS rmse,
           row_number() OVER (ORDER BY round(rmse, 9), grid_id) = 1 AS is_best
    FROM (FROM {build_prediction_subquery("test", "earlier", prior_stages)}, last_grid)
    LEFT JOIN (SELECT grid_id AS point, key, effect FROM last_effects)
           ON grid_id = point AND {key} IS NOT DISTINCT FROM key
    GROUP BY grid_id, penalty)"""


SHARED_PENALTY_CURVE = build_query(
    SPLIT_CTES,
    _SHARED_GRID_CTE,
    _TWO_STAGE_CURVE_CTES,
    "SELECT grid_id, movie_penalty AS penalty, rmse, is_best FROM two_stage_curve",
)

SEPARATE_PENALTY_SURFACE = build_query(
    SPLIT_CTES,
    """grid AS (
        SELECT grid_id, grid_id // 11 AS movie_penalty, grid_id % 11 AS user_penalty
        FROM range(121) points(grid_id))""",
    _TWO_STAGE_CURVE_CTES,
    "SELECT movie_penalty, user_penalty, rmse, is_best FROM two_stage_curve",
)

YEAR_PENALTY_CURVE = build_query(
    SPLIT_CTES,
    _build_last_stage_curve_ctes(REGULARIZED_STAGES, "year", 101, "grid_id * 50e0"),
    "FROM last_stage_curve",
)

GENRE_PENALTY_CURVE = build_query(
    SPLIT_CTES,
    _build_last_stage_curve_ctes(YEAR_STAGES, "genres", 9, "33 + grid_id / 2"),
    "FROM last_stage_curve",
)

# Defines ``model`` (refitted with the best penalties) and ``chosen`` (those penalties and RMSEs).
TUNING_CTES = f"""{_SHARED_GRID_CTE}, {_TWO_STAGE_CURVE_CTES},
{_build_last_stage_curve_ctes(_TUNED_STAGES, "genres", 9, "33 + grid_id / 2")},
{build_model_ctes("model", "dev", {**_TUNED_STAGES, "genres": _BEST_GENRE_PENALTY})},
chosen AS (
    SELECT {_BEST_SHARED_PENALTY} AS shared_penalty, penalty AS genre_penalty, rmse AS test_rmse,
           (SELECT {RMSE} FROM {build_prediction_subquery("validation", "model", FULL_STAGES)}) AS validation_rmse
    FROM last_stage_curve WHERE is_best AND EXISTS (FROM validation))"""

TUNED_MODEL_CTES = f"{SPLIT_CTES}, {TUNING_CTES}"

TUNED_VALIDATION = build_query(TUNED_MODEL_CTES, "FROM chosen")
