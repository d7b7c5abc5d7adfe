"""DuckDB reference queries for the evaluation jobs. Each model is fitted independently."""

from itertools import product

from reelfit.plans.common_sql import (
    FULL_STAGES,
    UNREGULARIZED_STAGES,
    VALID_RATINGS_CTE,
    RATING_DAY,
    REGULARIZED_STAGES,
    RMSE,
    SPLIT_CTES,
    MODEL_VARIANTS,
    Stages,
    sample_hash_sql,
    build_model_ctes,
    build_prediction_subquery,
    build_query,
    union_all,
)

# The names of the six models on the leaderboard.
_MODEL_NAMES = (
    "Global Mean",
    "Movie Mean Model",
    "Movie Mean with User Effect Model",
    "Regularized Movie Mean and User Effects",
    "Regularized Movie Mean and User Effects, with Year Effect",
    "Regularized Movie Mean and User Effects, with Year and Genre Effects",
)

_PREDICTION_CTES = f"""{SPLIT_CTES}, {build_model_ctes("model", "dev", FULL_STAGES)},
predicted AS {build_prediction_subquery("validation", "model", FULL_STAGES)}"""

_ABLATION_STAGES = {
    ablated_key.removesuffix("_id"): {
        key: FULL_STAGES[key] for key in FULL_STAGES if key != ablated_key
    }
    for ablated_key in ("none", *FULL_STAGES)
}


def _validation_error_query(stages: Stages) -> str:
    return build_query(
        SPLIT_CTES,
        build_model_ctes("model", "dev", stages),
        f"""SELECT (SELECT n FROM model) AS n_dev, count(*) AS n_validation,
               (SELECT mu FROM model) AS mu, {RMSE} AS rmse
        FROM {build_prediction_subquery("validation", "model", stages)}""",
    )


def _build_fold_ctes(number: int) -> str:
    """Build the training, holdout and model CTEs for one cross-validation fold.

    Models 1-3 use the leading stages of the unregularized model (``plain``), and models 4-6
    those of the regularized model (``shrunk``).
    """
    return f"""rest{number} AS (FROM folded WHERE fold <> {number}),
    held{number} AS (
        FROM folded WHERE fold = {number}
        AND user_id IN (SELECT user_id FROM rest{number})
        AND movie_id IN (SELECT movie_id FROM rest{number})),
    {build_model_ctes(f"plain{number}", f"rest{number}", UNREGULARIZED_STAGES)},
    {build_model_ctes(f"shrunk{number}", f"rest{number}", FULL_STAGES)}"""


def _fold_error_query(number: int, model_no: int) -> str:
    model = f"plain{number}" if model_no <= 3 else f"shrunk{number}"
    return f"""SELECT {number}::BIGINT AS fold, {model_no}::BIGINT AS model_no,
           (SELECT n FROM {model}) AS n_fit, count(*) AS n_eval, {RMSE} AS rmse
    FROM {build_prediction_subquery(f"held{number}", model, MODEL_VARIANTS[model_no])}"""


LEADERBOARD = build_query(
    SPLIT_CTES,
    *(
        build_model_ctes(f"model{model_no}", "train", stages)
        for model_no, stages in MODEL_VARIANTS.items()
    ),
    union_all(
        f"""SELECT {model_no}::BIGINT AS model_no, '{method}' AS method, {RMSE} AS rmse
        FROM {build_prediction_subquery("test", f"model{model_no}", stages)}"""
        for (model_no, stages), method in zip(MODEL_VARIANTS.items(), _MODEL_NAMES)
    ),
)

_SQUARED_ERRORS_BY_USER = union_all(
    f"""SELECT {model_no}::BIGINT AS model_no, user_id, count(*) AS n,
           sum((rating - prediction) ** 2) AS squares
    FROM {build_prediction_subquery("test", f"model{model_no}", stages)} GROUP BY user_id"""
    for model_no, stages in MODEL_VARIANTS.items()
)

MODEL_STAGE_GAINS = build_query(
    SPLIT_CTES,
    *(
        build_model_ctes(f"model{model_no}", "train", stages)
        for model_no, stages in MODEL_VARIANTS.items()
    ),
    f"""gains AS (
        SELECT *, lag(squares) OVER (PARTITION BY user_id ORDER BY model_no) - squares AS gain
        FROM ({_SQUARED_ERRORS_BY_USER}))""",
    """SELECT model_no, sum(n)::BIGINT AS n_test, mse_gain,
           sqrt(count(*) * var_samp(gain - n * mse_gain)) / sum(n) AS standard_error
    FROM gains JOIN (SELECT model_no, sum(gain) / sum(n) AS mse_gain FROM gains GROUP BY model_no)
         USING (model_no)
    WHERE model_no > 1 GROUP BY model_no, mse_gain""",
)

ABLATION_ERRORS = build_query(
    SPLIT_CTES,
    *(
        build_model_ctes(f"no_{name}", "train", stages)
        for name, stages in _ABLATION_STAGES.items()
    ),
    union_all(
        f"SELECT '{name}' AS left_out, {RMSE} AS rmse FROM {build_prediction_subquery('test', f'no_{name}', stages)}"
        for name, stages in _ABLATION_STAGES.items()
    ),
)

CROSS_VALIDATION_ERRORS = build_query(
    SPLIT_CTES,
    f"folded AS MATERIALIZED (SELECT *, ('0x' || {sample_hash_sql(1974)}[:8])::BIGINT % 5 AS fold FROM dev)",
    *map(_build_fold_ctes, range(5)),
    union_all(
        _fold_error_query(*fold_and_model)
        for fold_and_model in product(range(5), MODEL_VARIANTS)
    ),
)

YEARLY_BACKTEST = build_query(
    VALID_RATINGS_CTE,
    f"dated AS (SELECT *, year({RATING_DAY}) AS rating_year FROM rated WHERE rating_year > 0)",
    """past AS MATERIALIZED (
        SELECT y.rating_year, user_id, movie_id, rating
        FROM (SELECT DISTINCT rating_year FROM dated) y
        JOIN dated ON dated.rating_year < y.rating_year)""",
    "means AS (SELECT rating_year, count(*) AS n_fit, avg(rating) AS mu FROM past GROUP BY ALL)",
    """films AS (
        SELECT rating_year, movie_id, sum(rating - mu) / (count(*) + 4.9e0) AS movie_effect
        FROM past JOIN means USING (rating_year) GROUP BY ALL)""",
    """users AS (
        SELECT rating_year, user_id,
               sum(rating - mu - movie_effect) / (count(*) + 4.9e0) AS user_effect
        FROM past JOIN means USING (rating_year) JOIN films USING (rating_year, movie_id)
        GROUP BY ALL)""",
    f"""SELECT rating_year, coalesce(max(n_fit), 0) AS n_fit, count(*) AS n_rows,
           count(prediction) AS n_scored, {RMSE} AS rmse
    FROM (
        SELECT *, mu + movie_effect + user_effect AS prediction
        FROM dated LEFT JOIN means USING (rating_year)
        LEFT JOIN films USING (rating_year, movie_id) LEFT JOIN users USING (rating_year, user_id))
    GROUP BY rating_year""",
)

ERRORS_BY_SUPPORT = build_query(
    SPLIT_CTES,
    build_model_ctes("plain", "train", UNREGULARIZED_STAGES),
    build_model_ctes("shrunk", "train", REGULARIZED_STAGES),
    f"""once AS (
        SELECT user_id, movie_id, rating, rating - prediction AS plain_error
        FROM {build_prediction_subquery("test", "plain", UNREGULARIZED_STAGES)})""",
    union_all(
        f"""SELECT '{entity}' AS side, (2 ** floor(log2(n + 0.5)))::BIGINT AS support, count(*) AS n,
               sqrt(avg(plain_error ** 2)) AS rmse_plain, {RMSE} AS rmse_regularized
        FROM {build_prediction_subquery("once", "shrunk", REGULARIZED_STAGES)} JOIN plain_{entity}_id USING ({entity}_id)
        GROUP BY support"""
        for entity in ("movie", "user")
    ),
)

FULL_MODEL_VALIDATION = _validation_error_query(FULL_STAGES)

MOVIE_USER_VALIDATION = _validation_error_query(REGULARIZED_STAGES)

VALIDATION_PREDICTIONS = build_query(
    _PREDICTION_CTES,
    """SELECT user_id, movie_id, rating, ts, movie_id_effect AS movie_effect,
           user_id_effect AS user_effect, year_effect, genres_effect AS genre_effect, prediction
    FROM predicted""",
)

ERRORS_BY_SEGMENT = build_query(
    _PREDICTION_CTES,
    union_all(
        f"""SELECT '{dimension}' AS dimension, {dimension} AS segment, count(*) AS n,
               avg(rating - prediction) AS mean_error, {RMSE} AS rmse
        FROM predicted GROUP BY {dimension}""" for dimension in ("year", "genres")
    ),
)

CALIBRATION = build_query(
    _PREDICTION_CTES,
    """SELECT floor(4 * level)::BIGINT AS bin, bin / 4 AS lower_edge, count(*) AS n,
           avg(prediction) AS mean_prediction, avg(rating) AS mean_rating,
           count(*) FILTER (level < 0.5 OR level > 5) AS n_off_scale
    FROM (SELECT *, round(prediction, 9) AS level FROM predicted) GROUP BY bin""",
)
