"""DuckDB reference queries for the archive jobs.

SQL cannot open zip files, so these queries read from an ``archive_lines`` table with the
columns ``archive_id, member, line_no, line``.
"""

from reelfit.plans.common_sql import (
    FULL_STAGES,
    IS_VALID_RATING,
    RMSE,
    MODEL_VARIANTS,
    YEAR,
    build_model_ctes,
    build_split_ctes,
    build_parsed_movies_cte,
    parsed_ratings,
    build_prediction_subquery,
    build_query,
    union_all,
)

_MEMBER_LINES = "(FROM archive_lines WHERE string_split(member, '/')[-1] = '{}')"

ARCHIVE_SPLIT_CTES = f"""{parsed_ratings(_MEMBER_LINES.format("ratings.dat"))},
{build_parsed_movies_cte(_MEMBER_LINES.format("movies.dat"))},
catalogs AS (
    FROM parsed_movies QUALIFY row_number() OVER (
        PARTITION BY archive_id, movie_id ORDER BY member DESC, line_no DESC) = 1),
rated AS MATERIALIZED (
    SELECT archive_id, user_id, movie_id, rating, ts, title, genres, {YEAR} AS year
    FROM parsed_ratings LEFT JOIN catalogs USING (archive_id, movie_id) WHERE {IS_VALID_RATING}),
{build_split_ctes(last_order="rating, archive_id")}"""


def _error_query(split_name: str, model_no: int, model: str) -> str:
    return f"""SELECT '{split_name}' AS evaluated_on, {model_no}::BIGINT AS model_no,
           (SELECT n FROM {model}) AS n_fit, count(*) AS n_eval, {RMSE} AS rmse
    FROM {build_prediction_subquery(split_name, model, MODEL_VARIANTS[model_no])}"""


ARCHIVE_HOLDOUT = build_query(
    ARCHIVE_SPLIT_CTES,
    """SELECT * EXCLUDE (year), 'dev' AS split FROM dev
    UNION ALL SELECT * EXCLUDE (year), 'validation' FROM validation""",
)

STUDY_ERRORS = build_query(
    ARCHIVE_SPLIT_CTES,
    *(
        build_model_ctes(f"model{model_no}", "train", stages)
        for model_no, stages in MODEL_VARIANTS.items()
    ),
    build_model_ctes("refitted", "dev", FULL_STAGES),
    union_all(
        [
            *(
                _error_query("test", model_no, f"model{model_no}")
                for model_no in MODEL_VARIANTS
            ),
            _error_query("validation", 6, "refitted"),
        ]
    ),
)
