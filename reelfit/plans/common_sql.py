"""Shared CTEs and helpers for building the jobs' DuckDB queries."""

from collections.abc import Mapping

# Maps each stage's key column, in fitting order, to its penalty (a number or a subquery).
Stages = Mapping[str, float | str]

UNREGULARIZED_STAGES = {"movie_id": 0, "user_id": 0}
REGULARIZED_STAGES = {"movie_id": 4.9, "user_id": 4.9}
YEAR_STAGES = {**REGULARIZED_STAGES, "year": 0}
FULL_STAGES = {**YEAR_STAGES, "genres": 35}
MODEL_VARIANTS = dict(
    enumerate(
        [
            {},
            {"movie_id": 0},
            UNREGULARIZED_STAGES,
            REGULARIZED_STAGES,
            YEAR_STAGES,
            FULL_STAGES,
        ],
        1,
    )
)

IS_VALID_RATING = "rating BETWEEN 0.5 AND 5"
YEAR = "nullif(regexp_extract(title, '[(]([0-9]{4})[)]', 1), '')"
RATING_DAY = "CASE WHEN ts BETWEEN 1 AND 4102444799 THEN DATE '1970-01-01' + (ts // 86400)::INT END"
RMSE = "sqrt(avg((rating - prediction) ** 2))"

VALID_RATINGS_CTE = f"""rated AS MATERIALIZED (
    SELECT user_id, movie_id, rating, ts, title, genres, {YEAR} AS year
    FROM ratings LEFT JOIN movies USING (movie_id) WHERE {IS_VALID_RATING})"""

GENRE_LABELS_CTE = """film_labels AS (
    SELECT DISTINCT movie_id, trim(piece, ' ') AS label
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> '')"""

EVENTS_CTE = f"""used_events AS (
    SELECT feed.*, genres, {YEAR} AS year
    FROM (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID_RATING}) feed
    LEFT JOIN movies USING (movie_id))"""


def build_query(*parts: str) -> str:
    """Build a query from one or more CTEs followed by the final ``SELECT``."""
    *ctes, select = parts
    return "WITH " + ",\n".join(ctes) + "\n" + select


def union_all(selects) -> str:
    return "\nUNION ALL\n".join(selects)


def sample_hash_sql(seed: int) -> str:
    return f"md5('{seed}:' || user_id || ':' || movie_id || ':' || coalesce(ts::VARCHAR, ''))"


def build_strata_ctes(source: str) -> str:
    """Build the CTEs for ``<source>_banded``, which adds each row's rating quartile as ``band``."""
    return f"""{source}_cuts AS (
    SELECT DISTINCT cut
    FROM (SELECT unnest(quantile_cont(rating, [0.25, 0.5, 0.75])) AS cut FROM {source})
    WHERE cut > (SELECT min(rating) FROM {source})),
{source}_banded AS (
    SELECT *, 1 + (SELECT count(*) FROM {source}_cuts WHERE cut < rating) AS band FROM {source})"""


def drawn(
    source: str, seed: int, sample_denominator: int, last_order: str = "rating"
) -> str:
    """Build the stratified sampling CTEs for ``<source>_drawn``.

    Each row gets its stratum (``band``), a sample flag (``drawn``) and its cold-start status
    relative to the unsampled rows (``missing``).
    """
    return f"""{build_strata_ctes(source)},
{source}_flagged AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY band ORDER BY {sample_hash_sql(seed)}, {last_order})
              <= (count(*) OVER (PARTITION BY band) + {sample_denominator} - 1) // {sample_denominator} AS drawn
    FROM {source}_banded),
{source}_drawn AS MATERIALIZED (
    SELECT *, ['none', 'user', 'movie', 'both'][
        1 + (user_id NOT IN (SELECT user_id FROM {source}_flagged WHERE NOT drawn))::INT
        + 2 * (movie_id NOT IN (SELECT movie_id FROM {source}_flagged WHERE NOT drawn))::INT
    ] AS missing
    FROM {source}_flagged)"""


def build_split_ctes(last_order: str = "rating") -> str:
    """Build the CTEs that split ``rated`` into ``dev``, ``validation``, ``train`` and ``test``."""
    select_from = "SELECT * EXCLUDE (band, drawn, missing) FROM"
    return f"""{drawn("rated", 1, 10, last_order)},
dev AS MATERIALIZED ({select_from} rated_drawn WHERE NOT (drawn AND missing = 'none')),
validation AS ({select_from} rated_drawn WHERE drawn AND missing = 'none'),
{drawn("dev", 1974, 5, last_order)},
train AS ({select_from} dev_drawn WHERE NOT drawn),
test AS ({select_from} dev_drawn WHERE drawn AND missing = 'none')"""


SPLIT_CTES = f"{VALID_RATINGS_CTE},\n{build_split_ctes()}"


def build_prediction_subquery(source: str, model: str, stages: Stages) -> str:
    """Build a subquery that adds ``mu``, each ``<key>_effect`` and ``prediction`` to ``source``."""
    default_effects = {"movie_id": "NULL", "user_id": "NULL", "year": 0, "genres": 0}
    effects = {
        key: f"coalesce({model}_{key}.effect, {default_effects[key]})" for key in stages
    }
    mu = f"(SELECT mu FROM {model})"
    columns = "".join(f"{effect} AS {key}_effect, " for key, effect in effects.items())
    joins = "".join(
        f" LEFT JOIN {model}_{key} ON r.{key} IS NOT DISTINCT FROM {model}_{key}.{key}"
        for key in stages
    )
    prediction = " + ".join([mu, *effects.values()])
    return f"(SELECT r.*, {mu} AS mu, {columns}{prediction} AS prediction FROM {source} r{joins})"


def build_model_ctes(model: str, source: str, stages: Stages) -> str:
    """Build the CTEs that fit an additive model on ``source``.

    ``<model>`` holds ``n, mu``, and each stage's ``<model>_<key>`` holds ``n, effect`` per key.
    """
    ctes = [
        f"{model} AS MATERIALIZED (SELECT count(*) AS n, avg(rating) AS mu FROM {source})"
    ]
    fitted_stages = {}
    for key, penalty in stages.items():
        ctes.append(f"""{model}_{key} AS MATERIALIZED (
    SELECT {key}, count(*) AS n, sum(rating - prediction) / (count(*) + {penalty}::DOUBLE) AS effect
    FROM {build_prediction_subquery(source, model, fitted_stages)} GROUP BY {key})""")
        fitted_stages[key] = penalty
    return ",\n".join(ctes)


def parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[0-9]{{1,18}} *') THEN {expr}::BIGINT END"


def parsed_ratings(source: str) -> str:
    """Build ``parsed_ratings``, which adds ``status`` and the four rating fields to raw lines."""
    return f"""parsed_ratings AS (
    SELECT * EXCLUDE (field),
           CASE WHEN status = 'ok' THEN {parse_integer_sql("field[1]")} END AS user_id,
           CASE WHEN status = 'ok' THEN {parse_integer_sql("field[2]")} END AS movie_id,
           CASE WHEN status = 'ok'
                 AND regexp_full_match(field[3], ' *-?[0-9]{{1,18}}([.][0-9]+)? *')
                THEN field[3]::DOUBLE END AS rating,
           CASE WHEN status = 'ok' THEN {parse_integer_sql("field[4]")} END AS ts
    FROM (
        SELECT *, CASE WHEN trim(line, ' ') = '' THEN 'blank'
                       WHEN len(field) <> 4 THEN 'field_count'
                       WHEN {parse_integer_sql("field[1]")} IS NULL
                         OR {parse_integer_sql("field[2]")} IS NULL THEN 'bad_id'
                       ELSE 'ok' END AS status
        FROM (SELECT *, string_split(line, '::') AS field FROM {source})))"""


def build_parsed_movies_cte(source: str) -> str:
    """Build ``parsed_movies``, which adds ``movie_id``, ``title`` and ``genres`` to raw lines."""
    return f"""parsed_movies AS (
    SELECT * EXCLUDE (field), {parse_integer_sql("field[1]")} AS movie_id,
           coalesce(field[2], '') AS title,
           coalesce(array_to_string(field[3:], '::'), '') AS genres
    FROM (SELECT *, string_split(line, '::') AS field FROM {source}))"""
