"""Read headerless ``::``-delimited text files as numbered lines and parse them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.ratings import invalid_rating_reason
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.ranking import with_running_total
from reelfit.runtime.scratch import materialize

SEPARATOR = "::"

# Eighteen digits always fit into 64 bits. Only spaces may surround a number.
_INTEGER_PATTERN = r"\A *[0-9]{1,18} *\z"
_DECIMAL_PATTERN = r"\A *-?[0-9]{1,18}(\.[0-9]+)? *\z"

# The fields of a rating line, in order, as (name, validation regex, data type).
RATING_FIELDS = (
    ("user_id", _INTEGER_PATTERN, "long"),
    ("movie_id", _INTEGER_PATTERN, "long"),
    ("rating", _DECIMAL_PATTERN, "double"),
    ("ts", _INTEGER_PATTERN, "long"),
)


def read_lines(
    spark: SparkSession,
    folder: str,
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Read a folder's text files as ``line_id, file_name, line``, numbered in file name order.

    ``parse`` may add or change columns before the lines are materialized; it must keep every row.
    """
    return assign_line_ids(
        materialize(parse(with_file_metadata(spark.read.text(folder))))
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file and split offset to each line of a batch or streaming text scan."""
    return text_df.selectExpr(
        "_metadata.file_name",
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _split",
        "value AS line",
    )


def assign_line_ids(materialized: DataFrame, after: int = 0) -> DataFrame:
    """Prepend ``line_id`` to the output of :func:`with_file_metadata`, materialized in read order.

    Each split's lines are contiguous in one materialized file, so only the per-split line counts
    are sorted and summed, and the text is never shuffled.
    """
    indexed = materialized.selectExpr(
        "*", "_metadata.row_index AS _row", "xxhash64(_path, _split) AS _key"
    )
    split_stats = indexed.groupBy("_path", "_split", "_key").agg(
        F.count("*").alias("n_lines"), F.max("_row").alias("last_row")
    )
    running_totals = with_running_total(
        split_stats, ["_path", "_split"], "n_lines", "last_line"
    )
    offsets = Lookup.build(
        running_totals.selectExpr("_key", "last_line - last_row AS _offset"), "_key"
    )
    line_id = (F.col("_row") + F.col("_offset") + after).alias("line_id")
    return attach(indexed, offsets).select(
        line_id, *materialized.drop("_path", "_split").columns
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the four rating fields to rows with a ``line`` column.

    The status is ``blank``, ``field_count``, ``bad_id`` or ``ok``. Fields are populated only for
    ``ok`` lines, where a malformed rating or timestamp becomes null.
    """
    # Exploding a single-element array stops Spark from recomputing the expression at each use.
    tokenized = lines.withColumn(
        "_pieces", F.explode(F.array(F.split("line", SEPARATOR)))
    )
    numeric_fields = [
        _parse_number(F.get("_pieces", index), pattern, data_type).alias(name)
        for index, (name, pattern, data_type) in enumerate(RATING_FIELDS)
    ]
    typed = tokenized.withColumn(
        "_typed", F.explode(F.array(F.struct(*numeric_fields)))
    )
    status = (
        F.when(F.trim("line") == "", "blank")
        .when(F.size("_pieces") != len(RATING_FIELDS), "field_count")
        .when(F.isnull("_typed.user_id") | F.isnull("_typed.movie_id"), "bad_id")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    fields = [
        F.when(is_ok, F.col(f"_typed.{name}")).alias(name)
        for name, _, _ in RATING_FIELDS
    ]
    return typed.withColumn("status", status).select(*lines.columns, "status", *fields)


def screen_ratings(lines: DataFrame) -> DataFrame:
    """Parse and validate rating lines. Only invalid rows get a ``reason`` and keep the raw text."""
    reason = F.when(F.col("status") != "ok", F.col("status")).otherwise(
        invalid_rating_reason()
    )
    validated = parse_ratings(lines).withColumn("reason", reason).drop("status")
    return validated.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))


def parse_movies(lines: DataFrame) -> DataFrame:
    """Add ``movie_id``, ``title`` and ``genres`` to rows with a ``line`` column.

    Quotes are treated literally, extra separators remain in ``genres``, and missing text fields
    become empty strings. The id is null unless it is a non-negative integer.
    """
    fields = F.split("line", SEPARATOR, 3)
    return lines.withColumns(
        {
            "movie_id": _parse_number(F.get(fields, 0), _INTEGER_PATTERN, "long"),
            "title": F.coalesce(F.get(fields, 1), F.lit("")),
            "genres": F.coalesce(F.get(fields, 2), F.lit("")),
        }
    )


def validate_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse movie lines and set a rejection ``reason`` on those without a valid id."""
    reason = F.when(F.trim("line") == "", "blank").when(F.isnull("movie_id"), "bad_id")
    return parse_movies(lines).withColumn("reason", reason)


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.where("reason IS NULL").drop("line", "reason")


def get_quarantined_rows(validated: DataFrame, *source_columns: str) -> DataFrame:
    """Return invalid rows with their identifying ``source_columns``, raw text and reason."""
    return validated.where("reason IS NOT NULL").select(
        *source_columns, "line", "reason"
    )


def _parse_number(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(pattern), text).cast(data_type)
