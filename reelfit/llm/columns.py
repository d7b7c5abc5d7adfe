"""Native text expressions, and ways to add columns without tripping over the caller's."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else. Pure ASCII takes the much faster ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    unused = "_" * (1 + max(map(len, rows.columns)))
    holding = rows.withColumn(unused, struct)
    names = holding.schema[unused].dataType.names
    return holding.withColumns({name: F.col(unused)[name] for name in names}).drop(
        unused
    )


def nest_columns(rows: DataFrame, **working: Column) -> DataFrame:
    """Put the caller's columns into one struct, ``row``, beside the named working columns."""
    named = [column.alias(name) for name, column in working.items()]
    return rows.select(F.struct("*").alias("row"), *named)


def unnest_columns(rows: DataFrame, *results: str) -> DataFrame:
    """The caller's columns again, followed by the columns ``results``."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(*(F.col("row")[name].alias(name) for name in names), *results)
