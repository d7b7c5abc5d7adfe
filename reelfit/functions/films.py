"""Column expressions for parsing film titles and genres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the release year in a title: four ASCII digits in parentheses.
YEAR_PATTERN = r"\(([0-9]{4})\)"


def release_year(title_col: str = "title") -> Column:
    """Extract the digits of the first ``(dddd)`` in a title as a string, or null if absent."""
    return F.nullif(F.regexp_extract(title_col, YEAR_PATTERN, 1), F.lit(""))


def genre_labels(genres_col: str = "genres") -> Column:
    """Split pipe-delimited genres into distinct, trimmed, non-empty labels. Never returns null."""
    labels = F.split(F.coalesce(genres_col, F.lit("")), r"\|")
    return F.array_distinct(
        F.array_remove(F.transform(labels, lambda label: F.trim(label)), "")
    )
