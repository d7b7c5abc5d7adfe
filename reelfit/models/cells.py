"""Aggregate ratings by movie year and genres without joining those strings to every rating."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.skew import with_row_number

_GROUP_ID_COLUMN = "cell"


class FeatureGroups:
    """Distinct combinations of ``features``, taken from the movie table or else from the ratings.

    Join the ratings with ``films``, group by ``keys``, and pass the aggregates to :meth:`named`.
    If the movie table is too large to broadcast, a surrogate group ID replaces its feature columns.
    """

    def __init__(self, films: Lookup, features: Sequence[str]):
        self.films = films
        self.keys = list(features)
        self._numbers = None
        movie_cols = [col for col in features if col in films.rows.columns]
        if movie_cols and not films.is_small:
            combinations = films.rows.select(*movie_cols).distinct()
            self._numbers = Lookup.build(
                with_row_number(combinations, _GROUP_ID_COLUMN), *movie_cols
            )
            self.films = films.part(attach(films.rows, self._numbers).drop(*movie_cols))
            self.keys = [
                _GROUP_ID_COLUMN,
                *(col for col in features if col not in movie_cols),
            ]

    def named(self, aggregates: DataFrame) -> DataFrame:
        """Replace the group ID, if any, with its feature columns in aggregates by ``keys``."""
        if self._numbers is None:
            return aggregates
        return aggregates.join(self._numbers.rows, _GROUP_ID_COLUMN).drop(
            _GROUP_ID_COLUMN
        )
