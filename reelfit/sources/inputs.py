"""Readers for a job's input folder.

Each input is a file or folder named ``<name>.parquet``. Some inputs may instead be raw files:
zip files in ``rating_archives/``, text files in ``rating_lines/`` and ``movie_lines/``.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelfit.functions.films import release_year
from reelfit.functions.ratings import is_valid_rating
from reelfit.runtime.files import Location
from reelfit.runtime.scratch import materialize
from reelfit.sources.archives import read_archives
from reelfit.sources.origin import Provenance
from reelfit.sources.text import read_lines

SCHEMAS = {
    "ratings": "user_id long, movie_id long, rating double, ts long",
    "movies": "movie_id long, title string, genres string",
    "rating_archives": "archive_id long, file_name string, content binary",
    "rating_lines": "line_id long, file_name string, line string",
    "movie_lines": "line_id long, line string",
    "rating_feed": (
        "event_id long, user_id long, movie_id long, rating double, ts long, received_at timestamp"
    ),
    "score_requests": "request_id long, user_id long, movie_id long",
    "recommend_requests": "request_id long, user_id long, list_size int",
}

_RAW_READERS = {
    "rating_archives": read_archives,
    "rating_lines": read_lines,
    "movie_lines": read_lines,
}


class InputTables:
    """Readers for the tables under ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = Location(spark, data_dir)

    def is_raw(self, name: str) -> bool:
        """Return whether an input falls back to raw files because it has no Parquet table."""
        return name in _RAW_READERS and not (self._folder / f"{name}.parquet").exists()

    def location(self, name: str) -> Location:
        return self._folder / (name if self.is_raw(name) else f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        path = self.location(name).path
        if self.is_raw(name):
            return _RAW_READERS[name](self.spark, path)
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def parsed_lines(
        self, name: str, parse: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``parse`` to a table of lines and materialize the result for repeated reads."""
        if self.is_raw(name):
            return read_lines(self.spark, self.location(name).path, parse)
        return materialize(parse(self.table(name)))

    def origin(self, *names: str, **settings: Any) -> Provenance:
        """Build provenance from the inputs' current state and ``settings``. Reads no rows."""
        fingerprints = {name: self.location(name).identity() for name in names}
        for name in fingerprints.keys() & _RAW_READERS:
            # Normalize the path: once an input is deleted, its format (raw or Parquet) is unknown.
            fingerprints[name]["path"] = fingerprints[name]["path"].removesuffix(
                ".parquet"
            )
        return Provenance(fingerprints, settings)

    def usable_ratings(self) -> DataFrame:
        """Return the rows with a valid rating, including duplicates."""
        return self.table("ratings").where(is_valid_rating())

    def titles(self) -> DataFrame:
        return self.table("movies").select("movie_id", "title")

    def film_traits(self) -> DataFrame:
        """Return the movie features used by the models: ``movie_id, year, genres``."""
        return self.table("movies").select(
            "movie_id", release_year().alias("year"), "genres"
        )
