"""Development, validation, training and test splits.

A model can only be evaluated on users and movies it has seen, so a sampled rating is held out only
if its user and movie both appear in the unsampled ratings. The outer split returns the remaining
cold-start ratings to the development set. The inner split drops them.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelfit.functions.ratings import RATING_KEY_COLUMNS
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.sampling import (
    SampleSpec,
    RatingCounts,
    stratified_draw,
    materialize_with_sample_keys,
)

# Sampling fractions and seeds for the validation and test sets.
VALIDATION_SAMPLE = SampleSpec(fraction=0.1, seed=1)
TEST_SAMPLE = SampleSpec(fraction=0.2, seed=1974)

_UNPIVOT_IDS_SQL = "stack(2, true, user_id, false, movie_id) AS (is_user, id)"


def classify_cold_start(user_unknown: Column, movie_unknown: Column) -> Column:
    """Label the unknown side of a user-movie pair: ``user``, ``movie``, ``both`` or ``none``."""
    return (
        F.when(user_unknown & movie_unknown, "both")
        .when(user_unknown, "user")
        .when(movie_unknown, "movie")
        .otherwise("none")
    )


class Split:
    """A stratified split of valid ratings. ``flagged`` has every row, with a boolean ``drawn``.

    Sampled rows are checked for cold-start users and movies lazily, on first use.
    """

    def __init__(
        self,
        ratings: DataFrame,
        draw: SampleSpec,
        rating_counts: RatingCounts | None = None,
    ):
        self._ratings = ratings
        self._has_tickets = draw.ticket_column in ratings.columns
        self.flagged = stratified_draw(ratings, draw, rating_counts).drop("band")

    @property
    def drawn(self) -> DataFrame:
        return self.flagged.where("drawn").drop("drawn")

    @property
    def undrawn(self) -> DataFrame:
        return self.flagged.where("NOT drawn").drop("drawn")

    @property
    def held_out(self) -> DataFrame:
        """Sampled rows whose user and movie both appear in the unsampled rows."""
        return self._checked[0].where("missing = 'none'").drop("missing")

    @property
    def rejected(self) -> DataFrame:
        """Sampled cold-start rows. ``missing`` names the side absent from the unsampled rows."""
        return self._checked[0].where("missing != 'none'")

    @property
    def held_out_tally(self) -> RatingCounts:
        return self._checked[1]

    @cached_property
    def _checked(self) -> tuple[DataFrame, RatingCounts]:
        sampled_df = self.drawn
        cold_start_type = classify_cold_start(
            F.isnotnull("_no_user"), F.isnotnull("_no_movie")
        )
        classified_df = attach(sampled_df, *self._wholly_drawn()).withColumn(
            "missing", cold_start_type
        )
        return RatingCounts.while_storing(
            classified_df.select(*sampled_df.columns, "missing"), "missing = 'none'"
        )

    def _wholly_drawn(self) -> list[Lookup]:
        """Build lookups of the users and movies with no unsampled rows, by far the smaller set.

        Without materialized sample keys, sampled row counts are subtracted from the totals to
        avoid hashing any rows.
        """
        schema = self._ratings.schema
        if self._has_tickets and all(
            isinstance(schema[k].dataType, IntegralType) for k in RATING_KEY_COLUMNS
        ):
            cold_start_df = _find_cold_start_ids(self.flagged)
        else:
            all_ids_df = self._ratings.selectExpr(_UNPIVOT_IDS_SQL, "1 AS n")
            signed_counts_df = all_ids_df.union(
                self.drawn.selectExpr(_UNPIVOT_IDS_SQL, "-1")
            )
            unsampled_counts_df = signed_counts_df.groupBy("is_user", "id").agg(
                F.sum("n").alias("n")
            )
            cold_start_df = unsampled_counts_df.where("n = 0").drop("n")
        lookup = Lookup.build(cold_start_df, "id")
        return [
            lookup.part(
                lookup.rows.where(condition).selectExpr(
                    f"id AS {entity}_id", f"true AS _no_{entity}"
                )
            )
            for entity, condition in (("user", "is_user"), ("movie", "NOT is_user"))
        ]


class Holdout:
    """Valid ratings split into ``dev`` and ``validation``, without dropping any rows."""

    def __init__(
        self,
        ratings: DataFrame,
        draw: SampleSpec = VALIDATION_SAMPLE,
        rating_counts: RatingCounts | None = None,
    ):
        split = Split(ratings, draw, rating_counts)
        self.dev_tally = rating_counts and rating_counts - split.held_out_tally
        self.validation = split.held_out
        self.returned = split.rejected
        self.dev = split.undrawn.unionByName(self.returned.drop("missing"))


class Experiment:
    """A holdout split whose ``dev`` set is further split into ``train`` and ``test``.

    ``test`` is exactly the ``drawn`` rows that a model fitted on ``train`` can predict. Callers
    that score the rows anyway can use ``drawn``, or ``flagged_dev`` (``dev`` with a boolean
    ``drawn`` column), to skip the passes that compute ``test``.

    With ``working_copy``, all ratings are materialized and hashed once. Otherwise only the two
    candidate sets are materialized, and every pass over ``dev`` or ``train`` rehashes the ratings.
    """

    def __init__(
        self,
        ratings: DataFrame,
        validation_draw: SampleSpec = VALIDATION_SAMPLE,
        test_draw: SampleSpec = TEST_SAMPLE,
        working_copy: bool = True,
    ):
        rating_counts = None
        if working_copy:
            ratings, rating_counts = materialize_with_sample_keys(
                ratings, validation_draw, test_draw
            )
        holdout = Holdout(ratings, validation_draw, rating_counts)
        self._inner = Split(holdout.dev, test_draw, holdout.dev_tally)
        self.dev = holdout.dev.drop(test_draw.ticket_column)
        self.validation = holdout.validation.drop(test_draw.ticket_column)
        self.returned = holdout.returned.drop(test_draw.ticket_column)
        self.flagged_dev = self._inner.flagged
        self.train = self._inner.undrawn
        self.drawn = self._inner.drawn

    @property
    def test(self) -> DataFrame:
        return self._inner.held_out

    @property
    def dropped(self) -> DataFrame:
        return self._inner.rejected


def _find_cold_start_ids(flagged_df: DataFrame) -> DataFrame:
    """Return ``is_user, id`` for the users and movies that appear only in sampled rows.

    IDs are packed into bitmaps of 64 consecutive IDs per word. Each task shuffles one row per word
    it sees: far fewer rows than one per ID when IDs are dense, and no more when they are sparse.
    """
    mask_sql = "shiftleft(1L, int(coalesce(id & 63, 0)))"
    return (
        flagged_df.selectExpr(_UNPIVOT_IDS_SQL, "drawn")
        .groupBy("is_user", F.expr("shiftright(bigint(id), 6) AS word"))
        .agg(
            F.expr(f"bit_or({mask_sql}) AS met"),
            F.expr(f"bit_or(if(drawn, 0L, {mask_sql})) AS undrawn"),
        )
        .where("met != undrawn")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .where("bit_get(met ^ undrawn, place) = 1")
        .selectExpr("is_user", "shiftleft(word, 6) | place AS id")
    )
