"""Per-user genre affinities and exact top-k recommendations based on them.

An affinity (``taste``) is a user's regularized mean residual over the movies with a given genre
label. Each prediction adds the user's mean affinity over the movie's labels, so users no longer
share a single movie ranking.

A mean never exceeds its largest term, so a movie can reach a given prediction only if its effect
plus the affinity for one of its labels does, or its effect alone. An inverted index holds one
posting list per label, sorted by descending effect, plus one list of all movies. A first pass over
the head of a user's posting lists gives a top-k score threshold (``floor``); a second pass scans
each list only as far as it can still reach that threshold (Fagin, Lotem and Naor, "Optimal
Aggregation Algorithms for Middleware", 2001).

Movies with identical labels share a genre set (``kind``), within which every user ranks them by
effect. Only the top k movies of each genre set (``leaders``) are therefore indexed, so the index
does not grow with the catalog. If a user has seen an indexed movie, the next movies in its genre
set are added as backfill candidates.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.films import genre_labels
from reelfit.functions.numeric import (
    SCORE_DECIMALS,
    order_by_score_desc,
    sql_double,
    sql_struct,
)
from reelfit.functions.ratings import RATING_KEY_COLUMNS
from reelfit.models.additive import SHARED_PENALTY, AdditiveModel
from reelfit.operators.blocks import UserBlocks
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.ranking import top_k_per_group, with_position
from reelfit.operators.skew import explode_range
from reelfit.recommend.shared_order import LIST_SIZE
from reelfit.runtime.parallel import run_in_parallel
from reelfit.runtime.scratch import materialize

# Sentinel label for the posting list of all movies. No movie can have an empty label.
_ALL_MOVIES_LABEL = "''"

# Pages start at this size and double, so a posting list never has more than 64 pages.
_FIRST_PAGE_SIZE = 8

# Effects that differ by more than this cannot produce tied predictions after rounding.
_SCORE_MARGIN = 2 * 10.0**-SCORE_DECIMALS

_MEAN_AFFINITY_SQL = """
    aggregate(labels, 0D, (total, own) -> total + coalesce(try_element_at(tastes, own), 0))
    / greatest(size(labels), 1)"""


def build_movie_genre_lookup(model: AdditiveModel, movies: DataFrame) -> Lookup:
    """Build a lookup of ``movie_id, movie_effect, labels`` for every movie in the model."""
    movie_effects = (
        model.effects["movie"]
        .select("movie_effect")
        .rows.join(movies, "movie_id", "left")
    )
    labeled = movie_effects.select(
        "movie_id", "movie_effect", genre_labels().alias("labels")
    )
    return Lookup.build(labeled, "movie_id")


def fit_genre_affinities(
    model: AdditiveModel,
    movie_lookup: Lookup,
    ratings: DataFrame,
    penalty: float = SHARED_PENALTY,
) -> DataFrame:
    """Return ``user_id, label, n, taste``, fitted to the residuals after movie and user effects."""
    residual_sql = f"rating - {sql_double(model.mean)} - movie_effect AS residual"
    [n_rows] = model.effects["user"].rows.selectExpr("coalesce(sum(user_n), 0)").first()
    residual_sums = (
        UserBlocks(ratings.select(*RATING_KEY_COLUMNS, "rating"), n_rows)
        .attach(movie_lookup)
        .selectExpr("user_id", "explode(labels) AS label", residual_sql)
        .groupBy("user_id", "label")
        .agg(F.count("*").alias("n"), F.sum("residual").alias("total"))
    )
    affinity_sql = f"(total - n * user_effect) / (n + {sql_double(penalty)}) AS taste"
    user_effects = model.effects["user"].counting("user_n").select("user_effect")
    return attach(residual_sums, user_effects, how="inner").selectExpr(
        "user_id", "label", "n", affinity_sql
    )


def recommend_by_genre_affinity(
    model: AdditiveModel,
    movies: DataFrame,
    history: DataFrame,
    list_size: int = LIST_SIZE,
    penalty: float = SHARED_PENALTY,
) -> DataFrame:
    """Return ``user_id, rank, movie_id, prediction`` for every user in a movie and user model."""
    movie_lookup = build_movie_genre_lookup(model, movies)
    by_user = fit_genre_affinities(model, movie_lookup, history, penalty).groupBy(
        "user_id"
    )
    affinities = by_user.agg(F.collect_list(F.struct("label", "taste")).alias("tastes"))
    ranked, users, seen = run_in_parallel(
        history.sparkSession,
        lambda: _rank_within_genre_sets(movie_lookup),
        lambda: Lookup.build(
            model.user_levels().rows.join(affinities, "user_id", "left"), "user_id"
        ),
        lambda: materialize(history.select(*RATING_KEY_COLUMNS).distinct()),
    )
    top_movies = ranked.rows.where(F.col("rivals") < list_size).select(
        *movie_lookup.rows.columns
    )
    top_lookup = Lookup.build(top_movies, "movie_id")
    search = _GenreIndexSearch(
        users, seen, ranked, top_lookup, *_build_genre_index(top_lookup), list_size
    )
    return search.lists().select("user_id", "rank", "movie_id", "prediction")


@dataclass(frozen=True)
class _GenreIndexSearch:
    """Two-pass top-k search of the genre index for ``users`` with ``level`` and ``tastes``."""

    users: Lookup
    seen: DataFrame
    ranked: Lookup
    leaders: Lookup
    entries: Lookup
    pages: Lookup
    list_size: int

    def lists(self) -> DataFrame:
        users = Lookup.build(
            self.users.rows.join(self._floors(), "user_id", "left"), "user_id"
        )
        page_filter = _may_reach_threshold("page.best_effect", "page.lowest_id")
        last_position_sql = f"array_max(filter(pages, page -> {page_filter}).last)"
        scored = self._read_shelves(users.rows, last_position_sql)
        pruned = scored.where(f"floor IS NULL OR prediction > floor - {_SCORE_MARGIN}D")
        candidates = pruned.select(*RATING_KEY_COLUMNS, "prediction").union(
            self._reserves(users)
        )
        return self._best_of(candidates, self.seen)

    def _floors(self) -> DataFrame:
        """Return each user's threshold: the k-th best candidate from their posting list heads.

        If a user has seen s indexed movies, the first k + s entries of the all-movies list include
        k unseen ones, so only users with fewer than k unseen indexed movies have no threshold.
        """
        seen = materialize(attach(self.seen, self.leaders.select(), how="left_semi"))
        seen_counts = seen.groupBy("user_id").agg(F.count("*").alias("n_seen"))
        users = self.users.rows.join(seen_counts, "user_id", "left").fillna(
            {"n_seen": 0}
        )
        depth = f"if(label = {_ALL_MOVIES_LABEL}, n_seen + {self.list_size}, {_FIRST_PAGE_SIZE})"
        candidates = self._read_shelves(users, f"least(front + {depth} - 1, back)")
        threshold = F.round("prediction", SCORE_DECIMALS).alias("floor")
        kth_best = self._best_of(candidates, seen).where(
            F.col("rank") == self.list_size
        )
        return kth_best.select(
            "user_id", threshold, F.col("movie_id").alias("floor_id")
        )

    def _read_shelves(self, users: DataFrame, last_position_sql: str) -> DataFrame:
        """Score the movies in each user's relevant posting lists, up to ``last_position_sql``.

        A list's ``bonus`` is an upper bound on what the user's affinity can add. When the index is
        broadcast, affinities are carried through the join so that movies are scored, and mostly
        filtered out, before the shuffle.
        """
        positive_affinities = "coalesce(filter(tastes, own -> own.taste > 0), array())"
        label_bonuses = f"array_append({positive_affinities}, {sql_struct(label=_ALL_MOVIES_LABEL, taste='0D')})"
        user_labels = users.selectExpr(
            "*", f"inline({label_bonuses}) AS (label, bonus)"
        )
        ranges = (
            attach(user_labels, self.pages, how="inner")
            .withColumn("last", F.expr(last_position_sql))
            .drop("label", "bonus", "pages", "back")
        )
        affinity_map = F.map_from_entries("tastes").alias("tastes")
        if self.entries.is_small:
            candidates = self._films_of(ranges.withColumn("tastes", affinity_map))
        else:
            without_affinities = materialize(self._films_of(ranges.drop("tastes")))
            candidates = attach(without_affinities, self.users.select(affinity_map))
        return candidates.withColumn(
            "prediction", F.expr(f"level + movie_effect + {_MEAN_AFFINITY_SQL}")
        )

    def _films_of(self, ranges: DataFrame) -> DataFrame:
        positions = explode_range(ranges, "front", "last", "position").drop(
            "front", "last"
        )
        return attach(positions, self.entries, how="inner").drop("position")

    def _reserves(self, users: Lookup) -> DataFrame:
        """Backfill one candidate per seen movie in genre sets where a user saw an indexed movie."""
        k = self.list_size
        unindexed = self.ranked.rows.where(F.col("rivals") >= k)
        bounds = (
            F.max("movie_effect").alias("best_effect"),
            F.min("movie_id").alias("lowest_id"),
        )
        tied_movies = F.collect_list(F.struct("movie_id", "movie_effect")).alias(
            "films"
        )
        genre_sets, movies_by_rank = run_in_parallel(
            unindexed.sparkSession,
            lambda: Lookup.build(
                unindexed.groupBy("kind", "labels").agg(*bounds), "kind"
            ),
            lambda: Lookup.build(
                unindexed.groupBy("kind", "rivals").agg(tied_movies), "kind", "rivals"
            ),
        )
        needs_backfill = materialize(
            attach(self.seen, self.ranked.select("kind", "rivals"), how="inner")
            .groupBy("user_id", "kind")
            .agg(F.count("*").alias("n_seen"), F.min("rivals").alias("fewest_rivals"))
            .where(F.col("fewest_rivals") < k)
        )
        eligible = materialize(
            attach(needs_backfill, genre_sets, users, how="inner")
            .withColumn("tastes", F.map_from_entries("tastes"))
            .withColumn("bonus", F.expr(_MEAN_AFFINITY_SQL))
            .where(_may_reach_threshold("best_effect", "lowest_id"))
            .select("user_id", "kind", "n_seen", "level", "bonus")
        )
        backfill_ranks = explode_range(eligible, f"{k}", f"{k} + n_seen - 1", "rivals")
        candidates = attach(backfill_ranks, movies_by_rank, how="inner").selectExpr(
            "*", "inline(films)"
        )
        return candidates.selectExpr(
            *RATING_KEY_COLUMNS, "level + movie_effect + bonus AS prediction"
        )

    def _best_of(self, candidates: DataFrame, seen: DataFrame) -> DataFrame:
        """Return each user's top k unseen candidates, deduplicated across posting lists."""
        deduplicated = candidates.groupBy(*RATING_KEY_COLUMNS).agg(
            F.max("prediction").alias("prediction")
        )
        unseen = deduplicated.join(seen, list(RATING_KEY_COLUMNS), "left_anti")
        return top_k_per_group(
            unseen, ["user_id"], order_by_score_desc("prediction"), self.list_size
        )


def _rank_within_genre_sets(movie_lookup: Lookup) -> Lookup:
    """Add each movie's genre set ID (``kind``) and how many movies always outrank it (``rivals``).

    Counts movies in the same genre set whose effect is higher by more than the rounding margin,
    or that have an equal effect and a lower ID.
    """
    effect_bucket = F.floor(F.col("movie_effect") / _SCORE_MARGIN)
    bucketed = movie_lookup.rows.withColumns(
        {"labels": F.sort_array("labels"), "step": effect_bucket}
    )
    ordered = with_position(bucketed, ["labels", F.desc("movie_effect"), "movie_id"])
    with_lower_bucket = ordered.withColumn(
        "step", F.expr("explode(array(step, step - 1))")
    )

    def build_min_position_lookup(
        df: DataFrame, output_column: str, *keys: str
    ) -> Lookup:
        return Lookup.build(
            df.groupBy(*keys).agg(F.min("position").alias(output_column)), *keys
        )

    lookups = run_in_parallel(
        ordered.sparkSession,
        partial(build_min_position_lookup, ordered, "kind", "labels"),
        partial(
            build_min_position_lookup, with_lower_bucket, "first_near", "labels", "step"
        ),
        partial(
            build_min_position_lookup, ordered, "first_equal", "labels", "movie_effect"
        ),
    )
    rank_sql = "(first_near - kind) + (position - first_equal) AS rivals"
    ranked = attach(ordered, *lookups, how="inner").selectExpr(
        *movie_lookup.rows.columns, "kind", rank_sql
    )
    return Lookup.build(ranked, "movie_id")


def _build_genre_index(movie_lookup: Lookup) -> tuple[Lookup, Lookup]:
    """Return the concatenated posting lists keyed by position, and each list's page statistics."""
    exploded = movie_lookup.rows.selectExpr(
        "*", f"explode(array_append(labels, {_ALL_MOVIES_LABEL})) AS label"
    )
    entries = with_position(exploded, ["label", F.desc("movie_effect"), "movie_id"])
    start_positions = Lookup.build(
        entries.groupBy("label").agg(F.min("position").alias("front")), "label"
    )
    page_number = F.expr(f"length(bin((position - front) div {_FIRST_PAGE_SIZE} + 1))")
    page_stats = F.struct(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.max("movie_effect").alias("best_effect"),
        F.min("movie_id").alias("lowest_id"),
    )
    pages = (
        attach(entries, start_positions)
        .groupBy("label", page_number)
        .agg(page_stats.alias("page"))
        .groupBy("label")
        .agg(
            F.min("page.first").alias("front"),
            F.max("page.last").alias("back"),
            F.collect_list("page").alias("pages"),
        )
    )
    return Lookup.over(entries.drop("label"), "position"), Lookup.build(pages, "label")


def _may_reach_threshold(effect_sql: str, movie_id_sql: str) -> str:
    """Build a SQL predicate for whether a movie can reach the threshold, up to rounding error."""
    upper_bound = f"round(level + {effect_sql} + bonus + 1e-12D, {SCORE_DECIMALS})"
    return f"floor IS NULL OR if({movie_id_sql} <= floor_id, {upper_bound} >= floor, {upper_bound} > floor)"
