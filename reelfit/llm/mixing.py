"""Mix sources to target weights by Pareto order sampling, using native Spark expressions.

Each document is first repeated once for every time its whole source fits in the target. The
remaining word budget is filled by sampling one extra copy of some documents. Each has an inclusion
probability ``p`` and a seeded uniform value ``u``, and they are selected in ascending order of
``(u / (1 - u)) / (p / (1 - p))`` (Rosén, "On Sampling with Probability Proportional to Size",
1997). The sample size is fixed in words, the unit of the targets, so a source misses its target by
at most half a document. Set every document's size to 1 to fix the document count instead.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.llm.columns import nest_columns, text_or_empty, unnest_columns, word_count
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.ranking import with_position
from reelfit.runtime.scratch import materialize, materialize_with_metrics

# Takes a DataFrame with one row per ``source`` and adds a ``weight`` column.
SourceWeighter = Callable[[DataFrame], DataFrame]

_TYPICAL_WORD_COUNT = 500


def cyclic_weights(*weights: float) -> SourceWeighter:
    """Assign the weights round-robin to the sources in code point order, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_position(sources, [F.asc_nulls_last("source")])
        weight_idx = ((F.col("position") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_idx]
        ).drop("position")

    return assign_weights


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeighter:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    _validate_weights([*weights.values(), default])

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings.

    The budget is ``share`` of the total word count, split across sources by weight. No document
    appears more than ``max_copies`` times.
    """

    weigh: SourceWeighter
    share: float = 1.0
    max_copies: int = 3
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    preference: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` to every row.

    ``size`` defaults to the word count of ``text``. ``preference``, from 0 to 1, adjusts how likely
    a document is to get the extra copy; by default it grows with size. A target is capped at
    ``max_copies`` times its source's size, and the excess goes to the other sources by weight.

    A null source is treated as a separate source. Null or empty text has size 0 and gets no copies;
    long text is never truncated. Rows with the same source, id (including null) and size are
    sampled together, so a source may miss its target by half of such a group. Sampling depends only
    on the seed and the rows. Empty input gives empty output. Other columns pass through, unless an
    output column of the same name overwrites them.
    """
    plan = _with_copy_counts(docs, config, size, preference)
    with_sampled_size = plan.withColumn("taken", F.col("copies") * F.col("size"))
    return unnest_columns(
        with_sampled_size, "size", "source_size", "target", "taken", "copies"
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, preference: Column | None = None
) -> DataFrame:
    """Repeat each row by its copy count from :func:`plan_mix`, leaving its columns unchanged."""
    plan = _with_copy_counts(docs, config, None, preference)
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _validate_weights(weights) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and none below zero")


def _with_copy_counts(
    docs: DataFrame, config: MixConfig, size: Column | None, preference: Column | None
) -> DataFrame:
    """Add ``copies``. Per-source cutoffs use a narrow projection to avoid shuffling documents."""
    sized_docs = nest_columns(
        docs,
        source=F.col("source").cast("string"),
        draw=F.xxhash64(F.lit(config.seed), "doc_id"),
        size=(
            word_count(text_or_empty()) if size is None else F.greatest(size, F.lit(0))
        ),
        preference=F.lit(None) if preference is None else preference,
    )
    size_preference = F.col("size") / (F.col("size") + _TYPICAL_WORD_COUNT)
    clamped = F.least(
        F.greatest(F.coalesce("preference", size_preference), F.lit(0.0)), F.lit(1.0)
    )
    sized_docs = sized_docs.withColumn("preference", clamped)

    doc_metadata = materialize(sized_docs.drop("row"))
    sources = _plan_sources(doc_metadata, config)
    cutoffs = _find_cutoffs(
        _with_pareto_rank(attach(doc_metadata.where("size > 0"), sources))
    )
    plan = Lookup.build(attach(sources.rows, cutoffs), "source")

    is_sampled = F.expr(
        "coalesce(bin < last_bin OR (bin = last_bin AND rank <= last_rank), false)"
    )
    copies = F.when(
        F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("int")
    ).otherwise(0)
    return _with_pareto_rank(attach(sized_docs, plan)).withColumn("copies", copies)


def _plan_sources(doc_metadata: DataFrame, config: MixConfig) -> Lookup:
    """Compute each source's target, guaranteed whole copies and remaining words to sample."""
    # Decimal sums are order-independent, so reruns give bit-identical results.
    preference_sum = F.sum(
        (F.col("preference") * F.col("size")).cast("decimal(28, 6)")
    ).cast("double")
    totals = doc_metadata.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.sqrt(F.count("*"))).alias("n_bins"),
        F.try_divide(preference_sum, F.sum("size")).alias("mean_preference"),
    )
    weighted, metrics = materialize_with_metrics(
        config.weigh(totals), words="sum(source_size)"
    )
    cap = (config.max_copies * F.col("source_size")).cast("double")
    allocation = _allocate_budget_by_weight(
        weighted, cap, config.share * (metrics["words"] or 0)
    )
    plan = (
        weighted.withColumn("target", F.least(cap, allocation))
        .withColumn(
            "whole_copies", F.expr("int(coalesce(try_divide(target, source_size), 0))")
        )
        .withColumn("remainder", F.expr("target - whole_copies * source_size"))
    )
    return Lookup.build(plan.drop("weight"), "source")


def _allocate_budget_by_weight(
    sources: DataFrame, cap: Column, budget: float
) -> Column:
    """Return each source's allocation after redistributing the excess from capped sources.

    Each iteration caps as many sources as possible and collects only three totals to the driver.
    """
    allocation, prev_n_capped = F.lit(0.0), None
    while True:
        is_capped = cap <= allocation
        n_capped, used_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(28, 12)"))).cast(
                "double"
            ),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return allocation
        # Allocations never decrease, so rounding errors cannot uncap a source.
        allocation = F.greatest(
            allocation, (budget - used_budget) * F.col("weight") / uncapped_weight
        )
        prev_n_capped = n_capped


def _with_pareto_rank(df: DataFrame) -> DataFrame:
    """Add the Pareto ``rank`` and its quantile ``bin`` within the source.

    Inclusion probabilities vary around the sampling fraction such that the expected word count is
    exactly the remainder. The rank is null when the remainder is zero.
    """

    def odds(probability: Column) -> Column:
        return F.try_divide(probability, 1 - probability)

    fraction = F.try_divide("remainder", "source_size")
    centered_preference = F.col("preference") - F.col("mean_preference")
    inclusion_prob = fraction + F.least(fraction, 1 - fraction) * centered_preference
    uniform = (F.shiftrightunsigned(F.xxhash64("draw", "size"), 12) + 0.5) / float(
        1 << 52
    )
    quantile = 1 - 1 / (1 + F.col("rank") * odds(fraction))
    ranked = df.withColumn("rank", F.try_divide(odds(uniform), odds(inclusion_prob)))
    return ranked.withColumn("bin", F.floor(quantile * F.col("n_bins")))


def _find_cutoffs(ranked: DataFrame) -> Lookup:
    """Find the bin where each source reaches its target, and the last rank sampled from that bin.

    Only the bin totals and the cutoff bin are sorted: about sqrt(n) rows each for a source of n
    documents.
    """

    def cumulative_words(order_col: str) -> Column:
        return F.sum("words").over(Window.partitionBy("source").orderBy(order_col))

    total_words = F.sum("size").alias("words")
    cutoff_bins = (
        ranked.where("rank IS NOT NULL")
        .groupBy("source", "remainder", "bin")
        .agg(total_words)
        .withColumn(
            "missing", F.col("remainder") - (cumulative_words("bin") - F.col("words"))
        )
        .where("missing > 0 AND missing <= words")
        .select("source", "bin", "missing")
    )
    cutoffs = (
        attach(ranked, Lookup.build(cutoff_bins, "source", "bin"), how="inner")
        .groupBy("source", "bin", "missing", "rank")
        .agg(total_words)
        .withColumn(
            "nearer", cumulative_words("rank") - F.col("words") / 2 <= F.col("missing")
        )
        .groupBy("source", F.col("bin").alias("last_bin"))
        .agg(F.max(F.when(F.col("nearer"), F.col("rank"))).alias("last_rank"))
    )
    return Lookup.build(cutoffs, "source")
