"""Mix data sources to target weights, with a cap on the number of epochs per source.

Target sizes are computed by capped water-filling. A source allocated 2.4 epochs contributes every
document twice, plus a third copy of a seeded sample that covers 0.4 of its words. The sample is a
range of a seeded hash, so applying a mix takes one lookup per row. Sources are kept in a DataFrame
throughout, so their cardinality can be as high as the number of hosts in a crawl.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from dropmill.llm.frames import (
    join_lookup,
    named,
    temp_column_name,
    clean_text_column,
    with_row_index,
)
from dropmill.llm.words import WORD_PATTERN
from dropmill.workspace import create_local_df, materialize

Source = str | None
Weights = Mapping[Source, float] | Sequence[float]

# Decimal sums are order-independent, so results are exactly reproducible across runs.
_WEIGHT_TYPE = "decimal(28, 12)"

# Each source's cutoff is found in three passes: over 2^8 hash ranges, over the 2^12 subranges of the
# selected range, and over the hashes in the selected subrange, which holds about a millionth of the source.
_HASH_PREFIX_SHIFTS = (56, 44, 0)


def word_count(text: str = "text") -> Column:
    """Count the words in a text column. Null text counts as 0."""
    return regexp_count(clean_text_column(text), lit(WORD_PATTERN)).cast("bigint")


def find_water_filling_level(
    budget: Fraction, totals_at: Callable[[Fraction], tuple[Fraction, Fraction]]
) -> Fraction:
    """Find the level, in words per unit of weight, at which the capped allocations sum to ``budget``.

    ``totals_at(level)`` returns the summed caps of the sources saturated at that level and the total
    weight of the others. Each iteration clamps the saturated sources and redistributes the remaining
    budget, until no more saturate. If all sources saturate, the total allocation is below the budget.
    """
    level = Fraction(0)
    while True:
        capped_total, uncapped_weight = totals_at(level)
        if (
            not uncapped_weight
            or (next_level := (budget - capped_total) / uncapped_weight) <= level
        ):
            return level
        level = next_level


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan giving each document's copy count. ``sources`` is materialized, with one row per source."""

    sources: DataFrame
    seed: int

    def with_copies(
        self, documents: DataFrame, id: str = "doc_id", source: str = "source"
    ) -> DataFrame:
        """Add ``source_size``, ``target`` and ``copies``. ``copies`` is 0 for sources not in the plan."""
        rule_col = temp_column_name("rule")
        sample_hash = _sampling_hash(id, self.seed)
        sampling_rules = self.sources.select(
            "source",
            "source_size",
            "target",
            struct("epochs", "cut", "filler").alias(rule_col),
        )
        is_sampled = (sample_hash < col(rule_col).cut) | (
            sample_hash == col(rule_col).filler
        )
        copies = coalesce(col(rule_col).epochs, lit(0)) + when(is_sampled, 1).otherwise(
            0
        )
        return (
            join_lookup(documents, named(source).cast("string"), sampling_rules)
            .withColumn("copies", copies)
            .drop(rule_col)
        )

    def apply(
        self, documents: DataFrame, id: str = "doc_id", source: str = "source"
    ) -> DataFrame:
        """Return the mixed corpus, with each row replicated by its copy count and its columns unchanged."""
        row_col = temp_column_name("row")
        packed = documents.select(named(id), named(source), struct("*").alias(row_col))
        repeats = array_repeat(lit(0), col("copies"))
        return (
            self.with_copies(packed, id, source)
            .select(row_col, explode(repeats))
            .select(f"{row_col}.*")
        )


def fit_mix(
    document_sizes: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    id: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> MixPlan:
    """Build a plan for a mix of ``budget`` times the corpus size, given the size of each document.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a list assigned round-robin
    to the sources sorted by code point, nulls last. Weights are rounded to twelve decimal places, and
    sources with zero weight are not sampled. A null source is treated like any other, and a null size
    counts as 0. Rows with the same id, including null, are sampled together. If several documents fill a
    source's remaining gap equally well, the one with the lowest hash is chosen. The result depends only
    on the rows and the seed.
    """
    hashed_docs = materialize(
        document_sizes.select(
            named(source).cast("string").alias("source"),
            _sampling_hash(id, seed).alias("draw"),
            coalesce(named(size).cast("bigint"), lit(0)).alias("size"),
        )
    )
    source_sizes = materialize(
        hashed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = _with_targets(_with_weights(source_sizes, weights), budget, max_epochs)
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    gap = F.round(col("target") - epochs * col("source_size")).cast("bigint")
    sources = materialize(sources.withColumns({"epochs": epochs, "gap": gap}))
    cutoffs = _find_cutoffs(
        hashed_docs, sources.where(col("gap") > 0).select("source", "gap")
    )
    sources = join_lookup(
        sources.drop("gap"), col("source"), cutoffs.select("source", "cut")
    )
    return MixPlan(
        materialize(
            join_lookup(sources, col("source"), _find_gap_fillers(hashed_docs, cutoffs))
        ),
        seed,
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not all(weight >= 0 for weight in values):
        raise ValueError("weights can't be negative")
    if isinstance(weights, Mapping) or not values:
        weight_lookup = create_local_df(
            sources.sparkSession, zip(weights, values), "source string, weight double"
        )
        weighted = join_lookup(sources, col("source"), weight_lookup).fillna(
            {"weight": 0}
        )
    else:
        indexed = with_row_index(sources, col("source").asc_nulls_last(), "place")
        weighted = indexed.withColumn(
            "weight", get(lit(values), (col("place") % len(values)).cast("int"))
        )
    return materialize(
        weighted.select("source", "source_size", col("weight").cast(_WEIGHT_TYPE))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute each source's ``target`` by capped water-filling, with one aggregation per iteration."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)

    def allocation_at(level: Fraction) -> Column:
        return weight.cast("double") * float(level)

    def totals_at(level: Fraction) -> tuple[Fraction, Fraction]:
        is_capped = cap <= allocation_at(level)
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, size)), F.sum(when(~is_capped, weight))
        ).first()
        return (capped_size or 0) * Fraction(max_epochs), Fraction(uncapped_weight or 0)

    level = find_water_filling_level(
        (sources.agg(F.sum(size)).first()[0] or 0) * Fraction(budget), totals_at
    )
    return sources.select(
        "source", size, least(cap, allocation_at(level)).alias("target")
    )


def _sampling_hash(id: str, seed: int) -> Column:
    return xxhash64(lit(seed), named(id))


def _find_cutoffs(hashed_docs: DataFrame, gaps: DataFrame) -> DataFrame:
    """Find each source's ``cut``, the first hash whose cumulative size exceeds the gap, and the ``gap`` remaining.

    Sizes are aggregated by hash range before sorting, so no task has to sort an entire source.
    """
    cutoffs, in_range = gaps, col("gap").isNotNull()
    for shift in _HASH_PREFIX_SHIFTS:
        candidates = join_lookup(hashed_docs, col("source"), cutoffs).where(in_range)
        buckets = candidates.groupBy(
            "source", "gap", shiftright("draw", shift).alias("cut")
        )
        running_total = F.sum("size").over(Window.partitionBy("source").orderBy("cut"))
        buckets = buckets.agg(F.sum("size").alias("size")).withColumn(
            "gap", col("gap") - running_total + col("size")
        )
        boundary_buckets = buckets.where((col("gap") >= 0) & (col("gap") < col("size")))
        cutoffs = materialize(boundary_buckets.select("source", "gap", "cut"))
        in_range = shiftright("draw", shift) == col("cut")
    # If the gap was rounded up to the full source size, it is never exceeded, so default to the maximum hash.
    cutoff_or_max = coalesce("cut", lit(2**63 - 1))
    return join_lookup(gaps, col("source"), cutoffs).withColumn("cut", cutoff_or_max)


def _find_gap_fillers(hashed_docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Find each source's unsampled hash whose size is closest to the remaining gap, if any reduces the error."""
    unsampled = join_lookup(hashed_docs, col("source"), cutoffs).where(
        col("draw") >= col("cut")
    )
    sizes_by_hash = unsampled.groupBy("source", "gap", "draw").agg(
        F.sum("size").alias("size")
    )
    abs_error = F.abs(col("size") - col("gap"))
    best_hash = F.min(struct(abs_error, "draw"))["draw"]
    return (
        sizes_by_hash.where(abs_error < col("gap"))
        .groupBy("source")
        .agg(best_hash.alias("filler"))
    )
