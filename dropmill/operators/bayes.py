"""Naive Bayes over hashed tokens, implemented as two aggregations and a join.

Scores are summed as integers, so identical inputs get identical scores regardless of the order in
which their rows are aggregated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log,
    map_from_entries,
    pmod,
    posexplode_outer,
    struct,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from dropmill.workspace import checkpoint, collect_bounded, materialize

N_BUCKETS = 1 << 16
_SMOOTHING = 0.05
_WEIGHT_UNIT = 1e-4


def count_tokens(df: DataFrame, keys: Sequence[str], tokens: Column) -> DataFrame:
    """Count tokens per hash ``bucket`` for each item identified by ``keys``, and checkpoint the result."""
    bucket = pmod(xxhash64("token"), lit(N_BUCKETS)).cast("int").alias("bucket")
    exploded = df.select(*keys, explode(tokens).alias("token"))
    return checkpoint(exploded.groupBy(*keys, bucket).count())


@dataclass(frozen=True)
class NaiveBayes:
    """A token's log-likelihood is the label's baseline in ``floors``, plus a gain if it was seen with that label.

    Gains are stored sparsely, so the model grows with the observed pairs rather than with labels times buckets.
    """

    labels: list[str]
    floors: list[int]
    gains: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, label: Column) -> NaiveBayes:
        """Fit the model on token counts. Each item counts once per bucket, so large files do not dominate."""
        examples = examples.select(label.alias("label"), "bucket")
        totals = dict(
            sorted(collect_bounded(examples.groupBy("label").count(), "labels"))
        )
        floors = [
            math.log(_SMOOTHING / (total + _SMOOTHING * N_BUCKETS))
            for total in totals.values()
        ]
        gain = (
            (log(col("count") / _SMOOTHING + 1) / _WEIGHT_UNIT)
            .cast("bigint")
            .alias("gain")
        )
        bucket_counts = examples.groupBy("bucket", "label").count()
        gains = bucket_counts.groupBy("bucket").agg(
            collect_list(struct("label", gain)).alias("gains")
        )
        return cls(
            list(totals),
            [int(floor / _WEIGHT_UNIT) for floor in floors],
            materialize(gains),
        )

    def score(self, token_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each item's ``scores``, the mean log-likelihood of its tokens under each label, and
        ``familiarity``, the fraction of its tokens seen in training."""
        count, position = col("count"), col("place")
        joined = token_counts.join(self.gains, "bucket", "left")
        joined = joined.select(
            *keys, count, posexplode_outer("gains").alias("place", "seen")
        )
        per_label = joined.groupBy(*keys, col("seen.label").alias("label")).agg(
            F.sum(count * col("seen.gain")).alias("gain"),
            F.sum(when(position == 0, count).otherwise(0)).alias("n_known"),
            F.sum(when(position.isNull(), count).otherwise(0)).alias("n_unknown"),
        )
        label_gains = collect_list(
            when(col("label").isNotNull(), struct("label", "gain"))
        )
        per_item = per_label.groupBy(*keys).agg(
            map_from_entries(label_gains).alias("gained"),
            F.sum("n_known").alias("n_known"),
            (F.sum("n_known") + F.sum("n_unknown")).alias("n_tokens"),
        )

        def score_label(label: Column, floor: Column) -> Column:
            total = floor * col("n_known") + coalesce(
                try_element_at("gained", label), lit(0)
            )
            return total * _WEIGHT_UNIT / col("n_tokens")

        labels = lit(self.labels).cast("array<string>")
        floors = lit(self.floors).cast("array<bigint>")
        familiarity = (col("n_known") / col("n_tokens")).alias("familiarity")
        return per_item.select(
            *keys, zip_with(labels, floors, score_label).alias("scores"), familiarity
        )
