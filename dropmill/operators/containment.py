"""An exact set-containment join using prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

A set's *core* consists of the elements it shares with any other set. Sets with the same core have the same overlap
with all other sets, so they are grouped into one equivalence *class*: thousands of redeliveries, edited or not, cost
the same as one. If a container may lack at most k of a core's elements, it must contain one of any k + 1 of them, so
the rarest are used as the prefix. Only classes that share a prefix element are compared, so a very frequent element
generates no candidate pairs unless a set has nothing rarer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from dropmill.workspace import materialize

# Equally frequent elements are ranked in this many salt buckets, so no window holds the elements of a huge set.
_RARITY_SALTS = 64


def find_containers(elements: DataFrame, min_percent: int = 80) -> DataFrame:
    """Return one row per ``owner`` with at least ``min_percent`` of its distinct ``element`` values in another owner.

    Each row has ``n_elements``, ``n_containers``, and the best ``container`` with its ``n_shared``: the one with the
    largest overlap, with ties broken by smallest owner. Equal sets contain each other. Neither input column may be
    null, and owners can be of any orderable type.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    elements = materialize(elements.select("owner", "element").distinct())
    shared_elements = materialize(
        elements.groupBy("element").count().where("count > 1").select("element")
    )
    core_elements = materialize(elements.join(shared_elements, "element"))

    fingerprint = struct(
        *(
            bit_xor(xxhash64(lit(seed), "element")).alias(seed)
            for seed in ("high", "low")
        )
    )
    cores = core_elements.groupBy("owner").agg(
        fingerprint.alias("core"), count("*").alias("n_core")
    )
    sizes = elements.groupBy("owner").agg(count("*").alias("n_elements"))
    min_overlap = expr(f"(n_elements * {min_percent} + 99) DIV 100")
    owners = materialize(cores.join(sizes, "owner").withColumn("needed", min_overlap))
    classes = owners.groupBy("core", "n_core").agg(
        F.min("owner").alias("first"),
        count("*").alias("n_owners"),
        F.min("needed").alias("least_needed"),
    )
    classes = materialize(classes)
    postings = core_elements.join(classes.withColumnRenamed("first", "owner"), "owner")
    overlaps = materialize(
        _compute_overlaps(
            materialize(postings.select("core", "n_core", "least_needed", "element"))
        )
    )
    return _aggregate_by_owner(owners, classes, overlaps)


def _prefixes(postings: DataFrame) -> DataFrame:
    """Return the prefix postings of each class. Any container in another class must match at least one of them."""
    frequencies = materialize(
        postings.groupBy("element").agg(count("*").alias("frequency"))
    )
    salted_frequency = col("frequency") * _RARITY_SALTS + pmod(
        xxhash64("element"), lit(_RARITY_SALTS)
    )
    containable = postings.where("least_needed <= n_core")
    ranked = materialize(
        containable.join(frequencies, "element").withColumn("rarity", salted_frequency)
    )
    bucket_counts = ranked.groupBy("core", "n_core", "least_needed", "rarity").count()
    n_rarer = F.sum("count").over(Window.partitionBy("core").orderBy("rarity")) - col(
        "count"
    )
    prefix_buckets = (
        bucket_counts.withColumn("rarer", n_rarer)
        .where("rarer <= n_core - least_needed")
        .select("core", "rarity")
    )
    return ranked.where("frequency > 1").join(prefix_buckets, ["core", "rarity"])


def _compute_overlaps(postings: DataFrame) -> DataFrame:
    """Return ``core``, ``other`` and ``n_shared`` for class pairs that meet the threshold of any owner in ``core``."""
    other_postings = postings.select(
        col("core").alias("other"), col("n_core").alias("n_other"), "element"
    )
    prefix_matches = (
        _prefixes(postings)
        .join(other_postings, "element")
        .where("core != other AND n_other >= least_needed")
    )
    candidates = materialize(prefix_matches.select("core", "other").distinct())
    intersections = candidates.join(postings, "core").join(
        other_postings, ["other", "element"]
    )
    overlaps = intersections.groupBy("core", "other", "least_needed").agg(
        count("*").alias("n_shared")
    )
    return overlaps.where("n_shared >= least_needed").drop("least_needed")


def _aggregate_by_owner(
    owners: DataFrame, classes: DataFrame, overlaps: DataFrame
) -> DataFrame:
    """Combine each owner's containers in other classes with the rest of its own class, which shares its entire core."""
    owner = col("owner")
    first_owner = col("first")
    owners = owners.join(classes.select("core", "first", "n_owners"), "core")
    second_owners = owners.groupBy("core").agg(
        F.min(when(owner != first_owner, owner)).alias("second")
    )
    containable = owners.where("needed <= n_core")

    other_classes = classes.select(col("core").alias("other"), "first", "n_owners")
    matches = (
        containable.select("core", "needed")
        .distinct()
        .join(overlaps, "core")
        .where("n_shared >= needed")
    )
    cross_class = (
        matches.join(other_classes, "other")
        .groupBy("core", "needed")
        .agg(
            F.sum("n_owners").alias("n_abroad"),
            F.min(
                struct((-col("n_shared")).alias("rank"), first_owner.alias("container"))
            ).alias("abroad"),
        )
    )
    peer = when(owner != first_owner, first_owner).otherwise(col("second"))
    best_in_class = when(
        peer.isNotNull(),
        struct((-col("n_core")).alias("rank"), peer.alias("container")),
    )
    best = least("abroad", best_in_class)
    n_containers = coalesce("n_abroad", lit(0)) + col("n_owners") - 1
    joined = containable.join(materialize(second_owners), "core").join(
        materialize(cross_class), ["core", "needed"], "left"
    )
    return joined.where(n_containers > 0).select(
        "owner",
        "n_elements",
        n_containers.alias("n_containers"),
        best["container"].alias("container"),
        (-best["rank"]).alias("n_shared"),
    )
