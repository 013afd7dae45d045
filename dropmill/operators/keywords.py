"""Substring matching of large keyword sets against names, using an n-gram join (Gravano et al., 2001).

A name that contains a keyword also contains all of its n-grams. Each keyword is therefore indexed by a single n-gram,
the one that occurs in the fewest names, and is tested only against those names. The query plan is the same for ten
keywords as for a million, and neither side has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from dropmill.workspace import collect_bounded, materialize

NGRAM_LENGTH = 4


def find_keywords(
    names: DataFrame, keywords: DataFrame, ngram_length: int = NGRAM_LENGTH
) -> DataFrame:
    """Return the distinct ``name`` and ``keyword`` pairs where the keyword is a literal, case-sensitive substring.

    A keyword shorter than ``ngram_length`` is its own n-gram, so the empty one matches every name. Nulls never match.
    """
    name, keyword = col("name"), col("keyword")
    keywords = (
        keywords.select(keyword)
        .dropna()
        .distinct()
        .withColumn("length", least(F.length(keyword), lit(ngram_length)))
    )
    keywords = materialize(keywords)
    lengths = [
        row.length
        for row in collect_bounded(keywords.select("length").distinct(), "lengths")
    ] or [ngram_length]
    name_ngrams = concat(*(_distinct_ngrams(name, lit(length)) for length in lengths))
    postings = materialize(names.select(name).dropna().distinct()).withColumn(
        "gram", explode(name_ngrams)
    )

    keyword_ngrams = keywords.withColumn(
        "gram", explode(_distinct_ngrams(keyword, col("length")))
    )
    ngram_counts = keyword_ngrams.join(postings.groupBy("gram").count(), "gram", "left")
    # An n-gram that occurs in no name has a null count and sorts first, which prunes its keyword at no cost.
    keyword_index = materialize(
        ngram_counts.groupBy(keyword).agg(
            F.min(struct("count", "gram"))["gram"].alias("gram")
        )
    )
    return (
        postings.join(keyword_index, "gram")
        .where(name.contains(keyword))
        .select(name, keyword)
    )


def find_first_matches(
    names: DataFrame, entries: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """For each ``name``, return the row of ``entries`` with the lowest ``priority`` value whose ``keyword`` it contains.

    Adds ``n_matches``, the number of matching entries. Entries are ranked separately for each combination of the
    ``partition_by`` columns, such as a registry version. Unmatched names produce no row.
    """
    other_columns = [
        column
        for column in entries.columns
        if column not in ("priority", *partition_by)
    ]
    matches = (
        find_keywords(names, entries)
        .join(entries, "keyword")
        .groupBy("name", *partition_by)
    )
    first_matches = matches.agg(
        F.min(struct("priority", *other_columns)).alias("first"),
        count("*").alias("n_matches"),
    )
    return first_matches.select("name", *partition_by, "first.*", "n_matches")


def _distinct_ngrams(text: Column, length: Column) -> Column:
    last_start = F.length(text) - length + 1
    ngrams = transform(
        sequence(lit(1), last_start), lambda start: substr(text, start, length)
    )
    return when(last_start > 0, array_distinct(ngrams)).otherwise(array())
