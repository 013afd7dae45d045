"""Predict a file's dataset and column mapping from the patterns in its values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exp,
    get,
    lit,
    mask,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from dropmill.functions import text
from dropmill.operators.bayes import NaiveBayes, count_tokens
from dropmill.operators.headers import normalize_header_names, lacks_schema, with_header
from dropmill.operators.records import count_records, read_raw_records
from dropmill.tasks import flat_map

MIN_RECORDS_TO_ROUTE = 3
MIN_RECORDS_TO_MAP = 5
# Scores are per token. The confidence calculation scales them to about one record's worth of tokens.
_TOKENS_PER_RECORD = 12


def _mask_digits(line: Column) -> Column:
    """Replace every digit with 9, preserving only the length of numbers."""
    unchanged = lit(None).cast("string")
    return mask(line, unchanged, unchanged, lit("9"), unchanged)


def _mask_words(masked: Column) -> Column:
    """Replace every word in digit-masked text with a single letter."""
    return regexp_replace(masked, r"[\p{L}\uFFFD]++", "a")


def _has_min_records(minimum: int) -> Column:
    return count_records(col("content")) >= minimum


def suggest_keywords(files: DataFrame, held_out_period: str | None) -> DataFrame:
    """Predict the keyword of unrouted ``.csv`` files from their records alone.

    The model is trained on routed files outside the held-out period. Routed files in that period
    are also scored, so their ``true_keyword`` can be used to evaluate the model.
    """
    keyword = col("keyword")
    files = files.where(keyword.isNotNull() | lacks_schema(col("path"), keyword))
    is_training = keyword.isNotNull() & (col("period") != lit(held_out_period))
    files = files.select("file_id", keyword, is_training.alias("trains"), "content")
    records = read_raw_records(files, wanted=_has_min_records(MIN_RECORDS_TO_ROUTE))
    line_shape = regexp_replace(
        _mask_words(_mask_digits(col("raw_line"))), "[;\t]", ","
    )
    records = records.withColumn("shape", line_shape)
    records = records.withColumn("shapes", text.split_fields(col("shape")))
    positional_tokens = transform("shapes", lambda shape, i: concat_ws(":", i, shape))
    width_token = concat(lit("width "), array_size("shapes"))
    tokens = concat("shapes", positional_tokens, array(width_token))
    token_counts = count_tokens(records, ["file_id", "keyword", "trains"], tokens)

    model = NaiveBayes.fit(token_counts.where("trains"), keyword)
    scored = model.score(token_counts.where(~col("trains")), ["file_id", "keyword"])
    best_score = array_max("scores")
    softmax_denominator = aggregate(
        "scores",
        lit(0.0),
        lambda acc, score: acc + exp((score - best_score) * _TOKENS_PER_RECORD),
    )
    labels = lit(model.labels).cast("array<string>")
    confidence = coalesce(try_divide("familiarity", softmax_denominator), lit(0.0))
    return scored.select(
        "file_id",
        keyword.alias("true_keyword"),
        get(labels, array_position("scores", best_score).cast("int") - 1).alias(
            "predicted_keyword"
        ),
        confidence.alias("confidence"),
    )


def solve_assignment(scores: np.ndarray) -> np.ndarray:
    """Assign a distinct column to each row of a square matrix, maximizing the total score.

    Uses the Hungarian algorithm: rows are added one at a time along the shortest augmenting path.
    """
    n = len(scores)
    row_potentials = np.zeros(n)
    column_potentials = np.zeros(n + 1)
    matched_rows = np.full(n + 1, -1)
    for row in range(n):
        # The last column is a sentinel that holds the new row during the path search.
        column, matched_rows[n] = n, row
        slack = np.full(n, np.inf)
        previous = np.full(n, n)
        visited = np.zeros(n + 1, bool)
        while matched_rows[column] >= 0:
            visited[column] = True
            reduced_costs = (
                -scores[matched_rows[column]]
                - row_potentials[matched_rows[column]]
                - column_potentials[:n]
            )
            improved = ~visited[:n] & (reduced_costs < slack)
            slack[improved], previous[improved] = reduced_costs[improved], column
            column = int(np.where(visited[:n], np.inf, slack).argmin())
            delta = slack[column]
            row_potentials[matched_rows[visited]] += delta
            column_potentials[visited] -= delta
            slack -= delta
        while column != n:
            matched_rows[column], column = (
                matched_rows[previous[column]],
                previous[column],
            )
    return np.argsort(matched_rows[:n])


def _assign_columns(
    scored: DataFrame, labels: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Assign a distinct column to each field position in a file, maximizing the total score."""
    n = len(columns)
    label_indices = [columns.index(label) for label in labels]

    def assign(positions: list[dict]) -> Iterator[tuple]:
        scores = np.zeros((n, n))
        for position in positions:
            scores[position["index"], label_indices] = position["scores"]
        for index, column in enumerate(solve_assignment(scores)):
            yield index + 1, columns[column]

    positions = collect_list(struct("index", "scores")).alias("positions")
    per_file = scored.groupBy("file_id", "names").agg(positions)
    schema = "position int, predicted_column string"
    return flat_map(per_file, assign, ["positions"], schema, ["file_id", "names"])


def predict_column_mapping(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Predict which of ``columns`` each field position holds in files with a non-matching header.

    The model is trained on files whose header matches ``columns`` in order, using only their values.
    Where a header is a permutation of ``columns``, ``true_column`` provides the ground truth.
    """
    names = col("names")
    expected_names = lit(list(columns))
    files = with_header(files).withColumn(
        "names", normalize_header_names(col("header"))
    )
    is_eligible = (array_size(names) == len(columns)) & _has_min_records(
        MIN_RECORDS_TO_MAP
    )
    # Keep a header as labels only if it is a permutation of the expected names; others are uninformative.
    label_names = when(sort_array(names) == sort_array(expected_names), names)
    files = files.select(
        "file_id", "content", is_eligible.alias("fits"), label_names.alias("names")
    )
    records = read_raw_records(files, wanted=col("fits"))
    records = records.withColumn("masked", _mask_digits(col("raw_line")))
    records = records.withColumn("fields", text.split_fields(col("masked")))
    cells = array(*(coalesce(get("fields", i), lit("")) for i in range(len(columns))))
    cells = records.select("file_id", names, posexplode(cells).alias("index", "value"))
    tokens = array(concat(lit("="), "value"), _mask_words(col("value")))
    token_counts = count_tokens(cells, ["file_id", "names", "index"], tokens)

    is_training = names.eqNullSafe(expected_names)
    model = NaiveBayes.fit(token_counts.where(is_training), get(names, "index"))
    scored = model.score(
        token_counts.where(~is_training), ["file_id", "names", "index"]
    )
    return _assign_columns(scored, model.labels, list(columns)).select(
        "file_id",
        "position",
        get(names, col("position") - 1).alias("true_column"),
        "predicted_column",
    )
