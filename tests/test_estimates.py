"""Tests that compare sketch estimates and samples with exact counts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql.functions import col, lit

from dropmill.operators import profiles, sketches
from dropmill.operators.observations import COLUMNS
from dropmill.plans.population import summarize_months
from dropmill.workspace import create_local_df
from tests.helpers import QUERIES, collect_sorted_rows
from tests.model import formats, zones


def test_distinct_estimates_are_within_five_percent(spark, snapshot):
    rows = zones.load(snapshot).table("population_rows")
    rows_by_period = {
        **zones.group(rows, lambda row: row.period),
        sketches.ALL_LABEL: rows,
    }
    actual = QUERIES["approx_column_distinct"](spark, snapshot).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (p, c) for p in rows_by_period for c in COLUMNS
    )
    for period, column, n_values, estimate in actual:
        values = [
            getattr(row, column)
            for row in rows_by_period[period]
            if getattr(row, column) is not None
        ]
        assert n_values == len(values)
        assert abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))


def test_new_month_is_added_to_stored_summaries(spark, tmp_path):
    def make_month_df(period: str, start: int):
        columns = (col("id").cast("string").alias(name) for name in COLUMNS)
        return spark.range(start, start + 30_000).select(
            lit(period).alias("period"), *columns
        )

    summarize_months(make_month_df("2024-01", 0), str(tmp_path))
    summaries_df = summarize_months(make_month_df("2024-02", 20_000), str(tmp_path))
    overall_df = sketches.estimate_distinct_counts(summaries_df, COLUMNS).where(
        col("period") == sketches.ALL_LABEL
    )
    assert all(
        row.n_values == 60_000 and abs(row.est_distinct - 50_000) < 2500
        for row in overall_df.collect()
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark, snapshot):
    rows = zones.load(snapshot).table("population_rows")
    valid_rows = [
        row
        for row in rows
        if row.series is not None and formats.parse_number(row.value) is not None
    ]
    rows_by_series = zones.group(valid_rows, lambda row: row.series)
    actual = QUERIES["approx_value_quantiles"](spark, snapshot).collect()
    assert sorted(row.series for row in actual) == sorted(rows_by_series)
    for row in actual:
        values = sorted(
            formats.parse_number(input_row.value)
            for input_row in rows_by_series[row.series]
        )
        assert row.n_values == len(values)
        for name, probability in sketches.QUANTILES.items():
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(values) <= probability + 0.01
                and upper_rank / len(values) >= probability - 0.01
            )


def check_frequent_items(actual: list, exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimates = {value: estimate for value, estimate, _ in actual}
    assert {row.n_total for row in actual} == {total}
    assert {
        value for value, n in exact_counts.items() if n > 0.005 * total
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert (
            exact_counts[value] >= 0.0025 * total
            and abs(estimate - exact_counts[value]) <= 0.0025 * total
        )


def test_finds_all_frequent_sources(spark, snapshot):
    rows = zones.load(snapshot).table("population_rows")
    counts = Counter(row.source for row in rows if row.source is not None)
    check_frequent_items(
        QUERIES["approx_frequent_sources"](spark, snapshot).collect(), counts
    )


def test_finds_frequent_values_when_cardinality_far_exceeds_sketch_capacity(spark):
    source_expr = "CASE WHEN id % 3 = 0 THEN 'hub' WHEN id % 127 = 0 THEN '' ELSE string(id) END AS source"
    df = spark.range(0, 90_000, numPartitions=12).selectExpr(source_expr)
    counts = Counter(
        "hub" if n % 3 == 0 else "" if n % 127 == 0 else str(n) for n in range(90_000)
    )
    check_frequent_items(
        sketches.estimate_frequent_values(df, "source").collect(), counts
    )
    assert (
        sketches.estimate_frequent_values(
            df.where("source IS NULL"), "source"
        ).collect()
        == []
    )


def test_sample_is_deterministic_subset_of_input(spark, snapshot):
    records = [
        (file.file_id, line_no, file.period, file.keyword, line)
        for file in zones.load(snapshot).routed()
        for line_no, line in enumerate(file.records, 1)
    ]
    group_sizes = Counter(record[2:4] for record in records)
    sample = collect_sorted_rows(QUERIES["sample_records"](spark, snapshot))
    assert len(set(sample)) == len(sample) and {row[:5] for row in sample} <= set(
        records
    )
    assert all(row[5] == group_sizes[row[2:4]] for row in sample)
    assert Counter(row[2:4] for row in sample) == {
        group: min(n, 20) for group, n in group_sizes.items()
    }
    assert sample == collect_sorted_rows(QUERIES["sample_records"](spark, snapshot))


def test_sampling_is_uniform_regardless_of_file_size(spark):
    # In each of the 50 groups, one file has as many records as the other 100 combined.
    record_counts = [200, *[2] * 100]
    files = [
        (group * 1000 + file_no, str(group), "k", b"header" + b"\nrecord" * n_records)
        for group in range(50)
        for file_no, n_records in enumerate(record_counts)
    ]
    files_df = create_local_df(
        spark, files, "file_id bigint, period string, keyword string, content binary"
    )
    sample = profiles.sample_records(files_df).collect()
    assert len(sample) == 1000
    assert 450 <= sum(row.file_id % 1000 == 0 for row in sample) <= 550
