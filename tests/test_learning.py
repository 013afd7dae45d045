"""Tests for the model-based checks on held-out data. The files and faulty loads are synthetic."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import array, avg, col, concat, lit

from dropmill.operators import recognition
from dropmill.operators.observations import COLUMNS
from dropmill.operators.bayes import NaiveBayes, count_tokens
from dropmill.operators.screening import screen_loads
from dropmill.plans.population import quarantine_suspect_loads
from dropmill.sources.snapshot import SCHEMAS
from dropmill.workspace import create_local_df
from tests.helpers import QUERIES
from tests.model import formats, texts, zones

FILES_SCHEMA = (
    "file_id bigint, period string, path string, keyword string, content binary"
)


def test_predicts_keywords_for_held_out_files(spark, generated):
    files = zones.load(generated).extracted
    latest_period = max(file.period for file in files)
    expected = {
        file.file_id: file.keyword
        for file in files
        if len(file.records) >= 3
        and (
            file.period == latest_period if file.entry else texts.is_unrouted_csv(file)
        )
    }
    predictions = QUERIES["learned_route"](spark, generated).collect()
    held_out = [row for row in predictions if row.true_keyword]
    assert {row.file_id: row.true_keyword for row in predictions} == expected and len(
        predictions
    ) == len(expected)
    assert len(held_out) >= 20
    assert sum(
        row.predicted_keyword == row.true_keyword for row in held_out
    ) >= 0.85 * len(held_out)
    assert all(0 <= row.confidence <= 1 for row in predictions)


def test_keyword_is_predicted_from_records_without_label_leakage(spark):
    text_records = b"\nab,cd" * 3
    numeric_records = b"\n1,2.5,3" * 3
    files = [
        (1, "2024-01", "a.csv", "Words", b"h" + text_records),
        (2, "2024-01", "b.csv", "Numbers", b"h" + numeric_records),
        (3, "2024-02", "c.csv", "Unseen", b"h" + numeric_records),
        (4, "2024-02", "Words.csv", None, b"ab,cd" + numeric_records),
        (5, "2024-01", "e.csv", None, b"1,2.5,3" + text_records),
    ]
    files_df = create_local_df(spark, files, FILES_SCHEMA)
    predictions = {
        row.file_id: row[2:]
        for row in recognition.suggest_keywords(files_df, "2024-02").collect()
    }
    assert {file_id: keyword for file_id, (keyword, _) in predictions.items()} == {
        3: "Numbers",
        4: "Numbers",
        5: "Words",
    }
    assert predictions[3] == predictions[4]
    untrained_predictions = recognition.suggest_keywords(
        files_df.where("period = '2024-02'"), "2024-02"
    ).collect()
    assert [row.predicted_keyword for row in untrained_predictions] == [None, None]


def test_predicts_column_mapping_for_reordered_files(spark, generated):
    expected = {}
    for file in zones.load(generated).routed("Population"):
        columns = texts.folded(formats.split(file.header or ""))
        if len(file.records) >= 5 and len(columns) == 6 and columns != list(COLUMNS):
            expected[file.file_id] = (
                columns if sorted(columns) == sorted(COLUMNS) else [None] * 6
            )
    rows = sorted(
        QUERIES["learned_column_mapping"](spark, generated).collect(),
        key=lambda row: row[:2],
    )
    rows_by_file = zones.group(rows, lambda row: row.file_id)
    assert {
        file_id: [row.true_column for row in file_rows]
        for file_id, file_rows in rows_by_file.items()
    } == expected
    assert all(
        sorted(row.predicted_column for row in file_rows) == sorted(COLUMNS)
        for file_rows in rows_by_file.values()
    )
    labelled = [row for row in rows if row.true_column]
    assert labelled
    assert sum(
        row.predicted_column == row.true_column for row in labelled
    ) >= 0.85 * len(labelled)


def test_column_mapping_ignores_misleading_header(spark):
    files = [
        (1, "p", "trains", "k", b"code,word" + b"\n001,abc" * 5),
        (2, "p", "mislabelled", "k", b"word,code" + b"\n002,abd" * 5),
        (3, "p", "renamed", "k", b"x,y" + b"\nxyz,003" * 4 + b"\n,"),
    ]
    mapping_df = recognition.predict_column_mapping(
        create_local_df(spark, files, FILES_SCHEMA), ["code", "word"]
    )
    assert sorted(map(tuple, mapping_df.collect())) == [
        (2, 1, "word", "code"),
        (2, 2, "code", "word"),
        (3, 1, None, "word"),
        (3, 2, None, "code"),
    ]


def test_solve_assignment_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    for size in [1, 2, 3, 4, 5, 6] * 20:
        scores, row_indices = rng.integers(-4, 5, (size, size)).astype(
            float
        ), np.arange(size)
        assignment = recognition.solve_assignment(scores)
        assert sorted(assignment) == list(row_indices)
        assert scores[row_indices, assignment].sum() == max(
            scores[row_indices, order].sum() for order in permutations(row_indices)
        )


def test_column_mapping_handles_ten_columns(spark):
    columns = [f"c{n}" for n in range(10)]

    def make_csv(order) -> bytes:
        return "\n".join(
            [
                ",".join(columns[n] for n in order),
                *[",".join("9" * (n + 1) for n in order)] * 6,
            ]
        ).encode()

    files_df = create_local_df(
        spark,
        [(1, make_csv(range(10))), (2, make_csv(range(9, -1, -1)))],
        "file_id int, content binary",
    )
    predictions = recognition.predict_column_mapping(files_df, columns).collect()
    assert len(predictions) == 10 and all(
        row.true_column == row.predicted_column for row in predictions
    )


def test_naive_bayes_handles_three_hundred_labels(spark):
    training_df = spark.range(300).selectExpr(
        "id", "format_string('%03d', id) AS label"
    )
    token_counts_df = count_tokens(
        training_df,
        ["id", "label"],
        array("label", concat("label", lit("!")), lit("shared")),
    )
    model = NaiveBayes.fit(token_counts_df, col("label"))
    scored_rows = model.score(token_counts_df, ["id"]).collect()
    assert all(
        np.argmax(row.scores) == row.id and row.familiarity == 1 for row in scored_rows
    )


FAULT_INJECTORS = {
    "off_level": lambda row: {**row, "value": row["value"] + "000"},
    "odd_area_code": lambda row: {**row, "number": row["number"].lstrip("0")},
    "bad_year": lambda row: {**row, "year": "FY" + row["year"]},
    "bad_value": lambda row: {**row, "value": ".."},
    "unknown_series": lambda row: {**row, "series": row["series"].upper()},
    "missing_key": lambda row: {**row, "series": None},
}


@pytest.fixture(scope="module")
def deliveries(spark):
    """Return three months of loads with a baseline error rate, plus one load per fault type in the last month."""
    rng, rows = random.Random(1), []
    load_specs = [
        (period, None)
        for period in ("2024-01", "2024-02", "2024-03")
        for _ in range(40)
    ]
    load_specs += [("2024-03", fault) for fault in FAULT_INJECTORS]
    for load_id, (period, fault) in enumerate(load_specs):
        for line_no in range(40):
            area = rng.randrange(1, 30)
            value = str(round(area * 100 * rng.uniform(0.8, 1.2)))
            row = {
                "number": f"{area:07}",
                "year": str(1980 + line_no),
                "series": "Homes",
                "value": value,
            }
            if fault or rng.random() < 0.02:
                row = FAULT_INJECTORS[
                    fault
                    or rng.choice(["off_level", "bad_year", "bad_value", "missing_key"])
                ](row)
            rows.append(
                (
                    load_id,
                    line_no,
                    period,
                    datetime(2024, 4, 1),
                    *row.values(),
                    None,
                    None,
                )
            )
    return create_local_df(spark, rows + rows[:100], SCHEMAS["population_rows"])


def test_quarantines_only_faulty_loads(spark, deliveries, tmp_path):
    screened_path = str(tmp_path / "screened")
    verdicts = quarantine_suspect_loads(
        deliveries, "2024-03", str(tmp_path / "verdicts"), screened_path
    ).collect()
    assert len(verdicts) == 40 + len(FAULT_INJECTORS)
    assert {row.load_id: row.symptom for row in verdicts if row.held} == dict(
        enumerate(FAULT_INJECTORS, 120)
    )
    assert spark.read.parquet(f"{screened_path}/held=true").count() == 40 * len(
        FAULT_INJECTORS
    )
    assert spark.read.parquet(f"{screened_path}/held=false").count() == 40 * 40


@pytest.mark.parametrize("every", [4, 10])
def test_quarantines_partially_faulty_loads(spark, deliveries, every):
    rows = []
    for load_id, inject_fault in enumerate(FAULT_INJECTORS.values(), 1000):
        for line_no in range(200):
            area = 1 + line_no % 29
            row = {
                "number": f"{area:07}",
                "year": str(1800 + line_no),
                "series": "Homes",
                "value": str(area * 100),
            }
            row = row if line_no % every else inject_fault(row)
            rows.append(
                (
                    load_id,
                    line_no,
                    "2024-03",
                    datetime(2024, 4, 1),
                    *row.values(),
                    None,
                    None,
                )
            )
    verdicts_df = screen_loads(
        deliveries.union(create_local_df(spark, rows, SCHEMAS["population_rows"])),
        "2024-03",
    )
    assert {
        row.load_id: row.symptom
        for row in verdicts_df.where("held AND load_id >= 1000").collect()
    } == dict(enumerate(FAULT_INJECTORS, 1000))


def test_screening_agrees_with_manual_review_on_held_out_month(spark, generated):
    reviewed_df = QUERIES["screen_reviewed_loads"](
        spark, generated.removesuffix("sf0.01") + "sf0.1"
    ).dropna(subset="faulty")
    quarantine_rates = dict(
        reviewed_df.groupBy("faulty").agg(avg(col("held").cast("int"))).collect()
    )
    assert quarantine_rates[True] > 0.7 and quarantine_rates[False] < 0.05


def test_no_loads_are_quarantined_without_history(deliveries):
    verdicts = screen_loads(deliveries, "2024-01").collect()
    assert len(verdicts) == 120 + len(FAULT_INJECTORS) and not any(
        row.held for row in verdicts
    )


def test_screens_every_load_in_latest_month(spark, snapshot):
    rows = zones.load(snapshot).table("population_rows")
    latest_period = max(row.period for row in rows)
    lines_by_load = zones.group(
        {(r.load_id, r.line_no) for r in rows if r.period == latest_period},
        lambda line: line[0],
    )
    verdicts = QUERIES["learned_suspect_loads"](spark, snapshot).collect()
    assert sorted((row.load_id, row.n_rows) for row in verdicts) == sorted(
        (k, len(v)) for k, v in lines_by_load.items()
    )
