"""Tests for repairing malformed records. All corruption in this module is synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter

from dropmill.operators.repairs import (
    AMBIGUOUS,
    INTACT,
    LONG,
    REPAIRED,
    SHORT,
    UNREPAIRED,
    repair_records,
)
from dropmill.plans.extracted import repair_and_publish
from dropmill.sources.published import read_dataset_lines
from dropmill.sources.registry import Registry
from dropmill.workspace import create_local_df
from tests.helpers import QUERIES, make_registry_document, collect_sorted_rows
from tests.model import formats, zones

REGISTRY = Registry.parse(make_registry_document(Homes="Area, Name, Count:IntegerType"))
WIDER_REGISTRY = Registry.parse(
    make_registry_document(
        Homes="Area, Note, Count:IntegerType, Size:DoubleType, Source"
    )
)
CASES = [
    ("1,plain,5", INTACT, None, "1|plain|5"),
    ('2,"quoted, \\"escaped\\"",5', INTACT, None, '2|"quoted, \\"escaped\\""|5'),
    ('3,"two\nlines",5', REPAIRED, "line_break", "3|two lines|5"),
    ('4,"say ""hi""",5', REPAIRED, "doubled_quote", '4|"say \\"hi\\""|5'),
    ("5,Office, north wing,5", REPAIRED, "unquoted_comma", "5|Office, north wing|5"),
    ("6,name,1,204", REPAIRED, "unquoted_comma", "6|name|1204"),
    ("7,name,5,,", REPAIRED, "trailing_delimiter", "7|name|5"),
    ("8,short", UNREPAIRED, None, None),
    ("9,name,5,surplus", UNREPAIRED, None, None),
    ('10,"unclosed,5', REPAIRED, "stray_quote", "10|unclosed|5"),
    ("11,next line,5", INTACT, None, "11|next line|5"),
]


def make_file_df(spark, text: str):
    schema = "file_id bigint, period string, keyword string, content binary"
    return create_local_df(spark, [(1, "2024-01", "Homes", text.encode())], schema)


def test_repair_outcome_for_each_corruption_type(spark, tmp_path):
    files_df = make_file_df(
        spark, "\r\n".join(["Area,Name,Count", *(case[0] for case in CASES)])
    )
    output = str(tmp_path / "output")
    ledger_df = repair_and_publish(
        files_df, REGISTRY, output, str(tmp_path / "ledger")
    ).orderBy("record_no")
    assert [
        (row.raw_text, row.outcome, row.repairs) for row in ledger_df.collect()
    ] == [c[:3] for c in CASES]
    published = [
        line for *_, line in collect_sorted_rows(read_dataset_lines(spark, output))
    ]
    assert sorted(published) == sorted(case[3] for case in CASES if case[3])


def test_recovers_records_with_standard_csv_quoting(spark):
    rng = random.Random(2)
    tokens = ["north", ", ", '"', "\n", "é", " 7"]
    records = [
        [str(i), "x" + "".join(rng.choices(tokens, k=4)) + "x", "5"] for i in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["Area", "Name", "Count"], *records])
    rows = (
        repair_records(make_file_df(spark, buffer.getvalue()), REGISTRY)
        .orderBy("record_no")
        .collect()
    )
    expected = [
        [area, " ".join(filter(None, name.split("\n"))), count]
        for area, name, count in records
    ]
    assert [row.fields for row in rows] == expected
    assert UNREPAIRED not in {row.outcome for row in rows}


def test_repair_preserves_all_lines_and_leaves_intact_records_unchanged(
    spark, snapshot
):
    files_by_id = {file.file_id: file for file in zones.load(snapshot).routed()}
    rows = QUERIES["repair_broken_records"](spark, snapshot).collect()
    raw_lines = (
        (row.file_id, line) for row in rows for line in row.raw_text.split("\n")
    )
    line_counts = Counter(
        (file_id, line)
        for file_id, line in raw_lines
        if line.strip(formats.WHITESPACE_CHARS)
    )
    assert line_counts == Counter(
        (file_id, line)
        for file_id, file in files_by_id.items()
        for line in file.records
    )
    for row in rows:
        file = files_by_id[row.file_id]
        assert (row.line is None) == (row.outcome == UNREPAIRED)
        if row.outcome == INTACT and not {";", "\t"} & set(file.header):
            assert row.line == formats.format_delimited_line(
                formats.convert(formats.split(row.raw_text), file.entry["types"])
            )


def test_column_types_select_the_repair_and_ambiguous_records_are_rejected(spark):
    cases = {
        "a,ward, spring,333,347,s": (["a", "ward, spring", "333", "347", "s"], None),
        "a,x,1,204,999.5,desk, east": (None, AMBIGUOUS),
        "a,x,7,4,804.5,desk, east": (["a", "x", "7", "4804.5", "desk, east"], None),
        "a,x,30,894,194,s": (None, AMBIGUOUS),
        "a,x,1,204,5,": (None, AMBIGUOUS),
        "a,x,1,204.5,s,": (["a", "x", "1", "204.5", "s"], None),
        "a,x,1,535.5,2,s": (None, LONG),
        "a,x," + "111," * 40 + "s": (None, AMBIGUOUS),
        "a,x" + ", y" * 40 + ",1,2,s": (["a", "x" + ", y" * 40, "1", "2", "s"], None),
        "a,x": (None, SHORT),
    }
    rows = repair_records(
        make_file_df(spark, "\n".join(["A,B,C,D,E", *cases])), WIDER_REGISTRY
    ).collect()
    assert {
        row.raw_text: (row.fields if row.outcome == REPAIRED else None, row.reason)
        for row in rows
    } == cases


def test_injected_corruption_is_repaired_correctly_or_rejected(spark):
    rng = random.Random(5)
    records = []
    lines = ["Area,Note,Count,Size,Source"]
    for i in range(3000):
        note = rng.choice(["", "late", "late, ward"])
        source = rng.choice(["office 3", "desk, east"])
        count = rng.randrange(10 ** rng.randint(1, 7))
        size = rng.randrange(10 ** rng.randint(1, 6))
        records.append([f"{i:07}", note, str(count), f"{size}.5", source])
        cells = [f'"{cell}"' if "," in cell else cell for cell in records[-1]]
        corruptions = [
            (1, note),
            (4, source),
            (2, f"{count:,}"),
            (3, f"{size:,}.5"),
            (0, f'"{i:07}'),
        ]
        for col_index, corrupted in rng.sample(
            [*corruptions, (1, cells[1].replace(" ", "\r\n"))], 2
        ):
            cells[col_index] = corrupted
        lines.append(",".join(cells))
    rows = (
        repair_records(make_file_df(spark, "\n".join(lines)), WIDER_REGISTRY)
        .orderBy("record_no")
        .collect()
    )
    accepted = [
        (row.fields, expected)
        for row, expected in zip(rows, records, strict=True)
        if row.outcome != UNREPAIRED
    ]
    assert all(fields == expected for fields, expected in accepted) and len(
        accepted
    ) > 0.9 * len(records)
    assert {row.reason for row in rows} == {None, AMBIGUOUS}


def test_every_line_of_edited_files_is_published_or_rejected(spark, snapshot):
    model = zones.load(snapshot)
    files = [
        file
        for file in model.table("edited_files")
        if formats.route(file.path, model.registry)
    ]
    rows = QUERIES["repair_edited_files"](spark, snapshot).collect()
    raw_lines = (
        (row.file_id, line) for row in rows for line in row.raw_text.split("\n")
    )
    line_counts = Counter(
        (file_id, line)
        for file_id, line in raw_lines
        if line.strip(formats.WHITESPACE_CHARS)
    )
    assert line_counts and line_counts == Counter(
        (file.file_id, line) for file in files for line in formats.records(file.content)
    )
    assert all(
        (row.line is None) == (row.outcome == UNREPAIRED) == (row.reason is not None)
        for row in rows
    )
