"""Test text parsing and formatting on generated lines against a reference parser and Spark's CSV reader."""

from __future__ import annotations

import math
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dropmill.functions import periods, text, values
from dropmill.operators.records import bind_schema, lowercase_columns, read_records
from dropmill.sources.blocks import LineCounter, split_at_line_boundaries
from dropmill.sources.published import read_folder_lines
from dropmill.sources.registry import Field
from dropmill.workspace import create_local_df
from tests.helpers import assert_rows, write_tree
from tests.model import formats

# Each example is a whole table of values, since every example costs a Spark job.
spark_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)
python_settings = settings(max_examples=300, derandomize=True, database=None)


def table_strategy(element: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(element, min_size=150, max_size=300)


def evaluate_expression(spark, inputs: list, data_type: str, expression) -> list:
    df = create_local_df(spark, [(value,) for value in inputs], f"input {data_type}")
    return [row[0] for row in df.select(expression(col("input"))).collect()]


@pytest.mark.parametrize("delimiter", [",", "|", "\t"], ids=["comma", "pipe", "tab"])
@spark_settings
@given(lines=table_strategy(st.text(',,||\t"""\\ aé', max_size=12)))
def test_split_fields_matches_reference_parser(spark, delimiter, lines):
    actual = evaluate_expression(
        spark, lines, "string", lambda line: text.split_fields(line, delimiter)
    )
    assert actual == [formats.split(line, delimiter) for line in lines]


@spark_settings
@given(
    rows=table_strategy(
        st.lists(st.none() | st.text('#|"\\ \ta,é', max_size=5), min_size=3, max_size=3)
    )
)
def test_pipe_delimited_round_trip_returns_trimmed_values(spark, rows):
    def round_trip(cells):
        line = text.to_pipe_delimited([cells[i] for i in range(3)])
        return F.struct(line, text.split_fields(line, text.PIPE))

    for row, (line, fields) in zip(
        rows, evaluate_expression(spark, rows, "array<string>", round_trip)
    ):
        assert line == formats.format_delimited_line(row)
        assert fields == [(cell or "").strip(formats.WHITESPACE_CHARS) for cell in row]


@spark_settings
@given(
    cells=table_strategy(
        st.text("+-0129.eE dNaIf", max_size=11) | st.floats().map(repr)
    )
)
def test_numeric_conversion_matches_reference_parser(spark, cells):
    def convert(cell):
        return F.struct(values.to_int(cell), values.format_value(cell, "double"))

    for cell, (actual_int, formatted) in zip(
        cells, evaluate_expression(spark, cells, "string", convert)
    ):
        expected_double = formats.to_double(cell)
        assert actual_int == formats.to_int(cell)
        assert repr(None if formatted is None else float(formatted)) == repr(
            expected_double
        )


def test_doubles_use_shortest_representation_across_magnitudes(spark):
    rng = random.Random(0)
    numbers = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(5000)]
    numbers += [rng.uniform(1, 10) * 10.0 ** rng.randint(-6, 25) for _ in range(5000)]
    numbers += [5.730152316078296e17, 2e23, 2.0**-44, 5e-324, 1e-3, 1e7, -0.0]
    numbers = list(filter(math.isfinite, numbers))
    formatted = evaluate_expression(
        spark,
        list(map(repr, numbers)),
        "string",
        lambda cell: values.format_value(cell, "double"),
    )
    assert formatted == list(map(formats.spell_double, numbers))


def test_records_match_spark_csv_reader(spark, tmp_path):
    content = r"""A,B,C
x,1,1.5
short,2
long,3,3.5,extra
badint,abc,4.5

over,2147483648,1
frac,1.0,1e7
,,
"",5,NaN
  pad  ,6,Inf
sp, 7 , 7.5
"a,b",8,-Inf
a|b,9,0.0001
"q\"r",10,1
"q""r",11,1
#h,13,1
back\slash,14,1
grp,"1,234","1,234.5"
A,B,C
"""
    (tmp_path / "cases.csv").write_text(content)
    expected = spark.read.csv(
        str(tmp_path), "a string, b int, c double", header=True
    ).collect()
    files_df = create_local_df(spark, [(content.encode(),)], "content binary")
    actual_df = bind_schema(
        read_records(files_df),
        [Field("A"), Field("B", "IntegerType"), Field("C", "DoubleType")],
    )
    assert actual_df.dtypes == [("a", "string"), ("b", "int"), ("c", "double")]
    assert_rows(actual_df, expected)


@spark_settings
@given(
    lines=table_strategy(st.text('|,"\\#\x00\x1a \ta\ufeff\uffff\u2028', max_size=6))
)
def test_read_folder_lines_skips_only_first_line_of_each_file(
    spark, tmp_path_factory, lines
):
    part_files = {
        f"month=a b/part-{n}": "\n".join(["header", *lines, "header", ""])
        for n in range(2)
    }
    folder = write_tree(tmp_path_factory.mktemp("export"), part_files)
    actual_df = read_folder_lines(spark, folder, {"month": "period"}, with_blank=True)
    assert_rows(actual_df, [("a b", line) for line in [*lines, "header"] * 2])


@python_settings
@given(chunks=st.lists(st.lists(st.sampled_from(b"ab \r\n"), min_size=1).map(bytes)))
def test_blocks_preserve_line_boundaries_for_any_chunking(chunks):
    content = b"".join(chunks)
    blocks = list(split_at_line_boundaries(chunks))
    counter = LineCounter()
    for chunk in chunks:
        counter.update(chunk)
    assert b"".join(blocks) == content
    assert [
        line for block in blocks for line in block.splitlines()
    ] == content.splitlines()
    assert counter.count == len(formats.non_blank_lines(content))


def test_extracts_period_and_start_date_from_names(spark):
    expected = {
        "2024-07": ("2024-07", "2024-07-01"),
        "dt=2024-08-15": ("2024-08", "2024-08-01"),
        "12024-05": ("2024-05", "2024-05-01"),
        "2023-01_2025-01": ("2023-01", "2023-01-01"),
        "2024-13": ("2024-13", None),
        "٢٠٢٤-٠١": (None, None),
        None: (None, None),
    }

    def parse_period(name):
        return F.struct(
            periods.extract_period(name),
            periods.period_start_date(periods.extract_period(name)).cast("string"),
        )

    assert [
        tuple(row)
        for row in evaluate_expression(spark, list(expected), "string", parse_period)
    ] == [*expected.values()]


def test_lowercase_columns_changes_only_column_names(spark):
    df = spark.createDataFrame(
        [("X", 1, None)], "`Land.Use` string, `Floor Area` int, `ÉTAT` double"
    )
    lowercased_df = lowercase_columns(df)
    assert lowercased_df.dtypes == [
        ("land.use", "string"),
        ("floor area", "int"),
        ("état", "double"),
    ]
    assert [tuple(row) for row in lowercased_df.collect()] == [("X", 1, None)]
