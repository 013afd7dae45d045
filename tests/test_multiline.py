"""Tests for files with multiline values: reading input splits, splitting files and converting archive members."""

from __future__ import annotations

import csv
import io
import random
import tracemalloc
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id

from dropmill import storage
from dropmill.errors import DropmillError, TooLarge, LayoutMismatchError
from dropmill.functions.quoting import RFC_4180, QuoteConfig
from dropmill.operators import dialects
from dropmill.operators.dialects import DETECT, Dialect
from dropmill.plans import convert
from dropmill.plans.splitting import read_pieces, split_file
from dropmill.sources import multiline
from dropmill.sources.lines import file_part
from dropmill.tasks import flat_map
from dropmill.workspace import create_local_df
from tests.helpers import (
    assert_rows,
    make_zip,
    get_query_plan,
    read_tree,
    make_registry_document,
    write_tree,
)
from tests.model import formats


@pytest.fixture
def small_splits(settings):
    settings("spark.sql.files.maxPartitionBytes", 700)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)


def export(n_records: int) -> str:
    """Generate a CSV of random text. One value spans several splits and contains lines that look like records."""
    rng = random.Random(n_records)
    buffer = io.StringIO()
    texts = [
        "".join(rng.choices(['"', "\n", "\r\n", "\r", ",", "é", "word "], k=12))
        for _ in range(n_records)
    ]
    texts[n_records // 2] = "7,no record\n" * 300
    csv.writer(buffer, lineterminator="\n", quoting=csv.QUOTE_NONNUMERIC).writerows(
        [("i\nd", "text"), *enumerate(texts)]
    )
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("quoting", "broadcast"), [(RFC_4180, True), (QuoteConfig("|", "'", "\\"), False)]
)
def test_parallel_scan_matches_sequential_parser(
    spark, tmp_path, small_splits, monkeypatch, quoting, broadcast
):
    monkeypatch.setattr(multiline, "MAX_BROADCAST_SPLITS", 1000 * broadcast)
    rng, (delimiter, quote, escape) = random.Random(1), quoting.writer_options.values()
    # Include stray, doubled and unclosed quotes so that splits preserve, toggle and reset the quote state.
    tokens = [quote, quote, delimiter, delimiter, "\\", "\n", "\n", "é", "some text"]
    texts = {
        "noise": "".join(rng.choices(tokens, k=2500)) + "end",
        "flips": "\n".join(quote * 1501),
    }
    texts |= {"empty": "", "mark": "a\n\nb"}
    root = write_tree(
        tmp_path,
        {**texts, "flips": texts["flips"] + "\n", "mark": "\ufeff" + texts["mark"]},
    )
    expected = []
    for name, text in texts.items():
        records = formats.parse_quoted_records(text, quote, escape, delimiter)
        offsets = accumulate(
            (len(raw.encode()) + 1 for raw, _ in records), initial=3 * (name == "mark")
        )
        expected += [
            (name, i, offset, *record)
            for i, (offset, record) in enumerate(zip(offsets, records))
        ]
    result_df = multiline.scan_records(spark, [root], quoting)
    assert_rows(
        result_df.withColumns(
            {"file": file_part(-1), "fields": quoting.split(col("record"))}
        ),
        expected,
    )


def test_single_file_is_parsed_in_parallel(spark, tmp_path, small_splits):
    text = export(100).replace('"\n1', '"\r\n1')
    result_df = multiline.read_quoted_records(
        spark, [write_tree(tmp_path, {"one.csv": text})]
    )
    rows = sorted(
        result_df.select("record_no", "fields", spark_partition_id()).collect()
    )
    assert [row.fields for row in rows] == list(
        csv.reader(io.StringIO(text, newline=""))
    )[1:]
    assert len({partition_id for *_, partition_id in rows}) > 4


def test_unclosed_quote_raises_size_limit_error(
    spark, tmp_path, small_splits, monkeypatch
):
    monkeypatch.setattr(multiline, "MAX_RECORD_BYTES", 1000)
    with pytest.raises(TooLarge):
        multiline.scan_records(
            spark, [write_tree(tmp_path, {"one.csv": 'h\n"' + "a,b\n" * 600})]
        )


def test_quoted_values_round_trip(spark):
    values = [None, "", '"', "\\", 'a\\"\r\n,$1', "''"]
    df = create_local_df(spark, [(value,) for value in values], "value string")
    quote_configs = RFC_4180, QuoteConfig(), QuoteConfig("^", "'", "$")
    result_df = df.select(
        *(config.split(config.enclose(col("value"))) for config in quote_configs)
    )
    assert_rows(result_df, [([value],) * 3 for value in values])


def test_split_file_is_lossless_and_overwrites_previous_output(spark, tmp_path):
    text = export(100)
    source = str(tmp_path / "big [1].csv")
    output = str(tmp_path / "pieces")
    write_tree(
        tmp_path,
        {"big [1].csv": text, "pieces/piece_no=999/part-0.txt": "of an earlier run\n"},
    )
    index_df = split_file(spark, source, output, 1000)
    header, *records = formats.parse_quoted_records(text)
    files = {
        name: content.decode()
        for name, content in read_tree(output).items()
        if name.endswith(".txt")
    }
    pieces = {
        int(name.partition("/")[0].partition("=")[2]): content
        for name, content in files.items()
    }
    assert len(pieces) == len(files) == index_df.count() and all(
        piece.startswith(header[0]) for piece in pieces.values()
    )
    assert (
        header[0]
        + "\n"
        + "".join(pieces[i].removeprefix(header[0] + "\n") for i in sorted(pieces))
        == text
    )
    offsets = accumulate(len(raw.encode()) + 1 for raw, _ in [header, *records])
    expected = [
        (i, offset, offset // 1000, record[1])
        for i, (offset, record) in enumerate(zip(offsets, records), 1)
    ]
    assert_rows(read_pieces(spark, output), expected)


def test_split_file_never_overwrites_source_or_unrelated_files(spark, tmp_path):
    root = write_tree(
        tmp_path,
        {"in/big.csv": "h\n1\n", "mine/notes.txt": "keep", "in/_hidden.csv": "h\n1\n"},
    )
    for output in ("in", "mine"):
        with pytest.raises(LayoutMismatchError):
            split_file(spark, f"{root}/in/big.csv", f"{root}/{output}", 10)
    with pytest.raises(DropmillError):
        split_file(spark, f"{root}/in/_hidden.csv", f"{root}/out", 10)


def test_multiline_members_are_split_at_record_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "CHUNK_BYTES", 50)
    rows = [f"'it''s\r\n\r\nline\\ {'é' * n}\n';{n}\r\n \r\n" for n in range(60)]
    member = ("note;n\r\n" + "".join(rows) + "'" + "never closed;\r" * 40).encode(
        "latin-1"
    )
    landing = write_tree(
        tmp_path / "landing", {"2024-01/a.zip": make_zip(("Notes.csv", member))}
    )
    write_tree(
        tmp_path, {"schemas.json": make_registry_document(Notes="N:IntegerType, Note")}
    )
    dialect = Dialect(
        DETECT,
        DETECT,
        "name",
        quote="'",
        escape=DETECT,
        multi_line=True,
        output_quote="'",
    )
    paths = landing, f"{tmp_path}/schemas.json", None, f"{tmp_path}/out"
    assert (
        convert.convert_latest(spark, *paths, dialect=dialect, single_file=True)
        .metrics[0]
        .n_written
        == 61
    )
    lines = [
        "n|note",
        *(f"{n}|'it\\'s\n\n" + f"line\\\\ {'é' * n}".strip() + "'" for n in range(60)),
    ]
    lines.append("|'" + "\n".join(["never closed;"] * 40) + "'")
    assert read_tree(tmp_path / "out") == {
        "2024-01/Notes.csv": "\n".join([*lines, ""]).encode()
    }


def test_dialect_detection_and_counting_use_one_python_worker_per_task(
    spark, tmp_path, monkeypatch, capsys
):
    plans = []
    original_checkpoint = dialects.checkpoint

    def checkpoint_spy(df):
        plans.append(get_query_plan(df, capsys))
        return original_checkpoint(df)

    monkeypatch.setattr(dialects, "checkpoint", checkpoint_spy)
    members = ("Homes 1", 'Area;Note\na,b;"x\ny"\nc;d\n'), (
        "Homes 2",
        'Area,Note\na;"x\ny"\nc,d\n',
    )
    document = make_registry_document(Homes="Area, Note")
    write_tree(
        tmp_path, {"in/2024-08/a.zip": make_zip(*members), "schemas.json": document}
    )
    paths = f"{tmp_path}/in", f"{tmp_path}/schemas.json", None, f"{tmp_path}/out"
    conversion = convert.convert_latest(
        spark, *paths, dialect=Dialect(delimiter=DETECT, multi_line=True)
    )
    assert_rows(
        conversion.members.select("member", "n_records"),
        [("Homes 1", 2), ("Homes 2", 3)],
    )
    assert plans[0].count("- MapInArrow") == 1


def test_flat_map_worker_memory_is_bounded(spark):
    def measure_peak_memory(content: bytes) -> list[tuple]:
        if content.startswith(b"0 "):
            tracemalloc.start()
        if not content.startswith(b"1499 "):
            return []
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return [(peak_bytes,)]

    files_df = spark.range(0, 1500, 1, 1).selectExpr(
        "binary(rpad(string(id), 100000, ' ')) content"
    )
    assert (
        0
        < flat_map(files_df, measure_peak_memory, ["content"], "n_bytes bigint")
        .first()
        .n_bytes
        < 40 << 20
    )
