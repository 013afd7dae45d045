"""Tests for compaction: file size and count limits, line preservation and lineage to the source parts."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from dropmill.errors import LayoutMismatchError
from dropmill.plans.compaction import FILE_KEYS, compact_parts
from dropmill.sources.published import read_dataset_lines
from tests.helpers import QUERIES, assert_rows, read_tree, write_tree
from tests.model import formats, zones


def check_query(spark, snapshot_dir: str) -> None:
    staged = zones.load(snapshot_dir).table("staged_files")
    parts = {
        (f.period, f.keyword, f.file_name): f.content
        for f in staged
        if f.file_name.startswith("part-")
    }
    part_lines = {
        key: formats.split_lines(content) for key, content in parts.items() if content
    }
    rows = QUERIES["compact_parts"](spark, snapshot_dir).collect()
    expected = {
        key: (len(lines) - 1, formats.line_sum(lines[1:]))
        for key, lines in part_lines.items()
        if lines[1:]
    }
    assert (
        len(rows) == len(expected)
        and {row[:3]: (row.n_lines, row.line_sum) for row in rows} == expected
    )
    for file_rows in zones.group(rows, lambda row: row.out_file).values():
        assert len({(*row[:2], part_lines[row[:3]][0]) for row in file_rows}) == 1
        file_lines = [
            part_lines[file_rows[0][:3]][0],
            *(line for row in file_rows for line in part_lines[row[:3]][1:]),
        ]
        assert file_rows[0].out_bytes == sum(
            len(line.encode()) + 1 for line in file_lines
        )
        assert file_rows[0].out_bytes <= 131_072 or len(file_rows) == 1
    for keys in zones.group(
        part_lines, lambda key: (*key[:2], part_lines[key][0])
    ).values():
        files = {row.out_file for row in rows if row[:3] in keys}
        assert len(files) <= 1 + sum(len(parts[key].encode()) for key in keys) / 65_536


def test_query_preserves_lines_and_respects_file_limits(spark, snapshot):
    check_query(spark, snapshot)


def test_compacts_appended_parts_to_target_size_with_lineage_index(spark, tmp_path):
    rng = random.Random(0)
    dataset = "delivery_period=2024-01/delivery_keyword=a%3Db"
    sizes = [*rng.choices(range(1, 8), k=200), 60, 100, 400]
    data = {
        f"delivery_bundle={n}/part-0.csv": f"é {n:05}|x\n" * size
        for n, size in enumerate(sizes)
    }
    files = {
        f"{dataset}/{name}": f"h|i\n{body}".replace("\n", "\r\n").strip()
        for name, body in data.items()
    }
    source = write_tree(
        tmp_path / "zone",
        {**files, f"{dataset}/delivery_bundle=0/.part-0.csv.crc": "x\ny"},
    )
    output = write_tree(
        tmp_path / "out",
        {f"{dataset}/delivery_file=old/part-0.txt": "h|i\nof an earlier run\n"},
    )
    index = compact_parts(spark, source, output, target_bytes=1000).collect()

    assert sorted(row.file_name for row in index) == sorted(data) and {
        row.keyword for row in index
    } == {"a=b"}
    for row in index:
        content = Path(output, row.out_file).read_bytes()
        assert content.startswith(b"h|i\n") and len(content) == row.out_bytes
        assert content[row.first_byte :][: row.n_bytes].decode() == data[row.file_name]
        assert (
            b"".join(content.splitlines(True)[row.first_line :][: row.n_lines]).decode()
            == data[row.file_name]
        )
    merged_sizes = [
        rows[0].out_bytes
        for rows in zones.group(index, lambda row: row.out_file).values()
        if len(rows) > 1
    ]
    assert max(merged_sizes) <= 1000 and sum(merged_sizes) > 800 * len(merged_sizes)
    written_df = read_dataset_lines(spark, output, FILE_KEYS).select("line")
    assert_rows(
        written_df, [(line,) for body in data.values() for line in body.splitlines()]
    )


def test_rejects_output_path_overlapping_source(spark, tmp_path):
    source = write_tree(tmp_path / "zone", {"2024-01/Housing/part-0": "h\n1\n"})
    for output in (source, str(tmp_path), f"{source}/inside"):
        with pytest.raises(LayoutMismatchError):
            compact_parts(spark, source, output)
    assert read_tree(source) == {"2024-01/Housing/part-0": b"h\n1\n"}
