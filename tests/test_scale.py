"""Tests for query plans and for code paths that only large or skewed input reaches.

Size thresholds are lowered so that small synthetic files count as large.
"""

from __future__ import annotations

import random
import re
import uuid
import zipfile
from datetime import datetime
from itertools import pairwise

import pytest
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from dropmill import storage, tasks
from dropmill.operators import groups, nesting, records
from dropmill.operators.dialects import DETECT, Dialect
from dropmill.plans import convert, output_zone
from dropmill.plans.intake import Intake, member_records
from dropmill.sinks import files
from dropmill.sources import archives, blocks, zipped
from dropmill.sources import lines as line_sources
from dropmill.sources.landing import list_all_archives
from dropmill.sources.published import read_file_lines
from dropmill.sources.registry import Registry, get_latest_valid_document
from dropmill.sources.snapshot import SCHEMAS, Snapshot
from dropmill.workspace import create_local_df
from tests.helpers import (
    QUERIES,
    make_zip,
    get_query_plan,
    read_tree,
    make_registry_document,
    collect_sorted_rows,
    write_tree,
)
from tests.model import formats

REGISTRY_DOCUMENT = make_registry_document(Homes="Area, Count:IntegerType")
NOON = datetime(2024, 8, 1, 12)


def homes(start: int, stop: int) -> str:
    """Generate CSV text with mixed line endings and interspersed blank lines."""
    line_endings = "\r\n", "\n", "\r", "\n \n"
    return "\ufeffArea,Count\n" + "".join(
        f"é{n},{n}{line_endings[n % 4]}" for n in range(start, stop)
    )


@pytest.fixture
def low_thresholds(monkeypatch):
    monkeypatch.setattr(tasks, "MIN_TASK_BYTES", 1 << 10)
    monkeypatch.setattr(storage, "CHUNK_BYTES", 1 << 12)
    monkeypatch.setattr(blocks, "LARGE_FILE_BYTES", 1 << 14)
    monkeypatch.setattr(zipped, "_IN_MEMORY_BYTES", 1 << 12)
    monkeypatch.setattr(archives, "SLICE_BYTES", 1 << 12)


@pytest.fixture(params=["mounted", "remote"])
def root(request, tmp_path, settings, monkeypatch) -> str:
    """Return the test directory as a local path, or as a URI on a filesystem without in-place writes."""
    if request.param == "mounted":
        return str(tmp_path)
    host = uuid.uuid4().hex
    settings(f"fs.viewfs.mounttable.{host}.link./site", tmp_path.as_uri())
    (tmp_path / "site").symlink_to(tmp_path)
    monkeypatch.setitem(
        storage._filesystem_cache,
        f"viewfs://{host}/",
        (fs.LocalFileSystem(), str(tmp_path)),
    )
    return f"viewfs://{host}/site"


def test_parallel_single_file_write_preserves_large_member_order(
    spark, tmp_path, root, low_thresholds, settings
):
    bounds = [0, 9, 20_000, 20_009]
    archive = make_zip(
        *(("Homes", homes(start, stop)) for start, stop in pairwise(bounds))
    )
    write_tree(
        tmp_path, {"in/2024-08/a.zip": archive, "schemas.json": REGISTRY_DOCUMENT}
    )
    paths = (f"{root}/{name}" for name in ("in", "schemas.json", "extracted", "out"))
    convert.convert_latest(spark, *paths, single_file=True)
    assert list(read_tree(tmp_path / "extracted").values()) == [
        homes(*bounds[-2:]).encode()
    ]
    expected = ["area|count", *(f"é{n}|{n}" for n in range(20_009))]
    assert read_tree(tmp_path / "out") == {
        "2024-08/Homes.csv": "\n".join([*expected, ""]).encode()
    }

    # Change the input splits between scans, as happens when the cluster scales down.
    settings("spark.sql.files.maxPartitionBytes", 10_000)
    lines_df = read_file_lines(spark, f"{root}/out").select("line_no", "line")
    settings("spark.sql.files.maxPartitionBytes", 17_000)
    assert sorted(map(tuple, lines_df.collect())) == list(enumerate(expected))
    assert lines_df.sparkSession is spark


@pytest.mark.parametrize("single_file", [False, True])
def test_task_retries_do_not_lose_or_duplicate_records(
    spark, tmp_path, low_thresholds, monkeypatch, single_file
):
    read_chunks = storage.chunks
    failure_marker = tmp_path / "deaths"

    def fail_on_first_attempt(*args):
        for chunk in read_chunks(*args):
            yield chunk
            if TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise OSError("made-up loss of a node")

    members = {f"Homes {n}": homes(n * 2000, (n + 1) * 2000) for n in range(4)}
    write_tree(
        tmp_path,
        {
            "in/2024-08/a.zip": make_zip(*members.items()),
            "schemas.json": REGISTRY_DOCUMENT,
        },
    )
    monkeypatch.setattr(storage, "chunks", fail_on_first_attempt)
    paths = (
        f"{tmp_path}/{name}" for name in ("in", "schemas.json", "extracted", "out")
    )
    convert.convert_latest(spark, *paths, single_file=single_file)

    assert failure_marker.exists()
    assert sorted(read_tree(tmp_path / "extracted").values()) == sorted(
        map(str.encode, members.values())
    )
    parts = [
        data
        for name, data in read_tree(tmp_path / "out").items()
        if name.endswith(".csv")
    ]
    published = [line for data in parts for line in data.decode().splitlines()[1:]]
    assert sorted(published) == sorted(f"é{n}|{n}" for n in range(8000))


def test_large_member_is_parsed_in_parallel(spark, tmp_path, low_thresholds):
    landing = write_tree(
        tmp_path, {"2024-08/a.zip": make_zip(("Homes", homes(0, 20_000)))}
    )
    members_df = Intake.of_all(
        spark, landing, Registry.parse(REGISTRY_DOCUMENT)
    ).members
    partition_counts = (
        member_records(members_df, ["period"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 20_000
    assert len(partition_counts) > 1


def test_large_plain_file_is_read_in_splits_without_python_udfs(
    spark, tmp_path, settings, capsys
):
    content = (
        homes(0, 6000) + "\ufeff\n" + "long" * 10_000 + "\r\n" + homes(0, 6000)
    ).encode()
    settings("spark.sql.files.maxPartitionBytes", 10_000)
    result_df = records.read_file_records(
        spark, [write_tree(tmp_path, {"Homes": content})]
    )
    assert not re.search("Python|Arrow", get_query_plan(result_df, capsys))
    assert result_df.select(spark_partition_id()).distinct().count() > 1
    rows = result_df.select("record_no", "raw_line").collect()
    assert sorted(map(tuple, rows)) == list(enumerate(formats.records(content), 1))


def test_merge_parts_preserves_order_across_pieces(
    spark, tmp_path, root, monkeypatch, settings
):
    monkeypatch.setattr(output_zone, "PIECE_BYTES", 7000)
    settings("spark.sql.files.maxPartitionBytes", 5000)
    names = sorted(f"part-{n}{'é %'[n % 3]}" for n in range(12))
    parts = {
        name: "h\r\n" + "".join(f"{n},{i}\r\n" for i in range(n * 150))
        for n, name in enumerate(names)
    }
    write_tree(tmp_path / "staged/2024-08/Homes", parts)
    output_zone.merge_parts(
        spark, f"{root}/staged", [("2024-08", "Homes")], f"{root}/out"
    )
    expected = "h\n" + "".join(part.replace("\r", "")[2:] for part in parts.values())
    assert read_tree(tmp_path / "out") == {"2024-08/Homes.csv": expected.encode()}


def test_publish_files_preserves_line_order_across_pieces(
    spark, tmp_path, root, monkeypatch
):
    monkeypatch.setattr(files, "PIECE_LINES", 700)
    lines_df = spark.range(9000).selectExpr(
        "'2024-08' period", "'Homes' keyword", "8999 - id n", "string(8999 - id) line"
    )
    files.publish_files(lines_df, "n", f"{root}/out")
    assert read_tree(tmp_path / "out") == {
        "2024-08/Homes.csv": "".join(f"{n}\n" for n in range(9000)).encode()
    }


def test_merge_parts_scans_once_and_skips_subdirectories(
    spark, tmp_path, monkeypatch, capsys
):
    plans = []

    def publish_files_spy(lines_df, *args):
        plans.append(get_query_plan(lines_df, capsys))
        files.publish_files(lines_df, *args)

    monkeypatch.setattr(output_zone, "publish_files", publish_files_spy)
    parts = {
        "part-0": "",
        "part-1": "h",
        "part-2": "h\n\nh\n1",
        "part-3": "x\n2\n",
        "retry/part-1": "h\n9\n",
    }
    write_tree(tmp_path / "staged/2024-08/Homes", parts)
    output_zone.merge_parts(
        spark, f"{tmp_path}/staged", [("2024-08", "Homes")], f"{tmp_path}/out"
    )
    assert read_tree(tmp_path / "out") == {"2024-08/Homes.csv": b"h\n\nh\n1\n2\n"}
    assert plans[0].count("Format: Text") + plans[0].count(") Scan text") == 1
    assert plans[0].count("hashpartitioning") == 1


def test_many_small_part_files_bypass_the_text_source(
    spark, tmp_path, root, monkeypatch
):
    scanned_files = []
    scan_lines = line_sources.scan_lines

    def scan_lines_spy(session, locations, pattern):
        scanned_files.extend(location.rpartition("/")[2] for location in locations)
        return scan_lines(session, locations, pattern)

    monkeypatch.setattr(line_sources, "scan_lines", scan_lines_spy)
    monkeypatch.setattr(line_sources, "SMALL_FILE_BYTES", 1000, raising=False)
    templates = ["", "\ufeff", "h", "\ufeffh\r\n{0}\r\n", "h\n\n{0}é\rh\n", "h\n{0}"]
    parts = {
        f"part-{n:04d}{'é %'[n % 3]}": templates[n % 6].format(n) for n in range(2000)
    }
    parts |= {
        "part-0700 [large]": "h\n" + "long\n" * 500,
        "part-0800._COPYING_": "h\nhidden\n",
    }
    write_tree(
        tmp_path / "staged/2024-08/Homes",
        parts | {"retry/part-1": "h\n9\n", "_SUCCESS": "", "other": "h\nx"},
    )
    output_zone.resume_publishing(spark, f"{root}/staged", f"{root}/out")
    data_lines = [
        line
        for name in sorted(parts)
        for line in parts[name].removeprefix("\ufeff").splitlines()[1:]
    ]
    assert read_tree(tmp_path / "out") == {
        "2024-08/Homes.csv": "\n".join(["h", *data_lines, ""]).encode()
    }
    assert scanned_files == ["part-0700 [large]"]


def test_large_member_with_non_default_dialect_is_read_in_blocks(
    spark, tmp_path, low_thresholds
):
    member = (
        "Count;Area\n" + "".join(f"{n};a{n}\n" for n in range(9000)) + "1;é"
    ).encode("latin-1")
    write_tree(
        tmp_path,
        {
            "in/2024-08/a.zip": make_zip(("Homes", member)),
            "schemas.json": REGISTRY_DOCUMENT,
        },
    )
    paths = f"{tmp_path}/in", f"{tmp_path}/schemas.json", None, f"{tmp_path}/out"
    convert.convert_latest(
        spark, *paths, single_file=True, dialect=Dialect(DETECT, DETECT, "name")
    )
    expected = "area|count\n" + "".join(f"a{n}|{n}\n" for n in range(9000)) + "é|1\n"
    assert read_tree(tmp_path / "out") == {"2024-08/Homes.csv": expected.encode()}


def test_large_nested_archives_are_streamed_from_parent(spark, handmade, monkeypatch):
    in_memory_rows = collect_sorted_rows(
        QUERIES["nested_archive_members"](spark, handmade)
    )
    monkeypatch.setattr(nesting, "_IN_MEMORY_BYTES", 0)
    assert (
        collect_sorted_rows(QUERIES["nested_archive_members"](spark, handmade))
        == in_memory_rows
    )


def test_large_invalid_registry_version_is_skipped(spark):
    padded = REGISTRY_DOCUMENT + " " * (5 << 20)
    versions = [
        (1, NOON, "{}"),
        (2, NOON, padded),
        (3, NOON, padded + "}"),
        *((n, NOON, "[") for n in range(4, 40)),
    ]
    assert (
        get_latest_valid_document(
            create_local_df(spark, versions, SCHEMAS["schema_docs"])
        )
        == padded
    )


def test_large_archive_is_validated_in_slices_and_rejected_if_any_is_corrupt(
    spark, tmp_path, low_thresholds
):
    valid_zip = make_zip(
        *((f"Homes {n}", homes(n, n + 200)) for n in range(20)),
        method=zipfile.ZIP_STORED,
    )
    corrupt_zip = valid_zip.replace(b"218,218", b"218,219")
    landing = write_tree(
        tmp_path, {"2024-08/whole.zip": valid_zip, "2024-08/damaged.zip": corrupt_zip}
    )
    manifest_df = archives.inspect_archives(list_all_archives(spark, landing))
    assert set(
        collect_sorted_rows(
            manifest_df.select("archive_path", "fault", "entry_no", "n_records")
        )
    ) == {
        ("2024-08/damaged.zip", "bad_entry", None, None),
        ("2024-08/whole.zip", None, None, None),
        *(("2024-08/whole.zip", None, n, 200) for n in range(20)),
    }
    assert manifest_df.count() == 22


def test_record_numbering_is_consistent_for_small_and_large_content(
    spark, low_thresholds
):
    rows = [(1, homes(0, 3).encode()), (2, homes(0, 12_000).encode())]
    result_df = records.read_raw_records(
        create_local_df(spark, rows, "file_id int, content binary")
    )
    expected = [
        (file_id, n + 1, f"é{n},{n}")
        for file_id, size in ((1, 3), (2, 12_000))
        for n in range(size)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_skewed_month_gets_most_partitions(spark):
    df = spark.range(9000).selectExpr("id", "if(id < 8000, 'heavy', 'light') AS month")
    weights = {"heavy": 80 * tasks.MAX_TASK_BYTES, "light": 10 * tasks.MAX_TASK_BYTES}
    repartitioned_df = tasks.repartition_by_weight(df, ["id"], col("month"), weights)
    partition_stats = (
        repartitioned_df.groupBy(spark_partition_id())
        .agg(count("*"), count_distinct("month"))
        .collect()
    )
    assert len(partition_stats) == 90
    assert all(
        n_rows < 150 and n_months == 1 for _, n_rows, n_months in partition_stats
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    nodes = list(range(400))
    random.Random(3).shuffle(nodes)
    chain, star = nodes[:150], nodes[150:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)] * 2
    result_df = groups.connected_components(
        create_local_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (n, min(g)) for g in (chain, star) for n in g
    )


def test_archive_records_are_parsed_to_typed_columns_without_shuffle(
    spark, tmp_path, capsys
):
    landing = write_tree(tmp_path, {"2024-08/a.zip": make_zip(("Homes", homes(0, 5)))})
    plan = get_query_plan(
        Intake.of_all(spark, landing, Registry.parse(REGISTRY_DOCUMENT)).table("Homes"),
        capsys,
    )
    plan_after_extraction, _ = plan.split("MapInArrow")
    assert not re.search("Exchange|Python", plan_after_extraction)


@pytest.mark.parametrize(
    "name", ["partition_discovery", "archive_scan", "late_archives", "keyword_route"]
)
def test_metadata_queries_prune_content_column(spark, generated, capsys, name):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", get_query_plan(QUERIES[name](spark, generated), capsys)
    )
    assert read_schemas and not any("content" in schema for schema in read_schemas)


def test_file_contents_are_scanned_once(spark, generated, capsys):
    snapshot = Snapshot(spark, generated)
    malformed_df = records.find_malformed_records(snapshot.routed(), snapshot.registry)
    for result_df in QUERIES["union_members"](spark, generated), malformed_df:
        assert len(re.findall("ReadSchema: ", get_query_plan(result_df, capsys))) == 1


def test_population_changes_uses_no_window_function(spark, generated, capsys):
    assert "Window" not in get_query_plan(
        QUERIES["population_changes"](spark, generated), capsys
    )


def test_latest_partition_filter_is_pushed_down(spark, generated, capsys):
    plan = get_query_plan(QUERIES["latest_partition"](spark, generated), capsys)
    assert "EqualTo(period," in plan and "Exchange" not in plan


@pytest.mark.parametrize("name", ["population_top_areas", "sample_records"])
def test_top_n_limit_is_applied_before_shuffle(spark, generated, capsys, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_query_plan(QUERIES[name](spark, generated), capsys),
    )
