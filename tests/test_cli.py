"""End-to-end tests for the CLI commands, from argument parsing to output files."""

from __future__ import annotations

import gzip
import os

import pytest

from dropmill.cli import main
from dropmill.sources.published import read_dataset_lines
from dropmill.workspace import get_shared_folder
from tests.helpers import (
    make_zip,
    read_tree,
    make_registry_document,
    collect_sorted_rows,
    write_tree,
)

MONTHS = "2024-07", "2024-08"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command line, expanding ``@`` to the test's temporary directory."""
    write_tree(
        tmp_path,
        {"schemas.json": make_registry_document(Homes="Area, Count:IntegerType")},
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_convert(run, tmp_path, caplog):
    archive = make_zip(("Homes 1", "h\na,1"), ("Homes 2", "h\nb,2"), ("notes.txt", ""))
    write_tree(tmp_path, {"in/2024-08/a.zip": archive})
    command = (
        "convert --landing @in --registry @schemas.json --output @out --single-file"
    )
    assert run(f"{command} --strict") == 1
    assert "unrouted: 2024-08/a.zip notes.txt" in caplog.text
    assert run(f"{command} --on-collision last") == 0
    assert read_tree(tmp_path / "out") == {"2024-08/Homes.csv": b"area|count\nb|2\n"}


def test_check_then_salvage(run, tmp_path, caplog):
    archive = make_zip(("Homes", "h\na,1"))
    write_tree(tmp_path, {"in/2024-08/a.zip": archive})
    assert run("check --landing @in --registry @schemas.json") == 0
    assert "2024-08/Homes: 1 records from 1 members" in caplog.text
    write_tree(tmp_path, {"in/2024-08/cut.zip": archive[:-10]})
    assert run("check --landing @in --registry @schemas.json") == 1
    assert run("salvage --landing @in --output @saved") == 0
    assert read_tree(tmp_path / "saved") == {"2024-08/cut.zip/0/Homes": b"h\na,1"}


@pytest.mark.parametrize(
    "command", ["backfill", "refresh", "catch-up --state @state", "load-tables"]
)
def test_multi_period_commands_write_every_month(run, tmp_path, command):
    write_tree(
        tmp_path,
        {f"in/{month}/a.zip": make_zip(("Homes", "h\na,1")) for month in MONTHS},
    )
    assert run(f"{command} --landing @in --registry @schemas.json --output @out") == 0
    written = [
        name
        for name in read_tree(tmp_path / "out")
        if name.endswith((".csv", ".parquet"))
    ]
    assert [sum(month in name for name in written) for month in MONTHS] == [1, 1]


def test_commands_share_one_output_location_per_dataset(
    spark, run, tmp_path, capsys, caplog
):
    zone_args = "--landing @in --registry @schemas.json --output @out"
    output = str(tmp_path / "out")
    write_tree(tmp_path, {"in/2024-08/a.zip": make_zip(("Homes", "h\na,1"))})
    assert run(f"convert {zone_args}") == 0
    published = read_tree(output)
    assert run(f"refresh {zone_args}") == 0 == run(f"preview {zone_args}")
    assert "Homes" not in capsys.readouterr().out
    assert (
        run(f"catch-up --state @state {zone_args}")
        == 1
        == run(f"backfill --single-file {zone_args}")
    )
    assert "but this job needs single files" in caplog.text
    assert read_tree(output) == published and not (tmp_path / "state").exists()

    write_tree(tmp_path, {"in/2024-08/b.zip": make_zip(("Homes", "h\nb,2"))})
    assert run(f"refresh {zone_args}") == 0
    assert collect_sorted_rows(read_dataset_lines(spark, output)) == [
        ("2024-08", "Homes", "a|1"),
        ("2024-08", "Homes", "b|2"),
    ]


def test_convert_accepts_dialect_options_and_cleans_up_intermediate_files(
    spark, run, tmp_path
):
    write_tree(
        tmp_path,
        {"in/2024-08/a.zip": make_zip(("Homes", "h\né,a:1".encode("latin-1")))},
    )
    files_before = set(os.listdir(get_shared_folder(spark)))
    options = "--single-file --encoding iso-8859-1 --delimiter : --output-delimiter ,"
    assert (
        run(f"convert --landing @in --registry @schemas.json --output @out {options}")
        == 0
    )
    assert read_tree(tmp_path / "out") == {
        "2024-08/Homes.csv": 'area,count\n"é,a",1\n'.encode()
    }
    assert set(os.listdir(get_shared_folder(spark))) == files_before


def test_preview_does_not_modify_output(run, tmp_path, capsys):
    published = {"2024-08/Homes.csv": b"area|count\na|1\ngone|0\n"}
    write_tree(tmp_path / "out", published)
    write_tree(tmp_path, {"in/2024-08/a.zip": make_zip(("Homes", "h\na,1\na,1\nb,2"))})
    assert run("preview --landing @in --registry @schemas.json --output @out") == 0
    assert "|2024-08|Homes|2|1|" in capsys.readouterr().out.replace(" ", "")
    assert read_tree(tmp_path / "out") == published


def test_extract_then_convert_files(run, tmp_path):
    write_tree(tmp_path, {"in/2024-08/a.zip": make_zip(("sub/_Homes [1]", "h\na,01"))})
    write_tree(
        tmp_path, {"files/2024-07/_sub/Homes [%20é+]": "\ufeff\n \nh\r\nb,2\r\rc,3"}
    )
    assert run("extract --landing @in --extraction @files") == 0
    assert (
        run("convert-files --extraction @files --registry @schemas.json --output @out")
        == 0
    )
    expected = {
        "2024-07/Homes.csv": b"area|count\nb|2\nc|3\n",
        "2024-08/Homes.csv": b"area|count\na|1\n",
    }
    assert read_tree(tmp_path / "out") == expected


def test_merge_parts_then_upgrade_header(run, tmp_path):
    parts = {
        "part-0": "",
        "part-1": "count\r\n1\r\n",
        "part-2": "count\n2",
        "other": "h\n3\n",
    }
    write_tree(tmp_path / "staged/2024-08/Homes", parts)
    assert run("merge-parts --staging @staged --output @out/new 2024-08 Homes") == 0
    assert read_tree(tmp_path / "out/new") == {"2024-08/Homes.csv": b"count\n1\n2\n"}
    for _ in range(2):
        assert run("upgrade --registry @schemas.json --output @out/new") == 0
        assert read_tree(tmp_path / "out/new") == {
            "2024-08/Homes.csv": b"area|count\n|1\n|2\n"
        }


def test_merge_parts_fails_on_missing_directory(run, tmp_path, caplog):
    write_tree(tmp_path / "staged/2024-08/Homes", {"part-0": "h\n"})
    assert run("merge-parts --staging @staged --output @out 2024-07 Homes") == 1
    assert "2024-07/Homes" in caplog.text


def test_recover_rerun_does_not_overwrite_newer_file(run, tmp_path):
    write_tree(
        tmp_path / "staged/2024-08/Homes", {"part-0": "h\nstaged\n", "_SUCCESS": ""}
    )
    write_tree(tmp_path / "staged/2024-07/Homes", {"part-0": "h\nunfinished\n"})
    assert run("recover --staging @staged --output @out") == 0
    assert read_tree(tmp_path / "out") == {"2024-08/Homes.csv": b"h\nstaged\n"}
    write_tree(tmp_path / "out", {"2024-08/Homes.csv": "h\nnewer\n"})
    assert run("recover --staging @staged --output @out") == 0
    assert read_tree(tmp_path / "out") == {"2024-08/Homes.csv": b"h\nnewer\n"}


def test_query(spark, run, tmp_path, handmade):
    assert run(f"query volume_drift --snapshot {handmade} --save @drift") == 0
    assert "flag" in spark.read.parquet(f"{tmp_path}/drift").columns


def test_convert_accepts_quoting_and_compression_options(run, tmp_path):
    write_tree(
        tmp_path,
        {"in/2024-08/a.zip": make_zip(("Homes.gz", gzip.compress(b'h\n"a""\nb",1\n')))},
    )
    options = '--decompress --multi-line --escape " --output-escape " --single-file'
    assert (
        run(f"convert --landing @in --registry @schemas.json --output @out {options}")
        == 0
    )
    assert read_tree(tmp_path / "out") == {
        "2024-08/Homes.csv": b'area|count\n"a""\nb"|1\n'
    }
    assert (
        run(
            "split --file @out/2024-08/Homes.csv --output @pieces --piece-bytes 5 --delimiter |"
        )
        == 0
    )
    assert [path.parent.name for path in tmp_path.glob("pieces/*/*.txt")] == [
        "piece_no=2"
    ]


def test_catch_up_then_compact(run, tmp_path, caplog):
    for n in range(2):
        write_tree(tmp_path, {f"in/2024-08/{n}.zip": make_zip(("Homes", f"h\na,{n}"))})
        assert (
            run(
                "catch-up --landing @in --registry @schemas.json --output @out --state @state"
            )
            == 0
        )
    assert run("compact --parts @out --output @compacted") == 0
    assert "2 parts packed into 1 files" in caplog.text


def test_sql_export_fetch_and_keys_commands(spark, run, tmp_path):
    write_tree(tmp_path, {"in/2024-08/a.zip": make_zip(("Homes", "h\na,1\na,2\nb,10"))})
    zone_args = f"--landing {tmp_path}/in --registry {tmp_path}/schemas.json"
    assert (
        main(
            [
                "sql",
                "SELECT area, count FROM {Homes}",
                *zone_args.split(),
                "--save",
                f"{tmp_path}/homes",
            ]
        )
        == 0
    )
    assert run("export --table @homes --export @export count") == 0
    assert run("fetch --export @export count --low 2 --save @fetched") == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/fetched")) == [
        ("a", 2),
        ("b", 10),
    ]
    assert run(f"keys {zone_args} --save @keys") == 0
    assert {
        row[1:3] for row in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/keys"))
    } == {
        ("count", "(record)"),
        ("count", "area"),
    }
