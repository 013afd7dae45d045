"""Tests for the monthly conversion on a real filesystem. All archives, including corrupt ones, are synthetic."""

from __future__ import annotations

import os
import random
from dataclasses import dataclass
from pathlib import Path

import pytest

from dropmill.errors import (
    InvalidRegistry,
    MissingDirectoryError,
    NoDatedDirectoryError,
    RejectedDeliveryError,
)
from dropmill.operators.dialects import DETECT, Dialect
from dropmill.plans import convert, typed_tables
from dropmill.sinks import files
from dropmill.sinks.reports import read_report
from dropmill.sources.published import read_dataset_lines
from dropmill.storage import literal_glob
from tests.helpers import (
    make_zip,
    read_tree,
    make_registry_document,
    collect_sorted_rows,
    write_tree,
)

REGISTRY = make_registry_document(
    Population="Number, Year, Series, Value, Footnotes, Source",
    Housing="Area, Homes:IntegerType",
)
HOUSING_HEADER = b"area|homes\n"


def make_housing_zip(*records: str, name: str = "Housing.csv") -> bytes:
    return make_zip((name, "\n".join(["Area,Homes", *records])))


@dataclass
class Workspace:
    """Directory layout of a test installation. The root's name contains a month, which the job must ignore."""

    root: Path

    def __post_init__(self) -> None:
        self.landing, self.extraction, self.output, self.registry = (
            str(self.root / name)
            for name in ("landing", "extracted", "out [1]", "schemas.json")
        )
        write_tree(self.root, {"schemas.json": REGISTRY})

    def upload(self, uploads: dict[str, bytes]) -> None:
        write_tree(Path(self.landing), uploads)

    def convert(self, spark, **options) -> convert.Conversion:
        paths = self.landing, self.registry, self.extraction, self.output
        return convert.convert_latest(spark, *paths, **options)

    def leftovers(self) -> list[Path]:
        paths = (path for path in self.root.rglob("*"))
        return [
            path
            for path in paths
            if "staging" in path.name or path.name == "_temporary"
        ]


@pytest.fixture
def site(tmp_path) -> Workspace:
    return Workspace(tmp_path / "2019-05")


def test_single_file_output_matches_expected_bytes(spark, site):
    csv_text = (
        "id,yr,name,val,notes,src\r\n"
        '001,2020,Mid-year estimate,12.50,,"Census office, table 4"\r\n'
        '002,2021,Urban|rural ratio,"1,204", revised ,Enquête\r\n'
        "003,2022,Density\r\n"
    )
    site.upload({"2024-08/drop.zip": make_zip(("Population_2024.csv", csv_text))})
    conversion = site.convert(spark, single_file=True)
    expected = (
        "number|year|series|value|footnotes|source\n"
        "001|2020|Mid-year estimate|12.50||Census office, table 4\n"
        '002|2021|"Urban|rural ratio"|1,204|revised|Enquête\n'
        "003|2022|Density|||\n"
    )
    assert read_tree(site.output) == {"2024-08/Population.csv": expected.encode()}
    assert read_tree(site.extraction) == {
        "2024-08/2024-08/drop.zip/Population_2024.csv": csv_text.encode()
    }
    assert [tuple(row) for row in conversion.datasets] == [
        ("2024-08", "Population", 1, 3)
    ]
    assert not site.leftovers()


def test_rerun_overwrites_only_affected_datasets(spark, site):
    site.upload({"2024-07/a.zip": make_housing_zip("july,1")})
    site.convert(spark)
    combined_zip = make_zip(
        ("Housing.csv", "h\nold,2"), ("Population.csv", "h\n1,2,3,4,5,6")
    )
    site.upload({"2024-08-01/a.zip": combined_zip})
    site.convert(spark)
    site.upload(
        {
            "2024-08-15/a.zip": make_housing_zip("new,3"),
            "2024-08-15/b.zip": make_housing_zip("new,+03"),
        }
    )
    for _ in range(2):
        site.convert(spark)
        assert collect_sorted_rows(read_dataset_lines(spark, site.output)) == [
            ("2024-07", "Housing", "july|1"),
            ("2024-08", "Housing", "new|3"),
            ("2024-08", "Housing", "new|3"),
            ("2024-08", "Population", "1|2|3|4|5|6"),
        ]
    parts = [
        data
        for name, data in read_tree(site.output).items()
        if "=Housing/part-" in name
    ]
    assert parts and all(part.startswith(HOUSING_HEADER) for part in parts)
    assert not site.leftovers()


def test_empty_dataset_overwrites_previous_output(spark, site):
    site.upload({"2024-08/a.zip": make_housing_zip("old,1")})
    site.convert(spark)
    site.upload({"2024-08/a.zip": make_housing_zip()})
    site.convert(spark)
    assert [
        data for name, data in read_tree(site.output).items() if "/part-" in name
    ] == [HOUSING_HEADER]


@pytest.mark.parametrize("seed", range(2))
def test_output_is_independent_of_record_distribution_across_archives(
    spark, site, seed
):
    rng = random.Random(seed)
    records = [f"area {n % 7},{n % 5}" for n in range(60)]
    members_by_archive = {}
    for record in records:
        members_by_archive.setdefault(rng.randrange(4), {}).setdefault(
            rng.randrange(3), []
        ).append(record)
    for archive_id, members in members_by_archive.items():
        entries = [
            ("Housing.csv", "\n".join(["header", *lines])) for lines in members.values()
        ]
        site.upload({f"2024-08/{archive_id}.zip": make_zip(*entries)})
    site.convert(spark)
    published = [
        line for *_, line in collect_sorted_rows(read_dataset_lines(spark, site.output))
    ]
    assert published == sorted(record.replace(",", "|") for record in records)


def test_invalid_input_is_reported_and_skipped(spark, site):
    names = "../Housing.csv", "housing.csv", "__MACOSX/._Housing.csv", "Housing.csv"
    site.upload(
        {
            "2024-08/mixed.zip": make_zip(
                *((name, f"h\n{i},1") for i, name in enumerate(names))
            ),
            "2024-08/cut.zip": make_housing_zip("lost,1")[:-30],
            "2024-08/empty.zip": b"",
            "2024-13/drop.zip": make_housing_zip("lost,2"),
        }
    )
    conversion = site.convert(spark, single_file=True)
    assert read_tree(site.output) == {"2024-08/Housing.csv": HOUSING_HEADER + b"3|1\n"}
    assert collect_sorted_rows(read_report(spark, conversion.report)) == [
        ("bad_month", "2024-13", None, None),
        ("metadata", "2024-08/mixed.zip", 2, names[2]),
        ("no_bytes", "2024-08/empty.zip", None, None),
        ("no_directory", "2024-08/cut.zip", None, None),
        ("unrouted", "2024-08/mixed.zip", 1, names[1]),
        ("unsafe_name", "2024-08/mixed.zip", 0, names[0]),
    ]


@pytest.mark.parametrize(
    ("path", "content", "named"),
    [
        ("2024-08/b.zip", make_housing_zip(name="housing.csv"), "housing.csv"),
        ("2024-08/b.zip", make_housing_zip(name="../Housing.csv"), "../Housing.csv"),
        ("2024-08/b.zip", b"", "2024-08/b.zip"),
        ("2024-13/b.zip", make_housing_zip(), "2024-13"),
    ],
    ids=["unrouted", "unsafe", "unreadable", "bad month"],
)
def test_strict_mode_fails_before_writing(spark, site, path, content, named):
    site.upload({"2024-08/a.zip": make_housing_zip("fine,1"), path: content})
    with pytest.raises(RejectedDeliveryError, match=named):
        site.convert(spark, strict=True)
    assert read_tree(site.output) == {} and not os.path.exists(site.extraction)


def test_strict_mode_reports_all_invalid_inputs(spark, site):
    site.upload({f"2024-08/{n}.zip": b"" for n in range(12)})
    with pytest.raises(RejectedDeliveryError, match="12 inputs") as exc_info:
        site.convert(spark, strict=True)
    assert exc_info.value.report in str(exc_info.value)
    assert read_report(spark, exc_info.value.report).count() == 12


def test_oversized_member_fails_run_and_preserves_existing_dataset(spark, site):
    site.upload({"2024-08/a.zip": make_housing_zip("fine,1")})
    site.convert(spark, single_file=True, max_member_bytes=1000)
    before = read_tree(site.output), read_tree(site.extraction)
    site.upload(
        {
            "2024-08/a.zip": make_housing_zip("changed,2"),
            "2024-08/b.zip": make_housing_zip("x" * 5000),
        }
    )
    with pytest.raises(RejectedDeliveryError) as exc_info:
        site.convert(spark, single_file=True, max_member_bytes=1000)
    assert (read_tree(site.output), read_tree(site.extraction)) == before
    assert collect_sorted_rows(read_report(spark, exc_info.value.report)) == [
        ("oversized", "2024-08/b.zip", 0, "Housing.csv")
    ]


def test_non_default_csv_dialects_are_converted_and_reported(spark, site):
    members = {
        "Housing 1": "\n HOMES ;Area\r\n7;Bézièrs, est\r\n".encode("latin-1"),
        "Housing 2": "\ufeffa\tb\nZoë;x\t8".encode(),
    }
    site.upload({"2024-08/a.zip": make_zip(*members.items())})
    conversion = site.convert(
        spark, single_file=True, dialect=Dialect(DETECT, DETECT, "name", ";")
    )
    assert read_tree(site.output) == {
        "2024-08/Housing.csv": 'area;homes\nBézièrs, est;7\n"Zoë;x";8\n'.encode()
    }
    assert collect_sorted_rows(
        spark.read.json(literal_glob(conversion.dialects)).select(
            "encoding", "delimiter", "binding"
        )
    ) == [
        ("iso-8859-1", ";", "name"),
        ("utf-8", "\t", "position"),
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_single_column_null_is_written_as_empty_line(spark, site, single_file):
    write_tree(
        site.root, {"schemas.json": make_registry_document(Housing="Homes:IntegerType")}
    )
    site.upload({"2024-08/a.zip": make_housing_zip("x", "2")})
    site.convert(spark, single_file=single_file)
    (content,) = (
        data
        for name, data in read_tree(site.output).items()
        if name.endswith((".csv", ".txt"))
    )
    assert content == b"homes\n\n2\n"


def test_interrupted_run_leaves_complete_files_and_rerun_recovers(spark, site):
    def upload(value: int) -> None:
        site.upload(
            {
                "2024-08/a.zip": make_zip(
                    ("Housing", f"h\na,{value}"), ("Population", f"h\n{value}")
                )
            }
        )

    def interrupt(*_):
        assert site.leftovers()
        raise InterruptedError

    def read_first_records() -> list[bytes]:
        return [
            data.splitlines()[1] for _, data in sorted(read_tree(site.output).items())
        ]

    upload(1)
    site.convert(spark, single_file=True)
    upload(2)
    with pytest.raises(InterruptedError):
        site.convert(spark, single_file=True, on_published=interrupt)
    assert read_first_records() == [b"a|2", b"1|||||"]
    site.convert(spark, single_file=True)
    assert read_first_records() == [b"a|2", b"2|||||"] and not site.leftovers()


@pytest.mark.parametrize("single_file", [False, True])
def test_empty_latest_directory_publishes_nothing(spark, site, single_file):
    site.upload({"2024-07/a.zip": make_housing_zip("july,1")})
    os.mkdir(f"{site.landing}/2024-08")
    assert site.convert(spark, single_file=single_file).datasets == []
    assert read_tree(site.output) == {}


def test_landing_zone_must_exist_and_contain_dated_directory(spark, site):
    with pytest.raises(MissingDirectoryError, match="landing"):
        site.convert(spark)
    site.upload(
        {
            "misc/2024-08.zip": make_housing_zip(),
            "2024-00/a.zip": make_housing_zip(),
            "2099-01.txt": b"",
        }
    )
    with pytest.raises(NoDatedDirectoryError):
        site.convert(spark)


def test_registry_is_validated_first(spark, site):
    write_tree(site.root, {"schemas.json": '{"homes": {"keyword": "Housing"}}'})
    with pytest.raises(InvalidRegistry, match="'homes' lacks .* 'fields'"):
        site.convert(spark)


def test_failed_write_preserves_previous_file(spark, site, monkeypatch):
    site.upload({"2024-08/a.zip": make_housing_zip("old,1")})
    site.convert(spark, single_file=True)
    site.upload({"2024-08/a.zip": make_housing_zip("new,2")})

    def raise_disk_full(*_):
        raise OSError("the disk is full")

    monkeypatch.setattr(files, "_list_parts", raise_disk_full)
    with pytest.raises(OSError, match="disk is full"):
        site.convert(spark, single_file=True)
    assert read_tree(site.output) == {
        "2024-08/Housing.csv": HOUSING_HEADER + b"old|1\n"
    }
    assert not site.leftovers()


def test_only_stale_months_are_reprocessed(spark, site):
    site.upload(
        {
            "2024-07/a.zip": make_housing_zip("july,1"),
            "2024-08/a.zip": make_housing_zip("august,1"),
        }
    )
    paths = site.landing, site.registry, site.output
    assert len(convert.convert_stale(spark, *paths).collect()) == 2
    august_stat = os.stat(f"{site.output}/2024-08/Housing.csv")
    site.upload({"late 2024-07/b.zip": make_housing_zip("late,2")})
    assert collect_sorted_rows(convert.convert_stale(spark, *paths)) == [
        ("2024-07", "Housing", 2, 1)
    ]
    assert (
        read_tree(site.output)["2024-07/Housing.csv"]
        == HOUSING_HEADER + b"july|1\nlate|2\n"
    )
    assert (
        os.stat(f"{site.output}/2024-08/Housing.csv").st_mtime_ns
        == august_stat.st_mtime_ns
    )
    assert convert.convert_stale(spark, *paths).isEmpty()


def test_reloading_period_overwrites_only_its_partition(spark, site, tmp_path):
    earlier_uploads = {
        "2024-06/a.zip": make_housing_zip("june,1"),
        "2024-07/a.zip": make_housing_zip("july,2"),
    }
    site.upload({**earlier_uploads, "2024-08/a.zip": make_housing_zip("august,3")})
    typed_tables.load_tables(spark, site.landing, site.registry, site.output)
    resent_dir = write_tree(
        tmp_path / "resent",
        {
            "2024-07/a.zip": make_housing_zip(),
            "2024-08/a.zip": make_housing_zip(" x ,y"),
        },
    )
    (entry,) = typed_tables.load_tables(spark, resent_dir, site.registry, site.output)
    df = typed_tables.read_typed_table(spark, site.output, entry)
    assert df.dtypes == [
        ("area", "string"),
        ("homes", "int"),
        ("delivery_period", "string"),
    ]
    assert collect_sorted_rows(df) == [(" x ", None, "2024-08"), ("june", 1, "2024-06")]
