"""Edge-case snapshot for tests. All data, including the corrupt files, is synthetic."""

from __future__ import annotations

import json
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dropmill.sources.snapshot import SCHEMAS
from tests.helpers import make_zip, make_registry_document

# Just before the spring DST transition in New York, when clocks skip an hour.
BASE_TIME = datetime(2024, 3, 10, 1, 45)
RESIDENTS_SERIES = "Residents at mid-year"

DATASETS = {
    "PopulationAge": "Number, Year:IntegerType, Age_Band",
    "Population": "Number, Year, Series, Value, Footnotes, Source",
    "Housing": "Area_Code, YEAR:IntegerType, Dwellings:IntegerType, Vacancy.Rate:DoubleType,"
    " Floor Area:DoubleType, Surveyed_On:DateType",
    "Land.Use": "Period, Keyword:integertype, ÉTAT, Value:DoubleType",
    "a b+c%": "x`y, z:IntegerType",
}

POPULATION_CSV = (
    "\ufeff\r\n \t\nNumber,Year,Series,Value,Footnotes,Source\r\n"
    f'001,2020,{RESIDENTS_SERIES},"1,204", revised ,"Office, table 4"\r'
    f"001,2020,{RESIDENTS_SERIES},7,,x\n002,20x0,{RESIDENTS_SERIES},,,\n,2021,{RESIDENTS_SERIES}\n\x1f\n"
    ' #1,2021,a|b,"q\\"r","q""r",back\\slash\n'
    '"q"",r",12,1\n"open, to the end\\\n"",  ,"\\\\",\u2028,"a" b,c,extra,\n'
    "Number,Year,Series,Value,Footnotes,Source\n\ufeffmid-file mark,,,,,\n"
    f'003,2022,long,1,"{"note, " * 4000}",src'
)
HOUSING_CSV = (
    "area,year,n,rate,floor,on\n"
    "001,2020,10,0.0001,1e7,2020-01-01\n001,+2020,007, 7.5 ,-0.0,x\n001,2020,0,NaN,Inf,\n"
    "002, 2020,2147483648,nan,1d,\n002,2021,-2147483648,.5,5.,\n003,٢٠٢٠,1.0,-Infinity,0x10,\n"
    "003,2022,4,0.0,2.401e21,\n003,2022,5,1e400,123456789.125,\n"
)
LATIN1_CSV = "Number,Year,Series,Value\r\n004,2020,Ménages,5\r\n".encode("latin-1")


def timestamp_at(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def _corrupt_archive(archive: bytes, marker: bytes) -> bytes:
    return archive.replace(marker, marker.upper())


def _make_landing_files() -> list[tuple]:
    def make_csv(n: int) -> str:
        return f"h\n{n},2020,{RESIDENTS_SERIES},{n}\n"

    nested_zip = make_zip(
        ("deep/Housing.csv", HOUSING_CSV), ("cut.zip", b"PK\x03"), ("../Population", "")
    )
    uncompressed_zip = make_zip(
        ("Population_a.csv", make_csv(1)),
        ("Population_b.csv", "h\nflip me\n"),
        ("folder/", ""),
        ("../Population_c.csv", make_csv(2)),
        method=zipfile.ZIP_STORED,
    )
    valid_zip = make_zip(
        ("Housing.csv", HOUSING_CSV), ("Population.csv", POPULATION_CSV)
    )
    files = {
        "b 2024-03/drop [1].zip": make_zip(
            ("data/", ""),
            ("data/Population.csv", POPULATION_CSV),
            ("Housing 5%.csv", HOUSING_CSV),
            ("Housing 5%.csv", "only a header"),
            ("_Population[1].csv", LATIN1_CSV),
            ("__MACOSX/._Population.csv", b"\x00\x05"),
            ("a b+c%.csv", "h\n#x,1\ny,z"),
            ("Land.Use.csv", "h\n2024-01,k,é,1\n"),
            ("LandxUse.csv", "h\n1\n"),
            ("PopulationAge.csv", ""),
        ),
        "b 2024-03/_second.zip": make_zip(
            ("data/Population.csv", POPULATION_CSV),
            ("/Population.csv", make_csv(3)),
            ("a/../Population.csv", make_csv(4)),
            ("two..dots.bin", bytes(300_000)),
            ("population.csv", make_csv(5)),
            (
                "bundle.zip",
                make_zip(
                    ("x/", ""),
                    ("inner.zip", nested_zip),
                    ("Population.ZIP", nested_zip),
                ),
            ),
        ),
        "b 2024-03/cut.zip": valid_zip[:-150],
        "b 2024-03/flipped.zip": _corrupt_archive(uncompressed_zip, b"flip me"),
        "b 2024-03/empty.zip": b"",
        "b 2024-03/text.zip": b"not an archive",
        "b 2024-03/nothing.zip": make_zip(),
        "b 2024-03/UPPER.ZIP": valid_zip,
        "b 2024-03/day=1/2023-01.zip": valid_zip,
        "a_2024-03-31/prefixed.zip": b"stub" + valid_zip,
        "12023-11/clean.zip": make_zip(
            ("Population.csv", make_csv(6)), ("__MACOSX/x", "")
        ),
        "12023-11/headers.zip": make_zip(("Housing.csv", "header\n \n")),
        "2023-08_2025-01/folders.zip": make_zip(("only/", "")),
        "2024-13/drop.zip": valid_zip,
        "misc/2024-04.zip": valid_zip,
        "unlisted 2024-01/drop.zip": valid_zip,
        "2099-01.zip": valid_zip,
    }
    for chain_index in (3, 0, 5, 1, 4, 2, 6):
        members = [
            (f"Population_{n}.csv", make_csv(100 + n))
            for n in (chain_index, chain_index + 1)
        ]
        files[
            f"{'2023-12' if chain_index % 2 else 'dt=2024-01'}/chain {chain_index * 3 % 7}.zip"
        ] = make_zip(*members)
    files["2023-12/resent.zip"] = files["2023-12/chain 3.zip"]
    minutes = [0, 30, 60, 90.00001, 90.00001, 200, 215, 244, 1335, 1335.5]
    return [
        (
            path,
            ["hub", "hub", "Hub", None, "hub", ""][i % 6],
            timestamp_at(minutes[i % 10]),
            len(data),
            data,
        )
        for i, (path, data) in enumerate(files.items())
    ]


def _make_schema_docs() -> list[tuple]:
    old_registry = make_registry_document(
        Population="Number, NUMBER:LongType", Housing="a", Rain="a", PopulationAge="a"
    )
    no_fields_registry = json.dumps({"x": {"keyword": "Population", "fields": []}})
    documents = [
        (1, -50, old_registry),
        (2, 10, no_fields_registry),
        (3, 10, "{}"),
        (4, 20, make_registry_document(**DATASETS)),
        (5, 30, '{"a": {"keyword": 1, "fields": []}}'),
        (6, 30, '{"a": {"keyword": "k", "fields": {}}}'),
        (7, 30, '{"a": {"keyword": "k", "fields": [{"name": "n", "type": null}]}}'),
        (8, 30, '{"a": {"keyword": "k", "fields": []}} trailing'),
        (9, 30, "{'a': 1}"),
        (10, 30, "null"),
        (11, 30, ""),
        *((version, 40, "[]") for version in range(12, 30)),
    ]
    return [
        (version, timestamp_at(minutes), text) for version, minutes, text in documents
    ]


def _make_extracted_files() -> list[tuple]:
    data_rows = "".join(f"2020,00{n},{n}.5,{RESIDENTS_SERIES},src,\n" for n in range(5))
    files = [
        ("2024-01", "Population.csv", POPULATION_CSV),
        ("2024-01", "copy/Population.csv", POPULATION_CSV),
        ("2024-02", "_Population[1].csv", LATIN1_CSV),
        (
            "2024-02",
            "Population 2.csv",
            ' YEAR ,"number",value,Series,year,\n' + data_rows,
        ),
        ("2024-03", "Population_tabs.csv", 'a\tb\t"c,d"\n1\t"x\ty"\t\tz,z\n'),
        ("2024-03", "Population_empty.csv", ""),
        ("2024-01", "Housing.csv", HOUSING_CSV),
        ("2024-02", "Housing_semi.csv", "a;b\tc\n" + HOUSING_CSV.replace(",", ";")),
        ("2024-03", "Housing_blank.csv", "\ufeff \r\n\r"),
        (
            "2024-04",
            "Housing.csv",
            "area_code,year,dwellings,vacancy.rate,floor area,surveyed_on,x",
        ),
        ("2024-01", "Land.Use.csv", "Period,Keyword,ÉTAT,Value\r2024-01,k,é,1\r,,,\r"),
        (
            "2024-02",
            "Land.Use.csv",
            "état,period\n\ufeff".encode() + b"\xff\xe2\x82,\xed\xa0\x80",
        ),
        ("2024-01", "a b+c%.csv", "z,x`y\n#x,1\n"),
        ("2024-01", "PopulationAge.csv", "number,year,age_band\n1,2,3\n"),
        ("2024-01", "__MACOSX/._Population.csv", b"\x00\x05\n1"),
        ("2024-01", "__MACOSX/._Remarks.csv", "h\n1"),
        (
            "2024-01",
            "Rain.csv",
            "day,,mm,n,none\n1,a, 1.5,+2\n2,,NaN,2147483647,,extra\n",
        ),
        ("2024-02", "Rain_2.csv", "day,,mm,n,none\n2147483648\n"),
        ("2024-02", "export.csv", "only a header"),
        ("2024-02", "blank.csv", " \n"),
        ("2024-02", "readme.txt", "a\nb\n"),
        (
            "2024-01",
            "Remarks.csv",
            '\n"num\nber",year,remark\r\n1,2020,"a ""b"", c\r\n\r\nd\re"\r\n\r\n \n'
            '2,, back\\slash ,extra\n"",2021,"ends in \\"\n3,"""",""""""\n#4\n5,6,"\\""\\\\"',
        ),
    ]
    return [
        (
            100 - i,
            period,
            path,
            timestamp_at([-60, 10, 10, 20, 0][i % 5]),
            data.encode() if type(data) is str else data,
        )
        for i, (period, path, data) in enumerate(files)
    ]


def _make_staged_files() -> list[tuple]:
    directories = {
        ("2024-01", "Population"): {
            "part-0": "",
            "part-10": "h|1\r\na\r\n\r\nh|1\rb",
            "part-2": "other header\n\n",
            "part-3 [é].csv": "\nc\n",
            "part-4": "only a header",
            "part-30 %._COPYING_": "h\r\nunder a name\r\n\r\nthat Spark hides",
            ".part-2.crc": "x\ny\n",
            "_temporary/0/part-5": "h\nlost\n",
            "_SUCCESS": "",
        },
        ("2024-01", "Housing"): {
            "part-0": "h\nunfinished\n",
            "_temporary/_SUCCESS": "",
        },
        ("2024-02", "Housing"): {"part-0": "", "_SUCCESS": ""},
        ("2023-01", "a b+c%"): {"part-0": "\n", "_SUCCESS": ""},
        ("2023-02", "Housing"): {"part-0": "h\nnever published\n"},
    }
    return [
        (*key, name, text)
        for key, files in directories.items()
        for name, text in files.items()
    ]


def _make_published_lines() -> list[tuple]:
    header = "number|year|series|value|footnotes|source"
    files = {
        ("2024-01", "Population"): [
            "",
            " ",
            header,
            '1|"a|b"|""| x |"q\\"',
            header,
            "",
            "1|2",
            "1|2",
        ],
        ("2024-02", "Population"): [
            "year|number",
            "2020|#1|extra",
            " ",
            "year|number",
            '""| ',
            '"a|b',
        ],
        ("2024-03", "Population"): [header],
        ("2024-01", "Housing"): ["year|year", "1|2"],
        ("2024-02", "Housing"): ["floor area"],
        ("2024-03", "Rain"): ["day", "day", "1|2"],
        ("2023-11", "Land.Use"): ["period|keyword|état|value", "a|b|c|d"],
    }
    return [
        (
            period,
            keyword,
            3 * line_index - 2,
            timestamp_at(5000 if period == "2023-11" else 60),
            line,
        )
        for (period, keyword), lines in files.items()
        for line_index, line in enumerate(lines)
    ]


def _make_population_rows() -> list[tuple]:
    values = [
        "1.23",
        "-1.23",
        "1.23",
        "1.23",
        "123",
        "123.000001",
        "0.0123",
        "0.012299",
        "0",
    ]
    records = [
        ("2024-01", 0, "001", "2020", RESIDENTS_SERIES, "1,204", "a; b ;a;;", "s"),
        ("2024-01", 0, "001", "2020", RESIDENTS_SERIES, "1204.0", None, "s "),
        ("2024-01", 5, "001", "2020", RESIDENTS_SERIES, " 1300 ", 'q"|\\\r\n\nz', ""),
        ("2024-02", 1, "001", "2020", RESIDENTS_SERIES, None, ";", None),
        ("2024-03", 2, "001", "2020", RESIDENTS_SERIES, " 1300 ", "a" * 17000, "s"),
        ("2023-12", 99, "001", "2020", RESIDENTS_SERIES, "1", None, "s"),
        ("2024-02", 1, "001", "2021", RESIDENTS_SERIES, "5", None, "s"),
        ("2024-03", 2, "001", "2022", RESIDENTS_SERIES, None, None, "s"),
        ("2024-01", 0, "003", "2022", RESIDENTS_SERIES, "10", "a", "s"),
        (
            "2024-01",
            0,
            "0000001",
            "2022",
            RESIDENTS_SERIES,
            "999999999999999.999999",
            None,
            "s",
        ),
        ("2024-01", 0, "002", "2022", RESIDENTS_SERIES, "10.0", None, "s"),
        ("2024-01", 0, "002", "2021", "Households", "3", None, "s"),
        ("2024-02", 0, "002", "2021", "Households", "n/a", None, "s"),
        ("2024-03", 0, None, None, None, None, None, None),
        ("2024-03", 0, "", "", "", "", "", ""),
        ("2024-03", 0, " NUMBER\t", "Year", "Series", "Value", "b", "s"),
        ("2024-03", 0, " #4", "2020\n", "x", "1e7", "b", "s"),
        ("2024-03", 0, "004", "+2020", " ", "1234567890123456", None, "s"),
        ("2024-03", 0, "004", "2020", "Residents per km²", "1.1234567", None, "s"),
        ("2024-03", 0, "004", "2021", "Residents per km²", "\t", None, "s"),
        *(
            ("2024-01", 0, "005", str(2000 + 2 * i), "x", v, None, "t")
            for i, v in enumerate(values)
        ),
        *(
            ("2024-01", 0, "006", str(2000 + i), "x", str(i // 5), None, "t")
            for i in range(6)
        ),
        *(
            ("2024-01", 0, "007", str(2000 + i), "x", str(7 - 3 * i), None, "t")
            for i in range(4)
        ),
    ]
    rows = [
        (minutes, i, period, timestamp_at(minutes), *rest)
        for i, (period, minutes, *rest) in enumerate(records)
    ]
    return rows + rows[:3] + rows[13:15] * 2


def _make_documents() -> list[tuple]:
    texts = [None, "", " ", '""', "%N", "%0A", "\\N", "a\r\nb\rc\nd", '\\"|\\']
    texts += ["\x00\x1a\ufeff\uffff\u2028😀", "#x"]
    rows = [(i, text, texts[-i], text, i or None) for i, text in enumerate(texts)]
    return [*rows, (99, "long " * 300_000, None, None, None)]


def _make_landing_dirs() -> list[tuple]:
    created_minutes = {
        "b 2024-03": 60,
        "a_2024-03-31": 60,
        "2024-02 empty": 30,
        "dt=2024-01": -100,
        "2023-12": 0,
        "12023-11": -500,
        "2023-08_2025-01": -900,
        "2024-13": -900,
        "2025-00": -900,
        "misc": -900,
    }
    return [(name, timestamp_at(minutes)) for name, minutes in created_minutes.items()]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a snapshot as Parquet files. Tables missing from ``tables`` are written empty."""
    arrow_types = {
        "string": pa.string(),
        "bigint": pa.int64(),
        "binary": pa.binary(),
        "boolean": pa.bool_(),
    }
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(",")]
        schema = pa.schema(
            [
                (col_name, arrow_types.get(col_type, pa.timestamp("us")))
                for col_name, col_type in columns
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_snapshot(output_dir: Path) -> str:
    return write_tables(
        output_dir,
        {
            "landing_dirs": _make_landing_dirs(),
            "landing_files": _make_landing_files(),
            "schema_docs": _make_schema_docs(),
            "extracted_files": _make_extracted_files(),
            "edited_files": [(*file[:3], file[-1]) for file in _make_extracted_files()],
            "staged_files": _make_staged_files(),
            "published_lines": _make_published_lines(),
            "population_rows": _make_population_rows(),
            "reviewed_rows": _make_population_rows(),
            "load_reviews": [(2, True), (99, True), (1, False), (5, None), (77, True)],
            "documents": _make_documents(),
        },
    )
