"""Expected results of the queries on the registry and on extracted, staged and published text."""

from __future__ import annotations

import csv
import io
import math
import re
from collections import Counter
from hashlib import sha256
from itertools import combinations, pairwise
from operator import itemgetter

from tests.model import formats
from tests.model.archives import number_lines
from tests.model.formats import WHITESPACE_CHARS, pad_fields, split
from tests.model.zones import Zones, group

POPULATION_COLUMNS = ["number", "year", "series", "value", "footnotes", "source"]
HOUSING_TYPES = ["", "IntegerType", "IntegerType", "DoubleType", "DoubleType", ""]
KNOWN_TYPES = {"StringType": "string", "IntegerType": "int", "DoubleType": "double"}


def _dataset_key(row):
    return row.period, row.keyword


def _numbered_records(files):
    return [
        (file, record_no, line)
        for file in files
        for record_no, line in enumerate(file.records, 1)
    ]


def folded(names):
    return [name.strip(WHITESPACE_CHARS).lower() for name in names]


def is_unrouted_csv(file):
    return (
        not file.entry
        and file.path.endswith(".csv")
        and not file.path.startswith("__MACOSX/")
    )


def schema_registry(z: Zones):
    for version in z.valid_versions:
        for priority, e in enumerate(version.entries, 1):
            for position, (name, type_name) in enumerate(
                zip(e["names"], e["types"]), 1
            ):
                field = name, type_name, KNOWN_TYPES.get(type_name, "string")
                is_current = version is z.valid_versions[-1]
                yield version.version_id, priority, position, e["name"], e[
                    "keyword"
                ], *field, is_current


def registry_validation(z: Zones):
    paths = [file.path for file in z.extracted if not file.path.startswith("__MACOSX/")]
    for version in z.versions:
        if (entries := version.entries) is None:
            yield version.version_id, version.status, *[None] * 5
            continue
        keywords = [entry["keyword"] for entry in entries]
        yield (
            version.version_id,
            version.status,
            len(entries),
            sum(
                any(earlier in keyword for earlier in keywords[:i])
                for i, keyword in enumerate(keywords)
            ),
            sum(
                type_name not in KNOWN_TYPES
                for entry in entries
                for type_name in entry["types"]
            ),
            sum(
                len({name.lower() for name in e["names"]}) < len(e["names"])
                for e in entries
            ),
            sum(formats.route(path, entries) is None for path in paths),
        )


def _diff_mappings(kind, value_change_label, old, new):
    """Yield the keys that were added, removed, changed or moved between two ordered mappings."""
    for key in old.keys() | new.keys():
        if key not in old or key not in new:
            yield key, f"{kind}_{'added' if key in new else 'removed'}", old.get(
                key
            ), new.get(key)
            continue
        if old[key] != new[key]:
            yield key, value_change_label, old[key], new[key]
        if (
            len(
                set(
                    positions := [
                        str(list(mapping).index(key) + 1) for mapping in (old, new)
                    ]
                )
            )
            > 1
        ):
            yield key, f"{kind}_moved", *positions


def registry_diff(z: Zones):
    def get_field_types(entry):
        names = entry["names"]
        return {
            (name, names[: i + 1].count(name)): entry["types"][i]
            for i, name in enumerate(names)
        }

    for before, after in pairwise(z.valid_versions):
        version_ids = before.version_id, after.version_id
        registries = [
            {entry["name"]: entry for entry in version.entries}
            for version in (before, after)
        ]
        keywords = (
            {name: entry["keyword"] for name, entry in registry.items()}
            for registry in registries
        )
        for name, *change in _diff_mappings("entry", "keyword_changed", *keywords):
            yield *version_ids, name, None, None, *change
        for name in registries[0].keys() & registries[1].keys():
            for field, *change in _diff_mappings(
                "field",
                "field_retyped",
                *(get_field_types(r[name]) for r in registries),
            ):
                yield *version_ids, name, *field, *change


def unknown_area_codes(z: Zones):
    def iter_codes(keyword, position):
        for file, _, line in _numbered_records(z.routed(keyword)):
            if code := (pad_fields(split(line), position)[position - 1] or "").strip(
                WHITESPACE_CHARS
            ):
                yield code, file

    known_codes = {code for code, _ in iter_codes("Population", 1)}
    for column in (
        ("PopulationAge", 1),
        ("Housing", 1),
        ("Land.Use", 1),
        ("Migration", 1),
        ("Migration", 2),
    ):
        for code, refs in group(iter_codes(*column), lambda ref: ref[0]).items():
            if code not in known_codes:
                periods = [file.period for _, file in refs]
                n_files = len({file.file_id for _, file in refs})
                suggestion = min(
                    (
                        other
                        for other in known_codes
                        if other.lstrip("0") == code.lstrip("0")
                    ),
                    default=None,
                )
                yield *column, code, len(refs), n_files, min(periods), max(
                    periods
                ), suggestion


def keyword_route(z: Zones):
    for file in z.extracted:
        n_matches = (
            sum(entry["keyword"] in file.path for entry in z.registry)
            if file.entry
            else 0
        )
        yield file.file_id, file.path, file.entry and file.entry[
            "name"
        ], file.keyword, n_matches


def route_as_of(z: Zones):
    for file in z.extracted:
        prior_versions = [
            version
            for version in z.valid_versions
            if version.saved_at <= file.extracted_at
        ]
        version = max(
            prior_versions, key=lambda v: (v.saved_at, v.version_id), default=None
        )
        old = formats.route(file.path, version.entries if version else [])
        new = file.entry
        if not old or not new:
            change = "gained" if new else "lost" if old else None
        elif old["keyword"] != new["keyword"]:
            change = "moved"
        else:
            change = (
                "retyped"
                if (old["names"], old["types"]) != (new["names"], new["types"])
                else None
            )
        if change:
            yield file.file_id, version and version.version_id, old and old[
                "keyword"
            ], file.keyword, change


def type_mapping(z: Zones):
    return [
        (
            r.load_id,
            r.line_no,
            r.number,
            formats.to_int(r.year),
            r.series,
            formats.to_double(r.value),
        )
        for r in z.table("population_rows")
    ]


def csv_scan(z: Zones):
    records = _numbered_records(z.routed("Housing"))
    return [
        (f.file_id, record_no, *formats.convert(split(line), HOUSING_TYPES))
        for f, record_no, line in records
    ]


def lowercase_columns(z: Zones):
    records = _numbered_records(z.routed("Housing"))
    return [
        (f.file_id, record_no, *formats.convert(split(line), f.entry["types"]))
        for f, record_no, line in records
    ]


def union_members(z: Zones):
    records = _numbered_records(z.routed("Population"))
    return [
        (file.period, file.file_id, *pad_fields(split(line), 6))
        for file, _, line in records
    ]


def stream_csv_ingest(z: Zones):
    records = _numbered_records(z.routed("Population"))
    return [
        (f.period, f.file_id, *pad_fields(split(line), 6), len(split(line)) != 6)
        for f, _, line in records
    ]


def stream_latest_snapshot(z: Zones):
    for keyword, files in group(z.routed(), lambda file: file.keyword).items():
        latest_period = max(file.period for file in files)
        for file in (file for file in files if file.period == latest_period):
            yield from (
                (keyword, latest_period, line)
                for line in formats.to_published_lines(file.content, file.entry)
            )


def csv_permissive(z: Zones):
    for file, record_no, line in _numbered_records(z.routed()):
        fields, types = split(line), file.entry["types"]
        if error := formats.find_record_error(fields, types):
            converted_line = formats.format_delimited_line(
                formats.convert(fields, types)
            )
            yield file.file_id, record_no, file.keyword, len(
                fields
            ), error, line, converted_line


def csv_by_header(z: Zones):
    for file, record_no, line in _numbered_records(z.routed("Population")):
        names = folded(split(file.header))
        if set(POPULATION_COLUMNS[:4]) <= set(names):
            values_by_column = dict(
                reversed(list(zip(names, pad_fields(split(line), len(names)))))
            )
            yield file.file_id, record_no, *map(
                values_by_column.get, POPULATION_COLUMNS
            )


def csv_multiline_scan(z: Zones):
    for file in z.extracted:
        if "Remarks" in file.path and not file.path.startswith("__MACOSX/"):
            text = formats.decode(file.content).replace("\r\n", "\n")
            rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
            yield from (
                (file.file_id, record_no, *pad_fields(row, 3))
                for record_no, row in enumerate(rows[1:], 1)
            )


def header_drift(z: Zones):
    for file in z.routed():
        if file.header is None:
            yield file.file_id, file.keyword, "no_header", None, None
            continue
        actual = split(file.header)
        expected = file.entry["names"]
        n_missing = len(set(folded(expected)) - set(folded(actual)))
        n_extra = len(set(folded(actual)) - set(folded(expected)))
        states = {
            "exact": actual == expected,
            "case_or_space": folded(actual) == folded(expected),
            "reordered": not n_missing and not n_extra,
            "wider": not n_missing,
            "narrower": not n_extra,
            "different": True,
        }
        yield file.file_id, file.keyword, next(
            s for s, matches in states.items() if matches
        ), n_missing, n_extra


def schema_inference(z: Zones):
    unrouted_files = [
        file
        for file in z.extracted
        if is_unrouted_csv(file) and file.header is not None
    ]
    for header, files in group(unrouted_files, lambda file: file.header).items():
        names = split(header)
        rows = [
            pad_fields(split(line), len(names)) for *_, line in _numbered_records(files)
        ]
        for i, name in enumerate(names):
            values = [row[i] for row in rows if row[i] is not None]
            inferred_type = "StringType"
            if values and None not in map(formats.to_double, values):
                inferred_type = (
                    "DoubleType"
                    if None in map(formats.to_int, values)
                    else "IntegerType"
                )
            yield header, i + 1, name or None, len(files), len(rows), len(
                values
            ), inferred_type


def column_profile(z: Zones):
    for keyword, records in group(
        _numbered_records(z.routed()), lambda record: record[0].keyword
    ).items():
        entry = z.entry(keyword)
        rows = [formats.convert(split(line), entry["types"]) for *_, line in records]
        for i, values in enumerate(zip(*rows)):
            distinct = {
                "NaN" if value != value else value
                for value in values
                if value is not None
            }
            lengths = [len(value) for value in values if isinstance(value, str)]
            numbers = [
                float(v)
                for v in values
                if isinstance(v, (int, float)) and math.isfinite(v)
            ]
            counts = (
                len(values),
                values.count(None),
                len(distinct),
                max(lengths, default=None),
            )
            min_max = min(numbers, default=None), max(numbers, default=None)
            yield keyword, i + 1, entry["names"][i].lower(), *counts, *min_max


def volume_drift(z: Zones):
    for keyword, files in group(z.routed(), lambda file: file.keyword).items():
        prior_counts = []
        for period, period_files in sorted(
            group(files, lambda file: file.period).items()
        ):
            n_records = len(_numbered_records(period_files))
            baseline = (
                sum(prior_counts[-3:]) / len(prior_counts[-3:])
                if prior_counts
                else None
            )
            if baseline:
                flag = (
                    "high"
                    if n_records > 2 * baseline
                    else "low" if n_records < baseline / 2 else "normal"
                )
            yield keyword, period, n_records, baseline, (
                flag if baseline else "no_baseline"
            )
            prior_counts.append(n_records)


def transcode_files(z: Zones):
    for file in z.routed():
        try:
            text = file.content.decode("utf-8")
            encoding = (
                "ascii"
                if text.isascii()
                else "utf8_bom" if text[0] == "\ufeff" else "utf8"
            )
            text = text.removeprefix("\ufeff")
        except UnicodeDecodeError:
            text, encoding = file.content.decode("latin-1"), "latin1"
        eol_styles = {
            {"\r\n": "crlf", "\r": "cr", "\n": "lf"}[eol]
            for eol in re.findall("\r\n|\r|\n", text)
        }
        line_ending = "mixed" if len(eol_styles) > 1 else next(iter(eol_styles), "none")
        data = re.sub("\r\n|\r", "\n", text).encode()
        yield file.file_id, encoding, line_ending, len(data), sha256(data).hexdigest()


def convert_file(z: Zones):
    sorted_files = sorted(
        z.routed(), key=lambda file: (file.extracted_at, file.file_id)
    )
    latest_files = {_dataset_key(file): file for file in sorted_files}
    return number_lines(
        {
            (*key, file.file_id): [
                formats.header(file.entry),
                *formats.to_published_lines(file.content, file.entry),
            ]
            for key, file in latest_files.items()
        }
    )


def convert_other_delimiters(z: Zones):
    for file in z.routed():
        delimiter = max(",;\t", key=(file.header or "").count)
        if delimiter != ",":
            for record_no, line in enumerate(
                formats.to_published_lines(file.content, file.entry, delimiter), 1
            ):
                yield file.file_id, record_no, file.keyword, (
                    "semicolon" if delimiter == ";" else "tab"
                ), line


def line_reconciliation(z: Zones):
    for key, files in group(z.routed(), _dataset_key).items():
        lines = [
            line
            for file in files
            for line in formats.split_lines(formats.decode(file.content))
        ]
        errors = [
            formats.find_record_error(split(line), f.entry["types"])
            for f, _, line in _numbered_records(files)
        ]
        n_blank = sum(not line.strip(WHITESPACE_CHARS) for line in lines)
        n_headers = sum(file.header is not None for file in files)
        n_valid = errors.count(None)
        yield *key, len(files), len(lines), n_blank, n_headers, n_valid, len(
            errors
        ) - n_valid


def _population_lines(rows):
    text = "".join(
        formats.format_delimited_line(
            [getattr(row, name) for name in POPULATION_COLUMNS]
        )
        + "\n"
        for row in rows
    )
    return formats.split_lines(text)


def delimited_write(z: Zones):
    rows_by_period = group(z.table("population_rows"), lambda row: row.period)
    return [
        (period, line)
        for period, rows in rows_by_period.items()
        for line in _population_lines(rows)
    ]


def lossless_round_trip(z: Zones):
    return [tuple(vars(row).values()) for row in z.table("documents")]


def publish_period(z: Zones):
    zone = z.output_zone()
    rows_by_period = group(z.table("population_rows"), lambda row: row.period)
    if rows_by_period:
        rows = sorted(
            rows_by_period[max(rows_by_period)],
            key=lambda row: (row.load_id, row.line_no),
        )
        zone[max(rows_by_period), "Population"] = [
            "|".join(POPULATION_COLUMNS),
            *_population_lines(rows),
        ]
    return number_lines(zone)


def _merge_files(files):
    merged = []
    for file in sorted(files, key=lambda file: file.file_name):
        if file.file_name.startswith("part-"):
            merged += formats.split_lines(file.content)[1 if merged else 0 :]
    return merged


def merge_parts(z: Zones):
    staged = group(z.table("staged_files"), _dataset_key)
    return number_lines({key: _merge_files(files) for key, files in staged.items()})


def resume_staged_publish(z: Zones):
    zone = z.output_zone()
    staged = group(z.table("staged_files"), _dataset_key)
    for key in {*zone, *staged}:
        action = "discarded" if key in staged else "untouched"
        lines = zone.get(key, [])
        if any(file.file_name == "_SUCCESS" for file in staged.get(key, [])):
            action = "merged"
            lines = _merge_files(staged[key])
        yield *key, action, len(lines), formats.line_sum(lines)


def published_scan(z: Zones):
    rows = [
        r
        for r in z.table("published_lines")
        if r.keyword == "Population" and r.line.strip(WHITESPACE_CHARS)
    ]
    for period, lines in group(
        sorted(rows, key=lambda r: r.line_no), lambda r: r.period
    ).items():
        yield from (
            (period, row.line_no, *pad_fields(split(row.line, "|"), 6))
            for row in lines[1:]
        )


def published_audit(z: Zones):
    for key, (header, *body) in z.output_zone().items():
        header_state, entry = "no_schema", z.entry(key[1])
        if entry:
            header_state = (
                "ok" if header == "|".join(entry["names"]).lower() else "wrong"
            )
        n_ragged = sum(
            len(split(line, "|")) != len(split(header, "|")) for line in body
        )
        yield *key, len(body) + 1, header_state, body.count(header), n_ragged, len(
            body
        ) - len(set(body))


def published_upgrade(z: Zones):
    rewritten = {}
    for key, (header, *body) in z.output_zone().items():
        entry, names = z.entry(key[1]), split(header, "|")
        target_names = [name.lower() for name in entry["names"]] if entry else []
        if (
            set(names) <= set(target_names)
            and len(set(names)) == len(names)
            and names != target_names
        ):
            data_lines = [
                line for line in body if line.strip(WHITESPACE_CHARS) and line != header
            ]
            rows = [
                dict(zip(names, pad_fields(split(line, "|"), len(names))))
                for line in data_lines
            ]
            lines = [
                formats.format_delimited_line([row.get(name) for name in target_names])
                for row in rows
            ]
            rewritten[key] = [formats.header(entry), *lines]
    return number_lines(rewritten)


def residents_per_dwelling(z: Zones):
    dwellings, residents = {}, {}
    for file in sorted(
        z.routed("Housing"), key=lambda f: (f.period, f.extracted_at, f.file_id)
    ):
        for line in file.records:
            area, year, count = formats.convert(split(line), HOUSING_TYPES[:3])
            if None not in (area, year, count) and count > 0:
                dwellings[area, year] = count
    rows = z.table("population_rows")
    for row in sorted(
        rows, key=lambda r: (r.period, r.received_at, r.load_id, r.line_no)
    ):
        if row.series == "Residents at mid-year" and row.number is not None:
            if re.fullmatch("[0-9]{4}", row.year or ""):
                residents[row.number, int(row.year)] = formats.parse_number(row.value)
    for key, value in residents.items():
        if value is not None:
            count = dwellings.get(key)
            yield *key, value, count, count and value / count


def route_all_versions(z: Zones):
    for file in z.extracted:
        for version in z.valid_versions:
            if entry := formats.route(file.path, version.entries):
                n_matches = sum(
                    other["keyword"] in file.path for other in version.entries
                )
                yield file.file_id, version.version_id, entry["name"], entry[
                    "keyword"
                ], n_matches


def brute_force_minimal_dependencies(
    records: set[tuple], names: list[str], max_percent: int = 5
):
    """Find minimal approximate functional dependencies by testing every column set against every dependent."""
    for rhs, dependent in enumerate([*names, "(record)"]):
        determinants, candidates = [], [
            column for column in range(len(names)) if column != rhs
        ]
        for columns in (
            subset
            for size in range(1, len(names) + 1)
            for subset in combinations(candidates, size)
        ):
            groups = group(records, itemgetter(*columns)).values()
            n_violations = sum(
                len(rows) - max(Counter((*row, row)[rhs] for row in rows).values())
                for rows in groups
            )
            if 100 * n_violations <= max_percent * len(records) and not any(
                lhs < set(columns) for lhs in determinants
            ):
                determinants.append(set(columns))
                yield "|".join(names[column] for column in columns), dependent, len(
                    records
                ), n_violations


def dataset_keys(z: Zones):
    for keyword, files in group(z.routed(), lambda file: file.keyword).items():
        entry = z.entry(keyword)
        rows = (
            formats.convert(split(line), entry["types"])
            for file in files
            for line in file.records
        )
        if records := {
            tuple(repr(value + 0.0) if type(value) is float else value for value in row)
            for row in rows
        }:
            names = [name.lower() for name in entry["names"]]
            yield from (
                (keyword, *dependency)
                for dependency in brute_force_minimal_dependencies(records, names)
            )
