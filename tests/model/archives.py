"""Reference implementations of the queries that read archives."""

from __future__ import annotations

import re
import struct
import zlib
from collections import Counter
from hashlib import sha256

from tests.model import formats
from tests.model.zones import Zones, group


def _dataset_key(member):
    return member.period, member.keyword


def _lines(members):
    return [line for member in members for line in member.lines]


def _build_output_files(members, last_only=False):
    return {
        key: [
            formats.header(dataset_members[0].entry),
            *_lines(dataset_members[-1:] if last_only else dataset_members),
        ]
        for key, dataset_members in group(members, _dataset_key).items()
    }


def number_lines(files):
    return [
        (*key, line_no, line)
        for key, lines in files.items()
        for line_no, line in enumerate(lines)
    ]


def convert_latest(z: Zones):
    return [
        (*_dataset_key(member), line)
        for member in z.usable_latest
        for line in member.lines
    ]


def convert_mixed_dialects(z: Zones):
    for member in z.usable_latest:
        try:
            text = member.data.decode("utf-8-sig")
        except UnicodeDecodeError:
            text = member.data.decode("latin-1")
        header, *records = [
            line
            for line in formats.split_lines(text)
            if line.strip(formats.WHITESPACE_CHARS)
        ] or [""]
        delimiter = max(",;\t", key=header.count)
        header_names = [
            name.strip(formats.WHITESPACE_CHARS).lower()
            for name in formats.split(header, delimiter)
        ]
        schema_names = [name.lower() for name in member.entry["names"]]
        for record in records:
            fields = formats.split(record, delimiter)
            if sorted(header_names) == sorted(schema_names):
                fields = [
                    formats.pad_fields(fields, len(header_names))[
                        header_names.index(name)
                    ]
                    for name in schema_names
                ]
            yield *_dataset_key(member), formats.format_delimited_line(
                formats.convert(fields, member.entry["types"]), ";"
            )


def convert_quoted_records(z: Zones):
    for member in z.usable_latest:
        text = re.sub(r"\r\n?", "\n", formats.decode(member.data))
        records = formats.parse_quoted_records(
            text, escape='"' if re.search('[A-Za-z]""', text) else "\\"
        )
        for fields in [
            fields for raw, fields in records if raw.strip(formats.WHITESPACE_CHARS)
        ][1:]:
            yield *_dataset_key(member), formats.format_delimited_line(
                formats.convert(fields, member.entry["types"]), doubled=True
            )


def conversion_metrics(z: Zones):
    for keyword, members in group(z.usable, lambda member: member.keyword).items():
        entry, lines = members[0].entry, [
            line for member in members for line in formats.records(member.data)
        ]
        rows = [formats.convert(formats.split(line), entry["types"]) for line in lines]
        for name, values in zip(entry["names"], zip(*rows)):
            yield keyword, len(rows), len(rows), name.lower(), values.count(None)


def archive_source_scan(z: Zones):
    for member in z.usable:
        if member.keyword == "Population" and member.lines:
            areas = {formats.split(line)[0] for line in formats.records(member.data)}
            yield member.period, member.path, member.no, member.name, len(
                member.lines
            ), len(areas)


def contained_members(z: Zones):
    for keyword, members in group(z.usable, lambda member: member.keyword).items():
        line_sets = {
            (member.path, member.no): set(member.lines)
            for member in members
            if member.lines
        }
        for key, lines in line_sets.items():
            overlaps = (
                (len(lines & other_lines), other_key)
                for other_key, other_lines in line_sets.items()
                if other_key != key
            )
            if containers := [
                (-n, other_key) for n, other_key in overlaps if 5 * n >= 4 * len(lines)
            ]:
                yield *key, keyword, len(lines), len(containers), *min(containers)[
                    1
                ], -min(containers)[0]


def convert_latest_single_file(z: Zones):
    return number_lines(_build_output_files(z.usable_latest))


def convert_latest_last_wins(z: Zones):
    return number_lines(_build_output_files(z.usable_latest, last_only=True))


def convert_latest_distinct(z: Zones):
    rows = [
        (*_dataset_key(m), line, m.path) for m in z.usable_latest for line in m.lines
    ]
    return [
        (*key, len(occurrences), min(occurrences)[3])
        for key, occurrences in group(rows, lambda row: row[:3]).items()
    ]


def publish_preview(z: Zones):
    for key, lines in _build_output_files(z.usable_latest).items():
        before, after = Counter(z.output_zone().get(key, [])), Counter(lines)
        changed = (line for line in before | after if before[line] != after[line])
        yield from ((*key, line, before[line], after[line]) for line in changed)


def convert_backfill(z: Zones):
    return [
        (*key, len(members), len(_lines(members)), formats.line_sum(_lines(members)))
        for key, members in group(z.usable, _dataset_key).items()
    ]


def convert_strict(z: Zones):
    for directory in z.table("landing_dirs"):
        name = directory.dir_name
        if formats.extract_period(name) is None:
            continue
        archives = [archive for archive in z.archives if archive.dir_name == name]
        members = [member for member in z.members if member.archive.dir_name == name]
        usable = [member for member in z.usable if member.archive.dir_name == name]
        error_counts = (
            sum(archive.state != "ok" for archive in archives),
            sum(not member.safe for member in members),
            sum(
                m.safe and not m.entry and not m.name.startswith("__MACOSX/")
                for m in members
            ),
        )
        if name not in z.dated:
            status = "bad_period"
        else:
            status = (
                "rejected" if any(error_counts) else "published" if usable else "empty"
            )
        yield name, status, len(archives), *error_counts, len(_lines(usable)) * (
            status == "published"
        )


def convert_restart(z: Zones):
    new_files = _build_output_files(z.usable_latest)
    all_files = {**z.output_zone(), **new_files}
    return [
        (*key, key in new_files, len(lines), formats.line_sum(lines))
        for key, lines in all_files.items()
    ]


def convert_stale_months(z: Zones):
    by_period = group(z.table("published_lines"), lambda row: row.period)
    last_published_at = {
        period: max(row.published_at for row in rows)
        for period, rows in by_period.items()
    }
    new_paths = {
        a.path
        for a in z.archives
        if a.period not in last_published_at
        or a.modified_at > last_published_at[a.period]
    }
    stale_periods = {a.period for a in z.archives if a.path in new_paths}
    existing_files = z.output_zone()
    for key, members in group(z.usable, _dataset_key).items():
        if key[0] in stale_periods:
            n_new = sum(member.path in new_paths for member in members)
            yield *key, len(members), n_new, len(_lines(members)), len(
                existing_files.get(key, [])
            )


def load_typed_tables(z: Zones):
    for (period, keyword), members in group(z.usable, _dataset_key).items():
        entry = members[0].entry
        lines = [line for member in members for line in formats.records(member.data)]
        rows = [formats.convert(formats.split(line), entry["types"]) for line in lines]
        for i, values in enumerate(zip(*rows)):
            data_type = {"IntegerType": "int", "DoubleType": "double"}.get(
                entry["types"][i], "string"
            )
            yield keyword, period, i + 1, entry["names"][i].lower(), data_type, len(
                rows
            ), values.count(None)


def archive_members(z: Zones):
    return [
        (
            m.period,
            m.path,
            m.no,
            m.name,
            m.info.file_size,
            m.info.compress_size,
            m.info.CRC,
        )
        for m in z.members
    ]


def archive_integrity(z: Zones):
    for archive in z.archives:
        status, totals = archive.state, (None, None)
        if not archive.content.startswith(b"PK"):
            status = "not_zip" if archive.content else "no_bytes"
        elif status == "ok":
            status = "ok" if archive.entries else "no_members"
            totals = len(archive.entries), sum(
                len(data) for *_, data in archive.entries
            )
        yield archive.path, archive.period, status, *totals


def unsafe_members(z: Zones):
    for m in z.members:
        size = m.info.file_size
        if not m.safe:
            yield m.path, m.no, m.name, size, (
                "absolute" if m.name[0] == "/" else "escapes"
            )
        elif size > 100_000 and size > 100 * m.info.compress_size:
            yield m.path, m.no, m.name, size, "swells"


def unrouted_members(z: Zones):
    for m in z.members:
        if not m.entry and not m.name.startswith("__MACOSX/"):
            suggested_keywords = [
                e["keyword"]
                for e in z.registry
                if e["keyword"].lower() in m.name.lower()
            ]
            yield m.period, m.path, m.no, m.name, len(m.data), next(
                iter(suggested_keywords), None
            )


def last_writer_wins(z: Zones):
    for key, members in group(
        z.usable, lambda m: (m.archive.dir_name, m.keyword)
    ).items():
        *overwritten, last = members
        yield *key, last.path, last.no, last.name, len(members), len(last.lines), len(
            _lines(overwritten)
        )


def storage_rollup(z: Zones):
    keyed_members = [
        ((period, keyword), m)
        for m in z.members
        for period in (m.period, "(all)")
        for keyword in (m.keyword or "(unrouted)", "(all)")
    ]
    for key, pairs in group(keyed_members, lambda pair: pair[0]).items():
        members = [member for _, member in pairs]
        sizes = sum(m.info.compress_size for m in members), sum(
            len(m.data) for m in members
        )
        yield *key, len(members), len({m.path for m in members}), *sizes


def redelivered_members(z: Zones):
    for members in group((m for m in z.usable if m.data), lambda m: m.data).values():
        first, *duplicates = sorted(
            members, key=lambda m: (m.archive.modified_at, m.path, m.no)
        )
        for m in duplicates:
            yield m.path, m.no, m.name, first.path, first.no, m.period == first.period


def redelivery_groups(z: Zones):
    components = {archive.path: {archive.path} for archive in z.archives}
    for members in group((m for m in z.usable if m.lines), lambda m: m.data).values():
        component = set().union(*(components[member.path] for member in members))
        components.update(dict.fromkeys(component, component))
    periods = {archive.path: archive.period for archive in z.archives}
    return [
        (
            path,
            min(component),
            len(component),
            len({periods[other_path] for other_path in component}),
        )
        for path, component in components.items()
        if len(component) > 1
    ]


def missing_deliveries(z: Zones):
    months = [
        f"{year}-{month:02}" for year in range(2000, 2040) for month in range(1, 13)
    ]
    readable = [a for a in z.archives if a.state == "ok" and a.uploader is not None]
    for uploader, archives in group(readable, lambda a: a.uploader).items():
        delivered = {archive.period for archive in archives}
        expected = [
            month for month in months if min(delivered) <= month <= z.dated[z.latest]
        ]
        for gap in re.finditer(
            "-+", "".join("x" if month in delivered else "-" for month in expected)
        ):
            missing_months = expected[gap.start() : gap.end()]
            yield uploader, missing_months[0], missing_months[-1], len(
                missing_months
            ), missing_months[-1] == expected[-1]


def nested_archive_members(z: Zones):
    def walk(path, parent_indices, entries):
        for member_no, info, data in entries:
            name = info.filename
            kind = "file"
            nested_entries = []
            if name.endswith(".zip"):
                state, nested_entries = formats.read_archive(data)
                kind = "archive" if state == "ok" else "broken"
            entry = formats.route(name, z.registry) if kind == "file" else None
            if parent_indices:
                entry_path = "/".join(map(str, [*parent_indices, member_no]))
                yield path, entry_path, len(parent_indices), name, len(
                    data
                ), kind, entry and entry["keyword"]
            yield from walk(path, [*parent_indices, member_no], nested_entries)

    return [
        row for archive in z.archives for row in walk(archive.path, [], archive.entries)
    ]


def archive_salvage(z: Zones):
    for archive in (archive for archive in z.archives if archive.state != "ok"):
        remaining, member_no = archive.content, 0
        while len(remaining) >= 30 and remaining.startswith(b"PK\x03\x04"):
            method, _, crc, compressed_size, _, name_length, extra_length = (
                struct.unpack("<HIIIIHH", remaining[8:30])
            )
            data_offset = 30 + name_length + extra_length
            if data_offset + compressed_size > len(remaining):
                break
            name = remaining[30 : 30 + name_length].decode("utf-8", "replace")
            data = remaining[data_offset:][:compressed_size]
            try:
                data = zlib.decompress(data, -15) if method == 8 else data
            except zlib.error:
                data = None
            if data is not None and zlib.crc32(data) == crc and not name.endswith("/"):
                yield archive.path, member_no, name, len(data), sha256(data).hexdigest()
            remaining = remaining[data_offset + compressed_size :]
            member_no = member_no + 1


def archive_extract(z: Zones):
    files = {(m.period, m.path, m.name): m.data for m in z.members if m.safe}
    return [(*key, len(data), sha256(data).hexdigest()) for key, data in files.items()]


def extract_latest(z: Zones):
    latest_members = [m for m in z.members if m.safe and m.archive.dir_name == z.latest]
    return [
        (
            path,
            len(members[-1].data),
            sha256(members[-1].data).hexdigest(),
            len(members),
        )
        for path, members in group(
            latest_members, lambda m: f"{m.period}/{m.name}"
        ).items()
    ]


def query_archives_in_place(z: Zones):
    matching_rows = [
        (m.period, year, area_code, m.path)
        for m in z.usable
        if m.keyword == "Population"
        for area_code, year, series in (
            formats.pad_fields(formats.split(r), 3) for r in formats.records(m.data)
        )
        if series == "Residents at mid-year" and re.fullmatch("[0-9]{4}", year or "")
    ]
    return [
        (
            *key,
            len(rows),
            len({row[2] for row in rows} - {None}),
            len({row[3] for row in rows}),
        )
        for key, rows in group(matching_rows, lambda row: row[:2]).items()
    ]


def stream_convert_archives(z: Zones):
    return [
        (*key, len(lines), formats.line_sum(lines))
        for key, members in group(
            z.usable, lambda m: (m.path, m.keyword, m.period)
        ).items()
        if (lines := _lines(members))
    ]
