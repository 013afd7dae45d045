"""In-memory representation of a snapshot, used to compute expected query results."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model import formats


def group(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


@cache
def load(folder: str) -> Zones:
    return Zones(folder)


class Zones:
    def __init__(self, folder: str) -> None:
        self.folder = folder

    @cache
    def table(self, name: str) -> list[SimpleNamespace]:
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    @cached_property
    def versions(self) -> list[SimpleNamespace]:
        versions = sorted(self.table("schema_docs"), key=lambda row: row.version_id)
        for version in versions:
            version.status, version.entries = formats.parse_registry(version.document)
        return versions

    @cached_property
    def valid_versions(self) -> list[SimpleNamespace]:
        return [version for version in self.versions if version.status == "valid"]

    @cached_property
    def registry(self) -> list[dict]:
        return self.valid_versions[-1].entries if self.valid_versions else []

    def entry(self, keyword: str) -> dict | None:
        return next(
            (entry for entry in self.registry if entry["keyword"] == keyword), None
        )

    @cached_property
    def dated(self) -> dict[str, str]:
        periods = {
            d.dir_name: formats.extract_period(d.dir_name)
            for d in self.table("landing_dirs")
        }
        return {
            name: period for name, period in periods.items() if formats.is_valid(period)
        }

    @cached_property
    def latest(self) -> str | None:
        return max(self.dated, key=lambda name: (self.dated[name], name), default=None)

    @cached_property
    def archives(self) -> list[SimpleNamespace]:
        archives = []
        for file in sorted(self.table("landing_files"), key=lambda row: row.path):
            directory, _, name = file.path.partition("/")
            if directory in self.dated and name.endswith(".zip") and "/" not in name:
                file.dir_name, file.period = directory, self.dated[directory]
                file.state, file.entries = formats.read_archive(file.content)
                archives.append(file)
        return archives

    @cached_property
    def members(self) -> list[SimpleNamespace]:
        """Archive members, ordered by archive path and entry number."""
        members = []
        for archive in self.archives:
            for entry_no, info, data in archive.entries:
                entry = formats.route(info.filename, self.registry)
                members.append(
                    SimpleNamespace(
                        archive=archive,
                        path=archive.path,
                        period=archive.period,
                        no=entry_no,
                        name=info.filename,
                        info=info,
                        data=data,
                        entry=entry,
                        keyword=entry and entry["keyword"],
                        safe=formats.is_safe_path(info.filename),
                    )
                )
        return members

    @cached_property
    def usable(self) -> list[SimpleNamespace]:
        usable_members = [
            member for member in self.members if member.safe and member.entry
        ]
        for member in usable_members:
            member.lines = formats.to_published_lines(member.data, member.entry)
        return usable_members

    @cached_property
    def usable_latest(self) -> list[SimpleNamespace]:
        return [
            member for member in self.usable if member.archive.dir_name == self.latest
        ]

    @cached_property
    def extracted(self) -> list[SimpleNamespace]:
        files = self.table("extracted_files")
        for file in files:
            file.entry = formats.route(file.path, self.registry)
            file.keyword = file.entry and file.entry["keyword"]
            file.records = formats.records(file.content)
            file.header = next(iter(formats.non_blank_lines(file.content)), None)
        return files

    def routed(self, keyword: str | None = None) -> list[SimpleNamespace]:
        return [
            file
            for file in self.extracted
            if file.entry and keyword in (None, file.keyword)
        ]

    def output_zone(self) -> dict[tuple[str, str], list[str]]:
        rows = sorted(self.table("published_lines"), key=lambda row: row.line_no)
        files = group(rows, lambda row: (row.period, row.keyword))
        return {key: [row.line for row in lines] for key, lines in files.items()}
