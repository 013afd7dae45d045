"""Plain-Python reference parsers and formatters for the text and archive formats."""

from __future__ import annotations

import io
import json
import math
import re
import zipfile
import zlib
from decimal import Decimal

WHITESPACE_CHARS = "".join(map(chr, range(33)))


def split_lines(text: str) -> list[str]:
    lines = re.split(r"\r\n|\r|\n", text)
    return lines[:-1] if lines[-1] == "" else lines


def decode(content: bytes) -> str:
    return content.decode("utf-8-sig", "replace")


def non_blank_lines(content: bytes) -> list[str]:
    return [
        line for line in split_lines(decode(content)) if line.strip(WHITESPACE_CHARS)
    ]


def records(content: bytes) -> list[str]:
    return non_blank_lines(content)[1:]


def split(line: str, delimiter: str = ",") -> list[str]:
    fields, start = [], 0
    while True:
        end, value = start, None
        if line[start : start + 1] == '"':
            end, quoted_chars = start + 1, []
            while end < len(line) and line[end] != '"':
                if line[end] == "\\" and line[end + 1 : end + 2] in ('"', "\\"):
                    end += 1
                quoted_chars.append(line[end])
                end += 1
            if line[end + 1 : end + 2] in ("", delimiter):
                value = "".join(quoted_chars)
        end = line.find(delimiter, end)
        end = len(line) if end < 0 else end
        fields.append(line[start:end] if value is None else value)
        if end == len(line):
            return fields
        start = end + 1


def parse_quoted_records(
    text: str, quote: str = '"', escape: str = '"', delimiter: str = ","
) -> list[tuple[str, list]]:
    """Return the raw text and fields of each record. An LF inside quotes does not end a record."""
    parsed_records = []
    fields = []
    record_start = 0
    start = 0
    while start < len(text) or fields:
        end, value = start, None
        if text[start : start + 1] == quote:
            end, quoted_chars = start + 1, []
            while end < len(text):
                if text[end] == escape and text[end + 1 : end + 2] in (quote, escape):
                    end += 1
                elif text[end] == quote:
                    break
                quoted_chars.append(text[end])
                end += 1
            if text[end + 1 : end + 2] in ("", delimiter, "\n"):
                value = "".join(quoted_chars)
        while end < len(text) and text[end] not in (delimiter, "\n"):
            end += 1
        fields.append(text[start:end] or None if value is None else value)
        start = end + 1
        if text[end : end + 1] != delimiter:
            parsed_records.append((text[record_start:end], fields))
            fields, record_start = [], start
    return parsed_records


def pad_fields(fields: list[str], width: int) -> list[str | None]:
    return [field or None for field in (fields + [""] * width)[:width]]


def to_int(text: str | None) -> int | None:
    if text and re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def to_double(text: str | None) -> float | None:
    if text in ("NaN", "Inf", "-Inf", "Infinity", "-Infinity"):
        return float(text)
    stripped = (text or "").strip(WHITESPACE_CHARS)
    is_number = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped
    )
    return float(stripped) if is_number else None


def parse_number(text: str | None) -> float | None:
    stripped = (text or "").replace(",", "").strip(WHITESPACE_CHARS)
    return (
        float(stripped)
        if re.fullmatch(r"-?[0-9]{1,15}(\.[0-9]{1,6})?", stripped)
        else None
    )


def convert(fields: list[str], types: list[str]) -> list:
    converters = {"IntegerType": to_int, "DoubleType": to_double}
    cells = pad_fields(fields, len(types))
    return [
        converters.get(data_type, lambda x: x)(cell)
        for cell, data_type in zip(cells, types)
    ]


def find_record_error(fields: list[str], types: list[str]) -> str | None:
    if len(fields) != len(types):
        return "short" if len(fields) < len(types) else "long"
    cast_failed = any(
        field and value is None for field, value in zip(fields, convert(fields, types))
    )
    return "bad_number" if cast_failed else None


def spell_double(value: float) -> str:
    if not math.isfinite(value):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[str(value)]
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    shortest = Decimal(repr(value)).normalize()
    digits = "".join(map(str, shortest.as_tuple().digits))
    return f"{'-' * (value < 0)}{digits[0]}.{digits[1:] or 0}E{shortest.adjusted()}"


def format_delimited_line(
    values: list, delimiter: str = "|", doubled: bool = False
) -> str:
    cells = []
    for value in values:
        if isinstance(value, str):
            value = value.strip(WHITESPACE_CHARS)
            if (
                not value
                or set(value) & {delimiter, '"', "\r", "\n"}
                or (not cells and value[0] == "#")
            ):
                escaped = (
                    value.replace('"', '""')
                    if doubled
                    else value.replace("\\", "\\\\").replace('"', '\\"')
                )
                value = f'"{escaped}"'
        elif isinstance(value, float):
            value = spell_double(value)
        cells.append("" if value is None else str(value))
    return delimiter.join(cells)


def line_sum(lines: list[str]) -> int:
    return sum(zlib.crc32(line.encode()) for line in lines)


def extract_period(text: str) -> str | None:
    match = re.search(r"[0-9]{4}-[0-9]{2}", text)
    return match and match[0]


def is_valid(period: str | None) -> bool:
    return period is not None and 1 <= int(period[5:]) <= 12


def is_safe_path(name: str) -> bool:
    return not name.startswith("/") and ".." not in name.split("/")


def read_archive(
    content: bytes,
) -> tuple[str, list[tuple[int, zipfile.ZipInfo, bytes]]]:
    """Return the archive's status and, if it is readable, its non-directory members."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except Exception:
        return "no_directory", []
    try:
        entries = [
            (member_no, info, archive.read(info))
            for member_no, info in enumerate(archive.infolist())
        ]
    except Exception:
        return "bad_entry", []
    return "ok", [entry for entry in entries if not entry[1].filename.endswith("/")]


def parse_registry(document: str) -> tuple[str, list[dict] | None]:
    try:
        registry = json.loads(document)
    except ValueError:
        return "not_json", None
    try:
        entries = [
            {
                "name": name,
                "keyword": spec["keyword"],
                "names": [field["name"] for field in spec["fields"]],
                "types": [field["type"] for field in spec["fields"]],
                "is_list": isinstance(spec["fields"], list),
            }
            for name, spec in registry.items()
        ]
    except (AttributeError, KeyError, TypeError):
        return "bad_shape", None
    values = [
        value for e in entries for value in (e["keyword"], *e["names"], *e["types"])
    ]
    if all(isinstance(value, str) for value in values) and all(
        e["is_list"] for e in entries
    ):
        return "valid", entries
    return "bad_shape", None


def route(name: str, entries: list[dict]) -> dict | None:
    if name.startswith("__MACOSX/"):
        return None
    return next((entry for entry in entries if entry["keyword"] in name), None)


def header(entry: dict) -> str:
    return format_delimited_line([name.lower() for name in entry["names"]])


def to_published_lines(content: bytes, entry: dict, delimiter: str = ",") -> list[str]:
    return [
        format_delimited_line(convert(split(line, delimiter), entry["types"]))
        for line in records(content)
    ]
