"""Column expressions for parsing and validating ``/``-separated file and archive member paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

ARCHIVE_SUFFIX = ".zip"
# When macOS creates an archive, it adds a metadata file for every entry under this directory.
METADATA_PREFIX = "__MACOSX/"


def top_level_dir(path: Column) -> Column:
    """Return the segment before the first ``/``, or null if the path has no ``/``."""
    return when(path.contains("/"), substring_index(path, "/", 1))


def strip_top_level_dir(path: Column) -> Column:
    """Return the part of the path after the first ``/``."""
    return substr(path, instr(path, "/") + 1)


def base_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def path_depth(path: Column) -> Column:
    """Return the number of parent directories in a path."""
    return length(path) - length(replace(path, lit("/")))


def is_metadata(path: Column) -> Column:
    return path.startswith(METADATA_PREFIX)


def is_absolute(path: Column) -> Column:
    return path.startswith("/")


def has_path_traversal(path: Column) -> Column:
    """Check whether a path has a ``..`` segment. Two dots inside a longer segment are harmless."""
    return concat(lit("/"), path, lit("/")).contains("/../")


def is_safe_path(path: Column) -> Column:
    """Check whether a path stays inside the destination directory."""
    return ~is_absolute(path) & ~has_path_traversal(path)


def normalize_path(path: Column) -> Column:
    """Remove redundant empty and ``.`` segments from a safe path."""
    return regexp_replace(path, r"(?<![^/])\.?/", "")


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes. Unlike form decoding, this preserves plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def uri_path(uri: Column) -> Column:
    """Return the decoded path component of a URI."""
    return percent_decode(regexp_replace(uri, r"\A[A-Za-z][\w+.-]*:(?://[^/]*)?", ""))
