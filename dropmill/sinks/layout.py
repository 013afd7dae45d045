"""Output zone layouts. Each zone has a single layout, so each dataset has exactly one location in it.

A layout is either the zone's partition column names (its ``name=value`` folder levels) or :data:`SINGLE_FILE_LAYOUT`.
Maintenance jobs follow the existing layout, and writers fail rather than introduce a second one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

from dropmill import storage
from dropmill.errors import LayoutMismatchError
from dropmill.functions.paths import percent_decode

Layout = tuple[str, ...]

# One ``<period>/<keyword>.csv`` per dataset.
SINGLE_FILE_LAYOUT: Layout = ()
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

# The characters that Spark escapes in partition folder names.
_PARTITION_ESCAPE_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def folder_column(key: str) -> str:
    """Return the partition column name for a key, prefixed to avoid clashing with data columns such as ``period``."""
    return f"delivery_{key}"


def format_partition_folder(key: str, value: str) -> str:
    """Return the partition folder name that Spark uses for this key and value."""
    escaped = _PARTITION_ESCAPE_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value)
    return f"{folder_column(key)}={escaped or DEFAULT_PARTITION_NAME}"


def parse_partition_value(folder: Column) -> Column:
    """Extract and decode the value from a partition folder name."""
    value = substring_index(folder, "=", -1)
    return when(value == DEFAULT_PARTITION_NAME, "").otherwise(percent_decode(value))


def build_partitioned_layout(keys: Sequence[str]) -> Layout:
    return tuple(map(folder_column, keys))


def detect_layout(root: str) -> Layout | None:
    """Infer a zone's layout from its first folders. Return None if the zone is empty."""
    folders = storage.list_visible_subfolders(root) if storage.is_folder(root) else []
    if folders and not any("=" in name for name in folders):
        return SINGLE_FILE_LAYOUT
    return _detect_partition_levels(root)


def _detect_partition_levels(folder: str) -> Layout | None:
    entries = storage.list_folder(folder) if storage.is_folder(folder) else []
    visible_names = sorted(
        name for name, _ in entries if not name.startswith(("_", "."))
    )
    for name in visible_names:
        if (
            "=" in name
            and (child_levels := _detect_partition_levels(storage.join(folder, name)))
            is not None
        ):
            return name.partition("=")[0], *child_levels
    return () if any(name.startswith("part-") for name in visible_names) else None


def require_layout(root: str, *allowed: Layout) -> Layout:
    """Return the zone's layout, or the first allowed layout if the zone is empty. Raise on any other layout."""
    detected = detect_layout(root)
    if detected is not None and detected not in allowed:
        raise LayoutMismatchError(
            f"{root} holds {_describe(detected)}, but this job needs {_describe(allowed[0])}"
        )
    return allowed[0] if detected is None else detected


def require_safe_overwrite(
    root: str, layout: Layout, source: str | None = None
) -> None:
    """Raise unless ``root`` is new or holds only this job's previous output, and does not overlap ``source``."""
    if source is not None:
        first_path, second_path = sorted(
            f"{storage.absolute(location)}/" for location in (root, source)
        )
        if second_path.startswith(first_path):
            raise LayoutMismatchError(
                f"the output {root} must lie apart from the input {source}"
            )
    entries = storage.list_folder(root) if storage.is_folder(root) else []
    if unexpected := sorted(
        name for name, _ in entries if not name.startswith(("_", ".", f"{layout[0]}="))
    ):
        raise LayoutMismatchError(
            f"{root} holds {unexpected[0]}, but this job needs a folder of its own"
        )
    if any("=" in name for name, _ in entries):
        require_layout(root, layout)


def _describe(layout: Layout) -> str:
    return (
        "/".join(f"{level}=..." for level in layout) + "/ folders"
        if layout
        else "single files"
    )
