"""The schema registry: which datasets exist, how their files are recognised, and their columns.

A registry is a JSON object such as::

    {"homes": {"keyword": "Housing", "fields": [{"name": "Year", "type": "IntegerType"}]}}

It is configuration, so jobs fold it into their plans as constants and never join with it.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, octet_length, when

from dropmill import storage
from dropmill.errors import InvalidRegistry, MalformedRegistry
from dropmill.functions.paths import is_metadata
from dropmill.functions.values import DECLARED_TYPES, data_type_of
from dropmill.tasks import flat_map

log = logging.getLogger(__name__)

ENTRIES_TYPE = (
    "array<struct<name: string, keyword: string,"
    " fields: array<struct<name: string, declared_type: string>>>>"
)
_VERSIONS_PER_FETCH = 16
# A larger document reaches the submitting process only after an executor has found it valid.
_UNVETTED_BYTES = 1 << 20


@dataclass(frozen=True)
class Field:
    name: str
    declared_type: str = "StringType"

    @property
    def column(self) -> str:
        """The name under which the field is published."""
        return self.name.lower()

    @property
    def data_type(self) -> str:
        return data_type_of(self.declared_type)


@dataclass(frozen=True)
class Entry:
    """One dataset. Its keyword both recognises its files and names its output."""

    name: str
    keyword: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    def require_table(self) -> Entry:
        """This entry, if its fields can be the columns of a table."""
        if not self.fields or len(set(self.columns)) < len(self.fields):
            raise InvalidRegistry(
                f"entry {self.name!r} needs fields with distinct names"
            )
        return self

    def as_tuple(self) -> tuple:
        """The entry as an element of :data:`ENTRIES_TYPE`."""
        return self.name, self.keyword, [(f.name, f.declared_type) for f in self.fields]


@dataclass(frozen=True)
class Registry:
    """The entries in document order, which is the order in which they claim files."""

    entries: tuple[Entry, ...] = ()

    @classmethod
    def parse(cls, document: str) -> Registry:
        """Read a registry document. One missing property rejects the whole of it."""
        try:
            tree = json.loads(
                document, parse_int=float, parse_constant=_reject_constant
            )
        except (ValueError, RecursionError) as error:
            raise MalformedRegistry(
                f"the registry isn't well-formed JSON: {error}"
            ) from error
        if not isinstance(tree, dict):
            raise InvalidRegistry("the registry isn't a JSON object")
        return cls(tuple(_parse_entry(name, body) for name, body in tree.items()))

    @classmethod
    def load(cls, location: str) -> Registry:
        """Read and validate the registry file at a location."""
        registry = cls.parse(storage.read_bytes(location).decode("utf-8-sig"))
        declared = {
            field.declared_type for entry in registry.entries for field in entry.fields
        }
        if unknown := sorted(declared - DECLARED_TYPES.keys()):
            log.warning(
                "%s: the types %s are unknown and read as strings", location, unknown
            )
        return registry

    @property
    def datasets(self) -> dict[str, Entry]:
        """The entry in charge of each keyword: the first one that has it."""
        first: dict[str, Entry] = {}
        for entry in self.entries:
            first.setdefault(entry.keyword, entry)
        return first

    @property
    def has_blank_lines(self) -> bool:
        """Whether a published record can be an empty line, as a null under a one-field schema is."""
        return any(len(entry.fields) == 1 for entry in self.entries)

    def only(self, keywords: Collection[str]) -> Registry:
        """The entries of some keywords. Plans on routed files then don't grow with the registry."""
        return Registry(
            tuple(entry for entry in self.entries if entry.keyword in keywords)
        )

    def first_match(
        self,
        matches: Callable[[Entry], Column],
        value: Callable[[Entry], Column],
        data_type: str,
    ) -> Column:
        """``value`` of the first entry that ``matches``, or a null of ``data_type``."""
        result = when(lit(False), lit(None).cast(data_type))
        for entry in self.datasets.values():
            result = result.when(matches(entry), value(entry))
        return result

    def route(self, name: Column) -> Column:
        """The keyword of the first entry whose keyword occurs in a name; null if unrouted."""
        keyword = self.first_match(
            lambda entry: name.contains(entry.keyword),
            lambda entry: lit(entry.keyword),
            "string",
        )
        return when(~is_metadata(name), keyword)

    def per_keyword(self, value: Callable[[Entry], Column], data_type: str) -> Column:
        """``value`` of the entry that the row's ``keyword`` column names."""
        return self.first_match(
            lambda entry: col("keyword") == entry.keyword, value, data_type
        )


def string_fields(names: Sequence[str]) -> tuple[Field, ...]:
    return tuple(Field(name) for name in names)


def _reject_constant(token: str) -> None:
    raise ValueError(f"{token} is not a JSON value")


def _property(holder: object, name: str, kind: type, entry: str):
    value = holder.get(name) if isinstance(holder, dict) else None
    if not isinstance(value, kind):
        raise InvalidRegistry(
            f"entry {entry!r} lacks a {kind.__name__} property {name!r}"
        )
    return value


def _parse_entry(name: str, body: object) -> Entry:
    fields = tuple(
        Field(_property(field, "name", str, name), _property(field, "type", str, name))
        for field in _property(body, "fields", list, name)
    )
    return Entry(name, _property(body, "keyword", str, name), fields)


def document_in_force(documents: DataFrame) -> str:
    """The valid document with the greatest ``version_id``; an empty registry without one.

    Versions are tried from the newest, a few at a time, so the history is never loaded.
    """
    small = when(octet_length("document") <= _UNVETTED_BYTES, col("document"))
    untried = documents.select("version_id", small).orderBy(desc("version_id"))
    while rows := untried.take(_VERSIONS_PER_FETCH):
        for version_id, document in rows:
            if document is None:
                version = documents.where(col("version_id") == version_id)
                if parse_versions(version).first().status == "valid":
                    return version.first().document
            elif next(_parse_document(document))[0] == "valid":
                return document
            log.info("registry version %s isn't valid and is passed over", version_id)
        untried = untried.where(col("version_id") < rows[-1].version_id)
    return "{}"


def _parse_document(document: str) -> Iterator[tuple]:
    try:
        yield "valid", [entry.as_tuple() for entry in Registry.parse(document).entries]
    except MalformedRegistry:
        yield "not_json", None
    except InvalidRegistry:
        yield "bad_shape", None


def parse_versions(documents: DataFrame) -> DataFrame:
    """Each saved version with its ``status`` and, if it is valid, its ``entries``.

    ``from_json`` isn't used because it accepts numbers for strings and text after the document.
    """
    schema = f"status string, entries {ENTRIES_TYPE}"
    return flat_map(
        documents, _parse_document, ["document"], schema, ["version_id", "saved_at"]
    )
