"""Read archive members that differ in encoding, delimiter, quoting and column order.

Each member's dialect is resolved once, on its manifest row, and then propagated to its blocks.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    decode,
    element_at,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    transform,
    when,
)

from dropmill import storage
from dropmill.functions import text
from dropmill.functions.quoting import QuoteConfig
from dropmill.operators.headers import (
    DELIMITERS,
    detect_delimiter,
    dispatch_on_delimiter,
)
from dropmill.operators.records import explode_block_records, read_raw_records
from dropmill.sources.blocks import (
    get_opener_args,
    split_at_line_boundaries,
    read_blocks,
    get_read_unit_keys,
)
from dropmill.sources.registry import Entry, Registry
from dropmill.sources.zipped import FileOpener
from dropmill.tasks import flat_map, repartition_by_size
from dropmill.workspace import checkpoint

DETECT = "detect"
UTF_8, LATIN_1 = "utf-8", "iso-8859-1"
ENCODINGS = (UTF_8, LATIN_1, DETECT)
BINDINGS = ("position", "name")
DIALECT_COLUMNS = ("encoding", "delimiter", "escape", "positions")

_NON_BLANK_RE = re.compile(rb"[^\x00-\x20]")


@dataclass(frozen=True)
class Dialect:
    """CSV options for reading members and writing datasets.

    A detected ``encoding`` is UTF-8 if the entire member is valid UTF-8, otherwise ISO-8859-1. A detected
    ``delimiter`` is the most frequent of comma, semicolon and tab in the header. When ``binding`` is
    ``name``, fields are mapped by name if the header is a permutation of the schema's column names.

    An ``escape`` equal to ``quote`` means that quotes are escaped by doubling. This is detected for members in
    which an ASCII letter precedes two quotes; all others use a backslash. With ``multi_line``, line endings inside
    quotes are part of the value and are normalized to LF, and an unterminated quote runs to the end of the member.
    """

    encoding: str = UTF_8
    delimiter: str = text.COMMA
    binding: str = "position"
    output_delimiter: str = text.PIPE
    quote: str = text.QUOTE
    escape: str = text.BACKSLASH
    multi_line: bool = False
    output_quote: str = text.QUOTE
    output_escape: str = text.BACKSLASH

    def __post_init__(self) -> None:
        if self.encoding not in ENCODINGS or self.binding not in BINDINGS:
            raise ValueError(
                f"the encoding must be one of {ENCODINGS}, and the binding one of {BINDINGS}"
            )
        if any(
            quoting.delimiter in (text.QUOTE, text.BACKSLASH)
            for quoting in (self.output, *self.quotings)
        ):
            raise ValueError("a delimiter is no quote or backslash")

    @property
    def reads_comma_text(self) -> bool:
        read_options = self.encoding, self.quotings, self.binding, self.multi_line
        return read_options == (UTF_8, [QuoteConfig()], "position", False)

    @property
    def quotings(self) -> list[QuoteConfig]:
        """All candidate quote configurations for a member."""
        delimiters = (
            DELIMITERS.values() if self.delimiter == DETECT else [self.delimiter]
        )
        escapes = (
            [text.BACKSLASH, self.quote] if self.escape == DETECT else [self.escape]
        )
        return [
            QuoteConfig(delimiter, self.quote, escape)
            for delimiter, escape in product(delimiters, escapes)
        ]

    @property
    def output(self) -> QuoteConfig:
        return QuoteConfig(self.output_delimiter, self.output_quote, self.output_escape)


def with_dialects(
    members: DataFrame, registry: Registry, dialect: Dialect
) -> DataFrame:
    """Add each routed member's ``encoding``, ``delimiter`` and ``escape`` and, when binding by name, ``positions``:
    the header index of each schema field. Members are streamed and read only as far as needed. If records
    can span lines, ``n_records`` is recomputed."""
    opener = FileOpener()
    # Counting records for every candidate delimiter avoids a second Python worker per task after delimiter detection.
    delimiters = (
        list(dict.fromkeys(quoting.delimiter for quoting in dialect.quotings))
        if dialect.multi_line
        else []
    )

    def count_member_records(
        opener_args: tuple, encoding: str, quoting: QuoteConfig
    ) -> int:
        with opener.open(*opener_args) as stream:
            return max(
                sum(
                    n
                    for _, n in _iter_record_batches(
                        storage.chunks(stream), encoding, quoting
                    )
                )
                - 1,
                0,
            )

    def sniff_member(*opener_args: object) -> Iterator[tuple]:
        with opener.open(*opener_args) as stream:
            encoding, escape, header = _sniff_dialect(
                split_at_line_boundaries(storage.chunks(stream)), dialect
            )
        is_candidate = [sep == delimiters[0] or sep in header for sep in delimiters]
        quotings = (QuoteConfig(sep, dialect.quote, escape) for sep in delimiters)
        yield encoding, escape, header, [
            count_member_records(opener_args, encoding, q) if p else None
            for q, p in zip(quotings, is_candidate)
        ]

    repartitioned = repartition_by_size(
        members, col("size_bytes"), get_read_unit_keys(members)
    )
    schema = "encoding string, escape string, header string, counts array<bigint>"
    opener_args = get_opener_args(members)
    sniffed = flat_map(
        repartitioned.sortWithinPartitions("location", "entry_no"),
        sniff_member,
        opener_args,
        schema,
        members.columns,
    )
    header = col("header")
    delimiter = lit(dialect.delimiter)
    if dialect.delimiter == DETECT:
        sniffed = sniffed.withColumn("delimiter", detect_delimiter(header))
        delimiter = dispatch_on_delimiter(lit)
    resolved = sniffed.withColumn("delimiter", delimiter)
    if dialect.multi_line:
        delimiter_index = array_position(lit(delimiters), col("delimiter")).cast("int")
        resolved = resolved.drop("n_records").withColumn(
            "n_records", element_at("counts", delimiter_index)
        )
    resolved = resolved.withColumn(
        "names",
        transform(
            _dispatch_on_quoting(dialect, partial(_split_line, header)), text.fold
        ),
    )

    def get_field_positions(entry: Entry) -> Column:
        expected = lit(entry.columns).cast("array<string>")
        indices = transform(
            expected, lambda name: array_position("names", name).cast("int") - 1
        )
        return when(sort_array("names") == sort_array(expected), indices)

    positions = when(
        lit(dialect.binding == "name"),
        registry.per_keyword(get_field_positions, "array<int>"),
    )
    return checkpoint(
        resolved.withColumn("positions", positions).drop("header", "names", "counts")
    )


def describe_dialects(members: DataFrame) -> DataFrame:
    """Return one report row per member with its ``encoding``, ``delimiter``, ``escape`` and ``binding``."""
    binding = (
        when(col("positions").isNull(), "position").otherwise("name").alias("binding")
    )
    return members.select(
        col("archive_path").alias("path"),
        "entry_no",
        "member",
        *DIALECT_COLUMNS[:3],
        binding,
    )


def read_dialect_records(
    members: DataFrame, keep_columns: Iterable[str], dialect: Dialect
) -> DataFrame:
    """Read the records of members returned by :func:`with_dialects`, with ``fields`` in schema order."""
    content = col("content")
    fields = col("fields")
    keep_columns = [*keep_columns, *DIALECT_COLUMNS]
    if dialect.multi_line:
        blocks = read_blocks(
            members,
            keep_columns,
            "period",
            partial(_iter_record_blocks, quote=dialect.quote),
            DIALECT_COLUMNS[:3],
        )
        matches = _dispatch_on_quoting(
            dialect,
            lambda q: regexp_extract_all(
                text.decode(content), lit(q.record_pattern), 0
            ),
        )
        records = explode_block_records(
            blocks, F.filter(matches, lambda record: ~text.is_blank(record))
        )
    else:
        transcoded = when(
            col("encoding") == LATIN_1, decode(content, LATIN_1).cast("binary")
        ).otherwise(content)
        records = read_raw_records(
            read_blocks(members, keep_columns, "period").withColumn(
                "content", transcoded
            )
        )
    records = records.withColumn(
        "fields", _dispatch_on_quoting(dialect, partial(_split_line, col("raw_line")))
    )
    reordered = transform("positions", lambda position: get(fields, position))
    return records.withColumn("fields", coalesce(reordered, fields)).drop(
        *DIALECT_COLUMNS
    )


def _dispatch_on_quoting(
    dialect: Dialect, value: Callable[[QuoteConfig], Column]
) -> Column:
    """Evaluate ``value`` with the quote configuration matching the row's ``delimiter`` and ``escape``."""
    delimiter = col("delimiter")
    escape = col("escape")
    return coalesce(
        *(
            when((delimiter == q.delimiter) & (escape == q.escape), value(q))
            for q in dialect.quotings
        )
    )


def _split_line(line: Column, quoting: QuoteConfig) -> Column:
    is_default_quoting = (quoting.quote, quoting.escape) == (text.QUOTE, text.BACKSLASH)
    return (
        text.split_fields(line, quoting.delimiter)
        if is_default_quoting
        else quoting.split(line)
    )


def _iter_record_batches(
    chunks: Iterable[bytes], encoding: str, quoting: QuoteConfig
) -> Iterator[tuple[str, int]]:
    """Yield a member's LF-normalized text in batches of complete records, each with its non-blank record count."""
    pattern, buffer, bom = (
        re.compile(quoting.record_pattern),
        "",
        codecs.BOM_UTF8 * (encoding == UTF_8),
    )
    min_parse_length = 0
    for block in split_at_line_boundaries(chunks):
        buffer += (
            block.removeprefix(bom)
            .decode(encoding, "replace")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
        )
        bom = b""
        if len(buffer) < min_parse_length:
            continue
        records = pattern.findall(buffer)
        # Blocks end at a line boundary, so a record that includes the final newline is still incomplete.
        remainder = records.pop() if records and records[-1].endswith("\n") else ""
        if len(remainder) < len(buffer):
            yield buffer[: len(buffer) - len(remainder)], sum(
                bool(record.strip(text.WHITESPACE)) for record in records
            )
        # Parse again only once the buffer has doubled, so that very long records take linear time.
        buffer, min_parse_length = remainder, 2 * len(remainder)
    if buffer:
        yield buffer, sum(
            bool(record.strip(text.WHITESPACE)) for record in pattern.findall(buffer)
        )


def _iter_record_blocks(
    chunks: Iterable[bytes], encoding: str, delimiter: str, escape: str, quote: str
) -> Iterator[tuple]:
    """Yield UTF-8 blocks in which ``lines_before`` counts records rather than lines."""
    offset = records_before = 0
    for batch, n_records in _iter_record_batches(
        chunks, encoding, QuoteConfig(delimiter, quote, escape)
    ):
        yield offset, records_before, batch.encode()
        offset = offset + len(batch)
        records_before = records_before + n_records


def _sniff_dialect(blocks: Iterator[bytes], dialect: Dialect) -> tuple[str, str, str]:
    """Detect a member's encoding, escape and header. Blocks end at line boundaries, so no character is split."""
    header = None
    bom = codecs.BOM_UTF8
    encoding = dialect.encoding
    escape = dialect.escape
    doubled_quote_re = re.compile(b"[A-Za-z]" + re.escape(dialect.quote.encode() * 2))
    for block in blocks:
        if header is None:
            header = next(
                filter(_NON_BLANK_RE.search, block.removeprefix(bom).splitlines()), None
            )
            bom = b""
        if encoding == DETECT and not _is_utf8(block):
            encoding = LATIN_1
        if escape == DETECT and doubled_quote_re.search(block):
            escape = dialect.quote
        if header is not None and DETECT not in (encoding, escape):
            break
    encoding = UTF_8 if encoding == DETECT else encoding
    escape = text.BACKSLASH if escape == DETECT else escape
    return encoding, escape, (header or b"").decode(encoding, "replace")


def _is_utf8(block: bytes) -> bool:
    try:
        block.decode()
    except UnicodeDecodeError:
        return False
    return True
