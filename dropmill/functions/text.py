"""Column expressions for decoding, splitting and serializing delimited text.

Unlike ``from_csv``, splitting returns an array rather than a struct. This lets one query plan handle
files with different schemas and column counts, and preserves each line's actual field count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    crc32,
    get,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring,
    to_csv,
    transform,
    when,
)

COMMA = ","
PIPE = "|"
QUOTE = '"'
BACKSLASH = "\\"
BYTE_ORDER_MARK = "\ufeff"
WHITESPACE = "".join(map(chr, range(0x21)))

# Matches the body of a quoted field. Possessive quantifiers avoid stack overflows on long fields.
_QUOTED_BODY_PATTERN = r'(?:[^"\\]++|\\.?)*+'


def decode(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def strip_bom(content: Column, at_start: Column | None = None) -> Column:
    """Remove a leading byte order mark. ``at_start`` indicates whether the bytes are at the start of a file."""
    bom = BYTE_ORDER_MARK.encode()
    has_bom = substring(content, 1, len(bom)) == lit(bom)
    if at_start is not None:
        has_bom &= at_start
    return when(has_bom, substr(content, lit(len(bom) + 1))).otherwise(content)


def decode_file_content(content: Column) -> Column:
    """Decode a whole file as UTF-8, removing any leading byte order mark."""
    return decode(strip_bom(content))


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def split_lines(text: Column) -> Column:
    """Split text into lines, keeping blank ones. A trailing newline does not add an empty line."""
    lines = split(regexp_replace(normalize_line_endings(text), r"\n\z", ""), "\n", -1)
    return when(text != "", lines).otherwise(array())


def is_blank(text: Column) -> Column:
    """Check whether text is empty or all whitespace. Comparing the first byte usually short-circuits the regex."""
    return (text < "!") & ~text.rlike(r"[^\x00-\x20]")


def non_blank_lines(text: Column) -> Column:
    """Return the non-blank lines: the header followed by the records."""
    lines = split(replace(text, lit("\r"), lit("\n")), "\n")
    return F.filter(lines, lambda line: ~is_blank(line))


def header_line(text: Column) -> Column:
    """Return the first non-blank line, or null if there is none."""
    pattern = r"\A(?:[\x00-\x20]*[\r\n])?+(?=[\x00-\x20]*+[^\x00-\x20])([^\r\n]++)"
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def strip(text: Column) -> Column:
    return btrim(text, lit(WHITESPACE))


def fold(name: Column) -> Column:
    """Normalize a column name for comparison by trimming and lowercasing it."""
    return lower(strip(name))


def split_fields(line: Column, delimiter: str = COMMA) -> Column:
    """Split a line into fields, returning ``""`` for empty ones.

    A field that starts with a quote ends at the next quote not escaped by a backslash, or at the
    end of the line. If text follows the closing quote, the field extends to the next delimiter
    and is kept verbatim. The three branches produce the same fields and are ordered cheapest first.
    """
    sep_pattern = (
        delimiter if delimiter in ",;\t" or delimiter.isalnum() else f"\\{delimiter}"
    )
    prefixed_line = concat(lit(delimiter), line)
    opening_quote = rf'(?:"(?=[^"]*+(?:\z|"\z|"{sep_pattern})))?+'
    value_pattern = (
        rf'{sep_pattern}{opening_quote}((?<=")[^"]*+|(?:"[^"]*+")?+[^{sep_pattern}]*+)'
    )
    raw_field_pattern = (
        rf'(?s){sep_pattern}((?:"{_QUOTED_BODY_PATTERN}"?)?+[^{sep_pattern}]*+)'
    )
    return (
        when(~line.contains('"'), split(line, sep_pattern, -1))
        .when(
            ~line.contains("\\"),
            regexp_extract_all(prefixed_line, lit(value_pattern), 1),
        )
        .otherwise(
            transform(
                regexp_extract_all(prefixed_line, lit(raw_field_pattern), 1), _unquote
            )
        )
    )


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'(?s)\A"({_QUOTED_BODY_PATTERN})"?\z'
    unescaped = regexp_replace(
        regexp_extract(field, quoted_pattern, 1), r'\\(["\\])', "$1"
    )
    return when(field.rlike(quoted_pattern), unescaped).otherwise(field)


def field_at(fields: Column, index: int | Column) -> Column:
    """Return the field at a zero-based index, or null if it is missing or empty."""
    field = get(fields, index)
    return when(field != "", field)


def prepare_for_csv_writer(values: Sequence[Column]) -> list[Column]:
    """Prepare string columns for Spark's CSV writer, which trims and quotes them.

    The writer decides whether to quote before trimming. The first value is therefore stripped here,
    since a leading ``#`` affects its quoting. Callers must strip values that may end in a line break.
    """
    return [strip(values[0]), *values[1:]]


def to_pipe_delimited(
    values: Sequence[Column],
    sep: str = PIPE,
    quote: str = QUOTE,
    escape: str = BACKSLASH,
) -> Column:
    """Serialize string columns as a pipe-delimited line, matching the CSV writer. A single null yields ``""``."""
    cells = [
        value.alias(f"cell_{i}")
        for i, value in enumerate(prepare_for_csv_writer(values))
    ]
    line = to_csv(struct(*cells), {"sep": sep, "quote": quote, "escape": escape})
    return line if len(values) > 1 else when(values[0].isNull(), "").otherwise(line)


def line_checksum(line: Column) -> Column:
    """Return the unsigned CRC-32 of a line. Summing these gives an order-independent dataset checksum."""
    return crc32(line.cast("binary"))
