"""Parse and quote delimited text with configurable quote and escape characters and multiline values."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from dropmill.functions.text import BACKSLASH, COMMA, PIPE, QUOTE


@dataclass(frozen=True)
class QuoteConfig:
    """Quoting rules. A field that starts with ``quote`` ends at the next unescaped quote or at the end of the input.

    If ``escape`` equals ``quote``, a doubled quote is a literal quote. Otherwise it escapes a quote or itself. If text
    follows the closing quote, the field extends to the next delimiter and is kept verbatim. Quotes elsewhere are
    literal, so counting the quotes in a line can't determine whether it ends inside a value.

    The regexes behave the same in Java and Python. Possessive quantifiers avoid stack overflows on long values.
    """

    delimiter: str = COMMA
    quote: str = QUOTE
    escape: str = BACKSLASH

    def __post_init__(self) -> None:
        chars = self.delimiter, self.quote, self.escape
        if (
            any(len(char) != 1 or char in "\r\n" for char in chars)
            or self.delimiter in chars[1:]
        ):
            raise ValueError(
                "delimiter, quote and escape are one character each, no line end, and the first differs"
            )

    @property
    def writer_options(self) -> dict[str, str]:
        """The equivalent options for Spark's CSV writer."""
        return {"sep": self.delimiter, "quote": self.quote, "escape": self.escape}

    @property
    def record_pattern(self) -> str:
        """Regex for one record, excluding its line terminator. Line breaks inside quotes don't end a record."""
        delimiter, quote, body = self._patterns()
        field_pattern = rf"(?:{quote}{body}{quote}?+)?+[^{delimiter}\r\n]*+"
        return rf"(?=[^\r\n]){field_pattern}(?:{delimiter}{field_pattern})*+"

    def ends_inside(self, line: Column, starts_inside: bool) -> Column:
        """Check whether a line ends inside a quoted value."""
        delimiter, quote, body = self._patterns()
        closed_field_pattern = (
            rf"(?:{quote}{body}{quote}|(?!{quote}))[^{delimiter}]*+{delimiter}"
        )
        prefixed_line = concat(lit(self.quote), line) if starts_inside else line
        has_open_quote = prefixed_line.rlike(
            rf"\A(?:{closed_field_pattern})*+{quote}{body}\z"
        )
        return when(line.contains(self.quote), has_open_quote).otherwise(starts_inside)

    def split(self, record: Column) -> Column:
        """Split a record into values. Unquoted empty fields become null; quoted ones become empty strings."""
        delimiter, quote, body = self._patterns()
        field_pattern = rf"{delimiter}((?:{quote}{body}{quote}?+)?+[^{delimiter}]*+)"
        quoted_pattern = rf"\A{quote}({body}){quote}?+\z"
        escape = re.escape(self.escape)

        def parse_field(raw: Column) -> Column:
            unescaped = regexp_replace(
                regexp_extract(raw, quoted_pattern, 1),
                f"{escape}([{quote}{escape}])",
                "$1",
            )
            return when(raw.rlike(quoted_pattern), unescaped).when(raw != "", raw)

        return transform(
            regexp_extract_all(
                concat(lit(self.delimiter), record), lit(field_pattern), 1
            ),
            parse_field,
        )

    def enclose(self, value: Column) -> Column:
        """Escape and quote a value so it round-trips through :meth:`split`. Null becomes an unquoted empty field."""
        for char in dict.fromkeys([self.escape, self.quote]):
            value = replace(value, lit(char), lit(self.escape + char))
        return coalesce(concat(lit(self.quote), value, lit(self.quote)), lit(""))

    def _patterns(self) -> tuple[str, str, str]:
        """Return regex fragments for the delimiter, the quote, and the body of a quoted field."""
        delimiter, quote, escape = map(
            re.escape, (self.delimiter, self.quote, self.escape)
        )
        escape_sequence = quote * 2 if escape == quote else rf"{escape}[\s\S]?+"
        return delimiter, quote, rf"(?:[^{quote}{escape}]++|{escape_sequence})*+"


PIPE_QUOTING = QuoteConfig(PIPE)
RFC_4180 = QuoteConfig(escape=QUOTE)
