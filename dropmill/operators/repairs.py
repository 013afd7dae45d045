"""Repair malformed records that were split or misaligned by quotes, line breaks or unquoted commas.

A file's header defines the expected field count. A repair is accepted only if it yields exactly
that many fields, its numeric fields parse, and it is the only valid candidate. When several
commas could be part of a value, every combination is tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_min,
    array_size,
    bit_count,
    bit_get,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    format_string,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    substr,
    transform,
    when,
)

from dropmill.functions import text, values
from dropmill.operators.headers import (
    detect_delimiter,
    dispatch_on_delimiter,
    with_header,
)
from dropmill.operators.records import explode_records
from dropmill.sources.registry import Entry, Registry

INTACT = "intact"
REPAIRED = "repaired"
UNREPAIRED = "unrepaired"
SHORT = "short"
LONG = "long"
AMBIGUOUS = "ambiguous"
# A record that requires choosing among more candidate commas than this is marked ambiguous.
MAX_AMBIGUOUS_COMMAS = 10

# A properly closed quoted field, which may contain line breaks and backslash-escaped or doubled quotes.
_QUOTED_PATTERN = r'"(?:[^"\\]++|\\.|"")*+"'
_SINGLE_LINE_QUOTED_PATTERN = r'"(?:[^"\\\n]++|\\[^\n]|"")*+"'
_FULLY_QUOTED_PATTERN = rf"(?s)\A{_QUOTED_PATTERN}\z"
_STRAY_QUOTE_PATTERN = r'\A"([^"]*+)\z|\A([^"]*[^"0-9])"\z'
_DOUBLED_QUOTE_PATTERN = r'(?s)\A"(?:[^"\\]++|\\.)*+"".'
_GROUPED_NUMBER_PATTERN = r"\A-?[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?\z"


def _field_pattern(delimiter: str, quoted_pattern: str = _QUOTED_PATTERN) -> str:
    return rf"(?>{quoted_pattern}(?=[{delimiter}\n]|\z)|[^{delimiter}\n]*+)"


def _tokens(record: Column, delimiter: str) -> Column:
    """Split a record into fields, keeping their quotes. An unclosed quote doesn't consume later fields."""
    pattern = lit(f"(?s){delimiter}({_field_pattern(delimiter)})")
    return regexp_extract_all(concat(lit(delimiter), record), pattern, 1)


def _split_logical_records(body: Column, delimiter: str) -> Column:
    """Split text into records, merging lines that together match the header's field count.

    A merged record may have more fields if its first line alone has too few. Otherwise, its
    continuation could be mistaken for a separate record.
    """
    field = _field_pattern(delimiter)
    single_line_field = _field_pattern(delimiter, _SINGLE_LINE_QUOTED_PATTERN)
    exact = rf"{field}(?:{delimiter}{field}){{%1$d}}(?=\n|\z)"
    wider = rf"(?!{single_line_field}(?:{delimiter}{single_line_field}){{%1$d}}){field}(?:{delimiter}{field}){{%1$d,}}+(?=\n|\z)"
    pattern = format_string(
        rf"(?s){exact}|{wider}|[^\n]++", coalesce(col("width") - 1, lit(0))
    )
    return F.filter(
        regexp_extract_all(body, pattern, 0), lambda record: ~text.is_blank(record)
    )


def _unquote_token(token: Column) -> Column:
    inner = token.substr(lit(2), length(token) - 2)
    unescaped = regexp_replace(inner, r'\\(["\\])|"(")', "$1$2")
    return (
        when(~token.contains('"'), token)
        .when(
            token.rlike(_FULLY_QUOTED_PATTERN), regexp_replace(unescaped, r"\n++", " ")
        )
        .otherwise(regexp_replace(token, _STRAY_QUOTE_PATTERN, "$1$2"))
    )


def _find_merge_positions() -> Column:
    """Return the indices of cells that appear to continue the text or number in the previous cell."""
    cells = col("cells")

    def is_continuation(i: Column) -> Column:
        left, right = get(cells, i - 1), get(cells, i)
        is_split_text = left.rlike(r"\p{L}\z") & right.rlike(r"\A [^ ](?:.*[^ ])?\z")
        return is_split_text | left.rlike(r"\A-?[0-9]{1,3}\z") & right.rlike(
            r"\A[0-9]{3}(?:\.[0-9]+)?\z"
        )

    has_extra_cells = (col("surplus") > 0) & (col("delimiter") == "comma")
    return when(
        has_extra_cells,
        F.filter(sequence(lit(1), array_size(cells) - 1), is_continuation),
    )


def _enumerate_merge_combinations() -> Column:
    """Return every subset of the merge positions (``joints``) whose size equals the number of extra cells."""
    n_positions = array_size("joints")
    n_extra = col("surplus")
    masks = sequence(lit(1), expr("shiftleft(1, array_size(joints)) - 1"))
    valid_masks = F.filter(masks, lambda mask: bit_count(mask) == n_extra)
    subsets = transform(
        valid_masks,
        lambda mask: F.filter("joints", lambda _, bit: bit_get(mask, bit) == 1),
    )
    return when(n_positions == n_extra, array("joints")).when(
        n_positions.between(n_extra, MAX_AMBIGUOUS_COMMAS), subsets
    )


def _merge_cells(joints: Column) -> Column:
    """Merge cells at the positions in ``joints``, and strip thousands separators from numeric fields."""
    prefixed_cells = transform(
        "cells",
        lambda c, i: concat(when(array_contains(joints, i), ",").otherwise("\n"), c),
    )

    def strip_thousands_separators(field: Column, i: Column) -> Column:
        is_grouped_number = (get("types", i) != "string") & field.rlike(
            _GROUPED_NUMBER_PATTERN
        )
        return when(is_grouped_number, replace(field, lit(","))).otherwise(field)

    return transform(
        split(substr(array_join(prefixed_cells, ""), lit(2)), "\n", -1),
        strip_thousands_separators,
    )


def _numeric_fields_valid(fields: Column) -> Column:
    def is_castable(field: Column, i: Column) -> Column:
        data_type = when(field != "", get("types", i))
        int_check = when(data_type == "int", values.to_int(field).isNotNull())
        return int_check.when(
            data_type == "double", values.to_double(field).isNotNull()
        ).otherwise(True)

    return array_min(transform(fields, is_castable))


def _field_types(entry: Entry) -> Column:
    return lit([field.data_type for field in entry.fields]).cast("array<string>")


def _read_leniently(files: DataFrame) -> DataFrame:
    body = text.normalize_line_endings(text.decode_file_content(col("content")))
    header_width = dispatch_on_delimiter(
        lambda delimiter: array_size(_tokens(col("header"), delimiter))
    )
    files = with_header(files).withColumn("delimiter", detect_delimiter(col("header")))
    files = files.withColumn("width", header_width).drop("header")
    records = dispatch_on_delimiter(
        lambda delimiter: _split_logical_records(body, delimiter)
    )
    return (
        explode_records(files, records, "raw_text")
        .withColumn(
            "tokens",
            dispatch_on_delimiter(
                lambda delimiter: _tokens(col("raw_text"), delimiter)
            ),
        )
        .withColumn("cells", transform("tokens", _unquote_token))
    )


def repair_records(files: DataFrame, registry: Registry) -> DataFrame:
    """Parse and repair routed files, returning every record with its ``record_no``, ``raw_text``, ``fields``,
    the ``repairs`` applied, and the ``outcome``: ``intact``, ``repaired`` or ``unrepaired``.

    Line breaks inside a value are replaced with a space, so each record is published as one line. Unrepaired
    records get a ``reason``: ``short``, ``long`` or, if there are several possible parses, ``ambiguous``.
    """
    n_extra = col("surplus")
    width = col("width")
    realigned = col("realigned")
    extra_cells_empty = (n_extra > 0) & (
        array_join(F.slice("cells", width + 1, n_extra), "") == ""
    )
    n_candidates = coalesce(array_size("readings"), lit(0)) + extra_cells_empty.cast(
        "int"
    )
    exceeds_search_limit = array_size("joints") > greatest(
        n_extra, lit(MAX_AMBIGUOUS_COMMAS)
    )
    is_padded = col("padded")
    is_ambiguous = col("ambiguous")
    fields = coalesce(realigned, when(is_padded, F.slice("cells", 1, width)), "cells")

    def any_token_matches(pattern: str) -> Column:
        return exists(
            "tokens", lambda token: token.contains('"') & token.rlike(pattern)
        )

    repair_flags = {
        "line_break": col("raw_text").contains("\n"),
        "doubled_quote": any_token_matches(_DOUBLED_QUOTE_PATTERN),
        "stray_quote": any_token_matches(_STRAY_QUOTE_PATTERN),
        "unquoted_comma": realigned.isNotNull(),
        "trailing_delimiter": is_padded,
    }
    repairs = concat_ws(
        ",", *(when(is_applied, name) for name, is_applied in repair_flags.items())
    )
    reason = (
        when(n_extra < 0, SHORT)
        .when(is_ambiguous, AMBIGUOUS)
        .when(array_size("fields") > width, LONG)
    )
    outcome = (
        when(col("reason").isNotNull(), UNREPAIRED)
        .when(col("repairs") != "", REPAIRED)
        .otherwise(INTACT)
    )
    return (
        _read_leniently(files)
        .withColumns(
            {
                "surplus": array_size("cells") - width,
                "types": registry.per_keyword(_field_types, "array<string>"),
            }
        )
        .withColumn("joints", _find_merge_positions())
        .withColumn(
            "readings",
            F.filter(
                transform(_enumerate_merge_combinations(), _merge_cells),
                _numeric_fields_valid,
            ),
        )
        .withColumn(
            "ambiguous", (n_candidates > 1) | coalesce(exceeds_search_limit, lit(False))
        )
        .withColumns(
            {
                "realigned": when(~is_ambiguous, get("readings", 0)),
                "padded": ~is_ambiguous & extra_cells_empty,
            }
        )
        .withColumns({"fields": fields, "repairs": repairs})
        .withColumn("reason", reason)
        .withColumn("outcome", outcome)
        .withColumn("repairs", when(col("outcome") == REPAIRED, col("repairs")))
        .drop(
            "width",
            "tokens",
            "cells",
            "surplus",
            "types",
            "joints",
            "readings",
            "ambiguous",
            "realigned",
            "padded",
        )
    )
