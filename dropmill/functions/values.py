"""Convert between strings and typed values. Invalid values become null instead of raising an error."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    rpad,
    sequence,
    substring_index,
    transform,
    when,
)

# Maps schema registry type names to Spark types. Unknown names default to string.
DECLARED_TYPES = {"StringType": "string", "IntegerType": "int", "DoubleType": "double"}

_INT_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DOUBLE_PATTERN = (
    rf"\A(?:[\x00-\x20]*+{_DECIMAL_PATTERN}[\x00-\x20]*+|NaN|-?Inf|-?Infinity)\z"
)
_YEAR_PATTERN = r"\A[0-9]{4}\z"
_FIGURE_PATTERN = r"\A[\x00-\x20]*+-?[0-9]{1,15}(?:\.[0-9]{1,6})?[\x00-\x20]*+\z"
# Decimals of up to 15 significant digits map to distinct doubles, and 17 digits uniquely identify any double.
_SAFE_DIGITS, _MAX_DIGITS = 15, 17
# Doubles in this range are integers that can be rebuilt exactly as a decimal from a high and a low word.
_EXACT_RANGE, _WORD = (2.0**53, 1e37), 1 << 62
FIGURE_DECIMAL_TYPE = "decimal(21,6)"


def to_spark_type(declared_type: str) -> str:
    """Return the Spark type for a schema registry type name."""
    return DECLARED_TYPES.get(declared_type, "string")


def to_int(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer. A plain cast would also accept surrounding whitespace."""
    return when(text.rlike(_INT_PATTERN), text.try_cast("int"))


def to_double(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity. A plain cast would also accept ``1d`` or ``nan``."""
    return when(text.rlike(_DOUBLE_PATTERN), text.try_cast("double"))


def cast_to_type(text: Column, data_type: str) -> Column:
    """Cast text to ``int`` or ``double``, or return it unchanged for ``string``."""
    if data_type == "int":
        return to_int(text)
    return to_double(text) if data_type == "double" else text


def format_value(text: Column, data_type: str) -> Column:
    """Format a field for output. Numbers are converted to canonical form and strings are unchanged."""
    if data_type == "double":
        return _format_shortest_double(to_double(text))
    return to_int(text).cast("string") if data_type == "int" else text


def _format_shortest_double(value: Column) -> Column:
    """Format a double as the shortest string that round-trips.

    Before version 19, Java prints some doubles in scientific notation with more digits than needed. These are
    rounded at increasing precision until the result parses back to the same double.
    """
    default_str = value.cast("string")
    magnitude = F.abs(value)
    may_shorten = default_str.contains("E") & (
        (length(default_str) > _SAFE_DIGITS) | (magnitude < sys.float_info.min)
    )
    digits, exponent = _digits_and_exponent(magnitude)

    def format_with_precision(n_digits: Column) -> Column:
        rounded = (
            (left(digits, n_digits + 1).cast("bigint") + 5).cast("decimal(19,0)") / 10
        ).cast("bigint")
        mantissa = regexp_replace(rounded.cast("string"), r"^(.)(.*?)0*$", "$1.$2")
        adjusted_exponent = exponent + length(rounded.cast("string")) - n_digits
        return concat(
            regexp_replace(mantissa, r"\.$", ".0"),
            lit("E"),
            adjusted_exponent.cast("string"),
        )

    candidates = transform(sequence(lit(1), lit(_MAX_DIGITS)), format_with_precision)
    shortest = get(
        F.filter(
            candidates, lambda candidate: candidate.try_cast("double") == magnitude
        ),
        0,
    )
    return coalesce(
        when(may_shorten, concat(when(value < 0, "-").otherwise(""), shortest)),
        default_str,
    )


def _digits_and_exponent(magnitude: Column) -> tuple[Column, Column]:
    """Return the significant digits and exponent. Large integers use exact digits to avoid double-rounding errors."""
    high = (magnitude / float(_WORD)).try_cast("bigint")
    low = (magnitude - high * float(_WORD)).try_cast("bigint")
    exact_digits = (
        high.cast("decimal(19,0)") * lit(_WORD).cast("decimal(19,0)") + low
    ).cast("string")
    mantissa, exponent_str = (
        substring_index(magnitude.cast("string"), "E", side) for side in (1, -1)
    )
    is_large_int = magnitude.between(*_EXACT_RANGE)
    digits = when(is_large_int, exact_digits).otherwise(replace(mantissa, lit(".")))
    exponent = when(is_large_int, length(exact_digits) - 1).otherwise(
        exponent_str.try_cast("int")
    )
    return rpad(digits, _MAX_DIGITS + 1, "0"), exponent


def parse_year(text: Column) -> Column:
    """Parse a year of exactly four digits as an int."""
    return when(text.rlike(_YEAR_PATTERN), text.cast("int"))


def parse_figure(text: Column, data_type: str = "double") -> Column:
    """Parse a statistical figure such as ``1,204.5``, ignoring commas and surrounding whitespace.

    Every valid figure fits :data:`FIGURE_DECIMAL_TYPE` exactly, so it can be summed and compared without rounding.
    """
    without_commas = replace(text, lit(","))
    return when(without_commas.rlike(_FIGURE_PATTERN), without_commas.cast(data_type))
