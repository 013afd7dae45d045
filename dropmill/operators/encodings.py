"""Encoding and line-ending normalization, and a lossless CSV dialect for free text."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    decode,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import StringType

from dropmill.functions import text

# Characters that CSV readers and writers would alter. The escape character itself must come first.
_CHARS_TO_ESCAPE = '%\n\r\x00"\\|' + text.BYTE_ORDER_MARK + "\uffff"
_ESCAPES = [
    (char, "".join(f"%{byte:02X}" for byte in char.encode()))
    for char in _CHARS_TO_ESCAPE
]

# With the escapes above, every record is one line, so the files can be read in parallel splits.
LOSSLESS_OPTIONS = {
    "sep": text.PIPE,
    "header": True,
    "nullValue": "%N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "quoteAll": True,
}


def transcode(files: DataFrame) -> DataFrame:
    """Rewrite each file's ``content`` as UTF-8 with LF line endings and no byte order mark.

    Adds the original ``encoding`` and ``line_ends``. Content that isn't valid UTF-8 is decoded as
    Latin-1, since a plain read would replace its accented characters with U+FFFD.
    """
    content = col("content")
    decoded = col("decoded")
    raw_text = content.cast("string")
    encoding = (
        when(~is_valid_utf8(raw_text), "latin1")
        .when(length(raw_text) == octet_length(content), "ascii")
        .when(raw_text.startswith(text.BYTE_ORDER_MARK), "utf8_bom")
        .otherwise("utf8")
    )
    latin1_text = when(col("encoding") == "latin1", decode(content, "ISO-8859-1"))
    without_crlf = F.replace(decoded, lit("\r\n"))
    ending_checks = {
        "crlf": decoded.contains("\r\n"),
        "lf": without_crlf.contains("\n"),
        "cr": without_crlf.contains("\r"),
    }
    endings = concat_ws(
        ",", *(when(is_present, ending) for ending, is_present in ending_checks.items())
    )
    line_ends = (
        when(endings == "", "none")
        .when(endings.contains(","), "mixed")
        .otherwise(endings)
    )
    return (
        files.withColumn("encoding", encoding)
        .withColumn(
            "decoded", latin1_text.otherwise(text.strip_bom(content).cast("string"))
        )
        .withColumns(
            {
                "line_ends": line_ends,
                "content": text.normalize_line_endings(decoded).cast("binary"),
            }
        )
        .drop("decoded")
    )


def _replace_all(replacements: Iterable[tuple[str, str]]) -> Callable[[Column], Column]:
    def replace(value: Column) -> Column:
        for old, new in replacements:
            value = F.replace(value, lit(old), lit(new))
        return value

    return replace


def _transform_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    renamed = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    columns = [
        transform(renamed[i]) if isinstance(field.dataType, StringType) else renamed[i]
        for i, field in enumerate(df.schema)
    ]
    return renamed.select(*columns).toDF(*df.columns)


def escape_text(df: DataFrame) -> DataFrame:
    """Percent-encode the string columns for writing with :data:`LOSSLESS_OPTIONS`."""
    return _transform_string_columns(df, _replace_all(_ESCAPES))


def unescape_text(df: DataFrame) -> DataFrame:
    """Decode string columns that were encoded by :func:`escape_text`."""
    return _transform_string_columns(
        df, _replace_all([(code, char) for char, code in reversed(_ESCAPES)])
    )
