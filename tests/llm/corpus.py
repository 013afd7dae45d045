"""Synthetic test documents and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dropmill.workspace import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka ta ma ra pa la na sa".split(),
    "bb": "dü schö ber gen lich pf tz ung".split(),
    "cc": "жи вот ня ско при ду ль ем".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate random words of one to four syllables, twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the word at each of the given positions with a new one."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{position}x{len(positions)}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], lang: str = "aa"
) -> DataFrame:
    rows = [
        (doc_id, text, lang, f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


LONG_TEXT = generate_text(99, 150_000)
EDGE_CASE_ROWS = [
    (0, None, None, None, None),
    (1, "", "aa", "s0", 0),
    (2, " \t\r\n\x0b\x0c ", "aa", None, 7),
    (3, "one", None, "s1", 3),
    (4, LONG_TEXT, "aa", "s1", len(LONG_TEXT)),
    (5, generate_text(5, 80), "aa", "s2", None),
    (5, generate_text(5, 80), "aa", "s2", None),
    (6, generate_text(5, 80), "aa", "s0", 1),
    (7, "\U0001f600   İSTANBUL é \x00 12 ...  x", "bb", "\U0001f600", 1),
    (8, "x" * 30_000, "bb", "s0", 30_000),
    (None, generate_text(9, 60, "bb"), "bb", "s2", 1),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls in every column, empty, very long and duplicate texts, and a duplicate row."""
    return create_local_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA).repartition(3)


# Names that operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score kept size digest node id row source_size target copies findings token_ids n_words word n left host"
    " key component vector slot a.b"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_preserves_input(
    result_df: DataFrame, input_df: DataFrame, output_cols: Sequence[str]
) -> None:
    """Assert that each input row appears exactly once, with all columns other than ``output_cols`` unchanged."""
    passthrough_cols = [
        f"`{name}`" for name in input_df.columns if name not in output_cols
    ]
    assert sorted(result_df.columns) == sorted({*input_df.columns, *output_cols})
    assert sorted(map(repr, result_df.select(passthrough_cols).collect())) == sorted(
        map(repr, input_df.select(passthrough_cols).collect())
    )
