"""Secret scans that use the whole corpus to tell a leaked credential from a copied example.

Patterns find candidates. A value that turns up under many owners and repositories was copied from a
manual, while one that belongs to few owners and looks random is probably live. Only hashes of the
values are counted. Everything here is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    element_at,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    replace,
    right,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from dropmill.llm.frames import (
    named,
    temp_column_name,
    materialize_any_columns,
    clean_text_column,
)
from dropmill.workspace import materialize


@dataclass(frozen=True)
class SecretPattern:
    """A pattern whose group 1 is the secret and ends the match.

    Every match of a ``base`` kind is reported. The others are wide nets, whose catch is reported
    only if it proves to be live.
    """

    name: str
    pattern: str
    min_length: int
    base: bool


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        base=True,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", min_length=18, base=True),
    SecretPattern("hex", r"([0-9a-f]{16,})", min_length=16, base=True),
    SecretPattern("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", min_length=8, base=False),
    SecretPattern(
        "random",
        r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{24,}+)",
        min_length=24,
        base=False,
    ),
)
BASE_PATTERN_NAMES = tuple(kind.name for kind in SECRET_PATTERNS if kind.base)

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
REDACTION_MARKER = "[SECRET]"

# What people write where a secret is to be filled in.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx"
)
# Words that say of a value near them that it is a credential.
_KEYWORD_PATTERN = r"(?i)auth|bearer|credential|key|passw|pwd|secret|token"
_KEYWORD_WINDOW = 40
# Names and calls in source code: words between separators, with at most a short number at their end.
_IDENTIFIER_PATTERN = r"\A(?:[A-Za-z]*+[0-9]{0,4}+[_./-])++[A-Za-z]*+[0-9]{0,4}+\z"
_MIN_BITS_PER_CHAR = 2.5
# Letters alone look random only if they change their case this often.
_MIN_CASE_CHANGES_PER_CHAR = 0.2
# Random tokens switch between digits, capitals and small letters far more often than names or paths.
_MIN_RUNS_PER_CHAR = 0.35


def find_secrets(
    documents: DataFrame,
    *,
    text: str = "text",
    repository: str = "doc_id",
    owner: str = "source",
    example_owners: int = 3,
    example_repositories: int = 5,
    keep_text: bool = True,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``findings``: the secrets in each whole text, by start and then in the order of ``KINDS``.

    A finding has ``kind``, ``start`` and ``end`` in code points with the end exclusive, ``n_owners``,
    ``n_repositories`` and a ``verdict``. A value is an example from ``example_owners`` owners and
    ``example_repositories`` repositories on; otherwise it is live or a placeholder by its looks. Live values
    mix kinds of characters and have a high entropy. Bare hexadecimal, which checksums are too, also needs a word
    such as ``key`` shortly before it.
    A finding spans the secret value. With ``whole_matches``, one of a base kind spans all that its pattern matches,
    so an assignment starts at its name; only the value is still measured, counted and judged.
    All null owners count as one, as do null repositories, so repeated rows change no verdict. A null
    text has no findings. The scan is stored once; without ``keep_text`` that leaves the text out.
    """
    row = temp_column_name("row")
    found = temp_column_name("found")
    origin = temp_column_name("origin")
    scanned = documents.withColumns(
        {
            row: monotonically_increasing_id(),
            found: _find_candidates(clean_text_column(text), whole_matches),
            origin: struct(
                named(repository).alias("repository"), named(owner).alias("owner")
            ),
        }
    )
    scanned = materialize_any_columns(
        scanned if keep_text else scanned.drop(named(text))
    )
    sightings = scanned.select(row, f"{origin}.*", inline(found))
    counted = sightings.join(materialize(aggregate_ownership(sightings)), "digest")

    copied = (col("n_owners") >= example_owners) & (
        col("n_repositories") >= example_repositories
    )
    verdict = when(copied, EXAMPLE).when(col("plausible"), LIVE).otherwise(PLACEHOLDER)
    reported = counted.withColumn("verdict", verdict).where(
        col("kind").isin(*BASE_PATTERN_NAMES) | (col("verdict") == LIVE)
    )
    fields = ["kind", "start", "end", "n_owners", "n_repositories", "verdict"]
    in_order = array_sort(
        collect_list(struct(struct("start", "place").alias("order"), *fields))
    )
    judged = temp_column_name("judged")
    findings = reported.groupBy(row).agg(
        transform(in_order, lambda f: f.dropFields("order")).alias(judged)
    )

    # Rows without a candidate, which are most, go around the join.
    none = array().cast(findings.schema[judged].dataType)
    flagged = scanned.where(size(found) > 0).join(findings, row, "left")
    flagged = flagged.withColumn("findings", coalesce(judged, none)).drop(row, judged)
    clean = scanned.where(size(found) == 0).withColumn("findings", none).drop(row)
    return flagged.union(clean).drop(found, origin)


def aggregate_ownership(sightings: DataFrame) -> DataFrame:
    """The distinct owners and repositories of each ``digest``. Hot values are reduced before any shuffle."""
    return sightings.groupBy("digest").agg(
        count_distinct(struct("owner")).alias("n_owners"),
        count_distinct(struct("owner", "repository")).alias("n_repositories"),
    )


def redact_secrets(
    documents: DataFrame, *, text: str = "text", mark: str = REDACTION_MARKER, **options
) -> DataFrame:
    """Replace each live secret by ``mark``, overlapping ones by one mark. Examples stay readable.

    No row is dropped, and a text without a live secret, also a null one, is returned as it came.
    ``options`` are those of :func:`find_secrets`.
    """
    own = temp_column_name("own")
    shielded = documents.withColumnRenamed("findings", own)
    live = F.filter("findings", lambda finding: finding.verdict == LIVE)
    redacted = when(
        size(live) > 0,
        _let(live, lambda spans: _replace(clean_text_column(text), spans, mark)),
    )
    result = find_secrets(shielded, text=text, **options).withColumn(
        text, coalesce(redacted, named(text))
    )
    return result.drop("findings").toDF(*documents.columns)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each number with all before it, in a logarithmic number of sweeps. 0 must be neutral."""

    def sweep(current: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            current, lambda x, i: combine(x, coalesce(get(current, i - stride), lit(0)))
        )

    def sweeps(start: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(start) + 1).cast("int")), start, sweep
        )

    return _let(values.cast("array<int>"), sweeps)


def _find_candidates(text: Column, whole_matches: bool) -> Column:
    def of_all_kinds(own: Column) -> Column:
        return concat(
            *(
                _find_matches(own, place, kind, whole_matches and kind.base)
                for place, kind in enumerate(SECRET_PATTERNS)
            )
        )

    return _let(text, of_all_kinds)


def _find_matches(text: Column, place: int, kind: SecretPattern, whole: bool) -> Column:
    """A match ends where the lengths of all matches and gaps up to it add up to."""
    pattern = lit(kind.pattern)

    def describe(value: Column, located: Column) -> Column:
        end = located.end
        return struct(
            lit(kind.name).alias("kind"),
            lit(place).alias("place"),
            (end - (located.n_matched if whole else length(value))).alias("start"),
            end.alias("end"),
            length(value).alias("value_length"),
            unhex(sha2(value, 256)).alias("digest"),
            _is_plausible_secret(value, located.before, kind).alias("plausible"),
        )

    def described(values: Column, gaps: Column) -> Column:
        def locate(ends: Column) -> Column:
            def one(gap: Column, i: Column) -> Column:
                n_matched = (
                    get(ends, i) - coalesce(get(ends, i - 1), lit(0)) - length(gap)
                )
                before = right(gap, lit(_KEYWORD_WINDOW))
                return struct(
                    get(ends, i).alias("end"),
                    n_matched.alias("n_matched"),
                    before.alias("before"),
                )

            return transform(gaps, one)

        steps = zip_with(
            gaps,
            regexp_extract_all(text, pattern, 0),
            lambda a, b: length(a) + length(b),
        )
        return zip_with(
            values, _let(_prefix_scan(steps, lambda a, b: a + b), locate), describe
        )

    def with_places(values: Column) -> Column:
        gaps = F.slice(split(text, kind.pattern), 1, size(values))
        return when(
            size(values) > 0, _let(gaps, lambda own: described(values, own))
        ).otherwise(array())

    matches = _let(regexp_extract_all(text, pattern, 1), with_places)
    long_enough = F.filter(matches, lambda match: match.value_length >= kind.min_length)
    return (
        long_enough
        if kind.base
        else F.filter(long_enough, lambda match: match.plausible)
    )


def _is_plausible_secret(value: Column, before: Column, kind: SecretPattern) -> Column:
    """Whether a value, after the text ``before`` it, looks like a real credential."""
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    if kind.name == "random":
        runs = regexp_count(value, lit("[0-9]+|[a-z]+|[A-Z]+"))
        looks = (
            mixed
            & value.rlike("[a-z]")
            & value.rlike("[A-Z]")
            & (runs >= _MIN_RUNS_PER_CHAR * length(value))
        )
    elif kind.name == "assign":
        erratic = regexp_count(
            value, lit("[a-z][A-Z]")
        ) >= _MIN_CASE_CHANGES_PER_CHAR * length(value)
        looks = erratic | (mixed & ~value.rlike(_IDENTIFIER_PATTERN))
    else:
        looks = (
            mixed & before.rlike(_KEYWORD_PATTERN) if kind.name == "hex" else lit(True)
        )
    return (
        looks
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & (_entropy(value) >= _MIN_BITS_PER_CHAR)
    )


def _entropy(value: Column) -> Column:
    """The bits per character, by the frequencies of a value's own characters."""

    def add(bits: Column, character: Column) -> Column:
        share = 1 - length(replace(value, character)) / length(value)
        return bits - _let(share, lambda own: own * log2(own))

    return aggregate(array_distinct(split(value, "")), lit(0.0), add)


def _replace(text: Column, spans: Column, mark: str) -> Column:
    """Slices come from an array of characters, as a substring would scan from the text's start each time."""

    def rebuild(characters: Column, covered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def up_to_mark(span: Column, i: Column) -> Column:
            done = coalesce(get(covered, i - 1), lit(0))
            return when(
                span.start >= done, concat(between(done, span.start), lit(mark))
            )

        rest = between(element_at(covered, -1), size(characters))
        return concat(array_join(transform(spans, up_to_mark), ""), rest)

    covered = _prefix_scan(transform(spans, lambda span: span.end), greatest)
    return _let(
        split(text, ""),
        lambda characters: _let(covered, lambda ends: rebuild(characters, ends)),
    )
