"""URL filtering with glob-based allow and block rules, all evaluated in a single pass over each URL.

Rules are matched against the host followed by the path, such as ``www.example.com/en/index.html``.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, regexp_extract, struct, translate

from dropmill.llm.frames import with_mapped_columns, clean_text_column
from dropmill.llm.wildcards import NO_MATCH, WildcardAutomaton, escape

ALLOW, BLOCK = "allow", "block"

# Hostname keywords for gambling, adult, spam and tracking sites; extensions of non-text files;
# and path segments of session-specific pages.
UNWANTED_HOST_WORDS = "ads adult bets casino pills poker porn spam xxx".split()
BINARY_SUFFIXES = "avi exe gif gz ico jpeg jpg mp3 mp4 png zip".split()
SESSION_FOLDERS = "cart checkout login signin wp-admin".split()

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_PORT_RE = re.compile(r":[0-9]*\Z")


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for URLs matching any of ``patterns``. If several rules match, the longest ``name`` wins."""

    verdict: str
    name: str
    patterns: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")

    @classmethod
    def glob(cls, verdict: str, pattern: str) -> UrlRule:
        """Create a rule from a single pattern in :mod:`dropmill.llm.wildcards` syntax."""
        return cls(verdict, pattern, (pattern,))

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "/") -> UrlRule:
        """Create a rule matching a host and all its subdomains, for paths that start with ``path``."""
        literal = escape(host.lower() + path)
        return cls(verdict, host.lower() + path, (f"{literal}**", f"*.{literal}**"))

    @classmethod
    def host_word(cls, verdict: str, word: str) -> UrlRule:
        """Create a rule matching hosts that contain ``word`` delimited by dots or hyphens.

        For example, ``ads`` matches ``my-ads.net`` but not ``roads.net``.
        """
        word_pattern = f"{escape(word)}[.-]*/**"
        return cls(
            verdict, f"*[.-]{word_pattern}", (word_pattern, f"*[.-]{word_pattern}")
        )


BLOCKLIST_RULES = (
    *(UrlRule.host_word(BLOCK, word) for word in UNWANTED_HOST_WORDS),
    *(UrlRule.glob(BLOCK, f"*/**.{suffix}") for suffix in BINARY_SUFFIXES),
    *(
        UrlRule(BLOCK, f"**/{name}/**", (f"**/{name}", f"**/{name}/**"))
        for name in SESSION_FOLDERS
    ),
)


def extract_host(url: str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased. Empty if absent."""
    host = regexp_extract(clean_text_column(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(clean_text_column(url), _HOST_AND_PATH_PATTERN, 2)


def normalized(host_and_path: str) -> str:
    """Return the canonical form of a host and path, so that obfuscated variants match the same rules.

    Strips the userinfo, port and trailing dots from the host, decodes percent-encoding, lowercases everything,
    and resolves empty, ``.`` and ``..`` segments. The resulting path always starts with ``/``.
    """
    host, _, path = host_and_path.partition("/")
    host = (
        unquote(_PORT_RE.sub("", host.rpartition("@")[2]))
        .replace("/", "%2f")
        .rstrip(".")
    )
    segments = []
    raw_segments = unquote(path).split("/")
    for segment in raw_segments:
        if segment == "..":
            del segments[-1:]
        elif segment not in ("", "."):
            segments.append(segment)
    is_directory = raw_segments[-1] in ("", ".", "..")
    return "/".join([host, *segments, *[""] * is_directory]).lower()


class UrlFilter:
    """Rules compiled into one automaton. Ties in name length go to block rules, then to the rule listed first."""

    def __init__(
        self, rules: Iterable[UrlRule], default: str = ALLOW, normalize: bool = True
    ) -> None:
        sorted_rules = sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
        # The automaton returns the first matching pattern, so patterns are added in priority order.
        self._automaton = WildcardAutomaton(
            [pattern for rule in sorted_rules for pattern in rule.patterns]
        )
        self._owners = [rule for rule in sorted_rules for _ in rule.patterns]
        self._default = default
        self._normalize = normalize

    def judge(self, pages: DataFrame, url: str = "url") -> DataFrame:
        """Add each URL's ``host`` and ``path``, the name of the highest-priority matching ``rule`` and its ``verdict``.

        If no rule matches, ``rule`` is null and the verdict is the default. A URL that is null or has no
        ``://`` gets an empty host and path. URLs are never truncated, and no shuffle is needed.
        """
        automaton = self._automaton
        default = self._default
        normalize = self._normalize
        names = pa.array([rule.name for rule in self._owners], pa.string())
        verdicts = pa.array([rule.verdict for rule in self._owners], pa.string())

        def match_rules(
            urls: pa.Array, hosts: pa.Array, paths: pa.Array
        ) -> list[pa.Array]:
            if normalize:
                urls = pa.array(map(normalized, urls.to_pylist()), pa.string())
            matches = automaton.first_match(urls)
            pattern_idx = pa.array(matches, mask=matches == NO_MATCH)
            return [
                hosts,
                paths,
                names.take(pattern_idx),
                verdicts.take(pattern_idx).fill_null(default),
            ]

        url_parts = extract_host(url), extract_path(url)
        schema = "host string, path string, rule string, verdict string"
        return with_mapped_columns(
            pages, match_rules, [concat(*url_parts), *url_parts], schema
        )

    def drop_blocked(self, pages: DataFrame, url: str = "url") -> DataFrame:
        """Return the rows whose URL is allowed, preserving the input schema."""
        packed = pages.select(
            struct("*").alias("row"), clean_text_column(url).alias("url")
        )
        return self.judge(packed).where(col("verdict") == ALLOW).select("row.*")
