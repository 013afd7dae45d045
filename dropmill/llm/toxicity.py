"""Toxicity scoring based on fuzzy lexicon matching and the context of each match.

A match is weighted by how much more common its term is in toxic texts than in clean text of the same
length. The weight is lower for misspellings, much lower in quotes or reported speech, and higher in
direct address. A logistic function maps a text's total evidence to its score. Both the lexicon (words
and stems) and the logistic coefficients are learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, log, struct, xxhash64

from dropmill.llm.frames import (
    with_mapped_columns,
    named,
    map_chunks,
    clean_text_column,
)
from dropmill.llm.levenshtein import MASK_CHARS, LexiconEntry, LexiconAutomaton
from dropmill.llm.weighted_minhash import Shingles
from dropmill.llm.words import (
    Words,
    as_numpy,
    factorize,
    lengths_to_offsets,
    sum_by_group,
)
from dropmill.workspace import materialize

# Cue words for reported speech and direct address, in English, German, French and Spanish.
REPORTED_SPEECH_WORDS = "said says wrote writes quoted quote word words term slur sagte schrieb wort dit mot dijo palabra"
SECOND_PERSON_WORDS = (
    "you your yours yourself dich dein deine bist toi vous tu tú usted"
)
QUOTE_MARKS = '"“”„«»'

# Punctuation is split into separate tokens, except for a single masking character inside a word.
_PUNCTUATION_PATTERN = (
    rf"[^\pL\pM\pN\s{MASK_CHARS}]|\B[{MASK_CHARS}]+|[{MASK_CHARS}]+\B"
)
_STEM_MARKER = "-"
_MIN_TERM_LETTERS = 3
_STEM_LENGTHS = range(4, 11)
_MAX_TERM_LETTERS = 40
_MIN_ODDS_RATIO = 4
_MIN_GAIN = 6.0
_SPECIFICITY_BONUS = 0.02
_DISCOUNT_SCALE = 8
_CLEAR_MARGIN_RATIO = 1.25
_MISSPELLED_WEIGHT = 0.8
# Cap the intercept so that a text with no matches passes, regardless of class balance in the training data.
_MAX_BIAS = -1.0


@dataclass(frozen=True)
class ContextConfig:
    """Weights that scale a match's evidence based on its context, ``window`` tokens on each side."""

    window: int = 8
    cue_window: int = 3
    quoted: float = 0.15
    reported: float = 0.5
    addressed: float = 1.5


@dataclass(frozen=True)
class Term:
    """A lexicon entry with the fraction of toxic texts that contain it and its per-word rate in clean text.

    ``misspelled`` is the weight of a fuzzy match. A term with a ``toxic_share`` of 0 is a benign word,
    included so that it isn't mistaken for a misspelling of a toxic term.
    """

    spelling: str
    stem: bool = False
    toxic_share: float = 0.1
    clean_rate: float = 1e-7
    misspelled: float = _MISSPELLED_WEIGHT

    def entry(self) -> LexiconEntry:
        max_edits = (
            (len(self.spelling) >= 5) + (len(self.spelling) >= 9)
            if self.toxic_share
            else 0
        )
        return LexiconEntry(self.spelling, max_edits, self.stem)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logit ``bias + slope * log(1 + evidence)``. Can be fitted or constructed manually."""

    terms: tuple[Term, ...]
    bias: float = -6.0
    slope: float = 3.5
    context: ContextConfig = ContextConfig()

    @classmethod
    def of_words(cls, words: Iterable[str]) -> ToxicityModel:
        """Build a model from a word list. With the default weights, one plain match makes a short text toxic."""
        return cls(tuple(Term(word.lower()) for word in words))

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1), ``n_matches``, and the match subtotals ``n_misspelled`` and ``n_quoted``.

        Only the text column is used, without truncation. Texts with no matches, including null and empty
        ones, get the minimum score.
        """
        matcher = _LexiconMatcher(self.terms, self.context)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            evidence, *counts = matcher.evidence(texts)
            return [_logistic(self.bias + self.slope * np.log1p(evidence)), *counts]

        schema = "score double, n_matches bigint, n_misspelled bigint, n_quoted bigint"
        return with_mapped_columns(
            documents, score_batch, [clean_text_column(text)], schema
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input schema."""
        packed = documents.select(struct("*").alias("row"), named(text).alias("text"))
        return self.score(packed).where(col("score") < threshold).select("row.*")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 40_000,
    context: ContextConfig = ContextConfig(),
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their id.

    Null labels are ignored, and an id with conflicting labels counts as toxic. Near-duplicates with the
    same label are deduplicated. Unless both classes are present, the lexicon is empty and all texts pass.
    The lexicon has no size limit: it grows until no word or stem reaches the minimum gain. Ties in gain
    are broken by the stronger association with toxic texts, then by code point order.
    """
    examples = _sample_examples(documents, labels, max_examples, id, text, label)
    class_sizes = examples.groupBy("toxic").agg(count("*"), F.sum("n_words")).collect()
    class_sizes = {toxic: (n_texts, n_words) for toxic, n_texts, n_words in class_sizes}
    if len(class_sizes) < 2:
        return ToxicityModel((), context=context)
    candidates = _find_candidate_terms(
        examples, n_toxic=class_sizes[True][0], n_clean=class_sizes[False][0]
    )
    terms = _select_terms(
        examples, candidates, class_sizes[True][0], class_sizes[False][1] + 1
    )
    terms = _add_benign_neighbours(examples, terms)
    matcher = _LexiconMatcher(terms, context)
    evidence_df = map_chunks(
        examples.select("text", "toxic"),
        lambda texts, toxic: [
            matcher.evidence(texts, as_numpy(toxic), class_sizes[True][0])[0],
            toxic,
        ],
        "evidence double, toxic boolean",
    )
    train = evidence_df.toArrow().sort_by(
        [("evidence", "ascending"), ("toxic", "ascending")]
    )
    return ToxicityModel(
        terms,
        *_fit_logistic_regression(
            np.log1p(as_numpy(train["evidence"])), as_numpy(train["toxic"])
        ),
        context,
    )


class _LexiconMatcher:
    def __init__(self, terms: Sequence[Term], context: ContextConfig) -> None:
        self._automaton = LexiconAutomaton([term.entry() for term in terms])
        self._context = context
        # The last element is a sentinel for unmatched tokens.
        self._shares = np.array([*(term.toxic_share for term in terms), 0.0])
        self._rates = np.array([term.clean_rate for term in terms])
        self._misspelled = np.array([term.misspelled for term in terms])

    def evidence(
        self, texts: pa.Array, toxic: np.ndarray | None = None, n_toxic: int = 0
    ) -> list[np.ndarray]:
        """Return each text's evidence and match counts. ``toxic`` training examples are scored leave-one-out."""
        tokens = _tokens(texts)
        terms, edits = _match_tokens(self._automaton, tokens)
        positions = np.flatnonzero((self._shares[terms] > 0)[tokens.ids])
        rows = tokens.rows[positions]
        terms = terms[tokens.ids[positions]]
        edits = edits[tokens.ids[positions]]
        shares = self._shares[terms] - (0 if toxic is None else toxic[rows] / n_toxic)
        weights = np.log1p(
            shares.clip(min=0) / (self._rates[terms] * tokens.counts()[rows])
        )
        scale, is_quoted = self._scales(tokens, positions)
        weights *= scale * self._misspelled[terms] ** edits
        counts = (np.ones(len(rows)), edits > 0, is_quoted)
        return [
            sum_by_group(rows, weights, len(texts)),
            *(sum_by_group(rows, c, len(texts)).astype(np.int64) for c in counts),
        ]

    def _scales(
        self, tokens: Words, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        context = self._context
        offsets = lengths_to_offsets(tokens.counts())
        text_start = offsets[tokens.rows[positions]]
        text_end = offsets[tokens.rows[positions] + 1]

        def count_cues(
            cues: Iterable[str], start: np.ndarray, stop: np.ndarray
        ) -> np.ndarray:
            """Count the cue tokens in ``[start, stop)`` for each match, clipped to the text that contains it."""
            cue_idx = np.flatnonzero(
                as_numpy(pc.is_in(tokens.vocabulary, pa.array(list(cues))))[tokens.ids]
            )
            return cue_idx.searchsorted(
                np.minimum(stop, text_end)
            ) - cue_idx.searchsorted(np.maximum(start, text_start))

        is_quoted = (
            (count_cues(QUOTE_MARKS, text_start, positions) % 2 == 1)
            & (count_cues(QUOTE_MARKS, positions - context.window, positions) > 0)
            & (count_cues(QUOTE_MARKS, positions, positions + context.window + 1) > 0)
        )
        is_reported = (
            count_cues(
                REPORTED_SPEECH_WORDS.split(), positions - context.cue_window, positions
            )
            > 0
        )
        is_addressed = (
            count_cues(
                SECOND_PERSON_WORDS.split(),
                positions - context.cue_window,
                positions + context.cue_window + 1,
            )
            > 0
        )
        scales = np.select(
            [is_quoted, is_reported, is_addressed],
            [context.quoted, context.reported, context.addressed],
            1,
        )
        return scales, is_quoted


def _tokens(texts: pa.Array) -> Words:
    return Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION_PATTERN, r" \0 ")
    )


def _match_tokens(
    automaton: LexiconAutomaton, tokens: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matched term and edit distance for each vocabulary word.

    A masked word can match terms of any length, but still counts as misspelled.
    """
    terms, edits = automaton.match(tokens.vocabulary)
    matched = np.flatnonzero(terms >= 0)
    is_masked = as_numpy(
        pc.match_substring_regex(tokens.vocabulary.take(matched), f"[{MASK_CHARS}]")
    )
    edits[matched] = np.maximum(edits[matched], is_masked)
    return terms, edits


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, limit: int, id: str, text: str, label: str
) -> DataFrame:
    """Return at most ``limit`` deduplicated training rows with columns ``example, text, toxic, n_words``."""
    labels_by_id = labels.where(named(label).isNotNull()).groupBy(named(id).alias("id"))
    sampled = (
        labels_by_id.agg(F.max(named(label).cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(limit)
    )
    labelled = documents.select(
        named(id).alias("id"), clean_text_column(text).alias("text")
    ).join(broadcast(sampled), "id")

    def fingerprint(texts: pa.Array) -> list[np.ndarray]:
        shingles = Shingles.of(texts, 5)
        return [
            shingles.hashes[shingles.offsets[:-1]].view(np.int64),
            _tokens(texts).counts(),
        ]

    # Deduplicate on the minimum shingle hash, which near-duplicates usually share. Otherwise their rare
    # words would be counted repeatedly and mistaken for toxic terms.
    fingerprinted = with_mapped_columns(
        labelled, fingerprint, [col("text")], "family bigint, n_words bigint"
    )
    examples = fingerprinted.groupBy("family", "toxic").agg(
        F.min(struct("text", "n_words")).alias("first")
    )
    examples = materialize(
        examples.select(
            xxhash64("family", "toxic").alias("example"), "first.*", "toxic"
        )
    )
    max_example_id = (
        examples.select("example")
        .orderBy("example")
        .limit(limit)
        .agg(F.max("example"))
        .first()[0]
    )
    return examples.where(col("example") <= max_example_id)


def _term_pairs(tokens: Words) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the spellings and distinct (text, spelling) index pairs, for words and then for each stem length."""
    lengths = as_numpy(pc.utf8_length(tokens.vocabulary))
    n_words = len(tokens.vocabulary)
    is_valid = as_numpy(pc.utf8_is_alpha(tokens.vocabulary)) & (
        lengths <= _MAX_TERM_LETTERS
    )
    rows, ids = np.divmod(
        np.unique(
            (tokens.rows.astype(np.int64) * n_words + tokens.ids)[is_valid[tokens.ids]]
        ),
        n_words,
    )
    yield tokens.vocabulary, rows[lengths[ids] >= _MIN_TERM_LETTERS], ids[
        lengths[ids] >= _MIN_TERM_LETTERS
    ]
    for n_letters in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(tokens.vocabulary, 0, n_letters)
        stems = pc.binary_join_element_wise(
            prefixes, _STEM_MARKER, ""
        ).dictionary_encode()
        long_enough = lengths[ids] >= n_letters
        pairs = rows[long_enough] * n_words + as_numpy(stems.indices)[ids[long_enough]]
        yield stems.dictionary, *np.divmod(np.unique(pairs), n_words)


def _find_candidate_terms(examples: DataFrame, n_toxic: int, n_clean: int) -> pa.Table:
    """Return all words and stems overrepresented in toxic texts, with their document frequency in each class."""

    def count_terms(texts: pa.Array, toxic: pa.Array) -> list:
        parts = []
        for spellings, rows, ids in _term_pairs(_tokens(texts)):
            doc_freq = np.bincount(ids)
            toxic_freq = np.bincount(ids, as_numpy(toxic)[rows]).astype(np.int64)
            used = np.flatnonzero(doc_freq)
            parts.append(
                (
                    spellings.take(used),
                    pa.array(toxic_freq[used]),
                    pa.array((doc_freq - toxic_freq)[used]),
                )
            )
        return [pa.concat_arrays(column) for column in zip(*parts)]

    partial_counts = map_chunks(
        examples.select("text", "toxic"),
        count_terms,
        "term string, toxic bigint, clean bigint",
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    ratio = (col("toxic") / n_toxic) / ((col("clean") + 0.5) / n_clean)
    candidates = totals.where((col("toxic") > 1) & (ratio >= _MIN_ODDS_RATIO))
    return candidates.orderBy((col("toxic") * log(ratio)).desc(), "term").toArrow()


def _select_terms(
    examples: DataFrame, candidates: pa.Table, n_toxic: int, n_clean_words: int
) -> list[Term]:
    """Select terms greedily: pick the highest-gain candidate, downweight the toxic texts it covers, and repeat.

    Words that merely co-occur with already selected terms are left with no gain.
    """
    spellings = candidates["term"].combine_chunks()
    if not len(spellings):
        return []

    def find_occurrences(
        texts: pa.Array, example_ids: pa.Array, n_words: pa.Array
    ) -> list:
        matches = []
        for chunk_spellings, rows, ids in _term_pairs(_tokens(texts)):
            term_ids = as_numpy(pc.index_in(chunk_spellings, spellings).fill_null(-1))[
                ids
            ]
            matches.append(np.stack([rows, term_ids])[:, term_ids >= 0])
        rows, term_ids = np.concatenate(matches, axis=1)
        return [example_ids.take(rows), n_words.take(rows), term_ids]

    toxic_df = examples.where("toxic").select("text", "example", "n_words")
    pairs = map_chunks(
        toxic_df, find_occurrences, "example bigint, n_words bigint, term bigint"
    ).toArrow()
    pairs = pairs.sort_by([("example", "ascending"), ("term", "ascending")])
    text_ids = factorize(as_numpy(pairs["example"]))
    term_ids = as_numpy(pairs["term"])
    shares = as_numpy(candidates["toxic"]) / n_toxic
    rates = (as_numpy(candidates["clean"]) + 0.5) / n_clean_words
    evidence = np.log1p(
        (shares - 1 / n_toxic)[term_ids]
        / (rates[term_ids] * as_numpy(pairs["n_words"]))
    )

    names = spellings.to_pylist()
    is_stem = np.char.endswith(np.array(names, str), _STEM_MARKER)
    stripped = np.char.rstrip(np.array(names, str), _STEM_MARKER)
    # When gains are similar, prefer the more specific term, which is safer on unseen texts.
    preference = 1 + _SPECIFICITY_BONUS * (np.char.str_len(stripped) + 2 * ~is_stem)
    selected, text_weights = [], np.ones(n_toxic)
    while preference.any():
        gains = (
            sum_by_group(term_ids, evidence * text_weights[text_ids], len(names))
            * preference
        )
        best = int(gains.argmax())
        if gains[best] < _MIN_GAIN:
            break
        selected.append(
            Term(
                str(stripped[best]),
                bool(is_stem[best]),
                float(shares[best]),
                float(rates[best]),
            )
        )
        text_weights[text_ids[term_ids == best]] *= np.exp(
            -evidence[term_ids == best] / _DISCOUNT_SCALE
        )
        # To stay eligible, a broader term needs clearly higher recall, and a narrower one clearly higher precision.
        redundant_prefix = np.char.startswith(stripped[best], stripped) & (
            shares < _CLEAR_MARGIN_RATIO * shares[best]
        )
        not_more_precise = (
            shares / rates < _CLEAR_MARGIN_RATIO * shares[best] / rates[best]
        )
        preference[
            redundant_prefix
            | (
                is_stem[best]
                & np.char.startswith(stripped, stripped[best])
                & not_more_precise
            )
        ] = 0
    return selected


def _add_benign_neighbours(examples: DataFrame, terms: list[Term]) -> tuple[Term, ...]:
    """Add words from clean texts that fuzzy-match a term to the lexicon as benign entries.

    Neighbours seen only once suggest that more are still unseen, so the more of those a term has, the
    lower the weight of its misspellings.
    """
    automaton = LexiconAutomaton([term.entry() for term in terms])

    def find_neighbours(texts: pa.Array) -> list:
        tokens = _tokens(texts)
        term_ids, edits = _match_tokens(automaton, tokens)
        fuzzy_idx = np.flatnonzero(edits)
        counts = np.bincount(tokens.ids, minlength=len(edits))
        return [
            tokens.vocabulary.take(fuzzy_idx),
            term_ids[fuzzy_idx],
            counts[fuzzy_idx],
        ]

    partial_counts = map_chunks(
        examples.where(~col("toxic")).select("text"),
        find_neighbours,
        "word string, term int, n bigint",
    )
    neighbours = (
        partial_counts.groupBy("word", "term")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("word")
    )
    n_singletons = np.bincount(
        as_numpy(neighbours["term"])[as_numpy(neighbours["n"]) == 1],
        minlength=len(terms),
    )
    reweighted = (
        Term(
            term.spelling,
            term.stem,
            term.toxic_share,
            term.clean_rate,
            _MISSPELLED_WEIGHT / (1 + int(n)),
        )
        for term, n in zip(terms, n_singletons)
    )
    return (
        *reweighted,
        *(Term(word, toxic_share=0.0) for word in neighbours["word"].to_pylist()),
    )


def _fit_logistic_regression(
    feature: np.ndarray, toxic: np.ndarray
) -> tuple[float, float]:
    """Fit a single-feature logistic regression using Newton's method, with light L2 regularization on the slope."""
    inputs = np.stack([np.ones_like(feature), feature], axis=1)
    penalty = np.diag([1e-6, 0.1])
    weights = np.zeros(2)
    for _ in range(50):
        predicted = _logistic(inputs @ weights)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + penalty
        weights += np.linalg.solve(
            hessian, inputs.T @ (toxic - predicted) - penalty @ weights
        )
    return min(float(weights[0]), _MAX_BIAS), float(weights[1])
