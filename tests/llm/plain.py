"""Naive reference implementations used to verify the operators."""

from __future__ import annotations

import functools
import itertools
import math
import re
import statistics
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def tokens(text: str | None) -> list[str | None]:
    """Split into words, lowercasing ASCII letters only, and append None as the end-of-text token."""
    return [*split_words((text or "").encode().lower().decode()), None]


def unigram_scores(
    train_texts: Iterable[str | None], texts: Iterable[str | None]
) -> list[tuple[int, int, float]]:
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            sum(math.log10((counts[t] + 0.1) / total) for t in doc_tokens),
        )
        for doc_tokens in map(tokens, texts)
    ]


class SuffixTree:
    """Stores the full distribution of each retained context. Contexts are tuples; None marks the start or end of a text."""

    def __init__(
        self,
        train_texts: Iterable[str | None],
        max_depth: int = 3,
        min_divergence: float = 0.01,
    ) -> None:
        self.max_depth = max_depth
        next_counts = defaultdict(Counter)
        for text in train_texts:
            for history, token in self._steps(text):
                for start in range(len(history) + 1):
                    next_counts[history[start:]][token] += 1
        self._counts = next_counts.pop((), Counter())
        self.states = {}
        self._total = self._counts.total() + 0.1 * (len(self._counts) + 1)
        for context in sorted(next_counts, key=len):
            context_count, frequent = next_counts[context].total(), {
                t: n for t, n in next_counts[context].items() if n >= 2
            }
            if context_count < 3 or not frequent:
                continue
            backoff_probs, discount_mass = {
                t: self.probability(context[1:], t) for t in frequent
            }, 0.75 * len(frequent) / context_count
            probs = {
                t: (n - 0.75) / context_count + discount_mass * backoff_probs[t]
                for t, n in frequent.items()
            }
            backoff_weight = max(1 - sum(probs.values()), 1e-12) / max(
                1 - sum(backoff_probs.values()), 1e-12
            )
            divergence = sum(
                n
                * math.log(
                    (n - 1.75) / (context_count - 1) / backoff_probs[t] + discount_mass
                    if n > 2
                    else backoff_weight
                )
                for t, n in next_counts[context].items()
            )
            if divergence >= max(min_divergence * context_count, 2):
                self.states[context] = probs, backoff_weight

    def _steps(self, text: str | None) -> list[tuple[tuple, str | None]]:
        padded_tokens = (None, *tokens(text))
        return [
            (padded_tokens[max(i - self.max_depth, 0) : i], padded_tokens[i])
            for i in range(1, len(padded_tokens))
        ]

    def state(self, history: tuple) -> tuple:
        return (
            history
            if history in self.states or not history
            else self.state(history[1:])
        )

    def probability(self, history: tuple, token: str | None) -> float:
        if not (state := self.state(history)):
            return (self._counts[token] + 0.1) / self._total
        probs, backoff_weight = self.states[state]
        return probs.get(token) or backoff_weight * self.probability(state[1:], token)

    def score(self, text: str | None) -> tuple[float, float]:
        """Return the log10 probability of the text and the mean depth of the matched states."""
        steps = self._steps(text)
        mean_depth = sum(len(self.state(history)) for history, _ in steps) / len(steps)
        return sum(math.log10(self.probability(*step)) for step in steps), mean_depth


def compute_base_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_base_secrets(
    text: str | None, full_match: bool = False
) -> list[tuple[str, int, int]]:
    findings = [
        (match.start(0 if full_match else group), pattern_index, kind, match.end(group))
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def find_connected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the minimum id in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [min(ids[node] for node in members) for members in components]


def weighted_shingles(texts: Sequence[str | None]) -> list[dict[tuple, float]]:
    def count_shingles(text: str | None) -> Counter:
        words = split_words((text or "").lower())
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    shingle_counts = list(map(count_shingles, texts))
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)

    def compute_weights(counts: Counter) -> dict:
        min_doc_freq = statistics.median_low(doc_freq[s] for s in counts) - 1
        return {
            s: n * (1 + math.log10(len(texts) / max(doc_freq[s], min_doc_freq)))
            for s, n in counts.items()
        }

    return list(map(compute_weights, shingle_counts))


def weighted_jaccard(left: dict, right: dict) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


def near_copy_classes(
    ids: Sequence[int], texts: Sequence[str | None], threshold: float = 0.8
) -> list[int]:
    """Cluster near-duplicates by comparing all pairs of texts that share a shingle."""
    weights = weighted_shingles(texts)
    inverted_index = {}
    for i, doc_weights in enumerate(weights):
        for shingle in doc_weights:
            inverted_index.setdefault(shingle, []).append(i)
    pairs = {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(group, 2)
    }
    return find_connected_components(
        ids,
        (
            p
            for p in pairs
            if weighted_jaccard(weights[p[0]], weights[p[1]]) >= threshold
        ),
    )


def cluster_vectors(
    ids: Sequence[int], vectors: Sequence, threshold: float = 0.95
) -> list[tuple]:
    def is_valid(vector) -> bool:
        return (
            vector is not None
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )

    edges = []
    for dim in {len(vector) for vector in vectors if is_valid(vector)}:
        indices = np.array(
            [
                i
                for i, vector in enumerate(vectors)
                if is_valid(vector) and len(vector) == dim
            ]
        )
        matrix = np.array([vectors[i] for i in indices], np.float64)
        norms = np.linalg.norm(matrix, axis=1)
        src, dst = np.nonzero(
            np.triu(matrix @ matrix.T / np.outer(norms, norms) >= threshold, 1)
        )
        edges += zip(indices[src].tolist(), indices[dst].tolist())
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = find_connected_components(ids, edges)
    return [
        (vec_id, degrees[node], component_ids[node], vec_id == component_ids[node])
        for node, vec_id in enumerate(ids)
    ]


def edit_distance(word: str, candidate: str) -> int:
    """Return the edit distance, counting an adjacent transposition as one edit and ``*`` in ``word`` as a wildcard."""

    def chars_match(i: int, j: int) -> bool:
        return word[i - 1] in (candidate[j - 1], "*")

    @functools.cache
    def prefix_distance(i: int, j: int) -> int:
        if not i or not j:
            return i + j
        costs = [
            prefix_distance(i - 1, j) + 1,
            prefix_distance(i, j - 1) + 1,
            prefix_distance(i - 1, j - 1) + (not chars_match(i, j)),
        ]
        if i > 1 and j > 1 and chars_match(i, j - 1) and chars_match(i - 1, j):
            costs.append(prefix_distance(i - 2, j - 2) + 1)
        return min(costs)

    return prefix_distance(len(word), len(candidate))
