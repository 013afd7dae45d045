"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996) for scoring texts.

A context is a candidate if it is frequent, and is retained if its next-word distribution diverges from its suffix's.
Each token is scored by its longest retained suffix state. The minimum counts are fixed, so a larger corpus only
produces a larger tree.

After the word count, a single shuffle co-locates each context with its suffixes; see :mod:`dropmill.llm.contexts`.
The few hot (skewed) contexts near the root are grown with Spark aggregations. Each slice (logical partition) then
looks up their predictions for its words and grows the subtrees below them.

Each state stores a delta relative to its suffix, so a text's score is a sum over its n-grams, which are joined to the
tree. The most frequent n-grams are broadcast to tasks and skip the join.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)

from dropmill.llm.contexts import (
    END_TOKEN_KEY,
    ContextPartitioner,
    iter_contexts,
    extended,
    ngram_keys,
    tokenize_texts,
)
from dropmill.llm.exchange import (
    FAN_OUT,
    PACKET_SCHEMA,
    Exchange,
    pack_records,
    unpack_packets,
    unpack,
)
from dropmill.llm.frames import (
    join_lookup,
    map_chunks,
    map_groups,
    map_cogroups,
    map_rows,
    temp_column_name,
    materialize_any_columns,
    clean_text_column,
)
from dropmill.llm.sieves import BloomFilter
from dropmill.llm.words import as_numpy, lengths_to_offsets, sum_by_group, hash_words
from dropmill.workspace import (
    shuffle_cleanup,
    intermediates,
    materialize,
    create_temp_folder,
    setting,
    store,
)

PSEUDO_COUNT = 0.1

_DISCOUNT = 0.75
_CHUNK_BYTES = 4 << 20
_ALPHABET_WORDS = 1 << 20
_EVEN_SLICES, _MIN_SLICE_TOKENS = 256, 1 << 16
# A context is hot once it fills a quarter of a slice. It then appears roughly this often or more in the context sample.
_HOT_SAMPLES = 32
_PART_RUNS, _MAX_PARTS = 1 << 21, 8
# If every n-gram partition is under this size, AQE uses a shuffled hash join, which avoids sorting the tokens.
_HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_HASH_JOIN_BYTES = "64m"
_SUM_COLUMNS = ("known", "gain", "lift", "depth")
_NGRAMS_SCHEMA = "key bigint, n bigint, lift double, depth bigint"
_COUNTS_TYPE = (
    "array<struct<context: bigint, key: bigint, suffix_key: bigint, n: bigint>>"
)

Numbers = TypeVar("Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class GrowthConfig:
    """Thresholds for growing the tree. Divergences are in nats; a context seen fewer than three times cannot diverge.

    ``max_shipped`` caps the number of broadcast n-grams, and ``slice_tokens`` caps the tokens a task counts at a time.
    These and ``fan_out`` affect performance only, never scores.
    """

    max_depth: int = 3
    min_context_count: int = 3
    min_transition_count: int = 2
    min_divergence: float = 0.01
    min_total_divergence: float = 2.0
    max_shipped: int = 1 << 20
    slice_tokens: int = 1 << 19
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if (
            self.max_depth < 1
            or min(self.min_context_count, self.min_transition_count) < 2
        ):
            raise ValueError(
                "the depth is at least 1, and the least counts are at least 2"
            )

    def slice_size(self, n_tokens: int) -> int:
        """Return the tokens per slice, going below ``slice_tokens`` when needed to balance load across a cluster."""
        return min(self.slice_tokens, max(n_tokens // _EVEN_SLICES, _MIN_SLICE_TOKENS))

    def judge(
        self,
        n: Numbers,
        context_n: Numbers,
        n_listed: Numbers,
        suffix_p: Numbers,
        sum_fn: Callable[[Numbers], Numbers],
    ) -> tuple[Numbers, Numbers]:
        """Return whether a context is retained, and its log backoff weight for unlisted next words.

        The context occurs ``context_n`` times and has ``n_listed`` next words that meet the minimum count. Each occurs
        ``n`` times and has probability ``suffix_p`` under the suffix. ``sum_fn`` sums over a context's listed words,
        either as a Spark aggregate or on arrays.
        """
        log, sign, maximum = (
            (F.log, F.sign, greatest)
            if isinstance(n, Column)
            else (np.log, np.sign, np.maximum)
        )
        zero = 0 * context_n
        p = _smoothed_probability(n, context_n, n_listed, suffix_p)
        log_backoff = log(
            maximum(1 - sum_fn(p), zero + 1e-12)
            / maximum(1 - sum_fn(suffix_p), zero + 1e-12)
        )
        # Use leave-one-out estimates; otherwise sparse counts alone would look like divergence.
        loo_n = n * sign(n - self.min_transition_count)
        loo_gain = sum_fn(
            loo_n
            * log(
                _smoothed_probability(n, context_n, n_listed, suffix_p, left_out=1)
                / suffix_p
            )
        )
        divergence = loo_gain + (context_n - sum_fn(loo_n)) * log_backoff
        return (
            divergence
            >= maximum(
                self.min_divergence * context_n, zero + self.min_total_divergence
            ),
            log_backoff,
        )


@dataclass(frozen=True)
class _BroadcastModel:
    """The most frequent n-grams with their score contributions, plus a Bloom filter of all longer (non-word) n-grams.

    Unigrams come first, and only they have ``gains``.
    """

    keys: pd.Index
    gains: np.ndarray
    lifts: np.ndarray
    depths: np.ndarray
    longer: BloomFilter


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained model. ``runs`` holds the words, states and transitions missing from the broadcast ``shortcut``.

    They are joined in ``n_parts`` sequential batches, so only one batch's shuffle files are on disk at a time.
    """

    n_tokens: int
    n_types: int
    max_depth: int
    runs: DataFrame
    shortcut: _BroadcastModel
    n_parts: int

    def score(
        self, documents: DataFrame, text: str = "text", keep_text: bool = True
    ) -> DataFrame:
        """Add each full text's log10 probability as ``score``, and its unigram-only equivalent as ``base_score``.

        Also adds ``n_tokens`` (including the end token), ``n_known`` (tokens seen in training) and the
        ``mean_depth`` of the states used. A null or empty text has only the end token, and a model trained
        on no data scores 0. Rows are materialized once, without the text column if ``keep_text`` is false.
        """
        id_col = temp_column_name("row")
        broadcast_col = temp_column_name("seen")
        joined_col = temp_column_name("rest")
        key_cols = [f"others_{part}" for part in range(self.n_parts)]
        fields = [
            "n_tokens bigint",
            *(f"{name} double" for name in _SUM_COLUMNS),
            *(f"{c} array<bigint>" for c in key_cols),
        ]
        score_fn = partial(
            _score_with_broadcast_model, self.shortcut, self.max_depth, self.n_parts
        )
        broadcast_scores = map_rows(
            score_fn, [clean_text_column(text)], ", ".join(fields)
        )
        scored = documents.withColumns(
            {id_col: monotonically_increasing_id(), broadcast_col: broadcast_scores}
        )
        scored, stats = materialize_any_columns(
            scored if keep_text else scored.drop(text)
        ), col(broadcast_col)
        sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]

        def join_part(part: int) -> DataFrame:
            ngrams = self.runs.where(pmod("key", lit(self.n_parts)) == part)
            lookup_keys = scored.select(
                id_col, explode(stats[key_cols[part]]).alias("key")
            )
            return materialize(
                lookup_keys.join(ngrams, "key").groupBy(id_col).agg(*sums)
            )

        spark = documents.sparkSession
        with shuffle_cleanup(spark), setting(
            spark, _HASH_JOIN_SETTING, _HASH_JOIN_BYTES
        ):
            joined_sums = reduce(DataFrame.union, map(join_part, range(self.n_parts)))
            joined_sums = materialize(
                joined_sums.groupBy(id_col).agg(struct(*sums).alias(joined_col))
            )
        joined = join_lookup(
            scored.withColumn(broadcast_col, stats.dropFields(*key_cols)),
            col(id_col),
            joined_sums,
        )
        known, gain, lift, depth = (
            stats[name] + coalesce(col(joined_col)[name], lit(0))
            for name in _SUM_COLUMNS
        )
        smoothed_total = self.n_tokens + PSEUDO_COUNT * (self.n_types + 1)
        base_score = gain + stats.n_tokens * math.log10(PSEUDO_COUNT / smoothed_total)
        results = {
            "n_tokens": stats.n_tokens,
            "n_known": known.cast("bigint"),
            "base_score": base_score,
            "score": base_score + lift / math.log(10),
            "mean_depth": depth / stats.n_tokens,
        }
        return joined.withColumns(results).drop(id_col, broadcast_col, joined_col)


def fit_suffix_tree(
    documents: DataFrame, growth: GrowthConfig = GrowthConfig(), text: str = "text"
) -> SuffixTreeModel:
    """Fit a suffix tree on the full texts, lowercasing ASCII letters. Duplicate rows are counted each time.

    Only the words and the retained states remain persisted afterwards.
    """
    texts = documents.select(clean_text_column(text))
    spark = documents.sparkSession
    folder = create_temp_folder(spark, "table")
    with intermediates(spark), shuffle_cleanup(spark):
        words, router, n_tokens, n_types = _collect_corpus_stats(texts, growth)
        n_slices = max(
            math.ceil(n_tokens / growth.slice_size(n_tokens)),
            spark.sparkContext.defaultParallelism,
        )
        slices = _count_transitions(
            texts, router, Exchange(n_slices, growth.fan_out), growth
        )

        p = (col("n") + PSEUDO_COUNT) / (n_tokens + PSEUDO_COUNT * (n_types + 1))
        predictions = [words.select("key", p.alias("p"), lit(0).alias("state"))]
        ngram_dfs = [
            words.withColumns(
                {"known": lit(1), "gain": log10(col("n") / PSEUDO_COUNT + 1)}
            )
        ]
        for depth in range(1, growth.max_depth + 1):
            counts = slices.select(inline(f"hot_{depth}"))
            if counts.isEmpty():
                break
            predicted, ngrams = _grow_hot_contexts(
                counts, predictions[-1], depth, growth
            )
            predictions.append(predicted)
            ngram_dfs.append(ngrams)

        lookup_keys = slices.select("slice", explode("asked").alias("key"))
        answers = lookup_keys.join(
            reduce(DataFrame.union, predictions).hint("merge"), "key"
        )
        grow = partial(_grow_cold_contexts, router, growth)
        ngram_dfs.append(
            map_cogroups(
                slices.select("slice", "cold"),
                answers,
                ["slice"],
                grow,
                _NGRAMS_SCHEMA,
                n_slices,
            )
        )
        ngrams = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), ngram_dfs
        )
        ngrams = store(
            ngrams.select(
                "key", "n", *(col(name).cast("double") for name in _SUM_COLUMNS)
            ).fillna(0),
            folder,
        )
        is_frequent = _most_frequent_filter(ngrams, growth.max_shipped)
        shortcut = _build_broadcast_model(
            ngrams.where(is_frequent),
            BloomFilter.of(ngrams.where("known = 0").select("key")),
        )
    pa.default_memory_pool().release_unused()
    n_parts = min(ngrams.count() // _PART_RUNS + 1, _MAX_PARTS)
    return SuffixTreeModel(
        n_tokens,
        n_types,
        growth.max_depth,
        ngrams.where(~is_frequent).drop("n"),
        shortcut,
        n_parts,
    )


def _smoothed_probability(
    n: Numbers,
    context_n: Numbers,
    n_listed: Numbers,
    suffix_p: Numbers,
    left_out: int = 0,
) -> Numbers:
    """Apply absolute discounting, redistributing the discounted mass according to the suffix's distribution."""
    return (n - left_out - _DISCOUNT) / (
        context_n - left_out
    ) + _DISCOUNT * n_listed / context_n * suffix_p


def _most_frequent_filter(table: DataFrame, limit: int) -> Column:
    """Return a predicate for at most ``limit`` rows with the highest ``n``, in whole buckets by count and key.

    All rows of an n-gram have the same count, so they pass or fail together.
    """
    bucket = 16 * floor(4 * log2("n")) + pmod("key", lit(16))
    bucket_sizes = sorted(table.groupBy(bucket).count().collect(), reverse=True)
    n_buckets = int(np.sum(np.cumsum([size for _, size in bucket_sizes]) <= limit))
    if not n_buckets:
        return lit(False)
    # Every n-gram scan evaluates this predicate, so check the count first to skip the logarithm for most rows.
    min_bucket = bucket_sizes[n_buckets - 1][0]
    return (col("n") >= math.floor(2 ** (min_bucket // 16 / 4))) & (
        bucket >= min_bucket
    )


def _build_broadcast_model(
    ngrams: DataFrame, bloom_filter: BloomFilter
) -> _BroadcastModel:
    # The same n-gram can appear as a word, a state and a transition.
    merged = materialize(
        ngrams.groupBy("key").agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    columns = "key", "lift", col("depth").cast("smallint")
    words = merged.where("known > 0").select(*columns, "gain").toArrow()
    combined = pa.concat_tables(
        [
            words.drop_columns("gain"),
            merged.where("known = 0").select(*columns).toArrow(),
        ]
    )
    keys, lifts, depths = map(as_numpy, combined.columns)
    return _BroadcastModel(
        pd.Index(keys.view(np.uint64)),
        as_numpy(words["gain"]),
        lifts,
        depths,
        bloom_filter,
    )


def _collect_corpus_stats(
    texts: DataFrame, growth: GrowthConfig
) -> tuple[DataFrame, ContextPartitioner, int, int]:
    """Return exact word counts, a context partitioner, and the total and distinct token counts."""
    stride = max(growth.slice_size(0) // 4 // _HOT_SAMPLES, 1)

    def count_chunk(chunk: pa.Array) -> list:
        tokens = tokenize_texts(chunk)
        keys = hash_words(tokens.vocabulary)
        counts = np.bincount(tokens.ids)
        sample_idx = np.flatnonzero(
            np.random.default_rng(len(tokens.ids)).random(len(tokens.ids)) * stride < 1
        )
        history = keys[
            tokens.ids.take(
                sample_idx - np.arange(growth.max_depth)[:, None], mode="wrap"
            )
        ]
        sampled_keys = [
            ngram_keys(history[:depth]) for depth in range(2, growth.max_depth + 1)
        ]
        all_keys = np.concatenate([keys[counts > 0], *sampled_keys])
        counts = counts[counts > 0]
        estimates = np.pad(
            counts, (0, len(all_keys) - len(counts)), constant_values=stride
        )
        return [
            np.arange(len(all_keys)) < len(counts),
            all_keys.view(np.int64),
            estimates,
        ]

    counts = map_chunks(
        texts, count_chunk, "is_word boolean, key bigint, n bigint", _CHUNK_BYTES
    )
    counts = materialize(counts.groupBy("is_word", "key").agg(F.sum("n").alias("n")))
    words = counts.where("is_word").drop("is_word")
    n_tokens, n_types = words.agg(coalesce(F.sum("n"), lit(0)), count("*")).first()
    hot_threshold = growth.slice_size(n_tokens) // 4
    top_words = (
        words.where(_most_frequent_filter(words, _ALPHABET_WORDS))
        .toArrow()
        .sort_by([("n", "descending")])
    )
    alphabet = pd.Index(
        as_numpy(top_words["key"]).view(np.uint64)
        if len(top_words)
        else [END_TOKEN_KEY]
    )
    hot_frequencies = as_numpy(top_words["n"])[
        as_numpy(top_words["n"]) >= hot_threshold
    ] / max(n_tokens, 1)
    hot_filter = BloomFilter.of(
        counts.where(~col("is_word") & (col("n") >= hot_threshold)).select("key")
    )
    return (
        words,
        ContextPartitioner(alphabet, hot_frequencies, hot_filter),
        n_tokens,
        n_types,
    )


def _count_transitions(
    texts: DataFrame,
    router: ContextPartitioner,
    exchange: Exchange,
    growth: GrowthConfig,
) -> DataFrame:
    """Materialize one row per slice, with its listed ``cold`` transitions, its partial hot counts for each depth, and
    the keys of the hot transitions and words whose probabilities it needs to look up (``asked``).
    """

    def partition_windows(chunk: pa.Array) -> list:
        windows = router.windows(chunk, growth.max_depth)
        positions = router.places(windows)
        order = np.argsort(positions)
        return exchange.send(
            positions[order] * exchange.n_slices, windows.take(order, axis=1)
        )

    def count_slice(packets: pa.Table) -> list:
        windows = unpack_packets(packets)
        words = router.keys(windows)
        hot_depths = router.hot_depths(windows)[0]
        active = np.arange(windows.shape[1])
        cold = []
        lookup_keys = []
        hot = []
        for depth in range(1, growth.max_depth + 1):
            contexts = ngram_keys(words[1 : depth + 1])[active]
            (codes, keys), context_codes = (
                pd.factorize(extended(contexts, words[0, active])),
                pd.factorize(contexts)[0],
            )
            unique_idx = np.empty(len(keys), np.int64)
            unique_idx[codes] = np.arange(len(active))
            n = np.bincount(codes)
            context_n = np.bincount(context_codes)[context_codes[unique_idx]]
            idx = active[unique_idx]

            is_hot = hot_depths[idx] >= depth
            fields = (
                contexts[unique_idx[is_hot]],
                keys[is_hot],
                ngram_keys(words[:depth, idx[is_hot]]),
                n[is_hot],
            )
            rows = pa.StructArray.from_arrays(
                [f.view(np.int64) for f in fields],
                ["context", "key", "suffix_key", "n"],
            )
            hot.append(pa.ListArray.from_arrays([0, len(rows)], rows))

            is_listed = (
                ~is_hot
                & (n >= growth.min_transition_count)
                & (context_n >= growth.min_context_count)
            )
            counts = np.stack([np.full(len(n), depth), n, context_n])[
                :, is_listed
            ].astype(np.uint64)
            cold.append(
                np.vstack(
                    [
                        counts,
                        windows[:, idx[is_listed]]
                        * (np.arange(len(windows)) <= depth)[:, None],
                    ]
                )
            )
            lookup_keys.append(
                np.unique(
                    ngram_keys(
                        words[:depth, idx[is_listed & (hot_depths[idx] == depth - 1)]]
                    )
                )
            )
            active = active[words[depth, active] != END_TOKEN_KEY]
        return [
            as_numpy(packets["slice"][:1]),
            [pack_records(np.hstack(cold))],
            [np.concatenate(lookup_keys).view(np.int64)],
            *hot,
        ]

    hot_columns = (
        f"hot_{depth} {_COUNTS_TYPE}" for depth in range(1, growth.max_depth + 1)
    )
    schema = ", ".join(["slice bigint, cold binary, asked array<bigint>", *hot_columns])
    packets = exchange.deliver(
        map_chunks(texts, partition_windows, PACKET_SCHEMA, _CHUNK_BYTES)
    )
    return materialize(
        map_groups(packets, ["slice"], count_slice, schema, exchange.n_slices)
    )


def _grow_hot_contexts(
    counts: DataFrame, parent_df: DataFrame, depth: int, growth: GrowthConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the predictions of the hot contexts at one depth, and the n-grams they add to the model.

    Predictions have the same schema as those of the previous depth, ``parent_df``: a transition's ``key``, its
    probability ``p`` and the depth of the ``state`` that produces it.
    """
    n, context_n, n_listed, suffix_p, retained = map(
        col, ("n", "seen", "n_listed", "shorter", "retained")
    )
    counts = materialize(
        counts.groupBy("context", "key", "suffix_key").agg(F.sum(n).alias("n"))
    )
    is_listed = n >= growth.min_transition_count
    contexts = counts.groupBy("context").agg(
        F.sum(n).alias("seen"), count_if(is_listed).alias("n_listed")
    )
    listed = counts.where(is_listed).join(
        parent_df.toDF("suffix_key", "shorter", "state").hint("merge"), "suffix_key"
    )
    listed = materialize(
        listed.join(
            materialize(contexts.where(context_n >= growth.min_context_count)),
            "context",
        )
    )
    candidates = listed.groupBy("context", "seen", "state").agg(
        *growth.judge(n, context_n, n_listed, suffix_p, F.sum)
    )
    states = materialize(
        candidates.toDF("context", "seen", "state", "retained", "other_lift").where(
            retained
        )
    )

    transitions = listed.join(states.drop("seen", "state"), "context", "left")
    p = when(
        retained, _smoothed_probability(n, context_n, n_listed, suffix_p)
    ).otherwise(suffix_p)
    predicted = transitions.select(
        "key",
        p.alias("p"),
        when(retained, depth).otherwise(col("state")).alias("state"),
    )
    lift = F.log(p / suffix_p) - col("other_lift")
    ngrams = transitions.where(retained).select(
        "key", n, lift.alias("lift"), lit(0).alias("depth")
    )
    return predicted, ngrams.union(
        states.select("context", context_n, "other_lift", depth - col("state"))
    )


def _grow_cold_contexts(
    router: ContextPartitioner,
    growth: GrowthConfig,
    counted: pa.Table,
    answers: pa.Table,
) -> list:
    """Return the n-grams added by one slice's cold contexts; the local counterpart of :func:`_grow_hot_contexts`."""
    records, ngrams = unpack(counted["cold"]), []
    known_keys, p, states = (as_numpy(answers[name]) for name in ("key", "p", "state"))
    for depth in range(1, growth.max_depth + 1):
        depth_records = records[:, records[0] == depth]
        (n, context_n), words = depth_records[1:3].astype(np.int64), router.keys(
            depth_records[3:]
        )
        keys, suffix_keys = (
            ngram_keys(words[:length]).view(np.int64) for length in (depth + 1, depth)
        )
        suffix_idx = pd.Index(known_keys).get_indexer(suffix_keys)
        suffix_p = p[suffix_idx]
        state = states[suffix_idx]
        contexts, first_idx, codes, sizes = np.unique(
            ngram_keys(words[1 : depth + 1]).view(np.int64), True, True, True
        )
        retained, log_backoff = growth.judge(
            n, context_n, sizes[codes], suffix_p, partial(_group_totals, codes)
        )

        predicted = np.where(
            retained,
            _smoothed_probability(n, context_n, sizes[codes], suffix_p),
            suffix_p,
        )
        known_keys = np.append(known_keys, keys)
        p = np.append(p, predicted)
        states = np.append(states, np.where(retained, depth, state))
        transitions = (
            keys,
            n,
            np.log(predicted / suffix_p) - log_backoff,
            np.zeros_like(n),
        )
        candidates = (
            contexts,
            context_n[first_idx],
            log_backoff[first_idx],
            depth - state[first_idx],
        )
        ngrams += [
            [column[retained] for column in transitions],
            [column[retained[first_idx]] for column in candidates],
        ]
    return [np.concatenate(column) for column in zip(*ngrams)]


def _group_totals(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(groups, values)[groups]


def _score_with_broadcast_model(
    shortcut: _BroadcastModel, max_depth: int, n_parts: int, texts: pa.Array
) -> list:
    """Return each text's partial sums over the broadcast n-grams, and its remaining join keys for each batch."""
    tokens = tokenize_texts(texts)
    vocabulary = hash_words(tokens.vocabulary)
    rows, keys, indices = (
        [tokens.rows],
        [vocabulary[tokens.ids]],
        [shortcut.keys.get_indexer(vocabulary)[tokens.ids]],
    )
    for positions, ngrams in islice(iter_contexts(keys[0]), max_depth):
        maybe_present = shortcut.longer.passes(ngrams)
        rows.append(tokens.rows[positions[maybe_present]])
        keys.append(ngrams[maybe_present])
        indices.append(shortcut.keys.get_indexer(keys[-1]))
    rows, keys, indices = map(np.concatenate, (rows, keys, indices))
    hits = np.flatnonzero(indices >= 0)
    misses = np.flatnonzero(indices < 0)
    hit_rows, indices = rows[hits], indices[hits]
    is_word = indices < len(shortcut.gains)
    sums = [
        sum_by_group(hit_rows[is_word], values, len(texts))
        for values in (None, shortcut.gains[indices[is_word]])
    ]
    sums += [
        sum_by_group(hit_rows, values[indices], len(texts))
        for values in (shortcut.lifts, shortcut.depths)
    ]

    misses = misses[np.argsort(rows[misses], kind="stable")]
    rows = rows[misses]
    keys = keys[misses].view(np.int64)
    key_lists = []
    part_ids = keys % n_parts
    for part in range(n_parts):
        part_idx = np.flatnonzero(part_ids == part)
        offsets = lengths_to_offsets(
            np.bincount(rows[part_idx], minlength=len(texts))
        ).astype(np.int32)
        key_lists.append(pa.ListArray.from_arrays(offsets, keys[part_idx]))
    return [tokens.counts(), *sums, *key_lists]
