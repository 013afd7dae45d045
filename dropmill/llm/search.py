"""Exact top-k BM25 search with integer scores, pruned by grouping documents on the query terms they contain.

The inverted index is a table of *segments*, each holding the postings for a bounded number of documents. For a
query, per-term presence bitmaps give every document in a segment a bitmask of matched terms. Documents with the
same mask share a score upper bound: the sum of each matched term's maximum contribution within the segment. Masks
are evaluated in descending order of upper bound until the next one cannot reach the current k-th best score.

Queries are joined to segments in blocks of bounded size. Neither texts nor postings are shuffled by term, so a term
that appears in every document does not become a hot key. Segments store no corpus-level statistics, so an index can
be extended by appending segments and still ranks exactly like one built in a single run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dropmill import storage
from dropmill.llm.frames import (
    to_record_batch,
    assign_block,
    chunks,
    named,
    map_chunks,
    temp_column_name,
    materialize_any_columns,
    choose_num_partitions,
    clean_text_column,
)
from dropmill.llm.sieves import BloomFilter
from dropmill.llm.words import Words, as_numpy, lengths_to_offsets, ranges, hash_words
from dropmill.tasks import limit_arrow_batch_size
from dropmill.workspace import materialize

# Query terms are broadcast up to this size. Above it, they are replicated to each bucket ("lane") of segments.
MAX_BROADCAST_BYTES = 32 << 20

# A term is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_ITEM_TERMS_SCHEMA = "item bigint, term string, key bigint, repeats bigint"
_SEGMENT_POSTINGS = 1 << 20
_SEGMENTS_PER_LANE = 8
_QUERY_TERM_BYTES = 48
_MASK_BITS = 32
_SCORE_BATCH_SIZE = 1 << 20
_NUM_SALTS = 64


@dataclass(frozen=True)
class Bm25Params:
    """Fixed-point BM25 parameters: ``k1`` in tenths and ``b`` in hundredths.

    With the defaults, a document of n terms has length norm ``m = 25 + 75 * n * N div L``, and a term with
    frequency tf contributes ``w * (10^9 * tf div (1000 * tf + 8 * m))`` to its score.
    """

    k1_tenths: int = 8
    b_hundredths: int = 75

    def dampings(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return the length normalization ``k1 * m`` per document. The intermediate product may exceed 64 bits."""
        relative_lengths = (
            lengths.astype(object)
            * (self.b_hundredths * n_documents)
            // max(n_terms, 1)
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_hundredths + relative_lengths)


@dataclass(frozen=True)
class SearchIndex:
    """Materialized index ``segments``, the number N of documents with at least one term, and the total term count L.

    ``whole`` is false for a partial index that was built only for specific query items.
    """

    segments: DataFrame
    n_documents: int
    n_terms: int
    whole: bool = True

    @classmethod
    def of(cls, segments: DataFrame, whole: bool = True) -> SearchIndex:
        lengths_df = segments.select(explode("lengths").alias("n"))
        n_documents, n_terms = lengths_df.agg(
            count_if(col("n") > 0), F.sum("n")
        ).first()
        return cls(segments, n_documents, n_terms or 0, whole)

    @classmethod
    def read(cls, spark: SparkSession, *locations: str) -> SearchIndex:
        """Load the indexes at ``locations``, such as one per batch of documents, as a single index."""
        return cls.of(spark.read.parquet(*map(storage.literal_glob, locations)))

    def write(self, location: str) -> None:
        """Write the index to a new directory. Partial indexes are rejected, as they would misrank other queries."""
        if not self.whole:
            raise ValueError(
                "an index that was built only for some items can't be kept"
            )
        self.segments.write.parquet(location)

    def search(
        self,
        items: DataFrame,
        k: int = 10,
        bm25: Bm25Params = Bm25Params(),
        text: str = "text",
        block_terms: int = 1 << 14,
    ) -> DataFrame:
        """Join each row of ``items`` to its top ``k`` documents, adding ``rank``, ``doc_id`` and ``score``.

        A term's weight is ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` times its count in the item's full text.
        Only positive scores are returned, so a null or empty item yields no rows. Ties are broken by ascending id,
        nulls last. Duplicate items each get their own results.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        item_id_col = temp_column_name("item")
        hit_col = temp_column_name("hit")
        items = materialize_any_columns(
            items.withColumn(item_id_col, monotonically_increasing_id())
        )
        segment_queries_df = self._meetings(
            self._weighted_terms(items.select(clean_text_column(text), item_id_col)),
            block_terms,
        )
        n_documents = self.n_documents
        n_terms = self.n_terms
        id_type = self.segments.schema["ids"].dataType.elementType
        spark_schema = StructType.fromDDL("item bigint, score bigint").add(
            "doc_id", id_type
        )
        arrow_schema = to_arrow_schema(spark_schema)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    row = {name: batch[name][i] for name in batch.schema.names}
                    length_norms = bm25.dampings(
                        as_numpy(row["lengths"].values), n_documents, n_terms
                    )
                    yield to_record_batch(
                        _search_segment(row, length_norms, k), arrow_schema
                    )

        limit_arrow_batch_size()
        hits_df = segment_queries_df.mapInArrow(search_partition, spark_schema)
        # Every segment emits its own top k, so take a salted top k before an item's hits are ranked in a single task.
        sort_order = desc("score"), asc_nulls_last("doc_id")
        for partition_keys in (
            ["item", assign_block(col("doc_id"), lit(_NUM_SALTS))],
            ["item"],
        ):
            rank = row_number().over(
                Window.partitionBy(*partition_keys).orderBy(*sort_order)
            )
            hits_df = hits_df.withColumn("rank", rank).where(col("rank") <= k)
        result_cols = ["rank", "doc_id", "score"]
        joined_df = items.join(
            hits_df.select(
                col("item").alias(item_id_col), struct(*result_cols).alias(hit_col)
            ),
            item_id_col,
        )
        return joined_df.withColumns(
            {name: col(hit_col)[name] for name in result_cols}
        ).drop(item_id_col, hit_col)

    def _weighted_terms(self, items: DataFrame) -> DataFrame:
        """Materialize one row per ``item`` and ``term`` with a positive ``weight``."""
        query_terms_df = map_chunks(items, _extract_item_terms, _ITEM_TERMS_SCHEMA)
        segment_terms_df = self.segments.select(
            inline(arrays_zip("terms", "counts"))
        ).toDF("term", "df")
        doc_freqs_df = materialize(
            segment_terms_df.groupBy("term").agg(F.sum("df").alias("df"))
        )
        weight = floor(
            1000 * log((2 * self.n_documents + 2) / (2 * col("df") + 1))
        ) * col("repeats")
        weighted_terms_df = query_terms_df.join(doc_freqs_df, "term").select(
            "item", "term", weight.alias("weight")
        )
        return materialize(weighted_terms_df.where("weight > 0"))

    def _meetings(self, weighted_terms_df: DataFrame, block_terms: int) -> DataFrame:
        """Cross join the segments with blocks of query terms, held in the ``asked`` column.

        An item is never split across blocks. The join avoids sending all segments for a block to a single task.
        """
        n_query_terms, n_bytes = weighted_terms_df.agg(
            count("*"), F.sum(octet_length("term") + _QUERY_TERM_BYTES)
        ).first()
        n_blocks = max(1, -(-n_query_terms // block_terms))
        grouped = weighted_terms_df.groupBy(
            assign_block(col("item"), lit(n_blocks)).alias("block")
        )
        blocks_df = materialize(
            grouped.agg(
                sort_array(collect_list(struct(*weighted_terms_df))).alias("asked")
            )
        )
        if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
            return self.segments.withColumn("block", _explode_range(n_blocks)).join(
                broadcast(blocks_df), "block"
            )

        n_buckets = max(1, -(-self.segments.count() // _SEGMENTS_PER_LANE))
        n_partitions = choose_num_partitions(blocks_df.sparkSession, n_buckets)
        bucketed_segments_df = self.segments.withColumn(
            "lane", assign_block(col("ids"), lit(n_buckets))
        ).repartition(n_partitions, "lane")
        replicated_blocks_df = blocks_df.withColumn(
            "lane", _explode_range(n_buckets)
        ).repartition(n_partitions, "lane")
        # A sort-merge join buffers the right side's rows for each join key (only a few here) and streams the left.
        return replicated_blocks_df.join(bucketed_segments_df.hint("merge"), "lane")


def build_index(
    documents: DataFrame,
    only_for: DataFrame | None = None,
    *,
    id: str = "doc_id",
    text: str = "text",
    segment_documents: int = 1 << 13,
) -> SearchIndex:
    """Index the full text of every document in one pass, without a shuffle.

    A null text has no terms, and duplicate rows are indexed separately. If ``only_for`` is given, a Bloom filter
    drops most postings for terms that do not occur in those items, so results are correct only for those items.
    """
    bloom_filter = None
    if only_for is not None:
        queries_df = only_for.select(clean_text_column(text), lit(0))
        term_hashes_df = map_chunks(
            queries_df, _extract_item_terms, _ITEM_TERMS_SCHEMA
        ).select("key")
        bloom_filter = BloomFilter.of(materialize(term_hashes_df))
    input_df = documents.select(
        clean_text_column(text).alias("text"), named(id).alias("id")
    )
    spark_schema = StructType.fromDDL(
        f"ids array<{input_df.dtypes[1][1]}>, lengths array<bigint>, terms array<string>, counts array<bigint>,"
        " documents binary, repeats binary"
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            sub_batch
            for batch in batches
            for sub_batch in pa.table(batch).to_batches(segment_documents)
        )
        parts = (
            _Postings.of(*chunk, bloom_filter)
            for sub_batch in sub_batches
            for chunk in chunks(sub_batch.columns)
        )
        for segment in _group_into_segments(parts, segment_documents):
            yield to_record_batch(
                [[column] for column in _build_segment_row(segment)], arrow_schema
            )

    limit_arrow_batch_size()
    return SearchIndex.of(
        materialize(input_df.mapInArrow(index_partition, spark_schema)),
        whole=only_for is None,
    )


class Segment:
    """In-memory postings for a subset of a segment's terms: a presence bitmap per term and an impact per posting."""

    def __init__(
        self,
        doc_freqs: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        n_documents: int,
    ) -> None:
        """Postings must be sorted by term, then document. ``doc_freqs`` is the posting count per term, at least 1."""
        terms = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
        self._n_documents = n_documents
        self._keys = terms * n_documents + documents
        self._impacts = impacts
        self._maxima = np.maximum.reduceat(impacts, lengths_to_offsets(doc_freqs)[:-1])
        self._bitmaps = np.zeros((len(doc_freqs), -(-n_documents // 8)), np.uint8)
        np.bitwise_or.at(
            self._bitmaps,
            (terms, documents >> 3),
            (0x80 >> (documents & 7)).astype(np.uint8),
        )

    def mask_groups(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group documents by matched terms, returning each document's group id and each group's score upper bound.

        Terms are processed 32 at a time. Each batch yields one bitmask per document, which subdivides the groups.
        """
        group_ids = np.zeros(self._n_documents, np.int64)
        upper_bounds = np.zeros(1, np.int64)
        for start in range(0, len(terms), _MASK_BITS):
            term_slice = slice(start, start + _MASK_BITS)
            present = np.unpackbits(
                self._bitmaps[terms[term_slice]], axis=1, count=self._n_documents
            )
            masks = np.bitwise_or.reduce(
                present << np.arange(len(present), dtype=np.uint32)[:, None]
            )
            group_keys, first_docs, group_ids = np.unique(
                group_ids << _MASK_BITS | masks, True, True
            )
            upper_bounds = (
                upper_bounds[group_keys >> _MASK_BITS]
                + (weights[term_slice] * self._maxima[terms[term_slice]])
                @ present[:, first_docs]
            )
        return group_ids, upper_bounds

    def scores(
        self, terms: np.ndarray, weights: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        lookup_keys = terms[:, None] * self._n_documents + documents
        positions = self._keys.searchsorted(lookup_keys).clip(max=len(self._keys) - 1)
        return weights @ (
            self._impacts[positions] * (self._keys[positions] == lookup_keys)
        )

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents with a positive score, and their scores. Ties go to the earlier document."""
        group_ids, upper_bounds = self.mask_groups(terms, weights)
        pending_groups = np.argsort(-upper_bounds)
        n_masks = k
        top_docs = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        # A group whose upper bound equals the k-th score may still contain a document that wins the tie-break.
        while len(
            pending_groups := pending_groups[
                upper_bounds[pending_groups] >= (scores[-1] if len(scores) == k else 1)
            ]
        ):
            is_selected = np.zeros(len(upper_bounds), bool)
            is_selected[pending_groups[:n_masks]] = True
            documents = np.flatnonzero(is_selected[group_ids])
            batches = np.array_split(
                documents, -(-len(documents) * len(terms) // _SCORE_BATCH_SIZE)
            )
            top_docs = np.concatenate([top_docs, documents])
            scores = np.concatenate(
                [scores, *(self.scores(terms, weights, batch) for batch in batches)]
            )
            top_indices = np.lexsort([top_docs, -scores])[:k]
            top_docs = top_docs[top_indices]
            scores = scores[top_indices]
            pending_groups = pending_groups[n_masks:]
            n_masks = 2 * n_masks
        return top_docs, scores


@dataclass(frozen=True)
class _Postings:
    """Postings for a chunk of documents. ``repeats`` holds the term frequency of each (term, row) pair."""

    ids: pa.Array
    lengths: np.ndarray
    vocabulary: pa.Array
    terms: np.ndarray
    rows: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, ids: pa.Array, bloom_filter: BloomFilter | None
    ) -> _Postings:
        normalized_texts = (
            text.translate(_TERM_TRANSLATION_TABLE)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        words = Words.of(pa.array(normalized_texts, pa.binary()).view(pa.string()))
        vocab_mask = (
            np.ones(len(words.vocabulary), bool)
            if bloom_filter is None
            else bloom_filter.passes(hash_words(words.vocabulary))
        )
        token_mask = vocab_mask[words.ids]
        term_ids = np.cumsum(vocab_mask) - 1
        posting_keys, term_freqs = np.unique(
            term_ids[words.ids[token_mask]] * len(texts) + words.rows[token_mask],
            return_counts=True,
        )
        return cls(
            ids,
            words.counts(),
            words.vocabulary.filter(vocab_mask),
            *np.divmod(posting_keys, len(texts)),
            term_freqs,
        )


def _explode_range(n: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(n - 1).cast("bigint")))


def _extract_item_terms(texts: pa.Array, items: pa.Array) -> list:
    postings = _Postings.of(texts, items, None)
    term_hashes = hash_words(postings.vocabulary).view(np.int64)
    return [
        items.take(postings.rows),
        postings.vocabulary.take(postings.terms),
        term_hashes[postings.terms],
        postings.repeats,
    ]


def _group_into_segments(
    parts: Iterable[_Postings], max_documents: int
) -> Iterator[list[_Postings]]:
    segment, n_documents, n_postings = [], 0, 0
    for part in parts:
        if segment and (
            n_documents + len(part.ids) > max_documents
            or n_postings >= _SEGMENT_POSTINGS
        ):
            yield segment
            segment, n_documents, n_postings = [], 0, 0
        segment.append(part)
        n_documents = n_documents + len(part.ids)
        n_postings = n_postings + len(part.rows)
    if segment:
        yield segment


def _build_segment_row(parts: list[_Postings]) -> list:
    """Merge ``parts`` into one row, with documents numbered by ascending id and postings sorted by term, then document."""
    ids = pa.concat_arrays([part.ids for part in parts])
    id_order = as_numpy(pc.sort_indices(ids))
    vocabulary = pa.concat_arrays(
        [part.vocabulary for part in parts]
    ).dictionary_encode()
    row_offsets = lengths_to_offsets([len(part.ids) for part in parts])
    term_offsets = lengths_to_offsets([len(part.vocabulary) for part in parts])
    terms = as_numpy(vocabulary.indices)[
        np.concatenate(
            [part.terms + offset for part, offset in zip(parts, term_offsets)]
        )
    ]
    documents = np.argsort(id_order)[
        np.concatenate([part.rows + offset for part, offset in zip(parts, row_offsets)])
    ]
    posting_order = np.argsort(terms.astype(np.int64) * len(ids) + documents)
    doc_freqs = np.bincount(terms, minlength=len(vocabulary.dictionary))
    return [
        ids.take(id_order).to_pylist(),
        np.concatenate([part.lengths for part in parts])[id_order],
        vocabulary.dictionary.filter(doc_freqs > 0).to_pylist(),
        doc_freqs[doc_freqs > 0],
        documents[posting_order].astype(np.int32).tobytes(),
        np.concatenate([part.repeats for part in parts])[posting_order]
        .astype(np.int32)
        .tobytes(),
    ]


def _search_segment(
    row: dict[str, pa.Scalar], length_norms: np.ndarray, k: int
) -> list:
    """Return the item, score and id columns of a segment's top ``k`` documents for each item in a query block."""
    query_terms = row["asked"].values
    vocab_indices = pc.index_in(query_terms.field("term"), row["terms"].values)
    query_terms = query_terms.filter(vocab_indices.is_valid())
    matched_terms, terms = np.unique(
        as_numpy(vocab_indices.drop_null()), return_inverse=True
    )

    doc_freqs = as_numpy(row["counts"].values)
    posting_indices = ranges(
        lengths_to_offsets(doc_freqs)[matched_terms], doc_freqs[matched_terms]
    )
    documents, term_freqs = (
        np.frombuffer(row[name].as_buffer(), np.int32)[posting_indices].astype(np.int64)
        for name in ("documents", "repeats")
    )
    impacts = 10**9 * term_freqs // (1000 * term_freqs + length_norms[documents])
    segment = Segment(doc_freqs[matched_terms], documents, impacts, len(length_norms))

    weights = as_numpy(query_terms.field("weight"))
    hits = [np.empty((3, 0), np.int64)]
    for item, start, n_terms in zip(
        *np.unique(as_numpy(query_terms.field("item")), True, return_counts=True)
    ):
        top_docs, scores = segment.best(
            terms[start : start + n_terms], weights[start : start + n_terms], k
        )
        hits.append(
            np.stack([np.full(len(top_docs), item), scores, top_docs])[:, scores > 0]
        )
    items, scores, top_docs = np.concatenate(hits, axis=1)
    return [items, scores, row["ids"].values.take(top_docs)]
