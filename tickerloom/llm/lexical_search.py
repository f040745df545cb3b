"""Exact top-k BM25 search using hashed max-sketches (based on Sinnamon; Bruch et al., 2023).

A term's *impact* is the part of its score that depends only on the document. Each document's impacts are hashed into
a short vector that stores the maximum impact per cell. Looking up a query's terms in this sketch never underestimates
the score, so one matrix product gives upper bounds for a whole batch of queries. Documents are then scored exactly in
descending order of their bounds, until no remaining bound reaches the current k-th best score.

Texts are never shuffled. Each block of queries is broadcast, and each task emits only its local top-k documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import floor, isqrt, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerloom.functions.sql import with_columns, to_aliased_columns
from tickerloom.llm.spread import get_shuffle_partitions
from tickerloom.llm.sums import sum_partition_arrays
from tickerloom.llm.tables import (
    sanitize_text_sql,
    materialize_table,
    select_sanitized_text,
)
from tickerloom.llm.words import (
    SPLIT_ON_NON_ALPHANUMERIC,
    Vocabulary,
    Words,
    counts_to_offsets,
    ranges,
    find_run_starts,
    iter_text_chunks,
)

# Impacts are below one million. Sketches quantize each to one byte, rounding up to a multiple of this step.
_IMPACT_STEP = 3922
_CHUNK_BYTES = 2**22
_QUERY_BATCH_SIZE = 256
_LOOKUP_BATCH_SIZE = 256
_RESCORE_TERM_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class RankingConfig:
    """BM25 scoring and search settings. Integer arithmetic keeps scores and ties identical across machines.

    Given ``N`` documents with at least one term and ``L`` total terms, a term with document frequency ``df`` has weight
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. If it occurs ``tf`` times among a document's ``n`` terms, its impact
    is ``10^9 * tf div (1000 * tf + k1_tenths * m)``, where ``m = 100 - b_percent + b_percent * n * N div L``.

    Attributes:
        top: Maximum number of documents returned per query.
        k1_tenths: BM25's ``k1`` times ten. Controls term frequency saturation.
        b_percent: BM25's ``b`` as a percentage. Controls document length normalization.
        cells_per_term: Sketch width per distinct term in an average document. Does not affect results.
        terms_per_pass: Approximate number of query terms broadcast at once. More terms require extra corpus passes.
    """

    top: int = 50
    k1_tenths: int = 20
    b_percent: int = 50
    cells_per_term: float = 16
    terms_per_pass: int = 2**20

    def __post_init__(self) -> None:
        if (
            min(self.top, self.k1_tenths, self.terms_per_pass) < 1
            or not 0 <= self.b_percent <= 100
        ):
            raise ValueError(
                "top, k1_tenths and terms_per_pass must be at least 1, and b_percent from 0 to 100"
            )


def rank_documents(
    docs_df: DataFrame, queries_df: DataFrame, config: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return the top-k documents with a positive score for each query, breaking ties by ascending ``doc_id``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are identified by
    64-bit hashes. A score is the sum of weight times impact over the query's distinct terms.

    Null and empty texts have no terms, and texts are never truncated. ``docs_df`` is not deduplicated, so a duplicate
    row can be ranked twice. A document with a null ID counts toward the statistics but is never returned. Query rows
    with the same ID, including null, form one query. Other columns are ignored, and empty input returns no rows.

    Args:
        docs_df: Rows with ``doc_id`` and ``text``. Scanned twice per block of queries.
        queries_df: Rows with ``item_id`` and ``text``.

    Returns:
        ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.
    """
    texts_df = select_sanitized_text(docs_df)
    terms_df = materialize_table(_extract_query_terms(queries_df), "query_terms")
    n_blocks = max(1, -(-terms_df.count() // config.terms_per_pass))
    block_dfs = (
        terms_df.filter(f"pmod(xxhash64(item_id), {n_blocks}) = {block_id}")
        for block_id in range(n_blocks)
    )
    return reduce(
        DataFrame.union,
        [
            materialize_table(_search(texts_df, block_df.toArrow(), config), "ranks")
            for block_df in block_dfs
        ],
    )


class TermCounts:
    """Each text's distinct ``terms`` and their frequencies (``repeats``), sorted by text index (``owners``), then hash."""

    def __init__(self, texts: pa.Array):
        words = Words.split(pc.ascii_lower(texts), SPLIT_ON_NON_ALPHANUMERIC)
        hashes = words.hashes()
        text_indices = words.owners
        for start, end in pairwise(words.offsets.tolist()):
            hashes[start:end].sort()
        run_starts = find_run_starts(hashes, text_indices)
        self.terms = hashes[run_starts]
        self.owners = text_indices[run_starts]
        self.repeats = np.diff(run_starts, append=len(hashes))
        self.lengths = words.counts


@dataclass(frozen=True)
class QueryBatch:
    """Queries in CSR layout: query ``q`` has the ``terms`` and ``weights`` in ``offsets[q]:offsets[q + 1]``."""

    item_ids: list[int | None]
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class SketchIndex:
    """Exact impacts and per-document sketches for a chunk of documents. At least one document must have a term."""

    def __init__(
        self, counts: TermCounts, n_documents: int, n_terms: int, config: RankingConfig
    ):
        b_percent = config.b_percent
        length_norms = np.array(
            [
                100 - b_percent + b_percent * n * n_documents // n_terms
                for n in counts.lengths.tolist()
            ]
        )
        self.impacts = (
            10**9
            * counts.repeats
            // (1000 * counts.repeats + config.k1_tenths * length_norms[counts.owners])
        )
        self.terms = counts.terms
        self.size = len(length_norms)
        self._keys = self._key(counts.owners, counts.terms)

        self.width = max(1, int(config.cells_per_term * len(self.terms) / self.size))
        self.sketches = np.zeros((self.width, self.size), np.uint8)
        quantized_impacts = (-(-self.impacts // _IMPACT_STEP)).astype(np.uint8)
        for cells in self._cells(self.terms):
            np.maximum.at(
                self.sketches.ravel(),
                cells * self.size + counts.owners,
                quantized_impacts,
            )

    def upper_bounds(self, queries: QueryBatch) -> np.ndarray:
        """Return a query-by-document matrix of score upper bounds, using the minimum of each term's three cells."""
        bounds = np.zeros((len(queries.item_ids), self.size))
        query_indices = np.repeat(np.arange(len(bounds)), np.diff(queries.offsets))
        for start in range(0, len(query_indices), _LOOKUP_BATCH_SIZE):
            term_slice = slice(start, start + _LOOKUP_BATCH_SIZE)
            quantized_impacts = reduce(
                np.minimum,
                (
                    self.sketches[cells]
                    for cells in self._cells(queries.terms[term_slice])
                ),
            )
            active_queries = np.unique(query_indices[term_slice])
            bounds[active_queries] += (
                (query_indices[term_slice] == active_queries[:, None])
                * queries.weights[term_slice].astype(float)
            ) @ quantized_impacts
        return bounds.astype(np.int64) * _IMPACT_STEP

    def scores(
        self, queries: QueryBatch, query_indices: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the exact score of each (query index, document index) pair."""
        query_lengths = np.diff(queries.offsets)[query_indices]
        scores = np.zeros(len(query_indices), np.int64)
        for start, end in pairwise(
            [
                *find_run_starts(np.cumsum(query_lengths) // _RESCORE_TERM_BATCH_SIZE),
                len(query_lengths),
            ]
        ):
            term_indices = ranges(
                queries.offsets[query_indices[start:end]], query_lengths[start:end]
            )
            keys = self._key(
                np.repeat(doc_indices[start:end], query_lengths[start:end]),
                queries.terms[term_indices],
            )
            positions = np.minimum(
                np.searchsorted(self._keys, keys), len(self._keys) - 1
            )
            is_match = (self._keys[positions] == keys) & (
                self.terms[positions] == queries.terms[term_indices]
            )
            term_scores = (
                is_match * self.impacts[positions] * queries.weights[term_indices]
            )
            scores[start:end] = np.add.reduceat(
                term_scores, counts_to_offsets(query_lengths[start:end])[:-1]
            )
        return scores

    def _cells(self, terms: np.ndarray) -> list[np.ndarray]:
        return [
            ((terms << shift >> 32) * np.uint64(self.width) >> 32).view(np.int64)
            for shift in (0, 21, 42)
        ]

    def _key(self, doc_indices: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Pack each (document index, term hash) pair into a single integer sort key."""
        doc_bits = self.size.bit_length()
        return doc_indices.astype(np.uint64) << 64 - doc_bits | terms >> doc_bits


class TopKCollector:
    """A task's running top-k documents for each query in a batch. ``rescored`` counts the exact scores computed."""

    def __init__(self, queries: QueryBatch, top: int):
        self.queries = queries
        self.top = top
        self.rescored = 0
        self.thresholds = np.ones(len(queries.item_ids), np.int64)
        self._best = np.zeros((3, 0), np.int64)

    def search(self, index: SketchIndex, doc_ids: np.ndarray) -> None:
        """Score documents by descending upper bound, doubling the batch size until no bound reaches the threshold."""
        bounds = index.upper_bounds(self.queries)
        query_indices, doc_indices = np.nonzero(bounds >= self.thresholds[:, None])
        order = np.lexsort((-bounds[query_indices, doc_indices], query_indices))
        query_indices = query_indices[order]
        doc_indices = doc_indices[order]
        batch_size = self.top
        while len(query_indices):
            in_batch = _positions_within_group(query_indices) < batch_size
            self._admit(
                query_indices[in_batch],
                index.scores(
                    self.queries, query_indices[in_batch], doc_indices[in_batch]
                ),
                doc_ids[doc_indices[in_batch]],
            )
            is_candidate = ~in_batch & (
                bounds[query_indices, doc_indices] >= self.thresholds[query_indices]
            )
            query_indices = query_indices[is_candidate]
            doc_indices = doc_indices[is_candidate]
            batch_size = 2 * batch_size

    def as_batch(self) -> pa.RecordBatch:
        """Return the current top-k as a record batch of ``item_id``, ``doc_id`` and ``score``."""
        query_indices, scores, doc_ids = self._best
        item_ids = pa.array(self.queries.item_ids, pa.int64()).take(query_indices)
        return pa.record_batch(
            {"item_id": item_ids, "doc_id": doc_ids, "score": scores}
        )

    def _admit(
        self, query_indices: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        self.rescored += len(scores)
        candidates = np.hstack(
            [
                self._best,
                np.stack([query_indices, scores, doc_ids])[
                    :, scores >= self.thresholds[query_indices]
                ],
            ]
        )
        candidates = candidates[
            :, np.lexsort((candidates[2], -candidates[1], candidates[0]))
        ]
        ranks = _positions_within_group(candidates[0])
        self._best, (full_queries, kth_scores, _) = (
            candidates[:, ranks < self.top],
            candidates[:, ranks == self.top - 1],
        )
        self.thresholds[full_queries] = kth_scores


def _positions_within_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def _extract_query_terms(queries_df: DataFrame) -> DataFrame:
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            counts = TermCounts(chunk["text"])
            item_ids = chunk["item_id"].take(counts.owners)
            yield pa.record_batch(
                {"item_id": item_ids, "term": counts.terms.view(np.int64)}
            )

    sanitized_df = queries_df.select(
        *to_aliased_columns(item_id="bigint(item_id)", text=sanitize_text_sql("text"))
    )
    return sanitized_df.mapInArrow(
        tokenize_partition, "item_id bigint, term bigint"
    ).distinct()


def _search(
    texts_df: DataFrame, query_block: pa.Table, config: RankingConfig
) -> DataFrame:
    query_block = query_block.sort_by("item_id")
    terms = query_block["term"].to_numpy().view(np.uint64)
    n_documents, n_terms, doc_freqs = _compute_corpus_statistics(texts_df, terms)
    weights = np.array(
        [
            floor(1000 * log((2 * n_documents + 2) / (2 * doc_freq + 1)))
            for doc_freq in doc_freqs.tolist()
        ],
        np.int64,
    )
    broadcast_queries = texts_df.sparkSession.sparkContext.broadcast(
        list(_iter_query_batches(query_block, terms, weights))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collectors = [
            TopKCollector(QueryBatch(*fields), config.top)
            for fields in broadcast_queries.value
        ]
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            if len((counts := TermCounts(chunk["text"])).terms):
                index = SketchIndex(counts, n_documents, n_terms, config)
                for collector in collectors:
                    collector.search(index, chunk["doc_id"].to_numpy())
        yield from map(TopKCollector.as_batch, collectors)

    candidates_df = texts_df.filter("doc_id IS NOT NULL").mapInArrow(
        search_partition, "item_id bigint, doc_id bigint, score bigint"
    )
    # Every task emits candidates for every query, so take a partial top-k per salt before the final merge.
    salted_df = with_columns(
        candidates_df,
        salt=f"pmod(xxhash64(doc_id), {isqrt(get_shuffle_partitions(texts_df))})",
    )
    top_k_df = _top_k_per_group(
        _top_k_per_group(salted_df, "item_id, salt", config.top), "item_id", config.top
    )
    return top_k_df.select("item_id", "rank", "doc_id", "score")


def _top_k_per_group(scored_df: DataFrame, partition_by: str, top: int) -> DataFrame:
    ranked_df = with_columns(
        scored_df,
        rank=f"row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, doc_id)",
    )
    return ranked_df.filter(f"rank <= {top}")


def _iter_query_batches(
    query_block: pa.Table, terms: np.ndarray, weights: np.ndarray
) -> Iterator[tuple]:
    """Yield the fields of each ``QueryBatch``. ``query_block`` must be sorted by ``item_id``."""
    item_counts = pc.value_counts(query_block["item_id"])
    item_ids = item_counts.field("values").to_pylist()
    offsets = counts_to_offsets(item_counts.field("counts").to_numpy())
    for start in range(0, len(item_ids), _QUERY_BATCH_SIZE):
        batch_offsets = offsets[start : start + _QUERY_BATCH_SIZE + 1]
        term_slice = slice(batch_offsets[0], batch_offsets[-1])
        yield item_ids[
            start : start + _QUERY_BATCH_SIZE
        ], batch_offsets - batch_offsets[0], terms[term_slice], weights[term_slice]


def _compute_corpus_statistics(
    texts_df: DataFrame, terms: np.ndarray
) -> tuple[int, int, np.ndarray]:
    """Return the number of documents with any terms, the total term count, and each given term's document frequency."""
    vocabulary = Vocabulary(terms)

    def accumulate_counts(
        totals: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for chunk in iter_text_chunks(batches):
            counts = TermCounts(chunk["text"])
            np.add.at(totals, vocabulary.find(counts.terms)[1], 1.0)
            totals[-2:] += np.count_nonzero(counts.lengths), counts.lengths.sum()

    totals = sum_partition_arrays(
        texts_df.select("text"), (len(vocabulary) + 2,), accumulate_counts
    ).astype(np.int64)
    return (
        int(totals[-2]),
        int(totals[-1]),
        totals[np.searchsorted(vocabulary.hashes, terms)],
    )
