"""Benchmark decontamination: detect verbatim and paraphrased benchmark items using latent semantic retrieval.

Items are split into overlapping passages and documents into overlapping windows. Both are represented as TF-IDF
vectors, with square-root term frequency so that repeated words do not dominate, and IDF computed over all corpus
windows. A randomised SVD of the benchmark passages and a corpus sample defines the latent space. Each window is scored
by its cosine similarity to each passage's latent reconstruction. High-scoring candidates are verified by word-level
longest common subsequence (LCS), with a lower threshold if the document also contains the item's answer. Verification
shifts the passage within its item by up to half a stride, so the result does not depend on passage boundaries.

Items of only a few words cannot be recognised once paraphrased, so they are matched exactly in the same pass.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import batched, pairwise
from math import log

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.concurrency import run_concurrently
from tickerloom.functions.sql import with_columns, to_aliased_columns
from tickerloom.llm.latent import randomised_svd
from tickerloom.llm.phrases import PhraseIndex
from tickerloom.llm.spread import materialize_for_join
from tickerloom.llm.sums import sum_partition_arrays
from tickerloom.llm.tables import (
    sanitize_text_sql,
    materialize_table,
    select_sanitized_text,
)
from tickerloom.llm.words import (
    Vocabulary,
    Words,
    counts_to_offsets,
    ranges,
    iter_text_chunks,
)

STRIDE = 16
WINDOW_SIZE = 2 * STRIDE
CLOSING_WORDS = 4

_TERM_BITS = 18
_NO_TERM = 2**_TERM_BITS
_MIN_COMMON_WORDS = 8
_REACH = STRIDE // 2
_STRIDE_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 2048
_SLIDE_BATCH_SIZE = 128
_PHRASES_PER_INDEX = 2**15
_PASSAGE_SCHEMA = pa.schema(
    {"item_id": pa.int64()}
    | dict.fromkeys(("before", "words", "after", "answer"), pa.list_(pa.int64()))
)
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "word": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    Attributes:
        rank: Number of latent dimensions.
        min_cosine: Candidate threshold, as a fraction of the cosine similarity of a verbatim copy. The window's norm
            is capped at the passage's full-window norm, so nearby rare words do not mask a frequently quoted item.
        min_lcs_share: Minimum fraction of a passage's words that must appear in order to count as a leak. At least
            eight words must match, or all of them for shorter passages.
        min_lcs_share_with_answer: Minimum fraction when the document also contains the item's answer.
        max_phrase_words: Items with at most this many words require an exact match.
        max_phrase_chance: Maximum probability of such a phrase occurring by chance at a given position, which any four
            words satisfy. More common phrases must match the document's entire text.
        sample_documents: Maximum number of documents sampled to fit the latent space alongside the passages. Each
            contributes one window.
        passages_per_index: Approximate number of passages per latent index. Larger benchmarks use more indexes.
        indexes_per_pass: Number of indexes searched per corpus scan. Bounds the data sent to tasks, at up to about
            16 MB per index.
        seed: Random seed for sampling and the randomised SVD.
    """

    rank: int = 128
    min_cosine: float = 0.45
    min_lcs_share: float = 0.7
    min_lcs_share_with_answer: float = 0.5
    max_phrase_words: int = 4
    max_phrase_chance: float = 1e-6
    sample_documents: int = 4096
    passages_per_index: int = 1024
    indexes_per_pass: int = 8
    seed: int = 0


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    *,
    answer: str = "NULL",
) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item.

    Matching ignores case and punctuation. Null or empty documents and items produce no matches, nor does an empty
    benchmark. Rows with the same id get the same result, with null treated as its own id. Duplicate items count once.
    Ties are broken by smallest item id, then earliest position. Texts are never truncated, extra columns are ignored,
    and empty input returns no rows.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        benchmark: DataFrame with ``item_id`` and ``text``.
        answer: SQL expression for an item's answer. Falls back to the item's last words if it is null or has no words.

    Returns:
        One row per input row with ``doc_id``, ``contaminated``, ``n_items`` (items matched) and the best match's
        ``item_id``, ``word`` (approximate start offset), ``cosine``, ``lcs_share`` and ``answer_found``. The best-match
        columns are null if there is no match.
    """
    texts = select_sanitized_text(docs)
    passages = materialize_table(_split_into_passages(benchmark, answer), "passages")
    idf, n_documents = _compute_idf(texts)
    sample = materialize_table(_sample_windows(texts, n_documents, search), "sample")
    long_passages, phrases = (
        passages.where(f"size(words) {op} {search.max_phrase_words}")
        for op in (">", "<=")
    )
    partitions = _partition_passages(long_passages, search.passages_per_index)
    latent_builders = (
        partial(LatentIndex.fit, partition, sample, idf, search)
        for partition in partitions
    )
    phrase_builders = (
        partial(_build_phrase_index, partition, idf, search)
        for partition in _partition_passages(phrases, _PHRASES_PER_INDEX)
    )
    builder_batches = list(
        batched([*latent_builders, *phrase_builders], search.indexes_per_pass)
    ) or [()]
    match_dfs = [
        materialize_table(
            _find_best_matches(
                texts, run_concurrently(docs.sparkSession, *builders), idf, search
            ),
            "matches",
        )
        for builders in builder_batches
    ]

    best_match_sql = "min(struct(-lcs_share AS worse, item_id, word, cosine, lcs_share, answer_found))"
    matches_by_doc = reduce(DataFrame.union, match_dfs).groupBy(
        F.col("doc_id").alias("leaky")
    )
    leaks = materialize_for_join(
        matches_by_doc.agg(
            *to_aliased_columns(
                n_items="count(DISTINCT struct(item_id))", best=best_match_sql
            )
        ),
        "leaks",
    )
    docs_with_leaks = texts.select("doc_id").join(
        leaks, F.expr("doc_id <=> leaky"), "left"
    )
    summary_exprs = (
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
    )
    return docs_with_leaks.selectExpr("doc_id", *summary_exprs, "best.*").drop("worse")


def longest_common_subsequences(patterns: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Compute row-wise bit-parallel LCS lengths for patterns of ``WINDOW_SIZE`` words (Crochemore et al., 2001)."""
    match_masks = np.packbits(
        words[:, :, None] == patterns[:, None, :], bitorder="little"
    ).view(f"<u{WINDOW_SIZE // 8}")
    unmatched = ~np.zeros(len(patterns), match_masks.dtype)
    for match_mask in match_masks.reshape(words.shape).T:
        new_matches = unmatched & match_mask
        unmatched = (unmatched + new_matches) | (unmatched - new_matches)
    return np.bitwise_count(~unmatched)


class TextWindows:
    """Sliding windows over texts stored in rows of ``STRIDE`` words. A window spans two adjacent rows of one text."""

    def __init__(self, texts: pa.Array):
        self.words = Words.plain(texts)
        self.hashes, word_counts = self.words.hashes(), self.words.counts
        row_counts = np.where(
            word_counts > 0, np.maximum(2, -(-word_counts // STRIDE)), 0
        )
        self.first_rows = counts_to_offsets(row_counts)
        window_counts = np.maximum(row_counts - 1, 0)
        self.cells = ranges(self.first_rows[:-1] * STRIDE, word_counts)
        self.rows = ranges(self.first_rows[:-1], window_counts)
        self.owners = np.repeat(np.arange(len(texts)), window_counts)

    def grid(
        self,
        values: np.ndarray,
        fill_value: int,
        word_indices: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Scatter the selected words' values into the row layout, using ``fill_value`` elsewhere."""
        grid = np.full(self.first_rows[-1] * STRIDE, fill_value, np.int32)
        grid[self.cells[word_indices]] = values
        return grid.reshape(-1, STRIDE)

    def distinct_terms(self) -> np.ndarray:
        """Return the term ids of all windows, deduplicated within each window."""
        grid = self.grid(_hashes_to_term_ids(self.hashes), _NO_TERM)
        terms = np.sort(np.hstack([grid[self.rows], grid[self.rows + 1]]))
        return terms[np.diff(terms, prepend=-1) != 0]

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each window's TF-IDF vector."""
        squared_row_norms = np.square(idf)[
            self.grid(_hashes_to_term_ids(self.hashes), _NO_TERM)
        ].sum(axis=1)
        return np.sqrt(squared_row_norms[self.rows] + squared_row_norms[self.rows + 1])

    def words_of(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[
            self.words.offsets[text_idx] : self.words.offsets[text_idx + 1]
        ].view(np.int64)

    def places_of(self, window_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index and its starting word offset within that text."""
        text_indices = self.owners[window_indices]
        return (
            text_indices,
            (self.rows[window_indices] - self.first_rows[text_indices]) * STRIDE,
        )

    def around(self, window_indices: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """Return each window's word hashes with up to ``STRIDE`` words of context on either side, padded with 1."""
        text_indices, word_offsets = self.places_of(window_indices)
        text_starts = self.words.offsets[text_indices]
        context_ends = np.minimum(
            text_starts + word_offsets + WINDOW_SIZE + margins,
            self.words.offsets[text_indices + 1],
        )
        positions = (text_starts + np.maximum(0, word_offsets - margins))[
            :, None
        ] + np.arange(WINDOW_SIZE + 2 * STRIDE)
        return np.where(
            positions < context_ends[:, None],
            self.hashes.take(positions, mode="clip"),
            1,
        )


@dataclass(frozen=True)
class LatentIndex:
    """Latent semantic index over a bounded set of passages.

    Attributes:
        passages: Records with ``item_id``, ``words``, the context words ``before`` and ``after``, and ``answer``.
        vocabulary: Words in the passages. Out-of-vocabulary words contribute only to a window's norm.
        word_vectors: IDF-weighted latent vector per word, plus a final zero row for out-of-vocabulary words.
        targets: One column per passage, scaled so its self-similarity is 1 regardless of rank truncation.
        full_norms: L2 norm of each passage's TF-IDF vector, extrapolated to a full window.
    """

    passages: list[dict]
    vocabulary: Vocabulary
    word_vectors: np.ndarray
    targets: np.ndarray
    full_norms: np.ndarray

    @staticmethod
    def fit(
        passages: DataFrame,
        sample: DataFrame,
        idf: np.ndarray,
        search: LeakSearchConfig,
    ) -> "LatentIndex":
        """Fit an SVD on normalised TF-IDF rows of passages and sample, capping total sample weight at the passages'."""
        passage_records = sorted(
            passages.toArrow().to_pylist(), key=lambda passage: passage["words"]
        )
        passage_hashes = [
            np.array(passage["words"]).view(np.uint64) for passage in passage_records
        ]
        vocabulary = Vocabulary(
            np.concatenate([np.zeros(1, np.uint64), *passage_hashes])
        )

        def vectorize(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            weights, (in_vocab, indices) = np.sqrt(counts) * idf[
                _hashes_to_term_ids(unique_hashes)
            ], vocabulary.find(unique_hashes)
            return indices, weights[in_vocab] / np.linalg.norm(weights)

        def vectorize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                indices, values = zip(
                    *(
                        vectorize(row.values.to_numpy().view(np.uint64))
                        for row in batch["words"]
                    )
                )
                scaled_values = [
                    scale * row for scale, row in zip(batch["scale"].to_numpy(), values)
                ]
                yield pa.record_batch(
                    {
                        "indices": pa.array(indices, pa.list_(pa.int64())),
                        "values": scaled_values,
                    }
                )

        sample_scale = min(1.0, len(passage_records) / max(1, sample.count())) ** 0.5
        training_rows = passages.selectExpr("words", "1D AS scale").union(
            sample.select("words", F.lit(sample_scale))
        )
        tfidf_matrix = training_rows.mapInArrow(
            vectorize_batches, "indices array<bigint>, values array<double>"
        )
        _, components = randomised_svd(
            materialize_table(tfidf_matrix, "tf_idf"),
            len(vocabulary),
            search.rank,
            seed=search.seed,
        )

        embeddings = np.zeros((len(passage_hashes), components.shape[1]))
        for embedding, (indices, values) in zip(
            embeddings, map(vectorize, passage_hashes)
        ):
            embedding += values @ components[indices]
        targets = embeddings.T / np.maximum(
            np.sum(embeddings * embeddings, axis=1), 1e-12
        )
        word_vectors = np.vstack(
            [
                components * idf[_hashes_to_term_ids(vocabulary.hashes), None],
                np.zeros(components.shape[1]),
            ]
        )
        full_norms = np.sqrt(
            [
                WINDOW_SIZE * np.square(idf[_hashes_to_term_ids(hashes)]).mean()
                for hashes in passage_hashes
            ],
            dtype=np.float32,
        )
        return LatentIndex(
            passage_records,
            vocabulary,
            word_vectors.astype(np.float32),
            targets.astype(np.float32),
            full_norms,
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """Word count of each passage."""
        return np.array([len(passage["words"]) for passage in self.passages], np.int64)

    @cached_property
    def patterns(self) -> np.ndarray:
        """Zero-padded word hashes, one row per passage."""
        return self._rows(WINDOW_SIZE, "words")

    @cached_property
    def margins(self) -> np.ndarray:
        """Zero-padded hashes of the context words before and after each passage."""
        return self._rows(WINDOW_SIZE, "before", "after")

    @cached_property
    def slides(self) -> np.ndarray:
        """Sliding windows of ``WINDOW_SIZE`` words over each passage and its context."""
        return sliding_window_view(
            self._rows(WINDOW_SIZE + 2 * _REACH, "before", "words", "after"),
            WINDOW_SIZE,
            axis=1,
        )

    def _rows(self, width: int, *fields: str) -> np.ndarray:
        sequences = (
            [word for field in fields for word in passage[field]]
            for passage in self.passages
        )
        return np.array(
            [words + [0] * (width - len(words)) for words in sequences], np.int64
        ).view(np.uint64)

    def common_words(
        self, passage_indices: np.ndarray, words: np.ndarray, min_share: float
    ) -> np.ndarray:
        """Return the LCS length between each row of words and its passage, maximised over passage shifts.

        Shifting is skipped if a passage could not reach ``min_share`` even with its context words.
        """
        lengths = self.lengths[passage_indices]
        lcs_lengths = longest_common_subsequences(self.patterns[passage_indices], words)
        rows_to_shift = np.flatnonzero(
            (lcs_lengths < lengths) & ((lcs_lengths + _REACH) / lengths >= min_share)
        )
        max_gain = longest_common_subsequences(
            self.margins[passage_indices[rows_to_shift]], words[rows_to_shift]
        )
        rows_to_shift = rows_to_shift[
            (max_gain > 0)
            & (
                (lcs_lengths[rows_to_shift] + max_gain) / lengths[rows_to_shift]
                >= min_share
            )
        ]
        for batch_start in range(0, len(rows_to_shift), _SLIDE_BATCH_SIZE):
            rows = rows_to_shift[batch_start : batch_start + _SLIDE_BATCH_SIZE]
            shifted = np.where(
                np.arange(WINDOW_SIZE) < lengths[rows, None, None],
                self.slides[passage_indices[rows]],
                0,
            )
            shifted_lcs = longest_common_subsequences(
                shifted.reshape(-1, WINDOW_SIZE),
                words[rows].repeat(shifted.shape[1], axis=0),
            )
            lcs_lengths[rows] = shifted_lcs.reshape(len(rows), -1).max(axis=1)
        return lcs_lengths

    def candidates(
        self, windows: TextWindows, norms: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (window indices, passage indices, cosines) for pairs that meet the similarity threshold.

        A window's latent vector is the sum of its word vectors. This overweights repeated words, which can cause
        false positives but not false negatives.
        """
        in_vocab, vocab_indices = self.vocabulary.find(windows.hashes)
        grid = windows.grid(vocab_indices, len(self.vocabulary), in_vocab)
        # A copy of a short passage fills only part of a window, which lowers its cosine similarity.
        thresholds = min_cosine * np.sqrt(self.lengths / WINDOW_SIZE, dtype=np.float32)
        targets = self.targets / thresholds
        for batch_start in range(0, len(norms), _STRIDE_BATCH_SIZE):
            rows, batch_norms = (
                values[batch_start : batch_start + _STRIDE_BATCH_SIZE]
                for values in (windows.rows, norms)
            )
            stride_vectors = np.zeros(
                (rows[-1] + 2 - rows[0], len(targets)), np.float32
            )
            for column in grid[rows[0] : rows[-1] + 2].T:
                stride_vectors += self.word_vectors.take(column, axis=0)
            dot_products = (stride_vectors[:-1] + stride_vectors[1:])[
                rows - rows[0]
            ] @ targets
            candidate_indices = np.flatnonzero(
                dot_products >= np.minimum(batch_norms[:, None], self.full_norms)
            )
            for start in range(0, len(candidate_indices), _CANDIDATE_BATCH_SIZE):
                window_idx, passage_idx = np.divmod(
                    candidate_indices[start : start + _CANDIDATE_BATCH_SIZE],
                    len(thresholds),
                )
                yield batch_start + window_idx, passage_idx, np.minimum(
                    1,
                    dot_products[window_idx, passage_idx]
                    * thresholds[passage_idx]
                    / batch_norms[window_idx],
                )


def _hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _TERM_BITS).view(np.int64)


def _hash_words_per_text(texts: pa.Array) -> list[np.ndarray]:
    words = Words.plain(texts)
    return np.split(words.hashes().view(np.int64), words.offsets[1:-1])


def _split_into_passages(benchmark: DataFrame, answer_sql: str) -> DataFrame:
    """Split each item evenly into passages that fit a window, plus an overlapping passage across each boundary."""

    def compute_spans(length: int) -> list[tuple[int, int]]:
        spans = [
            (part[0], part[-1] + 1)
            for part in np.array_split(np.arange(length), -(-length // WINDOW_SIZE))
        ]
        return [*spans, *pairwise((start + end) // 2 for start, end in spans)]

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            items = zip(
                chunk["item_id"].to_pylist(),
                _hash_words_per_text(chunk["text"]),
                _hash_words_per_text(chunk["answer"]),
            )
            passages = [
                {
                    "item_id": item_id,
                    "before": words[:start][-_REACH:],
                    "words": words[start:end],
                    "after": words[end:][:_REACH],
                    "answer": (
                        answer_words if len(answer_words) else words[-CLOSING_WORDS:]
                    ),
                }
                for item_id, words, answer_words in items
                if len(words)
                for start, end in compute_spans(len(words))
            ]
            yield pa.RecordBatch.from_pylist(passages, _PASSAGE_SCHEMA)

    items = benchmark.select(
        *to_aliased_columns(
            item_id="bigint(item_id)",
            text=sanitize_text_sql("text"),
            answer=sanitize_text_sql(answer_sql),
        )
    )
    return items.distinct().mapInArrow(split_items, from_arrow_schema(_PASSAGE_SCHEMA))


def _partition_passages(passages: DataFrame, partition_size: int) -> list[DataFrame]:
    n_partitions = -(-passages.count() // partition_size)
    return [
        passages.where(f"pmod(hash(words), {n_partitions}) = {partition_id}")
        for partition_id in range(n_partitions)
    ]


def _build_phrase_index(
    phrases: DataFrame, idf: np.ndarray, search: LeakSearchConfig
) -> PhraseIndex:
    """Build an exact-match index, estimating a word's probability as its share of corpus windows / ``WINDOW_SIZE``."""
    phrase_records = phrases.toArrow().to_pylist()
    phrase_idfs = (
        idf[_hashes_to_term_ids(np.array(phrase["words"], np.int64).view(np.uint64))]
        for phrase in phrase_records
    )
    return PhraseIndex(
        phrase_records,
        [
            np.sum(word_idfs + log(WINDOW_SIZE)) >= -log(search.max_phrase_chance)
            for word_idfs in phrase_idfs
        ],
    )


def _compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the IDF of each hashed term over all corpus windows, and the document count."""

    def accumulate_counts(
        counts: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for chunk in iter_text_chunks(batches):
            windows = TextWindows(chunk["text"])
            counts[:-2] += np.bincount(windows.distinct_terms(), minlength=_NO_TERM + 1)
            counts[-2:] += len(windows.rows), chunk.num_rows

    counts = sum_partition_arrays(
        texts.select("text"), (_NO_TERM + 3,), accumulate_counts
    )
    idf = np.log((counts[-2] + 2) / (counts[:_NO_TERM] + 1))
    return np.append(idf, 0).astype(np.float32), int(counts[-1])


def _sample_windows(
    texts: DataFrame, n_documents: int, search: LeakSearchConfig
) -> DataFrame:
    """Sample documents by id hash and return the middle window of each."""

    def extract_middle_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            windows = [
                words[max(0, len(words) // 2 - STRIDE) :][:WINDOW_SIZE]
                for words in _hash_words_per_text(chunk["text"])
            ]
            yield pa.record_batch(
                {
                    "draw": chunk["draw"],
                    "words": pa.array(windows, pa.list_(pa.int64())),
                }
            )

    keyed_texts = with_columns(
        texts, draw=f"pmod(xxhash64(doc_id, {search.seed}), {max(1, n_documents)})"
    )
    windows = keyed_texts.where(f"draw < {search.sample_documents}").mapInArrow(
        extract_middle_windows, "draw bigint, words array<bigint>"
    )
    return (
        windows.where("size(words) > 0")
        .orderBy("draw", "words")
        .limit(search.sample_documents)
    )


def _find_best_matches(
    texts: DataFrame,
    indexes: Sequence[LatentIndex | PhraseIndex],
    idf: np.ndarray,
    search: LeakSearchConfig,
) -> DataFrame:
    """Return the best verified match per document and indexed passage, tokenizing each text only once."""

    def find_fuzzy_matches(
        doc_ids: pa.Array, windows: TextWindows, norms: np.ndarray, index: LatentIndex
    ) -> Iterator[dict]:
        best_matches = {}
        for window_indices, passage_indices, cosines in index.candidates(
            windows, norms, search.min_cosine
        ):
            lengths = index.lengths[passage_indices]
            lcs_lengths = index.common_words(
                passage_indices,
                windows.around(window_indices, lengths // 2),
                search.min_lcs_share_with_answer,
            )
            lcs_shares = lcs_lengths / lengths
            meets_threshold = (lcs_shares >= search.min_lcs_share_with_answer) & (
                lcs_lengths >= np.minimum(lengths, _MIN_COMMON_WORDS)
            )
            columns = (
                *windows.places_of(window_indices),
                passage_indices,
                lcs_shares,
                cosines,
            )
            for text_idx, passage_idx, offset, lcs_share, cosine in zip(
                *(column[meets_threshold].tolist() for column in columns)
            ):
                best_matches[text_idx, passage_idx] = max(
                    (lcs_share, cosine, -offset),
                    best_matches.get((text_idx, passage_idx), ()),
                )
        for (text_idx, passage_idx), (
            lcs_share,
            cosine,
            offset,
        ) in best_matches.items():
            passage = index.passages[passage_idx]
            answer_found = _contains_phrase(
                windows.words_of(text_idx), passage["answer"]
            )
            if answer_found or lcs_share >= search.min_lcs_share:
                match = (
                    doc_ids[text_idx].as_py(),
                    passage["item_id"],
                    -offset,
                    cosine,
                    lcs_share,
                    answer_found,
                )
                yield dict(zip(_MATCH_SCHEMA.names, match))

    def find_exact_matches(
        doc_ids: pa.Array, windows: TextWindows, index: PhraseIndex
    ) -> Iterator[dict]:
        for text_idx, offset, phrase in index.find(
            windows.hashes, windows.words.offsets
        ):
            answer_found = _contains_phrase(
                windows.words_of(text_idx), phrase["answer"]
            )
            yield dict(
                zip(
                    _MATCH_SCHEMA.names,
                    (
                        doc_ids[text_idx].as_py(),
                        phrase["item_id"],
                        offset,
                        1.0,
                        1.0,
                        answer_found,
                    ),
                )
            )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            doc_ids = chunk["doc_id"]
            windows = TextWindows(chunk["text"])
            matches = []
            norms = windows.norms(idf)
            for index in indexes:
                is_exact = isinstance(index, PhraseIndex)
                matches += (
                    find_exact_matches(doc_ids, windows, index)
                    if is_exact
                    else find_fuzzy_matches(doc_ids, windows, norms, index)
                )
            yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)

    return texts.mapInArrow(scan_batches, from_arrow_schema(_MATCH_SCHEMA))


def _contains_phrase(words: np.ndarray, phrase: list[int]) -> bool:
    if len(words) < len(phrase):
        return False
    ngrams = sliding_window_view(words, len(phrase))
    return bool((ngrams[ngrams[:, 0] == phrase[0]] == phrase).all(axis=1).any())
