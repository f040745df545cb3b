"""Exact substring deduplication: remove every long passage that occurs more than once, using fixed-block anchors.

1. Each text is split into non-overlapping *blocks* of half the minimum repeat length, so that every repeat contains a
   whole block. The block fingerprints form the index.
2. Every sliding window of block length probes that index. When it matches another block, both positions are *hits*.
3. Each hit is extended to the minimum length, for every split of the extra words between its left and right sides.
   Extensions that match another hit's are repeats, and overlapping repeats are merged into maximal spans.

Hits are compared by the fingerprints of their extensions, never pairwise, so a passage that occurs in a third of the
corpus costs no more per copy than a rare one. Texts are hash-partitioned once into *pages* of a few megabytes. A page
emits each fingerprint at most twice, without its position, and receives back those that occur elsewhere. Nothing
depends on row order, so any task can be safely retried.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tickerloom.functions.sql import with_columns
from tickerloom.llm.spread import get_shuffle_partitions
from tickerloom.llm.tables import select_sanitized_text
from tickerloom.llm.words import (
    SPLIT_ON_WHITESPACE,
    ODD_MULTIPLIER,
    Vocabulary,
    Words,
    to_binary_array,
    texts_to_buffer,
    mix64,
    counts_to_offsets,
    ranges,
    iter_text_chunks,
)

_POSTINGS_SCHEMA = "bucket int, is_probe boolean, page int, fingerprints binary"
_MATCHES_SCHEMA = pa.schema({"page": pa.int32(), "fingerprints": pa.binary()})
_RESULT_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint,
    spans array<struct<start: bigint, end: bigint>>, text string"""

_INVERSE_MULTIPLIER = np.uint64(pow(int(ODD_MULTIPLIER), -1, 2**64))
_TYPICAL_WORD_BYTES = 6
_PROBE_BATCH_SIZE = 2**20


def remove_repeats(
    docs: DataFrame,
    *,
    min_words: int = 35,
    page_bytes: int = 2**23,
    bucket_entries: int = 2**21,
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also occurs elsewhere, in any document.

    All occurrences are removed, including the first, and they may overlap. Words are split on ASCII whitespace and
    compared by 64-bit hash, without normalization. A null or empty text has no words and is returned empty; texts are
    never truncated. Each row is a separate document regardless of its id, so duplicate rows count as repeats of each
    other. Other columns are ignored, and empty input returns no rows.

    Args:
        docs: Rows with ``doc_id`` and ``text``. The input is scanned twice.
        min_words: The minimum length of a repeat, in words.
        page_bytes: Approximate bytes of text a task holds in memory at a time. Does not affect the result.
        bucket_entries: Approximate number of index fingerprints a task holds at a time. Does not affect the result.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` as word ranges
        ``[start, end)``, and the remaining ``text``. Whitespace on either side of a span is preserved.
    """
    if min(min_words, page_bytes, bucket_entries) < 1:
        raise ValueError("min_words, page_bytes and bucket_entries must be at least 1")
    texts_df = select_sanitized_text(docs)
    num_partitions = get_shuffle_partitions(docs)
    block_size = (min_words + 1) // 2
    (total_bytes,) = texts_df.selectExpr(
        "coalesce(sum(octet_length(text) + 16L), 0)"
    ).first()

    def get_num_splits(target_bytes: int) -> int:
        return num_partitions * (1 + total_bytes // (num_partitions * target_bytes))

    # A false positive only costs an extra extension, so anchors are shuffled as 32-bit fingerprints.
    anchor_index = _FingerprintBuckets(
        get_num_splits(bucket_entries * _TYPICAL_WORD_BYTES * block_size), np.uint32
    )
    extension_index = _FingerprintBuckets(
        get_num_splits(bucket_entries * _TYPICAL_WORD_BYTES), np.uint64
    )

    def build_anchor_postings(rows: pa.Table) -> pa.Table:
        page = _Page(rows)
        starts, fingerprints = page.windows(block_size)
        is_block = page.places[starts] % block_size == 0
        fingerprints = anchor_index.shorten(fingerprints)
        block_postings = anchor_index.postings(
            page.number, fingerprints[is_block], is_probe=False
        )
        return pa.concat_tables(
            [
                block_postings,
                anchor_index.postings(
                    page.number, fingerprints[~is_block], is_probe=True
                ),
            ]
        )

    def extend_hits(rows: pa.Table, matches: pa.Table) -> pa.Table:
        page = _Page(rows)
        starts, fingerprints = page.windows(block_size)
        hit_starts = starts[
            _find_matched_positions(matches, anchor_index.shorten(fingerprints))
        ]
        contains_hit = _coverage_mask(
            np.maximum(hit_starts + block_size - min_words, 0),
            hit_starts + 1,
            len(page.places),
        )
        starts, fingerprints = page.windows(min_words, contains_hit)
        return extension_index.postings(page.number, fingerprints, is_probe=False)

    def remove_page_repeats(rows: pa.Table, matches: pa.Table) -> pa.Table:
        page = _Page(rows)
        starts, fingerprints = page.windows(min_words)
        repeat_starts = starts[_find_matched_positions(matches, fingerprints)]
        return page.without(
            _coverage_mask(repeat_starts, repeat_starts + min_words, len(page.places))
        )

    def group_by_page(rows: DataFrame) -> GroupedData:
        return rows.repartitionById(num_partitions, "page").groupBy("page")

    pages = group_by_page(
        with_columns(
            texts_df,
            page=f"int(pmod(xxhash64(doc_id, text), {get_num_splits(page_bytes)}))",
        )
    )
    hits_df = anchor_index.found_elsewhere(
        pages.applyInArrow(build_anchor_postings, _POSTINGS_SCHEMA)
    )
    repeats_df = extension_index.found_elsewhere(
        pages.cogroup(group_by_page(hits_df)).applyInArrow(
            extend_hits, _POSTINGS_SCHEMA
        )
    )
    return pages.cogroup(group_by_page(repeats_df)).applyInArrow(
        remove_page_repeats, _RESULT_SCHEMA
    )


class _Page:
    """The concatenated words of a page's texts. ``places`` holds each word's position within its own text."""

    def __init__(self, rows: pa.Table):
        self.number = rows["page"][0].as_py()
        self.chunks = [
            (chunk, Words.split(chunk["text"], SPLIT_ON_WHITESPACE))
            for chunk in iter_text_chunks(rows.to_batches())
        ]
        word_counts = np.concatenate([words.counts for _, words in self.chunks])
        self.places = ranges(np.zeros_like(word_counts), word_counts)
        self._words_left = np.repeat(word_counts, word_counts) - self.places
        hashes = np.concatenate(
            [np.zeros(1, np.uint64), *(words.hashes() for _, words in self.chunks)]
        )
        self._sums = np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), ODD_MULTIPLIER))
        )
        self._unwinding = np.cumprod(np.full(len(hashes), _INVERSE_MULTIPLIER))

    def windows(
        self, width: int, start_mask: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and polynomial rolling hash of each window in ``start_mask`` that fits within one text."""
        starts = np.flatnonzero((self._words_left >= width) & start_mask)
        return starts, mix64(
            (self._sums[starts + width] - self._sums[starts]) * self._unwinding[starts]
        )

    def without(self, removal_mask: np.ndarray) -> pa.Table:
        """Return the page's result rows, dropping the words flagged in ``removal_mask``."""
        chunk_masks = np.split(
            removal_mask,
            np.cumsum([len(words.starts) for _, words in self.chunks])[:-1],
        )
        return pa.Table.from_batches(
            [
                _remove_words(*chunk, mask)
                for chunk, mask in zip(self.chunks, chunk_masks)
            ]
        )


def _remove_words(
    chunk: pa.RecordBatch, words: Words, removal_mask: np.ndarray
) -> pa.RecordBatch:
    removed_idx = np.flatnonzero(removal_mask)
    text_idx = words.owners[removed_idx]
    # Adding the text index breaks runs of consecutive word indices at text boundaries.
    run_starts = np.flatnonzero(np.diff(removed_idx + text_idx, prepend=-2) != 1)
    first_word_idx = removed_idx[run_starts]
    lengths = np.diff(run_starts, append=len(removed_idx))
    text_idx = text_idx[run_starts]
    starts = first_word_idx - words.offsets[text_idx]
    span_offsets = np.searchsorted(text_idx, np.arange(chunk.num_rows + 1))

    data, text_offsets = texts_to_buffer(chunk["text"])
    start_bytes = words.starts[first_word_idx]
    end_bytes = (words.starts + words.lengths)[first_word_idx + lengths - 1]
    retained_bytes = data[~_coverage_mask(start_bytes, end_bytes, len(data))]
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(counts_to_offsets(lengths)[span_offsets]),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "text": to_binary_array(
                retained_bytes,
                text_offsets - counts_to_offsets(end_bytes - start_bytes)[span_offsets],
            ).cast(pa.string()),
        }
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking positions in any range. ``starts`` and ``ends`` must be ascending."""
    starts = np.maximum(starts, np.append(0, ends)[:-1])
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [length]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _find_matched_positions(matches: pa.Table, fingerprints: np.ndarray) -> np.ndarray:
    """Return the positions of the fingerprints that appear in ``matches``."""
    matched_fingerprints = np.frombuffer(
        b"".join(matches["fingerprints"].to_pylist()), np.uint64
    )
    return Vocabulary(matched_fingerprints).find(fingerprints)[0]


@dataclass(frozen=True)
class _FingerprintBuckets:
    """A fingerprint index range-partitioned into ``count`` buckets.

    Each fingerprint is shuffled as its offset within the bucket, truncated to fit the dtype ``kind``.
    """

    count: int
    kind: type

    @property
    def span(self) -> np.uint64:
        return np.uint64(min(2**64 // self.count + 1, 2**64 - 1))

    @property
    def dropped_bits(self) -> int:
        return max(0, int(self.span).bit_length() - np.iinfo(self.kind).bits)

    def shorten(self, fingerprints: np.ndarray) -> np.ndarray:
        """Clear the bits that are dropped for the shuffle, so the fingerprints compare equal to returned matches."""
        bucket_offsets = fingerprints - fingerprints // self.span * self.span
        return fingerprints - (bucket_offsets & np.uint64(2**self.dropped_bits - 1))

    def postings(
        self, page_id: int, fingerprints: np.ndarray, is_probe: bool
    ) -> pa.Table:
        """Build one postings row per bucket, keeping one copy of each probe and at most two of each index entry."""
        sorted_hashes = np.sort(fingerprints)
        max_copies = 1 if is_probe else 2
        sorted_hashes = np.concatenate(
            [
                sorted_hashes[:max_copies],
                sorted_hashes[max_copies:][
                    sorted_hashes[max_copies:] != sorted_hashes[:-max_copies]
                ],
            ]
        )
        buckets = sorted_hashes // self.span
        packed = (sorted_hashes - buckets * self.span >> self.dropped_bits).astype(
            self.kind
        )
        starts = np.flatnonzero(np.diff(buckets.view(np.int64), prepend=-1))
        return pa.table(
            {
                "bucket": buckets[starts].astype(np.int32),
                "is_probe": np.full(len(starts), is_probe),
                "page": np.full(len(starts), page_id, np.int32),
                "fingerprints": to_binary_array(
                    packed, packed.itemsize * np.append(starts, len(packed))
                ),
            }
        )

    def found_elsewhere(self, postings: DataFrame) -> DataFrame:
        """Return, per ``page``, the probes found in the index and the entries matched by a probe or another entry.

        A task holds one bucket's index entries in memory. The probes, which far outnumber them, are streamed.
        """

        def probe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, bucket_chunks in groupby(self._unpacked(batches), itemgetter(0)):
                yield from _probe_bucket(bucket_chunks)

        partitioned_df = postings.repartitionById(
            get_shuffle_partitions(postings), "bucket"
        )
        return partitioned_df.sortWithinPartitions("bucket", "is_probe").mapInArrow(
            probe_partition, "page int, fingerprints binary"
        )

    def _unpacked(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
        """Decode postings into chunks of (bucket, is_probe, page ids, fingerprints)."""
        for batch in batches:
            data, offsets = texts_to_buffer(batch["fingerprints"])
            packed = data[: offsets[-1]].view(self.kind)
            offsets = offsets // np.dtype(self.kind).itemsize
            group_keys = zip(
                batch["bucket"].to_pylist(),
                batch["is_probe"].to_pylist(),
                offsets // _PROBE_BATCH_SIZE,
            )
            end = 0
            for (bucket, is_probe, _), rows in groupby(group_keys):
                start, end = end, end + len(list(rows))
                page_ids = np.repeat(
                    batch["page"].to_numpy()[start:end],
                    np.diff(offsets[start : end + 1]),
                )
                bucket_offsets = (
                    packed[offsets[start] : offsets[end]].astype(np.uint64)
                    << self.dropped_bits
                )
                yield bucket, is_probe, page_ids, bucket_offsets + np.uint64(
                    bucket
                ) * self.span


def _probe_bucket(
    chunks: Iterator[tuple[int, bool, np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Yield the matches for one bucket. Its index entries must precede its probes."""
    sides = groupby(chunks, itemgetter(1))
    has_only_probes, entries = next(sides)
    if has_only_probes:
        return
    entry_pages, entry_fingerprints = map(
        np.concatenate, zip(*(chunk[2:] for chunk in entries))
    )
    unique_fingerprints, counts = np.unique(entry_fingerprints, return_counts=True)
    is_hit = counts > 1
    for _, probes in sides:
        index = Vocabulary(unique_fingerprints)
        for _, _, probe_pages, probe_fingerprints in probes:
            match_idx, index_positions = index.find(probe_fingerprints)
            is_hit[index_positions] = True
            yield _to_match_batch(probe_pages[match_idx], probe_fingerprints[match_idx])
    match_idx, _ = Vocabulary(unique_fingerprints[is_hit]).find(entry_fingerprints)
    yield _to_match_batch(entry_pages[match_idx], entry_fingerprints[match_idx])


def _to_match_batch(page_ids: np.ndarray, fingerprints: np.ndarray) -> pa.RecordBatch:
    starts = np.flatnonzero(np.diff(page_ids, prepend=-1))
    return pa.record_batch(
        [
            page_ids[starts],
            to_binary_array(fingerprints, 8 * np.append(starts, len(page_ids))),
        ],
        _MATCHES_SCHEMA,
    )
