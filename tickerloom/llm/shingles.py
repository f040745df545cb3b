"""Represent documents as sets of word shingles, globally ordered by ascending frequency.

A shingle that occurs in only one set cannot contribute to an overlap, so it is dropped and counts only towards the
set size. Shingles that occur in exactly the same sets are merged into one weighted *bundle*. This reduces a pair of
near-duplicates to a few bundles each while preserving all overlaps.

Building the inverted index takes one shuffle of packed hashes. *Hot* (high-frequency) shingles, detected in a first
pass, are salted in that shuffle and each form their own bundle. The choice of hot shingles does not affect overlaps.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.sql import to_aliased_columns
from tickerloom.llm.spread import get_shuffle_partitions
from tickerloom.llm.tables import materialize_table
from tickerloom.llm.words import (
    SPLIT_ON_WHITESPACE,
    ODD_MULTIPLIER,
    Vocabulary,
    Words,
    mix64,
    counts_to_offsets,
    ranges,
    find_run_starts,
    iter_text_chunks,
)

# A bundle key is a frequency level followed by 57 hash bits. Hot shingles use the highest level.
_HASH_BITS = 57
_HOT_LEVEL = 63
FIRST_HOT_KEY = _HOT_LEVEL << _HASH_BITS

_MAX_HOT_SHINGLES = 2**20
# Set ids are repeated in every bucket they appear in, so buckets are as large as comfortably fits in a Python worker.
_POSTINGS_PER_BUCKET = 3 * 2**20
_CHUNK_BYTES = 2**21


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-empty text under ``width`` words is one shingle."""
    words = Words.split(pc.ascii_lower(texts), SPLIT_ON_WHITESPACE)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    padded = np.zeros(words.offsets[-1] + width * (len(texts) + 1), np.uint64)
    padded[ranges(starts, words.counts)] = words.hashes()
    rolling_hashes = padded[:-width].copy()
    for offset in range(1, width):
        rolling_hashes *= ODD_MULTIPLIER
        rolling_hashes += padded[offset : offset - width]
    hashes = mix64(rolling_hashes)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _deduplicate_sorted(hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def compute_set_statistics(
    texts: DataFrame, width: int, min_hot_frequency: int
) -> tuple[DataFrame, Vocabulary]:
    """Return each row's ``doc_id``, ``n_shingles`` and ``set_id`` (a hash of its set), along with the hot shingles.

    A shingle is hot if its count is at least ``min_hot_frequency``. Counts include only chunks in which several texts
    contain the shingle. This approximation is cheap and still finds any shingle in a significant share of the corpus.
    """

    def compute_chunk_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            sets = compute_shingle_sets(chunk["text"], width)
            shingles, frequencies = np.unique(np.concatenate(sets), return_counts=True)
            counts = pa.StructArray.from_arrays(
                [shingles.view(np.int64), frequencies], ["shingle", "times"]
            )
            common = counts.filter(frequencies > 2)
            common_column = pa.ListArray.from_arrays(
                [0] + [len(common)] * len(sets), common
            )
            summary = {
                "n_shingles": list(map(len, sets)),
                "set_id": list(map(_compute_set_id, sets)),
                "common": common_column,
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"]} | summary)

    schema = "doc_id bigint, n_shingles bigint, set_id bigint, common array<struct<shingle: bigint, times: bigint>>"
    set_stats = materialize_table(
        texts.mapInArrow(compute_chunk_stats, schema), "set_sizes"
    )
    shingle_counts = (
        set_stats.selectExpr("inline(common)")
        .groupBy("shingle")
        .agg(*to_aliased_columns(times="sum(times)"))
    )
    hot_shingles = (
        shingle_counts.filter(F.col("times") >= min_hot_frequency)
        .orderBy(F.desc("times"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
    )
    return set_stats.drop("common"), Vocabulary(
        hot_shingles.toArrow()["shingle"].to_numpy().view(np.uint64)
    )


def find_shared_bundles(
    texts: DataFrame, width: int, hot_shingles: Vocabulary, n_postings: int
) -> DataFrame:
    """Return ``set_id``, ``key``, ``weight`` and ``anchor`` for each distinct set and bundle, partitioned by set.

    All sets containing a bundle share its anchor: their minimum set id, or the bundle key for a hot shingle.
    """
    n_partitions = get_shuffle_partitions(texts)
    n_buckets = n_partitions * (1 + n_postings // (n_partitions * _POSTINGS_PER_BUCKET))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_ids = set()
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            sets = {
                _compute_set_id(shingles): shingles
                for shingles in compute_shingle_sets(chunk["text"], width)
            }
            if new_ids := list(sets.keys() - seen_ids):
                seen_ids.update(new_ids)
                shingles = [sets[set_id] for set_id in new_ids]
                yield _pack_postings_by_bucket(
                    np.concatenate(shingles),
                    np.repeat(new_ids, list(map(len, shingles))),
                    hot_shingles,
                    n_buckets,
                )

    def build_bucket_bundles(bucket: pa.Table) -> pa.Table:
        shingles = _unpacked(bucket["shingles"])
        deltas = _unpacked(bucket["steps"])
        return _build_bundles(
            shingles.view(np.uint64),
            _delta_decode(deltas, bucket["count"].to_numpy()),
            hot_shingles,
        )

    postings = texts.select("text").mapInArrow(
        emit_postings, "bucket int, count bigint, shingles binary, steps binary"
    )
    # Partition by id because hash partitioning so few buckets would cause heavy skew.
    by_bucket = postings.repartitionById(n_partitions, "bucket").groupBy("bucket")
    partial_bundles = by_bucket.applyInArrow(
        build_bucket_bundles, "set_id bigint, key bigint, weight bigint, anchor bigint"
    )
    return (
        partial_bundles.repartition("set_id")
        .groupBy("set_id", "key")
        .agg(*to_aliased_columns(weight="sum(weight)", anchor="min(anchor)"))
    )


def _deduplicate_sorted(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    is_duplicate = hashes[1:] == hashes[:-1]
    return (
        np.delete(hashes, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else hashes
    )


def _compute_set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles) - 2**63


def _pack_postings_by_bucket(
    shingles: np.ndarray, set_ids: np.ndarray, hot_shingles: Vocabulary, n_buckets: int
) -> pa.RecordBatch:
    """Pack postings into one row per bucket. Set ids are delta-encoded, so most stored values are zero."""
    salted, (hot_indices, _) = shingles.copy(), hot_shingles.find(shingles)
    salted[hot_indices] += set_ids[hot_indices].view(np.uint64)
    bucket_ids = (salted % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    set_ids = set_ids[order]
    deltas = np.diff(set_ids, prepend=0)
    offsets = np.append(starts, len(order))
    deltas[starts] = set_ids[starts]

    def to_binary_array(values: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer((8 * offsets).astype(np.int32)),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    columns = {
        "bucket": bucket_ids[order[starts]].astype(np.int32),
        "count": np.diff(offsets),
    }
    return pa.record_batch(
        columns
        | {
            "shingles": to_binary_array(shingles[order]),
            "steps": to_binary_array(deltas),
        }
    )


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.frombuffer(row.as_buffer(), np.int64) for row in column])


def _delta_decode(deltas: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode delta-encoded set ids in place. The encoding restarts from zero in each row."""
    starts = counts_to_offsets(counts)[:-1]
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
    return np.cumsum(deltas, out=deltas)


def _build_bundles(
    shingles: np.ndarray, set_ids: np.ndarray, hot_shingles: Vocabulary
) -> pa.Table:
    """Build the bundles for one bucket. Bundles are keyed by a hash of their set ids, so keys match across buckets."""
    sorted_shingles = np.sort(shingles)
    shared_indices, _ = Vocabulary(
        np.concatenate(
            [
                sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]],
                hot_shingles.hashes,
            ]
        )
    ).find(shingles)
    shared_indices = shared_indices[
        np.lexsort((set_ids[shared_indices], shingles[shared_indices]))
    ]
    shared_indices = shared_indices[
        find_run_starts(shingles[shared_indices], set_ids[shared_indices])
    ]
    shingles = shingles[shared_indices]
    set_ids = set_ids[shared_indices]

    starts = find_run_starts(shingles)
    frequencies = np.diff(starts, append=len(shingles))
    anchors = set_ids[starts]
    bundle_hashes = np.add.reduceat(mix64(set_ids.view(np.uint64)), starts)
    levels = np.minimum(2 * np.log2(frequencies), _HOT_LEVEL - 1).astype(np.int64)
    hot_indices, _ = hot_shingles.find(shingles[starts])
    bundle_hashes[hot_indices], levels[hot_indices] = (
        shingles[starts[hot_indices]],
        _HOT_LEVEL,
    )
    keys = levels << _HASH_BITS | (bundle_hashes >> 64 - _HASH_BITS).view(np.int64)
    anchors[hot_indices] = keys[hot_indices]

    postings = pa.table(
        {
            "set_id": set_ids,
            "key": np.repeat(keys, frequencies),
            "anchor": np.repeat(anchors, frequencies),
        }
    )
    postings = postings.filter(
        np.repeat((frequencies > 1) | (levels == _HOT_LEVEL), frequencies)
    )
    bundles = postings.group_by(postings.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return bundles.rename_columns({"count_all": "weight"}).select(
        ["set_id", "key", "weight", "anchor"]
    )
