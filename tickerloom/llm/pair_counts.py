"""Count id pairs across a corpus with an external merge sort, and aggregate the pair frequencies per row.

1. Each task buffers the pairs of its rows. When the buffer is full, it is sorted into (pair, row, frequency) records
   and spilled as one zstd-compressed sorted run per radix partition, keyed by the low bits of the pair's *major* id.
2. The runs of each radix partition go through a heap-based k-way merge with bounded fan-in, repeated until a single
   run holds the total count of every pair.
3. The merged run is sorted by major id, so each major id's maximum count comes from one contiguous range. The spilled
   records are then looked up in that run and their contributions are aggregated by row.

Each radix partition's runs are salted into sub-partitions (*lanes*), and a task processes one lane at a time. This
avoids skew even when an id occurs in every row. Runs are stored as table rows in the shared folder, not as local files.
"""

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.functions.sql import with_columns, to_aliased_columns
from tickerloom.llm.spread import get_shuffle_partitions
from tickerloom.llm.tables import materialize_table
from tickerloom.llm.words import ranges, find_run_starts

ID_BITS = 20
ROW_BITS = 23
RADIX = 16

# ``counts`` holds compressed frames of a run's pairs and their totals. ``records`` holds, for each pair, the rows that
# contain it (as offsets from ``first_row``) and its frequency in each. Merging reads only ``counts``.
RUN_SCHEMA = pa.schema(
    {
        "radix": pa.int32(),
        "first_row": pa.int64(),
        "counts": pa.list_(pa.binary()),
        "records": pa.list_(pa.binary()),
    }
)

_PAIRS_SCHEMA = pa.schema(
    {
        "major": "int32",
        "minor": "int32",
        "count": "int64",
        "share": "double",
        "is_best": "bool",
    }
)
_PAIRS_PER_FRAME = 2**14

Frame = tuple[np.ndarray, np.ndarray]


def encode_pair_keys(major_ids: np.ndarray, minor_ids: np.ndarray) -> np.ndarray:
    """Encode each pair as a single integer key that sorts by major id first."""
    return major_ids.astype(np.int64) << ID_BITS | minor_ids


def spill(occurrences: np.ndarray, first_row: int) -> pa.RecordBatch:
    """Build one sorted run per radix from a buffer of ``pair << ROW_BITS | row`` values. Sorts the buffer in place."""
    occurrences.sort()
    record_starts = find_run_starts(occurrences)
    records = occurrences[record_starts]
    frequencies = np.diff(record_starts, append=len(occurrences))
    pair_starts = find_run_starts(records >> ROW_BITS)
    pairs = records[pair_starts] >> ROW_BITS
    rows_per_pair = np.diff(pair_starts, append=len(records))
    totals = np.diff(record_starts[pair_starts], append=len(occurrences))
    radixes = (pairs >> ID_BITS) % RADIX

    def build_run(radix: int) -> dict:
        pair_idx = np.flatnonzero(radixes == radix)
        record_idx = ranges(pair_starts[pair_idx], rows_per_pair[pair_idx])
        # Delta-encode the rows. They ascend within a pair, so deltas are small; deltas between pairs wrap around.
        row_deltas = np.diff(records[record_idx], prepend=0) % 2**ROW_BITS
        counts = list(_pack_frames([(pairs[pair_idx], totals[pair_idx])]))
        packed = map(
            _pack, (rows_per_pair[pair_idx], row_deltas, frequencies[record_idx])
        )
        return {
            "radix": radix,
            "first_row": first_row,
            "counts": counts,
            "records": list(packed),
        }

    return pa.RecordBatch.from_pylist(
        list(map(build_run, np.unique(radixes).tolist())), RUN_SCHEMA
    )


class PairCounts:
    """Global pair counts from a materialized table of runs. Runs are merged once, about ``fan_in`` per task."""

    def __init__(self, runs: DataFrame, fan_in: int):
        (max_spills,) = (
            runs.groupBy("radix").count().selectExpr("coalesce(max(count), 1)").first()
        )
        self._lanes = -(-max_spills // fan_in)
        self._runs = with_columns(
            runs, lane=f"int(pmod(xxhash64(first_row), {self._lanes}))"
        )
        merged_df = _merge_lanes(self._runs)
        num_lanes = self._lanes
        while num_lanes > 1:
            merged_df = _merge_lanes(
                with_columns(merged_df, lane=f"int(lane DIV {fan_in})")
            )
            num_lanes = -(-num_lanes // fan_in)
        self._totals = materialize_table(merged_df, "pair_counts")

    def by_row(self) -> DataFrame:
        """Return pair statistics for each ``row`` that has at least one pair.

        ``count_sum`` sums the global counts over the row's pair occurrences. ``n_best`` counts the occurrences whose
        pair is the most frequent for its major id.
        """
        totals_df = self._totals.selectExpr(
            "radix", f"explode(sequence(0, {self._lanes - 1})) AS lane", "counts"
        )
        cogrouped = _group_by_lane(self._runs).cogroup(_group_by_lane(totals_df))
        partial_sums_df = cogrouped.applyInArrow(
            _aggregate_totals_by_row, "row bigint, n_best bigint, count_sum bigint"
        )
        return partial_sums_df.groupBy("row").agg(
            *to_aliased_columns(n_best="sum(n_best)", count_sum="sum(count_sum)")
        )

    def by_pair(self) -> DataFrame:
        """Return the ``count`` of each (``major``, ``minor``) pair.

        ``share`` is the pair's fraction of its major id's total. ``is_best`` flags that id's most frequent pairs.
        """
        return self._totals.select("counts").mapInArrow(
            _list_pairs, from_arrow_schema(_PAIRS_SCHEMA)
        )


def merge_runs(runs: Iterable[Iterable[Frame]]) -> Iterator[Frame]:
    """Merge sorted runs into one, summing the counts of equal pairs. Only one frame per run is unpacked at a time.

    The heap orders frames by their first pair. No later frame has a smaller pair, so all counts below it are final.
    """
    pairs = counts = np.zeros(0, np.int64)
    for next_pairs, next_counts in heapq.merge(*runs, key=lambda frame: frame[0][0]):
        num_final = np.searchsorted(pairs, next_pairs[0])
        yield pairs[:num_final], counts[:num_final]
        pairs = np.append(pairs[num_final:], next_pairs)
        counts = np.append(counts[num_final:], next_counts)
        order = np.argsort(pairs, kind="stable")
        pair_starts = find_run_starts(pairs[order])
        pairs = pairs[order[pair_starts]]
        counts = np.add.reduceat(counts[order], pair_starts)
    yield pairs, counts


def _group_by_lane(runs: DataFrame) -> GroupedData:
    keyed_df = with_columns(runs, cell=f"lane * {RADIX} + radix")
    return keyed_df.repartitionById(get_shuffle_partitions(runs), "cell").groupBy(
        "cell"
    )


def _merge_lanes(runs: DataFrame) -> DataFrame:
    def merge_lane(lane: pa.Table) -> pa.Table:
        frames = list(
            _pack_frames(merge_runs(map(_unpack_frames, lane["counts"].to_pylist())))
        )
        return (
            lane.select(["radix", "lane"])
            .slice(0, 1)
            .append_column("counts", pa.array([frames]))
        )

    lanes = _group_by_lane(runs.select("radix", "lane", "counts"))
    return lanes.applyInArrow(merge_lane, "radix int, lane int, counts array<binary>")


def _aggregate_totals_by_row(runs: pa.Table, totals: pa.Table) -> pa.Table:
    partial_sums = [np.zeros((3, 0), np.int64)]
    pairs, counts = _unpack_run(totals["counts"][0].as_py())
    is_best = counts == _reduce_by_major(np.maximum, pairs, counts)
    for first_row, frames, records in zip(
        runs["first_row"].to_pylist(), runs["counts"], runs["records"]
    ):
        pair_idx = np.searchsorted(pairs, _unpack_run(frames.as_py())[0])
        rows_per_pair, row_deltas, frequencies = map(_unpack, records.as_py())
        row_offsets = np.cumsum(row_deltas) & 2**ROW_BITS - 1
        sums = np.zeros((2, row_offsets.max() + 1), np.int64)
        for row_sums, pair_values in zip(sums, (is_best, counts)):
            np.add.at(
                row_sums,
                row_offsets,
                frequencies * np.repeat(pair_values[pair_idx], rows_per_pair),
            )
        nonzero_rows = np.flatnonzero(sums[1])
        partial_sums.append(
            np.vstack([first_row + nonzero_rows, sums[:, nonzero_rows]])
        )
    return pa.table(list(np.hstack(partial_sums)), names=["row", "n_best", "count_sum"])


def _list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pairs, counts in map(_unpack_run, batch["counts"].to_pylist()):
            major_total, major_max = (
                _reduce_by_major(reducer, pairs, counts)
                for reducer in (np.add, np.maximum)
            )
            yield pa.record_batch(
                [
                    *np.divmod(pairs, 2**ID_BITS),
                    counts,
                    counts / major_total,
                    counts == major_max,
                ],
                _PAIRS_SCHEMA,
            )


def _reduce_by_major(
    reducer: np.ufunc, pairs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Reduce the counts by major id and return the group's result for each pair. ``pairs`` must be sorted."""
    major_starts = find_run_starts(pairs >> ID_BITS)
    return np.repeat(
        reducer.reduceat(counts, major_starts), np.diff(major_starts, append=len(pairs))
    )


def _pack_frames(frames: Iterable[Frame]) -> Iterator[bytes]:
    for pairs, counts in frames:
        for start in range(0, len(pairs), _PAIRS_PER_FRAME):
            frame_slice = slice(start, start + _PAIRS_PER_FRAME)
            yield _pack(
                np.append(np.diff(pairs[frame_slice], prepend=0), counts[frame_slice])
            )


def _unpack_frames(packed: list[bytes]) -> Iterator[Frame]:
    for frame in packed:
        pair_deltas, counts = _unpack(frame).reshape(2, -1)
        yield np.cumsum(pair_deltas), counts


def _unpack_run(packed: list[bytes]) -> Frame:
    pairs, counts = zip(*_unpack_frames(packed))
    return np.concatenate(pairs), np.concatenate(counts)


def _pack(numbers: np.ndarray) -> bytes:
    """Encode non-negative integers at the minimum byte width, split them into byte planes and compress with zstd."""
    width = max(1, -(-int(numbers.max()).bit_length() // 8))
    planes = (
        numbers.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width].T
    )
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(planes).ravel().data, 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return sum(
        plane.astype(np.int64) << 8 * byte_idx for byte_idx, plane in enumerate(planes)
    )
