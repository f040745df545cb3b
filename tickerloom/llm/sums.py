"""Element-wise summation of fixed-size NumPy arrays across partitions."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SLICE_SIZE = 2**14
_SLICE_SCHEMA = "start bigint, numbers binary"


def sum_partition_arrays(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
) -> np.ndarray:
    """Sum one array per partition. Each starts as zeros and ``accumulate`` adds the partition's batches in place.

    The arrays are split into slices, which are shuffled and summed incrementally. Regardless of the partition count,
    no task holds more than one array and only one is collected to the driver.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        accumulate(total, batches)
        yield _slices_to_batch(
            (start, total.ravel()[start : start + _SLICE_SIZE])
            for start in range(0, total.size, _SLICE_SIZE)
        )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for start, values in _iter_slices(batches):
            sums[start] = sums[start] + values
        yield _slices_to_batch(sums.items())

    slices = (
        df.mapInArrow(aggregate_partition, _SLICE_SCHEMA)
        .repartition("start")
        .mapInArrow(sum_slices, _SLICE_SCHEMA)
    )
    result = np.zeros(shape)
    for start, values in _iter_slices(slices.toArrow().to_batches()):
        result.ravel()[start : start + _SLICE_SIZE] = values
    return result


def _slices_to_batch(slices: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    rows = [
        {"start": start, "numbers": values.tobytes()}
        for start, values in slices
        if values.any()
    ]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"start": pa.int64(), "numbers": pa.binary()})
    )


def _iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, values in zip(batch["start"], batch["numbers"]):
            yield start.as_py(), np.frombuffer(values.as_buffer())
