"""Fourier smoothing of close prices. Spark has no FFT, so an Arrow UDF applies NumPy's to one array per ticker."""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import TICKER_DATE_KEYS
from tickerloom.functions.sql import to_aliased_columns


def low_pass(values: np.ndarray, num_terms: int) -> np.ndarray:
    """Reconstruct a series, or each row of a matrix, from its first ``num_terms`` Fourier coefficients.

    Only the real part is returned. The filter is one-sided: negative frequencies are also dropped, which halves the
    amplitude of a long series.
    """
    length = values.shape[-1]
    baseline = values[..., :1]
    if length <= num_terms:
        return values
    # Subtract the first value before the transform, so a constant series is reconstructed exactly.
    return (
        np.fft.ifft(np.fft.fft(values - baseline)[..., :num_terms], n=length).real
        + baseline
    )


def low_pass_column(array_column: Column | str, num_terms: int) -> Column:
    """Apply ``low_pass`` to an array column. A null propagates to every value that depends on it."""

    @F.arrow_udf("array<double>")
    def fourier_low_pass(arrays: pa.Array) -> pa.Array:
        values = arrays.flatten().to_numpy(zero_copy_only=False)
        lengths = arrays.value_lengths().to_numpy()
        offsets = np.append(0, np.cumsum(lengths))
        results = np.empty(len(values))
        # Batch consecutive arrays of equal length. Aligned series all have the same length, so they need one call.
        for start, end in pairwise(
            np.flatnonzero(np.diff(lengths, prepend=-1, append=-1))
        ):
            batch_slice = slice(offsets[start], offsets[end])
            results[batch_slice] = low_pass(
                values[batch_slice].reshape(end - start, lengths[start]), num_terms
            ).ravel()
        return pa.ListArray.from_arrays(offsets, pa.array(results, from_pandas=True))

    return fourier_low_pass(array_column)


def collect_smoothed_series(df: DataFrame, cutoffs: Mapping[str, int]) -> DataFrame:
    """Collect each ticker's rows into a date-sorted ``days`` array, and add a smoothed close array per named cutoff."""
    value_columns = [column for column in df.columns if column not in TICKER_DATE_KEYS]
    series_df = df.groupBy("ticker").agg(
        *to_aliased_columns(
            days=f"sort_array(collect_list(struct(date, {', '.join(value_columns)})))"
        )
    )
    return series_df.withColumns(
        {
            name: low_pass_column("days.close", num_terms)
            for name, num_terms in cutoffs.items()
        }
    )


def smooth_closes(df: DataFrame, cutoffs: Mapping[str, int]) -> DataFrame:
    """For each named cutoff, add the smoothed ``close`` as ``<name>`` and its forward difference as ``<name>_change``.

    Each ticker's rows are collected into an array and exploded again inside the JVM, which needs no shuffle after a
    window partitioned by ticker. Only close prices are sent to Python, and cutoffs with unused columns are pruned.
    Make this the last per-ticker step, since Spark loses partitioning information after a Python UDF.
    """
    exploded_df = collect_smoothed_series(df, cutoffs).selectExpr(
        "ticker", *cutoffs, "posexplode(days) AS (place, day)"
    )
    smoothed_exprs = (f"{name}[place] AS {name}" for name in cutoffs)
    change_exprs = (
        f"get({name}, place + 1) - {name}[place] AS {name}_change" for name in cutoffs
    )
    return exploded_df.selectExpr("ticker", "day.*", *smoothed_exprs, *change_exprs)
