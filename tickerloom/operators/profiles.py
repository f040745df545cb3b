"""Feature statistics across all tickers."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.functions.sql import with_columns, literal, to_aliased_columns

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_PAIR = ("variable_a", "variable_b")
_MOMENTS = (
    "rows",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
    "min_a",
    "min_b",
    "max_a",
    "max_b",
)


def compute_quantiles_by_label(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles of each feature's non-null values per label, using mergeable sketches."""
    unpivoted_df = df.unpivot("label", list(features), "feature", "value").filter(
        "value IS NOT NULL"
    )
    probabilities = ", ".join(literal(percentile / 100) for percentile in percentiles)
    quantiles_df = unpivoted_df.groupBy("feature", "label").agg(
        *to_aliased_columns(
            row_count="count(*)",
            quantiles=f"percentile_approx(value, array({probabilities}), {QUANTILE_ACCURACY})",
        )
    )
    stack_args = ", ".join(
        f"{percentile}, row_count, quantiles[{i}]"
        for i, percentile in enumerate(percentiles)
    )
    return quantiles_df.selectExpr(
        "feature",
        "label",
        f"stack({len(percentiles)}, {stack_args}) AS (percent, row_count, quantile_value)",
    )


def compute_correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of variables over the rows where both are non-null.

    MLlib's correlation matrix does not support pairwise null deletion, and hundreds of ``corr`` aggregates update a
    thousand counters per row. Instead, each batch is reduced to its central moments, which Spark then merges. This
    avoids subtracting large sums, so low-variance variables keep their precision. The output has a row for every pair.
    """
    columns = sorted(variables)

    def compute_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        a, b = np.triu_indices(len(columns), 1)
        for batch in batches:
            matrices = _pairwise_moments(
                np.stack([column.to_numpy(zero_copy_only=False) for column in batch])
            )
            pairs = dict(zip(_PAIR, (np.take(columns, a), np.take(columns, b))))
            yield pa.record_batch(
                pairs | {name: matrix[a, b] for name, matrix in zip(_MOMENTS, matrices)}
            )

    schema = ", ".join(
        [
            *(f"{name} string" for name in _PAIR),
            *(f"{name} double" for name in _MOMENTS),
        ]
    )
    batch_moments_df = df.selectExpr(
        *(f"double({name}) AS {name}" for name in columns)
    ).mapInArrow(compute_batch_moments, schema)
    # The batch count grows with the input, so salt and merge in two stages to avoid sending a pair's batches to one task.
    salted_df = with_columns(
        batch_moments_df.filter("rows > 0"), salt="pmod(hash(mean_a, mean_b), 1024)"
    )
    merged_df = _merge_moments(_merge_moments(salted_df, (*_PAIR, "salt")), _PAIR)

    pair_literals = ", ".join(
        f"({literal(a)}, {literal(b)})" for a, b in combinations(columns, 2)
    )
    all_pairs_df = (
        df.sparkSession.sql(f"VALUES {pair_literals}")
        .toDF(*_PAIR)
        .join(merged_df, list(_PAIR), "left")
    )
    coefficient = "try_divide(products, sqrt(squares_a) * sqrt(squares_b))"
    correlation = f"CASE WHEN min_a < max_a AND min_b < max_b THEN {coefficient} END AS correlation"
    return all_pairs_df.selectExpr(
        *_PAIR, "bigint(coalesce(rows, 0)) AS row_count", correlation
    )


def _merge_moments(moments: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge partial moments per group, correcting for the offset of each partial mean from the group mean."""
    group_window = f"OVER (PARTITION BY {', '.join(group_keys)})"
    offsets = {
        f"off_{x}": f"mean_{x} - sum(rows * mean_{x}) {group_window} / sum(rows) {group_window}"
        for x in "ab"
    }
    aggregations = {
        "rows": "sum(rows)",
        "products": "sum(products + rows * off_a * off_b)",
    }
    for x in "ab":
        aggregations[f"mean_{x}"] = f"sum(rows * mean_{x}) / sum(rows)"
        aggregations[f"squares_{x}"] = f"sum(squares_{x} + rows * off_{x} * off_{x})"
        aggregations[f"min_{x}"], aggregations[f"max_{x}"] = (
            f"min(min_{x})",
            f"max(max_{x})",
        )
    return (
        with_columns(moments, **offsets)
        .groupBy(*group_keys)
        .agg(*to_aliased_columns(**aggregations))
    )


def _pairwise_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return ``_MOMENTS`` as square matrices. Entry ``[a, b]`` uses the columns where rows a and b are both non-NaN."""
    valid_mask = ~np.isnan(values)
    counts = valid_mask.astype(float) @ valid_mask.T
    means = np.where(valid_mask, values, 0.0) @ valid_mask.T / np.maximum(counts, 1)
    squares, products, mins, maxs = np.zeros((4, *counts.shape))
    for b, b_mask in enumerate(valid_mask):
        pair_mask = valid_mask & b_mask
        centered = np.where(pair_mask, values - means[:, b, None], 0.0)
        squares[:, b] = np.vecdot(centered, centered)
        products[:, b] = np.vecdot(
            centered, np.nan_to_num(values[b]) - means[b, :, None]
        )
        mins[:, b] = values.min(axis=1, where=pair_mask, initial=np.inf)
        maxs[:, b] = values.max(axis=1, where=pair_mask, initial=-np.inf)
    return (
        counts,
        means,
        means.T,
        squares,
        squares.T,
        products,
        mins,
        mins.T,
        maxs,
        maxs.T,
    )
