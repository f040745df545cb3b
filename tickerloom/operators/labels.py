"""Direction labels: 1 where a series is about to rise, else 0. Ties and missing future values give 0, never null."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from tickerloom.columns import TICKER_DATE_KEYS
from tickerloom.functions.numbers import direction, snap_to_zero
from tickerloom.functions.sql import with_columns, literal, to_aliased_columns, struct
from tickerloom.functions.windows import (
    BY_TICKER,
    centered_average,
    lead,
    forward_difference,
    forward_sum,
)
from tickerloom.operators.fourier import smooth_closes, collect_smoothed_series
from tickerloom.settings import LabelMethod

STOCK_AVERAGE_WIDTH = 7
INDEX_AVERAGE_WIDTH = 11
RETURN_HORIZON = 5

# Gap filling makes exact ties common. Differences below these tolerances are floating-point noise, not increases.
PRICE_TOLERANCE = 1e-6
RETURN_TOLERANCE = 1e-12

METHOD_COLUMNS = {method: f"label_{method.name.lower()}" for method in LabelMethod}


def by_next_return(
    rated: DataFrame, name: str = "label", series: Sequence[str] = BY_TICKER
) -> DataFrame:
    """Label by the sign of ``next_rate``, the next row's ``earning_rate``."""
    next_rate_df = with_columns(rated, next_rate=lead("earning_rate", series))
    return with_columns(next_rate_df, **{name: direction("next_rate")})


def by_moving_average(
    bars: DataFrame,
    name: str = "label",
    width: int = STOCK_AVERAGE_WIDTH,
    series: Sequence[str] = BY_TICKER,
) -> DataFrame:
    """Label by whether the centered moving average of ``close`` rises on the next row."""
    averaged_df = with_columns(bars, average=centered_average("close", width, series))
    return with_columns(
        averaged_df,
        **{name: direction(forward_difference("average", series), PRICE_TOLERANCE)},
    ).drop("average")


def by_forward_return(
    rated: DataFrame, name: str = "label", series: Sequence[str] = BY_TICKER
) -> DataFrame:
    """Label by the sign of ``roc``, the sum of ``earning_rate`` over the current row and the next five."""
    roc_df = with_columns(
        rated, roc=forward_sum("earning_rate", RETURN_HORIZON, series)
    )
    return with_columns(
        roc_df,
        roc=snap_to_zero("roc", RETURN_TOLERANCE),
        **{name: direction("roc", RETURN_TOLERANCE)},
    )


def label_by_fourier(bars: DataFrame, cutoffs: Mapping[str, int]) -> DataFrame:
    """For each named cutoff, add the smoothed close as ``<name>_smooth`` and label whether it rises on the next row."""
    smoothed_df = smooth_closes(
        bars, {f"{name}_smooth": num_terms for name, num_terms in cutoffs.items()}
    )
    labelled_df = with_columns(
        smoothed_df,
        **{
            name: direction(f"{name}_smooth_change", PRICE_TOLERANCE)
            for name in cutoffs
        },
    )
    return labelled_df.drop(*(f"{name}_smooth_change" for name in cutoffs))


def label_by_all_methods(rated: DataFrame, fourier_terms: int) -> DataFrame:
    """Return ticker, date, open and close with the labels from all four methods, named as in ``METHOD_COLUMNS``."""
    next_return, moving_average, forward_return, fourier = METHOD_COLUMNS.values()
    labelled_df = by_forward_return(
        by_next_return(by_moving_average(rated, moving_average), next_return),
        forward_return,
    )
    projected_df = labelled_df.select(
        *TICKER_DATE_KEYS, "open", "close", next_return, moving_average, forward_return
    )
    return label_by_fourier(projected_df, {fourier: fourier_terms}).drop(
        f"{fourier}_smooth"
    )


def with_meta_label(df: DataFrame) -> DataFrame:
    """Add ``meta_label``: 1 for true positives, where both ``signal`` and ``label`` are 1, else 0."""
    return with_columns(df, meta_label="IF(signal = 1 AND label = 1, 1, 0)")


def compute_method_agreement(labelled_df: DataFrame) -> DataFrame:
    """Compute up-label counts and the agreement rate per ticker and method pair from ``label_by_all_methods`` output."""
    method_pairs = list(combinations(map(int, LabelMethod), 2))
    counts_df = labelled_df.groupBy("ticker").agg(
        *to_aliased_columns(
            sessions="count(*)",
            **{
                f"up_{int(method)}": f"sum({column})"
                for method, column in METHOD_COLUMNS.items()
            },
            **{
                f"up_{a}_{b}": f"sum({METHOD_COLUMNS[a]} * {METHOD_COLUMNS[b]})"
                for a, b in method_pairs
            },
        )
    )
    stack_args = ", ".join(
        f"{a}, {b}, sessions, up_{a}, up_{b}, up_{a}_{b}" for a, b in method_pairs
    )
    pair_counts_df = counts_df.selectExpr(
        "ticker",
        f"stack({len(method_pairs)}, {stack_args}) AS (method_a, method_b, sessions, up_a, up_b, both_up)",
    )
    return with_columns(
        pair_counts_df, agreement="(sessions - up_a - up_b + 2 * both_up) / sessions"
    )


def sweep_smoothing_params(
    bars: DataFrame, widths: Sequence[int], cutoffs: Sequence[int]
) -> DataFrame:
    """Compute the up-label count, label change count and longest run per ticker and smoother setting.

    All metrics come from one label array per setting, so bars already partitioned by ticker are not shuffled.
    """
    labelled_df = bars.select(*TICKER_DATE_KEYS, "close")
    for width in widths:
        labelled_df = by_moving_average(labelled_df, f"average_{width}", width)
    series_df = collect_smoothed_series(
        labelled_df, {f"fourier_{num_terms}": num_terms for num_terms in cutoffs}
    )

    label_exprs = {
        ("moving_average", width): f"days.average_{width}" for width in widths
    }
    label_exprs |= {
        ("fourier", num_terms): _next_directions_sql(f"fourier_{num_terms}")
        for num_terms in cutoffs
    }
    setting_structs = (
        struct(
            smoother=literal(smoother),
            setting=literal(setting),
            digits=f"array_join({label_expr}, '')",
        )
        for (smoother, setting), label_expr in label_exprs.items()
    )
    label_strings_df = series_df.selectExpr(
        "ticker", f"inline(array({', '.join(setting_structs)}))"
    )
    metrics = to_aliased_columns(
        ups="bigint(length(replace(digits, '0')))",
        flips="size(runs) - 1L",
        longest_run="bigint(array_max(transform(runs, run -> length(run))))",
    )
    runs_df = with_columns(
        label_strings_df, runs="regexp_extract_all(digits, '0+|1+', 0)"
    )
    return runs_df.select("ticker", "smoother", "setting", *metrics)


def _next_directions_sql(prices: str) -> str:
    """Build SQL for the direction of change from each array element to the next."""
    direction_expr = direction("later - now", PRICE_TOLERANCE)
    return f"zip_with({prices}, slice({prices}, 2, size({prices})), (now, later) -> {direction_expr})"
