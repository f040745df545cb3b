"""Generic transformations for daily time series tables with one row per series and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerloom.functions.sql import with_columns
from tickerloom.functions.windows import (
    BY_TICKER,
    lead,
    forward_filled,
    gap_filled,
    lag,
    rank_from_end,
    zscore,
)
from tickerloom.operators.calendars import Sessions

# Inclusive session ranges for each split, counted from the end of the series, where the latest session is 1.
PERIODS = {"train": (96, 275), "evaluation": (66, 95), "test": (36, 65)}


def align_to_sessions(
    df: DataFrame,
    sessions: Sessions,
    columns: Sequence[str],
    series_keys: Sequence[str] = BY_TICKER,
    *,
    backward: bool = True,
) -> DataFrame:
    """Resample each series to one row per session, forward-filling each column.

    Every date in ``df`` must be a session. If ``backward`` is true, leading gaps are filled with the column's first
    non-null value. Otherwise, each series starts at its first observation and there is no look-ahead.

    Input rows are filled first, then each is exploded over the sessions up to the next observation. This avoids
    building and joining a cross product of series and sessions.
    """
    fill_fn = gap_filled if backward else forward_filled
    numbered_df = with_columns(df, session=sessions.number_of("date"))
    range_start = (
        f"IF({lag('session', series_keys)} IS NULL, 0, session)"
        if backward
        else "session"
    )
    ranges_df = numbered_df.selectExpr(
        *series_keys,
        *(f"{fill_fn(column, series_keys)} AS {column}" for column in columns),
        f"{range_start} AS first_covered",
        f"coalesce({lead('session', series_keys)}, {len(sessions)}) - 1 AS last_covered",
    )
    exploded_df = ranges_df.selectExpr(
        "*", "explode(sequence(first_covered, last_covered)) AS session"
    )
    return exploded_df.selectExpr(
        *series_keys, f"{sessions.date_of('session')} AS date", *columns
    )


def fill_gaps(
    df: DataFrame, columns: Sequence[str], series_keys: Sequence[str] = BY_TICKER
) -> DataFrame:
    """Forward-fill nulls in each column, then backward-fill any leading nulls."""
    return with_columns(
        df, **{column: gap_filled(column, series_keys) for column in columns}
    )


def standardize(
    df: DataFrame, columns: Sequence[str], series_keys: Sequence[str] = BY_TICKER
) -> DataFrame:
    """Replace each column with its z-score over the whole series."""
    return with_columns(
        df, **{column: zscore(column, series_keys) for column in columns}
    )


def with_sessions_from_end(
    df: DataFrame, series_keys: Sequence[str] = BY_TICKER
) -> DataFrame:
    """Add ``sessions_from_end``, which is 1 on the latest row of each series."""
    return with_columns(df, sessions_from_end=rank_from_end(series_keys))


def keep_last_sessions(
    df: DataFrame, num_sessions: int, series_keys: Sequence[str] = BY_TICKER
) -> DataFrame:
    """Return the last ``num_sessions`` rows of each series."""
    return (
        with_sessions_from_end(df, series_keys)
        .filter(f"sessions_from_end <= {int(num_sessions)}")
        .drop("sessions_from_end")
    )


def drop_last_sessions(
    df: DataFrame, num_sessions: int, series_keys: Sequence[str] = BY_TICKER
) -> DataFrame:
    """Drop the last ``num_sessions`` rows of each series."""
    return (
        with_sessions_from_end(df, series_keys)
        .filter(f"sessions_from_end > {int(num_sessions)}")
        .drop("sessions_from_end")
    )


def split_by_time(df: DataFrame, series_keys: Sequence[str] = BY_TICKER) -> DataFrame:
    """Add ``sessions_from_end`` and ``split``: the row's period in ``PERIODS``, or 'unused'."""
    cases = (
        f"WHEN sessions_from_end BETWEEN {low} AND {high} THEN '{name}'"
        for name, (low, high) in PERIODS.items()
    )
    return with_columns(
        with_sessions_from_end(df, series_keys),
        split=f"CASE {' '.join(cases)} ELSE 'unused' END",
    )


def require_unique_dates(
    df: DataFrame, series_keys: Sequence[str] = BY_TICKER
) -> DataFrame:
    """Return the same rows with a lazy assertion that no series has duplicate dates. No extra scan is needed."""
    error_message = (
        f"concat_ws(' ', 'more than one row for', {', '.join(series_keys)}, 'on', date)"
    )
    flagged_df = with_columns(df, is_repeat=f"date <=> {lag('date', series_keys)}")
    return flagged_df.filter(
        f"assert_true(NOT is_repeat, {error_message}) IS NULL"
    ).drop("is_repeat")
