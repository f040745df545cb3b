"""Deduplicate and gap-fill raw price bars to produce one bar per ticker and session."""

from pyspark.sql import DataFrame

from tickerloom.columns import (
    ALIGNED_BAR_COLUMNS,
    BAR_MEASURES,
    BAR_RECENCY_COLUMNS,
    TICKER_DATE_KEYS,
)
from tickerloom.functions.dates import to_jalali
from tickerloom.functions.sql import with_columns
from tickerloom.operators.calendars import Sessions
from tickerloom.operators.deliveries import get_latest_records, without_nan
from tickerloom.operators.series import align_to_sessions


def find_undated_records(log_df: DataFrame) -> DataFrame:
    """Return records with a null date, tagged with a rejection ``reason``."""
    return with_columns(log_df.filter("date IS NULL"), reason="'missing date'")


def current_bars(log_df: DataFrame) -> DataFrame:
    """Return the latest record per ticker and date, replacing NaN and infinities with null."""
    return without_nan(
        get_latest_records(
            log_df.filter("date IS NOT NULL"), TICKER_DATE_KEYS, BAR_RECENCY_COLUMNS
        )
    )


def align_bars(bars_df: DataFrame, sessions: Sessions) -> DataFrame:
    """Gap-fill to one bar per ticker and session. The input bars must be deduplicated and fall on sessions."""
    aligned_df = align_to_sessions(
        with_columns(bars_df, bar_date="date"), sessions, (*BAR_MEASURES, "bar_date")
    )
    return add_session_metadata(aligned_df).selectExpr(*ALIGNED_BAR_COLUMNS)


def add_session_metadata(aligned_df: DataFrame) -> DataFrame:
    """Add the session's Jalali date, and replace ``bar_date`` with an ``is_filled`` flag for gap-filled bars."""
    return with_columns(
        aligned_df, j_date=to_jalali("date"), is_filled="bar_date != date"
    ).drop("bar_date")
