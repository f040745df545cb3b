"""Transform raw investor flows with string dates into scaled measures per ticker and session."""

from pyspark.sql import DataFrame

from tickerloom.columns import FLOW_MEASURES, FLOW_RECENCY_COLUMNS, TICKER_DATE_KEYS
from tickerloom.functions.dates import matches_date_format, parse_date
from tickerloom.functions.sql import with_columns
from tickerloom.operators.calendars import Sessions
from tickerloom.operators.deliveries import get_latest_records, without_nan
from tickerloom.operators.series import align_to_sessions, standardize


def dated_flows(raw_flows: DataFrame) -> DataFrame:
    """Return the records with a valid date string, casting ``date`` to a date."""
    # Check the format separately from the cast, so downstream date filters do not repeat the pattern match.
    return with_columns(
        raw_flows.filter(matches_date_format("date")), date="try_cast(date AS date)"
    ).filter("date IS NOT NULL")


def find_invalid_date_flows(raw_flows: DataFrame) -> DataFrame:
    """Return the records with a missing or invalid date, keeping the original string and adding a ``reason``."""
    rejected_df = raw_flows.filter(f"{parse_date('date')} IS NULL")
    return with_columns(
        rejected_df, reason="IF(date IS NULL, 'missing date', 'invalid date')"
    )


def get_latest_flows(flows: DataFrame) -> DataFrame:
    """Return the latest record for each ticker and date, replacing NaN and infinities with null."""
    return without_nan(
        get_latest_records(flows, TICKER_DATE_KEYS, FLOW_RECENCY_COLUMNS)
    )


def scale_flows(flows: DataFrame, sessions: Sessions) -> DataFrame:
    """Z-score each measure per ticker, then filter to sessions. The mean and stddev include non-trading days."""
    return standardize(flows, FLOW_MEASURES).filter(sessions.includes())


def align_flows(flows: DataFrame, sessions: Sessions) -> DataFrame:
    """Scale and gap-fill the latest flows in the study range, returning one row per ticker and session."""
    return align_to_sessions(scale_flows(flows, sessions), sessions, FLOW_MEASURES)
