"""The primary model's prediction matrices: one signal array per universe and day, matched to tickers by position."""

from datetime import datetime

from pyspark.sql import DataFrame

from tickerloom.columns import PREDICTION_RECENCY_COLUMNS
from tickerloom.functions.sql import with_columns
from tickerloom.operators.calendars import Sessions
from tickerloom.operators.deliveries import get_latest_records
from tickerloom.operators.skew import salted_left_join

LIST_DAY = ("universe_id", "day_idx")


def matrices_to_log_records(
    matrices: DataFrame, sessions: Sessions, produced_at: datetime
) -> DataFrame:
    """Convert one row of ``signals`` per universe and day to the schema of the prediction landing log.

    IDs are sequential by universe and day, falling back to a hash if a large universe ID would cause an overflow.
    """
    sequential_id = f"try_add(try_multiply(universe_id, {len(sessions)}), day_idx)"
    return matrices.selectExpr(
        f"coalesce({sequential_id}, xxhash64(universe_id, day_idx)) AS prediction_id",
        *LIST_DAY,
        "signals",
        f"TIMESTAMP_NTZ '{produced_at}' AS produced_at",
    )


def with_rejection_reason(
    predictions: DataFrame, universe_sizes: DataFrame, sessions: Sessions
) -> DataFrame:
    """Validate records against their universe and the scored days, adding a ``reason`` that is null if valid.

    Also supports streaming DataFrames.
    """
    reason = f"""CASE
        WHEN members IS NULL THEN 'unknown list'
        WHEN members = 0 THEN 'empty list'
        WHEN day_idx < 0 OR day_idx >= {len(sessions)} THEN 'day out of range'
        WHEN signals IS NULL THEN 'missing signals'
        WHEN size(signals) != members THEN 'wrong number of signals'
    END"""
    return with_columns(
        salted_left_join(predictions, universe_sizes, "universe_id", "prediction_id"),
        reason=reason,
    ).drop("members")


def find_invalid_predictions(
    raw_predictions: DataFrame, universe_sizes: DataFrame, sessions: Sessions
) -> DataFrame:
    """Return the distinct records that are invalid for their universe or the scored days, with a ``reason``."""
    return with_rejection_reason(
        raw_predictions.distinct(), universe_sizes, sessions
    ).filter("reason IS NOT NULL")


def get_latest_predictions(
    raw_predictions: DataFrame, universe_sizes: DataFrame, sessions: Sessions
) -> DataFrame:
    """Return the latest valid record for each universe and day.

    Rows with the same universe, day and array length are either all valid or all invalid. Deduplicating on those keys
    first leaves few rows to join, even for a frequently rescored universe. The salted join also distributes the days
    of a very large universe across several tasks for the downstream explode.
    """
    deduplicated_df = get_latest_records(
        with_columns(raw_predictions, width="array_size(signals)"),
        (*LIST_DAY, "width"),
        PREDICTION_RECENCY_COLUMNS,
    )
    return (
        with_rejection_reason(deduplicated_df, universe_sizes, sessions)
        .filter("reason IS NULL")
        .drop("width", "reason")
    )


def unpivot(
    matrices: DataFrame, members: DataFrame, sessions: Sessions, predicate: str = "true"
) -> DataFrame:
    """Explode ``signals`` into one row per element, mapping its position to a ``ticker`` and ``date``.

    ``predicate`` is a SQL condition on ``signal`` and ``axis_position`` that filters elements before the shuffle.
    """
    signals_df = with_columns(matrices, date=sessions.date_of("day_idx"))
    signals_df = (
        signals_df.selectExpr("*", "posexplode(signals) AS (axis_position, signal)")
        .drop("signals")
        .filter(predicate)
    )
    # Spark estimates the members' size from the much smaller universe table, and would broadcast them without the hint.
    positions_df = members.select("universe_id", "axis_position", "ticker").hint(
        "merge"
    )
    return signals_df.join(positions_df, ["universe_id", "axis_position"]).drop(
        "axis_position"
    )


def fill_missing_days(matrices: DataFrame, sessions: Sessions) -> DataFrame:
    """Add a row of null signals for each missing scored day, for universes with at least one prediction.

    Each row is exploded over the missing days up to the next row, so the matrices are read once. Repartitioning then
    redistributes the days of a very large universe across tasks for the downstream explode.
    """
    day_window = "OVER (PARTITION BY universe_id ORDER BY day_idx)"
    first_day = f"IF(lag(day_idx) {day_window} IS NULL, 0, day_idx)"
    last_day = f"lead(day_idx, 1, {len(sessions)}) {day_window} - 1"
    exploded_df = with_columns(
        matrices, covered=f"sequence({first_day}, {last_day})"
    ).selectExpr("*", "explode(covered) AS day")
    signals_expr = (
        "IF(day = day_idx, signals, array_repeat(int(NULL), size(signals))) AS signals"
    )
    return exploded_df.selectExpr(
        "universe_id", "day AS day_idx", signals_expr
    ).repartition(*LIST_DAY)
