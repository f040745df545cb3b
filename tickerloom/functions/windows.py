"""Window expressions over daily series.

Every window frame is row-based and ordered by date, so any number of these expressions share one shuffle and one sort,
and the summation order is deterministic. They expect one row per series and date: the size of a window partition is
then bounded by the number of dates, however many duplicates the source delivered.
"""

from collections.abc import Sequence

BY_TICKER = ("ticker",)

UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def over(
    series: Sequence[str] = BY_TICKER, frame: str = "", order: str = "date"
) -> str:
    """Build an ``OVER`` clause partitioned by the ``series`` key columns."""
    return f"OVER (PARTITION BY {', '.join(series)} ORDER BY {order} {frame})"


def lag(value: str, series: Sequence[str] = BY_TICKER) -> str:
    """Return SQL for the previous row's value, which is null on the first row."""
    return f"lag({value}) {over(series)}"


def lead(value: str, series: Sequence[str] = BY_TICKER) -> str:
    """Return SQL for the next row's value, which is null on the last row."""
    return f"lead({value}) {over(series)}"


def forward_difference(value: str, series: Sequence[str] = BY_TICKER) -> str:
    """Return SQL for the next row's value minus the current row's."""
    return f"({lead(value, series)} - {value})"


def forward_filled(value: str, series: Sequence[str] = BY_TICKER) -> str:
    """Return SQL that fills nulls with the last non-null value, with no lookback limit."""
    return f"last({value}, true) {over(series, CUMULATIVE_FRAME)}"


def gap_filled(value: str, series: Sequence[str] = BY_TICKER) -> str:
    """Return SQL that forward fills nulls, then backward fills the rest.

    A forward fill leaves only leading nulls, which take the series' first non-null value. Using that value directly
    avoids both a second, descending sort and the quadratic cost of a shrinking window frame.
    """
    return f"coalesce({forward_filled(value, series)}, first({value}, true) {over(series, UNBOUNDED_FRAME)})"


def centered_average(
    value: str, window_size: int, series: Sequence[str] = BY_TICKER
) -> str:
    """Return SQL for a centered moving average over ``window_size`` rows (fewer at the edges), ignoring nulls."""
    if window_size < 1 or window_size % 2 == 0:
        raise ValueError(
            f"a centred window needs an odd, positive width, got {window_size}"
        )
    frame = (
        f"ROWS BETWEEN {window_size // 2} PRECEDING AND {window_size // 2} FOLLOWING"
    )
    return f"avg({value}) {over(series, frame)}"


def forward_sum(
    value: str, following_rows: int, series: Sequence[str] = BY_TICKER
) -> str:
    """Return SQL that sums the non-null values in this row and the next ``following_rows``; 0 if all are null."""
    frame = f"ROWS BETWEEN CURRENT ROW AND {following_rows} FOLLOWING"
    return f"coalesce(sum({value}) {over(series, frame)}, 0D)"


def zscore(
    value: str, series: Sequence[str] = BY_TICKER, frame: str = UNBOUNDED_FRAME
) -> str:
    """Return SQL for the population z-score within the frame; 0 for a constant series, null for a null value."""
    window = over(series, frame)
    score = f"try_divide({value} - avg({value}) {window}, stddev_pop({value}) {window})"
    return f"CASE WHEN {value} IS NOT NULL THEN coalesce({score}, 0D) END"


def rank_from_end(series: Sequence[str] = BY_TICKER) -> str:
    """Return SQL for the row number in descending date order, so the latest row of each series is 1."""
    return f"row_number() {over(series, order='date DESC')}"


def run_group_id(
    start_condition: str, series: Sequence[str] = BY_TICKER, order: str = "date"
) -> str:
    """Return SQL for a gaps-and-islands group id that increments on each row where ``start_condition`` is true."""
    return f"count_if({start_condition}) {over(series, CUMULATIVE_FRAME, order)}"
