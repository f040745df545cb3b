"""Model features for stocks.

Backward filling, whole-series scaling and smoothing all introduce look-ahead bias. This is acceptable for historical
analysis of a fixed period; ``compute_point_in_time_features`` computes the same features without look-ahead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerloom.columns import (
    FEATURES,
    FLOW_FEATURES,
    FLOW_MEASURES,
    PRICE_COLUMNS,
    PRICE_COLUMN_BY_RATE,
    RATE_COLUMNS,
    TICKER_DATE_KEYS,
)
from tickerloom.functions.numbers import relative_change
from tickerloom.functions.sql import with_columns
from tickerloom.functions.windows import BY_TICKER, CUMULATIVE_FRAME, lag, zscore
from tickerloom.operators import labels
from tickerloom.operators.bars import add_session_metadata
from tickerloom.operators.calendars import Sessions
from tickerloom.operators.flows import scale_flows
from tickerloom.operators.fourier import smooth_closes
from tickerloom.operators.series import align_to_sessions, fill_gaps
from tickerloom.settings import LabelMethod, Study

_WINDOW_LABELS = {
    LabelMethod.NEXT_RETURN: labels.by_next_return,
    LabelMethod.MOVING_AVERAGE: labels.by_moving_average,
    LabelMethod.FORWARD_RETURN: labels.by_forward_return,
}
_PAIRED_COLUMNS = (*PRICE_COLUMNS, "volume", "bar_date", *FLOW_MEASURES, "flow_date")
_HAS_BOTH_FEEDS = "bar_date IS NOT NULL AND flow_date IS NOT NULL"


def with_rates(
    bars: DataFrame,
    base_column: str = "final_price",
    series_keys: Sequence[str] = BY_TICKER,
) -> DataFrame:
    """Add ``prev_price`` (lagged ``base_column``) and the relative change from it to high, low, open and close."""
    lagged_df = with_columns(bars, prev_price=lag(base_column, series_keys))
    return with_columns(
        lagged_df,
        **{
            name: relative_change(price, "prev_price")
            for name, price in PRICE_COLUMN_BY_RATE.items()
        }
    )


def compute_price_features(aligned_bars: DataFrame, study: Study) -> DataFrame:
    """Add rates, ``volume_rate`` and the study's ``label`` to aligned bars. Labels use the rates before gap filling."""
    features = with_rates(with_columns(aligned_bars, volume_rate=zscore("volume")))
    if study.label_method in _WINDOW_LABELS:
        features = _WINDOW_LABELS[study.label_method](features)
    features = fill_gaps(features, ("prev_price", *RATE_COLUMNS)).drop(
        "value", "trade_count"
    )
    if study.label_method == LabelMethod.FOURIER:
        labelled_df = labels.label_by_fourier(features, {"label": study.fourier_terms})
        return labelled_df.withColumnRenamed("label_smooth", "smooth_close")
    return features


def with_smooth_close(features: DataFrame, study: Study) -> DataFrame:
    """Add ``smooth_close`` to the output of ``compute_price_features``, unless Fourier labelling already added it."""
    if study.label_method == LabelMethod.FOURIER:
        return features
    return smooth_closes(features, {"smooth_close": study.fourier_terms}).drop(
        "smooth_close_change"
    )


def join_feeds(bars: DataFrame, flows: DataFrame) -> DataFrame:
    """Full outer join the latest bars and flows. ``bar_date`` or ``flow_date`` is null where that side is missing.

    Deduplication leaves both feeds partitioned and sorted by ticker and date, so joining them at this point needs
    no shuffle, and downstream steps shuffle one table instead of two.
    """
    bars_df = bars.selectExpr(
        *TICKER_DATE_KEYS, *PRICE_COLUMNS, "volume", "date AS bar_date"
    )
    flows_df = flows.selectExpr(*TICKER_DATE_KEYS, *FLOW_MEASURES, "date AS flow_date")
    return bars_df.join(flows_df, list(TICKER_DATE_KEYS), "full")


def compute_paired_features(
    joined_feeds: DataFrame,
    sessions: Sessions,
    study: Study,
    *,
    need_flows: bool = True
) -> DataFrame:
    """Compute price features and scaled flows on every session, for tickers with at least one session in each feed.

    If ``need_flows`` is false, tickers with only bars are also kept, and a ``has_flows`` flag is added.
    """
    aligned_df = align_to_sessions(
        scale_flows(joined_feeds, sessions), sessions, _PAIRED_COLUMNS
    )
    if need_flows:
        filtered_df = aligned_df.filter(_HAS_BOTH_FEEDS)
    else:
        filtered_df = with_columns(
            aligned_df.filter("bar_date IS NOT NULL"), has_flows="flow_date IS NOT NULL"
        )
    return compute_price_features(
        add_session_metadata(filtered_df).drop("flow_date"), study
    )


def compute_point_in_time_features(
    joined_feeds: DataFrame, sessions: Sessions
) -> DataFrame:
    """Compute model features without look-ahead, starting once a ticker has appeared in both feeds."""
    aligned_df = align_to_sessions(
        joined_feeds.filter(sessions.includes()),
        sessions,
        _PAIRED_COLUMNS,
        backward=False,
    )
    flow_zscores = {
        name: zscore(name, frame=CUMULATIVE_FRAME) for name in FLOW_FEATURES
    }
    features = with_rates(
        with_columns(
            aligned_df,
            volume_rate=zscore("volume", frame=CUMULATIVE_FRAME),
            **flow_zscores
        )
    )
    return features.filter(_HAS_BOTH_FEEDS).selectExpr(*TICKER_DATE_KEYS, *FEATURES)
