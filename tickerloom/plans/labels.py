"""Jobs that label sessions and compare the labelling methods."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.columns import TICKER_DATE_KEYS
from tickerloom.functions.sql import with_columns, to_aliased_columns
from tickerloom.operators import labels
from tickerloom.operators.features import with_rates
from tickerloom.operators.series import keep_last_sessions
from tickerloom.plans.market import Market
from tickerloom.settings import Study


def label_next_return(
    spark: SparkSession, data_dir: str, *, study: Study = Study()
) -> DataFrame:
    """Label each session by whether the next one closes above its official close (method 0)."""
    bars_with_rates = with_rates(Market(spark, data_dir, study).aligned_bars)
    return labels.by_next_return(bars_with_rates).select(
        *TICKER_DATE_KEYS, "next_rate", "label"
    )


def label_forward_return(
    spark: SparkSession, data_dir: str, *, study: Study = Study()
) -> DataFrame:
    """Label each session by whether the sum of its return and the next five is positive (method 2)."""
    bars_with_rates = with_rates(Market(spark, data_dir, study).aligned_bars)
    return labels.by_forward_return(bars_with_rates).select(
        *TICKER_DATE_KEYS, "roc", "label"
    )


def label_fourier(
    spark: SparkSession, data_dir: str, *, study: Study = Study()
) -> DataFrame:
    """Label sessions by whether the close, smoothed to ``study.fourier_terms`` Fourier terms, rises next (method 3)."""
    closes = Market(spark, data_dir, study).aligned_bars.select(
        *TICKER_DATE_KEYS, "close"
    )
    labelled = labels.label_by_fourier(closes, {"label": study.fourier_terms})
    return labelled.selectExpr(
        *TICKER_DATE_KEYS, "label_smooth AS smooth_close", "label"
    )


def label_distribution(
    spark: SparkSession, data_dir: str, *, sessions: int = 35, study: Study = Study()
) -> DataFrame:
    """Compute the class balance of each ticker's labels over its most recent sessions."""
    recent_bars = keep_last_sessions(
        Market(spark, data_dir, study).labelled_bars, sessions
    )
    counts = recent_bars.groupBy("ticker", "label").agg(
        *to_aliased_columns(sessions="count(*)")
    )
    return with_columns(
        counts, share="sessions / sum(sessions) OVER (PARTITION BY ticker)"
    )


def label_method_agreement(
    spark: SparkSession, data_dir: str, *, study: Study = Study()
) -> DataFrame:
    """Compute pairwise agreement between the four labelling methods for each ticker."""
    bars_with_rates = with_rates(Market(spark, data_dir, study).aligned_bars)
    return labels.compute_method_agreement(
        labels.label_by_all_methods(bars_with_rates, study.fourier_terms)
    )


def label_smoothing_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    widths: tuple[int, ...] = (5, 7, 11),
    cutoffs: tuple[int, ...] = (25, 50, 100),
    study: Study = Study(),
) -> DataFrame:
    """Compare class balance and label stability across moving-average widths and Fourier cut-offs."""
    return labels.sweep_smoothing_params(
        Market(spark, data_dir, study).aligned_bars, widths, cutoffs
    )
