"""Data quality and feature profiling jobs."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.columns import FEATURES
from tickerloom.operators import audits, profiles
from tickerloom.operators.calendars import date_range_sql
from tickerloom.plans.market import Market
from tickerloom.settings import Study
from tickerloom.sources.tables import PRICE_BARS


def date_coverage(
    spark: SparkSession, data_dir: str, *, study: Study = Study()
) -> DataFrame:
    """Report raw bar counts and covered and missing listed tickers for each day in the study range."""
    market = Market(spark, data_dir, study)
    bars_in_range = market.read(PRICE_BARS).filter(
        date_range_sql(study.start, study.end)
    )
    return audits.compute_daily_coverage(bars_in_range, market.listed, market.calendar)


def approx_market_coverage(
    spark: SparkSession, data_dir: str, *, study: Study = Study()
) -> DataFrame:
    """Return approximate distinct counts of tickers and ticker-days in the raw bars, per Jalali month and overall."""
    return audits.compute_monthly_coverage(
        Market(spark, data_dir, study).session_deliveries
    )


def bar_quality_audit(
    spark: SparkSession, data_dir: str, *, study: Study = Study()
) -> DataFrame:
    """Classify each raw bar as duplicate, undated, off-session, superseded or usable, and count quality issues."""
    market = Market(spark, data_dir, study)
    return audits.audit_bars(market.read(PRICE_BARS), market.listed, market.sessions)


def filled_gap_runs(
    spark: SparkSession, data_dir: str, *, study: Study = Study()
) -> DataFrame:
    """Find runs of consecutive gap-filled sessions: late listings, halts and delistings."""
    return audits.find_filled_runs(Market(spark, data_dir, study).aligned_bars)


def reconcile_flows(
    spark: SparkSession, data_dir: str, *, study: Study = Study()
) -> DataFrame:
    """Find sessions where the price and investor flow feeds differ, before gap filling masks the mismatches."""
    market = Market(spark, data_dir, study)
    return audits.find_feed_mismatches(
        market.paired_feeds.filter(market.sessions.includes())
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, *, study: Study = Study()
) -> DataFrame:
    """Compute pairwise correlations among the model features and the label over the combined history."""
    return profiles.compute_correlations(
        Market(spark, data_dir, study).labelled_history, (*FEATURES, "label")
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: tuple[int, ...] = (1, 5, 25, 50, 75, 95, 99),
    study: Study = Study(),
) -> DataFrame:
    """Compute approximate quantiles of each model feature, grouped by label."""
    return profiles.compute_quantiles_by_label(
        Market(spark, data_dir, study).labelled_history, FEATURES, percents
    )
