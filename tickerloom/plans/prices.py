"""Price bar jobs: alignment, feature engineering, export and lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.concurrency import run_concurrently
from tickerloom.functions.sql import to_aliased_columns
from tickerloom.operators.bars import find_undated_records
from tickerloom.operators.csv_feeds import CSV_FEEDS
from tickerloom.operators.series import with_sessions_from_end, require_unique_dates
from tickerloom.plans.market import Market
from tickerloom.settings import Study
from tickerloom.sources.csv_folders import read_ticker_files, write_ticker_files
from tickerloom.sources.outputs import OutputFolder
from tickerloom.sources.tables import PRICE_BARS


def save_aligned_bars(market: Market, output: OutputFolder) -> DataFrame:
    """Write ``aligned_bars`` bucketed by ticker, and write records with no date to ``rejected_price_bars``."""
    aligned = require_unique_dates(market.aligned_bars)
    rejected = find_undated_records(market.read(PRICE_BARS))
    saved_bars, _ = run_concurrently(
        market.spark,
        lambda: output.save_series("aligned_bars", aligned, market.buckets(PRICE_BARS)),
        lambda: output.save("rejected_price_bars", rejected),
    )
    return saved_bars


def ingest_price_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = Study(),
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate and gap-fill raw bars to produce one bar per listed ticker and trading session.

    Keeps the latest record for each ticker and date. Missing values are forward-filled, then backfilled.
    """
    return save_aligned_bars(
        Market(spark, data_dir, study), OutputFolder(spark, output_dir)
    )


def stock_features(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = Study(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write price rates, scaled volume, smoothed close and the ``study.label_method`` label, bucketed by ticker."""
    market = Market(spark, data_dir, study)
    features = market.stock_features
    return OutputFolder(spark, output_dir).save_series(
        "stock_features", features, market.buckets(PRICE_BARS)
    )


def export_ticker_files(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: tuple[str, ...] = (),
    study: Study = Study(),
    output_dir: str | None = None,
) -> DataFrame:
    """Export the aligned bars to ``ticker_files/<ticker>.csv`` and return the contents of the files.

    The files use the source feed's headers, so ``import_csv_feed`` and ``stack_landed_files`` can read them. If
    ``tickers`` is given, only those tickers are exported and other files are left unchanged.
    """
    market = Market(spark, data_dir, study)
    aligned = (
        market.aligned_bars.filter(F.col("ticker").isin(*tickers))
        if tickers
        else market.aligned_bars
    )
    folder = OutputFolder(spark, output_dir).path("ticker_files")
    headers = CSV_FEEDS["price_bars"].headers
    write_ticker_files(aligned, folder, headers)
    return read_ticker_files(spark, folder, aligned.schema, headers)


def ticker_history(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Return closes, returns and labels for one ticker, defaulting to the ticker in the most universes.

    The ticker filter is pushed down to the raw bar scan, so no other ticker is computed.
    """
    market = Market(spark, data_dir, study)
    selected_ticker = _most_listed_ticker(market) if ticker is None else ticker
    series = with_sessions_from_end(
        market.labelled_bars.filter(F.col("ticker") == selected_ticker)
    )
    return series.select(
        "ticker",
        "date",
        "sessions_from_end",
        "close",
        "volume",
        "earning_rate",
        "label",
    )


def _most_listed_ticker(market: Market) -> str | None:
    universe_counts = market.members.groupBy("ticker").agg(
        *to_aliased_columns(lists="count(*)")
    )
    tickers_with_bars = universe_counts.join(
        market.session_deliveries.select("ticker").distinct(), "ticker"
    )
    return tickers_with_bars.selectExpr(
        "min_by(ticker, struct(-lists, ticker))"
    ).first()[0]
