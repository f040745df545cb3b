"""Incremental jobs that apply late-arriving and corrected bars to stored tables."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.columns import (
    BAR_RECENCY_COLUMNS,
    PRICE_COLUMNS,
    STOCK_FEATURE_COLUMNS,
    TICKER_DATE_KEYS,
)
from tickerloom.concurrency import run_concurrently
from tickerloom.functions.sql import with_columns, to_aliased_columns
from tickerloom.functions.windows import BY_TICKER
from tickerloom.operators.bars import align_bars, current_bars, find_undated_records
from tickerloom.operators.deliveries import without_nan
from tickerloom.operators.features import compute_price_features, with_smooth_close
from tickerloom.operators.universes import filter_to_tickers, push_down_ticker_filter
from tickerloom.plans.market import Market
from tickerloom.settings import Study
from tickerloom.sources.changes import ChangeTable
from tickerloom.sources.outputs import OutputFolder
from tickerloom.sources.tables import PRICE_BARS

_STORED_COLUMNS = (*BAR_RECENCY_COLUMNS, *PRICE_COLUMNS, "volume")
_FIRST_LOAD_FIELD = "first_load struct<fetched_at: timestamp_ntz, bar_id: bigint>"


def open_bar_table(output: OutputFolder) -> ChangeTable:
    """Open the ``current_bars`` table. Apply ``deduplicate_bars`` to its changes to get the current state."""
    return output.table(
        "current_bars",
        f"{PRICE_BARS.only(*TICKER_DATE_KEYS, *_STORED_COLUMNS).schema}, {_FIRST_LOAD_FIELD}",
        TICKER_DATE_KEYS,
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Return the latest record per ticker and date, with ``first_load`` identifying the latest in the initial load."""
    agg_exprs = to_aliased_columns(
        bar=f"max(struct({', '.join(_STORED_COLUMNS)}))", first_load="max(first_load)"
    )
    return (
        bars.groupBy(*TICKER_DATE_KEYS).agg(*agg_exprs).select("*", "bar.*").drop("bar")
    )


def upsert_bars(
    table: ChangeTable, batch_id: int, bars: DataFrame, *, first_load: bool = False
) -> None:
    """Upsert dated bars into the table from ``open_bar_table``, without reading or rewriting stored bars.

    Bars are deduplicated on read by fetch time and ID, so an older record never overwrites a newer one, and batches
    are idempotent and can arrive in any order. ``first_load`` marks the batch's latest records as the initial load.
    """
    first_load_sql = f"CASE WHEN {first_load} THEN struct({', '.join(BAR_RECENCY_COLUMNS)}) END AS first_load"
    table.write(
        batch_id,
        deduplicate_bars(
            without_nan(
                bars.selectExpr(*TICKER_DATE_KEYS, *_STORED_COLUMNS, first_load_sql)
            )
        ),
    )


def upsert_price_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_before: datetime = datetime(2023, 10, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Update ``current_bars`` with an initial load, then upsert later records in monthly batches.

    ``outcome`` shows whether each bar was 'inserted', 'updated' or 'kept'. Records with no date are written to
    ``rejected_price_bars``. Each batch ID is a hash of its records, so a rerun writes only batches that are
    incomplete or have new rows, and no batch overwrites another.
    """
    raw_bars = PRICE_BARS.read(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    table, (initial, incremental) = open_bar_table(output), _split_at_cutoff(
        raw_bars.filter("date IS NOT NULL"), first_load_before
    )

    def upsert_batch(month: date | None, batch_id: int) -> None:
        if month is None:
            upsert_bars(table, batch_id, initial, first_load=True)
        else:
            month_start = f"TIMESTAMP_NTZ '{month}'"
            upsert_bars(
                table,
                batch_id,
                incremental.filter(
                    f"fetched_at >= {month_start} AND fetched_at < {month_start} + INTERVAL 1 MONTH"
                ),
            )

    by_month = with_columns(initial, month="date(NULL)").union(
        with_columns(incremental, month="trunc(date(fetched_at), 'month')")
    )
    batches = by_month.groupBy("month").agg(
        *to_aliased_columns(
            batch="xxhash64(month, sum(decimal(hash(bar_id))), count(*)) >>> 1"
        )
    )
    upserts = (
        partial(upsert_batch, month, batch_id)
        for month, batch_id in batches.collect()
        if not table.has(batch_id)
    )
    run_concurrently(
        spark,
        *upserts,
        lambda: output.save("rejected_price_bars", find_undated_records(raw_bars)),
    )
    outcome_sql = "IF(first_load IS NULL, 'inserted', IF(first_load.bar_id = bar_id, 'kept', 'updated'))"
    return deduplicate_bars(table.changes()).selectExpr(
        *TICKER_DATE_KEYS,
        "bar_id",
        *PRICE_COLUMNS,
        "volume",
        f"{outcome_sql} AS outcome",
    )


def refresh_features(
    table: ChangeTable, market: Market, new_bars: DataFrame, output: OutputFolder
) -> None:
    """Recompute stored features for listed tickers that have a trading-session bar in ``new_bars``.

    Scaling, smoothing and labels depend on other dates, so each affected ticker's full series is recomputed from the
    market's bars, which include ``new_bars``. No other ticker is computed or written.
    """
    incoming_tickers = (
        new_bars.filter(market.sessions.includes()).select("ticker").distinct()
    )
    affected_tickers = output.save(
        "refreshed_tickers", filter_to_tickers(incoming_tickers, market.listed)
    )
    affected_bars = push_down_ticker_filter(market.read(PRICE_BARS), affected_tickers)
    table.write(
        table.next_batch(),
        with_columns(
            _compute_ticker_features(market, affected_bars, affected_tickers),
            refreshed="true",
        ),
    )


def refresh_stock_features(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = datetime(2023, 12, 16),
    study: Study = Study(),
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh ``maintained_features`` for tickers with bars fetched at or after ``since``.

    If the table does not exist yet, it is first built from the earlier bars. ``refreshed`` flags tickers that
    have been recomputed since that initial load.
    """
    market = Market(spark, data_dir, study)
    output = OutputFolder(spark, output_dir)
    initial, incremental = _split_at_cutoff(market.read(PRICE_BARS), since)
    initial_features = with_columns(
        _compute_ticker_features(market, market.mostly_listed(initial), market.listed),
        refreshed="false",
    )
    table = output.table("maintained_features", initial_features.schema, BY_TICKER)
    if not table.has(0):
        table.write(0, initial_features)
    refresh_features(table, market, incremental, output)
    return table.current()


def _compute_ticker_features(
    market: Market, raw_bars: DataFrame, tickers: DataFrame
) -> DataFrame:
    session_bars = filter_to_tickers(
        current_bars(raw_bars.filter(market.sessions.includes())), tickers
    )
    features = compute_price_features(
        align_bars(session_bars, market.sessions), market.study
    )
    return with_smooth_close(features, market.study).selectExpr(*STOCK_FEATURE_COLUMNS)


def _split_at_cutoff(
    raw_bars: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    cutoff_sql = f"TIMESTAMP_NTZ '{cutoff}'"
    return raw_bars.filter(f"fetched_at < {cutoff_sql}"), raw_bars.filter(
        f"fetched_at >= {cutoff_sql}"
    )
