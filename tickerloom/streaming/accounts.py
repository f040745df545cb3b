"""Paper trading on a stream of signal bars."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.columns import SIGNAL_RECENCY_COLUMNS, TICKER_DATE_KEYS
from tickerloom.functions.sql import with_columns, to_aliased_columns
from tickerloom.functions.windows import BY_TICKER, CUMULATIVE_FRAME, over
from tickerloom.operators.accounts import can_resume, ledger
from tickerloom.operators.deliveries import get_latest_records
from tickerloom.operators.universes import filter_to_tickers, push_down_ticker_filter
from tickerloom.settings import Study, TradingRules
from tickerloom.sources.changes import ChangeTable
from tickerloom.sources.feeds import DEFAULT_BATCHES
from tickerloom.sources.tables import SIGNAL_BARS
from tickerloom.streaming.runs import StreamRun
from tickerloom.streaming.state import stream_top_record_updates

# Write a full snapshot of all accounts at this interval to bound the lookback when loading account state.
BATCHES_PER_SNAPSHOT = 16

_BAR_COLUMNS = ("date", "open", "close", "signal")

# Each row holds the last valid bar and the account state as of that bar. Without one, only ticker and seen_until are set.
_ACCOUNT_SCHEMA = """ticker string, seen_until date, date date, open double, close double, signal int,
    shares bigint, cash double, entry_price double, blocked boolean,
    equity double, fills bigint, peak double, max_drawdown_pct double"""


def stream_account_state(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    rules: TradingRules = TradingRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each ticker's account and ``pending`` order as signal bars arrive.

    The state store emits only new and updated bars. Bars later than all previous bars for their ticker resume from
    the previous batch's account state, so reprocessing a batch never duplicates a fill. A late or updated bar affects
    every subsequent trade, so only that ticker is replayed from its first bar.
    """
    run = StreamRun("account_state", spark, data_dir, Study(), output_dir, rules)
    (bar_stream,) = run.read(batches, SIGNAL_BARS)
    bars = run.output.table("signal_bars", bar_stream.schema, TICKER_DATE_KEYS)
    accounts = run.output.table("accounts", _ACCOUNT_SCHEMA, BY_TICKER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        since_last_snapshot = f"batch >= {(batch_id - 1) // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT} AND batch < {batch_id}"
        date_ranges = batch_df.groupBy("ticker").agg(
            *to_aliased_columns(earliest="min(date)", latest="max(date)")
        )
        previous_state = date_ranges.join(
            _current_rows_of(date_ranges, accounts, since_last_snapshot),
            "ticker",
            "left",
        )
        in_order = (
            f"seen_until IS NULL OR ({can_resume(rules)} AND earliest > seen_until)"
        )
        affected_accounts = run.output.save(
            "touched", with_columns(previous_state, in_order=in_order)
        )

        resumable_accounts = affected_accounts.filter("in_order")
        new_bars = filter_to_tickers(batch_df, resumable_accounts.select("ticker"))
        replayed_bars = _current_rows_of(affected_accounts.filter("NOT in_order"), bars)
        bars_to_trade = resumable_accounts.select("ticker", *_BAR_COLUMNS).union(
            new_bars.unionByName(replayed_bars).select("ticker", *_BAR_COLUMNS)
        )
        updated_state = _update_account_state(
            ledger(bars_to_trade, BY_TICKER, rules, opening=resumable_accounts),
            resumable_accounts,
        )
        high_water_marks = affected_accounts.selectExpr(
            "ticker", "greatest(seen_until, latest) AS seen_until"
        )
        account_updates = high_water_marks.join(updated_state, "ticker", "left")
        if batch_id % BATCHES_PER_SNAPSHOT == 0:
            account_updates = account_updates.unionByName(
                accounts.current(since_last_snapshot).join(
                    affected_accounts, "ticker", "left_anti"
                )
            )
        accounts.write(batch_id, account_updates)

    run.drain(
        stream_top_record_updates(
            bar_stream.filter("date IS NOT NULL"),
            TICKER_DATE_KEYS,
            SIGNAL_RECENCY_COLUMNS,
        ),
        bars,
        process_batch,
    )
    pending_order = "IF(shares = 0 AND signal = 1, 'buy', IF(shares > 0 AND signal = 0, 'sell', 'none'))"
    current_accounts = with_columns(
        accounts.current().filter("date IS NOT NULL"),
        last_date="date",
        pending=pending_order,
    )
    return current_accounts.select(
        "ticker",
        "last_date",
        "shares",
        "cash",
        "equity",
        "fills",
        "max_drawdown_pct",
        "pending",
    )


def _current_rows_of(
    tickers_df: DataFrame, table: ChangeTable, batches: str = "true"
) -> DataFrame:
    """Return the table's latest record per key for the given tickers, which must be distinct."""
    tickers = tickers_df.select("ticker")
    filtered_changes = push_down_ticker_filter(table.changes().filter(batches), tickers)
    return filter_to_tickers(
        get_latest_records(filtered_changes, table.key, ["batch"]), tickers
    ).drop("batch")


def _update_account_state(traded: DataFrame, before: DataFrame) -> DataFrame:
    """Return each account's final ledger state, carrying forward fills, peak equity and drawdown from ``before``."""
    with_previous_state = traded.join(
        before.select("ticker", "fills", "peak", "max_drawdown_pct"), "ticker", "left"
    )
    with_running_peak = with_columns(
        with_previous_state,
        peak=f"greatest(peak, max(equity) {over(BY_TICKER, CUMULATIVE_FRAME)})",
    )
    aggregations = to_aliased_columns(
        last=f"max(struct({', '.join(_BAR_COLUMNS)}, shares, cash, entry_price, blocked, equity))",
        fills="coalesce(max(fills), 0) + count(side)",
        peak="max(peak)",
        max_drawdown_pct="max(greatest(max_drawdown_pct, 100 * (peak - equity) / peak))",
    )
    return (
        with_running_peak.groupBy("ticker")
        .agg(*aggregations)
        .select("*", "last.*")
        .drop("last")
    )
