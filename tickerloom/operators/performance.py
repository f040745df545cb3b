"""Performance reports on a ledger. ``account_keys`` always lists the columns that identify an account.

A ledger is already partitioned by account, so only reports that aggregate across accounts need a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerloom.columns import MEMBER_KEYS
from tickerloom.functions.numbers import snap_to_zero
from tickerloom.functions.sql import with_columns, literal, to_aliased_columns
from tickerloom.functions.windows import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    lead,
    over,
    lag,
    run_group_id,
)
from tickerloom.operators.calendars import Sessions
from tickerloom.operators.series import align_to_sessions

SESSIONS_PER_YEAR = 252
DAILY_RISK_FREE_RATE = 1.01 ** (1 / SESSIONS_PER_YEAR) - 1

# Differences in returns and drawdowns below this tolerance are floating-point noise.
TOLERANCE = 1e-9

REPORT_METRICS = (
    "bars",
    "buys",
    "final_value",
    "sharpe",
    "total_return",
    "annual_return",
    "max_drawdown_pct",
)


def strategy_value_sql(strategy: str, column: str) -> str:
    """Build a SQL aggregate that selects one strategy's value from a group with one row per ``strategy``."""
    return f"max({column}) FILTER (WHERE strategy = {literal(strategy)})"


def fills(ledger: DataFrame, account_keys: Sequence[str]) -> DataFrame:
    """Return every buy and sell fill with the resulting cash balance."""
    return ledger.filter("side IS NOT NULL").selectExpr(
        *account_keys,
        "date",
        "trade_no",
        "side",
        "open AS price",
        "traded AS shares",
        "fee",
        "cash AS cash_after",
    )


def extract_trades(ledger: DataFrame, account_keys: Sequence[str]) -> DataFrame:
    """Return one row per trade with its entry, exit and PnL. Open positions have ``exit_reason`` 'open' and null PnL."""
    buy_filter = "FILTER (WHERE side = 'buy')"
    sell_filter = "FILTER (WHERE side = 'sell')"
    aggregations = to_aliased_columns(
        entry_date=f"max(date) {buy_filter}",
        exit_date=f"max(date) {sell_filter}",
        entry_price=f"max(open) {buy_filter}",
        exit_price=f"max(open) {sell_filter}",
        shares="max(traded)",
        exit_reason="coalesce(max(exit_reason), 'open')",
        bars_held=f"bigint(max(bar_no) {sell_filter} - min(bar_no))",
        fees="sum(fee)",
    )
    trades = (
        ledger.filter("side IS NOT NULL")
        .groupBy(*account_keys, "trade_no")
        .agg(*aggregations)
    )
    gross_pnl = "shares * (exit_price - entry_price)"
    return with_columns(trades, gross_pnl=gross_pnl, net_pnl=f"{gross_pnl} - fees")


def with_net_pnl(ledger: DataFrame, account_keys: Sequence[str]) -> DataFrame:
    """Add ``gross_pnl`` and ``net_pnl``: the trade's profit before and after fees, set only on sell bars."""
    entry_fill = f"last(CASE WHEN side = 'buy' THEN struct(open, fee) END, true) {over(account_keys, CUMULATIVE_FRAME)}"
    gross_pnl = "CASE WHEN side = 'sell' THEN traded * (open - entry.open) END"
    return with_columns(
        with_columns(ledger, entry=entry_fill),
        gross_pnl=gross_pnl,
        net_pnl=f"{gross_pnl} - (entry.fee + fee)",
    ).drop("entry")


def summarize_trades(
    closed_trades: DataFrame, account_keys: Sequence[str]
) -> DataFrame:
    """Summarize each account's closed trades: win rate, profit factor, holding time and longest losing streak."""
    last_non_losing_trade = f"max(IF(net_pnl < 0, 0, trade_no)) {over(account_keys, CUMULATIVE_FRAME, 'trade_no')}"
    aggregations = to_aliased_columns(
        trades="count(*)",
        wins="count_if(net_pnl > 0)",
        win_rate="count_if(net_pnl > 0) / count(*)",
        net_pnl="sum(net_pnl)",
        best_trade="max(net_pnl)",
        worst_trade="min(net_pnl)",
        profit_factor="try_divide(sum(greatest(net_pnl, 0D)), sum(greatest(-net_pnl, 0D)))",
        mean_bars_held="avg(bars_held)",
        longest_losing_streak="bigint(max(streak))",
    )
    return (
        with_columns(closed_trades, streak=f"trade_no - {last_non_losing_trade}")
        .groupBy(*account_keys)
        .agg(*aggregations)
    )


def with_drawdown(equity_df: DataFrame, account_keys: Sequence[str]) -> DataFrame:
    """Add ``drawdown_pct``: the percentage decline of ``equity`` from its running maximum."""
    peak_df = with_columns(
        equity_df, peak=f"max(equity) {over(account_keys, CUMULATIVE_FRAME)}"
    )
    return with_columns(peak_df, drawdown_pct="100 * (peak - equity) / peak").drop(
        "peak"
    )


def with_returns(ledger: DataFrame, account_keys: Sequence[str]) -> DataFrame:
    """Add ``daily_return``, which is 0 on the first bar, and ``drawdown_pct``."""
    lagged_df = with_columns(ledger, before=lag("equity", account_keys))
    return with_columns(
        with_drawdown(lagged_df, account_keys),
        daily_return="coalesce(equity / before - 1, 0D)",
    ).drop("before")


def summarize_accounts(ledger: DataFrame, account_keys: Sequence[str]) -> DataFrame:
    """Compute all full-period metrics for each account. Spark prunes any that the caller does not select."""
    final_value = "max_by(equity, date)"
    total_return = f"ln({final_value} / min_by(equity, date))"
    aggregations = to_aliased_columns(
        bars="count(*)",
        buys="count_if(side = 'buy')",
        final_value=final_value,
        sharpe=f"try_divide(avg(daily_return) - {literal(DAILY_RISK_FREE_RATE)}, stddev_pop(daily_return))",
        total_return=total_return,
        annual_return=f"expm1({SESSIONS_PER_YEAR} * {total_return} / count(*))",
        max_drawdown_pct="max(drawdown_pct)",
        fills="count(side)",
        closed_trades="count_if(side = 'sell')",
        gross_pnl="coalesce(sum(gross_pnl), 0D)",
        net_pnl="coalesce(sum(net_pnl), 0D)",
        turnover="coalesce(sum(traded * open), 0D)",
        fees_paid="coalesce(sum(fee), 0D)",
        stops="count_if(exit_reason = 'stop_loss')",
        takes="count_if(exit_reason = 'take_profit')",
    )
    return (
        with_returns(with_net_pnl(ledger, account_keys), account_keys)
        .groupBy(*account_keys)
        .agg(*aggregations)
    )


def report(ledger: DataFrame, account_keys: Sequence[str]) -> DataFrame:
    """Return the standard metrics: final value, daily Sharpe ratio, log return, annualised return and max drawdown."""
    return summarize_accounts(ledger, account_keys).select(
        *account_keys, *REPORT_METRICS
    )


def find_drawdown_periods(ledger: DataFrame, account_keys: Sequence[str]) -> DataFrame:
    """Return each account's drawdown periods with their depth, duration, and start, trough and recovery dates."""
    in_drawdown = f"drawdown_pct > {literal(TOLERANCE)}"
    equity_curve = with_columns(
        with_drawdown(ledger, account_keys),
        episode=run_group_id(f"NOT {in_drawdown}", account_keys),
        next_date=lead("date", account_keys),
    )
    episode_keys = (*account_keys, "episode")
    drawdown_df = with_columns(
        equity_curve.filter(in_drawdown),
        depth=f"max(drawdown_pct) {over(episode_keys, UNBOUNDED_FRAME)}",
    )
    aggregations = to_aliased_columns(
        start_date="min(date)",
        trough_date=f"min(date) FILTER (WHERE depth - drawdown_pct <= {literal(TOLERANCE)})",
        recovery_date="max_by(next_date, date)",
        bars="count(*)",
        depth_pct="max(depth)",
    )
    return drawdown_df.groupBy(*episode_keys).agg(*aggregations).drop("episode")


def compute_portfolio_curves(ledger: DataFrame, sessions: Sessions) -> DataFrame:
    """Sum equity per universe and session for the 'signal' and 'buy_and_hold' strategies.

    Accounts must be keyed by universe, ticker and strategy. Their values are forward-filled over dropped bars.
    Nothing is traded on an account's first bar, so backward filling gives earlier sessions its starting cash.
    """
    aligned_df = align_to_sessions(
        ledger, sessions, ("equity", "shares"), (*MEMBER_KEYS, "strategy")
    )
    signal_filter = "FILTER (WHERE strategy = 'signal')"
    hold_filter = "FILTER (WHERE strategy = 'buy_and_hold')"
    aggregations = to_aliased_columns(
        accounts=f"count(*) {signal_filter}",
        invested=f"count_if(shares > 0) {signal_filter}",
        equity=f"sum(equity) {signal_filter}",
        hold_equity=f"sum(equity) {hold_filter}",
    )
    return with_drawdown(
        aligned_df.groupBy("universe_id", "date").agg(*aggregations), ("universe_id",)
    )


def top_tickers_by_excess_return(reports: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` tickers per universe, ranked by the excess return of 'signal' over 'buy_and_hold'."""
    aggregations = to_aliased_columns(
        signal_return=strategy_value_sql("signal", "total_return"),
        hold_return=strategy_value_sql("buy_and_hold", "total_return"),
    )
    excess_returns_df = with_columns(
        reports.groupBy(*MEMBER_KEYS).agg(*aggregations),
        excess_return=snap_to_zero("signal_return - hold_return", TOLERANCE),
    )
    ranked_df = with_columns(
        excess_returns_df,
        place="row_number() OVER (PARTITION BY universe_id ORDER BY excess_return DESC, ticker)",
    )
    top_df = ranked_df.filter(f"place <= {int(top_n)}")
    return top_df.select(
        "universe_id",
        "place",
        "ticker",
        "signal_return",
        "hold_return",
        "excess_return",
    )
