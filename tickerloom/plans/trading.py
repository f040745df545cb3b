"""Backtesting jobs that simulate trading on signals, with one account per series.

When ``ticker`` is given, a job reads and backtests only that ticker.
"""

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.columns import MEMBER_KEYS
from tickerloom.concurrency import run_concurrently
from tickerloom.functions.windows import BY_TICKER
from tickerloom.operators import accounts, labels, performance
from tickerloom.operators.features import with_rates
from tickerloom.plans.market import Market
from tickerloom.settings import Study, TradingRules
from tickerloom.sources.outputs import OutputFolder
from tickerloom.sources.tables import SIGNAL_BARS

_TRADE_COLUMNS = (
    "ticker",
    "trade_no",
    "entry_date",
    "exit_date",
    "entry_price",
    "exit_price",
    "shares",
)
_BY_STRATEGY = ("strategy",)


# Backtests of externally supplied signal bars


def strategy_report(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    strategies: tuple[str, ...] = ("signal", "buy_and_hold"),
    rules: TradingRules = TradingRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``strategy_report``: final value, Sharpe ratio, returns and drawdown per ticker and strategy.

    ``rules`` sets the starting cash and fee rates. Bars without a date or valid prices are written to
    ``rejected_signal_bars``.
    """
    available = accounts.build_standard_strategies(rules)
    if not strategies or not set(strategies) <= set(available):
        raise ValueError(f"choose strategies from {list(available)}, got {strategies}")
    raw_bars = _read_signal_log(spark, data_dir, ticker)
    output = OutputFolder(spark, output_dir)
    report = _compare_strategies(
        accounts.get_latest_signal_bars(raw_bars),
        BY_TICKER,
        {name: available[name] for name in strategies},
    )
    saved_report, _ = run_concurrently(
        spark,
        lambda: output.save("strategy_report", report),
        lambda: output.save(
            "rejected_signal_bars", accounts.find_untradable_signal_bars(raw_bars)
        ),
    )
    return saved_report


def close_at_end_report(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    rules: TradingRules = TradingRules(),
) -> DataFrame:
    """Return the strategy report with open positions closed at the last bar's open, so all P&L is realised."""
    strategies = accounts.build_standard_strategies(replace(rules, close_at_end=True))
    return _compare_strategies(
        _read_signal_bars(spark, data_dir, ticker), BY_TICKER, strategies
    )


def trade_fills(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    rules: TradingRules = TradingRules(),
) -> DataFrame:
    """Return each buy and sell fill triggered by the signals, with whole-share quantity, fees and remaining cash."""
    return performance.fills(
        _build_ticker_ledger(spark, data_dir, rules, ticker), BY_TICKER
    )


def equity_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    rules: TradingRules = TradingRules(),
) -> DataFrame:
    """Compute each ticker's position, cash, equity, return and drawdown after every bar."""
    curve = performance.with_returns(
        _build_ticker_ledger(spark, data_dir, rules, ticker), BY_TICKER
    )
    return curve.select(
        "ticker",
        "date",
        "close",
        "shares",
        "cash",
        "equity",
        "daily_return",
        "drawdown_pct",
    )


def trade_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    rules: TradingRules = TradingRules(),
) -> DataFrame:
    """Return chart data for each ticker: prices, signal, buy and sell markers, cash and equity."""
    ledger = _build_ticker_ledger(spark, data_dir, rules, ticker)
    return ledger.select(
        "ticker", "date", "open", "close", "signal", "side", "traded", "cash", "equity"
    )


def drawdown_episodes(
    spark: SparkSession, data_dir: str, *, rules: TradingRules = TradingRules()
) -> DataFrame:
    """Return each account's drawdown periods, with depth, duration and recovery date."""
    return performance.find_drawdown_periods(
        _build_ticker_ledger(spark, data_dir, rules), BY_TICKER
    )


def trade_pnl(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    rules: TradingRules = TradingRules(),
) -> DataFrame:
    """Return the P&L of each closed trade, gross and net of fees."""
    closed_trades = performance.extract_trades(
        _build_ticker_ledger(spark, data_dir, rules, ticker), BY_TICKER
    ).filter("exit_date IS NOT NULL")
    return closed_trades.select(
        *_TRADE_COLUMNS, "bars_held", "gross_pnl", "fees", "net_pnl"
    )


def trade_statistics(
    spark: SparkSession, data_dir: str, *, rules: TradingRules = TradingRules()
) -> DataFrame:
    """Aggregate closed trades per ticker into win rate, profit factor, holding period and losing streak."""
    return performance.summarize_trades(
        trade_pnl(spark, data_dir, rules=rules), BY_TICKER
    )


def barrier_exits(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    rules: TradingRules = TradingRules(stop_pct=5, take_pct=10),
) -> DataFrame:
    """Return trades with a stop-loss (``rules.stop_pct``) and a take-profit (``rules.take_pct``) applied.

    Barriers are checked against closing prices. After one is hit, the account waits for a 0 signal before re-entering.
    """
    trades = performance.extract_trades(
        _build_ticker_ledger(spark, data_dir, rules, ticker), BY_TICKER
    )
    return trades.select(*_TRADE_COLUMNS, "exit_reason", "net_pnl")


def barrier_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    stops: tuple[int, ...] = (2, 5, 10),
    takes: tuple[int, ...] = (5, 10, 20),
    rules: TradingRules = TradingRules(),
) -> DataFrame:
    """Backtest each ticker with every combination of the given stop-loss and take-profit percentages."""
    scenario_keys = ("stop_pct", "take_pct")
    scenarios = {
        (stop, take): replace(rules, stop_pct=stop, take_pct=take)
        for stop, take in product(stops, takes)
    }
    ledger = accounts.build_scenario_ledgers(
        _read_signal_bars(spark, data_dir), BY_TICKER, scenario_keys, scenarios
    )
    summary = performance.summarize_accounts(ledger, ("ticker", *scenario_keys))
    return summary.select(
        "ticker",
        *scenario_keys,
        "buys",
        "stops",
        "takes",
        "final_value",
        "max_drawdown_pct",
    )


def fee_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    fee_percents: tuple[int, ...] = (0, 50, 100, 200),
    rules: TradingRules = TradingRules(),
) -> DataFrame:
    """Return each ticker's turnover, fees and final value with both fee rates scaled to the given percentages."""
    scenarios = {
        percent: replace(
            rules,
            buy_rate=rules.buy_rate * (percent / 100),
            sell_rate=rules.sell_rate * (percent / 100),
        )
        for percent in fee_percents
    }
    ledger = accounts.build_scenario_ledgers(
        _read_signal_bars(spark, data_dir), BY_TICKER, ("fee_pct",), scenarios
    )
    summary = performance.summarize_accounts(ledger, ("ticker", "fee_pct"))
    return summary.select(
        "ticker", "fee_pct", "fills", "turnover", "fees_paid", "final_value"
    )


def break_even_commission(
    spark: SparkSession, data_dir: str, *, rules: TradingRules = TradingRules()
) -> DataFrame:
    """Find the commission rate, between 0 and 3%, at which each ticker's signals break even."""
    return accounts.find_break_even_commission(
        _read_signal_bars(spark, data_dir), BY_TICKER, rules
    )


# Backtests of primary model signals and of labels used as signals


def primary_strategy_report(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    rules: TradingRules = TradingRules(),
    study: Study = Study(),
) -> DataFrame:
    """Return the strategy report for the primary model's signals, per universe and ticker."""
    bars = _filter_by_ticker(Market(spark, data_dir, study).signal_bars, ticker)
    return _compare_strategies(
        bars, MEMBER_KEYS, accounts.build_standard_strategies(rules)
    )


def strategy_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 10,
    rules: TradingRules = TradingRules(),
    study: Study = Study(),
) -> DataFrame:
    """Return the top tickers in each universe, ranked by the primary signals' excess return over buy-and-hold."""
    reports = primary_strategy_report(spark, data_dir, rules=rules, study=study)
    return performance.top_tickers_by_excess_return(reports, places)


def universe_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: TradingRules = TradingRules(),
    study: Study = Study(),
) -> DataFrame:
    """Sum account values per universe and session, for both the primary signals and buy-and-hold."""
    market = Market(spark, data_dir, study)
    ledger = accounts.build_scenario_ledgers(
        market.signal_bars,
        MEMBER_KEYS,
        _BY_STRATEGY,
        accounts.build_standard_strategies(rules),
    )
    return performance.compute_portfolio_curves(ledger, market.scored_days)


def label_strategy_report(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: TradingRules = TradingRules(),
    study: Study = Study(),
) -> DataFrame:
    """Backtest each labelling method as a perfect forecast, to see which is worth predicting after fees."""
    labelled = labels.label_by_all_methods(
        with_rates(Market(spark, data_dir, study).aligned_bars), study.fourier_terms
    )
    scenarios = {
        method: replace(rules, signal=column)
        for method, column in labels.METHOD_COLUMNS.items()
    }
    return performance.report(
        accounts.build_scenario_ledgers(labelled, BY_TICKER, ("method",), scenarios),
        ("ticker", "method"),
    )


def _filter_by_ticker(df: DataFrame, ticker: str | None) -> DataFrame:
    return df if ticker is None else df.filter(F.col("ticker") == ticker)


def _read_signal_log(
    spark: SparkSession, data_dir: str, ticker: str | None
) -> DataFrame:
    return _filter_by_ticker(SIGNAL_BARS.read(spark, data_dir), ticker)


def _read_signal_bars(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    return accounts.get_latest_signal_bars(_read_signal_log(spark, data_dir, ticker))


def _build_ticker_ledger(
    spark: SparkSession, data_dir: str, rules: TradingRules, ticker: str | None = None
) -> DataFrame:
    return accounts.ledger(_read_signal_bars(spark, data_dir, ticker), BY_TICKER, rules)


def _compare_strategies(
    bars: DataFrame, series_keys: tuple[str, ...], strategies: dict[str, TradingRules]
) -> DataFrame:
    return performance.report(
        accounts.build_scenario_ledgers(bars, series_keys, _BY_STRATEGY, strategies),
        (*series_keys, *_BY_STRATEGY),
    )
