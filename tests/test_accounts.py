"""Test account ledgers against hand-calculated trades and a plain Python reference implementation."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import query_duckdb, column
from tickerloom import TradingRules
from tickerloom.operators import accounts, performance
from tickerloom.plans import trading

ACCOUNT_KEYS = ["ticker"]
SMALL_ACCOUNT_RULES = TradingRules(starting_cash=10_000)


def build_ledger(spark, bars, rules=SMALL_ACCOUNT_RULES):
    rows = [
        ("A", date(2023, 1, 1) + timedelta(day), float(o), float(c), s)
        for day, (o, c, s) in enumerate(bars)
    ]
    bars_df = spark.createDataFrame(
        rows[::-1], "ticker string, date date, open double, close double, signal int"
    )
    return accounts.ledger(bars_df, ACCOUNT_KEYS, rules)


def reference_equities(bars, rules):
    cash = rules.starting_cash
    shares = 0
    order = 0
    entry_price = None
    barrier_hit = False
    equities = []
    for index, (open_price, close, signal) in enumerate(bars):
        cost = order * open_price + abs(order) * open_price * (
            rules.buy_rate if order > 0 else rules.sell_rate
        )
        if order and cost <= cash:
            cash = cash - cost
            shares = shares + order
            entry_price = open_price
        equities.append(cash + shares * close)
        if rules.signal is None:
            signal = 1 if index == 0 else None
        if rules.close_at_end and index == len(bars) - 2:
            signal = 0
        if (
            shares
            and rules.stop_pct
            and 100 * close <= (100 - rules.stop_pct) * entry_price
        ):
            barrier_hit = True
        if (
            shares
            and rules.take_pct
            and 100 * close >= (100 + rules.take_pct) * entry_price
        ):
            barrier_hit = True
        if shares:
            order = -shares if barrier_hit or signal == 0 else 0
        else:
            order = (
                math.floor(rules.stake * cash / close)
                if signal == 1 and not barrier_hit
                else 0
            )
        barrier_hit = barrier_hit and signal != 0
    return equities


def test_single_trade_matches_manual_calculation(spark):
    ledger = build_ledger(
        spark,
        [(100, 100, 1), (100, 103, 1), (104, 112, 0), (110, 107, 0), (108, 108, 0)],
    )
    assert column(ledger, "equity") == pytest.approx(
        [10_000, 10_240.92, 11_095.92, 10_849.072, 10_849.072]
    )
    assert column(performance.fills(ledger, ACCOUNT_KEYS), "fee") == pytest.approx(
        [44.08, 56.848]
    )
    (trade,) = performance.extract_trades(ledger, ACCOUNT_KEYS).collect()
    assert (
        trade.shares,
        trade.bars_held,
        trade.gross_pnl,
        trade.net_pnl,
    ) == pytest.approx((95, 2, 950, 849.072))
    (report,) = performance.report(ledger, ACCOUNT_KEYS).collect()
    assert report[1:] == pytest.approx(
        (5, 1, 10_849.072, 0.469040, 0.081494, 59.783626, 2.224674), abs=1e-6
    )


def test_buy_with_insufficient_cash_is_rejected_and_retried(spark):
    bars = [(100, 100, 1), (105, 100, 1), (104, 100, None), (100, 100, 0)]
    assert column(build_ledger(spark, bars), "shares") == [0, 0, 95, 95]
    assert column(
        build_ledger(spark, bars, TradingRules(signal=None, starting_cash=10_000)),
        "shares",
    ) == [0, 0, 0, 0]


def test_reentry_after_barrier_exit_requires_zero_signal(spark):
    bars = [(100, 100, 1), (100, 95, 1), (96, 96, 1), (96, 96, 0)]
    bars += [(96, 100, 1), (100, 110, 0), (100, 100, 1), (99, 99, 1)]
    trades = performance.extract_trades(
        build_ledger(spark, bars, TradingRules(stop_pct=5, take_pct=10)), ACCOUNT_KEYS
    )
    assert column(trades, "exit_reason", "trade_no") == [
        "stop_loss",
        "take_profit",
        "open",
    ]
    assert [day.day for day in column(trades, "entry_date", "trade_no")] == [2, 6, 8]


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(
    bars=st.lists(
        st.tuples(
            st.integers(92, 108),
            st.integers(92, 108),
            st.sampled_from([1, 1, 0, None, 2]),
        ),
        min_size=25,
        max_size=40,
    ),
    rules=st.builds(
        TradingRules,
        signal=st.sampled_from(["signal", "signal", None]),
        starting_cash=st.sampled_from([105.0, 1_000.0, 1e7]),
        stake=st.sampled_from([0.5, 0.95, 1.0]),
        buy_rate=st.sampled_from([0.0, 0.01]),
        stop_pct=st.sampled_from([None, 2, 5]),
        take_pct=st.sampled_from([None, 2.5, 10]),
        close_at_end=st.booleans(),
    ),
)
def test_ledger_matches_reference_implementation(spark, bars, rules):
    assert column(build_ledger(spark, bars, rules), "equity") == pytest.approx(
        reference_equities(bars, rules), rel=1e-12
    )


@pytest.mark.parametrize("market", ["sample_market", "odd_market"])
def test_break_even_matches_reference_bisection(request, spark, market):
    data_dir = request.getfixturevalue(market)
    bars_by_ticker = defaultdict(list)
    for bar in query_duckdb("signal_accounts", data_dir).sort_by("date").to_pylist():
        bars_by_ticker[bar["account"]["ticker"]].append(
            (bar["open"], bar["close"], bar["signal"])
        )

    def find_break_even(bars):
        def is_profitable(rate):
            return (
                reference_equities(
                    bars, TradingRules(buy_rate=rate, sell_rate=rate + 0.0008)
                )[-1]
                > 1e7
            )

        low, high = 0.0, 0.03
        if not is_profitable(low) or is_profitable(high):
            return "above_range" if is_profitable(low) else "never", None
        for _ in range(20):
            mid = (low + high) / 2
            low, high = (mid, high) if is_profitable(mid) else (low, mid)
        return "found", low

    actual = {
        row.ticker: row[1:]
        for row in trading.break_even_commission(spark, data_dir).collect()
    }
    assert actual == {
        ticker: find_break_even(bars) for ticker, bars in bars_by_ticker.items()
    }
    assert {"never", "found"} <= {status for status, _ in actual.values()}


@pytest.mark.parametrize(
    "terms",
    [{"starting_cash": 0}, {"stake": 1.5}, {"buy_rate": 4.64}, {"stop_pct": -5}],
)
def test_invalid_trading_rules_are_rejected(terms):
    with pytest.raises(ValueError):
        TradingRules(**terms)
