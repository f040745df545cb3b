"""Tests against hand-calculated results for a synthetic market with six trading sessions."""

import math
from datetime import date, datetime
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests import markets
from tickerloom import LabelMethod, Study, TradingRules
from tickerloom.columns import FLOW_MEASURES
from tickerloom.plans import flows, indexes, labels, landed, lists, quality, trading

# January 10 is a holiday and 12-13 is the weekend, so the sessions are 7, 8, 9, 11, 14 and 15. The last four are scored.
ONE_WEEK_STUDY = Study(
    date(2023, 1, 7),
    date(2023, 1, 15),
    label_method=LabelMethod.NEXT_RETURN,
    scored_sessions=4,
    index_codes=("CWI", "EWI"),
)
NO_FEE_RULES = TradingRules(starting_cash=1000, stake=0.5, buy_rate=0, sell_rate=0)


def bar(
    ticker: str, day: int | None, close: float, volume: int = 5, **overrides: object
) -> dict:
    prices = {
        "open": close,
        "high": close + 10,
        "low": close - 10,
        "close": close,
        "final_price": close,
    }
    dates = {"date": date(2023, 1, day), "j_date": f"1401-10-{day + 10}"} if day else {}
    return (
        {"ticker": ticker, "index_code": ticker, "volume": volume}
        | dates
        | prices
        | overrides
    )


def flow(ticker: str, day: int, values: list[float]) -> dict:
    return {"ticker": ticker, "date": f"2023-1-{day}"} | dict(
        zip(FLOW_MEASURES, values)
    )


def to_log_records(rows: list[dict], id_column: str, time_column: str) -> list[dict]:
    return [
        {id_column: record_id, time_column: datetime(2023, 2, 1)} | row
        for record_id, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    bars = [
        bar("A", *row)
        for row in zip(
            (7, 8, 9, 11, 14, 15), (100, 110, 100, 125, 100, 200), [10] * 3 + [30] * 3
        )
    ]
    bars += [bar("B", 8, 50), bar("B", 14, 40), bar("C", 7, 20)]
    bars += [bar("U", 7, 20, bar_id=-1)] * 2 + [
        bar("U", None, 20),
        bar("U", 12, 20),
        bar("U", 8, 10),
    ]
    bars += [bar("U", 7, 20, high=5, final_price=math.nan, j_date="1401-10-16")]
    flow_rows = [
        flow("A", 7, [0] * 17),
        flow("A", 8, list(range(1, 18))),
        flow("A", 9, [5] * 17),
    ]
    flow_rows += [
        flow("B", 8, [1]),
        flow("B", 12, [3]),
        flow("D", 7, [1] * 17),
        flow("D", 10, [1] * 17),
    ]
    index_bars = [
        bar("CWI", *row)
        for row in zip((7, 8, 9, 11), (440, 462, 441, 496.125), (1, 1, 3, 3))
    ]
    index_bars += [bar("EWI", 7, 10), bar("EWI", 8, 20), bar("EWI", 11, 10)]
    matrices = {
        (1, 0): [1, 1],
        (1, 1): [0, 0],
        (1, 2): [1, None],
        (2, 0): [0, 1, 1],
        (2, 1): [1, 0, 0],
    }
    predictions = [
        {"universe_id": universe_id, "day_idx": day, "signals": signals}
        for (universe_id, day), signals in matrices.items()
    ]
    # (open, close, signal) tuples. Before fees, the three trades have a P&L of +100, -100 and -50, on five shares each.
    series = [
        (100, 100, 1),
        (100, 90, 1),
        (90, 120, 0),
        (120, 100, 1),
        (100, 100, 0),
        (80, 100, 1),
        (100, 100, 0),
    ]
    signals = [
        bar("S", day, c, open=o, signal=s)
        for day, (o, c, s) in enumerate([*series, (90, 100, 0)], 1)
    ]
    file_contents = {
        "A.csv": "Close,Date\n5,2023-01-07\nClose,Date\n",
        "B.csv": "Date,Name\n",
        "C.txt": "Date\n2023-01-07",
    }
    tables = {
        "universes": [
            {"universe_id": 1, "content": "B, A,,B"},
            {"universe_id": 2, "content": "D,A,C"},
        ],
        "holidays": [{"date": date(2023, 1, 10)}],
        "price_bars": to_log_records(bars, "bar_id", "fetched_at"),
        "investor_flows": to_log_records(flow_rows, "flow_id", "fetched_at"),
        "index_bars": to_log_records(index_bars, "index_bar_id", "fetched_at"),
        "predictions": to_log_records(predictions, "prediction_id", "produced_at"),
        "signal_bars": to_log_records(signals, "signal_id", "written_at"),
        "landed_files": to_log_records(
            [
                {"file_name": name, "content": file_contents[name]}
                for name in file_contents
            ],
            "unused",
            "landed_at",
        ),
    }
    return markets.write_market_data(tmp_path_factory.mktemp("worked_market"), tables)


@pytest.fixture
def run(spark, market):
    """Return a helper that runs a job and collects the selected columns as sorted tuples, with dates as day of month."""

    def collect_rows(job, columns: str, where: str = "true", **options) -> list[tuple]:
        selected_df = (
            job(spark, market, **options).filter(where).select(columns.split())
        )
        sorted_rows = selected_df.orderBy(selected_df.columns).collect()
        return [
            tuple(value.day if isinstance(value, date) else value for value in row)
            for row in sorted_rows
        ]

    return collect_rows


def test_universe_members_are_indexed_in_file_order_and_array_order(run):
    assert run(lists.read_universes, "*") == [
        (1, "A", 1, 0),
        (1, "B", 0, 1),
        (2, "A", 1, 0),
        (2, "C", 2, 1),
        (2, "D", 0, 2),
    ]


def test_flow_scaling_includes_non_trading_days_and_precedes_gap_filling(run):
    scaled = run(
        flows.flow_features,
        "date individual_buy_count corporate_buy_count",
        "ticker = 'B'",
        study=ONE_WEEK_STUDY,
    )
    assert scaled == [(day, -1, None) for day in (7, 8, 9, 11, 14, 15)]
    days = run(flows.jalali_flow_dates, "date j_date is_closed", "date > '2023-01-08'")
    assert days == [
        (9, "1401-10-19", False),
        (10, "1401-10-20", True),
        (12, "1401-10-22", True),
    ]


def test_beta_is_two_when_stock_returns_are_twice_index_returns(run):
    (sensitivity,) = run(
        indexes.index_sensitivity,
        "*",
        "ticker = 'A' AND index_code = 'CWI'",
        study=ONE_WEEK_STUDY,
    )
    assert sensitivity[2:] == approx((3, 2, 1, 2 / 3))
    stacked = run(
        indexes.stack_indexes_with_stocks,
        "kind series close earning_rate",
        "day(date) = 9",
        study=ONE_WEEK_STUDY,
    )
    assert stacked == [
        ("index", "CWI", None, -1 / 22),
        ("stock", "A", 100, -1 / 11),
        ("stock", "B", 50, 0),
        ("stock", "C", 20, 0),
    ]


def test_label_method_comparison_reports(run):
    # A is labelled 101010 by methods 0 and 3, 010110 by method 1, 111111 by method 2, and 101110 with window size 5.
    pairs = run(
        labels.label_method_agreement,
        "method_a method_b up_a up_b both_up agreement",
        "ticker = 'A'",
        study=ONE_WEEK_STUDY,
    )
    assert pairs[:4] == [
        (0, 1, 3, 3, 1, 2 / 6),
        (0, 2, 3, 6, 3, 0.5),
        (0, 3, 3, 3, 3, 1),
        (1, 2, 3, 6, 3, 0.5),
    ]
    sweep = run(
        labels.label_smoothing_sweep,
        "setting ups flips longest_run",
        "ticker = 'A'",
        study=ONE_WEEK_STUDY,
    )
    assert sweep[:4] == [(5, 4, 3, 3), (7, 3, 4, 2), (11, 0, 0, 6), (25, 3, 5, 1)]
    counts = run(
        labels.label_distribution, "*", "ticker < 'C'", sessions=5, study=ONE_WEEK_STUDY
    )
    assert counts == [("A", 0, 3, 0.6), ("A", 1, 2, 0.4), ("B", 0, 5, 1)]
    backtest = run(
        trading.label_strategy_report,
        "method buys final_value",
        "ticker = 'A'",
        rules=NO_FEE_RULES,
        study=ONE_WEEK_STUDY,
    )
    assert backtest == [(0, 3, 850), (1, 2, 1500), (2, 1, 1450), (3, 3, 850)]


def test_primary_signal_backtest_per_ticker_and_universe(run):
    options = {
        "where": "universe_id = 1",
        "rules": NO_FEE_RULES,
        "study": ONE_WEEK_STUDY,
    }
    assert run(
        trading.primary_strategy_report,
        "ticker strategy buys final_value max_drawdown_pct",
        **options,
    ) == [
        *[("A", "buy_and_hold", 1, 1375, 12.5), ("A", "signal", 2, 875, 12.5)],
        *[("B", "buy_and_hold", 1, 900, 10), ("B", "signal", 1, 900, 10)],
    ]
    equity_curve = run(
        trading.universe_portfolio,
        "date invested equity hold_equity drawdown_pct",
        **options,
    )
    assert equity_curve == [
        (9, 0, 2000, 2000, 0),
        (11, 2, 2000, 2000, 0),
        (14, 0, 1775, 1775, 11.25),
        (15, 1, 1775, 2275, 11.25),
    ]
    ranking = run(trading.strategy_leaderboard, "place ticker excess_return", **options)
    assert ranking == [(1, "B", 0), (2, "A", approx(math.log(875 / 1375)))]


def test_equity_curve_drawdowns_and_trade_statistics(run):
    assert run(trading.trade_chart, "date side equity", rules=NO_FEE_RULES) == [
        *[(1, None, 1000), (2, "buy", 950), (3, None, 1100), (4, "sell", 1100)],
        *[(5, "buy", 1100), (6, "sell", 1000), (7, "buy", 1000), (8, "sell", 950)],
    ]
    assert run(trading.drawdown_episodes, "*", rules=NO_FEE_RULES) == [
        ("S", 2, 2, 3, 1, 5),
        ("S", 6, 8, None, 3, approx(150 / 11)),
    ]
    assert run(trading.trade_statistics, "*", rules=NO_FEE_RULES) == [
        ("S", 3, 1, 1 / 3, -50, 100, -100, 2 / 3, 4 / 3, 2)
    ]


def test_barrier_sweep_and_fee_sensitivity(run):
    barrier_results = run(
        trading.barrier_sweep, "*", stops=(10, 11), takes=(20,), rules=NO_FEE_RULES
    )
    assert barrier_results == [
        ("S", 10, 20, 3, 1, 0, 830, 17),
        ("S", 11, 20, 3, 0, 1, 950, approx(150 / 11)),
    ]
    rules = TradingRules(starting_cash=1000, stake=0.5, buy_rate=0.005, sell_rate=0.01)
    fee_results = run(trading.fee_sensitivity, "*", fee_percents=(0, 200), rules=rules)
    assert fee_results == [
        ("S", 0, 6, 2950, 0, 950),
        ("S", 200, 6, 2760, approx(41.2), approx(918.8)),
    ]


def test_audits_cover_all_landed_bars_and_files(run):
    assert run(
        quality.bar_quality_audit, "*", "ticker = 'U'", study=ONE_WEEK_STUDY
    ) == [("U", False, 6, 1, 1, 1, 1, 2, 1, 1, 1, 1)]
    coverage = run(
        quality.date_coverage, "*", "day(date) IN (7, 10, 12)", study=ONE_WEEK_STUDY
    )
    assert coverage == [
        (7, True, 5, 3, 2, 2),
        (10, False, 0, 0, 0, 4),
        (12, False, 1, 1, 0, 4),
    ]
    assert run(landed.landed_file_audit, "*") == [
        ("A.csv", "damaged", 1, 1, ["Open", "High", "Low", "Final", "Volume", "Name"]),
        ("B.csv", "empty", 0, 0, ["Open", "High", "Low", "Close", "Final", "Volume"]),
        ("C.txt", "skipped", 0, 0, None),
    ]


def test_reports_gaps_and_feed_mismatches(run):
    gaps = run(
        quality.filled_gap_runs,
        "start_date end_date sessions kind reopen_rate",
        "ticker = 'B'",
        study=ONE_WEEK_STUDY,
    )
    assert gaps == [
        (7, 7, 1, "leading", None),
        (9, 11, 2, "inner", -0.2),
        (15, 15, 1, "trailing", None),
    ]
    assert run(
        quality.reconcile_flows, "*", "day(date) < 14", study=ONE_WEEK_STUDY
    ) == [
        ("A", 7, "volume_mismatch", 10, 0, 0),
        ("A", 8, "unbalanced", 10, 11, 15),
        ("A", 11, "no_flow", 30, None, None),
        ("B", 8, "incomplete", 5, None, None),
        ("C", 7, "no_flow", 5, None, None),
        ("D", 7, "no_bar", None, 2, 2),
    ]
