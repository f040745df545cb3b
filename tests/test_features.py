"""Test gap filling, scaling, labelling and tensor packing with hand-calculated cases and invariants."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests import markets
from tests.compare import assert_same_rows, query_duckdb, column
from tickerloom import Study
from tickerloom.columns import FEATURES
from tickerloom.functions.sql import with_columns
from tickerloom.operators import labels, series
from tickerloom.operators.calendars import Sessions
from tickerloom.operators.features import compute_price_features, with_rates
from tickerloom.operators.fourier import low_pass, smooth_closes
from tickerloom.operators.tensors import pack_tensors
from tickerloom.plans import prices
from tickerloom.plans.market import Market

DAYS = [date(2023, 1, 1) + timedelta(offset) for offset in range(40)]
CLOSES = [10, 11, 13, 12, 12, 9, 8, 10, 14, 11]


def make_bars_from_closes(spark, closes, ticker="A"):
    rows = [
        (ticker, day, None if close is None else float(close))
        for day, close in zip(DAYS, closes)
    ]
    bars = spark.createDataFrame(rows, "ticker string, date date, close double")
    return with_columns(
        bars, open="close", high="close", low="close", final_price="close", volume="1L"
    )


@pytest.mark.parametrize(
    ("backward", "expected"),
    [(True, [10, 10, 10, 10, 10, 12, 12]), (False, [None, 10, 10, 10, 12, 12])],
)
def test_gaps_are_forward_filled_then_optionally_backfilled(spark, backward, expected):
    observed_df = make_bars_from_closes(spark, [0, None, 10, 0, None, 12]).filter(
        "NOT close <=> 0"
    )
    aligned_df = series.align_to_sessions(
        observed_df, Sessions(tuple(DAYS[:7])), ["close"], backward=backward
    )
    assert column(aligned_df, "close") == expected


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 3], [-(1.5**0.5), 0, 1.5**0.5]),
        ([0.1, 0.1, None, 0.1], [0, 0, None, 0]),
        ([1, None, 3], [-1, None, 1]),
    ],
)
def test_standardize_uses_population_stddev(spark, values, expected):
    scaled = column(
        series.standardize(make_bars_from_closes(spark, values), ["close"]), "close"
    )
    assert scaled == [
        pytest.approx(score, rel=1e-12) if score else score for score in expected
    ]


def test_first_row_rates_are_backfilled_from_second_row(spark):
    bars = with_columns(
        make_bars_from_closes(spark, [101, 103, 100]),
        final_price="array(100D, 102D, 101D)[day(date) - 1]",
    )
    features = compute_price_features(bars, Study())
    assert column(features, "earning_rate") == pytest.approx([0.03, 0.03, -2 / 102])


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        (labels.by_next_return, [1, 1, 0, 0, 0, 0, 1, 1, 0, 0]),
        (labels.by_moving_average, [1, 0, 0, 0, 1, 0, 0, 0, 1, 0]),
        (labels.by_forward_return, [0, 0, 0, 1, 1, 1, 1, 1, 1, 0]),
    ],
)
def test_ties_and_missing_future_prices_are_labelled_zero(spark, method, expected):
    assert (
        column(method(with_rates(make_bars_from_closes(spark, CLOSES))), "label")
        == expected
    )


def test_fourier_cutoff_is_one_sided(spark):
    labelled_df = labels.label_by_fourier(
        make_bars_from_closes(spark, [1, 2, 3, 4]), {"label": 2}
    )
    assert column(labelled_df, "label_smooth") == pytest.approx([2, 2, 3, 3])
    assert column(labelled_df, "label") == [0, 1, 0, 0]


@pytest.mark.parametrize("length", [1, 100, 101, 199, 371])
def test_low_pass_matches_direct_dft(length):
    values = np.random.default_rng(length).uniform(100, 200, length)
    steps = np.arange(length)
    basis = np.exp(2j * np.pi * np.outer(steps[:100], steps) / length)
    np.testing.assert_allclose(
        low_pass(values, 100), (basis.conj() @ values @ basis).real / length
    )
    assert (low_pass(np.full(length, 1e12 / 3), 100) == 1e12 / 3).all()


def test_smoothing_is_independent_of_arrow_batch_boundaries(spark):
    bars = (
        make_bars_from_closes(spark, CLOSES)
        .union(make_bars_from_closes(spark, CLOSES[::-1] * 3, "B"))
        .union(make_bars_from_closes(spark, [None] * 5, "C"))
    )
    expected = smooth_closes(bars, {"smooth": 3}).toArrow()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        assert_same_rows(smooth_closes(bars, {"smooth": 3}), expected)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(
    ("method", "table"),
    [(0, "label_next_return"), (2, "label_forward_return"), (3, "label_fourier")],
)
def test_stock_features_use_configured_label_method(spark, odd_market, method, table):
    features = prices.stock_features(
        spark, odd_market, study=Study(label_method=method)
    )
    label_columns = ["ticker", "date", "label"]
    assert_same_rows(
        features.select(label_columns),
        query_duckdb(table, odd_market).select(label_columns),
    )
    assert_same_rows(
        features.drop("label"),
        query_duckdb("stock_features", odd_market).drop_columns("label"),
    )


def test_date_range_without_sessions_returns_no_rows(spark, odd_market):
    assert Market(
        spark, odd_market, Study(date(2022, 6, 2), date(2022, 6, 3))
    ).meta_labelled.isEmpty()


def test_ticker_lookup_requires_exact_match(spark, odd_market):
    ticker = markets.EDGE_CASE_TICKERS[3]
    assert set(
        column(prices.ticker_history(spark, odd_market, ticker=ticker), "ticker")
    ) == {ticker}
    assert prices.ticker_history(spark, odd_market, ticker="Steady").isEmpty()


def test_duplicate_date_fails_uniqueness_check(spark):
    with pytest.raises(PySparkException, match="more than one row for A on 2023-01-01"):
        series.require_unique_dates(
            make_bars_from_closes(spark, [1, 2]).union(
                make_bars_from_closes(spark, [3])
            )
        ).collect()


@pytest.mark.parametrize("positions", ["0", "0, 0", "0, 1, 1"])
def test_pack_tensors_rejects_unbalanced_panel(spark, positions):
    members = spark.sql(
        f"SELECT 7L AS universe_id, 2L AS members, explode(array({positions})) AS axis_position"
    )
    panel = with_columns(
        members,
        ticker="'A'",
        date="current_date()",
        day_pos="0",
        label="1",
        **dict.fromkeys(FEATURES, "0D"),
    )
    with pytest.raises(PySparkException, match="list 7 is not balanced"):
        pack_tensors(panel).collect()
